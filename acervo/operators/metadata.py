"""Metadata snapshots: the current table, validation, merging and reports.

Every collection saves full snapshots and partial ones; the *current*
metadata of a collection is its newest snapshot, with exact copies of a line
(same values under a new ``row_id``) counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.functions.text import collapse_space, is_blank, nfkd, py_strip, year_text
from acervo.sources.tables import METADATA_COLUMNS

FIRST_YEAR, LAST_YEAR = 1988, 2025

_VALUE_COLS = ["snapshot_ts", "snapshot_kind", "colecao", "seq", "titulo", "link", "descricao", "tags",
               "data_publicacao", "hora_publicacao", "ano"]


def current_metadata(meta: DataFrame) -> DataFrame:
    """Rows of each collection's newest snapshot, copies collapsed to the smallest row_id.

    The newest snapshot time per collection is a one-row-per-collection
    aggregate; joining it back is a broadcast join chosen at runtime by AQE.
    """
    newest = meta.groupBy("colecao").agg(F.max("snapshot_ts").alias("_newest"))
    rows = meta.join(newest, "colecao").filter(F.col("snapshot_ts") == F.col("_newest")).drop("_newest")
    # Grouping on every column but row_id treats nulls as equal, as copies do.
    return rows.groupBy(*_VALUE_COLS).agg(F.min("row_id").alias("row_id")).select("row_id", *_VALUE_COLS)


def _valid_date(c) -> F.Column:
    """True when ``c`` is a real calendar date written dd/mm/yyyy."""
    shaped = c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z")
    d = F.substring(c, 1, 2).try_cast("int")
    m = F.substring(c, 4, 2).try_cast("int")
    y = F.substring(c, 7, 4).try_cast("int")
    month_ok = m.between(1, 12) & (y >= 1)
    last_day = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    return F.coalesce(shaped & F.when(month_ok, (d >= 1) & (d <= last_day)).otherwise(F.lit(False)), F.lit(False))


def _date_year(c) -> F.Column:
    return F.substring(c, 7, 4).try_cast("int")


def quality_flags(meta: DataFrame) -> DataFrame:
    """Per landed row, the reasons the download stage cannot use it as is."""
    t, link, ano, date = F.col("titulo"), F.col("link"), F.col("ano"), F.col("data_publicacao")
    no_title = t.isNull() | (py_strip(t) == "") | (t == "NA")
    no_link = link.isNull() | (py_strip(link) == "")
    bad_year = ~F.coalesce(
        ano.rlike(r"^[0-9]{4}\z") & ano.try_cast("int").between(FIRST_YEAR, LAST_YEAR), F.lit(False)
    )
    valid = _valid_date(date)
    bad_date = date.isNotNull() & ~valid
    mismatch = F.coalesce(valid & (F.lpad(_date_year(date).cast("string"), 4, "0") != ano), F.lit(False))
    return meta.select(
        "row_id",
        F.coalesce(no_title, F.lit(True)).alias("no_title"),
        F.coalesce(no_link, F.lit(True)).alias("no_link"),
        bad_year.alias("bad_year"),
        bad_date.alias("bad_date"),
        mismatch.alias("date_year_mismatch"),
        (~(no_title | no_link | bad_year)).alias("ok"),
    )


_MERGE_VALUES = ["ano", "seq", "titulo", "descricao", "tags", "data_publicacao", "hora_publicacao"]


def merge_snapshots(snapshots: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Upsert snapshots, oldest first, into one table keyed by (colecao, link).

    A key takes the values of its row in the newest snapshot holding it; in
    one snapshot a repeated key keeps the larger seq, then row_id.  The
    result carries the winning order key (``_win``) and the applied
    snapshots' times, so merging it again with the same snapshots is a no-op.
    """
    rows = snapshots.filter(~is_blank("link")).select(
        "colecao", "link", year_text("ano").alias("ano"), "seq", "titulo", "descricao", "tags",
        "data_publicacao", "hora_publicacao", "snapshot_ts", "row_id",
    )
    fresh = rows.groupBy("colecao", "link").agg(
        F.max_by(F.struct(*_MERGE_VALUES), F.struct("snapshot_ts", "seq", "row_id")).alias("_v"),
        F.max(F.struct("snapshot_ts", "seq", "row_id")).alias("_win"),
        F.array_distinct(F.collect_set("snapshot_ts")).alias("_seen"),
    )
    if state is not None:
        fresh = (
            fresh.select("colecao", "link", "_v", "_win", "_seen")
            .unionByName(state.select("colecao", "link", F.struct(*_MERGE_VALUES).alias("_v"), "_win", "_seen"))
            .groupBy("colecao", "link")
            .agg(
                F.max_by("_v", "_win").alias("_v"),
                F.max("_win").alias("_win"),
                F.array_distinct(F.flatten(F.collect_list("_seen"))).alias("_seen"),
            )
        )
    return fresh.select(
        "colecao", "link", *[F.col(f"_v.{c}").alias(c) for c in _MERGE_VALUES], "_win", "_seen",
    ).select(
        "colecao", "link", "ano", "seq", "titulo", "descricao", "tags", "data_publicacao", "hora_publicacao",
        F.size("_seen").cast("long").alias("versions"),
        F.array_min("_seen").alias("first_seen"),
        F.array_max("_seen").alias("last_seen"),
        "_win", "_seen",
    )


def snapshot_diff(meta: DataFrame) -> DataFrame:
    """Acts added, removed or edited between the two newest full snapshots of each collection."""
    fulls = meta.filter(F.col("snapshot_kind") == "full").select("colecao", "snapshot_ts").distinct()
    from pyspark.sql import Window

    ranked = fulls.withColumn(
        "_rank", F.row_number().over(Window.partitionBy("colecao").orderBy(F.col("snapshot_ts").desc()))
    ).filter(F.col("_rank") <= 2)
    pairs = ranked.groupBy("colecao").agg(F.count("*").alias("_n")).filter("_n = 2").select("colecao")
    sides = ranked.join(pairs, "colecao", "left_semi").select(
        "colecao", "snapshot_ts", F.when(F.col("_rank") == 1, F.lit("new")).otherwise(F.lit("old")).alias("_side")
    )
    vals = ["titulo", "descricao", "tags", "data_publicacao", "hora_publicacao", "ano"]
    rows = meta.filter(F.col("link").isNotNull()).join(sides, ["colecao", "snapshot_ts"])
    order = F.struct("seq", "row_id")
    agg = rows.groupBy("colecao", "link").agg(
        F.max_by(F.when(F.col("_side") == "new", F.struct(*vals)), F.when(F.col("_side") == "new", order)).alias("_new"),
        F.max_by(F.when(F.col("_side") == "old", F.struct(*vals)), F.when(F.col("_side") == "old", order)).alias("_old"),
    )
    changed = F.lit(False)
    for v in vals:
        changed = changed | ~F.col(f"_new.{v}").eqNullSafe(F.col(f"_old.{v}"))
    change = (
        F.when(F.col("_old").isNull(), F.lit("added"))
        .when(F.col("_new").isNull(), F.lit("removed"))
        .when(changed, F.lit("changed"))
    )
    return agg.select(
        "colecao", "link", change.alias("change"),
        F.col("_old.titulo").alias("old_titulo"), F.col("_new.titulo").alias("new_titulo"),
    ).filter(F.col("change").isNotNull())


def record_count_and_columns(current: DataFrame) -> DataFrame:
    return current.agg(F.count("*").alias("records")).select(
        "records", F.array(*[F.lit(c) for c in METADATA_COLUMNS]).alias("columns")
    )


def distinct_years(current: DataFrame) -> DataFrame:
    return current.filter(F.col("ano").isNotNull()).groupBy("ano").agg(F.count("*").alias("rows"))


def preview(current: DataFrame, k: int = 3) -> DataFrame:
    """First ``k`` rows per collection in listing order.

    ``row_number() <= k`` is planned with a partial per-group limit before
    the shuffle, so a large collection sends only ``k`` rows per task.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("colecao").orderBy("seq", "row_id")
    return (
        current.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("colecao", F.col("rank").try_cast("int"), "row_id", "titulo", "link", "ano")
    )


def link_host_breakdown(current: DataFrame) -> DataFrame:
    from acervo.functions.text import link_form, link_host

    return current.groupBy("colecao", link_host("link").alias("host"), link_form("link").alias("form")).agg(
        F.count("*").alias("rows")
    )


def tag_frequencies(current: DataFrame) -> DataFrame:
    pieces = F.array_distinct(
        F.filter(F.transform(F.split(F.col("tags"), ","), lambda p: py_strip(p)), lambda p: p != "")
    )
    return (
        current.filter(F.col("tags").isNotNull())
        .select(year_text("ano").alias("ano"), F.explode(pieces).alias("tag"))
        .groupBy("ano", "tag")
        .agg(F.count("*").alias("rows"))
    )


def monthly_publication_counts(current: DataFrame) -> DataFrame:
    d = F.btrim(F.col("data_publicacao"))
    valid = _valid_date(d)
    month = F.when(valid, F.make_date(_date_year(d), F.substring(d, 4, 2).try_cast("int"), F.lit(1)))
    late = valid & (_date_year(d) > year_text("ano").try_cast("int"))
    return current.groupBy("colecao", month.alias("month")).agg(
        F.count("*").alias("acts"), F.count_if(F.coalesce(late, F.lit(False))).alias("late")
    )


def normal_title(c) -> F.Column:
    """Comparison form of a title: NFKD, lower case, single spaces, trimmed."""
    return collapse_space(F.lower(nfkd(c)))


def title_variants(current: DataFrame) -> DataFrame:
    titled = current.filter(~is_blank("titulo")).select("colecao", "titulo", normal_title(F.col("titulo")).alias("normal_title"))
    return (
        titled.groupBy("colecao", "normal_title")
        .agg(F.count_distinct("titulo").alias("variants"), F.count("*").alias("rows"))
        .filter(F.col("variants") >= 2)
    )


def distinct_titles_estimate(meta: DataFrame, lg_config_k: int = 16, exact_below: int = 2000) -> DataFrame:
    """Rows and approximate distinct titles per collection over all snapshots.

    A DataSketches HLL sketch per collection (``hll_sketch_agg``) gives the
    estimate: one compact binary buffer per group, merged map-side, with a
    relative standard error of about 0.4% at ``lg_config_k`` 16.  Collections
    whose estimate is small get an exact distinct count, which is cheap there
    because few distinct values survive the map-side aggregation.
    """
    titled = meta.filter(F.col("titulo").isNotNull()).select("colecao", "titulo")
    est = titled.groupBy("colecao").agg(
        F.count("*").alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("titulo", lg_config_k)).alias("_est"),
    )
    small = est.filter(F.col("_est") < exact_below).select("colecao")
    exact = (
        titled.join(small, "colecao", "left_semi")
        .groupBy("colecao")
        .agg(F.count_distinct("titulo").alias("_exact"))
    )
    return est.join(exact, "colecao", "left").select(
        "colecao", "rows", F.coalesce("_exact", "_est").cast("long").alias("distinct_titles")
    )
