"""Listing pages: latest fetch per page, emptiness, the stop rule and records.

Per (colecao, ano, pagina) the latest fetch counts (largest fetched_at, then
fetch_id).  A page is *empty* when its fetch failed, it has no content-core
container, its text holds the no-items sentence, or the container lists no
tileItem article.  Within a year, pages before the first empty one are kept;
the crawler never saw later pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.functions.html_items import LISTING_PROFILE, Profile, page_parser_udf
from acervo.operators.common import latest_by, materialize

RECORD_COLUMNS = ["colecao", "ano", "pagina", "pos", "titulo", "link", "descricao", "tags",
                  "data_publicacao", "hora_publicacao"]
PAGE_KEY = ["colecao", "ano", "pagina"]
DEFAULT_BASE_URL = "https://atos.example.gov.invalid/"
PAGE_STEP = 20
FIRST_YEAR, LAST_YEAR = 1988, 2025


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest fetch of each listing page.

    The pages are hash-partitioned on the page key with the session's
    shuffle partition count, and the aggregate reuses that partitioning.
    The HTML parser that follows is CPU-bound Python, so the partitions are
    not left for AQE to coalesce by byte size into a few tasks.
    """
    n = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return latest_by(pages.repartition(n, *PAGE_KEY), PAGE_KEY, ["fetched_at", "fetch_id"],
                     ["fetch_id", "fetched_at", "http_status", "html", "b_start", "url"])


def failed_fetch() -> F.Column:
    return F.coalesce(F.col("http_status") != 200, F.lit(True)) | F.col("html").isNull()


def parse_pages(latest: DataFrame, profile: Profile = LISTING_PROFILE) -> DataFrame:
    """Parse the HTML of each page once (Arrow-batched) and flag emptiness.

    The html column is dropped after parsing; the parsed items are kept.
    """
    parser = page_parser_udf(profile)
    failed = failed_fetch()
    parsed = latest.withColumn("_failed", failed).withColumn(
        "_p", F.when(~F.col("_failed"), parser(F.col("html")))
    )
    n_items = F.coalesce(F.size("_p.items"), F.lit(0))
    other_empty = (~F.col("_p.has_container")) | F.col("_p.has_sentence") | (n_items == 0)
    return parsed.select(
        *PAGE_KEY, "fetch_id", "fetched_at", "http_status",
        F.col("_failed").alias("failed"),
        F.when(F.col("_failed"), F.lit(False)).otherwise(other_empty).alias("empty_other"),
        (F.col("_failed") | F.coalesce(other_empty, F.lit(True))).alias("is_empty"),
        F.coalesce(F.col("_p.items"), F.array()).alias("items"),
    )


def parsed_latest_pages(pages: DataFrame, profile: Profile = LISTING_PROFILE) -> DataFrame:
    """Latest fetch per page, parsed once and materialized for the branches that follow."""
    return materialize(parse_pages(latest_pages(pages), profile))


def year_stops(parsed: DataFrame) -> DataFrame:
    """Per (colecao, ano): the first empty page and whether a failed fetch caused it."""
    return parsed.groupBy("colecao", "ano").agg(
        F.min(F.when(F.col("is_empty"), F.col("pagina"))).alias("first_empty"),
        F.min_by("failed", F.when(F.col("is_empty"), F.col("pagina"))).alias("_stop_failed"),
        F.max("pagina").alias("last_pagina"),
    ).select(
        "colecao", "ano", "first_empty", "last_pagina",
        F.coalesce(F.col("_stop_failed"), F.lit(False)).alias("truncated_by_error"),
    )


def kept_pages(parsed: DataFrame, stops: DataFrame) -> DataFrame:
    # One row per (colecao, ano) on the right: AQE broadcasts it.
    joined = parsed.join(stops.select("colecao", "ano", "first_empty"), ["colecao", "ano"], "left")
    return joined.filter(F.col("first_empty").isNull() | (F.col("pagina") < F.col("first_empty")))


def records(kept: DataFrame) -> DataFrame:
    """One record per listed item of a kept page, ``pos`` 1-based."""
    exploded = kept.select(*PAGE_KEY, F.posexplode("items").alias("_i", "_item"))
    return exploded.select(
        "colecao", "ano", "pagina", (F.col("_i") + 1).cast("int").alias("pos"),
        *[F.col(f"_item.{c}").alias(c) for c in RECORD_COLUMNS[4:]],
        F.col("_item.parse_error").alias("parse_error"),
    )


def ingest(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(records, year status) from landed listing pages."""
    parsed = parsed_latest_pages(pages)
    stops = year_stops(parsed)
    return records(kept_pages(parsed, stops)), stops


def page_url(colecao, ano, b_start, base_url: str = DEFAULT_BASE_URL) -> F.Column:
    root = F.concat(F.lit(base_url), colecao, F.lit("/atos-normativos/resolucoes/"), ano)
    return F.when(b_start > 0, F.concat(root, F.lit("?b_start:int="), b_start.cast("string"))).otherwise(root)


def frontier(pages: DataFrame, parsed: DataFrame, base_url: str = DEFAULT_BASE_URL,
             hi: int = LAST_YEAR, lo: int = FIRST_YEAR) -> DataFrame:
    """Next page to fetch for every (collection, year) whose listing has not reached an empty page."""
    years = F.explode(F.sequence(F.lit(hi), F.lit(lo), F.lit(-1)).cast("array<string>"))
    pairs = pages.select("colecao").distinct().select("colecao", years.alias("ano"))
    stats = parsed.groupBy("colecao", "ano").agg(
        F.max(F.col("is_empty").cast("int")).alias("_any_empty"), F.max("pagina").alias("_max")
    )
    open_pairs = pairs.join(stats, ["colecao", "ano"], "left").filter(F.coalesce("_any_empty", F.lit(0)) == 0)
    nxt = (F.coalesce(F.col("_max"), F.lit(0)) + 1).cast("int")
    b = ((nxt - 1) * PAGE_STEP).cast("int")
    return open_pairs.select(
        "colecao", "ano", nxt.alias("next_pagina"), b.alias("b_start"), page_url(F.col("colecao"), F.col("ano"), b, base_url).alias("url")
    )


def fetch_failures(pages: DataFrame, parsed: DataFrame) -> DataFrame:
    first_failed = parsed.groupBy("colecao", "ano").agg(
        F.min(F.when(F.col("failed"), F.col("pagina"))).alias("first_failed_pagina")
    ).filter(F.col("first_failed_pagina").isNotNull())
    all_pages = pages.select("colecao", "ano", "pagina").distinct()
    lost = (
        all_pages.join(first_failed, ["colecao", "ano"])
        .groupBy("colecao", "ano")
        .agg(F.count_if(F.col("pagina") > F.col("first_failed_pagina")).alias("pages_lost"))
    )
    earlier = (
        parsed.join(first_failed, ["colecao", "ano"])
        .groupBy("colecao", "ano")
        .agg(F.max((F.col("empty_other") & (F.col("pagina") < F.col("first_failed_pagina"))).cast("int")).alias("_e"))
    )
    return first_failed.join(lost, ["colecao", "ano"], "left").join(earlier, ["colecao", "ano"], "left").select(
        "colecao", "ano", F.col("first_failed_pagina").cast("int"),
        F.coalesce("pages_lost", F.lit(0)).cast("long").alias("pages_lost"),
        (F.coalesce("_e", F.lit(0)) == 1).alias("any_earlier_empty"),
    )


def stale_pages(pages: DataFrame) -> DataFrame:
    """Pages fetched more than once, and whether status or body changed.

    Bodies are compared by SHA-256 so large pages are not shuffled as text.
    """
    h = F.sha2("html", 256)
    agg = pages.groupBy(*PAGE_KEY).agg(
        F.count("*").alias("fetches"),
        F.count_distinct(h).alias("distinct_bodies"),
        (F.count_distinct("http_status") + F.max(F.col("http_status").isNull().cast("int"))).alias("_st"),
        (F.count_distinct(h) + F.max(F.col("html").isNull().cast("int"))).alias("_bd"),
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
    )
    return agg.filter(F.col("fetches") >= 2).select(
        *PAGE_KEY, "fetches", "distinct_bodies", ((F.col("_st") > 1) | (F.col("_bd") > 1)).alias("changed"),
        "first_at", "last_at",
    )


def snapshot_groups(recs: DataFrame, hi: int = LAST_YEAR, lo: int = FIRST_YEAR, size: int = 5) -> DataFrame:
    """Cumulative records per collection after each group of ``size`` years, newest first."""
    n_groups = (hi - lo) // size + 1
    y = F.col("ano").try_cast("int")
    per = (
        recs.filter(F.col("ano").rlike(r"^[0-9]{4}\z") & y.between(lo, hi))
        .groupBy("colecao", (F.floor((F.lit(hi) - y) / size) + 1).cast("int").alias("group_no"))
        .agg(F.count("*").alias("_n"))
    )
    grid = recs.select("colecao").distinct().select(
        "colecao", F.explode(F.sequence(F.lit(1), F.lit(n_groups))).alias("group_no")
    )
    from pyspark.sql import Window

    w = Window.partitionBy("colecao").orderBy("group_no").rowsBetween(Window.unboundedPreceding, 0)
    last_ano = F.greatest(F.lit(hi) - F.col("group_no") * size + 1, F.lit(lo)).cast("string")
    # ``grid`` has eight rows per collection, so this window is small.
    return grid.join(per, ["colecao", "group_no"], "left").select(
        "colecao", "group_no", last_ano.alias("last_ano"),
        F.sum(F.coalesce("_n", F.lit(0))).over(w).cast("long").alias("records_so_far"),
    )


def group_of_year(ano_col, hi: int = LAST_YEAR, lo: int = FIRST_YEAR, size: int = 5) -> F.Column:
    y = ano_col.try_cast("int")
    return F.when(ano_col.rlike(r"^[0-9]{4}\z") & y.between(lo, hi), (F.floor((F.lit(hi) - y) / size) + 1).cast("int"))


def year_gaps(current: DataFrame, pages: DataFrame, parsed: DataFrame, hi: int = LAST_YEAR, lo: int = FIRST_YEAR) -> DataFrame:
    from acervo.functions.text import year_text

    years = F.explode(F.sequence(F.lit(hi), F.lit(lo), F.lit(-1)).cast("array<string>"))
    grid = current.select("colecao").distinct().select("colecao", years.alias("ano"))
    present = current.select("colecao", year_text("ano").alias("ano")).distinct()
    gaps = grid.join(present, ["colecao", "ano"], "left_anti")
    fetched = pages.groupBy("colecao", "ano").agg(F.count("*").alias("pages_fetched"))
    first = parsed.filter(F.col("pagina") == 1).select("colecao", "ano", F.col("is_empty").alias("ended_empty"))
    return gaps.join(fetched, ["colecao", "ano"], "left").join(first, ["colecao", "ano"], "left").select(
        "colecao", "ano", F.coalesce("pages_fetched", F.lit(0)).cast("long").alias("pages_fetched"),
        F.coalesce("ended_empty", F.lit(False)).alias("ended_empty"),
    )


def reconcile(recs: DataFrame, current: DataFrame) -> DataFrame:
    """Acts on only one side of (listing records, current metadata), keyed by (colecao, year, link)."""
    from acervo.functions.text import is_blank, year_text

    left = recs.filter(~is_blank("link")).select(
        "colecao", year_text("ano").alias("ano"), "link", "titulo", F.lit(1).alias("_l"), F.lit(0).alias("_r")
    )
    right = current.filter(~is_blank("link")).select(
        "colecao", year_text("ano").alias("ano"), "link", "titulo", F.lit(0).alias("_l"), F.lit(1).alias("_r")
    )
    both = left.unionByName(right).groupBy("colecao", "ano", "link").agg(
        F.max("_l").alias("_l"), F.max("_r").alias("_r"),
        F.min(F.when(F.col("_l") == 1, F.col("titulo"))).alias("_lt"),
        F.min(F.when(F.col("_r") == 1, F.col("titulo"))).alias("_rt"),
    )
    one = both.filter((F.col("_l") + F.col("_r")) == 1)
    return one.select(
        "colecao", "ano", "link",
        F.when(F.col("_l") == 1, F.lit("listing_only")).otherwise(F.lit("snapshot_only")).alias("side"),
        F.when(F.col("_l") == 1, F.col("_lt")).otherwise(F.col("_rt")).alias("titulo"),
    )
