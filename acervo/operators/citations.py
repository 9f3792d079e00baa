"""Which acts exist by their numbers, and which act cites, changes or revokes which."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acervo.functions.acts import act_number, any_accent, cited_acts, named_act
from acervo.functions.text import year_text
from acervo.operators.common import materialize, skew_safe_join

#: Numbers that one task looks through together.
NUMBERS_PER_BLOCK = 10_000
ACT = ["colecao", "numero", "ano"]


def missing_numbers(meta: DataFrame) -> DataFrame:
    """Unbroken runs of numbers that no title of a collection's year has, between its smallest and largest.

    Numbers are cut into blocks.  Gaps inside a block are found by a window
    over the block, gaps between blocks from the blocks' ends, so no task
    holds a whole year.
    """
    titles = meta.select("colecao", year_text("ano").alias("ano"), act_number("titulo").alias("n"))
    numbers = titles.filter("n is not null and ano is not null").distinct()
    numbers = materialize(numbers.withColumn("block", F.floor(F.col("n") / NUMBERS_PER_BLOCK)))
    block = ["colecao", "ano", "block"]
    inside = numbers.select("colecao", "ano", "n", F.lead("n").over(Window.partitionBy(*block).orderBy("n")).alias("next"))
    ends = numbers.groupBy(*block).agg(F.min("n").alias("first"), F.max("n").alias("n"))
    following = F.lead("first").over(Window.partitionBy("colecao", "ano").orderBy("block"))
    between = ends.select("colecao", "ano", "n", following.alias("next"))
    gaps = inside.unionByName(between).filter("next - n > 1")
    return gaps.select(
        "colecao", "ano", (F.col("n") + 1).alias("from_number"), (F.col("next") - 1).alias("to_number"),
        (F.col("next") - F.col("n") - 1).alias("missing"),
    )


def first_rows(rows: DataFrame) -> DataFrame:
    """One row per act that a title names: the first by seq and row_id."""
    named = rows.select("colecao", named_act("titulo").alias("act"), "seq", "row_id").filter("act is not null")
    first = F.min_by("row_id", F.struct("seq", "row_id")).alias("cited_row_id")
    return named.groupBy("colecao", F.col("act.numero").alias("numero"), F.col("act.ano").alias("ano")).agg(first)


def citation_network(rows: DataFrame) -> DataFrame:
    """Every act cited by every row, with the row that holds the cited act or null if none does.

    ``rows`` has row_id, colecao, seq, titulo and texto.  An act's mentions of itself are left out.
    """
    cited = rows.select("row_id", "colecao", named_act("titulo").alias("own"), F.explode(cited_acts("texto")).alias("act"))
    cited = cited.filter(~F.col("act").eqNullSafe(F.col("own")))
    counted = cited.groupBy("row_id", "colecao", F.col("act.numero").alias("numero"), F.col("act.ano").alias("ano"))
    mentions = materialize(counted.agg(F.count("*").alias("mentions")))
    # Many rows may cite one act.
    found = skew_safe_join(mentions, first_rows(rows), ACT, "left", salt_cols=["row_id"])
    return found.select("row_id", "numero", "ano", "mentions", "cited_row_id")


def in_force(rows: DataFrame) -> DataFrame:
    """For every act that a title names: the act that revoked it first, and the one that stands in its place.

    ``rows`` has colecao, titulo and texto.  A text revokes an earlier act of its
    collection by 'revoga a' or 'revogada a' directly before its citation.
    Chains are followed by doubling: each pass joins every act with
    where its present end points to, so their number grows with the logarithm of the longest chain.
    """
    before = rf"(?<!\p{{L}})(?<!\p{{L}}\p{{M}})(?:{any_accent('revoga a ')}|{any_accent('revogada a ')})"
    named = rows.select("colecao", named_act("titulo").alias("act"), "texto").filter("act is not null")
    acts = named.select("colecao", "act").distinct()
    revoked = named.select("colecao", F.col("act").alias("by"), F.explode(cited_acts("texto", before)).alias("act"))
    order = [F.struct(F.col(f"{a}.ano"), F.col(f"{a}.numero")) for a in ("act", "by")]
    earliest = F.min(order[1]).alias("by")
    links = revoked.filter(order[0] < order[1]).groupBy("colecao", "act").agg(earliest)
    links = links.withColumn("by", F.struct("by.numero", "by.ano"))
    start = materialize(acts.join(links, ["colecao", "act"], "left"))

    moves = start.select("colecao", "act", F.coalesce("by", "act").alias("end"), F.col("by").isNotNull().cast("long").alias("steps"))
    while True:
        moves = materialize(moves)
        onward = moves.filter("steps > 0").select("colecao", F.col("act").alias("end"), F.col("end").alias("far"), F.col("steps").alias("more"))
        longer = skew_safe_join(moves, onward, ["colecao", "end"], "left", salt_cols=["act"])
        if longer.filter("more is not null").limit(1).count() == 0:
            break
        moves = longer.select("colecao", "act", F.coalesce("far", "end").alias("end"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"))
    return start.join(moves, ["colecao", "act"]).select(
        "colecao", "act.numero", "act.ano", F.col("by.numero").alias("revoked_by_numero"), F.col("by.ano").alias("revoked_by_ano"),
        F.col("end.numero").alias("current_numero"), F.col("end.ano").alias("current_ano"), "steps",
    )
