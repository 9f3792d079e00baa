"""Mix the sources of a corpus to target weights by exact word budgets.

Every document gets a hash-random key.  Within a source, documents are taken in
the order of their keys until the source's budget is spent; a budget beyond the
source's size repeats it for whole epochs first.  The order is never
materialized: sums over ranges of keys lead to the one range in which the
budget ends, and only that range is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from acervo.llm.common import WORD, saved

WEIGHTS = (5, 2, 1)
#: Largest number of times that a source is repeated.
MAX_EPOCHS = 3
#: Bits of the key that make a range: 4,096 ranges for each source.
RANGE_BITS = 12


def _targets(sources: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """Each source's target: a share of all words by weight, at most ``max_epochs`` times its size.

    With the sources ordered by the level at which they reach their limit,
    the level of the others is the largest of the levels that remain when the
    first few are at their limits.  One row per source goes in and out.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = sources.withColumn("weight", F.element_at(cycle, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1))
    limit = F.col("source_size") * F.lit(float(max_epochs))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(after)
    return weighted.withColumn("level", level).select(
        "source", "source_size", F.least(limit, F.max("level").over(everything) * F.col("weight")).alias("target")
    )


def _keyed(docs: DataFrame, id_col: str, text: str, source: str, seed: int) -> DataFrame:
    """``docs`` with _source, _size (words) and _key (hash-random, the same in every run)."""
    return docs.withColumns(
        {
            "_source": F.col(source).cast("string"),
            "_size": F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long"),
            "_key": F.xxhash64(F.lit(seed), F.col(id_col)),
        }
    )


def _cuts(keyed: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """Per source: whole epochs, and the key at which the rest of its budget ends."""
    place = F.shiftright("_key", 64 - RANGE_BITS).alias("range")
    sized = saved(keyed.select(F.col("_source").alias("source"), "_size", "_key", place), "sizes")
    ranges = saved(sized.groupBy("source", "range").agg(F.sum("_size").alias("words")), "ranges")
    targets = _targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, max_epochs)
    budget = F.round("target").cast("long")
    some = F.greatest("source_size", F.lit(1))
    targets = saved(
        targets.withColumns({"epochs": F.floor(budget / some), "rest": budget % some}), "targets"
    )

    def ending(rows: DataFrame, order: str) -> DataFrame:
        """The row of each source in which its rest ends; ``spent`` words lie before it."""
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy(order))
        spent = rows.withColumn("spent", so_far - F.col("words"))
        return spent.filter((F.col("spent") <= F.col("rest")) & (F.col("rest") < F.col("spent") + F.col("words")))

    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    with_rest = ranges.join(targets.select("source", "rest"), same(ranges, targets)).select(ranges["source"], "range", "words", "rest")
    last = saved(ending(with_rest, "range").select("source", "range", (F.col("rest") - F.col("spent")).alias("rest")), "last_ranges")
    rows = sized.join(last, same(sized, last) & (sized["range"] == last["range"])).select(sized["source"], "_key", "_size", "rest")
    by_key = rows.groupBy("source", "_key", "rest").agg(F.sum("_size").alias("words"))
    cut = ending(by_key, "_key").select(
        "source", F.col("_key").alias("cut_key"), ((F.col("rest") - F.col("spent")) / F.col("words")).alias("cut_share")
    )
    return saved(
        targets.join(cut, same(targets, cut), "left").select(targets["source"].alias("_from"), "source_size", "target", "epochs", "cut_key", "cut_share"),
        "cuts",
    )


def _decided(docs: DataFrame, id_col: str, text: str, source: str, weights: tuple[int, ...], max_epochs: int, seed: int) -> DataFrame:
    """``docs`` with its source's cut and _extra, the words taken beyond whole epochs."""
    keyed = _keyed(docs, id_col, text, source, seed)
    # One row per source: Spark broadcasts it as long as its size allows that.
    joined = keyed.join(_cuts(keyed, weights, max_epochs), F.col("_source").eqNullSafe(F.col("_from")), "left")
    part = F.round(F.col("_size") * F.col("cut_share")).cast("long")
    extra = F.when(F.col("_key") < F.col("cut_key"), F.col("_size")).when(F.col("_key") == F.col("cut_key"), part)
    return joined.withColumn("_extra", F.coalesce(extra, F.lit(0).cast("long")))


def mix_plan(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 7,
) -> DataFrame:
    """How many words of each document a mix by ``weights`` takes.

    Sources take the weights in turn, in the order of their names (null last), and share
    as many words as there are.  No source is repeated more than ``max_epochs``
    times; what it can't use goes to the others by weight.  The document at
    which a budget ends is taken in part, so that the sum is exact.  Returns one
    row per input row: ``id_col``, size, source_size, target and taken.  Null
    and empty texts have size 0 and give 0.  Rows that share an id share its
    place, and part of the cut if it falls there.
    """
    decided = _decided(docs.select(id_col, text, source), id_col, text, source, weights, max_epochs, seed)
    taken = F.col("epochs") * F.col("_size") + F.col("_extra")
    return decided.select(id_col, F.col("_size").alias("size"), "source_size", "target", taken.alias("taken"))


def first_words(text: Column, n: Column) -> Column:
    """The beginning of ``text`` up to the end of its ``n``-th word."""
    parts = F.split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return F.array_join(F.slice(parts, F.lit(1), F.greatest(n, F.lit(0)).cast("int")), "")


def mixed(
    docs: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple[int, ...] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 7,
) -> DataFrame:
    """The mixed corpus of :func:`mix_plan`, with the columns of ``docs``.

    A document appears once per time it is taken; the one at which a source's
    budget ends is shortened to the words that fill it.  Other columns may have any names.
    """
    own = list(dict.fromkeys((id_col, text, source)))
    rest = [c for c in docs.columns if c not in own]
    packed = docs.select(*own, F.struct(*(F.col(f"`{c}`") for c in rest)).alias("_rest")) if rest else docs
    decided = _decided(packed, id_col, text, source, weights, max_epochs, seed)
    times = F.col("epochs") + F.when(F.col("_extra") > 0, 1).otherwise(0)
    copies = decided.filter(times > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), times)))
    short = (F.col("_copy") > F.col("epochs")) & (F.col("_extra") < F.col("_size"))
    out = F.when(short, first_words(F.col(text), F.col("_extra"))).otherwise(F.col(text))
    return copies.withColumn(text, out).select(*(F.col(c) if c in own else F.col(f"_rest.`{c}`").alias(c) for c in docs.columns))
