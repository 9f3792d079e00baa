"""Shared building blocks: latest-row picks, skew-safe joins, running counts.

These exist because three patterns recur across the jobs and each has a
scale trap:

* "latest row per key" is an aggregate (``max_by``) rather than a window, so
  it combines map-side and never sorts a whole hot key in one task;
* joins on a key that a third of the rows may share (the target file of a
  much repeated title) are salted for the hot keys only;
* running counters in a total order ("progress every tenth row") are
  computed per range partition and stitched with per-partition offsets,
  instead of a window with one global partition.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acervo.session import new_run_dir, small_batches

# A key with more rows than this is treated as hot by ``skew_safe_join``.
# At most rows/HOT_KEY_ROWS keys can be hot, which bounds the broadcast set.
HOT_KEY_ROWS = 50_000
SALT_BUCKETS = 32
# Largest hot-key set that is broadcast; a larger one is joined by a shuffle.
MAX_BROADCAST_KEYS = 100_000


def latest_by(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], cols: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the values of ``cols`` from the row with the largest ``order``."""
    order_struct = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order])
    picked = F.max_by(F.struct(*[F.col(c) for c in cols]), order_struct).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in cols])


def hot_keys(df: DataFrame, keys: Sequence[str], threshold: int = HOT_KEY_ROWS) -> DataFrame:
    """Keys holding more than ``threshold`` rows (partial-aggregated count)."""
    return df.groupBy(*keys).count().filter(F.col("count") > threshold).select(*keys)


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    salt_cols: Sequence[str] | None = None,
    threshold: int = HOT_KEY_ROWS,
    buckets: int = SALT_BUCKETS,
) -> DataFrame:
    """Equi-join where the left side may have hot keys.

    Left rows of hot keys are spread over ``buckets`` salts (a deterministic
    hash of ``salt_cols``); right rows of hot keys are replicated once per
    salt.  Other keys keep salt 0, so only hot keys pay for replication.  The
    hot-key set (at most ``rows / threshold`` keys) is materialized and
    counted; it is broadcast only when it holds at most
    ``MAX_BROADCAST_KEYS`` keys, else it is joined by a shuffle.
    ``how`` must keep left rows whole: inner, left, left_semi or left_anti.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"skew_safe_join does not support how={how!r}")
    hot = materialize(hot_keys(left, keys, threshold).withColumn("_hot", F.lit(True)))
    if hot.count() <= MAX_BROADCAST_KEYS:
        hot = F.broadcast(hot)
    salt_src = [F.col(c) for c in (salt_cols or left.columns)]
    left_s = (
        left.join(hot, list(keys), "left")
        .withColumn("_salt", F.when(F.col("_hot"), F.pmod(F.xxhash64(*salt_src), F.lit(buckets))).otherwise(F.lit(0)))
        .drop("_hot")
    )
    right_s = (
        right.join(hot, list(keys), "left")
        .withColumn(
            "_salt",
            F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))),
        )
        .drop("_hot")
    )
    return left_s.join(right_s, [*keys, "_salt"], how).drop("_salt")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the session's checkpoint folder and read it back.

    Cuts the lineage and keeps column pruning for the readers that follow.

    Used where one intermediate feeds two branches and recomputing it would
    either repeat Python work or give the branches different partitionings.
    """
    path = f"{new_run_dir(df.sparkSession, 'intermediate')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_texts(df: DataFrame) -> DataFrame:
    """:func:`materialize` for steps that hand texts or files to Python, whose rows are large."""
    with small_batches(df.sparkSession):
        return materialize(df)


_COUNTER_PREFIX = "_c_"


def running_counts(
    df: DataFrame,
    group: str | None,
    order: Sequence[str],
    counters: dict[str, Column],
) -> DataFrame:
    """Add, per row, how many rows of its ``group`` up to and including it
    (in ``order``, which must be unique within a group) satisfy each counter
    condition.

    Plan: a range-partitioned sort on (group, order); each partition computes
    local cumulative sums in one Arrow pass and emits its per-group totals;
    the totals (at most partitions + groups rows) become offsets that are
    broadcast back.  No window ever spans a whole group, so a group holding a
    third of the rows still spreads over many tasks.
    """
    gcol = group or "_all"
    base = df if group else df.withColumn("_all", F.lit(0))
    names = list(counters)
    flags = [F.coalesce(cond.cast("long"), F.lit(0)).alias(_COUNTER_PREFIX + n) for n, cond in counters.items()]
    staged = base.select("*", *flags).orderBy(gcol, *order)

    out_fields = list(staged.schema.fields) + [
        T.StructField("_part", T.IntegerType()),
        T.StructField("_is_total", T.BooleanType()),
    ]
    out_schema = T.StructType(out_fields)
    counter_cols = [_COUNTER_PREFIX + n for n in names]
    all_cols = [f.name for f in staged.schema.fields]

    def local_sums(batches):
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        carry: dict = {}
        last_rows: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            cums = pdf.groupby(gcol, sort=False)[counter_cols].cumsum()
            for name in counter_cols:
                offsets = pdf[gcol].map(lambda g, n=name: carry.get((g, n), 0))
                pdf[name] = cums[name].to_numpy() + offsets.to_numpy()
            tail = pdf.groupby(gcol, sort=False).tail(1)
            for _, row in tail.iterrows():
                for name in counter_cols:
                    carry[(row[gcol], name)] = int(row[name])
                last_rows[row[gcol]] = row
            pdf["_part"] = part
            pdf["_is_total"] = False
            yield pdf[all_cols + ["_part", "_is_total"]]
        if last_rows:
            totals = pd.DataFrame([r for r in last_rows.values()])[all_cols]
            totals["_part"] = part
            totals["_is_total"] = True
            yield totals

    local = materialize(staged.mapInPandas(local_sums, out_schema))
    totals = local.filter("_is_total").select(gcol, "_part", *counter_cols)
    from pyspark.sql import Window

    win = Window.partitionBy(gcol).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        gcol, "_part", *[F.coalesce(F.sum(c).over(win), F.lit(0)).alias("_off" + c) for c in counter_cols]
    )
    rows = local.filter(~F.col("_is_total")).drop("_is_total")
    # offsets has one row per (partition, group present in it): bounded by
    # partitions + groups, so broadcasting it is safe.
    joined = rows.join(F.broadcast(offsets), [gcol, "_part"], "left")
    result = joined.select(
        *[c for c in df.columns],
        *[(F.col(_COUNTER_PREFIX + n) + F.coalesce(F.col("_off" + _COUNTER_PREFIX + n), F.lit(0))).alias(n) for n in names],
    )
    return result
