"""Shared building blocks against plain Spark equivalents on small built inputs."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from acervo.operators import common
from acervo.operators.common import materialize_texts


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def sides(spark):
    # Key 'hot' holds most left rows; 'warm' sits just over the test threshold; null keys and
    # keys missing on one side are included.
    left = spark.createDataFrame(
        [(i, "hot") for i in range(60)] + [(100 + i, "warm") for i in range(6)]
        + [(200, "cold"), (201, None), (202, "left_only")],
        "row_id long, k string",
    )
    right = spark.createDataFrame([("hot", 1), ("warm", 2), ("cold", 3), (None, 4), ("right_only", 5)],
                                  "k string, v long")
    return left, right


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("max_broadcast", [common.MAX_BROADCAST_KEYS, 0])
def test_skew_safe_join_equals_plain_join(spark, sides, how, max_broadcast, monkeypatch):
    monkeypatch.setattr(common, "MAX_BROADCAST_KEYS", max_broadcast)
    left, right = sides
    got = common.skew_safe_join(left, right, ["k"], how, salt_cols=["row_id"], threshold=5, buckets=4)
    want = left.join(right, ["k"], how)
    assert got.columns == want.columns
    assert rows(got) == rows(want)


def test_hot_rows_spread_over_salts(spark, sides):
    left, _ = sides
    hot = common.hot_keys(left, ["k"], threshold=5)
    assert {r["k"] for r in hot.collect()} == {"hot", "warm"}
    salts = left.filter(F.col("k") == "hot").select(F.pmod(F.xxhash64("row_id"), F.lit(4)).alias("s")).distinct()
    assert salts.count() > 1


def test_latest_by_picks_largest_order(spark):
    df = spark.createDataFrame(
        [("a", 1, 10, "x"), ("a", 2, 5, "y"), ("a", 2, 7, "z"), ("b", None, 1, "w"), ("b", 0, 2, None)],
        "k string, t int, id int, v string",
    )
    got = {(r["k"], r["v"]) for r in common.latest_by(df, ["k"], ["t", "id"], ["v"]).collect()}
    assert got == {("a", "z"), ("b", None)}


@pytest.mark.parametrize("group", ["g", None])
def test_running_counts_equal_a_window(spark, group):
    from pyspark.sql import Window

    # Group 'big' spans many range partitions; flags include nulls.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 == 0, F.lit("small")).otherwise(F.lit("big")).alias("g"),
        F.col("id").alias("o"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(F.col("id") % 3 == 0).alias("flag"),
    ).repartition(6)
    got = common.running_counts(df, group, ["o"], {"n": F.lit(True), "hits": F.col("flag")})
    w = (Window.partitionBy(group) if group else Window.partitionBy()).orderBy("o").rowsBetween(
        Window.unboundedPreceding, 0)
    want = df.select(
        "g", "o", "flag",
        F.count("*").over(w).alias("n"),
        F.sum(F.coalesce(F.col("flag").cast("long"), F.lit(0))).over(w).alias("hits"),
    )
    assert rows(got.select("g", "o", "flag", "n", "hits")) == rows(want)


def _batch_sizes(df):
    """Each row with the number of rows that Python got together with it."""
    import pyarrow as pa

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(batch)] * len(batch), pa.int32())], names=["path", "n"])

    return df.select("path").coalesce(1).mapInArrow(sizes, "path string, n int")


def test_texts_reach_python_in_small_batches_whatever_the_session_says(spark):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    try:
        for value, most in (("10000", 256), ("0", 256), ("100", 100)):
            spark.conf.set(key, value)
            rows = materialize_texts(_batch_sizes(spark.range(1000, numPartitions=1).selectExpr("string(id) path"))).collect()
            assert len(rows) == 1000 and max(r.n for r in rows) == most and spark.conf.get(key) == value
    finally:
        spark.conf.set(key, before)
