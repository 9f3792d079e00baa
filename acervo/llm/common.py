"""Saved intermediates, row keys and white space shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.session import new_run_dir

#: A word is a run of characters other than space, tab and the line controls.
WORD = r"[^\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str, rows_per_file: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Cuts the lineage, survives lost executors and keeps column pruning for the
    readers that follow.  Readers hold thousands of rows of a file at once, so
    rows of some MB need a small ``rows_per_file``.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    writer = df.write.option("maxRecordsPerFile", rows_per_file) if rows_per_file else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def row_key(*cols: str | Column) -> Column:
    """A 64-bit key of a row's content: repeated rows share it, nulls are allowed."""
    return F.xxhash64(*cols)
