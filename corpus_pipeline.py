"""Prepare a document corpus for training: filter, deduplicate, mask, mix, segment.

Each stage takes (spark, docs, sf_dir), works on all that the stage before it
kept and returns a DataFrame; between stages the documents are written as
Parquet and read again, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acervo.llm import minhash_dedup, piece_nbest, private_data, quality_rules, source_mix
from acervo.llm.common import saved, table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return quality_rules.ledger(docs, prefix="_q_").filter(quality_rules.passes("v1", "_q_failed")).select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    The one with the smallest id stays, those without an id come last; of
    repeated rows, one.  Documents that share an id but no text are not repeats.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    rows = docs.withColumn("_row", row)
    groups = minhash_dedup.near_duplicates(rows, id_col="_row", size=5, threshold=80).filter("kept")
    groups = saved(groups.select("_row").distinct(), "kept")
    # Few rows are repeated, so these windows stay small.
    one = Window.partitionBy("_row").orderBy(F.xxhash64("text"))
    kept = rows.join(groups.hint("merge"), "_row", "left_semi")
    return kept.withColumn("_n", F.row_number().over(one)).filter("_n = 1").select(*docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return private_data.masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents taken as often as their source's target weight asks for."""
    return source_mix.mixed(docs)


def pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Document ids, sources and piece ids, with the three best segmentations of each text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return piece_nbest.segment(docs.select("doc_id", "source", "text"), model, n_best=3).drop("text")


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", mix_sources),
    ("pieces", pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
