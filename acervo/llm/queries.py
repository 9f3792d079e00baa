"""The operators applied to a folder of tables, each with its production parameters."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.llm import (
    conversation_repair,
    main_text,
    minhash_dedup,
    piece_nbest,
    private_data,
    quality_rules,
    source_mix,
    substring_dedup,
    token_alignment,
    token_files,
    toxicity,
    url_filter,
    vector_dedup,
)
from acervo.llm.common import saved, table
from acervo.session import new_run_dir

#: Words of a passage that may not occur twice.
PASSAGE_WORDS = 35
#: What the crawl takes and leaves, by host and path.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by rule or by the character models."""
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, URL_RULES).drop("url")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages that occur elsewhere are removed."""
    docs = table(spark, tables_dir, "documents")
    out = substring_dedup.remove_repeats(docs, size=PASSAGE_WORDS)
    return out.select("doc_id", "n_words", "n_removed", "kept_sha256")


def token_file_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of each document in freshly written token files."""
    path = f"{new_run_dir(spark, 'tokens')}/tokens"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(table(spark, tables_dir, "documents"), path, tokenizer)
    rows = token_files.read_tokens(spark, path)
    return token_files.with_checksums(rows.select("doc_id", "start", "n_tokens", "tokens"))


def source_mix_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return source_mix.mix_plan(table(spark, tables_dir, "documents"))


def quality_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measurements, failure bits and verdict of each document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    entries = quality_rules.ledger(docs)
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base")).alias("base_failed"), quality_rules.passes("v1").alias("kept"), "failed",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their word pairs."""
    docs = table(spark, tables_dir, "documents")
    return minhash_dedup.near_duplicates(docs, size=2, threshold=80)


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings of one label that point in nearly the same direction."""
    return vector_dedup.near_vectors(table(spark, tables_dir, "embeddings"), threshold=0.93)


def piece_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pieces of each document, the scores of its three best segmentations, and whether decoding restores it."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    rows = piece_nbest.decoded(piece_nbest.segment(docs, model, n_best=3), model)
    same = F.coalesce(F.col("text"), F.lit("")) == F.col("decoded")
    return rows.select("doc_id", F.size("pieces").alias("n_pieces"), F.col("nbest.score").alias("scores"), same.alias("restored"))


def private_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data of each document: counts by kind and places."""
    found = private_data.find(table(spark, tables_dir, "documents"))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in private_data.FORMS]
    base = F.sha2(private_data.as_text(F.col("base")), 256).alias("base_sha256")
    return found.select("doc_id", *counts, base, private_data.as_text(F.concat("base", "learned")).alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of each page."""
    return main_text.extract(table(spark, tables_dir, "pages").select("page_id", "url", "html"))


def token_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer fit together in each document."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return token_alignment.align(table(spark, tables_dir, "documents"), *files)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, learnt from three in four of the labelled documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    restorer = toxicity.Restorer(toxicity.log_probabilities(toxicity.character_counts(docs)))
    labels = table(spark, tables_dir, "labels").filter(~toxicity.held_out())
    scores = toxicity.score(docs, restorer, toxicity.fit(docs, labels, restorer))
    return scores.select("doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def repaired_digests(numbered: DataFrame) -> DataFrame:
    """Faults and audit of each numbered conversation, with a digest of its repaired turns."""
    audits = saved(conversation_repair.audit(numbered), "audits")
    turns = conversation_repair.repaired(numbered, audits)
    return audits.drop("turns").join(_digests(turns), "conversation", "left").withColumnRenamed("conversation", "conv_id")


def _digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of the lines ``role:text`` of every conversation, read one after another."""
    lines = turns.select("conversation", "position", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conversation").sortWithinPartitions("conversation", "position")

    def run(batches):
        names, digests, own, before = [], [], None, None

        def rows():
            return pa.RecordBatch.from_arrays([pa.array(names, kind), pa.array(digests, pa.string())], names=["conversation", "repaired_sha256"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                if own is None or conversation != before:
                    if own is not None:
                        names.append(before)
                        digests.append(own.hexdigest())
                    own, before = hashlib.sha256(line.encode()), conversation
                else:
                    own.update(b"\n" + line.encode())
            yield rows()
            names, digests = [], []
        if own is not None:
            names, digests = [before], [own.hexdigest()]
            yield rows()

    kind = turns.schema["conversation"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conversation {kind}, repaired_sha256 string")
