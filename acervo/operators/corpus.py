"""The complete corpus: metadata rows with their extracted text, and its reports.

The join key is derived on both sides: the plan's target without '.pdf'
(``colecao/ano/name``) and the payload's ``chave``.  Titles that clean to the
same name make one text serve many metadata rows, so the key is hot and the
join is salted for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.functions.text import nfkd_literal, year_text
from acervo.operators.common import latest_by, skew_safe_join

CORPUS_COLUMNS = [
    "row_id", "colecao", "ano", "titulo", "link", "descricao", "tags", "data_publicacao", "hora_publicacao",
    "chave", "ano_pdf", "caminho_completo", "texto", "tamanho_texto", "tem_erro", "metodo_extracao",
]
_RECORD = ("path", "texto", "tamanho_texto", "tem_erro", "metodo_extracao", "ano")


def last_write_wins(texts: DataFrame, columns: Sequence[str] = _RECORD) -> DataFrame:
    """One text per chave: ``columns`` of the record with the largest path (code-point order)."""
    return latest_by(texts, ["chave"], ["path"], list(columns))


def plan_key(plan: DataFrame) -> DataFrame:
    return plan.withColumn("chave", F.regexp_replace("target", "\\.pdf$", ""))


def claimed_files(plan: DataFrame, verdicts: DataFrame) -> DataFrame:
    """The triage verdicts of the files whose texts the corpus needs: one per key that a plan row has.

    Of several files with one key the largest path wins, as in
    ``last_write_wins``; choosing it here saves reading and moving the others' texts.
    """
    claimed = verdicts.join(plan_key(plan).select("chave").distinct(), "chave", "left_semi")
    return last_write_wins(claimed, [c for c in verdicts.columns if c != "chave"]).select(*verdicts.columns)


def attach_texts(plan: DataFrame, texts: DataFrame) -> DataFrame:
    """Every plan row, with the text of its key (the one of the largest path) or nulls."""
    return attach_chosen(plan, last_write_wins(texts))


def attach_chosen(plan: DataFrame, texts: DataFrame) -> DataFrame:
    """Every plan row, with the text of its key or nulls; ``texts`` has each key once."""
    left = plan_key(plan).select(*CORPUS_COLUMNS[:10])
    right = texts.select(
        "chave", F.col("ano").alias("ano_pdf"), F.col("path").alias("caminho_completo"),
        "texto", "tamanho_texto", "tem_erro", "metodo_extracao",
    )
    return skew_safe_join(left, right, ["chave"], "left", salt_cols=["row_id"]).select(*CORPUS_COLUMNS)


def attach_marks(plan: DataFrame, texts: DataFrame, *marks: str) -> DataFrame:
    """Every plan row with ``marks`` (small columns of ``texts``) and the path of its text.

    For reports that need no text: none is read, sorted or shuffled.
    """
    left = plan_key(plan).select("row_id", "colecao", "ano", "chave")
    right = last_write_wins(texts, ["path", *marks]).withColumnRenamed("path", "caminho_completo")
    return skew_safe_join(left, right, ["chave"], "left", salt_cols=["row_id"])


def match_rate(corpus: DataFrame) -> DataFrame:
    return corpus.groupBy("colecao").agg(F.count("*").alias("rows"), F.count("caminho_completo").alias("matched"))


def unmatched_texts(texts: DataFrame, plan: DataFrame) -> DataFrame:
    keys = plan_key(plan).select("chave").distinct()
    return texts.join(keys, "chave", "left_anti").select("path", "chave", "tem_erro", "metodo_extracao")


def coverage(corpus: DataFrame) -> DataFrame:
    agg = corpus.agg(F.count("*").alias("total"), F.count_if(F.col("tem_erro") == F.lit(False)).alias("ok"))
    pct = F.when(F.col("total") > 0, F.round(F.lit(100.0) * F.col("ok") / F.col("total"), 1))
    return agg.select("total", "ok", pct.cast("double").alias("pct"))


def method_counts(corpus: DataFrame) -> DataFrame:
    return corpus.filter(F.col("tem_erro") == F.lit(False)).groupBy("metodo_extracao").agg(F.count("*").alias("rows"))


def rows_per_year(corpus: DataFrame) -> DataFrame:
    return corpus.groupBy("colecao", "ano").agg(
        F.count("*").alias("rows"), F.count_if(F.coalesce("tamanho_texto", F.lit(0)) > 0).alias("with_text")
    )


def rows_with_text(corpus: DataFrame) -> DataFrame:
    with_text = corpus.filter(F.coalesce("tamanho_texto", F.lit(0)) > 0)
    return with_text.agg(F.count("*").alias("rows"), F.count_distinct("caminho_completo").alias("distinct_texts"))


def search(plan: DataFrame, texts: DataFrame, term: str = "ção") -> DataFrame:
    """Plan rows whose text matches ``term`` (a Java regular expression), ignoring case.

    The term is NFKD-normalized like the texts; matching uses Unicode case
    folding.  ``hits`` counts non-overlapping matches.  Each text is searched
    once, however many rows share it, and only its count moves on.
    """
    pattern = "(?iu)" + nfkd_literal(term)
    counted = texts.select("chave", "path", F.regexp_count(F.col("texto"), F.lit(pattern)).cast("long").alias("hits"))
    return attach_marks(plan, counted, "hits").filter(F.col("hits") > 0).select("row_id", "chave", "hits")


def year_in_range(ano_col, lo: str, hi: str):
    y = year_text(ano_col)
    return y.rlike(r"^[0-9]{4}\z") & (y >= F.lit(lo)) & (y <= F.lit(hi))


def completeness(ledger: DataFrame, corpus: DataFrame) -> DataFrame:
    with_text = corpus.select("row_id", (F.col("tem_erro") == F.lit(False)).alias("_text"))
    rows = ledger.join(with_text, "row_id", "left")
    downloaded = (F.col("outcome") == "sucesso") | (F.col("action") == "skip_existing")
    return rows.groupBy("colecao", "ano_dir").agg(
        F.count("*").alias("listed"),
        F.count("download_url").alias("with_link"),
        F.count_if(downloaded).alias("downloaded"),
        F.count_if(F.col("has_file")).alias("with_file"),
        F.count_if(F.coalesce("_text", F.lit(False))).alias("with_text"),
    )
