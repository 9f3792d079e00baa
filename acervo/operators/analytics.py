"""Reports over the extracted texts: totals, progress, lengths, terms and duplicates."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from acervo.functions.text import PY_SPACE_CHARS, TRUNCATION_MARK
from acervo.operators.common import running_counts


def extraction_totals(texts: DataFrame) -> DataFrame:
    return texts.groupBy("tem_erro", "metodo_extracao").agg(F.count("*").alias("files"))


def extraction_progress(texts: DataFrame, every: int = 10) -> DataFrame:
    m = F.col("metodo_extracao")
    counted = running_counts(
        texts.select("path", "metodo_extracao"), None, ["path"],
        {"n": F.lit(True), "sucessos": m.startswith("SUCCESS_"), "erros": m.startswith("ERROR_")},
    )
    return counted.filter(F.col("n") % every == 0).select("n", "sucessos", "erros")


def method_win_rates(texts: DataFrame) -> DataFrame:
    per = texts.groupBy("ano", "metodo_extracao").agg(
        F.count("*").alias("docs"), F.avg("tamanho_texto").alias("avg_chars")
    )
    # ``per`` has one row per (year, method): small, so the window is cheap.
    total = F.sum("docs").over(Window.partitionBy("ano"))
    return per.select("ano", "metodo_extracao", "docs", (F.col("docs") / total).alias("share"), "avg_chars")


def truncated_texts(texts: DataFrame, max_chars: int = 50000) -> DataFrame:
    return texts.filter(
        F.col("texto").endswith(TRUNCATION_MARK) & (F.col("tamanho_texto") == max_chars + len(TRUNCATION_MARK))
    ).select("path", "full_chars")


def _top_k(df: DataFrame, group: str, order, k: int) -> DataFrame:
    """``row_number() <= k`` per group; Spark plans a partial group limit before the shuffle."""
    return df.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order))).filter(
        F.col("rank") <= k
    ).withColumn("rank", F.col("rank").cast("int"))


def longest_texts(texts: DataFrame, k: int = 5) -> DataFrame:
    ok = texts.filter(~F.col("tem_erro"))
    return _top_k(ok, "ano", [F.col("tamanho_texto").desc(), F.col("path")], k).select(
        "ano", "rank", "path", "tamanho_texto"
    )


def length_quantiles(texts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """docs (exact) and approximate p50/p90/p99 of text length per year folder.

    ``percentile_approx`` returns a value present in the group whose rank
    error is at most n/accuracy.
    """
    ok = texts.filter(~F.col("tem_erro"))
    q = F.percentile_approx("tamanho_texto", [0.5, 0.9, 0.99], accuracy)
    return ok.groupBy("ano").agg(F.count("*").alias("docs"), q.alias("_q")).select(
        "ano", "docs", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])]
    )


# Terms: maximal runs of letters, combining marks and decimal digits.
TERM_PATTERN = "[\\p{L}\\p{M}\\p{Nd}]+"


def top_terms(texts: DataFrame, k: int = 10) -> DataFrame:
    terms = F.array_distinct(
        F.filter(F.transform(F.regexp_extract_all("texto", F.lit(TERM_PATTERN), 0), lambda t: F.lower(t)),
                 lambda t: F.length(t) > 1)
    )
    doc_terms = texts.filter(~F.col("tem_erro")).select("ano", F.explode(terms).alias("term"))
    counts = doc_terms.groupBy("ano", "term").agg(F.count("*").alias("docs"))
    return _top_k(counts, "ano", [F.col("docs").desc(), F.col("term")], k).select("ano", "rank", "term", "docs")


def exact_duplicates(texts: DataFrame) -> DataFrame:
    """Groups of two or more files with identical cleaned text.

    The shuffle key is the SHA-256 of the text plus its length, so texts of
    up to 50,000 characters are not moved through the shuffle.
    """
    ok = texts.filter(~F.col("tem_erro")).select("path", F.sha2("texto", 256).alias("_h"), F.length("texto").alias("_n"))
    return (
        ok.groupBy("_h", "_n")
        .agg(F.min("path").alias("first_path"), F.count("*").alias("copies"), F.sort_array(F.collect_list("path")).alias("paths"))
        .filter(F.col("copies") >= 2)
        .select("first_path", "copies", "paths")
    )


@lru_cache(maxsize=1)
def _code_point_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per-code-point flags, built once per Python worker from unicodedata:
    does NFKD change the code point, and is it white space other than U+0020."""
    changes = np.zeros(sys.maxunicode + 1, dtype=bool)
    for cp in range(sys.maxunicode + 1):
        if not 0xD800 <= cp <= 0xDFFF:
            ch = chr(cp)
            changes[cp] = unicodedata.normalize("NFKD", ch) != ch
    odd = np.zeros(sys.maxunicode + 1, dtype=bool)
    odd[[ord(c) for c in PY_SPACE_CHARS if c != " "]] = True
    return changes, odd


_ANOMALY_COUNTS = T.StructType([
    T.StructField("nfkd_changes", T.LongType()),
    T.StructField("odd_spaces", T.LongType()),
    T.StructField("astral", T.LongType()),
    T.StructField("changed", T.BooleanType()),
])


@pandas_udf(_ANOMALY_COUNTS)
def anomaly_counts(texts: pd.Series) -> pd.DataFrame:
    """Per text: code points NFKD changes, odd white space, astral code points,
    and whether the whole text changes under NFKD (Arrow-batched, NumPy lookups)."""
    changes, odd = _code_point_tables()
    arr = pa.array(texts, type=pa.large_string(), from_pandas=True)
    changed = pc.not_equal(pc.utf8_normalize(arr, "NFKD"), arr).to_pandas()
    n_changes, n_odd, n_astral = [], [], []
    for t in texts:
        if t is None:
            n_changes.append(None)
            n_odd.append(None)
            n_astral.append(None)
            continue
        cps = np.frombuffer(t.encode("utf-32-le"), dtype=np.uint32)
        n_changes.append(int(changes[cps].sum()))
        n_odd.append(int(odd[cps].sum()))
        n_astral.append(int((cps > 0xFFFF).sum()))
    return pd.DataFrame({"nfkd_changes": n_changes, "odd_spaces": n_odd, "astral": n_astral, "changed": changed})


def unicode_anomalies(texts: DataFrame) -> DataFrame:
    """Successful texts whose winning joined text (before cleaning) changes
    under NFKD or holds white space other than U+0020.

    A text can change under NFKD with no single changing code point
    (combining marks reordered), hence the whole-text comparison.
    """
    raw = F.col("joined")
    rows = texts.filter(F.col("metodo_extracao").startswith("SUCCESS_") & raw.isNotNull()).select(
        "path", anomaly_counts(raw).alias("_a")
    )
    return rows.filter(F.col("_a.changed") | (F.col("_a.odd_spaces") > 0)).select(
        "path", "_a.nfkd_changes", "_a.odd_spaces", "_a.astral"
    )
