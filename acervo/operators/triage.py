"""Payload triage: derive collection, year and name from a payload path and
split valid PDFs from invalid ones.

Only paths ending in lower-case '.pdf' are scanned.  Path parsing needs no
payload bytes, so listing-only reports select ``path`` alone and the
Parquet scan never reads ``content``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Reasons the integrity check gives, in the order they are tested.
TOO_SMALL = "Arquivo não existe ou é muito pequeno"
NOT_PDF = "Arquivo não é um PDF válido"
NO_ROOT = "Arquivo corrompido (sem objeto /Root)"
MIN_BYTES = 100


def scanned(files: DataFrame) -> DataFrame:
    """Scanned payloads with ``colecao``, ``ano``, ``nome`` and ``chave`` from the path."""
    p = F.col("path")
    parts = F.split(p, "/")
    name = F.element_at(parts, -1)
    return (
        files.filter(p.endswith(".pdf"))
        .withColumn("ano", F.element_at(parts, -2))
        .withColumn("colecao", F.element_at(parts, -3))
        .withColumn("nome", F.regexp_replace(name, "\\.[^.]*$", ""))
        .withColumn("chave", F.concat_ws("/", "colecao", "ano", "nome"))
    )


def triage(files: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Integrity verdict and page-marker count per scanned payload.

    Bytes are read as ISO-8859-1 text so each byte is one character; the
    header and trailer tests and the marker count then run as JVM string
    functions.  ``page_markers`` counts '/Type /Page' not followed by 's';
    zero means unknown (markers hidden in compressed streams), not invalid.
    """
    s = scanned(files)
    raw = F.decode(F.col("content"), "ISO-8859-1")
    motivo = (
        F.when(F.col("length") < min_bytes, F.lit(TOO_SMALL))
        .when(~raw.startswith("%PDF-"), F.lit(NOT_PDF))
        .when(~raw.contains("/Root"), F.lit(NO_ROOT))
    )
    markers = F.regexp_count(raw, F.lit("/Type /Page(?!s)"))
    return s.select(
        "path", "chave", "colecao", "ano", "nome", "length",
        motivo.isNull().alias("valido"), motivo.alias("motivo"), markers.cast("long").alias("page_markers"),
    )


def files_per_year(files: DataFrame) -> DataFrame:
    """Files per (colecao, ano), per colecao (ano null) and in total (both null), from paths only."""
    return scanned(files.select("path")).rollup("colecao", "ano").agg(F.count("*").alias("files"))


def defect_classes(triaged: DataFrame) -> DataFrame:
    return triaged.groupBy("colecao", "ano", F.coalesce("motivo", F.lit("ok")).alias("motivo")).agg(
        F.count("*").alias("files"),
        F.sum("length").cast("long").alias("bytes"),
        F.count_if(F.col("page_markers") == 0).alias("no_markers"),
    )
