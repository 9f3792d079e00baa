"""The ordered text-extraction cascade and the text records it produces.

A *strategy* yields per-page output ``(path, pages, alt_pages, erro)``
for a payload.  Strategies are walked in ``ordem`` and the walk stops at
the first hit, so a later (more expensive) method never runs for a file
already read.  A strategy that raised, has no output, or yields only blank
pages is a miss, never a failed run.

``recorded_strategies`` builds strategies from landed per-method outputs
(``strategy_outputs``); a decoder or OCR plug-in is any function with the
same DataFrame-in, DataFrame-out shape, run only on the paths still
lacking a text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.functions.text import (
    TEXT_MAX_CHARS,
    collapse_space,
    join_pages,
    nfkd,
    replace_short_pages,
    truncate_text,
)
from acervo.operators.common import latest_by, materialize

ALL_FAILED = "ERROR_ALL_METHODS_FAILED: Nenhuma biblioteca conseguiu extrair texto."
INVALID_PREFIX = "ERROR_INVALID_PDF: "
# The method whose short pages are retried with its alternate layout output.
ALT_LAYOUT_METHOD = "pdfplumber"

TEXT_COLUMNS = ["path", "chave", "colecao", "ano", "nome", "texto", "tamanho_texto", "tem_erro", "metodo_extracao"]


@dataclass(frozen=True)
class Strategy:
    """One cascade method.

    ``outputs`` holds landed per-page output ``(path, metodo, pages,
    alt_pages, erro)`` of a method that already ran, one row per path and
    method; rows of other methods are ignored, so several strategies can
    share one table.  ``extract`` is a plug-in that computes ``(path, pages,
    alt_pages, erro)`` for the paths it is given (a decoder or OCR job).
    """

    metodo: str
    ordem: int
    outputs: DataFrame | None = None
    extract: Callable[[DataFrame], DataFrame] | None = None


def recorded_strategies(outputs: DataFrame, order: DataFrame) -> list[Strategy]:
    """Enabled strategies in cascade order, each reading its landed per-page output.

    ``order`` is the fixed method table (one row per method), so reading it
    on the driver is bounded.  A method's output for a path is its newest
    run (``ran_at``).  The newest run is picked in one aggregate over the
    outputs of every enabled method, which all strategies share; the
    cascade keeps only each strategy's own method from it.
    """
    methods = order.filter(F.col("habilitado")).orderBy("ordem").select("metodo", "ordem").collect()
    enabled = outputs.filter(F.col("metodo").isin([r["metodo"] for r in methods]))
    latest = latest_by(
        enabled, ["path", "metodo"], ["ran_at", F.xxhash64("erro", "pages", "alt_pages")], ["pages", "alt_pages", "erro"]
    )
    return [Strategy(r["metodo"], int(r["ordem"]), outputs=latest) for r in methods]


def file_decoder(files: DataFrame, decode: Callable[[bytes], list[str | None]]) -> Callable[[DataFrame], DataFrame]:
    """A plug-in for ``Strategy(extract=...)`` from a function that reads one file.

    ``decode`` gets the bytes of a payload of ``files`` (path, content) and
    returns its text per page.  An exception is recorded as the file's error, so
    the next method is tried and the run goes on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One file at a time, so that a task holds the pages of one file.
            for path, content in zip(batch.column(0), batch.column(1)):
                pages, error = None, None
                try:
                    pages = list(decode(content.as_py()))
                except Exception as e:
                    error = f"{type(e).__name__}: {e}"
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.as_py()], pa.string()), pa.array([pages], pa.list_(pa.string())),
                     pa.array([None], pa.list_(pa.string())), pa.array([error], pa.string())],
                    names=["path", "pages", "alt_pages", "erro"],
                )

    def extract(remaining: DataFrame) -> DataFrame:
        wanted = files.select("path", "content").join(remaining.select("path"), "path", "left_semi")
        return wanted.mapInArrow(run, "path string, pages array<string>, alt_pages array<string>, erro string")

    return extract


def _cap(c, max_pages: int | None):
    return F.slice(c, 1, max_pages) if max_pages else c


def _evaluate(tried: DataFrame, max_pages: int | None) -> DataFrame:
    """Classify one (path, method) output as hit / raised / absent / empty, with its joined text."""
    pages, alt = _cap(F.col("pages"), max_pages), _cap(F.col("alt_pages"), max_pages)
    retried = F.when(F.col("metodo") == ALT_LAYOUT_METHOD, replace_short_pages(pages, alt)).otherwise(pages)
    text = F.when(F.col("erro").isNull() & F.col("pages").isNotNull(), join_pages(retried))
    tried = tried.withColumn("_text", text)
    resultado = (
        F.when(F.col("_present").isNull(), F.lit("absent"))
        .when(F.col("erro").isNotNull(), F.lit("raised"))
        .when(F.col("_text").isNull(), F.lit("empty"))
        .otherwise(F.lit("hit"))
    )
    return tried.withColumn("resultado", resultado)


def _recorded_pass(remaining: DataFrame, group: list[Strategy], max_pages: int | None):
    """Walk consecutive recorded methods for every remaining path in one pass.

    Each path expands to one row per method of the group (at most the number
    of methods), the landed outputs are joined on (path, metodo), and the
    first hit in ``ordem`` wins.  Rows of methods after the hit are not
    kept: the walk stops at the first success.
    """
    methods = F.array(*[F.struct(F.lit(s.metodo).alias("metodo"), F.lit(s.ordem).alias("ordem")) for s in group])
    # Strategies sharing one outputs table read it once, filtered to their methods.
    shared: dict[int, tuple[DataFrame, list[str]]] = {}
    for s in group:
        shared.setdefault(id(s.outputs), (s.outputs, []))[1].append(s.metodo)
    parts = [
        df.filter(F.col("metodo").isin(names)).select("path", "metodo", "pages", "alt_pages", "erro")
        for df, names in shared.values()
    ]
    outputs = parts[0]
    for part in parts[1:]:
        outputs = outputs.unionByName(part)
    expanded = remaining.select("path", F.explode(methods).alias("_m")).select("path", "_m.metodo", "_m.ordem")
    tried = _evaluate(expanded.join(outputs.withColumn("_present", F.lit(True)), ["path", "metodo"], "left"), max_pages)
    # A path has at most one row per method, so this window is small.
    from pyspark.sql import Window

    first_hit = F.min(F.when(F.col("resultado") == "hit", F.col("ordem"))).over(Window.partitionBy("path"))
    walked = tried.withColumn("_first", first_hit).filter(F.col("_first").isNull() | (F.col("ordem") <= F.col("_first")))
    return walked


def run_cascade(valid: DataFrame, strategies: list[Strategy], max_pages: int | None = None):
    """Run ``strategies`` over ``valid`` payload paths.

    Returns ``(winners, attempts)``: ``winners`` has one row per valid path
    with the winning ``metodo`` and its joined page text (both null when all
    methods missed); ``attempts`` has one row per (path, method) walked, with
    ``resultado`` in hit / raised / absent / empty.

    Consecutive recorded methods are evaluated in one pass; a plug-in
    extractor runs as its own stage, only on the paths every earlier method
    missed, with the remaining set materialized before it.
    """
    remaining = valid.select("path")
    walked_parts = []
    i = 0
    while i < len(strategies):
        if strategies[i].outputs is not None:
            j = i
            while j < len(strategies) and strategies[j].outputs is not None:
                j += 1
            walked = _recorded_pass(remaining, strategies[i:j], max_pages)
            i = j
        else:
            s = strategies[i]
            # Saved, since later methods, the texts and the attempt log all read it.
            out = materialize(s.extract(materialize(remaining)).select("path", "pages", "alt_pages", "erro"))
            tried = remaining.join(out.withColumn("_present", F.lit(True)), "path", "left")
            walked = _evaluate(tried.withColumn("metodo", F.lit(s.metodo)).withColumn("ordem", F.lit(s.ordem)), max_pages)
            i += 1
        walked = walked.select("path", "metodo", F.col("ordem").cast("int").alias("ordem"), "resultado", "erro", "_text")
        walked_parts.append(walked)
        hit_paths = walked.filter(F.col("resultado") == "hit").select("path")
        if i < len(strategies):
            remaining = remaining.join(hit_paths, "path", "left_anti")
    if walked_parts:
        walked = walked_parts[0]
        for w in walked_parts[1:]:
            walked = walked.unionByName(w)
    else:
        walked = valid.sparkSession.createDataFrame(
            [], "path string, metodo string, ordem int, resultado string, erro string, _text string"
        )
    attempts = walked.select("path", "metodo", "ordem", "resultado",
                             F.when(F.col("resultado") == "raised", F.col("erro")).alias("erro"))
    hits = walked.filter(F.col("resultado") == "hit").select("path", "metodo", F.col("_text").alias("joined"))
    winners = valid.select("path").join(hits, "path", "left")
    return winners, attempts


def text_records(triaged: DataFrame, winners: DataFrame, max_chars: int = TEXT_MAX_CHARS) -> DataFrame:
    """One cleaned text record per scanned payload.

    Keeps two internal columns for reports: ``joined`` (the winning text
    before cleaning) and ``full_chars`` (cleaned length before the cut).
    """
    rec = triaged.join(winners, "path", "left")
    invalid = ~F.col("valido")
    hit = F.col("valido") & F.col("metodo").isNotNull()
    normalized = collapse_space(nfkd(F.when(hit, F.col("joined"))))
    rec = rec.withColumn("_norm", normalized)
    texto = (
        F.when(invalid, F.concat(F.lit(INVALID_PREFIX), F.col("motivo")))
        .when(~hit, F.lit(ALL_FAILED))
        .otherwise(truncate_text(F.col("_norm"), max_chars))
    )
    metodo = (
        F.when(invalid, F.lit("ERROR_INVALID_PDF"))
        .when(~hit, F.lit("ERROR_ALL_METHODS_FAILED"))
        .otherwise(F.substring_index(F.concat(F.lit("SUCCESS_"), F.upper("metodo"), F.lit(":")), ":", 1))
    )
    rec = rec.withColumn("texto", texto).withColumn("metodo_extracao", metodo)
    tem_erro = F.col("texto").startswith("ERROR_")
    return rec.select(
        *TEXT_COLUMNS[:5], "texto",
        F.when(tem_erro, F.lit(0)).otherwise(F.length("texto")).cast("int").alias("tamanho_texto"),
        tem_erro.alias("tem_erro"),
        "metodo_extracao",
        F.when(hit, F.col("joined")).alias("joined"),
        F.when(hit, F.length("_norm")).cast("long").alias("full_chars"),
        "length", "page_markers",
    )


def extract_texts(triaged: DataFrame, strategies: list[Strategy], max_pages: int | None = None,
                  max_chars: int = TEXT_MAX_CHARS) -> DataFrame:
    """Triage verdicts → cascade over the valid payloads → cleaned text records."""
    winners, _ = run_cascade(triaged.filter(F.col("valido")), strategies, max_pages)
    return text_records(triaged, winners, max_chars)


def attempt_log(triaged: DataFrame, strategies: list[Strategy]) -> DataFrame:
    _, attempts = run_cascade(triaged.filter(F.col("valido")), strategies)
    return attempts


def ocr_backlog(texts: DataFrame, outputs: DataFrame, ocr_method: str = "ocr") -> DataFrame:
    ocr_ok = (
        outputs.filter((F.col("metodo") == ocr_method) & F.col("erro").isNull() & F.col("pages").isNotNull())
        .select("path").distinct().withColumn("ocr_output", F.lit(True))
    )
    failed = texts.filter(F.col("metodo_extracao") == "ERROR_ALL_METHODS_FAILED")
    return failed.join(ocr_ok, "path", "left").select(
        "path", "chave", "length", "page_markers", F.coalesce("ocr_output", F.lit(False)).alias("ocr_output")
    )
