"""The whole chain, stage by stage, persisted in one run folder.

Stages: current metadata → download plan → download ledger → payload
triage → text extraction → corpus.  Each stage writes its table to a fresh
attempt folder under ``<run_dir>/<stage>/`` and then a ``_DONE`` marker
naming it.  A rerun with the same ``run_dir`` reads the tables of completed
stages and resumes with the first stage without a marker.  A failing stage
raises ``StageFailed``; later stages do not run and write nothing.  A stage
whose rows are all skipped (every file already landed) is a success.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from acervo.operators import acquisition as aq
from acervo.operators import cascade as ca
from acervo.operators import corpus as co
from acervo.operators import metadata as md
from acervo.operators import triage as tr
from acervo.session import path_exists, read_text, write_text
from acervo.sources.tables import read_table

STAGES = ["current_metadata", "download_plan", "download_ledger", "payload_triage", "text_extraction", "corpus_build"]
RESULT_COLUMNS = ["row_id", "colecao", "ano", "titulo", "chave", "caminho_completo", "texto", "tamanho_texto",
                  "tem_erro", "metodo_extracao"]


class StageFailed(RuntimeError):
    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage, self.cause = stage, cause


def default_builders(spark: SparkSession, tables_dir: str) -> dict[str, Callable[[dict], DataFrame]]:
    def t(name):
        return read_table(spark, tables_dir, name)

    return {
        "current_metadata": lambda done: md.current_metadata(t("resolution_meta")),
        "download_plan": lambda done: aq.plan_rows(done["current_metadata"], t("pdf_files")),
        "download_ledger": lambda done: aq.ledger_rows(done["download_plan"], t("fetch_responses")),
        "payload_triage": lambda done: tr.triage(t("pdf_files")),
        "text_extraction": lambda done: ca.extract_texts(
            done["payload_triage"], ca.recorded_strategies(t("strategy_outputs"), t("strategy_order"))
        ).select(*ca.TEXT_COLUMNS),
        "corpus_build": lambda done: co.attach_texts(done["download_plan"], done["text_extraction"]),
    }


def _extras(stage: str, df: DataFrame, log_dir: str) -> None:
    if stage == "download_ledger":
        errors = aq.error_log(df)
        if errors.limit(1).count() > 0:
            errors.select("titulo", "link", "erro").write.option("header", "true").option("escape", '"').csv(
                log_dir
            )


def full_run(spark: SparkSession, tables_dir: str, run_dir: str,
             builders: dict[str, Callable[[dict], DataFrame]] | None = None) -> DataFrame:
    """Run (or resume) every stage in ``run_dir`` and return the corpus rows."""
    build = {**default_builders(spark, tables_dir), **(builders or {})}
    done: dict[str, DataFrame] = {}
    for stage in STAGES:
        stage_dir = f"{run_dir.rstrip('/')}/{stage}"
        marker = f"{stage_dir}/_DONE"
        if path_exists(spark, marker):
            done[stage] = spark.read.parquet(read_text(spark, marker))
            continue
        try:
            df = build[stage](done)
            attempt_id = uuid.uuid4().hex[:8]
            attempt = f"{stage_dir}/attempt-{attempt_id}"
            if stage == "corpus_build":
                writer = df.hint("rebalance", "ano").write.partitionBy("ano")
            else:
                writer = df.write
            writer.parquet(attempt)
            written = spark.read.schema(df.schema).parquet(attempt).select(*df.columns)
            # Each attempt has its own log, so one that stopped never blocks the next.
            _extras(stage, written, f"{stage_dir}/error_log-{attempt_id}")
        except Exception as exc:
            raise StageFailed(stage, exc) from exc
        write_text(spark, marker, attempt)
        done[stage] = written
    return done["corpus_build"].select(*RESULT_COLUMNS)


def stage_attempts(spark: SparkSession, run_dir: str, stage: str) -> list[str]:
    from acervo.session import list_names

    return [n for n in list_names(spark, f"{run_dir.rstrip('/')}/{stage}") if n.startswith("attempt-")]

