"""Download planning and the downloader's ledger.

The plan derives, per current metadata row, the download URL, the file name
and the target path ``<colecao>/<year folder>/<name>.pdf`` and decides which
rows are skipped before any transfer.  The ledger then joins the
downloader's responses and applies first-success-wins per target.

Targets are a hot key: a title repeated across many acts (an annex with a
generic title) cleans to one file name, so one target can hold a large share
of all rows.  Per-target logic is therefore an aggregate plus a salted join,
never a window partitioned by target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.functions.text import download_link, file_name, link_form, link_host, year_folder
from acervo.operators.common import latest_by, running_counts, skew_safe_join

PLAN_COLUMNS = ["row_id", "colecao", "seq", "ano_dir", "nome", "target", "download_url", "action"]
LEDGER_COLUMNS = ["row_id", "colecao", "target", "outcome", "erro", "size_kb"]

SUCCESS, ERROR, SKIPPED, PENDING = "sucesso", "erro", "pulado", "pendente"


def payload_target(path) -> F.Column:
    """The last three components of a payload path (``colecao/ano/name.pdf``).

    A plan target has exactly three components, so "the path ends with
    '/' + target" is equality with this suffix; the leading '/' is required.
    """
    return F.regexp_extract(path, "/([^/]+/[^/]+/[^/]+)$", 1)


def landed_targets(pdf_files: DataFrame) -> DataFrame:
    """Distinct target suffixes of the landed payloads (path only, bytes not read)."""
    return pdf_files.select(payload_target(F.col("path")).alias("target")).filter(F.col("target") != "").distinct()


def plan_rows(current: DataFrame, pdf_files: DataFrame | None, skip_existing: bool = True) -> DataFrame:
    """Download plan with the metadata columns kept (``titulo``, ``link``, ...) and ``has_file``.

    Without ``pdf_files`` no target counts as landed.
    """
    ano_dir = year_folder("ano")
    planned = current.select(
        "*",
        ano_dir.alias("ano_dir"),
        file_name(F.col("titulo")).alias("nome"),
        download_link(F.col("link")).alias("download_url"),
    ).withColumn("target", F.concat_ws("/", "colecao", "ano_dir", F.concat(F.col("nome"), F.lit(".pdf"))))
    if pdf_files is None:
        with_files = planned.withColumn("has_file", F.lit(False))
    else:
        files = landed_targets(pdf_files).withColumn("has_file", F.lit(True))
        with_files = skew_safe_join(planned, files, ["target"], "left", salt_cols=["row_id"]).withColumn(
            "has_file", F.coalesce(F.col("has_file"), F.lit(False))
        )
    action = (
        F.when(F.col("download_url").isNull(), F.lit("skip_no_link"))
        .when(F.lit(skip_existing) & F.col("has_file"), F.lit("skip_existing"))
        .otherwise(F.lit("download"))
    )
    return with_files.withColumn("action", action)


def download_plan(plan: DataFrame) -> DataFrame:
    return plan.select(*PLAN_COLUMNS)


def latest_responses(responses: DataFrame) -> DataFrame:
    """The newest response per requested URL (requested_at, then response_id)."""
    return latest_by(
        responses,
        ["requested_url"],
        ["requested_at", "response_id"],
        ["response_id", "http_status", "erro", "content_length", "content_type", "content_disposition"],
    )


def _raw_result() -> F.Column:
    ok = (F.col("http_status") == 200) & F.col("erro").isNull()
    return (
        F.when(F.col("response_id").isNull(), F.lit(PENDING))
        .when(F.coalesce(ok, F.lit(False)), F.lit(SUCCESS))
        .otherwise(F.lit(ERROR))
    )


def ledger_rows(plan: DataFrame, responses: DataFrame) -> DataFrame:
    """Outcome of every planned row, keeping plan and metadata columns.

    First success wins per target: the first ('seq', 'row_id') row of a
    target whose response succeeded is found by an aggregate; later rows of
    that target become 'pulado'.
    """
    return ledger_from_latest(plan, latest_responses(responses))


def ledger_from_latest(plan: DataFrame, latest: DataFrame) -> DataFrame:
    """The ledger given the newest response per URL (see ``latest_responses``)."""
    latest = latest.withColumnRenamed("requested_url", "download_url")
    downloads = plan.filter(F.col("action") == "download")
    attempted = downloads.join(latest, "download_url", "left").withColumn("_raw", _raw_result())
    first_ok = (
        attempted.filter(F.col("_raw") == SUCCESS)
        .groupBy("target")
        .agg(F.min(F.struct("seq", "row_id")).alias("_first_ok"))
    )
    resolved = skew_safe_join(attempted, first_ok, ["target"], "left", salt_cols=["row_id"])
    after_ok = F.col("_first_ok").isNotNull() & (F.struct("seq", "row_id") > F.col("_first_ok"))
    outcome = F.when(after_ok, F.lit(SKIPPED)).otherwise(F.col("_raw"))
    resolved = resolved.withColumn("outcome", outcome).drop("_first_ok", "_raw")
    erro = F.when(
        F.col("outcome") == ERROR, F.coalesce(F.col("erro"), F.concat(F.lit("HTTP "), F.col("http_status").cast("string")))
    )
    size_kb = F.when(F.col("outcome") == SUCCESS, F.round(F.col("content_length") / F.lit(1024.0), 1))
    resolved = resolved.withColumn("erro", erro).withColumn("size_kb", size_kb.cast("double"))
    skipped = (
        plan.filter(F.col("action") != "download")
        .withColumn("outcome", F.lit(SKIPPED))
        .withColumn("erro", F.lit(None).cast("string"))
        .withColumn("size_kb", F.lit(None).cast("double"))
    )
    keep = plan.columns + ["outcome", "erro", "size_kb", "http_status", "content_type", "content_disposition", "response_id"]
    for c in ["http_status", "content_type", "content_disposition", "response_id"]:
        skipped = skipped.withColumn(c, F.lit(None).cast(resolved.schema[c].dataType))
    return resolved.select(*keep).unionByName(skipped.select(*keep))


def download_ledger(ledger: DataFrame) -> DataFrame:
    return ledger.select(*LEDGER_COLUMNS)


def download_totals(ledger: DataFrame) -> DataFrame:
    o = F.col("outcome")
    return ledger.groupBy("colecao").agg(
        F.count("*").alias("processed"),
        F.count_if(o == SUCCESS).alias("sucessos"),
        F.count_if(o == ERROR).alias("erros"),
        F.count_if(o == SKIPPED).alias("pulados"),
        F.count_if(o == PENDING).alias("pendentes"),
    )


def progress_marks(ledger: DataFrame, every: int = 10) -> DataFrame:
    """Running counters at every ``every``-th row per collection, as the downloader printed them."""
    o = F.col("outcome")
    counted = running_counts(
        ledger.select("colecao", "seq", "row_id", "outcome"),
        "colecao",
        ["seq", "row_id"],
        {"n": F.lit(True), "sucessos_ate": o == SUCCESS, "erros_ate": o == ERROR, "pulados_ate": o == SKIPPED},
    )
    return counted.filter((F.col("n") % every == 0) & o.isin(SUCCESS, ERROR, PENDING)).select(
        "colecao", "n", "sucessos_ate", "erros_ate", "pulados_ate"
    )


def duplicate_targets(plan: DataFrame) -> DataFrame:
    return (
        plan.groupBy("target")
        .agg(
            F.count("*").alias("claims"),
            (F.count_distinct("titulo") + F.max(F.col("titulo").isNull().cast("int"))).cast("long").alias("distinct_titles"),
            F.min_by("row_id", F.struct("seq", "row_id")).alias("first_row_id"),
        )
        .filter(F.col("claims") >= 2)
    )


def error_log(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("outcome") == ERROR).select("row_id", "titulo", "link", "erro")


def missing_payloads(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("download_url").isNotNull() & ~F.col("has_file")).select(
        "row_id", "target", "outcome", "erro"
    )


def response_copies(responses: DataFrame) -> DataFrame:
    """Collapse doubly delivered responses: one row per set of equal rows (response_id aside)."""
    cols = [c for c in responses.columns if c != "response_id"]
    return responses.groupBy(*cols).agg(F.min("response_id").alias("response_id"), F.count("*").alias("copies"))


def retry_queue(ledger: DataFrame, responses: DataFrame) -> DataFrame:
    satisfied = ledger.filter(F.col("outcome") == SUCCESS).select("target").distinct()
    open_rows = ledger.filter(F.col("outcome").isin(ERROR, PENDING))
    open_rows = skew_safe_join(open_rows, satisfied, ["target"], "left_anti", salt_cols=["row_id"])
    per_url = open_rows.groupBy("download_url").agg(
        F.min_by("erro", F.struct("seq", "row_id")).alias("last_erro"),
        F.count_distinct("target").alias("targets"),
    )
    attempts = (
        response_copies(responses).groupBy("requested_url").agg(F.count("*").alias("attempts"))
        .withColumnRenamed("requested_url", "download_url")
    )
    return per_url.join(attempts, "download_url", "left").select(
        "download_url", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_erro", "targets"
    )


def content_type_warnings(responses: DataFrame) -> DataFrame:
    ct = F.lower(F.coalesce(F.col("content_type"), F.lit("")))
    return responses.filter(
        (F.col("http_status") == 200) & ~ct.contains("pdf") & F.col("content_disposition").isNotNull()
    ).select("response_id", "requested_url", "content_type", "content_disposition")


def _ok() -> F.Column:
    return F.coalesce((F.col("http_status") == 200) & F.col("erro").isNull(), F.lit(False))


def daily_volume(responses: DataFrame) -> DataFrame:
    ok = response_copies(responses).filter(_ok())
    # Whole days since the epoch are UTC days, whatever the session's time zone.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("requested_at") / 86400).cast("int"))
    return ok.groupBy(day.alias("day")).agg(
        F.count("*").alias("responses"),
        F.sum(F.coalesce("content_length", F.lit(0))).cast("long").alias("bytes"),
        F.count_distinct("requested_url").alias("urls"),
    )


def retry_statistics(responses: DataFrame) -> DataFrame:
    rows = response_copies(responses).withColumn("_ok", _ok())
    per_url = rows.groupBy("requested_url").agg(
        F.count("*").alias("attempts"),
        F.max("_ok").alias("succeeded"),
        F.min(F.when(F.col("_ok"), F.col("requested_at"))).alias("_first_ok"),
        F.max_by("http_status", F.struct("requested_at", "response_id")).alias("last_status"),
    )
    before = (
        rows.join(per_url.select("requested_url", "_first_ok"), "requested_url")
        .groupBy("requested_url")
        .agg(F.count_if(F.col("_first_ok").isNull() | (F.col("requested_at") < F.col("_first_ok"))).alias("failures_before_success"))
    )
    return per_url.join(before, "requested_url").select(
        "requested_url", "attempts", "succeeded", "failures_before_success", "last_status"
    )


def ledger_by_host(ledger: DataFrame) -> DataFrame:
    """Download outcomes per collection, link host and link form.

    ``non_pdf`` counts successful transfers whose newest response declared a
    content type without 'pdf' (an HTML error page or a generic binary), so
    hosts that fail or serve the wrong content stand out.
    """
    o = F.col("outcome")
    ct = F.lower(F.coalesce(F.col("content_type"), F.lit("")))
    return ledger.groupBy("colecao", link_host("link").alias("host"), link_form("link").alias("form")).agg(
        F.count("*").alias("rows"),
        F.count_if(o == SUCCESS).alias("sucessos"),
        F.count_if(o == ERROR).alias("erros"),
        F.count_if(o == SKIPPED).alias("pulados"),
        F.count_if(o == PENDING).alias("pendentes"),
        F.count_if((o == SUCCESS) & ~ct.contains("pdf")).alias("non_pdf"),
    )
