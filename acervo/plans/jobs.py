"""One function per job, each reading the landed tables from ``tables_dir``.

Jobs that the pipeline persists (records, plan, ledger, texts, corpus) write
their table into a fresh run folder under the session's checkpoint
directory and return the table read back, so what a caller sees is exactly
what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.functions.text import year_text
from acervo.operators import acquisition as aq
from acervo.operators import analytics as an
from acervo.operators import cascade as ca
from acervo.operators import citations as ci
from acervo.operators import corpus as co
from acervo.operators import listing as li
from acervo.operators import metadata as md
from acervo.operators import recovery as rc
from acervo.operators import search as se
from acervo.operators import triage as tr
from acervo.operators.common import materialize, materialize_texts
from acervo.session import new_run_dir
from acervo.sources import catalog as cat
from acervo.sources.export import read_metadata_csv, write_metadata_csv
from acervo.sources.tables import read_table
from acervo.streaming import jobs as st


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


def _write(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back with the same schema and column order.

    A partitioned write is rebalanced on its partition columns first: AQE
    sizes the write tasks to the advisory partition size and splits a hot
    partition value over several tasks, so each folder gets a few files of
    useful size instead of one small file per task.
    """
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# ---------------------------------------------------------------- builders
def current(spark, d):
    return md.current_metadata(_t(spark, d, "resolution_meta"))


def plan_rows(spark, d, skip_existing: bool = True):
    """The plan, materialized: it feeds several branches (hot-key counts, skips, joins)."""
    return materialize(aq.plan_rows(current(spark, d), _t(spark, d, "pdf_files"), skip_existing))


def ledger_rows(spark, d):
    return aq.ledger_rows(plan_rows(spark, d), _t(spark, d, "fetch_responses"))


def triaged(spark, d):
    return tr.triage(_t(spark, d, "pdf_files"))


def strategies(spark, d):
    return ca.recorded_strategies(_t(spark, d, "strategy_outputs"), _t(spark, d, "strategy_order"))


def texts(spark, d, max_pages: int | None = None):
    """Text records, materialized so reports over them do not repeat the cascade and NFKD.

    The triage verdicts are materialized first: they are small (no payload
    bytes) and feed both the cascade and the records, so the payload bytes
    are read once.
    """
    verdicts = materialize(triaged(spark, d))
    return materialize_texts(ca.extract_texts(verdicts, strategies(spark, d), max_pages))


def corpus_rows(spark, d, years: tuple[str, str] | None = None):
    """The corpus, of all acts or those of a range of years; only files that these acts claim go through the cascade."""
    plan = plan_rows(spark, d)
    if years:
        plan = plan.filter(co.year_in_range(F.col("ano"), *years))
    files = materialize(co.claimed_files(plan, triaged(spark, d)))
    outputs = _t(spark, d, "strategy_outputs").join(files.select("path"), "path", "left_semi")
    recorded = ca.recorded_strategies(outputs, _t(spark, d, "strategy_order"))
    # Saved, so that cleaning runs once whatever the join with the acts does.
    return co.attach_chosen(plan, materialize_texts(ca.extract_texts(files, recorded).select(*ca.TEXT_COLUMNS)))


def corpus_marks(spark, d, *marks: str):
    """The corpus without its texts, for reports that only need ``marks`` of them."""
    return co.attach_marks(plan_rows(spark, d), texts(spark, d), *marks)


# ------------------------------------------------------------ listing jobs
def listing_crawl_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of every listed act, stop-at-first-empty-page per collection and year.

    Writes the records partitioned by ``ano`` and a per-year status table
    recording whether a failed fetch ended the year.
    """
    recs, stops = li.ingest(_t(spark, tables_dir, "listing_html"))
    out = new_run_dir(spark, "listing_crawl_ingest")
    _write(stops, f"{out}/year_status")
    written = _write(recs, f"{out}/records", ["ano"])
    return written.select(*li.RECORD_COLUMNS)


def crawl_frontier_plan(spark, tables_dir):
    pages = _t(spark, tables_dir, "listing_html")
    return li.frontier(pages, li.parse_pages(li.latest_pages(pages)))


def page_fetch_failures(spark, tables_dir):
    pages = _t(spark, tables_dir, "listing_html")
    return li.fetch_failures(pages, li.parsed_latest_pages(pages))


def stale_page_refetch(spark, tables_dir):
    return li.stale_pages(_t(spark, tables_dir, "listing_html"))


def partial_snapshot_checkpoints(spark, tables_dir):
    """Cumulative record counts per group of five years; each group's records are
    appended durably (one write per group, newest years first) before the next."""
    recs, _ = li.ingest(_t(spark, tables_dir, "listing_html"))
    # Records are materialized once, so each group's write is a filtered scan.
    recs = materialize(recs)
    out = new_run_dir(spark, "partial_snapshot_checkpoints")
    grouped = recs.withColumn("group_no", li.group_of_year(F.col("ano")))
    for g in range(1, (li.LAST_YEAR - li.FIRST_YEAR) // 5 + 2):
        grouped.filter(F.col("group_no") == g).write.mode("append").parquet(f"{out}/records/group_no={g}")
    return li.snapshot_groups(recs)


def collection_year_gaps(spark, tables_dir):
    pages = _t(spark, tables_dir, "listing_html")
    return li.year_gaps(current(spark, tables_dir), pages, li.parse_pages(li.latest_pages(pages)))


def listing_snapshot_reconcile(spark, tables_dir):
    recs, _ = li.ingest(_t(spark, tables_dir, "listing_html"))
    return li.reconcile(recs, current(spark, tables_dir))


# ----------------------------------------------------------- metadata jobs
def metadata_csv_roundtrip(spark, tables_dir):
    """Export metadata to RFC 4180 CSV and read it back with a fixed schema."""
    out = new_run_dir(spark, "metadata_csv_roundtrip")
    write_metadata_csv(_t(spark, tables_dir, "resolution_meta"), f"{out}/metadata_csv")
    return read_metadata_csv(spark, f"{out}/metadata_csv")


def latest_snapshot_pick(spark, tables_dir):
    return cat.latest_snapshots(_t(spark, tables_dir, "snapshot_catalog"))


def status_report(spark, tables_dir):
    return cat.status_report(_t(spark, tables_dir, "snapshot_catalog"))


def metadata_quality_flags(spark, tables_dir):
    """Flags per landed row; rows with ``ok`` false are written to a quarantine table with their flags."""
    meta = _t(spark, tables_dir, "resolution_meta")
    flags = md.quality_flags(meta)
    out = new_run_dir(spark, "metadata_quality_flags")
    written = _write(flags, f"{out}/flags")
    quarantine = meta.join(written.filter(~F.col("ok")), "row_id", "left_semi").join(written, "row_id")
    quarantine.write.parquet(f"{out}/quarantine")
    return written


def metadata_snapshot_merge(spark, tables_dir):
    """Upsert all snapshots into a persisted keyed table; merging again with the same input changes nothing."""
    merged = md.merge_snapshots(_t(spark, tables_dir, "resolution_meta"))
    out = new_run_dir(spark, "metadata_snapshot_merge")
    state = _write(merged, f"{out}/merged_v1")
    return state.drop("_win", "_seen")


def snapshot_diff(spark, tables_dir):
    return md.snapshot_diff(_t(spark, tables_dir, "resolution_meta"))


def record_count_and_columns(spark, tables_dir):
    return md.record_count_and_columns(current(spark, tables_dir))


def distinct_years(spark, tables_dir):
    return md.distinct_years(current(spark, tables_dir))


def metadata_preview(spark, tables_dir):
    return md.preview(current(spark, tables_dir))


def link_host_breakdown(spark, tables_dir):
    return md.link_host_breakdown(current(spark, tables_dir))


def tag_frequencies(spark, tables_dir):
    return md.tag_frequencies(current(spark, tables_dir))


def monthly_publication_counts(spark, tables_dir):
    return md.monthly_publication_counts(current(spark, tables_dir))


def title_variants(spark, tables_dir):
    return md.title_variants(current(spark, tables_dir))


def distinct_titles_estimate(spark, tables_dir):
    return md.distinct_titles_estimate(_t(spark, tables_dir, "resolution_meta"))


# -------------------------------------------------------- acquisition jobs
def download_plan(spark, tables_dir, skip_existing: bool = True):
    """The download plan, persisted before any transfer."""
    out = new_run_dir(spark, "download_plan")
    return _write(aq.download_plan(plan_rows(spark, tables_dir, skip_existing)), f"{out}/plan")


def download_ledger(spark, tables_dir):
    """Persist the ledger; write the error log (titulo, link, erro) only when some row failed."""
    out = new_run_dir(spark, "download_ledger")
    ledger = _write(ledger_rows(spark, tables_dir), f"{out}/ledger_full")
    write_error_log(aq.error_log(ledger), f"{out}/error_log")
    return ledger.select(*aq.LEDGER_COLUMNS)


def write_error_log(errors: DataFrame, path: str) -> bool:
    """Write the error log as CSV when it has rows; return whether it was written."""
    if errors.limit(1).count() == 0:
        return False
    errors.select("titulo", "link", "erro").write.option("header", "true").option("escape", '"').csv(path)
    return True


def download_totals(spark, tables_dir):
    return aq.download_totals(ledger_rows(spark, tables_dir))


def download_progress_marks(spark, tables_dir):
    return aq.progress_marks(ledger_rows(spark, tables_dir))


def duplicate_target_report(spark, tables_dir):
    return aq.duplicate_targets(plan_rows(spark, tables_dir))


def download_error_log(spark, tables_dir):
    errors = aq.error_log(ledger_rows(spark, tables_dir))
    out = new_run_dir(spark, "download_error_log")
    written = _write(errors, f"{out}/errors")
    write_error_log(written, f"{out}/error_log")
    return written


def missing_payloads(spark, tables_dir):
    return aq.missing_payloads(ledger_rows(spark, tables_dir))


def download_retry_queue(spark, tables_dir):
    return aq.retry_queue(ledger_rows(spark, tables_dir), _t(spark, tables_dir, "fetch_responses"))


def ledger_by_host(spark, tables_dir):
    """Download outcomes per collection, link host and link form."""
    return aq.ledger_by_host(ledger_rows(spark, tables_dir))


def content_type_warnings(spark, tables_dir):
    return aq.content_type_warnings(_t(spark, tables_dir, "fetch_responses"))


def daily_download_volume(spark, tables_dir):
    return aq.daily_volume(_t(spark, tables_dir, "fetch_responses"))


def retry_statistics(spark, tables_dir):
    return aq.retry_statistics(_t(spark, tables_dir, "fetch_responses"))


def response_dedup(spark, tables_dir):
    return aq.response_copies(_t(spark, tables_dir, "fetch_responses")).select(
        "response_id", "requested_url", "requested_at", "http_status", "content_type", "content_disposition",
        "content_length", "erro", "copies",
    )


# ------------------------------------------------------------- payload jobs
def payload_triage(spark, tables_dir):
    """Triage verdicts; invalid payloads are quarantined with their reason."""
    out = new_run_dir(spark, "payload_triage")
    verdicts = _write(triaged(spark, tables_dir), f"{out}/triage")
    verdicts.filter(~F.col("valido")).write.parquet(f"{out}/quarantine")
    return verdicts


def payload_defect_classes(spark, tables_dir):
    return tr.defect_classes(triaged(spark, tables_dir))


def files_per_year(spark, tables_dir):
    return tr.files_per_year(_t(spark, tables_dir, "pdf_files"))


# ---------------------------------------------------------- extraction jobs
def text_extraction(spark, tables_dir):
    """Cleaned text per scanned payload, written as its own table before any join."""
    out = new_run_dir(spark, "text_extraction")
    return _write(texts(spark, tables_dir).select(*ca.TEXT_COLUMNS), f"{out}/texts")


def page_capped_extraction(spark, tables_dir, max_pages: int | None = 3):
    return texts(spark, tables_dir, max_pages or None).select(
        "path", "chave", "texto", "tamanho_texto", "tem_erro", "metodo_extracao"
    )


def strategy_attempt_log(spark, tables_dir):
    return ca.attempt_log(materialize(triaged(spark, tables_dir)), strategies(spark, tables_dir))


def ocr_backlog(spark, tables_dir):
    return ca.ocr_backlog(texts(spark, tables_dir), _t(spark, tables_dir, "strategy_outputs"))


def method_win_rates(spark, tables_dir):
    return an.method_win_rates(texts(spark, tables_dir))


def unicode_anomaly_report(spark, tables_dir):
    return an.unicode_anomalies(texts(spark, tables_dir))


def extraction_totals(spark, tables_dir):
    return an.extraction_totals(texts(spark, tables_dir))


def extraction_progress_marks(spark, tables_dir):
    return an.extraction_progress(texts(spark, tables_dir))


def truncated_texts(spark, tables_dir):
    return an.truncated_texts(texts(spark, tables_dir))


def longest_texts_top_k(spark, tables_dir, k: int = 5):
    return an.longest_texts(texts(spark, tables_dir), k)


def text_length_quantiles(spark, tables_dir):
    return an.length_quantiles(texts(spark, tables_dir))


def top_terms_per_year(spark, tables_dir, k: int = 10):
    return an.top_terms(texts(spark, tables_dir), k)


def exact_duplicate_texts(spark, tables_dir):
    return an.exact_duplicates(texts(spark, tables_dir))


# -------------------------------------------------------------- corpus jobs
def corpus_build(spark, tables_dir):
    """The complete corpus, written partitioned by ``ano``."""
    out = new_run_dir(spark, "corpus_build")
    return write_corpus(corpus_rows(spark, tables_dir), f"{out}/corpus")


def write_corpus(corpus: DataFrame, path: str) -> DataFrame:
    return _write(corpus, path, ["ano"])


def match_rate(spark, tables_dir):
    return co.match_rate(corpus_marks(spark, tables_dir))


def unmatched_texts(spark, tables_dir):
    return co.unmatched_texts(texts(spark, tables_dir), plan_rows(spark, tables_dir))


def extraction_coverage(spark, tables_dir):
    return co.coverage(corpus_marks(spark, tables_dir, "tem_erro"))


def method_counts(spark, tables_dir):
    return co.method_counts(corpus_marks(spark, tables_dir, "tem_erro", "metodo_extracao"))


def rows_per_year(spark, tables_dir):
    return co.rows_per_year(corpus_marks(spark, tables_dir, "tamanho_texto"))


def rows_with_text(spark, tables_dir):
    return co.rows_with_text(corpus_marks(spark, tables_dir, "tamanho_texto"))


def text_search(spark, tables_dir, term: str = "ção"):
    return co.search(plan_rows(spark, tables_dir), texts(spark, tables_dir), term)


def recent_years_corpus(spark, tables_dir, lo: str = "2020", hi: str = "2025"):
    """Corpus rows of years lo..hi: only their texts are extracted, written by ``ano`` and read back by partition."""
    written = write_corpus(corpus_rows(spark, tables_dir, (lo, hi)), f"{new_run_dir(spark, 'recent_years_corpus')}/corpus")
    return written.filter(co.year_in_range(F.col("ano"), lo, hi)).select(
        "row_id", "colecao", "ano", "titulo", "chave", "texto", "tem_erro"
    )


def corpus_completeness_by_year(spark, tables_dir):
    return co.completeness(ledger_rows(spark, tables_dir), corpus_marks(spark, tables_dir, "tem_erro"))


def collection_summary(spark, tables_dir):
    pages = _t(spark, tables_dir, "listing_html")
    meta = _t(spark, tables_dir, "resolution_meta")
    recs, _ = li.ingest(pages)
    # One text record per scanned payload: file counts come from the texts, so
    # payload bytes are read once.
    txt = texts(spark, tables_dir)
    keys = pages.select("colecao").union(meta.select("colecao")).distinct()
    parts = [
        pages.select("colecao", "ano", "pagina").distinct().groupBy("colecao").agg(F.count("*").alias("pages")),
        recs.groupBy("colecao").agg(F.count("*").alias("records")),
        meta.groupBy("colecao").agg(F.count_distinct("snapshot_ts").alias("snapshots")),
        md.current_metadata(meta).groupBy("colecao").agg(F.count("*").alias("current_rows")),
        txt.groupBy("colecao").agg(
            F.count("*").alias("files"),
            F.count_if(F.col("metodo_extracao") != F.lit("ERROR_INVALID_PDF")).alias("valid_files"),
            F.count_if(~F.col("tem_erro")).alias("texts"),
        ),
    ]
    out = keys
    for p in parts:
        out = out.join(p, "colecao", "left")
    cols = ["pages", "records", "snapshots", "current_rows", "files", "valid_files", "texts"]
    return out.select("colecao", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


# ----------------------------------------------------- acts and their texts
def missing_act_numbers(spark, tables_dir):
    """Gaps in the numbering of each year's resolutions: acts that no crawl ever listed."""
    return ci.missing_numbers(_t(spark, tables_dir, "resolution_meta"))


def misnamed_file_recovery(spark, tables_dir, limit: float = 0.1):
    """For extracted texts whose file name matches no act: the act with the nearest name."""
    plan, txt = plan_rows(spark, tables_dir), texts(spark, tables_dir)
    lost = co.unmatched_texts(txt, plan).filter(~F.col("tem_erro"))
    open_rows = co.attach_marks(plan, txt).filter("caminho_completo is null").select("row_id")
    return rc.misnamed_files(lost, plan.join(open_rows, "row_id", "left_semi"), limit)


def ranked_corpus_search(spark, tables_dir, phrase: str = "financiamento da saúde mental", k: int = 20):
    """The acts most relevant to a phrase, from an index of the whole corpus that this run writes.

    Keep the folder and call :func:`acervo.operators.search.search` to ask it again.
    """
    plan, txt = plan_rows(spark, tables_dir), texts(spark, tables_dir)
    rows = plan.select("row_id", "titulo", "descricao", "tags").join(co.attach_marks(plan, txt).select("row_id", "caminho_completo"), "row_id")
    index = f"{new_run_dir(spark, 'ranked_corpus_search')}/index"
    se.write_index(rows, txt.filter(~F.col("tem_erro")), index)
    return se.search(spark, index, phrase, k)


# ------------------------------------------------------------ streaming jobs
def listing_stream_ingest(spark, tables_dir):
    """listing_crawl_ingest, from pages parsed as they land."""
    state = new_run_dir(spark, "listing_stream_ingest")
    st.listing_stream(spark, tables_dir, state)
    return st.listing_records(spark, state).select(*li.RECORD_COLUMNS)


def download_ledger_stream(spark, tables_dir):
    """download_ledger, from the newest response per URL kept by a stream."""
    state = new_run_dir(spark, "download_ledger_stream")
    st.response_stream(spark, tables_dir, state)
    return st.ledger(spark, plan_rows(spark, tables_dir), state).select(*aq.LEDGER_COLUMNS)


def incremental_text_extraction(spark, tables_dir):
    """text_extraction, run only for payloads not processed before, as files land."""
    state = new_run_dir(spark, "incremental_text_extraction")
    st.text_stream(spark, tables_dir, state)
    return st.texts(spark, state)


def text_upsert_stream(spark, tables_dir):
    """One text per chave (largest path wins), kept up batch by batch."""
    state = new_run_dir(spark, "text_upsert_stream")
    st.keyed_text_stream(spark, tables_dir, state)
    return st.keyed_texts(spark, state).select("chave", "path", "texto", "tamanho_texto", "tem_erro", "metodo_extracao")


def corpus_stream_refresh(spark, tables_dir):
    """The corpus written anew from the metadata snapshots and payloads that two streams took in."""
    state = new_run_dir(spark, "corpus_stream_refresh")
    st.metadata_stream(spark, tables_dir, state)
    st.keyed_text_stream(spark, tables_dir, state)
    return write_corpus(st.corpus(spark, state), f"{new_run_dir(spark, 'corpus')}/corpus").select(
        "row_id", "colecao", "ano", "titulo", "chave", "caminho_completo", "texto", "tem_erro", "metodo_extracao"
    )


def full_corpus_run(spark, tables_dir):
    """The staged chain from landed tables to the corpus, in a fresh run folder."""
    from acervo.plans.pipeline import full_run

    return full_run(spark, tables_dir, new_run_dir(spark, "full_corpus_run"))


def near_duplicate_texts(spark, tables_dir):
    from acervo.operators.similarity import near_duplicates

    return near_duplicates(texts(spark, tables_dir))


def selector_profile_extraction(spark, tables_dir, profile=None):
    """Item records of every landed listing fetch under a selector profile (the listing layout by default)."""
    from acervo.functions.html_items import LISTING_PROFILE
    from acervo.operators.html_pages import extract_with_profile

    pages = _t(spark, tables_dir, "listing_html")
    return extract_with_profile(pages, profile or LISTING_PROFILE, ["fetch_id", "colecao", "ano", "pagina"])


def html_payload_cascade(spark, tables_dir):
    """One text per landed listing fetch: article text, then body text, then any text of the page."""
    from acervo.operators.html_pages import html_cascade

    return html_cascade(_t(spark, tables_dir, "listing_html"), ["fetch_id", "colecao", "ano", "pagina"])


def listing_year_status(spark, tables_dir):
    """Per collection and year: first empty page, last page fetched, and whether a failed fetch ended the year."""
    pages = _t(spark, tables_dir, "listing_html")
    return li.year_stops(li.parsed_latest_pages(pages)).select(
        "colecao", "ano", F.col("first_empty").cast("int"), F.col("last_pagina").cast("int"), "truncated_by_error"
    )
