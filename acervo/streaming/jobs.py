"""Streaming versions of listing ingest, ledger, text extraction, text upsert and corpus.

A ``*_stream`` function starts a query that appends to tables below
``state_dir``; by default it processes everything available and ends.  The
function beside it reads the current result from those tables, at any time.
Starting again with the same ``state_dir`` resumes where the last run ended.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from acervo.operators import acquisition as aq
from acervo.operators import cascade as ca
from acervo.operators import corpus as co
from acervo.operators import listing as li
from acervo.operators import metadata as md
from acervo.operators import triage as tr
from acervo.operators.common import latest_by, materialize
from acervo.session import path_exists
from acervo.sources.tables import SCHEMAS, read_stream, read_table


def _append(rows: DataFrame, state_dir: str, name: str, available_now: bool) -> StreamingQuery:
    """Append a stream to table ``name``; its checkpoint lies beside it."""
    writer = rows.writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", f"{state_dir}/checkpoints/{name}")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start(f"{state_dir}/{name}")
    if available_now:
        query.awaitTermination()
    return query


def _appended(spark: SparkSession, state_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """Rows of table ``name`` so far; only files that the sink's log names are read."""
    path = f"{state_dir}/{name}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def replacing_rows(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Rows of a stream that are newer, by ``order``, than all that their ``key`` held before.

    Only the ``order`` values (strings or integers, without nulls) of each key stay in the
    state store.  Of several new rows of a key in one batch the newest is kept, so the
    newest row ever returned for a key is its current one, whatever the order of arrival.
    """
    order = list(order)

    def replace(_, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        held = tuple(state.get) if state.exists else None
        newest = None
        for batch in batches:
            for i, rank in enumerate(batch[order].itertuples(index=False, name=None)):
                if held is None or rank > held:
                    held, newest = rank, batch.iloc[i : i + 1]
        if newest is not None:
            state.update(tuple(v if isinstance(v, str) else int(v) for v in held))
            yield newest

    kept = T.StructType([T.StructField(c, rows.schema[c].dataType) for c in order])
    # Every column of every key is handed over on its own, which costs far more than the comparison; the others go as one.
    own = [key, *order]
    packed = rows.select(*own, F.struct(*[c for c in rows.columns if c not in own]).alias("_others"))
    newest = packed.groupBy(key).applyInPandasWithState(replace, packed.schema, kept, "append", GroupStateTimeout.NoTimeout)
    return newest.select(*[c if c in own else f"_others.{c}" for c in rows.columns])


# ------------------------------------------------------------- listing pages
def listing_stream(spark: SparkSession, tables_dir: str, state_dir: str,
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Parse listing pages as they land, each fetch once."""
    pages = read_stream(spark, tables_dir, "listing_html", max_files_per_trigger)
    return _append(li.parse_pages(pages), state_dir, "pages", available_now)


def listing_records(spark: SparkSession, state_dir: str) -> DataFrame:
    """Records of the pages parsed so far: a later fetch or an earlier empty page revises them."""
    schema = li.parse_pages(spark.createDataFrame([], SCHEMAS["listing_html"])).schema
    parsed = _appended(spark, state_dir, "pages", schema)
    newest = materialize(latest_by(parsed, li.PAGE_KEY, ["fetched_at", "fetch_id"],
                                   [c for c in parsed.columns if c not in li.PAGE_KEY]))
    return li.records(li.kept_pages(newest, li.year_stops(newest)))


# ------------------------------------------------------------------ ledger
def response_stream(spark: SparkSession, tables_dir: str, state_dir: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep the downloader's responses that replace the last known one of their URL."""
    responses = read_stream(spark, tables_dir, "fetch_responses", max_files_per_trigger)
    ranked = responses.withColumn("requested_micros", F.unix_micros("requested_at"))
    newest = replacing_rows(ranked, "requested_url", ["requested_micros", "response_id"]).drop("requested_micros")
    return _append(newest, state_dir, "responses", available_now)


def ledger(spark: SparkSession, plan: DataFrame, state_dir: str) -> DataFrame:
    """The download ledger of ``plan`` by the responses seen so far."""
    return aq.ledger_rows(plan, _appended(spark, state_dir, "responses", SCHEMAS["fetch_responses"]))


# -------------------------------------------------------------------- texts
def _landed_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text that the cascade picks for each path with recorded outputs, saved once for all batches."""
    outputs = read_table(spark, tables_dir, "strategy_outputs")
    recorded = ca.recorded_strategies(outputs, read_table(spark, tables_dir, "strategy_order"))
    winners, _ = ca.run_cascade(outputs.select("path").distinct(), recorded)
    return materialize(winners.filter(F.col("metodo").isNotNull()))


def text_stream(spark: SparkSession, tables_dir: str, state_dir: str,
                max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Extract the text of each payload once; a path that lands again is not processed again."""
    files = read_stream(spark, tables_dir, "pdf_files", max_files_per_trigger)
    # The verdicts hold no payload bytes, so none are shuffled or remembered.
    new = tr.triage(files).dropDuplicates(["path"])
    records = ca.text_records(new, _landed_texts(spark, tables_dir)).select(*ca.TEXT_COLUMNS)
    return _append(records, state_dir, "texts", available_now)


def keyed_text_stream(spark: SparkSession, tables_dir: str, state_dir: str,
                      max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Extract the text of each payload that replaces the one its key held: the largest path wins."""
    files = read_stream(spark, tables_dir, "pdf_files", max_files_per_trigger)
    new = replacing_rows(tr.triage(files), "chave", ["path"])
    records = ca.text_records(new, _landed_texts(spark, tables_dir)).select(*ca.TEXT_COLUMNS)
    return _append(records, state_dir, "texts_by_key", available_now)


_TEXT_SCHEMA = T.StructType([
    *[T.StructField(c, T.StringType()) for c in ca.TEXT_COLUMNS[:6]],
    T.StructField("tamanho_texto", T.IntegerType()),
    T.StructField("tem_erro", T.BooleanType()),
    T.StructField("metodo_extracao", T.StringType()),
])


def texts(spark: SparkSession, state_dir: str) -> DataFrame:
    """One text record per payload processed so far."""
    return _appended(spark, state_dir, "texts", _TEXT_SCHEMA)


def keyed_texts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current text record of each key."""
    return co.last_write_wins(_appended(spark, state_dir, "texts_by_key", _TEXT_SCHEMA))


# ------------------------------------------------------------------- corpus
def metadata_stream(spark: SparkSession, tables_dir: str, state_dir: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Collect metadata rows as snapshots land, in any split."""
    rows = read_stream(spark, tables_dir, "resolution_meta", max_files_per_trigger)
    return _append(rows, state_dir, "metadata", available_now)


def corpus(spark: SparkSession, state_dir: str) -> DataFrame:
    """The corpus of the metadata (``metadata_stream``) and texts (``keyed_text_stream``) landed so far.

    A newer snapshot replaces its collection's rows, and a text that lands
    after its metadata row fills that row.
    """
    current = md.current_metadata(_appended(spark, state_dir, "metadata", SCHEMAS["resolution_meta"]))
    return co.attach_texts(materialize(aq.plan_rows(current, None)), keyed_texts(spark, state_dir))
