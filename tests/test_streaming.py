"""Streams over input split into several files equal the batch jobs; reruns add nothing."""

import glob
import os
import re
import shutil
import tempfile
from collections import Counter
from datetime import datetime

import pytest

from acervo.plans import jobs
from acervo.sources.tables import SCHEMAS
from acervo.streaming import jobs as st


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landing(request, spark, sf001, odd_dir):
    """The sf0.01 (or odd-rows) tables rewritten as folders of several part files each."""
    source = sf001 if request.param == "sf0.01" else odd_dir
    if source is None:
        pytest.skip("no odd-rows copy")
    root = tempfile.mkdtemp(prefix="acervo-landing-")
    for name, schema in SCHEMAS.items():
        df = spark.read.schema(schema).parquet(os.path.join(source, f"{name}.parquet"))
        df.repartition(3).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def files_in(folder):
    return sorted(glob.glob(f"{folder}/*.parquet"))


def batches(state, name):
    return len([n for n in os.listdir(f"{state}/checkpoints/{name}/commits") if n.isdigit()])


@pytest.fixture
def state():
    return f"{tempfile.mkdtemp(prefix='acervo-stream-')}/state"


def test_listing_stream_equals_batch(spark, landing, state):
    st.listing_stream(spark, landing, state, max_files_per_trigger=1)
    assert batches(state, "pages") >= 3
    first = rows(st.listing_records(spark, state).select(*jobs.li.RECORD_COLUMNS))
    assert first == rows(jobs.listing_crawl_ingest(spark, landing))
    written = files_in(f"{state}/pages")
    st.listing_stream(spark, landing, state, max_files_per_trigger=1)
    assert files_in(f"{state}/pages") == written


def test_ledger_stream_equals_batch(spark, landing, state):
    st.response_stream(spark, landing, state, max_files_per_trigger=1)
    assert batches(state, "responses") >= 3
    got = rows(st.ledger(spark, jobs.plan_rows(spark, landing), state).select(*jobs.aq.LEDGER_COLUMNS))
    assert got == rows(jobs.download_ledger(spark, landing))


def test_each_payload_is_read_once(spark, landing, state):
    st.text_stream(spark, landing, state, max_files_per_trigger=1)
    want = rows(jobs.text_extraction(spark, landing))
    assert rows(st.texts(spark, state)) == want
    # The same files land again under other names: every path is known, no row is added.
    again = f"{tempfile.mkdtemp(prefix='acervo-again-')}"
    for name in os.listdir(landing):
        shutil.copytree(f"{landing}/{name}", f"{again}/{name}")
    for path in files_in(f"{again}/pdf_files.parquet"):
        shutil.copy(path, path.replace("part-", "copy-"))
    state = f"{again}/state"
    st.text_stream(spark, again, state, max_files_per_trigger=1)
    assert batches(state, "texts") >= 6
    assert rows(st.texts(spark, state)) == want


def test_text_upsert_matches_last_write_wins(spark, landing, state):
    st.keyed_text_stream(spark, landing, state, max_files_per_trigger=1)
    cols = ["chave", "path", "texto", "tamanho_texto", "tem_erro", "metodo_extracao"]
    want = jobs.co.last_write_wins(jobs.text_extraction(spark, landing)).select(*cols)
    assert rows(st.keyed_texts(spark, state).select(*cols)) == rows(want)


def test_corpus_stream_equals_batch(spark, landing, state):
    st.metadata_stream(spark, landing, state, max_files_per_trigger=1)
    cols = ["row_id", "colecao", "ano", "titulo", "chave", "caminho_completo", "texto", "tem_erro", "metodo_extracao"]
    # Before any text has landed every act is there, without one.
    assert st.corpus(spark, state).filter("texto is not null").count() == 0
    st.keyed_text_stream(spark, landing, state, max_files_per_trigger=1)
    assert rows(st.corpus(spark, state).select(*cols)) == rows(jobs.corpus_build(spark, landing).select(*cols))


def test_replacing_rows_over_batches_and_a_restart(spark, state):
    """Keys keep their newest row whatever the order of arrival; a second run goes on from the state."""
    landed = f"{state}/landed"
    schema = "k string, v long, note string"

    def land(*values):
        spark.createDataFrame(list(values), schema).coalesce(1).write.mode("append").parquet(landed)
        stream = st.replacing_rows(spark.readStream.schema(schema).parquet(landed), "k", ["v"])
        st._append(stream, state, "kept", True)
        return Counter(tuple(r) for r in spark.read.parquet(f"{state}/kept").collect())

    want = Counter([("a", 5, "first"), (None, 1, None)])
    assert land(("a", 5, "first"), ("a", 3, "older"), (None, 1, None)) == want
    assert land(("a", 4, "late"), ("a", 5, "tie")) == want
    assert land(("a", 9, None), ("b", 0, "new")) == want + Counter([("a", 9, None), ("b", 0, "new")])


def test_replacing_rows_hands_few_columns_to_python(spark, state):
    schema = "a int, k string, b timestamp, v long, c string, d long, e boolean"
    at = datetime(2020, 2, 29, 12, 30, 15, 123456)
    rows = [(None, "x", at, 2, None, 2**40 + 1, True), (7, "x", None, 1, "old", None, None), (None, None, None, 1, "", None, None), (1, "y", at, 1, "é", 0, False)]
    spark.createDataFrame(rows, schema).write.parquet(f"{state}/landed")
    stream = st.replacing_rows(spark.readStream.schema(schema).parquet(f"{state}/landed"), "k", ["v"])
    handed = re.search(r"replace\(([^)]*)\)", stream._jdf.queryExecution().analyzed().toString())[1]
    st._append(stream, state, "kept", True)
    kept = spark.read.parquet(f"{state}/kept")
    assert kept.columns == ["a", "k", "b", "v", "c", "d", "e"]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], *rows[2:]], key=str)
    assert len(handed.split(",")) == 3, handed
    # Rows of nothing but a key and its order are kept too.
    stream = st.replacing_rows(spark.readStream.schema(schema).parquet(f"{state}/landed").select("k", "v"), "k", ["v"])
    st._append(stream, state, "short", True)
    assert sorted(map(tuple, spark.read.parquet(f"{state}/short").collect()), key=str) == [("x", 2), ("y", 1), (None, 1)]
