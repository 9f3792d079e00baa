"""Spark session defaults and the shared work folder for job outputs.

Jobs write durable tables (records, ledgers, texts, the corpus) into a
folder under the cluster's shared checkpoint directory.  The directory is read
from the session; only a local-mode session without one gets a private
temporary folder, which keeps tests self-contained while refusing to fall back
to a machine-local path on a real cluster.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Listing pages and payloads are large rows; small Arrow batches keep
    # Python worker memory flat.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    # What a stream remembers of each key lies on disk, not in the executors' heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "acervo", conf: dict | None = None) -> SparkSession:
    """Return a session with the defaults above (plus ``conf`` overrides)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand texts and files to Python in small Arrow batches, whatever the session's setting, while the block runs its jobs.

    A batch of Spark's default size holds thousands of texts in every Python worker.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before, small = spark.conf.get(key), DEFAULT_CONF[key]
    if not 0 < int(before) <= int(small):
        spark.conf.set(key, small)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``SparkContext.getCheckpointDir()`` or the ``spark.checkpoint.dir``
    setting.  When neither is set and the master is local, a fresh temporary
    folder is made and installed as the checkpoint directory; on a cluster
    the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running acervo jobs")
        configured = tempfile.mkdtemp(prefix="acervo-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job`` under the work folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/acervo-runs/{job}-{stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system that Spark uses for it."""
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file (a commit marker); fails if it already exists."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine() or ""
    finally:
        stream.close()


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob ``pattern`` (a listing, no data read)."""
    fs, hpath = _fs(spark, pattern)
    return [st.getPath().toString() for st in (fs.globStatus(hpath) or [])]
