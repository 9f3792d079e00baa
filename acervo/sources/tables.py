"""Fixed schemas of the landed tables and a typed reader.

Every landed table is read with an explicit schema, never inferred, so a
malformed file fails loudly instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, L, TS, B = T.StringType(), T.IntegerType(), T.LongType(), T.TimestampType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


LISTING_HTML = _schema(
    ("fetch_id", L), ("colecao", S), ("ano", S), ("pagina", I), ("b_start", I),
    ("url", S), ("http_status", I), ("html", S), ("fetched_at", TS),
)

RESOLUTION_META = _schema(
    ("row_id", L), ("snapshot_ts", TS), ("snapshot_kind", S), ("colecao", S), ("seq", I),
    ("titulo", S), ("link", S), ("descricao", S), ("tags", S),
    ("data_publicacao", S), ("hora_publicacao", S), ("ano", S),
)

PDF_FILES = _schema(("path", S), ("modification_time", TS), ("length", L), ("content", T.BinaryType()))

FETCH_RESPONSES = _schema(
    ("response_id", L), ("requested_url", S), ("requested_at", TS), ("http_status", I),
    ("content_type", S), ("content_disposition", S), ("content_length", L), ("erro", S),
)

STRATEGY_OUTPUTS = _schema(
    ("path", S), ("metodo", S), ("pages", T.ArrayType(S, True)), ("alt_pages", T.ArrayType(S, True)),
    ("erro", S), ("ran_at", TS),
)

SNAPSHOT_CATALOG = _schema(("file_id", L), ("path", S), ("file_name", S), ("modification_time", TS), ("length", L))

STRATEGY_ORDER = _schema(("metodo", S), ("ordem", I), ("habilitado", B))

SCHEMAS = {
    "listing_html": LISTING_HTML,
    "resolution_meta": RESOLUTION_META,
    "pdf_files": PDF_FILES,
    "fetch_responses": FETCH_RESPONSES,
    "strategy_outputs": STRATEGY_OUTPUTS,
    "snapshot_catalog": SNAPSHOT_CATALOG,
    "strategy_order": STRATEGY_ORDER,
}

# The seven metadata fields of one listed act, in the order the collector prints them.
METADATA_COLUMNS = ["titulo", "link", "descricao", "tags", "data_publicacao", "hora_publicacao", "ano"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read landed table ``name`` from ``tables_dir`` with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_payload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The PDF files of a folder tree, with the columns of the ``pdf_files`` table."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.{pdf,PDF}").load(folder))
    return files.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


def read_listing_folder(spark: SparkSession, folder: str, page_step: int = 20) -> DataFrame:
    """Listing pages saved as ``<colecao>/<ano>/<pagina>.html``, with the columns of the ``listing_html`` table.

    A saved page counts as fetched when its file was last changed.  Files whose name is not a number are left out.
    ``page_step`` is the number of acts on a page.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.html").load(folder))
    parts = F.split("path", "/")
    # Folder names may be escaped in the path.
    name = [F.url_decode(F.replace(F.element_at(parts, i), F.lit("+"), F.lit("%2B"))) for i in (-3, -2)]
    page = F.regexp_extract("path", r"/([0-9]{1,9})\.html$", 1).try_cast("int")
    pages = files.select(
        F.xxhash64("path", "modificationTime").alias("fetch_id"), name[0].alias("colecao"), name[1].alias("ano"), page.alias("pagina"),
        ((page - 1) * page_step).alias("b_start"), F.lit(None).cast("string").alias("url"), F.lit(200).alias("http_status"),
        F.decode("content", "UTF-8").alias("html"), F.col("modificationTime").alias("fetched_at"),
    )
    return pages.filter("pagina is not null")


def read_stream(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same landed table as a file stream: each new Parquet file becomes new rows.

    ``<tables_dir>/<name>.parquet`` may be a folder of part files (a landing
    folder that keeps receiving files) or a single file.
    """
    from acervo.session import is_dir

    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
