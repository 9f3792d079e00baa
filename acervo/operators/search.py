"""A word index of the corpus, written once, and ranked searches that read only the searched words.

A text that many acts share is indexed once: the postings of texts and those of the acts' own
fields are kept apart and meet in a search.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from acervo.functions.acts import search_words

#: Folders over which the words of an index are spread; a search opens those of its words.
FOLDERS = 64
#: How fast repeated words stop counting, and how much longer documents are held back.
SATURATION, LENGTH = 1.2, 0.75


def _folder(word):
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def _postings(documents: DataFrame, key: str) -> DataFrame:
    """How often each document has each word."""
    words = documents.select(key, F.explode("words").alias("word"))
    return words.groupBy(key, "word").agg(F.count("*").alias("tf")).withColumn("folder", _folder(F.col("word")))


def write_index(rows: DataFrame, texts: DataFrame, path: str) -> None:
    """Index acts and their texts in the new folder ``path``.

    ``rows`` has row_id, titulo, descricao, tags and caminho_completo (the path of the act's
    text or null), ``texts`` has path and texto.  Null fields are empty.
    """
    fields = F.concat_ws(" ", "titulo", "descricao", "tags")
    acts = rows.select("row_id", "titulo", "caminho_completo", search_words(fields).alias("words"))
    acts.select("row_id", "titulo", "caminho_completo", F.size("words").alias("own_words")).write.parquet(f"{path}/own_acts")
    words = texts.select("path", search_words("texto").alias("words"))
    words.select("path", F.size("words").alias("words")).write.parquet(f"{path}/texts")
    for name, documents, key in (("act_words", acts, "row_id"), ("text_words", words, "path")):
        # Sorted by word, a file's statistics let a search skip what it doesn't need.
        ordered = _postings(documents, key).hint("rebalance", "folder").sortWithinPartitions("folder", "word")
        ordered.write.partitionBy("folder").parquet(f"{path}/{name}")
    spark = rows.sparkSession
    lengths = spark.read.parquet(f"{path}/own_acts").join(
        spark.read.parquet(f"{path}/texts").withColumnRenamed("path", "caminho_completo"), "caminho_completo", "left"
    )
    sized = lengths.select("row_id", "titulo", "caminho_completo", (F.col("own_words") + F.coalesce("words", F.lit(0))).alias("d"))
    sized.write.parquet(f"{path}/acts")


def phrase_words(phrase: str) -> list[str]:
    """The different words of a phrase, as :func:`~acervo.functions.acts.search_words` has them."""
    marks = (c for c in unicodedata.normalize("NFKD", phrase) if not unicodedata.category(c).startswith("M"))
    return sorted(set(re.findall(r"[^\W_]+", "".join(marks).lower())))


def search(spark: SparkSession, path: str, phrase: str, k: int = 20) -> DataFrame:
    """The ``k`` acts most relevant to ``phrase`` by BM25, best first: rank, row_id, titulo, score."""
    words = phrase_words(phrase)
    acts = spark.read.parquet(f"{path}/acts")
    n, mean = acts.agg(F.count("*"), F.avg("d")).first()
    if not words or not n:
        return acts.limit(0).select(F.lit(0).alias("rank"), "row_id", "titulo", F.lit(0.0).alias("score"))
    # Literal folders, so that Spark opens no others.
    folders = [r.f for r in spark.range(1).select(F.explode(F.transform(F.array(*map(F.lit, words)), _folder)).alias("f")).distinct().collect()]

    def of(name: str) -> DataFrame:
        return spark.read.parquet(f"{path}/{name}").filter(F.col("folder").isin(folders) & F.col("word").isin(words))

    by_text = acts.select("row_id", "caminho_completo").join(of("text_words").withColumnRenamed("path", "caminho_completo"), "caminho_completo")
    found = by_text.select("row_id", "word", "tf").unionByName(of("act_words").select("row_id", "word", "tf"))
    found = found.groupBy("row_id", "word").agg(F.sum("tf").alias("tf"))
    # One row per searched word.
    rarity = F.broadcast(found.groupBy("word").agg(F.count("*").alias("df")))
    scored = found.join(acts.select("row_id", "titulo", "d"), "row_id").join(rarity, "word")
    idf = F.log(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weight = F.col("tf") * (SATURATION + 1) / (F.col("tf") + SATURATION * (1 - LENGTH + LENGTH * F.col("d") / F.lit(mean)))
    # Summed in the order of the words, so that reruns agree to the last digit.
    own = [F.coalesce(F.max(F.when(F.col("word") == w, idf * weight)), F.lit(0.0)) for w in words]
    totals = scored.groupBy("row_id").agg(F.first("titulo").alias("titulo"), F.round(reduce(lambda a, b: a + b, own), 6).alias("score"))
    best = totals.filter("score > 0").orderBy(F.desc("score"), "row_id").limit(k)
    # At most k rows, so that numbering them in one task is no bottleneck.
    ranked = best.agg(F.collect_list(F.struct((-F.col("score")).alias("s"), "row_id", "titulo", "score")).alias("all"))
    return ranked.select(F.posexplode(F.sort_array("all")).alias("place", "own")).select((F.col("place") + 1).cast("int").alias("rank"), "own.row_id", "own.titulo", "own.score")
