"""Of several readings of one file, the first that reads as language.

A broken text layer gives text that is not empty but holds hardly a word
that other files have.  The words that a collection's files share tell the
two apart, without a dictionary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.functions.acts import search_words
from acervo.operators.cascade import Strategy, extract_texts
from acervo.operators.common import materialize

#: A word is known if at least this many files of its collection have it, and at least this share of them.
MIN_FILES, MIN_SHARE_PERCENT = 2, 1


def candidates(verdicts: DataFrame, strategies: Sequence[Strategy]) -> DataFrame:
    """The text that each method alone gives for each valid file: path, colecao, metodo, ordem, length, texto."""
    valid = verdicts.filter("valido")
    parts = [
        extract_texts(valid, [s]).filter(F.col("metodo_extracao").startswith("SUCCESS_")).select(
            "path", "colecao", F.lit(s.metodo).alias("metodo"), F.lit(s.ordem).alias("ordem"), "length", "texto"
        )
        for s in strategies
    ]
    if not parts:
        empty = extract_texts(valid, []).limit(0)
        return empty.select("path", "colecao", F.lit("").alias("metodo"), F.lit(0).alias("ordem"), "length", "texto")
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found


def known_words(texts: DataFrame) -> DataFrame:
    """Words that enough files of a collection share: colecao, word.

    ``texts`` has path, colecao and words, all words of a text; a file may have a text for each method.  A collection
    has at most 100 times as many known words as its files have different words on average.
    """
    texts = texts.filter(F.size("words") > 0)
    files = texts.select("colecao", "path").distinct().groupBy("colecao").agg(F.count("*").alias("files"))
    # Repeats go within each file's row, since grouping by file and word keeps every word of a task's files in memory.
    different = F.array_distinct(F.flatten(F.collect_list(F.array_distinct("words"))))
    words = texts.groupBy("colecao", "path").agg(different.alias("words")).select("colecao", F.explode("words").alias("word"))
    spread = words.groupBy("colecao", "word").agg(F.count("*").alias("n"))
    enough = (F.col("n") >= MIN_FILES) & (F.col("n") * 100 >= F.col("files") * MIN_SHARE_PERCENT)
    return spread.join(files, "colecao").filter(enough).select("colecao", "word")


def readable_texts(found: DataFrame) -> DataFrame:
    """For each file the first method, by ordem, whose text has at least half as many known words as its best one.

    ``found`` has path, colecao, metodo, ordem and texto, with one row per file and method.  Returns path, metodo,
    texto, words and known (its words and known words, repeats counted) and replaced (an earlier method had a text too).
    """
    found = materialize(found.select("path", "colecao", "metodo", "ordem", "texto"))
    listed = materialize(found.select("path", "colecao", "metodo", "ordem", search_words("texto").alias("words")))
    # Saved, so that Spark knows its size: it is joined where the texts lie if it is small, or frequent words are split.
    vocabulary = materialize(known_words(listed))
    words = listed.select("path", "colecao", "ordem", F.explode("words").alias("word"))
    known = words.join(vocabulary, ["colecao", "word"]).groupBy("path", "ordem").agg(F.count("*").alias("known"))
    scored = listed.select("path", "metodo", "ordem", F.size("words").cast("long").alias("words")).join(known, ["path", "ordem"], "left")
    # At most one entry per method.
    methods = scored.groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("ordem", "metodo", "words", F.coalesce("known", F.lit(0)).alias("known")))).alias("all")
    )
    best = F.array_max(F.transform("all", lambda m: m.known))
    chosen = methods.withColumn("best", best).withColumn("pick", F.filter("all", lambda m: m.known * 2 >= F.col("best"))[0])
    picks = chosen.select("path", "pick.*", (F.col("pick.ordem") > F.col("all")[0].ordem).alias("replaced"))
    return found.select("path", "ordem", "texto").join(picks, ["path", "ordem"]).select("path", "metodo", "texto", "words", "known", "replaced")
