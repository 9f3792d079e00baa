"""Texts whose file name matches no act, and the acts that they most likely belong to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.operators.common import materialize


def _digits(name) -> Column:
    return F.array_join(F.regexp_extract_all(F.col(name), F.lit("[0-9]+"), F.lit(0)), "-")


def misnamed_files(texts: DataFrame, acts: DataFrame, limit: float = 0.1) -> DataFrame:
    """The nearest act for each text, by edit distance of the names: path, row_id, distance, candidates.

    ``texts`` has path, ``acts`` (those without a text) has row_id, colecao, ano_dir and nome.
    Only names with the same numbers, in a folder of the act's collection, are
    compared, and of these only names whose lengths differ by less than
    ``limit`` allows.  Equal names of a year are compared once, however many acts share them.
    """
    folders = F.slice(F.split("path", "/"), 1, F.size(F.split("path", "/")) - 1)
    name = F.lower(F.regexp_replace(F.element_at(F.split("path", "/"), -1), r"\.pdf$", ""))
    named = texts.select("path", folders.alias("folders"), name.alias("name")).withColumn("digits", _digits("name"))
    named = named.filter("digits <> ''").withColumn("colecao", F.explode(F.array_distinct("folders")))
    groups = acts.select("row_id", "colecao", "ano_dir", F.lower("nome").alias("nome")).withColumn("digits", _digits("nome"))
    groups = groups.filter("digits <> ''").groupBy("colecao", "digits", "nome", "ano_dir").agg(F.min("row_id").alias("row_id"), F.count("*").alias("acts"))
    # Saved, so that Spark knows the sizes and splits numbers that very many names have.
    pairs = materialize(named).join(materialize(groups), ["colecao", "digits"])
    longer = F.greatest(F.length("name"), F.length("nome"))
    pairs = pairs.filter(F.abs(F.length("name") - F.length("nome")) <= limit * longer)
    pairs = pairs.withColumn("distance", F.levenshtein("name", "nome")).filter(F.col("distance") <= limit * longer)
    elsewhere = ~F.array_contains("folders", F.col("ano_dir"))
    nearest = F.min(F.struct("distance", elsewhere.alias("elsewhere"), "row_id")).alias("own")
    found = pairs.groupBy("path").agg(nearest, F.sum("acts").alias("candidates"))
    return found.select("path", "own.row_id", "own.distance", "candidates")
