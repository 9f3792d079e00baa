"""Disguised words and toxicity scores, on sentences and insults made up for the test."""

import os
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from acervo.llm import toxicity
from acervo.llm.queries import toxicity_scores

PLAIN = "the candle stood on a table near some window while people talked about water and bread in another village".split()
INSULTS = ["grobnik", "flimsel", "wortlack"]
DISGUISES = ["gr0bn1k", "g r o b n i k", "f l 1 m s e l", "fl!msel", "w0rtl4ck", "wortlaaaack", "GROBNIK", "w.o.r.t.l.a.c.k"]


def sentence(draw, *extra):
    words = draw.choices(PLAIN, k=30) + list(extra)
    draw.shuffle(words)
    return " ".join(words)


def corpus(spark):
    draw = random.Random(5)
    rows = [(i, sentence(draw, *([draw.choice(INSULTS)] if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(600)]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_disguised_insults_are_found(spark):
    docs = corpus(spark)
    counts = toxicity.character_counts(docs)
    restorer = toxicity.Restorer(toxicity.log_probabilities(counts))
    weights = toxicity.fit(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), restorer)
    draw = random.Random(6)
    new = [(i, sentence(draw, word), 1) for i, word in enumerate(DISGUISES)] + [(i, sentence(draw, "r2d2" if i % 2 else "2.5"), 0) for i in range(50, 70)]
    new += [(90, None, 0), (91, "", 0), (92, "\U0001f600 é" * 3, 0), (93, " ".join(PLAIN * 20_000), 0), (90, None, 0)]
    odd = spark.createDataFrame(new, "doc_id long, text string, score int")
    scored = toxicity.score(odd, restorer, weights, to="toxicity").collect()
    assert len(scored) == len(new)
    assert all((r.toxicity >= 0.3) == bool(r.score) for r in scored), [r for r in scored if (r.toxicity >= 0.3) != bool(r.score)]
    texts = spark.createDataFrame([("a c4ndl3 and w a t e r in 1984",), ("brrread",), (None,)], "text string")
    assert [r.text for r in toxicity.restored(texts, restorer).collect()] == ["a candle and water in 1984", "bread", ""]


def test_no_documents_and_no_labels(spark):
    docs = corpus(spark).limit(0)
    restorer = toxicity.Restorer(toxicity.log_probabilities(toxicity.character_counts(docs)))
    weights = toxicity.fit(docs, docs, restorer)
    assert not weights.any() and toxicity.score(docs, restorer, weights, to="s").count() == 0


def test_held_out_documents_are_judged_well(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    found = toxicity_scores(spark, folder).join(labels, "doc_id").filter("held_out")
    counts = {(r.toxic, r.predicted): r.n for r in found.groupBy("toxic", "predicted").agg(F.count("*").alias("n")).collect()}
    assert counts[1, 1] / (counts[1, 1] + counts[1, 0]) > 0.75
    assert counts.get((0, 1), 0) / counts[0, 0] < 0.01


def test_words_of_many_texts_are_searched_at_once(monkeypatch):
    model = np.zeros([toxicity.KINDS] * 4, np.float32)
    model[..., 27] = -10  # letters are likelier than signs
    restorer, searches, search = toxicity.Restorer(model), [], toxicity.pc.match_substring_regex
    monkeypatch.setattr(toxicity.pc, "match_substring_regex", lambda *args: searches.append(args) or search(*args))
    texts = [None, "", "no sign", *(f"w\u00f6rd {'x ' * i}gr0bn1k\x1cw0rtl4ck\n" for i in range(300)), "gr0bn1k", "gr0bn1k", None]
    expected = [(text or "").replace("gr0bn1k", "grobnik").replace("w0rtl4ck", "wortlack") for text in texts]
    assert restorer(pa.array(texts)).to_pylist() == expected
    assert len(searches) == 2
    # Parts of bounded size give the same, also where one text alone is larger.
    monkeypatch.setattr(toxicity, "SLICE_BYTES", 500)
    assert restorer(pa.array(texts)).to_pylist() == expected
    assert restorer(pa.array(texts).slice(290)).to_pylist() == expected[290:]
