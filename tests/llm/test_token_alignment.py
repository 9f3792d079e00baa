"""Token alignment against a version that compares all tokens of a text, on texts made up for the test."""

import hashlib
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from acervo.llm import token_alignment
from acervo.llm.common import saved
from acervo.llm.token_alignment import CHUNK, CHUNKS_PER_FILE, LANE, align
from acervo.llm.word_ids import _byte_of

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")
TEXTS = [
    None, "", " ", "one", "unbelievably antidisestablishment", "x  y\n \nz \t", "naïve — 漢字 🙂 ok", "a▁b", "end<|endoftext|> <s>",
    "one", "tail ", " \x00 nul", "word salad mixed up " * (LANE // 3), "á" * 700, "tokens " + "don't won't " * 30,
]


def spans(names):
    at, out = 0, []
    for name in names:
        out.append((at, at + len(name)))
        at += len(name)
    return out


def brute(texts):
    a, b = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    byte_of = _byte_of()
    found = []
    for text in texts:
        text = text or ""
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in ids_b for p in [b.id_to_piece(i)]]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
            ids_a, ids_b, bytes_a, bytes_b = [], [], [], []
        places_a, places_b = spans(bytes_a), spans(bytes_b)
        links = [(i, j) for i, (s, e) in zip(ids_a, places_a) for j, (t, f) in zip(ids_b, places_b) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in places_a} & {f for _, f in places_b}):
            sides = [[i for i, (s, e) in zip(ids, places) if start <= s and e <= end] for ids, places in ((ids_a, places_a), (ids_b, places_b))]
            groups.append("|".join(",".join(map(str, side)) for side in sides))
            start = end
        found.append((len(ids_a), len(ids_b), links, groups))
    total = Counter(link for f in found for link in f[2])
    most = Counter()
    for (_, b_id), n in total.items():
        most[b_id] = max(most[b_id], n)
    for n_a, n_b, links, groups in found:
        best = sum(total[link] == most[link[1]] for link in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield n_a, n_b, len(groups), len(links), digest, best, sum(total[link] for link in links)


@pytest.mark.parametrize("texts", [TEXTS, TEXTS[:2]])
def test_alignment_equals_brute_force(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in align(docs, *FILES).collect()}
    assert got == dict(enumerate(brute(texts)))


def test_repeated_ids_other_columns_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "one two", 1), (None, "one two", 2), (3, "one", 3)], "doc_id long, text string, links int")
    rows = align(docs, *FILES).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == [None, None, 3] and rows[0] == rows[1] and rows[2].n_a == 1
    assert align(docs.limit(0), *FILES).count() == 0


def test_saved_files_hold_few_lists_of_links(spark, monkeypatch):
    found = {}

    def watched(df, name, *more):
        found[name] = saved(df, name, *more)
        return found[name]

    monkeypatch.setattr(token_alignment, "saved", watched)
    n = CHUNKS_PER_FILE + 1
    text = "word salad " * (CHUNK // 11 + 1)  # made up for the test: one list for each document
    docs = spark.range(0, n, 1, 1).withColumnRenamed("id", "doc_id").withColumn("text", F.lit(text))
    rows = align(docs, *FILES).collect()
    sizes = [pq.ParquetFile(f.removeprefix("file:")).metadata.num_rows for f in found["aligned"].inputFiles()]
    assert sum(sizes) == n and max(sizes) <= CHUNKS_PER_FILE
    assert len(rows) == n and len({tuple(r)[1:] for r in rows}) == 1
