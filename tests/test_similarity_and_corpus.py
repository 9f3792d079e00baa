"""Near-duplicate pairs against exhaustive Jaccard; corpus join against its definition."""

from collections import Counter

import pyarrow as pa

from acervo.operators.similarity import TEXTS_AT_ONCE, near_duplicates, signed, text_shingles
from acervo.plans import jobs
from tests import brute


def shingles(text, k=5):
    words = text.split(" ")
    if len(words) < k:
        return {text}
    return {" ".join(words[i:i + k]) for i in range(len(words) - k + 1)}


def test_near_duplicates_precision_recall(spark, sf001):
    recs, _ = brute.texts(sf001)
    ok = sorted((p, r["texto"]) for p, r in recs.items() if not r["tem_erro"])
    sets = {p: shingles(t) for p, t in ok}
    truth = {}
    paths = [p for p, _ in ok]
    for i, a in enumerate(paths):
        for b in paths[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.8:
                truth[(a, b)] = j
    got = {(r["path_a"], r["path_b"]): r["similarity"] for r in near_duplicates(jobs.texts(spark, sf001)).collect()}
    assert set(got) <= set(truth), set(got) - set(truth)
    assert len(set(got) & set(truth)) >= 0.95 * len(truth)
    assert all(abs(got[k] - truth[k]) <= 0.05 for k in got)


def test_near_duplicates_odd_rows(spark):
    # Made-up texts: two near copies (one word changed in 100), one exact copy, one unrelated text.
    base = " ".join(f"palavra{i}" for i in range(100))
    edited = base.replace("palavra50 ", "outra ")
    rows = [("a/1.pdf", base), ("a/2.pdf", base), ("a/3.pdf", edited), ("a/4.pdf", "texto curto")]
    df = spark.createDataFrame([(p, t, False) for p, t in rows], "path string, texto string, tem_erro boolean")
    got = {(r[0], r[1]): r[2] for r in near_duplicates(df).collect()}
    assert got[("a/1.pdf", "a/2.pdf")] == 1.0
    assert ("a/1.pdf", "a/3.pdf") in got and ("a/2.pdf", "a/3.pdf") in got
    assert all("a/4.pdf" not in k for k in got)



def test_near_duplicates_across_size_classes(spark):
    # Made-up texts: the second is the first 88 words of the first, so 84 of its 100 shingles
    # (Jaccard 0.84) with set sizes in neighbouring size classes; a third text shares no shingle.
    words = [f"termo{i}" for i in range(104)]
    rows = [("b/long.pdf", " ".join(words)), ("b/short.pdf", " ".join(words[:88])),
            ("b/other.pdf", " ".join(f"outro{i}" for i in range(90)))]
    df = spark.createDataFrame([(p, t, False) for p, t in rows], "path string, texto string, tem_erro boolean")
    got = {(r[0], r[1]): r[2] for r in near_duplicates(df).collect()}
    assert got == {("b/long.pdf", "b/short.pdf"): 0.84}

def test_corpus_build_definition(spark, sf001):
    from tests.compare import duck

    sql_plan = open(jobs.__file__.replace("plans/jobs.py", "operators/download_plan.sql")).read()
    cols, plan = duck(sf001, sql_plan)
    recs, _ = brute.texts(sf001)
    by_key = {}
    for p, r in recs.items():
        if r["chave"] not in by_key or p > by_key[r["chave"]]["path"]:
            by_key[r["chave"]] = r
    want = Counter()
    for row in plan:
        d = dict(zip(cols, row))
        key = d["target"][: -len(".pdf")]
        t = by_key.get(key)
        want[(d["row_id"], key, t and t["path"], t and t["texto"], t and t["tem_erro"], t and t["metodo_extracao"])] += 1
    got = Counter(
        (r["row_id"], r["chave"], r["caminho_completo"], r["texto"], r["tem_erro"], r["metodo_extracao"])
        for r in jobs.corpus_build(spark, sf001).collect()
    )
    assert got == want


def test_shingles_leave_a_task_a_few_texts_at_a_time(spark):
    texts = [f"palavra{i} e mais cinco palavras depois" for i in range(2 * TEXTS_AT_ONCE + 1)]  # made up for the test
    docs = spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "h string, texto string").coalesce(1)
    rows = signed(docs, 10).collect()
    assert [r.h for r in rows] == [str(i) for i in range(len(texts))]
    assert all(r.sh == text_shingles(t).astype("int64").tolist() and len(r.sig) == 10 for r, t in zip(rows, texts))

    class Texts:
        """Hands the function of a stage back instead of running it."""

        def select(self, *names):
            return self

        def mapInArrow(self, run, schema):
            return run

    batch = pa.RecordBatch.from_arrays([pa.array(map(str, range(len(texts)))), pa.array(texts)], names=["h", "texto"])
    assert [len(part) for part in signed(Texts(), 10)([batch])] == [TEXTS_AT_ONCE, TEXTS_AT_ONCE, 1]
