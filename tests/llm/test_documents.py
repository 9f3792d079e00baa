"""Corpus operators against brute-force versions on small rows made up for the tests."""

import hashlib
import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from acervo.llm import minhash_dedup, private_data, quality_rules, source_mix, substring_dedup

ODD = [
    (1, None), (2, ""), (3, " \n\t"), (4, "one"), (None, "no id here"), (None, "no id here"),
    (7, "a b " * 40), (8, " ".join(map(str, range(40)))), (9, "x " + " ".join(map(str, range(40)))), (10, "q" * 3000),
]


def frame(spark, rows=ODD):
    return spark.createDataFrame(rows, "doc_id long, text string")


def words(text):
    return (text or "").encode().split()


def test_repeated_passages_equal_brute_force(spark):
    size = 5
    seen = Counter(tuple(w[i : i + size]) for _, t in ODD for w in [words(t)] for i in range(len(w) - size + 1))
    want = []
    for key, text in ODD:
        w = words(text)
        gone = {j for i in range(len(w) - size + 1) if seen[tuple(w[i : i + size])] > 1 for j in range(i, i + size)}
        kept = b" ".join(x for j, x in enumerate(w) if j not in gone)
        want.append((key, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    got = substring_dedup.remove_repeats(frame(spark), size=size)
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in got.collect()) == Counter(want)
    assert substring_dedup.remove_repeats(frame(spark, [])).count() == 0


def test_near_duplicates_are_grouped_through_links(spark):
    base = [f"w{i}" for i in range(60)]
    rows = ODD + [(20, " ".join(base)), (21, " ".join(base[:-2]).upper()), (22, " ".join(base[4:-2])), (23, " ".join(base[::-1]))]
    got = {r.doc_id: r for r in minhash_dedup.near_duplicates(frame(spark, rows), size=2).collect()}
    assert {got[i].component_id for i in (20, 21, 22)} == {20} and got[23].kept
    assert got[9].component_id == 8 and got[1].n_shingles == 0 and got[1].kept and got[4].n_shingles == 1


def test_pipeline_drops_only_rows_with_a_repeated_text(spark):
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(60)) for name in "abcd")
    rows = [(1, a), (1, b), (2, a + " more"), (None, b + " more"), (None, c), (None, c + " more"), (None, d), (3, d), (3, d)]
    left = corpus_pipeline.near_duplicates(spark, frame(spark, rows), "").collect()
    named = Counter((r.doc_id, r.text[0]) for r in left)
    assert named == Counter([(1, "a"), (1, "b"), (None, "c"), (3, "d")])


def test_quality_ledger_and_ablation(spark):
    rows = [(1, "a b c a b c\n# x\n# x"), (2, None), (3, " ".join(f"word{i}" for i in range(80)))]
    entries = quality_rules.ledger(frame(spark, rows)).cache()
    got = {r.doc_id: r for r in entries.collect()}
    assert (got[1].n_words, got[1].word_chars, got[1].n_symbols, got[1].n_dup_lines) == (10, 10, 2, 1)
    assert got[1].n_repeat_words == 6 and got[2].n_words == 0 and got[3].failed == 0
    effect = {r.rule: (r.n_failed, r.n_only) for r in quality_rules.ablation(entries, "base").collect()}
    assert effect == {"few_words": (2, 1), "repeated_words": (1, 0)}


def test_quality_limits_of_symbols_and_word_length(spark):
    # Made-up texts of 80 different words each.
    def text(form):
        return " ".join(form.format(i) for i in range(10, 90))

    rows = [
        (1, text("word{}")), (2, text("word{} on |")), (3, text("{}")), (4, text("lengthyword{}")),
        (5, text("word{}") + " #" * 8), (6, text("word{}") + " #" * 9),
    ]
    entries = quality_rules.ledger(frame(spark, rows))
    failed = {r.doc_id: r.failed for r in entries.collect()}
    none, symbols, short, long = 0, *(quality_rules.mask((rule,)) for rule in ("symbols", "short_words", "long_words"))
    assert failed == {1: none, 2: symbols, 3: short, 4: long, 5: none, 6: symbols}


def test_personal_data_by_form(spark):
    # Invented addresses and numbers.
    text = "é a@b.co 1.2.3.4.5 999.1.1.1 x 4111 1111 1111 1111 and 4111-1111-1111-1112 or +1 (988) 555-2485"
    got = private_data.find(frame(spark, [(1, text), (2, None)])).select("doc_id", private_data.as_text(F.col("base")).alias("s"))
    assert {r.doc_id: r.s for r in got.collect()} == {1: "email:2:8,ip:9:16,card:31:50,phone:78:95", 2: ""}
    hidden = {r.doc_id: r.text for r in private_data.masked(frame(spark, [(1, "to a@b.co now"), (2, None)])).collect()}
    assert hidden == {1: "to <email> now", 2: None}


def test_personal_data_by_context(spark):
    # Invented addresses and numbers.  Each of three words introduces one known form.
    rows = [(i, f"call +{i} (988) 555-{i}85 or write {chr(55 + i) * 5}@b.co or pay 4111 1111 1111 1111 for {i} days") for i in range(10, 30)]
    new = {
        40: "please call 555 0172 today", 41: "or write x-77 soon", 42: "they pay DE89 3704 0044 0532 0130 00 now",
        43: "wait for 12 days", 44: "to a@b.co 31 times",
    }
    docs = frame(spark, rows + list(new.items()))
    hidden = {r.doc_id: r.text for r in private_data.masked(docs).collect()}
    assert {i: hidden[i] for i in new} == {
        40: "please call <id> today", 41: "or write <id> soon", 42: "they pay <id> now", 43: new[43], 44: "to <email> 31 times",
    }


def test_mix_meets_budgets_exactly(spark):
    rows = [(i, "w " * (i % 9), "abc"[i % 3]) for i in range(90)] + [(90, "v " * 700, None), (91, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = source_mix.mix_plan(docs).join(docs.select("doc_id", "source"), "doc_id")
    sums = plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.first("source_size").alias("size"))
    rows = sums.collect()
    assert all(abs(r.taken - r.target) <= 1 and r.target <= 3 * r.size for r in rows)
    assert abs(sum(r.target for r in rows) - sum(r.size for r in rows)) < 1e-6
    assert plan.filter("taken > 3 * size").count() == 0
    taken = source_mix.mixed(docs).select(F.sum(F.regexp_count("text", F.lit(r"\S+")))).first()[0]
    assert taken == sum(r.taken for r in rows)


def test_mix_keeps_columns_of_any_name_and_empty_tables(spark):
    rows = [(i, "w " * 9, "ab"[i % 2], i, "x", None) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target long, epochs string, `source_size` int")
    got = source_mix.mixed(docs)
    assert got.schema == docs.schema and all(r.target == r.doc_id and r.epochs == "x" for r in got.collect()) and got.count() > 0
    assert source_mix.mixed(docs.limit(0)).count() == 0


def test_texts_with_very_many_identifiers(spark):
    """A made-up server log: time grows with its addresses, and places hold across blocks of them."""
    log = "\n".join(f"é host{i % 7} 10.{i % 300}.{i // 256}.7 GET" for i in range(30000))
    want = [(m.start(), m.end()) for m in re.finditer(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", log) if int(m[0].split(".")[1]) < 256]
    docs = frame(spark, [(1, log)])
    got = private_data.find(docs).select(F.explode("base").alias("s")).select("s.*").collect()
    assert [(r.start, r.end) for r in got if r.kind == "ip"] == want
    rest = private_data.masked(docs).first().text
    assert rest.count("<ip>") == len(want) and rest.startswith("é host0 <ip> GET\né host1")
