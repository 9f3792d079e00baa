"""Act numbers, citations, ranked search and file recovery against direct versions, on acts made up for the test."""

import math
import random
import re
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from acervo.functions.acts import act_number, cited_acts, named_act
from acervo.operators import citations, search
from acervo.operators.recovery import misnamed_files


def test_citations_in_all_forms(spark):
    text = (
        "a Resolução nº 12/2019, a RESOLUCAO N° 7, de 3 de março de 2020; a resolução no  9/2001 e "
        "Resolução nº 1234567890/2001, Resolução nº 5/20199, Resolução nº 6, de 123 de maio de 2001, Resolução nº 8,de 1 de maio de 2001, "
        "Resolução nº 4, de 1 de MARÇO\nde 1999."
    )
    rows = spark.createDataFrame([(text,), (None,), ("",)], "t string").select(cited_acts("t").alias("c")).collect()
    assert [[tuple(c) for c in r.c or []] for r in rows] == [[(12, "2019"), (7, "2020"), (9, "2001"), (4, "1999")], [], []]
    titles = [("Resolução nº 3/2011 e mais", 3, (3, "2011")), (" \n Resolução nº 3 x", 3, None), ("A Resolução nº 3/2011", None, None), ("Resolução nº 1234567890", None, None)]
    got = spark.createDataFrame([t[:1] for t in titles], "t string").select(act_number("t").alias("n"), named_act("t").alias("a")).collect()
    assert [(r.n, r.a and tuple(r.a)) for r in got] == [t[1:] for t in titles]


@pytest.mark.parametrize("block", [1, 3, 10_000])
def test_missing_numbers_within_and_between_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(citations, "NUMBERS_PER_BLOCK", block)
    draw = random.Random(block)
    rows = [(draw.choice("ab"), draw.choice(["2019", "2019.0", "2020", None]), f"Resolução nº {draw.randint(1, 60)} de algo") for _ in range(90)]
    rows += [("c", "2019", "Resolução nº 5"), ("c", "2019", None), ("c", "2018", "Anexo")]
    seen = {}
    for place, year, title in rows:
        if year and title and title.startswith("Res"):
            seen.setdefault((place, year[:4]), set()).add(int(title.split()[2]))
    want = [(*key, n) for key, numbers in seen.items() for n in range(min(numbers), max(numbers)) if n not in numbers]
    gaps = citations.missing_numbers(spark.createDataFrame(rows, "colecao string, ano string, titulo string")).collect()
    assert sorted((g.colecao, g.ano, n) for g in gaps for n in range(g.from_number, g.to_number + 1)) == sorted(want)
    assert all(g.missing == g.to_number - g.from_number + 1 for g in gaps)
    edges = {(g.colecao, g.ano, g.to_number + 1) for g in gaps}
    assert not edges & {(g.colecao, g.ano, g.from_number) for g in gaps}


def test_citation_network_and_acts_in_force(spark):
    r = "Resolução nº {}/{}".format
    rows = [
        (1, "a", 1, r(1, 2001), "texto"), (2, "a", 2, r(2, 2001), f"Fica revogada a {r(1, 2001)}, cita {r(1, 2001)} e {r(2, 2001)}."),
        (3, "a", 3, r(3, 2002), f"revoga a {r(2, 2001)} e não revoga a {r(9, 2009)}"), (4, "a", 4, r(4, 2002), f"Revoga a {r(1, 2001)} xrevoga a {r(3, 2002)}"),
        (5, "b", 1, r(1, 2001), f"revoga a {r(2, 2001)}"), (6, "a", 5, r(1, 2001), None), (7, "a", 6, None, f"revoga a {r(3, 2002)}"),
    ]
    acts = spark.createDataFrame(rows, "row_id long, colecao string, seq int, titulo string, texto string")
    network = {tuple(x) for x in citations.citation_network(acts).collect()}
    assert network == {
        (2, 1, "2001", 2, 1), (3, 2, "2001", 1, 2), (3, 9, "2009", 1, None), (4, 1, "2001", 1, 1), (4, 3, "2002", 1, 3),
        (5, 2, "2001", 1, None), (7, 3, "2002", 1, 3),
    }
    force = {tuple(x) for x in citations.in_force(acts).collect()}
    assert force == {
        ("a", 1, "2001", 2, "2001", 3, "2002", 2), ("a", 2, "2001", 3, "2002", 3, "2002", 1), ("a", 3, "2002", None, None, 3, "2002", 0),
        ("a", 4, "2002", None, None, 4, "2002", 0), ("b", 1, "2001", None, None, 1, "2001", 0),
    }
    long = [(i, "a", i, r(i, 2001), f"revoga a {r(i - 1, 2001)}") for i in range(1, 21)]
    chain = citations.in_force(spark.createDataFrame(long, acts.schema)).collect()
    assert {(x.numero, x.current_numero, x.steps) for x in chain} == {(i, 20, 20 - i) for i in range(1, 21)}
    assert citations.in_force(acts.limit(0)).count() == 0 and citations.citation_network(acts.limit(0)).count() == 0


def plain_words(text):
    letters = "".join(c for c in unicodedata.normalize("NFKD", text or "") if not unicodedata.combining(c))
    return re.findall(r"[^\W_]+", letters.lower())


def test_search_scores_equal_a_direct_computation(spark, tmp_path):
    draw, vocabulary = random.Random(3), "saúde MENTAL rede água café plano conselho ação 2020 ﬁm".split()
    texts = {f"p{i}": " ".join(draw.choices(vocabulary, k=draw.randint(0, 40))) for i in range(12)}
    rows = [(i, draw.choice(vocabulary) if i % 3 else None, "rede-água" if i % 5 == 0 else None, None, draw.choice([*texts, None, "gone"])) for i in range(60)]
    given = spark.createDataFrame(rows, "row_id long, titulo string, descricao string, tags string, caminho_completo string")
    path = str(tmp_path / "index")
    search.write_index(given, spark.createDataFrame(list(texts.items()), "path string, texto string"), path)
    words = {r[0]: Counter(w for part in (*r[1:4], texts.get(r[4])) for w in plain_words(part)) for r in rows}
    mean = sum(sum(c.values()) for c in words.values()) / len(rows)

    def score(own, phrase):
        total = 0.0
        for word in sorted(set(plain_words(phrase))):
            df, tf, d = sum(word in c for c in words.values()), own[word], sum(own.values())
            total += math.log(1 + (len(rows) - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * d / mean)) if tf else 0
        return round(total, 6)

    for phrase in ("saude mental", "Ação, café! café", "nothing", ""):
        want = sorted(((-score(own, phrase), i) for i, own in words.items() if score(own, phrase) > 0))[:7]
        got = search.search(spark, path, phrase, 7).collect()
        assert [r.row_id for r in got] == [i for _, i in want] and [r.rank for r in got] == list(range(1, len(want) + 1))
        assert all(abs(r.score + s) < 2e-6 for r, (s, _) in zip(got, want))
    plan = search.search(spark, path, "mental")._jdf.queryExecution().toString()
    assert "texto" not in plan and "PartitionFilters: [isnotnull(folder" in plan


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misnamed_files_find_the_nearest_act(spark):
    draw = random.Random(8)
    names = [f"Resolucao {draw.randint(1, 6)} de {draw.choice(['maio', 'junho'])} de 20{draw.randint(10, 12)}" for _ in range(60)] + ["Anexo", ""]
    acts = [(i, draw.choice("ab"), draw.choice(["2010", "2011"]), name) for i, name in enumerate(names)]
    texts = [f"file:/x/{draw.choice('ab')}/{draw.choice(['2010', '2011'])}/{name.replace('de', draw.choice(['de', 'DE', 'da', 'dxe']), 1)}.pdf" for name in names]
    texts = sorted(set(texts))
    want = {}
    for path in texts:
        *folders, name = path.removesuffix(".pdf").split("/")
        near = []
        for i, place, year, own in acts:
            distance = edits(name.lower(), own.lower())
            same = re.findall("[0-9]+", name) == re.findall("[0-9]+", own) != []
            if place in folders and same and distance <= 0.1 * max(len(name), len(own)):
                near.append((distance, year not in folders, i))
        if near:
            want[path] = (min(near)[2], min(near)[0], len(near))
    got = misnamed_files(
        spark.createDataFrame([(t,) for t in texts], "path string"),
        spark.createDataFrame(acts, "row_id long, colecao string, ano_dir string, nome string"),
    )
    assert want and {r.path: (r.row_id, r.distance, r.candidates) for r in got.select("*").collect()} == want
    assert got.filter(F.col("distance") > 0).count() > 0
