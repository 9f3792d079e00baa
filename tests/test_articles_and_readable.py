"""Articles of acts, and the choice among several readings of a file, on made-up texts."""

import re

from acervo.operators import readable
from acervo.operators.articles import pieces, split_articles
from acervo.operators.readable import readable_texts


def test_articles_follow_each_other():
    text = "Resolve: Art. 1o Criar. Conforme Art. 1o e Art. 3, Art.\n02 Publicar. Part. 3 não conta. Art. 4 nem isto. Art. 3"
    got = list(pieces(text))
    assert got == [(0, "Resolve: "), (1, "Art. 1o Criar. Conforme Art. 1o e Art. 3, "),
                   (2, "Art.\n02 Publicar. Part. 3 não conta. Art. 4 nem isto. "), (3, "Art. 3")]
    assert "".join(part for _, part in got) == text
    assert list(pieces("Art. 1 só")) == [(1, "Art. 1 só")]
    assert list(pieces("")) == []
    digits = "Art. " + "9" * 6000
    assert list(pieces(digits)) == [(0, digits)]


def test_split_articles_of_odd_and_long_texts(spark):
    long = "".join(f"Art. {i} texto " for i in range(1, 20001))
    texts = [("a.pdf", long), ("b.pdf", None), ("c.pdf", ""), ("d.pdf", "sem artigo"), ("d.pdf", "sem artigo")]
    df = spark.createDataFrame(texts, "path string, texto string")
    got = split_articles(df).collect()
    assert [r.artigo for r in got if r.path == "a.pdf"] == list(range(1, 20001))
    assert sorted((r.path, r.artigo, r.texto) for r in got if r.path != "a.pdf") == [("d.pdf", 0, "sem artigo")] * 2
    assert split_articles(df.limit(0)).count() == 0


def test_garbled_layer_is_passed_over(spark):
    schema = "path string, colecao string, metodo string, ordem int, texto string"
    rows = [
        ("1.pdf", "c", "um", 1, "xq zzk wwp"), ("1.pdf", "c", "dois", 2, "o conselho resolve"),
        ("2.pdf", "c", "um", 1, "O Conselho resolve tudo"), ("2.pdf", "c", "dois", 2, "o conselho resolve"),
        # Half as many known words as the best text are enough; no known word at all leaves the first.
        ("3.pdf", "c", "um", 1, "conselho abc"), ("3.pdf", "c", "dois", 2, "conselho resolve"),
        ("4.pdf", "d", "dois", 2, "único"), ("4.pdf", "d", "tres", 3, ""),
    ]
    df = spark.createDataFrame(rows, schema)
    got = {r.path: tuple(r)[1:] for r in readable_texts(df).collect()}
    assert got == {
        "1.pdf": ("dois", "o conselho resolve", 3, 3, True),
        "2.pdf": ("um", "O Conselho resolve tudo", 4, 3, False),
        "3.pdf": ("um", "conselho abc", 2, 1, False),
        "4.pdf": ("dois", "único", 1, 0, False),
    }
    assert readable_texts(df.limit(0)).count() == 0


def test_words_are_counted_without_a_group_for_each_file_and_word(spark, monkeypatch):
    plans, save = [], readable.materialize
    monkeypatch.setattr(readable, "materialize", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or save(df))
    rows = [
        # A word that only one file has is not known, however often and in however many of its texts it stands.
        ("1.pdf", "c", "um", 1, "só só resolve"), ("1.pdf", "c", "dois", 2, "só conselho conselho resolve"),
        ("2.pdf", "c", "um", 1, "conselho resolve"), ("2.pdf", "c", "um", 1, "conselho resolve"),
        ("3.pdf", "c", "um", 1, None), ("3.pdf", "c", "dois", 2, "..."), ("4.pdf", None, "um", 1, "conselho"), ("5.pdf", None, "um", 1, "conselho"),
        (None, "c", "um", 1, "resolve isto"), ("6.pdf", "c", "um", 1, "isto"),
    ]
    got = readable_texts(spark.createDataFrame(rows, "path string, colecao string, metodo string, ordem int, texto string"))
    assert sorted(tuple(r) for r in got.collect()) == [
        ("1.pdf", "dois", "só conselho conselho resolve", 4, 3, True),
        ("2.pdf", "um", "conselho resolve", 2, 4, False),
        ("2.pdf", "um", "conselho resolve", 2, 4, False),
        ("3.pdf", "um", None, None, 0, False),
        ("4.pdf", "um", "conselho", 1, 0, False),
        ("5.pdf", "um", "conselho", 1, 0, False),
        ("6.pdf", "um", "isto", 1, 1, False),
    ]
    groups = re.findall(r"Aggregate \[([^\]]*)\]", "".join(plans))
    assert groups and not [g for g in groups if "path#" in g and "word#" in g]
