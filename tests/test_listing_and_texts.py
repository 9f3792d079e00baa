"""Listing ingest and text extraction against the single-machine statements."""

from collections import Counter

import pytest

from acervo.plans import jobs
from tests import brute

TEXT_COLS = ["path", "chave", "colecao", "ano", "nome", "texto", "tamanho_texto", "tem_erro", "metodo_extracao"]


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001, odd_dir):
    if request.param == "odd":
        if odd_dir is None:
            pytest.skip("no odd-rows copy")
        return odd_dir
    return sf001


def test_listing_crawl_ingest(spark, tables):
    got = Counter(tuple(r) for r in jobs.listing_crawl_ingest(spark, tables).collect())
    want = Counter(brute.listing_records(tables))
    assert got == want


def test_text_extraction(spark, tables):
    got = {r["path"]: tuple(r) for r in jobs.text_extraction(spark, tables).collect()}
    want_recs, _ = brute.texts(tables)
    want = {p: tuple(r[c] for c in TEXT_COLS) for p, r in want_recs.items()}
    assert got.keys() == want.keys()
    bad = [p for p in want if got[p] != want[p]]
    assert not bad, (bad[:3], [got[p] for p in bad[:1]], [want[p] for p in bad[:1]])


def test_page_capped_extraction(spark, tables):
    got = {r["path"]: tuple(r) for r in jobs.page_capped_extraction(spark, tables, 3).collect()}
    want_recs, _ = brute.texts(tables, max_pages=3)
    cols = ["path", "chave", "texto", "tamanho_texto", "tem_erro", "metodo_extracao"]
    assert got == {p: tuple(r[c] for c in cols) for p, r in want_recs.items()}


def test_strategy_attempt_log(spark, tables):
    got = Counter(tuple(r) for r in jobs.strategy_attempt_log(spark, tables).collect())
    _, attempts = brute.texts(tables)
    assert got == Counter(attempts)


def test_extraction_progress_marks(spark, tables):
    recs, _ = brute.texts(tables)
    want, s, e = [], 0, 0
    for n, p in enumerate(sorted(recs), 1):
        m = recs[p]["metodo_extracao"]
        s += m.startswith("SUCCESS_")
        e += m.startswith("ERROR_")
        if n % 10 == 0:
            want.append((n, s, e))
    assert sorted(tuple(r) for r in jobs.extraction_progress_marks(spark, tables).collect()) == want


def test_unicode_anomaly_report(spark, tables):
    import unicodedata

    recs, _ = brute.texts(tables)
    spaces = {c for c in map(chr, range(0x3001)) if c.isspace()} - {" "}
    want = set()
    for p, r in recs.items():
        t = r["joined"]
        if not r["metodo_extracao"].startswith("SUCCESS_") or t is None:
            continue
        odd = sum(ch in spaces for ch in t)
        if unicodedata.normalize("NFKD", t) != t or odd:
            changes = sum(unicodedata.normalize("NFKD", ch) != ch for ch in t)
            want.add((p, changes, odd, sum(ord(ch) > 0xFFFF for ch in t)))
    assert set(tuple(r) for r in jobs.unicode_anomaly_report(spark, tables).collect()) == want


def test_top_terms_and_duplicates(spark, tables):
    import unicodedata

    def terms_of(text):
        out, cur = [], []
        for ch in text:
            cat = unicodedata.category(ch)
            if cat[0] in "LM" or cat == "Nd":
                cur.append(ch)
            elif cur:
                out.append("".join(cur))
                cur = []
        if cur:
            out.append("".join(cur))
        return out

    recs, _ = brute.texts(tables)
    ok = [r for r in recs.values() if not r["tem_erro"]]
    groups = {}
    for r in ok:
        groups.setdefault(r["texto"], []).append(r["path"])
    want_dups = {(min(ps), len(ps), tuple(sorted(ps))) for ps in groups.values() if len(ps) >= 2}
    got_dups = {(r[0], r[1], tuple(r[2])) for r in jobs.exact_duplicate_texts(spark, tables).collect()}
    assert got_dups == want_dups
    docs = {}
    for r in ok:
        terms = {t.lower() for t in terms_of(r["texto"])}
        for t in terms:
            if len(t) > 1:
                docs[(r["ano"], t)] = docs.get((r["ano"], t), 0) + 1
    per_year = {}
    for (a, t), n in docs.items():
        per_year.setdefault(a, []).append((-n, t))
    want = set()
    for a, items in per_year.items():
        for rank, (negn, t) in enumerate(sorted(items)[:10], 1):
            want.add((a, rank, t, -negn))
    assert set(tuple(r) for r in jobs.top_terms_per_year(spark, tables).collect()) == want
