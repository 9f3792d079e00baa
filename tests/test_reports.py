"""Listing and corpus reports against single-machine statements of their rules."""

import math
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from acervo.plans import jobs
from tests import brute
from tests.compare import duck


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001, odd_dir):
    if request.param == "odd":
        if odd_dir is None:
            pytest.skip("no odd-rows copy")
        return odd_dir
    return sf001


def year(a):
    return None if a is None else re.sub(r"\.0$", "", a)


def states(tables):
    return {k: (r, brute.page_state(r)) for k, r in brute.latest_pages(tables).items()}


def test_crawl_frontier_plan(spark, tables):
    st = states(tables)
    cols = {r["colecao"] for r in brute.rows(tables, "listing_html")}
    want = set()
    for c in cols:
        for y in range(2025, 1987, -1):
            a = str(y)
            mine = [(p, s[2]) for (cc, aa, p), (_, s) in st.items() if cc == c and aa == a]
            if any(e for _, e in mine):
                continue
            nxt = max((p for p, _ in mine), default=0) + 1
            b = 20 * (nxt - 1)
            url = f"https://atos.example.gov.invalid/{c}/atos-normativos/resolucoes/{a}" + (f"?b_start:int={b}" if b > 0 else "")
            want.add((c, a, nxt, b, url))
    assert set(map(tuple, jobs.crawl_frontier_plan(spark, tables).collect())) == want


def test_page_fetch_failures(spark, tables):
    st = states(tables)
    all_pages = defaultdict(set)
    for r in brute.rows(tables, "listing_html"):
        all_pages[(r["colecao"], r["ano"])].add(r["pagina"])
    want = set()
    by_year = defaultdict(list)
    for (c, a, p), (_, s) in st.items():
        by_year[(c, a)].append((p, s))
    for (c, a), items in by_year.items():
        failed = [p for p, s in items if s[0]]
        if not failed:
            continue
        f = min(failed)
        lost = sum(1 for p in all_pages[(c, a)] if p > f)
        earlier = any(s[1] and p < f for p, s in items)
        want.add((c, a, f, lost, earlier))
    assert set(map(tuple, jobs.page_fetch_failures(spark, tables).collect())) == want


def test_partial_snapshot_checkpoints(spark, tables):
    recs = brute.listing_records(tables)
    want = set()
    for c in {r[0] for r in recs}:
        for g in range(1, 9):
            hi = 2025 - 5 * (g - 1)
            lo = max(hi - 4, 1988)
            n = sum(1 for r in recs if r[0] == c and re.fullmatch(r"[0-9]{4}", r[1]) and lo <= int(r[1]) <= 2025
                    and int(r[1]) >= 2025 - 5 * g + 1)
            want.add((c, g, str(lo), n))
    assert set(map(tuple, jobs.partial_snapshot_checkpoints(spark, tables).collect())) == want


def current_rows(tables):
    meta = brute.rows(tables, "resolution_meta")
    newest = {}
    for r in meta:
        newest[r["colecao"]] = max(newest.get(r["colecao"], r["snapshot_ts"]), r["snapshot_ts"])
    groups = {}
    for r in meta:
        if r["snapshot_ts"] != newest[r["colecao"]]:
            continue
        key = tuple(v for k, v in r.items() if k != "row_id")
        if key not in groups or r["row_id"] < groups[key]["row_id"]:
            groups[key] = r
    return list(groups.values())


def test_collection_year_gaps(spark, tables):
    cur = current_rows(tables)
    st = states(tables)
    fetched = Counter((r["colecao"], r["ano"]) for r in brute.rows(tables, "listing_html"))
    want = set()
    for c in {r["colecao"] for r in cur}:
        years = {year(r["ano"]) for r in cur if r["colecao"] == c}
        for y in range(1988, 2026):
            a = str(y)
            if a in years:
                continue
            p1 = st.get((c, a, 1))
            want.add((c, a, fetched[(c, a)], bool(p1 and p1[1][2])))
    assert set(map(tuple, jobs.collection_year_gaps(spark, tables).collect())) == want


def test_listing_snapshot_reconcile(spark, tables):
    recs = brute.listing_records(tables)
    left = defaultdict(list)
    for r in recs:
        if r[5]:
            left[(r[0], year(r[1]), r[5])].append(r[4])
    right = defaultdict(list)
    for r in current_rows(tables):
        if r["link"]:
            right[(r["colecao"], year(r["ano"]), r["link"])].append(r["titulo"])
    want = {(*k, "listing_only") for k in left.keys() - right.keys()} | {(*k, "snapshot_only") for k in right.keys() - left.keys()}
    got = jobs.listing_snapshot_reconcile(spark, tables).collect()
    assert {tuple(r[:4]) for r in got} == want
    for r in got:
        side = left if r["side"] == "listing_only" else right
        assert r["titulo"] in side[(r["colecao"], r["ano"], r["link"])]


def corpus(tables):
    cols, plan = duck(tables, open(jobs.__file__.replace("plans/jobs.py", "operators/download_plan.sql")).read())
    cols_m, cur = duck(tables, "SELECT * FROM resolution_meta")
    meta = {r[0]: dict(zip(cols_m, r)) for r in cur}
    recs, _ = brute.texts(tables)
    by_key = {}
    for p, r in recs.items():
        if r["chave"] not in by_key or p > by_key[r["chave"]]["path"]:
            by_key[r["chave"]] = r
    out = []
    for row in plan:
        d = dict(zip(cols, row))
        m = meta[d["row_id"]]
        key = d["target"][:-4]
        t = by_key.get(key) or {}
        out.append(dict(row_id=d["row_id"], colecao=d["colecao"], ano=m["ano"], titulo=m["titulo"], chave=key,
                        caminho_completo=t.get("path"), texto=t.get("texto"), tamanho_texto=t.get("tamanho_texto"),
                        tem_erro=t.get("tem_erro"), metodo_extracao=t.get("metodo_extracao")))
    return out, recs, [dict(zip(cols, r)) for r in plan]


def test_corpus_reports(spark, tables):
    rows, recs, plan = corpus(tables)
    by_col = defaultdict(list)
    for r in rows:
        by_col[r["colecao"]].append(r)
    assert set(map(tuple, jobs.match_rate(spark, tables).collect())) == {
        (c, len(rs), sum(r["texto"] is not None for r in rs)) for c, rs in by_col.items()
    }
    total, ok = len(rows), sum(r["tem_erro"] is False for r in rows)
    got = jobs.extraction_coverage(spark, tables).collect()[0]
    assert (got["total"], got["ok"]) == (total, ok)
    assert got["pct"] == (None if total == 0 else math.floor(1000 * ok / total + 0.5) / 10)
    assert Counter(map(tuple, jobs.method_counts(spark, tables).collect())) == Counter(
        Counter(r["metodo_extracao"] for r in rows if r["tem_erro"] is False).items()
    )
    per_year = defaultdict(lambda: [0, 0])
    for r in rows:
        per_year[(r["colecao"], r["ano"])][0] += 1
        per_year[(r["colecao"], r["ano"])][1] += (r["tamanho_texto"] or 0) > 0
    assert set(map(tuple, jobs.rows_per_year(spark, tables).collect())) == {(*k, *v) for k, v in per_year.items()}
    with_text = [r for r in rows if (r["tamanho_texto"] or 0) > 0]
    assert tuple(jobs.rows_with_text(spark, tables).collect()[0]) == (len(with_text), len({r["caminho_completo"] for r in with_text}))
    recent = {r["row_id"] for r in rows if r["ano"] and re.fullmatch(r"[0-9]{4}", year(r["ano"])) and "2020" <= year(r["ano"]) <= "2025"}
    assert {r["row_id"] for r in jobs.recent_years_corpus(spark, tables).collect()} == recent
    term = unicodedata.normalize("NFKD", "ção")
    hits = {r["row_id"]: len(re.findall(re.escape(term), r["texto"], re.I)) for r in rows if r["texto"]}
    assert {(r["row_id"], r["hits"]) for r in jobs.text_search(spark, tables).collect()} == {(k, v) for k, v in hits.items() if v}
    keys = {p["target"][:-4] for p in plan}
    assert {r["path"] for r in jobs.unmatched_texts(spark, tables).collect()} == {p for p, r in recs.items() if r["chave"] not in keys}


def test_text_reports(spark, tables):
    recs, _ = brute.texts(tables)
    vals = list(recs.values())
    totals = Counter((r["tem_erro"], r["metodo_extracao"]) for r in vals)
    assert set(map(tuple, jobs.extraction_totals(spark, tables).collect())) == {(*k, n) for k, n in totals.items()}
    per = defaultdict(list)
    for r in vals:
        per[r["ano"]].append(r)
    want = set()
    for a, rs in per.items():
        for m in {r["metodo_extracao"] for r in rs}:
            mine = [r for r in rs if r["metodo_extracao"] == m]
            want.add((a, m, len(mine), round(len(mine) / len(rs), 9), round(sum(r["tamanho_texto"] for r in mine) / len(mine), 9)))
    got = {(r[0], r[1], r[2], round(r[3], 9), round(r[4], 9)) for r in jobs.method_win_rates(spark, tables).collect()}
    assert got == want
    ok = defaultdict(list)
    for r in vals:
        if not r["tem_erro"]:
            ok[r["ano"]].append(r)
    want = set()
    for a, rs in ok.items():
        for rank, r in enumerate(sorted(rs, key=lambda r: (-r["tamanho_texto"], r["path"]))[:5], 1):
            want.add((a, rank, r["path"], r["tamanho_texto"]))
    assert set(map(tuple, jobs.longest_texts_top_k(spark, tables).collect())) == want
    for r in jobs.text_length_quantiles(spark, tables).collect():
        lengths = sorted(x["tamanho_texto"] for x in ok[r["ano"]])
        n = len(lengths)
        assert r["docs"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, x in enumerate(lengths) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1, (q, v, lengths)
    trunc = {(p, r["full_chars"]) for p, r in recs.items() if r["texto"].endswith("... [TEXTO_TRUNCADO]") and r["tamanho_texto"] == 50020}
    assert set(map(tuple, jobs.truncated_texts(spark, tables).collect())) == trunc


def test_distinct_titles_sketch_within_two_percent(spark, sf001):
    """The sketch path (exact counting switched off) stays within 2% of the exact count,
    on the landed titles and on a generated column with many distinct values."""
    from pyspark.sql import functions as F

    from acervo.operators.metadata import distinct_titles_estimate
    from acervo.sources.tables import read_table

    meta = read_table(spark, sf001, "resolution_meta")
    many = spark.range(0, 200_000).select(
        F.concat(F.lit("c"), (F.col("id") % 3).cast("string")).alias("colecao"),
        F.concat(F.lit("title "), (F.col("id") % 90_001).cast("string")).alias("titulo"),
    )
    for df in (meta, many):
        exact = {r[0]: r[1] for r in df.filter("titulo is not null").groupBy("colecao")
                 .agg(F.count_distinct("titulo")).collect()}
        got = {r["colecao"]: r["distinct_titles"] for r in distinct_titles_estimate(df, exact_below=0).collect()}
        assert set(got) == set(exact)
        for c, n in exact.items():
            assert abs(got[c] - n) <= 0.02 * n, (c, got[c], n)


def test_collection_summary(spark, tables):
    pages, snaps, newest = defaultdict(set), defaultdict(set), {}
    for r in brute.rows(tables, "listing_html"):
        pages[r["colecao"]].add((r["ano"], r["pagina"]))
    meta = brute.rows(tables, "resolution_meta")
    for r in meta:
        snaps[r["colecao"]].add(r["snapshot_ts"])
        newest[r["colecao"]] = max(newest.get(r["colecao"], r["snapshot_ts"]), r["snapshot_ts"])
    current = defaultdict(set)
    for r in meta:
        if r["snapshot_ts"] == newest[r["colecao"]]:
            current[r["colecao"]].add(tuple((k, v) for k, v in sorted(r.items()) if k != "row_id"))
    records = Counter(rec[0] for rec in brute.listing_records(tables))
    tri = brute.triage(tables)
    files = Counter(t["colecao"] for t in tri.values())
    valid = Counter(t["colecao"] for t in tri.values() if t["valido"])
    recs, _ = brute.texts(tables)
    ok = Counter(r["colecao"] for r in recs.values() if not r["tem_erro"])
    want = {
        (c, len(pages[c]), records[c], len(snaps[c]), len(current[c]), files[c], valid[c], ok[c])
        for c in set(pages) | set(snaps)
    }
    assert set(map(tuple, jobs.collection_summary(spark, tables).collect())) == want


def current_rows(tables):
    """Current metadata: each collection's newest snapshot, copies (row_id aside) counted once."""
    meta = brute.rows(tables, "resolution_meta")
    newest = {}
    for r in meta:
        newest[r["colecao"]] = max(newest.get(r["colecao"], r["snapshot_ts"]), r["snapshot_ts"])
    best = {}
    for r in meta:
        if r["snapshot_ts"] == newest[r["colecao"]]:
            k = tuple((c, v) for c, v in sorted(r.items()) if c != "row_id")
            best[k] = min(best.get(k, r["row_id"]), r["row_id"])
    return [dict(k, row_id=rid) for k, rid in best.items()]


def test_title_variants(spark, tables):
    groups = defaultdict(list)
    for r in current_rows(tables):
        t = r["titulo"]
        if t is None or t == "":
            continue
        groups[(r["colecao"], " ".join(unicodedata.normalize("NFKD", t).lower().split()))].append(t)
    want = {(c, n, len(set(ts)), len(ts)) for (c, n), ts in groups.items() if len(set(ts)) >= 2}
    assert set(map(tuple, jobs.title_variants(spark, tables).collect())) == want


def test_ocr_backlog(spark, tables):
    recs, _ = brute.texts(tables)
    ocr_ok = {r["path"] for r in brute.rows(tables, "strategy_outputs")
              if r["metodo"] == "ocr" and r["erro"] is None and r["pages"] is not None}
    want = {(p, r["chave"], r["length"], r["page_markers"], p in ocr_ok)
            for p, r in recs.items() if r["metodo_extracao"] == "ERROR_ALL_METHODS_FAILED"}
    assert set(map(tuple, jobs.ocr_backlog(spark, tables).collect())) == want


def test_listing_year_status(spark, tables):
    st = states(tables)
    years = defaultdict(list)
    for (c, a, p), (_, s) in st.items():
        years[(c, a)].append((p, s))
    want = set()
    for (c, a), pages in years.items():
        empties = sorted(p for p, s in pages if s[2])
        first = empties[0] if empties else None
        failed = first is not None and dict(pages)[first][0]
        want.add((c, a, first, max(p for p, _ in pages), failed))
    assert set(map(tuple, jobs.listing_year_status(spark, tables).collect())) == want


def test_title_variants_on_built_rows(spark):
    from acervo.operators.metadata import title_variants

    # Made-up titles: case, white space and a ligature (NFKD) variant of one act; null and empty titles;
    # a repeated identical title that is not a variant.
    df = spark.createDataFrame(
        [("c", "Resolução Nº 1"), ("c", "resolução  nº 1"), ("c", "RESOLUÇÃO\tNº 1 "), ("c", "Resolução Nº 1"),
         ("c", "Oﬁcio 2"), ("c", "Ofício 2"), ("c", "Ofício 2"), ("c", None), ("c", ""), ("d", "resolução nº 1")],
        "colecao string, titulo string",
    )
    got = {(r["colecao"], r["normal_title"]): (r["variants"], r["rows"]) for r in title_variants(df).collect()}
    want = {}
    groups = defaultdict(list)
    for c, t in df.collect():
        if t:
            groups[(c, " ".join(unicodedata.normalize("NFKD", t).lower().split()))].append(t)
    for k, ts in groups.items():
        if len(set(ts)) >= 2:
            want[k] = (len(set(ts)), len(ts))
    assert got == want and len(want) == 1
