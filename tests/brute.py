"""Straightforward single-machine statements of the listing and text rules,
used to check the Spark jobs on small tables."""

from __future__ import annotations

import os
import re
import unicodedata

import pyarrow.parquet as pq

from acervo.functions.html_items import parse_page

NO_ITEMS = "Atualmente não existem itens nessa pasta."
ALL_FAILED = "ERROR_ALL_METHODS_FAILED: Nenhuma biblioteca conseguiu extrair texto."


def rows(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def latest_pages(tables_dir):
    best = {}
    for r in rows(tables_dir, "listing_html"):
        k = (r["colecao"], r["ano"], r["pagina"])
        if k not in best or (r["fetched_at"], r["fetch_id"]) > (best[k]["fetched_at"], best[k]["fetch_id"]):
            best[k] = r
    return best


def page_state(r):
    failed = r["http_status"] != 200 or r["html"] is None
    if failed:
        return True, False, True, []
    p = parse_page(r["html"])
    other = (not p["has_container"]) or p["has_sentence"] or not p["items"]
    return failed, other, failed or other, p["items"]


def listing_records(tables_dir):
    pages = latest_pages(tables_dir)
    states = {k: page_state(r) for k, r in pages.items()}
    first_empty = {}
    for (c, a, p), st in states.items():
        if st[2]:
            first_empty[(c, a)] = min(first_empty.get((c, a), p), p)
    out = []
    for (c, a, p), st in states.items():
        fe = first_empty.get((c, a))
        if fe is not None and p >= fe:
            continue
        for i, it in enumerate(st[3], 1):
            out.append((c, a, p, i, it["titulo"], it["link"], it["descricao"], it["tags"],
                        it["data_publicacao"], it["hora_publicacao"]))
    return out


def py_join(pages):
    kept = [p.strip() for p in pages if p is not None and p.strip()]
    return " ".join(kept) if kept else None


def clean(text):
    t = unicodedata.normalize("NFKD", text)
    t = " ".join(t.split())
    full = len(t)
    if len(t) > 50000:
        t = t[:50000] + "... [TEXTO_TRUNCADO]"
    return t, full


def triage(tables_dir):
    out = {}
    for r in rows(tables_dir, "pdf_files"):
        path = r["path"]
        if not path.endswith(".pdf"):
            continue
        parts = path.split("/")
        c, a, name = parts[-3], parts[-2], parts[-1]
        nome = name.rsplit(".", 1)[0] if "." in name else name
        b = r["content"]
        if r["length"] < 100:
            motivo = "Arquivo não existe ou é muito pequeno"
        elif not b.startswith(b"%PDF-"):
            motivo = "Arquivo não é um PDF válido"
        elif b"/Root" not in b:
            motivo = "Arquivo corrompido (sem objeto /Root)"
        else:
            motivo = None
        markers = len(re.findall(rb"/Type /Page(?!s)", b))
        out[path] = dict(path=path, chave=f"{c}/{a}/{nome}", colecao=c, ano=a, nome=nome, length=r["length"],
                         valido=motivo is None, motivo=motivo, page_markers=markers)
    return out


def texts(tables_dir, max_pages=None):
    order = sorted((r for r in rows(tables_dir, "strategy_order") if r["habilitado"]), key=lambda r: r["ordem"])
    latest = {}
    for r in rows(tables_dir, "strategy_outputs"):
        k = (r["path"], r["metodo"])
        if k not in latest or r["ran_at"] > latest[k]["ran_at"]:
            latest[k] = r
    out, attempts = {}, []
    for path, t in triage(tables_dir).items():
        rec = dict(t)
        joined = winner = None
        if not t["valido"]:
            raw = "ERROR_INVALID_PDF: " + t["motivo"]
        else:
            for m in order:
                o = latest.get((path, m["metodo"]))
                if o is None:
                    attempts.append((path, m["metodo"], m["ordem"], "absent", None))
                    continue
                if o["erro"] is not None:
                    attempts.append((path, m["metodo"], m["ordem"], "raised", o["erro"]))
                    continue
                if o["pages"] is None:
                    attempts.append((path, m["metodo"], m["ordem"], "empty", None))
                    continue
                pages = list(o["pages"])[:max_pages] if max_pages else list(o["pages"])
                alt = o["alt_pages"]
                if m["metodo"] == "pdfplumber" and alt is not None:
                    alt = list(alt)[:max_pages] if max_pages else list(alt)
                    pages = [alt[i] if (p is None or len(p.strip()) < 10) and i < len(alt) else p
                             for i, p in enumerate(pages)]
                j = py_join(pages)
                if j is None:
                    attempts.append((path, m["metodo"], m["ordem"], "empty", None))
                    continue
                attempts.append((path, m["metodo"], m["ordem"], "hit", None))
                joined, winner = j, m["metodo"]
                break
            raw = f"SUCCESS_{winner.upper()}: {joined}" if winner else ALL_FAILED
        metodo = raw.split(":", 1)[0]
        full = None
        if raw.startswith("ERROR_"):
            texto = raw
        else:
            texto, full = clean(raw.split(": ", 1)[1])
        err = texto.startswith("ERROR_")
        rec.update(texto=texto, tamanho_texto=0 if err else len(texto), tem_erro=err, metodo_extracao=metodo,
                   joined=joined, full_chars=full)
        out[path] = rec
    return out, attempts
