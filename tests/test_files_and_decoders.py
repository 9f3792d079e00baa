"""Reading real folders, and decoders that read one file at a time."""

import csv

from acervo.operators import cascade, triage
from acervo.sources import tables


def _payload_tree(folder):
    """Made-up payloads: bytes that only look like documents."""
    body = b"%PDF-1.4 /Type /Page /Root " + b"x" * 200
    for name, content in {"a.pdf": body + b"A", "b.PDF": body + b"B", "c.pdf": body + b"C", "notes.txt": b"no payload"}.items():
        path = folder / "atos" / "2020" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)


def test_payload_folder_has_the_columns_of_the_table(spark, tmp_path):
    _payload_tree(tmp_path)
    files = tables.read_payload_folder(spark, str(tmp_path))
    assert [(f.name, f.dataType) for f in files.schema] == [(f.name, f.dataType) for f in tables.PDF_FILES]
    assert sorted(r.path.rsplit("/", 1)[1] for r in files.collect()) == ["a.pdf", "b.PDF", "c.pdf"]
    # Triage scans names that end in lower-case .pdf only.
    assert triage.triage(files).count() == 2


def test_raising_and_empty_decoders_are_misses(spark, tmp_path):
    _payload_tree(tmp_path)
    files = tables.read_payload_folder(spark, str(tmp_path))

    def raising(content):
        raise ValueError("damaged")

    def some(content):
        return ["first page", None] if content.endswith(b"A") else ["", None]

    def every(content):
        return [content[-1:].decode()]

    steps = [cascade.Strategy(name, i, extract=cascade.file_decoder(files, f)) for i, (name, f) in enumerate([("one", raising), ("two", some), ("three", every)])]
    winners, attempts = cascade.run_cascade(files.select("path"), steps)
    name = lambda row: row.path.rsplit("/", 1)[1]
    assert {name(r): (r.metodo, r.joined) for r in winners.collect()} == {
        "a.pdf": ("two", "first page"), "b.PDF": ("three", "B"), "c.pdf": ("three", "C"),
    }
    log = sorted((name(r), r.ordem, r.resultado, r.erro) for r in attempts.collect())
    assert log == [
        ("a.pdf", 0, "raised", "ValueError: damaged"), ("a.pdf", 1, "hit", None),
        ("b.PDF", 0, "raised", "ValueError: damaged"), ("b.PDF", 1, "empty", None), ("b.PDF", 2, "hit", None),
        ("c.pdf", 0, "raised", "ValueError: damaged"), ("c.pdf", 1, "empty", None), ("c.pdf", 2, "hit", None),
    ]
