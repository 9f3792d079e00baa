"""The extraction cascade over the caller's own decoders, such as a PDF or OCR library.

A decoder may raise, hang or bring its process down; each of these is a miss, and the next decoder
is tried.  Every file is read once and its decoders run one after another until one finds text.
"""

from __future__ import annotations

import multiprocessing
from collections.abc import Callable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.operators.cascade import TEXT_COLUMNS, text_records
from acervo.operators.common import materialize_texts

#: Gets the bytes of a file; returns texts by page, or these and alternates for short pages, or nothing.
Decode = Callable[[bytes], Any]

#: Seconds that a decoder may take for a file.
SECONDS = 300.0
#: A page with fewer characters gives way to its alternate.
SHORT_PAGE = 10

_ATTEMPTS = pa.list_(pa.struct([("metodo", pa.string()), ("erro", pa.string())]))


def joined_pages(found: Any) -> str | None:
    """The text of a decoder's result, null if it has none."""
    if found is None:
        return None
    pages, alternates = found if isinstance(found, tuple) else (found, None)
    pages = [page or "" for page in pages or ()]
    for i, other in enumerate((alternates or ())[: len(pages)]):
        if len(pages[i].strip()) < SHORT_PAGE:
            pages[i] = other or ""
    return " ".join(page.strip() for page in pages if page.strip()) or None


class _Apart:
    """A child process that runs decoders, replaced when one hangs or ends it."""

    def __init__(self, decoders: Sequence[tuple[str, Decode]], seconds: float):
        self.decoders, self.seconds, self.child = decoders, seconds, None

    def _serve(self, ours, theirs) -> None:
        ours.close()  # else the child would not see that its parent is gone
        while True:
            try:
                place, content = theirs.recv()
            except EOFError:
                return
            try:
                answer = joined_pages(self.decoders[place][1](content)), None
            except BaseException as error:
                answer = None, str(error)
            theirs.send(answer)

    def __call__(self, place: int, content: bytes) -> tuple[str | None, str | None]:
        """Text and error of one decoder on one file."""
        if self.child is None:
            context = multiprocessing.get_context("fork")
            self.pipe, theirs = context.Pipe()
            self.child = context.Process(target=self._serve, args=(self.pipe, theirs), daemon=True)
            self.child.start()
            theirs.close()
        try:
            self.pipe.send((place, content))
            if self.pipe.poll(self.seconds):
                return self.pipe.recv()
            error = f"no result within {self.seconds:g} seconds"
        except (EOFError, OSError):
            error = "the decoder ended its process"
        self.close()
        return None, error

    def close(self) -> None:
        if self.child is not None:
            self.child.kill()
            self.child.join()
            self.pipe.close()
            self.child = None


def decode_files(files: DataFrame, decoders: Sequence[tuple[str, Decode]], seconds: float = SECONDS) -> DataFrame:
    """Text of every file by the first of the named ``decoders`` that finds one.

    ``files`` has path and content.  Returns path, metodo and joined (both null
    if all missed), and ``tentativas``, the decoders called with their errors.
    """

    def run(batches):
        apart = _Apart(decoders, seconds)
        try:
            for batch in batches:
                # One file at a time, so that a task holds one file and its text.
                for path, content in zip(batch.column(0), batch.column(1)):
                    content, tried, text, method = content.as_py() or b"", [], None, None
                    for place, (name, _) in enumerate(decoders):
                        text, error = apart(place, content)
                        tried.append({"metodo": name, "erro": error})
                        if text is not None:
                            method = name
                            break
                    columns = [([path.as_py()], pa.string()), ([method], pa.string()), ([text], pa.string()), ([tried], _ATTEMPTS)]
                    yield pa.RecordBatch.from_arrays([pa.array(*c) for c in columns], names=["path", "metodo", "joined", "tentativas"])
        finally:
            apart.close()

    return files.select("path", "content").mapInArrow(run, "path string, metodo string, joined string, tentativas array<struct<metodo:string,erro:string>>")


def decoded_records(triaged: DataFrame, files: DataFrame, decoders: Sequence[tuple[str, Decode]], seconds: float = SECONDS) -> DataFrame:
    """Text records of all scanned payloads by the caller's decoders, with ``tentativas``.

    ``triaged`` has the verdicts of :func:`acervo.operators.triage.triage`; only valid payloads of ``files`` are decoded.
    """
    valid = triaged.filter("valido").select("path")
    # Saved, so that no decoder runs twice for a file.
    found = materialize_texts(decode_files(files.join(valid, "path", "left_semi"), decoders, seconds))
    records = materialize_texts(text_records(triaged, found.select("path", "metodo", "joined")).select(*TEXT_COLUMNS))
    none = F.array().cast("array<struct<metodo:string,erro:string>>")
    tried = found.select("path", "tentativas")
    return records.join(tried, "path", "left").withColumn("tentativas", F.coalesce("tentativas", none))
