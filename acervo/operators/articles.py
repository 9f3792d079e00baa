"""Acts cut into their numbered articles."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: What may open an article: the word with a number, not inside another word.
_MARK = re.compile(r"(?<![^\W_])Art\.\s*([0-9]+)")


def pieces(text: str) -> Iterator[tuple[int, str]]:
    """The articles of one text with their numbers; what stands before the first is article 0.

    A mark opens an article only if its number follows that of the article before, so
    references to other articles stay inside the text.  The pieces joined give the text.
    """
    number, start = 0, 0
    for mark in _MARK.finditer(text):
        # As text, since a run of digits may be of any length.
        if mark[1].lstrip("0") == str(number + 1):
            if number or mark.start():
                yield number, text[start : mark.start()]
            number, start = number + 1, mark.start()
    if number or text:
        yield number, text[start:]


def split_articles(texts: DataFrame) -> DataFrame:
    """Every article of every text: path, artigo and texto.

    ``texts`` has path and texto.  A null or empty text has no articles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # One text at a time, so that a task holds the articles of one text.
            for path, text in zip(batch.column(0), batch.column(1)):
                found = list(pieces(text.as_py() or ""))
                numbers, parts = [n for n, _ in found], [p for _, p in found]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.as_py()] * len(found), pa.string()), pa.array(numbers, pa.int32()), pa.array(parts, pa.string())],
                    names=["path", "artigo", "texto"],
                )

    return texts.select("path", "texto").mapInArrow(run, "path string, artigo int, texto string")
