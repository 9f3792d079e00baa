"""Text, name and link rules as Spark column expressions.

All of these stay inside the JVM (whole-stage codegen) except ``nfkd``,
which Spark has no built-in for; it runs as an Arrow UDF over pyarrow's
vectorized ``utf8_normalize``.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Code points that Python's str.isspace() accepts (str.strip and str.split
# use this set): \t \n \v \f \r, the information separators U+001C..U+001F,
# space, NEL, NBSP, OGHAM SPACE MARK, U+2000..U+200A, LINE and PARAGRAPH
# SEPARATOR, NNBSP, MMSP and IDEOGRAPHIC SPACE.  Built from the rule itself.
PY_SPACE_CHARS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())
# The same set as a Java regex character class.
PY_SPACE_CLASS = "[" + "".join(f"\\x{{{ord(c):X}}}" for c in PY_SPACE_CHARS) + "]"

# Title used for the file name of an act without a title.
UNTITLED_NAME = "resolucao_sem_titulo"
# Longest file name kept, in characters.
NAME_MAX_CHARS = 100
# Longest cleaned text kept, in code points, and the marker appended when cut.
TEXT_MAX_CHARS = 50000
TRUNCATION_MARK = "... [TEXTO_TRUNCADO]"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def py_strip(c) -> Column:
    """Python ``str.strip()``: remove leading and trailing Unicode white space.

    ``btrim`` with an explicit character set only looks at the two ends, so
    long texts cost nothing beyond their white-space margins.
    """
    return F.btrim(col_(c), F.lit(PY_SPACE_CHARS))


def collapse_space(c) -> Column:
    """Python ``' '.join(s.split())``: white-space runs become one space, ends trimmed."""
    return py_strip(F.regexp_replace(col_(c), f"{PY_SPACE_CLASS}+", " "))


def year_text(c) -> Column:
    """Year folder text: a trailing '.0' left by a float round trip is removed."""
    return F.regexp_replace(col_(c), "\\.0$", "")


def year_folder(c) -> Column:
    """Folder of an act's file: its year text, or 'sem_ano' when the year is missing."""
    return F.coalesce(year_text(c), F.lit("sem_ano"))


def is_blank(c) -> Column:
    c = col_(c)
    return c.isNull() | (c == F.lit(""))


def file_name(title, max_chars: int = NAME_MAX_CHARS) -> Column:
    """File name derived from an act's title.

    Empty or missing titles give ``resolucao_sem_titulo``.  Otherwise every
    character except ASCII letters, digits, ``-_.()`` and space is removed
    (tabs and line breaks included), runs of spaces become one, the ends are
    trimmed and the result is cut to ``max_chars`` (without trimming again).
    """
    t = col_(title)
    kept = F.regexp_replace(t, "[^-_.() a-zA-Z0-9]", "")
    single = F.btrim(F.regexp_replace(kept, " +", " "), F.lit(" "))
    return F.when(is_blank(t), F.lit(UNTITLED_NAME)).otherwise(F.substring(single, 1, max_chars))


def download_link(link) -> Column:
    """Download URL of a listed link: every '/view' becomes '/@@download/file'; empty → null."""
    c = col_(link)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(
        F.replace(c, F.lit("/view"), F.lit("/@@download/file"))
    )


def link_host(link) -> Column:
    """Lower-cased host between '://' and the next '/', '' when absent."""
    c = col_(link)
    host = F.regexp_extract(c, "://([^/]*)", 1)
    return F.when(is_blank(c) | ~c.contains("://"), F.lit("")).otherwise(F.lower(host))


def link_form(link) -> Column:
    c = col_(link)
    return (
        F.when(is_blank(c), F.lit("empty"))
        .when(c.contains("/view"), F.lit("view"))
        .when(F.lower(c).endswith(".pdf"), F.lit("pdf"))
        .otherwise(F.lit("other"))
    )


@arrow_udf(T.StringType())
def nfkd(texts: pa.Array) -> pa.Array:
    """Unicode NFKD normalization, vectorized with pyarrow.

    Texts stay in Arrow's buffers: as Python strings, those of a batch take several times the memory.
    """
    return pc.utf8_normalize(texts, "NFKD")


def nfkd_literal(text: str) -> str:
    """NFKD of a parameter such as a search term, computed once on the driver."""
    return unicodedata.normalize("NFKD", text)


def truncate_text(c, max_chars: int = TEXT_MAX_CHARS) -> Column:
    """Cut to ``max_chars`` code points and append the truncation marker."""
    c = col_(c)
    return F.when(F.length(c) > max_chars, F.concat(F.substring(c, 1, max_chars), F.lit(TRUNCATION_MARK))).otherwise(c)


def join_pages(pages) -> Column:
    """Drop pages that are blank after stripping, strip the rest, join by one space.

    Returns null when no page is left (a miss for the extraction cascade).
    """
    kept = F.filter(F.transform(col_(pages), lambda p: py_strip(p)), lambda p: p != F.lit(""))
    return F.when(F.size(kept) > 0, F.array_join(kept, " "))


def replace_short_pages(pages, alt_pages, min_chars: int = 10) -> Column:
    """Replace a page shorter than ``min_chars`` after stripping by its alternate layout text.

    The alternate is used whenever it exists at that position, even when it
    is worse; a missing alternate keeps the original page.
    """
    p, a = col_(pages), col_(alt_pages)
    return F.when(a.isNull(), p).otherwise(
        F.transform(
            p,
            lambda page, i: F.when(
                (F.coalesce(F.length(py_strip(page)), F.lit(0)) < min_chars) & (i < F.size(a)),
                F.try_element_at(a, i + 1),
            ).otherwise(page),
        )
    )
