"""Act numbers and citations in Portuguese text, as Spark column expressions.

Patterns ignore case and accents, whether a letter and its accent are one
character or two.  All matching stays in the JVM.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from acervo.functions.text import PY_SPACE_CLASS, col_, nfkd

MONTHS = ("janeiro", "fevereiro", "março", "abril", "maio", "junho", "julho", "agosto", "setembro", "outubro", "novembro", "dezembro")

_SPACE = f"{PY_SPACE_CLASS}+"


def _accented() -> dict[str, str]:
    """Each Latin letter with all single characters that are this letter with accents."""
    found = {letter: letter for letter in "abcdefghijklmnopqrstuvwxyz"}
    for code in range(0xC0, 0x1F00):
        parts = unicodedata.normalize("NFD", chr(code))
        if len(parts) > 1 and parts[0] in found and all(unicodedata.combining(c) for c in parts[1:]):
            found[parts[0]] += chr(code)
    return found


_LETTERS = _accented()


def any_accent(words: str) -> str:
    """A Java pattern (for case-insensitive use) of ``words`` with any accents; a space stands for white space."""
    plain = "".join(c for c in unicodedata.normalize("NFD", words.lower()) if not unicodedata.combining(c))
    return "".join(_SPACE if c == " " else rf"[{_LETTERS[c]}]\p{{M}}*" if c in _LETTERS else c for c in plain)


#: 'Resolução nº N', N having one to nine digits.
NUMBER = any_accent("resolução n") + rf"(?:[º°]|{any_accent('o')}){_SPACE}([0-9]{{1,9}})(?![0-9])"
#: The same with a year, as 'N/Y' or 'N, de D de MONTH de Y'.
CITATION = (
    NUMBER + rf"(?:/|,{_SPACE}{any_accent('de')}{_SPACE}[0-9]{{1,2}}{_SPACE}{any_accent('de')}{_SPACE}"
    rf"(?:{'|'.join(map(any_accent, MONTHS))}){_SPACE}{any_accent('de')}{_SPACE})[0-9]{{4}}(?![0-9])"
)


def act_number(title) -> Column:
    """The number of the resolution that a title names first, after any white space; null if none."""
    found = F.regexp_extract(col_(title), f"(?iu)^{PY_SPACE_CLASS}*{NUMBER}", 1)
    return F.when(found != "", found.cast("long"))


def _act(citation: Column) -> Column:
    number = F.regexp_extract(citation, "([0-9]+)", 1).cast("long")
    return F.struct(number.alias("numero"), F.right(citation, F.lit(4)).alias("ano"))


def cited_acts(text, before: str = "") -> Column:
    """All citations of a text in order, as structs of numero and ano.

    With ``before``, a pattern, only citations that directly follow it.
    """
    return F.transform(F.regexp_extract_all(col_(text), F.lit(f"(?iu){before}({CITATION})"), F.lit(1)), _act)


def named_act(title) -> Column:
    """The act (numero, ano) that a title begins with; null if it begins with no citation."""
    found = F.regexp_extract(col_(title), f"(?iu)^{CITATION}", 0)
    return F.when(found != "", _act(found))


def search_words(text) -> Column:
    """The words of a text as searches see them: runs of letters and digits without accents, in lower case."""
    plain = F.lower(F.regexp_replace(nfkd(col_(text)), r"\p{M}+", ""))
    return F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
