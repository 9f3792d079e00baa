"""HTML pages as payloads: a selector-profile extractor and a text cascade.

``extract_with_profile`` reads item records from any landed HTML column
under a caller-given profile.  ``html_cascade`` extracts one text per page
with an ordered cascade (text of the article elements, then of the body,
then of the whole page), parsing each page once and stopping at the first
strategy that yields text.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from acervo.functions.html_items import Profile, Sel, find, find_all, page_parser_udf, parse_html
from acervo.functions.text import truncate_text, collapse_space, nfkd

HTML_STRATEGIES = ("article", "body", "page")


def extract_with_profile(pages: DataFrame, profile: Profile, key_cols: list[str], html_col: str = "html") -> DataFrame:
    parser = page_parser_udf(profile)
    parsed = pages.select(*key_cols, parser(F.col(html_col)).alias("_p"))
    exploded = parsed.select(*key_cols, F.col("_p.has_container").alias("has_container"),
                             F.posexplode(F.col("_p.items")).alias("_i", "_item"))
    return exploded.select(*key_cols, (F.col("_i") + 1).cast("int").alias("pos"), "_item.*")


def _strip_join(texts: list[str]) -> str | None:
    kept = [t.strip() for t in texts if t and t.strip()]
    return " ".join(kept) if kept else None


def html_text(html: str | None) -> tuple[str | None, str | None]:
    """(strategy, text) of the first strategy that yields text, else (None, None)."""
    if html is None:
        return None, None
    root = parse_html(html)
    articles = find_all(root, Sel("article"))
    text = _strip_join([a.text() for a in articles])
    if text:
        return "article", text
    body = find(root, Sel("body"))
    text = _strip_join([body.text()]) if body is not None else None
    if text:
        return "body", text
    text = _strip_join([root.text()])
    return ("page", text) if text else (None, None)


_RESULT = T.StructType([T.StructField("metodo", T.StringType()), T.StructField("joined", T.StringType())])


@pandas_udf(_RESULT)
def _html_cascade_udf(html: pd.Series) -> pd.DataFrame:
    out = [html_text(h) for h in html]
    return pd.DataFrame({"metodo": [m for m, _ in out], "joined": [t for _, t in out]})


def html_cascade(pages: DataFrame, key_cols: list[str], html_col: str = "html", truncate: bool = False) -> DataFrame:
    """One cleaned text per page with the winning strategy, cleaned like document texts.

    Texts stay whole unless ``truncate`` asks for the length limit of document texts.
    """
    r = pages.select(*key_cols, _html_cascade_udf(F.col(html_col)).alias("_r"))
    hit = F.col("_r.metodo").isNotNull()
    cleaned = collapse_space(nfkd(F.col("_r.joined")))
    texto = F.when(hit, truncate_text(cleaned) if truncate else cleaned).otherwise(
        F.lit("ERROR_ALL_METHODS_FAILED: Nenhuma biblioteca conseguiu extrair texto.")
    )
    metodo = F.when(hit, F.concat(F.lit("SUCCESS_"), F.upper("_r.metodo"))).otherwise(F.lit("ERROR_ALL_METHODS_FAILED"))
    out = r.select(*key_cols, texto.alias("texto"), metodo.alias("metodo_extracao"))
    err = F.col("texto").startswith("ERROR_")
    return out.select(*key_cols, "texto", F.when(err, F.lit(0)).otherwise(F.length("texto")).alias("tamanho_texto"),
                      err.alias("tem_erro"), "metodo_extracao")
