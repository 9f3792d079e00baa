"""Day, date and text rules that hold whatever the session or the input's length."""

from datetime import date

import pyarrow as pa
from pyspark.sql import functions as F

from acervo.functions.html_items import LISTING_PROFILE
from acervo.functions.text import nfkd
from acervo.operators import acquisition, html_pages, metadata


def test_days_are_utc_in_any_session(spark):
    rows = spark.sql(
        "select 1L response_id, 'u' requested_url, timestamp'2025-03-02 01:00:00+00:00' requested_at, 200 http_status,"
        " 'application/pdf' content_type, '' content_disposition, 10L content_length, cast(null as string) erro"
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert [r.day for r in acquisition.daily_volume(rows).collect()] == [date(2025, 3, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_date_with_a_line_break_is_invalid(spark):
    rows = spark.createDataFrame([("01/02/2024",), ("01/02/2024\n",)], "d string")
    assert [r.ok for r in rows.select(metadata._valid_date(F.col("d")).alias("ok")).collect()] == [True, False]


def test_html_texts_by_strategy_and_whole(spark):
    long = "palavra " * 8000
    pages = [
        (1, f"<body><p>menu</p><article>{long}</article></body>"),
        (2, "<body><p>corpo</p></body>"),
        (3, "solto"),
        (4, "<body> </body>"),
        (5, None),
    ]
    got = {r.k: r for r in html_pages.html_cascade(spark.createDataFrame(pages, "k int, html string"), ["k"]).collect()}
    assert got[1].texto == long.strip() and got[1].metodo_extracao == "SUCCESS_ARTICLE"
    assert (got[2].texto, got[2].metodo_extracao) == ("corpo", "SUCCESS_BODY")
    assert (got[3].texto, got[3].metodo_extracao) == ("solto", "SUCCESS_PAGE")
    assert got[4].tem_erro and got[5].tem_erro
    assert LISTING_PROFILE.fields


def test_normalized_texts_stay_in_arrow_buffers():
    found = nfkd.func(pa.array(["\ufb01m", None, "\u00e7"]))
    assert isinstance(found, pa.Array) and found.to_pylist() == ["fim", None, "c\u0327"]
