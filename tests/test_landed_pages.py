"""Pages saved as files, and records read from them under another selector profile."""

import pytest

from acervo.functions.html_items import Field, Profile, Sel
from acervo.operators import listing
from acervo.operators.html_pages import extract_with_profile
from acervo.plans import jobs
from acervo.sources.tables import read_listing_folder, read_table


def test_saved_pages_give_the_records_of_the_table(spark, sf0001, tmp_path):
    pages = listing.latest_pages(read_table(spark, sf0001, "listing_html")).filter("http_status = 200 and html is not null")
    for r in pages.collect():
        folder = tmp_path / r.colecao / r.ano
        folder.mkdir(parents=True, exist_ok=True)
        (folder / f"{r.pagina}.html").write_bytes(r.html.encode())
    (folder / "notes.html").write_text("no page number")
    landed = read_listing_folder(spark, str(tmp_path))
    assert landed.columns == read_table(spark, sf0001, "listing_html").columns
    got, want = (sorted(map(tuple, listing.ingest(p)[0].select(*listing.RECORD_COLUMNS).collect()), key=repr) for p in (landed, pages))
    assert got == want and got


#: A made-up catalogue page: items in list entries, one without a price.
PAGE = """<ul class="shop"><li><a href="/a">Lamp</a><b>10</b></li><li><a href="/b">Chair</a></li></ul><li>outside</li>"""


def test_records_under_another_profile(spark):
    profile = Profile(Sel("ul", "shop"), Sel("li"), {
        "titulo": Field((Sel("a"),)), "link": Field((Sel("a"),), take="attr:href"), "descricao": Field((Sel("b"),)),
    })
    df = spark.createDataFrame([(1, PAGE), (2, "<p>nothing</p>"), (3, None), (4, "")], "id int, html string")
    got = extract_with_profile(df, profile, ["id"]).orderBy("pos").collect()
    assert [(r.id, r.pos, r.titulo, r.link, r.descricao) for r in got] == [
        (1, 1, "Lamp", "/a", "10"), (1, 2, "Chair", "/b", ""),
    ]


@pytest.mark.parametrize("columns", [["titulo", "link", "descricao"]])
def test_listing_profile_reads_every_fetch(spark, sf0001, columns):
    got = jobs.selector_profile_extraction(spark, sf0001)
    kept = listing.ingest(read_table(spark, sf0001, "listing_html"))[0]
    newest = listing.latest_pages(read_table(spark, sf0001, "listing_html")).select("fetch_id")
    key = ["colecao", "ano", "pagina", "pos", *columns]
    # The stop rule drops pages, so its records are among those of all fetches.
    assert kept.select(*key).exceptAll(got.join(newest, "fetch_id").select(*key)).count() == 0 < got.count()
