"""Golden cases for the listing-item parser (hand-written HTML)."""

from acervo.functions.html_items import LISTING_PROFILE, Field, Profile, Sel, parse_page

ITEM = """<div id="content-core">
  <article class="tileItem">
    <h2 class="tileHeadline"><a href="https://h.example.org/1/view">Title 1</a></h2>
    <span class="description">Summary</span>
    <div class="keywords"><a class="link-category">a</a><a class="link-category">b</a></div>
    <span class="documentByLine">
      <span class="summary-view-icon"><i class="icon-day"></i> 01/02/2024</span>
      <span class="summary-view-icon"><i class="icon-hour"></i> 10h30</span>
    </span>
  </article>
</div>"""


def one(html):
    items = parse_page(html)["items"]
    assert len(items) == 1
    return items[0]


def test_full_item():
    it = one(ITEM)
    assert (it["titulo"], it["link"], it["descricao"], it["tags"]) == ("Title 1", "https://h.example.org/1/view", "Summary", "a, b")
    assert (it["data_publicacao"], it["hora_publicacao"]) == ("01/02/2024", "10h30")


def test_heading_without_link_and_no_heading():
    it = one('<div id="content-core"><article class="tileItem"><h2 class="tileHeadline"> Só texto </h2></article></div>')
    assert (it["titulo"], it["link"]) == ("Só texto", "")
    it = one('<div id="content-core"><article class="tileItem"><p>x</p></article></div>')
    assert (it["titulo"], it["link"], it["descricao"], it["tags"], it["data_publicacao"]) == ("", "", "", "", "")


def test_two_dates_last_wins_and_class_token():
    html = ITEM.replace('class="tileItem"', 'class="tileItem visualIEFloatFix"').replace(
        "10h30</span>", '10h30</span><span class="summary-view-icon"><i class="icon-day"></i> 05/06/2024</span>'
    )
    it = one(html)
    assert it["data_publicacao"] == "05/06/2024"


def test_entities_unclosed_tags_and_inner_whitespace():
    html = ITEM.replace("Title 1", "  Lei &amp; <b>ordem\n  nova ").replace("Summary", "Resumo &lt;x&gt;")
    it = one(html)
    assert it["titulo"] == "Lei & ordem\n  nova"
    assert it["descricao"] == "Resumo <x>"


def test_empty_pages():
    assert parse_page("<html><body><p>nada</p></body></html>")["has_container"] is False
    page = parse_page('<div id="content-core"><p>Atualmente não existem <b>itens</b> nessa pasta.</p></div>')
    assert page["has_sentence"] is True and page["items"] == []
    assert parse_page(None)["items"] == []


def test_custom_profile():
    profile = Profile(container=Sel("body"), item=Sel("article"), fields={"title": Field((Sel("h1"),))}, empty_sentence=None)
    page = parse_page("<html><body><article><h1> A &amp; B </h1><p>t</article></body></html>", profile)
    assert page["items"][0]["title"] == "A & B"
    assert LISTING_PROFILE.item.cls == "tileItem"
