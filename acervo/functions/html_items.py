"""Record extraction from listing pages under a selector profile.

A profile names a container, an item and, per output field, a path of
simple selectors (tag, class token, id).  Parsing uses the standard
library's ``html.parser`` tokenizer with a forgiving tree builder: an end
tag closes the nearest open element of that name (implicitly closing any
unclosed children, such as a stray ``<b>``); an end tag with no open
element is ignored.  Entities are decoded.  This module is plain Python; the
Spark side (``page_parser_udf``) applies it to Arrow batches of pages.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Sentence a listing page shows when a year folder has no (more) items.
NO_ITEMS_SENTENCE = "Atualmente não existem itens nessa pasta."


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag, self.attrs, self.children, self.parent = tag, attrs, [], parent

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def text(self) -> str:
        """Concatenated text of all descendants, in document order."""
        return "".join(_iter_text(self))

    def iter(self):
        """Descendant elements in document order (pre-order), self excluded."""
        stack = [c for c in reversed(self.children) if isinstance(c, Node)]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Node))


def _iter_text(node: Node):
    stack = list(reversed(node.children))
    while stack:
        item = stack.pop()
        if isinstance(item, str):
            yield item
        else:
            stack.extend(reversed(item.children))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("[document]", {}, None)
        self.open: list[Node] = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs}, self.open[-1])
        self.open[-1].children.append(node)
        if tag not in VOID_TAGS:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: ("" if v is None else v) for k, v in attrs}, self.open[-1])
        self.open[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse_html(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


@dataclass(frozen=True)
class Sel:
    """A simple selector: tag name, optional class token, optional id."""

    tag: str | None = None
    cls: str | None = None
    id: str | None = None

    def matches(self, node: Node) -> bool:
        if self.tag is not None and node.tag != self.tag:
            return False
        if self.id is not None and node.attrs.get("id") != self.id:
            return False
        if self.cls is not None and self.cls not in node.classes():
            return False
        return True


def find(node: Node, sel: Sel) -> Node | None:
    return next((n for n in node.iter() if sel.matches(n)), None)


def find_all(node: Node, sel: Sel) -> list[Node]:
    return [n for n in node.iter() if sel.matches(n)]


@dataclass(frozen=True)
class Field:
    """How one output field is read from an item.

    ``path`` is walked with first-match steps; the last step may select all
    matches (``many``).  ``take`` is 'text' (stripped) or 'attr:<name>'.
    ``partial`` lets the field fall back to the deepest element found when a
    later step misses.  ``where_first`` keeps only elements whose first
    descendant matching its tag also matches its class.  ``pick`` chooses
    'first', 'last' or 'join' (joined by ``sep``) among the selected values.
    """

    path: tuple
    take: str = "text"
    many: bool = False
    partial: bool = False
    where_first: Sel | None = None
    pick: str = "first"
    sep: str = ", "


@dataclass(frozen=True)
class Profile:
    container: Sel
    item: Sel
    fields: dict = field(default_factory=dict)
    empty_sentence: str | None = NO_ITEMS_SENTENCE


# The council listing layout: items are article.tileItem inside
# div#content-core; the byline holds icon-day / icon-hour spans.
LISTING_PROFILE = Profile(
    container=Sel(id="content-core"),
    item=Sel("article", "tileItem"),
    fields={
        "titulo": Field((Sel("h2", "tileHeadline"), Sel("a")), partial=True),
        "link": Field((Sel("h2", "tileHeadline"), Sel("a")), take="attr:href"),
        "descricao": Field((Sel("span", "description"),)),
        "tags": Field((Sel("div", "keywords"), Sel("a", "link-category")), many=True, pick="join"),
        "data_publicacao": Field(
            (Sel("span", "documentByLine"), Sel("span", "summary-view-icon")),
            many=True, where_first=Sel("i", "icon-day"), pick="last",
        ),
        "hora_publicacao": Field(
            (Sel("span", "documentByLine"), Sel("span", "summary-view-icon")),
            many=True, where_first=Sel("i", "icon-hour"), pick="last",
        ),
    },
)


def _value(node: Node, take: str) -> str:
    if take == "text":
        return node.text().strip()
    return node.attrs.get(take.split(":", 1)[1], "")


def read_field(item: Node, spec: Field) -> str:
    current = item
    last_found = None
    nodes: list[Node] = []
    for i, step in enumerate(spec.path):
        final = i == len(spec.path) - 1
        if final and spec.many:
            nodes = find_all(current, step)
            break
        nxt = find(current, step)
        if nxt is None:
            if spec.partial and last_found is not None:
                nodes = [last_found]
            break
        current = last_found = nxt
        if final:
            nodes = [nxt]
    if spec.where_first is not None:
        probe = Sel(spec.where_first.tag)
        kept = []
        for n in nodes:
            first = find(n, probe)
            if first is not None and spec.where_first.matches(first):
                kept.append(n)
        nodes = kept
    if not nodes:
        return ""
    if spec.pick == "join":
        return spec.sep.join(_value(n, spec.take) for n in nodes)
    return _value(nodes[-1] if spec.pick == "last" else nodes[0], spec.take)


def parse_page(html: str | None, profile: Profile = LISTING_PROFILE) -> dict:
    """Parse one page: container presence, the empty-page sentence, and item records.

    An item whose fields cannot be read yields all fields '' with
    ``parse_error`` set, never a lost row.
    """
    if html is None:
        return {"has_container": False, "has_sentence": False, "items": []}
    root = parse_html(html)
    has_sentence = bool(profile.empty_sentence) and profile.empty_sentence in root.text()
    container = find(root, profile.container)
    items = []
    if container is not None:
        for item in find_all(container, profile.item):
            try:
                rec = {name: read_field(item, spec) for name, spec in profile.fields.items()}
                rec["parse_error"] = None
            except Exception as exc:  # one bad item must not lose the row
                rec = {name: "" for name in profile.fields}
                rec["parse_error"] = repr(exc)
            items.append(rec)
    return {"has_container": container is not None, "has_sentence": has_sentence, "items": items}


def page_result_type(profile: Profile = LISTING_PROFILE) -> T.StructType:
    item = T.StructType(
        [T.StructField(name, T.StringType()) for name in profile.fields]
        + [T.StructField("parse_error", T.StringType())]
    )
    return T.StructType(
        [
            T.StructField("has_container", T.BooleanType()),
            T.StructField("has_sentence", T.BooleanType()),
            T.StructField("items", T.ArrayType(item)),
        ]
    )


def page_parser_udf(profile: Profile = LISTING_PROFILE):
    """A pandas UDF mapping an HTML column to the parse result struct."""

    @pandas_udf(page_result_type(profile))
    def parse_pages(html: pd.Series) -> pd.DataFrame:
        parsed = [parse_page(h, profile) for h in html]
        return pd.DataFrame(
            {
                "has_container": [p["has_container"] for p in parsed],
                "has_sentence": [p["has_sentence"] for p in parsed],
                "items": [p["items"] for p in parsed],
            }
        )

    return parse_pages
