"""Main text of web pages by a tree-structured graphical model.

Every element of a page is a binary variable: part of the article or of its
surroundings.  An element's own features and the potentials between parents and
children are learned from labelled pages; one pass of messages up the tree and
one down give each block's exact marginal.
"""

from __future__ import annotations

import html
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from acervo.llm.labelled_pages import LAYOUTS

_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_ATTRIBUTE = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_RAW = {t: re.compile(rf"</{t}\s*>", re.I) for t in ("script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "select")}
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that stay within the block around them.
_INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split()
)
#: What an opening tag ends without a closing one, up to the elements that contain it.
_CLOSES = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}
#: Words of class, id and role that speak for the article or for surroundings.
_GOOD = frozenset("article articles content contents entry post story main body text prose".split())
_BAD = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent notice alert popup modal comment comments disqus reply replies "
    "nav navbar navigation menu menus breadcrumb breadcrumbs header masthead footer sidebar complementary widget widgets related recommended recommendations "
    "share sharing social subscribe newsletter login signup search form forms".split()
)
#: Words that make a name say how the page is set up, as in "no-sidebar" and "comments-open".
_SETTING = frozenset("no not without has with open closed enabled disabled on off left right page layout".split())
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LEGAL = re.compile(r"\s*(?:©|\(c\)\s|copyright\b|all rights reserved)", re.I)
_TAGS = ("nav", "header", "footer", "aside", "article", "main", "form", "section", "p", "h1", "li", "td", "button", "head", "fieldset", "dialog")
#: Elements whose text is no prose of the page.
_ASIDE = frozenset("nav footer aside form dialog button fieldset".split())
_N_FEATURES = len(_TAGS) + 10
_SPACE = re.compile(r"\s+")


def _named(attributes: str) -> tuple[bool, bool]:
    """Whether the names of an element speak for the article or for surroundings, read word by word."""
    good = bad = False
    for name in attributes.replace('"', " ").replace("'", " ").split():
        words = {word.lower() for word in _WORDS.findall(name)}
        if not words & _SETTING:
            good, bad = good or bool(words & _GOOD), bad or bool(words & _BAD)
    return good and not bad, bad


class Page:
    """The block tree of a page: parents come before their children."""

    def __init__(self, source: str):
        self.parent, self.tag, self.attributes = [-1], ["html"], [""]
        self.blocks: list[tuple[int, str]] = []  # element and text, in page order
        self.linked = [0]
        self._read(source)

    def _read(self, source: str) -> None:
        stack, text, at = [0], [], 0
        opened = Counter()  # so that a stray closing tag costs no search

        def flush() -> None:
            joined = _SPACE.sub(" ", html.unescape("".join(text))).strip()
            text.clear()
            if joined:
                self.blocks.append((stack[-1], joined))

        def close(depth: int) -> None:
            opened.subtract(self.tag[element] for element in stack[depth:])
            del stack[depth:]

        while (found := _TOKEN.search(source, at)) is not None:
            text.append(source[at : found.start()])
            at = found.end()
            if not found[2]:
                continue
            tag = found[2].lower()
            if tag in _INLINE:
                if tag == "a" and not found[1]:
                    self.linked[stack[-1]] += 1
                continue
            if tag == "br":
                text.append(" ")
                continue
            if found[1]:
                flush()
                if opened[tag] > 0:
                    close(next(depth for depth in range(len(stack) - 1, 0, -1) if self.tag[stack[depth]] == tag))
                continue
            flush()
            if tag == "svg" and found[0].endswith("/>"):  # closed already
                continue
            if tag in _RAW:
                end = _RAW[tag].search(source, at)
                at = end.end() if end else len(source)
                continue
            if tag in _VOID:
                continue
            if self.tag[stack[-1]] == "p":  # a block ends an open paragraph
                close(len(stack) - 1)
            ends, within = (x.split() for x in _CLOSES.get(tag, ("", "")))
            for depth in range(len(stack) - 1, 0, -1) if any(opened[end] > 0 for end in ends) else ():
                if self.tag[stack[depth]] in within:
                    break
                if self.tag[stack[depth]] in ends:
                    close(depth)
            self.parent.append(stack[-1])
            self.tag.append(tag)
            self.attributes.append(" ".join(_ATTRIBUTE.findall(found[3])) if found[3] else "")
            self.linked.append(0)
            stack.append(len(self.tag) - 1)
            opened[tag] += 1
        rest = source[at:]
        text.append(rest if "<" not in rest or not re.match(r"[^<]*<[a-zA-Z/!]", rest) else rest[: rest.index("<")])
        flush()

    def features(self) -> np.ndarray:
        out = np.zeros((len(self.tag), _N_FEATURES))
        size, prose, legal = np.zeros(len(self.tag)), np.zeros(len(self.tag)), np.zeros(len(self.tag), bool)
        for element, text in self.blocks:
            size[element] += len(text)
            prose[element] += len(text) if len(text) > 80 * (1 + self.linked[element]) else 0
            legal[element] |= _LEGAL.match(text) is not None
        below, linked, sentences = size.copy(), np.array(self.linked, float), prose.copy()
        frame = [tag in ("h1", "article", "main", "nav") for tag in self.tag]
        aside = [False] * len(self.tag)
        for i in range(len(self.tag) - 1, 0, -1):  # children come after their parents
            parent = self.parent[i]
            # A form may also wrap the whole page.
            aside[i] = self.tag[i] in _ASIDE and not (self.tag[i] == "form" and frame[i])
            frame[parent] |= frame[i]
            below[parent] += below[i]
            linked[parent] += linked[i]
            if aside[i]:
                sentences[i] = 0
            sentences[parent] += sentences[i]
        for i, (tag, names) in enumerate(zip(self.tag, self.attributes)):
            if tag in _TAGS and (tag != "form" or aside[i]):
                out[i, _TAGS.index(tag)] = 1
            if names and tag != "body":
                out[i, -9:-7] = _named(names)
            if aside[i]:
                out[i, -9:-7] = 0, 1
        # A menu, and the part of the page that holds most of its prose.
        out[:, -6] = (linked > 2) & (below < 40 * linked)
        out[:, -5] = (sentences > 200) & (sentences > 0.6 * sentences[0])
        out[:, -4] = out[:, -5] * out[:, -8]
        # The innermost of these parts; what lies outside it is rarely article.
        inner = int(np.flatnonzero(out[:, -5])[-1]) if out[:, -5].any() else 0
        while self.tag[inner] in ("p", "li", "pre", "td", "tr", "blockquote") and inner:
            inner = self.parent[inner]
        outside, within = [inner != 0], [False]
        for i in range(1, len(self.tag)):
            outside.append(outside[self.parent[i]] and i != inner)
            within.append(within[self.parent[i]] or self.tag[i] in ("article", "main") or i == inner)
        out[:, -10] = outside
        out[:, -7] = legal & ~np.array(within)  # an article may speak of rights itself
        out[:, -3] = size > 80
        out[:, -2] = (np.array(self.linked) > 0) & (size < 40 * np.array(self.linked))
        out[:, -1] = 1
        return out


def marginals(parent: list[int], own: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum-product on a tree: each node's distribution and each (parent, child) pair's.

    ``own`` has the log-potentials of both states of every node, ``pair`` those of a
    parent's state (row) with a child's.  Parents come before children.
    """
    n = len(parent)
    up, to_parent = own.astype(float).tolist(), [(0.0, 0.0)] * n
    (p00, p01), (p10, p11) = pair.tolist()
    add = _log_add
    for i in range(n - 1, 0, -1):
        a, b = up[i]
        message = to_parent[i] = (add(p00 + a, p01 + b), add(p10 + a, p11 + b))
        above = up[parent[i]]
        above[0] += message[0]
        above[1] += message[1]
    belief = [up[0]] + [None] * (n - 1)
    joint = np.zeros((n, 2, 2))
    for i in range(1, n):
        above, message, (a, b) = belief[parent[i]], to_parent[i], up[i]
        x, y = above[0] - message[0], above[1] - message[1]
        belief[i] = [add(x + p00, y + p10) + a, add(x + p01, y + p11) + b]
        joint[i] = ((x + p00 + a, x + p01 + b), (y + p10 + a, y + p11 + b))
    belief = np.array(belief)
    belief = np.exp(belief - belief.max(1, keepdims=True))
    joint[1:] = np.exp(joint[1:] - joint[1:].max((1, 2), keepdims=True))
    return belief / belief.sum(1, keepdims=True), joint[1:] / joint[1:].sum((1, 2), keepdims=True)


def _log_add(a: float, b: float) -> float:
    from math import exp, log1p

    return a + log1p(exp(b - a)) if a >= b else b + log1p(exp(a - b))


def _labelled(layout: str, words: random.Random) -> tuple[str, list[bool]]:
    """A page of a layout and, block by block, whether it is main text."""
    some = lambda n: " ".join("".join(words.choices("aeinorst", k=words.randint(2, 8))) for _ in range(n))
    longest = words.choice((8, 40))  # some pages have no prose to speak of
    lines, truth = [], []
    for line in layout.split("\n"):
        main, line = line.startswith("*"), line.removeprefix("*")
        line = re.sub(r"(?<![\w</'-])W(?![\w'])", lambda _: some(words.randint(6, longest)) + ".", line)
        line = re.sub(r"(?<![\w</'-])w(?![\w'])", lambda _: some(words.randint(1, 5)), line)
        truth += [main] * len(Page(line).blocks)
        lines.append(line)
    return "<html><body>" + "\n".join(lines) + "</body></html>", truth


def train(pages: list[tuple[str, list[bool]]], steps: int = 300, rate: float = 0.5) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood weights of the node features and the parent-child potentials.

    ``pages`` holds sources and, for each text block, whether it is main text.
    Elements without text of their own take the label of the blocks below
    them if these agree, else they count as main text.
    """
    data = []
    for source, truth in pages:
        page = Page(source)
        below = [set() for _ in page.tag]
        for (element, _), main in zip(page.blocks, truth):
            below[element].add(main)
        for i in range(len(below) - 1, 0, -1):
            below[page.parent[i]] |= below[i]
        states = np.array([int(True in b) for b in below])
        data.append((page.parent, page.features(), states))
    weights, pair = np.zeros(_N_FEATURES), np.zeros((2, 2))
    total = sum(len(parent) for parent, _, _ in data)
    for _ in range(steps):
        by_weight, by_pair = -0.002 * weights, -0.002 * pair
        for parent, features, states in data:
            belief, joint = marginals(parent, np.stack((np.zeros(len(parent)), features @ weights), 1), pair)
            by_weight += features.T @ (states - belief[:, 1]) / total * 10
            seen = np.zeros((2, 2))
            np.add.at(seen, (states[parent[1:]], states[1:]), 1)
            by_pair += (seen - joint.sum(0)) / total * 10
        weights, pair = weights + rate * by_weight, pair + rate * by_pair
    return weights, pair


def default_model(variants: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """The model trained on the labelled layouts, each filled with different words."""
    words = random.Random(5)
    return train([_labelled(layout, words) for layout in LAYOUTS for _ in range(variants)])


def main_text(source: str, model: tuple[np.ndarray, np.ndarray]) -> str:
    """The blocks of a page that are more likely article than not, joined by empty lines."""
    page = Page(source)
    if not page.blocks:
        return ""
    weights, pair = model
    belief, _ = marginals(page.parent, np.stack((np.zeros(len(page.tag)), page.features() @ weights), 1), pair)
    return "\n\n".join(text for element, text in page.blocks if belief[element, 1] > 0.5)


def extract(pages: DataFrame, html_col: str = "html", model: tuple[np.ndarray, np.ndarray] | None = None) -> DataFrame:
    """Replace ``html_col`` by text (the page's main text; empty if it has none) and n_chars.

    Null, empty and malformed pages are read as far as they go.  Nothing is cut.
    """
    model = model or default_model()
    rest = [c for c in pages.columns if c != html_col]
    if clash := {"text", "n_chars"} & set(rest):
        raise ValueError(f"columns {sorted(clash)} exist already")
    at = pages.columns.index(html_col)
    schema = ", ".join([*(f"`{n}` {k}" for n, k in pages.dtypes if n != html_col), "text string", "n_chars long"])

    def run(batches):
        for batch in batches:
            texts = [main_text(value.as_py() or "", model) for value in batch.column(at)]
            sizes = pa.array([len(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(texts, pa.string()), sizes], names=[*rest, "text", "n_chars"])

    return pages.mapInArrow(run, schema)
