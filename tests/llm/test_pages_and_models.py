"""URLs, pages, vectors, tokens and pieces, on small rows made up for the tests."""

import itertools
import os
import random

import numpy as np
import pytest

from acervo.llm import labelled_pages, main_text, piece_nbest, token_files, url_filter, vector_dedup

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR names no folder")


def test_url_model_agrees_with_held_out_urls(spark):
    rng = random.Random(3)
    word = lambda letters: "".join(rng.choices(letters, k=8))
    rows = [(i, f"http://{word('abcde')}.{'org' if i % 2 else 'net'}/{word('abcde')}") for i in range(200)]
    rows += [(i, f"http://{word('vwxyz')}.{'com' if i % 2 else 'net'}/{word('vwxyz')}") for i in range(200, 400)]
    rows += [(400, None), (401, "no scheme"), (402, "HTTP://A.ORG/x?y")]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    got = {r.page_id: r for r in url_filter.judge(pages, [("allow", "org/"), ("block", "com/")]).collect()}
    held_out = [i for i in range(400) if got[i].rule is None]
    right = sum(got[i].verdict == ("allow" if i < 200 else "block") for i in held_out)
    assert len(got) == 403 and right >= 0.95 * len(held_out)
    assert (got[402].host, got[402].path, got[402].rule) == ("a.org", "/x", "org/") and got[400].host == ""


def test_url_model_keeps_rare_sequences(spark):
    # Made-up addresses: one host is a tiny share of all characters.
    rows = [("common.org/page", 1_000_000, 0), ("common.org/list", 0, 1_000_000), ("zebra.net", 0, 1)]
    model = url_filter.train(spark.createDataFrame(rows, "address string, allowed long, blocked long"))
    kept = {r.sequence for r in model.collect()}
    assert {"arbez", "ten.a"} <= kept
    scores = url_filter.score(spark.createDataFrame([("zebra.net",), ("",)], "address string"), model).collect()
    ratio = {r.sequence: r.ratio for r in model.collect()}
    longest = [ratio["zebra.net"[max(0, i - 5) : i][::-1]] for i in range(1, 10)]
    assert [r.address for r in scores] == ["zebra.net"] and abs(scores[0].score - sum(longest) / 9) < 1e-9


def test_tree_marginals_equal_enumeration():
    parent, rng = [-1, 0, 0, 1, 1], np.random.default_rng(1)
    own, pair = rng.normal(size=(5, 2)), rng.normal(size=(2, 2))
    total = np.zeros((5, 2))
    for states in itertools.product((0, 1), repeat=5):
        weight = np.exp(sum(own[i, s] for i, s in enumerate(states)) + sum(pair[states[parent[i]], states[i]] for i in range(1, 5)))
        for i, s in enumerate(states):
            total[i, s] += weight
    belief, _ = main_text.marginals(parent, own, pair)
    assert np.allclose(belief, total / total.sum(1, keepdims=True))


def test_main_text_on_layouts_with_unseen_words():
    model, words = main_text.default_model(), random.Random(77)
    for layout in labelled_pages.LAYOUTS:
        source, truth = main_text._labelled(layout, words)
        blocks = [text for (_, text), main in zip(main_text.Page(source).blocks, truth) if main]
        assert main_text.main_text(source, model) == "\n\n".join(blocks)
    assert main_text.main_text("", model) == ""


# Made-up articles within page frames that the model was not trained on.
ARTICLE = "<h1>Of tides</h1>" + "".join(f"<p>{'The water rises and falls twice a day, and the harbour wakes with it. ' * 3}</p>" for _ in range(3))
FRAMES = [
    "<body>{}</body>", "<body class='no-sidebar'>{}</body>", "<article class='post comments-open'>{}</article>", "<div class='information'>{}</div>",
    "<div id=platform>{}</div>", "<form id=page><nav><a href=/1>Home</a></nav><div>{}</div></form>", "<div class='research'><div class='row'>{}</div></div>", "<body class='login form menu'><div><div>{}</div></div></body>",
    "<center><table><tr><td><a href=/1>Home</a></td><td><a href=/2>News</a></td><td><a href=/3>Shop</a></td></tr></table></center><div>{}</div><div>\u00a9 2020 Harbour</div>",
    "<ul><li><a href=/1>Home</a></li><li><a href=/2>News</a></li><li><a href=/3>Shop</a></li></ul><div class='layout-with-sidebar'><div class=col>{}</div><div class='sidebar'><p>Latest offers of the week for all readers</p></div></div>",
]


def test_main_text_on_layouts_not_trained_on():
    model = main_text.default_model()
    want = main_text.Page(ARTICLE).blocks
    for frame in FRAMES:
        assert main_text.main_text(frame.format(ARTICLE), model) == "\n\n".join(text for _, text in want), frame
    listed = "<article>" + ARTICLE + "<ul><li><a href='/chart'>A chart of tides</a></li><li>A boat</li></ul></article>"
    assert main_text.main_text(listed, model).endswith("A chart of tides\n\nA boat")


def test_stray_closing_tags_cost_no_search():
    page = main_text.Page("<div>" * 30_000 + "text" + "</section></td>" * 30_000)
    assert [text for _, text in page.blocks] == ["text"]


def test_text_after_a_self_closed_icon_is_read():
    page = main_text.Page('<p>one <svg class="i"/> two</p><svg><text>icon</text></svg><p>three</p><svg />four')
    assert " ".join(" ".join(text for _, text in page.blocks).split()) == "one two three four"


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centre = rng.normal(size=(6, 8))
    rows = [(i, (centre[i % 6] + rng.normal(size=8) * 0.25).tolist(), i % 2) for i in range(150)]
    rows += [(200, None, 1), (201, [0.0] * 8, 1), (202, [float("nan")] * 8, 1), (203, rows[0][1], None), (204, rows[0][1], 0)]
    got = {r.vec_id: r for r in vector_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [r for r in rows if r[0] < 200 or r[0] == 204]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in good}
    for i, _, label in good:
        links = sum(j != i and other == label and unit[i] @ unit[j] >= 0.93 for j, _, other in good)
        assert got[i].n_links == links
    assert got[204].component_id == 0 and all(got[i].kept and got[i].n_links == 0 for i in (200, 201, 202, 203))


@needs_tokenizers
def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    rows = [(3, "Olá mundo"), (1, None), (2, "a b\n" * 50), (None, "x")]
    token_files.write_tokens(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "t"), file)
    got = sorted(token_files.read_tokens(spark, str(tmp_path / "t")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 1, 2, 3] and [r.start for r in got] == [sum(x.n_tokens for x in got[:i]) for i in range(4)]
    tokenizer, texts = Tokenizer.from_file(file), dict(rows)
    assert all(tokenizer.decode(r.tokens[:-1]) == (texts[r.doc_id] or "") and r.tokens[-1] == 0 for r in got)


@needs_tokenizers
def test_tokenizer_gets_each_word_once_and_changes_no_ids():
    import pyarrow as pa
    from tokenizers import Tokenizer

    with open(os.path.join(TOKENIZERS, "byte_bpe_50k.json"), encoding="utf-8") as file:
        vocabulary = file.read()
    own, encoder = Tokenizer.from_str(vocabulary), token_files._Encoder(vocabulary)
    given, encode = [], encoder._encode
    encoder._encode = lambda texts: given.extend(texts) or encode(texts)
    words = ["palavra", "ação", "word"]
    encoder(pa.array([f"x {word}{sign} x" for word in words for sign in (".", ",", "!", ";\nx", ")", "")]), 0)
    assert all("".join(given).count(word) == 1 for word in words)
    # Random strings of parts that are hard to cut.
    rng = random.Random(4)
    parts = ["a", "É", " ", " ", "\n", "\t", "\xa0", "\u2003", "\u3000", "\x85", "\x1c", "e\u0301", "×", "'", "'s", "ll", ".", "12", "²", "一", "😀", "<|endoftext|>"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(5000))]
    expected = [found.ids + [7] for found in own.encode_batch([text or "" for text in texts], add_special_tokens=False)]
    assert encoder(pa.array(texts), 7).to_pylist() == expected


@needs_tokenizers
def test_nbest_segmentations_equal_enumeration():
    with open(os.path.join(TOKENIZERS, "piece_bpe_32k.model"), "rb") as file:
        pieces = piece_nbest.Pieces(file.read())

    def every(word):
        if not word:
            return [0.0]
        return [pieces.pieces[word[:i]][0] + s for i in range(1, len(word) + 1) if word[:i] in pieces.pieces for s in every(word[i:])]

    for word in ("▁these", "▁ações", "▁a"):
        assert np.allclose([s for s, _ in pieces.n_best(word, 4)], sorted(every(word), reverse=True)[:4])
    _, scores, _ = pieces.encode(pieces.split("these were"), 4)
    both = sorted((a + b for a in every("▁these") for b in every("▁were")), reverse=True)
    assert np.allclose(scores, both[:4])
    for text in ("", " a", "a  b ", "é😀\tz\n\nx"):
        assert pieces.decode(pieces.encode(pieces.split(text), 2)[0]) == text
    words = ["▁these", "▁", "\n", "▁日本é😀x", "▁\ue000\ue001", "▁ações,&&&", "é" * 30]
    pieces.learn([words, []])
    for word in words:
        ids, score, gap = pieces._best_two(word)
        assert pieces.known[word][0] == ids and np.allclose(pieces.known[word][1:], (score, gap))
