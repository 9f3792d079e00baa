"""N-best segmentations of texts into the pieces of a SentencePiece model.

A forward Viterbi pass scores every prefix of a word's piece lattice.  Searching
backwards from the end, these scores are the exact cost of what remains, so an
A* search yields the segmentations best first without visiting others.
"""

from __future__ import annotations

import heapq
import math
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SPACE = "▁"
#: Words whose segmentation a worker process remembers, apart from those of the texts at hand.
MEMORY = 300_000
#: Words of up to this many characters are segmented many at a time.
SHORT = 64


class Pieces:
    """The pieces of a model with log-probabilities, and the search over them."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        n = self.processor.get_piece_size()
        names = [self.processor.id_to_piece(i) for i in range(n)]
        plain = [i for i in range(n) if not (self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i) or self.processor.is_unused(i))]
        scores = [self.processor.get_score(i) for i in plain]
        if all(s == int(s) for s in scores):  # ranks of merges: Zipf's law gives the probabilities
            total = math.log(math.log(n) + 1)
            order = {i: rank for rank, i in enumerate(sorted(plain, key=lambda i: -self.processor.get_score(i)))}
            scores = [-math.log(order[i] + 2.7) - total for i in plain]
        self.pieces = {names[i]: (s, i) for i, s in zip(plain, scores)}
        # Every beginning of a piece, so that a search ends where no piece can follow.
        self.beginnings = {p[:i]: () for p in self.pieces for i in range(1, len(p))} | self.pieces
        self.bytes = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.rare = min(scores) - 10.0  # for each byte of a character without a piece
        self.longest = max(map(len, self.pieces))
        if any(re.search(f"[^{SPACE}]{SPACE}|\n.|.\n", p, re.S) for p in self.pieces):
            raise ValueError("a piece crosses the start of a word")
        self.words = re.compile(f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
        self.known: dict[str, tuple[list[int], float, float]] = {}

        # The beginnings as a tree: a node and a character lead to the next node.
        node = {"": 0} | {p: i for i, p in enumerate(self.beginnings, 1)}
        steps = np.array([node[p[:-1]] << 21 | ord(p[-1]) for p in self.beginnings])
        order = np.argsort(steps)
        self.steps, self.reached = steps[order], order + 1
        found = [self.pieces.get(p, (-math.inf, 0)) for p in node]
        self.node_score, self.node_id = np.array([f[0] for f in found]), np.array([f[1] for f in found])

    def _lattice(self, word: str) -> tuple[list[float], list[list[tuple[int, float, list[int]]]]]:
        """Best score of every prefix, and for every end the pieces that lead to it."""
        n, get, longest = len(word), self.pieces.get, self.longest
        best, into = [0.0] + [-math.inf] * n, [[] for _ in range(n + 1)]
        for end in range(1, n + 1):
            arcs, top = into[end], -math.inf
            for start in range(max(0, end - longest), end):
                piece = get(word[start:end])
                if piece is not None:
                    arcs.append((start, piece[0], piece[1]))
                    if best[start] + piece[0] > top:
                        top = best[start] + piece[0]
            if word[end - 1] not in self.pieces:
                raw = word[end - 1].encode("utf-8", "surrogatepass")
                score = self.rare * len(raw)
                arcs.append((end - 1, score, tuple(self.bytes[b] for b in raw)))
                top = max(top, best[end - 1] + score)
            best[end] = top
        return best, into

    def n_best(self, word: str, n: int) -> list[tuple[float, list[int]]]:
        """The ``n`` best segmentations of a word, best first; ties by their ids."""
        best, into = self._lattice(word)
        heap, found = [(-best[-1], (), len(word), 0.0)], []
        while heap and len(found) < n:
            cost, ids, at, done = heapq.heappop(heap)
            if at == 0:
                found.append((-cost, list(ids)))
                continue
            for start, score, piece in into[at]:
                own = piece if isinstance(piece, tuple) else (piece,)
                heapq.heappush(heap, (-(best[start] + score + done), own + ids, start, done + score))
        return found

    def word(self, word: str) -> tuple[list[int], float, float]:
        """Ids and score of the best segmentation, and how far behind the second is."""
        known = self.known.get(word)
        if known is None:
            known = self.known[word] = self._best_two(word)
        return known

    def split(self, text: str) -> list[str]:
        """The words of a text, white space marked."""
        return self.words.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def learn(self, texts: list[list[str]]) -> None:
        """Segment the new short words of many split texts at once."""
        if len(self.known) > MEMORY:
            self.known.clear()
        words = [w for w in set(chain.from_iterable(texts)).difference(self.known) if len(w) <= SHORT]
        if words:
            self.known.update(zip(words, self._best_two_of_each(words)))

    def _arcs(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, length, score and id of every piece in words laid end to end; a character without a piece has its inverted code as id."""
        at, node, arcs = np.arange(len(codes)), np.zeros(len(codes), int), []
        for length in range(1, self.longest + 1):
            inside = left[at] >= length
            at, node = at[inside], node[inside]
            step = node << 21 | codes[at + length - 1]
            place = np.minimum(np.searchsorted(self.steps, step), len(self.steps) - 1)
            known = self.steps[place] == step
            node = self.reached[place]
            piece = known & (self.node_score[node] > -math.inf)
            arcs.append((at[piece], np.full(piece.sum(), length), self.node_score[node[piece]], self.node_id[node[piece]]))
            if length == 1:
                raw = at[~piece]
                size = 1 + (codes[raw] > 0x7F) + (codes[raw] > 0x7FF) + (codes[raw] > 0xFFFF)
                arcs.append((raw, np.ones(len(raw), int), self.rare * size, ~codes[raw]))
            at, node = at[known], node[known]
        return tuple(map(np.concatenate, zip(*arcs)))

    def _best_two_of_each(self, words: list[str]) -> list[tuple[list[int], float, float]]:
        """As ``_best_two``, one step for all words that have a piece starting at a given character."""
        sizes = np.fromiter(map(len, words), int, len(words))
        ends = np.cumsum(sizes)
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(int)
        owner = np.repeat(np.arange(len(words)), sizes)
        offset = np.arange(len(codes)) - (ends - sizes)[owner]
        start, length, scores, ids = self._arcs(codes, sizes[owner] - offset)
        order = np.argsort(offset[start], kind="stable")
        bounds = np.searchsorted(offset[start][order], np.arange(sizes.max() + 1))
        # Each word has one place more than characters.
        source = (start + owner[start])[order]
        target, scores, ids = source + length[order], scores[order], ids[order]
        last = ends + np.arange(len(words))
        best = np.full(last[-1] + 1, -math.inf)
        second, back, piece = best.copy(), np.zeros(len(best), int), np.zeros(len(best), int)
        best[last - sizes] = 0.0
        for low, high in zip(bounds[:-1], bounds[1:]):
            # Pieces that start at the same character of their word end at different places.
            here, to, own = source[low:high], target[low:high], scores[low:high]
            score, other, old = best[here] + own, second[here] + own, best[to]
            wins = score > old
            second[to] = np.where(wins, np.maximum(old, other), np.maximum(second[to], score))
            best[to] = np.where(wins, score, old)
            back[to[wins]], piece[to[wins]] = here[wins], ids[low:high][wins]
        # Walk back from the ends of all words together.
        at, open_words, paths = last, np.arange(len(words)), []
        while len(open_words):
            paths.append((open_words, piece[at]))
            at = back[at]
            more = at > (last - sizes)[open_words]
            at, open_words = at[more], open_words[more]
        owners, ids = (np.concatenate(p[::-1]) for p in zip(*paths))
        order = np.argsort(owners, kind="stable")
        in_bytes = np.zeros(len(words), bool)
        in_bytes[owners[ids < 0]] = True
        ids, stops = ids[order].tolist(), np.cumsum(np.bincount(owners, minlength=len(words))).tolist()
        out = [ids[a:b] for a, b in zip([0, *stops], stops)]
        for i in np.flatnonzero(in_bytes).tolist():
            out[i] = list(chain.from_iterable((p,) if p >= 0 else (self.bytes[b] for b in chr(~p).encode("utf-8", "surrogatepass")) for p in out[i]))
        return list(zip(out, best[last].tolist(), (best[last] - second[last]).tolist()))

    def _best_two(self, word: str) -> tuple[list[int], float, float]:
        """The forward pass alone, keeping the two best scores of every prefix."""
        get, n = self.beginnings.get, len(word)
        best, second, back = [0.0] + [-math.inf] * n, [-math.inf] * (n + 1), [(0, 0)] * (n + 1)
        for start in range(n):
            first, other = best[start], second[start]
            for end in range(start + 1, n + 1):
                piece = get(word[start:end])
                if piece is None:
                    break
                if piece:
                    score = piece[0] + first
                    if score > best[end]:
                        second[end] = max(best[end], piece[0] + other)
                        best[end], back[end] = score, (start, piece[1])
                    elif score > second[end]:
                        second[end] = score
            if word[start] not in self.pieces:
                raw = word[start].encode("utf-8", "surrogatepass")
                score, end = first + self.rare * len(raw), start + 1
                if score > best[end]:
                    second[end] = max(best[end], self.rare * len(raw) + other)
                    best[end], back[end] = score, (start, tuple(self.bytes[b] for b in raw))
                elif score > second[end]:
                    second[end] = score
        ids, at = [], len(word)
        while at:
            at, piece = back[at]
            ids[:0] = piece if isinstance(piece, tuple) else (piece,)
        return ids, best[-1], best[-1] - second[-1]

    def encode(self, words: list[str], n: int) -> tuple[list[int], list[float], list[list[tuple[int, int, list[int]]]]]:
        """Best ids, and score and edits (first piece, pieces replaced, new ids) of the ``n`` best.

        ``words`` are those of a split text.  The n best of a text change at most its n - 1 words with the closest second choice.
        """
        if not words:
            return [], [0.0], [[]]
        get = self.known.get
        known = [get(w) or self.word(w) for w in words]
        each = [k[0] for k in known]
        ids, score = list(chain.from_iterable(each)), math.fsum([k[1] for k in known])
        choices = [(0.0, [])]
        if n > 1:
            gaps = np.array([k[2] for k in known])
            near = np.argpartition(gaps, n - 2)[: n - 1] if len(gaps) >= n else np.arange(len(gaps))
            near = sorted(i for i in near.tolist() if gaps[i] < math.inf)
            starts = np.concatenate(([0], np.cumsum(list(map(len, each))))) if near else []
            for i in near:
                options = self.n_best(words[i], n)
                top, length = options[0][0], len(options[0][1])
                longer = [(loss + top - s, edits + [(int(starts[i]), length, new)] if k else edits) for loss, edits in choices for k, (s, new) in enumerate(options)]
                choices = heapq.nsmallest(n, longer, key=lambda c: c[0])
        return ids, [score - loss for loss, _ in choices], [edits for _, edits in choices]

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


@lru_cache(maxsize=1)
def _loaded(model: bytes) -> Pieces:
    """The pieces of a model, kept with their memory for the next tasks of this worker process."""
    return Pieces(model)


def segment(docs: DataFrame, model_file: str, text: str = "text", n_best: int = 3) -> DataFrame:
    """Add pieces (ids of the best segmentation) and nbest to ``docs``.

    ``nbest`` lists the best segmentations, the best one first, by score and by
    edits of ``pieces``.  A null or empty text has no pieces.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    if clash := {"pieces", "nbest"} & set(docs.columns):
        raise ValueError(f"columns {sorted(clash)} exist already")
    at = docs.columns.index(text)
    edit = pa.struct([("first", pa.int32()), ("n", pa.int32()), ("ids", pa.list_(pa.int32()))])
    choice = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(edit))]))
    schema = ", ".join([*(f"`{n}` {k}" for n, k in docs.dtypes), "pieces array<int>", "nbest array<struct<score:double,edits:array<struct<first:int,n:int,ids:array<int>>>>>"])
    names = [*docs.columns, "pieces", "nbest"]

    def run(batches):
        pieces = _loaded(model.value)
        for batch in batches:
            for low in range(0, len(batch), 200):
                rows, ids, offsets, choices = batch.slice(low, 200), [], [0], []
                texts = [pieces.split(value or "") for value in rows.column(at).to_pylist()]
                pieces.learn(texts)
                for words in texts:
                    own, scores, edits = pieces.encode(words, n_best)
                    ids.append(np.array(own, np.int32))
                    offsets.append(offsets[-1] + len(own))
                    choices.append([{"score": s, "edits": [{"first": f, "n": n, "ids": i} for f, n, i in e]} for s, e in zip(scores, edits)])
                best = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([*rows.columns, best, pa.array(choices, choice)], names=names)

    return docs.mapInArrow(run, schema)


def decoded(rows: DataFrame, model_file: str, pieces: str = "pieces", to: str = "decoded") -> DataFrame:
    """Add the text of a column of piece ids."""
    with open(model_file, "rb") as file:
        model = rows.sparkSession.sparkContext.broadcast(file.read())
    at, names = rows.columns.index(pieces), [*rows.columns, to]
    schema = ", ".join([*(f"`{n}` {k}" for n, k in rows.dtypes), f"`{to}` string"])

    def run(batches):
        from sentencepiece import SentencePieceProcessor

        processor = SentencePieceProcessor(model_proto=model.value)
        for batch in batches:
            for low in range(0, len(batch), 200):
                part = batch.slice(low, 200)
                texts = [processor.decode(ids.values.to_numpy().tolist()) if ids.is_valid and len(ids) else "" for ids in part.column(at)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=names)

    return rows.mapInArrow(run, schema)
