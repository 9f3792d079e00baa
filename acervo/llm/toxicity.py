"""Toxicity of texts whose insults may be disguised.

Disguised writing is seen as a noisy channel: letters become look-alike signs
(``1d10t``), are drawn out (``stuuupid``) or spaced (``l o s e r``).  Every such
place is a lattice of what may have been meant; Viterbi's algorithm finds the likeliest path
under a character language model of the whole corpus.  A linear model then scores the restored text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from acervo.llm.words import SLICE_BYTES, prefix_sums, slices, span_hashes

#: What each sign may stand for, besides itself.
LOOKS_LIKE = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "l", "+": "t"}
#: Log-probability that a letter is written as a sign, and that a letter is spaced or drawn out.
AS_SIGN, STRETCHED = -2.0, -0.5

#: Labelled documents of each label from which the scores are learnt, at most.
SAMPLE = 5_000
#: Bits of a feature's number, beginnings of words that count besides whole words, strength of the prior.
BITS, BEGINNINGS, PRIOR = 18, (3, 4, 5, 6, 7, 8, 10), 4.0
#: Log-odds of a text without a word: nothing speaks for toxicity.
OFFSET = -3.0

# Letters without accents are 1 to 26, digits and signs that look like letters 27, all else 0.
KINDS = 28
_SIGNS = re.escape("".join(LOOKS_LIKE))
_SIGN, _LATIN = rf"[\w{_SIGNS}]", "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_SPACED = re.compile(rf"(?<!{_SIGN}){_SIGN}(?:[ .*_-]{_SIGN}){{2,}}(?!{_SIGN})")
_DISGUISED = re.compile(rf"[^\W\d_][{_SIGNS}]+[\w@$]|(?<!\w)[{_SIGNS}]+[^\W\d_]|[^\W\d_]\d|([{_LATIN}])\1\1", re.I)
# Finds at least the texts that the two above find, and fast.
_ANY = rf"[\pL\pN_{_SIGNS}]"
_MAYBE = rf"[{_SIGNS}]\pL|\pL\pN|(?:^|[^\pL\pN_{_SIGNS}]){_ANY}[ .*_-]{_ANY}[ .*_-]{_ANY}(?:$|[^\pL\pN_{_SIGNS}])|(?i:" + "|".join(f"{c}{{3}}" for c in _LATIN) + ")"


def _kind_table() -> np.ndarray:
    table = np.zeros(0x250, np.int64)
    for code in range(len(table)):
        base = unicodedata.normalize("NFD", chr(code).lower())[:1]
        table[code] = ord(base) - 96 if "a" <= base <= "z" else 27 if chr(code) in LOOKS_LIKE and chr(code).isdigit() else 0
    return table


_KIND = _kind_table()


def _kinds(text: str) -> np.ndarray:
    """Kinds of the characters, white space and signs between words once."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = _KIND[np.minimum(codes, len(_KIND) - 1)]
    return kinds[(kinds > 0) | (np.concatenate(([1], kinds[:-1])) > 0)]


def character_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often every sequence of four kinds of characters occurs in all texts.

    There are at most 28 ** 4 sequences, whatever the size of the corpus.
    """

    def count(batches):
        total = np.zeros(KINDS**4, np.int64)
        for batch in batches:
            for low in range(0, len(batch), 500):
                kinds = _kinds(" ".join(["", *(text for text in batch.column(0).slice(low, 500).to_pylist() if text), ""]))
                if len(kinds) > 3:
                    total += np.bincount(((kinds[:-3] * KINDS + kinds[1:-2]) * KINDS + kinds[2:-1]) * KINDS + kinds[3:], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["sequence", "n"])

    rows = docs.select(text).mapInArrow(count, "sequence long, n long").groupBy("sequence").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(KINDS**4)
    counts[rows.column(0).to_numpy()] = rows.column(1).to_numpy()
    return counts


def log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Log-probability of every kind after every three, mixed with those after fewer (Witten and Bell's weights)."""
    lower = np.full(KINDS, 1 / KINDS)
    for length in range(1, 5):
        seen = counts.reshape(-1, *[KINDS] * length).sum(0)
        total, different = seen.sum(-1, keepdims=True), (seen > 0).sum(-1, keepdims=True)
        lower = (seen + different * lower) / np.maximum(total + different, 1) + (total == 0) * lower
    return np.log(lower).astype(np.float32)


class Restorer:
    """Viterbi search for what disguised words stand for."""

    def __init__(self, model: np.ndarray):
        self.model = model
        self.restored = lru_cache(200_000)(self._restored)

    def _options(self, span: str, spaced: bool) -> Iterator[list[tuple[str, float]]]:
        """What each sign or run of one letter may stand for, with its log-probability."""
        for i, run in enumerate(re.finditer(r"(.)\1*", span, re.S)):
            sign, n = run[1], run.end() - run.start()
            if sign in LOOKS_LIKE:
                letters = LOOKS_LIKE[sign]
                yield [(run[0], 0.0), *((letter * min(n, 2), AS_SIGN) for letter in letters), *((letter, AS_SIGN + STRETCHED) for letter in letters if n > 1)]
            elif spaced and i % 2 and not sign.isalnum():
                yield [("", STRETCHED), (run[0], 0.0)]
            elif n > 2 and sign.isalpha():
                yield [(run[0], 0.0), (sign, STRETCHED), (sign * 2, STRETCHED)]
            else:
                yield [(run[0], 0.0)]

    def _restored(self, span: str, spaced: bool = False) -> str:
        # The best path to each state, the last three kinds; a path links back to what came before.
        paths = {(0, 0, 0): (0.0, None)}
        for options in self._options(span, spaced):
            new: dict[tuple[int, ...], tuple[float, tuple | None]] = {}
            for state, (score, path) in paths.items():
                for text, own in options:
                    at, total = state, score + own
                    for c in text[:8]:
                        kind = int(_KIND[ord(c)]) if ord(c) < len(_KIND) else 0
                        if kind or at[-1]:
                            total += self.model[(*at, kind)]
                            at = (*at[1:], kind)
                    if at not in new or total > new[at][0]:
                        new[at] = total, (path, text)
            paths = new
        score, path = max(((s + (self.model[(*at, 0)] if at[-1] else 0.0), p) for at, (s, p) in paths.items()), key=lambda x: x[0])
        parts = []
        while path:
            path, part = path
            parts.append(part)
        return "".join(reversed(parts))

    def __call__(self, column: pa.Array) -> pa.Array:
        """The texts of a column with disguised words restored; null is empty."""
        column = pc.fill_null(column, "")
        maybe = pc.match_substring_regex(column, _MAYBE)
        if not pc.any(maybe).as_py():
            return column
        texts, restored = column.filter(maybe), []
        lengths = pc.binary_length(texts).to_numpy()
        starts = np.cumsum(lengths, dtype=np.int64) - lengths
        bounds = np.flatnonzero(np.diff(starts // SLICE_BYTES, prepend=-1, append=-1))
        for first, last in zip(bounds[:-1], bounds[1:]):
            restored += self._texts(texts.slice(first, last - first).to_pylist())
        return pc.replace_with_mask(column, maybe, pa.array(restored, column.type))

    def _texts(self, texts: list[str]) -> list[str]:
        texts = [_SPACED.sub(lambda found: self.restored(found[0], True), text) for text in texts]
        # Preparing the pattern takes far longer than searching one text's words, so those of all texts are searched at once.
        different = pa.array({word for text in texts for word in text.split()}, pa.string())
        maybe = different.filter(pc.match_substring_regex(different, _MAYBE)).to_pylist()
        words = {word: new for word in maybe if _DISGUISED.search(word) and (new := self.restored(word)) != word}
        return [
            text if words.keys().isdisjoint(text.split()) else re.sub(r"\S+", lambda found: words.get(found[0], found[0]), text)
            for text in texts
        ]


def _features(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of the texts: the first text, their number, and text, number and count of each feature.

    A feature is a word or the beginning of one, in lower case.
    """
    for part in slices(pc.utf8_lower(column)):
        letter = ((part.data >= 97) & (part.data <= 122)) | (part.data >= 128)
        edges = np.zeros(len(letter) + 1, bool)
        edges[part.bounds] = True
        starts = np.flatnonzero(letter & (edges[:-1] | ~np.concatenate(([False], letter[:-1]))))
        ends = np.flatnonzero(letter & (edges[1:] | ~np.append(letter[1:], False))) + 1
        docs = np.searchsorted(part.bounds, starts, "right") - 1
        prefix = prefix_sums(part.data.astype(np.uint64) + np.uint64(1))
        hashes, owners = [span_hashes(prefix, starts, ends) ^ np.uint64(1 << 63)], [docs]
        for length in BEGINNINGS:
            long = ends - starts >= length
            hashes.append(span_hashes(prefix, starts[long], starts[long] + length))
            owners.append(docs[long])
        numbers = (np.concatenate(hashes) >> np.uint64(64 - BITS)).astype(np.int64)
        keys, n = np.unique(np.concatenate(owners) << BITS | numbers, return_counts=True)
        yield part.first, part.n_docs, keys >> BITS, keys & ((1 << BITS) - 1), n


def learn(docs: np.ndarray, features: np.ndarray, counts: np.ndarray, toxic: np.ndarray, steps: int = 150) -> np.ndarray:
    """Weights of the features in a logistic model with a normal prior."""
    values, n = np.log1p(counts), len(toxic)
    weights = np.zeros(1 << BITS)
    first, second = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):  # Adam
        error = _sigmoid(np.bincount(docs, weights[features] * values, n) + OFFSET) - toxic
        slope = (np.bincount(features, error[docs] * values, 1 << BITS) + PRIOR * weights) / n
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        weights -= 0.05 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(docs: DataFrame, labels: DataFrame, restorer: Restorer, id_col: str = "doc_id", text: str = "text", toxic: str = "toxic") -> np.ndarray:
    """Learn from the texts of labelled documents, :data:`SAMPLE` of each label at most (those with the smallest hashes).

    Without labelled documents all weights are zero.
    """
    known = labels.filter(F.col(toxic).isin(0, 1)).select(F.col(id_col), F.col(toxic).cast("double").alias("toxic"))
    sample = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64(id_col), id_col).limit(SAMPLE) for label in (0, 1)]
    rows = docs.select(id_col, text).join(F.broadcast(sample[0].unionByName(sample[1])), id_col).select(text, "toxic")
    shared = docs.sparkSession.sparkContext.broadcast(restorer.model)

    def run(batches):
        restore = Restorer(shared.value)
        for batch in batches:
            for first, n_docs, owners, features, n in _features(restore(batch.column(0))):
                # A feature and its count in one number.
                packed = pa.array((np.minimum(n, 8191) << BITS | features).astype(np.int32))
                bounds = pa.array(np.searchsorted(owners, np.arange(n_docs + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, n_docs), pa.ListArray.from_arrays(bounds, packed)], names=["toxic", "features"])

    found = rows.mapInArrow(run, "toxic double, features array<int>").toArrow().combine_chunks()
    if not len(found):
        return np.zeros(1 << BITS)
    features = found.column(1).chunk(0)
    sizes, packed = pc.list_value_length(features).to_numpy(), features.flatten().to_numpy()
    return learn(np.repeat(np.arange(len(sizes)), sizes), packed & ((1 << BITS) - 1), packed >> BITS, found.column(0).to_numpy())


def score(docs: DataFrame, restorer: Restorer, weights: np.ndarray, text: str = "text", to: str = "score") -> DataFrame:
    """Replace ``text`` by ``to``, the toxicity of the whole text from 0 to 1; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast((restorer.model, weights.astype(np.float32)))
    at, rest = docs.columns.index(text), [c for c in docs.columns if c != text]
    schema = ", ".join(f"`{n}` {k}" for n, k in docs.dtypes if n != text) + f", `{to}` double"

    def run(batches):
        restore, own = Restorer(shared.value[0]), shared.value[1]
        for batch in batches:
            scores = np.full(len(batch), OFFSET)
            for low in range(0, len(batch), 500):
                for first, n_docs, owners, features, n in _features(restore(batch.column(at).slice(low, 500))):
                    scores[low + first : low + first + n_docs] += np.bincount(owners, own[features] * np.log1p(n), n_docs)
            columns = [batch.column(i) for i in range(batch.num_columns) if i != at]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(_sigmoid(scores))], names=[*rest, to])

    return docs.mapInArrow(run, schema)


def restored(docs: DataFrame, restorer: Restorer, text: str = "text") -> DataFrame:
    """``docs`` with disguised words written out; null texts become empty."""
    shared, at = docs.sparkSession.sparkContext.broadcast(restorer.model), docs.columns.index(text)

    def run(batches):
        restore = Restorer(shared.value)
        for batch in batches:
            yield batch.set_column(at, text, restore(batch.column(at)))

    return docs.mapInArrow(run, docs.schema)


def held_out(id_col: str = "doc_id") -> Column:
    """Whether a document is kept from learning, to judge the scores: one in four."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))
