"""Align the tokens of two tokenizers over the same texts.

A token of one tokenizer is linked to every token of the other that shares bytes with
it; where tokens of both end at one byte, the text is cut into groups.  The
documents of a batch are merged in lockstep: one vector holds the place of every document in both
token sequences, each step compares all the ends at once, notes links and cuts,
moves the places on and drops the documents that are through.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.llm.common import saved
from acervo.llm.word_ids import WordIds, byte_level, piece_level

#: Characters aligned at once, and characters whose links share one list of id pairs.
SLICE, CHUNK = 1 << 18, 1 << 21
#: Such lists that a task reads at once.
CHUNKS_PER_FILE = 4
#: A longer document takes several places in the state vector, one for so many tokens.
LANE = 256

_DOC = pa.struct([(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")] + [("groups_sha256", pa.string())])
_DOC_SQL = "struct<n_a:long,n_b:long,n_groups:long,n_links:long,groups_sha256:string>"


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links and cuts of two token sequences given by their byte ends.

    ``starts`` are places in the first sequence from which to go on
    independently, up to the next one.  Returns the places (in a, in b) of
    linked tokens, and those of the tokens that end at a cut, in no order.
    """
    begins = np.concatenate(([0], a_ends))[starts]
    a, b, stop = starts, np.searchsorted(b_ends, begins, "right"), np.append(starts[1:], len(a_ends))
    links, cuts = [], []
    while len(a):
        links.append((a, b))
        a_end, b_end = a_ends[a], b_ends[b]
        both = a_end == b_end
        cuts.append((a[both], b[both]))
        a, b = a + (a_end <= b_end), b + (b_end <= a_end)
        left = a < stop
        a, b, stop = a[left], b[left], stop[left]
    none = [(np.zeros(0, np.int64),) * 2]
    return *map(np.concatenate, zip(*(links or none))), *map(np.concatenate, zip(*(cuts or none)))


class _Bytes:
    """The bytes behind token ids."""

    def __init__(self, names: list[bytes]):
        self.sizes = np.fromiter(map(len, names), np.int64, len(names))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(names), np.uint8)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        return self.flat[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(sizes.sum())]


class Aligner:
    """Two tokenizers, their vocabularies and what is needed to write groups down."""

    def __init__(self, tokenizer: str, model: bytes):
        encoders = byte_level(tokenizer), piece_level(model)
        a_names, b_names = (e.names for e in encoders)
        self.ids, self.bytes = WordIds(*encoders), (_Bytes(a_names), _Bytes(b_names))
        # An id as text, with what follows it: an id of its own side, the other side, or the next group.
        self.written = [f"{i}{mark}" for names, marks in ((a_names, ",|"), (b_names, ",;")) for mark in marks for i in range(len(names))]
        self.first = np.cumsum([0, len(a_names), len(a_names), len(b_names)])

    def __call__(self, texts: list[str]) -> tuple[list[dict], np.ndarray]:
        """For each text its counts and groups, and the id pairs of all links in the order of the texts."""
        tokens = self.ids(texts)
        raw = [f" {t}".encode("utf-8", "surrogatepass") if t else b"" for t in texts]
        ends = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))
        same = ends > np.concatenate(([0], ends[:-1]))
        for table, (ids, bounds) in zip(self.bytes, tokens):
            total = np.concatenate(([0], np.cumsum(table.sizes[ids])))[bounds]
            same &= np.diff(total) == np.diff(ends, prepend=0)
        want = np.frombuffer(b"".join(r for r, s in zip(raw, same) if s), np.uint8)
        own = np.repeat(np.arange(len(texts))[same], np.diff(ends, prepend=0)[same])
        wrong = np.zeros(len(texts), bool)
        for table, (ids, bounds) in zip(self.bytes, tokens):
            wrong[own[table.joined(ids[np.repeat(same, np.diff(bounds))]) != want]] = True
        same &= ~wrong

        sides = [(ids[np.repeat(same, np.diff(bounds))], np.diff(bounds) * same) for ids, bounds in tokens]
        (a, n_a), (b, n_b) = sides
        a_ends, b_ends = np.cumsum(self.bytes[0].sizes[a]), np.cumsum(self.bytes[1].sizes[b])
        doc_of_a, first = np.repeat(np.arange(len(texts)), n_a), np.cumsum(n_a) - n_a
        starts = np.flatnonzero((np.arange(len(a)) - first[doc_of_a]) % LANE == 0)
        link_a, link_b, cut_a, cut_b = lockstep(a_ends, b_ends, starts)
        n_links = np.bincount(doc_of_a[link_a], minlength=len(texts))
        n_groups = np.bincount(doc_of_a[cut_a], minlength=len(texts))
        order = np.argsort(doc_of_a[link_a], kind="stable")
        pairs = (a[link_a].astype(np.int64) << 32 | b[link_b])[order]

        keys = self._keys(a, b, np.sort(cut_a), np.sort(cut_b)).tolist()
        docs, at = [], 0
        for counts in zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), n_links.tolist()):
            stop = at + counts[0] + counts[1]
            groups = "".join(map(self.written.__getitem__, keys[at:stop]))[:-1]
            digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
            docs.append(dict(zip(_DOC.names, (*counts, digest))))
            at = stop
        return docs, pairs

    def _keys(self, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> np.ndarray:
        """Places in ``written`` of all tokens, group by group, those of a group's first side first."""
        i, j = np.arange(len(a)), np.arange(len(b))
        group_a, group_b = np.searchsorted(cut_a, i), np.searchsorted(cut_b, j)
        before = np.concatenate(([0], cut_b + 1))
        out = np.zeros(len(a) + len(b), np.int64)
        out[i + before[group_a]] = a + self.first[:2][(i == cut_a[group_a]).astype(int)]
        out[j + cut_a[group_b] + 1] = b + self.first[2:][(j == cut_b[group_b]).astype(int)]
        return out


_ready: dict[int, Aligner] = {}


def _aligner(tokenizer: str, model: bytes) -> Aligner:
    """The aligner of this worker process, kept with its memory of words."""
    key = hash((tokenizer, model))
    if key not in _ready:
        _ready.clear()
        _ready[key] = Aligner(tokenizer, model)
    return _ready[key]


def _chunks(docs: DataFrame, tokenizer_file: str, model_file: str) -> DataFrame:
    """Aligned documents in lists of some MB, with the different id pairs of each list and how often they are linked."""
    with open(tokenizer_file, encoding="utf-8") as tokenizer, open(model_file, "rb") as model:
        files = docs.sparkSession.sparkContext.broadcast((tokenizer.read(), model.read()))
    kind = docs.schema[0].dataType.simpleString()
    schema = f"chunk long, ids array<{kind}>, docs array<{_DOC_SQL}>, a array<int>, b array<int>, n array<long>, links array<int>"

    def run(batches):
        from pyspark import TaskContext

        align = _aligner(*files.value)
        part, chunk, size = TaskContext.get().partitionId(), 0, 0
        ids, docs, pairs = [], [], []

        def row():
            distinct, links, n = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            columns = [[part << 32 | chunk], None, [docs], [distinct >> 32], [distinct & 0xFFFFFFFF], [n], [links.astype(np.int32)]]
            keys = pa.concat_arrays(ids)
            types = [pa.int64(), None, pa.list_(_DOC), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int32())]
            arrays = [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys) if c is None else pa.array(c, t) for c, t in zip(columns, types)]
            return pa.RecordBatch.from_arrays(arrays, names=["chunk", "ids", "docs", "a", "b", "n", "links"])

        for batch in batches:
            low, texts, chars = 0, [], 0
            for value in batch.column(1):
                texts.append(value.as_py() or "")
                chars += len(texts[-1])
                if chars < SLICE and low + len(texts) < len(batch):
                    continue
                own, own_pairs = align(texts)
                ids.append(batch.column(0).slice(low, len(texts)))
                docs += own
                pairs.append(own_pairs)
                size += chars
                low, texts, chars = low + len(texts), [], 0
                if size >= CHUNK:
                    yield row()
                    ids, docs, pairs, size, chunk = [], [], [], 0, chunk + 1
        if docs:
            yield row()
        align.ids.forget()  # what follows needs the memory

    return docs.mapInArrow(run, schema)


def align(docs: DataFrame, tokenizer_file: str, model_file: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Align a byte-level tokenizer (a) with a SentencePiece model (b) on every whole text.

    Returns one row per document: its id, the tokens of both (n_a, n_b), groups,
    links, ``groups_sha256`` (digest of the ids of all groups), ``count_sum`` (for
    each link, how often its two ids are linked anywhere) and ``n_best`` (links to
    the id that a token of b is linked to most often, ties included).

    A text that is null or empty, or that one of the tokenizers doesn't keep
    byte for byte, has zeros and an empty digest.  Repeated rows are kept; other columns are ignored.
    """
    chunks = saved(_chunks(docs.select(F.col(id_col), F.col(text)), tokenizer_file, model_file), "aligned", CHUNKS_PER_FILE)
    pairs = chunks.select("chunk", F.posexplode(F.arrays_zip("a", "b", "n")).alias("place", "pair")).select("chunk", "place", "pair.*")
    counts = saved(pairs.groupBy("a", "b").agg(F.sum("n").alias("count")), "pair_counts")
    # One row per id of a vocabulary.
    most = F.broadcast(counts.groupBy("b").agg(F.max("count").alias("most")))
    known = pairs.drop("n").join(counts.join(most, "b"), ["a", "b"])
    found = F.sort_array(F.collect_list(F.struct("place", "count", (F.col("count") == F.col("most")).alias("best"))))
    known = known.groupBy("chunk").agg(found.alias("found")).select("chunk", F.col("found.count").alias("count"), F.col("found.best").alias("best"))
    rows = chunks.select("chunk", "ids", "docs", "links").join(known, "chunk", "left")
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {kind}, {_DOC_SQL[7:-1].replace(':', ' ')}, n_best long, count_sum long"

    def total(batches):
        for batch in batches:
            for row in range(len(batch)):
                ids, own, links, count, best = (batch.column(name)[row].values for name in ("ids", "docs", "links", "count", "best"))
                fields = [own.field(i) for i in range(len(_DOC))]
                bounds = np.concatenate(([0], np.cumsum(fields[3].to_numpy())))
                sums = []
                for values in (best, count):
                    each = np.zeros(0, np.int64) if values is None else values.to_numpy(zero_copy_only=False).astype(np.int64)[links.to_numpy()]
                    running = np.concatenate(([0], np.cumsum(each)))
                    sums.append(pa.array(running[bounds[1:]] - running[bounds[:-1]]))
                yield pa.RecordBatch.from_arrays([ids, *fields, *sums], names=[id_col, *_DOC.names, "n_best", "count_sum"])

    return rows.mapInArrow(total, schema)
