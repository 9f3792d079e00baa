"""Token ids of a corpus as Parquet files made for selective reads.

One row per document, in ascending order of the ids.  Token ids are dictionary
encoded (bit-packed positions in a row group's vocabulary), document ids and
offsets delta encoded.  Small row groups and pages with a column index let a
reader fetch a few documents, or the offsets alone, without the other tokens.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from acervo.llm.common import saved
from acervo.llm.word_ids import Ids

#: Bytes of a row group and of a page before compression.
ROW_GROUP, PAGE = 32 << 20, 256 << 10
#: Different pieces of text whose ids a worker process remembers, and room for ids per piece.
MEMORY, IDS_PER_PIECE = 500_000, 16
#: Bytes of text looked up together: the more there are, the more pieces repeat.
TEXT_SLICE = 1 << 21
#: Bytes of new pieces that the tokenizer gets at once; what it returns takes about a hundred times their memory.
NEW_SLICE = 1 << 14

WRITER = {
    "parquet.block.size": ROW_GROUP,
    "parquet.page.size": PAGE,
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    **{f"parquet.enable.dictionary#{column}": "false" for column in ("doc_id", "part", "first_token", "n_tokens")},
    "compression": "zstd",
}


# What two neighbouring bytes of UTF-8 tell: whether the second one ends a letter, ends a character that is
# surely no white space, is white space, a sign or digit, one other than an apostrophe, or a line break,
# and whether the first one begins a letter.  Only ASCII and Latin letters count.
_LETTER, _SOLID, _SPACE, _SIGN, _FREE, _BREAK, _BEGINS = (1 << i for i in range(7))


def _pairs() -> np.ndarray:
    first, byte = np.arange(256)[:, None], np.arange(256)[None, :]
    letters = np.array([chr(b).isalpha() and b < 128 for b in range(256)])
    latin = (first >= 0xC3) & (first <= 0xC9) & (byte >= 0x80) & ~((first == 0xC3) & np.isin(byte, (0x97, 0xB7)))
    sign = (byte > 0x20) & (byte < 0x7F) & ~letters
    # White space beyond ASCII ends in one of these bytes and another.
    solid = (byte >= 0x80) & ~np.isin(first, (0xC2, 0x9A, 0x80, 0x81))
    rules = {
        _LETTER: letters | latin, _SOLID: letters | sign | solid, _SPACE: (byte == 0x20) | (byte >= 9) & (byte <= 13),
        _SIGN: sign, _FREE: sign & (byte != ord("'")), _BREAK: byte == ord("\n"), _BEGINS: letters[:, None] | latin,
    }
    return sum(np.where(rule, flag, 0) + np.zeros((256, 256), int) for flag, rule in rules.items()).astype(np.uint8).ravel()


_PAIRS = _pairs()


def _cuts(data: np.ndarray) -> np.ndarray:
    """Bytes of UTF-8 text before which a byte-level tokenizer cuts whatever else the text holds.

    It cuts at more places; what lies between two of these is left to it.
    """
    padded = np.concatenate(([0], data, [0])).astype(np.uint16)
    pairs = _PAIRS[(padded[:-1] << 8) | padded[1:]]
    before, here, after = pairs[:-2], pairs[1:-1], pairs[2:]
    cut = np.zeros(len(data), bool)
    cut[1:] = ((here & _SPACE) > 0) & ((before & _SOLID) > 0) | ((here & _SIGN) > 0) & ((before & _LETTER) > 0)
    # A letter after a sign or a single line break; an apostrophe may take letters with it.
    cut[1:] |= ((after & _BEGINS) > 0) & (((before & _FREE) > 0) | ((before & _BREAK) > 0) & cut[:-1])
    return cut


def _starts(sizes: np.ndarray, limit: int) -> list[int]:
    """Where to cut a sequence, its end included, so that the ``sizes`` between come to about ``limit``."""
    return [*np.unique((np.cumsum(sizes) - sizes) // limit, return_index=True)[1].tolist(), len(sizes)]


def _groups(texts: list[str], limit: int) -> Iterator[list[str]]:
    for low, high in pairwise(_starts(np.fromiter(map(len, texts), np.int64, len(texts)), limit)):
        yield texts[low:high]


class _Encoder:
    """A tokenizer that gets each different piece of text only once, as long as its ids are remembered."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        kind = json.loads(file)
        rule = kind.get("pre_tokenizer") or {}
        if rule.get("type") != "ByteLevel" or rule["add_prefix_space"] or not rule.get("use_regex", True) or kind.get("normalizer"):
            raise ValueError("the file must hold a byte-level tokenizer without a normalizer")
        self.own = Tokenizer.from_str(file)
        vocabulary = self.own.get_vocab()
        self.spaced = np.zeros(max(vocabulary.values()) + 1, bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith("\u0120")]] = True
        self.added = "|".join(re.escape(token["content"]) for token in kind.get("added_tokens") or ())
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids = Ids()

    def _pieces(self, texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
        """The pieces of all texts in order, and how many come before each text and in all."""
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        bounds = bounds - bounds[0]
        cut = _cuts(data)
        if self.added:
            # These tokens go before all cuts.
            for i in np.flatnonzero(pc.match_substring_regex(texts, self.added).to_numpy(zero_copy_only=False)):
                cut[bounds[i] : bounds[i + 1]] = False
        cut[bounds[:-1][np.diff(bounds) > 0]] = True
        starts = np.flatnonzero(cut)
        ends = pa.py_buffer(np.append(starts, len(data)).astype(np.int32))
        return pa.StringArray.from_buffers(len(starts), ends, pa.py_buffer(data)), np.searchsorted(starts, bounds)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.own.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[str]) -> np.ndarray:
        """Remember the ids of new pieces; returns their places."""
        # Words behind a space are encoded end to end: each begins with the only token that holds its space.
        words = [piece for piece in pieces if piece[0] == " " and piece.split() == [piece[1:]]]
        single = set(pieces).difference(words)
        for group in _groups(words, NEW_SLICE):
            ids = np.array(self._encode(["".join(group)])[0], np.int32)
            starts = np.flatnonzero(self.spaced[ids])
            if len(starts) == len(group):
                self._add(group, ids, np.diff(starts, append=len(ids)))
            else:
                single.update(group)
        for group in _groups(list(single), NEW_SLICE):
            found = self._encode(group)
            self._add(group, np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64))
        return np.fromiter(map(self.places.__getitem__, pieces), np.int64, len(pieces))

    def _add(self, pieces: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.ids.add(ids, sizes)
        self.places.update(zip(pieces, range(len(self.places), len(self.places) + len(pieces))))

    def __call__(self, texts: pa.Array, end_id: int) -> pa.ListArray:
        """Ids of every text with the end id appended."""
        if len(self.places) > MEMORY or self.ids.bounds[self.ids.n] > IDS_PER_PIECE * MEMORY:
            self.forget()
        pieces, bounds = self._pieces(pc.fill_null(texts.cast(pa.string()), ""))
        coded = pieces.dictionary_encode()
        different = coded.dictionary.to_pylist()
        places = np.fromiter(map(self.places.get, different, repeat(-1)), np.int64, len(different))
        new = np.flatnonzero(places < 0)
        places[new] = self._learn([different[i] for i in new])
        flat, ends = self.ids.of(places[coded.indices.to_numpy()])
        ends = ends[bounds]
        offsets = (ends + np.arange(len(ends))).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.insert(flat, ends[1:], end_id)))


@lru_cache(maxsize=1)
def _encoder(file: str) -> _Encoder:
    """The encoder of a worker process, kept for the next tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return _Encoder(file)


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text: str = "text", end_id: int = 0) -> None:
    """Tokenize every whole text with a byte-level tokenizer and write the ids to the new folder ``path``.

    A null text is empty: it has the end id alone.  Rows with a null id come
    first; repeated rows are written as often as they occur.  The files have the
    columns doc_id, part (number of the file), first_token (tokens before
    the document in its file), n_tokens and tokens.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    key = F.xxhash64("text")
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text).alias("text"))
    ordered = source.repartitionByRange("doc_id", key).sortWithinPartitions("doc_id", key)
    kind = dict(source.dtypes)["doc_id"]

    def encode(batches):
        from pyspark import TaskContext

        encoder = _encoder(vocabulary.value)
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)
            for low, high in pairwise(_starts(sizes, TEXT_SLICE)):
                rows = batch.slice(low, high - low)
                tokens = encoder(rows.column(1), end_id)
                n = pc.list_value_length(tokens).cast(pa.int64())
                first = np.cumsum(n.to_numpy()) - n.to_numpy() + before
                before += len(tokens.values)
                columns = [rows.column(0), pa.array([part] * len(rows), pa.int32()), pa.array(first, pa.int64()), n, tokens]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "part", "first_token", "n_tokens", "tokens"])

    encoded = ordered.mapInArrow(encode, f"doc_id {kind}, part int, first_token long, n_tokens long, tokens array<int>")
    encoded.write.options(**WRITER).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of written token files with ``start``, the ids of all documents before each."""
    rows = spark.read.parquet(path)
    # One row per file.
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("part_start"))
    # Written first, so that Spark knows how small it is and doesn't shuffle the tokens.
    starts = saved(starts, "starts")
    return rows.join(starts, "part").withColumn("start", F.col("part_start") + F.col("first_token")).drop("part_start")


def with_checksums(rows: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Replace ``tokens`` by ids_crc32, the checksum of the ids as little-endian 32-bit integers."""
    at = rows.columns.index(tokens)
    rest = [c for c in rows.columns if c != tokens]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes if name != tokens) + ", ids_crc32 long"

    def check(batches):
        for batch in batches:
            column = batch.column(at)
            offsets = column.offsets.to_numpy()
            data = column.values.to_numpy().astype("<u4", copy=False)
            sums = [zlib.crc32(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(sums, pa.int64())], names=[*rest, "ids_crc32"])

    return rows.mapInArrow(check, schema)
