"""Exact removal of long word passages that occur more than once in a corpus.

The windows of ``size`` words are compared without building a graph of them.
Runs of neighbouring windows that share their least word group (a minimizer) are
compacted into one path inside their document, so a corpus of N words moves about N/14 short rows
instead of N windows.  A path that occurs twice repeats in all its windows; the
few paths that share only their minimizer with another one are verified window
by window at their source coordinates.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from acervo.llm.common import row_key, saved
from acervo.llm.words import prefix_sums, slices, span_hashes

#: Words in the groups among which a window's minimizer is chosen.
GROUP = 8

_PATHS = "minimizer long, path long, doc long, first int, n int"


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    out, have = values, 1
    while have < width:
        step = min(have, width - have)
        out = np.minimum(out[:-step], out[step:])
        have += step
    return out


def _paths(column: pa.Array, keys: np.ndarray, size: int, group: int):
    """Compacted paths of every document: minimizer, content, document, first window, windows."""
    for part in slices(column):
        if not len(part.starts):
            continue
        words = prefix_sums(part.word_hashes())
        n = len(part.starts)
        if n < size:
            continue
        at = np.arange(n - group + 1)
        groups = span_hashes(words, at, at + group)
        # The upper half of the hash decides, then the leftmost place.
        ranked = (groups & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        least = _least(ranked, size - group + 1)
        first, docs = part.windows(size)
        if not len(first):
            continue
        place = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        new = np.ones(len(first), bool)
        new[1:] = (place[1:] != place[:-1]) | (docs[1:] != docs[:-1])
        begin = np.flatnonzero(new)
        count = np.diff(np.append(begin, len(first)))
        start = first[begin]
        content = span_hashes(words, start, start + count + size - 1)
        owner = docs[begin]
        yield (
            groups[place[begin]].view(np.int64),
            content.view(np.int64),
            keys[part.first + owner],
            (start - part.word_bounds[owner]).astype(np.int32),
            count.astype(np.int32),
        )


def _batches(schema: pa.Schema, parts):
    for arrays in parts:
        yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], schema=schema)


def compact_paths(docs: DataFrame, size: int, group: int = GROUP) -> DataFrame:
    """Paths of ``docs`` (columns _doc, _text); every window of ``size`` words lies in one of them."""
    schema = pa.schema([("minimizer", pa.int64()), ("path", pa.int64()), ("doc", pa.int64()), ("first", pa.int32()), ("n", pa.int32())])

    def run(batches):
        for batch in batches:
            yield from _batches(schema, _paths(batch.column(1), batch.column(0).to_numpy(), size, group))

    return docs.select("_doc", "_text").mapInArrow(run, _PATHS)


def _verified(docs: DataFrame, doubtful: DataFrame, size: int) -> DataFrame:
    """Windows (doc, first) of the ``doubtful`` paths whose words occur in another of them."""
    spans = doubtful.groupBy(F.col("doc").alias("_doc")).agg(F.sort_array(F.collect_list(F.struct("first", "n"))).alias("spans"))
    schema = pa.schema([("window", pa.int64()), ("doc", pa.int64()), ("first", pa.int32())])

    def run(batches):
        for batch in batches:
            keys, spans = batch.column(0).to_numpy(), batch.column(2)
            bounds = spans.offsets.to_numpy() - spans.offsets[0].as_py()
            flat = spans.flatten()
            first, n = flat.field(0).to_numpy(), flat.field(1).to_numpy()
            for part in slices(batch.column(1)):
                words = prefix_sums(part.word_hashes())
                low, high = bounds[part.first], bounds[part.first + part.n_docs]
                count = n[low:high].astype(np.int64)
                owner = np.repeat(np.arange(part.n_docs), np.diff(bounds[part.first : part.first + part.n_docs + 1]))
                place = np.repeat(first[low:high] - np.cumsum(count) + count, count) + np.arange(count.sum())
                owner = np.repeat(owner, count)
                start = place + part.word_bounds[owner]
                hashes = span_hashes(words, start, start + size)
                yield from _batches(schema, [(hashes.view(np.int64), keys[part.first + owner], place.astype(np.int32))])

    windows = saved(docs.join(spans, "_doc").select("_doc", "_text", "spans").mapInArrow(run, "window long, doc long, first int"), "windows")
    again = saved(windows.groupBy("window").agg(F.count("*").alias("c")).filter("c > 1").select("window"), "repeated_windows")
    return windows.join(again, "window", "left_semi").select("doc", "first", F.lit(1).alias("n"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text", size: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``size`` words that also starts elsewhere.

    Windows lie within one document and are judged on the input; the other
    place may be in the same document.  Returns one row per input row:
    ``id_col``, n_words, n_removed, kept (the kept words joined by one space)
    and kept_sha256 of its UTF-8 bytes.  A null text has no words.  Repeated rows
    count as separate documents, so both lose what they share.  An empty
    table gives an empty result.
    """
    group = min(GROUP, size)
    source = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text"), row_key(id_col, text).alias("_doc"))
    paths = compact_paths(source, size, group)
    # Saved, so that a join with it can split the rows of a frequent minimizer.
    shared = saved(paths.groupBy("minimizer").agg(F.count("*").alias("c")).filter("c > 1").select("minimizer"), "minimizers")
    # What shares no minimizer shares no window: only the rest moves on.
    candidates = saved(paths.join(shared, "minimizer", "left_semi"), "paths")
    by_path = candidates.groupBy("minimizer", "path").agg(
        F.count("*").alias("c"), F.min(F.struct("doc", "first", "n")).alias("one")
    )
    by_path = saved(by_path, "distinct_paths")
    whole = candidates.join(by_path.filter("c > 1").select("path"), "path", "left_semi").select("doc", "first", "n")
    # Different paths under one minimizer can still share some windows.
    branching = by_path.groupBy("minimizer").agg(F.count("*").alias("paths")).filter("paths > 1").select("minimizer")
    doubtful = by_path.join(saved(branching, "branching"), "minimizer", "left_semi").select("one.*")
    partial = _verified(source, doubtful, size)
    spans = (
        whole.unionByName(partial)
        .distinct()
        .groupBy(F.col("doc").alias("_doc"))
        .agg(F.collect_list(F.struct("first", "n")).alias("spans"))
    )
    kept_schema = T.StructType(
        [
            docs.select(F.col(id_col)).schema[0],
            T.StructField("n_words", T.LongType()),
            T.StructField("n_removed", T.LongType()),
            T.StructField("kept", T.StringType()),
            T.StructField("kept_sha256", T.StringType()),
        ]
    )

    def cut(batches):
        for batch in batches:
            spans = batch.column(2)
            n_words, n_removed, kept, digests = [], [], [], []
            for i, value in enumerate(batch.column(1)):
                words = (value.as_py() or "").encode().split()
                gone = spans[i].values
                total = len(words)
                if gone is not None and len(gone):
                    steps = np.zeros(total + 1, np.int64)
                    first = gone.field(0).to_numpy()
                    np.add.at(steps, first, 1)
                    np.add.at(steps, first + gone.field(1).to_numpy() + size - 1, -1)
                    words = [words[j] for j in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
                rest = b" ".join(words)
                n_words.append(total)
                n_removed.append(total - len(words))
                kept.append(rest.decode())
                digests.append(hashlib.sha256(rest).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.string()), pa.array(digests, pa.string())],
                names=kept_schema.names,
            )

    joined = source.join(spans, "_doc", "left").select("_id", "_text", "spans")
    return joined.mapInArrow(cut, kept_schema)
