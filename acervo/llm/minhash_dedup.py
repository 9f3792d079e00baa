"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

Each permutation gives two signature values, its minimum and its maximum over
the document's shingles, so a signature of 2P values costs P hash evaluations.
Bands of the signature group the candidates.  Copies with equal shingle sets
are one node.  In a large band group every node is compared with the group's
most frequent one only; what lies near the threshold there is resolved within
its cluster, block by block, without listing pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.llm.common import row_key, saved
from acervo.llm.components import connected_components
from acervo.llm.words import Slice, mix, prefix_sums, slices, span_hashes

#: 40 bands of 6 values find a pair at similarity 0.8 with probability 0.999995.
BANDS, ROWS = 40, 6
#: Groups of up to this many nodes are compared in full.
SMALL_GROUP = 3
#: Members of one cluster that are held in memory together, at most twice.
BLOCK = 500


def _shingles(part: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, sorted within each document, and the offsets of the documents."""
    words = prefix_sums(part.word_hashes())
    first, docs = part.windows(size)
    hashes = span_hashes(words, first, first + size)
    n_words = np.diff(part.word_bounds)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    if len(short):
        at = part.word_bounds[short]
        docs = np.concatenate((docs, short))
        hashes = np.concatenate((hashes, span_hashes(words, at, at + n_words[short])))
    order = np.lexsort((hashes, docs))
    hashes, docs = hashes[order], docs[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1])
    hashes, docs = hashes[new], docs[new]
    return hashes, np.searchsorted(docs, np.arange(part.n_docs + 1))


def _permutations(n: int) -> tuple[np.ndarray, np.ndarray]:
    seeds = mix(np.arange(1, 2 * n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return seeds[:n] | np.uint64(1), seeds[n:]


def _bands(hashes: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per document and band; documents without shingles must be left out."""
    half = rows // 2
    factors, offsets = _permutations(bands * half)
    low = np.empty((bands * half, len(bounds) - 1), np.uint64)
    high = np.empty_like(low)
    for i, (factor, offset) in enumerate(zip(factors, offsets)):
        values = hashes * factor + offset
        low[i] = np.minimum.reduceat(values, bounds[:-1])
        high[i] = np.maximum.reduceat(values, bounds[:-1])
    keys = np.empty((len(bounds) - 1, bands), np.uint64)
    for band in range(bands):
        # Minima and maxima of different permutations, so that they are independent.
        key = np.full(len(bounds) - 1, band, np.uint64)
        other = (band + 1) % bands
        for row in (*low[band * half : band * half + half], *high[other * half : other * half + half]):
            key = mix(key * np.uint64(31) + row)
        keys[:, band] = key
    return keys


def _signatures(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Per row: n shingles, node (a hash of the shingle set; null without shingles) and band keys."""
    schema = docs.select("_id").schema.simpleString()[7:-1] + ", doc long, n long, node long, bands array<long>"

    def run(batches):
        for batch in batches:
            for part in slices(batch.column(2), lower=True):
                hashes, bounds = _shingles(part, size)
                n = np.diff(bounds)
                full = n > 0
                node = np.zeros(part.n_docs, np.uint64)
                keys = np.zeros((0, bands), np.uint64)
                if full.any():
                    edges = np.append(bounds[:-1][full], len(hashes))
                    node[full] = mix(np.add.reduceat(mix(hashes), edges[:-1]) + n[full].astype(np.uint64))
                    keys = _bands(hashes, edges, bands, rows)
                offsets = np.concatenate(([0], np.cumsum(full * bands))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(part.first, part.n_docs),
                        batch.column(1).slice(part.first, part.n_docs),
                        pa.array(n, pa.int64()),
                        pa.array(node.view(np.int64), mask=~full),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.reshape(-1).view(np.int64))),
                    ],
                    names=["_id", "doc", "n", "node", "bands"],
                )

    return docs.select("_id", "_doc", "_text").mapInArrow(run, schema)


def _sets(docs: DataFrame, size: int) -> DataFrame:
    """The full shingle set of each row (columns node, _text)."""

    def run(batches):
        for batch in batches:
            for part in slices(batch.column(1), lower=True):
                hashes, bounds = _shingles(part, size)
                sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(part.first, part.n_docs), sets], names=["node", "shingles"])

    return docs.select("node", "_text").mapInArrow(run, "node long, shingles array<long>")


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (u, v) with the sizes of the intersection and the union of their sets."""
    with_u = pairs.join(sets.select(F.col("node").alias("u"), F.col("shingles").alias("a")), "u")
    both = with_u.join(sets.select(F.col("node").alias("v"), F.col("shingles").alias("b")), "v")
    shared = both.select("u", "v", F.size(F.array_intersect("a", "b")).alias("shared"), (F.size("a") + F.size("b")).alias("total"))
    return shared.select("u", "v", "shared", (F.col("total") - F.col("shared")).alias("either"))


def _resolve_block(threshold: int):
    """Links of a block's open nodes with all its nodes, thinned to a spanning forest."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["node", "open"], ascending=[True, False]).drop_duplicates("node")
        nodes, labels = block["node"].to_numpy(), block["label"].to_numpy()
        sets = [np.asarray(s) for s in block["shingles"]]
        sizes = np.array([len(s) for s in sets])
        values = np.concatenate(sets)
        owners = np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(values, kind="stable")
        values, owners = values[order], owners[order]
        _, group = np.unique(labels, return_inverse=True)
        found = []
        for i in np.flatnonzero(block["open"].to_numpy()):
            low, high = np.searchsorted(values, sets[i], "left"), np.searchsorted(values, sets[i], "right")
            count = high - low
            places = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            shared = np.bincount(owners[places], minlength=len(sets))
            linked = 100 * shared >= threshold * (sizes + sizes[i] - shared)
            for other in np.unique(group[linked]):
                if other != group[i]:
                    found.append((nodes[i], nodes[np.flatnonzero(linked & (group == other))[0]]))
                    group[group == other] = group[i]
        return pd.DataFrame(found, columns=["u", "v"], dtype="int64")

    return run


def _resolved(members: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """Links of the open members with all members of their group, thinned to forests.

    ``members`` has group, node, label (members with one label are known to be
    connected) and open.  Groups are cut into blocks, so a task holds at most
    two blocks of shingle sets, whatever the size of a group.
    """
    sizes = members.groupBy("group").agg(F.count("*").alias("total"), F.count_if("open").alias("rest")).filter("rest > 0")
    marked = saved(members.join(sizes, "group"), "members")

    def block(column: str):
        return F.pmod(F.xxhash64("node"), F.ceil(F.col(column) / BLOCK))

    def each(column: str):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(column) / BLOCK) - 1))

    every = marked.select("group", "node", "label", each("rest").alias("i"), block("total").alias("j"), F.lit(False).alias("open"))
    rest = marked.filter("open").select("group", "node", "label", block("rest").alias("i"), each("total").alias("j"), "open")
    rows = every.unionByName(rest).join(sets, "node")
    return rows.groupBy("group", "i", "j").applyInPandas(_resolve_block(threshold), "u long, v long")


def _clusters(near: DataFrame, threshold: int) -> DataFrame:
    """Members of clusters around leaders; open are those outside a cluster's main part.

    The Jaccard distance is a metric: a node that is linked with a leader's
    linked node is itself within twice the limit of the leader.
    """
    roots = connected_components(near.select("u", "v"))
    roots = roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
    labels = near.filter(F.col("shared") * 100 >= F.col("either") * threshold).groupBy(F.col("v").alias("node")).agg(F.min("u").alias("label"))
    members = saved(
        roots.join(labels, "node", "left").select("node", F.col("root").alias("group"), F.coalesce("label", "node").alias("label")), "clusters"
    )
    parts = members.groupBy("group", "label").agg(F.count("*").alias("c"))
    main = saved(parts.groupBy("group").agg(F.max(F.struct("c", "label")).getField("label").alias("main")), "main_parts")
    return members.join(main, "group").select("group", "node", "label", (F.col("label") != F.col("main")).alias("open"))


def _links(nodes: DataFrame, docs: DataFrame, size: int, threshold: int) -> DataFrame:
    """Enough confirmed links between ``nodes`` to connect every group of near duplicates."""
    rows = nodes.select("node", "copies", "n", F.explode("bands").alias("band"))
    groups = rows.groupBy("band").agg(F.count("*").alias("c"), F.max(F.struct("copies", "node")).getField("node").alias("leader"))
    active = saved(rows.join(saved(groups.filter("c > 1"), "groups"), "band"), "grouped")
    wanted = active.select("node").distinct().join(nodes.select("node", "doc"), "node").select("node", F.col("doc").alias("_doc"))
    # The texts move by key at every size, so that the plan does not change as the corpus grows.
    sets = saved(_sets(docs.join(saved(wanted, "wanted").hint("merge"), "_doc"), size).dropDuplicates(["node"]), "shingles")

    star = active.filter((F.col("c") > SMALL_GROUP) & (F.col("node") != F.col("leader")))
    few = active.filter(F.col("c") <= SMALL_GROUP).select("band", F.col("node").alias("u"))
    pairs = few.join(few.select("band", F.col("u").alias("v")), "band").filter("u < v").select("u", "v")
    spokes = star.select(F.col("leader").alias("u"), F.col("node").alias("v"))
    compared = saved(_compared(spokes.unionByName(pairs).distinct(), sets), "compared")

    alike, of_all = F.col("shared") * 100, F.col("either")
    links = compared.filter(alike >= of_all * threshold).select("u", "v")
    judged = saved(star.join(compared.withColumnsRenamed({"u": "leader", "v": "node"}), ["leader", "node"]), "judged")
    near = judged.filter(alike >= of_all * (2 * threshold - 100)).select(F.col("leader").alias("u"), F.col("node").alias("v"), "shared", "either")
    if near.filter(alike < of_all * threshold).take(1):
        links = links.unionByName(_resolved(_clusters(near.distinct(), threshold), sets, threshold))
    # Where members lie far from their leader, all that it has not linked is compared by itself,
    # together with what has a similar number of shingles.
    far = saved(judged.filter(alike < of_all * (2 * threshold - 100)).select("band").distinct(), "far")
    rest = judged.filter(alike < of_all * threshold).join(far, "band", "left_semi")
    step = F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(100.0 / threshold)))
    sized = rest.select("band", "node", F.explode(F.array(step, step + 1)).alias("step"))
    unlinked = sized.select(F.xxhash64("band", "step").alias("group"), "node", F.col("node").alias("label"), F.lit(True).alias("open"))
    return links.unionByName(_resolved(unlinked, sets, threshold))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text: str = "text", size: int = 5, threshold: int = 80, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """Groups of documents whose sets of ``size``-word shingles are at least ``threshold`` % alike.

    Letters A-Z are lower-cased.  A document with fewer words than ``size`` has
    one shingle, its whole word sequence; one without words or with a null
    text has none and is linked with nothing.  Returns one row per input row:
    ``id_col``, n_shingles, component_id (the smallest id reachable through
    links) and kept (whether that is its own id).  Repeated rows are one group.
    A pair at the threshold is missed with probability (1 - 0.8**rows)**bands.
    """
    source = docs.select(F.col(id_col).alias("_id"), F.col(text).alias("_text"), row_key(id_col, text).alias("_doc"))
    signed = saved(_signatures(source, size, bands, rows), "signatures")
    nodes = signed.filter("node is not null").groupBy("node").agg(
        F.min("_id").alias("_id"), F.min("doc").alias("doc"), F.count("*").alias("copies"), F.any_value("n").alias("n"), F.any_value("bands").alias("bands")
    )
    nodes = saved(nodes, "nodes")
    roots = connected_components(_links(nodes, source, size, threshold))
    labelled = nodes.select("node", "_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = labelled.groupBy("root").agg(F.min("_id").alias("component_id"))
    of_node = labelled.join(smallest, "root").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col("_id")).otherwise(F.col("component_id"))
    return (
        signed.select("_id", "n", "node")
        .join(of_node, "node", "left")
        .select(F.col("_id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )
