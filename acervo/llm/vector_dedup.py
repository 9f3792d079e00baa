"""Near-duplicate vectors by an epsilon grid order join.

Vectors of one label are sorted by the cells of a grid over their leading
principal dimensions and cut into blocks of neighbours.  Projection never
lengthens a distance, so two blocks whose boxes lie further apart than the
limit hold no pair; the others are joined by halving their sequences until they
are short or provably distant.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from acervo.llm.common import saved
from acervo.llm.components import connected_components

#: Leading dimensions of the grid, vectors in a block, and vectors compared at once.
DIMENSIONS, BLOCK, LEAF = 4, 1000, 250
#: Vectors on which the principal dimensions are fitted; they only affect speed.
SAMPLE = 5000


def _axes(vectors: DataFrame, dimensions: int) -> np.ndarray:
    """Orthonormal leading principal dimensions of a bounded sample of unit vectors."""
    rows = vectors.select("unit").orderBy(F.xxhash64("unit")).limit(SAMPLE).collect()
    data = np.array([r[0] for r in rows if len(r[0]) == len(rows[0][0])])
    _, _, axes = np.linalg.svd(data - data.mean(0), full_matrices=False)
    return axes[:dimensions]


def _pairs(a: dict, b: dict, low: tuple[int, int], high: tuple[int, int], reach: float):
    """Index ranges of the two sequences that can hold close pairs, halved until they are short."""
    (i, j), (k, m) = low, high
    pa, pb = a["place"][i:j], b["place"][k:m]
    gap = np.maximum(0, np.maximum(pa.min(0) - pb.max(0), pb.min(0) - pa.max(0)))
    if (gap * gap).sum() > reach * reach:
        return
    if j - i <= LEAF and m - k <= LEAF:
        yield low, high
    elif j - i >= m - k:
        half = (i + j) // 2
        yield from _pairs(a, b, (i, half), high, reach)
        yield from _pairs(a, b, (half, j), high, reach)
    else:
        half = (k + m) // 2
        yield from _pairs(a, b, low, (k, half), reach)
        yield from _pairs(a, b, low, (half, m), reach)


def _join_blocks(threshold: float, reach: float):
    """Per vector of two blocks: its links between them, and one linked vector of each group it joins.

    A row that only counts links names the vector itself as the other.
    """

    def side(rows: pd.DataFrame) -> dict:
        units = np.stack(rows["unit"].to_numpy())
        return {"node": rows["node"].to_numpy(), "copies": rows["copies"].to_numpy(), "unit": units, "place": np.stack(rows["place"].to_numpy())}

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "rank"])
        first, last = rows["a"].iloc[0], rows["b"].iloc[0]
        a, b = side(rows[rows["block"] == first]), side(rows[rows["block"] == last])
        n = [np.zeros(len(a["node"]), np.int64), np.zeros(len(b["node"]), np.int64)]
        root_a, root_b = np.arange(len(a["node"])), np.arange(len(b["node"])) + (0 if first == last else len(a["node"]))
        group = np.arange(len(root_a) if first == last else len(root_a) + len(root_b))
        nodes = a["node"] if first == last else np.concatenate((a["node"], b["node"]))
        edges = []
        for (i, j), (k, m) in _pairs(a, b, (0, len(a["node"])), (0, len(b["node"])), reach):
            close = a["unit"][i:j] @ b["unit"][k:m].T >= threshold
            if first == last:
                close &= root_a[i:j, None] != root_b[None, k:m]
            n[0][i:j] += close @ b["copies"][k:m]
            if first != last:
                n[1][k:m] += close.T @ a["copies"][i:j]
            for x in np.flatnonzero(close.any(1)):
                own = root_a[i + x]
                partners = root_b[k:m][close[x]]
                for other in np.unique(group[partners]):
                    if other != group[own]:
                        edges.append((nodes[own], 0, nodes[partners[group[partners] == other][0]]))
                        group[group == other] = group[own]
        counts = [(v, c, v) for v, c in zip(a["node"], n[0]) if c]
        if first != last:
            counts += [(v, c, v) for v, c in zip(b["node"], n[1]) if c]
        return pd.DataFrame(counts + edges, columns=["node", "n", "other"]).astype("int64")

    return run


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = 0.93
) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``threshold``.

    Vectors that are null or zero or hold a null or non-finite component, and
    those without a label, are linked with nothing; so are vectors of different
    lengths.  Equal vectors are compared once.  Returns one row per input row:
    ``id_col``, n_links (other rows linked directly), component_id (the smallest
    id reachable, its own included) and kept (whether that is its own id).
    """
    values = F.transform(F.col(vector), lambda x: x.cast("double"))
    # Scaled by the largest component, so that squares neither overflow nor vanish.
    top = F.array_max(F.transform("v", F.abs))
    sound = F.col("label").isNotNull() & F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf)), F.lit(False)) & (top > 0)
    rows = vectors.select(F.col(id_col).alias("_id"), F.col(label).alias("label"), values.alias("v"))
    rows = rows.select("_id", "label", F.when(sound, F.transform("v", lambda x: x / top)).alias("v"))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    rows = rows.withColumn("unit", F.transform("v", lambda x: x / norm)).withColumn("node", F.when(F.col("v").isNotNull(), F.xxhash64("label", "v")))
    rows = saved(rows.select("_id", "label", "node", "unit"), "units")
    distinct = rows.filter("node is not null").groupBy("node").agg(
        F.any_value("label").alias("label"), F.any_value("unit").alias("unit"), F.count("*").alias("copies"), F.min("_id").alias("least")
    )
    distinct = saved(distinct, "distinct")
    if not distinct.take(1):
        return rows.select(F.col("_id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("_id").alias("component_id"), F.lit(True).alias("kept"))
    axes = _axes(distinct, DIMENSIONS)
    # Unit vectors with this cosine are this far apart; a little more allows for rounding.
    reach = math.sqrt(max(0.0, 2 - 2 * threshold)) + 1e-9

    def dot(axis: np.ndarray):
        pairs = F.zip_with("unit", F.array(*[F.lit(float(x)) for x in axis]), lambda x, y: F.coalesce(x * y, F.lit(0.0)))
        return F.aggregate(pairs, F.lit(0.0), lambda s, x: s + x)

    placed = distinct.withColumn("place", F.array(*[dot(axis) for axis in axes])).withColumn("size", F.size("unit"))
    cells = F.transform("place", lambda x: F.floor(x / reach))
    # A range of the order per task; blocks are runs of it within a label.
    order = ["label", "size", "cells", "node"]
    ranged = placed.withColumn("cells", cells).repartitionByRange(*order).withColumn("part", F.spark_partition_id())
    ranged = saved(ranged, "ordered")
    run = Window.partitionBy("part", "label", "size").orderBy("cells", "node")
    ranked = ranged.withColumn("rank", F.row_number().over(run) - 1)
    block = F.xxhash64("part", "label", "size", F.floor(F.col("rank") / BLOCK))
    blocked = saved(ranked.select("node", "label", "size", "copies", "unit", "place", "rank", block.alias("block")), "blocks")
    bounds = [f(F.element_at("place", i + 1)).alias(f"{n}{i}") for i in range(len(axes)) for n, f in (("low", F.min), ("high", F.max))]
    boxes = blocked.groupBy("label", "size", "block").agg(*bounds)
    # Boxes meet in a cell of the first dimension or in its neighbour.
    first = F.sequence(F.floor(F.col("low0") / reach), F.floor(F.col("high0") / reach))
    near = F.sequence(F.floor(F.col("low0") / reach) - 1, F.floor(F.col("high0") / reach) + 1)
    left = boxes.withColumn("cell", F.explode(first))
    right = boxes.withColumn("cell", F.explode(near)).withColumnsRenamed({c: f"o_{c}" for c in boxes.columns if c not in ("label", "size")})
    gaps = [F.greatest(F.lit(0.0), F.col(f"low{i}") - F.col(f"o_high{i}"), F.col(f"o_low{i}") - F.col(f"high{i}")) for i in range(len(axes))]
    close = sum((g * g for g in gaps[1:]), gaps[0] * gaps[0]) <= reach * reach
    pairs = left.join(right, ["label", "size", "cell"]).filter(close)
    pairs = saved(pairs.select(F.least("block", "o_block").alias("a"), F.greatest("block", "o_block").alias("b")).distinct(), "block_pairs")
    sides = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    joined = blocked.select("node", "copies", "unit", "place", "rank", "block").join(sides, "block")
    found = saved(joined.groupBy("a", "b").applyInPandas(_join_blocks(threshold, reach), "node long, n long, other long"), "found")

    roots = connected_components(found.select(F.col("node").alias("u"), F.col("other").alias("v")))
    links = found.groupBy("node").agg(F.sum("n").alias("n"))
    labelled = distinct.select("node", "least", "copies").join(roots, "node", "left").join(links, "node", "left")
    labelled = saved(labelled.withColumn("root", F.coalesce("root", "node")), "labelled")
    smallest = saved(labelled.groupBy("root").agg(F.min("least").alias("component_id")), "smallest")
    of_node = labelled.join(smallest, "root").select("node", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    out = rows.select("_id", "node").join(saved(of_node, "of_node"), "node", "left")
    component = F.when(F.col("node").isNull(), F.col("_id")).otherwise(F.col("component_id"))
    return out.select(
        F.col("_id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id")
    ).withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
