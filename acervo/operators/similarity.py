"""Near-duplicate texts at corpus scale: MinHash LSH with exact verification.

Plan:

1. exact copies collapse first (SHA-256 of the text), so a text saved under
   many names is signed and bucketed once;
2. each distinct text gets a MinHash signature of ``bands * rows`` values
   over its 5-word shingles, in one pass over Arrow batches: the shingles are
   hashed with xxhash64 in one linear pass over the words, the signature is
   one vectorized NumPy pass (multiply-add hashing, then a column-wise
   minimum).  Spark's array functions would re-split the text for every
   window inside the lambda, which is quadratic in the text length;
3. texts sharing any band bucket and of compatible size are candidates (an
   equi-join on (band, bucket, size class), never a cross join);
4. candidates are verified with the exact Jaccard of their shingle-hash
   sets, so every returned pair is a true pair;
5. pairs of distinct texts expand to their files, and files of one exact
   group pair with each other at similarity 1.

With 20 bands of 5 rows a pair at similarity 0.8 becomes a candidate with
probability 1 - (1 - 0.8**5)**20 ≈ 0.9996.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acervo.operators.common import materialize

SHINGLE_WORDS = 5
BANDS, ROWS = 20, 5
#: Texts whose shingles a task holds together.
TEXTS_AT_ONCE = 64


def _hash_params(n: int, seed: int = 20240) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(seed)
    a = rng.integers(1, 2**63 - 1, size=n, dtype=np.int64).astype(np.uint64) | np.uint64(1)
    b = rng.integers(0, 2**63 - 1, size=n, dtype=np.int64).astype(np.uint64)
    return a, b


def text_shingles(text: str, k: int = SHINGLE_WORDS) -> np.ndarray:
    """Distinct 64-bit hashes of the runs of ``k`` consecutive words (split on single spaces)."""
    words = text.split(" ")
    if len(words) < k:
        grams = [text]
    else:
        grams = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)]
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(g) for g in grams), dtype=np.uint64, count=len(grams)))


def signed(texts: DataFrame, n: int, k: int = SHINGLE_WORDS) -> DataFrame:
    """Shingle hashes (sh) and a MinHash signature of ``n`` values (sig) of every text; ``texts`` has h and texto."""
    a, b = _hash_params(n)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A few texts at a time, so that a task doesn't hold the shingles of a whole batch.
            for low in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.slice(low, TEXTS_AT_ONCE)
                shs, sigs = [], []
                for text in part.column(1):
                    x = text_shingles(text.as_py(), k)
                    h = (x[:, None] * a[None, :] + b[None, :]) ^ (x[:, None] >> np.uint64(29))
                    shs.append(x.astype(np.int64))
                    sigs.append(h.min(axis=0).astype(np.int64))
                arrays = [pa.array(values, pa.list_(pa.int64())) for values in (shs, sigs)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], names=["h", "sh", "sig"])

    return texts.select("h", "texto").mapInArrow(run, "h string, sh array<long>, sig array<long>")


def near_duplicates(texts: DataFrame, threshold: float = 0.8, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    docs = texts.filter(~F.col("tem_erro")).select("path", "texto", F.sha2("texto", 256).alias("h"))
    # Signatures are CPU-bound Python: hash-partition on the text hash with the
    # session's partition count (the aggregate reuses it) so AQE does not
    # coalesce the texts into a few tasks by byte size.
    n_parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = docs.repartition(n_parts, "h").groupBy("h").agg(F.min_by("texto", "path").alias("texto"))
    # Saved: the candidates and both sides of the check read the signatures.
    sig = materialize(signed(distinct, bands * rows))
    # Jaccard >= t needs shingle-set sizes within ratio t, so two texts whose
    # size classes (log base 1/t of the size) differ by more than one never
    # pair: the class joins the bucket key, the right side is replicated to
    # the neighbouring classes, and no impossible pair is enumerated.
    n = F.size("sh")
    if 0 < threshold < 1:
        size_class = F.floor(F.log(F.greatest(n, F.lit(1)).cast("double")) / F.lit(-np.log(threshold))).cast("int")
    else:
        size_class = F.lit(0)
    buckets = sig.select(
        "h", n.alias("n"), size_class.alias("cls"),
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice(F.col("sig"), b * rows + 1, rows)))
        ).alias("band", "bucket"),
    )
    a = buckets.alias("a")
    b = buckets.withColumn("cls", F.explode(F.array(F.col("cls") - 1, F.col("cls"), F.col("cls") + 1))).alias("b")
    sizes_ok = (F.least("a.n", "b.n") >= F.lit(threshold) * F.greatest("a.n", "b.n"))
    cand = (
        a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
               & (F.col("a.cls") == F.col("b.cls")) & (F.col("a.h") < F.col("b.h")) & sizes_ok)
        .select(F.col("a.h").alias("ha"), F.col("b.h").alias("hb"))
        .distinct()
    )
    sh = sig.select("h", "sh")
    verified = (
        cand.join(sh.withColumnRenamed("h", "ha").withColumnRenamed("sh", "sa"), "ha")
        .join(sh.withColumnRenamed("h", "hb").withColumnRenamed("sh", "sb"), "hb")
        .select("ha", "hb", (F.size(F.array_intersect("sa", "sb")) / F.size(F.array_union("sa", "sb"))).alias("similarity"))
        .filter(F.col("similarity") >= threshold)
    )
    files = docs.select("h", "path")
    across = (
        verified.join(files.withColumnRenamed("h", "ha").withColumnRenamed("path", "pa"), "ha")
        .join(files.withColumnRenamed("h", "hb").withColumnRenamed("path", "pb"), "hb")
        .select(F.least("pa", "pb").alias("path_a"), F.greatest("pa", "pb").alias("path_b"), "similarity")
    )
    fa, fb = files.alias("fa"), files.alias("fb")
    copies = fa.join(fb, (F.col("fa.h") == F.col("fb.h")) & (F.col("fa.path") < F.col("fb.path"))).select(
        F.col("fa.path").alias("path_a"), F.col("fb.path").alias("path_b"), F.lit(1.0).alias("similarity")
    )
    return across.unionByName(copies)
