"""Near-duplicate vectors by Euclidean p-stable hashing, checked by exact cosine.

Vectors are normalised, so near in cosine means near in distance. In each of
several tables a vector's bucket is made of random projections, shifted and cut
into steps: near vectors mostly fall into the same steps. All pairs in a bucket
are compared exactly, in the task that holds it, and only the links' counts and
components leave the task, not the pairs. A pair that shares buckets in several
tables counts in the first of them.

The more vectors there are, the more projections make up a bucket, so that
unrelated vectors in one stay few, and the more tables there are, so that a pair
at cosine 0.93 always shares a bucket with a chance of over 0.99, closer pairs
with a higher one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.buckets import in_blocks, whole_blocks
from cinelake.llm.components import components, merge
from cinelake.llm.tables import saved
from cinelake.session import ship_package

STEP = 2.0
LEAST_PROJECTIONS = 8
#: The chance that one projection puts two vectors into the same step: at cosine 0.93, and at cosine 0.
NEAR, UNRELATED = 0.851, 0.486
#: Unrelated vectors that may share a bucket, and the chance that a pair at cosine 0.93 never does.
STRANGERS, MISSED = 300, 0.006
PAIRS_AT_ONCE = 1 << 18


def shape(vectors: int) -> tuple[int, int]:
    """Tables, and projections in each, for so many vectors."""
    each = max(LEAST_PROJECTIONS, math.ceil(math.log(max(vectors, 1) / STRANGERS) / -math.log(UNRELATED)))
    return math.ceil(math.log(MISSED) / math.log(1 - NEAR**each)), each


def projections(dims: int, n: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng([seed, dims])
    return rng.normal(size=(dims, n)), rng.uniform(0, STEP, n)


def signatures(units: np.ndarray, tables: int, each: int, seed: int = 5) -> np.ndarray:
    """The bucket of each vector in each table, as 32-bit numbers."""
    normals, shifts = projections(units.shape[1], tables * each, seed)
    steps = np.floor((units @ normals + shifts) / STEP).astype(np.int64).astype(np.uint64)
    mix = np.random.default_rng(seed).integers(1, 2**63, each, dtype=np.uint64) | np.uint64(1)
    keys = (steps.reshape(len(units), tables, each) * mix).sum(2, dtype=np.uint64)
    return (keys >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _hashed(vectors: DataFrame, tables: int, each: int) -> DataFrame:
    """vec_id, label, vector (doubles of length 1, as bytes) and its signature; only of vectors that can be compared."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["vector"]
            sizes = lists.value_lengths().to_numpy()
            for dims in np.unique(sizes):  # normally one
                part = batch.filter(pa.array(sizes == dims))
                values = part["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
                peak = np.abs(values).max(1, keepdims=True)  # keeps squares from overflowing or vanishing
                units = values / peak
                units /= np.linalg.norm(units, axis=1, keepdims=True)
                signs = signatures(units, tables, each)
                packed = [pa.array([x.tobytes() for x in a], pa.binary()) for a in (units, signs)]
                keys = pa.ListArray.from_arrays(np.arange(0, signs.size + 1, tables, dtype=np.int32), signs.ravel())
                yield pa.RecordBatch.from_arrays([part["vec_id"], part["label"], *packed, keys], ["vec_id", "label", "vector", "signature", "keys"])

    usable = F.col("embedding").isNotNull() & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    rows = vectors.where(usable).select("vec_id", F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.exists("vector", lambda x: x != 0))
    return rows.mapInArrow(scan, "vec_id long, label string, vector binary, signature binary, keys array<int>")


def _pairs(block: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of places with equal blocks, some at a time; blocks must be sorted."""
    first, distance = np.arange(len(block) - 1), 1
    held, size = [], 0
    while True:
        first = first[first + distance < len(block)]
        first = first[block[first] == block[first + distance]]
        if size + len(first) > PAIRS_AT_ONCE or not len(first):
            if held:
                yield tuple(np.concatenate(x) for x in zip(*held))
            held, size = [], 0
        if not len(first):
            return
        held.append((first, first + distance))
        size += len(first)
        distance += 1


def _compare(batches: Iterator[pa.RecordBatch], least: float, tables: int) -> Iterator[pa.RecordBatch]:
    """For each vector with links in these blocks: vec_id, how many, and the first vector of its component there."""
    for table in whole_blocks(batches, 20_000):
        columns = {c: table[c].combine_chunks() for c in table.column_names}
        block, ids, own, kind = (columns[c].to_numpy() for c in ("block", "vec_id", "slice", "table"))
        both = columns["pair"].flatten().to_numpy().reshape(-1, 2)
        signs = np.frombuffer(b"".join(columns["signature"].to_pylist()), np.int32).reshape(-1, tables)
        vectors = columns["vector"].to_pylist()
        sizes = np.fromiter(map(len, vectors), np.int64) // 8
        units = np.zeros((len(ids), sizes.max()))
        for dims in np.unique(sizes):
            at = np.flatnonzero(sizes == dims)
            units[at, :dims] = np.frombuffer(b"".join(vectors[i] for i in at), np.float64).reshape(-1, dims)
        labels, counts = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for a, b in _pairs(block):
            # In a block of two slices, pairs of one slice are left to that slice's own block.
            fits = ((both[a, 0] == both[a, 1]) | (own[a] != own[b])) & (sizes[a] == sizes[b])
            a, b = a[fits], b[fits]
            agree = signs[a] == signs[b]
            first = agree.argmax(1) == kind[a]
            a, b = a[first], b[first]
            near = np.einsum("ij,ij->i", units[a], units[b]) >= least
            a, b = a[near], b[near]
            counts += np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
            merge(labels, a, b)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(counts[at]), pa.array(ids[labels[at]])], ["vec_id", "n", "root"])


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Links between vectors of equal label whose cosine is at least ``least``.

    vectors: vec_id (unique), embedding (an array of numbers) and label.
    Returns, for each row, vec_id, n_links (other vectors it is linked to),
    component_id (the smallest vec_id that links reach, itself included) and
    kept (whether it is that one). Rows without a label or id, and vectors that
    are null, empty, zero or hold a null or a number that is not finite, have no
    links; nor have vectors of different length with each other. Rows that
    share a vec_id are compared like others and all get their links' sum. Other
    columns are ignored.
    """
    ship_package(vectors.sparkSession)
    tables, each = shape(vectors.count())
    rows = saved(_hashed(vectors, tables, each), "vector-signatures")
    rows = rows.select("vec_id", "label", "vector", "signature", F.posexplode("keys").alias("table", "key"))
    rows = rows.withColumn("bucket", F.xxhash64("label", "table", "key")).drop("label", "key")
    blocks = in_blocks(rows, "vec_id").select("block", "pair", "slice", "table", "vec_id", "vector", "signature")
    found = saved(blocks.mapInArrow(lambda x: _compare(x, least, tables), "vec_id long, n long, root long"), "vector-links")
    counts = saved(found.groupBy("vec_id").agg(F.sum("n").alias("n")), "link-counts")
    roots = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec_id")
    result = vectors.select(F.col("vec_id").cast("long")).join(counts, "vec_id", "left").join(roots, "vec_id", "left")
    component = F.coalesce("root", "vec_id")
    return result.select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
