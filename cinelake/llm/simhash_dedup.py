"""Near-duplicate documents by SimHash, found with a hierarchical index in Gray order.

A document's fingerprint has a bit where more than half of its shingles'
hashes have it. Two documents are linked when their fingerprints differ in at
most ``radius`` bits, and the documents that links reach form a component.

Fingerprints are cut into ``radius + 2`` blocks of bits. Two linked ones agree
in at least two blocks, so each pair of blocks deals all fingerprints to
buckets in which every link is found. Within buckets, an index in Gray order
does the comparison: neighbours in that order share most bits, so an upper node
that stands for sixteen of them knows many bits that all have or all lack. The
bits in which two nodes must differ bound the distance of all fingerprints
below them, which prunes whole groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.buckets import in_blocks, whole_blocks
from cinelake.llm.components import components, merge
from cinelake.llm.tables import LAST_ID, free_name, saved, text_key
from cinelake.session import ship_package

BITS = 64
FANOUT = 16
PAIRS_AT_ONCE = 1 << 15
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int, seed: int = 42) -> int:
    """The SimHash of a text's word shingles, as an unsigned 64-bit number."""
    words = (text or "").encode().lower().split()  # of bytes, both know ASCII only
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    to = ends[shingle - 1 :] if len(words) >= shingle else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[i:j], seed) for i, j in zip(starts[:n].tolist(), to.tolist())], "<u8")
    by_byte = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)).ravel(), minlength=2048)
    votes = (by_byte.reshape(8, 256) @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * votes > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id, key (a hash of the text) and fingerprint (the bits as a long) of each row."""
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch["text"]), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], pa.array(found.view(np.int64))], ["doc_id", "key", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), text_key().alias("key"), F.col("text").cast("string"))
    return rows.mapInArrow(scan, "doc_id long, key long, fingerprint long")


def gray_rank(x: np.ndarray) -> np.ndarray:
    """The place of each number in the reflected Gray order."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def linked(prints: np.ndarray, block: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint the first place that it is linked to, itself included.

    Rows must be sorted by block, then Gray rank. Links between rows of
    different blocks are not looked for.
    """
    # A node's bits: those that all below have (ones) and those that any has (some).
    levels = [(prints, prints, np.arange(len(prints) + 1), block)]
    while True:
        ones, some, _, owner = levels[-1]
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        if len(first) == len(owner):
            break
        place = np.arange(len(owner)) - np.repeat(first, np.diff(np.append(first, len(owner))))
        heads = np.flatnonzero(place % FANOUT == 0)
        levels.append((np.bitwise_and.reduceat(ones, heads), np.bitwise_or.reduceat(some, heads), np.append(heads, len(owner)), owner[heads]))

    labels = np.arange(len(prints))
    top = np.arange(len(levels[-1][0]))
    work = [(len(levels) - 1, top, top)]
    while work:
        level, a, b = work.pop()
        if len(a) > PAIRS_AT_ONCE:
            work += [(level, a[PAIRS_AT_ONCE:], b[PAIRS_AT_ONCE:])]
            a, b = a[:PAIRS_AT_ONCE], b[:PAIRS_AT_ONCE]
        if level == 0:
            merge(labels, a, b)
            continue
        heads = levels[level][2]
        if level == 1:  # groups that are one component already need no look
            low, high = np.minimum.reduceat(labels, heads[:-1]), np.maximum.reduceat(labels, heads[:-1])
            open_ = (low[a] != high[a]) | (low[b] != high[b]) | (low[a] != low[b])
            a, b = a[open_], b[open_]
        # All pairs of children.
        na, nb = heads[a + 1] - heads[a], heads[b + 1] - heads[b]
        n = na * nb
        nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        wide = np.repeat(nb, n)
        x, y = np.repeat(heads[a], n) + nth // wide, np.repeat(heads[b], n) + nth % wide
        ones, some = levels[level - 1][:2]
        near = x < y if level == 1 else x <= y
        x, y = x[near], y[near]
        differ = np.bitwise_count((ones[x] & ~some[y]) | (ones[y] & ~some[x]))
        near = differ <= radius
        if near.any():
            work.append((level - 1, x[near], y[near]))
    return labels


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links a, b between distinct fingerprints that connect what pairs within ``radius`` bits connect."""
    bounds = np.linspace(0, BITS, radius + 3).round().astype(int).tolist()
    blocks = [(1 << to) - (1 << at) for at, to in zip(bounds, bounds[1:])]
    signed = [x - (1 << 64) if x >> 63 else x for x in (p | q for p, q in combinations(blocks, 2))]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(x))) for i, x in enumerate(signed)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_blocks(batches):
            block, own = table["block"].to_numpy(), table["fingerprint"].to_numpy().view(np.uint64)
            order = np.lexsort((gray_rank(own), block))
            own = own[order]
            labels = linked(own, block[order], radius)
            at = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_arrays([pa.array(own[x].view(np.int64)) for x in (at, labels[at])], ["a", "b"])

    rows = prints.select("fingerprint", F.explode(keys).alias("bucket"))
    return in_blocks(rows, "fingerprint").select("block", "fingerprint").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Fingerprint and component of every document.

    Returns doc_id, key (a hash of the text), fingerprint (16 hexadecimal
    digits), component_id (the smallest doc_id reached by links, itself
    included) and kept (whether the row stands for its component: the one
    with the smallest doc_id, then key). A null or word-less text has
    fingerprint zero and is linked like any other. Rows that share a doc_id
    are documents of their own; those with equal text as well are all marked
    as kept if one is. Null ids come last: component_id is null only where no
    document of the component has an id. Other columns are ignored.
    """
    rows = saved(fingerprints(docs, shingle), "fingerprints")
    first = F.min(F.struct(F.coalesce("doc_id", F.lit(LAST_ID)).alias("order"), "key", "doc_id"))
    distinct = saved(rows.groupBy("fingerprint").agg(first.alias("first")), "distinct")
    roots = components(links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    rooted = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("first").alias("least"))
    groups = saved(rooted.join(least, "root").select("fingerprint", "least"), "groups")
    return rows.join(groups, "fingerprint").select(
        "doc_id",
        "key",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("least.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("least.doc_id")) & (F.col("key") == F.col("least.key"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """One document of each component, with all its columns; see near_duplicates for which one.

    Of rows that are equal in doc_id and text, one stays.
    """
    found = saved(near_duplicates(docs, shingle, radius).select("doc_id", "key", "kept"), "near-duplicates")
    key = free_name(docs, "text_key")
    gone = found.where("not kept").select(F.col("doc_id").alias("gone_id"), F.col("key").alias("gone_key")).distinct()
    rows = docs.withColumn(key, text_key())
    rows = rows.join(gone, (rows[key] == gone["gone_key"]) & rows["doc_id"].cast("long").eqNullSafe(gone["gone_id"]), "left_anti")
    copies = found.where("kept").groupBy("doc_id", "key").count().where("count > 1")
    return (rows if copies.isEmpty() else rows.dropDuplicates(["doc_id", key])).drop(key)
