"""Token ids on disk as wavelet matrices.

A folder of token files holds one Parquet file for each shard; shards follow
each other in the order of doc_id. A file's rows are blocks of whole documents
with about ``BLOCK_IDS`` ids:

- shard, block: the block's place
- before: ids in the shard before the block
- n_ids: ids in the block
- doc_ids, ends: little-endian 64-bit numbers, each document's id and where its ids end in the block
- zeros: for each bit-plane, highest bit first, how many bits are 0
- planes: the bit-planes, eight ids to a byte, lowest bit first

In a wavelet matrix, plane k holds bit k of every id, with the ids ordered by
the bits above it: those with a 0 first, each half in its former order. Ranks in
the planes lead from a place to its id, and from an id to its places.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.tables import text_key
from cinelake.llm.tokens import encoder
from cinelake.llm.words import slices
from cinelake.session import ship_package

BLOCK_IDS = 1 << 20
BLOCKS = "shard int, block int, before long, n_ids long, doc_ids binary, ends binary, zeros array<long>, planes array<binary>"


class WaveletMatrix:
    """Access, counts and places of the ids of one block, from its planes alone."""

    def __init__(self, n: int, zeros: list[int], planes: list[bytes]):
        self.n, self.zeros, self.planes = n, zeros, planes
        self._ranks: list[tuple[np.ndarray, np.ndarray] | None] = [None] * len(planes)

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        zeros, planes = [], []
        for k in reversed(range(int(ids.max(initial=0)).bit_length())):
            bits = (ids >> ids.dtype.type(k) & ids.dtype.type(1)).astype(bool)
            planes.append(np.packbits(bits, bitorder="little").tobytes())
            low, high = np.flatnonzero(~bits), np.flatnonzero(bits)
            zeros.append(len(low))
            ids = np.concatenate([ids.take(low), ids.take(high)])
        return cls(len(ids), zeros, planes)

    def bits(self, level: int) -> np.ndarray:
        return np.unpackbits(np.frombuffer(self.planes[level], np.uint8), count=self.n, bitorder="little").view(bool)

    def all(self) -> np.ndarray:
        """All ids, in order."""
        ids = np.zeros(self.n, np.uint32 if len(self.planes) > 16 else np.uint16)
        for level in reversed(range(len(self.planes))):
            bits, zeros = self.bits(level), self.zeros[level]
            upper = np.empty_like(ids)
            upper[np.flatnonzero(~bits)] = ids[:zeros]
            upper[np.flatnonzero(bits)] = ids[zeros:] | ids.dtype.type(1 << (len(self.planes) - 1 - level))
            ids = upper
        return ids

    def _ones(self, level: int, to: np.ndarray) -> np.ndarray:
        """How many bits before ``to`` are 1: whole words from a directory, then the rest of one."""
        if self._ranks[level] is None:
            plane = self.planes[level]
            words = np.frombuffer(plane + bytes(8 + -len(plane) % 8), "<u8")
            counts = np.cumsum(np.bitwise_count(words), dtype=np.int64) - np.bitwise_count(words)
            self._ranks[level] = words, counts
        words, counts = self._ranks[level]
        word, rest = to >> 6, (to & 63).astype(np.uint64)
        return counts[word] + np.bitwise_count(words[word] & ((np.uint64(1) << rest) - np.uint64(1)))

    def access(self, places: np.ndarray) -> np.ndarray:
        """The ids at these places."""
        at, ids = np.asarray(places, np.int64), np.zeros(len(places), np.int64)
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, at)
            bit = self._ones(level, at + 1) - ones
            at = np.where(bit == 1, zeros + ones, at - ones)
            ids = 2 * ids + bit
        return ids

    def _range(self, token: int, to: int) -> tuple[int, int]:
        """Where the ids equal to ``token`` among the first ``to`` lie in the order below the last plane."""
        a, b = np.array([0]), np.array([to])
        if token >> len(self.planes):
            return 0, 0
        for level, zeros in enumerate(self.zeros):
            x, y = self._ones(level, a), self._ones(level, b)
            one = token >> (len(self.planes) - 1 - level) & 1
            a, b = (zeros + x, zeros + y) if one else (a - x, b - y)
        return int(a[0]), int(b[0])

    def count(self, token: int, to: int | None = None) -> int:
        """How often an id occurs before place ``to``, by default anywhere."""
        a, b = self._range(token, self.n if to is None else to)
        return b - a

    def find(self, token: int) -> np.ndarray:
        """All places of an id, ascending."""
        at = np.arange(*self._range(token, self.n))
        for level in reversed(range(len(self.planes))):
            one = token >> (len(self.planes) - 1 - level) & 1
            at = np.flatnonzero(self.bits(level) == bool(one))[at - self.zeros[level] * one]
        return at


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Encode all texts and write them to the new folder ``path``, which every executor must reach.

    Each document's ids end with END_ID; a null text counts as empty. Documents
    without an id come last; rows that share an id follow each other, ordered
    by a hash of their text. Other columns are ignored.
    """
    ship_package(docs.sparkSession)

    def pack(shard: int, block: int, before: int, parts: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids = np.concatenate([x for _, x, _ in parts])
        shifts = np.cumsum([0] + [len(x) for _, x, _ in parts[:-1]])
        ends = np.concatenate([x + shift for (_, _, x), shift in zip(parts, shifts)]).astype("<i8")
        # An absent id is written as the largest number, which also sorts last.
        doc_ids = np.concatenate([x.fill_null(2**63 - 1).to_numpy(zero_copy_only=False) for x, _, _ in parts]).astype("<i8")
        matrix = WaveletMatrix.of(ids.astype(np.uint16) if ids.max() < 1 << 16 else ids)
        values = [shard, block, before, len(ids), doc_ids.tobytes(), ends.tobytes(), matrix.zeros, matrix.planes]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], [x.split()[0] for x in BLOCKS.split(", ")])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(tokenizer), TaskContext.get().partitionId()
        block = before = size = 0
        parts: list = []
        for batch in batches:
            for a, b in slices(batch["text"], BLOCK_IDS):
                ids, ends = encode(batch["text"].slice(a, b - a))
                parts.append((batch["doc_id"].slice(a, b - a), ids, ends))
                size += len(ids)
                if size >= BLOCK_IDS:
                    yield pack(shard, block, before, parts)
                    block, before, size, parts = block + 1, before + size, 0, []
        if parts:
            yield pack(shard, block, before, parts)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    order = [F.col("doc_id").asc_nulls_last(), text_key()]
    rows = rows.repartitionByRange(F.col("doc_id").asc_nulls_last()).sortWithinPartitions(*order)
    rows.mapInArrow(encode, BLOCKS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """For each document doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (of its ids as little-endian 32-bit numbers)."""
    ship_package(spark)
    blocks = spark.read.schema(BLOCKS).parquet(path)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))  # a row for each file
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix(row["n_ids"], row["zeros"], row["planes"]).all().astype("<u4")
                ends = np.frombuffer(row["ends"], "<i8")
                doc_ids = np.frombuffer(row["doc_ids"], "<i8")
                starts = np.append(0, ends[:-1])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
                columns = [pa.array(doc_ids, mask=doc_ids == 2**63 - 1), starts + row["before"] + row["earlier"], ends - starts, np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.join(F.broadcast(shards), "shard").mapInArrow(decode, "doc_id long, start long, n_tokens long, ids_crc32 long")
