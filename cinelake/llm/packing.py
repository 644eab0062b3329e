"""Documents packed into training sequences of a fixed length, best fit first.

Longest pieces first, each piece goes where it leaves least room. Pieces of one
length are alike, so the plan is made from the number of pieces of each length:
a small table, however many documents there are. A segment tree over room left
finds the tightest sequences that fit, and one step places as many equal pieces
as there are such sequences. The result is that of placing all documents of the
corpus one after the other.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelake.llm.tables import saved
from cinelake.llm.tokens import encoder
from cinelake.llm.words import slices
from cinelake.session import ship_package

#: Text encoded at once.
TEXT_BYTES = 4 << 20
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Room:
    """Runs of open sequences by the room left in them, in a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.runs: dict[int, list[tuple[int, int]]] = {}

    def _add(self, room: int, n: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += n
            at //= 2

    def put(self, room: int, first: int, n: int) -> None:
        """Sequences first to first + n - 1 have this much room left."""
        if room and n:
            self.runs.setdefault(room, []).append((first, n))
            self._add(room, 1)

    def tightest(self, least: int) -> int | None:
        """The smallest room of at least ``least`` that a sequence has."""
        at = least + self.leaves
        while not self.count[at]:
            while at & 1:  # a right child: what follows lies beyond its parent
                at //= 2
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        return at - self.leaves

    def take(self, room: int, most: int) -> tuple[int, int]:
        """Up to ``most`` sequences with this room."""
        first, n = self.runs[room].pop()
        self._add(room, -1)
        if n > most:
            self.put(room, first + most, n - most)
        return first, min(n, most)


def best_fit(counts: dict[int, int], capacity: int) -> pd.DataFrame:
    """Where pieces go: of those of one length, numbered from 0, ``rank`` and the ones after it
    go to ``sequence`` and the ones after it, each at ``offset``; until the next row's rank."""
    room, opened, plan = Room(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left and (most := room.tightest(length)):
            first, n = room.take(most, left)
            plan.append((length, rank, first, capacity - most))
            room.put(most - length, first, n)
            rank, left = rank + n, left - n
        # New sequences, each filled with as many as it holds before the next.
        each = capacity // length
        full, rest = divmod(left, each)
        for k in range(min(each, left)):
            plan.append((length, rank, opened, k * length))
            rank += full + (k < rest)
        room.put(capacity - each * length, opened, full)
        room.put(capacity - rest * length, opened + full, 1 if rest else 0)
        opened += full + (1 if rest else 0)
    return pd.DataFrame(plan, columns=["length", "rank", "sequence", "offset"], dtype=np.int64)


def pieces(docs: DataFrame, tokenizer: str, capacity: int) -> DataFrame:
    """Each document's token ids, cut where they exceed ``capacity``: all pieces but the first are full."""
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for a, b in slices(batch["text"], TEXT_BYTES):
                ids, ends = encode(batch["text"].slice(a, b - a))
                sizes = np.diff(ends, prepend=0)
                n = -(-sizes // capacity)
                row = np.repeat(np.arange(b - a), n)
                piece = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                short = (sizes - (n - 1) * capacity)[row]
                start = np.where(piece > 0, short + (piece - 1) * capacity, 0)
                length = np.where(piece > 0, capacity, short)
                at = (ends - sizes)[row] + start
                sums = [zlib.crc32(ids[i:j]) for i, j in zip(at.tolist(), (at + length).tolist())]
                columns = [batch["doc_id"].slice(a, b - a).take(pa.array(row)), piece.astype(np.int32), start, length, np.array(sums, np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, PIECES)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 1024) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    tokenizer: the path of a byte-level tokenizer's file, the same on every
    executor. Each document ends with END_ID; a null text counts as empty and
    gives that id alone. Returns doc_id, piece, start (ids of the document
    before the piece), length, ids_crc32, sequence_id and offset. Rows that
    share a doc_id, or lack one, are packed as documents of their own. Other
    columns are ignored.
    """
    # The numbers are written with the rows, so that they stay the same when rows are read again.
    rows = saved(pieces(docs, tokenizer, capacity).withColumn("number", F.monotonically_increasing_id()), "pieces")
    rows = rows.withColumn("part", F.shiftright("number", 33))
    counts = rows.groupBy("length", "part").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = saved(counts.withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))), "piece-counts")
    totals = counts.groupBy("length").agg(F.sum("count").alias("n")).toPandas()  # a row for each length
    plan = best_fit(dict(zip(totals["length"].tolist(), totals["n"].tolist())), capacity)
    # Sorted by length and rank; a rank is less than 2**48.
    keys = (plan["length"].to_numpy() << 48) + plan["rank"].to_numpy()

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            key = (frame["length"].to_numpy() << 48) + frame.pop("rank").to_numpy()
            step = plan.iloc[np.searchsorted(order, key, "right") - 1]
            frame["sequence_id"] = step["sequence"].to_numpy() + key - order[np.searchsorted(order, key, "right") - 1]
            frame["offset"] = step["offset"].to_numpy()
            yield frame

    sort = np.argsort(keys, kind="stable")
    plan, order = plan.iloc[sort].reset_index(drop=True), keys[sort]
    nth = F.row_number().over(Window.partitionBy("length", "part").orderBy("number")) - 1
    ranked = rows.withColumn("nth", nth).join(counts, ["length", "part"])
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInPandas(place, PIECES + ", sequence_id long, offset long")
