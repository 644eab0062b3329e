"""Repeated passages removed from documents, by exact comparison of word windows.

Every window of ``window`` consecutive words is a candidate; a word goes if a
window that covers it also starts earlier, in a document with a smaller id or
earlier in its own. Windows meet by super-k-mers: a window's minimiser is the
least hash of the shorter word sequences in it, and consecutive windows with
the same minimiser travel as one packed string to the bucket of that minimiser,
where all windows with equal words must arrive. Sorting a bucket's windows by
128 bits of hash tells which are equal. Windows that repeat within a task's
slice of documents are settled there and don't travel, so a passage that very
many documents share reaches its bucket once for each slice.

A first pass counts windows by minimiser. It tells how many buckets keep each
one small, and which minimisers are so common that a window had better use
another one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.tables import LAST_ID, saved, text_key
from cinelake.llm.words import find_words, runs_hash, slices, split_words
from cinelake.session import ship_package

SLICE_BYTES = 8 << 20
SHORT = 4
#: Minimisers are counted by the last bits of their hash.
BINS = 1 << 16
COMMON = 4
_FIRST, _SECOND = 0xD6E8FEB86659FD93, 0xA0761D6478BD642F
PLACES = "doc_id long, key long, start int, n int"


def _slide_min(x: np.ndarray, n: int) -> np.ndarray:
    """The least of each ``n`` consecutive numbers."""
    width = 1
    while 2 * width <= n:
        x, width = np.minimum(x[:-width], x[width:]), 2 * width
    return np.minimum(x[: len(x) - (n - width)], x[n - width :]) if n > width else x


def _whole(row: np.ndarray, window: int) -> np.ndarray:
    """Which windows, by their first word, lie in one text."""
    return row[: len(row) - window + 1] == row[window - 1 :]


def _repeated(first: np.ndarray, second: np.ndarray, doc: np.ndarray, key: np.ndarray, row: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Which windows also begin earlier, by doc and start. first and second: their hashes; row: their places in doc and key."""
    again = np.zeros(len(first), bool)
    order = np.argsort(first)
    same = first[order][1:] == first[order][:-1]
    if not same.any():
        return again
    # Only hashes that occur more than once need the second hash and the places.
    chosen = order[np.append(same, False) | np.append(False, same)]
    docs, starts = doc[row[chosen]], start[chosen]
    order = np.lexsort((key[row[chosen]], starts, docs, second[chosen], first[chosen]))
    chosen, docs, starts = chosen[order], docs[order], starts[order]
    new = np.append(True, (first[chosen][1:] != first[chosen][:-1]) | (second[chosen][1:] != second[chosen][:-1]))
    head = np.flatnonzero(new)[np.cumsum(new) - 1]
    again[chosen] = (docs != docs[head]) | (starts != starts[head])
    return again


def _runs(doc: np.ndarray, key: np.ndarray, start: np.ndarray) -> pa.RecordBatch:
    """Places of windows as runs of consecutive starts."""
    order = np.lexsort((start, key, doc))
    doc, key, start = doc[order], key[order], start[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (key[1:] != key[:-1]) | (start[1:] != start[:-1] + 1)
    at = np.flatnonzero(new)
    n = np.diff(np.append(at, len(doc)))
    return pa.RecordBatch.from_arrays([pa.array(doc[at]), pa.array(key[at]), pa.array(start[at].astype(np.int32)), pa.array(n.astype(np.int32))], ["doc_id", "key", "start", "n"])


def _minimisers(words: np.ndarray, window: int, common: np.ndarray) -> np.ndarray:
    """The least hash of the short sequences in each window, where those in ``common`` bins come last."""
    short = runs_hash(words, min(SHORT, window), _FIRST) & np.uint64((1 << 63) - 1)
    short |= common[short % np.uint64(BINS)].astype(np.uint64) << np.uint64(63)
    return _slide_min(short, window - min(SHORT, window) + 1)


def count_minimisers(docs: DataFrame, window: int) -> np.ndarray:
    """How many windows of all documents have their minimiser in each bin."""
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, none = np.zeros(BINS, np.int64), np.zeros(BINS, bool)
        for batch in batches:
            for a, b in slices(batch["text"]):
                words = find_words(batch["text"].slice(a, b - a))
                if len(words.start) >= window:
                    least = _minimisers(words.hash, window, none)[_whole(words.row, window)]
                    counts += np.bincount((least % np.uint64(BINS)).astype(np.int64), minlength=BINS)
        bins = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(bins), pa.array(counts[bins])], ["bin", "n"])

    found = docs.select("text").mapInArrow(scan, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toArrow()  # BINS rows at most
    counts = np.zeros(BINS, np.int64)
    counts[found["bin"].to_numpy()] = found["n"].to_numpy()
    return counts


def _pack(arrays: list[np.ndarray]) -> bytes:
    return zstandard.compress(b"".join(np.int64(x.nbytes).tobytes() + x.tobytes() for x in arrays), 3)


def _unpack(packed: bytes, types: list[str]) -> list[np.ndarray]:
    data, at, out = zstandard.decompress(packed), 0, []
    for kind in types:
        size = int(np.frombuffer(data, np.int64, 1, at)[0])
        out.append(np.frombuffer(data, np.uint8, size, at + 8).view(kind))
        at += 8 + size
    return out


def repeated_windows(docs: DataFrame, window: int, bucket_windows: int) -> DataFrame:
    """doc_id, key, start and n: the n windows from word ``start`` on occur earlier too. docs: doc_id, key, text."""
    counts = count_minimisers(docs, window)
    buckets = int(counts.sum()) // bucket_windows + 1
    common = counts > COMMON * counts.mean()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], SLICE_BYTES):
                words = find_words(batch["text"].slice(a, b - a))
                if len(words.start) < window:
                    continue
                doc, key = (batch[c].slice(a, b - a).to_numpy() for c in ("doc_id", "key"))
                at = np.flatnonzero(_whole(words.row, window))
                row = words.row[at]
                start = at - np.searchsorted(words.row, row)
                again = _repeated(*_hashes(words.hash, at), doc, key, row, start)
                if again.any():
                    runs = _runs(doc[row[again]], key[row[again]], start[again])
                    yield _row(-1 - int(doc[0]) % buckets, _pack([c.to_numpy() for c in runs.columns]))
                least = _minimisers(words.hash, window, common)
                at, row, start = at[~again], row[~again], start[~again]
                if not len(at):
                    continue
                # Super-k-mers: runs of windows one word apart, of one text and one minimiser.
                new = np.ones(len(at), bool)
                new[1:] = (at[1:] != at[:-1] + 1) | (row[1:] != row[:-1]) | (least[at[1:]] != least[at[:-1]])
                head = np.flatnonzero(new)
                tail = np.append(head[1:], len(at)) - 1
                bucket = (least[at[head]] % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                head, tail, bucket = head[order], tail[order], bucket[order]
                opens, closes = words.start[at[head]], words.end[at[tail] + window - 1]
                cuts = np.flatnonzero(np.diff(bucket, prepend=-1))
                for i, j in zip(cuts, np.append(cuts[1:], len(bucket))):
                    size = closes[i:j] - opens[i:j]
                    text = words.text[np.repeat(opens[i:j] - np.cumsum(size) + size, size) + np.arange(size.sum())]
                    yield _row(bucket[i], _pack([doc[row[head[i:j]]], key[row[head[i:j]]], start[head[i:j]].astype(np.int32), size.astype(np.int32), text]))

    def _hashes(words: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return runs_hash(words, window, _FIRST)[at], runs_hash(words, window, _SECOND)[at]

    def _row(bucket: int, packed: bytes) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([int(bucket)], pa.int32()), pa.array([packed], pa.binary())], ["bucket", "packed"])

    def count(group: pa.Table) -> pa.Table:
        if group["bucket"][0].as_py() < 0:  # settled already
            parts = [_unpack(x.as_buffer(), ["<i8", "<i8", "<i4", "<i4"]) for x in group["packed"]]
            return pa.table([np.concatenate(x) for x in zip(*parts)], ["doc_id", "key", "start", "n"])
        packed, texts, windows, n = group["packed"].combine_chunks(), [], [], 0
        for a, b in slices(packed):
            parts = [_unpack(x.as_buffer(), ["<i8", "<i8", "<i4", "<i4", "u1"]) for x in packed.slice(a, b - a)]
            doc, key, first, size, text = (np.concatenate(x) for x in zip(*parts))
            words = split_words(text, np.append(0, np.cumsum(size, dtype=np.int64)))
            at = np.flatnonzero(_whole(words.row, window))
            row = words.row[at]
            start = at - np.searchsorted(words.row, row) + first[row]
            texts.append((doc, key))
            windows.append((*_hashes(words.hash, at), (row + n).astype(np.int32), start.astype(np.int32)))
            n += len(doc)
        doc, key = (np.concatenate(x) for x in zip(*texts))
        first, second, row, start = (np.concatenate(x) for x in zip(*windows))
        again = _repeated(first, second, doc, key, row, start)
        return pa.Table.from_batches([_runs(doc[row[again]], key[row[again]], start[again])])

    packed = docs.mapInArrow(scan, "bucket int, packed binary")
    return packed.groupBy("bucket").applyInArrow(count, PLACES)


def drop_repeated_passages(docs: DataFrame, window: int = 20, bucket_windows: int = 1_000_000) -> DataFrame:
    """Each document without the words that an earlier window of equal words covers.

    Words are what ASCII white space parts. Windows are judged on the texts as
    they are, not on what is left of them. Returns doc_id, n_words, n_removed
    and text (the kept words, joined by single spaces). A null text has no
    words. Documents without an id come after all others; rows with the same id
    count as starting alike, so that none of them loses words to another's
    window at the same place. Other columns are ignored.

    bucket_windows: how many windows are compared at once, on average; a task
    takes about 60 bytes for each.
    """
    rows = docs.select(F.col("doc_id").cast("long"), text_key().alias("key"), F.col("text").cast("string"))
    ordered = rows.withColumn("doc_id", F.coalesce("doc_id", F.lit(LAST_ID)))
    places = repeated_windows(ordered, window, bucket_windows).groupBy("doc_id", "key")
    places = saved(places.agg(F.collect_list(F.struct("start", "n")).alias("places")), "repeated-windows")
    marks = places.select(F.col("doc_id").alias("marked_id"), F.col("key").alias("marked_key"), "places")
    same = (F.coalesce(rows["doc_id"], F.lit(LAST_ID)) == marks["marked_id"]) & (rows["key"] == marks["marked_key"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, kept = [], [], []
            for text, places in zip(batch["text"], batch["places"]):
                words = (text.as_py() or "").encode().split()
                totals.append(len(words))
                if places.is_valid:
                    starts, n = (places.values.field(i).to_numpy() for i in (0, 1))
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, starts, 1)
                    np.add.at(edge, starts + n + window - 1, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edge[:-1]) == 0).tolist()]
                removed.append(totals[-1] - len(words))
                kept.append(b" ".join(words).decode())
            columns = [batch["doc_id"], pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "text"])

    joined = rows.join(marks, same, "left").select("doc_id", "text", "places")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string")
