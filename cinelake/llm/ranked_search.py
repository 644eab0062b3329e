"""Ranked search by words, with range maxima over posting lists.

An index block holds the posting lists of a slice of documents in the order of
doc_id: for each term its documents and how often they hold it. What a posting
adds to a score is its impact. A sparse table over the impacts tells the
largest one of any stretch of a list, and where it is.

For a query, an interval of documents can score at most the sum of its terms'
largest impacts there. The intervals with the highest bounds are looked at
first: each is split at the document with the largest impact, which is scored,
and the two rests get bounds of their own. What cannot reach the best documents
found so far is left out. These carry over from block to block, so later blocks
need little work, and the result is exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm.tables import LAST_ID, saved
from cinelake.llm.words import LOWER, PUNCTUATION, find_words, slices
from cinelake.session import ship_package

SLICE_BYTES = 8 << 20
#: Intervals that are split at a time.
AT_ONCE = 64
#: Queries are answered in blocks of about this much text, for each of which the index is read once.
QUERY_BYTES = 4 << 20
#: A row for each index block. n_terms: terms of all its documents; packed: see ``_block``.
BLOCKS = "n_docs long, n_terms long, packed binary"
HITS = "query long, doc_id long, score long"


class Block(NamedTuple):
    """terms: distinct hashes, ascending; ends: where each term's postings end; docs and times: postings; ids and sizes: of documents."""

    terms: np.ndarray
    ends: np.ndarray
    docs: np.ndarray
    times: np.ndarray
    ids: np.ndarray
    sizes: np.ndarray


_TYPES = Block("<u8", "<i8", "<i4", "<i4", "<i8", "<i8")


def term_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of each term: letters, digits and all characters beyond ASCII, A to Z in lower case."""
    words = find_words(texts, PUNCTUATION, LOWER)
    return words.hash, words.row


def _block(ids: np.ndarray, texts: pa.Array) -> Block:
    """Index documents that are in the order of their ids."""
    terms, row = term_hashes(texts)
    order = np.argsort(terms, kind="stable")  # rows stay in order within a term
    terms, row = terms[order], row[order]
    new = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (row[1:] != row[:-1]))) if len(terms) else np.zeros(0, np.int64)
    times = np.diff(np.append(new, len(terms)))
    terms, docs = terms[new], row[new]
    last = np.flatnonzero(np.append(terms[1:] != terms[:-1], True)) if len(terms) else new
    return Block(terms[last], last + 1, docs, times, ids, np.bincount(row, minlength=len(ids)))


def write_index(docs: DataFrame, path: str) -> None:
    """Index all documents (doc_id, text) in the new folder ``path``, which every executor must reach.

    A null text has no terms. Rows that share a doc_id, or lack one, are
    documents of their own. Other columns are ignored. A task holds about
    eight times a slice of 8 MB, or of one longer text.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(batch["text"], SLICE_BYTES):
                ids = batch["doc_id"].slice(a, b - a).fill_null(LAST_ID).to_numpy()
                order = np.argsort(ids, kind="stable")
                block = _block(ids[order], batch["text"].slice(a, b - a).take(pa.array(order)))
                parts = [x.astype(t).tobytes() for x, t in zip(block, _TYPES)]
                packed = zstandard.compress(np.array([len(x) for x in parts], "<i8").tobytes() + b"".join(parts), 1)
                columns = [pa.array([int((block.sizes > 0).sum())]), pa.array([int(block.sizes.sum())]), pa.array([packed], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["n_docs", "n_terms", "packed"])

    docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, BLOCKS).write.parquet(path)


def _unpack(packed: pa.BinaryScalar) -> Block:
    data = zstandard.decompress(packed.as_buffer())
    ends = np.cumsum(np.frombuffer(data, "<i8", len(_TYPES))) + 8 * len(_TYPES)
    return Block(*(np.frombuffer(data[a:b], t) for a, b, t in zip([8 * len(_TYPES), *ends[:-1]], ends, _TYPES)))


class Queries(NamedTuple):
    """terms: distinct hashes of all queries, ascending; numbers: the queries' own; own: for each, its terms' places in ``terms`` and how often each occurs."""

    terms: np.ndarray
    numbers: list[int]
    own: list[tuple[np.ndarray, np.ndarray]]


def _queries(numbers: list[int], texts: list[str | None]) -> Queries:
    hashes, row = term_hashes(pa.array(texts, pa.string()))
    terms, place = np.unique(hashes, return_inverse=True)
    own = [np.unique(place[row == i], return_counts=True) for i in range(len(texts))]
    return Queries(terms, numbers, own)


class Lists:
    """The posting lists of some terms in a block, one after the other, with range maxima of their impacts."""

    def __init__(self, block: Block, terms: np.ndarray, weights: np.ndarray, mean_terms: tuple[int, int]):
        docs, total = mean_terms
        at = np.searchsorted(block.terms, terms)
        there = at < len(block.terms)
        there[there] = block.terms[at[there]] == terms[there]
        starts = np.append(0, block.ends)[:-1]
        sizes = np.where(there, (block.ends - starts)[np.minimum(at, len(starts) - 1)], 0) if len(starts) else np.zeros(len(terms), np.int64)
        owner = np.repeat(np.arange(len(terms)), sizes)
        ends = np.cumsum(sizes)
        places = np.arange(len(owner)) + np.repeat(np.where(there, starts[np.minimum(at, len(starts) - 1)], 0) - (ends - sizes), sizes) if len(starts) else owner
        self.n_docs = len(block.ids)
        self.docs = block.docs[places].astype(np.int64)
        times, length = block.times[places].astype(np.int64), block.sizes[self.docs]
        norm = 75 + 25 * length * docs // total
        self.impacts = weights[owner] * (1_000_000_000 * times // (1000 * times + 12 * norm))
        #: Term and document of each posting as one number, ascending; and where each term's postings begin and end.
        self.keys = owner * self.n_docs + self.docs
        self.starts, self.ends = ends - sizes, ends
        # tables[k, i]: where the largest of the 2**k impacts from i on is.
        self.tables = np.tile(np.arange(len(owner), dtype=np.int32), (max(1, int(sizes.max(initial=0)).bit_length()), 1))
        for k, (low, high) in enumerate(zip(self.tables, self.tables[1:])):
            a, b = low[: -(1 << k)], low[1 << k :]
            high[: len(a)] = np.where(self.impacts[b] > self.impacts[a], b, a)

    def largest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Where the largest impact of each stretch of postings is, low to high - 1 of one term."""
        level = np.frexp((high - low).astype(float))[1] - 1
        a, b = self.tables[level, low], self.tables[level, high - (1 << level)]
        return np.where(self.impacts[b] > self.impacts[a], b, a)


class Intervals(NamedTuple):
    """bound: what a document of the interval scores at most; first: its first document; low, high: for each of the
    query's terms the stretch of its postings; split: the document with the largest impact."""

    bound: np.ndarray
    first: np.ndarray
    low: np.ndarray
    high: np.ndarray
    split: np.ndarray


def _bounded(lists: Lists, times: np.ndarray, first: np.ndarray, low: np.ndarray, high: np.ndarray) -> Intervals:
    impacts, docs = np.zeros(low.shape, np.int64), np.zeros(low.shape, np.int64)
    some = high > low
    best = lists.largest(low[some], high[some])
    impacts[some], docs[some] = lists.impacts[best], lists.docs[best]
    impacts *= times
    return Intervals(impacts.sum(1), first, low, high, docs[np.arange(len(low)), impacts.argmax(1)])


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search_block(lists: Lists, ids: np.ndarray, terms: np.ndarray, times: np.ndarray, best: tuple[np.ndarray, np.ndarray], k: int):
    """The ``k`` best documents among this block's and those in ``best`` (scores and ids, best first), by score, then id."""
    held = lists.ends[terms] > lists.starts[terms]
    terms, times = terms[held], times[held]
    if not len(terms):
        return best
    todo = _bounded(lists, times, np.array([0]), lists.starts[terms][None], lists.ends[terms][None])
    while True:
        # A bound that only equals the last score can still win by a smaller id.
        least, last = (best[0][-1], best[1][-1]) if len(best[0]) == k else (0, -1)
        hopeful = np.flatnonzero((todo.bound > least) | ((todo.bound == least) & (todo.bound > 0) & (ids[np.minimum(todo.first, len(ids) - 1)] < last)))
        if not len(hopeful):
            return best
        order = hopeful[np.lexsort((todo.first[hopeful], -todo.bound[hopeful]))]
        _, first, low, high, split = (x[order[:AT_ONCE]] for x in todo)
        wanted = terms * lists.n_docs + split[:, None]
        middle = np.searchsorted(lists.keys, wanted)
        held = lists.keys[np.minimum(middle, len(lists.keys) - 1)] == wanted
        scores = np.where(held, lists.impacts[np.minimum(middle, len(lists.keys) - 1)], 0) @ times
        best = _best(np.append(best[0], scores), np.append(best[1], ids[split]), k)
        rests = _bounded(lists, times, np.append(first, split + 1), np.concatenate([low, middle + held]), np.concatenate([middle, high]))
        todo = Intervals(*(np.concatenate([x[order[AT_ONCE:]], y]) for x, y in zip(todo, rests)))


def search(spark: SparkSession, path: str, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best documents of an index for each query: query, rank (from 1), doc_id and score.

    queries: query (a long, unique) and text; they are answered in blocks. N
    and L are the documents with a term and the terms of all documents, n those
    of one document, df the documents that hold a term, tf how often one does. A
    term has the weight floor(1000 ln((2N + 2) / (2df + 1))), and adds it times
    10**9 tf div (1000 tf + 12 (75 + 25 n N div L)), once for each time that the
    query has it. Only scores above 0 count; equal ones go by doc_id, null last.
    A null or empty query gets no row.
    """
    ship_package(spark)
    blocks = spark.read.schema(BLOCKS).parquet(path)
    docs, total = blocks.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    asked = queries.select("query", "text", F.octet_length("text").alias("size"))
    n = int((asked.agg(F.sum("size")).first()[0] or 0) // QUERY_BYTES) + 1
    asked = saved(asked.withColumn("part", F.pmod(F.xxhash64("query"), F.lit(n))), "queries")
    found = [_search(blocks, asked.where(F.col("part") == part), docs, total, k) for part in range(n if total else 0)]
    hits = spark.createDataFrame([], HITS)
    for part in found:
        hits = hits.union(part)
    # Each task sends k documents for a query; they are reduced in two steps, so that no query's meet at once.
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    hits = hits.withColumn("part", F.pmod(F.spark_partition_id(), F.lit(256)))
    for keys in (["query", "part"], ["query"]):
        hits = hits.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return hits.select("query", "rank", "doc_id", "score")


def _search(blocks: DataFrame, asked: DataFrame, docs: int, total: int, k: int) -> DataFrame:
    """Hits of one block of queries, at most ``k`` for each query and task."""
    table = asked.select("query", "text").toArrow()
    queries = _queries(table["query"].to_pylist(), table["text"].to_pylist())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(queries.terms), np.int64)
        for batch in batches:
            for packed in batch["packed"]:
                block = _unpack(packed)
                at = np.searchsorted(queries.terms, block.terms)
                there = at < len(queries.terms)
                there[there] = queries.terms[at[there]] == block.terms[there]
                totals[at[there]] += np.diff(block.ends, prepend=0)[there]
        places = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(totals[places])], ["place", "df"])

    counted = blocks.select("packed").mapInArrow(count, "place long, df long").groupBy("place").agg(F.sum("df").alias("df")).toArrow()
    df = np.zeros(len(queries.terms), np.int64)
    df[counted["place"].to_numpy()] = counted["df"].to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)
    shared = asked.sparkSession.sparkContext.broadcast((queries, weights))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries.own)
        for batch in batches:
            for packed in batch["packed"]:
                block = _unpack(packed)
                lists = Lists(block, queries.terms, weights, (docs, total))
                best = [search_block(lists, block.ids, *own, found, k) for own, found in zip(queries.own, best)]
        number = np.repeat(np.array(queries.numbers, np.int64), [len(x) for x, _ in best])
        scores, ids = (np.concatenate([x[i] for x in best] or [np.zeros(0, np.int64)]) for i in (0, 1))
        columns = [pa.array(number), pa.array(ids, mask=ids == LAST_ID), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"]).filter(pa.array(scores > 0))

    return blocks.select("packed").mapInArrow(find, HITS)
