"""Documents scored by cross-entropy difference between two language models.

A target model learns from wanted documents, a background model from all
others. Both count words and pairs of words in all their documents, share one
vocabulary, that of the whole corpus, and are scaled to the size of the smaller
one, so that words which neither knows favour none. For each word, the loss under the background model less the
loss under the target model tells how much better the target model expects it;
a document's score is the mean over its words.

Words and pairs are told apart by 64-bit hashes, and the models are never in
one place: documents are dealt into buckets, each bucket sends the counts of
its own words and pairs to the parts of the models that these belong to, and
gets back how often they occur in the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.words import LOWER, PUNCTUATION, find_words, mixed, slices
from cinelake.session import ship_package

BUCKET_BYTES = 4 << 20
#: Buckets for each part of the models.
BUCKETS_EACH = 4
#: Weight of the pair's estimate against the single word's.
PAIR_WEIGHT = 0.6

COUNTS = "part long, bucket long, words binary, word_counts binary, pairs binary, pair_counts binary"
TOTALS = "bucket long, part long, vocabulary long, background long, target long, word_counts binary, pair_counts binary"
SCORES = "doc_id long, n_words long, target_loss double, background_loss double, score double"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word the text it is in, its hash, the hash of it with the word before it, and whether one is before it."""
    parts = [(a, find_words(texts.slice(a, b - a), PUNCTUATION, LOWER)) for a, b in slices(texts)]
    row = np.concatenate([np.zeros(0, np.int64), *(a + words.row for a, words in parts)])
    single = np.concatenate([np.zeros(0, np.uint64), *(words.hash for _, words in parts)])
    pair, follows = np.zeros_like(single), np.zeros(len(row), bool)
    pair[1:] = mixed(single[:-1] * np.uint64(3) + single[1:])
    follows[1:] = row[1:] == row[:-1]
    return row, single, pair, follows


def dealt(hashes: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of sorted hashes by the part of the models they belong to, and where each part begins; the end is last."""
    part = (hashes % np.uint64(parts)).astype(np.int64)
    return np.argsort(part, kind="stable"), np.append(0, np.cumsum(np.bincount(part, minlength=parts)))


def packed_hashes(hashes: np.ndarray, parts: int) -> bytes:
    """Sorted hashes of one part: the steps between them, all lowest bytes first, so that the empty highest ones compress."""
    steps = np.diff(hashes // np.uint64(parts), prepend=np.uint64(0))
    return steps.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked_hashes(data: bytes) -> np.ndarray:
    """What tells the hashes of one part apart, in their order."""
    steps = np.frombuffer(data, np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(steps).view("<u8").ravel(), dtype=np.uint64)


def packed(counts: np.ndarray) -> bytes:
    """Counts in as few bytes each as the largest needs."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0))).tobytes()


def unpacked(data: bytes, n: int) -> np.ndarray:
    """``n`` packed pairs of counts: of the background and the target model."""
    return np.frombuffer(data, f"u{max(1, len(data) // max(1, 2 * n))}").reshape(n, 2).astype(np.int64)


def documents(bucket: pa.Table) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Ids and texts of a bucket's documents, and whether each is wanted."""
    listed = bucket["listed"].combine_chunks()
    rows = bucket.filter(pc.invert(listed))
    ids = rows["doc_id"].combine_chunks()
    wanted = pc.is_in(ids, value_set=bucket.filter(listed)["doc_id"].combine_chunks())
    return ids, rows["text"].combine_chunks(), wanted.to_numpy(zero_copy_only=False).astype(int)


def bucket_counts(bucket: pa.Table, parts: int) -> pa.Table:
    """A row for each part of the models: the bucket's words and pairs that belong there, with their counts."""
    _, texts, wanted = documents(bucket)
    row, single, pair, follows = tokens(texts)
    columns = []
    for found, model in ((single, wanted[row]), (pair[follows], wanted[row[follows]])):
        hashes, back = np.unique(found, return_inverse=True)
        counts = np.bincount(2 * back + model, minlength=2 * len(hashes)).reshape(-1, 2)
        order, begins = dealt(hashes, parts)
        pieces = [order[a:b] for a, b in zip(begins, begins[1:])]
        columns += [pa.array([packed_hashes(hashes[x], parts) for x in pieces], pa.binary()), pa.array([packed(counts[x]) for x in pieces], pa.binary())]
    number = bucket["bucket"][0].as_py()
    return pa.table([pa.array(range(parts), pa.int64()), pa.array([number] * parts, pa.int64()), *columns], ["part", "bucket", "words", "word_counts", "pairs", "pair_counts"])


def part_totals(part: pa.Table) -> pa.Table:
    """For each bucket the corpus' counts of the words and pairs it sent, in the order it sent them.

    vocabulary, background and target: the part's different words, and how
    often they occur in the documents of each model.
    """
    columns, sums = [], []
    for name in ("word", "pair"):
        sent = [unpacked_hashes(x) for x in part[f"{name}s"].to_pylist()]
        counts = np.concatenate([unpacked(x, len(hashes)) for x, hashes in zip(part[f"{name}_counts"].to_pylist(), sent)])
        hashes, back = np.unique(np.concatenate(sent), return_inverse=True)
        totals = np.stack([np.bincount(back, counts[:, m], len(hashes)) for m in (0, 1)], 1).astype(np.int64)
        ends = np.cumsum([len(x) for x in sent])
        columns.append(pa.array([packed(totals[x]) for x in np.split(back, ends[:-1])], pa.binary()))
        sums.append((len(hashes), *totals.sum(0)))
    same = [pa.array([int(x)] * len(part), pa.int64()) for x in sums[0]]
    return pa.table([part["bucket"], part["part"], *same, *columns], ["bucket", "part", "vocabulary", "background", "target", "word_counts", "pair_counts"])


def corpus_counts(found: np.ndarray, totals: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each hash its number among the different ones, and for each of these its counts in the corpus by model."""
    hashes, back = np.unique(found, return_inverse=True)
    order, begins = dealt(hashes, len(totals))
    counts = np.zeros((len(hashes), 2), np.int64)
    for data, a, b in zip(totals, begins, begins[1:]):
        counts[order[a:b]] = unpacked(data, b - a)
    return back, counts


def own_counts(row: np.ndarray, number: np.ndarray) -> np.ndarray:
    """For each word or pair, how often it occurs in the text it is in."""
    _, back, n = np.unique(row * (number.max(initial=0) + 1) + number, return_inverse=True, return_counts=True)
    return n[back]


def losses(words: np.ndarray, pairs: np.ndarray, before: np.ndarray, known: np.ndarray, size: np.ndarray, matched: np.ndarray, vocabulary: int) -> np.ndarray:
    """Each word's loss in nats under one model: its share after the word before it, mixed with its share among all words.

    words, before and pairs: how often the model counted the word, the one
    before it, and both together; known: whether either model counted the one
    before; size: how many words the model counted in all; each without the
    text that the word is in. Shares among all words are those of a model of
    ``matched`` words, so that an unknown word costs the same under both models.
    """
    alone = (words * (matched / np.maximum(size, 1)) + 1) / (matched + vocabulary)
    after = np.minimum(pairs / np.maximum(before, 1), 1)
    return -np.log(np.where(known, PAIR_WEIGHT * after + (1 - PAIR_WEIGHT) * alone, alone))


def bucket_scores(bucket: pa.Table, totals: pa.Table) -> pa.Table:
    """Scores of a bucket's documents, each judged without its own words in the model that counted them."""
    ids, texts, wanted = documents(bucket)
    totals = totals.sort_by("part")
    row, single, pair, follows = tokens(texts)
    n = np.bincount(row, minlength=len(texts))
    word, words = corpus_counts(single, totals["word_counts"].to_pylist())
    own_words, own_pairs = own_counts(row, word), np.zeros(len(row), np.int64)
    number, pairs = corpus_counts(pair[follows], totals["pair_counts"].to_pylist())
    own_pairs[follows] = own_counts(row[follows], number)
    sizes, counts = [], []
    for m, name in enumerate(("background", "target")):
        mine = wanted[row] == m
        of_words, of_pairs = words[word, m] - own_words * mine, np.zeros(len(row), np.int64)
        of_pairs[follows] = pairs[number, m]
        before = np.append(0, of_words[:-1])[: len(row)] * follows
        sizes.append(pc.sum(totals[name]).as_py() - n * (wanted == m))
        counts.append((of_words, of_pairs - own_pairs * mine, before))
    known = (counts[0][2] > 0) | (counts[1][2] > 0)
    matched, vocabulary = np.minimum(*sizes)[row], pc.sum(totals["vocabulary"]).as_py()
    background, target = (np.bincount(row, losses(*c, known, size[row], matched, vocabulary), len(texts)) / np.maximum(n, 1) for c, size in zip(counts, sizes))
    return pa.table([ids, *map(pa.array, (n, target, background, background - target))], ["doc_id", "n_words", "target_loss", "background_loss", "score"])


def cross_entropy_difference(docs: DataFrame, wanted: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """doc_id, n_words, target_loss and background_loss (means by word) and score, their difference: higher is nearer to the target.

    The target are documents whose doc_id is in ``wanted``. Ids may be repeated
    in either table; null ids are background. A document's own words are taken
    off the model that counted them, so that none is judged by itself. A text
    without words, null ones too, has losses and score 0. Other columns are
    ignored. bucket_bytes: text that a task works on at once; it does not
    change the result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.lit(False).alias("listed"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // bucket_bytes + 1
    parts = buckets // BUCKETS_EACH + 1
    ids = wanted.where("doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    rows = rows.union(ids.select("doc_id", F.lit(None).cast("string"), F.lit(True)))
    place = F.pmod(F.xxhash64(F.coalesce("doc_id", F.xxhash64("text"))), F.lit(buckets))
    rows = rows.select(place.alias("bucket"), "doc_id", "text", "listed").repartition(buckets, "bucket")

    def count(bucket: pa.Table) -> pa.Table:
        return bucket_counts(bucket, parts)

    totals = rows.groupBy("bucket").applyInArrow(count, COUNTS).repartition(parts, "part").groupBy("part").applyInArrow(part_totals, TOTALS)
    return rows.groupBy("bucket").cogroup(totals.repartition(buckets, "bucket").groupBy("bucket")).applyInArrow(bucket_scores, SCORES)
