"""How the tokens of two tokenizers line up in a corpus, and which ids translate each other.

Wherever a token of either tokenizer ends at the same byte, the text is cut;
the tokens between two cuts are a group. The last tokens of a group are linked.
How often a pair of ids is linked in the corpus tells which translation of an
id is usual.

Most groups hold one token of each side with equal bytes. For these, a map made
beforehand leads from the first tokenizer's id to the other's, and a vector as
long as the vocabulary counts them. Only other links are counted by a shuffle
of pairs, in which each slice of the corpus names a pair once.

Both tokenizers cut a text in front of each space behind a word, so a word is
aligned once in a slice, however often it occurs.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.tables import saved
from cinelake.llm.tokens import PieceIds, byte_level, byte_level_tokens, cut, gather
from cinelake.llm.words import slices
from cinelake.session import ship_package

SLICE_BYTES = 4 << 20
#: A pair of ids as one number: the first tokenizer's id in the upper half.
_HALF = 32
#: A row for each slice. documents: ids and digests; codes, links: see ``_Slice``; regular: links by identity for each id; pairs, times: the other links.
SLICES = """slice long, doc_ids array<long>, sums array<binary>, digests array<string>, codes binary, links binary,
    regular binary, pairs array<long>, times array<long>"""
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


class Side(NamedTuple):
    """A tokenizer: ids of pieces, and the bytes that each id stands for, one after the other."""

    ids: PieceIds
    text: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def _side(encode, tokens: list[bytes]) -> Side:
    lengths = np.array([len(x) for x in tokens], np.int64)
    return Side(PieceIds(encode, lengths), np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(lengths) - lengths, lengths)


class Aligner:
    """Both tokenizers. same: for each id of the first, the id of the second with equal bytes, or -1."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece

        first = byte_level(byte_file)
        first.encode_special_tokens = True  # their strings in a text are ordinary text
        second = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        names = [second.id_to_piece(i) for i in range(second.get_piece_size())]
        if any("▁" in x.lstrip("▁") for x in names):
            raise ValueError(f"{piece_file} has pieces that reach from one word into the next")
        space = [second.piece_to_id("▁")]
        # The model puts a space in front of a text; alone it gives none.
        pieces = lambda texts: [space if x == " " else y for x, y in zip(texts, second.encode([x[1:] for x in texts], num_threads=1))]
        a = byte_level_tokens(first)
        b = [bytes([int(x[3:5], 16)]) if second.is_byte(i) else x.replace("▁", " ").encode() for i, x in enumerate(names)]
        self.a = _side(lambda texts: [x.ids for x in first.encode_batch_fast(texts, add_special_tokens=False)], a)
        self.b = _side(pieces, b)
        ids = {token: i for i, token in reversed(list(enumerate(b))) if not (second.is_control(i) or second.is_unknown(i))}
        self.same = np.array([ids.get(token, -1) for token in a], np.int64)
        self.digits = np.array([list(str(i).ljust(10).encode()) for i in range(max(len(a), len(b)))], np.uint8)
        self.widths = np.array([len(str(i)) for i in range(len(self.digits))])


@functools.cache
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One for each process."""
    return Aligner(byte_file, piece_file)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive values, ``counts[i]`` at a time."""
    total = np.append(0, np.cumsum(values))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _tokens(side: Side, pieces: list[str], text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all pieces, how many each has, and whether their bytes are the piece's own. sizes: bytes of each piece."""
    starts, counts, known = side.ids(pieces)
    ids = known[gather(starts, counts)].astype(np.int64)
    fits = _sums(side.lengths[ids], counts) == sizes
    own = ids[np.repeat(fits, counts)]
    same = side.text[gather(side.starts[own], side.lengths[own])] == text[np.repeat(fits, sizes)]
    fits[fits] = _sums(~same, sizes[fits]) == 0
    return ids, counts, fits


class Aligned(NamedTuple):
    """Distinct pieces. fits: whether their tokens spell them; n_a, n_b, n_groups: by piece; first, second: the ids linked
    at the end of each group; single: whether that group is one token of each side; groups: each piece's groups as text."""

    fits: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    first: np.ndarray
    second: np.ndarray
    single: np.ndarray
    groups: list[bytes]


def align(tools: Aligner, pieces: list[str]) -> Aligned:
    encoded = [x.encode() for x in pieces]
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    text = np.frombuffer(b"".join(encoded), np.uint8)
    a, n_a, fits_a = _tokens(tools.a, pieces, text, sizes)
    b, n_b, fits_b = _tokens(tools.b, pieces, text, sizes)
    fits = fits_a & fits_b
    a, b = a[np.repeat(fits, n_a)], b[np.repeat(fits, n_b)]
    n_a, n_b = n_a * fits, n_b * fits
    # What is left of both sides spells the same bytes, so ends can be compared over all pieces at once.
    ends_a, ends_b = np.cumsum(tools.a.lengths[a]), np.cumsum(tools.b.lengths[b])
    at = np.searchsorted(ends_b, ends_a)
    last_a = np.flatnonzero(ends_b[at] == ends_a)
    last_b = at[last_a]
    in_a, in_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    n_groups = np.diff(np.searchsorted(last_a, np.append(0, np.cumsum(n_a))))
    # Groups as text: ids of a group's first side, then of its second.
    group_a, group_b = np.repeat(np.arange(len(in_a)), in_a), np.repeat(np.arange(len(in_b)), in_b)
    ids, marks = np.empty(len(a) + len(b), np.int64), np.full(len(a) + len(b), ord(","), np.uint8)
    place_a, place_b = np.arange(len(a)) + (last_b - in_b + 1)[group_a], np.arange(len(b)) + (last_a + 1)[group_b]
    ids[place_a], ids[place_b] = a, b
    marks[place_a[last_a]], marks[place_b[last_b]] = ord("|"), ord(";")
    widths = tools.widths[ids]
    digits = tools.digits[ids]
    digits[np.arange(len(ids)), widths] = marks
    spelled = digits[np.arange(digits.shape[1]) <= widths[:, None]].tobytes()
    ends = np.cumsum(_sums(widths + 1, n_a + n_b)).tolist()
    return Aligned(fits, n_a, n_b, n_groups, a[last_a], b[last_b], (in_a == 1) & (in_b == 1), [spelled[i:j] for i, j in zip([0, *ends], ends)])


def _packed(*arrays: np.ndarray) -> bytes:
    """Arrays of 32-bit numbers."""
    sizes = np.array([len(arrays), *map(len, arrays)], np.int32)
    return zstandard.compress(b"".join(x.astype(np.int32).tobytes() for x in (sizes, *arrays)), 1)


def _unpacked(packed: bytes) -> list[np.ndarray]:
    data = np.frombuffer(zstandard.decompress(packed), np.int32)
    return np.split(data[data[0] + 1 :], np.cumsum(data[1 : data[0]]))


def _listed(values: pa.Array) -> pa.Array:
    """A column of one row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _slice(tools: Aligner, number: int, doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """One row of SLICES."""
    filled = np.asarray(pc.greater(pc.fill_null(pc.binary_length(texts), 0), 0))
    pieces = cut(pc.binary_join_element_wise(" ", texts.fill_null(""), ""))
    found = align(tools, pieces.texts)
    usable = filled & (_sums(~found.fits[pieces.codes], pieces.counts) == 0)
    codes, counts = pieces.codes[np.repeat(usable, pieces.counts)], pieces.counts * usable
    ends = np.cumsum(counts).tolist()
    spelled, places = found.groups, codes.tolist()
    digests = [
        hashlib.sha256(b"".join([spelled[c] for c in places[i:j]])[:-1]).hexdigest() if j > i else "" for i, j in zip([0, *ends], ends)
    ]
    sums = [_sums(x[codes], counts) for x in (found.n_a, found.n_b, found.n_groups)]
    # Links by identity are named by the first side's id, others by their place among the slice's pairs.
    times = np.repeat(np.bincount(codes, minlength=len(pieces.texts)), found.n_groups)
    regular = found.single & (tools.same[found.first] == found.second)
    vector = np.bincount(found.first[regular], times[regular], len(tools.same)).astype(np.int64)
    pairs, place = np.unique((found.first << _HALF | found.second)[~regular], return_inverse=True)
    links = found.first.copy()
    links[~regular] = place + len(tools.same)
    columns = {
        "slice": pa.array([number]),
        "doc_ids": _listed(doc_ids),
        "sums": _listed(pa.array([x.tobytes() for x in sums], pa.binary())),
        "digests": _listed(pa.array(digests, pa.string())),
        "codes": pa.array([_packed(codes, counts)], pa.binary()),
        "links": pa.array([_packed(links, found.n_groups)], pa.binary()),
        "regular": pa.array([zstandard.compress(vector.tobytes(), 1)], pa.binary()),
        "pairs": _listed(pa.array(pairs)),
        "times": _listed(pa.array(np.bincount(place, times[~regular], len(pairs)).astype(np.int64))),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How both tokenizers' tokens line up in each document.

    byte_file: a byte-level tokenizer of the tokenizers library, which encodes
    a space and the text; piece_file: a sentencepiece model, which puts that
    space there itself. Both paths are the same on every executor. Returns
    doc_id; n_a and n_b (tokens), n_groups, n_links; n_best (links whose pair is
    the most frequent one of its second id in the corpus, ties included);
    count_sum (the pairs' frequencies, summed over links); and groups_sha256, of
    the groups written as ``a1,a2|b1;a3|b2,b3``. A document whose text is null
    or empty, or not spelled by the tokens of both sides, has zeros and an empty
    digest, and counts for no pair. Rows that share a doc_id, or lack one, are
    documents of their own; other columns are ignored. A task holds a slice of
    4 MB, or one longer text, with about ten times its size.
    """
    ship_package(docs.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools, number = aligner(byte_file, piece_file), TaskContext.get().partitionId() << 32
        for batch in batches:
            for i, j in slices(batch["text"], SLICE_BYTES):
                yield _slice(tools, number, batch["doc_id"].slice(i, j - i), batch["text"].slice(i, j - i))
                number += 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner(byte_file, piece_file)
        total = np.zeros(len(tools.same), np.int64)
        for batch in batches:
            for row in batch["regular"]:
                total += np.frombuffer(zstandard.decompress(row.as_buffer()), np.int64)
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids << _HALF | tools.same[ids]), pa.array(total[ids])], ["pair", "n"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    parts = saved(rows.mapInArrow(scan, SLICES), "aligned-slices")
    regular = parts.select("regular").mapInArrow(add_up, "pair long, n long").withColumn("regular", F.lit(True))
    others = parts.select(F.explode(F.arrays_zip("pairs", "times")).alias("x")).select("x.pairs", "x.times", F.lit(False))
    pairs = regular.union(others).groupBy("pair").agg(F.sum("n").alias("n"), F.max("regular").alias("regular"))
    pairs = saved(pairs.withColumn("second", F.col("pair").bitwiseAND(F.lit((1 << _HALF) - 1))), "linked-pairs")
    most = pairs.groupBy("second").agg(F.max("n").alias("most"))  # a row for each id
    rated = saved(pairs.join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best"), "regular"), "rated-pairs")

    known = rated.where("regular").select("pair", "n", "best").toArrow()  # a row for each id of the first side at most
    ids = known["pair"].to_numpy() >> _HALF
    by_id = np.zeros((2, int(ids.max(initial=-1)) + 1), np.int64)
    by_id[:, ids] = known["n"].to_numpy(), known["best"].to_numpy()
    shared = docs.sparkSession.sparkContext.broadcast(by_id)

    asked = parts.select("slice", F.posexplode("pairs").alias("place", "pair"))
    answers = asked.join(rated.select("pair", "n", "best"), "pair").groupBy("slice")
    answers = answers.agg(F.sort_array(F.collect_list(F.struct("place", "n", "best"))).alias("rated"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, by_id = len(aligner(byte_file, piece_file).same), shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                links, n_groups = _unpacked(batch["links"][i].as_buffer())
                codes, counts = _unpacked(batch["codes"][i].as_buffer())
                own = batch["rated"][i].values
                totals = []
                for row, name in zip(by_id, ("n", "best")):
                    values = np.zeros(first + (len(own) if own is not None else 0), np.int64)
                    values[: len(row)] = row
                    if own is not None:
                        values[first:] = own.field(name).to_numpy(zero_copy_only=False)
                    totals.append(_sums(_sums(values[links], n_groups)[codes], counts))
                n_a, n_b, groups = (np.frombuffer(x.as_buffer(), np.int64) for x in batch["sums"][i].values)
                columns = [batch["doc_ids"][i].values, n_a, n_b, groups, groups, totals[1], totals[0], batch["digests"][i].values]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], [x.split()[0] for x in RESULT.split(", ")])

    joined = parts.select("slice", "doc_ids", "sums", "digests", "codes", "links").join(answers, "slice", "left")
    return joined.drop("slice").mapInArrow(finish, RESULT)
