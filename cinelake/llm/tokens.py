"""Token ids of many texts, by tokenizers that never join a word to the space behind it.

Such a tokenizer encodes what lies between two word starts on its own. So texts
are cut there, and only distinct pieces that a process has not seen yet meet
the tokenizer.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cinelake.functions.text import WS

END_ID = 2
#: Pieces and ids that a process keeps between texts, about 40 bytes for each piece.
CACHED_PIECES, CACHED_IDS = 1_500_000, 8_000_000
#: Words that are encoded as one text.
JOINED = 64
#: A space next to other white space may share a token with it.
_UNCLEAR = f"{WS} | {WS}"
_WORD_END = re.compile(r"(?<=\S)(?= )")


class Pieces(NamedTuple):
    """texts: distinct pieces; codes: each text's pieces in order, by place in ``texts``; counts: how many each text has."""

    texts: list[str]
    codes: np.ndarray
    counts: np.ndarray


def cut(texts: pa.Array, whole: Sequence[str] = ()) -> Pieces:
    """Cut texts before each space that follows a word; those that hold one of ``whole`` stay as they are."""
    odd = pc.match_substring_regex(texts, _UNCLEAR)
    kept = pa.array(np.zeros(len(texts), bool))
    for special in whole:
        kept = pc.or_(kept, pc.match_substring(texts, special))
    odd = np.asarray(pc.or_(odd, kept))
    words = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
    counts = np.zeros(len(texts), np.int64)
    counts[~odd] = np.asarray(pc.list_value_length(words))
    words = words.flatten().dictionary_encode()
    # A text's first word has no space in front of it, the others have.
    codes = words.indices.to_numpy().astype(np.int64)
    codes[(np.cumsum(counts[~odd]) - counts[~odd])] += len(words.dictionary)
    seen = np.zeros(2 * len(words.dictionary), bool)
    seen[codes] = True
    codes = (np.cumsum(seen) - 1)[codes]
    strings = words.dictionary.to_numpy(zero_copy_only=False).tolist()
    distinct = [" " + strings[i] for i in np.flatnonzero(seen[: len(strings)]).tolist()]
    distinct += [strings[i] for i in np.flatnonzero(seen[len(strings) :]).tolist()]
    if not odd.any():
        return Pieces(distinct, codes, counts)
    numbers: dict[str, int] = {}
    others = []
    for i in np.flatnonzero(odd).tolist():
        text = texts[i].as_py()
        parts = [text] if kept[i].as_py() else _WORD_END.split(text)
        counts[i] = len(parts)
        others += [numbers.setdefault(x, len(numbers)) for x in parts]
    ordered = np.empty(counts.sum(), np.int64)
    is_odd = np.repeat(odd, counts)
    ordered[~is_odd] = codes
    ordered[is_odd] = np.array(others, np.int64) + len(distinct)
    return Pieces(distinct + list(numbers), ordered, counts)


class PieceIds:
    """Ids of pieces. What ``encode`` (texts to lists of ids) gave is kept under 128 bits of the piece's hash.

    lengths: how many bytes each id stands for.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], lengths: np.ndarray):
        self.encode, self.lengths = encode, lengths
        self._clear()

    def _clear(self) -> None:
        self.keys, self.checks = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def __call__(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """starts, sizes and ids: piece i has the ids from starts[i] on, sizes[i] in number."""
        if len(self.keys) > CACHED_PIECES or len(self.ids) > CACHED_IDS:
            self._clear()
        digest = xxhash.xxh3_128_digest
        key, check = np.frombuffer(b"".join([digest(x) for x in pieces]), "<u8").reshape(-1, 2).T
        at = np.searchsorted(self.keys, key)
        there = at < len(self.keys)
        there[there] = self.keys[at[there]] == key[there]
        known = there.copy()
        known[there] = self.checks[at[there]] == check[there]
        starts, sizes = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        starts[known], sizes[known] = self.starts[at[known]], self.sizes[at[known]]
        new = np.flatnonzero(~known)
        if len(new):
            joined = np.array([pieces[i][:1] == " " and not pieces[i][-1].isspace() and "\u2581" not in pieces[i] for i in new.tolist()])
            new = np.append(new[joined], new[~joined])
            ids, sizes[new] = self._learn([pieces[i] for i in new.tolist()], int(joined.sum()))
            starts[new] = len(self.ids) + np.cumsum(sizes[new]) - sizes[new]
            self.ids = np.append(self.ids, ids)
            kept = new[~there[new]]
            columns = [np.append(a, b[kept]) for a, b in ((self.keys, key), (self.checks, check), (self.starts, starts), (self.sizes, sizes))]
            order = np.argsort(columns[0], kind="stable")
            self.keys, self.checks, self.starts, self.sizes = (x[order] for x in columns)
        return starts, sizes, self.ids

    def _learn(self, pieces: list[str], words: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces, and how many each has. The first ``words`` pieces start with a space and end otherwise,
        so they can be encoded as one text; bytes tell where each one's ids end."""
        texts = ["".join(pieces[i : min(words, i + JOINED)]) for i in range(0, words, JOINED)]
        found = self.encode(texts + pieces[words:])
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())
        ends = np.cumsum(self.lengths[ids[: sizes[: len(texts)].sum()]])
        last = np.searchsorted(ends, np.cumsum([len(x.encode()) for x in pieces[:words]]))
        return ids, np.append(np.diff(last, prepend=-1), sizes[len(texts) :])


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places starts[i], starts[i] + 1, ... of each run, ``sizes[i]`` in number, one run after the other."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


class Encoder:
    """Ids as ``tokenizer.encode(text, add_special_tokens=False)`` gives them, by a byte-level tokenizer."""

    def __init__(self, path: str):
        tokenizer = byte_level(path)
        self.special = [x.content for x in tokenizer.get_added_tokens_decoder().values()]
        lengths = np.array([len(x) for x in byte_level_tokens(tokenizer)])
        self.piece_ids = PieceIds(lambda texts: [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], lengths)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, with END_ID behind each text's, and where each text's ids end. A null text counts as empty."""
        pieces = cut(texts.fill_null(""), self.special)
        starts, sizes, ids = self.piece_ids(pieces.texts)
        text_ends = np.cumsum(pieces.counts)
        # One more piece, the end of a text.
        starts, sizes, ids = np.append(starts, len(ids)), np.append(sizes, 1), np.append(ids, np.uint32(END_ID))
        codes = np.insert(pieces.codes, text_ends, len(pieces.texts))
        ends = np.cumsum(sizes[codes])[text_ends + np.arange(len(text_ends))]
        return ids[gather(starts[codes], sizes[codes])], ends


def byte_level(path: str):
    """The tokenizer in a file of the tokenizers library."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark has a task on every core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def byte_level_tokens(tokenizer) -> list[bytes]:
    """The bytes that each id of a byte-level tokenizer stands for.

    Its vocabulary writes a byte that prints as the character of that number, and the others, in order, as those from 256 on.
    """
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    of = {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}
    tokens = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
    return [bytes(of[c] for c in x) if all(c in of for c in x) else x.encode() for x in tokens]


@functools.cache
def encoder(path: str) -> Encoder:
    """One for each process, as tasks follow each other in it."""
    return Encoder(path)
