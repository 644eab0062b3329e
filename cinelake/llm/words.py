"""Words of many texts at once: places and 64-bit hashes, computed with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
#: Words hashed at once, which bounds the memory that long texts take.
WORDS_AT_ONCE = 1 << 16
_BASE = 0x9E3779B97F4A7C15

BYTES = np.arange(256)
SPACES = (BYTES == 32) | ((BYTES >= 9) & (BYTES <= 13))
#: All ASCII bytes but letters and digits; bytes of longer UTF-8 characters are letters here.
PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)

_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """start and end: bytes in ``text``; row: the text's number; hash: of the word's bytes."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64; ``n`` of them at least."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = 1 << max(16, int(n - 1).bit_length())
        have = np.full(size, base, np.uint64)
        have[0] = 1
        have = _powers[base] = np.cumprod(have, dtype=np.uint64)
    return have[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def inverse(base: int) -> int:
    return pow(base, -1, 1 << 64)


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``most`` bytes of text, or one longer text."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(column), 0), np.int64))
    at = 0
    while at < len(column):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
        yield at, to
        at = to


def find_words(texts: pa.Array, breaks: np.ndarray = SPACES, fold: np.ndarray | None = None) -> Words:
    """All words of the texts, in order. breaks: by byte, whether it ends a word; fold: what stands for each byte."""
    texts = texts.fill_null("" if pa.types.is_string(texts.type) or pa.types.is_large_string(texts.type) else b"")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    text = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if data else np.zeros(0, np.uint8)
    return split_words(text, bounds - bounds[0], breaks, fold)


def split_words(text: np.ndarray, bounds: np.ndarray, breaks: np.ndarray = SPACES, fold: np.ndarray | None = None) -> Words:
    """As find_words, of texts that lie one after the other; text i is at bounds[i] to bounds[i + 1]."""
    if not len(text):
        none = np.zeros(0, np.int64)
        return Words(text, none, none, none, none.astype(np.uint64))
    if fold is not None:
        text = fold[text]
    inside = ~breaks[text]
    first = np.zeros(len(text) + 1, bool)
    first[bounds] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | first[1:-1]
    closes[:-1] &= ~inside[1:] | first[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    if not len(start):
        return Words(text, start, end, start, start.astype(np.uint64))
    sums = np.empty(len(start), np.uint64)
    for i in range(0, len(start), WORDS_AT_ONCE):
        part = slice(i, i + WORDS_AT_ONCE)
        low, high = start[part][0], end[part][-1]
        at = start[part] - low
        terms = (text[low:high].astype(np.uint64) + np.uint64(1)) * powers(_BASE, high - low)
        terms[~inside[low:high]] = 0
        sums[part] = np.add.reduceat(terms, at) * powers(inverse(_BASE), high - low)[at]
    return Words(text, start, end, np.searchsorted(bounds, start, "right") - 1, mixed(sums))


def runs_hash(words: np.ndarray, n: int, base: int) -> np.ndarray:
    """A hash of each ``n`` consecutive word hashes; fewer words: none."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(base, len(words)), out=sums[1:])
    return mixed((sums[n:] - sums[:-n]) * powers(inverse(base), len(words))[: len(words) - n + 1])
