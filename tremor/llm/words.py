"""Words of Arrow text columns as NumPy arrays.

A batch of texts is taken as one byte array. Words are runs of member bytes; their
hashes come from running sums over the whole array, so no Python code runs per word.
Batches are cut into slices of whole texts to bound the memory of the arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SPACES = (0x20, *range(0x09, 0x0E))
#: Bytes of words between ASCII white space.
PLAIN = np.ones(256, bool)
PLAIN[list(SPACES)] = False
#: Digits, letters and every byte of a character beyond ASCII.
ALNUM = np.zeros(256, bool)
ALNUM[0x30:0x3A] = ALNUM[0x41:0x5B] = ALNUM[0x61:0x7B] = ALNUM[0x80:] = True
SAME = np.arange(256, dtype=np.uint8)
#: A-Z as a-z, every other byte as it is.
LOWER = SAME.copy()
LOWER[0x41:0x5B] += 32

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(2, np.uint64)
_inverses = np.ones(2, np.uint64)


class Texts(NamedTuple):
    """Whole texts ``first`` to ``last`` (exclusive) of a batch; ``at`` are the byte
    offsets of each text and of the end."""

    first: int
    last: int
    data: np.ndarray
    at: np.ndarray


class Words(NamedTuple):
    """Start, end and hash of each word; ``at``: each text's first word, and the end."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    at: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """Consecutive slices of at most ``limit`` bytes, or of one longer text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    at = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    whole = column.buffers()[2]
    data = np.frombuffer(whole, np.uint8) if whole is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield Texts(first, last, data[at[first]:at[last]], at[first:last + 1] - at[first])
        first = last


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base modulo 2^64, and their inverses."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        step = np.full(size, _BASE, np.uint64)
        back = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
        step[0] = back[0] = 1
        _powers, _inverses = np.multiply.accumulate(step), np.multiply.accumulate(back)
    return _powers, _inverses


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of data[start:end] for arrays of ranges."""
    power, inverse = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:len(data)], out=total[1:])
    return mix((total[end] - total[start]) * inverse[start])


def words(texts: Texts, member: np.ndarray = PLAIN, fold: np.ndarray = SAME) -> Words:
    """Maximal runs of ``member`` bytes inside each text, hashed after ``fold``."""
    inside = np.zeros(len(texts.data) + 2, bool)
    inside[1:-1] = member[texts.data]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edges = texts.at[1:-1]
    edges = edges[(edges > 0) & (edges < len(texts.data))]
    begins[edges] = inside[1:-1][edges]
    ends[edges - 1] = inside[1:-1][edges - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(start, end, hashes(fold[texts.data], start, end), np.searchsorted(start, texts.at))


def per_text(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of ``values`` over each text, empty ones included."""
    total = np.zeros(len(values) + 1, np.float64)
    np.cumsum(values, out=total[1:])
    return total[at[1:]] - total[at[:-1]]


def structure(texts: Texts, found: Words) -> np.ndarray:
    """Statistics of each text: log length, word length, shares of capitals, digits,
    ASCII marks and exclamation marks among bytes, shares of repeated, distinct and
    bare-mark words."""
    data, n = texts.data, np.diff(found.at)
    size, count = np.maximum(np.diff(texts.at), 1), np.maximum(n, 1)
    share = lambda mask: per_text(mask, texts.at) / size
    text_of = np.repeat(np.arange(len(n)), n)
    again = np.zeros(len(found.hash), bool)
    again[1:] = (found.hash[1:] == found.hash[:-1]) & (text_of[1:] == text_of[:-1])
    pairs = np.sort((text_of.astype(np.uint64) << np.uint64(43)) | (found.hash >> np.uint64(21)))
    new = np.ones(len(pairs), bool)
    new[1:] = pairs[1:] != pairs[:-1]
    marks = (data < 0x80) & ~ALNUM[data] & PLAIN[data]
    bare = (found.end - found.start == 1) & marks[found.start]
    return np.column_stack([
        np.log1p(np.diff(texts.at)), per_text(found.end - found.start, found.at) / count,
        share((data >= 0x41) & (data <= 0x5A)), share((data >= 0x30) & (data <= 0x39)),
        share(marks), share(data == 0x21), per_text(again, found.at) / count,
        np.bincount((pairs[new] >> np.uint64(43)).astype(np.int64), minlength=len(n)) / count,
        per_text(bare, found.at) / count])
