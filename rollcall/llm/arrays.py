"""NumPy helpers that work on many texts at once, inside Spark tasks.

Texts arrive as Arrow columns. A ``Texts`` value views a run of them as one byte array, so that
splitting, hashing and comparing are array operations instead of Python loops.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MASK = (1 << 64) - 1
#: An odd multiplier and its inverse modulo 2**64, for hashes of ranges by prefix sums.
BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
#: Texts are handled in runs of about this many bytes, which bounds a worker's memory.
RUN_BYTES = 1 << 18


@dataclass
class Texts:
    """Consecutive texts: bytes of text i are ``data[offsets[i]:offsets[i + 1]]``; NULL is empty."""

    data: np.ndarray
    offsets: np.ndarray
    first: int

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_runs(column: pa.Array | pa.ChunkedArray, run_bytes: int = RUN_BYTES) -> Iterator[Texts]:
    """The column's texts in runs of at most ``run_bytes``, or of one text if it is longer."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.large_string())
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_binary())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    begin = 0
    while begin < len(column):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + run_bytes, "right")) - 1)
        yield Texts(data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin], begin)
        begin = end


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit numbers; a bijection."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _grams(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on, as one number; zeros follow the end."""
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    return np.ndarray((len(data) + 1,), "<u8", padded, strides=(1,))


@dataclass
class Words:
    """Words of a run of texts: word k is ``data[starts[k]:ends[k]]``; text i has words ``offsets[i]`` up to ``offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def split_words(texts: Texts) -> Words:
    """Words are maximal runs of anything but space, tab, line feed, vertical tab, form feed and carriage return."""
    data, edges = texts.data, texts.offsets
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(edges), np.int64))
    inside = (data != 32) & ((data < 9) | (data > 13))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:]
    heads = edges[:-1][edges[:-1] < edges[1:]]
    begins[heads] = inside[heads]
    tails = edges[1:][edges[:-1] < edges[1:]] - 1
    stops[tails] = inside[tails]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, edges))


def hash_words(texts: Texts, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    grams = _grams(texts.data)
    length = words.ends - words.starts
    out = length.astype(np.uint64) * np.uint64(BASE)
    at, left, rows = words.starts, length, None
    while len(at):
        keep = np.minimum(left, 8).astype(np.uint64)
        gram = grams[at] & (np.uint64(MASK) >> (np.uint64(64) - np.uint64(8) * keep))
        if rows is None:
            out = mix(out ^ gram)
            rows = np.flatnonzero(left > 8)
            at, left = at[rows] + 8, left[rows] - 8
        else:
            out[rows] = mix(out[rows] ^ gram)
            more = left > 8
            rows, at, left = rows[more], at[more] + 8, left[more] - 8
    return out


class Ranges:
    """Hashes of any ranges of a sequence of 64-bit values, from one pass of prefix sums."""

    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if len(Ranges._powers) < n:
            size = max(n, 2 * len(Ranges._powers))
            Ranges._powers, Ranges._inverse = _power_table(BASE, size), _power_table(BASE_INVERSE, size)
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(values * Ranges._powers[: n - 1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * Ranges._inverse[start] + (end - start).astype(np.uint64))


def _power_table(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, np.uint64)
    table[0] = 1
    return np.multiply.accumulate(table)


def spans_to_positions(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers of the half-open spans, span after span."""
    sizes = ends - starts
    total = int(sizes.sum())
    if not total:
        return np.zeros(0, np.int64)
    return np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes) + np.arange(total)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in at least one half-open span."""
    steps = np.bincount(starts, minlength=size + 1)[: size + 1] - np.bincount(ends, minlength=size + 1)[: size + 1]
    return np.cumsum(steps)[:size] > 0


def forest(n: int, links: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` nodes the smallest one that it is linked to over any number of links."""
    root = np.arange(n)
    for a, b in links:
        while True:
            x, y = root[a], root[b]
            apart = x != y
            if not apart.any():
                break
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root
