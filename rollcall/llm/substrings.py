"""Remove word sequences that repeat earlier text, found by recompression.

Recompression replaces runs of equal symbols and pairs of neighbours by new symbols, round after
round. Which neighbours merge depends on their names alone, so equal passages get equal symbols,
except near their ends. A name is a hash of the words that a symbol stands for: every task gives
equal content the same name without exchanging a dictionary.

Two rounds leave symbols of a few words. In every window, the border with the least name among
those that lie well inside is the same wherever that window occurs. Spark brings together the
windows' shared high-level symbols; the names of the full spans then verify the repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollcall.llm import arrays, repeats

WINDOW_WORDS = 20
#: Words on either side of a border that decide about it and name it.
CONTEXT = 4
_ROUND = (np.uint64(1), np.uint64(2))


def _merges(left: np.ndarray, right: np.ndarray, bit: np.uint64) -> np.ndarray:
    """Whether neighbours become one symbol: equal ones form a run; others a pair, if the bit is 0 on the left and 1 on the right."""
    return (left == right) | ((left & bit == 0) & (right & bit != 0))


class RecompressedWords:
    """Words of a run of texts, with the borders of their symbols after two rounds."""

    def __init__(self, texts: arrays.Texts, window: int = WINDOW_WORDS):
        self.window = window
        words = arrays.split_words(texts)
        self.offsets = words.offsets
        self.hashes = arrays.hash_words(texts, words)
        self.names = arrays.Ranges(self.hashes)

    def _borders(self) -> np.ndarray:
        """For the gap before each word, the name of the border there, or the largest number if the gap is inside a symbol."""
        h, n = self.hashes, len(self.hashes)
        first = np.zeros(n + 1, bool)  # gaps that the first round closes
        first[1:n] = _merges(h[:-1], h[1:], _ROUND[0])
        pair = arrays.mix(h[:-1] * np.uint64(arrays.BASE) + h[1:])
        left, right = h.copy(), h.copy()  # the symbols that end before a gap, and begin after it
        left[1:] = np.where(first[1:n], pair, h[1:])
        right[:-1] = np.where(first[1:n], pair, h[:-1])
        out = np.full(n, np.iinfo(np.uint64).max, np.uint64)
        closed = first[1:n] | _merges(left[:-1], right[1:], _ROUND[1])
        out[1:] = np.where(closed, out[1:], arrays.mix(left[:-1] ^ (right[1:] >> np.uint64(1))))
        return out

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        sizes = np.diff(self.offsets) - self.window + 1
        start = self.offsets[:-1][sizes > 0]
        at = arrays.spans_to_positions(start, start + sizes[sizes > 0])
        if not len(at):
            return at, at, np.zeros(0, np.uint64)
        value, least = self._borders(), np.arange(len(self.hashes), dtype=np.int32)
        width, inner = 1, self.window - 2 * CONTEXT + 1
        while 2 * width <= inner:  # least[i]: where the least border of those from i up to i + width is
            a, b = least[:-width], least[width:]
            least = np.where(value[a] <= value[b], a, b)
            width *= 2
        a, b = least[at + CONTEXT], least[at + CONTEXT + inner - width]
        border = np.where(value[a] <= value[b], a, b).astype(np.int64)
        new = np.ones(len(at), bool)
        new[1:] = border[1:] != border[:-1]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        border = border[first]
        return at[first], at[last], self.names(border - CONTEXT, border + CONTEXT)


def remove_repeated_words(docs: DataFrame, window: int = WINDOW_WORDS, keep_text: bool = True) -> DataFrame:
    """Remove each word covered by a window of words that also starts earlier in the corpus.

    Earlier means a smaller doc_id, or the same document and an earlier start. Windows are judged on
    the texts as given. Returns doc_id, n_words, n_removed, kept_sha256 (of the kept words joined by
    one space) and, with keep_text, those words as text.

    NULL and empty texts have no words. Rows without a doc_id are documents of their own, before all others.
    Rows that repeat a doc_id count as one document; each is returned, and what is found in one goes from
    all where it fits. Other columns are ignored.
    """
    if window < 2 * CONTEXT + 4:
        raise ValueError(f"a window needs {2 * CONTEXT + 4} words at least")

    def finish(table: pa.Table, removed) -> pa.Table:
        n_words, n_removed, digests, kept_texts = [], [], [], []
        for texts in arrays.text_runs(table["text"]):
            words = arrays.split_words(texts)
            gone = removed(texts, words.offsets)
            edges = words.offsets
            n_words.append(np.diff(edges))
            n_removed.append(np.diff(np.concatenate(([0], np.cumsum(gone)))[edges]))
            keep = np.flatnonzero(~gone)
            starts, sizes = words.starts[keep], words.ends[keep] - words.starts[keep] + 1
            data = np.append(texts.data, np.uint8(32))
            joined = data[arrays.spans_to_positions(starts, starts + sizes)]
            stops = np.cumsum(sizes)
            joined[stops - 1] = 32
            bounds = np.concatenate(([0], stops))[np.searchsorted(keep, edges)]
            joined = joined.tobytes()
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                kept = joined[a : max(a, b - 1)]
                digests.append(hashlib.sha256(kept).hexdigest())
                if keep_text:
                    kept_texts.append(kept.decode("utf-8", "replace"))
        empty = [np.zeros(0, np.int64)]
        columns = {"doc_id": table["doc_id"], "n_words": np.concatenate(n_words or empty), "n_removed": np.concatenate(n_removed or empty), "kept_sha256": pa.array(digests, pa.string())}
        return pa.table(columns | ({"kept_text": pa.array(kept_texts, pa.string())} if keep_text else {}))

    windows = repeats.Windows(window, lambda texts: RecompressedWords(texts, window), earlier=True)
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * keep_text
    return repeats.remove_windows(docs, windows, repeats.part_count(docs), finish, schema)
