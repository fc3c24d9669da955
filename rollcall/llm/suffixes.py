"""Remove byte strings that occur elsewhere in the corpus."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollcall.llm import arrays, repeats

WINDOW_BYTES = 400


class SampledSuffixes:
    """Bytes of a run of texts, with the suffixes that stand for the windows that begin shortly before them.

    A window belongs to the first suffix from its start on that begins with a rare gram, within
    ``reach`` bytes; if there is none, to the first with a common gram; else to its own start.
    """

    GRAM = 8
    RARE, COMMON = np.uint64(63), np.uint64(7)

    def __init__(self, texts: arrays.Texts, window: int = WINDOW_BYTES):
        self.window, self.reach = window, window * 5 // 8
        self.offsets = texts.offsets
        self.grams = arrays.mix(arrays._grams(texts.data)[: max(0, len(texts.data) - self.GRAM + 1)])
        self.ranges = arrays.Ranges(self.grams)

    def names(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self.ranges(start, end - self.GRAM + 1)

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        begin, end = self.offsets[:-1], self.offsets[1:] - self.window
        begin, end = begin[end >= begin], end[end >= begin]  # the first and last window of each text that has one
        none = np.zeros(0, np.int64)
        if not len(begin):
            return none, none, np.zeros(0, np.uint64)
        # The windows of a rare suffix begin after the one before it, and at most reach - 1 bytes before it.
        rare = np.flatnonzero(self.grams & self.RARE == 0)
        text = np.searchsorted(begin, rare, "right") - 1
        rare, text = rare[text >= 0], text[text >= 0]
        before = np.concatenate(([-1], rare[:-1]))
        first = np.maximum(np.maximum(before + 1, rare - self.reach + 1), begin[text])
        last = np.minimum(rare, end[text])
        has = first <= last
        first, last, suffix = first[has], last[has], rare[has]
        # Windows left over lie between those.
        taken_to = np.concatenate((last + 1, begin))
        stop = np.concatenate((first, end + 1))
        taken_to.sort()
        stop.sort()
        left = arrays.spans_to_positions(taken_to, stop)
        if len(left):
            common = np.append(np.flatnonzero(self.grams & self.COMMON == 0), np.iinfo(np.int64).max)
            own = common[np.searchsorted(common, left)]
            own = np.where(own - left < self.reach, own, left)
            new = np.ones(len(left), bool)
            new[1:] = (own[1:] != own[:-1]) | (left[1:] != left[:-1] + 1)
            heads = np.flatnonzero(new)
            first = np.concatenate((first, left[heads]))
            last = np.concatenate((last, left[np.append(heads[1:], len(left)) - 1]))
            suffix = np.concatenate((suffix, own[heads]))
        return first, last, self.names(suffix, suffix + self.window - self.reach)


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW_BYTES, keep_text: bool = True) -> DataFrame:
    """Remove each byte covered by a string of ``window`` bytes that also starts anywhere else.

    Texts are taken as UTF-8; strings never cross documents, may overlap, and are judged on the
    texts as given. Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256
    (of the remaining bytes) and, with keep_text, those bytes as binary.

    NULL and empty texts have no bytes. Rows without a doc_id are documents of their own.
    Rows that repeat a doc_id count as one document; each is returned, and what is found in one goes from
    all where it fits. Other columns are ignored.
    """
    if window < 64:
        raise ValueError("a window needs 64 bytes at least")

    def finish(table: pa.Table, removed) -> pa.Table:
        counts, digests, kept_bytes = [np.zeros((3, 0), np.int64)], [], []
        for texts in arrays.text_runs(table["text"]):
            edges = texts.offsets
            gone = removed(texts, edges)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            heads = edges[:-1][edges[:-1] < edges[1:]]
            begins[heads] = gone[heads]
            total = lambda x, edges=edges: np.diff(np.concatenate(([0], np.cumsum(x)))[edges])
            counts.append(np.stack((np.diff(edges), total(gone), total(begins))))
            joined = texts.data[~gone].tobytes()
            bounds = np.concatenate(([0], np.cumsum(~gone)))[edges].tolist()
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                digests.append(hashlib.sha256(joined[a:b]).hexdigest())
                if keep_text:
                    kept_bytes.append(joined[a:b])
        n_bytes, n_removed, n_spans = np.concatenate(counts, axis=1)
        columns = {"doc_id": table["doc_id"], "n_bytes": n_bytes, "n_removed": n_removed, "n_spans": n_spans, "kept_sha256": pa.array(digests, pa.string())}
        return pa.table(columns | ({"kept": pa.array(kept_bytes, pa.binary())} if keep_text else {}))

    windows = repeats.Windows(window, lambda texts: SampledSuffixes(texts, window), earlier=False)
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_text
    return repeats.remove_windows(docs, windows, repeats.part_count(docs), finish, schema)
