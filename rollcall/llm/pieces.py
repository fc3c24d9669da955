"""Encode texts to the pieces of a SentencePiece BPE model, and decode them.

A word's pieces are found by a forward pass over its characters. For each prefix it keeps the one last
piece that the model would give that prefix: a piece that fits the text's end and, next to the last piece
of the prefix before it, would not have been merged otherwise. Since that depends on the prefix alone,
the distinct words of many texts are sorted and walked like a trie, depth first: each word goes on from
the states of the prefix that it shares with the word before.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollcall.llm import arrays

MARK = "▁"
#: Characters whose words are encoded together, which bounds a worker's memory.
RUN_CHARS = 1 << 24


@dataclass
class PieceModel:
    """Pieces of a model with their ids and ranks (lower merges first), the ids of single bytes, and what each id decodes to.

    lengths has, by their last three characters, the lengths that pieces may have, longest first.
    """

    ids: dict[str, int]
    ranks: dict[str, float]
    bytes_: list[int]
    decoded: list[bytes]
    lengths: dict[str, tuple[int, ...]]
    fits: dict[str, dict[str, bool]] = field(default_factory=dict, repr=False)
    flat: tuple[np.ndarray, np.ndarray] | None = field(default=None, repr=False)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a model file that this machine can open. Tasks get the vocabulary, not the file."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids, ranks, bytes_, decoded = {}, {}, [0] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                value = int(piece[3:5], 16)
                bytes_[value] = i
                decoded.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                decoded.append(b"")
            else:
                ids[piece], ranks[piece] = i, -model.get_score(i)
                decoded.append(piece.replace(MARK, " ").encode())
        lengths: dict[str, set[int]] = {}
        for piece in ids:
            lengths.setdefault(piece[-3:], set()).add(len(piece))
        return cls(ids, ranks, bytes_, decoded, {end: (*sorted(found - {1, 2}, reverse=True), 2, 1) for end, found in lengths.items()})

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text, by merging the neighbours of lowest rank, leftmost first."""
        parts, ranks = list(text), self.ranks
        while len(parts) > 1:
            rank, i = min((ranks.get(parts[i] + parts[i + 1], float("inf")), i) for i in range(len(parts) - 1))
            if rank == float("inf"):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fit(self, left: str, right: str) -> bool:
        """Whether the model keeps these two pieces when they are neighbours, or the right one if it stands alone."""
        known = self.fits[left][right] = self.merged(left + right) == ([left, right] if left else [right])
        return known

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Ids of each word. Words come sorted, so that neighbours share their prefixes."""
        ids, fits, lengths = self.ids, self.fits, self.lengths
        before, last, kept = "", [""], [fits.setdefault("", {})]  # last[i]: the last piece of the first i characters; kept[i]: what fits it
        out = []
        for word in words:
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1 :], kept[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for size in lengths.get(word[end - 3 : end], (2, 1)) if end > 2 else (2, 1)[2 - end :]:
                    if size > end:
                        continue
                    start = end - size
                    piece = word[start:end]
                    if piece in ids or size == 1:
                        known = kept[start].get(piece)
                        if self.fit(last[start], piece) if known is None else known:
                            last.append(piece)
                            kept.append(fits[piece] if piece in fits else fits.setdefault(piece, {}))
                            break
            before, end, found = word, len(word), []
            while end:
                piece = last[end]
                end -= len(piece)
                known = ids.get(piece)
                if known is not None:
                    found.append(known)
                else:
                    found.extend(self.bytes_[b] for b in reversed(piece.encode()))
            out.append(found[::-1])
        return out

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of some ids, in UTF-8, without the space that encoding puts first."""
        if self.flat is None:
            self.flat = np.frombuffer(b"".join(self.decoded), np.uint8), np.concatenate(([0], np.cumsum([len(x) for x in self.decoded])))
        data, edges = self.flat
        text = data[arrays.spans_to_positions(edges[ids], edges[ids + 1])].tobytes()
        return text[1:] if text[:1] == b" " else text


#: Parts of a text that no piece crosses: line feeds, and marks with what follows them.
_UNITS = re.compile(f"\n|{MARK}+[^{MARK}\n]*|[^{MARK}\n]+")


def encode_texts(model: PieceModel, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one after another, and where each text's begin."""
    place: dict[str, int] = {}
    number = place.setdefault
    words = [np.array([number(unit, len(place)) for unit in _UNITS.findall(MARK + text.replace(" ", MARK))] if text else [], np.int32) for text in texts]
    distinct = sorted(place)
    order = np.empty(len(place), np.int32)
    order[np.fromiter(map(place.__getitem__, distinct), np.int64, len(distinct))] = np.arange(len(distinct))
    encoded = model.encode_words(distinct)
    edges = np.concatenate(([0], np.cumsum([len(x) for x in encoded], dtype=np.int64)))
    flat = np.fromiter((i for x in encoded for i in x), np.int32, edges[-1])
    ids, bounds = [np.zeros(0, np.int32)], [0]
    for found in words:
        at = order[found]
        ids.append(flat[arrays.spans_to_positions(edges[at], edges[at + 1])])
        bounds.append(bounds[-1] + len(ids[-1]))
    return np.concatenate(ids), np.array(bounds)


def _runs(column: pa.Array) -> Iterator[tuple[int, list[str]]]:
    first, held, chars = 0, [], 0
    for i, text in enumerate(column):
        held.append(text.as_py() or "")
        chars += len(held[-1])
        if chars >= RUN_CHARS or i == len(column) - 1:
            yield first, held
            first, held, chars = i + 1, [], 0


def encode(docs: DataFrame, model: PieceModel, *keep: str) -> DataFrame:
    """Encode and decode each text: doc_id, the columns ``keep``, n_pieces, pieces (array of ids), round_trip.

    The ids are those of the model's own library. round_trip tells whether decoding them gives the
    text back. A NULL or empty text has no pieces. Repeated rows are all returned; other columns are
    ignored.
    """
    kept = ["doc_id", *keep]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _runs(batch["text"]):
                ids, bounds = encode_texts(model, texts)
                same = [model.decode(ids[a:b]) == text.encode() for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True)]
                pieces = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays([*(batch[c].slice(first, len(texts)) for c in kept), pa.array(np.diff(bounds)), pieces, pa.array(same)], [*kept, "n_pieces", "pieces", "round_trip"])

    types = dict(docs.dtypes) | {"doc_id": "long"}
    return docs.select(*kept, "text").mapInArrow(run, ", ".join(f"`{c}` {types[c]}" for c in kept) + ", n_pieces long, pieces array<int>, round_trip boolean")
