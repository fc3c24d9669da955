"""Terms of texts and tables of their counts, inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from rollcall.llm import arrays

#: A text is split into terms by slices of about this many bytes, which bounds a worker's memory.
SLICE_BYTES = 1 << 22
#: Rows of packed tables: the part that gets them, and an Arrow stream.
PACKED = "part int, block binary"
#: Text whose counts one part holds, about.
PART_BYTES = 1 << 25


def alphabet(ascii_kept: str) -> bytes:
    """For ``bytes.translate``: lower-case A-Z, and turn every ASCII character outside ``ascii_kept`` into a space.

    All bytes of other characters stay, so in UTF-8 these are always part of a term.
    """
    lower = bytes(range(256)).lower()
    return bytes(b if b >= 128 or chr(b) in ascii_kept else 32 for b in lower)


def utf8(column: pa.Array) -> list[bytes]:
    """Texts as UTF-8; NULL is empty."""
    return pc.fill_null(column.cast(pa.large_binary()), b"").to_pylist()


def split(text: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, in lists that together hold all of them in order."""
    text = text.translate(table)
    begin = 0
    while len(text) - begin > SLICE_BYTES:
        end = text.find(b" ", begin + SLICE_BYTES)
        if end < 0:
            break
        yield text[begin:end].split()
        begin = end
    yield text[begin:].split() if begin else text.split()


def hashes(terms: pa.Array) -> np.ndarray:
    """A 64-bit hash of each term, the same in every task."""
    terms = terms.cast(pa.large_binary())
    offsets = np.frombuffer(terms.buffers()[1], np.int64)[terms.offset : terms.offset + len(terms) + 1]
    data = np.frombuffer(terms.buffers()[2] or b"", np.uint8)
    texts = arrays.Texts(data, offsets, 0)
    return arrays.hash_words(texts, arrays.Words(offsets[:-1], offsets[1:], offsets))


def part_count(docs: DataFrame) -> int:
    """Parts that counts of all texts are dealt to, by the size of the texts."""
    return (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1


def deal(table: pa.Table, part: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each part, with its rows of the table packed."""
    order = np.argsort(part, kind="stable")
    part, table = part[order], table.take(order)
    edges = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True]))) if len(part) else [0]
    for begin, end in zip(edges[:-1], edges[1:], strict=True):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(table.slice(begin, end - begin))
        yield pa.RecordBatch.from_arrays([pa.array([part[begin]], pa.int32()), pa.array([sink.getvalue().to_pybytes()])], ["part", "block"])


def gather(blocks: pa.ChunkedArray) -> pa.Table:
    """The rows that all tasks have dealt to one part."""
    return pa.concat_tables(pa.ipc.open_stream(block.as_buffer()).read_all() for block in blocks)
