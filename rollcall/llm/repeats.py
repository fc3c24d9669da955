"""Find every window of a fixed length that occurs more than once in a corpus.

A window is ``length`` consecutive symbols (words or bytes) of one document. Comparing all windows
would move many times the corpus between machines. Instead, the windows of a text are grouped into
stretches by a rule that looks only at the content of a window, so equal windows lie in stretches
with equal surroundings:

1. Each stretch sends two names: one of the content that all its windows share, one of all it spans.
   Stretches whose whole span repeats are settled. Those that share only the first name are open.
2. Only open stretches, found where repeated passages begin and end, send their windows one by one.

Names are 64-bit hashes that any task derives alike; two spans are taken as equal only when both
names agree. Each task first merges what it has of one name, so a name that a third of the corpus
shares reaches a reducer once per task. Names travel packed, one row per task and part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from rollcall.llm import arrays
from rollcall.sources.snapshots import snapshot

#: Packed columns of stretches on their way to the part that compares them.
_PACKED = {"name": np.uint64, "span": np.uint64, "doc": np.int64, "start": np.int32, "size": np.int32, "flag": np.uint8}
MARKS = "part int, " + ", ".join(f"{c} binary" for c in _PACKED)
#: Packed answers on their way to the part that holds the document.
_ANSWER = {"doc": np.int64, "start": np.int32, "size": np.int32, "open": np.uint8}
ANSWERS = "part int, " + ", ".join(f"{c} binary" for c in _ANSWER)
_REPEATED, _SPLIT, _COVERED, _OPEN = 1, 2, 4, 8
#: A task merges and sends its stretches once it holds this many.
FLUSH = 1 << 20
#: Rows without a doc_id are numbered from here.
NO_ID = -(1 << 63)


class Parsed(Protocol):
    """A run of texts as symbols; text i has symbols ``offsets[i]`` up to ``offsets[i + 1]``."""

    offsets: np.ndarray

    def names(self, start: np.ndarray, end: np.ndarray) -> np.ndarray: ...

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First window, last window and name of the shared content of each stretch."""


@dataclass(frozen=True)
class Windows:
    """What counts as a repeat: ``earlier`` marks only windows that also start earlier, else all that occur elsewhere."""

    length: int
    parse: Callable[[arrays.Texts], Parsed]
    earlier: bool


def _judge(x: dict[str, np.ndarray], earlier: bool) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted stretches; which are repeated, first of their span, first of their name, and of a name with several spans."""
    order = np.lexsort((x["start"], x["doc"], x["span"], x["name"]))
    x = {k: v[order] for k, v in x.items()}
    n = len(order)
    new_name, new_span, new = (np.ones(n, bool) for _ in range(3))
    new_name[1:] = x["name"][1:] != x["name"][:-1]
    new_span[1:] = new_name[1:] | (x["span"][1:] != x["span"][:-1])
    new[1:] = new_span[1:] | (x["doc"][1:] != x["doc"][:-1]) | (x["start"][1:] != x["start"][:-1])
    if not new.all():  # a row that was given twice is one occurrence
        x, new_name, new_span = {k: v[new] for k, v in x.items()}, new_name[new], new_span[new]
    name, span = np.cumsum(new_name) - 1, np.cumsum(new_span) - 1
    split = np.bincount(name, new_span) > 1
    split[name[x["flag"] & _SPLIT > 0]] = True
    if earlier:
        repeated = ~new_span
    else:
        many = np.bincount(span) > 1
        many[span[x["flag"] & _REPEATED > 0]] = True
        repeated = many[span]
    return x, repeated, new_span, new_name, split[name]


def _pack(x: dict[str, np.ndarray], part: np.ndarray, kinds: dict[str, type]) -> pa.RecordBatch | None:
    """One row for each part, with its values packed."""
    if not len(part):
        return None
    order = np.argsort(part, kind="stable")
    part = part[order]
    edges = np.concatenate(([0], np.flatnonzero(part[1:] != part[:-1]) + 1, [len(part)]))
    columns = [pa.array(part[edges[:-1]].astype(np.int32))]
    for k, kind in kinds.items():
        values = np.ascontiguousarray(x[k][order], kind)
        columns.append(pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((edges * values.itemsize).astype(np.int32)), pa.py_buffer(values)]))
    return pa.RecordBatch.from_arrays(columns, ["part", *kinds])


def _unpack(table: pa.Table, kinds: dict[str, type]) -> dict[str, np.ndarray]:
    return {k: np.frombuffer(b"".join(table[k].to_pylist()), kind) for k, kind in kinds.items()}


def _home(doc: np.ndarray, parts: int) -> np.ndarray:
    """The part of a document, as by_part() has it."""
    return ((doc ^ (doc >> 11) ^ (doc >> 23)) % parts).astype(np.int32)


def _merged(found: list[dict[str, np.ndarray]], earlier: bool, parts: int) -> Iterator[pa.RecordBatch]:
    """What a task sends of its stretches: the undecided to the part of their name, the rest to any."""
    if not found:
        return
    x = {k: np.concatenate([f[k] for f in found]) for k in found[0]}
    x["flag"] = np.zeros(len(x["doc"]), np.uint8)
    x, repeated, first, first_of_name, split = _judge(x, earlier)
    sent = first & (first_of_name | ~split)
    flag = np.where(sent, _REPEATED * repeated + _SPLIT * split, 0).astype(np.uint8)
    settled = _COVERED * repeated + _OPEN * (first & split & ~sent)
    both = [np.flatnonzero(sent), np.flatnonzero(settled)]
    x["flag"] = flag
    out = {k: np.concatenate([v[i] for i in both]) for k, v in x.items()}
    out["flag"][len(both[0]) :] = settled[both[1]]
    out["span"][out["span"] == out["name"]] = 0  # as for every single window; zeros take no room when compressed
    part = np.concatenate(((x["name"][both[0]] >> np.uint64(20)) % np.uint64(parts), _home(x["doc"][both[1]], parts)))
    if batch := _pack(out, part, _PACKED):
        yield batch


def _answer(table: pa.Table, earlier: bool, parts: int) -> pa.Table:
    x = _unpack(table, _PACKED)
    x["span"] = np.where(x["span"] == 0, x["name"], x["span"])
    settled = x["flag"] >= _COVERED
    done = {k: v[settled] for k, v in x.items()}
    x, repeated, first, _, split = _judge({k: v[~settled] for k, v in x.items()}, earlier)
    rows = [({k: x[k][repeated] for k in x}, 0), ({k: x[k][first & split] for k in x}, 1)]
    rows += [({k: v[done["flag"] & bit > 0] for k, v in done.items()}, is_open) for bit, is_open in ((_COVERED, 0), (_OPEN, 1))]
    out = {k: np.concatenate([r[k] for r, _ in rows]) for k in ("doc", "start", "size")}
    out["open"] = np.concatenate([np.full(len(r["doc"]), is_open, np.uint8) for r, is_open in rows])
    batch = _pack(out, _home(out["doc"], parts), _ANSWER)
    return pa.Table.from_batches([batch] if batch else [], answer_schema())


def answer_schema() -> pa.Schema:
    return pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in _ANSWER)])


def mark_schema() -> pa.Schema:
    return pa.schema([("part", pa.int32()), *((c, pa.binary()) for c in _PACKED)])


def _numbers(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["number"].to_numpy(zero_copy_only=False).astype(np.int64)


def numbered(docs: DataFrame) -> DataFrame:
    """doc_id, text and number: the doc_id or, for a row without one, a number of its own, lower than usual ids.

    Rows without a doc_id are written, so that each keeps its number when documents are read again.
    """
    docs = docs.select("doc_id", "text")
    unnamed = docs.where("doc_id IS NULL").withColumn("number", F.lit(NO_ID) + F.monotonically_increasing_id())
    named = docs.where("doc_id IS NOT NULL").withColumn("number", F.col("doc_id").cast("long"))
    return named.unionAll(snapshot(unnamed, "unnamed"))


def _spread(doc: np.ndarray, answers: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``doc`` and each answer for its id: the row and the answer, by row."""
    order = np.argsort(answers["doc"], kind="stable")
    ids = answers["doc"][order]
    low, high = np.searchsorted(ids, doc, "left"), np.searchsorted(ids, doc, "right")
    return np.repeat(np.arange(len(doc)), high - low), order[arrays.spans_to_positions(low, high)]


def repeated_windows(docs: DataFrame, windows: Windows, parts: int) -> tuple[DataFrame, DataFrame]:
    """Documents by part, and packed spans of windows that repeat (``start`` up to ``start + size`` inclusive are window starts).

    docs has doc_id long and text string. The answers are written to the shared folder, since later steps read them again.
    """
    earlier = windows.earlier

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            ids = _numbers(batch)
            for texts in arrays.text_runs(batch["text"]):
                parsed = windows.parse(texts)
                first, last, name = parsed.stretches()
                if not len(first):
                    continue
                row = np.searchsorted(parsed.offsets, first, "right") - 1
                found.append({"name": name, "span": parsed.names(first, last + windows.length), "doc": ids[texts.first + row], "start": (first - parsed.offsets[row]).astype(np.int32), "size": (last - first).astype(np.int32)})
                held += len(first)
                if held >= FLUSH:
                    yield from _merged(found, earlier, parts)
                    found, held = [], 0
        yield from _merged(found, earlier, parts)

    def open_windows(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        answers = _unpack(right, _ANSWER)
        answers = {k: v[answers["open"] == 1] for k, v in answers.items()}
        ids, found = _numbers(left), []
        for texts in arrays.text_runs(left["text"]) if len(answers["doc"]) else ():
            row, answer = _spread(ids[texts.first : texts.first + len(texts)], answers)
            if not len(row):
                continue
            parsed = windows.parse(texts)
            first = parsed.offsets[row] + answers["start"][answer]
            end = first + answers["size"][answer] + 1
            fits = end + windows.length - 1 <= parsed.offsets[row + 1]  # else it is another text's with the same doc_id
            row, first, end = row[fits], first[fits], end[fits]
            at = arrays.spans_to_positions(first, end)
            row = np.repeat(row, end - first)
            name = parsed.names(at, at + windows.length)
            found.append({"name": name, "span": name, "doc": ids[texts.first + row], "start": (at - parsed.offsets[row]).astype(np.int32), "size": np.zeros(len(at), np.int32)})
        return pa.Table.from_batches(list(_merged(found, earlier, parts)), mark_schema())

    def answer(table: pa.Table) -> pa.Table:
        return _answer(table, earlier, parts)

    def answered(marks: DataFrame) -> DataFrame:
        return snapshot(in_parts(marks, parts).groupBy("part").applyInArrow(answer, ANSWERS), "repeats")

    docs = numbered(docs)
    home = by_part(docs, parts)
    whole = answered(docs.mapInArrow(stretches, MARKS))
    single = answered(home.groupBy("part").cogroup(in_parts(whole, parts).groupBy("part")).applyInArrow(open_windows, MARKS))
    return home, whole.unionAll(single)


def by_part(docs: DataFrame, parts: int) -> DataFrame:
    """Documents with the number of the part that answers about them are sent to."""
    doc = F.col("number")
    part = F.pmod(doc.bitwiseXOR(F.shiftright(doc, 11)).bitwiseXOR(F.shiftright(doc, 23)), F.lit(parts)).cast("int")
    return in_parts(docs.withColumn("part", part), parts)


def in_parts(rows: DataFrame, parts: int) -> DataFrame:
    """Deal rows out by part. The number of partitions is given, as packed rows take more work than their size suggests."""
    return rows.repartition(2 * parts // 3, "part")


def remove_windows(docs: DataFrame, windows: Windows, parts: int, finish: Callable[[pa.Table, Callable], pa.Table], schema: str) -> DataFrame:
    """Apply ``finish`` to the documents of each part.

    ``finish(table, removed)`` gets a part's doc_id and text; ``removed(texts, offsets)`` says which
    symbols of a run of texts lie in a repeated window, given where each text's symbols begin.
    """
    home, spans = repeated_windows(docs, windows, parts)

    def apply(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        answers = _unpack(right, _ANSWER)
        answers = {k: v[answers["open"] == 0] for k, v in answers.items()}
        ids = _numbers(left)

        def removed(texts: arrays.Texts, offsets: np.ndarray) -> np.ndarray:
            row, answer = _spread(ids[texts.first : texts.first + len(texts)], answers)
            start = offsets[row] + answers["start"][answer]
            end = start + answers["size"][answer] + windows.length
            fits = end <= offsets[row + 1]
            return arrays.covered(start[fits], end[fits], int(offsets[-1]))

        return finish(left, removed)

    return home.groupBy("part").cogroup(in_parts(spans, parts).groupBy("part")).applyInArrow(apply, schema)


def part_count(docs: DataFrame) -> int:
    """Parts for packed names and texts, an odd number.

    Three for two shuffle partitions spread evenly enough; packed rows between parts grow with their square.
    """
    return 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 2 | 1
