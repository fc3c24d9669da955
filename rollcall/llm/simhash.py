"""Near-duplicate documents by SimHash fingerprints of their word shingles.

Two fingerprints that differ in few bits agree in most of their eight bytes. An inverted index over
byte positions finds them: with at most four differing bits, at least four bytes agree, and any four
positions hold one of the twenty triples below. Fingerprints meet under the values of a triple; the
agreeing bytes of each pair are tallied, and pairs that reach the guaranteed number are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from rollcall.llm import arrays
from rollcall.llm.repeats import part_count
from rollcall.operators.components import connected_components
from rollcall.sources.snapshots import snapshot

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42


def _triples() -> list[tuple[int, ...]]:
    """Byte triples of which any four positions hold one: all in one of three groups, or two in one and one in the next."""
    groups = [(0, 1, 2), (3, 4, 5), (6, 7)]
    out = [g for g in groups if len(g) == 3]
    for i, group in enumerate(groups):
        out += [(*pair, other) for pair in combinations(group, 2) for other in groups[(i + 1) % 3]]
    return out


def _mask(positions: tuple[int, ...]) -> np.uint64:
    return np.uint64(sum(0xFF << (8 * p) for p in positions))


TRIPLES = _triples()
#: A posting list longer than this is split by each further byte position.
LONG_LIST = 2048


def fingerprints(texts: arrays.Texts, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit fingerprints: a bit is set if it is set in over half of the shingles' XXH64 hashes."""
    lower = np.where((texts.data >= 65) & (texts.data <= 90), texts.data + np.uint8(32), texts.data)
    words = arrays.split_words(texts)
    data = np.append(lower, np.uint8(32))
    sizes = words.ends - words.starts + 1
    stops = np.cumsum(sizes)
    joined = data[arrays.spans_to_positions(words.starts, words.starts + sizes)]
    joined[stops - 1] = 32
    joined = joined.tobytes()
    count = np.diff(words.offsets)
    shingles = np.where(count > 0, np.maximum(count - shingle + 1, 1), 0)
    out = np.zeros(len(texts), np.uint64)
    has = np.flatnonzero(shingles)
    if not len(has):
        return out
    first = arrays.spans_to_positions(words.offsets[has], words.offsets[has] + shingles[has])
    last = np.minimum(first + shingle, np.repeat(words.offsets[has + 1], shingles[has])) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip((stops - sizes)[first].tolist(), (stops[last] - 1).tolist(), strict=True)], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    heads = np.concatenate(([0], np.cumsum(shingles[has])[:-1]))
    ones = np.add.reduceat(bits, heads, axis=0, dtype=np.int64)
    out[has] = np.packbits(2 * ones > shingles[has][:, None], axis=1, bitorder="little").view("<u8")[:, 0]
    return out


def close_pairs(prints: np.ndarray, group: np.ndarray, max_bits: int, spare: tuple[int, ...] = ()) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of pairs in one group that differ in ``max_bits`` bits at most. Groups are sorted.

    A pair in a long group also agrees in one of the ``spare`` bytes, so the group is split by each.
    """
    n = len(group)
    if n < 2:
        return
    edges = np.concatenate(([0], np.flatnonzero(group[1:] != group[:-1]) + 1, [n]))
    size = np.diff(edges)
    split = (size > LONG_LIST) & bool(spare)
    for at, count in zip(edges[:-1][split], size[split], strict=True):
        for byte in spare:
            value = prints[at : at + count] & _mask((byte,))
            order = np.argsort(value, kind="stable")
            for i, j in close_pairs(prints[at : at + count][order], value[order], max_bits):
                yield at + order[i], at + order[j]
    left = np.repeat(np.where(split, 0, edges[1:]), size)  # where each one's group ends
    i = np.arange(n)
    step = 1
    while len(i := i[i + step < left[i]]):
        apart = prints[i] ^ prints[i + step]
        shared = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)  # bytes that agree
        near = i[shared >= 8 - max_bits]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= max_bits]
        if len(near):
            yield near, near + step
        step += 1


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that join exactly the distinct fingerprints ``print`` reachable from each other.

    Pairs are found and verified where they meet; each task returns a forest of what it has joined.
    """
    if max_bits > 4:
        raise ValueError("the index guarantees up to 4 differing bits")
    parts = part_count(prints)

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["print"].to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
            for t, triple in enumerate(TRIPLES):
                part = arrays.mix((values & _mask(triple)) + np.uint64(t)) % np.uint64(parts)
                order = np.argsort(part, kind="stable")
                edges = np.searchsorted(part[order], np.arange(parts + 1))
                packed = values[order]
                rows = [packed[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True) if b > a]
                yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(np.diff(edges)).astype(np.int32)), pa.array([t] * len(rows), pa.int32()), pa.array(rows, pa.binary())], ["part", "triple", "prints"])

    def join(table: pa.Table) -> pa.Table:
        by_triple: dict[int, list[bytes]] = {}
        for t, packed in zip(table["triple"].to_pylist(), table["prints"].to_pylist(), strict=True):
            by_triple.setdefault(t, []).append(packed)
        ends: list[np.ndarray] = []
        for t, packed in by_triple.items():
            values = np.frombuffer(b"".join(packed), np.uint64)
            group = values & _mask(TRIPLES[t])
            order = np.argsort(group, kind="stable")
            values = values[order]
            spare = tuple(p for p in range(8) if p not in TRIPLES[t])
            roots = arrays.forest(len(values), close_pairs(values, group[order], max_bits, spare))
            joined = np.flatnonzero(roots != np.arange(len(values)))
            ends.append(np.stack((values[joined], values[roots[joined]])))
        a, b = np.concatenate(ends, axis=1).view(np.int64)
        return pa.table({"a": a, "b": b})

    dealt = prints.select("print").mapInArrow(postings, "part int, triple int, prints binary").repartition(2 * parts // 3, "part")
    return dealt.groupBy("part").applyInArrow(join, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint and component of each document: doc_id, fingerprint (16 hex digits), component_id, component, text_hash.

    Fingerprints link if they differ in ``max_bits`` bits at most; component_id is the smallest
    doc_id reachable by links, the document's own included. Letters A-Z count as lower case. A text
    with fewer words than a shingle is one shingle; without words, as for NULL, the fingerprint is
    zero and links like any other. Repeated rows are all returned. A NULL doc_id takes part, but
    names a component only if all its documents have none; the number ``component`` tells those apart.
    Other columns are ignored.
    """

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprints(texts, shingle) for texts in arrays.text_runs(batch["text"])]
            prints = pa.array(np.concatenate(found or [np.zeros(0, np.uint64)]).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_hash"], prints], ["doc_id", "text_hash", "print"])

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    marked = snapshot(rows.mapInArrow(fingerprint, "doc_id long, text_hash long, print long"), "fingerprints")
    prints = snapshot(marked.groupBy("print").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(prints, max_bits)).withColumnRenamed("node", "print")
    grouped = prints.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = snapshot(grouped.join(least, "root").select("print", "component_id", F.col("root").alias("component")), "fingerprint-components")
    return marked.join(components, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id", "component", "text_hash")


def keep_one_of_each(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each group of near-duplicates, unchanged: that with the smallest doc_id.

    A missing doc_id counts as the largest. Of rows that share a doc_id, that with the least hash of its
    text stays; of rows that share both, any one.
    """
    number = F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("number")
    groups = near_duplicates(docs.select("doc_id", "text"), shingle, max_bits).select("component", number, "text_hash")
    first = groups.groupBy("component").agg(F.min(F.struct("number", "text_hash")).alias("first")).select("first.*")
    rows = docs.select(number, F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row"))
    return rows.join(first, ["number", "text_hash"], "left_semi").dropDuplicates(["number", "text_hash"]).select("row.*")
