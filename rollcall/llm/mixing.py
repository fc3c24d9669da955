"""Interleave sources so that every prefix of the mix is close to its target weights.

Each source's documents form blocks of equal size. A source of weight w is due its i-th block
(from 0) between slots floor(i / w) and ceil((i + 1) / w). Serving, in each slot, the released block
with the earliest deadline keeps every source within one block of its share at all times. With whole
weights this repeats after as many slots as they add up to, so one period is scheduled once, and Spark
places all blocks by it.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from math import ceil, gcd, sqrt

from pyspark.sql import DataFrame, Window, functions as F

from rollcall.llm.rows import whole_row

#: Documents of a block.
BLOCK_ROWS = 8


def one_period(weights: Mapping[str, int]) -> list[tuple[str, int, int, int, int]]:
    """Source, block within the period, release, deadline and slot of each block of one period.

    The work depends on the weights alone, never on the data.
    """
    if any(w < 0 or w != int(w) for w in weights.values()):
        raise ValueError("weights must be whole numbers from 0 on")
    share = gcd(*weights.values()) or 1
    weights = {k: w // share for k, w in weights.items() if w}
    total = sum(weights.values())
    waiting = sorted((i * total // w, -(-(i + 1) * total // w), source, i) for source, w in weights.items() for i in range(w))
    ready: list[tuple[int, str, int, int]] = []
    out, at = [], 0
    for slot in range(total):
        while at < len(waiting) and waiting[at][0] <= slot:
            release, deadline, source, i = waiting[at]
            heapq.heappush(ready, (deadline, source, i, release))
            at += 1
        deadline, source, i, release = heapq.heappop(ready)
        out.append((source, i, release, deadline, slot))
    return out


def mix_sources(docs: DataFrame, weights: Mapping[str, int], source: str = "source", block_rows: int = BLOCK_ROWS, keep: Sequence[str] = ()) -> DataFrame:
    """Place of each document in the mix: doc_id, source, block, release, deadline, slot, place, and the columns ``keep``.

    ``weights`` are whole target shares by source. Slots are blocks of ``block_rows`` documents;
    ``place`` is the document's place in its block. Reading by slot and place, each source is less
    than one block off its share of the slots, until the first source runs out; its slots then stay
    empty and the others keep their shares among each other. Every document is placed once.

    Documents of a source without a weight, or of none, come after all others: slot, release and
    deadline are NULL. Within a source, documents are in an order given by a hash, ties by doc_id.
    """
    name = F.col(source).cast("string")
    kept = [F.struct(*keep).alias("kept")] if keep else []
    rows = docs.select("doc_id", name.alias("source"), F.xxhash64("doc_id").alias("order"), *kept)
    # Rows are numbered in buckets by the hash, so that a large source has many tasks. With the root of
    # the row count as their number, buckets and the table of their offsets grow alike.
    buckets = max(1, ceil(sqrt(rows.count())))
    bucketed = rows.withColumn("bucket", F.pmod("order", F.lit(buckets)))
    counts = bucketed.groupBy("source", "bucket").agg(F.count("*").alias("rows"))
    before = F.coalesce(F.sum("rows").over(Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select(F.col("source").alias("of"), F.col("bucket").alias("in"), before.alias("before"))
    inside = F.row_number().over(Window.partitionBy("source", "bucket").orderBy("order", "doc_id")) - 1
    keys = F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in"))
    numbered = bucketed.withColumn("inside", inside).join(offsets, keys, "left").drop("of", "in").withColumn("number", F.col("before") + F.col("inside"))
    period = one_period(weights)
    total = len(period)
    of_source: dict[str, int] = {}
    for s, *_ in period:
        of_source[s] = of_source.get(s, 0) + 1
    schema = "of string, i long, per_period long, first_release long, first_deadline long, first_slot long"
    plan = docs.sparkSession.createDataFrame([(s, i, of_source[s], r, d, slot) for s, i, r, d, slot in period], schema)
    share = F.create_map(*(F.lit(x) for pair in of_source.items() for x in pair)) if of_source else F.lit(None).cast("map<string,int>")
    block = F.floor(F.col("number") / block_rows)
    placed = numbered.withColumn("block", block).withColumn("i_of", F.pmod("block", F.try_element_at(share, F.coalesce("source", F.lit("")))))
    placed = placed.join(F.broadcast(plan), (F.col("source") == F.col("of")) & (F.col("i_of") == F.col("i")), "left")
    periods = F.floor(F.col("block") / F.col("per_period")) * total
    return placed.select("doc_id", "source", "block", *((periods + F.col(f"first_{c}")).alias(c) for c in ("release", "deadline", "slot")), (F.col("number") % block_rows).alias("place"), *(["kept.*"] if keep else []))


def in_mixed_order(docs: DataFrame, weights: Mapping[str, int], source: str = "source", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """All documents with their columns unchanged, dealt to partitions and sorted in the order of the mix.

    Written files then hold consecutive parts of the mix, each close to the target weights.
    """
    places = mix_sources(docs, weights, source, block_rows).where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min(F.struct("slot", "place")).alias("at"))
    placed = docs.select("doc_id", whole_row(docs)).join(places, "doc_id", "left")
    return placed.orderBy(F.col("at.slot").asc_nulls_last(), "at.place", "doc_id").select("row.*")
