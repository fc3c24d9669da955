"""Find secrets in texts, and tell live ones from examples by how many owners have them.

A key that many repositories of different owners hold is a documentation example or a test value.
One that a single owner has, and that looks random, is probably live. So candidates are counted over
the whole corpus by a hash of their value before anything is decided.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from math import log2

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from rollcall.llm.rows import whole_row
from rollcall.sources.snapshots import snapshot

#: In the order in which kinds are listed when spans start together. Bare values count only if live.
KINDS = ("assign", "access", "hex", "bare")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_BARE = re.compile(r"[A-Za-z0-9+/_=-]{24,}")
_FOUND = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int8()), ("value", pa.int64()), ("random", pa.bool_())])
#: Owners that may share a value before it counts as an example.
MAX_OWNERS = 2
#: Bits a character that a random-looking value has at least.
MIN_ENTROPY = 3.0


def _entropy(value: str) -> float:
    return -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values())


def candidates(text: str) -> list[tuple[int, int, int, str]]:
    """Start, end, kind and value of what may be a secret, leftmost and without overlaps in each kind."""
    found = [(m.start(), m.end(), 0, m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), m.end(), 1, m[0]) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), m.end(), 2, m[0]) for m in _HEX.finditer(text)]
    known = sorted((a, b) for a, b, *_ in found)
    starts, reached = [a for a, _ in known], [0, *accumulate((b for _, b in known), max)]
    for m in _BARE.finditer(text):
        value = m[0]
        mixed = any(map(str.isdigit, value)) and any(map(str.isupper, value)) and any(map(str.islower, value))
        if mixed and _entropy(value) >= MIN_ENTROPY + 1 and reached[bisect_left(starts, m.end())] <= m.start():
            found.append((m.start(), m.end(), 3, value))
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch["text"]:
            found = candidates(text.as_py() or "")
            rows.append([{"start": a, "end": b, "kind": k, "value": xxhash.xxh64_intdigest(v) - (1 << 63), "random": _entropy(v) >= MIN_ENTROPY} for a, b, k, v in sorted(found)])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["repository"], batch["text_hash"], pa.array(rows, pa.list_(_FOUND))], ["doc_id", "repository", "text_hash", "found"])


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind.cast("int")), s.start, s.end)), ",")


def scan_secrets(docs: DataFrame, repository: str = "source", max_owners: int = MAX_OWNERS) -> DataFrame:
    """Secrets of each document, each judged by the number of owners that have its value.

    ``repository`` names the column with a document's repository; its owner is what stands before a
    slash, or all of it. Returns doc_id, the counts n_assign, n_access and n_hex, base_sha256 (of the
    spans of these kinds as kind:start:end in order, joined by commas), spans (all spans, so joined),
    n_live (random-looking, and of few owners), n_shared (of many owners), text_hash, and secrets
    (start, end and live of each span). Positions are code points; ends are exclusive.

    A NULL text has no secrets. A NULL repository is one of its own without a known owner. Repeated
    rows are judged alike and all returned. Other columns are ignored.
    """
    rows = docs.select("doc_id", F.col(repository).cast("string").alias("repository"), "text", F.xxhash64("text").alias("text_hash"))
    scanned = rows.mapInArrow(_scan, "doc_id long, repository string, text_hash long, found array<struct<start: int, end: int, kind: tinyint, value: long, random: boolean>>")
    scanned = snapshot(scanned.withColumn("row", F.monotonically_increasing_id()), "secrets")
    each = scanned.where(F.size("found") > 0).select("row", "repository", F.inline("found"))
    # Copies within one repository merge before the values are counted.
    holders = each.select("value", F.coalesce("repository", F.lit("")).alias("repository")).distinct()
    spread = holders.groupBy("value").agg(F.count("*").alias("repositories"), F.count_distinct(F.substring_index("repository", "/", 1)).alias("owners"))
    judged = each.join(spread, "value").withColumn("live", F.col("random") & (F.col("owners") <= max_owners))
    judged = judged.where(F.col("live") | (F.col("kind") < KINDS.index("bare")))
    span = F.struct("start", "kind", "end", "live", "owners", "repositories")
    by_row = judged.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    spans = F.coalesce("spans", F.array().cast(by_row.schema["spans"].dataType))
    out = scanned.select("row", "doc_id", "text_hash").join(by_row, "row", "left").withColumn("spans", spans)
    number = lambda test: F.size(F.filter("spans", test)).cast("long")
    of_kind = lambda k: lambda s: s.kind == k  # a second parameter would get the span's position
    return out.select(
        "doc_id",
        *(number(of_kind(k)).alias(f"n_{KINDS[k]}") for k in range(3)),
        F.sha2(_listed(F.filter("spans", lambda s: s.kind < KINDS.index("bare"))).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
        number(lambda s: s.live).alias("n_live"),
        number(lambda s: s.owners > max_owners).alias("n_shared"),
        "text_hash",
        F.transform("spans", lambda s: F.struct(s.start, s.end, s.live)).alias("secrets"),
    )


def redact(docs: DataFrame, repository: str = "source", live: str = "<SECRET>", example: str = "<EXAMPLE KEY>") -> DataFrame:
    """Documents with each secret replaced: ``live`` for those that look live, ``example`` for widely copied ones.

    All rows and columns stay; n_chars, if there is one, follows the text.
    """
    found = scan_secrets(docs, repository).where("spans != ''").select("doc_id", "text_hash", "secrets").dropDuplicates(["doc_id", "text_hash"])
    found = found.select(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text"), "secrets")
    rows = docs.select("doc_id", "text", whole_row(docs))
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("of_text")), "left")
    # The pieces between secrets, each after the mark of the secret before it; overlapping spans merge.
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    step = lambda done, s: F.when(s.end <= done["at"], done).otherwise(
        F.struct(
            F.concat(done["text"], F.col("text").substr(done["at"] + 1, F.greatest(s.start - done["at"], F.lit(0))), F.when(s.start < done["at"], "").when(s.live, live).otherwise(example)).alias("text"),
            s.end.alias("at"),
        )
    )
    clean = F.aggregate("secrets", start, step, lambda done: F.concat(done["text"], F.col("text").substr(done["at"] + 1, F.length("text"))))
    out = joined.select("row", F.when(F.col("secrets").isNotNull(), clean).alias("clean"))
    changed = F.col("row").withField("text", F.col("clean"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length("clean").cast(docs.schema["n_chars"].dataType))
    return out.select(F.when(F.col("clean").isNull(), F.col("row")).otherwise(changed).alias("row")).select("row.*")
