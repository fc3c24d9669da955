"""Count the tokens of each document in flat token files that have no index.

A token file is one document's identifiers after another's, as 16-bit numbers, each document ended by a
separator. Blocks of a file are searched for separators on their own. A document may begin in one block
and end in a later one; a prefix scan over the blocks' ends then gives each its full length.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from rollcall.sources.snapshots import snapshot

BLOCK_TOKENS = 1 << 20
#: Blocks that a task reads, about.
TASK_BLOCKS = 16


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path as Spark gives it, and the path in it."""
    scheme, _, name = path.partition(":")
    return (fs.LocalFileSystem(), "/" + name.lstrip("/")) if scheme == "file" else fs.FileSystem.from_uri(quote(path, safe="/:@"))


def _opens(path: str) -> bool:
    try:
        store, name = _store(path)
        store.open_input_file(name).close()
    except (OSError, ValueError):
        return False
    return True


def _read_blocks(batch: pa.RecordBatch, size: int) -> Iterator[tuple[str, int, int, bytes]]:
    """Path, length, offset and bytes of each block; only these bytes are read."""
    for path, length, at in zip(*(batch[c].to_pylist() for c in ("path", "length", "at")), strict=True):
        store, name = _store(path)
        with store.open_input_file(name) as file:
            yield path, length, at, file.read_at(min(size, length - at), at)


def _cut_blocks(batch: pa.RecordBatch, size: int) -> Iterator[tuple[str, int, int, pa.Buffer]]:
    """The same from whole contents."""
    for path, length, content in zip(batch["path"].to_pylist(), batch["length"].to_pylist(), batch["content"], strict=True):
        for at in range(0, length, size):
            yield path, length, at, content.as_buffer().slice(at, min(size, length - at))


def _search(block: np.ndarray, separator: int) -> tuple[int | None, int, np.ndarray]:
    """Tokens before the first separator (None without one), tokens after the last, lengths between."""
    ends = np.flatnonzero(block == separator)
    if len(ends):
        return int(ends[0]), len(block) - int(ends[-1]) - 1, np.diff(ends) - 1
    return None, len(block), ends


def count_tokens(spark: SparkSession, path: str, separator: int, kind: str = ">u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Documents of the token files in a folder: file, document (from 0 in each file), n_tokens.

    ``kind`` is the NumPy type of a token. Separators aren't counted. Neighbouring separators hold an
    empty document. Tokens after a file's last separator are a document of their own; an empty file
    has none. Files may have any size: tasks read single blocks of them. Only where Arrow can't open the
    store does Spark load each file whole, which it does up to 2 GiB.
    """
    size = block_tokens * np.dtype(kind).itemsize
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    listed = files.select("path", "length")
    some = listed.first()
    by_block = some is None or _opens(some["path"])
    if by_block:
        at = F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(size).cast("long")))
        total = listed.agg(F.sum(F.ceil(F.col("length") / size))).first()[0] or 0
        # The number of partitions is given, as these rows take more work than their size suggests.
        files = listed.select("path", "length", at.alias("at")).repartition(total // TASK_BLOCKS + 1)
    else:
        files = files.select("path", "length", "content")
    read = _read_blocks if by_block else _cut_blocks

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, at, content in read(batch, size):
                head, tail, inner = _search(np.frombuffer(content, kind), separator)
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([at // size]), pa.array([head], pa.int64()), pa.array([tail]), pa.array([at + size >= length]), pa.array([inner], pa.list_(pa.int64()))], ["path", "block", "head", "tail", "last", "inner"])

    blocks = snapshot(files.mapInArrow(scan, "path string, block long, head long, tail long, last boolean, inner array<long>"), "token-blocks")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    has = F.col("head").isNotNull()
    # Only counts are scanned in order; the lengths stay spread.
    counts = blocks.select("path", "block", "head", "tail", F.size("inner").alias("n_inner"))
    # Tokens so far that no separator has ended: all tails so far, less those before the last separator.
    tails = F.coalesce(F.sum("tail").over(earlier), F.lit(0))
    scanned = counts.withColumn("tails", tails).withColumn("before", F.coalesce(F.sum(F.when(has, F.col("n_inner") + 1).otherwise(0)).over(earlier), F.lit(0)))
    scanned = scanned.withColumn("carried", F.col("tails") - F.coalesce(F.last(F.when(has, F.col("tails")), ignorenulls=True).over(earlier), F.lit(0)))
    stitched = blocks.join(scanned.select("path", "block", "before", "carried"), ["path", "block"])
    lengths = F.when(has, F.concat(F.array(F.col("carried") + F.col("head")), "inner")).otherwise(F.array().cast("array<long>"))
    rest = F.col("tail") + F.when(has, 0).otherwise(F.col("carried"))
    lengths = F.concat(lengths, F.when(F.col("last") & (rest > 0), F.array(rest)).otherwise(F.array().cast("array<long>")))
    file = F.substring_index("path", "/", -1).alias("file")
    return stitched.select(file, "before", F.posexplode(lengths)).select("file", (F.col("before") + F.col("pos")).alias("document"), F.col("col").alias("n_tokens"))
