"""Copies of rows: numbering, listing surplus copies and deduplication.

Rows are copies when they are equal on the key columns, text compared
ignoring case and accents (leading and trailing spaces count) and NULL equal
to NULL.  Within a group of copies the rows are put in binary order, column
by column with NULL first, so every choice is deterministic.

Text keys are compared through canonical spellings: the collation is
evaluated once per distinct spelling (see :mod:`rollcall.operators.spelling`)
and rows are grouped on a hash of the resulting keys.

A single group of copies may hold a large share of a table.  Nothing here
sends a whole group to one task: equal rows are counted before they move,
and many numbered rows of one count are regenerated after spreading them
across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions.text import ci
from rollcall.operators.spelling import with_canonical_keys


def _is_text(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, T.StringType)


#: Columns that name a group of copies.
COPY_KEY = ["copy_high", "copy_low"]

#: Small scan tasks: the rows that each one groups before they move fit in memory and aren't spilled.
SMALL_SCANS = {"spark.sql.files.maxPartitionBytes": "8m"}

# Rows of one count that are regenerated in one place.
PIECE = 100_000


def _hashes(values: Sequence[Column], columns: Sequence[str]) -> list[Column]:
    """A 128-bit hash.  NULLs leave a hash as it was, so where they are is hashed too."""
    each = [F.coalesce(F.xxhash64(v), F.lit(0)) for v in values]
    nulls = [F.isnull(c) for c in columns]
    return [F.xxhash64(F.lit(k), *each, *nulls).alias(k) for k in COPY_KEY]


def with_copy_key(df: DataFrame, keys: Sequence[str], source: DataFrame | None = None) -> DataFrame:
    """``df`` with ``COPY_KEY``, equal for rows that are copies on ``keys``.

    The spellings are read from ``source``, or from ``df`` itself, before the rows are.
    """
    text = [k for k in keys if _is_text(df, k)]
    keyed = with_canonical_keys(df, text, source=source)
    return keyed.select(*df.columns, *_hashes([F.col(f"__k_{k}" if k in text else k) for k in keys], keys))


def number_copies(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    order: Sequence[str] | None = None,
    out: str = "row_num",
    min_row_num: int = 1,
) -> DataFrame:
    """Every row of ``df`` with its occurrence number ``out`` among its copies.

    ``keys`` default to all columns; ``order`` (binary, NULL first) defaults to
    ``keys`` followed by the remaining columns.  Only rows numbered at least
    ``min_row_num`` are returned, so ``min_row_num=2`` lists surplus copies.
    """
    cols = df.columns
    keys = list(keys or cols)
    order = list(order or keys + [c for c in cols if c not in keys])
    counts = with_copy_key(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n")), keys, source=df)
    w = (
        Window.partitionBy(*COPY_KEY)
        .orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = F.coalesce(F.sum("__n").over(w), F.lit(0))
    ranges = counts.withColumn("__last", before + F.col("__n")).withColumn(
        "__first", F.greatest(F.col("__last") - F.col("__n") + 1, F.lit(min_row_num))
    )
    ranges = ranges.where("__last >= __first").select(*cols, "__first", "__last")
    many = F.col("__last") - F.col("__first") >= PIECE
    starts = F.explode(F.sequence("__first", "__last", F.lit(PIECE).cast("bigint")))
    pieces = ranges.where(many).select(*cols, starts.alias("__first"), "__last").repartition(*cols, "__first")
    pieces = pieces.withColumn("__last", F.least("__last", F.col("__first") + PIECE - 1))
    numbers = F.explode(F.sequence(F.col("__first").cast("int"), F.col("__last").cast("int")))
    return ranges.where(~many).unionByName(pieces).select(*cols, numbers.alias(out))


def copy_key(df: DataFrame) -> list[Column]:
    """A 128-bit hash of each row, equal for rows that are copies on all columns.

    Text is hashed by what the collation compares; this holds for what runs under
    ``COLLATED_HASHES``.  Suits streams; tables that can be read twice are faster with :func:`with_copy_key`.
    """
    return _hashes([ci(c) if _is_text(df, c) else F.col(c) for c in df.columns], df.columns)


#: Bits that mark the keys of copies, at most: 32 MB for every task. A large table of many copies moves more rows for it.
MARK_BITS = 1 << 28


def _copy_marks(keyed: DataFrame, bits: int) -> DataFrame:
    """The keys that several rows have, as a bitmap: 64 ``__words`` of 64 bits for each ``__block``."""
    spot = F.pmod(COPY_KEY[1], F.lit(bits))
    several = keyed.groupBy(COPY_KEY[1]).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select(spot.alias("__spot"))
    words = several.groupBy(F.expr("__spot div 64").alias("__at")).agg(F.expr("bit_or(shiftleft(1L, cast(__spot % 64 AS int)))").alias("__word"))
    found = words.groupBy(F.expr("__at div 64").alias("__block")).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("__at") % 64, "__word"))).alias("__found")
    )
    return found.select("__block", F.expr("transform(sequence(0L, 63L), i -> coalesce(__found[i], 0L))").alias("__words"))


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one row per group of copies: the binary-smallest, column by column.

    ``df`` is read several times, which costs less than moving it: only keys are counted across tasks.
    Rows whose key is marked as having copies are grouped; all others stay where they are.  An aggregate
    rather than a window combines copies before they move, so a large group never lands whole on one task.
    """
    keyed = with_copy_key(df, df.columns)
    bits = min(MARK_BITS, 1 << max(12, (2 * df.count()).bit_length()))
    spot = F.pmod(COPY_KEY[1], F.lit(bits))
    marked = keyed.withColumn("__spot", spot).withColumn("__block", F.expr("__spot div 4096"))
    marked = marked.join(F.broadcast(_copy_marks(keyed, bits)), "__block", "left")
    several = F.expr("coalesce(getbit(__words[cast(__spot div 64 % 64 AS int)], cast(__spot % 64 AS int)), 0) = 1")
    copies = marked.where(several).select(*COPY_KEY, F.struct(*df.columns).alias("__row"))
    kept = copies.groupBy(*COPY_KEY).agg(F.min("__row").alias("__row")).select("__row.*")
    return marked.where(~several).select(*df.columns).unionAll(kept)
