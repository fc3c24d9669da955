"""Table updates and deletes expressed as pure DataFrame transforms.

Parquet tables are immutable, so each statement returns a new DataFrame; the
caller writes it to a new location.  A predicate that is NULL counts as not
true: such rows are neither updated nor deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import ci


def is_true(predicate: Column) -> Column:
    return F.coalesce(predicate, F.lit(False))


def update_column(df: DataFrame, column: str, value: Column) -> DataFrame:
    """``UPDATE t SET column = value`` on every row."""
    return df.withColumn(column, value)


def update_where(df: DataFrame, column: str, value: Column, predicate: Column) -> DataFrame:
    """``UPDATE t SET column = value WHERE predicate``."""
    return df.withColumn(column, F.when(is_true(predicate), value).otherwise(F.col(column)))


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """``DELETE FROM t WHERE predicate``: keeps rows where it is false or NULL."""
    return df.where(~is_true(predicate))


def backfill(df: DataFrame, column: str, keys: Sequence[str]) -> DataFrame:
    """Fill NULL ``column`` values from other rows with the same text ``keys``.

    Keys compare ignoring case and accents; a NULL key matches nothing.  With
    several donor values the binary-smallest is taken, and there is one row
    for each spelling of the keys before joining, so the row count never
    changes.  Only rows that need a value take part in the join, on their keys
    as spelled; the rest pass through untouched, which keeps a hot key's filled
    rows out of the join's shuffle.
    """
    cols = df.columns
    has_keys = F.lit(True)
    for k in keys:
        has_keys = has_keys & F.col(k).isNotNull()
    # Counting distinct values first needs no sort of all rows, as the smallest text would; the
    # collation then sees each spelling once for each of its values.
    spelled = df.where(has_keys).groupBy(*keys, column).agg(F.count(F.lit(1)).alias("__n"))
    empty = F.when(F.col(column).isNull(), F.struct(*[F.col(k).alias(f"__bk{i}") for i, k in enumerate(keys)]))
    donors = (
        spelled.repartition(*[ci(k) for k in keys])
        .groupBy(*[ci(k).alias(f"__ci{i}") for i, k in enumerate(keys)])
        .agg(F.min(column).alias("__donor"), F.collect_list(empty).alias("__empty"), F.sum("__n").alias("__rows"))
        .where(F.col("__donor").isNotNull())
        .select("__donor", F.inline("__empty"))
    )
    needs = df.where(F.col(column).isNull() & has_keys)
    same = [needs[k] == donors[f"__bk{i}"] for i, k in enumerate(keys)]
    filled = needs.join(donors, same, "left").select(*[F.col("__donor").alias(c) if c == column else needs[c] for c in cols])
    rest = df.where(F.col(column).isNotNull() | ~has_keys)
    return rest.unionByName(filled)


def drop_empty(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where every one of ``columns`` is NULL."""
    return df.dropna(how="all", subset=list(columns))
