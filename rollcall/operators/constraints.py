"""Declared table constraints, checked before anything is written.

Parquet stores whatever it is given, so NOT NULL, key and length rules are
validated as jobs.  Every check is an aggregate with map-side combining; no
check joins rows back or collects a key group on one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TableRules:
    """Declared rules of one table."""

    key: str | None = None
    not_null: Sequence[str] = ()
    max_chars: Mapping[str, int] = field(default_factory=dict)

    def row_violation(self) -> Column:
        """TRUE when a row breaks a NOT NULL or length rule (key repeats are separate)."""
        bad = F.lit(False)
        cols = list(self.not_null) + ([self.key] if self.key else [])
        for c in dict.fromkeys(cols):
            bad = bad | F.col(c).isNull()
        for c, n in self.max_chars.items():
            bad = bad | F.coalesce(F.char_length(c) > n, F.lit(False))
        return bad


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or held by more than one row, with their row counts."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("occurrences"))
    return counts.where(F.col(key).isNull() | (F.col("occurrences") > 1))


def null_counts(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """One row per column: ``(table_name, column_name, null_rows)``, from one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.selectExpr(f"stack({len(columns)}, {stack}) AS (column_name, null_rows)").select(
        F.lit(table).alias("table_name"), "column_name", F.col("null_rows").cast("bigint")
    )


def length_violations(df: DataFrame, table: str, limits: Mapping[str, int]) -> DataFrame:
    """One row per length rule: values with more code points than allowed."""
    agg = df.agg(*[F.count_if(F.char_length(c) > n).alias(c) for c, n in limits.items()])
    stack = ", ".join(f"'{c}', {n}, `{c}`" for c, n in limits.items())
    return agg.selectExpr(f"stack({len(limits)}, {stack}) AS (column_name, max_chars, violations)").select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.col("max_chars").cast("int"),
        F.col("violations").cast("bigint"),
    )


def violation_summary(df: DataFrame, rules: TableRules) -> DataFrame:
    """``(rows_read, violating_rows)``; every row sharing a repeated key counts."""
    flagged = df.select(rules.row_violation().alias("__bad"), *([F.col(rules.key)] if rules.key else []))
    if not rules.key:
        return flagged.agg(
            F.count(F.lit(1)).cast("bigint").alias("rows_read"),
            F.count_if("__bad").cast("bigint").alias("violating_rows"),
        )
    per_key = flagged.groupBy(rules.key).agg(
        F.count(F.lit(1)).alias("__n"), F.count_if("__bad").alias("__nb")
    )
    repeated = F.col("__n") > 1
    return per_key.agg(
        F.sum("__n").cast("bigint").alias("rows_read"),
        F.sum(F.when(repeated | F.col(rules.key).isNull(), F.col("__n")).otherwise(F.col("__nb")))
        .cast("bigint")
        .alias("violating_rows"),
    ).select(F.coalesce("rows_read", F.lit(0)).alias("rows_read"), F.coalesce("violating_rows", F.lit(0)).alias("violating_rows"))
