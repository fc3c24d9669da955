"""Grouping on case- and accent-insensitive keys, ranking and running totals.

Grouping directly on a collated key makes Spark plan a sort-based aggregate.
Every helper here therefore aggregates twice: first on the raw (binary) key
values with hash aggregation and map-side combining, which collapses a hot key
to one row per task before anything is shuffled, then on the collated key over
that much smaller result, hash-partitioned on the collated key so the merge
runs once per group.  The second step also reports the binary-smallest
spelling of each group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import ci


def _ci_name(k: str) -> str:
    return f"__ci_{k}"


def collated_aggregate(
    df: DataFrame,
    text_keys: Sequence[str],
    plain_keys: Sequence[str] = (),
    partial: Mapping[str, Column] | None = None,
    final: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Group ``df`` on ``text_keys`` (compared ignoring case and accents) and
    ``plain_keys`` (compared exactly).

    ``partial`` aggregates run per raw spelling; ``final`` aggregates combine
    the partial columns per collated group.  Each text key is reported as its
    group's binary-smallest spelling; all-NULL keys form one group.
    """
    # A row count always rides along: it keeps the raw-spelling aggregate in
    # the plan, which the optimizer would otherwise fold into the collated one.
    partial = {"__rows": F.count(F.lit(1)), **dict(partial or {})}
    final = {**dict(final or {})}
    final_with_rows = {"__rows_total": F.sum("__rows"), **final}
    keys = [*text_keys, *plain_keys]
    pre = df.groupBy(*keys).agg(*[e.alias(n) for n, e in partial.items()])
    collated = [ci(k) for k in text_keys]
    # Hash-partitioning on the collated key first means the merge runs once,
    # after one shuffle, instead of sorting under the collation on both sides.
    grouped = pre.repartition(*collated, *plain_keys).groupBy(
        *[c.alias(_ci_name(k)) for c, k in zip(collated, text_keys)], *plain_keys
    )
    aggs = [F.min(k).alias(k) for k in text_keys] + [e.alias(n) for n, e in final_with_rows.items()]
    return grouped.agg(*aggs).select(*keys, *final.keys())


def collated_totals(
    df: DataFrame,
    text_keys: Sequence[str],
    plain_keys: Sequence[str],
    measure: str,
    out: str,
) -> DataFrame:
    """Sum of ``measure`` per group as ``bigint``; NULL when every value is NULL."""
    return collated_aggregate(
        df,
        text_keys,
        plain_keys,
        partial={"__s": F.sum(measure)},
        final={out: F.sum("__s").cast("bigint")},
    )


def collated_distinct(df: DataFrame, text_cols: Sequence[str]) -> DataFrame:
    """One row per distinct combination, text equal ignoring case and accents."""
    return collated_aggregate(df, text_cols)


def exact_mean(sum_col: Column, count_col: Column, scale: int = 4) -> Column:
    """``sum / count`` rounded half up (away from zero) to ``scale`` places.

    Computed with integer division on wide decimals, so there is no double
    rounding.  NULL when ``count`` is 0.
    """
    factor = 10**scale
    s = sum_col.cast("decimal(38,0)")
    n = count_col.cast("decimal(38,0)")
    numerator = F.abs(s) * F.lit(2 * factor) + n
    denominator = n * F.lit(2)
    # Exact integer quotient: the remainder is removed before dividing.
    quotient = ((numerator - numerator % denominator) / denominator).cast("decimal(38,0)")
    signed = quotient * F.signum(s).cast("decimal(38,0)")
    return F.when(n > 0, (signed / F.lit(factor)).cast(f"decimal({10 + scale},{scale})"))


def top_k_per_group(df: DataFrame, group: str, measure: str, k: int, rank_col: str) -> DataFrame:
    """Rows whose dense rank of ``measure`` (descending, NULL last) within
    ``group`` is at most ``k``; ties share a rank, so a group may keep more
    than ``k`` rows.

    Filtering directly on the rank lets Spark insert a per-task group limit
    before the shuffle on ``group``, so only candidate rows move.
    """
    w = Window.partitionBy(group).orderBy(F.col(measure).desc_nulls_last())
    return df.withColumn(rank_col, F.dense_rank().over(w)).where(F.col(rank_col) <= k)


def running_total(
    df: DataFrame,
    order_col: str,
    measure: str,
    out: str,
    partition_cols: Sequence[str] = (),
) -> DataFrame:
    """Running sum of ``measure`` in ``order_col`` order, ties sharing a total.

    Meant for already-aggregated input (one row per month, say), whose size is
    bounded by the number of distinct ``order_col`` values, not by the data.
    """
    w = Window.orderBy(order_col)
    if partition_cols:
        w = Window.partitionBy(*partition_cols).orderBy(order_col)
    w = w.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(measure).over(w).cast("bigint"))
