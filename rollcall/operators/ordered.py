"""Running totals and row numbers inside large groups without one-task windows.

A window partitioned by a low-cardinality key (gender, say) puts each key's
rows on a single task.  These helpers split the ordering key into fixed-width
buckets instead: windows run per (group, bucket), and each bucket's offset is
the sum of the buckets before it.  The offsets are a prefix scan in two levels:
buckets are summed within spans of buckets, and spans among each other.  With
the default width a window holds 4,096 keys, 4,096 buckets or, at the top, one
row for every 16 million keys of the ordering column's range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_WIDTH = 4096


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL (a NULL group is still a group)."""
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"__r_{k}" for k in keys])


def sums_before(buckets: DataFrame, groups: Sequence[str], values: Sequence[str], width: int) -> DataFrame:
    """``groups``, ``__b`` and, for each of ``values``, its sum over the group's buckets before ``__b`` (0 without any)."""
    spans = buckets.withColumn("__span", F.floor(F.col("__b") / F.lit(width)))
    in_span = Window.partitionBy(*groups, "__span").orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    in_group = Window.partitionBy(*groups).orderBy("__span").rowsBetween(Window.unboundedPreceding, -1)
    above = spans.groupBy(*groups, "__span").agg(*[F.sum(v).alias(v) for v in values])
    above = above.select(*groups, "__span", *[F.sum(v).over(in_group).alias(f"__above{v}") for v in values])
    within = spans.select(*groups, "__span", "__b", *[F.sum(v).over(in_span).alias(v) for v in values])
    total = [(F.coalesce(v, F.lit(0)) + F.coalesce(f"__above{v}", F.lit(0))).alias(v) for v in values]
    return join_null_safe(within, above, [*groups, "__span"]).select(*groups, "__b", *total)


def running_sum_by_key(
    df: DataFrame,
    groups: Sequence[Column],
    order_col: str,
    value_col: str,
    out: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: sum of ``value_col`` over rows of the same group whose
    integer ``order_col`` is less than or equal to this row's.

    Rows sharing an ``order_col`` value share a total; NULL values are skipped
    and the total is NULL while every value so far is NULL.
    """
    gnames = [f"__g{i}" for i in range(len(groups))]
    keyed = df.select("*", *[g.alias(n) for g, n in zip(groups, gnames)])
    per_key = (
        keyed.groupBy(*gnames, order_col)
        .agg(F.sum(value_col).alias("__v"), F.count(value_col).alias("__c"))
        .withColumn("__b", F.floor(F.col(order_col) / F.lit(bucket_width)))
    )
    buckets = per_key.groupBy(*gnames, "__b").agg(F.sum("__v").alias("__ov"), F.sum("__c").alias("__oc"))
    buckets = sums_before(buckets, gnames, ["__ov", "__oc"], bucket_width)
    within = Window.partitionBy(*gnames, "__b").orderBy(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = (
        per_key.select(
            *gnames,
            order_col,
            "__b",
            F.coalesce(F.sum("__v").over(within), F.lit(0)).alias("__cv"),
            F.sum("__c").over(within).alias("__cc"),
        )
        .transform(lambda t: join_null_safe(t, buckets, [*gnames, "__b"]))
        .select(
            *gnames,
            order_col,
            F.when(F.col("__cc") + F.col("__oc") > 0, F.col("__cv") + F.col("__ov")).cast("bigint").alias(out),
        )
    )
    return join_null_safe(keyed, totals, [*gnames, order_col]).drop(*gnames)


def row_number_by_key(
    df: DataFrame,
    groups: Sequence[Column],
    order_col: str,
    out: str,
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Add ``out``: 1..n within each group in ascending integer ``order_col``
    order; rows with equal ``order_col`` are numbered in any order."""
    gnames = [f"__g{i}" for i in range(len(groups))]
    keyed = df.select("*", *[g.alias(n) for g, n in zip(groups, gnames)]).withColumn(
        "__b", F.floor(F.col(order_col) / F.lit(bucket_width))
    )
    sizes = keyed.groupBy(*gnames, "__b").agg(F.count(F.lit(1)).alias("__off"))
    offsets = sums_before(sizes, gnames, ["__off"], bucket_width)
    within = Window.partitionBy(*gnames, "__b").orderBy(order_col)
    numbered = keyed.withColumn("__rn", F.row_number().over(within))
    return (
        join_null_safe(numbered, offsets, [*gnames, "__b"])
        .withColumn(out, (F.col("__off") + F.col("__rn")).cast("int"))
        .drop(*gnames, "__b", "__off", "__rn")
    )
