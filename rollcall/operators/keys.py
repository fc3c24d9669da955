"""Generated keys: consecutive integers in a global order, as AUTO_INCREMENT gives.

A window ordered over the whole table would run on one task.  Instead the
rows are range-partitioned on the order key and sorted within each range;
each row's position inside its range is frozen by writing it, the rows
per range are counted, and a running sum over those counts (one row per
range, so its size is bounded by the partition count) gives each range its
starting offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.sources.snapshots import snapshot


def consecutive_ids(
    df: DataFrame,
    order: Sequence[Column],
    out: str,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = start+1, start+2, ... in ``order`` without gaps or repeats.

    Rows equal in every ``order`` column receive consecutive ids in any order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    positioned = snapshot(
        ranged.select(*cols, F.spark_partition_id().alias("__p"), F.monotonically_increasing_id().alias("__m")), "positions"
    )
    per_range = positioned.groupBy("__p").agg(F.count(F.lit(1)).alias("__n"), F.min("__m").alias("__first"))
    before = Window.orderBy("__p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select("__p", "__first", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    # One row per range partition: its size is bounded by ``n``.
    numbered = positioned.join(F.broadcast(offsets), "__p")
    ident = F.lit(start) + F.col("__off") + (F.col("__m") - F.col("__first")) + 1
    return numbered.select(ident.cast("bigint").alias(out), *cols)
