"""Canonical spellings: map each raw text value to its group's binary-smallest spelling.

Aggregates that cannot be merged after the fact (quantile sketches, say)
cannot use the two-step grouping of :mod:`rollcall.operators.grouping`.
Instead the rows get a canonical spelling through a join on the raw value,
which is an ordinary binary key, so the following aggregate stays a hash
aggregate.  The spelling table has one row per distinct raw spelling; the
planner broadcasts it when its measured size allows and shuffles otherwise.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import ci


def spelling_map(df: DataFrame, column: str) -> DataFrame:
    """``(raw, canonical)`` for every distinct non-NULL value of ``column``."""
    raw = (
        df.select(F.col(column).alias("__raw"))
        .where(F.col("__raw").isNotNull())
        .groupBy("__raw")
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    # Summing the counts keeps the distinct step below: without it the
    # optimizer would fold the distinct into the collated aggregate, which
    # would then compare every row under the collation.
    groups = (
        raw.repartition(ci("__raw"))
        .groupBy(ci("__raw").alias("__key"))
        .agg(F.min("__raw").alias("__canon"), F.sum("__n").alias("__rows"))
    )
    return raw.join(groups, ci(raw["__raw"]) == groups["__key"]).select("__raw", "__canon")


def canonicalize(df: DataFrame, column: str) -> DataFrame:
    """Replace ``column`` by its canonical spelling; NULL stays NULL.

    The map is joined lazily, so ``df`` is computed once, inside the same
    plan; adaptive execution broadcasts the map when its runtime size is
    small.  For inputs that are cheap to scan twice, prefer
    :func:`with_canonical_keys`, whose dictionaries are measured up front.
    """
    mapping = spelling_map(df, column)
    joined = df.join(mapping, df[column] == mapping["__raw"], "left")
    return joined.select(*[F.col("__canon").alias(c) if c == column else df[c] for c in df.columns])


# Largest dictionary (spellings of one column, in bytes of text) that is
# broadcast to every task; larger ones are joined by shuffle instead.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def spelling_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, lower, canonical)`` for the spellings that lower case alone doesn't bring together.

    Distinct lower-case values are collected column by column; the collation is
    evaluated only on those values, never per row.  Most texts equal their canonical
    spelling once in lower case and have no entry.  The result is checkpointed so its
    size can be measured before it is used.
    """
    from rollcall.session import COLLATED_HASHES, cut_lineage, settings

    distinct = [
        df.where(F.col(c).isNotNull()).groupBy(F.lower(c).alias("__low")).agg(F.count(F.lit(1)).alias("__n")).select(F.lit(c).alias("__col"), "*")
        for c in columns
    ]
    # Equal texts have equal hashes, so only texts that share one need to be compared.
    alike = reduce(DataFrame.unionAll, distinct).groupBy("__col", F.xxhash64(ci("__low")).alias("__hash")).agg(
        F.collect_list(F.struct("__low", "__n")).alias("__alike")
    )
    spellings = alike.where(F.size("__alike") > 1).select("__col", F.inline("__alike"))
    # The row count is carried into the collated step so that the optimizer
    # keeps the distinct below it; the collation then sees distinct values only.
    classes = spellings.repartition("__col", ci("__low")).groupBy("__col", ci("__low").alias("__key")).agg(
        F.min("__low").alias("__canon"), F.collect_list("__low").alias("__all"), F.sum("__n").alias("__rows")
    )
    several = classes.where(F.size("__all") > 1).select("__col", F.explode("__all").alias("__low"), "__canon")
    with settings(df.sparkSession, COLLATED_HASHES):
        return cut_lineage(several.where(F.col("__low") != F.col("__canon")))


def with_canonical_keys(
    df: DataFrame,
    columns: list[str],
    prefix: str = "__k_",
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``prefix + c`` holding the canonical lower-case spelling of each text column ``c``.

    Rows equal ignoring case and accents get binary-equal keys, so later
    grouping, sorting and joining on them is plain hash and byte comparison.
    Dictionaries are broadcast, in the order of the columns, as long as their
    measured text sizes add up to at most ``BROADCAST_MAX_BYTES``; the others
    are joined by shuffle.
    ``source`` names a cheaper DataFrame holding the same values to build the dictionaries from.
    """
    if not columns:
        return df
    dictionary = spelling_dictionary(source if source is not None else df, columns)
    measured = dictionary.groupBy("__col").agg(
        F.sum(F.octet_length("__low") + F.octet_length("__canon") + F.lit(16)).alias("__bytes")
    )
    sizes = {r["__col"]: r["__bytes"] for r in measured.collect()}
    out, room = df, BROADCAST_MAX_BYTES
    for c in columns:
        if c not in sizes:
            out = out.withColumn(prefix + c, F.lower(c))
            continue
        part = dictionary.where(F.col("__col") == c).select(F.col("__low").alias("__v"), F.col("__canon").alias("__c"))
        if sizes[c] <= room:
            part = F.broadcast(part)
            room -= sizes[c]
        joined = out.join(part, F.lower(out[c]) == part["__v"], "left")
        out = joined.withColumn(prefix + c, F.coalesce("__c", F.lower(c))).drop("__v", "__c")
    return out
