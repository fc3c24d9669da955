"""Company-level jobs: spelling clusters and industry imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.clustering import spelling_clusters
from rollcall.operators.imputation import impute_industry
from rollcall.plans.cleaning import cleaned
from rollcall.sources import tables
from rollcall.sources.snapshots import snapshot


def company_clusters(raw: DataFrame) -> DataFrame:
    """Every company spelling with its cluster, the cluster's size and the rows it covers."""
    counts = raw.where(F.col("company").isNotNull()).groupBy("company").agg(F.count(F.lit(1)).alias("rows"))
    clusters = spelling_clusters(counts, "company")
    joined = counts.join(clusters, "company")
    sizes = joined.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("rows").alias("cluster_rows")
    )
    return joined.join(sizes, "cluster").select(
        "company",
        "cluster",
        F.col("spellings").cast("bigint"),
        F.col("rows").cast("bigint"),
        F.col("cluster_rows").cast("bigint"),
    )


def company_spelling_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return company_clusters(tables.layoffs(spark, base_dir))


def industry_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows whose industry is still NULL, with a predicted industry.

    Training and prediction read the rows several times, so they are cleaned and written once.
    """
    return impute_industry(snapshot(cleaned(spark, base_dir), "layoffs_clean"))
