"""Read the source tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the declared schema of ``name``.

    Column pruning and filter pushdown reach the Parquet scan because the
    result is a plain scan that later projections and filters sit on.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def layoffs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "layoffs")


def demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "employee_demographics")


def salaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "employee_salary")


def departments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "parks_departments")


def salary_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "salary_feed")
