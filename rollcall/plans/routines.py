"""Named, reusable queries over the current pay table (stored routines).

A routine is a function that builds a plan over whatever the table holds
when it is called, so rows inserted since the last call are included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources import tables


def large_salaries(salaries: DataFrame, floor: int = 50000) -> DataFrame:
    """Pay rows with salary of at least ``floor``."""
    return salaries.where(F.col("salary") >= floor)


def two_results(salaries: DataFrame) -> list[DataFrame]:
    """Two result sets in order: salaries of at least 50,000, then at least 10,000."""
    return [large_salaries(salaries, 50000), large_salaries(salaries, 10000)]


def tagged_results(results: list[DataFrame]) -> DataFrame:
    """Several result sets as one table, numbered from 1 in ``result_set``."""
    tagged = [r.select(F.lit(i).cast("int").alias("result_set"), *r.columns) for i, r in enumerate(results, 1)]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out


def salary_by_employee(spark: SparkSession, salaries: DataFrame, p_employee_id: int) -> DataFrame:
    """Salary rows of one employee, the id bound as a typed SQL parameter."""
    return spark.sql(
        "SELECT salary FROM {salaries} WHERE employee_id = :p_employee_id",
        args={"p_employee_id": int(p_employee_id)},
        salaries=salaries,
    )


def large_salaries_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return large_salaries(tables.salaries(spark, base_dir))


def two_results_query(spark: SparkSession, base_dir: str) -> DataFrame:
    return tagged_results(two_results(tables.salaries(spark, base_dir)))


def salary_by_employee_query(spark: SparkSession, base_dir: str, p_employee_id: int = 1) -> DataFrame:
    return salary_by_employee(spark, tables.salaries(spark, base_dir), p_employee_id)


# ------------------------------------------------------------------ reference SQL (DuckDB)

LARGE_SALARIES_SQL = "SELECT * FROM employee_salary WHERE salary >= 50000"

TWO_RESULTS_SQL = """
SELECT CAST(1 AS INTEGER) AS result_set, * FROM employee_salary WHERE salary >= 50000
UNION ALL SELECT 2, * FROM employee_salary WHERE salary >= 10000"""

SALARY_BY_EMPLOYEE_SQL = "SELECT salary FROM employee_salary WHERE employee_id = 1"
