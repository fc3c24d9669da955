"""Constraint checks and the validated load of the employee tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import ci
from rollcall.operators.constraints import (
    TableRules,
    key_violations,
    length_violations,
    null_counts,
    violation_summary,
)
from rollcall.plans.reference_sql import fold
from rollcall.session import scratch_path
from rollcall.sources import tables
from rollcall.sources.schemas import TABLES

# Declared rules of the employee schema: keys, NOT NULL columns and VARCHAR lengths.
EMPLOYEE_RULES = {
    "employee_demographics": TableRules(
        key="employee_id",
        not_null=["employee_id"],
        max_chars={"first_name": 50, "last_name": 50, "gender": 10},
    ),
    "employee_salary": TableRules(
        not_null=["employee_id", "first_name", "last_name"],
        max_chars={"first_name": 50, "last_name": 50, "occupation": 50},
    ),
    "parks_departments": TableRules(
        key="department_id",
        not_null=["department_id", "department_name"],
        max_chars={"department_name": 50},
    ),
}


def key_check(spark: SparkSession, base_dir: str, table: str = "employee_salary", key: str = "employee_id") -> DataFrame:
    return key_violations(tables.read_table(spark, base_dir, table), key)


def not_null_check(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = [
        null_counts(tables.read_table(spark, base_dir, t), t, list(r.not_null)) for t, r in EMPLOYEE_RULES.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def length_check(spark: SparkSession, base_dir: str) -> DataFrame:
    parts = [
        length_violations(tables.read_table(spark, base_dir, t), t, r.max_chars) for t, r in EMPLOYEE_RULES.items()
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def load_employee_tables(spark: SparkSession, base_dir: str, database: str = "parks_and_recreation") -> DataFrame:
    """Create the namespace afresh and load each table only if it breaks no rule.

    All three tables are validated and written to a new folder before the old
    namespace is dropped, so a load that fails leaves the old tables in place.
    A rejected table is not created.  Returns one row per table.
    """
    location = scratch_path(spark, database)
    sources = {t: tables.read_table(spark, base_dir, t) for t in EMPLOYEE_RULES}
    verdicts = {t: violation_summary(df, EMPLOYEE_RULES[t]).first() for t, df in sources.items()}
    rows = []
    for name, df in sources.items():
        ok = verdicts[name]["violating_rows"] == 0
        if ok:
            df.write.parquet(f"{location}/{name}")
        rows.append((name, verdicts[name]["rows_read"], verdicts[name]["violating_rows"], ok))
    spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")
    spark.sql(f"CREATE DATABASE {database} LOCATION '{location}'")
    for name, *_, written in rows:
        if written:
            spark.catalog.createTable(
                f"{database}.{name}", path=f"{location}/{name}", source="parquet", schema=TABLES[name]
            )
    return spark.createDataFrame(
        rows, "table_name string, rows_read bigint, violating_rows bigint, written boolean"
    )


def reconcile_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per employee and issue: records that are missing, repeated or contradict each other.

    Names differ if they do so ignoring case, accents and outer spaces; a NULL name never does.
    ``pay_rows`` counts the employee's pay rows, exact copies included.
    """
    departments = tables.departments(spark, base_dir).select(F.col("department_id").alias("dept_id"), F.lit(True).alias("known"))
    pay = tables.salaries(spark, base_dir).join(departments, "dept_id", "left")
    pay = pay.select("employee_id", F.col("first_name").alias("paid_first"), F.col("last_name").alias("paid_last"), F.lit(True).alias("paid"), (F.col("dept_id").isNotNull() & F.col("known").isNull()).alias("lost"))
    people = tables.demographics(spark, base_dir).select("employee_id", "first_name", "last_name", F.lit(True).alias("person"))
    differs = lambda a, b: F.coalesce(ci(F.trim(a)) != ci(F.trim(b)), F.lit(False))
    name_differs = differs("paid_first", "first_name") | differs("paid_last", "last_name")
    found = pay.join(people, "employee_id", "full").groupBy("employee_id").agg(
        F.count("paid").alias("pay_rows"), F.count("person").alias("people"), F.max(name_differs).alias("differs"), F.max("lost").alias("lost")
    )
    issues = {
        "no_pay_row": F.col("pay_rows") == 0,
        "no_demographics": F.col("people") == 0,
        "several_pay_rows": F.col("pay_rows") > 1,
        "name_differs": F.col("differs"),
        "unknown_department": F.col("lost"),
    }
    issue = F.explode(F.array_compact(F.array(*(F.when(test, name) for name, test in issues.items()))))
    return found.select("employee_id", issue.alias("issue"), "pay_rows")


def loaded_table(spark: SparkSession, name: str, database: str = "parks_and_recreation") -> DataFrame:
    return spark.table(f"{database}.{name}")




# ------------------------------------------------------------------ reference SQL (DuckDB)

EMPLOYEE_RECORDS_RECONCILE_SQL = f"""
WITH pay AS (
  SELECT s.employee_id, count(*) AS pay_rows,
         bool_or(d.employee_id IS NULL) AS no_demographics,
         coalesce(bool_or({fold('trim(s.first_name)')} <> {fold('trim(d.first_name)')}), false)
           OR coalesce(bool_or({fold('trim(s.last_name)')} <> {fold('trim(d.last_name)')}), false) AS name_differs,
         bool_or(s.dept_id IS NOT NULL AND p.department_id IS NULL) AS unknown_department
  FROM employee_salary s LEFT JOIN employee_demographics d USING (employee_id)
       LEFT JOIN parks_departments p ON s.dept_id = p.department_id
  GROUP BY s.employee_id)
SELECT employee_id, 'no_pay_row' AS issue, CAST(0 AS BIGINT) AS pay_rows
FROM employee_demographics WHERE employee_id NOT IN (SELECT employee_id FROM employee_salary)
UNION ALL SELECT employee_id, 'no_demographics', pay_rows FROM pay WHERE no_demographics
UNION ALL SELECT employee_id, 'several_pay_rows', pay_rows FROM pay WHERE pay_rows > 1
UNION ALL SELECT employee_id, 'name_differs', pay_rows FROM pay WHERE name_differs
UNION ALL SELECT employee_id, 'unknown_department', pay_rows FROM pay WHERE unknown_department"""

KEY_CHECK_SQL = """
SELECT employee_id, CAST(count(*) AS BIGINT) AS occurrences FROM employee_salary
GROUP BY employee_id HAVING employee_id IS NULL OR count(*) > 1"""

NOT_NULL_CHECK_SQL = """
SELECT 'employee_demographics' AS table_name, 'employee_id' AS column_name,
       CAST(count(*) FILTER (WHERE employee_id IS NULL) AS BIGINT) AS null_rows FROM employee_demographics
UNION ALL SELECT 'employee_salary', 'employee_id', count(*) FILTER (WHERE employee_id IS NULL) FROM employee_salary
UNION ALL SELECT 'employee_salary', 'first_name', count(*) FILTER (WHERE first_name IS NULL) FROM employee_salary
UNION ALL SELECT 'employee_salary', 'last_name', count(*) FILTER (WHERE last_name IS NULL) FROM employee_salary
UNION ALL SELECT 'parks_departments', 'department_id', count(*) FILTER (WHERE department_id IS NULL) FROM parks_departments
UNION ALL SELECT 'parks_departments', 'department_name', count(*) FILTER (WHERE department_name IS NULL) FROM parks_departments"""

LENGTH_CHECK_SQL = """
SELECT 'employee_demographics' AS table_name, 'first_name' AS column_name, 50 AS max_chars,
       CAST(count(*) FILTER (WHERE length(first_name) > 50) AS BIGINT) AS violations FROM employee_demographics
UNION ALL SELECT 'employee_demographics', 'last_name', 50, count(*) FILTER (WHERE length(last_name) > 50) FROM employee_demographics
UNION ALL SELECT 'employee_demographics', 'gender', 10, count(*) FILTER (WHERE length(gender) > 10) FROM employee_demographics
UNION ALL SELECT 'employee_salary', 'first_name', 50, count(*) FILTER (WHERE length(first_name) > 50) FROM employee_salary
UNION ALL SELECT 'employee_salary', 'last_name', 50, count(*) FILTER (WHERE length(last_name) > 50) FROM employee_salary
UNION ALL SELECT 'employee_salary', 'occupation', 50, count(*) FILTER (WHERE length(occupation) > 50) FROM employee_salary
UNION ALL SELECT 'parks_departments', 'department_name', 50, count(*) FILTER (WHERE length(department_name) > 50) FROM parks_departments"""
