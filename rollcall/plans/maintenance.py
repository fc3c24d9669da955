"""Table maintenance jobs: session snapshots, insert propagation and retention.

Each job computes its new tables as DataFrames first and writes them only
after every check has run; writes go to folders named after the batch, so
running the same batch again rewrites the same output instead of adding to it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators.duplicates import number_copies
from rollcall.operators.mutations import delete_where
from rollcall.session import cut_lineage, scratch_path
from rollcall.sources import tables
from rollcall.sources.schemas import EMPLOYEE_DEMOGRAPHICS, EMPLOYEE_SALARY

SAL_COLS = [f.name for f in EMPLOYEE_SALARY.fields]
DEM_COLS = [f.name for f in EMPLOYEE_DEMOGRAPHICS.fields]
# Order in which inserts are applied: arrival time, then the row's values.
INSERT_ORDER = ["inserted_at", "first_name", "last_name", "occupation", "salary", "dept_id"]

REASON_EXISTS = "employee_id already in employee_demographics"
REASON_EARLIER = "employee_id added by an earlier insert"


# ------------------------------------------------------------------ snapshots


def session_snapshot(df: DataFrame, name: str) -> DataFrame:
    """``CREATE TEMPORARY TABLE name AS SELECT ...``: materialised once.

    A reliable checkpoint cuts the plan from its sources, so rows inserted
    into the source later do not appear when the view is read again.
    """
    snap = cut_lineage(df)
    snap.createOrReplaceTempView(name)
    return snap


def create_session_table(spark: SparkSession, name: str, schema) -> DataFrame:
    """``CREATE TEMPORARY TABLE name (...)``: an empty, typed, session-scoped table."""
    empty = spark.createDataFrame([], schema)
    empty.createOrReplaceTempView(name)
    return empty


def insert_into_session_table(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """``INSERT INTO name ...``: append rows by column name, missing columns NULL.

    The appended table is materialised, so it stays what it was even if the
    inserted rows' source changes later.
    """
    current = spark.table(name)
    appended = current.unionByName(rows.select(*[c for c in rows.columns if c in current.columns]), allowMissingColumns=True)
    return session_snapshot(appended.select(*current.columns), name)


def salary_over_snapshot(spark: SparkSession, base_dir: str, floor: int = 50000) -> DataFrame:
    sal = tables.salaries(spark, base_dir).where(F.col("salary") >= floor)
    return session_snapshot(sal, "salary_over_50k")


def session_staff_directory(
    spark: SparkSession, base_dir: str, name: str = "staff_directory", max_chars: int = 50
) -> DataFrame:
    """A session table of staff, declared empty and filled by two inserts, then read back.

    First every pay row is inserted, then number and names of the employees without one, whose
    occupation stays NULL.  Rows with a text over ``max_chars`` code points are set aside in the
    view ``<name>_set_aside``; an employee whose pay rows are all there gets no second row.
    """
    create_session_table(spark, name, "employee_id bigint, first_name string, last_name string, occupation string")
    pay, people = tables.salaries(spark, base_dir), tables.demographics(spark, base_dir)
    full = pay.select("employee_id", "first_name", "last_name", "occupation")
    partial = people.join(pay.select("employee_id"), "employee_id", "left_anti").select("employee_id", "first_name", "last_name")
    fits = lambda rows: F.coalesce(F.greatest(*(F.coalesce(F.length(c), F.lit(0)) for c in rows.columns[1:])) <= max_chars, F.lit(True))
    for rows in (full, partial):
        insert_into_session_table(spark, name, rows.where(fits(rows)))
    aside = full.where(~fits(full)).unionByName(partial.where(~fits(partial)), allowMissingColumns=True)
    aside.createOrReplaceTempView(f"{name}_set_aside")
    return spark.table(name)


SESSION_STAFF_DIRECTORY_SQL = """
SELECT employee_id, first_name, last_name, occupation FROM employee_salary
WHERE coalesce(length(first_name), 0) <= 50 AND coalesce(length(last_name), 0) <= 50 AND coalesce(length(occupation), 0) <= 50
UNION ALL SELECT employee_id, first_name, last_name, NULL FROM employee_demographics
WHERE employee_id NOT IN (SELECT employee_id FROM employee_salary)
  AND coalesce(length(first_name), 0) <= 50 AND coalesce(length(last_name), 0) <= 50"""


# ------------------------------------------------------------------ retention


def purge(demographics: DataFrame, max_age: int = 60) -> DataFrame:
    """``DELETE WHERE age >= max_age``: unknown ages stay."""
    return delete_where(demographics, F.col("age") >= max_age)


def retention_purge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purge and write the result as a new snapshot; returns it read back."""
    out = scratch_path(spark, "employee_demographics_purged")
    purge(tables.demographics(spark, base_dir)).write.parquet(out)
    return spark.read.schema(EMPLOYEE_DEMOGRAPHICS).parquet(out)


# ------------------------------------------------------------------ insert propagation


@dataclass
class InsertOutcome:
    salary: DataFrame
    demographics: DataFrame
    accepted: DataFrame
    rejected: DataFrame


def bare_demographics(rows: DataFrame) -> DataFrame:
    """The demographics rows an accepted pay insert adds: id and names, the rest NULL."""
    return rows.select(
        "employee_id",
        "first_name",
        "last_name",
        F.lit(None).cast("int").alias("age"),
        F.lit(None).cast("string").alias("gender"),
        F.lit(None).cast("date").alias("birth_date"),
    )


def decide_inserts(
    demographics: DataFrame, inserts: DataFrame, materialize: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split pay inserts into accepted and rejected rows.

    Inserts apply in ``INSERT_ORDER``.  One is rejected when its employee_id
    is already in demographics or was added by an earlier accepted insert,
    so per employee_id only the first insert can be accepted.  The numbering
    per id is skew-safe: identical replays are counted, not gathered.
    """
    ids = demographics.select("employee_id")
    clash = inserts.join(ids, "employee_id", "left_semi").withColumn("reason", F.lit(REASON_EXISTS))
    fresh = inserts.join(ids, "employee_id", "left_anti")
    numbered = number_copies(fresh, keys=["employee_id"], order=INSERT_ORDER + ["employee_id"], out="__order")
    if materialize:
        numbered = cut_lineage(numbered)
    accepted = numbered.where(F.col("__order") == 1).drop("__order")
    later = numbered.where(F.col("__order") > 1).drop("__order").withColumn("reason", F.lit(REASON_EARLIER))
    return accepted, clash.unionByName(later)


def propagate_inserts(
    salary: DataFrame, demographics: DataFrame, inserts: DataFrame, materialize: bool = False
) -> InsertOutcome:
    """Apply pay-row inserts; each accepted one also adds a bare demographics row.

    With ``materialize`` the decision is checkpointed once, so the tables
    written from it afterwards cannot disagree.
    """
    accepted, rejected = decide_inserts(demographics, inserts, materialize)
    return InsertOutcome(
        salary=salary.select(*SAL_COLS).unionByName(accepted.select(*SAL_COLS)),
        demographics=demographics.select(*DEM_COLS).unionByName(bare_demographics(accepted)),
        accepted=accepted,
        rejected=rejected,
    )


def write_insert_batch(outcome: InsertOutcome, root: str, batch_id: int = 0) -> dict[str, str]:
    """Write both updated tables and the rejected rows under ``root/batch=<id>``.

    A rerun of the batch overwrites the same folders instead of adding rows.
    """
    base = f"{root.rstrip('/')}/batch={batch_id}"
    paths = {
        "employee_salary": f"{base}/employee_salary",
        "employee_demographics": f"{base}/employee_demographics",
        "rejected": f"{base}/rejected_inserts",
    }
    outcome.salary.write.mode("overwrite").parquet(paths["employee_salary"])
    outcome.demographics.write.mode("overwrite").parquet(paths["employee_demographics"])
    outcome.rejected.write.mode("overwrite").parquet(paths["rejected"])
    return paths


def insert_propagate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply the pay-row feed as one batch; returns the new demographics read back."""
    outcome = propagate_inserts(
        tables.salaries(spark, base_dir),
        tables.demographics(spark, base_dir),
        tables.salary_feed(spark, base_dir),
        materialize=True,
    )
    paths = write_insert_batch(outcome, scratch_path(spark, "insert_propagate"))
    return spark.read.schema(EMPLOYEE_DEMOGRAPHICS).parquet(paths["employee_demographics"])


# ------------------------------------------------------------------ reference SQL (DuckDB)

RETENTION_PURGE_SQL = "SELECT * FROM employee_demographics WHERE age < 60 OR age IS NULL"

SALARY_OVER_SNAPSHOT_SQL = "SELECT * FROM employee_salary WHERE salary >= 50000"

INSERT_PROPAGATE_SQL = """
WITH fresh AS (
  SELECT * FROM salary_feed WHERE employee_id NOT IN (SELECT employee_id FROM employee_demographics)),
first AS (
  SELECT *, row_number() OVER (PARTITION BY employee_id ORDER BY inserted_at, first_name NULLS FIRST,
         last_name NULLS FIRST, occupation NULLS FIRST, salary NULLS FIRST, dept_id NULLS FIRST) AS rn
  FROM fresh)
SELECT * FROM employee_demographics
UNION ALL
SELECT employee_id, first_name, last_name, CAST(NULL AS INTEGER), CAST(NULL AS VARCHAR), CAST(NULL AS DATE)
FROM first WHERE rn = 1"""

PROPAGATE_THEN_PURGE_SQL = f"SELECT * FROM ({INSERT_PROPAGATE_SQL}) WHERE age < 60 OR age IS NULL"
