"""Session tables and snapshots."""

from pyspark.sql import functions as F

from rollcall.plans import maintenance
from rollcall.sources import tables


def test_session_table_insert_and_read_back(spark):
    schema = "first_name string, last_name string, favourite_movie string"
    maintenance.create_session_table(spark, "movie_picks", schema)
    # Made-up row for the test.
    row = spark.createDataFrame([("Ada", "Quill", "Heat Wave")], schema)
    maintenance.insert_into_session_table(spark, "movie_picks", row)
    partial = spark.createDataFrame([("Bo",)], "first_name string")
    maintenance.insert_into_session_table(spark, "movie_picks", partial)
    got = sorted(tuple(r) for r in spark.table("movie_picks").collect())
    assert got == [("Ada", "Quill", "Heat Wave"), ("Bo", None, None)]


def test_snapshot_ignores_later_inserts(spark, small, scratch):
    sal = tables.salaries(spark, small)
    snap = maintenance.salary_over_snapshot(spark, small)
    before = snap.count()
    grown = sal.unionByName(sal.where(F.col("salary") >= 50000))
    path = f"{scratch}/grown_salary"
    grown.write.parquet(path)
    assert spark.table("salary_over_50k").count() == before
    assert spark.read.parquet(path).where(F.col("salary") >= 50000).count() == 2 * before
