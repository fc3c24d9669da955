"""The validated load of the employee tables."""

import pytest
from pyspark.sql import functions as F

from rollcall.plans import constraints, reports
from rollcall.sources import tables


def test_a_rejected_table_is_not_created(spark, small):
    rows = {r["table_name"]: r for r in constraints.load_employee_tables(spark, small, "load_test").collect()}
    assert set(rows) == set(constraints.EMPLOYEE_RULES)
    for name, row in rows.items():
        assert row["rows_read"] == tables.read_table(spark, small, name).count()
        assert row["written"] == (row["violating_rows"] == 0) == spark.catalog.tableExists(f"load_test.{name}")
    assert rows["parks_departments"]["written"]
    assert constraints.loaded_table(spark, "parks_departments", "load_test").count() == rows["parks_departments"]["rows_read"]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        constraints.load_employee_tables(spark, f"{small}/missing", "load_test")
    assert spark.catalog.tableExists("load_test.parks_departments")


def test_an_industry_keeps_one_running_total(spark):
    rows = [("Retail", "2024-01-05", 10), ("retail", "2024-02-05", 5), ("Retail", "2024-03-05", 3)]  # made up
    df = spark.createDataFrame(rows, "industry string, date string, total_laid_off int").withColumn("date", F.to_date("date"))
    got = [(r["industry"], r["rolling_total"]) for r in reports.rolling_total_by_industry(df).orderBy("month").collect()]
    assert got == [("Retail", 10), ("Retail", 15), ("Retail", 18)]
