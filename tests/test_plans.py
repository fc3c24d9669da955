"""Physical plans: no Python in the reporting path, no cartesian products,
filters pushed to the scan, ranking limited before its shuffle."""

from rollcall.plans import cleaning, employees, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, small):
    text = plan(reports.top_companies_per_year_report(spark, small))
    assert "WindowGroupLimit" in text
    assert "CartesianProduct" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_cleaning_plan_has_no_python_and_no_cartesian(spark, small):
    text = plan(cleaning.cleaned(spark, small))
    assert "CartesianProduct" not in text
    assert "EvalPython" not in text


def test_filter_and_projection_reach_the_scan(spark, small):
    df = employees.born_after(spark, small).select("employee_id")
    text = plan(df)
    assert "PushedFilters: [IsNotNull(birth_date), GreaterThan(birth_date" in text
    assert "ReadSchema: struct<employee_id:bigint,birth_date:date>" in text


def test_running_total_by_gender_has_no_unpartitioned_window(spark, small):
    text = plan(employees.salary_running_total_by_gender(spark, small))
    assert "SinglePartition" not in text


def test_rank_by_gender_has_no_unpartitioned_window(spark, small):
    text = plan(employees.salary_rank_by_gender(spark, small))
    assert "SinglePartition" not in text
    assert "CartesianProduct" not in text


def test_consecutive_ids_join_rows_to_broadcast_range_offsets(spark, small):
    text = plan(reports.event_ids_report(spark, small))
    assert "BroadcastHashJoin" in text
    assert "CartesianProduct" not in text


def test_dates_are_cut_without_arrays_of_their_parts(spark, small):
    assert "stringsplit" not in plan(cleaning.parse_dates(spark, small)).lower()
