"""Every query with an exact answer against its DuckDB reference SQL."""

import pytest
from reference import compare

from rollcall.plans import cleaning, constraints, employees, maintenance, reports, routines
from rollcall.streaming import layoffs as layoffs_stream
from rollcall.streaming import propagate

CASES = [
    (employees.age_math, employees.AGE_MATH_SQL),
    (employees.distinct_first_gender, employees.DISTINCT_FIRST_GENDER_SQL),
    (employees.salary_at_most, employees.SALARY_AT_MOST_SQL),
    (employees.born_after, employees.BORN_AFTER_SQL),
    (employees.name_or_age, employees.NAME_OR_AGE_SQL),
    (employees.born_in_year_text, employees.BORN_IN_YEAR_TEXT_SQL),
    (employees.age_stats_by_gender, employees.AGE_STATS_BY_GENDER_SQL),
    (employees.gender_avg_age_over, employees.GENDER_AVG_AGE_OVER_SQL),
    (employees.manager_salary_over, employees.MANAGER_SALARY_OVER_SQL),
    (employees.nth_oldest, employees.NTH_OLDEST_SQL),
    (employees.inner_join, employees.INNER_JOIN_SQL),
    (employees.right_join, employees.RIGHT_JOIN_SQL),
    (employees.secret_santa, employees.SECRET_SANTA_SQL),
    (employees.department_join, employees.DEPARTMENT_JOIN_SQL),
    (employees.in_department, employees.IN_DEPARTMENT_SQL),
    (employees.salary_vs_average, employees.SALARY_VS_AVERAGE_SQL),
    (employees.avg_of_gender_max_age, employees.AVG_OF_GENDER_MAX_AGE_SQL),
    (employees.gender_avg_salary, employees.GENDER_AVG_SALARY_SQL),
    (employees.gender_pay_gap_sources, employees.GENDER_PAY_GAP_SOURCES_SQL),
    (employees.gender_avg_salary_window, employees.GENDER_AVG_SALARY_WINDOW_SQL),
    (employees.salary_running_total_by_gender, employees.SALARY_RUNNING_TOTAL_SQL),
    (employees.salary_rank_by_gender, employees.SALARY_RANK_SQL),
    (employees.avg_of_gender_avg_salary, employees.AVG_OF_GENDER_AVG_SALARY_SQL),
    (employees.older_high_earners, employees.OLDER_HIGH_EARNERS_SQL),
    (employees.gender_salary_stats, employees.GENDER_SALARY_STATS_SQL),
    (employees.names_union, employees.NAMES_UNION_SQL),
    (employees.names_union_all, employees.NAMES_UNION_ALL_SQL),
    (employees.labels_union, employees.LABELS_UNION_SQL),
    (employees.first_name_lengths, employees.FIRST_NAME_LENGTHS_SQL),
    (employees.name_slices, employees.NAME_SLICES_SQL),
    (employees.first_name_replace, employees.FIRST_NAME_REPLACE_SQL),
    (employees.first_name_locate, employees.FIRST_NAME_LOCATE_SQL),
    (employees.full_name, employees.FULL_NAME_SQL),
    (employees.name_case_and_trim, employees.NAME_CASE_AND_TRIM_SQL),
    (employees.age_bracket, employees.AGE_BRACKET_SQL),
    (employees.raise_and_bonus, employees.RAISE_AND_BONUS_SQL),
    (employees.department_payroll, employees.DEPARTMENT_PAYROLL_SQL),
    (constraints.key_check, constraints.KEY_CHECK_SQL),
    (constraints.not_null_check, constraints.NOT_NULL_CHECK_SQL),
    (constraints.length_check, constraints.LENGTH_CHECK_SQL),
    (maintenance.retention_purge_job, maintenance.RETENTION_PURGE_SQL),
    (maintenance.salary_over_snapshot, maintenance.SALARY_OVER_SNAPSHOT_SQL),
    (maintenance.insert_propagate_job, maintenance.INSERT_PROPAGATE_SQL),
    (routines.large_salaries_query, routines.LARGE_SALARIES_SQL),
    (routines.two_results_query, routines.TWO_RESULTS_SQL),
    (routines.salary_by_employee_query, routines.SALARY_BY_EMPLOYEE_SQL),
    (cleaning.staging_copy, cleaning.STAGING_COPY_SQL),
    (cleaning.occurrence_numbers, cleaning.OCCURRENCE_NUMBERS_SQL),
    (cleaning.find_duplicates, cleaning.SURPLUS_COPIES_SQL),
    (cleaning.find_duplicates_five, cleaning.SURPLUS_COPIES_FIVE_SQL),
    (cleaning.distinct_industries, cleaning.DISTINCT_INDUSTRIES_SQL),
    (cleaning.country_dot_preview, cleaning.COUNTRY_DOT_PREVIEW_SQL),
    (cleaning.crypto_rows, cleaning.CRYPTO_ROWS_SQL),
    (cleaning.missing_industry, cleaning.MISSING_INDUSTRY_SQL),
    (cleaning.backfill_preview, cleaning.BACKFILL_PREVIEW_SQL),
    (cleaning.empty_measures, cleaning.EMPTY_MEASURES_SQL),
    (cleaning.parse_dates, cleaning.PARSE_DATES_SQL),
    (cleaning.spot_check_company_default, cleaning.SPOT_CHECK_COMPANY_SQL),
    (cleaning.company_prefix_default, cleaning.COMPANY_PREFIX_SQL),
    (cleaning.quality_report_job, cleaning.QUALITY_REPORT_SQL),
    (cleaning.clean_layoffs_job, cleaning.CLEAN_LAYOFFS_SQL),
    (cleaning.clean_layoffs_file_order_job, cleaning.CLEAN_LAYOFFS_FILE_ORDER_SQL),
    (maintenance.session_staff_directory, maintenance.SESSION_STAFF_DIRECTORY_SQL),
    (constraints.reconcile_records, constraints.EMPLOYEE_RECORDS_RECONCILE_SQL),
    (reports.company_layoff_waves_report, reports.COMPANY_LAYOFF_WAVES_SQL),
    (reports.layoff_return_times_report, reports.LAYOFF_RETURN_TIMES_SQL),
    (reports.missing_headcount_estimate_report, reports.MISSING_HEADCOUNT_ESTIMATE_SQL),
    (reports.maxima_report, reports.MAXIMA_SQL),
    (reports.full_shutdowns_report, reports.FULL_SHUTDOWNS_SQL),
    (reports.date_range_report, reports.DATE_RANGE_SQL),
    (reports.total_by_company_report, reports.TOTAL_BY_COMPANY_SQL),
    (reports.total_by_industry_report, reports.TOTAL_BY_INDUSTRY_SQL),
    (reports.total_by_stage_report, reports.TOTAL_BY_STAGE_SQL),
    (reports.total_by_year_report, reports.TOTAL_BY_YEAR_SQL),
    (reports.total_by_month_report, reports.TOTAL_BY_MONTH_SQL),
    (reports.rolling_total_report, reports.ROLLING_TOTAL_SQL),
    (reports.rolling_total_by_industry_report, reports.ROLLING_TOTAL_BY_INDUSTRY_SQL),
    (reports.total_by_company_year_report, reports.TOTAL_BY_COMPANY_YEAR_SQL),
    (reports.top_companies_per_year_report, reports.TOP_COMPANIES_PER_YEAR_SQL),
    (reports.top_industries_per_year_report, reports.TOP_INDUSTRIES_PER_YEAR_SQL),
    (reports.distinct_companies_by_year_report, reports.DISTINCT_COMPANIES_BY_YEAR_SQL),
    (reports.event_ids_report, reports.EVENT_IDS_SQL),
    (propagate.insert_propagate_stream_job, maintenance.INSERT_PROPAGATE_SQL),
    (propagate.retention_purge_stream_job, maintenance.PROPAGATE_THEN_PURGE_SQL),
    (layoffs_stream.incremental_clean_job, cleaning.CLEAN_LAYOFFS_SQL),
    (layoffs_stream.rolling_total_stream_job, reports.ROLLING_TOTAL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, small, query, sql):
    ok, message = compare(query(spark, small), sql, small)
    assert ok, message


ODD_CASES = [c for c in CASES if c[0].__module__.endswith(("cleaning", "reports"))]


@pytest.mark.parametrize("query,sql", ODD_CASES, ids=[q.__name__ for q, _ in ODD_CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, query, sql):
    ok, message = compare(query(spark, odd), sql, odd)
    assert ok, message


LARGEST_FIRST = lambda column: lambda r: (r[column] is None, -(r[column] or 0))
NULL_FIRST = lambda v: (v is not None, v or 0)
ORDERS = [
    (employees.by_gender_age, lambda r: (r["gender"] is not None, (r["gender"] or "").lower(), NULL_FIRST(r["age"]))),
    (reports.full_shutdowns_report, LARGEST_FIRST("funds_raised_millions")),
    (reports.total_by_company_report, LARGEST_FIRST("total_laid_off")),
    (reports.total_by_industry_report, LARGEST_FIRST("total_laid_off")),
    (reports.total_by_stage_report, LARGEST_FIRST("total_laid_off")),
    (reports.total_by_company_year_report, LARGEST_FIRST("total_laid_off")),
    (reports.total_by_year_report, LARGEST_FIRST("years")),
    (reports.total_by_month_report, lambda r: r["month"]),
    (employees.first_name_lengths, lambda r: NULL_FIRST(r[-1])),
]


@pytest.mark.parametrize("query,key", ORDERS, ids=[q.__name__ for q, _ in ORDERS])
def test_rows_come_in_the_promised_order(spark, odd, query, key):
    keys = [key(row) for row in query(spark, odd).collect()]
    assert keys == sorted(keys) and len(set(keys)) > 1
