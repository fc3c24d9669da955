"""Declared schemas of the tables the jobs read.  Nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

LAYOFFS = T.StructType(
    [
        T.StructField("company", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("industry", T.StringType()),
        T.StructField("total_laid_off", T.IntegerType()),
        T.StructField("percentage_laid_off", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("stage", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("funds_raised_millions", T.IntegerType()),
    ]
)

LAYOFF_COLUMNS = [f.name for f in LAYOFFS.fields]

# Cleaned layoffs: the same columns with the date parsed.
CLEAN_LAYOFFS = T.StructType([T.StructField(f.name, T.DateType()) if f.name == "date" else f for f in LAYOFFS.fields])

EMPLOYEE_DEMOGRAPHICS = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("birth_date", T.DateType()),
    ]
)

EMPLOYEE_SALARY = T.StructType(
    [
        T.StructField("employee_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("salary", T.IntegerType()),
        T.StructField("dept_id", T.LongType()),
    ]
)

PARKS_DEPARTMENTS = T.StructType(
    [
        T.StructField("department_id", T.LongType()),
        T.StructField("department_name", T.StringType()),
    ]
)

SALARY_FEED = T.StructType(
    EMPLOYEE_SALARY.fields + [T.StructField("inserted_at", T.TimestampNTZType())]
)

TABLES: dict[str, T.StructType] = {
    "layoffs": LAYOFFS,
    "employee_demographics": EMPLOYEE_DEMOGRAPHICS,
    "employee_salary": EMPLOYEE_SALARY,
    "parks_departments": PARKS_DEPARTMENTS,
    "salary_feed": SALARY_FEED,
}
