"""Queries over the employee tables: filters, joins, aggregates, windows,
unions and string functions.

Text compares ignoring case and accents (leading and trailing spaces count)
wherever values are matched or grouped; groups show their binary-smallest
spelling.  Averages of integers are exact ``decimal(14,4)`` values rounded
half up.  No join carries a broadcast hint: the planner broadcasts a side
only when its measured size is under the configured threshold.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.numeric import avg_of_exact, long_arith, times_rate
from rollcall.functions.text import byte_length, ci, ci_contains, ci_equals, ci_locate, concat_strict
from rollcall.operators.grouping import collated_aggregate, collated_distinct, exact_mean
from rollcall.operators.ordered import join_null_safe, row_number_by_key, running_sum_by_key
from rollcall.plans.reference_sql import exact_mean as exact_mean_sql
from rollcall.plans.reference_sql import fold
from rollcall.sources import tables
from rollcall.sources.schemas import EMPLOYEE_DEMOGRAPHICS, EMPLOYEE_SALARY
from rollcall.sources.snapshots import snapshot

DEM_COLS = [f.name for f in EMPLOYEE_DEMOGRAPHICS.fields]
SAL_COLS = [f.name for f in EMPLOYEE_SALARY.fields]


def _prefixed(df: DataFrame, prefix: str) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) for c in df.columns])


def _joined(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demographics and pay rows paired on equal employee_id (one row per pair)."""
    dem = tables.demographics(spark, base_dir)
    sal = tables.salaries(spark, base_dir).select("employee_id", "occupation", "salary", "dept_id")
    return dem.join(sal, "employee_id")


def _stats(df: DataFrame, key: str, value: str, names: dict[str, str]) -> DataFrame:
    """Mean, max, min and count of ``value`` per spelling group of ``key``."""
    return collated_aggregate(
        df,
        [key],
        partial={
            "__s": F.sum(value),
            "__n": F.count(value),
            "__mx": F.max(value),
            "__mn": F.min(value),
        },
        final={
            names["avg"]: exact_mean(F.sum("__s"), F.sum("__n")),
            names["max"]: F.max("__mx"),
            names["min"]: F.min("__mn"),
            names["count"]: F.sum("__n").cast("bigint"),
            "__sum": F.sum("__s"),
        },
    )


# ------------------------------------------------------------------ select and where


def age_math(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(age + 10) * 10 + 10`` in 64-bit integers."""
    dem = tables.demographics(spark, base_dir)
    return dem.select(
        "employee_id", "first_name", "last_name", "birth_date", "age",
        ((long_arith("age") + 10) * 10 + 10).alias("age_calc"),
    )


def distinct_first_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    return collated_distinct(tables.demographics(spark, base_dir).select("first_name", "gender"), ["first_name", "gender"])


def salary_at_most(spark: SparkSession, base_dir: str, limit: int = 50000) -> DataFrame:
    return tables.salaries(spark, base_dir).where(F.col("salary") <= limit)


def born_after(spark: SparkSession, base_dir: str, day: dt.date = dt.date(1985, 1, 1)) -> DataFrame:
    return tables.demographics(spark, base_dir).where(F.col("birth_date") > F.lit(day))


def name_or_age(spark: SparkSession, base_dir: str, first_name: str = "Nerys") -> DataFrame:
    """``(first_name = name AND age = 44) OR age > 55``; unknown drops the row."""
    dem = tables.demographics(spark, base_dir)
    return dem.where((ci_equals("first_name", first_name) & (F.col("age") == 44)) | (F.col("age") > 55))


def born_in_year_text(spark: SparkSession, base_dir: str, year_prefix: str = "1989") -> DataFrame:
    """Birth date written as ISO text starts with ``year_prefix``."""
    dem = tables.demographics(spark, base_dir)
    return dem.where(F.col("birth_date").cast("string").startswith(year_prefix))


# ------------------------------------------------------------------ group by and having


def age_stats_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    names = {"avg": "avg_age", "max": "max_age", "min": "min_age", "count": "count_age"}
    return _stats(tables.demographics(spark, base_dir), "gender", "age", names).drop("__sum")


def by_gender_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """All rows ordered by gender (ignoring case and accents), then age, NULL first."""
    dem = tables.demographics(spark, base_dir)
    # The employee number breaks ties, so that one gender and age sort in many tasks.
    return dem.orderBy(ci("gender").asc_nulls_first(), F.col("age").asc_nulls_first(), "employee_id")


def gender_avg_age_over(spark: SparkSession, base_dir: str, threshold: int = 40) -> DataFrame:
    names = {"avg": "avg_age", "max": "__max", "min": "__min", "count": "__count"}
    stats = _stats(tables.demographics(spark, base_dir), "gender", "age", names)
    return stats.where(F.col("__sum") > F.col("__count") * threshold).select("gender", "avg_age")


def manager_salary_over(spark: SparkSession, base_dir: str, threshold: int = 75000) -> DataFrame:
    """Titles containing 'manager' whose exact mean salary is above ``threshold``."""
    sal = tables.salaries(spark, base_dir).where(ci_contains("occupation", "manager"))
    names = {"avg": "avg_salary", "max": "__max", "min": "__min", "count": "__count"}
    stats = _stats(sal, "occupation", "salary", names)
    return stats.where(F.col("__sum") > F.col("__count") * threshold).select("occupation", "avg_salary")


def nth_oldest(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """``ORDER BY age DESC LIMIT n-1, 1``: a bounded top-n, no full sort."""
    dem = tables.demographics(spark, base_dir)
    return dem.orderBy(F.col("age").desc_nulls_last(), F.col("employee_id").asc()).offset(n - 1).limit(1)


# ------------------------------------------------------------------ joins


def inner_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return _joined(spark, base_dir).select("employee_id", "age", "occupation")


def right_join(spark: SparkSession, base_dir: str) -> DataFrame:
    dem = _prefixed(tables.demographics(spark, base_dir), "dem_")
    sal = _prefixed(tables.salaries(spark, base_dir), "sal_")
    return dem.join(sal, dem["dem_employee_id"] == sal["sal_employee_id"], "right")


def secret_santa(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pair each pay row with the pay rows whose employee_id is exactly one higher."""
    sal = tables.salaries(spark, base_dir)
    santa = sal.select(
        F.col("employee_id").alias("emp_santa"),
        F.col("first_name").alias("first_name_santa"),
        F.col("last_name").alias("last_name_santa"),
    )
    emp = sal.select(
        F.col("employee_id").alias("emp_name"),
        F.col("first_name").alias("first_name_emp"),
        F.col("last_name").alias("last_name_emp"),
    )
    return santa.join(emp, santa["emp_santa"] + 1 == emp["emp_name"])


def department_join(spark: SparkSession, base_dir: str) -> DataFrame:
    dem = _prefixed(tables.demographics(spark, base_dir), "dem_")
    sal = _prefixed(tables.salaries(spark, base_dir), "sal_")
    pd = tables.departments(spark, base_dir)
    return dem.join(sal, dem["dem_employee_id"] == sal["sal_employee_id"]).join(
        pd, F.col("sal_dept_id") == pd["department_id"]
    )


def in_department(spark: SparkSession, base_dir: str, dept_id: int = 1) -> DataFrame:
    """``WHERE employee_id IN (SELECT employee_id FROM salary WHERE dept_id = d)``."""
    sal = tables.salaries(spark, base_dir).where(F.col("dept_id") == dept_id)
    return tables.demographics(spark, base_dir).join(sal, "employee_id", "left_semi")


def older_high_earners(spark: SparkSession, base_dir: str) -> DataFrame:
    dem = tables.demographics(spark, base_dir).where(F.col("birth_date") > F.lit(dt.date(1985, 1, 1)))
    sal = tables.salaries(spark, base_dir).where(F.col("salary") > 50000)
    return dem.select("employee_id", "gender", "birth_date").join(
        sal.select(F.col("employee_id").alias("sal_employee_id"), "salary"),
        F.col("employee_id") == F.col("sal_employee_id"),
    )


# ------------------------------------------------------------------ subqueries and CTEs


def salary_vs_average(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each pay row beside the table-wide mean salary (an uncorrelated scalar subquery)."""
    sal = tables.salaries(spark, base_dir)
    mean = sal.agg(exact_mean(F.sum("salary"), F.count("salary")).alias("m")).scalar()
    return sal.select("employee_id", "first_name", "salary", mean.alias("avg_salary"))


def avg_of_gender_max_age(spark: SparkSession, base_dir: str) -> DataFrame:
    maxima = collated_aggregate(
        tables.demographics(spark, base_dir), ["gender"], partial={"__m": F.max("age")}, final={"max_age": F.max("__m")}
    )
    return maxima.agg(exact_mean(F.sum("max_age"), F.count("max_age")).alias("avg_max_age"))


def gender_avg_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    names = {"avg": "avg_salary", "max": "__max", "min": "__min", "count": "__count"}
    return _stats(_joined(spark, base_dir), "gender", "salary", names).select("gender", "avg_salary")


def avg_of_gender_avg_salary(spark: SparkSession, base_dir: str) -> DataFrame:
    """CTE of per-gender mean salaries, then the mean of those means."""
    per_gender = gender_avg_salary(spark, base_dir)
    return per_gender.agg(avg_of_exact("avg_salary").alias("avg_of_avg"))


def gender_salary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """``WITH cte (gender, avg_sal, max_sal, min_sal, count_sal) AS (...)``: columns renamed by position."""
    names = {"avg": "a", "max": "b", "min": "c", "count": "d"}
    stats = _stats(_joined(spark, base_dir), "gender", "salary", names).select("gender", "a", "b", "c", "d")
    return stats.toDF("gender", "avg_sal", "max_sal", "min_sal", "count_sal")


def gender_pay_gap_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split the gap between men's and women's mean salary by occupation, into different jobs and different pay.

    For each occupation, ``from_jobs`` is the difference in the shares of men and women who have it, times its mean
    pay; ``from_pay`` is the difference in their pay for it, times its mean share.  All of them add up to the
    gap.  Where one gender has nobody in an occupation, the other's mean stands for both.
    """
    paid = _joined(spark, base_dir).where("salary IS NOT NULL")
    sides = {"men": ci_equals("gender", "male"), "women": ci_equals("gender", "female")}
    partial = {side: F.count_if(test) for side, test in sides.items()} | {f"__{side}": F.sum(F.when(test, F.col("salary"))) for side, test in sides.items()}
    jobs = collated_aggregate(paid.where(sides["men"] | sides["women"]), ["occupation"], partial=partial, final={c: F.sum(c) for c in partial})
    total = jobs.agg(F.sum("men").alias("__all_men"), F.sum("women").alias("__all_women")).where("__all_men > 0 AND __all_women > 0")
    jobs = jobs.crossJoin(F.broadcast(total))  # one row
    for side in sides:
        jobs = jobs.withColumn(f"avg_{side}", F.when(F.col(side) > 0, F.col(f"__{side}") / F.col(side))).withColumn(f"__share_{side}", F.col(side) / F.col(f"__all_{side}"))
    men, women = F.coalesce("avg_men", "avg_women"), F.coalesce("avg_women", "avg_men")
    share_men, share_women = F.col("__share_men"), F.col("__share_women")
    return jobs.select(
        "occupation",
        "men",
        "women",
        "avg_men",
        "avg_women",
        ((share_men - share_women) * (men + women) / 2).alias("from_jobs"),
        ((men - women) * (share_men + share_women) / 2).alias("from_pay"),
    )


# ------------------------------------------------------------------ windows


def gender_avg_salary_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """``AVG(salary) OVER (PARTITION BY gender)`` on every joined row.

    The per-gender means come from a two-step aggregate and are joined back,
    so a gender holding half the rows is never one task's window.  They are written
    first: the planner then knows their size and sends the few rows to all tasks,
    instead of shuffling everyone by gender.
    """
    joined = _joined(spark, base_dir)
    means = snapshot(gender_avg_salary(spark, base_dir), "gender_avg_salary").select(ci("gender").alias("__g"), "avg_salary")
    keyed = joined.select("employee_id", "first_name", "last_name", "gender", ci("gender").alias("__g"))
    return join_null_safe(keyed, means, ["__g"]).drop("__g")


def salary_running_total_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """``SUM(salary) OVER (PARTITION BY gender ORDER BY employee_id)`` with a RANGE frame."""
    joined = _joined(spark, base_dir).select("employee_id", "first_name", "last_name", "gender", "salary")
    return running_sum_by_key(joined, [ci("gender")], "employee_id", "salary", "rolling_total")


def salary_rank_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROW_NUMBER, RANK and DENSE_RANK of salary (descending, NULL last) per gender.

    Ranks come from a histogram of (gender, salary): rank is one plus the
    rows with a higher salary, dense rank one plus the distinct higher
    salaries.  Row numbers add each row's place among equal salaries, ordered
    by employee_id, computed in bounded buckets of ids.
    """
    joined = _joined(spark, base_dir).select("employee_id", "first_name", "last_name", "gender", "salary")
    keyed = joined.withColumn("__g", ci("gender"))
    hist = keyed.groupBy("__g", "salary").agg(F.count(F.lit(1)).alias("__n"))
    order = Window.partitionBy("__g").orderBy(F.col("salary").desc_nulls_last())
    ranks = hist.select(
        "__g",
        "salary",
        (F.coalesce(F.sum("__n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int")
        .alias("rank_num"),
        F.row_number().over(order).alias("dense_rank_num"),
    )
    numbered = row_number_by_key(keyed, [F.col("__g"), F.col("salary")], "employee_id", "__pos")
    out = join_null_safe(numbered, ranks, ["__g", "salary"])
    return out.select(
        "employee_id", "first_name", "last_name", "gender", "salary",
        (F.col("rank_num") + F.col("__pos") - 1).cast("int").alias("row_num"),
        "rank_num",
        F.col("dense_rank_num").cast("int"),
    )


# ------------------------------------------------------------------ unions


def names_union_all(spark: SparkSession, base_dir: str) -> DataFrame:
    dem = tables.demographics(spark, base_dir).select("first_name", "last_name")
    sal = tables.salaries(spark, base_dir).select("first_name", "last_name")
    return dem.union(sal)


def names_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return collated_distinct(names_union_all(spark, base_dir), ["first_name", "last_name"])


def labels_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Older men, older women and highly paid employees, combined without duplicates."""
    dem = tables.demographics(spark, base_dir)
    sal = tables.salaries(spark, base_dir)
    parts = [
        dem.where((F.col("age") > 40) & ci_equals("gender", "Male")).select(
            "first_name", "last_name", F.lit("Old Man").alias("label")
        ),
        dem.where((F.col("age") > 40) & ci_equals("gender", "Female")).select(
            "first_name", "last_name", F.lit("Old Lady").alias("label")
        ),
        sal.where(F.col("salary") > 70000).select(
            "first_name", "last_name", F.lit("Highly Paid Employee").alias("label")
        ),
    ]
    combined = collated_distinct(reduce(DataFrame.union, parts), ["first_name", "last_name", "label"])
    return combined.orderBy(ci("first_name").asc_nulls_first(), ci("last_name").asc_nulls_first())


# ------------------------------------------------------------------ string functions


def first_name_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    dem = tables.demographics(spark, base_dir)
    return dem.select("employee_id", "first_name", byte_length("first_name").alias("name_length")).orderBy(
        F.col("name_length").asc_nulls_first(), "employee_id"
    )


def name_slices(spark: SparkSession, base_dir: str) -> DataFrame:
    dem = tables.demographics(spark, base_dir)
    name = F.col("first_name")
    return dem.select(
        "employee_id",
        "first_name",
        F.left(name, F.lit(4)).alias("left4"),
        F.right(name, F.lit(4)).alias("right4"),
        F.substring(name, 3, 2).alias("mid2"),
        "birth_date",
        F.substring(F.col("birth_date").cast("string"), 6, 2).alias("birth_month"),
    )


def first_name_replace(spark: SparkSession, base_dir: str) -> DataFrame:
    """``REPLACE(first_name, 'a', 'z')``: case-sensitive, on the plain string."""
    dem = tables.demographics(spark, base_dir)
    return dem.select("employee_id", "first_name", F.replace("first_name", F.lit("a"), F.lit("z")).alias("replaced"))


def first_name_locate(spark: SparkSession, base_dir: str, needle: str = "An") -> DataFrame:
    """``LOCATE(needle, first_name)`` ignoring case and accents; 0 when absent."""
    dem = tables.demographics(spark, base_dir)
    pos = F.when(F.col("first_name").isNotNull(), ci_locate(needle, "first_name"))
    return dem.select("employee_id", "first_name", pos.cast("int").alias("position"))


def full_name(spark: SparkSession, base_dir: str) -> DataFrame:
    dem = tables.demographics(spark, base_dir)
    return dem.select(
        "employee_id", "first_name", "last_name",
        concat_strict("first_name", F.lit(" "), "last_name").alias("full_name"),
    )


def name_case_and_trim(spark: SparkSession, base_dir: str) -> DataFrame:
    dem = tables.demographics(spark, base_dir)
    name = F.col("first_name")
    return dem.select(
        "employee_id",
        "first_name",
        F.upper(name).alias("upper_name"),
        F.lower(name).alias("lower_name"),
        F.trim(name).alias("trimmed"),
        F.ltrim(name).alias("ltrimmed"),
        F.rtrim(name).alias("rtrimmed"),
    )


# ------------------------------------------------------------------ CASE


def age_bracket(spark: SparkSession, base_dir: str) -> DataFrame:
    """First matching bracket wins, so 50 is 'Old'."""
    dem = tables.demographics(spark, base_dir)
    age = F.col("age")
    bracket = (
        F.when(age <= 30, "Young")
        .when(age.between(31, 50), "Old")
        .when(age >= 50, "On Death's Door")
    )
    return dem.select("employee_id", "first_name", "last_name", "age", bracket.alias("age_bracket"))


def raise_and_bonus(spark: SparkSession, base_dir: str, bonus_dept: int = 6) -> DataFrame:
    """Exact raises by pay band (none at exactly 50,000) and a bonus for one department."""
    sal = tables.salaries(spark, base_dir)
    salary = F.col("salary")
    new_salary = F.when(salary < 50000, times_rate(salary, "1.05")).when(salary > 50000, times_rate(salary, "1.07"))
    bonus = F.when(F.col("dept_id") == bonus_dept, times_rate(salary, "0.10"))
    return sal.select(
        "employee_id", "first_name", "last_name", "salary",
        new_salary.cast("decimal(14,2)").alias("new_salary"),
        bonus.cast("decimal(13,2)").alias("bonus"),
    )


# ------------------------------------------------------------------ departments


def department_payroll(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pay rows, total and mean salary per department, departments without staff included.

    Pay rows are aggregated per dept_id first; only that small result meets
    the department table.
    """
    per_dept = (
        tables.salaries(spark, base_dir)
        .where(F.col("dept_id").isNotNull())
        .groupBy("dept_id")
        .agg(
            F.count(F.lit(1)).alias("__rows"),
            F.sum("salary").alias("__sum"),
            F.count("salary").alias("__n"),
        )
    )
    pd = tables.departments(spark, base_dir)
    joined = pd.join(per_dept, pd["department_id"] == per_dept["dept_id"], "left")
    return joined.select(
        "department_id",
        "department_name",
        F.coalesce(F.col("__rows"), F.lit(0)).cast("bigint").alias("pay_rows"),
        F.col("__sum").cast("bigint").alias("total_salary"),
        exact_mean(F.col("__sum"), F.coalesce(F.col("__n"), F.lit(0))).alias("avg_salary"),
    )


# ------------------------------------------------------------------ reference SQL (DuckDB)

_F = fold
_JOINED = "employee_demographics dem JOIN employee_salary sal ON dem.employee_id = sal.employee_id"

AGE_MATH_SQL = """
SELECT employee_id, first_name, last_name, birth_date, age,
       (CAST(age AS BIGINT) + 10) * 10 + 10 AS age_calc FROM employee_demographics"""

DISTINCT_FIRST_GENDER_SQL = f"""
SELECT min(first_name) AS first_name, min(gender) AS gender FROM employee_demographics
GROUP BY {_F('first_name')}, {_F('gender')}"""

SALARY_AT_MOST_SQL = "SELECT * FROM employee_salary WHERE salary <= 50000"

BORN_AFTER_SQL = "SELECT * FROM employee_demographics WHERE birth_date > DATE '1985-01-01'"

NAME_OR_AGE_SQL = f"""
SELECT * FROM employee_demographics
WHERE ({_F('first_name')} = 'nerys' AND age = 44) OR age > 55"""

BORN_IN_YEAR_TEXT_SQL = "SELECT * FROM employee_demographics WHERE CAST(birth_date AS VARCHAR) LIKE '1989%'"

AGE_STATS_BY_GENDER_SQL = f"""
SELECT min(gender) AS gender,
       CASE WHEN count(age) > 0 THEN {exact_mean_sql('sum(age)', 'count(age)')} END AS avg_age,
       max(age) AS max_age, min(age) AS min_age, CAST(count(age) AS BIGINT) AS count_age
FROM employee_demographics GROUP BY {_F('gender')}"""

GENDER_AVG_AGE_OVER_SQL = f"""
SELECT min(gender) AS gender, {exact_mean_sql('sum(age)', 'count(age)')} AS avg_age
FROM employee_demographics GROUP BY {_F('gender')}
HAVING count(age) > 0 AND sum(age) > 40 * count(age)"""

MANAGER_SALARY_OVER_SQL = f"""
SELECT min(occupation) AS occupation, {exact_mean_sql('sum(salary)', 'count(salary)')} AS avg_salary
FROM employee_salary WHERE {_F('occupation')} LIKE '%manager%'
GROUP BY {_F('occupation')}
HAVING count(salary) > 0 AND sum(salary) > 75000 * count(salary)"""

NTH_OLDEST_SQL = """
SELECT * FROM employee_demographics ORDER BY age DESC NULLS LAST, employee_id LIMIT 1 OFFSET 2"""

INNER_JOIN_SQL = f"SELECT dem.employee_id, dem.age, sal.occupation FROM {_JOINED}"

RIGHT_JOIN_SQL = """
SELECT dem.employee_id AS dem_employee_id, dem.first_name AS dem_first_name, dem.last_name AS dem_last_name,
       dem.age AS dem_age, dem.gender AS dem_gender, dem.birth_date AS dem_birth_date,
       sal.employee_id AS sal_employee_id, sal.first_name AS sal_first_name, sal.last_name AS sal_last_name,
       sal.occupation AS sal_occupation, sal.salary AS sal_salary, sal.dept_id AS sal_dept_id
FROM employee_demographics dem RIGHT JOIN employee_salary sal ON dem.employee_id = sal.employee_id"""

SECRET_SANTA_SQL = """
SELECT a.employee_id AS emp_santa, a.first_name AS first_name_santa, a.last_name AS last_name_santa,
       b.employee_id AS emp_name, b.first_name AS first_name_emp, b.last_name AS last_name_emp
FROM employee_salary a JOIN employee_salary b ON a.employee_id + 1 = b.employee_id"""

DEPARTMENT_JOIN_SQL = """
SELECT dem.employee_id AS dem_employee_id, dem.first_name AS dem_first_name, dem.last_name AS dem_last_name,
       dem.age AS dem_age, dem.gender AS dem_gender, dem.birth_date AS dem_birth_date,
       sal.employee_id AS sal_employee_id, sal.first_name AS sal_first_name, sal.last_name AS sal_last_name,
       sal.occupation AS sal_occupation, sal.salary AS sal_salary, sal.dept_id AS sal_dept_id,
       pd.department_id, pd.department_name
FROM employee_demographics dem JOIN employee_salary sal ON dem.employee_id = sal.employee_id
JOIN parks_departments pd ON sal.dept_id = pd.department_id"""

IN_DEPARTMENT_SQL = """
SELECT * FROM employee_demographics
WHERE employee_id IN (SELECT employee_id FROM employee_salary WHERE dept_id = 1)"""

OLDER_HIGH_EARNERS_SQL = """
SELECT d.employee_id, d.gender, d.birth_date, s.employee_id AS sal_employee_id, s.salary
FROM (SELECT employee_id, gender, birth_date FROM employee_demographics WHERE birth_date > DATE '1985-01-01') d
JOIN (SELECT employee_id, salary FROM employee_salary WHERE salary > 50000) s ON d.employee_id = s.employee_id"""

SALARY_VS_AVERAGE_SQL = f"""
SELECT employee_id, first_name, salary,
       (SELECT {exact_mean_sql('sum(salary)', 'count(salary)')} FROM employee_salary) AS avg_salary
FROM employee_salary"""

AVG_OF_GENDER_MAX_AGE_SQL = f"""
SELECT CASE WHEN count(m) > 0 THEN {exact_mean_sql('sum(m)', 'count(m)')} END AS avg_max_age
FROM (SELECT max(age) AS m FROM employee_demographics GROUP BY {_F('gender')})"""

_GENDER_SALARY = f"""
SELECT min(dem.gender) AS gender,
       CASE WHEN count(sal.salary) > 0 THEN {exact_mean_sql('sum(sal.salary)', 'count(sal.salary)')} END AS avg_salary,
       max(sal.salary) AS max_sal, min(sal.salary) AS min_sal, CAST(count(sal.salary) AS BIGINT) AS count_sal
FROM {_JOINED} GROUP BY {_F('dem.gender')}"""

GENDER_AVG_SALARY_SQL = f"SELECT gender, avg_salary FROM ({_GENDER_SALARY})"

AVG_OF_GENDER_AVG_SALARY_SQL = f"""
SELECT CAST(round(avg(avg_salary), 8) AS DECIMAL(18,8)) AS avg_of_avg FROM ({_GENDER_SALARY})"""

GENDER_SALARY_STATS_SQL = f"""
SELECT gender, avg_salary AS avg_sal, max_sal, min_sal, count_sal FROM ({_GENDER_SALARY})"""

GENDER_AVG_SALARY_WINDOW_SQL = f"""
WITH g AS (SELECT {_F('dem.gender')} AS k,
                  {exact_mean_sql('sum(sal.salary)', 'count(sal.salary)')} AS avg_salary
           FROM {_JOINED} GROUP BY 1 HAVING count(sal.salary) > 0)
SELECT dem.employee_id, dem.first_name, dem.last_name, dem.gender, g.avg_salary
FROM {_JOINED} LEFT JOIN g ON {_F('dem.gender')} IS NOT DISTINCT FROM g.k"""

SALARY_RUNNING_TOTAL_SQL = f"""
SELECT dem.employee_id, dem.first_name, dem.last_name, dem.gender, sal.salary,
       CAST(sum(sal.salary) OVER (PARTITION BY {_F('dem.gender')} ORDER BY dem.employee_id) AS BIGINT) AS rolling_total
FROM {_JOINED}"""

SALARY_RANK_SQL = f"""
SELECT dem.employee_id, dem.first_name, dem.last_name, dem.gender, sal.salary,
  CAST(row_number() OVER (PARTITION BY {_F('dem.gender')} ORDER BY sal.salary DESC NULLS LAST, dem.employee_id) AS INTEGER) AS row_num,
  CAST(rank() OVER (PARTITION BY {_F('dem.gender')} ORDER BY sal.salary DESC NULLS LAST) AS INTEGER) AS rank_num,
  CAST(dense_rank() OVER (PARTITION BY {_F('dem.gender')} ORDER BY sal.salary DESC NULLS LAST) AS INTEGER) AS dense_rank_num
FROM {_JOINED}"""

NAMES_UNION_ALL_SQL = """
SELECT first_name, last_name FROM employee_demographics
UNION ALL SELECT first_name, last_name FROM employee_salary"""

NAMES_UNION_SQL = f"""
SELECT min(first_name) AS first_name, min(last_name) AS last_name FROM ({NAMES_UNION_ALL_SQL})
GROUP BY {_F('first_name')}, {_F('last_name')}"""

LABELS_UNION_SQL = f"""
SELECT min(first_name) AS first_name, min(last_name) AS last_name, min(label) AS label FROM (
  SELECT first_name, last_name, 'Old Man' AS label FROM employee_demographics WHERE age > 40 AND {_F('gender')} = 'male'
  UNION ALL
  SELECT first_name, last_name, 'Old Lady' FROM employee_demographics WHERE age > 40 AND {_F('gender')} = 'female'
  UNION ALL
  SELECT first_name, last_name, 'Highly Paid Employee' FROM employee_salary WHERE salary > 70000)
GROUP BY {_F('first_name')}, {_F('last_name')}, {_F('label')}"""

FIRST_NAME_LENGTHS_SQL = """
SELECT employee_id, first_name, CAST(strlen(first_name) AS INTEGER) AS name_length FROM employee_demographics"""

NAME_SLICES_SQL = """
SELECT employee_id, first_name, left(first_name, 4) AS left4, right(first_name, 4) AS right4,
       substring(first_name, 3, 2) AS mid2, birth_date,
       substring(CAST(birth_date AS VARCHAR), 6, 2) AS birth_month
FROM employee_demographics"""

FIRST_NAME_REPLACE_SQL = """
SELECT employee_id, first_name, replace(first_name, 'a', 'z') AS replaced FROM employee_demographics"""

FIRST_NAME_LOCATE_SQL = f"""
SELECT employee_id, first_name, CAST(strpos({_F('first_name')}, 'an') AS INTEGER) AS position
FROM employee_demographics"""

FULL_NAME_SQL = """
SELECT employee_id, first_name, last_name, first_name || ' ' || last_name AS full_name FROM employee_demographics"""

NAME_CASE_AND_TRIM_SQL = """
SELECT employee_id, first_name, upper(first_name) AS upper_name, lower(first_name) AS lower_name,
       trim(first_name, ' ') AS trimmed, ltrim(first_name, ' ') AS ltrimmed, rtrim(first_name, ' ') AS rtrimmed
FROM employee_demographics"""

AGE_BRACKET_SQL = """
SELECT employee_id, first_name, last_name, age,
       CASE WHEN age <= 30 THEN 'Young' WHEN age BETWEEN 31 AND 50 THEN 'Old'
            WHEN age >= 50 THEN 'On Death''s Door' END AS age_bracket
FROM employee_demographics"""

RAISE_AND_BONUS_SQL = """
SELECT employee_id, first_name, last_name, salary,
       CAST(CASE WHEN salary < 50000 THEN CAST(salary AS DECIMAL(10,0)) * 1.05
                 WHEN salary > 50000 THEN CAST(salary AS DECIMAL(10,0)) * 1.07 END AS DECIMAL(14,2)) AS new_salary,
       CAST(CASE WHEN dept_id = 6 THEN CAST(salary AS DECIMAL(10,0)) * 0.10 END AS DECIMAL(13,2)) AS bonus
FROM employee_salary"""

DEPARTMENT_PAYROLL_SQL = f"""
SELECT pd.department_id, pd.department_name, CAST(count(sal.employee_id) AS BIGINT) AS pay_rows,
       CAST(sum(sal.salary) AS BIGINT) AS total_salary,
       CASE WHEN count(sal.salary) > 0 THEN {exact_mean_sql('sum(sal.salary)', 'count(sal.salary)')} END AS avg_salary
FROM parks_departments pd LEFT JOIN employee_salary sal ON sal.dept_id = pd.department_id
GROUP BY pd.department_id, pd.department_name"""

GENDER_PAY_GAP_SOURCES_SQL = f"""
WITH paid AS (SELECT occupation, salary, {fold('gender')} = 'male' AS man FROM employee_demographics
              JOIN employee_salary USING (employee_id) WHERE salary IS NOT NULL AND {fold('gender')} IN ('male', 'female')),
jobs AS (SELECT min(occupation) AS occupation, count(*) FILTER (man) AS men, count(*) FILTER (NOT man) AS women,
                avg(salary) FILTER (man) AS avg_men, avg(salary) FILTER (NOT man) AS avg_women
         FROM paid GROUP BY {fold('occupation')}),
shares AS (SELECT *, men / sum(men) OVER () AS m, women / sum(women) OVER () AS w,
                  coalesce(avg_men, avg_women) AS a, coalesce(avg_women, avg_men) AS b FROM jobs)
SELECT occupation, men, women, avg_men, avg_women, (m - w) * (a + b) / 2 AS from_jobs, (a - b) * (m + w) / 2 AS from_pay
FROM shares WHERE (SELECT bool_or(man) AND bool_or(NOT man) FROM paid)"""
