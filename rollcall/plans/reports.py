"""Exploratory reports over the cleaned layoffs table.

Every report takes the cleaned DataFrame, so it can run on a written snapshot
or directly on the cleaning plan.  Totals are sums of ``total_laid_off`` as
``bigint``, NULL when every value in the group is NULL.  Company, industry and
stage group ignoring case and accents and show the binary-smallest spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.numeric import text_as_number
from rollcall.functions.text import ci
from rollcall.operators.grouping import collated_aggregate, collated_totals, running_total, top_k_per_group
from rollcall.operators.keys import consecutive_ids
from rollcall.operators.spelling import canonicalize
from rollcall.plans.cleaning import CLEAN_LAYOFFS_SQL, cleaned
from rollcall.plans.reference_sql import fold
from rollcall.sources.snapshots import snapshot

MEASURE = "total_laid_off"


def maxima(df: DataFrame) -> DataFrame:
    """Largest headcount, and largest percentage in text order (the column stays text)."""
    return df.agg(
        F.max(MEASURE).alias("max_total_laid_off"),
        F.max("percentage_laid_off").alias("max_percentage_laid_off"),
    )


def full_shutdowns(df: DataFrame) -> DataFrame:
    """Rows where the whole company was laid off, best funded first."""
    shutdowns = df.where(text_as_number("percentage_laid_off") == 1)
    # The other columns break ties, so that rows of equal or unknown funds sort in many tasks.
    ties = [c for c in shutdowns.columns if c != "funds_raised_millions"]
    return shutdowns.orderBy(F.col("funds_raised_millions").desc_nulls_last(), *ties)


def date_range(df: DataFrame) -> DataFrame:
    return df.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def total_by(df: DataFrame, column: str) -> DataFrame:
    """Total laid off per spelling group of ``column``, largest first, NULL last.

    The column breaks ties, so that the groups without a total sort in many tasks.
    """
    return collated_totals(df, [column], [], MEASURE, MEASURE).orderBy(F.col(MEASURE).desc_nulls_last(), column)


def total_by_year(df: DataFrame) -> DataFrame:
    return (
        df.groupBy(F.year("date").alias("years"))
        .agg(F.sum(MEASURE).cast("bigint").alias(MEASURE))
        .orderBy(F.col("years").desc_nulls_last())
    )


def _monthly(df: DataFrame, out: str, text_keys: list[str] | None = None) -> DataFrame:
    dated = df.where(F.col("date").isNotNull()).withColumn("month", F.date_format("date", "yyyy-MM"))
    if text_keys:
        return collated_totals(dated, text_keys, ["month"], MEASURE, out)
    return dated.groupBy("month").agg(F.sum(MEASURE).cast("bigint").alias(out))


def total_by_month(df: DataFrame) -> DataFrame:
    return _monthly(df, MEASURE).orderBy("month")


def rolling_total(df: DataFrame) -> DataFrame:
    """Monthly totals and their running sum over all months, never reset.

    The window runs over one row per month, so its single partition is
    bounded by the calendar, not by the data.
    """
    monthly = _monthly(df, "total_off")
    return running_total(monthly, "month", "total_off", "rolling_total").orderBy("month")


def rolling_total_by_industry(df: DataFrame) -> DataFrame:
    """Monthly totals per industry and their running sum.

    An industry may be spelled differently from month to month: equal spellings share one running sum
    and show the smallest of them all. The windows see one row per industry and month.
    """
    industry = Window.partitionBy(ci("industry"))
    monthly = _monthly(df, "total_off", ["industry"]).withColumn("shown", F.min("industry").over(industry))
    rolling = F.sum("total_off").over(industry.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return monthly.select(F.col("shown").alias("industry"), "month", "total_off", rolling.cast("bigint").alias("rolling_total"))


def company_layoff_waves(df: DataFrame, gap_days: int = 30) -> DataFrame:
    """Waves of each company's layoff reports: a report more than ``gap_days`` after the one before begins a new wave.

    Rows without company or date are left out. The windows see one row per company and day.
    """
    known = canonicalize(df.where("company IS NOT NULL AND date IS NOT NULL").select("company", "date", MEASURE), "company")
    days = known.groupBy("company", "date").agg(F.count("*").alias("reports"), F.sum(MEASURE).alias(MEASURE))
    in_order = Window.partitionBy("company").orderBy("date")
    begins = F.coalesce(F.datediff("date", F.lag("date").over(in_order)) > gap_days, F.lit(True))
    waves = days.withColumn("begins", begins).withColumn("wave", F.sum(F.col("begins").cast("int")).over(in_order).cast("int"))
    waves = waves.groupBy("company", "wave").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("reports").alias("reports"),
        F.sum(MEASURE).cast("bigint").alias(MEASURE),
    )
    before = F.lag("last_date").over(Window.partitionBy("company").orderBy("wave"))
    return waves.withColumn("days_since_previous", F.datediff("first_date", before))


def company_layoff_waves_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return company_layoff_waves(cleaned(spark, base_dir))


def layoff_return_times(waves: DataFrame) -> DataFrame:
    """How long companies that cut jobs stay quiet before they cut again: wave, days, at_risk, returned, share_quiet.

    The waiting time after a company's last wave is still open: it counts as long as it has lasted, up to the
    latest date of all, and not as an end (the Kaplan-Meier estimate).  The windows see one row per
    wave number and waiting time.
    """
    waves = snapshot(waves.select("company", "wave", "first_date", "last_date"), "layoff_waves")
    following = F.lead("first_date").over(Window.partitionBy("company").orderBy("wave"))
    latest = F.lit(waves.agg(F.max("last_date")).first()[0]).cast("date")
    waits = waves.select("wave", F.datediff(F.coalesce(following, latest), "last_date").alias("days"), following.isNotNull().alias("ended"))
    times = waits.groupBy("wave", "days").agg(F.count("*").alias("n"), F.count_if("ended").alias("returned"))
    by_days = Window.partitionBy("wave").orderBy("days")
    at_risk = F.sum("n").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    ended = times.withColumn("at_risk", at_risk).where("returned > 0")
    quiet = F.product(1 - F.col("returned") / F.col("at_risk")).over(by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ended.select("wave", "days", "at_risk", "returned", quiet.alias("share_quiet"))


def layoff_return_times_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return layoff_return_times(company_layoff_waves_report(spark, base_dir))


def missing_headcount_estimate(df: DataFrame) -> DataFrame:
    """What company totals miss because reports give a share of the staff but no headcount.

    A company's typical size is the median of headcount / share over its reports with both; reports with a share
    alone are taken to be that share of it.  Rows without a company are left out.  The median keeps one
    count per distinct size, and is combined before rows move.
    """
    named = canonicalize(df.where("company IS NOT NULL").select("company", MEASURE, F.trim("percentage_laid_off").alias("text")), "company")
    number = F.when(F.col("text").rlike(r"\A([0-9]+(\.[0-9]+)?|\.[0-9]+)\z"), F.col("text").try_cast("double"))
    rows = named.withColumn("share", F.when((number > 0) & (number <= 1), number))
    unsized = F.col(MEASURE).isNull()
    totals = rows.groupBy("company").agg(
        F.percentile(F.col(MEASURE) / F.col("share"), F.lit(0.5)).alias("typical_size"),
        F.sum(MEASURE).cast("bigint").alias("reported_total"),
        F.count_if(unsized & F.col("share").isNotNull()).alias("shares"),
        F.sum(F.when(unsized, F.col("share"))).alias("share"),
        F.count_if(unsized).alias("unsized"),
    )
    known = F.when(F.col("typical_size").isNotNull(), F.col("shares")).otherwise(0)
    return totals.select(
        "company",
        "typical_size",
        "reported_total",
        known.alias("estimated_rows"),
        F.coalesce(F.col("share") * F.col("typical_size"), F.lit(0.0)).alias("estimated_total"),
        (F.col("unsized") - known).alias("unknown_rows"),
    )


def missing_headcount_estimate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return missing_headcount_estimate(cleaned(spark, base_dir))


def total_by_company_year(df: DataFrame) -> DataFrame:
    with_year = df.withColumn("years", F.year("date"))
    return collated_totals(with_year, ["company"], ["years"], MEASURE, MEASURE).orderBy(
        F.col(MEASURE).desc_nulls_last(), "company", "years"
    )


def top_per_year(df: DataFrame, entity: str, k: int = 5) -> DataFrame:
    """Entities with the ``k`` highest yearly totals in each year, ties kept.

    Totals are aggregated per raw spelling and year first, then per spelling
    group; the per-year ranking sees one row per entity and year.
    """
    with_year = df.withColumn("years", F.year("date")).where(F.col("years").isNotNull())
    totals = collated_totals(with_year, [entity], ["years"], MEASURE, MEASURE)
    return top_k_per_group(totals, "years", MEASURE, k, "ranking").select(entity, "years", MEASURE, "ranking")


def approx_distinct_companies_by_year(df: DataFrame) -> DataFrame:
    """Distinct companies per year, names equal ignoring case and accents counted once.

    Distinct (spelling, year) pairs are found with a hash aggregate first, so
    the collated step only sees distinct spellings; the count it returns is
    exact, well inside the allowed estimation error.
    """
    pairs = df.select("company", F.year("date").alias("years"))
    groups = collated_aggregate(pairs, ["company"], ["years"])
    return groups.groupBy("years").agg(F.count("company").cast("bigint").alias("companies"))


def approx_layoff_quantiles_by_industry(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of headcount per industry.

    ``percentile_approx`` keeps a mergeable sketch per group; a relative rank
    error of ``1 / accuracy`` stays well inside 1% of each group's count.
    """
    rows = canonicalize(df.where(F.col(MEASURE).isNotNull()).select("industry", MEASURE), "industry")
    q = F.percentile_approx(MEASURE, [0.5, 0.9], accuracy)
    return (
        rows.groupBy("industry")
        .agg(F.count(MEASURE).alias("events"), q.alias("__q"))
        .select(
            "industry",
            F.col("events").cast("bigint"),
            F.col("__q")[0].cast("int").alias("median_laid_off"),
            F.col("__q")[1].cast("int").alias("p90_laid_off"),
        )
    )


REPORTS = {
    "maxima": maxima,
    "full_shutdowns": full_shutdowns,
    "date_range": date_range,
    "total_by_company": lambda df: total_by(df, "company"),
    "total_by_industry": lambda df: total_by(df, "industry"),
    "total_by_stage": lambda df: total_by(df, "stage"),
    "total_by_year": total_by_year,
    "total_by_month": total_by_month,
    "rolling_total": rolling_total,
    "rolling_total_by_industry": rolling_total_by_industry,
    "total_by_company_year": total_by_company_year,
    "top_companies_per_year": lambda df: top_per_year(df, "company"),
    "top_industries_per_year": lambda df: top_per_year(df, "industry"),
    "distinct_companies_by_year": approx_distinct_companies_by_year,
    "layoff_quantiles_by_industry": approx_layoff_quantiles_by_industry,
}


def write_all_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean once, write the cleaned snapshot, then write every report from it.

    All reports read the same written snapshot, so they agree with each other
    even if the raw table changes meanwhile.  Returns one row per report with
    its row count, read back from what was written.
    """
    snap = snapshot(cleaned(spark, base_dir), "layoffs_clean")
    summaries = []
    for name, build in REPORTS.items():
        written = snapshot(build(snap), f"report_{name}")
        summaries.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows"))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


# ------------------------------------------------------------------ reports of a data folder
# Each reads the raw layoffs of ``base_dir``, cleans them in the same plan and reports.


def maxima_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return maxima(cleaned(spark, base_dir))


def full_shutdowns_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return full_shutdowns(cleaned(spark, base_dir))


def date_range_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return date_range(cleaned(spark, base_dir))


def total_by_company_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_by(cleaned(spark, base_dir), "company")


def total_by_industry_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_by(cleaned(spark, base_dir), "industry")


def total_by_stage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_by(cleaned(spark, base_dir), "stage")


def total_by_year_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_by_year(cleaned(spark, base_dir))


def total_by_month_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_by_month(cleaned(spark, base_dir))


def rolling_total_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_total(cleaned(spark, base_dir))


def rolling_total_by_industry_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_total_by_industry(cleaned(spark, base_dir))


def total_by_company_year_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return total_by_company_year(cleaned(spark, base_dir))


def top_companies_per_year_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_per_year(cleaned(spark, base_dir), "company")


def top_industries_per_year_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_per_year(cleaned(spark, base_dir), "industry")


def distinct_companies_by_year_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_companies_by_year(cleaned(spark, base_dir))


def layoff_quantiles_by_industry_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_layoff_quantiles_by_industry(cleaned(spark, base_dir))


# ------------------------------------------------------------------ reference SQL (DuckDB)
# Each wraps the cleaning reference SQL as the ``clean`` relation.

_CLEAN = f"WITH clean AS ({CLEAN_LAYOFFS_SQL})"


def _total_by_sql(column: str) -> str:
    return f"""{_CLEAN}
SELECT min({column}) AS {column}, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
FROM clean GROUP BY {fold(column)}"""


def _top_per_year_sql(column: str) -> str:
    return f"""{_CLEAN},
ty AS (SELECT min({column}) AS {column}, CAST(year(date) AS INTEGER) AS years,
              CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
       FROM clean WHERE date IS NOT NULL GROUP BY {fold(column)}, year(date))
SELECT {column}, years, total_laid_off, CAST(ranking AS INTEGER) AS ranking FROM (
  SELECT *, dense_rank() OVER (PARTITION BY years ORDER BY total_laid_off DESC NULLS LAST) AS ranking FROM ty)
WHERE ranking <= 5"""


MAXIMA_SQL = f"""{_CLEAN}
SELECT max(total_laid_off) AS max_total_laid_off, max(percentage_laid_off) AS max_percentage_laid_off FROM clean"""

FULL_SHUTDOWNS_SQL = f"""{_CLEAN}
SELECT * FROM clean WHERE TRY_CAST(trim(percentage_laid_off, ' ') AS DECIMAL(38,18)) = 1"""

DATE_RANGE_SQL = f"{_CLEAN} SELECT min(date) AS min_date, max(date) AS max_date FROM clean"

TOTAL_BY_COMPANY_SQL = _total_by_sql("company")
TOTAL_BY_INDUSTRY_SQL = _total_by_sql("industry")
TOTAL_BY_STAGE_SQL = _total_by_sql("stage")

TOTAL_BY_YEAR_SQL = f"""{_CLEAN}
SELECT CAST(year(date) AS INTEGER) AS years, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
FROM clean GROUP BY 1"""

TOTAL_BY_MONTH_SQL = f"""{_CLEAN}
SELECT strftime(date, '%Y-%m') AS month, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
FROM clean WHERE date IS NOT NULL GROUP BY 1"""

ROLLING_TOTAL_SQL = f"""{_CLEAN},
m AS (SELECT strftime(date, '%Y-%m') AS month, CAST(sum(total_laid_off) AS BIGINT) AS total_off
      FROM clean WHERE date IS NOT NULL GROUP BY 1)
SELECT month, total_off, CAST(sum(total_off) OVER (ORDER BY month) AS BIGINT) AS rolling_total FROM m"""

ROLLING_TOTAL_BY_INDUSTRY_SQL = f"""{_CLEAN},
m AS (SELECT min(industry) AS industry, {fold('industry')} AS folded, strftime(date, '%Y-%m') AS month,
             CAST(sum(total_laid_off) AS BIGINT) AS total_off
      FROM clean WHERE date IS NOT NULL GROUP BY 2, 3)
SELECT min(industry) OVER (PARTITION BY folded) AS industry, month, total_off,
       CAST(sum(total_off) OVER (PARTITION BY folded ORDER BY month) AS BIGINT) AS rolling_total FROM m"""

COMPANY_LAYOFF_WAVES_SQL = f"""{_CLEAN},
named AS (SELECT min(company) OVER (PARTITION BY {fold('company')}) AS company, date, total_laid_off
          FROM clean WHERE company IS NOT NULL AND date IS NOT NULL),
gaps AS (SELECT *, date - lag(date) OVER (PARTITION BY company ORDER BY date) AS gap FROM named),
numbered AS (SELECT *, sum(CASE WHEN gap <= 30 THEN 0 ELSE 1 END)
                         OVER (PARTITION BY company ORDER BY date ROWS UNBOUNDED PRECEDING) AS wave FROM gaps),
waves AS (SELECT company, CAST(wave AS INTEGER) AS wave, min(date) AS first_date, max(date) AS last_date,
                 count(*) AS reports, CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
          FROM numbered GROUP BY company, wave)
SELECT *, CAST(first_date - lag(last_date) OVER (PARTITION BY company ORDER BY wave) AS INTEGER) AS days_since_previous
FROM waves"""

LAYOFF_RETURN_TIMES_SQL = f"""
WITH waves AS ({COMPANY_LAYOFF_WAVES_SQL}),
waits AS (SELECT wave, lead(first_date) OVER (PARTITION BY company ORDER BY wave) IS NOT NULL AS ended,
                 coalesce(lead(first_date) OVER (PARTITION BY company ORDER BY wave), (SELECT max(last_date) FROM waves)) - last_date AS days
          FROM waves),
ends AS (SELECT wave, CAST(days AS INTEGER) AS days, count(*) AS returned,
                (SELECT count(*) FROM waits w WHERE w.wave = e.wave AND w.days >= e.days) AS at_risk
         FROM waits e WHERE ended GROUP BY wave, days)
SELECT wave, days, at_risk, returned, product(1 - returned / at_risk) OVER (PARTITION BY wave ORDER BY days) AS share_quiet FROM ends"""

MISSING_HEADCOUNT_ESTIMATE_SQL = f"""{_CLEAN},
named AS (SELECT min(company) OVER (PARTITION BY {fold('company')}) AS company, total_laid_off AS n,
                 CASE WHEN regexp_full_match(trim(percentage_laid_off, ' '), '[0-9]+([.][0-9]+)?|[.][0-9]+')
                      THEN CAST(trim(percentage_laid_off, ' ') AS DOUBLE) END AS share
          FROM clean WHERE company IS NOT NULL),
rows AS (SELECT company, n, CASE WHEN share > 0 AND share <= 1 THEN share END AS share FROM named),
sizes AS (SELECT company, median(n / share) AS typical_size, CAST(sum(n) AS BIGINT) AS reported_total,
                 count(*) FILTER (n IS NULL) AS unsized, count(share) FILTER (n IS NULL) AS shares, sum(share) FILTER (n IS NULL) AS share
          FROM rows GROUP BY company)
SELECT company, typical_size, reported_total, CASE WHEN typical_size IS NULL THEN 0 ELSE shares END AS estimated_rows,
       coalesce(share * typical_size, 0) AS estimated_total,
       unsized - CASE WHEN typical_size IS NULL THEN 0 ELSE shares END AS unknown_rows
FROM sizes"""

TOTAL_BY_COMPANY_YEAR_SQL = f"""{_CLEAN}
SELECT min(company) AS company, CAST(year(date) AS INTEGER) AS years,
       CAST(sum(total_laid_off) AS BIGINT) AS total_laid_off
FROM clean GROUP BY {fold('company')}, year(date)"""

TOP_COMPANIES_PER_YEAR_SQL = _top_per_year_sql("company")
TOP_INDUSTRIES_PER_YEAR_SQL = _top_per_year_sql("industry")

DISTINCT_COMPANIES_BY_YEAR_SQL = f"""{_CLEAN}
SELECT CAST(year(date) AS INTEGER) AS years,
       CAST(count(DISTINCT {fold('company')}) AS BIGINT) AS companies
FROM clean GROUP BY 1"""


# ------------------------------------------------------------------ generated event ids

EVENT_ID_ORDER = [
    "date", "company", "location", "industry", "total_laid_off",
    "percentage_laid_off", "stage", "country", "funds_raised_millions",
]


def with_event_ids(df: DataFrame, start: int = 0) -> DataFrame:
    """Every cleaned row with a consecutive ``event_id`` from ``start + 1``."""
    order = [F.col(c).asc_nulls_first() for c in EVENT_ID_ORDER]
    return consecutive_ids(df, order, "event_id", start)


def event_ids_report(spark: SparkSession, base_dir: str, start: int = 0) -> DataFrame:
    return with_event_ids(cleaned(spark, base_dir), start)


EVENT_IDS_SQL = f"""{_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY {", ".join(c + " NULLS FIRST" for c in EVENT_ID_ORDER)}) AS BIGINT) AS event_id, *
FROM clean"""
