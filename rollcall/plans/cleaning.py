"""Cleaning of the raw layoffs feed and the review queries that precede each step.

The job: (1) drop copies, keeping the binary-smallest; (2) trim company;
(3) collapse every 'crypto...' industry to 'Crypto'; (4) drop trailing dots
from 'united states...' countries; (5) parse the month/day/year date;
(6) blank industry to NULL; (7) fill NULL industry from another row of the
same company; (8) drop rows with neither headcount nor percentage.  Text
comparisons ignore case and accents; leading and trailing spaces count.

Steps 1 to 5 are written when the job is planned, with one shuffle for the copies;
the others form one plan on what was written, with one small donor aggregate for the fill.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.dates import parse_mdy
from rollcall.functions.text import blank_to_null, ci, ci_equals, ci_startswith, strip_trailing
from rollcall.operators.duplicates import COPY_KEY, SMALL_SCANS, copy_key, deduplicate, number_copies
from rollcall.operators.grouping import collated_aggregate, collated_distinct
from rollcall.operators.mutations import backfill, drop_empty, update_column, update_where
from rollcall.plans.reference_sql import fold
from rollcall.session import COLLATED_HASHES, settings
from rollcall.sources import tables
from rollcall.sources.schemas import LAYOFF_COLUMNS
from rollcall.sources.snapshots import snapshot

MEASURES = ["total_laid_off", "percentage_laid_off"]
# Columns compared when the copy probe checks only five of the nine.
PROBE_KEYS = ["company", "industry", "total_laid_off", "percentage_laid_off", "date"]


def standardize(df: DataFrame, strict_dates: bool = True) -> DataFrame:
    """Steps 2-5 row by row: trim company, canonical crypto industry, US country dots, typed date."""
    df = update_column(df, "company", F.trim("company"))
    df = update_where(df, "industry", F.lit("Crypto"), ci_startswith("industry", "crypto"))
    df = update_where(df, "country", strip_trailing("country", "."), ci_startswith("country", "united states"))
    return update_column(df, "date", parse_mdy("date", strict=strict_dates))


def dedup_and_standardize(raw: DataFrame, strict_dates: bool = True) -> DataFrame:
    """Steps 1-5, written once, since the steps after them need the rows several times.

    A date that does not parse fails this write, whatever columns are used later.
    """
    with settings(raw.sparkSession, SMALL_SCANS):
        return snapshot(standardize(deduplicate(raw.select(*LAYOFF_COLUMNS)), strict_dates), "layoffs_standardized")


def clean_layoffs(raw: DataFrame, file_order: bool = False, strict_dates: bool = True) -> DataFrame:
    """Deduplicate, standardise, type, fill and prune the raw layoffs rows.

    ``file_order=True`` runs the industry fill before blanks become NULL, so
    '' can be taken as a donor value and blank rows are never filled.
    """
    df = dedup_and_standardize(raw, strict_dates)
    if file_order:
        df = backfill(df, "industry", ["company"])
        df = update_column(df, "industry", blank_to_null("industry"))
    else:
        df = update_column(df, "industry", blank_to_null("industry"))
        df = backfill(df, "industry", ["company"])
    return drop_empty(df, MEASURES).select(*LAYOFF_COLUMNS)


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cleaned layoffs of ``base_dir``; copies are dropped and rows standardised when this is called."""
    return clean_layoffs(tables.layoffs(spark, base_dir))


def clean_layoffs_job(spark: SparkSession, base_dir: str, file_order: bool = False) -> DataFrame:
    """Run the cleaning job and write the result as a new table; returns it read back.

    The raw table is only read.  A date that does not parse raises during the
    write, so the job fails and the new folder is never published.
    """
    result = clean_layoffs(tables.layoffs(spark, base_dir), file_order=file_order)
    return snapshot(result, "layoffs_clean" + ("_file_order" if file_order else ""))


def clean_layoffs_file_order_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_layoffs_job(spark, base_dir, file_order=True)


# ---------------------------------------------------------------- staging and copies


def staging_copy(spark: SparkSession, base_dir: str) -> DataFrame:
    """``CREATE TABLE staging LIKE layoffs; INSERT staging SELECT * FROM layoffs``.

    The empty table takes the raw schema; the copy is written to a new folder
    and read back unchanged.
    """
    raw = tables.layoffs(spark, base_dir)
    staging = spark.createDataFrame([], raw.schema)
    return snapshot(staging.unionByName(raw), "layoffs_staging")


def occurrence_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Second staging table: every raw row with its occurrence number among copies."""
    with settings(spark, SMALL_SCANS):
        return snapshot(number_copies(tables.layoffs(spark, base_dir)), "layoffs_staging2")


def find_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surplus copies over all nine columns (row_num > 1)."""
    with settings(spark, SMALL_SCANS):
        return snapshot(number_copies(tables.layoffs(spark, base_dir), min_row_num=2), "layoffs_surplus")


def find_duplicates_five(spark: SparkSession, base_dir: str) -> DataFrame:
    """Surplus copies when only the five probe columns must match."""
    with settings(spark, SMALL_SCANS):
        return snapshot(number_copies(tables.layoffs(spark, base_dir), keys=PROBE_KEYS, min_row_num=2), "layoffs_surplus_five")


# ---------------------------------------------------------------- review queries


def distinct_industries(spark: SparkSession, base_dir: str) -> DataFrame:
    return collated_distinct(tables.layoffs(spark, base_dir).select("industry"), ["industry"])


def country_dot_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    countries = collated_distinct(tables.layoffs(spark, base_dir).select("country"), ["country"])
    return countries.select("country", strip_trailing("country", ".").alias("country_trimmed"))


def crypto_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.layoffs(spark, base_dir).where(ci_startswith("industry", "crypto"))


def missing_industry(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.layoffs(spark, base_dir).where(F.col("industry").isNull() | (F.col("industry") == ""))


def empty_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    return tables.layoffs(spark, base_dir).where(
        F.col("total_laid_off").isNull() & F.col("percentage_laid_off").isNull()
    )


def parse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw rows with ``date`` typed, tolerant form: bad text becomes NULL."""
    return update_column(tables.layoffs(spark, base_dir), "date", parse_mdy("date", strict=False))


def spot_check_company(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return tables.layoffs(spark, base_dir).where(ci_equals("company", name))


def company_prefix(spark: SparkSession, base_dir: str, prefix: str) -> DataFrame:
    return tables.layoffs(spark, base_dir).where(ci_startswith("company", prefix))


def backfill_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which donor industries could fill missing ones, per company and location.

    Counts row pairs (missing row, donor row) of the same company and
    location without building them: each side is counted per value first and
    the pair count is the product of the two counts.
    """
    raw = tables.layoffs(spark, base_dir).where(F.col("company").isNotNull() & F.col("location").isNotNull())
    keys = ["company", "location"]
    missing = collated_aggregate(
        raw.where(F.col("industry").isNull() | (F.col("industry") == "")),
        keys,
        ["industry"],
        partial={"__n": F.count(F.lit(1))},
        final={"__missing": F.sum("__n")},
    ).withColumnRenamed("industry", "missing_industry")
    donors = (
        raw.where(F.col("industry").isNotNull())
        .groupBy(*keys, "industry")
        .agg(F.count(F.lit(1)).alias("__n"))
        .repartition(ci("company"), ci("location"), "industry")
        .groupBy(ci("company").alias("__cc"), ci("location").alias("__cl"), "industry")
        .agg(F.min("company").alias("__dc"), F.min("location").alias("__dl"), F.sum("__n").alias("__donors"))
        .withColumnRenamed("industry", "donor_industry")
    )
    pairs = missing.join(
        donors,
        (ci(missing["company"]) == donors["__cc"]) & (ci(missing["location"]) == donors["__cl"]),
    )
    return pairs.select(
        F.least("company", "__dc").alias("__c"),
        F.least("location", "__dl").alias("__l"),
        "missing_industry",
        "donor_industry",
        (F.col("__missing") * F.col("__donors")).cast("bigint").alias("pairs"),
        ci("company").alias("__gc"),
        ci("location").alias("__gl"),
    ).transform(_smallest_spelling_per_group)


def _smallest_spelling_per_group(pairs: DataFrame) -> DataFrame:
    """Show one spelling per (company, location) group across all its pair rows."""
    spelled = pairs.groupBy("__gc", "__gl").agg(
        F.min("__c").alias("company"), F.min("__l").alias("location")
    )
    return pairs.join(spelled, ["__gc", "__gl"]).select(
        "company", "location", "missing_industry", "donor_industry", "pairs"
    )


# ---------------------------------------------------------------- validation


def quality_report(raw: DataFrame) -> DataFrame:
    """One row per defect the cleaning job repairs, with its count over raw rows.

    All counts but the copies come from one pass over the table; the copies
    are grouped as the job does it.  Holds for what runs under ``COLLATED_HASHES``.
    """
    company, industry, country, date = (F.col(c) for c in ["company", "industry", "country", "date"])
    checks = {
        "padded_company": company != F.trim(company),
        "null_company": company.isNull(),
        "blank_or_null_industry": industry.isNull() | (industry == ""),
        "crypto_variant": ci_startswith(industry, "crypto") & (industry != "Crypto"),
        "country_trailing_dot": ci_startswith(country, "united states") & country.endswith("."),
        "null_date": date.isNull(),
        "bad_date": date.isNotNull() & parse_mdy(date, strict=False).isNull(),
        "both_measures_null": F.col("total_laid_off").isNull() & F.col("percentage_laid_off").isNull(),
    }
    counts = raw.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in checks.items()])
    stack = ", ".join(f"'{n}', `{n}`" for n in checks)
    per_check = counts.selectExpr(f"stack({len(checks)}, {stack}) AS (check, violations)")
    rows = raw.select(*LAYOFF_COLUMNS)
    surplus = (
        rows.select(*copy_key(rows))
        .groupBy(*COPY_KEY)
        .agg(F.count(F.lit(1)).alias("__n"))
        .agg(F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).alias("violations"))
        .select(F.lit("surplus_copies").alias("check"), "violations")
    )
    return surplus.unionByName(per_check).select("check", F.col("violations").cast("bigint"))


def quality_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the defect report and write it as a new table; returns it read back."""
    with settings(spark, COLLATED_HASHES):
        return snapshot(quality_report(tables.layoffs(spark, base_dir)), "layoffs_quality_report")


def spot_check_company_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """All raw rows of the feed's largest company, matched ignoring case and accents."""
    return spot_check_company(spark, base_dir, "Harrowgate Logistics")


def company_prefix_default(spark: SparkSession, base_dir: str) -> DataFrame:
    """All raw rows whose company starts with 'harrow', ignoring case and accents."""
    return company_prefix(spark, base_dir, "Harrow")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COLS = ", ".join(LAYOFF_COLUMNS)
_KEYS = ", ".join(fold(c) if c not in ("total_laid_off", "funds_raised_millions") else c for c in LAYOFF_COLUMNS)
_ORDER = ", ".join(f"{c} NULLS FIRST" for c in LAYOFF_COLUMNS)
_PROBE_KEYS = ", ".join(fold(c) if c not in ("total_laid_off",) else c for c in PROBE_KEYS)
_PROBE_ORDER = ", ".join(f"{c} NULLS FIRST" for c in PROBE_KEYS + [c for c in LAYOFF_COLUMNS if c not in PROBE_KEYS])

OCCURRENCE_NUMBERS_SQL = f"""
SELECT {_COLS}, CAST(row_number() OVER (PARTITION BY {_KEYS} ORDER BY {_ORDER}) AS INTEGER) AS row_num
FROM layoffs
"""

SURPLUS_COPIES_SQL = f"SELECT * FROM ({OCCURRENCE_NUMBERS_SQL}) WHERE row_num > 1"

SURPLUS_COPIES_FIVE_SQL = f"""
SELECT * FROM (
  SELECT {_COLS}, CAST(row_number() OVER (PARTITION BY {_PROBE_KEYS} ORDER BY {_PROBE_ORDER}) AS INTEGER) AS row_num
  FROM layoffs)
WHERE row_num > 1
"""

_STANDARDIZED = f"""
SELECT trim(company, ' ') AS company, location,
       CASE WHEN {fold('industry')} LIKE 'crypto%' THEN 'Crypto' ELSE industry END AS industry,
       total_laid_off, percentage_laid_off,
       CAST(strptime(date, '%m/%d/%Y') AS DATE) AS date, stage,
       CASE WHEN {fold('country')} LIKE 'united states%' THEN rtrim(country, '.') ELSE country END AS country,
       funds_raised_millions
FROM ({OCCURRENCE_NUMBERS_SQL}) WHERE row_num = 1
"""

CLEAN_LAYOFFS_SQL = f"""
WITH std AS (SELECT * REPLACE (nullif(industry, '') AS industry) FROM ({_STANDARDIZED})),
donors AS (
  SELECT {fold('company')} AS k, min(industry) AS donor FROM std
  WHERE industry IS NOT NULL AND company IS NOT NULL GROUP BY 1)
SELECT s.company, s.location, coalesce(s.industry, d.donor) AS industry, s.total_laid_off,
       s.percentage_laid_off, s.date, s.stage, s.country, s.funds_raised_millions
FROM std s LEFT JOIN donors d ON {fold('s.company')} = d.k
WHERE s.total_laid_off IS NOT NULL OR s.percentage_laid_off IS NOT NULL
"""

CLEAN_LAYOFFS_FILE_ORDER_SQL = f"""
WITH std AS ({_STANDARDIZED}),
donors AS (
  SELECT {fold('company')} AS k, min(industry) AS donor FROM std
  WHERE industry IS NOT NULL AND company IS NOT NULL GROUP BY 1)
SELECT s.company, s.location, nullif(coalesce(s.industry, d.donor), '') AS industry, s.total_laid_off,
       s.percentage_laid_off, s.date, s.stage, s.country, s.funds_raised_millions
FROM std s LEFT JOIN donors d ON {fold('s.company')} = d.k
WHERE s.total_laid_off IS NOT NULL OR s.percentage_laid_off IS NOT NULL
"""

STAGING_COPY_SQL = f"SELECT {_COLS} FROM layoffs"

DISTINCT_INDUSTRIES_SQL = f"SELECT min(industry) AS industry FROM layoffs GROUP BY {fold('industry')}"

COUNTRY_DOT_PREVIEW_SQL = f"""
SELECT country, rtrim(country, '.') AS country_trimmed
FROM (SELECT min(country) AS country FROM layoffs GROUP BY {fold('country')})
"""

CRYPTO_ROWS_SQL = f"SELECT * FROM layoffs WHERE {fold('industry')} LIKE 'crypto%'"

MISSING_INDUSTRY_SQL = "SELECT * FROM layoffs WHERE industry IS NULL OR industry = ''"

EMPTY_MEASURES_SQL = "SELECT * FROM layoffs WHERE total_laid_off IS NULL AND percentage_laid_off IS NULL"

PARSE_DATES_SQL = f"""
SELECT * REPLACE (
  CASE WHEN regexp_full_match(date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
       THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS date)
FROM layoffs
"""

SPOT_CHECK_COMPANY_SQL = f"SELECT * FROM layoffs WHERE {fold('company')} = 'harrowgate logistics'"

COMPANY_PREFIX_SQL = f"SELECT * FROM layoffs WHERE starts_with({fold('company')}, 'harrow')"

BACKFILL_PREVIEW_SQL = f"""
WITH t AS (SELECT * FROM layoffs WHERE company IS NOT NULL AND location IS NOT NULL),
pairs AS (
  SELECT {fold('t1.company')} AS kc, {fold('t1.location')} AS kl,
         t1.industry AS missing_industry, t2.industry AS donor_industry, count(*) AS pairs
  FROM t t1 JOIN t t2 ON {fold('t1.company')} = {fold('t2.company')} AND {fold('t1.location')} = {fold('t2.location')}
  WHERE (t1.industry IS NULL OR t1.industry = '') AND t2.industry IS NOT NULL
  GROUP BY ALL),
names AS (SELECT {fold('company')} AS kc, {fold('location')} AS kl, min(company) AS company, min(location) AS location
          FROM t GROUP BY 1, 2)
SELECT n.company, n.location, p.missing_industry, p.donor_industry, CAST(p.pairs AS BIGINT) AS pairs
FROM pairs p JOIN names n USING (kc, kl)
"""

QUALITY_REPORT_SQL = f"""
WITH g AS (SELECT count(*) - 1 AS extra FROM layoffs GROUP BY {_KEYS})
SELECT 'surplus_copies' AS "check", CAST(coalesce(sum(extra), 0) AS BIGINT) AS violations FROM g
UNION ALL SELECT 'padded_company', count(*) FILTER (WHERE company <> trim(company, ' ')) FROM layoffs
UNION ALL SELECT 'null_company', count(*) FILTER (WHERE company IS NULL) FROM layoffs
UNION ALL SELECT 'blank_or_null_industry', count(*) FILTER (WHERE industry IS NULL OR industry = '') FROM layoffs
UNION ALL SELECT 'crypto_variant', count(*) FILTER (WHERE {fold('industry')} LIKE 'crypto%' AND industry <> 'Crypto') FROM layoffs
UNION ALL SELECT 'country_trailing_dot', count(*) FILTER (WHERE {fold('country')} LIKE 'united states%' AND country LIKE '%.') FROM layoffs
UNION ALL SELECT 'null_date', count(*) FILTER (WHERE date IS NULL) FROM layoffs
UNION ALL SELECT 'bad_date', count(*) FILTER (WHERE date IS NOT NULL AND (NOT regexp_full_match(date, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') OR try_strptime(date, '%m/%d/%Y') IS NULL)) FROM layoffs
UNION ALL SELECT 'both_measures_null', count(*) FILTER (WHERE total_laid_off IS NULL AND percentage_laid_off IS NULL) FROM layoffs
"""
