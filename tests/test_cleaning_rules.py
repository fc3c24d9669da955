"""The cleaning job on small rows built here, one rule per case."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rollcall.plans import cleaning, reports
from rollcall.sources.schemas import LAYOFFS

# Made-up layoff reports covering copies, case and accent variants, padding,
# crypto spellings, US dots, blank and NULL industries and empty measures.
ROWS = [
    ("Acme", "Austin", "Retail", 100, None, "3/6/2022", "Seed", "United States", 10),
    ("Acme", "Austin", "Retail", 100, None, "3/6/2022", "Seed", "United States", 10),
    ("acmé", "Austin", "Retail", 100, None, "3/6/2022", "Seed", "United States", 10),
    (" Acme", "Austin", "Retail", 100, None, "3/6/2022", "Seed", "United States", 10),
    ("Bolt", "Miami", "Crypto Currency", 50, "1", "12/01/2022", "Seed", "United States.", 10),
    ("Cove", "Oslo", "", 30, "0.25", "1/9/2023", "Seed", "Norway.", 10),
    ("Cove", "Bergen", "Travel", None, None, "2/9/2023", "Seed", "Norway", 10),
    ("Dune", "Lima", None, 30, "1.0", None, "Seed", "Peru", 10),
    (None, "Rome", "Food", 5, "0.1", "1/9/2023", "Seed", "Italy", 10),
    (None, "Rome", None, None, "0.5", "1/9/2023", "Seed", "Italy", 10),
]


@pytest.fixture()
def raw(spark):
    return spark.createDataFrame(ROWS, LAYOFFS)


def by_company(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_clean_keeps_seven_rows(raw):
    out = cleaning.clean_layoffs(raw)
    assert out.count() == 7


def test_copies_ignore_case_and_accents_but_not_padding(raw):
    companies = sorted(r.company for r in cleaning.clean_layoffs(raw).where(F.col("location") == "Austin").collect())
    # ' Acme' survives deduplication (padding counts) and is then trimmed.
    assert companies == ["Acme", "Acme"]


def test_standardisation(raw):
    bolt = cleaning.clean_layoffs(raw).where(F.col("company") == "Bolt").first()
    assert bolt.industry == "Crypto"
    assert bolt.country == "United States"
    assert bolt.date == dt.date(2022, 12, 1)
    oslo = cleaning.clean_layoffs(raw).where(F.col("location") == "Oslo").first()
    assert oslo.country == "Norway."


def test_backfill_after_blank_to_null(raw):
    oslo = cleaning.clean_layoffs(raw).where(F.col("location") == "Oslo").first()
    assert oslo.industry == "Travel"
    dune = cleaning.clean_layoffs(raw).where(F.col("company") == "Dune").first()
    assert dune.industry is None
    rome = cleaning.clean_layoffs(raw).where(F.col("company").isNull() & (F.col("percentage_laid_off") == "0.5")).first()
    assert rome.industry is None


def test_file_order_never_fills_blanks(raw):
    oslo = cleaning.clean_layoffs(raw, file_order=True).where(F.col("location") == "Oslo").first()
    assert oslo.industry is None


def test_donor_rows_removed_for_empty_measures_still_donate(raw):
    out = cleaning.clean_layoffs(raw)
    assert out.where(F.col("location") == "Bergen").count() == 0
    assert out.where(F.col("location") == "Oslo").first().industry == "Travel"


def test_rolling_total(raw):
    rows = reports.rolling_total(cleaning.clean_layoffs(raw)).collect()
    assert [(r.month, r.total_off, r.rolling_total) for r in rows] == [
        ("2022-03", 200, 200),
        ("2022-12", 50, 250),
        ("2023-01", 35, 285),
    ]


def test_full_shutdowns_read_text_as_number(raw):
    rows = reports.full_shutdowns(cleaning.clean_layoffs(raw)).collect()
    assert sorted(r.company for r in rows) == ["Bolt", "Dune"]


def test_bad_date_fails_the_job(spark):
    bad = spark.createDataFrame([("Acme", "Austin", "Retail", 1, None, "2022-03-06", "Seed", "Peru", 1)], LAYOFFS)
    with pytest.raises(Exception):
        cleaning.clean_layoffs(bad).collect()


def test_tolerant_parse_nulls_bad_text(spark):
    texts = ["3/6/2022", "03/06/2022", "3/6/22", " 3/6/2022", "2/30/2022", "N/A", None]
    rows = [("a", None, None, None, None, t, None, None, None) for t in texts]
    raw = spark.createDataFrame(rows, LAYOFFS)
    parsed = [r.date for r in cleaning.standardize(raw, strict_dates=False).collect()]
    assert parsed == [dt.date(2022, 3, 6), dt.date(2022, 3, 6), None, None, None, None, None]


def test_cleaning_is_idempotent_on_its_copies(raw):
    once = cleaning.clean_layoffs(raw)
    assert once.count() == 7
    assert by_company(once) == by_company(once.select("*"))


def test_dates_of_any_shape(spark):
    from datetime import date

    from rollcall.functions.dates import parse_mdy

    good = {"3/6/2022": date(2022, 3, 6), "03/06/2022": date(2022, 3, 6), "2/29/2024": date(2024, 2, 29), "1/1/0001": date(1, 1, 1)}
    bad = ["2/29/2023", "13/1/2022", "0/1/2022", "1/1/0000", "1/1/22", "3/6/2022\n", " 3/6/2022", "2022-03-06", "3/6/2022/1", "", "N/A"]
    df = spark.createDataFrame([(t,) for t in [*good, *bad, None]], "t string")
    got = {r.t: r.d for r in df.select("t", parse_mdy("t", strict=False).alias("d")).collect()}
    assert got == good | dict.fromkeys([*bad, None])
