"""Approximate quantiles per industry against exact ranks computed in DuckDB."""

import math

import pytest
from reference import duck

from rollcall.plans import reports
from rollcall.plans.cleaning import CLEAN_LAYOFFS_SQL


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_are_within_one_percent_of_rank(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    got = {r.industry: r for r in reports.layoff_quantiles_by_industry_report(spark, base).collect()}
    con = duck(base)
    con.execute(f"CREATE TABLE clean AS {CLEAN_LAYOFFS_SQL}")
    groups = con.execute(
        "SELECT min(industry), lower(strip_accents(industry)) AS k, count(total_laid_off) FROM clean "
        "WHERE total_laid_off IS NOT NULL GROUP BY k"
    ).fetchall()
    assert len(groups) == len(got)
    for name, key, n in groups:
        row = got[name]
        assert row.events == n
        for q, value in [(0.5, row.median_laid_off), (0.9, row.p90_laid_off)]:
            cond = "k IS NULL" if key is None else "k = ?"
            params = [value, value] + ([] if key is None else [key])
            below, at_most = con.execute(
                "SELECT count(*) FILTER (WHERE total_laid_off < ?), count(*) FILTER (WHERE total_laid_off <= ?) "
                f"FROM (SELECT total_laid_off, lower(strip_accents(industry)) AS k FROM clean "
                f"WHERE total_laid_off IS NOT NULL) WHERE {cond}",
                params,
            ).fetchone()
            target = math.ceil(q * n)  # nearest-rank definition, 1-based
            # Some rank the value occupies (below + 1 .. at_most) lies within 1% of n of the target.
            nearest = min(max(target, below + 1), at_most)
            assert abs(nearest - target) <= 0.01 * n, (name, q, value, below, at_most, n)
