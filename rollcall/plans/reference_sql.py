"""Building blocks for the DuckDB reference SQL that tests compare queries with.

DuckDB has no case- and accent-insensitive collation of the same name, so
text keys are folded with ``lower(strip_accents(x))``; on the Latin text the
tables hold this gives the same equality as Spark's ``UNICODE_CI_AI``.
"""

from __future__ import annotations


def fold(expr: str) -> str:
    """SQL that folds case and accents of ``expr`` (spaces are kept)."""
    return f"lower(strip_accents({expr}))"


def exact_mean(sum_expr: str, count_expr: str, scale: int = 4) -> str:
    """SQL for a non-negative ``sum / count`` rounded half up, as ``decimal(10+scale, scale)``."""
    factor = 10**scale
    unit = "0." + "0" * (scale - 1) + "1"
    return (
        f"CAST(CAST((2 * CAST({sum_expr} AS HUGEINT) * {factor} + {count_expr}) // (2 * {count_expr}) "
        f"AS DECIMAL(38,0)) * {unit} AS DECIMAL({10 + scale},{scale}))"
    )
