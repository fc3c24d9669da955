"""Whole rows as single values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F


def whole_row(docs: DataFrame) -> Column:
    """All columns in one struct, so that none can clash with the columns that an operator adds; ``row.*`` gives them back."""
    return F.struct(*(F.col("`" + name.replace("`", "``") + "`") for name in docs.columns)).alias("row")
