"""Text folded for case and accents, for grouping spellings and for model features.

Compatibility decomposition, combining marks and format characters removed,
then case-folded.  The insensitive collation calls a few more spellings equal
(ø and o, for one), so nothing that must agree with it relies on this form.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_text(value: str | None) -> str | None:
    if value is None:
        return None
    if value.isascii():
        return value.lower()
    decomposed = unicodedata.normalize("NFKD", value)
    kept = "".join(ch for ch in decomposed if unicodedata.category(ch) not in ("Mn", "Me", "Cf"))
    return kept.casefold()


@F.pandas_udf(T.StringType())
def _fold(values: pd.Series) -> pd.Series:
    return values.map(fold_text, na_action="ignore")


def folded(c: Column) -> Column:
    """``c`` folded for case and accents (vectorised; NULL stays NULL)."""
    return _fold(c)
