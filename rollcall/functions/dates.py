"""Parsing of month/day/year text dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.text import ColumnOrName, col

# Month and day with or without a leading zero, then a four-digit year from 0001 on.
MDY_SHAPE = r"\A[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def parse_mdy(c: ColumnOrName, strict: bool = True) -> Column:
    """Parse ``'3/6/2022'`` or ``'03/06/2022'`` into a date.

    NULL stays NULL.  Text of another shape, a two-digit year or an impossible
    calendar date is NULL when ``strict`` is false; when ``strict`` is true it
    raises an error, which fails the whole job before anything is written.
    """
    text = col(c)
    # A cast of year-month-day text takes far less time than a parser made from a pattern.
    # Cutting at the slashes spares an array of parts for each of them.
    month_day = F.substring_index(text, "/", 2)
    parts = [F.substring_index(text, "/", -1), F.substring_index(text, "/", 1), F.substring_index(month_day, "/", -1)]
    year_first = F.concat_ws("-", *parts)
    parsed = F.when(text.rlike(MDY_SHAPE), year_first.try_cast("date"))
    if not strict:
        return parsed
    failure = F.raise_error(F.concat(F.lit("unparseable month/day/year date: "), text)).cast("date")
    return F.coalesce(parsed, F.when(text.isNotNull(), failure))
