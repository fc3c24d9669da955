"""Exact arithmetic the way the source database did it.

Integer averages are exact decimals with four more places, rounded half up.
Casting the integer input to ``decimal(10,0)`` gives Spark's ``avg`` exactly
that result type, ``decimal(14,4)``; an average of those is ``decimal(18,8)``.
Rates such as 1.05 are decimal literals so that products carry no binary
rounding error, and integer arithmetic is widened to 64 bits first.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollcall.functions.text import ColumnOrName, col


def exact_avg(c: ColumnOrName) -> Column:
    """Mean of an integer column as ``decimal(14,4)``, rounded half up."""
    return F.avg(col(c).cast("decimal(10,0)"))


def avg_of_exact(c: ColumnOrName) -> Column:
    """Mean of ``decimal(14,4)`` values as ``decimal(18,8)``."""
    return F.avg(col(c).cast("decimal(14,4)"))


def times_rate(c: ColumnOrName, rate: str) -> Column:
    """``c * rate`` with ``rate`` an exact decimal literal such as ``'1.05'``."""
    return col(c).cast("decimal(10,0)") * F.lit(Decimal(rate))


def long_arith(c: ColumnOrName) -> Column:
    """``c`` widened to 64 bits so that arithmetic cannot overflow 32 bits."""
    return col(c).cast("long")


def text_as_number(c: ColumnOrName) -> Column:
    """Read text as an exact decimal after trimming spaces; non-numbers become NULL."""
    return F.trim(col(c)).try_cast("decimal(38,18)")
