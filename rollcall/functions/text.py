"""Text helpers that compare the way the source database did.

The tables were kept under a case- and accent-insensitive collation where
leading and trailing spaces still count.  Spark's ``UNICODE_CI_AI`` collation
has exactly that equality, so keys are collated with :func:`ci` and the stored
values stay plain strings.  Whenever a group of equal spellings is reported,
the binary-smallest spelling is shown so that results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CI_COLLATION = "UNICODE_CI_AI"

#: Printable ASCII only.
PLAIN_TEXT = r"\A[ -~]*\z"

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ci(c: ColumnOrName) -> Column:
    """``c`` under the case- and accent-insensitive collation."""
    return F.collate(col(c), CI_COLLATION)


def ci_equals(c: ColumnOrName, value: str) -> Column:
    """``c = value`` ignoring case and accents; NULL never matches."""
    return ci(c) == F.lit(value)


def ci_startswith(c: ColumnOrName, prefix: str) -> Column:
    """``c LIKE 'prefix%'`` under the insensitive collation, which plain text doesn't need: its lower case decides."""
    text, insensitive = col(c), ci(c).startswith(F.lit(prefix))
    if not (prefix.isascii() and prefix.isprintable()):
        return insensitive
    return F.when(text.rlike(PLAIN_TEXT), F.lower(text).startswith(prefix.lower())).otherwise(insensitive)


def ci_contains(c: ColumnOrName, needle: str) -> Column:
    """``c LIKE '%needle%'`` under the insensitive collation."""
    return ci(c).contains(F.lit(needle))


def ci_locate(needle: str, c: ColumnOrName) -> Column:
    """1-based position of ``needle`` in ``c`` ignoring case and accents, 0 if absent."""
    return F.locate(needle, ci(c))


def byte_length(c: ColumnOrName) -> Column:
    """Length in UTF-8 bytes, as the source database's ``LENGTH`` counts."""
    return F.octet_length(col(c))


def strip_trailing(c: ColumnOrName, chars: str) -> Column:
    """Remove every trailing repeat of the characters in ``chars``."""
    return F.rtrim(col(c), F.lit(chars))


def concat_strict(*parts: ColumnOrName) -> Column:
    """Concatenate; NULL when any part is NULL (not ``concat_ws``)."""
    return F.concat(*[col(p) for p in parts])


def blank_to_null(c: ColumnOrName) -> Column:
    """``''`` becomes NULL; values of only spaces are kept."""
    return F.nullif(col(c), F.lit(""))
