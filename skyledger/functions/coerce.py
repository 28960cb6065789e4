"""Typing of raw extract text, as JVM-side column expressions.

Every function returns a :class:`~pyspark.sql.Column`; nothing here runs Python
per row, so the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import NULL_TOKENS

# A decimal number: optional sign, digits with an optional point and fraction
# (or a point and fraction), optional exponent, surrounding white space allowed.
DECIMAL_PATTERN = r"^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*$"

# Text made only of characters that a decimal number may hold: digits, exponent marks, signs,
# the point, and the white space the pattern above allows around it.
DECIMAL_CHARACTERS = r"^[0-9eE+\-. \t\n\x0B\f\r]+$"

# yyyy-MM-dd, exactly.
ISO_DATE_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})$"

# M/d/yyyy, optionally followed by a space and a clock time such as 12:00:00 AM.
US_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})(?: +\d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?(?: *[AaPp][Mm])?)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_token(c: str | Column, tokens: list[str] | None = None) -> Column:
    """Text with empty fields and missing-value tokens turned into null.

    Matching is exact: ``' NA'`` and ``'na'`` are kept as text.
    """
    col = _col(c)
    toks = NULL_TOKENS if tokens is None else tokens
    return F.when((col == "") | col.isin(toks), F.lit(None).cast("string")).otherwise(col)


def to_number(c: str | Column) -> Column:
    """Text to double; anything that is not a plain decimal number becomes null.

    ``0830`` and ``830`` both give 830 and ``100.0`` gives 100, while ``abc``,
    ``1d``, ``1_000``, ``--`` and ``08:30`` give null. No range check is made.

    This is the numbers ``DECIMAL_PATTERN`` accepts. A cast alone would also
    accept ``1d``, ``1f`` and ``Infinity``; a cast of text made only of
    ``DECIMAL_CHARACTERS`` accepts exactly the pattern's numbers, and checking
    the characters is cheaper than matching the pattern.
    """
    text = _col(c).cast("string")
    return F.when(text.rlike(DECIMAL_CHARACTERS), text.try_cast("double"))


def to_flight_date(c: str | Column) -> Column:
    """Flight-date text to a date; days that do not exist become null.

    Accepts ``yyyy-MM-dd`` and ``M/d/yyyy`` with an optional time of day, which
    is dropped. Both spellings of one day give the same date, with no time zone.
    """
    text = _col(c).cast("string")
    # The cast takes days and months of one digit; spelled-out dates of this form must have two.
    iso = (
        F.when((F.length(text) == 10) & text.rlike(ISO_DATE_PATTERN), text)
        .when(text.rlike(US_DATE_PATTERN), F.regexp_replace(text, US_DATE_PATTERN, "$3-$1-$2"))
    )
    parsed = iso.try_cast("date")
    return F.when(F.year(parsed) >= 1, parsed)


def whole_number(c: str | Column) -> Column:
    """A double as bigint when it holds a whole number, else null."""
    col = _col(c)
    return F.when(col == F.floor(col), col.cast("long"))
