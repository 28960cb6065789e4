"""Derived flight columns and report formulas as column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import CAUSES, MONTH_LABELS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clock_hour(c: str | Column) -> Column:
    """Hour of an ``hhmm`` clock time: ``floor(t / 100)``, never range-checked.

    2400 gives 24, -5 gives -1 and 2575 gives 25. A null or non-finite time
    gives null rather than a wrapped or saturated hour.
    """
    col = _col(c)
    finite = col.isNotNull() & ~F.isnan(col) & (F.abs(col) != float("inf"))
    return F.when(finite, F.floor(col / 100).cast("long"))


def midnight_wrap(c: str | Column) -> Column:
    """Departure hour 24 becomes 0; every other value, null included, is unchanged."""
    col = _col(c)
    return F.when(col == 24, F.lit(0).cast("long")).otherwise(col)


def is_weekend(c: str | Column) -> Column:
    """1 when the supplied day of week is 6 or 7, else 0 (a null day gives 0)."""
    return F.when(_col(c).isin(6, 7), F.lit(1)).otherwise(F.lit(0)).cast("long")


def route(origin: str | Column = "Origin", dest: str | Column = "Dest") -> Column:
    """Directed route text ``Origin-Dest``; null when either end is null."""
    return F.concat(_col(origin), F.lit("-"), _col(dest))


def strict_sum(*cols: str | Column) -> Column:
    """Sum that is null when any part is null."""
    return reduce(lambda a, b: a + b, [_col(c) for c in cols])


def lenient_sum(*cols: str | Column) -> Column:
    """Sum that skips nulls and gives 0 when every part is null."""
    return reduce(lambda a, b: a + b, [F.coalesce(_col(c), F.lit(0.0)) for c in cols])


def carrier_controlled_delay() -> Column:
    return strict_sum("CarrierDelay", "LateAircraftDelay")


def external_delay() -> Column:
    return strict_sum("WeatherDelay", "NASDelay", "SecurityDelay")


def delay_cause_total() -> Column:
    return lenient_sum(*CAUSES)


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """``numerator / denominator`` as double; null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def hour_label(c: str | Column) -> Column:
    """Clock label of an hour: 0 is 12 AM, 12 is 12 PM, then ``h AM`` or ``h-12 PM``."""
    h = _col(c)
    return (
        F.when(h.isNull(), F.lit(None).cast("string"))
        .when(h == 0, F.lit("12 AM"))
        .when(h == 12, F.lit("12 PM"))
        .when(h < 12, F.concat(h.cast("string"), F.lit(" AM")))
        .otherwise(F.concat((h - 12).cast("string"), F.lit(" PM")))
    )


def month_label(c: str | Column) -> Column:
    """Short English month name for 1..12; null for any other value."""
    pairs = []
    for number, label in MONTH_LABELS.items():
        pairs += [F.lit(number).cast("long"), F.lit(label)]
    return F.try_element_at(F.create_map(*pairs), _col(c).try_cast("long"))
