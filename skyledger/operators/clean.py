"""Cleaning of raw flight rows: typing, classification, cause fill, derived columns, dedupe.

The cleaning is one lazy chain of narrow projections followed by one shuffle, for
the dedupe. ``clean_flights`` keeps, within each flight class, the earliest row of
every flight key; Spark plans the ``row_number() == 1`` filter as a partial
window-group limit before the shuffle, so repeated flights are collapsed on the
map side and a hot key never reaches one reducer whole.

That limit sorts the rows of each task before the shuffle. Jobs that store every column
ask for ``whole_rows``: such rows are too large to sort twice, so keys with very many rows
are found first, from the key columns alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions import (
    carrier_controlled_delay,
    clock_hour,
    delay_cause_total,
    external_delay,
    is_weekend,
    null_if_token,
    route,
    to_flight_date,
    to_number,
)
from ..schema import (
    ALL_DROPPED,
    CAUSES,
    FLIGHT_KEY,
    NUMERIC_COLUMNS,
    REQUIRED_FOR_CLEAN,
    STATUSES,
)
from .ordered import deal_ranges, latest

# With whole rows, the later copies of a flight with more rows than this are dropped before the shuffle.
CROWDED = 10_000

# Columns describing where a row came from; never treated as flight text.
LINEAGE_COLUMNS = ["row_id", "src_file", "src_line", "file_name", "line_no"]


class MissingColumnsError(ValueError):
    """Raised when an input lacks a column the cleaning needs."""


def require_columns(df: DataFrame, required: Sequence[str] = REQUIRED_FOR_CLEAN) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"input lacks required columns: {', '.join(missing)}")


def drop_columns(df: DataFrame, names: Sequence[str] = ALL_DROPPED) -> DataFrame:
    """Remove the listed columns when present; every other column keeps its place."""
    present = [n for n in names if n in df.columns]
    return df.drop(*present)


def null_tokens(df: DataFrame, exclude: Sequence[str] = LINEAGE_COLUMNS) -> DataFrame:
    """Empty text and missing-value tokens become null in every text column."""
    text = [
        f.name for f in df.schema.fields
        if isinstance(f.dataType, StringType) and f.name not in exclude
    ]
    return df.withColumns({c: null_if_token(c) for c in text})


def coerce_numeric(df: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Type each listed column that is present as double; bad text becomes null."""
    return df.withColumns({c: to_number(c) for c in columns if c in df.columns})


def parse_flight_date(df: DataFrame, column: str = "FlightDate") -> DataFrame:
    return df.withColumn(column, to_flight_date(column))


def status_expr(cancelled: str | Column = "Cancelled", diverted: str | Column = "Diverted") -> Column:
    """Flight class: cancelled beats diverted; a flag counts only when it equals 1."""
    cancelled, diverted = (F.col(c) if isinstance(c, str) else c for c in (cancelled, diverted))
    return (
        F.when(cancelled == 1, F.lit("cancelled"))
        .when(diverted == 1, F.lit("diverted"))
        .otherwise(F.lit("analysis"))
    )


def add_status(df: DataFrame) -> DataFrame:
    return df.withColumn("status", status_expr())


def cause_fill_condition() -> Column:
    """Analysis rows that were not 15 minutes late (ArrDel15 is 0 or null)."""
    return (F.col("status") == "analysis") & (F.coalesce(F.col("ArrDel15"), F.lit(0.0)) == 0)


def fill_causes(df: DataFrame) -> DataFrame:
    """Null delay causes become 0 on analysis rows that were not late; nothing else changes."""
    cond = cause_fill_condition()
    return df.withColumns(
        {c: F.when(cond, F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.col(c)) for c in CAUSES}
    )


def cause_fill_report(typed: DataFrame) -> DataFrame:
    """Analysis rows with their causes after the fill and how many were filled (0 to 5)."""
    cond = cause_fill_condition()
    changed = [F.when(cond & F.col(c).isNull(), 1).otherwise(0) for c in CAUSES]
    filled = sum(changed[1:], changed[0]).cast("long")
    rows = typed.where(F.col("status") == "analysis")
    return rows.select(
        "row_id",
        *[F.when(cond, F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.col(c)).alias(c) for c in CAUSES],
        filled.alias("filled"),
    )


def add_derived_columns(df: DataFrame) -> DataFrame:
    """The seven derived columns, computed from typed values after the cause fill."""
    return df.withColumns(
        {
            "ScheduledDepHour": clock_hour("CRSDepTime"),
            "ScheduledArrHour": clock_hour("CRSArrTime"),
            "IsWeekend": is_weekend("DayOfWeek"),
            "Route": route("Origin", "Dest"),
            "CarrierControlledDelay": carrier_controlled_delay(),
            "ExternalDelay": external_delay(),
            "DelayCauseTotal": delay_cause_total(),
        }
    )


def type_flights(raw: DataFrame, drop: Sequence[str] = ALL_DROPPED) -> DataFrame:
    """Every raw row typed, classified, cause-filled and derived; repeats still present."""
    return derive_flights(type_fields(raw, drop))


def type_fields(raw: DataFrame, drop: Sequence[str] = ALL_DROPPED) -> DataFrame:
    """Every raw row with its fields typed and its class; nothing filled or derived yet."""
    require_columns(raw)
    df = drop_columns(raw, drop)
    # Typed fields need no token check: no token parses as a number or a date.
    df = null_tokens(df, exclude=LINEAGE_COLUMNS + NUMERIC_COLUMNS + ["FlightDate"])
    df = coerce_numeric(df)
    df = parse_flight_date(df)
    return add_status(df)


def derive_flights(typed: DataFrame) -> DataFrame:
    """Typed rows with their delay causes filled and the derived columns."""
    return add_derived_columns(fill_causes(typed))


def keep_first(
    df: DataFrame,
    order: Sequence[str | Column] = ("row_id",),
    key: Sequence[str] = FLIGHT_KEY,
    by: Sequence[str] = ("status",),
) -> DataFrame:
    """One row per ``by`` + ``key``: the first in ``order``; null keys equal each other."""
    w = Window.partitionBy(*by, *key).orderBy(*order)
    return df.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def keep_first_whole(
    df: DataFrame,
    order: Sequence[str] = ("row_id",),
    key: Sequence[str] = FLIGHT_KEY,
    by: Sequence[str] = ("status",),
    taken: DataFrame | None = None,
    crowded: int | None = None,
) -> DataFrame:
    """:func:`keep_first` for rows of many columns, which are shuffled and sorted once.

    ``taken`` has the ``by`` and ``key`` values of rows that were kept earlier; they come before any row
    here, so no row of theirs is kept. The input is read a second time, for its key columns only.
    """
    group = [*by, *key]
    place = F.struct(*order) if len(order) > 1 else F.col(order[0])
    # At most one row for every ``crowded`` rows of the input.
    firsts = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_rows"), F.min(place).alias("_least"))
    firsts = firsts.where(F.col("_rows") > (CROWDED if crowded is None else crowded))
    firsts = firsts.select(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group)], F.lit(True).alias("_crowded"), "_least")
    same = [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(group)]
    rows = df.join(F.broadcast(firsts), same, "left")
    rows = rows.where(F.col("_crowded").isNull() | place.eqNullSafe(F.col("_least"))).select(*df.columns)
    places = list(order)
    if taken is not None:
        rows = rows.withColumn("_fresh", F.lit(True)).unionByName(taken.select(*group, F.lit(False).alias("_fresh")), allowMissingColumns=True)
        places = ["_fresh", *order]
    # A first row has none before it. A filter on row numbers would bring back the sort before the shuffle.
    rows = rows.withColumn("_earlier", F.lag(F.lit(True)).over(Window.partitionBy(*group).orderBy(*places)))
    return rows.where(F.col("_earlier").isNull() & (F.lit(True) if taken is None else F.col("_fresh"))).select(*df.columns)


def clean_flights(
    raw: DataFrame, order: Sequence[str | Column] = ("row_id",), statuses: Sequence[str] = STATUSES, whole_rows: bool = False,
    taken: DataFrame | None = None,
) -> DataFrame:
    """The cleaned flight rows of the given classes, with ``status``; repeats dropped.

    Fields are typed before the shuffle that drops repeats, since numbers take far less room there
    than their text; columns that follow from others are added after it. ``whole_rows`` is for jobs
    that store every column; they may name flights kept by earlier loads as ``taken`` (``status`` and key), which are left out.
    """
    typed = type_fields(raw)
    if set(statuses) != set(STATUSES):
        typed = typed.where(F.col("status").isin(list(statuses)))
    return derive_flights(keep_first_whole(typed, order, taken=taken) if whole_rows else keep_first(typed, order))


def class_rows(cleaned: DataFrame, status: str) -> DataFrame:
    if status not in STATUSES:
        raise ValueError(f"unknown flight class {status!r}")
    return cleaned.where(F.col("status") == status)


def clean_audit(raw: DataFrame) -> DataFrame:
    """One row: raw rows read and rows kept per class.

    Kept rows per class equal the distinct (status, key) groups, so a single
    aggregation with map-side partial counts gives every figure in one pass.
    """
    typed = type_flights(raw).select("status", *FLIGHT_KEY)
    groups = typed.groupBy("status", *FLIGHT_KEY).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("processed_rows"),
        F.count_if(F.col("status") == "analysis").cast("long").alias("analysis_rows"),
        F.count_if(F.col("status") == "cancelled").cast("long").alias("cancelled_rows"),
        F.count_if(F.col("status") == "diverted").cast("long").alias("diverted_rows"),
    )


def duplicate_flight_keys(raw: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Every (status, key) held by two or more raw rows, with the copy the cleaning keeps."""
    typed = type_flights(raw)
    arr = F.col("ArrDelay")
    return (
        typed.groupBy("status", *FLIGHT_KEY)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min(order_col).alias("kept_row_id"),
            F.max(order_col).alias("last_row_id"),
            F.min(arr).alias("_lo"),
            F.max(arr).alias("_hi"),
            F.count(arr).alias("_known"),
        )
        .where(F.col("copies") >= 2)
        .withColumn(
            "delays_differ",
            F.coalesce(F.col("_lo") != F.col("_hi"), F.lit(False))
            | ((F.col("_known") > 0) & (F.col("_known") < F.col("copies"))),
        )
        .drop("_lo", "_hi", "_known")
    )


def coercion_failures(raw: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Raw text that typing silently turned into null, per column and exact text.

    Each row emits only its failing fields (an array of at most 36 structs,
    compacted), so the report costs one narrow pass and one small aggregation.
    """
    checks = [("FlightDate", to_flight_date)] + [(c, to_number) for c in NUMERIC_COLUMNS]
    checks = [(c, fn) for c, fn in checks if c in raw.columns]
    raw = raw.select(order_col, *[c for c, _ in checks])
    failures = []
    for name, fn in checks:
        text = F.col(name).cast("string")
        bad = null_if_token(text).isNotNull() & fn(text).isNull()
        failures.append(F.when(bad, F.struct(F.lit(name).alias("column_name"), text.alias("raw_value"))))
    exploded = raw.select(
        F.col(order_col).alias("_row"),
        F.explode(F.array_compact(F.array(*failures))).alias("f"),
    ).select("_row", "f.column_name", "f.raw_value")
    return exploded.groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("rows"), F.min("_row").alias("first_row_id")
    )


CORRECTABLE = ["DepDelay", "ArrDelay", "ArrDel15", "Cancelled", "Diverted", *CAUSES]


def delivery_corrections(raw: DataFrame) -> DataFrame:
    """Values that a later copy of a flight changed, compared with the copy just before it.

    The cleaning keeps the first copy only, so these are the corrections it leaves out. Values are
    compared as numbers: ``15`` and ``15.00`` are the same. Many rows may share a key, such as those
    without any key field, so the copies of a key are dealt over many tasks.
    """
    raw = raw.select("row_id", "src_file", *dict.fromkeys([*FLIGHT_KEY, *CORRECTABLE]))
    typed = parse_flight_date(coerce_numeric(null_tokens(raw, exclude=[*LINEAGE_COLUMNS, *NUMERIC_COLUMNS, "FlightDate"])))
    dealt = deal_ranges(typed, FLIGHT_KEY, ["row_id"])
    paired = latest(dealt, ["row_id"], F.struct("row_id", *CORRECTABLE), "_before", before=True).where("_before IS NOT NULL")
    changes = [
        F.when(
            ~F.col(c).eqNullSafe(F.col("_before")[c]),
            F.struct(F.lit(c).alias("column_name"), F.col("_before")[c].alias("old_value"), F.col(c).alias("new_value")),
        )
        for c in CORRECTABLE
    ]
    found = paired.select("row_id", "src_file", F.col("_before.row_id").alias("previous_row_id"), F.inline(F.array_compact(F.array(*changes))))
    return found.select("row_id", "column_name", "previous_row_id", "src_file", "old_value", "new_value")
