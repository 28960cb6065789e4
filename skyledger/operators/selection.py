"""Dashboard selections: normalising filter lists and applying them to rollups.

A selection has four optional lists (airlines, months, origin states, destination
states). ``None``, an empty list, a list of only ``ALL`` or null items, and the
bare word ``ALL`` all mean "no filter". ``ALL`` next to other values is removed,
not read as everything. Matching is exact and case-sensitive.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import DEFAULT_MIN_ROUTE_VOLUME

ALL = "ALL"

# Request column holding the list for each segment column.
SELECTION_LISTS = {
    "Reporting_Airline": "airlines",
    "Month": "months",
    "OriginState": "origin_states",
    "DestState": "dest_states",
}


def normalize_values(value) -> list | None:
    """One filter argument as the sorted, distinct list applied; None for no filter."""
    if value is None:
        return None
    items = list(value) if isinstance(value, (list, tuple, set)) else [value]
    kept = sorted({v for v in items if v is not None and not (isinstance(v, str) and v == ALL)})
    return kept or None


@dataclass(frozen=True)
class Selection:
    """A dashboard selection, normalised on construction."""

    airlines: tuple | None = None
    months: tuple | None = None
    origin_states: tuple | None = None
    dest_states: tuple | None = None

    def __post_init__(self):
        for field in fields(self):
            values = normalize_values(getattr(self, field.name))
            object.__setattr__(self, field.name, None if values is None else tuple(values))

    @classmethod
    def of(cls, airlines=None, months=None, origin_states=None, dest_states=None) -> "Selection":
        return cls(airlines, months, origin_states, dest_states)

    def lists(self) -> dict[str, tuple | None]:
        return {
            "Reporting_Airline": self.airlines,
            "Month": self.months,
            "OriginState": self.origin_states,
            "DestState": self.dest_states,
        }

    def predicate(self) -> Column:
        """AND of one IN-list per active filter; true when nothing is active."""
        cond = F.lit(True)
        for column, values in self.lists().items():
            if values is not None:
                cond = cond & F.col(column).isin(list(values))
        return cond


def segment_filter(rollup: DataFrame, selection: Selection) -> DataFrame:
    """Rollup rows whose segment columns are in every active list.

    The IN-lists are plain predicates, so they reach a Parquet scan as pushed
    filters when the rollup is read from storage.
    """
    return rollup.where(selection.predicate())


def _clean_list(c: Column, text: bool) -> Column:
    kept = F.filter(c, lambda x: x.isNotNull() & (x != ALL)) if text else F.filter(c, lambda x: x.isNotNull())
    tidy = F.array_sort(F.array_distinct(kept))
    return F.when(F.size(tidy) > 0, tidy)


def normalized_requests(requests: DataFrame) -> DataFrame:
    """Each stored request's four lists as applied: no nulls, no ``ALL``, sorted, distinct.

    A list left empty becomes null (no filter). Values are not corrected.
    """
    lists = {
        "airlines": _clean_list(F.col("airlines"), True),
        "months": _clean_list(F.col("months"), False),
        "origin_states": _clean_list(F.col("origin_states"), True),
        "dest_states": _clean_list(F.col("dest_states"), True),
    }
    active = sum((F.when(v.isNotNull(), 1).otherwise(0) for v in lists.values()), F.lit(0))
    extra = [c for c in ("requested_at",) if c in requests.columns]
    return requests.select(
        "request_id",
        *[v.alias(k) for k, v in lists.items()],
        active.cast("long").alias("active_filters"),
        F.coalesce(F.col("min_route_volume"), F.lit(DEFAULT_MIN_ROUTE_VOLUME)).cast("long").alias("min_route_volume"),
        *extra,
    )


def request_popularity(requests: DataFrame) -> DataFrame:
    """Distinct normalised selections with how often and when they were asked for."""
    norm = normalized_requests(requests)
    keys = list(SELECTION_LISTS.values()) + ["min_route_volume"]
    return norm.groupBy(*keys).agg(
        F.min("request_id").alias("first_request_id"),
        F.count(F.lit(1)).alias("requests"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    ).select("first_request_id", *keys, "requests", "first_at", "last_at")
