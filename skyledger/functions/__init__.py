"""Column expressions: typing of raw text and the flight formulas."""

from .coerce import null_if_token, to_flight_date, to_number, whole_number
from .flight import (
    carrier_controlled_delay,
    clock_hour,
    delay_cause_total,
    external_delay,
    hour_label,
    is_weekend,
    lenient_sum,
    midnight_wrap,
    month_label,
    ratio,
    route,
    strict_sum,
)

__all__ = [
    "carrier_controlled_delay",
    "clock_hour",
    "delay_cause_total",
    "external_delay",
    "hour_label",
    "is_weekend",
    "lenient_sum",
    "midnight_wrap",
    "month_label",
    "null_if_token",
    "ratio",
    "route",
    "strict_sum",
    "to_flight_date",
    "to_number",
    "whole_number",
]
