"""Column expressions used across the trip pipelines; all are built-in Spark expressions."""

from farebox.functions.columns import (
    base_id,
    date_of,
    exact_mean,
    exact_sum,
    is_midnight,
    month_start,
    parse_double,
    parse_int,
    parse_timestamp,
    payment_description,
    route_label,
    source_period,
    surrogate_key,
    trip_seconds,
    year_range,
)
from farebox.functions.udfs import apply_scalar_udf, register_sql_function

__all__ = [
    "apply_scalar_udf",
    "base_id",
    "date_of",
    "exact_mean",
    "exact_sum",
    "is_midnight",
    "month_start",
    "parse_double",
    "parse_int",
    "parse_timestamp",
    "payment_description",
    "register_sql_function",
    "route_label",
    "source_period",
    "surrogate_key",
    "trip_seconds",
    "year_range",
]
