"""Column expressions for per-trip metrics, dates and paths."""

from tripflow.functions.dates import day_scope, date_spine, month_range_of_file
from tripflow.functions.trip_metrics import (
    airport_flag,
    calendar_parts,
    fare_per_mile,
    fare_per_minute,
    tip_pct,
    trip_duration_minutes,
    trip_speed_mph,
)

__all__ = [
    "airport_flag",
    "calendar_parts",
    "date_spine",
    "day_scope",
    "fare_per_mile",
    "fare_per_minute",
    "month_range_of_file",
    "tip_pct",
    "trip_duration_minutes",
    "trip_speed_mph",
]
