"""Thresholds and run settings. The defaults are the taxi pipeline's rules."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Zones of the three airports; a trip starting or ending in one is an airport trip.
AIRPORT_ZONES = (1, 132, 138)


@dataclass(frozen=True)
class CleaningRules:
    """Bounds that a raw trip must meet to enter the trip fact."""

    min_distance: float = 0.0
    max_distance: float = 500.0
    min_fare: float = 0.0
    max_fare: float = 1000.0
    min_total: float = 0.0
    min_passengers: int = 1
    max_passengers: int = 6
    max_speed_mph: float = 200.0


@dataclass(frozen=True)
class QualityRules:
    """Bounds used by the post-load gate and the quality suite."""

    min_rows: int = 1000
    min_hours: int = 12
    min_zone: int = 1
    max_zone: int = 265
    min_passengers: int = 1
    max_passengers: int = 6
    max_speed_mph: float = 200.0
    payment_types: tuple = (1, 2, 3, 4, 5, 6)
    vendors: tuple = (1, 2)


@dataclass(frozen=True)
class ServingConfig:
    """Connection to the relational serving database. An empty url skips serving."""

    url: str | None = None
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    num_partitions: int = 20
    batch_size: int = 1000
    trips_table: str = "taxi_trips"
    zone_hour_table: str = "taxi_zone_hour"
    daily_table: str = "taxi_daily"

    @property
    def enabled(self) -> bool:
        return bool(self.url)


def parse_date(value) -> dt.date:
    """Accept a date, a datetime or a YYYY-MM-DD string; anything else is an error."""
    if value is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        return dt.date.fromisoformat(value.strip())
    raise TypeError(f"not a date: {value!r}")


def parse_timestamp(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, str):
        return dt.datetime.fromisoformat(value.strip())
    raise TypeError(f"not a timestamp: {value!r}")
