"""Per-trip derived measures as plain Spark Columns (JVM-side, codegen friendly)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripflow.config import AIRPORT_ZONES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_duration_minutes(pickup="pickup_datetime", dropoff="dropoff_datetime") -> Column:
    """Minutes between the whole-second parts of pickup and dropoff.

    Each timestamp is cut to whole seconds before subtracting, so 10:00:00.9 to
    10:00:01.1 is 1/60 minute and a trip inside one second lasts 0 minutes.
    Zone-less timestamps are read as wall-clock time.
    """
    return (F.unix_timestamp(_col(dropoff)) - F.unix_timestamp(_col(pickup))) / F.lit(60.0)


def trip_speed_mph(distance="trip_distance", minutes="trip_duration_minutes") -> Column:
    """Miles per hour; NULL unless the duration is positive."""
    m = _col(minutes)
    return F.when(m > 0, _col(distance) / (m / F.lit(60.0)))


def fare_per_mile(fare="fare_amount", distance="trip_distance") -> Column:
    """Fare per mile; NULL unless the distance is positive."""
    d = _col(distance)
    return F.when(d > 0, _col(fare) / d)


def fare_per_minute(fare="fare_amount", minutes="trip_duration_minutes") -> Column:
    """Fare per minute; NULL unless the duration is positive."""
    m = _col(minutes)
    return F.when(m > 0, _col(fare) / m)


def tip_pct(tip="tip_amount", fare="fare_amount") -> Column:
    """Tip as a percentage of a positive fare; 0.0 when the fare is not positive."""
    f = _col(fare)
    return F.when(f > 0, _col(tip) / f * F.lit(100.0)).otherwise(F.lit(0.0))


def airport_flag(pickup_zone="pu_location_id", dropoff_zone="do_location_id",
                 zones=AIRPORT_ZONES) -> Column:
    """True when either zone is an airport zone."""
    zones = list(zones)
    return _col(pickup_zone).isin(zones) | _col(dropoff_zone).isin(zones)


def calendar_parts(pickup="pickup_datetime") -> dict[str, Column]:
    """Hour, date, year, month and day of the zone-less pickup time."""
    p = _col(pickup)
    return {
        "pickup_hour": F.hour(p),
        "pickup_date": F.to_date(p),
        "pickup_year": F.year(p),
        "pickup_month": F.month(p),
        "pickup_day": F.dayofmonth(p),
    }
