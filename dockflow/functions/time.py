"""Time and key expressions.

All expressions assume a UTC session (see :func:`dockflow.session.ensure_utc`): capture
times are instants, the hour bucket and day are UTC, and local calendars are derived by
an explicit zone conversion that follows daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The dashboard's local zone.
LOCAL_ZONE = "Europe/Paris"
# Text form of a capture time inside row keys: microseconds always written.
SNAPSHOT_KEY_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_bucket(ts) -> Column:
    """Floor an instant to its UTC hour."""
    return F.date_trunc("hour", _col(ts))


def utc_day(ts) -> Column:
    """The UTC calendar date of an instant."""
    return F.to_date(_col(ts))


def local_time(ts, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time in ``zone`` (daylight saving followed), as timestamp_ntz."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _col(ts).cast("timestamp_ntz"))


def local_date(ts, zone: str = LOCAL_ZONE) -> Column:
    return F.to_date(local_time(ts, zone))


def local_hour(ts, zone: str = LOCAL_ZONE) -> Column:
    return F.hour(local_time(ts, zone))


def day_of_week(ts, zone: str | None = LOCAL_ZONE, sunday: int = 1) -> Column:
    """Day of week numbered from Sunday: 1..7 by default, 0..6 with ``sunday=0``."""
    base = local_time(ts, zone) if zone else _col(ts)
    return F.dayofweek(base) - F.lit(1 - sunday)


def is_weekend(ts, zone: str | None = LOCAL_ZONE) -> Column:
    """Saturday or Sunday in ``zone``."""
    base = local_time(ts, zone) if zone else _col(ts)
    return F.dayofweek(base).isin(1, 7)


def snapshot_key(station_id, ts) -> Column:
    """Row key of a reading: station id, underscore, capture time to the microsecond.

    ``concat`` keeps the key NULL when the id is NULL, so a not-null test can catch it.
    """
    return F.concat(
        _col(station_id).cast("string"),
        F.lit("_"),
        F.date_format(_col(ts), SNAPSHOT_KEY_FORMAT),
    )


def version_key(station_id, valid_from) -> Column:
    """Surrogate key of one dimension version, stable across rebuilds."""
    return F.md5(snapshot_key(station_id, valid_from))


def in_hour_range(hour, first: str, last: str) -> Column:
    """True when an hour bucket lies in the calendar ``[first, last]`` (UTC literals)."""
    return _col(hour).between(F.to_timestamp(F.lit(first)), F.to_timestamp(F.lit(last)))
