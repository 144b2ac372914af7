"""Column expressions shared by the jobs: time buckets, local calendars and row keys."""

from dockflow.functions.time import (
    LOCAL_ZONE,
    SNAPSHOT_KEY_FORMAT,
    day_of_week,
    hour_bucket,
    in_hour_range,
    is_weekend,
    local_date,
    local_hour,
    local_time,
    snapshot_key,
    utc_day,
    version_key,
)

__all__ = [
    "LOCAL_ZONE",
    "SNAPSHOT_KEY_FORMAT",
    "day_of_week",
    "hour_bucket",
    "in_hour_range",
    "is_weekend",
    "local_date",
    "local_hour",
    "local_time",
    "snapshot_key",
    "utc_day",
    "version_key",
]
