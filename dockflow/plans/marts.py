"""Marts and dimensions: forecasts per hour, readings with weather, per-station changes,
hourly availability, the per-run dashboard rollup, the station and calendar dimensions
and the station-by-run fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.functions.time import (
    day_of_week,
    hour_bucket,
    in_hour_range,
    is_weekend,
    local_date,
    local_hour,
    snapshot_key,
    utc_day,
)
from dockflow.operators.history import backdate_first_version, scd2_from_observations
from dockflow.operators.joins import BROADCAST_MAX_ROWS, enrich_by_bucket, point_in_time_join
from dockflow.operators.ordered import keep_first, keep_last, with_delta
from dockflow.plans.staging import stage_status
from dockflow.sources.store import DAY

# Hourly calendar bounds of the time dimension (UTC, both ends included).
CALENDAR_FIRST = "2026-07-01 00:00:00"
CALENDAR_LAST = "2026-12-31 23:00:00"
# Columns whose change opens a new station version.
TRACKED = ["name", "capacity"]
STATION_COLUMNS = ["station_id", "station_code", "name", "lat", "lon", "capacity", "rental_methods"]
# Order of readings of one station; the last two only make ties deterministic.
READING_ORDER = ["ingested_at", "num_bikes_available", "num_docks_available"]
# Marks the rows that stand for a station's last reading before a day.
CARRIED = "carried"


def with_row_key(readings: DataFrame) -> DataFrame:
    """Readings with their text row key."""
    return readings.withColumn("station_snapshot_id", snapshot_key("station_id", "ingested_at"))


def first_forecast_per_hour(weather: DataFrame) -> DataFrame:
    """For each forecast hour, the earliest captured forecast (all columns)."""
    return keep_first(weather, ["time"], ["ingested_at"])


def forecast_as_of(weather: DataFrame, cutoff) -> DataFrame:
    """For each hour, the latest forecast captured at or before ``cutoff``."""
    known = weather.where(F.col("ingested_at") <= F.lit(cutoff).cast("timestamp"))
    return keep_last(known, ["time"], ["ingested_at"])


def hourly_weather(weather: DataFrame) -> DataFrame:
    """First forecast of each hour, keyed by ``snapshot_hour``: the small side of every
    readings-to-weather join (one row per hour, so its size follows the time span only)."""
    return first_forecast_per_hour(weather).select(
        F.col("time").alias("snapshot_hour"), "temperature_2m", "precipitation"
    )


def usage_with_weather(status: DataFrame, weather: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Every reading with its hour's first forecast and a text row key.

    The per-hour forecast table is broadcast after a size check, so the readings are
    neither shuffled nor skewed by busy stations."""
    return with_row_key(readings_with_weather(status, weather, max_rows))


def readings_with_weather(status: DataFrame, weather: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """:func:`usage_with_weather` without the row key."""
    readings = status.select(
        "station_id", "ingested_at", "num_bikes_available", hour_bucket("ingested_at").alias("snapshot_hour")
    )
    joined = enrich_by_bucket(readings, hourly_weather(weather), "snapshot_hour", max_rows=max_rows)
    return joined.select(
        "station_id",
        "ingested_at",
        "num_bikes_available",
        "temperature_2m",
        "precipitation",
    )


def hourly_availability(status: DataFrame) -> DataFrame:
    """Average and maximum bikes and docks per station, operating state and UTC hour.

    NULL flags form their own group. Partial aggregation runs before the shuffle, so a
    station reporting every few seconds collapses to one row per hour early."""
    staged = stage_status(status)
    return staged.groupBy("station_id", "is_installed", "is_renting", "snapshot_hour").agg(
        F.avg("num_bikes_available").alias("avg_bikes_available"),
        F.avg("num_docks_available").alias("avg_docks_available"),
        F.max("num_bikes_available").alias("max_bikes_available"),
        F.max("num_docks_available").alias("max_docks_available"),
    )


def hourly_availability_with_weather(status: DataFrame, weather: DataFrame) -> DataFrame:
    """The hourly availability mart with the first forecast of its hour."""
    return enrich_by_bucket(hourly_availability(status), hourly_weather(weather), "snapshot_hour")


def station_days(status: DataFrame) -> DataFrame:
    """For each station and UTC day, the time of its first reading and its last reading."""
    last = F.max(F.struct(*READING_ORDER)).alias("last")
    return status.groupBy("station_id", utc_day("ingested_at").alias(DAY)).agg(F.min("ingested_at").alias("first_at"), last).select(DAY, "station_id", "first_at", "last.*")


def with_readings_before(status: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Readings by UTC day and, for each station and day, its last reading before that day,
    marked ``carried``: all that :func:`station_variation` needs to work on each day alone.

    ``held`` has the :func:`station_days` of the whole history, if ``status`` is a part of it."""
    columns = ["station_id", *READING_ORDER]
    days = station_days(status) if held is None else held
    before = days.select(DAY, F.lag(F.struct(*columns)).over(Window.partitionBy("station_id").orderBy(DAY)).alias("before")).where("before is not null")
    own = status.select(*columns, utc_day("ingested_at").alias(DAY), F.lit(False).alias(CARRIED))
    return own.unionByName(before.select("before.*", DAY, F.lit(True).alias(CARRIED)))


def station_variation(status: DataFrame) -> DataFrame:
    """Each reading with the station's previous bike count and the change since then.

    Readings are ordered by capture time per station; the window runs per station and
    hour (see :func:`dockflow.operators.ordered.with_previous`) so a station reporting
    every few seconds never lands in a single task. Rows of :func:`with_readings_before` need
    no other day's, so tables stored by day take one shuffle for the window and the write."""
    if CARRIED in status.columns:
        before = F.lag("num_bikes_available").over(Window.partitionBy(DAY, "station_id").orderBy(*READING_ORDER))
        rows = status.withColumn("previous_bikes", before).where(~F.col(CARRIED))
        change = (F.col("num_bikes_available") - F.col("previous_bikes")).alias("variation")
        return rows.select("station_id", hour_bucket("ingested_at").alias("snapshot_hour"), *READING_ORDER, "previous_bikes", change, DAY)
    rows = status.select(*READING_ORDER, "station_id", hour_bucket("ingested_at").alias("snapshot_hour"))
    rows = with_delta(
        rows, "station_id", READING_ORDER, "num_bikes_available", "snapshot_hour", "previous_bikes", "variation"
    )
    return rows.select(
        "station_id",
        "snapshot_hour",
        "ingested_at",
        "num_bikes_available",
        "num_docks_available",
        "previous_bikes",
        "variation",
    )


def run_summary(status: DataFrame, weather: DataFrame) -> DataFrame:
    """One row per capture run: Paris local date, hour and weekday, stations seen, mean
    bikes and the run hour's first forecast.

    All readings of a run share one hour and hence one forecast, so readings are first
    reduced to one row per run and only those rows meet the forecasts: the mean forecast
    over a run's readings is the forecast itself."""
    # Two explicit levels instead of a distinct aggregate: (run, station) first, so the
    # distinct count is a plain count. Few readings share both, so the first level moves them
    # in ranges, which keeps neighbours together, and the second combines map-side.
    readings = status.select("ingested_at", "station_id", "num_bikes_available")
    per_station = readings.repartitionByRange("ingested_at", "station_id").groupBy("ingested_at", "station_id").agg(
        F.count("num_bikes_available").alias("_n"), F.sum("num_bikes_available").alias("_s")
    )
    per_run = (
        per_station.groupBy("ingested_at")
        .agg(
            F.count("station_id").alias("station_count"),
            F.try_divide(F.sum("_s"), F.sum("_n")).alias("avg_bikes_available"),
        )
        .withColumn("snapshot_hour", hour_bucket("ingested_at"))
    )
    joined = enrich_by_bucket(per_run, hourly_weather(weather), "snapshot_hour")
    return joined.select(
        "ingested_at",
        local_date("ingested_at").alias("date"),
        local_hour("ingested_at").alias("hour"),
        day_of_week("ingested_at").alias("day_of_week"),
        is_weekend("ingested_at").alias("is_weekend"),
        "station_count",
        "avg_bikes_available",
        "precipitation",
        F.col("temperature_2m").alias("temperature"),
    )


def station_history(lists: DataFrame) -> DataFrame:
    """Type-2 station history from all captured lists (name and capacity tracked)."""
    return scd2_from_observations(lists, "station_id", TRACKED, "captured_at", STATION_COLUMNS)


def station_dimension(history: DataFrame) -> DataFrame:
    """Every version with its attributes; each station's first version back-dated to
    1900-01-01 so that readings older than the first capture still match."""
    dim = backdate_first_version(history, "station_id")
    return dim.select(
        "station_id",
        "station_code",
        "name",
        "lat",
        "lon",
        "capacity",
        "version_id",
        "valid_from_effective",
        "valid_from",
        "valid_to",
    )


def time_spine(spark: SparkSession, first: str, last: str, step_seconds: int = 3600, name: str = "ts") -> DataFrame:
    """Timestamps from ``first`` to ``last`` (UTC literals, both included) every
    ``step_seconds``. Generated with ``spark.range``, so a long spine is spread over
    partitions instead of being built as one array."""
    start = int(dt.datetime.fromisoformat(first).replace(tzinfo=dt.timezone.utc).timestamp())
    end = int(dt.datetime.fromisoformat(last).replace(tzinfo=dt.timezone.utc).timestamp())
    steps = (end - start) // step_seconds + 1
    return spark.range(steps).select(F.timestamp_seconds(F.lit(start) + F.col("id") * step_seconds).alias(name))


def calendar_dimension(spark: SparkSession, first: str = CALENDAR_FIRST, last: str = CALENDAR_LAST) -> DataFrame:
    """Hourly calendar from ``first`` to ``last`` inclusive (UTC, no zone conversion):
    datetime, date, hour, day_of_week (1 Sunday to 7 Saturday), is_weekend, month."""
    return time_spine(spark, first, last, 3600, "datetime").select(
        "datetime",
        F.to_date("datetime").alias("date"),
        F.hour("datetime").alias("hour"),
        day_of_week("datetime", zone=None).alias("day_of_week"),
        is_weekend("datetime", zone=None).alias("is_weekend"),
        F.month("datetime").alias("month"),
    )


def readings_with_versions(status: DataFrame, dimension: DataFrame) -> DataFrame:
    """Each reading with the station version valid at its capture time (or NULLs)."""
    versions = dimension.select(
        "station_id", "version_id", "capacity", "valid_from_effective", "valid_to"
    )
    return point_in_time_join(status, versions, "station_id", "ingested_at")


def snapshot_fact(
    status: DataFrame,
    dimension: DataFrame,
    first: str = CALENDAR_FIRST,
    last: str = CALENDAR_LAST,
) -> DataFrame:
    """Station-by-run fact: measures, change from the previous reading, the station
    version valid at capture time, the calendar hour key and the text row key.

    The calendar is an unbroken hourly spine, so its key is the reading's hour when that
    hour lies within the calendar bounds - no join needed."""
    return fact_from_variation(station_variation(status), dimension, first, last)


def fact_from_variation(
    variation: DataFrame,
    dimension: DataFrame,
    first: str = CALENDAR_FIRST,
    last: str = CALENDAR_LAST,
) -> DataFrame:
    """The station-by-run fact from the per-station variation and the station dimension."""
    return with_row_key(fact_without_key(variation, dimension, first, last))


def fact_without_key(
    variation: DataFrame,
    dimension: DataFrame,
    first: str = CALENDAR_FIRST,
    last: str = CALENDAR_LAST,
) -> DataFrame:
    """:func:`fact_from_variation` without the row key; a ``day`` is kept."""
    variation = variation.drop("previous_bikes")
    versions = dimension.select("station_id", "version_id", "valid_from_effective", "valid_to")
    joined = point_in_time_join(variation, versions, "station_id", "ingested_at")
    return joined.select(
        "station_id",
        "ingested_at",
        "num_bikes_available",
        "num_docks_available",
        "variation",
        F.col("version_id").alias("station_version_id"),
        F.when(in_hour_range("snapshot_hour", first, last), F.col("snapshot_hour")).alias("time_id"),
        *([DAY] if DAY in variation.columns else []),
    )
