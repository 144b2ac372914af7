"""Batch queries over a folder of raw tables: each function takes ``(spark, root)``,
reads the tables it needs from ``root`` and returns a lazy DataFrame.

SQL constants beside some queries state the same result in plain SQL over the raw tables
(registered as views under their names, UTC session); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.plans import marts
from dockflow.sources.store import published_by_day
from dockflow.tables import Tables


STAGE_STATIONS_SQL = "SELECT station_id, name, capacity FROM station_information"


STAGE_STATUS_SQL = """
SELECT station_id, num_bikes_available, date_trunc('hour', ingested_at) AS snapshot_hour,
       ingested_at, num_docks_available, is_installed, is_renting
FROM station_status
"""


STAGE_WEATHER_SQL = "SELECT time, temperature_2m, windspeed_10m, precipitation, ingested_at FROM weather"


LATEST_BATCH_SQL = "SELECT * FROM station_status WHERE ingested_at = (SELECT max(ingested_at) FROM station_status)"


def first_forecast_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """The earliest captured forecast of each hour."""
    return marts.first_forecast_per_hour(Tables(spark, root).weather())


FIRST_FORECAST_PER_HOUR_SQL = """
SELECT time, temperature_2m, windspeed_10m, precipitation, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY time ORDER BY ingested_at, temperature_2m NULLS FIRST,
         windspeed_10m NULLS FIRST, precipitation NULLS FIRST) AS rn FROM weather) WHERE rn = 1
"""

# The cutoff of the as-of forecast query.
FORECAST_CUTOFF = "2026-12-20 00:00:00"


def forecast_as_of(spark: SparkSession, root: str) -> DataFrame:
    """Each hour's forecast as it was known at the cutoff."""
    return marts.forecast_as_of(Tables(spark, root).weather(), FORECAST_CUTOFF)


FORECAST_AS_OF_SQL = f"""
SELECT time, temperature_2m, windspeed_10m, precipitation, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY time ORDER BY ingested_at DESC, temperature_2m DESC NULLS LAST,
         windspeed_10m DESC NULLS LAST, precipitation DESC NULLS LAST) AS rn
  FROM weather WHERE ingested_at <= TIMESTAMPTZ '{FORECAST_CUTOFF}+00') WHERE rn = 1
"""


def usage_with_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every reading with its hour's first forecast and a text row key, published by UTC
    day and clustered by station."""
    t = Tables(spark, root)
    return published_by_day(
        t.status(), "usage_with_weather",
        derive=lambda rows: marts.readings_with_weather(rows, t.weather()), finish=marts.with_row_key,
    )


_FIRST_FORECAST_CTE = """
first_forecast AS (
  SELECT time, temperature_2m, precipitation FROM (
    SELECT *, row_number() OVER (PARTITION BY time ORDER BY ingested_at, temperature_2m NULLS FIRST,
           windspeed_10m NULLS FIRST, precipitation NULLS FIRST) AS rn FROM weather) WHERE rn = 1)
"""

USAGE_WITH_WEATHER_SQL = f"""
WITH {_FIRST_FORECAST_CTE}
SELECT s.station_id, s.ingested_at, s.num_bikes_available, w.temperature_2m, w.precipitation,
       s.station_id::VARCHAR || '_' || strftime(s.ingested_at, '%Y-%m-%d %H:%M:%S.%f') AS station_snapshot_id
FROM station_status s LEFT JOIN first_forecast w ON date_trunc('hour', s.ingested_at) = w.time
"""


def hourly_availability(spark: SparkSession, root: str) -> DataFrame:
    """Average and maximum bikes and docks per station, operating state and hour."""
    return marts.hourly_availability(Tables(spark, root).status())


HOURLY_AVAILABILITY_SQL = """
SELECT station_id, is_installed, is_renting, date_trunc('hour', ingested_at) AS snapshot_hour,
       avg(num_bikes_available) AS avg_bikes_available, avg(num_docks_available) AS avg_docks_available,
       max(num_bikes_available) AS max_bikes_available, max(num_docks_available) AS max_docks_available
FROM station_status GROUP BY ALL
"""


def hourly_availability_with_weather(spark: SparkSession, root: str) -> DataFrame:
    """Hourly availability joined to the first forecast of the hour."""
    t = Tables(spark, root)
    return marts.hourly_availability_with_weather(t.status(), t.weather())


HOURLY_AVAILABILITY_WITH_WEATHER_SQL = f"""
WITH {_FIRST_FORECAST_CTE}, h AS ({HOURLY_AVAILABILITY_SQL})
SELECT h.*, w.temperature_2m, w.precipitation FROM h LEFT JOIN first_forecast w ON h.snapshot_hour = w.time
"""


def station_variation(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with the station's previous bike count and the change since then."""
    return marts.station_variation(Tables(spark, root).status())


STATION_VARIATION_SQL = """
SELECT station_id, date_trunc('hour', ingested_at) AS snapshot_hour, ingested_at, num_bikes_available,
       num_docks_available, lag(num_bikes_available) OVER w AS previous_bikes,
       num_bikes_available - lag(num_bikes_available) OVER w AS variation
FROM station_status
WINDOW w AS (PARTITION BY station_id ORDER BY ingested_at, num_bikes_available NULLS FIRST, num_docks_available NULLS FIRST)
"""


def run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-run dashboard rollup in Paris local time."""
    t = Tables(spark, root)
    return marts.run_summary(t.status(), t.weather())


RUN_SUMMARY_SQL = f"""
WITH {_FIRST_FORECAST_CTE},
u AS (SELECT s.station_id, s.ingested_at, s.num_bikes_available, w.temperature_2m, w.precipitation
      FROM station_status s LEFT JOIN first_forecast w ON date_trunc('hour', s.ingested_at) = w.time)
SELECT ingested_at,
       CAST(timezone('Europe/Paris', ingested_at) AS DATE) AS date,
       CAST(hour(timezone('Europe/Paris', ingested_at)) AS INTEGER) AS hour,
       CAST(dayofweek(timezone('Europe/Paris', ingested_at)) + 1 AS INTEGER) AS day_of_week,
       dayofweek(timezone('Europe/Paris', ingested_at)) IN (0, 6) AS is_weekend,
       count(DISTINCT station_id) AS station_count, avg(num_bikes_available) AS avg_bikes_available,
       avg(precipitation) AS precipitation, avg(temperature_2m) AS temperature
FROM u GROUP BY ingested_at
"""


def availability_series(spark: SparkSession, root: str) -> DataFrame:
    """Mean bikes and mean forecast temperature per run, over time."""
    return run_summary(spark, root).select("ingested_at", "date", "hour", "avg_bikes_available", "temperature")


AVAILABILITY_SERIES_SQL = f"SELECT ingested_at, date, hour, avg_bikes_available, temperature FROM ({RUN_SUMMARY_SQL})"


def hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Runs and mean availability per Paris local hour (each run weighs the same)."""
    return (
        run_summary(spark, root)
        .groupBy("hour")
        .agg(F.count(F.lit(1)).alias("runs"), F.avg("avg_bikes_available").alias("avg_bikes_available"))
    )


HOUR_OF_DAY_PROFILE_SQL = f"""
SELECT hour, count(*) AS runs, avg(avg_bikes_available) AS avg_bikes_available
FROM ({RUN_SUMMARY_SQL}) GROUP BY hour
"""
