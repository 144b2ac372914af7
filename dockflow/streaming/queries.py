"""Streaming jobs over a folder of raw tables, taking ``(spark, root)``. Each streams the
tables' files with a checkpoint in a fresh folder below the shared checkpoint folder,
processes what is available, stops and returns the maintained table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.session import new_run_dir
from dockflow.streaming.dimension import DimensionTracker
from dockflow.streaming.ingest import status_loader, weather_loader
from dockflow.streaming.marts import HourlyAvailabilityStream, WeatherMartStream
from dockflow.streaming.sources import table_stream


def stream_ingest_status(spark: SparkSession, root: str) -> DataFrame:
    """Load each landed status document once from a stream of landed documents."""
    run = new_run_dir(spark, "stream_ingest_status")
    return status_loader(spark, f"{run}/out").run(table_stream(spark, root, "landed_payloads"), f"{run}/checkpoint")


def stream_ingest_weather(spark: SparkSession, root: str) -> DataFrame:
    """Load each landed weather document once from a stream of landed documents."""
    run = new_run_dir(spark, "stream_ingest_weather")
    return weather_loader(spark, f"{run}/out").run(table_stream(spark, root, "landed_payloads"), f"{run}/checkpoint")


def stream_track_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Fold station lists arriving as a stream into the type-2 history."""
    run = new_run_dir(spark, "stream_track_dimension")
    return DimensionTracker(spark, f"{run}/out").run(table_stream(spark, root, "station_lists"), f"{run}/checkpoint")


def stream_hourly_availability(spark: SparkSession, root: str) -> DataFrame:
    """Keep the hourly availability mart from a stream of readings."""
    run = new_run_dir(spark, "stream_hourly_availability")
    job = HourlyAvailabilityStream(spark, f"{run}/out")
    return job.run(table_stream(spark, root, "station_status"), f"{run}/checkpoint")


def stream_usage_with_weather(spark: SparkSession, root: str) -> DataFrame:
    """Keep the reading-with-weather mart from streams of readings and forecasts."""
    run = new_run_dir(spark, "stream_usage_with_weather")
    job = WeatherMartStream(spark, f"{run}/out")
    job.run(table_stream(spark, root, "station_status"), table_stream(spark, root, "weather"), f"{run}/checkpoint")
    return job.usage()


def stream_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Keep the per-run rollup from streams of readings and forecasts."""
    run = new_run_dir(spark, "stream_run_summary")
    job = WeatherMartStream(spark, f"{run}/out")
    job.run(table_stream(spark, root, "station_status"), table_stream(spark, root, "weather"), f"{run}/checkpoint")
    return job.run_summary()
