"""Streaming jobs end with the batch results, across stops, restarts and late input."""


import pytest
from pyspark.sql import functions as F

from dockflow.plans import marts
from dockflow.streaming.dimension import DimensionTracker
from dockflow.streaming.marts import HourlyAvailabilityStream, WeatherMartStream
from dockflow.streaming.sources import parquet_stream
from dockflow.tables import Tables
from tests.compare import spark_rows


def _split(df, column, parts, folder):
    """Write ``df`` as ``parts`` folders ordered by ``column`` (each one later arrival)."""
    key = F.unix_micros(column) if dict(df.dtypes)[column] == "timestamp" else F.col(column)
    keyed = df.withColumn("_key", key)
    bounds = keyed.approxQuantile("_key", [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    ranked = keyed.withColumn(
        "_part", sum((F.col("_key") > b).cast("int") for b in bounds) if bounds else F.lit(0)
    ).drop("_key")
    for i in range(parts):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part={i:03d}")


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_hourly_availability_stream_survives_restart_and_late_runs(spark, small, tmp_path):
    t = Tables(spark, small)
    status = t.status().withColumn("_u", F.unix_micros("ingested_at"))
    src = str(tmp_path / "src")
    _split(status.drop("_u"), "last_reported", 4, src)  # arrival order differs from capture order
    schema = t.status().schema
    job = HourlyAvailabilityStream(spark, str(tmp_path / "out"))
    ck = str(tmp_path / "ck")
    first = parquet_stream(spark, f"{src}/part=00[01]", schema, max_files_per_trigger=1)
    job.run(first, ck)
    job2 = HourlyAvailabilityStream(spark, str(tmp_path / "out"))
    rest = parquet_stream(spark, f"{src}/part=00[01]", schema, max_files_per_trigger=1)
    job2.run(rest, ck)  # restart with nothing new changes nothing
    everything = parquet_stream(spark, f"{src}/part=*", schema, max_files_per_trigger=1)
    got = HourlyAvailabilityStream(spark, str(tmp_path / "out")).run(everything, str(tmp_path / "ck_all"))
    want = marts.hourly_availability(t.status())
    assert spark_rows(got, want.columns) == spark_rows(want)


def test_weather_mart_stream_with_late_forecasts(spark, small, tmp_path):
    t = Tables(spark, small)
    src = str(tmp_path / "src")
    _split(t.status(), "ingested_at", 2, f"{src}/status")
    _split(t.weather(), "ingested_at", 3, f"{src}/weather")
    readings, forecasts = str(tmp_path / "readings"), str(tmp_path / "forecasts")
    ck = str(tmp_path / "ck")
    for part in ["000", "001"]:
        spark.read.parquet(f"{src}/status/part={part}").write.mode("append").parquet(readings)
    for part in ["001", "002"]:
        spark.read.parquet(f"{src}/weather/part={part}").write.mode("append").parquet(forecasts)

    def run():
        job = WeatherMartStream(spark, str(tmp_path / "out"))
        job.run(parquet_stream(spark, readings, t.status().schema, max_files_per_trigger=1),
                parquet_stream(spark, forecasts, t.weather().schema, max_files_per_trigger=1), ck)
        return job

    run()
    # The earliest forecasts arrive last and must replace the values already written.
    spark.read.parquet(f"{src}/weather/part=000").write.mode("append").parquet(forecasts)
    job = run()
    want = marts.usage_with_weather(t.status(), t.weather())
    assert spark_rows(job.usage(), want.columns) == spark_rows(want)
    summary = marts.run_summary(t.status(), t.weather())
    assert spark_rows(job.run_summary(), summary.columns) == spark_rows(summary)


def _arrive(spark, src, part, landing):
    """Append the files of one prepared part to the landing folder (a later arrival)."""
    spark.read.parquet(f"{src}/part={part}").write.mode("append").parquet(landing)


def test_dimension_stream_with_out_of_order_captures(spark, small, tmp_path):
    t = Tables(spark, small)
    lists = t.lists()
    src, landing = str(tmp_path / "src"), str(tmp_path / "landing")
    _split(lists, "captured_at", 3, src)
    tracker = DimensionTracker(spark, str(tmp_path / "out"))
    ck = str(tmp_path / "ck")
    # Arrival order 2, 0, 1: the first and middle captures arrive late; one restart each.
    for part in ["002", "000", "001"]:
        _arrive(spark, src, part, landing)
        tracker = DimensionTracker(spark, str(tmp_path / "out"))
        tracker.run(parquet_stream(spark, landing, lists.schema), ck)
    want = marts.station_history(lists)
    cols = [c for c in want.columns if c != "version_id"]
    assert spark_rows(tracker.current(), cols) == spark_rows(want, cols)


def test_hourly_availability_stream_updates_groups_with_null_flags(spark, tmp_path):
    from tests.test_marts import STATUS_SCHEMA
    import datetime as dt

    def rows(*bikes):
        return [(1, None, b, 1, None, None, 1, 1, None, dt.datetime(2026, 10, 1, 10, i), "1.0") for i, b in enumerate(bikes)]

    landing, ck = str(tmp_path / "landing"), str(tmp_path / "ck")
    schema = spark.createDataFrame([], STATUS_SCHEMA).schema
    spark.createDataFrame(rows(4, 6), STATUS_SCHEMA).write.mode("append").parquet(landing)
    HourlyAvailabilityStream(spark, str(tmp_path / "out")).run(parquet_stream(spark, landing, schema), ck)
    spark.createDataFrame(rows(8), STATUS_SCHEMA).write.mode("append").parquet(landing)
    got = HourlyAvailabilityStream(spark, str(tmp_path / "out")).run(parquet_stream(spark, landing, schema), ck)
    assert [(r["avg_bikes_available"], r["max_bikes_available"]) for r in got.collect()] == [(6.0, 8)]
