"""Marts kept current from streams of readings and forecasts.

* Hourly availability is a streaming aggregation (``update`` mode, no watermark: a late
  run still updates its hour, so no hour is ever closed). Each micro-batch carries the
  new totals of the groups it touched and rewrites only the day partitions they fall in.
* Readings with weather: each batch of readings is enriched with the current first
  forecast of its hour and written to its own ``(day, load)`` partitions (``load`` names
  the stream and batch); a batch of forecasts updates the first-forecast table and
  rewrites the mart days whose hours got an earlier-captured (or a first) forecast.
* The per-run rollup is recomputed for the days a batch touched, from the mart.

Rewrites read the current partitions, cut the lineage with ``checkpoint()`` into the
shared checkpoint folder and then overwrite only the affected partitions, so a replayed
batch produces the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.time import (
    day_of_week,
    hour_bucket,
    is_weekend,
    local_date,
    local_hour,
    snapshot_key,
    utc_day,
)
from dockflow.operators.joins import enrich_by_bucket
from dockflow.operators.ordered import keep_first
from dockflow.sources.store import VersionedTable, path_exists
from dockflow.streaming.ingest import stream_tag

DAY = "day"
LOAD = "load"
MART_KEYS = ["station_id", "is_installed", "is_renting", "snapshot_hour"]


def _overwrite_days(df: DataFrame, path: str, partition_by: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)


def _days_of(df: DataFrame, ts: str) -> list:
    """The distinct UTC days in a micro-batch (bounded by the batch's time span)."""
    return [r[0] for r in df.select(utc_day(ts).alias("d")).distinct().collect()]


class HourlyAvailabilityStream:
    """Hourly availability maintained from a stream of readings.

    The aggregation state holds every (station, state, hour) group, since no hour may be
    closed early; on a cluster the RocksDB state store provider keeps that state off the
    JVM heap. The state lives in the checkpoint, so one checkpoint serves one mart."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root.rstrip('/')}/hourly_availability"

    def totals(self, readings: DataFrame) -> DataFrame:
        return readings.groupBy(
            F.col("station_id"), F.col("is_installed"), F.col("is_renting"),
            hour_bucket("ingested_at").alias("snapshot_hour"),
        ).agg(
            F.avg("num_bikes_available").alias("avg_bikes_available"),
            F.avg("num_docks_available").alias("avg_docks_available"),
            F.max("num_bikes_available").alias("max_bikes_available"),
            F.max("num_docks_available").alias("max_docks_available"),
        )

    def upsert(self, updates: DataFrame, batch_id: int) -> None:
        updates = updates.withColumn(DAY, utc_day("snapshot_hour")).persist()
        days = _days_of(updates, "snapshot_hour")
        if not days:
            updates.unpersist()
            return
        merged = updates
        if path_exists(self.spark, self.path):
            current = self.spark.read.parquet(self.path).where(F.col(DAY).isin(days))
            touched = updates.select(*[F.col(k).alias(f"_u_{k}") for k in MART_KEYS])
            # NULL flags form their own group, so the keys are matched NULL-safely.
            same = None
            for k in MART_KEYS:
                c = current[k].eqNullSafe(touched[f"_u_{k}"])
                same = c if same is None else same & c
            keep = current.join(touched, same, "left_anti")
            merged = keep.unionByName(updates)
        merged = merged.checkpoint()
        _overwrite_days(merged, self.path, [DAY])
        updates.unpersist()

    def run(self, readings: DataFrame, checkpoint: str) -> DataFrame:
        query = (
            self.totals(readings).writeStream.outputMode("update").foreachBatch(self.upsert)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
        query.awaitTermination()
        return self.spark.read.parquet(self.path).drop(DAY)


class WeatherMartStream:
    """Readings with their hour's first forecast, and the per-run rollup, from two
    streams."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.forecasts = VersionedTable(spark, f"{self.root}/first_forecast")
        self.tag = "default"

    @property
    def mart(self) -> str:
        return f"{self.root}/usage_with_weather"

    @property
    def summary(self) -> str:
        return f"{self.root}/run_summary"

    def _hourly(self) -> DataFrame | None:
        if not self.forecasts.current_version():
            return None
        return self.forecasts.read().select(
            F.col("time").alias("snapshot_hour"), "temperature_2m", "precipitation"
        )

    # readings ------------------------------------------------------------------
    def add_readings(self, batch: DataFrame, batch_id: int) -> None:
        readings = batch.select(
            "station_id", "ingested_at", "num_bikes_available", hour_bucket("ingested_at").alias("snapshot_hour")
        )
        hourly = self._hourly()
        if hourly is None:
            enriched = readings.withColumn("temperature_2m", F.lit(None).cast("double")).withColumn(
                "precipitation", F.lit(None).cast("double")
            )
        else:
            enriched = enrich_by_bucket(readings, hourly, "snapshot_hour")
        rows = enriched.select(
            "station_id", "ingested_at", "num_bikes_available", "temperature_2m", "precipitation",
            snapshot_key("station_id", "ingested_at").alias("station_snapshot_id"),
            utc_day("ingested_at").alias(DAY), F.lit(f"{self.tag}-{batch_id}").alias(LOAD),
        ).persist()
        days = _days_of(rows, "ingested_at")
        _overwrite_days(rows, self.mart, [DAY, LOAD])
        rows.unpersist()
        self._refresh_summary(days)

    # forecasts -----------------------------------------------------------------
    def add_forecasts(self, batch: DataFrame, batch_id: int) -> None:
        fresh = keep_first(batch.select("time", "temperature_2m", "windspeed_10m", "precipitation", "ingested_at"),
                           ["time"], ["ingested_at"])
        # Keeping the earliest capture per hour is idempotent, so a replayed batch changes
        # nothing and rewrites no mart day.
        version = self.forecasts.current_version()
        if version:
            current = self.forecasts.read()
            combined = keep_first(current.unionByName(fresh), ["time"], ["ingested_at"])
            changed = combined.join(current, ["time", "ingested_at"], "left_anti").select("time")
        else:
            combined = fresh
            changed = fresh.select("time")
        hours_changed = changed.limit(1).count() > 0
        if not hours_changed:
            return
        days = sorted(r[0] for r in changed.select(utc_day("time")).distinct().collect())
        self.forecasts.write(combined)
        if not days or not path_exists(self.spark, self.mart):
            return
        self._reenrich(days)
        self._refresh_summary(days)

    def _reenrich(self, days: list) -> None:
        current = self.spark.read.parquet(self.mart).where(F.col(DAY).isin(days))
        base = current.drop("temperature_2m", "precipitation").withColumn(
            "snapshot_hour", hour_bucket("ingested_at")
        )
        redone = enrich_by_bucket(base, self._hourly(), "snapshot_hour").select(
            "station_id", "ingested_at", "num_bikes_available", "temperature_2m", "precipitation",
            "station_snapshot_id", DAY, LOAD,
        ).checkpoint()
        _overwrite_days(redone, self.mart, [DAY, LOAD])

    # rollup --------------------------------------------------------------------
    def _refresh_summary(self, days: list) -> None:
        if not days:
            return
        rows = self.spark.read.parquet(self.mart).where(F.col(DAY).isin(days))
        # All readings of a run share its hour's forecast, so its mean is that value.
        per_run = rows.groupBy("ingested_at").agg(
            F.count_distinct("station_id").alias("station_count"),
            F.avg("num_bikes_available").alias("avg_bikes_available"),
            F.max("precipitation").alias("precipitation"),
            F.max("temperature_2m").alias("temperature"),
        )
        summary = per_run.select(
            "ingested_at",
            local_date("ingested_at").alias("date"),
            local_hour("ingested_at").alias("hour"),
            day_of_week("ingested_at").alias("day_of_week"),
            is_weekend("ingested_at").alias("is_weekend"),
            "station_count", "avg_bikes_available", "precipitation", "temperature",
            utc_day("ingested_at").alias(DAY),
        ).checkpoint()
        _overwrite_days(summary, self.summary, [DAY])

    # driving -------------------------------------------------------------------
    def run(self, readings: DataFrame | None, forecasts: DataFrame | None, checkpoint: str) -> None:
        """Process available forecasts, then available readings, each once."""
        self.tag = stream_tag(checkpoint)
        if forecasts is not None:
            q = (forecasts.writeStream.foreachBatch(self.add_forecasts)
                 .option("checkpointLocation", f"{checkpoint}/forecasts").trigger(availableNow=True).start())
            q.awaitTermination()
        if readings is not None:
            q = (readings.writeStream.foreachBatch(self.add_readings)
                 .option("checkpointLocation", f"{checkpoint}/readings").trigger(availableNow=True).start())
            q.awaitTermination()

    def usage(self) -> DataFrame:
        return self.spark.read.parquet(self.mart).drop(DAY, LOAD)

    def run_summary(self) -> DataFrame:
        return self.spark.read.parquet(self.summary).drop(DAY)
