"""Repairing the histories from archived documents: readings that never reached the status
table, and station lists that the station history lacks."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.time import utc_day
from dockflow.operators.ordered import keep_first
from dockflow.plans.refresh import ModelStore, update_history
from dockflow.session import new_run_dir
from dockflow.sources import payloads as p
from dockflow.sources.day_table import DayTable
from dockflow.sources.store import DAY, append
from dockflow.tables import LIST_COLUMNS, STATUS_COLUMNS, Tables


def _missing(store: ModelStore, table: DayTable, rows: DataFrame, name: str) -> DataFrame:
    """Of ``rows``, one for each station and capture time that ``table`` lacks.

    The rows are written first, so documents are parsed once; of the table, only the keys of
    the days that the documents cover are read."""
    keys = ["station_id", table.ts]
    path = new_run_dir(store.spark, name)
    append(keep_first(rows.where("station_id is not null"), keys, []), path)
    staged = store.spark.read.parquet(path)
    if not table.log.version():
        return staged
    days = [r[DAY] for r in staged.select(utc_day(table.ts).cast("string").alias(DAY)).distinct().collect()]
    return staged.join(table.read(days=days).select(*keys), keys, "left_anti")


def backfill_status(store: ModelStore, archive: DataFrame) -> DataFrame:
    """Append the readings that archived status documents list and the status history lacks,
    and set aside the documents that cannot be loaded; returns the appended rows.

    A reading already held stays as it is, whatever the document says. A second run finds
    nothing missing. The next refresh of the models takes the rows in as late input."""
    documents = archive.where(F.col("feed") == "station_status")
    append(p.quarantine(documents), f"{store.root}/quarantine")
    table = store.days["station_status"]
    missing = _missing(store, table, p.parse_station_status(documents), "missing_status")
    version = table.log.version()
    table.append(missing.withColumn("load_id", F.lit(f"{time.time():.6f}")).select(*STATUS_COLUMNS))
    return table.added(version).drop("load_id")


def backfill_lists(store: ModelStore, archive: DataFrame) -> DataFrame:
    """Add archived station lists to those held and bring the station history up to date;
    returns the history.

    Lists count by the time they were captured, so late ones open and close versions in the
    past. Loading documents at once or in several runs gives the same history."""
    documents = archive.where(F.col("feed") == "station_information")
    append(p.quarantine(documents), f"{store.root}/quarantine")
    table = store.days["station_lists"]
    table.append(_missing(store, table, p.parse_station_information(documents), "missing_lists").select(*LIST_COLUMNS))
    update_history(store)
    return store.read("station_history")


def backfill_missing_status(spark: SparkSession, root: str) -> DataFrame:
    """Repair gaps in the status history from the archive; returns the readings added."""
    t = Tables(spark, root)
    store = ModelStore(spark, new_run_dir(spark, "backfilled_status"))
    store.days["station_status"].append(t.status())
    return backfill_status(store, t.archive())


def backfill_station_history(spark: SparkSession, root: str) -> DataFrame:
    """The station history from every archived station list."""
    return backfill_lists(ModelStore(spark, new_run_dir(spark, "backfilled_history")), Tables(spark, root).archive())
