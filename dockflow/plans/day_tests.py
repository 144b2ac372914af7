"""Data tests kept per day: a row for each check and day, and new tests only for days whose
tables changed since the last ones."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.functions.time import utc_day
from dockflow.operators.joins import sized_join
from dockflow.operators.quality import ERROR, WARN, orphans, out_of_bounds, repeated_keys
from dockflow.plans.refresh import ModelStore
from dockflow.sources.day_table import CommitLog, DayTable

TESTED_TABLES = ("station_status", "usage_with_weather", "hourly_availability", "snapshot_fact", "run_summary")
SEVERITIES = {
    "usage_key_not_null": ERROR, "usage_key_unique": ERROR, "availability_station_known": ERROR, "fact_key_not_null": ERROR,
    "fact_key_unique": ERROR, "fact_version_not_null": ERROR, "fact_version_known": ERROR, "fact_time_not_null": ERROR,
    "fact_time_known": ERROR, "run_not_null": ERROR, "run_unique": ERROR, "bikes_within_capacity": WARN,
}


def failures_by_day(store: ModelStore, days: list[str]) -> DataFrame:
    """``(tested_day, check, severity, failures)`` for every check and each of ``days`` that has readings.

    Keys hold the capture time, so rows that share one lie in one day, and each check of a day
    needs that day's rows only."""
    status, usage, available, fact, runs = (store.days[name].read(days=days) for name in TESTED_TABLES)

    def count(rows: DataFrame, ts: str, **checks: Column) -> list[DataFrame]:
        """For each check, how many rows of each day it holds for."""
        counts = rows.groupBy(utc_day(ts).alias("tested_day")).agg(*(F.count_if(holds).alias(name) for name, holds in checks.items()))
        return [counts.select("tested_day", F.lit(name).alias("check"), F.col(name).alias("failures")) for name in checks]

    def repeats(rows: DataFrame, keys: list[str], name: str) -> list[DataFrame]:
        return count(repeated_keys(rows.dropna(subset=keys), keys), "ingested_at", **{name: F.lit(True)})

    every = F.lit(True)
    capacity = sized_join(status.select("station_id", "ingested_at", "num_bikes_available"), store.read("station_information").select("station_id", "capacity"), ["station_id"], "inner")
    found = [
        *count(usage, "ingested_at", usage_key_not_null=F.col("station_snapshot_id").isNull()),
        *repeats(usage, ["station_id", "ingested_at"], "usage_key_unique"),
        *count(orphans(available, "station_id", store.read("station_information"), "station_id"), "snapshot_hour", availability_station_known=every),
        *count(
            fact, "ingested_at", fact_key_not_null=F.col("station_snapshot_id").isNull(),
            fact_version_not_null=F.col("station_version_id").isNull(), fact_time_not_null=F.col("time_id").isNull(),
        ),
        *repeats(fact, ["station_id", "ingested_at"], "fact_key_unique"),
        *count(orphans(fact, "station_version_id", store.read("station_dimension"), "version_id"), "ingested_at", fact_version_known=every),
        *count(orphans(fact, "time_id", store.read("calendar_dimension"), "datetime"), "ingested_at", fact_time_known=every),
        *count(runs, "ingested_at", run_not_null=F.col("ingested_at").isNull()),
        *repeats(runs, ["ingested_at"], "run_unique"),
        *count(capacity.where(out_of_bounds("num_bikes_available", 0, "capacity")), "ingested_at", bikes_within_capacity=every),
    ]
    names = F.array(*(F.struct(F.lit(c).alias("check"), F.lit(s).alias("severity")) for c, s in SEVERITIES.items()))
    expected = status.select(utc_day("ingested_at").alias("tested_day")).distinct().select("tested_day", F.inline(names))
    failed = reduce(DataFrame.unionByName, found).where("failures > 0")
    return expected.join(failed, ["tested_day", "check"], "left").select("tested_day", "check", "severity", F.coalesce("failures", F.lit(0)).cast("long").alias("failures"))


def run_changed_days(store: ModelStore) -> list[str]:
    """Test the days whose tables changed since the last tests and store the results; returns
    those days. A new station list changes what is known of stations, so it tests all days."""
    results = DayTable(store.spark, f"{store.root}/test_results", "tested_day", ["check"])
    log = CommitLog(store.spark, f"{store.root}/tested")
    seen, now = log.read(), store.versions()
    same_stations = seen.get("station_information") == now["station_information"]
    since = {name: seen.get(name, 0) if same_stations else 0 for name in TESTED_TABLES}
    days = sorted({day for name in TESTED_TABLES for day in store.days[name].changed_days(since[name])} | (set(results.folders()) if not same_stations else set()))
    if days or not seen:
        results.replace_days(failures_by_day(store, days), days)
        log.commit(now)
    return days


def results_by_day(store: ModelStore) -> DataFrame:
    """The stored results: ``day``, ``check``, ``severity`` and ``failures``."""
    results = DayTable(store.spark, f"{store.root}/test_results", "tested_day", ["check"]).read()
    return results.select(F.col("tested_day").alias("day"), "check", "severity", "failures")
