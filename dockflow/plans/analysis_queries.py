"""Analyses of availability against the weather, dashboard indicators and volume and
load checks. Each takes ``(spark, root)``.

Readings share their UTC hour's forecast, so weather analyses first reduce readings to
statistics per hour (one partial aggregation over the large table) and only those rows
meet the forecasts; the results equal computing over every reading joined to its
forecast.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.time import hour_bucket, local_hour, snapshot_key, utc_day
from dockflow.operators import stats
from dockflow.operators.children import child_table
from dockflow.operators.joins import has_match, orphans, sized_join
from dockflow.operators.ordered import keep_first_of_repeats
from dockflow.sources.store import load_order
from dockflow.plans import marts
from dockflow.plans.queries import run_summary
from dockflow.tables import Tables

WEATHER_FEATURES = ["precipitation", "temperature_2m"]
# Relative standard deviation of the distinct-station estimate.
STATIONS_ESTIMATE_RSD = 0.01
# Accuracy of approximate quantiles (rank error at most 1/accuracy of the count).
QUANTILE_ACCURACY = 10_000


def _hourly_moments(t: Tables) -> DataFrame:
    """Bike statistics per UTC hour with that hour's first forecast attached."""
    m = stats.moments(t.status().withColumn("snapshot_hour", hour_bucket("ingested_at")),
                      "num_bikes_available", ["snapshot_hour"])
    return sized_join(m, marts.hourly_weather(t.weather()), ["snapshot_hour"], "left")


def weather_availability_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of bikes available with forecast precipitation and with
    temperature over all readings (pairs with both values)."""
    return stats.correlations_from_moments(_hourly_moments(Tables(spark, root)), WEATHER_FEATURES)


def correlation_by_local_hour(spark: SparkSession, root: str) -> DataFrame:
    """The weather correlation per Paris local hour of day."""
    m = _hourly_moments(Tables(spark, root)).withColumn("hour", local_hour("snapshot_hour"))
    return stats.correlations_from_moments(m, WEATHER_FEATURES, ["hour"])


def rain_vs_dry_availability(spark: SparkSession, root: str) -> DataFrame:
    """Mean bikes with and without forecast rain, per Paris local hour."""
    m = _hourly_moments(Tables(spark, root))
    labelled = m.where(F.col("precipitation").isNotNull()).select(
        local_hour("snapshot_hour").alias("hour"),
        F.when(F.col("precipitation") > 0, F.lit("wet")).otherwise(F.lit("dry")).alias("weather"),
        "_rows", "_n", "_sy",
    )
    return labelled.groupBy("hour", "weather").agg(
        F.sum("_rows").cast("bigint").alias("readings"),
        F.try_divide(F.sum("_sy"), F.sum("_n")).alias("avg_bikes_available"),
    )


def availability_weather_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares fit of bikes available on forecast temperature and precipitation."""
    m = _hourly_moments(Tables(spark, root))
    return stats.least_squares_from_moments(m, ["temperature_2m", "precipitation"])


def weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of readings having any forecast for their UTC hour (repeated forecasts do
    not count twice): ``readings``, ``matched``, ``ratio``."""
    daily = daily_weather_coverage(spark, root)
    total = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("readings", "matched")]
    return daily.agg(*total).select("readings", "matched", F.try_divide("matched", "readings").alias("ratio"))


def daily_weather_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Weather coverage of readings per UTC day."""
    t = Tables(spark, root)
    per_hour = t.status().groupBy(hour_bucket("ingested_at").alias("snapshot_hour")).agg(
        F.count(F.lit(1)).alias("readings")
    )
    flagged = has_match(per_hour, t.weather(), "snapshot_hour", "time")
    return flagged.groupBy(utc_day("snapshot_hour").alias("day")).agg(
        F.sum("readings").cast("bigint").alias("readings"),
        F.sum(F.when(F.col("matched"), F.col("readings")).otherwise(F.lit(0))).cast("bigint").alias("matched"),
    ).withColumn("ratio", F.col("matched") / F.col("readings"))


DAILY_WEATHER_COVERAGE_SQL = """
SELECT CAST(date_trunc('day', ingested_at) AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE date_trunc('hour', ingested_at) IN (SELECT time FROM weather)) AS matched,
       matched / readings AS ratio
FROM station_status GROUP BY 1
"""


def forecast_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Per forecast hour: fetches carrying it and how the forecast moved from its first
    to its last capture."""
    w = Tables(spark, root).weather()
    values = F.struct("temperature_2m", "precipitation")
    per_fetch = w.groupBy("time", "ingested_at").agg(F.min(values).alias("_v"))
    out = per_fetch.groupBy("time").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
        F.min_by("_v", F.col("ingested_at")).alias("_first"),
        F.max_by("_v", F.col("ingested_at")).alias("_last"),
    )
    return out.select(
        "time", "fetches", "first_ingested_at", "last_ingested_at",
        F.col("_first.temperature_2m").alias("first_temperature"),
        F.col("_last.temperature_2m").alias("last_temperature"),
        (F.col("_last.temperature_2m") - F.col("_first.temperature_2m")).alias("temperature_change"),
        F.col("_first.precipitation").alias("first_precipitation"),
        F.col("_last.precipitation").alias("last_precipitation"),
    )


FORECAST_REVISIONS_SQL = """
WITH per_fetch AS (
  SELECT time, ingested_at,
         arg_min(struct_pack(t := temperature_2m, p := precipitation),
                 struct_pack(t := coalesce(temperature_2m, -1e308), p := coalesce(precipitation, -1e308))) AS v
  FROM weather GROUP BY time, ingested_at)
SELECT time, count(*) AS fetches, min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       arg_min(v, ingested_at).t AS first_temperature, arg_max(v, ingested_at).t AS last_temperature,
       arg_max(v, ingested_at).t - arg_min(v, ingested_at).t AS temperature_change,
       arg_min(v, ingested_at).p AS first_precipitation, arg_max(v, ingested_at).p AS last_precipitation
FROM per_fetch GROUP BY time
"""

WEATHER_COVERAGE_SQL = """
SELECT count(*) AS readings,
       count(*) FILTER (WHERE date_trunc('hour', ingested_at) IN (SELECT time FROM weather)) AS matched,
       matched / readings AS ratio
FROM station_status
"""


def volume_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard volume indicators in one row: runs collected, the most stations seen in a
    run, Paris local dates with a run, first and last run, and readings held."""
    runs = run_summary(spark, root).agg(
        F.count(F.lit(1)).alias("runs_collected"),
        F.max("station_count").cast("bigint").alias("stations_tracked"),
        F.count_distinct("date").alias("history_days"),
        F.min("ingested_at").alias("first_run"),
        F.max("ingested_at").alias("last_run"),
    )
    readings = Tables(spark, root).status().agg(F.count(F.lit(1)).alias("readings"))
    return runs.join(readings)  # two single rows


def station_uptime(spark: SparkSession, root: str) -> DataFrame:
    """Per station and UTC day: readings, readings while installed and renting, and their
    share - how often a station could actually serve riders. Repeated rows count each
    time, like the availability mart."""
    s = Tables(spark, root).status()
    operating = (F.col("is_installed") == 1) & (F.col("is_renting") == 1)
    return s.groupBy("station_id", utc_day("ingested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.coalesce(operating, F.lit(False))).alias("operating_readings"),
    ).withColumn("uptime", F.col("operating_readings") / F.col("readings"))


STATION_UPTIME_SQL = """
SELECT station_id, CAST(date_trunc('day', ingested_at) AS DATE) AS day, count(*) AS readings,
       count(*) FILTER (WHERE is_installed = 1 AND is_renting = 1) AS operating_readings,
       operating_readings / readings AS uptime
FROM station_status GROUP BY ALL
"""


def approx_stations_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct stations reporting per UTC day (HyperLogLog++), with exact
    reading counts."""
    s = Tables(spark, root).status()
    return s.groupBy(utc_day("ingested_at").alias("day")).agg(
        F.approx_count_distinct("station_id", STATIONS_ESTIMATE_RSD).cast("double").alias("stations_estimate"),
        F.count(F.lit(1)).alias("readings"),
    )


def approx_bike_quantiles_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of bikes available per Paris local hour."""
    s = Tables(spark, root).status().where(F.col("num_bikes_available").isNotNull())
    q = F.percentile_approx("num_bikes_available", [0.5, 0.9], QUANTILE_ACCURACY)
    return s.groupBy(local_hour("ingested_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), q.alias("_q")
    ).select("hour", "readings", F.col("_q")[0].cast("bigint").alias("p50"), F.col("_q")[1].cast("bigint").alias("p90"))


def bike_type_children(spark: SparkSession, root: str) -> DataFrame:
    """Child table of the nested bike-type counts: one row per map entry with the parent
    reading's identity and the map's position in the list."""
    s = Tables(spark, root).status()
    return child_table(s, ["station_id", "ingested_at", "load_id"], "num_bikes_available_types",
                       names=("vehicle_type", "count"))


BIKE_TYPE_CHILDREN_SQL = """
WITH lists AS (
  SELECT station_id, ingested_at, load_id, generate_subscripts(num_bikes_available_types, 1) AS i,
         num_bikes_available_types AS types
  FROM station_status)
SELECT station_id, ingested_at, load_id, CAST(i - 1 AS INTEGER) AS position,
       unnest(map_keys(types[i])) AS vehicle_type, unnest(map_values(types[i])) AS count
FROM lists
"""


def bike_type_totals_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Per run, total mechanical and electric bikes from the nested counts."""
    s = Tables(spark, root).status()

    def total(key: str):
        return F.aggregate(
            F.coalesce("num_bikes_available_types", F.array().cast("array<map<string,bigint>>")),
            F.lit(0).cast("bigint"),
            lambda acc, m: acc + F.coalesce(F.try_element_at(m, F.lit(key)), F.lit(0).cast("bigint")),
        )

    # (run, station) first, so the distinct station count is a plain count.
    per_station = s.groupBy("ingested_at", "station_id").agg(
        F.sum(total("mechanical")).alias("_m"), F.sum(total("ebike")).alias("_e")
    )
    return per_station.groupBy("ingested_at").agg(
        F.coalesce(F.sum("_m"), F.lit(0)).cast("bigint").alias("mechanical"),
        F.coalesce(F.sum("_e"), F.lit(0)).cast("bigint").alias("ebike"),
        F.count("station_id").alias("stations"),
    )


BIKE_TYPE_TOTALS_PER_RUN_SQL = """
WITH entries AS (
  SELECT ingested_at, station_id, unnest(num_bikes_available_types) AS m FROM station_status)
SELECT s.ingested_at,
       coalesce((SELECT sum(coalesce(m['mechanical'], 0)) FROM entries e WHERE e.ingested_at = s.ingested_at), 0) AS mechanical,
       coalesce((SELECT sum(coalesce(m['ebike'], 0)) FROM entries e WHERE e.ingested_at = s.ingested_at), 0) AS ebike,
       count(DISTINCT s.station_id) AS stations
FROM station_status s GROUP BY s.ingested_at
"""


def rental_method_children(spark: SparkSession, root: str) -> DataFrame:
    """Child table of each current station's rental methods with their positions."""
    return child_table(Tables(spark, root).information(), ["station_id"], "rental_methods", value="method")


RENTAL_METHOD_CHILDREN_SQL = """
SELECT station_id, CAST(pos - 1 AS INTEGER) AS position, rental_methods[pos] AS method
FROM station_information, range(1, len(rental_methods) + 1) t(pos)
WHERE rental_methods IS NOT NULL
"""


def repeated_snapshot_keys(spark: SparkSession, root: str) -> DataFrame:
    """Reading keys occurring more than once in the reading-with-weather mart.

    The key is built from station and capture time only and the mart keeps one row per
    reading, so the readings are grouped directly, without the forecast join."""
    s = Tables(spark, root).status().where(F.col("station_id").isNotNull())
    dup = s.groupBy("station_id", "ingested_at").agg(F.count(F.lit(1)).alias("occurrences")).where(
        F.col("occurrences") > 1
    )
    return dup.select(snapshot_key("station_id", "ingested_at").alias("station_snapshot_id"), "occurrences")


REPEATED_SNAPSHOT_KEYS_SQL = """
SELECT station_id::VARCHAR || '_' || strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f') AS station_snapshot_id,
       count(*) AS occurrences
FROM station_status WHERE station_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""


def repeated_run_loads(spark: SparkSession, root: str) -> DataFrame:
    """Runs where some station occurs in more than one row, with the loads involved."""
    s = Tables(spark, root).status()
    per_station = s.groupBy("ingested_at", "station_id").agg(F.count(F.lit(1)).alias("_c"))
    runs = per_station.groupBy("ingested_at").agg(
        F.sum("_c").cast("bigint").alias("rows"),
        F.count("station_id").alias("stations"),
        F.count_if((F.col("_c") > 1) & F.col("station_id").isNotNull()).alias("repeated_stations"),
    ).where(F.col("repeated_stations") > 0)
    loads = (
        sized_join(s, runs.select("ingested_at"), ["ingested_at"], "left_semi")
        .groupBy("ingested_at")
        .agg(F.count_distinct("load_id").alias("loads"))
    )
    return runs.join(loads, "ingested_at").select("ingested_at", "rows", "stations", "repeated_stations", "loads")


REPEATED_RUN_LOADS_SQL = """
WITH per AS (SELECT ingested_at, station_id, count(*) AS c FROM station_status GROUP BY ALL)
SELECT p.ingested_at, sum(c) AS rows, count(station_id) AS stations,
       count(*) FILTER (WHERE c > 1 AND station_id IS NOT NULL) AS repeated_stations,
       (SELECT count(DISTINCT load_id) FROM station_status s WHERE s.ingested_at = p.ingested_at) AS loads
FROM per p GROUP BY p.ingested_at HAVING count(*) FILTER (WHERE c > 1 AND station_id IS NOT NULL) > 0
"""


def orphan_availability_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations in the hourly availability mart missing from the current list, with the
    number of mart rows of each."""
    t = Tables(spark, root)
    readings = orphans(t.status(), "station_id", t.information(), "station_id")
    mart = marts.hourly_availability(readings)
    return mart.groupBy("station_id").agg(F.count(F.lit(1)).alias("mart_rows"))


ORPHAN_AVAILABILITY_STATIONS_SQL = """
WITH mart AS (SELECT DISTINCT station_id, is_installed, is_renting, date_trunc('hour', ingested_at) AS h
              FROM station_status WHERE station_id IS NOT NULL)
SELECT station_id, count(*) AS mart_rows FROM mart
WHERE station_id NOT IN (SELECT station_id FROM station_information WHERE station_id IS NOT NULL)
GROUP BY station_id
"""


def drop_repeated_loads(spark: SparkSession, root: str) -> DataFrame:
    """One reading per station and capture time, from the first load (smallest load id
    read as a decimal number)."""
    s = Tables(spark, root).status()
    ranked = s.withColumn("_load", load_order("load_id"))
    return keep_first_of_repeats(ranked, ["station_id", "ingested_at"], ["_load"]).drop("_load")


def weather_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Control report after weather ingestion: forecast rows and first and last hour."""
    return weather_summary(Tables(spark, root).weather())


WEATHER_LOAD_SUMMARY_SQL = "SELECT count(*) AS row_count, min(time) AS min_time, max(time) AS max_time FROM weather"


def status_load_summary(spark: SparkSession, root: str) -> DataFrame:
    """Control report after station ingestion: station count, latest run, bikes in that
    run and total history rows (one row)."""
    t = Tables(spark, root)
    return load_summary(t.information(), t.status())


def load_summary(information: DataFrame, status: DataFrame) -> DataFrame:
    """One row: stations listed, latest run, bikes summed over that run, history rows.

    Two small aggregates: the latest run and the row count first, then the bikes of that
    run alone, a filter on the capture time that Parquet statistics (and, on a table
    stored by day, the day folders) narrow down."""
    last = F.max("ingested_at")
    totals = status.agg(
        F.unix_micros(last).alias("last_run"), utc_day(last).alias("day"), F.count(F.lit(1)).alias("history_rows")
    ).first()
    last_run = totals["last_run"]
    bikes = None
    if last_run is not None:
        latest = status.where(F.col("ingested_at") == F.timestamp_micros(F.lit(last_run)))
        if "day" in status.columns:
            latest = latest.where(F.col("day") == F.lit(totals["day"]))
        bikes = latest.agg(F.sum("num_bikes_available").alias("b")).first()["b"]
    stations = information.count()
    return status.sparkSession.createDataFrame(
        [(stations, last_run, bikes, totals["history_rows"])],
        "station_count bigint, last_run bigint, bikes_last_run bigint, history_rows bigint",
    ).withColumn("last_run", F.timestamp_micros("last_run"))


def weather_summary(weather: DataFrame) -> DataFrame:
    """One row: forecast rows held and the first and last forecast hour."""
    return weather.agg(
        F.count(F.lit(1)).alias("row_count"), F.min("time").alias("min_time"), F.max("time").alias("max_time")
    )


STATUS_LOAD_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM station_information) AS station_count,
       (SELECT max(ingested_at) FROM station_status) AS last_run,
       (SELECT sum(num_bikes_available) FROM station_status
         WHERE ingested_at = (SELECT max(ingested_at) FROM station_status)) AS bikes_last_run,
       (SELECT count(*) FROM station_status) AS history_rows
"""


def read_days(spark: SparkSession, root: str) -> DataFrame:
    """Three columns of the reading-with-weather mart for 2026-12-01 to 2026-12-07.

    The mart holds exactly one row per reading and these columns come from the reading,
    so the plan is a column-pruned scan of the readings whose capture-time filter is
    pushed into Parquet; :func:`dockflow.sources.store.read_days` serves the same from the
    published, day-partitioned mart."""
    s = Tables(spark, root).status()
    lo = F.to_timestamp(F.lit(READ_FIRST_DAY))
    hi = F.to_timestamp(F.lit(READ_LAST_DAY)) + F.expr("INTERVAL 1 DAY")
    return s.where((F.col("ingested_at") >= lo) & (F.col("ingested_at") < hi)).select(
        "station_id", "ingested_at", "num_bikes_available"
    )


# Days read by the dashboard's access pattern (UTC dates, inclusive).
READ_FIRST_DAY = "2026-12-01"
READ_LAST_DAY = "2026-12-07"

READ_DAYS_SQL = f"""
SELECT station_id, ingested_at, num_bikes_available FROM station_status
WHERE CAST(date_trunc('day', ingested_at) AS DATE) BETWEEN DATE '{READ_FIRST_DAY}' AND DATE '{READ_LAST_DAY}'
"""
