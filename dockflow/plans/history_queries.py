"""Queries over the type-2 station history, the station dimension and the fact table.
Each takes ``(spark, root)`` and reads the raw tables of ``root``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import history as h
from dockflow.operators.joins import orphans, sized_join
from dockflow.operators.quality import keys_with_many_rows, out_of_bounds
from dockflow.plans import marts
from dockflow.session import new_run_dir
from dockflow.sources.store import VersionedTable, published_by_day
from dockflow.tables import Tables

# Every column of a station list, compared by the change log in this order.
LISTED_COLUMNS = ["station_code", "name", "lat", "lon", "capacity", "rental_methods"]


# Plain-SQL statement of the history: one row per (station, capture), a version opening at
# the first row and wherever name or capacity differs from the previous row.
_HISTORY_CTE = """
lists_once AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY station_id, captured_at
      ORDER BY station_code NULLS FIRST, name NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST,
               capacity NULLS FIRST, rental_methods NULLS FIRST) AS rn
    FROM station_lists) WHERE rn = 1),
marked AS (
  SELECT *, lag(captured_at) OVER w AS prev_at, lag(name) OVER w AS prev_name,
         lag(capacity) OVER w AS prev_capacity
  FROM lists_once WINDOW w AS (PARTITION BY station_id ORDER BY captured_at)),
history AS (
  SELECT station_id, station_code, name, lat, lon, capacity, rental_methods,
         md5(station_id::VARCHAR || '_' || strftime(captured_at, '%Y-%m-%d %H:%M:%S.%f')) AS version_id,
         captured_at AS valid_from,
         lead(captured_at) OVER (PARTITION BY station_id ORDER BY captured_at) AS valid_to
  FROM marked
  WHERE prev_at IS NULL OR name IS DISTINCT FROM prev_name OR capacity IS DISTINCT FROM prev_capacity),
dimension AS (
  SELECT station_id, station_code, name, lat, lon, capacity, version_id,
         CASE WHEN valid_from = min(valid_from) OVER (PARTITION BY station_id)
              THEN TIMESTAMPTZ '1900-01-01 00:00:00+00' ELSE valid_from END AS valid_from_effective,
         valid_from, valid_to
  FROM history)
"""

SCD2_FROM_CAPTURES_SQL = f"WITH {_HISTORY_CTE} SELECT * FROM history"

STATION_DIMENSION_SQL = f"WITH {_HISTORY_CTE} SELECT * FROM dimension"

CURRENT_STATION_VERSIONS_SQL = f"WITH {_HISTORY_CTE} SELECT * FROM history WHERE valid_to IS NULL"

ONE_CURRENT_VERSION_SQL = f"""WITH {_HISTORY_CTE}
SELECT station_id, count(*) AS open_versions FROM dimension WHERE valid_to IS NULL
GROUP BY station_id HAVING count(*) > 1"""

VERSIONED_READINGS_CTE = f"""{_HISTORY_CTE},
versioned AS (
  SELECT s.*, d.version_id, d.capacity
  FROM station_status s LEFT JOIN dimension d
    ON s.station_id = d.station_id AND s.ingested_at >= d.valid_from_effective
   AND (d.valid_to IS NULL OR s.ingested_at < d.valid_to))
"""

POINT_IN_TIME_VERSIONS_SQL = f"""WITH {VERSIONED_READINGS_CTE}
SELECT station_id, ingested_at, load_id, num_bikes_available, version_id, capacity FROM versioned"""

CAPACITY_AT_READING_CHECK_SQL = f"""WITH {VERSIONED_READINGS_CTE}
SELECT station_id, ingested_at, num_bikes_available, capacity FROM versioned
WHERE capacity IS NOT NULL AND (num_bikes_available < 0 OR num_bikes_available > capacity)"""

SNAPSHOT_FACT_SQL = f"""WITH {VERSIONED_READINGS_CTE},
fact AS (
  SELECT station_id, ingested_at, num_bikes_available, num_docks_available,
         num_bikes_available - lag(num_bikes_available) OVER (
           PARTITION BY station_id ORDER BY ingested_at,
           num_bikes_available NULLS FIRST, num_docks_available NULLS FIRST) AS variation,
         version_id AS station_version_id,
         CASE WHEN date_trunc('hour', ingested_at) BETWEEN TIMESTAMPTZ '2026-07-01 00:00:00+00'
                   AND TIMESTAMPTZ '2026-12-31 23:00:00+00'
              THEN date_trunc('hour', ingested_at) END AS time_id,
         station_id::VARCHAR || '_' || strftime(ingested_at, '%Y-%m-%d %H:%M:%S.%f') AS station_snapshot_id
  FROM versioned)
"""

UNRESOLVED_FACT_KEYS_SQL = SNAPSHOT_FACT_SQL + """
SELECT station_snapshot_id, station_id, ingested_at,
       CASE WHEN station_version_id IS NULL AND time_id IS NULL THEN 'both'
            WHEN station_version_id IS NULL THEN 'version' ELSE 'time' END AS missing
FROM fact WHERE station_version_id IS NULL OR time_id IS NULL"""

SNAPSHOT_FACT_SQL = SNAPSHOT_FACT_SQL + " SELECT * FROM fact"

OVERLAPPING_VERSIONS_SQL = f"""WITH {_HISTORY_CTE}
SELECT a.station_id, a.valid_from AS first_from, b.valid_from AS second_from
FROM dimension a JOIN dimension b ON a.station_id = b.station_id AND a.version_id <> b.version_id
 AND (a.valid_from < b.valid_from OR (a.valid_from = b.valid_from AND a.version_id < b.version_id))
 AND (b.valid_to IS NULL OR a.valid_from < b.valid_to) AND (a.valid_to IS NULL OR b.valid_from < a.valid_to)"""


def _dimension(t: Tables) -> DataFrame:
    return marts.station_dimension(marts.station_history(t.lists()))


def scd2_from_captures(spark: SparkSession, root: str) -> DataFrame:
    """The whole type-2 station history built in one pass from all captured lists."""
    return marts.station_history(Tables(spark, root).lists())


def station_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Every station version, the first of each station back-dated to 1900-01-01."""
    return _dimension(Tables(spark, root))


def current_station_versions(spark: SparkSession, root: str) -> DataFrame:
    """The open version of each station ever listed."""
    return h.current_versions(scd2_from_captures(spark, root))


def _latest_capture(lists: DataFrame) -> Column:
    """The greatest capture time, as a literal that no local clock has touched."""
    latest = lists.agg(F.unix_micros(F.max("captured_at")).alias("t")).first()["t"]
    return F.timestamp_micros(F.lit(latest).cast("long"))


# The moment the station list is reconstructed at.
LIST_AS_OF = "2026-12-20 00:00:00"


def station_list_as_of(spark: SparkSession, root: str) -> DataFrame:
    """The station list as the history knew it at a given moment: each station's version
    with ``valid_from <= moment`` and ``valid_to`` NULL or later. Stations first listed
    after the moment are absent; vanished stations stay, as their versions stay open."""
    history = marts.station_history(Tables(spark, root).lists())
    at = F.to_timestamp(F.lit(LIST_AS_OF))
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


STATION_LIST_AS_OF_SQL = f"""WITH {_HISTORY_CTE}
SELECT * FROM history
WHERE valid_from <= TIMESTAMPTZ '{LIST_AS_OF}+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '{LIST_AS_OF}+00')"""


def detect_station_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each station of the newest captured list classified as new, changed or unchanged
    against the open versions built from all earlier captures."""
    lists = Tables(spark, root).lists()
    latest = _latest_capture(lists)
    earlier = lists.where(F.col("captured_at") < latest)
    incoming = h.one_row_per_capture(lists.where(F.col("captured_at") == latest), "station_id", "captured_at")
    current = h.current_versions(marts.station_history(earlier))
    return h.detect_changes(current, incoming, "station_id", marts.TRACKED).select("station_id", "change")


def scd2_apply(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Apply the newest captured list to the history of all earlier captures.

    The earlier history is stored as a version of a history table; the applied result is
    written as the next version and becomes current once written. An incoming list not
    newer than the history is refused."""
    lists = Tables(spark, root).lists()
    latest = _latest_capture(lists)
    table = VersionedTable(spark, f"{out_dir or new_run_dir(spark, 'scd2_apply')}/station_history")
    earlier = lists.where(F.col("captured_at") < latest)
    table.write(marts.station_history(earlier))
    history = table.read()
    h.ensure_newer(history, latest, _latest_capture(earlier))
    incoming = lists.where(F.col("captured_at") == latest).drop("captured_at")
    table.write(h.scd2_apply(history, incoming, "station_id", marts.TRACKED, latest))
    return table.read()


DETECT_STATION_CHANGES_SQL = """
WITH latest AS (SELECT max(captured_at) AS t FROM station_lists),
""" + _HISTORY_CTE.replace("FROM station_lists)", "FROM station_lists WHERE captured_at < (SELECT t FROM latest))") + """,
incoming AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY station_id
      ORDER BY station_code NULLS FIRST, name NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST,
               capacity NULLS FIRST, rental_methods NULLS FIRST) AS rn
    FROM station_lists WHERE captured_at = (SELECT t FROM latest)) WHERE rn = 1)
SELECT i.station_id,
       CASE WHEN h.station_id IS NULL THEN 'new'
            WHEN i.name IS NOT DISTINCT FROM h.name AND i.capacity IS NOT DISTINCT FROM h.capacity THEN 'unchanged'
            ELSE 'changed' END AS change
FROM incoming i LEFT JOIN (SELECT * FROM history WHERE valid_to IS NULL) h ON i.station_id = h.station_id
"""


def station_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Per station, the captures at which any listed attribute changed, naming them."""
    lists = Tables(spark, root).lists()
    return h.change_log(lists, "station_id", "captured_at", LISTED_COLUMNS, marts.TRACKED)


def overlapping_versions(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of versions of one station whose validity intervals overlap."""
    return h.overlapping_versions(station_dimension(spark, root), "station_id")


def one_current_version(spark: SparkSession, root: str) -> DataFrame:
    """Stations with more than one open version in the station dimension."""
    current = h.current_versions(station_dimension(spark, root))
    return keys_with_many_rows(current, "station_id", "open_versions")


def point_in_time_versions(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with the station version valid at its capture time."""
    t = Tables(spark, root)
    readings = t.status().select("station_id", "ingested_at", "load_id", "num_bikes_available")
    return marts.readings_with_versions(readings, _dimension(t)).select(
        "station_id", "ingested_at", "load_id", "num_bikes_available", "version_id", "capacity"
    )


def capacity_at_reading_check(spark: SparkSession, root: str) -> DataFrame:
    """Readings below zero or above the capacity their station had at capture time."""
    rows = point_in_time_versions(spark, root)
    return rows.where(
        F.col("capacity").isNotNull() & out_of_bounds("num_bikes_available", 0, "capacity")
    ).select("station_id", "ingested_at", "num_bikes_available", "capacity")


def snapshot_fact(spark: SparkSession, root: str) -> DataFrame:
    """Station-by-run fact with measures, change, station version, hour key and row key,
    published by UTC day and clustered by station."""
    t = Tables(spark, root)
    dimension = _dimension(t)
    return published_by_day(
        marts.with_readings_before(t.status()), "snapshot_fact",
        derive=lambda rows: marts.fact_without_key(marts.station_variation(rows), dimension), finish=marts.with_row_key,
    )


def _fact(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return marts.snapshot_fact(t.status(), _dimension(t))


def unresolved_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows whose station version or calendar hour is missing."""
    fact = _fact(spark, root)
    missing = (
        F.when(F.col("station_version_id").isNull() & F.col("time_id").isNull(), F.lit("both"))
        .when(F.col("station_version_id").isNull(), F.lit("version"))
        .when(F.col("time_id").isNull(), F.lit("time"))
    )
    return fact.select("station_snapshot_id", "station_id", "ingested_at", missing.alias("missing")).where(
        F.col("missing").isNotNull()
    )


def within_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Data test (warning): readings below zero or above the current listed capacity.

    The current list is small (one row per station) and is broadcast after a size check;
    readings of stations missing from the list cannot fail this check."""
    t = Tables(spark, root)
    stations = t.information().select("station_id", "name", "capacity")
    readings = t.status().select("station_id", "ingested_at", "num_bikes_available")
    joined = sized_join(readings, stations, ["station_id"], "inner")
    return joined.where(out_of_bounds("num_bikes_available", 0, "capacity")).select(
        "station_id", "name", "num_bikes_available", "capacity", "ingested_at"
    )


WITHIN_CAPACITY_SQL = """
SELECT ss.station_id, si.name, ss.num_bikes_available, si.capacity, ss.ingested_at
FROM station_information si JOIN station_status ss ON si.station_id = ss.station_id
WHERE ss.num_bikes_available < 0 OR ss.num_bikes_available > si.capacity
"""


def stations_missing_from_current_list(spark: SparkSession, root: str) -> DataFrame:
    """Stations that report status or were ever listed but are absent from the current
    list, with their readings, last reading and last listing."""
    t = Tables(spark, root)
    readings = t.status().groupBy("station_id").agg(
        F.count(F.lit(1)).alias("readings"), F.max("ingested_at").alias("last_reading")
    )
    listed = t.lists().groupBy("station_id").agg(F.max("captured_at").alias("last_listed"))
    both = orphans(readings.join(listed, "station_id", "full"), "station_id", t.information(), "station_id")
    return both.select(
        "station_id",
        F.coalesce("readings", F.lit(0)).cast("bigint").alias("readings"),
        "last_reading",
        "last_listed",
    )


STATIONS_MISSING_FROM_CURRENT_LIST_SQL = """
WITH r AS (SELECT station_id, count(*) AS readings, max(ingested_at) AS last_reading
           FROM station_status GROUP BY station_id),
     l AS (SELECT station_id, max(captured_at) AS last_listed FROM station_lists GROUP BY station_id),
     ids AS (SELECT station_id FROM r UNION SELECT station_id FROM l)
SELECT ids.station_id, coalesce(r.readings, 0) AS readings, r.last_reading, l.last_listed
FROM ids LEFT JOIN r USING (station_id) LEFT JOIN l USING (station_id)
WHERE ids.station_id IS NOT NULL
  AND ids.station_id NOT IN (SELECT station_id FROM station_information WHERE station_id IS NOT NULL)
"""
