"""Jobs: ingestion, the snapshot of station lists, the model build, the data tests and
the hourly refresh that runs them in order.

A :class:`Warehouse` is a folder of published tables. Raw tables are appended to (status,
weather, station lists) or replaced (current station list); models are rebuilt whole on
every run; the station history is a versioned table so a restarted snapshot never applies
a capture twice.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.operators import history as h
from dockflow.operators.joins import sized_join
from dockflow.operators.quality import (
    ERROR,
    WARN,
    Check,
    keys_with_many_rows,
    null_counts,
    out_of_bounds,
    quality_report,
    relationships,
    repeated_keys,
    unique,
)
from dockflow.functions.time import utc_day
from dockflow.plans import marts
from dockflow.plans.analysis_queries import load_summary, weather_summary
from dockflow.plans.staging import latest_batch
from dockflow.session import MANY_OPEN_FILES, SHORT_LIVED_SHUFFLES, SMALL_TASKS, ensure_utc, settings
from dockflow.sources import payloads as p
from dockflow.sources.store import DAY, VersionedTable, append, arrange_by_day, path_exists, replace, write_by_day
from dockflow.tables import LIST_COLUMNS, STATUS_COLUMNS, WEATHER_COLUMNS

RAW_TABLES = ("station_status", "station_lists", "station_information", "weather")
# Models published by the build, each replaced whole.
MODEL_TABLES = (
    "station_dimension",
    "calendar_dimension",
    "station_variation",
    "hourly_availability",
    "usage_with_weather",
    "snapshot_fact",
    "run_summary",
)


class Warehouse:
    """Published tables under one folder: ``raw/<table>``, ``models/<table>``,
    ``history/station_history`` (versioned) and ``ops/<table>`` (quarantine, reports)."""

    def __init__(self, spark: SparkSession, root: str, raw_source: str | None = None):
        self.spark = ensure_utc(spark)
        self.root = root.rstrip("/")
        self.raw_source = raw_source.rstrip("/") if raw_source else None

    def raw_path(self, name: str) -> str:
        """Raw tables live in the warehouse, or - read-only - in a source folder of
        ``<name>.parquet`` files."""
        if self.raw_source:
            return f"{self.raw_source}/{name}.parquet"
        return f"{self.root}/raw/{name}"

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def ops_path(self, name: str) -> str:
        return f"{self.root}/ops/{name}"

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.raw_path(name))

    def model(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.model_path(name))

    def has_raw(self, name: str) -> bool:
        return path_exists(self.spark, self.raw_path(name))

    def history(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/history/station_history")

    def seed_raw(self, source_root: str) -> None:
        """Copy raw tables from a folder of ``<name>.parquet`` files (initial load); the
        appended histories are partitioned by UTC day of capture."""
        if self.raw_source:
            raise ValueError("a warehouse reading a source folder cannot be seeded")
        for name in RAW_TABLES:
            if not self.has_raw(name):
                rows = self.spark.read.parquet(f"{source_root.rstrip('/')}/{name}.parquet")
                if name in DAY_PARTITIONED:
                    with settings(self.spark, MANY_OPEN_FILES):
                        append(rows.withColumn(DAY, utc_day("ingested_at")), self.raw_path(name), [DAY])
                else:
                    replace(rows, self.raw_path(name))


# Raw histories stored by UTC day of capture, so day reads and retention prune folders.
DAY_PARTITIONED = ("station_status", "weather")
LOAD_LOG = "load_log"


# ---------------------------------------------------------------------------- ingestion


def loaded_through(wh: Warehouse, table: str, ts: str):
    """Latest capture time already loaded into ``table``, in microseconds since 1970.

    The load log kept by the ingestion jobs says where to look: only rows after its entry
    are read, by day folder and Parquet statistics. They are there if a run stopped between
    appending a batch and logging it."""
    logged = None
    if path_exists(wh.spark, wh.ops_path(LOAD_LOG)):
        log = wh.spark.read.parquet(wh.ops_path(LOAD_LOG)).where(F.col("table") == table)
        logged = log.agg(F.unix_micros(F.max("captured_through")).alias("m")).first()["m"]
    if not wh.has_raw(table):
        return logged
    rows = wh.raw(table)
    if logged is not None:
        since = F.timestamp_micros(F.lit(logged))
        rows = rows.where(F.col(ts) > since)
        if DAY in rows.columns:
            rows = rows.where(F.col(DAY) >= utc_day(since))
    held = rows.agg(F.unix_micros(F.max(ts)).alias("m")).first()["m"]
    return logged if held is None else held


def _newer(wh: Warehouse, payloads: DataFrame, only_new: bool, table: str, ts: str) -> DataFrame:
    """With ``only_new``, keep documents whose path stamp is later than what ``table``
    holds. The filter reads the path only, so documents already loaded are never parsed."""
    if not only_new:
        return payloads
    latest = loaded_through(wh, table, ts)
    return payloads if latest is None else payloads.where(p.document_time() > F.timestamp_micros(F.lit(latest)))


def _stage(wh: Warehouse, rows: DataFrame, name: str) -> DataFrame:
    """Write a batch once to a staging folder so it is appended, counted and returned
    without parsing the documents again."""
    staged = f"{wh.root}/staging/{name}/{uuid.uuid4().hex}"
    replace(rows, staged)
    return wh.spark.read.parquet(staged)


def _append_raw(wh: Warehouse, batch: DataFrame, table: str, ts: str) -> None:
    """Append a staged batch to a raw history and record it in the load log."""
    if table in DAY_PARTITIONED:
        append(batch.withColumn(DAY, utc_day(ts)), wh.raw_path(table), [DAY])
    else:
        append(batch, wh.raw_path(table))
    entry = batch.agg(F.max(ts).alias("captured_through"), F.count(F.lit(1)).alias("rows")).where("rows > 0")
    append(entry.select(F.lit(table).alias("table"), "captured_through", "rows", F.current_timestamp().alias("loaded_at")),
           wh.ops_path(LOAD_LOG))


def _record(wh: Warehouse, rows: DataFrame, name: str, keys: list[str], at: str) -> None:
    """Append findings about documents to an ``ops`` table, each once however often the
    documents are looked at; ``at`` is the column for the time of the finding."""
    path = wh.ops_path(name)
    if path_exists(wh.spark, path):
        rows = rows.join(wh.spark.read.parquet(path).select(*keys).distinct(), keys, "left_anti")
    append(rows.withColumn(at, F.current_timestamp()), path)


def ingest_station_feeds(wh: Warehouse, payloads: DataFrame, only_new: bool = False) -> DataFrame:
    """Station ingestion: resolve feed URLs, quarantine unloadable documents, append the
    parsed status rows to the status history and every station list to the captured lists,
    and replace the current station list with the latest one. With ``only_new``, documents captured no later than
    what is loaded count as loaded. Returns the appended status rows."""
    _record(wh, p.resolve_feeds(payloads), "feed_urls", ["path", "name"], "resolved_at")
    _record(wh, p.quarantine(payloads), "quarantine", ["path"], "found_at")

    status = p.parse_station_status(_newer(wh, payloads, only_new, "station_status", "ingested_at"))
    batch = _stage(wh, status.withColumn("load_id", F.lit(f"{time.time():.6f}")).select(*STATUS_COLUMNS),
                   "station_status")
    _append_raw(wh, batch, "station_status", "ingested_at")

    info = p.parse_station_information(_newer(wh, payloads, only_new, "station_lists", "captured_at"))
    lists = _stage(wh, info.select(*LIST_COLUMNS), "station_lists")
    if not lists.isEmpty():
        replace(latest_batch(lists, "captured_at").drop("captured_at"), wh.raw_path("station_information"))
        _append_raw(wh, lists, "station_lists", "captured_at")
    summary = load_summary(wh.raw("station_information"), wh.raw("station_status"))
    append(summary.withColumn("reported_at", F.current_timestamp()), wh.ops_path("status_load_summary"))
    return batch.drop("load_id")


def ingest_weather_feed(wh: Warehouse, payloads: DataFrame, only_new: bool = False) -> DataFrame:
    """Weather ingestion: append each complete document's hourly rows to the weather
    history and report rejected documents. Returns the appended rows."""
    rejected = p.validate_weather(payloads).where(F.col("status").isin("malformed", "missing_array"))
    _record(wh, rejected, "weather_rejected", ["path"], "checked_at")
    rows = p.parse_weather(_newer(wh, payloads, only_new, "weather", "ingested_at"))
    batch = _stage(wh, rows.select(*WEATHER_COLUMNS), "weather")
    _append_raw(wh, batch, "weather", "ingested_at")
    summary = weather_summary(wh.raw("weather"))
    append(summary.withColumn("reported_at", F.current_timestamp()), wh.ops_path("weather_load_summary"))
    return batch


# ----------------------------------------------------------------------------- snapshot

APPLIED = "applied_captures"


def snapshot_station_dimension(wh: Warehouse, lists: DataFrame) -> DataFrame:
    """Fold every capture newer than those already applied into the station history, in
    capture-time order, and write the result as the next history version.

    The captures applied are recorded beside the history, so a restarted run skips them;
    new ones are folded in one pass (:func:`scd2_extend`), which equals applying them one by
    one. A list that arrives after a later one was applied changes the past, so the history
    is then built anew from all lists."""
    table = wh.history()
    version = table.current_version()
    columns = marts.STATION_COLUMNS
    if version:
        stored = table.read()
        applied = stored.select(F.explode(APPLIED).alias("captured_at")).distinct()
        due = lists.join(applied, "captured_at", "left_anti")
        state = due.agg(F.unix_micros(F.min("captured_at")).alias("first")).first()["first"]
        if state is None:
            return stored.drop(APPLIED)
        last = applied.agg(F.unix_micros(F.max("captured_at")).alias("last")).first()["last"]
        if state > last:
            history = h.scd2_extend(stored.drop(APPLIED), due.select(*columns, "captured_at"), "station_id",
                                    marts.TRACKED, "captured_at")
        else:
            history = marts.station_history(lists)
    elif lists.isEmpty():
        raise ValueError("no station list has been captured yet")
    else:
        history = marts.station_history(lists)
    # One row carries the capture times: a few a day, however many stations there are.
    captures = lists.select("captured_at").distinct().agg(F.sort_array(F.collect_list("captured_at")).alias(APPLIED))
    first = history.agg(F.min("version_id").alias("version_id")).join(captures)
    table.write(history.join(first, "version_id", "left").select(*history.columns, APPLIED))
    return table.read().drop(APPLIED)


# -------------------------------------------------------------------------------- build


def build_warehouse_models(wh: Warehouse, status: DataFrame, history: DataFrame, weather: DataFrame) -> DataFrame:
    """Build and publish every model, each table replaced whole:

    station dimension, hourly calendar, per-station variation, hourly availability, the
    reading-with-weather mart and the fact (both by UTC day, clustered by station), and
    the per-run rollup. The fact and the reading-with-weather mart read the published
    variation, which has every reading in the order they are stored in, so the window and
    the history are computed once and the readings move once. Returns the published fact."""
    with settings(wh.spark, SHORT_LIVED_SHUFFLES, SMALL_TASKS):
        return _build(wh, status, history, weather)


def _build(wh: Warehouse, status: DataFrame, history: DataFrame, weather: DataFrame) -> DataFrame:
    spark = wh.spark
    replace(marts.station_dimension(history), wh.model_path("station_dimension"))
    replace(marts.calendar_dimension(spark), wh.model_path("calendar_dimension"))
    readings = arrange_by_day(marts.with_readings_before(status), derive=marts.station_variation).drop(DAY)
    replace(readings, wh.model_path("station_variation"))
    variation = wh.model("station_variation")
    replace(marts.hourly_availability(status), wh.model_path("hourly_availability"))
    write_by_day(variation, wh.model_path("usage_with_weather"), in_place=True, derive=lambda rows: marts.readings_with_weather(rows, weather), finish=marts.with_row_key)
    replace(marts.run_summary(status, weather), wh.model_path("run_summary"))

    versions = wh.model("station_dimension")
    return write_by_day(variation, wh.model_path("snapshot_fact"), in_place=True, derive=lambda rows: marts.fact_without_key(rows, versions), finish=marts.with_row_key)


# -------------------------------------------------------------------------------- tests


def quality_checks(wh: Warehouse) -> tuple[list[Check], list[DataFrame]]:
    """The eighteen data tests over the published models and the raw station tables.

    Not-null checks of one table share one pass. The row keys of the fact and the
    reading-with-weather mart are built from (station, capture time), one-to-one for a
    non-NULL station, so their uniqueness is checked on those two columns - a narrower
    shuffle than the key text. Returns (checks with violating rows, pre-counted rows)."""
    usage = wh.model("usage_with_weather")
    fact = wh.model("snapshot_fact")
    dim = wh.model("station_dimension")
    cal = wh.model("calendar_dimension")
    runs = wh.model("run_summary")
    avail = wh.model("hourly_availability")
    stations = wh.raw("station_information")
    status = wh.raw("station_status")
    current_caps = stations.select("station_id", "capacity")
    readings = status.select("station_id", "num_bikes_available")
    over = sized_join(readings, current_caps, ["station_id"], "inner").where(
        out_of_bounds("num_bikes_available", 0, "capacity")
    )
    open_versions = keys_with_many_rows(h.current_versions(dim), "station_id", "open_versions")

    def key_repeats(df: DataFrame) -> DataFrame:
        return repeated_keys(df.where(F.col("station_id").isNotNull()), ["ingested_at", "station_id"])

    checks = [
        Check("usage_key_unique", key_repeats(usage)),
        Check("availability_station_known", relationships(avail, "station_id", stations, "station_id")),
        Check("fact_key_unique", key_repeats(fact)),
        Check("fact_version_known", relationships(fact, "station_version_id", dim, "version_id")),
        Check("fact_time_known", relationships(fact, "time_id", cal, "datetime")),
        Check("station_version_unique", unique(dim, "version_id")),
        Check("calendar_datetime_unique", unique(cal, "datetime")),
        Check("run_unique", unique(runs, "ingested_at")),
        Check("bikes_within_capacity", over, WARN),
        Check("one_current_version", open_versions, ERROR),
    ]
    counted = [
        null_counts(usage, {"usage_key_not_null": "station_snapshot_id"}),
        null_counts(fact, {"fact_key_not_null": "station_snapshot_id", "fact_version_not_null": "station_version_id",
                           "fact_time_not_null": "time_id"}),
        null_counts(dim, {"station_version_not_null": "version_id", "station_id_not_null": "station_id"}),
        null_counts(cal, {"calendar_datetime_not_null": "datetime"}),
        null_counts(runs, {"run_not_null": "ingested_at"}),
    ]
    return checks, counted


def run_quality_tests(wh: Warehouse) -> DataFrame:
    """Evaluate the data tests, publish the report and the run status (``failed`` when an
    error-severity check fails). Returns the published report."""
    checks, counted = quality_checks(wh)
    report = quality_report(checks, counted)
    with settings(wh.spark, SHORT_LIVED_SHUFFLES, SMALL_TASKS):
        replace(report, wh.ops_path("quality_report"))
    published = wh.spark.read.parquet(wh.ops_path("quality_report"))
    failed = published.where(F.col("status") == "fail").count() > 0
    status = wh.spark.createDataFrame([("failed" if failed else "passed",)], "run_status string")
    replace(status.withColumn("finished_at", F.current_timestamp()), wh.ops_path("run_status"))
    return published


# ------------------------------------------------------------------------------ refresh


class RunLock:
    """Only one active run per warehouse: a lock file created atomically (the create fails
    if the file exists) and removed by the run that created it.

    A run that died leaves its file behind. Once that is older than ``stale_after_hours``,
    the next run takes the next number; of two that try, one gets it."""

    def __init__(self, wh: Warehouse, stale_after_hours: float = 12.0):
        self.spark = wh.spark
        self.folder = f"{wh.root}/ops/_locks"
        self.path = ""
        self.stale_after = stale_after_hours * 3600
        self._held = False

    def _fs(self):
        jvm = self.spark.sparkContext._jvm
        p_ = jvm.org.apache.hadoop.fs.Path(self.path)
        return p_, p_.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def __enter__(self):
        self.path = self.folder
        p_, fs = self._fs()
        left = [(int(f.getPath().getName()), f.getModificationTime() / 1000) for f in fs.listStatus(p_)] if fs.exists(p_) else []
        if any(time.time() - at < self.stale_after for _, at in left):
            raise RuntimeError(f"another run holds a lock in {self.folder}")
        self.path = f"{self.folder}/{max((n for n, _ in left), default=0) + 1}"
        p_, fs = self._fs()
        if not fs.createNewFile(p_):
            raise RuntimeError(f"another run holds {self.path}")
        self._held = True
        return self

    def __exit__(self, *exc):
        if self._held:
            p_, fs = self._fs()
            fs.delete(p_, False)
            self._held = False
        return False


def with_retries(step: Callable[[], object], attempts: int = 3, wait_seconds: float = 0.0):
    """Run ``step``, retrying a failure twice (three attempts in all)."""
    for attempt in range(1, attempts + 1):
        try:
            return step()
        except Exception:
            if attempt == attempts:
                raise
            time.sleep(wait_seconds)


def hourly_refresh(wh: Warehouse, payloads: DataFrame, retry_wait_seconds: float = 0.0) -> DataFrame:
    """One hourly run: ingest new station and weather documents (only those captured after
    what is loaded), update the station history, rebuild the models and run the data
    tests, in that order. Each step is retried twice, ``retry_wait_seconds`` apart; a
    rerun loads and applies nothing twice. A lock file keeps runs from overlapping."""

    def step(fn):
        return with_retries(fn, wait_seconds=retry_wait_seconds)

    with RunLock(wh):
        step(lambda: ingest_station_feeds(wh, payloads, only_new=True).count())
        step(lambda: ingest_weather_feed(wh, payloads, only_new=True).count())
        lists = wh.raw("station_lists").select(*LIST_COLUMNS)
        history = step(lambda: snapshot_station_dimension(wh, lists))
        status = wh.raw("station_status").select(*STATUS_COLUMNS)
        weather = wh.raw("weather").select(*WEATHER_COLUMNS)
        step(lambda: build_warehouse_models(wh, status, history, weather))
        return step(lambda: run_quality_tests(wh))
