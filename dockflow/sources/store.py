"""Published tables on Parquet: append, replace, day-partitioned writes, keyed merges
and versioned tables.

Parquet has no ``MERGE``, and overwriting a path that the same plan reads deletes the
input first. Tables that are rewritten from themselves (history, keyed status) are
therefore written as numbered versions (``<table>/version=N``) and readers take the
highest complete version: a new version is written beside the old one and becomes
current only once its write committed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.functions.time import utc_day
from dockflow.operators.ordered import keep_last
from dockflow.session import new_run_dir

DAY = "day"
# Published tables are kept long and read by column, so they take the denser codec.
CODEC = "zstd"


def file_system(spark: SparkSession, path: str):
    """``path`` as its file system names it, and that file system."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm_path, fs = file_system(spark, path)
    return bool(fs.exists(jvm_path))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, as tables of several part files are."""
    jvm_path, fs = file_system(spark, path)
    return bool(fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory())


def committed_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` that hold a committed write (``_SUCCESS``)."""
    jvm_path, fs = file_system(spark, path)
    if not fs.exists(jvm_path):
        return []
    names = []
    for status in fs.listStatus(jvm_path):
        child = status.getPath()
        if status.isDirectory() and fs.exists(child.suffix("/_SUCCESS")):
            names.append(child.getName())
    return names


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Accumulate rows: no key, no deduplication."""
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace(df: DataFrame, path: str) -> None:
    """Replace a table whole (the input must not be read from ``path``)."""
    df.write.mode("overwrite").option("compression", CODEC).parquet(path)


def materialize(df: DataFrame, name: str, kind: str = "view", path: str | None = None) -> DataFrame:
    """Publish a model as a lazy view (``kind="view"``: re-planned on every use, so
    filters reach the source scans) or as a table rebuilt whole at ``path``."""
    if kind == "view":
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)
    if kind == "table":
        if not path:
            raise ValueError("a table needs a path")
        replace(df, path)
        return df.sparkSession.read.parquet(path)
    raise ValueError(f"unknown kind {kind!r}")


def arrange_by_day(
    df: DataFrame,
    ts: str = "ingested_at",
    cluster_by: Sequence[str] = ("station_id",),
    derive: Callable[[DataFrame], DataFrame] | None = None,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Rows with their UTC day, range-partitioned and sorted by day, ``cluster_by`` and ``ts``.

    One day spreads over several tasks - even a single station's day, thanks to the time
    column - and the order gives tight Parquet min/max statistics on the cluster keys.

    Columns that follow from others are best added here, after the rows have moved, so that
    only what they are worked out from is shuffled: ``derive`` gets the partitioned rows, with
    all rows of one day and cluster in one task, and ``finish`` the sorted ones, for wide text.
    ``df`` may bring its own ``day``. With ``in_place``, the rows come from a table that is
    stored in this order and need not move: each task sorts what it read."""
    keys = [DAY, *cluster_by, ts]

    def dated(rows: DataFrame) -> DataFrame:
        return rows if DAY in rows.columns else rows.withColumn(DAY, utc_day(ts))

    rows = dated(df) if in_place else dated(df).repartitionByRange(*(keys[:-1] if derive else keys))
    rows = (dated(derive(rows)) if derive else rows).sortWithinPartitions(*keys)
    return finish(rows) if finish else rows


def write_by_day(
    df: DataFrame,
    path: str,
    ts: str = "ingested_at",
    cluster_by: Sequence[str] = ("station_id",),
    mode: str = "overwrite",
    **steps: Callable[[DataFrame], DataFrame] | bool,
) -> DataFrame:
    """Write partitioned by the UTC day of ``ts`` and clustered by ``cluster_by``, as
    :func:`arrange_by_day` lays rows out, and return the table as read from ``path``, without
    the day column. ``steps`` are its ``derive``, ``finish`` and ``in_place``.

    Overwriting replaces the whole table, days that ``df`` no longer has included."""
    staged = arrange_by_day(df, ts, cluster_by, **steps)
    staged.write.mode(mode).option("partitionOverwriteMode", "static").option("compression", CODEC).partitionBy(DAY).parquet(path)
    return df.sparkSession.read.schema(staged.schema).parquet(path).drop(DAY)


def published_by_day(df: DataFrame, name: str, **steps: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``df`` written with :func:`write_by_day` to a new folder of the shared storage, and
    read from there without the day column."""
    return write_by_day(df, new_run_dir(df.sparkSession, name), **steps)


def read_days(
    spark: SparkSession,
    path: str,
    first_day: str,
    last_day: str,
    columns: Sequence[str],
) -> DataFrame:
    """Day-filtered, column-limited read of a day-partitioned table: the filter on the
    partition column prunes folders and only ``columns`` are read."""
    df = spark.read.parquet(path)
    return df.where(F.col(DAY).between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))).select(*columns)


class VersionedTable:
    """A table kept as numbered versions under ``path`` (``version=N``).

    ``write`` adds version N+1 next to the current one; readers see a version only after
    its write committed (its ``_SUCCESS`` marker exists), and ``read`` returns the highest
    committed version. Finding it lists folder names only, however many versions exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def current_version(self) -> int:
        """The highest committed version, from the folder listing alone (no data read)."""
        versions = [int(n.split("=", 1)[1]) for n in committed_children(self.spark, self.path)
                    if n.startswith("version=")]
        return max(versions, default=0)

    def read(self, version: int | None = None) -> DataFrame:
        v = self.current_version() if version is None else version
        if v == 0:
            raise FileNotFoundError(f"no version of {self.path} has been written")
        return self.spark.read.parquet(f"{self.path}/version={v}")

    def write(self, df: DataFrame, partition_by: Sequence[str] = ()) -> int:
        v = self.current_version() + 1
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/version={v}")
        return v


def load_order(load_id) -> Column:
    """A load id (epoch seconds with up to six decimals, as text) as a whole number of
    microseconds: ordered like the decimal number, and a fixed-width sort key."""
    c = F.col(load_id) if isinstance(load_id, str) else load_id
    return (c.cast("decimal(20,6)") * F.lit(1_000_000)).cast("bigint")


def merge_keyed(
    current: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    winner: str,
) -> DataFrame:
    """Keyed merge: one row per key, the row with the greatest ``winner`` value among the
    table and the incoming rows (ties broken by all comparable columns, so merging the
    same rows again changes nothing). An aggregate that combines map-side, so a run
    loaded many times over collapses before the shuffle."""
    rows = incoming if current is None else current.unionByName(incoming)
    return keep_last(rows, keys, [winner])
