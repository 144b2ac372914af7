"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UTC = "UTC"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Capture times are UTC instants; hour buckets, UTC days and the text row keys are
    defined in UTC, so every job pins the zone before building its plan.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


#: Shuffle files go when their query ends. Spark otherwise keeps them until the driver's next
#: garbage collection, so a job of many writes would hold the shuffles of all of them at once.
SHORT_LIVED_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
#: Tasks get few enough rows to hold them in memory. A reading takes a few bytes in a stored
#: table and a hundred in a task, so that tasks of the usual size would spill to disk.
SMALL_TASKS = {"spark.sql.files.maxPartitionBytes": "16m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
#: A task writes to the folders of many days at once and need not sort its rows by day first.
MANY_OPEN_FILES = {"spark.sql.maxConcurrentOutputFileWriters": "200"}


@contextmanager
def settings(spark: SparkSession, *groups: dict[str, str]) -> Iterator[None]:
    """Queries run inside use these settings; afterwards the session has its own again."""
    wanted = {name: value for group in groups for name, value in group.items()}
    before = {name: spark.conf.get(name, None) for name in wanted}
    for name, value in wanted.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder jobs write below: the cluster's ``spark.checkpoint.dir``.

    Jobs that publish tables, keep streaming progress or cut lineage with ``checkpoint()``
    write below it, so that lost executors or a restarted driver find the data again. When
    the session names no checkpoint folder, the session's warehouse folder
    (``spark.sql.warehouse.dir``) is used and made the checkpoint folder as well."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/dockflow/{name}/{uuid.uuid4().hex}"
