"""Streaming sources over table folders and landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.session import ensure_utc
from dockflow.sources.store import is_folder


def table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``: ``<name>.parquet``, a single
    file or a folder of part files. Files are picked up once each, in arrival order."""
    ensure_utc(spark)
    table = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(table).schema)
    if is_folder(spark, table):
        folder = table
    else:
        reader = reader.option("pathGlobFilter", f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def parquet_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files landing under ``path`` with a fixed schema."""
    ensure_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def landed_file_stream(spark: SparkSession, landing: str) -> DataFrame:
    """Stream JSON documents landing as files (one document per file) as
    ``(path, feed, landed_at, body)``."""
    ensure_utc(spark)
    raw = spark.readStream.text(landing, wholetext=True, recursiveFileLookup=True)
    feed = F.regexp_extract(F.col("_metadata.file_path"), r"/([^/]+)/dt=[^/]+/[^/]+$", 1)
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        feed.alias("feed"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )
