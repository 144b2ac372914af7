"""Writing intermediate tables where every machine of the cluster can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockflow.session import new_run_dir


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the session's shared checkpoint folder."""
    return new_run_dir(spark, name)


def kept(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once to the shared folder and read from there, so that
    later steps neither compute them again nor depend on an executor that may be lost."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(docs: DataFrame, text: str = "text") -> int:
    """UTF-8 bytes of all texts; sizes partitions and filters."""
    from pyspark.sql import functions as F

    return docs.agg(F.coalesce(F.sum(F.octet_length(text)), F.lit(0))).first()[0]
