"""Child tables from nested lists, as a loader normalises nested JSON.

Each list column becomes its own table carrying the parent's key columns and the 0-based
position of the element; struct elements are spread into columns and map elements into
one row per entry (``key``, ``value``). Rows whose list is NULL or empty give no child
rows; repeated parent rows give repeated child rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def child_table(
    df: DataFrame,
    parent_keys: Sequence[str],
    column: str,
    position: str = "position",
    names: tuple[str, str] = ("key", "value"),
    value: str = "value",
) -> DataFrame:
    """The child table of one list column of ``df``."""
    element = df.schema[column].dataType.elementType
    rows = df.select(*parent_keys, F.posexplode(column).alias(position, "_element")).withColumn(
        position, F.col(position).cast("int")
    )
    if isinstance(element, T.StructType):
        return rows.select(*parent_keys, position, "_element.*")
    if isinstance(element, T.MapType):
        return rows.select(*parent_keys, position, F.explode("_element").alias(*names))
    return rows.select(*parent_keys, position, F.col("_element").alias(value))


def split_child_tables(df: DataFrame, parent_keys: Sequence[str]) -> dict[str, DataFrame]:
    """Every list column of ``df`` as a child table named ``<column>``; the parent keeps
    its other columns under the key ``""``."""
    lists = [f.name for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)]
    tables = {name: child_table(df, parent_keys, name) for name in lists}
    tables[""] = df.drop(*lists)
    return tables
