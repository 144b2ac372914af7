"""Ordered picks and sequence deltas.

``keep_first`` / ``keep_last`` pick one whole row per key by an ordering, written as an
aggregate (``min_by`` / ``max_by`` over a struct) rather than ``row_number``: the
aggregate combines map-side, so a key fetched thousands of times - or a run loaded many
times over - never ships all its rows to one task.

``with_previous`` gives each row the value of the preceding row of its key. A plain
``lag`` over ``partitionBy(key)`` sends every row of a key to one task, and a single hub
station can hold a large share of all rows. The rows are therefore windowed per
(key, bucket) - a bucket is a time slice such as the hour - and the first row of each
bucket takes the last value of the key's previous non-empty bucket from a small per-bucket
table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` (ties broken by all columns)."""
    return _keep(df, keys, order, F.min_by)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (ties broken by all columns)."""
    return _keep(df, keys, order, F.max_by)


def keep_first_of_repeats(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """:func:`keep_first` for tables whose keys are nearly all unique.

    Keys occurring more than once are found by a narrow count over the key columns
    (partial aggregation), computed once and checkpointed to the shared folder; rows of
    unique keys pass through an anti join against them (broadcast after a size check) and
    only the repeated keys' rows go through the whole-row aggregate. The wide rows are
    never shuffled as a whole, and a key repeated many times still collapses map-side.
    Rows with a NULL key column go through the aggregate as well."""
    return _keep_of_repeats(df, keys, order, F.min_by)


def keep_last_of_repeats(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """:func:`keep_last` for tables whose keys are nearly all unique, in the same way."""
    return _keep_of_repeats(df, keys, order, F.max_by)


def _keep_of_repeats(df: DataFrame, keys: Sequence[str], order: Sequence[str], pick) -> DataFrame:
    from dockflow.operators.joins import sized_join
    from dockflow.session import shared_dir

    shared_dir(df.sparkSession)

    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    keyed = df.where(complete)
    repeated = (
        keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(*keys)
    ).checkpoint()
    singles = sized_join(keyed, repeated, keys, "left_anti")
    repeats = sized_join(keyed, repeated, keys, "left_semi").unionByName(df.where(~complete))
    return singles.unionByName(_keep(repeats, keys, order, pick))


def orderable(dtype: T.DataType) -> bool:
    """Whether values of ``dtype`` can be compared (maps cannot)."""
    if isinstance(dtype, T.MapType):
        return False
    if isinstance(dtype, T.ArrayType):
        return orderable(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return all(orderable(f.dataType) for f in dtype.fields)
    return not isinstance(dtype, T.VariantType)


def _keep(df: DataFrame, keys: Sequence[str], order: Sequence[str], pick) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    types = {f.name: f.dataType for f in df.schema.fields}
    tiebreak = [c for c in rest if c not in order and orderable(types[c])]
    row = F.struct(*_cols(rest))
    rank = F.struct(*_cols(list(order) + tiebreak))
    picked = df.groupBy(*keys).agg(pick(row, rank).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)


def with_previous(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    bucket: str,
    previous: str = "previous",
) -> DataFrame:
    """Add ``previous``: ``value`` of the preceding row of the same ``key``.

    Rows are ordered by ``order``; ``bucket`` must be non-decreasing along that order
    (for example the hour of the first order column). NULL for a key's first row. Gaps in
    time are ignored: the preceding row may lie in any earlier bucket.

    One window pass per (key, bucket) yields the in-bucket ``lag``, the row's rank and the
    bucket's last value; the last values (one row per bucket) are shifted by one bucket
    per key and joined back to the first row of each bucket."""
    inside = Window.partitionBy(key, bucket).orderBy(*_cols(order))
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Rows with a key take the stitched path; the filter is the one the join would infer,
    # stated on both branches so they share one shuffle and sort.
    keyed = df.where(F.col(key).isNotNull())
    rows = keyed.select(
        "*",
        F.lag(value).over(inside).alias("_prev_inside"),
        F.row_number().over(inside).alias("_rank"),
        F.last(value).over(whole).alias("_last"),
    )
    tails = (
        rows.where(F.col("_rank") == 1)
        .select(key, bucket, "_last")
        .withColumn("_prev_bucket_last", F.lag("_last").over(Window.partitionBy(key).orderBy(bucket)))
        .where(F.col("_prev_bucket_last").isNotNull())
        .select(key, bucket, "_prev_bucket_last")
    )
    # Joined on (key, bucket) only: the windowed rows are already hash-partitioned on
    # exactly these columns, so only the small per-bucket table moves.
    joined = rows.join(tails, [key, bucket], "left")
    stitched = joined.withColumn(
        previous,
        F.when(F.col("_rank") == 1, F.col("_prev_bucket_last")).otherwise(F.col("_prev_inside")),
    ).drop("_prev_inside", "_rank", "_last", "_prev_bucket_last")
    # Rows without a key form one sequence of their own.
    unkeyed = df.where(F.col(key).isNull()).withColumn(
        previous, F.lag(value).over(Window.partitionBy(key).orderBy(*_cols(order)))
    )
    return stitched.unionByName(unkeyed)


def with_delta(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    bucket: str,
    previous: str = "previous",
    delta: str = "delta",
) -> DataFrame:
    """Add ``previous`` (see :func:`with_previous`) and ``delta``: ``value`` minus
    ``previous``, NULL when either is NULL."""
    out = with_previous(df, key, order, value, bucket, previous)
    return out.withColumn(delta, F.col(value) - F.col(previous))
