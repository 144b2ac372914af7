"""Type-2 history of a keyed list that is captured again and again.

A version opens at a key's first capture and at every capture whose tracked columns
differ from the open version (exact comparison, NULL equal to NULL); it closes when the
next version opens. Keys missing from a capture stay open. Other columns are those of the
capture that opened the version.

``scd2_from_observations`` builds the whole history in one pass with windows per key;
``scd2_apply`` folds one incoming list into an existing history; ``scd2_extend`` folds many
later captures at once and equals applying them one by one; ``scd2_splice`` takes captures of
any time, late ones too, and rebuilds only the keys they change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockflow.functions.time import version_key
from dockflow.session import shared_dir

VALID_FROM = "valid_from"
VALID_TO = "valid_to"
VERSION_ID = "version_id"


def _same(cols: Sequence[str], left: str, right: str) -> Column:
    """NULL-safe equality of ``cols`` between two struct columns."""
    out = F.lit(True)
    for c in cols:
        out = out & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return out


def one_row_per_capture(obs: DataFrame, key: str, ts: str) -> DataFrame:
    """Collapse repeated rows: one row per (key, capture time).

    Identical rows count once; if a capture holds differing rows for a key, the smallest
    row (by all remaining columns) is used, which keeps rebuilds deterministic."""
    rest = [c for c in obs.columns if c not in (key, ts)]
    return (
        obs.groupBy(key, ts)
        .agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("_row"))
        .select(key, ts, *[F.col(f"_row.{c}").alias(c) for c in rest])
    )


def scd2_from_observations(
    obs: DataFrame,
    key: str,
    tracked: Sequence[str],
    ts: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Whole type-2 history from dated observations.

    Returns ``columns`` (default: all but ``ts``) plus ``version_id``, ``valid_from`` and
    ``valid_to``; one row per version. The windows are partitioned by ``key``: a key has
    one row per capture, which bounds the size of any one partition by the number of
    captures."""
    columns = list(columns or [c for c in obs.columns if c != ts])
    rows = one_row_per_capture(obs.select(*dict.fromkeys([key, ts, *columns, *tracked])), key, ts)
    by_key = Window.partitionBy(key).orderBy(ts)
    marked = rows.withColumn("_cur", F.struct(*[F.col(c) for c in tracked])).withColumn(
        "_prev", F.lag("_cur").over(by_key)
    )
    is_first = F.lag(F.col(ts)).over(by_key).isNull()
    opens = marked.withColumn("_first", is_first).where(F.col("_first") | ~_same(tracked, "_cur", "_prev"))
    versions = opens.withColumn(VALID_TO, F.lead(F.col(ts)).over(by_key)).withColumnRenamed(ts, VALID_FROM)
    return versions.select(
        *columns,
        version_key(F.col(key), F.col(VALID_FROM)).alias(VERSION_ID),
        VALID_FROM,
        VALID_TO,
    )


def current_versions(history: DataFrame) -> DataFrame:
    """Open versions (``valid_to`` NULL)."""
    return history.where(F.col(VALID_TO).isNull())


def detect_changes(
    current: DataFrame,
    incoming: DataFrame,
    key: str,
    tracked: Sequence[str],
    change: str = "change",
) -> DataFrame:
    """Classify each incoming key against the open versions: ``new``, ``changed`` or
    ``unchanged`` (tracked columns compared exactly, NULL equal to NULL)."""
    cur = current.select(key, F.struct(*[F.col(c) for c in tracked]).alias("_old"))
    inc = incoming.withColumn("_new", F.struct(*[F.col(c) for c in tracked]))
    joined = inc.join(cur, key, "left")
    label = (
        F.when(F.col("_old").isNull(), F.lit("new"))
        .when(_same(tracked, "_new", "_old"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return joined.withColumn(change, label).drop("_new", "_old")


def ensure_newer(history: DataFrame, at, applied=None) -> None:
    """Refuse a list captured no later than the history's latest change, or than the last
    list ``applied`` to it even if that changed nothing: applying it would rewrite the past
    (one small aggregate)."""
    # Compared in Spark: a capture time turned into a Python datetime loses the hour that the
    # driver's local clock repeats.
    instant = [t if isinstance(t, Column) else F.lit(t).cast("timestamp") for t in (at, applied)]
    changed = F.max(F.greatest(VALID_FROM, F.coalesce(VALID_TO, VALID_FROM)))
    newest = history.agg(changed.alias("m")).select(F.greatest("m", instant[1]).alias("m"), instant[0].alias("at"))
    row = newest.select((F.col("at") <= F.col("m")).alias("late"), *(F.col(c).cast("string") for c in ("at", "m"))).first()
    if row["late"]:
        raise ValueError(f"incoming list captured at {row['at']} is not newer than the history ({row['m']})")


def scd2_apply(
    history: DataFrame,
    incoming: DataFrame,
    key: str,
    tracked: Sequence[str],
    at,
) -> DataFrame:
    """Fold one incoming list, captured at ``at``, into ``history``.

    New keys open a version from ``at``; keys whose tracked columns changed have their
    open version closed at ``at`` and a new one opened; other keys and keys absent from
    the list are untouched. ``incoming`` holds the history's columns (without validity);
    repeated rows of a key count once."""
    at_col = F.lit(at).cast("timestamp") if not isinstance(at, Column) else at
    columns = [c for c in history.columns if c not in (VERSION_ID, VALID_FROM, VALID_TO)]
    inc = one_row_per_capture(incoming.select(*columns).withColumn("_at", at_col), key, "_at").drop("_at")
    classified = detect_changes(current_versions(history), inc, key, tracked)
    moved = classified.where(F.col("change") != "unchanged")
    closing = moved.where(F.col("change") == "changed").select(key, F.lit(True).alias("_close"))
    updated = (
        history.join(closing, key, "left")
        .withColumn(
            VALID_TO,
            F.when(F.col("_close") & F.col(VALID_TO).isNull(), at_col).otherwise(F.col(VALID_TO)),
        )
        .select(*history.columns)
    )
    opened = moved.select(
        *columns,
        version_key(F.col(key), at_col).alias(VERSION_ID),
        at_col.alias(VALID_FROM),
        F.lit(None).cast("timestamp").alias(VALID_TO),
    )
    return updated.unionByName(opened)


def scd2_extend(
    history: DataFrame,
    obs: DataFrame,
    key: str,
    tracked: Sequence[str],
    ts: str,
) -> DataFrame:
    """Fold many captures, all later than every capture already in ``history``.

    Each open version re-enters as a seed observation at its ``valid_from``, followed by
    the new captures; closed versions are final. Equal to applying the captures one by one
    in time order with :func:`scd2_apply`."""
    columns = [c for c in history.columns if c not in (VERSION_ID, VALID_FROM, VALID_TO)]
    closed = history.where(F.col(VALID_TO).isNotNull())
    seeds = current_versions(history).select(*columns, F.col(VALID_FROM).alias(ts))
    rebuilt = scd2_from_observations(seeds.unionByName(obs.select(*columns, ts)), key, tracked, ts, columns)
    return closed.unionByName(rebuilt)


def scd2_splice(
    history: DataFrame,
    obs: DataFrame,
    added: DataFrame,
    key: str,
    tracked: Sequence[str],
    ts: str,
) -> DataFrame:
    """Fold ``added`` captures, taken at any time, into the ``history`` of all others.

    ``obs`` holds every capture, the added ones included. A capture within a version that has
    the same tracked values changes nothing. Only keys with another one are built anew from
    all their captures; the versions of all other keys are carried over as they are."""
    shared_dir(obs.sparkSession)
    columns = [c for c in history.columns if c not in (VERSION_ID, VALID_FROM, VALID_TO)]
    version, row = history.alias("version"), added.alias("row")
    around = (
        F.col(f"row.{key}").eqNullSafe(F.col(f"version.{key}"))
        & (F.col(f"version.{VALID_FROM}") < F.col(f"row.{ts}"))
        & (F.col(f"version.{VALID_TO}").isNull() | (F.col(f"row.{ts}") < F.col(f"version.{VALID_TO}")))
        & _same(tracked, "row", "version")
    )
    changed = row.join(version, around, "left_anti").select(F.col(key).alias("_key")).distinct().checkpoint()
    own = obs.join(changed, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
    rest = history.join(changed, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
    return rest.unionByName(scd2_from_observations(own, key, tracked, ts, columns))


def backdate_first_version(
    history: DataFrame, key: str, effective: str = "valid_from_effective", since: str = "1900-01-01 00:00:00"
) -> DataFrame:
    """Add ``effective``: ``since`` for each key's earliest version, else ``valid_from``,
    so that facts older than the first capture still find a version."""
    first = F.min(VALID_FROM).over(Window.partitionBy(key))
    return history.withColumn(
        effective,
        F.when(F.col(VALID_FROM) == first, F.to_timestamp(F.lit(since))).otherwise(F.col(VALID_FROM)),
    )


def overlapping_versions(history: DataFrame, key: str) -> DataFrame:
    """Pairs of versions of one key whose ``[valid_from, valid_to)`` intervals overlap,
    each reported once as ``(key, first_from, second_from)`` with ``first_from`` not after
    ``second_from``.

    Output-sensitive, with no join of all versions against all others: versions are
    ranked per key by start; for each version, the versions starting before it ends are a
    contiguous run of later ranks, whose length comes from one window over starts and
    ends together. Only those ranks are generated and joined back by (key, rank), so a
    correct history costs two window passes and emits nothing."""
    far = F.lit("9999-12-31 23:59:59").cast("timestamp")
    ranked = history.select(
        key,
        F.col(VALID_FROM).alias("_from"),
        F.coalesce(F.col(VALID_TO), far).alias("_end"),
        F.row_number().over(Window.partitionBy(key).orderBy(VALID_FROM, VERSION_ID)).alias("_rank"),
    )
    # Events: a start counts 1; an end event looks up how many starts lie before it.
    starts = ranked.select(key, F.col("_from").alias("_at"), F.lit(0).alias("_kind"),
                           F.lit(None).cast("int").alias("_rank"))
    ends = ranked.select(key, F.col("_end").alias("_at"), F.lit(-1).alias("_kind"), "_rank")
    timeline = Window.partitionBy(key).orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    counted = starts.unionByName(ends).withColumn(
        "_starts_before", F.sum(F.when(F.col("_kind") == 0, 1).otherwise(0)).over(timeline)
    )
    reach = counted.where(F.col("_kind") == -1).select(key, "_rank", F.col("_starts_before").alias("_last"))
    spans = ranked.join(reach, [key, "_rank"]).where(F.col("_last") > F.col("_rank"))
    partners = spans.select(
        key, F.col("_from").alias("first_from"), F.col("_rank").alias("_a"),
        F.explode(F.sequence(F.col("_rank") + 1, F.col("_last"))).alias("_rank"),
    )
    seconds = ranked.where(F.col("_from") < F.col("_end")).select(
        key, "_rank", F.col("_from").alias("second_from")
    )
    return partners.join(seconds, [key, "_rank"]).select(key, "first_from", "second_from")


def change_log(obs: DataFrame, key: str, ts: str, compared: Sequence[str], tracked: Sequence[str]) -> DataFrame:
    """Per key, the captures at which any of ``compared`` differs from the key's previous
    capture, naming the differing columns in ``compared`` order."""
    rows = one_row_per_capture(obs.select(key, ts, *compared), key, ts)
    w = Window.partitionBy(key).orderBy(ts)
    prev = rows.select(
        key, ts, F.struct(*[F.col(c) for c in compared]).alias("_cur")
    ).withColumn("_prev", F.lag("_cur").over(w))
    names = F.filter(
        F.array(*[
            F.when(~F.col(f"_cur.{c}").eqNullSafe(F.col(f"_prev.{c}")), F.lit(c)) for c in compared
        ]),
        lambda x: x.isNotNull(),
    )
    out = prev.where(F.col("_prev").isNotNull()).withColumn("changed", names).where(F.size("changed") > 0)
    tracked_hit = F.exists(F.col("changed"), lambda x: x.isin(*tracked))
    return out.select(key, ts, "changed", tracked_hit.alias("tracked"))
