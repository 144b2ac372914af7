"""Joins whose strategy follows a checked size.

Small sides (hourly forecasts, the station dimension, the calendar) are broadcast only
after counting them against a row bound; beyond the bound the join falls back to a
shuffle join, salted so that a hot key on the large side is spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row bound for broadcasting a join side; hourly forecasts for a decade are ~90k rows and
# a station dimension with a million versions stays well below it.
BROADCAST_MAX_ROWS = 2_000_000
# Copies of the small side used when it cannot be broadcast.
DEFAULT_SALTS = 16


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def sized_join(
    large: DataFrame,
    small: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
    salts: int = DEFAULT_SALTS,
    salt_from: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``large`` to ``small`` on equal ``keys`` plus an optional residual ``condition``.

    ``condition`` refers to columns of the two sides by their (distinct) names. ``small``
    is broadcast when it passes :func:`fits_broadcast`; otherwise each large row gets a
    salt from a hash of ``salt_from`` and the small side is copied once per salt, so no
    single key lands in one task. Supports ``inner``, ``left``, ``left_semi`` and
    ``left_anti`` joins (every large row meets all small rows of its key in one salt).
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError("sized_join supports inner, left, left_semi and left_anti joins")
    keep_small = how in ("inner", "left")
    if fits_broadcast(small, max_rows):
        small_b = F.broadcast(small)
        on = [large[k] == small_b[k] for k in keys]
        cond = _and(on + ([condition] if condition is not None else []))
        out = large.join(small_b, cond, how)
        if not keep_small:
            return out
        return out.select(large["*"], *[small_b[c] for c in small.columns if c not in keys])
    # A deterministic salt (a hash of the row, not a random draw), so a retried task puts
    # every row in the same copy again; nested columns are left out of the hash.
    salt_cols = list(salt_from or [c for c, t in large.dtypes if not t.startswith(("map", "array", "struct"))])
    big = large.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), F.lit(salts)))
    copies = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    on = [big[k] == copies[k] for k in keys] + [big["_salt"] == copies["_salt"]]
    cond = _and(on + ([condition] if condition is not None else []))
    out = big.join(copies, cond, how)
    if not keep_small:
        return out.select(*[big[c] for c in large.columns])
    return out.select(
        *[big[c] for c in large.columns], *[copies[c] for c in small.columns if c not in keys]
    )


def _and(parts: list[Column]) -> Column:
    out = parts[0]
    for p in parts[1:]:
        out = out & p
    return out


def enrich_by_bucket(
    readings: DataFrame,
    hourly: DataFrame,
    bucket: str,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left equi-join of readings to one row per bucket; readings without a match keep
    NULL measures. ``hourly`` must hold at most one row per ``bucket``."""
    return sized_join(readings, hourly, [bucket], "left", max_rows=max_rows)


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    ts: str,
    valid_from: str = "valid_from_effective",
    valid_to: str = "valid_to",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Left interval join: each fact takes the version of its key valid at ``ts``,
    ``valid_from <= ts`` and ``valid_to`` NULL or ``ts < valid_to``. Equality on the key
    drives a hash join and the interval is its residual condition; facts with no version
    keep NULL attributes."""
    cond = (F.col(ts) >= F.col(valid_from)) & (F.col(valid_to).isNull() | (F.col(ts) < F.col(valid_to)))
    return sized_join(facts, versions, [key], "left", condition=cond, max_rows=max_rows)


def has_match(
    left: DataFrame,
    right_keys: DataFrame,
    left_key: str,
    right_key: str,
    flag: str = "matched",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Add a boolean ``flag``: does ``left_key`` occur among ``right_key`` values?

    The right side is reduced to distinct keys first, so repeated right rows never
    inflate the left side (an ``EXISTS`` test, not a join count)."""
    distinct = (
        right_keys.select(F.col(right_key).alias(left_key)).where(F.col(left_key).isNotNull()).distinct()
    ).withColumn(flag, F.lit(True))
    out = sized_join(left, distinct, [left_key], "left", max_rows=max_rows)
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def orphans(child: DataFrame, col: str, parent: DataFrame, field: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Child rows whose non-NULL ``col`` has no ``field`` in the parent (anti join on the
    parent's distinct keys, broadcast after a size check, salted beyond it)."""
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull()).distinct()
    return sized_join(child.where(F.col(col).isNotNull()), keys, [col], "left_anti", max_rows=max_rows)
