"""Statistics written as plain aggregates, so they combine map-side and scale out.

Readings share the forecast of their hour, so a correlation or regression of a reading
measure against forecast features only needs the measure's sufficient statistics per
hour (:func:`moments`); those few rows meet the forecasts and are aggregated once more.
The results equal the row-level formulas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def moments(df: DataFrame, y: str, by: Sequence[str]) -> DataFrame:
    """Sufficient statistics of ``y`` per group: rows, non-NULL count, sum, sum of squares,
    minimum and maximum (``_rows``, ``_n``, ``_sy``, ``_syy``, ``_ymin``, ``_ymax``)."""
    yv = F.col(y).cast("double")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(yv).alias("_n"),
        F.sum(yv).alias("_sy"),
        F.sum(yv * yv).alias("_syy"),
        F.min(yv).alias("_ymin"),
        F.max(yv).alias("_ymax"),
    )


def correlations_from_moments(m: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Population Pearson correlation of ``y`` with each feature, where each feature is
    constant within a row of :func:`moments` output, over pairs with both values.

    NULL with fewer than two pairs or when either side is constant over the pairs (checked
    exactly with minimum and maximum, not through a rounded variance). All features are
    computed in one aggregation. Returns ``by``, ``feature``, ``correlation``, ``pairs``."""
    aggs = []
    for i, feat in enumerate(features):
        x = F.col(feat).cast("double")
        use = x.isNotNull() & (F.col("_n") > 0)
        aggs += [
            F.sum(F.when(use, F.col("_n"))).alias(f"n{i}"),
            F.sum(F.when(use, x * F.col("_n"))).alias(f"sx{i}"),
            F.sum(F.when(use, x * x * F.col("_n"))).alias(f"sxx{i}"),
            F.sum(F.when(use, F.col("_sy"))).alias(f"sy{i}"),
            F.sum(F.when(use, F.col("_syy"))).alias(f"syy{i}"),
            F.sum(F.when(use, x * F.col("_sy"))).alias(f"sxy{i}"),
            F.min(F.when(use, x)).alias(f"xmin{i}"),
            F.max(F.when(use, x)).alias(f"xmax{i}"),
            F.min(F.when(use, F.col("_ymin"))).alias(f"ymin{i}"),
            F.max(F.when(use, F.col("_ymax"))).alias(f"ymax{i}"),
        ]
    g = m.groupBy(*by).agg(*aggs) if by else m.agg(*aggs)
    per_feature = []
    for i, feat in enumerate(features):
        n = F.col(f"n{i}").cast("double")
        mx, my = F.col(f"sx{i}") / n, F.col(f"sy{i}") / n
        cov = F.col(f"sxy{i}") / n - mx * my
        vx = F.col(f"sxx{i}") / n - mx * mx
        vy = F.col(f"syy{i}") / n - my * my
        ok = (
            (F.col(f"n{i}") >= 2)
            & (F.col(f"xmin{i}") < F.col(f"xmax{i}"))
            & (F.col(f"ymin{i}") < F.col(f"ymax{i}"))
        )
        r = F.when(ok & (vx > 0) & (vy > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(vx * vy))))
        per_feature.append(
            F.struct(
                F.lit(feat).alias("feature"),
                r.alias("correlation"),
                F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("bigint").alias("pairs"),
            )
        )
    return g.select(*by, F.inline(F.array(*per_feature)))


def least_squares_from_moments(m: DataFrame, features: Sequence[str], singular_tol: float = 1e-10) -> DataFrame:
    """Ordinary least squares of ``y`` on ``features`` (constant within each row of
    :func:`moments` output) plus an intercept, over pairs where all features are non-NULL.

    One aggregation builds the normal equations; the (k+1)-square system is solved on the
    driver after scaling to a unit diagonal. Returns ``term``, ``coefficient`` and
    ``rows``; NULL coefficients when the fit is not unique."""
    import numpy as np

    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    use = F.col("_n") > 0
    for f in features:
        use = use & F.col(f).isNotNull()
    k = len(xs)
    aggs = [F.sum(F.when(use, F.col("_n"))).alias("n")]
    for i in range(k):
        aggs.append(F.sum(F.when(use, xs[i] * F.col("_sy"))).alias(f"xy_{i}"))
        for j in range(i, k):
            aggs.append(F.sum(F.when(use, xs[i] * xs[j] * F.col("_n"))).alias(f"xx_{i}_{j}"))
    s = m.agg(*aggs).first()
    n = int(s["n"] or 0)
    coeffs: list[float | None] = [None] * k
    if n > 0:
        xtx = np.zeros((k, k))
        xty = np.zeros(k)
        for i in range(k):
            xty[i] = s[f"xy_{i}"]
            for j in range(i, k):
                xtx[i, j] = xtx[j, i] = s[f"xx_{i}_{j}"]
        d = np.sqrt(np.where(np.diag(xtx) > 0, np.diag(xtx), 1.0))
        scaled = xtx / np.outer(d, d)
        if np.linalg.matrix_rank(scaled, tol=singular_tol) == k:
            beta = np.linalg.solve(scaled, xty / d) / d
            coeffs = [float(b) for b in beta]
    spark = m.sparkSession
    rows = [(t, c, n) for t, c in zip(["intercept", *features], coeffs)]
    return spark.createDataFrame(rows, "term string, coefficient double, rows bigint")
