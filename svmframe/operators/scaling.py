"""Max-abs and standard scaling.

Max-abs scaling is fitted as one aggregate over the cell view (partial aggregation collapses
features present in every row before the shuffle). Applying it joins the cells to the fitted
table, which holds at most one row per feature: it is broadcast while the feature width is
below ``BROADCAST_FEATURES`` and shuffle-joined beyond it; the cells are then regrouped per row.
With a broadcast the rows are dealt by id first, so that they are shuffled once, packed, and a
table read by few tasks is still scaled by all cores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A fitted table of up to this many features (12 bytes each) is broadcast.
BROADCAST_FEATURES = 4_000_000


def cells(df: DataFrame, *keep: str) -> DataFrame:
    """The cell view: one row per stored entry, ``(*keep, feature, value)``."""
    z = F.arrays_zip(F.col("indices").alias("feature"), F.col("vals").alias("value"))
    return df.select(*keep, F.inline(z))


def max_abs_fit(df: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """``*groups, feature, max_abs`` for every feature stored in some row (0 if all its stored
    values are 0); with ``groups``, one fit per group."""
    groups = list(groups or [])
    return cells(df, *groups).groupBy(*groups, "feature").agg(F.max(F.abs("value")).cast("double").alias("max_abs"))


def max_abs_scale(
    df: DataFrame,
    fit: DataFrame,
    id_col: str,
    *,
    width: int | None = None,
    default_scale: float | None = None,
    groups: list[str] | None = None,
) -> DataFrame:
    """Divide every nonzero value by its feature's max-abs; zero entries are dropped.

    Features missing from ``fit`` or fitted at 0 are divided by ``default_scale`` when given
    (1.0 keeps them raw); otherwise they cannot carry nonzero values. Rows keep all their
    other columns; rows without nonzero entries get empty arrays.
    """
    other = [c for c in df.columns if c not in ("indices", "vals")]
    groups = list(groups or [])
    fitted = fit.select(*groups, "feature", "max_abs")
    # The fitted table has at most one row per feature (and group): broadcast it when that
    # bound or its measured row count is small enough; otherwise shuffle-join it, where
    # adaptive execution splits features that occur in most rows.
    if width is not None and not groups:
        n_features = width
    else:
        # Measure it; the fitted table is small next to the rows, so keep it cached for the join.
        fitted = fitted.cache()
        n_features = fitted.count()
    if n_features <= BROADCAST_FEATURES:
        fitted = F.broadcast(fitted)
        # Whole rows move instead of their cells: those then stay together until they are regrouped.
        df = df.repartition(*groups, id_col)
    z = F.arrays_zip(F.col("indices").alias("feature"), F.col("vals").alias("value"))
    exploded = df.select(*other, F.explode_outer(z).alias("_e")).select(
        *other, F.col("_e.feature").alias("feature"), F.col("_e.value").alias("value")
    )
    joined = exploded.join(fitted, [*groups, "feature"], "left")
    scale = F.when(F.col("max_abs") > 0, F.col("max_abs"))
    if default_scale is not None:
        scale = F.coalesce(scale, F.lit(float(default_scale)))
    scaled = joined.withColumn("value", F.col("value") / scale)
    entry = F.when(F.col("value").isNotNull() & (F.col("value") != 0), F.struct("feature", "value"))
    grouped = scaled.groupBy(*other).agg(F.sort_array(F.collect_list(entry)).alias("_entries"))
    return grouped.select(
        *other,
        F.transform("_entries", lambda e: e["feature"]).alias("indices"),
        F.transform("_entries", lambda e: e["value"]).alias("vals"),
    )


def standard_scale_dense(df: DataFrame, width: int, fit_rows: DataFrame) -> DataFrame:
    """Z-score a dense ``features`` array with per-position mean and population deviation of
    ``fit_rows``; a deviation of 0 is replaced by 1. Statistics come from one aggregate over
    ``width`` positions (a single row, so it is joined as a broadcast scalar subquery)."""
    stats = fit_rows.select(
        F.array(*[F.avg(F.col("features")[j]) for j in range(width)]).alias("mean"),
        F.array(*[F.stddev_pop(F.col("features")[j]) for j in range(width)]).alias("sd"),
    )
    s = stats.select(F.struct("mean", "sd").alias("s")).scalar()
    # The statistics enter as a column first: lambdas cannot hold a subquery.
    withs = df.withColumn("_stats", s)
    mean, sd = F.col("_stats.mean"), F.col("_stats.sd")
    return withs.withColumn(
        "features",
        F.transform(
            "features",
            lambda x, j: (x - F.element_at(mean, j + 1))
            / F.when(F.coalesce(F.element_at(sd, j + 1), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.element_at(sd, j + 1)),
        ),
    ).drop("_stats")


def max_abs_scale_dense(df: DataFrame, width: int, fit_rows: DataFrame | None = None) -> DataFrame:
    """Max-abs scaling of a dense ``features`` array: one aggregate of ``width`` maxima (a
    single row, read as a scalar) and an element-wise division; positions whose maximum is 0
    stay 0. No shuffle of the rows themselves."""
    src = fit_rows if fit_rows is not None else df
    maxima = src.select(F.array(*[F.max(F.abs(F.col("features")[j])) for j in range(width)]).alias("m")).scalar()
    withm = df.withColumn("_m", maxima)
    m = F.col("_m")
    return withm.withColumn(
        "features",
        F.transform(
            "features",
            lambda x, j: F.when(F.coalesce(F.element_at(m, j + 1), F.lit(0.0)) > 0, x / F.element_at(m, j + 1)).otherwise(F.lit(0.0)),
        ),
    ).drop("_m")
