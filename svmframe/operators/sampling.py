"""Row selection: class-balanced samples, label filters, feature cuts, and row positions.

Positions and ranks come from counts per range. A sample of the order columns gives boundaries
that cut the table into ranges of about ``ROWS_PER_RANGE`` rows, and which range a row lies in
depends on the row alone. Counting rows per range tells how many lie before each; what is left
is to number the rows inside a range. Rows are shuffled once, only those of ranges that
can hold a wanted row, and nothing is stored. A table of one range needs no boundaries.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from svmframe.functions.sparse import nonzero_count, truncate_entries, value_at

#: Rows that one task sorts.
ROWS_PER_RANGE = 1_000_000
#: Rows of the sample for each boundary taken from it.
SAMPLES_PER_RANGE = 20


def with_ranges(df: DataFrame, order_cols: list[str], group_cols: list[str] | None = None, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Adds ``_range``, the number of the row's range in ``order_cols`` order, and ``_before``, the
    rows in earlier ranges (of the same group, with ``group_cols``)."""
    group_cols = list(group_cols or [])
    n = df.count()
    ranges = math.ceil(n / rows_per_range)
    if ranges <= 1:
        return df.withColumn("_range", F.lit(0)).withColumn("_before", F.lit(0).cast("bigint"))
    sample = df.select(*order_cols).sample(min(1.0, SAMPLES_PER_RANGE * ranges / n), 7).orderBy(*order_cols).collect()
    bounds = sample[SAMPLES_PER_RANGE::SAMPLES_PER_RANGE]
    key = T.StructType([T.StructField(f"k{i}", df.schema[c].dataType) for i, c in enumerate(order_cols)])
    table = df.sparkSession.createDataFrame([([tuple(b) for b in bounds],)], T.StructType([T.StructField("bounds", T.ArrayType(key))]))
    # The boundaries enter as a column first: lambdas cannot hold a subquery.
    held = df.withColumn("_bounds", table.scalar()).withColumn("_key", F.struct(*(F.col(c).alias(f"k{i}") for i, c in enumerate(order_cols))))

    def halve(state, _):
        middle = F.floor((state["low"] + state["high"]) / 2).cast("int")
        after = F.get("_bounds", middle) <= F.col("_key")
        open_ = state["low"] < state["high"]
        return F.struct(F.when(open_ & after, middle + 1).otherwise(state["low"]).alias("low"), F.when(open_ & ~after, middle).otherwise(state["high"]).alias("high"))

    start = F.struct(F.lit(0).alias("low"), F.lit(len(bounds)).alias("high"))
    found = F.aggregate(F.sequence(F.lit(0), F.lit(len(bounds).bit_length())), start, halve, lambda state: state["low"])
    ranged = held.withColumn("_range", found).drop("_bounds", "_key")
    before = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy(*group_cols, "_range").agg(F.count("*").alias("_n"))
    # A missing label is a label of its own.
    renamed = {c: f"_of{i}" for i, c in enumerate([*group_cols, "_range"])}
    sums = sizes.select(*(F.col(c).alias(new) for c, new in renamed.items()), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    same = [F.col(c).eqNullSafe(F.col(new)) for c, new in renamed.items()]
    return ranged.join(sums, same).select(*df.columns, "_range", "_before")


def balanced_sample(
    df: DataFrame, n: int, order_cols: list[str], label_col: str = "label", rank_col: str | None = None, rows_per_range: int = ROWS_PER_RANGE
) -> DataFrame:
    """The first ``n`` rows of each label in ``order_cols`` order; short classes keep all rows.

    Only ranges that begin before a label's ``n``-th row are sorted. ``rank_col`` keeps each row's
    1-based rank within its class.
    """
    keep = rank_col or "_rn"
    near = with_ranges(df, [label_col, *order_cols], [label_col], rows_per_range).where(F.col("_before") < n)
    place = F.row_number().over(Window.partitionBy(label_col, "_range").orderBy(*order_cols))
    # The first condition lets Spark drop rows before the shuffle.
    out = near.withColumn("_place", place).where(F.col("_place") <= n).withColumn(keep, (F.col("_before") + F.col("_place")).cast("int"))
    out = out.where(F.col(keep) <= n).drop("_range", "_before", "_place")
    return out if rank_col else out.drop(keep)


def filter_by_label(df: DataFrame, labels, label_col: str = "label") -> DataFrame:
    """Rows whose label equals one of ``labels`` (compared as doubles)."""
    wanted = [float(x) for x in labels]
    return df.where(F.col(label_col).cast("double").isin(wanted))


def truncate_features(df: DataFrame, limit: int) -> DataFrame:
    """Keep entries whose 0-based index is below ``limit``; ``size = least(size, limit)``."""
    ki, kv = truncate_entries(limit)
    return df.withColumn("indices", ki).withColumn("vals", kv).withColumn("size", F.least(F.col("size"), F.lit(limit)))


def feature_column(df: DataFrame, id_col: str, feature: int) -> DataFrame:
    """``id, value``: the value at a 0-based feature, 0.0 when absent."""
    return df.select(id_col, value_at(feature).alias("value"))


def rows_with_zero_feature(df: DataFrame, id_col: str, feature: int) -> DataFrame:
    """Rows whose value at ``feature`` is 0 (absent or stored as 0)."""
    return df.where(value_at(feature) == 0).select(id_col, "label")


def first_rows(df: DataFrame, n: int, id_col: str) -> DataFrame:
    """The ``n`` rows with the smallest id (a top-k, no full sort) with their nonzero counts."""
    return df.orderBy(id_col).limit(n).select(id_col, "label", nonzero_count("vals").alias("nonzeros"))


def with_row_index(df: DataFrame, order_cols: list[str], index_col: str = "row_index", rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Adds a gapless 0-based position in ``order_cols`` order (the order must be total)."""
    ranged = with_ranges(df, order_cols, rows_per_range=rows_per_range)
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols))
    return ranged.withColumn(index_col, (F.col("_before") + place - 1).cast("bigint")).drop("_range", "_before")


def rows_at(df: DataFrame, positions, order_cols: list[str], pos_col: str = "pos", rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Rows at the given 0-based positions of ``order_cols`` order; missing positions give none.

    Only ranges that can hold a wanted position are sorted.
    """
    wanted = sorted({int(p) for p in positions})
    ranged = with_ranges(df, order_cols, rows_per_range=rows_per_range)
    last = ranged.groupBy("_range").agg(F.min("_before").alias("_first"), F.count("*").alias("_n"))
    inside = F.exists(F.array(*map(F.lit, wanted)).cast("array<bigint>"), lambda p: (p >= F.col("_first")) & (p < F.col("_first") + F.col("_n")))
    near = ranged.join(last.where(inside).select("_range"), "_range", "left_semi")
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order_cols))
    out = near.withColumn(pos_col, (F.col("_before") + place - 1).cast("bigint")).where(F.col(pos_col).isin(wanted))
    return out.drop("_range", "_before")
