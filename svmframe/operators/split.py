"""Seeded, partition-independent train/test assignment.

A row's draw is the first 8 hex digits of ``md5(seed + ':' + id)`` read as an unsigned
integer over 2^32. It depends only on the seed and the row's id, so it is the same on every
run, cluster size and partitioning, and a SQL engine can reproduce it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svmframe.functions.sparse import hash_unit

DEFAULT_SEED = 1234


def split_draw(id_text: Column, seed: int = DEFAULT_SEED) -> Column:
    """The row's uniform draw in [0, 1)."""
    return hash_unit(F.concat(F.lit(f"{seed}:"), id_text.cast("string")))


def is_train(id_text: Column, seed: int = DEFAULT_SEED, fraction: float = 0.7) -> Column:
    """True for train rows: draw below ``fraction``."""
    return split_draw(id_text, seed) < F.lit(fraction)


def random_split(df: DataFrame, id_col: str, seed: int = DEFAULT_SEED, fraction: float = 0.7) -> DataFrame:
    """Adds ``split`` = 'train' or 'test' to every row."""
    return df.withColumn("split", F.when(is_train(F.col(id_col), seed, fraction), "train").otherwise("test"))


def holdout_split(
    df: DataFrame, id_text: Column, order_cols: list[str], seed: int = DEFAULT_SEED, test_fraction: float = 0.25
) -> DataFrame:
    """Exact-size holdout: rows ordered by their md5 draw (then ``order_cols``); the first
    ``ceil(test_fraction * n)`` rows are 'test', the rest 'train'.

    The rank is computed without a single global window: rows are bucketed by the leading
    hex digits of their draw, bucket sizes are summed into offsets (a table of at most 4,096
    rows), and each row is ranked only within its bucket. Buckets are uniform in the draw, so
    their sizes stay balanced whatever the data.
    """
    hexes = F.md5(F.concat(F.lit(f"{seed}:"), id_text.cast("string")))
    draw = F.conv(F.substring(hexes, 1, 8), 16, 10).cast("bigint")
    keyed = df.withColumn("_draw", draw).withColumn("_bucket", F.floor(F.col("_draw") / F.lit(2**20)).cast("int"))
    sizes = keyed.groupBy("_bucket").agg(F.count("*").alias("_n"))
    total = sizes.agg(F.coalesce(F.sum("_n"), F.lit(0))).scalar()
    offsets = sizes.withColumn(
        "_off", F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_bucket", F.coalesce("_off", F.lit(0)).alias("_off"))
    w = Window.partitionBy("_bucket").orderBy("_draw", *order_cols)
    ranked = keyed.join(F.broadcast(offsets), "_bucket").withColumn(
        "_pos", F.col("_off") + F.row_number().over(w) - 1
    )
    n_test = F.ceil(F.lit(test_fraction) * total)
    return ranked.withColumn("split", F.when(F.col("_pos") < n_test, "test").otherwise("train")).drop(
        "_draw", "_bucket", "_off", "_pos"
    )


def exact_test_size(n: int, test_fraction: float) -> int:
    return math.ceil(test_fraction * n)
