"""Profiles of sparse tables: zeros per row and column, shapes, feature kinds and value
ranges, duplicate vectors and approximate density statistics.

Column profiles aggregate the cell view of nonzero values (one partial aggregate per task,
so features used by every row do not skew the shuffle) and join the counts to a generated
range of feature numbers; nothing is densified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svmframe.functions.sparse import nonzero_count, nonzero_entries
from svmframe.operators.scaling import cells
from svmframe.operators.split import is_train


def zeros_per_row(df: DataFrame, id_col: str) -> DataFrame:
    """``id, zeros`` = size minus the number of nonzero stored values."""
    return df.select(id_col, (F.col("size") - nonzero_count("vals")).cast("bigint").alias("zeros"))


def zeros_total(df: DataFrame) -> DataFrame:
    """``rows, zeros`` over the whole table (64-bit)."""
    return df.agg(
        F.count("*").cast("bigint").alias("rows"),
        F.coalesce(F.sum((F.col("size") - nonzero_count("vals")).cast("bigint")), F.lit(0)).cast("bigint").alias("zeros"),
    )


def nonzero_rows_per_feature(df: DataFrame) -> DataFrame:
    """``feature, used``: rows whose value at the feature is not 0."""
    return cells(df).where(F.col("value") != 0).groupBy("feature").agg(F.count("*").alias("used"))


def _width_and_rows(df: DataFrame) -> tuple[int, int]:
    r = df.agg(F.coalesce(F.max("size"), F.lit(0)).alias("w"), F.count("*").alias("n")).first()
    return int(r["w"]), int(r["n"])


def zeros_per_column(df: DataFrame, step: int = 1, base: int = 0) -> DataFrame:
    """``feature, zeros`` for features ``0, step, 2*step, ...`` below the largest size.

    ``base`` shifts the reported feature number (1 gives 1-based numbers).
    """
    spark = df.sparkSession
    width, n = _width_and_rows(df)
    features = spark.range(0, width, step).select(F.col("id").cast("int").alias("feature"))
    used = nonzero_rows_per_feature(df)
    if step > 1:
        used = used.where(F.pmod(F.col("feature"), F.lit(step)) == 0)
    return features.join(used, "feature", "left").select(
        (F.col("feature") + base).cast("int").alias("feature"),
        (F.lit(n) - F.coalesce(F.col("used"), F.lit(0))).cast("bigint").alias("zeros"),
    )


def table_shape(df: DataFrame, id_col: str, seed: int = 1234, fraction: float = 0.7) -> DataFrame:
    """Rows and largest size of the table and of each side of the seeded split (one pass)."""
    train = is_train(F.col(id_col), seed, fraction)
    agg = df.agg(
        F.count("*").alias("all_rows"),
        F.max("size").alias("all_width"),
        F.count_if(train).alias("train_rows"),
        F.max(F.when(train, F.col("size"))).alias("train_width"),
        F.count_if(~train).alias("test_rows"),
        F.max(F.when(~train, F.col("size"))).alias("test_width"),
    )
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(s).alias("split"), F.col(f"{s}_rows").cast("bigint").alias("rows"), F.col(f"{s}_width").cast("int").alias("width"))
                    for s in ("all", "train", "test")
                ]
            )
        )
    )


def tag_feature_kinds(df: DataFrame, kinds: DataFrame) -> DataFrame:
    """Every 1-based feature up to the largest size: ``feature, kind, zeros``.

    ``kinds`` lists the 1-based real-valued features; every other feature is binary.
    """
    col_zeros = zeros_per_column(df, base=1)
    listed = kinds.select(F.col("feature").cast("int").alias("feature")).distinct().withColumn("_real", F.lit(True))
    return col_zeros.join(listed, "feature", "left").select(
        "feature", F.when(F.col("_real"), "real").otherwise("binary").alias("kind"), "zeros"
    )


def feature_value_profile(df: DataFrame, kinds: DataFrame) -> DataFrame:
    """Range and spread of the nonzero values of each listed (1-based) real-valued feature."""
    listed = kinds.select(F.col("feature").cast("int").alias("feature")).distinct()
    vals = (
        cells(df)
        .where(F.col("value") != 0)
        .select((F.col("feature") + 1).alias("feature"), "value")
        .join(listed, "feature", "left_semi")
    )
    stats = vals.groupBy("feature").agg(
        F.count("*").alias("nonzero_rows"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.count_if(F.col("value") > 1).alias("above_one"),
        F.count_if(F.col("value") < 0).alias("negative"),
    )
    zero = F.lit(0).cast("bigint")
    return listed.join(stats, "feature", "left").select(
        "feature",
        F.coalesce("nonzero_rows", zero).alias("nonzero_rows"),
        F.col("min_value").cast("double"),
        F.col("max_value").cast("double"),
        F.col("mean_value").cast("double"),
        F.coalesce("above_one", zero).alias("above_one"),
        F.coalesce("negative", zero).alias("negative"),
    )


def duplicate_vectors(df: DataFrame, id_col: str) -> DataFrame:
    """Groups of two or more rows with identical vectors (stored zeros ignored).

    Grouping is on the exact vector; map-side partial aggregation collapses a large group of
    copies within each task before the shuffle, so a hot vector does not skew it.
    """
    ki, kv = nonzero_entries("indices", "vals")
    keyed = df.select(id_col, "label", "size", ki.alias("_i"), kv.alias("_v"))
    return (
        keyed.groupBy("size", "_i", "_v")
        .agg(
            F.min(id_col).alias("first_row_id"),
            F.count("*").alias("copies"),
            F.count_distinct("label").alias("labels"),
        )
        .where(F.col("copies") >= 2)
        .select("first_row_id", F.col("copies").cast("bigint"), F.col("labels").cast("bigint"), F.size("_i").alias("nonzeros"))
    )


def approx_used_features(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: exact rows and an HyperLogLog++ estimate of distinct features holding a nonzero
    value (relative standard deviation ``rsd``)."""
    rows = df.groupBy("day").agg(F.count("*").alias("rows"))
    used = (
        cells(df, "day").where(F.col("value") != 0).groupBy("day").agg(F.approx_count_distinct("feature", rsd).alias("used"))
    )
    return rows.join(used, "day", "left").select(
        F.col("day").cast("int"), F.col("rows").cast("bigint"), F.coalesce("used", F.lit(0)).cast("double").alias("used_features")
    )


def approx_density_quantiles(df: DataFrame, probabilities=(0.5, 0.9, 0.99, 1.0), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of nonzeros per row (rank error about 1/accuracy of the rows);
    probability 1.0 reports the exact maximum."""
    d = nonzero_count("vals")
    inner = [p for p in probabilities if p < 1.0]
    agg = df.agg(
        F.percentile_approx(d, inner, accuracy).alias("q") if inner else F.array().alias("q"),
        F.max(d).alias("mx"),
    )
    parts = [F.struct(F.lit(float(p)).alias("p"), F.element_at("q", i + 1).cast("bigint").alias("nonzeros")) for i, p in enumerate(inner)]
    if any(p >= 1.0 for p in probabilities):
        parts.append(F.struct(F.lit(1.0).alias("p"), F.col("mx").cast("bigint").alias("nonzeros")))
    return agg.select(F.inline(F.array(*parts)))


def feature_drift_by_day(df: DataFrame, kinds: DataFrame) -> DataFrame:
    """Per listed (1-based) real-valued feature and day: rows with a nonzero value there, and
    their mean and largest value, to spot days whose scale differs from the rest."""
    listed = kinds.select(F.col("feature").cast("int").alias("feature")).distinct()
    vals = (
        cells(df, "day")
        .where(F.col("value") != 0)
        .select("day", (F.col("feature") + 1).alias("feature"), "value")
        .join(listed, "feature", "left_semi")
    )
    return vals.groupBy("feature", "day").agg(
        F.count("*").cast("bigint").alias("nonzero_rows"),
        F.avg("value").cast("double").alias("mean_value"),
        F.max("value").cast("double").alias("max_value"),
    )
