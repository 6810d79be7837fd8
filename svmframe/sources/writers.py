"""Writers for LIBSVM, dense CSV and difference files.

All writers use Spark's writers with ``mode('overwrite')`` so a rerun replaces its output
instead of appending; text files carry no leading blank line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svmframe.functions.sparse import densify, libsvm_line


def dense_csv_line(features="features", label="label") -> F.Column:
    """The values, then the label, separated by comma and blank."""
    vals = F.transform(F.col(features), lambda x: x.cast("string"))
    return F.array_join(F.concat(vals, F.array(F.col(label).cast("string"))), ", ")


def to_dense(df: DataFrame, width: int, id_col: str) -> DataFrame:
    """``id, features, label`` with exactly ``width`` values per row."""
    return df.select(id_col, densify(width).alias("features"), F.col("label").cast("double"))


def write_dense_csv(df: DataFrame, path: str) -> None:
    df.select(dense_csv_line().alias("value")).write.mode("overwrite").text(path)


def write_libsvm(df: DataFrame, path: str) -> None:
    """One LIBSVM line per row (1-based indices, nonzero values only)."""
    df.select(libsvm_line().alias("value")).write.mode("overwrite").text(path)


def diff_line_plain(train_label="train_label", diffs="diffs") -> F.Column:
    vals = F.transform(F.col(diffs), lambda x: x.cast("string"))
    return F.concat_ws(" ", F.col(train_label).cast("string"), F.array_join(vals, " "))


def diff_line_indexed(train_label="train_label", diffs="diffs") -> F.Column:
    toks = F.transform(F.col(diffs), lambda x, i: F.concat((i + 1).cast("string"), F.lit(":"), x.cast("string")))
    return F.concat_ws(" ", F.col(train_label).cast("string"), F.array_join(toks, " "))


def write_feature_diffs(df: DataFrame, path: str, layout: str = "plain") -> None:
    """One folder per test row (``test=<path>:<line_no>``), one line per train row."""
    line = diff_line_plain() if layout == "plain" else diff_line_indexed()
    key = F.concat_ws(":", F.col("test_path"), F.col("test_line_no").cast("string"))
    out = df.select(key.alias("test"), line.alias("value"), "train_path", "train_line_no")
    (
        out.repartition("test")
        .sortWithinPartitions("test", "train_path", "train_line_no")
        .select("test", "value")
        .write.mode("overwrite")
        .partitionBy("test")
        .text(path)
    )
