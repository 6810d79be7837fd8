"""Batch jobs that write their results: the feed ingest with its quarantine, the LIBSVM
study file, dense and LIBSVM exports, difference files and the dense study's reports.

Every writer uses ``mode("overwrite")``: a rerun replaces its output instead of appending.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svmframe.functions.sparse import nonzero_entries
from svmframe.operators.compaction import equal_features
from svmframe.operators.feature_choice import best_features, keep_features
from svmframe.operators.sampling import balanced_sample, truncate_features
from svmframe.plans import dense_study as D
from svmframe.session import scratch_path
from svmframe.sources import feed as FD
from svmframe.sources import text_tables as TT
from svmframe.sources.writers import to_dense, write_dense_csv, write_feature_diffs, write_libsvm


def run_feed_ingest(spark: SparkSession, lines_path: str, table_dir: str, quarantine_dir: str) -> None:
    """Parse stored feed lines once; write valid rows partitioned by day and malformed lines
    (path, line_no, text, reason) to the quarantine."""
    lines = FD.read_feed_lines(spark, lines_path)
    parsed = FD.parse_feed_lines(FD.distinct_feed_lines(lines)).persist()
    valid = parsed.where((F.col("kind") == "data") & F.col("reason").isNull())
    valid.select("path", "line_no", "day", "label", "size", "indices", "vals").write.mode("overwrite").partitionBy(
        "day"
    ).parquet(table_dir)
    parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason").write.mode("overwrite").parquet(
        quarantine_dir
    )
    parsed.unpersist()


def recode_labels(df: DataFrame) -> DataFrame:
    """-1 becomes 0.0; other labels keep their value."""
    return df.withColumn("label", F.when(F.col("label") == -1, F.lit(0.0)).otherwise(F.col("label")))


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def valid_line_keys(lines: DataFrame) -> DataFrame:
    """``path, line_no, label`` of every distinct valid feed line.

    Finding positions and ranks reads its rows several times; stored, the lines are parsed once.
    """
    return _stored(FD.ingest_feed_lines(lines).select("path", "line_no", "label"), "valid-lines")


def knn_study_sample(lines: DataFrame, limit: int = 1615981, n: int = 10) -> DataFrame:
    """Valid feed rows with recoded labels, features cut at a 1-based ``limit``, and the
    first ``n`` rows of each label in feed order (path, then line number)."""
    first = balanced_sample(recode_labels(valid_line_keys(lines)), n, ["path", "line_no"])
    # Stored, so that its size is known and a short list doesn't move the lines.
    chosen = _stored(first.select("path", "line_no"), "chosen-lines")
    rows = recode_labels(FD.ingest_feed_lines(lines.join(chosen, ["path", "line_no"], "left_semi")))
    return truncate_features(rows, limit).select("path", "line_no", "label", "size", "indices", "vals")


def write_knn_study_sample(spark: SparkSession, lines_path: str, out_dir: str, limit: int = 1615981, n: int = 10) -> None:
    """Write the study sample as LIBSVM text (1-based indices, no leading blank line)."""
    sample = knn_study_sample(FD.read_feed_lines(spark, lines_path), limit, n)
    write_libsvm(sample.orderBy("path", "line_no"), out_dir)


def export_dense(rows: DataFrame, out_dir: str, width: int = 76, id_col: str = "row_id") -> None:
    """Full-width dense CSV, the label last."""
    write_dense_csv(to_dense(rows, width, id_col), out_dir)


def write_best_features(rows: DataFrame, out_dir: str, m: int = 100, id_col: str = "row_id") -> DataFrame:
    """Cut ``rows`` to the ``m`` features that tell most about the label, for training.

    ``out_dir`` gets ``features`` (old index, new index, score), ``table`` (the reduced rows,
    which are returned) and ``libsvm`` (the same rows as text).
    """
    spark = rows.sparkSession
    features, table = os.path.join(out_dir, "features"), os.path.join(out_dir, "table")
    best_features(rows, m).write.mode("overwrite").parquet(features)
    keep_features(rows, spark.read.parquet(features).select("feature", "new"), id_col).write.mode("overwrite").parquet(table)
    reduced = spark.read.parquet(table)
    write_libsvm(reduced, os.path.join(out_dir, "libsvm"))
    return reduced


def write_compact_rows(rows: DataFrame, out_dir: str, id_col: str = "row_id") -> DataFrame:
    """Scale ``rows`` and merge features that are equal in every row; distances stay the same.

    ``out_dir`` gets ``features`` (old feature, new feature), ``table`` (the compact rows, which
    are returned) and ``libsvm`` (the same rows as text).
    """
    spark = rows.sparkSession
    features, table = os.path.join(out_dir, "features"), os.path.join(out_dir, "table")
    equal_features(rows, id_col).write.mode("overwrite").parquet(features)
    leads = spark.read.parquet(features).where("feature = lead").select("feature", "new", "divisor")
    keep_features(rows, leads, id_col).write.mode("overwrite").parquet(table)
    compact = spark.read.parquet(table)
    write_libsvm(compact, os.path.join(out_dir, "libsvm"))
    return compact


def merge_observations(history: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per distinct vector of two tables of ``day, label, indices, vals``.

    Absent and stored 0 are the same. Returns ``indices, vals`` (nonzero values only), ``label``
    (most frequent, the lowest on a tie), ``observations``, ``labels`` (different ones),
    ``first_day`` and ``last_day``.
    """
    indices, vals = nonzero_entries()
    columns = [F.col("day").cast("int").alias("day"), F.col("label").cast("double").alias("label"), indices.alias("indices"), vals.cast("array<double>").alias("vals")]
    return (
        history.select(*columns).unionByName(feed.select(*columns)).groupBy("indices", "vals")
        .agg(
            F.mode("label", deterministic=True).alias("label"), F.count("*").alias("observations"), F.size(F.collect_set("label")).cast("bigint").alias("labels"),
            F.min("day").alias("first_day"), F.max("day").alias("last_day"),
        )
    )


def write_merged_history(history: DataFrame, lines: DataFrame, out_dir: str) -> DataFrame:
    """Merge the labelled history and the feed's valid lines into one training table without copies.

    ``out_dir`` gets ``table``, which is returned, and ``quarantine`` (malformed lines).
    """
    parsed = FD.parse_feed_lines(FD.distinct_feed_lines(lines)).where(F.col("kind") == "data")
    bad = F.col("reason").isNotNull()
    # Stored, so that both outputs come from one parse; a valid line's text isn't needed any more.
    parsed = _stored(parsed.select("path", "line_no", F.when(bad, F.col("line")).alias("line"), "reason", "day", "label", "indices", "vals"), "parsed-lines")
    parsed.where(bad).select("path", "line_no", "line", "reason").write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    table = os.path.join(out_dir, "table")
    merge_observations(history, recode_labels(parsed.where(~bad))).write.mode("overwrite").parquet(table)
    return history.sparkSession.read.parquet(table)


def export_feature_diffs(dense_lines: DataFrame, out_dir: str, layout: str = "plain") -> None:
    """One difference file per dense test row, one line per train row."""
    write_feature_diffs(D.feature_diffs(TT.read_dense_csv(dense_lines)), out_dir, layout)


def run_dense_study(dense_lines: DataFrame, out_dir: str, k: int = 3) -> None:
    """Quarantine malformed dense lines, then write the study's accuracy, confusion matrix and
    per-class report."""
    TT.dense_csv_errors(dense_lines).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    reports = D.dense_holdout_report(TT.read_dense_csv(dense_lines), k)
    for name, df in reports.items():
        df.write.mode("overwrite").parquet(os.path.join(out_dir, name))


__all__ = [
    "export_dense",
    "export_feature_diffs",
    "knn_study_sample",
    "recode_labels",
    "run_dense_study",
    "run_feed_ingest",
    "valid_line_keys",
    "merge_observations",
    "write_best_features",
    "write_compact_rows",
    "write_merged_history",
    "write_knn_study_sample",
]
