"""LIBSVM text files read straight from storage.

``read_text_lines`` turns text files into ``(path, line_no, line)`` rows, the form every
parser here takes. Text files carry no line numbers, so each line gets its position within
its file from a distributed numbering: lines are ordered by (file, split start, position
within the split) and numbered with ``with_row_index``; a file's first line is subtracted
per file. No file is ever read by a single task, however large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svmframe.operators.sampling import with_row_index
from svmframe.sources import feed as FD


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``path, line_no (1-based within the file), line`` for every line of the files."""
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    numbered = with_row_index(raw, ["path", "_block", "_seq"], "_pos")
    first = numbered.groupBy("path").agg(F.min("_pos").alias("_first"))
    return numbered.join(first, "path").select(
        "path", (F.col("_pos") - F.col("_first") + 1).alias("line_no"), "line"
    )


def read_libsvm_files(spark: SparkSession, path: str, width: int = FD.FEED_WIDTH) -> DataFrame:
    """Valid LIBSVM rows of text files: ``path, line_no, label, size, indices, vals``."""
    lines = read_text_lines(spark, path).withColumn("landed_at", F.current_timestamp())
    parsed = FD.parse_feed_lines(lines, width)
    return parsed.where((F.col("kind") == "data") & F.col("reason").isNull()).select(
        "path", "line_no", "label", "size", "indices", "vals"
    )


def read_libsvm_mllib(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """Spark's own LIBSVM reader, turned into the sparse form (``label, size, indices, vals``).

    Give ``num_features`` to fix the width; otherwise Spark infers it from the largest index.
    """
    reader = spark.read.format("libsvm")
    if num_features is not None:
        reader = reader.option("numFeatures", str(num_features))
    v = F.unwrap_udt(F.col("features"))
    df = reader.load(path).select(F.col("label").cast("double"), v.alias("v"))
    dense = F.col("v.type") == 1
    dense_idx = F.filter(F.sequence(F.lit(0), F.greatest(F.size("v.values") - 1, F.lit(0))), lambda j: F.element_at(F.col("v.values"), j + 1) != 0)
    return df.select(
        "label",
        F.when(dense, F.size("v.values")).otherwise(F.col("v.size")).alias("size"),
        F.when(dense, dense_idx).otherwise(F.col("v.indices")).alias("indices"),
        F.when(dense, F.filter("v.values", lambda x: x != 0)).otherwise(F.col("v.values")).alias("vals"),
    )
