"""Keeps a naive Bayes model trained on the whole feed while files land.

The model is made of counts, which are the stream's state: each new line is added once, and no
old file is read again. After every micro-batch the current model is written to a folder of its
own, so readers always find a whole one.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from svmframe.sources.feed import FEED_WIDTH
from svmframe.streaming.feed_stream import _use_rocksdb_if_unset, distinct_parsed_lines, landed_lines

#: Stands for the lines themselves among the features.
ALL_LINES = -1


def feature_counts(lines: DataFrame, width: int = FEED_WIDTH) -> DataFrame:
    """``feature, benign, malicious``: distinct valid lines of each class with the feature set, and
    all of them under ``ALL_LINES``."""
    valid = distinct_parsed_lines(lines, width).where((F.col("kind") == "data") & F.col("reason").isNull())
    bad = F.col("label") > 0
    found = valid.select(bad.alias("bad"), F.explode(F.concat(F.array(F.lit(ALL_LINES)), "indices")).alias("feature"))
    return found.groupBy("feature").agg(F.count_if(~F.col("bad")).alias("benign"), F.count_if("bad").alias("malicious"))


def with_weights(counts: DataFrame, width: int = FEED_WIDTH) -> DataFrame:
    """Adds ``weight``: how much a set feature speaks for a malicious URL, and under ``ALL_LINES``
    the log odds of the classes (NULL if one is missing)."""
    features = counts.where(F.col("feature") != ALL_LINES)
    totals = features.agg(F.struct(F.coalesce(F.sum("benign"), F.lit(0)).alias("benign"), F.coalesce(F.sum("malicious"), F.lit(0)).alias("malicious")).alias("t")).scalar()
    share = {c: F.log((F.col(c) + 1) / (F.col(f"t.{c}") + width)) for c in ("benign", "malicious")}
    prior = F.when((F.col("benign") > 0) & (F.col("malicious") > 0), F.log(F.col("malicious") / F.col("benign")))
    weight = F.when(F.col("feature") == ALL_LINES, prior).otherwise(share["malicious"] - share["benign"])
    return counts.withColumn("t", totals).select("feature", "benign", "malicious", weight.alias("weight"))


def start_feed_trainer(
    spark: SparkSession, landing_dir: str, model_dir: str, checkpoint_dir: str, *, width: int = FEED_WIDTH, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Trains on every distinct valid line in ``landing_dir``, late files and restarts included.

    Read the newest model with :func:`read_model`; older ones stay in ``model_dir``, by ``batch``.
    """
    _use_rocksdb_if_unset(spark)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Stored counts are read twice, for the totals and the weights.
        counts = batch.persist()
        with_weights(counts, width).write.mode("overwrite").parquet(os.path.join(model_dir, f"batch={batch_id}"))
        counts.unpersist()

    writer = feature_counts(landed_lines(spark, landing_dir), width).writeStream.outputMode("complete").foreachBatch(publish)
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_model(spark: SparkSession, model_dir: str) -> DataFrame:
    """The newest model: ``feature, benign, malicious, weight``."""
    models = spark.read.parquet(model_dir)
    return models.where(F.col("batch") == models.agg(F.max("batch")).scalar()).drop("batch")
