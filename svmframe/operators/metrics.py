"""Classification metrics per model run, all derived from one aggregate of the predictions.

``pair_counts`` groups predictions by ``(run, label, prediction)`` once (partial aggregation
keeps the shuffle to a few rows per task); every metric below is computed from that small
table, so the predictions are read once however many metrics are reported. NULL predictions
count in the support of their label and never as hits. A precision, recall or F1 whose
divisor is 0 is 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_counts(preds: DataFrame, group: str = "run") -> DataFrame:
    """``group, label, prediction, n`` with labels and predictions compared as doubles."""
    return preds.groupBy(
        F.col(group), F.col("label").cast("double").alias("label"), F.col("prediction").cast("double").alias("prediction")
    ).agg(F.count("*").alias("n"))


def class_stats(pairs: DataFrame, group: str = "run") -> DataFrame:
    """Per run and class: support, predicted, hits, precision, recall, f1.

    The classes of a run are its distinct labels and non-NULL predictions. Each pair counts
    once for its label and once for its prediction, so one aggregate gives all three counts.
    """
    zero = F.lit(0).cast("bigint")
    hit = F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(zero)
    as_label = F.struct(F.col("label").alias("class"), F.col("n").alias("support"), zero.alias("predicted"), hit.alias("hits"))
    as_prediction = F.struct(F.col("prediction").alias("class"), zero.alias("support"), F.col("n").alias("predicted"), zero.alias("hits"))
    parts = F.when(F.col("prediction").isNull(), F.array(as_label)).otherwise(F.array(as_label, as_prediction))
    s = pairs.select(group, F.inline(parts)).groupBy(group, "class").agg(*(F.sum(c).alias(c) for c in ("support", "predicted", "hits")))
    p = F.coalesce(F.try_divide(F.col("hits"), F.col("predicted")), F.lit(0.0))
    r = F.coalesce(F.try_divide(F.col("hits"), F.col("support")), F.lit(0.0))
    s = s.withColumn("precision", p.cast("double")).withColumn("recall", r.cast("double"))
    f1 = F.coalesce(
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
    )
    return s.withColumn("f1", f1.cast("double"))


def run_totals(pairs: DataFrame, group: str = "run") -> DataFrame:
    """Per run: rows and correct predictions."""
    return pairs.groupBy(group).agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n"))), F.lit(0)).cast("bigint").alias("correct"),
    )


def _summaries(stats: DataFrame, group: str) -> DataFrame:
    """Per run: rows, correct predictions, plain means (``mp, mr, mf``) and support-weighted sums
    (``wp, wr, wf``) of precision, recall and F1, with the run's classes kept as ``classes``."""
    measures = {"p": "precision", "r": "recall", "f": "f1"}
    return stats.groupBy(group).agg(
        F.sum("support").alias("rows"),
        F.sum("hits").alias("correct"),
        *(F.avg(c).alias(f"m{k}") for k, c in measures.items()),
        *(F.sum(F.col(c) * F.col("support")).alias(f"w{k}") for k, c in measures.items()),
        F.collect_list(F.struct("class", *measures.values(), "support")).alias("classes"),
    )


def accuracy(preds: DataFrame, group: str = "run") -> DataFrame:
    """``group, correct, total, accuracy`` per run."""
    t = run_totals(pair_counts(preds, group), group)
    return t.select(
        group, "correct", F.col("rows").alias("total"), F.try_divide(F.col("correct"), F.col("rows")).cast("double").alias("accuracy")
    )


def confusion_matrix(preds: DataFrame, group: str = "run") -> DataFrame:
    """Every ordered pair of a run's classes with its count, empty cells included."""
    counted = F.when(F.col("prediction").isNotNull(), F.struct("label", "prediction", "n"))
    runs = pair_counts(preds, group).groupBy(group).agg(
        F.array_union(F.collect_set("label"), F.collect_set("prediction")).alias("classes"),
        F.collect_list(counted).alias("cells"),
    )
    # A zero for every pair of classes, to which the counted cells are added.
    zeros = F.flatten(F.transform("classes", lambda a: F.transform(
        "classes", lambda b: F.struct(a.alias("label"), b.alias("prediction"), F.lit(0).cast("bigint").alias("n"))
    )))
    cells = runs.select(group, F.inline(F.concat(zeros, "cells")))
    return cells.groupBy(group, "label", "prediction").agg(F.sum("n").alias("n"))


def weighted_means(preds: DataFrame, group: str = "run") -> DataFrame:
    """Per run: rows, accuracy and support-weighted precision, recall and F1."""
    means = _summaries(class_stats(pair_counts(preds, group), group), group)
    shares = {"accuracy": "correct", "weighted_precision": "wp", "weighted_recall": "wr", "weighted_f1": "wf"}
    return means.select(
        group, "rows", *(F.try_divide(F.col(c), F.col("rows")).cast("double").alias(name) for name, c in shares.items())
    )


def classification_report(preds: DataFrame, group: str = "run") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus 'accuracy', 'macro avg' and
    'weighted avg' summary rows (class NULL, support = rows of the run)."""
    means = _summaries(class_stats(pair_counts(preds, group), group), group)
    null = F.lit(None).cast("double")

    def line(entry: str, class_, precision, recall, f1, support):
        values = {"class": class_, "precision": precision, "recall": recall, "f1": f1}
        return F.struct(F.lit(entry).alias("entry"), *(v.cast("double").alias(k) for k, v in values.items()), support.cast("bigint").alias("support"))

    def share(column: str):
        return F.try_divide(F.col(column), F.col("rows"))

    rows = F.col("rows")
    classes = F.transform("classes", lambda c: line("class", c["class"], c["precision"], c["recall"], c["f1"], c["support"]))
    summary = F.array(
        line("accuracy", null, null, null, share("correct"), rows),
        line("macro avg", null, F.col("mp"), F.col("mr"), F.col("mf"), rows),
        line("weighted avg", null, share("wp"), share("wr"), share("wf"), rows),
    )
    return means.select(group, F.inline(F.concat(classes, summary)))
