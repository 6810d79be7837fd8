"""Choosing features by what they tell about the label, and cutting rows down to a choice.

A feature is set in a row when its stored value there is not 0. Everything is counted from set
features alone; what is known about the rows without a feature follows from the row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svmframe.operators.scaling import cells

#: Labels are classes: each gets columns of its own, so there may only be so many.
MOST_CLASSES = 1000


def class_counts(rows: DataFrame) -> dict[float, int]:
    """Rows of each label, in ascending order of label."""
    found = rows.groupBy(F.col("label").cast("double").alias("label")).count().orderBy("label").limit(MOST_CLASSES + 1).collect()
    if len(found) > MOST_CLASSES:
        raise ValueError(f"more than {MOST_CLASSES} different labels")
    return {r["label"]: r["count"] for r in found}


def set_cells(rows: DataFrame, *keep: str) -> DataFrame:
    """One row per set feature: ``(*keep, feature, value)``."""
    return cells(rows, *keep).where("value != 0")


def mutual_information(rows: DataFrame) -> DataFrame:
    """``feature, score`` for each feature set in some row: the mutual information, in bits,
    between the label and whether the feature is set."""
    classes = class_counts(rows)
    n = float(sum(classes.values()))

    def part(both: Column, label: float, state: Column) -> Column:
        """The share of rows in ``both`` times how much likelier they are than by chance."""
        return F.when(both > 0, both / n * F.log2(both * n / (F.lit(label) * state))).otherwise(0.0)

    counts = set_cells(rows, "label").groupBy("feature").agg(F.count("*").cast("double").alias("n"), *(F.count_if(F.col("label") == c).cast("double").alias(f"n{i}") for i, c in enumerate(classes)))
    score = sum((part(F.col(f"n{i}"), t, F.col("n")) + part(t - F.col(f"n{i}"), t, n - F.col("n")) for i, t in enumerate(map(float, classes.values()))), F.lit(0.0))
    return counts.select("feature", score.alias("score"))


def best_features(rows: DataFrame, m: int = 100) -> DataFrame:
    """The ``m`` features with the highest mutual information: ``feature, new, score``.

    Scores count to 9 decimals; among equals, lower indices come first. ``new`` numbers the kept
    features from 0 in order of their index.
    """
    kept = mutual_information(rows).orderBy(F.round("score", 9).desc(), "feature").limit(m)
    # At most m rows are numbered.
    return kept.select("feature", (F.row_number().over(Window.orderBy("feature")) - 1).alias("new"), "score")


def keep_features(rows: DataFrame, kept: DataFrame, id_col: str) -> DataFrame:
    """``rows`` cut down to the features in ``kept`` (``feature, new`` and, if values are to be
    divided, ``divisor``): the id column, ``label, size, indices, vals``.

    ``size`` is the number of kept features; rows without any of them stay, with empty arrays.
    Only cells that are kept are shuffled.
    """
    value = F.col("value") / F.col("divisor") if "divisor" in kept.columns else F.col("value")
    found = set_cells(rows, id_col).join(kept, "feature").select(id_col, F.struct(F.col("new").cast("int").alias("i"), value.alias("v")).alias("entry"))
    entries = found.groupBy(id_col).agg(F.array_sort(F.collect_list("entry")).alias("entries"))
    width = kept.agg(F.count("*").cast("int")).scalar()
    none = F.expr("cast(array() as array<struct<i:int,v:double>>)")
    out = rows.select(id_col, F.col("label").cast("double").alias("label")).join(entries, id_col, "left").withColumn("entries", F.coalesce("entries", none))
    return out.select(id_col, "label", width.alias("size"), F.col("entries.i").alias("indices"), F.col("entries.v").alias("vals"))
