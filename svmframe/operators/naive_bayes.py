"""Naive Bayes on set features, retrained for every day on all earlier days.

What a model needs are counts, and the counts of all earlier days are running sums. So the
models of all days come from one plan: count once per day, sum up over the days, and look up
for each row the sums as they stood before its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from svmframe.functions.sparse import nonzero_entries
from svmframe.operators.feature_choice import class_counts


def forward_predictions(rows: DataFrame, width: int, id_col: str = "row_id", time_col: str = "day") -> DataFrame:
    """Predicts each row by a model of all rows with a smaller ``time_col``.

    The score of a label is the log of its share of the earlier rows plus, for each feature set in
    the row, ``ln((n + 1) / (N + width))``: ``n`` earlier rows of that label have the feature, and
    ``N`` is the sum of ``n`` over all features. The highest score wins, rounded to 9 decimals; the lowest label on
    a tie. Labels that weren't seen before don't compete.

    Returns the id column, ``time_col``, ``label``, ``train_rows`` and ``prediction`` (NULL without earlier rows).
    """
    labels = list(class_counts(rows))
    each = range(len(labels))
    table = rows.select(F.col(id_col).alias("id"), F.col(time_col).alias("at"), F.col("label").cast("double").alias("label"), nonzero_entries()[0].alias("features")).withColumn("m", F.size("features"))
    earlier = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)

    of = [F.col("label") == c for c in labels]
    daily = table.groupBy("at").agg(*(F.count_if(of[i]).alias(f"r{i}") for i in each), *(F.sum(F.when(of[i], F.col("m"))).alias(f"n{i}") for i in each))
    # One row per day, so one task can sum them up.
    totals = daily.select("at", *(F.coalesce(F.sum(f"{c}{i}").over(earlier), F.lit(0)).alias(f"{c}{i}") for c in "rn" for i in each))

    found = table.select("id", "at", "label", "m", F.explode_outer("features").alias("feature"))
    counts = found.where("feature is not null").groupBy("feature", "at").agg(*(F.count_if(of[i]).alias(f"f{i}") for i in each))
    before = counts.select("feature", "at", *(F.sum(f"f{i}").over(earlier.partitionBy("feature")).alias(f"f{i}") for i in each))
    # A feature that no earlier row of a label has adds ln(1) to its sum.
    sums = found.join(before, ["feature", "at"], "left").groupBy("id", "at", "label", "m").agg(*(F.coalesce(F.sum(F.log1p(f"f{i}")), F.lit(0.0)).alias(f"s{i}") for i in each))

    train_rows = sum((F.col(f"r{i}") for i in each), F.lit(0).cast("bigint"))
    scores = [F.when(F.col(f"r{i}") > 0, F.struct((-F.round(F.log(F.col(f"r{i}") / train_rows) + F.col(f"s{i}") - F.col("m") * F.log(F.col(f"n{i}") + width), 9)).alias("cost"), F.lit(c).alias("label"))) for i, c in enumerate(labels)]
    best = F.array_min(F.array(*scores))["label"] if labels else F.lit(None).cast("double")
    return sums.join(totals, "at").select(F.col("id").alias(id_col), F.col("at").alias(time_col), "label", train_rows.alias("train_rows"), best.alias("prediction"))


def forward_evaluate(rows: DataFrame, width: int, id_col: str = "row_id", time_col: str = "day") -> DataFrame:
    """Accuracy of each day's rows under a model of all earlier days; without earlier rows all count as wrong."""
    correct = F.count_if(F.col("prediction") == F.col("label"))
    out = forward_predictions(rows, width, id_col, time_col).groupBy(time_col, "train_rows").agg(correct.alias("correct"), F.count("*").alias("total"))
    return out.withColumn("accuracy", F.col("correct") / F.col("total"))
