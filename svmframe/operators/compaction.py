"""Merging features that are equal in every row, without changing any distance.

``m`` features with equal columns add ``m * d * d`` to a squared distance, as one feature does
whose values are ``sqrt(m)`` times as large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svmframe.operators.feature_choice import set_cells
from svmframe.operators.sampling import with_row_index
from svmframe.operators.scaling import max_abs_fit


def equal_features(rows: DataFrame, id_col: str) -> DataFrame:
    """Which features have the same max-abs scaled values, to 9 decimals, in every row.

    Features are compared by two 64-bit sums over their set cells, so no column is ever gathered.
    Features without a value other than 0 are left out.

    Returns ``feature, lead`` (lowest feature of its group), ``members`` (features in the group),
    ``new`` (number of the group, in order of ``lead``) and ``divisor`` (turns a stored value of
    ``lead`` into the group's value).
    """
    fit = max_abs_fit(rows).where("max_abs > 0")
    scaled = set_cells(rows, id_col).join(fit, "feature").withColumn("value", F.round(F.col("value") / F.col("max_abs"), 9))
    # Cells that round to 0 are like absent ones.
    marks = [F.sum(F.when(F.col("value") != 0, F.xxhash64(F.lit(seed), F.col(id_col), "value")).cast("decimal(38,0)")) for seed in (1, 2)]
    columns = scaled.groupBy("feature").agg(F.first("max_abs").alias("max_abs"), *(F.coalesce(m, F.lit(0).cast("decimal(38,0)")).alias(f"mark{i}") for i, m in enumerate(marks)))
    groups = columns.groupBy("mark0", "mark1").agg(F.min(F.struct("feature", "max_abs")).alias("first"), F.count("*").alias("members"))
    leads = groups.select("mark0", "mark1", F.col("first.feature").alias("lead"), "members", (F.col("first.max_abs") / F.sqrt("members")).alias("divisor"))
    return columns.join(with_row_index(leads, ["lead"], "new"), ["mark0", "mark1"]).select("feature", "lead", "members", "new", "divisor")
