"""A decision tree over sparse rows, grown level by level, that can be read as rules.

Each level is one pass over the rows of its nodes. Set features are counted per node, value and
label before anything is sorted; the rows without a feature follow from the node's own counts.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svmframe.functions.sparse import value_at
from svmframe.operators.feature_choice import class_counts, set_cells

TEST_SCHEMA = "node bigint, feature int, threshold double"
RULE_SCHEMA = TEST_SCHEMA + ", rows bigint, prediction double, correct bigint"


def _impurity(counts: list[Column]) -> Column:
    """The chance that two rows drawn from these classes have different labels."""
    n = reduce(add, counts)
    return 1 - reduce(add, ((c / n) * (c / n) for c in counts))


def best_tests(placed: DataFrame, classes: list[float]) -> DataFrame:
    """The test that lowers the impurity of each node most: ``node, feature, threshold``.

    ``placed`` has ``node, label, indices, vals``. Nodes that no test improves are left out.
    Gains count to 9 decimals; among equals, the lowest feature and then the lowest threshold win.
    """
    names = [f"n{i}" for i in range(len(classes))]
    count = [F.count_if(F.col("label") == c) for c in classes]
    totals = F.broadcast(placed.groupBy("node").agg(*(c.alias(f"all_{n}") for c, n in zip(count, names, strict=True))))
    present = set_cells(placed, "node", "label").groupBy("node", "feature", F.col("value").cast("double").alias("value")).agg(*(c.alias(n) for c, n in zip(count, names, strict=True)))
    absent = present.groupBy("node", "feature").agg(*(F.sum(n).alias(n) for n in names)).join(totals, "node")
    absent = absent.select("node", "feature", F.lit(0.0).alias("value"), *((F.col(f"all_{n}") - F.col(n)).alias(n) for n in names)).where(reduce(add, map(F.col, names)) > 0)

    up_to = Window.partitionBy("node", "feature").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    split = present.unionByName(absent).select("node", "feature", "value", *(F.sum(n).over(up_to).alias(n) for n in names)).join(totals, "node")
    whole, low = [F.col(f"all_{n}") for n in names], [F.col(n) for n in names]
    high = [a - b for a, b in zip(whole, low, strict=True)]
    share = reduce(add, low) / reduce(add, whole)
    split = split.where(reduce(add, high) > 0)
    gain = F.round(_impurity(whole) - share * _impurity(low) - (1 - share) * _impurity(high), 9)
    best = split.select("node", F.struct((-gain).alias("loss"), "feature", "value").alias("test")).where("test.loss < 0").groupBy("node").agg(F.min("test").alias("test"))
    return best.select("node", F.col("test.feature").cast("int").alias("feature"), F.col("test.value").alias("threshold"))


def decision_tree(rows: DataFrame, depth: int = 5) -> DataFrame:
    """Grows a tree on ``rows`` (``label, indices, vals``) and returns one row per node.

    Node 1 holds all rows. Rows whose ``feature`` is above ``threshold`` go from node n to
    2n + 1, the others to 2n; both are null in leaves. ``prediction`` is the node's most frequent
    label (the lowest on a tie) and ``correct`` the rows that have it. No rows give no nodes.

    Only the tests come to the driver, at most ``2 ** depth`` of them.
    """
    spark = rows.sparkSession
    classes = list(class_counts(rows))
    if not classes:
        return spark.createDataFrame([], RULE_SCHEMA)
    placed = rows.select(F.lit(1).cast("bigint").alias("node"), F.col("label").cast("double").alias("label"), "indices", "vals")
    tests = []
    for level in range(depth):
        found = best_tests(placed.where(F.col("node") >= 2**level), classes).collect()
        if not found:
            break
        tests += found
        above = (value_at(F.col("feature")) > F.col("threshold")).cast("bigint")
        placed = placed.join(F.broadcast(spark.createDataFrame(found, TEST_SCHEMA)), "node", "left")
        placed = placed.select(F.when(F.col("feature").isNull(), F.col("node")).otherwise(2 * F.col("node") + above).alias("node"), "label", "indices", "vals")

    names = [f"n{i}" for i in range(len(classes))]
    leaves = placed.groupBy("node").agg(*(F.count_if(F.col("label") == c).alias(n) for c, n in zip(classes, names, strict=True)))
    above = leaves.withColumn("node", F.explode(F.array(*(F.shiftright("node", i) for i in range(depth + 1))))).where("node > 0")
    nodes = above.groupBy("node").agg(F.array(*(F.sum(n) for n in names)).alias("counts")).withColumn("correct", F.array_max("counts"))
    label = F.element_at(F.array(*map(F.lit, classes)), F.array_position("counts", F.col("correct")).cast("int"))
    total = F.aggregate("counts", F.lit(0).cast("bigint"), lambda a, b: a + b)
    return nodes.join(F.broadcast(spark.createDataFrame(tests, TEST_SCHEMA)), "node", "left").select("node", "feature", "threshold", total.alias("rows"), label.alias("prediction"), "correct")
