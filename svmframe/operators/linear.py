"""Linear classification on the full feature width with MLlib's distributed solver."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svmframe.operators.feature_choice import keep_features
from svmframe.operators.sampling import with_row_index
from svmframe.operators.scaling import max_abs_fit
from svmframe.operators.split import is_train
from svmframe.session import scratch_path
from svmframe.sources.writers import write_libsvm


def logistic_evaluate(rows: DataFrame, id_col: str, penalty: float = 0.005, max_iter: int = 1000) -> DataFrame:
    """Trains logistic regression on max-abs scaled values and scores the held-out rows.

    Class 1 is every label above 0. Training minimises the mean log loss plus ``penalty`` times
    the sum of squared weights; the intercept is free. A feature that no row uses has weight 0
    at the minimum, so the solver works on the used ones, renumbered.

    Returns one row: ``test_rows, objective, accuracy, auc``. ``auc`` counts equal
    probabilities half and is NULL if the test rows lack one class, as is ``accuracy`` without test rows and
    ``objective`` without train rows.
    """
    spark = rows.sparkSession
    used = with_row_index(max_abs_fit(rows).where("max_abs > 0"), ["feature"], "new").withColumnRenamed("max_abs", "divisor")
    scaled = keep_features(rows, used, id_col).withColumn("label", (F.col("label") > 0).cast("double"))
    width = max(1, used.count())
    # MLlib's vectors come from its own reader of LIBSVM text, which keeps every double as it is.
    sides = {}
    for side, chosen in (("train", is_train(F.col(id_col))), ("test", ~is_train(F.col(id_col)))):
        path = scratch_path(spark, f"logistic-{side}")
        write_libsvm(scaled.where(chosen), path)
        # An empty folder has no files to read.
        sides[side] = spark.read.format("libsvm").option("numFeatures", width).load(path)
    train, test = sides["train"], sides["test"]
    if train.isEmpty():
        return test.agg(F.count("*").alias("test_rows"), *(F.lit(None).cast("double").alias(c) for c in ("objective", "accuracy", "auc")))

    # MLlib halves the squares.
    solver = LogisticRegression(regParam=2 * penalty, elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=max_iter, tol=1e-9, family="binomial")
    model = solver.fit(train)
    weights = model.coefficients.toArray()
    p = vector_to_array("probability")[1]
    margin = vector_to_array("rawPrediction")[1]
    # ln(1 + exp(-m)) without overflow, m being the margin in favour of the true class.
    own = F.when(F.col("label") > 0, margin).otherwise(-margin)
    loss = F.greatest(-own, F.lit(0.0)) + F.log1p(F.exp(-F.abs(own)))
    objective = float(model.transform(train).agg(F.avg(loss)).first()[0]) + penalty * float(np.square(weights).sum())

    scored = model.transform(test).select("label", p.alias("p")).persist()
    n, right, positive = scored.agg(F.count("*"), F.count_if((F.col("p") > 0.5) == (F.col("label") > 0)), F.count_if(F.col("label") > 0)).first()
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", metricName="areaUnderROC", numBins=0).evaluate(scored) if 0 < positive < n else None
    scored.unpersist()
    return spark.createDataFrame([(n, objective, right / n if n else None, auc)], "test_rows bigint, objective double, accuracy double, auc double")
