"""Jobs without an exact expected result, checked by their laws."""

import math
import os

import duckdb
from pyspark.sql import functions as F

from svmframe.operators.mlp import mlp_fit, mlp_predict, with_feature_vector
from svmframe.plans import jobs


def test_perceptron_learns_separable_rows(spark):
    # Made-up rows: the class is whether feature 0 exceeds feature 1.
    rows = [(i, float(i % 2), [1.0 + (i % 2), 1.0 + ((i + 1) % 2)] + [0.1 * (i % 7)]) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, label double, features array<double>")
    data = with_feature_vector(df)
    model = mlp_fit(data, 3, hidden=(5, 4), max_iter=200)
    pred = mlp_predict(model, data, "id")
    acc = pred.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    assert acc > 0.95


def test_mlp_evaluate_laws(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    m = jobs.mlp_evaluate(spark, base).first()
    assert m.test_rows > 0
    for v in (m.accuracy, m.weighted_precision, m.weighted_recall, m.weighted_f1):
        assert 0.0 <= v <= 1.0
    assert abs(m.weighted_recall - m.accuracy) < 1e-12
    preds = jobs.mlp_predict(spark, base)
    assert preds.count() == m.test_rows
    assert preds.where(F.col("prediction").isNull()).count() == 0


def test_approx_used_features_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    got = {r.day: (r.rows, r.used_features) for r in jobs.approx_used_features(spark, base).collect()}
    exact = duckdb.sql(
        f"""SELECT day, count(DISTINCT row_id) AS n_rows, count(DISTINCT f) FILTER (WHERE x <> 0) AS used FROM (
              SELECT row_id, day, unnest(indices) AS f, unnest(vals) AS x FROM read_parquet('{base}/url_vectors.parquet'))
            GROUP BY day"""
    ).fetchall()
    assert len(got) >= len(exact)
    for day, _, used in exact:
        assert abs(got[day][1] - used) <= 0.05 * used, day


def test_density_quantiles_rank_error(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    d = sorted(
        r[0]
        for r in duckdb.sql(
            f"SELECT len(list_filter(vals, lambda x: x <> 0)) FROM read_parquet('{base}/url_vectors.parquet')"
        ).fetchall()
    )
    n = len(d)
    got = {r.p: r.nonzeros for r in jobs.approx_density_quantiles(spark, base).collect()}
    assert got[1.0] == d[-1]
    for p in (0.5, 0.9, 0.99):
        target = math.ceil(p * n)
        lo = sum(1 for x in d if x < got[p]) + 1
        hi = sum(1 for x in d if x <= got[p])
        assert lo - 0.01 * n <= target <= hi + 0.01 * n, p
