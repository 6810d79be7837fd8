"""Linear models, feature choice and components against plain versions. All rows are made up for the tests."""

import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from svmframe.operators.components import principal_components
from svmframe.operators.feature_choice import best_features, keep_features, mutual_information
from svmframe.operators.linear import logistic_evaluate
from svmframe.operators.naive_bayes import forward_evaluate, forward_predictions
from svmframe.operators.split import is_train
from svmframe.plans.feed_jobs import merge_observations, write_best_features, write_compact_rows, write_merged_history
from svmframe.sources import feed
from svmframe.sources.libsvm_files import read_libsvm_files

WIDTH = 50
SCHEMA = "row_id bigint, day int, label double, size int, indices array<int>, vals array<double>"


def url_rows(n=120, seed=1):
    """Sparse rows whose low features lean to label 1, with stored zeros, empty rows and copies."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        label = float(rng.random() < 0.4)
        kept = sorted(f for f in range(12) if rng.random() < (0.5 if (f < 4) == (label > 0) else 0.2))
        rows.append((i, rng.randrange(8), label, WIDTH, kept if i % 10 else [], [0.0 if rng.random() < 0.1 else rng.choice([1.0, 0.5, -2.0]) for _ in kept] if i % 10 else []))
    return rows + [(n + 1, *rows[5][1:]), (n + 2, 3, 1.0, *rows[5][3:])]


@pytest.fixture(scope="module")
def urls(spark):
    return spark.createDataFrame(url_rows(), SCHEMA).repartition(3).cache()


def set_features(row):
    return {f for f, v in zip(row[4], row[5], strict=True) if v != 0}


def plain_forward(rows, day):
    """Row id to prediction for the rows of one day, from the earlier rows only."""
    train = [r for r in rows if r[1] < day]
    out = {}
    for r in (r for r in rows if r[1] == day):
        scores = {}
        for c in {t[2] for t in train}:
            of = [set_features(t) for t in train if t[2] == c]
            total = sum(map(len, of))
            scores[c] = round(math.log(len(of) / len(train)) + sum(math.log((sum(f in s for s in of) + 1) / (total + WIDTH)) for f in set_features(r)), 9)
        out[r[0]] = min(scores, key=lambda c: (-scores[c], c)) if scores else None
    return out


def test_forward_predictions_equal_a_model_trained_anew_each_day(urls):
    rows = url_rows()
    want = {k: v for day in range(8) for k, v in plain_forward(rows, day).items()}
    got = {r.row_id: r.prediction for r in forward_predictions(urls, WIDTH).collect()}
    assert got == want and None in want.values()


def test_later_rows_change_nothing(urls):
    cut = {tuple(r) for r in forward_evaluate(urls.where("day <= 4"), WIDTH).collect()}
    whole = {tuple(r) for r in forward_evaluate(urls, WIDTH).collect()}
    assert cut == {r for r in whole if r[0] <= 4} and len(whole) == 8


def test_forward_evaluation_by_hand(spark):
    # Day 2 has seen feature 0 with label 1 twice and feature 1 with label 0 once.
    rows = [(1, 1, 1.0, 4, [0], [1.0]), (2, 1, 1.0, 4, [0], [2.0]), (3, 1, 0.0, 4, [1], [1.0]), (4, 2, 0.0, 4, [1], [1.0]), (5, 2, 0.0, 4, [0], [1.0])]
    got = sorted(tuple(r) for r in forward_evaluate(spark.createDataFrame(rows, SCHEMA), 4).collect())
    # Row 4: 1/3 * 2/5 for label 0 against 2/3 * 1/6 for label 1. Row 5: 1/3 * 1/5 against 2/3 * 3/6.
    assert got == [(1, 0, 0, 3, 0.0), (2, 3, 1, 2, 0.5)]


def test_mutual_information_equals_a_plain_count(urls):
    rows = url_rows()
    n = len(rows)

    def share(test):
        return sum(map(test, rows)) / n

    want = {}
    for f in set().union(*map(set_features, rows)):
        total = 0.0
        for c in (0.0, 1.0):
            for b in (True, False):
                both = share(lambda r: r[2] == c and (f in set_features(r)) == b)
                if both:
                    total += both * math.log2(both / (share(lambda r: r[2] == c) * share(lambda r: (f in set_features(r)) == b)))
        want[f] = total
    got = {r.feature: r.score for r in mutual_information(urls).collect()}
    assert got == pytest.approx(want, abs=1e-12)
    best = [r.feature for r in best_features(urls, 3).orderBy("new").collect()]
    assert best == sorted(sorted(want, key=lambda f: (-round(want[f], 9), f))[:3])


def test_reduced_rows_keep_every_row_and_are_written(spark, urls):
    out = os.path.join(tempfile.mkdtemp(prefix="svmframe-best-"), "out")
    for _ in range(2):  # a rerun replaces the output
        reduced = {r.row_id: r for r in write_best_features(urls, out, 3).collect()}
    kept = [r.feature for r in spark.read.parquet(os.path.join(out, "features")).orderBy("new").collect()]
    for row in url_rows():
        entries = [(kept.index(f), v) for f, v in zip(row[4], row[5], strict=True) if v != 0 and f in kept]
        got = reduced[row[0]]
        assert (got.label, got.size) == (row[2], 3) and list(zip(got.indices, got.vals, strict=True)) == entries
    text = read_libsvm_files(spark, os.path.join(out, "libsvm"), width=3).collect()
    assert sorted((r.label, r.indices, r.vals) for r in text) == sorted((r.label, r.indices, r.vals) for r in reduced.values())


def test_fewer_features_than_wanted(urls, spark):
    assert best_features(urls, 1000).count() == 12
    none = spark.createDataFrame([(1, 0, 1.0, 4, [2], [0.0])], SCHEMA)
    row = keep_features(none, best_features(none).drop("score"), "row_id").first()
    assert (row["size"], row["indices"], row["vals"]) == (0, [], [])


def minimum(rows, penalty):
    """The least objective of logistic regression, by Newton steps on whole matrices."""
    x = np.zeros((len(rows), WIDTH + 1))
    x[:, -1] = 1
    for i, r in enumerate(rows):
        x[i, r[4]] = r[5]
    y = np.array([r[2] > 0 for r in rows], float)
    ridge = np.r_[np.full(WIDTH, 2 * penalty), 0]
    w = np.zeros(WIDTH + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (p - y) / len(y) + ridge * w
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(y) + np.diag(ridge) + 1e-12 * np.eye(WIDTH + 1), gradient)
    return float(np.mean(np.logaddexp(0, -np.where(y > 0, 1, -1) * (x @ w))) + penalty * np.sum(w[:-1] ** 2)), w, x


def test_logistic_regression_reaches_the_minimum(spark, urls):
    rows = url_rows()
    most = {}
    for r in rows:
        for f, v in zip(r[4], r[5], strict=True):
            most[f] = max(most.get(f, 0), abs(v))
    scaled = [(*r[:5], [v / (most[f] or 1) for f, v in zip(r[4], r[5], strict=True)]) for r in rows]
    train = {r.row_id for r in urls.where(is_train(F.col("row_id"))).collect()}
    least, w, _ = minimum([r for r in scaled if r[0] in train], 0.005)
    test = [r for r in scaled if r[0] not in train]
    margin = [sum(w[f] * v for f, v in zip(r[4], r[5], strict=True)) + w[-1] for r in test]
    good, bad = ([m for m, r in zip(margin, test, strict=True) if (r[2] > 0) == side] for side in (True, False))
    # Rows with equal vectors, such as the empty ones, count half.
    auc = np.mean([1.0 if a > b + 1e-9 else 0.5 if abs(a - b) <= 1e-9 else 0.0 for a in good for b in bad])
    got = logistic_evaluate(urls, "row_id").first()
    assert least - 1e-9 <= got.objective <= 1.01 * least
    assert got.test_rows == len(test)
    assert got.accuracy == pytest.approx(np.mean([(m > 0) == (r[2] > 0) for m, r in zip(margin, test, strict=True)]))
    assert got.auc == pytest.approx(auc, abs=1e-3)


def test_logistic_regression_without_a_second_class(spark):
    rows = spark.createDataFrame([(i, 0, 1.0, 5, [i % 3], [1.0]) for i in range(20)], SCHEMA)
    got = logistic_evaluate(rows, "row_id").first()
    assert got.auc is None and got.test_rows > 0


def test_components_equal_a_whole_matrix(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 5)) @ rng.normal(size=(5, 7)) + 1e6
    x[:, 3] = 0.1  # constant, though its mean is rounded
    df = spark.createDataFrame([(r.tolist(),) for r in x], "features array<double>").repartition(4)
    got = principal_components(df, 7).collect()
    standard = np.delete((x - x.mean(0)) / np.where(x.std(0) > 1e-6, x.std(0), 1), 3, axis=1)
    want = np.r_[np.sort(np.linalg.eigvalsh(standard.T @ standard / len(x)))[::-1], 0]
    assert [r.component for r in got] == list(range(1, 8))
    assert np.allclose([r.variance for r in got], want, atol=1e-6)
    assert sum(r.variance for r in got) == pytest.approx(6) and got[-1].cumulative == pytest.approx(1)


def test_components_of_constant_rows_and_of_none(spark):
    same = spark.createDataFrame([([1.0, 2.0],)] * 3, "features array<double>")
    assert [tuple(r) for r in principal_components(same, 2).collect()] == [(1, 0.0, None, None), (2, 0.0, None, None)]
    assert principal_components(same.limit(0), 2).count() == 0


def scaled_matrix(rows):
    x = np.zeros((len(rows), WIDTH))
    for i, r in enumerate(rows):
        x[i, r[4]] = r[5]
    most = np.abs(x).max(0)
    return x / np.where(most > 0, most, 1)


def test_compact_rows_keep_all_distances(spark, urls):
    # Features 20 and 21 repeat feature 0 at other scales.
    rows = [(*r[:4], r[4] + [20, 21], r[5] + [3 * r[5][0], -0.0]) if r[4][:1] == [0] else r for r in url_rows()]
    out = os.path.join(tempfile.mkdtemp(prefix="svmframe-compact-"), "out")
    compact = {r.row_id: r for r in write_compact_rows(spark.createDataFrame(rows, SCHEMA), out).collect()}
    x = scaled_matrix(rows)
    y = np.zeros((len(rows), WIDTH))
    for i, r in enumerate(rows):
        y[i, compact[r[0]].indices] = compact[r[0]].vals
    assert np.allclose(((x[:, None] - x[None]) ** 2).sum(2), ((y[:, None] - y[None]) ** 2).sum(2))
    features = {r.feature: r.new for r in spark.read.parquet(os.path.join(out, "features")).collect()}
    assert features[0] == features[20] == 0 and 21 not in features
    assert {r.size for r in compact.values()} == {12}


def test_merged_observations_by_hand(spark):
    def table(rows):
        return spark.createDataFrame(rows, "day int, label double, indices array<int>, vals array<double>")

    history = table([(3, 1.0, [1, 2], [1.0, 0.0]), (1, 0.0, [1], [1.0]), (5, 1.0, [], [])])
    feed = table([(9, 0.0, [1], [1.0]), (2, 0.0, [], []), (4, 1.0, [1], [2.0])])
    got = sorted(tuple(r) for r in merge_observations(history, feed).collect())
    assert got == [([], [], 0.0, 2, 2, 2, 5), ([1], [1.0], 0.0, 3, 2, 1, 9), ([1], [2.0], 1.0, 1, 1, 4, 4)]


def test_merged_history_parses_the_feed_once(spark, tmp_path, monkeypatch):
    parses = []
    parse = feed.parse_feed_lines
    monkeypatch.setattr(feed, "parse_feed_lines", lambda *args: parses.append(1) or parse(*args))
    history = spark.createDataFrame([(1, 1.0, [4], [0.5])], "day int, label double, indices array<int>, vals array<double>")
    # Lines made up for the test, the third one malformed on purpose.
    texts = ["-1 5:0.5", "# note", "1 5:x", "", "-1 5:0.5 7:0"]
    lines = spark.createDataFrame([("day_3.svm", n, text) for n, text in enumerate(texts)], "path string, line_no bigint, line string")
    merged = write_merged_history(history, lines, str(tmp_path))
    assert [tuple(r) for r in merged.collect()] == [([4], [0.5], 0.0, 3, 2, 1, 3)]
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "quarantine")).collect()] == [("day_3.svm", 2, "1 5:x", "bad_token")]
    assert len(parses) == 1
