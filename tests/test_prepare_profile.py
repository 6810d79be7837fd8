"""Preparation and profiling on the width-6 table and on small made-up tables."""

import math

import pytest
from pyspark.sql import functions as F

from svmframe.operators import profile as P
from svmframe.operators import sampling as S
from svmframe.operators.metrics import accuracy, classification_report, confusion_matrix, weighted_means
from svmframe.operators.scaling import max_abs_fit, max_abs_scale
from svmframe.operators.split import holdout_split, is_train, random_split
from tests.test_neighbors import ROWS, SCHEMA


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("size", F.lit(6)).withColumn("day", F.lit(1))


def test_zero_counts(table):
    cols = {r.feature: r.zeros for r in P.zeros_per_column(table).collect()}
    assert [cols[i] for i in range(6)] == [2, 5, 7, 7, 7, 5]
    rows = {r.id: r.zeros for r in P.zeros_per_row(table, "id").collect()}
    assert rows == {0: 5, 1: 5, 2: 5, 3: 4, 4: 6, 5: 4, 6: 4}
    total = P.zeros_total(table).first()
    assert (total.rows, total.zeros) == (7, 33) and sum(cols.values()) == 33


def test_max_abs_fit_and_scale(table):
    fit = {r.feature: r.max_abs for r in max_abs_fit(table).collect()}
    assert fit == {0: 6.0, 1: 4.0, 2: 0.0, 5: 3.0}
    scaled = {r.id: (list(r.indices), list(r.vals)) for r in max_abs_scale(table, max_abs_fit(table), "id").collect()}
    assert scaled[5] == ([0, 5], [-1.0, 2.0 / 3.0])
    assert scaled[4] == ([], [])
    again = max_abs_scale(max_abs_scale(table, max_abs_fit(table), "id"), max_abs_fit(max_abs_scale(table, max_abs_fit(table), "id")), "id")
    assert {r.id: list(r.vals) for r in again.collect()} == {k: v[1] for k, v in scaled.items()}


def test_balanced_sample_and_truncate(table):
    assert sorted(r.id for r in S.balanced_sample(table, 2, ["id"]).collect()) == [0, 1, 2, 3]
    cut = {r.id: (list(r.indices), r.size) for r in S.truncate_features(table, 1).collect()}
    assert len(cut) == 7 and cut[2] == ([], 1) and cut[4] == ([], 1) and cut[5] == ([0], 1)
    twice = S.truncate_features(S.truncate_features(table, 3), 2).collect()
    once = S.truncate_features(table, 2).collect()
    assert sorted(map(tuple, twice)) == sorted(map(tuple, once))


def test_feature_column_and_zero_rows(table):
    vals = {r.id: r.value for r in S.feature_column(table, "id", 0).collect()}
    assert vals == {0: 3.0, 1: 3.0, 2: 0.0, 3: 3.0, 4: 0.0, 5: -6.0, 6: 3.0}
    assert sorted(r.id for r in S.rows_with_zero_feature(table, "id", 2).collect()) == [0, 1, 2, 3, 4, 5, 6]


def test_duplicates_and_shape(table):
    d = P.duplicate_vectors(table, "id").collect()
    assert [(r.first_row_id, r.copies, r.labels, r.nonzeros) for r in d] == [(0, 2, 1, 1)]
    shape = {r.split: (r.rows, r.width) for r in P.table_shape(table, "id").collect()}
    assert shape["all"] == (7, 6) and shape["train"][0] + shape["test"][0] == 7


def test_split_is_deterministic_and_complete(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "row_id")
    a = {r.row_id: r.split for r in random_split(df, "row_id").collect()}
    b = {r.row_id: r.split for r in random_split(df.repartition(7), "row_id").collect()}
    assert a == b and set(a.values()) == {"train", "test"}
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert 0.65 < share < 0.75


def test_holdout_has_exact_test_size(spark):
    for n in (0, 1, 5, 103):
        df = spark.range(0, n).withColumn("path", F.lit("p")).withColumnRenamed("id", "line_no")
        h = holdout_split(df, F.concat_ws(":", "path", F.col("line_no").cast("string")), ["path", "line_no"]).collect()
        assert sum(1 for r in h if r.split == "test") == math.ceil(0.25 * n)


def test_row_index_is_gapless_and_ordered(spark):
    df = spark.createDataFrame([(f"f{i % 3}", i) for i in range(50)], "path string, line_no long")
    got = S.with_row_index(df.repartition(5), ["path", "line_no"]).collect()
    got.sort(key=lambda r: r.row_index)
    assert [r.row_index for r in got] == list(range(50))
    assert [(r.path, r.line_no) for r in got] == sorted((r.path, r.line_no) for r in got)


def test_rows_at_and_first_rows(table):
    got = {r.pos: r.id for r in S.rows_at(table, [2, 0, 2, 99], ["id"]).collect()}
    assert got == {0: 0, 2: 2}
    assert [r.id for r in S.first_rows(table, 3, "id").collect()] == [0, 1, 2]


PAIRS = [(0.0, 0.0), (0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 0.0), (2.0, 1.0)]


def test_weighted_metrics_example(spark):
    df = spark.createDataFrame([("r", i, l, p) for i, (l, p) in enumerate(PAIRS)], "run string, row_id long, label double, prediction double")
    m = weighted_means(df).first()
    assert abs(m.accuracy - 0.5) < 1e-9 and abs(m.weighted_recall - 0.5) < 1e-9
    assert abs(m.weighted_precision - 0.444444) < 1e-6 and abs(m.weighted_f1 - 0.466667) < 1e-6
    cm = confusion_matrix(df).collect()
    assert len(cm) == 9 and sum(r.n for r in cm) == 6
    rep = {(r.entry, r["class"]): r for r in classification_report(df).collect()}
    assert rep[("class", 2.0)].precision == 0.0 and rep[("class", 2.0)].support == 1
    assert rep[("accuracy", None)].support == 6


def test_null_prediction_counts_as_wrong(spark):
    df = spark.createDataFrame([("r", 1, 1.0, None), ("r", 2, 1.0, 1.0)], "run string, row_id long, label double, prediction double")
    a = accuracy(df).first()
    assert (a.correct, a.total) == (1, 2)
    assert sum(r.n for r in confusion_matrix(df).collect()) == 1


def test_split_flag_matches_python_md5(spark):
    import hashlib

    df = spark.range(0, 50)
    got = {r.id: r.t for r in df.select("id", is_train(F.col("id")).alias("t")).collect()}
    for i, t in got.items():
        h = int(hashlib.md5(f"1234:{i}".encode()).hexdigest()[:8], 16) / 2**32
        assert t == (h < 0.7)


@pytest.mark.parametrize("rows_per_range", [70, 1_000_000])
@pytest.mark.parametrize("n", [10, 1005])
def test_balanced_sample_is_the_same_in_any_number_of_ranges(spark, n, rows_per_range):
    rows = [(i, float(i % 3 == 0) if i % 50 else None) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, label double").repartition(4)
    got = sorted((r.label is None, r.label or 0.0, r.rank, r.id) for r in S.balanced_sample(df, n, ["id"], rank_col="rank", rows_per_range=rows_per_range).collect())
    want = [(c is None, c or 0.0, k + 1, i) for c in (0.0, 1.0, None) for k, i in enumerate([i for i, label in rows if label == c][:n])]
    assert got == sorted(want)


@pytest.mark.parametrize("rows_per_range", [30, 1_000_000])
def test_positions_are_the_same_in_any_number_of_ranges(spark, rows_per_range):
    rows = [(f"f{i % 7}" if i % 11 else None, i) for i in range(1000)]
    df = spark.createDataFrame(rows, "path string, line_no long").repartition(4)
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    got = S.with_row_index(df, ["path", "line_no"], rows_per_range=rows_per_range).orderBy("row_index").collect()
    assert [tuple(r) for r in got] == [(*r, i) for i, r in enumerate(want)]
    some = S.rows_at(df, [999, 0, 501, 5000], ["path", "line_no"], rows_per_range=rows_per_range).collect()
    assert {r.pos: (r.path, r.line_no) for r in some} == {i: want[i] for i in (0, 501, 999)}
    assert S.rows_at(df, [], ["path", "line_no"], rows_per_range=rows_per_range).count() == 0
