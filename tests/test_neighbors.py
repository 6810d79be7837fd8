"""k-NN semantics on a hand-made width-6 table, and the blocked join against brute force."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from svmframe.operators.neighbors import _prepare, distances_to_row, knn_candidates, knn_neighbors, knn_predict, pair_distances

# id, label, 0-based indices, values; row 1 copies row 0, row 4 is empty, row 5 stores a zero.
ROWS = [
    (0, 0.0, [0], [3.0]),
    (1, 0.0, [0], [3.0]),
    (2, 1.0, [1], [4.0]),
    (3, 1.0, [0, 1], [3.0, 4.0]),
    (4, 0.0, [], []),
    (5, 1.0, [0, 2, 5], [-6.0, 0.0, 2.0]),
    (6, 1.0, [0, 5], [3.0, 3.0]),
]
SCHEMA = "id bigint, label double, indices array<int>, vals array<double>"


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(ROWS, SCHEMA).withColumn("size", F.lit(6))


def neighbours_of_zero(table, k, exclude_zero=True, block=3000):
    q = table.where("id = 0")
    nb = knn_neighbors(q, table, k, query_id="id", train_id="id", exclude_zero=exclude_zero, max_block_rows=block)
    return [(r.train_id, round(r.distance, 6)) for r in nb.orderBy("rank").collect()]


@pytest.mark.parametrize("block", [1, 2, 3000])
def test_nearest_excludes_copies_and_breaks_ties_by_id(table, block):
    assert neighbours_of_zero(table, 1, block=block) == [(4, 3.0)]
    assert [t for t, _ in neighbours_of_zero(table, 2, block=block)] == [4, 6]
    assert [t for t, _ in neighbours_of_zero(table, 3, block=block)] == [4, 6, 3]
    assert neighbours_of_zero(table, 10, block=block) == [(4, 3.0), (6, 3.0), (3, 4.0), (2, 5.0), (5, 9.219544)]


def test_inclusive_keeps_exact_matches(table):
    assert [t for t, _ in neighbours_of_zero(table, 3, exclude_zero=False)] == [0, 1, 4]


def test_vote_lowest_label_on_tie(table):
    q = table.where("id = 0")
    for k, want in [(1, 0.0), (2, 0.0), (3, 1.0), (10, 1.0)]:
        pred = knn_predict(q, table, k, query_id="id", train_id="id").collect()
        assert pred[0].prediction == want, k


def test_query_without_candidates_predicts_null(spark, table):
    only_copies = table.where("id in (0, 1)")
    pred = knn_predict(table.where("id = 0"), only_copies, 3, query_id="id", train_id="id").collect()
    assert pred[0].prediction is None


def brute(queries, train, k, exclude_zero):
    out = {}
    for qid, _, qi, qv in queries:
        qa = {i: v for i, v in zip(qi, qv) if v != 0}
        cand = []
        for tid, tl, ti, tv in train:
            ta = {i: v for i, v in zip(ti, tv) if v != 0}
            d = math.sqrt(sum((qa.get(j, 0.0) - ta.get(j, 0.0)) ** 2 for j in set(qa) | set(ta)))
            if exclude_zero and d == 0:
                continue
            cand.append((round(d, 9), tid, tl))
        cand.sort()
        out[qid] = [(t, l) for _, t, l in cand[:k]]
    return out


@pytest.mark.parametrize("exclude_zero", [True, False])
@pytest.mark.parametrize("chunk", [7, 3000])
def test_blocked_join_matches_brute_force(spark, exclude_zero, chunk, monkeypatch):
    from svmframe.operators import _block_kernel

    monkeypatch.setattr(_block_kernel, "CHUNK_ROWS", chunk)
    rng = random.Random(7)
    rows = []
    for rid in range(120):
        if rid % 9 == 0 and rows:
            src = rows[rng.randrange(len(rows))]
            rows.append((rid, float(rng.randrange(3)), src[2], src[3]))
            continue
        idx = sorted(rng.sample(range(40), rng.randrange(0, 6)))
        # Binary values make many exact distance ties.
        vals = [1.0 if rng.random() < 0.7 else rng.choice([0.0, 2.5, -1.0]) for _ in idx]
        rows.append((rid, float(rng.randrange(3)), idx, vals))
    df = spark.createDataFrame(rows, SCHEMA).withColumn("size", F.lit(40))
    q = df.where("id % 3 = 0")
    t = df.where("id % 3 <> 0")
    want = brute([r for r in rows if r[0] % 3 == 0], [r for r in rows if r[0] % 3 != 0], 5, exclude_zero)
    for block in (4, 3000):
        nb = knn_neighbors(q, t, 5, query_id="id", train_id="id", exclude_zero=exclude_zero, max_block_rows=block)
        got = {}
        for r in nb.orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.train_id, r.train_label))
        assert {k: v for k, v in want.items() if v} == got


def test_pair_distances_cover_all_pairs(spark, table):
    d = pair_distances(table, table, query_id="id", train_id="id").collect()
    assert len(d) == 49
    by = {(r.query_id, r.train_id): r.distance for r in d}
    assert by[(0, 1)] == 0.0 and by[(0, 4)] == 3.0
    assert abs(by[(0, 5)] - math.sqrt(85)) < 1e-12
    assert all(abs(by[(a, b)] - by[(b, a)]) < 1e-12 for a, b in by)


def test_equally_far_rows_send_on_k_candidates(spark):
    """Rows that all differ in one value each are equally far; the smallest ids win."""
    rows = [(i, 0.0, 2000, [i], [1.0]) for i in range(1200)]
    table = spark.createDataFrame(rows, "row_id bigint, label double, size int, indices array<int>, vals array<double>")
    found = knn_candidates(table, table, 3, query_id="row_id", train_id="row_id", max_block_rows=1200).groupBy("query_id").count()
    assert found.agg({"count": "max"}).first()[0] <= 3 * 8


def test_neighbours_of_large_close_values(spark):
    x = 1e6 + np.random.default_rng(3).normal(size=(300, 3))
    rows = [(i, 0.0, 3, [0, 1, 2], v.tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame(rows, "row_id bigint, label double, size int, indices array<int>, vals array<double>")
    got = {}
    for r in knn_neighbors(table, table, 5, query_id="row_id", train_id="row_id").collect():
        got.setdefault(r.query_id, set()).add(r.train_id)
    for i in range(0, 300, 7):
        d = ((x - x[i]) ** 2).sum(1)
        d[i] = np.inf
        assert got[i] == set(np.argsort(d)[:5].tolist())


def test_distances_to_one_row_by_hand(spark):
    rows = [(1, 0.0, 9, [0, 4], [3.0, 1.0]), (2, 1.0, 9, [4, 7], [1.0, 4.0]), (3, 0.0, 9, [], []), (4, 1.0, 9, [0, 2, 4], [3.0, 0.0, 1.0])]
    table = spark.createDataFrame(rows, "row_id bigint, label double, size int, indices array<int>, vals array<double>")
    got = {r.row_id: r.distance for r in distances_to_row(table, table.where("row_id = 1"), id_col="row_id").collect()}
    assert got == {1: 0.0, 2: 5.0, 3: pytest.approx(10**0.5), 4: 0.0}
    assert distances_to_row(table, table.where("row_id = 9"), id_col="row_id").count() == 0


def test_rows_are_not_copied_for_their_pairs(table, capsys):
    """Disk use must not grow with the number of pairs: both sides are stored once and read in place."""
    pair_distances(table, table, query_id="id", train_id="id").explain()
    plan = capsys.readouterr().out
    assert "CartesianProduct" in plan and "Exchange" not in plan


def test_few_pairs_are_computed_exactly(monkeypatch):
    """What earlier train chunks held near rules out most pairs of later ones."""
    import pyarrow as pa

    from svmframe.operators import _block_kernel as kernel

    monkeypatch.setattr(kernel, "CHUNK_ROWS", 100)
    x = np.random.default_rng(5).normal(size=(2100, 4))
    ids = np.arange(len(x))
    rows = pa.record_batch({"qid": ids, "tid": ids, "tie": ids, "label": x[:, 0], "indices": [[0, 1, 2, 3]] * len(x), "vals": x.tolist(), "h1": ids, "h2": ids})
    packed = pa.schema([("chunk", pa.binary())])
    queries, *train = (b.column(0)[0].as_py() for b in kernel.pack_rows([rows], [], None, packed))
    exact, pairs = kernel._exact, []
    monkeypatch.setattr(kernel, "_exact", lambda q, t, ri, ci: pairs.append(len(ri)) or exact(q, t, ri, ci))
    found = pa.schema([("query_id", pa.int64()), ("train_id", pa.int64()), ("train_label", pa.float64()), ("distance", pa.float64()), ("tie", pa.int64())])
    batch = pa.record_batch({"number": [0] * len(train), "queries": [queries] * len(train), "train": train})
    got = {}
    for r in pa.Table.from_batches(kernel.nearest_of_pairs([batch], 5, True, found)).to_pylist():
        got.setdefault(r["query_id"], set()).add(r["train_id"])
    for i in range(100):
        assert got[i] == set((100 + np.argsort(((x[100:] - x[i]) ** 2).sum(1))[:5]).tolist())
    # Without a bound from earlier chunks, each of the 20 would compute 5 for each query.
    assert sum(pairs) < 100 * 5 * 20 / 2


def test_rows_drop_stored_zeros_once(table):
    plan = _prepare(table, "id", [])._jdf.queryExecution().optimizedPlan().toString()
    assert all("filter(" not in line for line in plan.split("\n") if "xxhash64" in line)
