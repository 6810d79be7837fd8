"""The decision tree against one grown by trying every test. All rows are made up for the tests."""

from collections import Counter

import pytest

from svmframe.operators.decision_tree import decision_tree
from tests.test_models import SCHEMA, WIDTH, url_rows


def impurity(rows):
    return 1 - sum((n / len(rows)) ** 2 for n in Counter(r[2] for r in rows).values())


def plain_tree(rows, depth, node=1):
    """Node to (feature, threshold, rows, prediction, correct)."""
    best = None
    for f in range(WIDTH) if depth else ():
        values = [dict(zip(r[4], r[5], strict=True)).get(f, 0.0) for r in rows]
        for t in sorted(set(values))[:-1]:
            low, high = ([r for r, v in zip(rows, values, strict=True) if (v > t) == side] for side in (False, True))
            gain = round(impurity(rows) - (len(low) * impurity(low) + len(high) * impurity(high)) / len(rows), 9)
            if gain > 0 and (best is None or gain > best[0]):
                best = gain, f, t, low, high
    tally = Counter(r[2] for r in rows)
    label = min(tally, key=lambda c: (-tally[c], c))
    out = {node: (*(best[1:3] if best else (None, None)), len(rows), label, tally[label])}
    return out | plain_tree(best[3], depth - 1, 2 * node) | plain_tree(best[4], depth - 1, 2 * node + 1) if best else out


@pytest.mark.parametrize("third", [False, True])
def test_tree_equals_one_that_tries_every_test(spark, third):
    rows = [(*r[:2], 2.0 if third and r[0] % 5 == 0 else r[2], *r[3:]) for r in url_rows()]
    got = decision_tree(spark.createDataFrame(rows, SCHEMA), 3).collect()
    assert {r.node: tuple(r)[1:] for r in got} == plain_tree(rows, 3)


def test_tree_of_one_label_or_no_rows(spark):
    rows = [(1, 0, 1.0, WIDTH, [3], [1.0]), (2, 0, 1.0, WIDTH, [], [])]
    assert [tuple(r) for r in decision_tree(spark.createDataFrame(rows, SCHEMA)).collect()] == [(1, None, None, 2, 1.0, 2)]
    assert decision_tree(spark.createDataFrame([], SCHEMA)).collect() == []
