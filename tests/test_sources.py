"""Readers and writers on small made-up lines, including malformed ones."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from svmframe.functions.sparse import libsvm_line
from svmframe.sources import feed as FD
from svmframe.sources.writers import write_libsvm

T0 = dt.datetime(2026, 3, 3, 1, 0, 0)
T1 = dt.datetime(2026, 3, 9, 1, 0, 0)

# Made-up feed lines covering every rule of the grammar.
FEED = [
    ("feed/day_003/chunk_000.svm", 1, "-1 2:0.5 3:1 8:4.1e-06", T0),
    ("feed/day_003/chunk_000.svm", 2, "+1 1:0.25 29:0.0 30:-2  \r", T0),
    ("feed/day_003/chunk_000.svm", 3, "", T0),
    ("feed/day_003/chunk_000.svm", 4, "# comment", T0),
    ("feed/day_003/chunk_000.svm", 5, "1", T0),
    ("feed/day_003/chunk_000.svm", 6, "x 1:1", T0),
    ("feed/day_003/chunk_000.svm", 7, "1 0:1", T0),
    ("feed/day_003/chunk_000.svm", 8, "1 3:1 2:1", T0),
    ("feed/day_003/chunk_000.svm", 9, "1 3:1 3:1", T0),
    ("feed/day_003/chunk_000.svm", 10, "1 3:", T0),
    ("feed/day_003/chunk_000.svm", 11, "1 3:abc 0:1", T0),
    ("feed/day_003/chunk_000.svm", 12, "-1 4:0.", T0),
    ("feed/day_003/chunk_000.svm", 13, "1 3232000:1", T0),
    ("feed/day_003/chunk_000.svm", 14, "1 5:1 3:x", T0),
    # Repeated row and a later re-delivery of line 1.
    ("feed/day_003/chunk_000.svm", 1, "-1 2:0.5 3:1 8:4.1e-06", T0),
    ("feed/day_003/chunk_000.svm", 1, "-1 2:0.5 3:1 8:4.1e-06", T1),
]
FEED_SCHEMA = "path string, line_no long, line string, landed_at timestamp"


def test_feed_parse_valid_rows(spark):
    rows = {r.line_no: r for r in FD.ingest_feed_lines(spark.createDataFrame(FEED, FEED_SCHEMA)).collect()}
    assert sorted(rows) == [1, 2, 5, 12]
    assert rows[1].indices == [1, 2, 7] and rows[1].vals == [0.5, 1.0, 4.1e-06] and rows[1].label == -1.0
    assert rows[2].indices == [0, 29] and rows[2].vals == [0.25, -2.0] and rows[2].label == 1.0
    assert rows[5].indices == [] and rows[12].indices == [] and rows[12].day == 3
    assert all(r.size == FD.FEED_WIDTH for r in rows.values())


def test_feed_errors_give_first_fault(spark):
    errs = {r.line_no: r.reason for r in FD.feed_line_errors(spark.createDataFrame(FEED, FEED_SCHEMA)).collect()}
    assert errs == {
        6: "bad_label",
        7: "bad_index",
        8: "not_ascending",
        9: "not_ascending",
        10: "bad_token",
        11: "bad_token",
        13: "bad_index",
        14: "bad_token",
    }


def test_daily_profile_counts_each_line_once(spark):
    p = FD.daily_feed_profile(spark.createDataFrame(FEED, FEED_SCHEMA)).first()
    assert (p.lines, p.valid, p.malformed, p.malicious, p.benign) == (12, 4, 8, 2, 2)
    assert p.stored == 5 and p.files == 1 and p.last_landed > p.first_landed


def test_widths_include_zero_values(spark):
    w = FD.inferred_widths(spark.createDataFrame(FEED, FEED_SCHEMA)).first()
    assert (w.valid, w.width) == (4, 30)


def test_libsvm_round_trip(spark):
    df = spark.createDataFrame(
        [(1, 1.0, [0, 4, 9], [0.1132847, 0.0, 1e-7]), (2, 0.0, [], []), (3, -1.0, [3], [123456789.125])],
        "row_id long, label double, indices array<int>, vals array<double>",
    )
    lines = df.select("row_id", libsvm_line().alias("line"), F.lit(T0).alias("landed_at"), F.lit("x").alias("path"))
    back = FD.ingest_feed_lines(lines.select("path", F.col("row_id").alias("line_no"), "line", "landed_at"))
    got = {r.line_no: (r.label, r.indices, r.vals) for r in back.collect()}
    assert got == {1: (1.0, [0, 9], [0.1132847, 1e-7]), 2: (0.0, [], []), 3: (-1.0, [3], [123456789.125])}
    out = tempfile.mkdtemp(prefix="svmframe-test-")
    write_libsvm(df, os.path.join(out, "a"))
    write_libsvm(df, os.path.join(out, "a"))
    text = spark.read.text(os.path.join(out, "a")).collect()
    assert len(text) == 3 and all(r.value.strip() == r.value and r.value for r in text)
