"""Writers and file readers: reruns overwrite, and written files read back to the same rows."""

import os
import tempfile

from pyspark.sql import functions as F

from svmframe.plans.feed_jobs import export_dense, knn_study_sample, run_feed_ingest, write_knn_study_sample
from svmframe.sources.libsvm_files import read_libsvm_files, read_libsvm_mllib, read_text_lines
from tests.test_sources import FEED, FEED_SCHEMA


def _fresh():
    return tempfile.mkdtemp(prefix="svmframe-test-")


def test_feed_ingest_writes_partitions_and_quarantine(spark):
    work = _fresh()
    src = os.path.join(work, "lines")
    spark.createDataFrame(FEED, FEED_SCHEMA).write.parquet(src)
    table, quarantine = os.path.join(work, "table"), os.path.join(work, "quarantine")
    for _ in range(2):
        run_feed_ingest(spark, src, table, quarantine)
    assert os.path.isdir(os.path.join(table, "day=3"))
    assert spark.read.parquet(table).count() == 4
    q = spark.read.parquet(quarantine)
    assert q.count() == 8 and set(q.columns) == {"path", "line_no", "line", "reason"}


def test_study_sample_round_trips_through_libsvm_text(spark):
    work = _fresh()
    src = os.path.join(work, "lines")
    spark.createDataFrame(FEED, FEED_SCHEMA).write.parquet(src)
    out = os.path.join(work, "sample")
    write_knn_study_sample(spark, src, out, limit=8, n=1)
    lines = [r.value for r in spark.read.text(out).collect()]
    assert lines and lines[0] != ""
    want = knn_study_sample(spark.read.parquet(src), limit=8, n=1)
    assert sorted(r.label for r in want.collect()) == [0.0, 1.0]
    back = read_libsvm_files(spark, out, width=8).collect()
    assert sorted((r.label, tuple(r.indices), tuple(r.vals)) for r in back) == sorted(
        (r.label, tuple(r.indices), tuple(r.vals)) for r in want.collect()
    )
    mllib = read_libsvm_mllib(spark, out, num_features=8).collect()
    assert sorted((r.label, tuple(r.indices), tuple(r.vals)) for r in mllib) == sorted(
        (r.label, tuple(r.indices), tuple(r.vals)) for r in want.collect()
    )


def test_text_lines_are_numbered_per_file(spark):
    work = _fresh()
    for name, n in (("a.txt", 5), ("b.txt", 3)):
        with open(os.path.join(work, name), "w") as fh:
            fh.write("\n".join(f"{name}-{i}" for i in range(1, n + 1)) + "\n")
    got = sorted((os.path.basename(r.path), r.line_no, r.line) for r in read_text_lines(spark, work).collect())
    assert got == sorted([("a.txt", i, f"a.txt-{i}") for i in range(1, 6)] + [("b.txt", i, f"b.txt-{i}") for i in range(1, 4)])


def test_dense_export_has_width_and_label_last(spark):
    rows = spark.createDataFrame([(1, 1.0, [0, 3, 80], [0.5, 2.0, 9.0])], "row_id long, label double, indices array<int>, vals array<double>")
    out = os.path.join(_fresh(), "dense")
    export_dense(rows.withColumn("size", F.lit(100)), out, width=4)
    assert spark.read.text(out).first().value == "0.5, 0.0, 0.0, 2.0, 1.0"


def _dense_lines(spark):
    # Made-up dense rows: 76 features then the label; line 3 is malformed.
    rows = []
    for i in range(1, 13):
        feats = [float((i * j) % 5) / 4 for j in range(76)]
        rows.append(("dense/b.csv", i, ", ".join(str(x) for x in feats + [float(i % 2)])))
    rows[2] = ("dense/b.csv", 3, "1.0, 2.0")
    return spark.createDataFrame(rows, "path string, line_no long, line string")


def test_dense_study_writes_reports_and_quarantine(spark):
    from svmframe.plans.feed_jobs import run_dense_study

    out = _fresh()
    run_dense_study(_dense_lines(spark), out)
    assert spark.read.parquet(os.path.join(out, "quarantine")).count() == 1
    acc = {r.split: r.total for r in spark.read.parquet(os.path.join(out, "accuracy")).collect()}
    assert acc["test"] == 3 and acc["train"] == 8
    assert spark.read.parquet(os.path.join(out, "confusion")).count() >= 1
    assert spark.read.parquet(os.path.join(out, "report")).where("entry = 'accuracy'").count() == 1
