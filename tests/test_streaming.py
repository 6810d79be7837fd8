"""Streaming ingest and per-day profile on small landing files built by the test."""

import math
import os
import tempfile
from svmframe.streaming.feed_trainer import read_model, start_feed_trainer
from tests.test_sources import FEED_SCHEMA, T0, T1

# A made-up late file of another day, and a re-delivery of one already-landed line.
LATE = [
    ("feed/day_001/chunk_000.svm", 1, "+1 7:1", T1),
    ("feed/day_001/chunk_000.svm", 2, "-1 0:1", T1),
    ("feed/day_003/chunk_000.svm", 1, "-1 2:0.5 3:1 8:4.1e-06", T1),
]


def _land(spark, rows, landing):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_trainer_counts_each_line_once(spark):
    work = tempfile.mkdtemp(prefix="svmframe-stream-")
    landing, model, ckpt = (os.path.join(work, p) for p in ("landing", "model", "ckpt"))
    # Made-up lines; the first one is delivered three times.
    first = [("feed/day_001/a.svm", 1, "+1 1:1 2:0.5", T0), ("feed/day_001/a.svm", 2, "-1 2:1 3:0.0", T0), ("feed/day_001/a.svm", 3, "-1 0:1", T0)]
    _land(spark, first + first[:1], landing)
    start_feed_trainer(spark, landing, model, ckpt, width=4).awaitTermination()
    _land(spark, [first[0][:3] + (T1,), ("feed/day_000/b.svm", 7, "+1 2:1", T1)], landing)
    start_feed_trainer(spark, landing, model, ckpt, width=4).awaitTermination()
    got = {r.feature: (r.benign, r.malicious, round(r.weight, 9)) for r in read_model(spark, model).collect()}
    # Three set features in malicious lines and one in benign ones.
    want = {-1: (1, 2, math.log(2)), 0: (0, 1, math.log(2 / 7) - math.log(1 / 5)), 1: (1, 2, math.log(3 / 7) - math.log(2 / 5))}
    assert got == {f: (b, m, round(w, 9)) for f, (b, m, w) in want.items()}
