"""Principal components of standardised dense rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A variance below this is rounding.
LEAST_VARIANCE = 1e-9


def principal_components(dense: DataFrame, width: int) -> DataFrame:
    """Variance held by each component of ``features`` (``width`` values a row).

    Every feature is centred and divided by its population deviation; one with the same value
    throughout becomes 0. Tasks sum the products of their rows, and only the ``width`` x
    ``width`` sums reach the driver.

    Returns ``component`` (from 1, largest variance first), ``variance``, ``share`` and
    ``cumulative`` (both NULL if every feature is constant); no row for an empty table.
    """
    schema = "component int, variance double, share double, cumulative double"
    at = [F.col("features")[j] for j in range(width)]
    stats = dense.agg(F.count("*"), *(f(c) for f in (F.avg, F.stddev_pop, F.min, F.max) for c in at)).first()
    n = stats[0]
    if not n:
        return dense.sparkSession.createDataFrame([], schema)
    mean, deviation, least, most = np.array(stats[1:], dtype=float).reshape(4, width)
    scale = np.where((least < most) & (deviation > 0), 1 / np.where(deviation > 0, deviation, 1), 0.0)

    def products(batches):
        total = np.zeros((width, width))
        for batch in batches:
            rows = (batch.column("features").flatten().to_numpy().reshape(-1, width) - mean) * scale
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width)), pa.array(total.ravel())], ["place", "value"])

    parts = dense.select(F.col("features").cast("array<double>").alias("features")).mapInArrow(products, "place bigint, value double")
    covariance = np.zeros(width * width)
    for place, value in parts.groupBy("place").agg(F.sum("value")).collect():
        covariance[place] = value / n
    found = np.linalg.eigvalsh(covariance.reshape(width, width))[::-1]
    variance = np.where(found < LEAST_VARIANCE, 0.0, found)
    whole = variance.sum()
    share = variance / whole if whole else [None] * width
    running = np.cumsum(variance) / whole if whole else [None] * width
    rows = [(i + 1, float(v), None if s is None else float(s), None if c is None else float(c)) for i, (v, s, c) in enumerate(zip(variance, share, running, strict=True))]
    return dense.sparkSession.createDataFrame(rows, schema)
