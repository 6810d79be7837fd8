"""CSV files with a header line, typed by what they hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svmframe.functions.sparse import is_decimal


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Headed CSV files as one table; names come from the header, types from all values of all files.

    A column whose values are all whole numbers is BIGINT, one whose values are all numbers is
    DOUBLE, and any other is STRING: dates, times and identifiers such as ``1-2`` stay as they are
    written. Empty fields are NULL and don't affect the type; a column without any value is
    STRING. Text keeps its blanks, and a quoted field may hold commas, doubled quotes and line
    breaks, which is why each file is read by one task. The files are read twice, once for the types.
    """
    text = spark.read.csv(path, header=True, inferSchema=False, multiLine=True, quote='"', escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    if not text.columns:
        return text
    # Columns are reached by place: a header may hold any characters.
    plain = text.toDF(*(f"c{i}" for i in range(len(text.columns))))
    checks = []
    for c in plain.columns:
        filled = F.col(c).isNotNull()
        whole = F.col(c).rlike("^[+-]?[0-9]+$") & F.col(c).try_cast("bigint").isNotNull()
        checks += [F.bool_and(F.when(filled, whole)).alias(f"{c}_whole"), F.bool_and(F.when(filled, is_decimal(c))).alias(f"{c}_number")]
    found = plain.agg(*checks).first()
    kinds = {c: "bigint" if found[f"{c}_whole"] else "double" if found[f"{c}_number"] else "string" for c in plain.columns}
    return plain.select(*(F.col(c).cast(k) for c, k in kinds.items())).toDF(*text.columns)
