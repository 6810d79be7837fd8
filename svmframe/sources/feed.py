"""Daily LIBSVM feed files stored as lines: ``(path, line_no, line, landed_at)``.

A feed line is identified by ``(path, line_no)``; repeated rows and later re-deliveries of a
file count once. Trailing blanks and carriage returns are ignored; empty and ``#`` lines are
skipped. A valid line is a decimal label followed by blank-separated ``i:v`` tokens with
``1 <= i <= FEED_WIDTH`` strictly ascending. Malformed lines carry the first fault met
reading left to right: ``bad_label``, ``bad_token``, ``bad_index`` or ``not_ascending``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from svmframe.functions.sparse import DECIMAL_PATTERN, is_decimal, with_columns_once

# Width of the URL feature space; 1-based feed indices run 1..FEED_WIDTH.
FEED_WIDTH = 3231961

FEED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
    ]
)

SPARSE_SCHEMA_DDL = (
    "path STRING, line_no BIGINT, day INT, label DOUBLE, size INT, indices ARRAY<INT>, vals ARRAY<DOUBLE>"
)

_TOKEN = "^[+-]?[0-9]+:" + DECIMAL_PATTERN + "$"
# A whole token (between blanks or the line end) that obeys the token grammar.
_GOOD_TOKEN = "(?<= )([+-]?[0-9]+:" + DECIMAL_PATTERN + ")(?= |$)"
FAULT_NAMES = {1: "bad_token", 2: "bad_index", 3: "not_ascending"}


def read_feed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read stored feed lines with an explicit schema (no inference, columns pruned at the scan)."""
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def distinct_feed_lines(lines: DataFrame) -> DataFrame:
    """One row per ``(path, line_no)``; copies and re-deliveries collapse (map-side first)."""
    return lines.groupBy("path", "line_no").agg(F.min("line").alias("line"))


def feed_day(path: Column | str = "path") -> Column:
    """The feed day: the number after ``day_`` in the path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"day_([0-9]+)", 1).try_cast("int")


def trim_line_end(line: Column) -> Column:
    """Drop trailing blanks and carriage returns."""
    return F.regexp_replace(line, r"[ \r]+$", "")


def token_scan(tokens: Column, width: int, *, allow_empty_value: bool = False) -> Column:
    """Scan ``i:v`` tokens left to right in one pass.

    Returns ``struct(fault INT, entries ARRAY<STRUCT<i BIGINT, v DOUBLE>>, max_i BIGINT)``
    where ``fault`` is 0 (valid), 1 (bad token), 2 (index outside 1..width) or 3 (index not
    above the previous one) for the first fault found; ``entries`` are the parsed tokens.
    Each token is parsed once and no lambda looks into another array, so the cost is linear
    in the number of tokens.
    """
    parsed = F.transform(
        tokens,
        lambda t: F.struct(
            t.rlike(_TOKEN).alias("ok"),
            F.regexp_extract(t, r"^([+-]?[0-9]+):", 1).try_cast("bigint").alias("i"),
            F.substring_index(t, ":", -1).try_cast("double").alias("v"),
        ),
    )
    init = F.struct(F.lit(0).alias("fault"), F.lit(0).cast("bigint").alias("prev"))

    def step(acc, x):
        bad_index = x["i"].isNull() | (x["i"] < 1) | (x["i"] > width)
        return (
            F.when(acc["fault"] != 0, acc)
            .when(~x["ok"], F.struct(F.lit(1).alias("fault"), acc["prev"].alias("prev")))
            .when(bad_index, F.struct(F.lit(2).alias("fault"), acc["prev"].alias("prev")))
            .when(x["i"] <= acc["prev"], F.struct(F.lit(3).alias("fault"), acc["prev"].alias("prev")))
            .otherwise(F.struct(F.lit(0).alias("fault"), x["i"].alias("prev")))
        )

    scan = F.aggregate(parsed, init, step)
    entries = F.transform(parsed, lambda x: F.struct(x["i"].alias("i"), x["v"].alias("v")))
    return F.struct(scan["fault"].alias("fault"), entries.alias("entries"), scan["prev"].alias("max_i"))


def fast_validity(text: Column, width: int) -> tuple[Column, Column, Column]:
    """Validity of a data line and its parsed tokens without per-token lambdas.

    A line is valid when every blank-separated token after the label matches the token
    grammar (counted with one regex scan of the line), the label is a decimal, all indices
    lie in 1..width, and the indices strictly ascend (equal to their sorted distinct set).
    Returns ``(valid, indices, values)`` with indices still 1-based.
    """
    n_tokens = F.size(F.split(text, " ")) - 1
    good_tokens = F.size(F.regexp_extract_all(text, F.lit(_GOOD_TOKEN), 1))
    idx = F.regexp_extract_all(text, F.lit(r" ([+-]?[0-9]+):"), 1).try_cast("array<bigint>")
    vals = F.regexp_extract_all(text, F.lit(r":([^ ]*)"), 1).try_cast("array<double>")
    in_range = (F.size(F.array_compact(idx)) == F.size(idx)) & F.coalesce(
        (F.array_min(idx) >= 1) & (F.array_max(idx) <= width), F.lit(True)
    )
    ascending = F.array_sort(F.array_distinct(idx)) == idx
    valid = is_decimal(F.substring_index(text, " ", 1)) & (good_tokens == n_tokens) & in_range & ascending
    return valid, idx, vals


def first_fault(text: Column, width: int) -> Column:
    """The first fault of a line that is not valid, reading left to right."""
    toks = F.split(text, " ")
    feats = F.slice(toks, 2, F.greatest(F.size(toks) - 1, F.lit(0)))
    scan = token_scan(feats, width)
    reason = F.when(~is_decimal(F.element_at(toks, 1)), F.lit("bad_label"))
    for code, name in FAULT_NAMES.items():
        reason = reason.when(scan["fault"] == code, F.lit(name))
    return reason


def parse_feed_lines(lines: DataFrame, width: int = FEED_WIDTH) -> DataFrame:
    """Parse each line; keeps all input columns and adds the parse result.

    Added columns: ``kind`` ('empty', 'comment' or 'data'), ``reason`` (NULL for valid data
    lines), ``day``, ``label``, ``size``, ``indices`` (0-based, nonzero values only), ``vals``,
    ``stored`` (nonzero values) and ``max_index`` (largest 1-based index, zero values included).
    The token-by-token fault scan runs only for lines that fail the fast validity check.
    """
    text = trim_line_end(F.col("line"))
    kind = F.when(text == "", F.lit("empty")).when(text.startswith("#"), F.lit("comment")).otherwise(F.lit("data"))
    df = with_columns_once(lines, {"_text": text})
    ok, idx, vals = fast_validity(F.col("_text"), width)
    df = with_columns_once(df, {"kind": kind.cast("string"), "_ok": ok, "_idx": idx, "_vals": vals})
    data = F.col("kind") == "data"
    valid = data & F.col("_ok")
    reason = F.when(~data | F.col("_ok"), F.lit(None).cast("string")).otherwise(first_fault(F.col("_text"), width))
    kept = F.filter(F.arrays_zip(F.col("_idx").alias("i"), F.col("_vals").alias("v")), lambda e: e["v"] != 0)
    df = with_columns_once(df, {"reason": reason, "_kept": F.when(valid, kept)})
    return df.select(
        *[c for c in lines.columns],
        "kind",
        "reason",
        feed_day("path").alias("day"),
        F.when(valid, F.substring_index("_text", " ", 1).try_cast("double")).alias("label"),
        F.when(valid, F.lit(width)).alias("size"),
        F.transform("_kept", lambda e: (e["i"] - 1).cast("int")).alias("indices"),
        F.transform("_kept", lambda e: e["v"]).alias("vals"),
        F.when(valid, F.size("_kept")).alias("stored"),
        F.when(valid, F.coalesce(F.array_max("_idx"), F.lit(0)).cast("int")).alias("max_index"),
    )


def ingest_feed_lines(lines: DataFrame, width: int = FEED_WIDTH) -> DataFrame:
    """One labelled sparse row per distinct valid feed line."""
    parsed = parse_feed_lines(distinct_feed_lines(lines), width)
    return parsed.where((F.col("kind") == "data") & F.col("reason").isNull()).select(
        "path", "line_no", "day", "label", "size", "indices", "vals"
    )


def feed_line_errors(lines: DataFrame, width: int = FEED_WIDTH) -> DataFrame:
    """Every distinct malformed feed line with its first fault, for the quarantine."""
    parsed = parse_feed_lines(distinct_feed_lines(lines), width)
    return parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def daily_feed_profile(lines: DataFrame, width: int = FEED_WIDTH) -> DataFrame:
    """Per feed day: data lines, valid/malformed, classes, stored values, files, landing range.

    One scan and one shuffle: the dedupe aggregate also keeps each line's first and last
    landing, so repeated deliveries still count toward the landing range.
    """
    distinct = lines.groupBy("path", "line_no").agg(
        F.min("line").alias("line"), F.min("landed_at").alias("_first"), F.max("landed_at").alias("_last")
    )
    parsed = parse_feed_lines(distinct, width)
    data = F.col("kind") == "data"
    valid = data & F.col("reason").isNull()
    out = parsed.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.count_if(data).alias("lines"),
        F.count_if(valid).alias("valid"),
        F.count_if(data & F.col("reason").isNotNull()).alias("malformed"),
        F.count_if(valid & (F.col("label") > 0)).alias("malicious"),
        F.count_if(valid & (F.col("label") < 0)).alias("benign"),
        F.coalesce(F.sum(F.when(valid, F.col("stored"))), F.lit(0)).alias("stored"),
        F.count_distinct("path").alias("files"),
        F.min("_first").alias("first_landed"),
        F.max("_last").alias("last_landed"),
    )
    return out.select(
        "day",
        *[F.col(c).cast("bigint").alias(c) for c in ("lines", "valid", "malformed", "malicious", "benign", "stored", "files")],
        "first_landed",
        "last_landed",
    )


def inferred_widths(lines: DataFrame, width: int = FEED_WIDTH) -> DataFrame:
    """Per file with a valid line: its valid lines and the largest index they use (0 if none)."""
    parsed = parse_feed_lines(distinct_feed_lines(lines), width)
    return (
        parsed.where((F.col("kind") == "data") & F.col("reason").isNull())
        .groupBy("path")
        .agg(F.count("*").alias("valid"), F.max("max_index").cast("int").alias("width"))
    )


def late_feed_files(lines: DataFrame, feed_start: str = "2026-03-02") -> DataFrame:
    """Per feed file: its day, first landing, number of deliveries and distinct lines, and its
    lag in days from the feed day's date (day 0 is ``feed_start``) to its first landing date
    (UTC). A file normally lands the day after its feed day (lag 1); ``late`` flags lag > 1.
    """
    per_file = lines.groupBy("path").agg(
        F.min("landed_at").alias("first_landed"),
        F.count_distinct("landed_at").alias("deliveries"),
        F.count_distinct("line_no").alias("lines"),
    )
    day = feed_day("path")
    feed_date = F.date_add(F.to_date(F.lit(feed_start)), day)
    # The UTC calendar date of the landing instant, whatever the session time zone.
    landed_date = F.date_from_unix_date(F.floor(F.unix_seconds("first_landed") / 86400).cast("int"))
    lag = F.datediff(landed_date, feed_date)
    return per_file.select(
        "path",
        day.alias("day"),
        "first_landed",
        F.col("deliveries").cast("bigint"),
        F.col("lines").cast("bigint"),
        lag.alias("lag_days"),
        (lag > 1).alias("late"),
    )
