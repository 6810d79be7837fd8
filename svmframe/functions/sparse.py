"""Expressions on sparse rows held as parallel ``indices`` / ``vals`` arrays.

They are higher-order array functions evaluated per row inside the JVM, so they stay on the
Catalyst/Tungsten path and touch stored entries only, never the full width.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as written in text files: optional sign, digits with an optional point
# (or a point and digits), optional exponent.
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(text) -> Column:
    """True when the whole string is one decimal number."""
    return _col(text).rlike("^" + DECIMAL_PATTERN + "$")


def nonzero_entries(indices="indices", vals="vals") -> tuple[Column, Column]:
    """The entries whose value is not 0, as ``(indices, vals)``; stored zeros are dropped."""
    z = F.filter(F.arrays_zip(_col(indices).alias("i"), _col(vals).alias("v")), lambda e: e["v"] != 0)
    return F.transform(z, lambda e: e["i"]), F.transform(z, lambda e: e["v"])


def nonzero_count(vals="vals") -> Column:
    """Number of stored values that are not 0."""
    return F.size(F.filter(_col(vals), lambda x: x != 0))


def truncate_entries(limit, indices="indices", vals="vals") -> tuple[Column, Column]:
    """Entries whose 0-based index is below ``limit``, in order, stored zeros included."""
    lim = limit if isinstance(limit, Column) else F.lit(limit)
    z = F.filter(F.arrays_zip(_col(indices).alias("i"), _col(vals).alias("v")), lambda e: e["i"] < lim)
    return F.transform(z, lambda e: e["i"]), F.transform(z, lambda e: e["v"])


def value_at(feature, indices="indices", vals="vals") -> Column:
    """The value stored at a 0-based ``feature`` index, or 0.0 when it is absent."""
    i, v = _col(indices), _col(vals)
    f = feature if isinstance(feature, Column) else F.lit(feature)
    pos = F.array_position(i, f)
    return F.when(pos > 0, F.element_at(v, pos.cast("int"))).otherwise(F.lit(0.0)).cast("double")


def densify(width: int, indices="indices", vals="vals") -> Column:
    """Full-width ``ARRAY<DOUBLE>`` of ``width`` values; entries at ``width`` or above are dropped."""
    if width < 1:
        return F.array().cast("array<double>")
    i, v = truncate_entries(width, indices, vals)
    # A one-row array binds the map, so it is built once and not for every position.
    held = F.array(F.map_from_arrays(i, v.cast("array<double>")))
    places = F.sequence(F.lit(0), F.lit(width - 1))
    return F.transform(held, lambda m: F.transform(places, lambda j: F.coalesce(F.try_element_at(m, j), F.lit(0.0))))[0]


def hash_unit(text) -> Column:
    """First 8 hex digits of ``md5(text)`` as an unsigned integer, divided by 2^32, in [0, 1)."""
    prefix = F.substring(F.md5(_col(text)), 1, 8)
    return F.conv(prefix, 16, 10).cast("bigint") / F.lit(4294967296.0)


def libsvm_line(label="label", indices="indices", vals="vals") -> Column:
    """LIBSVM text: the label, then ``i:v`` with 1-based ascending indices for nonzero values.

    Doubles are rendered by Spark's cast to string, which reads back to the same double.
    """
    ki, kv = nonzero_entries(indices, vals)
    tokens = F.transform(
        F.arrays_zip(ki.alias("i"), kv.alias("v")),
        lambda e: F.concat((e["i"] + 1).cast("string"), F.lit(":"), e["v"].cast("string")),
    )
    lbl = _col(label).cast("string")
    return F.when(F.size(tokens) == 0, lbl).otherwise(F.concat_ws(" ", lbl, F.array_join(tokens, " ")))


def vector_key(size="size", indices="indices", vals="vals") -> Column:
    """A 128-bit identity of the vector (two independent 64-bit hashes of its nonzero entries).

    Rows with equal keys hold the same vector, i.e. are at distance exactly 0.
    """
    return nonzero_key(size, *nonzero_entries(indices, vals))


def nonzero_key(size, indices, vals) -> Column:
    """``vector_key`` of entries that hold no stored zeros."""
    i, v = _col(indices), _col(vals)
    return F.struct(
        F.xxhash64(_col(size), i, v).alias("h1"),
        F.xxhash64(F.lit("svmframe"), v, i, _col(size)).alias("h2"),
    )


def with_columns_once(df, cols: dict):
    """Adds ``cols`` so that each is evaluated once per row.

    Catalyst inlines a computed column into every expression that reads it; for costly
    columns read several times (parsed token arrays, filtered entries) that repeats the work.
    Producing them through a one-element ``inline`` (a generator) keeps them as computed
    values that later expressions only read.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in cols.items()]))))
