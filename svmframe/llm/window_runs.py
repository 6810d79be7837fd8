"""Finds fixed-length windows that occur more than once in a corpus, without listing them all.

A window is ``width`` consecutive units (bytes or words) of one text. Each window has an
anchor: the smallest hash among its short grams. Neighbouring windows mostly share their
anchor, so a text falls into few runs of windows, and equal windows always have equal anchors.

1. Every run is reduced to (anchor, fingerprint of its units, row id) and counted per
   fingerprint. Counting combines on the map side, so copies and hot passages shrink before
   the shuffle. All windows of a run that occurs again are repeats; nothing more is sent.
2. Only runs that share their anchor with a different run can still hold repeats: these are
   the ends of repeated passages. Their units are fetched and compared per anchor by the
   caller's method, in bounded groups.
3. Where many different runs meet at one anchor (a passage in very many texts), their windows
   are counted one by one, again with map-side combining, so no task holds the whole group.

The result lists, per row id, the windows that are *not* repeats; all others are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from svmframe.llm.common import BASE, BYTE_VALUES, Hasher, batches_of, chunks_of, discard, map_arrow, mix64, stored, text_bytes, with_fields, word_units

#: Different runs at one anchor that are compared as one group; windows of larger groups are counted one by one.
GROUP_RUNS = 4096
#: Units of runs that are compared at once.
GROUP_UNITS = 1 << 18
#: Mask of a run of any length in which every window is a repeat: missing bits are 0.
REPEATS_ONLY = b"\0"
#: Different row ids that must hold a window for it to be a repeat, where one other isn't enough.
SEVERAL = 3


@dataclass(frozen=True)
class Windows:
    """What a window is, and when it counts as a repeat.

    ``earlier``: only if it also occurs under a smaller row id. ``apart``: only if it occurs
    under at least ``SEVERAL`` row ids. Else if it occurs anywhere else.
    """

    width: int
    gram: int
    words: bool
    earlier: bool = False
    apart: bool = False

    def read(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The units of all texts in a row as they are sent (bytes, or hashes of words), and the row offsets."""
        raw, offsets = text_bytes(column)
        return word_units(raw, offsets) if self.words else (raw, offsets)

    def units(self, sent: np.ndarray) -> np.ndarray:
        return sent if self.words else BYTE_VALUES[sent]


def grams(units: np.ndarray, k: int) -> np.ndarray:
    """Hash of the ``k`` units from each position."""
    done, result, step, length = 0, None, units, 1
    while True:
        if k & length:
            if result is None:
                result = step
            else:
                n = len(units) - done - length + 1
                result = result[:n] * BASE ** np.uint64(length) + step[done : done + n]
            done += length
        if done == k:
            return mix64(result)
        step = step[:-length] * BASE ** np.uint64(length) + step[length:]
        length *= 2


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    length = 1
    while 2 * length <= width:
        x = np.minimum(x[:-length], x[length:])
        length *= 2
    return x if length == width else np.minimum(x[: len(x) - (width - length)], x[width - length :])


@dataclass
class Runs:
    start: np.ndarray  # first window
    count: np.ndarray  # windows
    anchor: np.ndarray
    mark: np.ndarray  # fingerprint of all units that its windows cover
    again: np.ndarray  # its anchor occurs twice inside, so it may repeat itself
    row: np.ndarray
    hasher: Hasher


def find_runs(units: np.ndarray, offsets: np.ndarray, spec: Windows) -> Runs | None:
    w = spec.width
    if len(units) < w or np.max(np.diff(offsets)) < w:
        return None
    gram = grams(units, spec.gram)
    least = sliding_min(gram, w - spec.gram + 1)
    row = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))
    inside = row[: len(least)] == row[w - 1 :]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | ~inside[:-1]
    last = np.ones(len(least), bool)
    last[:-1] = new[1:] | ~inside[1:]
    start, end = np.flatnonzero(new & inside), np.flatnonzero(last & inside) + 1
    anchor, count = least[start], end - start
    hasher = Hasher(units)
    again = np.zeros(len(start), bool)
    if not (spec.earlier or spec.apart):
        few = np.flatnonzero(count > 1)
        span = count[few] + w - spec.gram
        first = np.cumsum(span) - span
        at = np.arange(int(span.sum()), dtype=np.int64) + np.repeat(start[few] - first, span)
        same = gram[at] == np.repeat(anchor[few], span)
        if len(few):
            again[few] = np.add.reduceat(same, first, dtype=np.int32) > 1
    return Runs(start, count, anchor, hasher.of(start, end + w - 1), again, row[start], hasher)


def _signed(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64))


def _slices(batch: pa.RecordBatch, spec: Windows):
    for part in batches_of(batch, "text"):
        sent, offsets = spec.read(part.column("text"))
        yield part, sent, find_runs(spec.units(sent), offsets, spec)


def unrepeated(docs: DataFrame, spec: Windows, compare: Callable) -> DataFrame:
    """Per row id of ``docs`` (``id bigint, text``), the windows that are not repeats.

    ``compare(groups)`` gets a list of groups, one per anchor; each is a list of
    ``(units, windows, weight, id)``, and it returns for each group a list of boolean arrays
    that tell which windows are repeats.

    Returns ``id, whole`` (fingerprints of runs without repeats), ``partly`` (fingerprint and
    one bit per window, 1 for those without a repeat; it overrules ``whole``) and ``single``
    (hashes of windows).
    """

    def emit(batch):
        for part, _, runs in _slices(batch, spec):
            if runs is not None:
                ids = part.column("id").take(pa.array(runs.row))
                yield pa.RecordBatch.from_arrays([_signed(runs.anchor), _signed(runs.mark), ids, pa.array(runs.again)], ["anchor", "mark", "id", "again"])

    made: list[str] = []
    found = map_arrow(docs, emit, "anchor long, mark long, id long, again boolean")
    if spec.apart:
        found = found.distinct()
    # While fewer than SEVERAL ids hold something, the least and the largest are all of them.
    least = SEVERAL if spec.apart else 2
    holders = F.when(F.col("n") < SEVERAL, F.array_distinct(F.array("id", "last"))).otherwise(F.array("id")) if spec.apart else F.array("id")
    columns = ["n", "id", *(["last"] if spec.apart else []), *([] if spec.earlier or spec.apart else ["again"])]
    counted = found.groupBy("anchor", "mark").agg(F.count("*").alias("n"), F.min("id").alias("id"), F.max("id").alias("last"), F.max("again").alias("again"))
    owners = stored(counted.select("anchor", "mark", *columns), "runs", made)
    shared = owners.groupBy("anchor").agg(F.count("*").alias("rivals")).where("rivals > 1")
    open_ = F.col("rivals").isNotNull() | F.col("again") if "again" in columns else F.col("rivals").isNotNull()
    # Only runs that have to be compared are written again; their masks overrule the list of whole runs.
    contested = owners.join(shared, "anchor", "left" if "again" in columns else "inner").where(open_)
    contested = stored(contested.select(F.explode(holders).alias("id"), "anchor", "mark", F.least("n", F.lit(least)).cast("int").alias("n"), F.coalesce("rivals", F.lit(1)).alias("rivals")), "contested-runs", made)
    wanted = contested.groupBy("id").agg(F.collect_list(F.struct("mark", "n", "rivals")).alias("wanted"))
    texts = docs.join(wanted.withColumnRenamed("id", "_id"), F.col("id").eqNullSafe(F.col("_id"))).select("id", "text", "wanted")

    def fetch(batch):
        for part, sent, runs in _slices(batch, spec):
            if runs is None:
                continue
            wants = part.column("wanted")
            sizes = np.asarray(wants.value_lengths().fill_null(0))
            flat = wants.flatten()
            mark = np.asarray(flat.field("mark")).view(np.uint64)
            row = np.repeat(np.arange(len(sizes)), sizes)
            # Match on row and fingerprint; one occurrence of a run is enough.
            key = mix64(mark + row.astype(np.uint64))
            own = mix64(runs.mark + runs.row.astype(np.uint64))
            order = np.argsort(own, kind="stable")
            at = np.searchsorted(own[order], key)
            ok = (at < len(order)) & (own[order[np.minimum(at, len(order) - 1)]] == key)
            pick, src = order[at[ok]], np.flatnonzero(ok)
            n, rivals = np.asarray(flat.field("n"))[src], np.asarray(flat.field("rivals"))[src]
            ids = part.column("id").take(pa.array(row[src]))
            crowd = rivals > GROUP_RUNS
            small = np.flatnonzero(~crowd)
            body = [sent[runs.start[r] : runs.start[r] + runs.count[r] + spec.width - 1].tobytes() for r in pick[small]]
            yield pa.RecordBatch.from_arrays(
                [_signed(runs.anchor[pick[small]]), _signed(runs.mark[pick[small]]), ids.take(pa.array(small)), pa.array(n[small], pa.int32()), pa.array(body, pa.binary())],
                ["anchor", "mark", "id", "n", "units"],
            )
            if crowd.any():
                big = np.flatnonzero(crowd)
                count = runs.count[pick[big]]
                at = np.arange(int(count.sum())) + np.repeat(runs.start[pick[big]] - (np.cumsum(count) - count), count)
                yield pa.RecordBatch.from_arrays(
                    [_signed(runs.hasher.of(at, at + spec.width)), pa.nulls(len(at), pa.int64()), ids.take(pa.array(np.repeat(big, count))), pa.array(np.repeat(n[big], count), pa.int32()), pa.nulls(len(at), pa.binary())],
                    ["anchor", "mark", "id", "n", "units"],
                )

    fetched = stored(map_arrow(texts, fetch, "anchor long, mark long, id long, n int, units binary"), "window-texts", made)
    singles = fetched.where("mark is null")
    if spec.apart:
        singles = singles.groupBy("anchor", "id").agg(F.max("n").alias("n"))
    singles = singles.groupBy("anchor").agg((F.greatest(F.count("*"), F.max("n")) if spec.apart else F.sum("n")).alias("n"), F.min("id").alias("id"), F.max("id").alias("last"))
    if not spec.earlier:
        singles = singles.where(F.col("n") < least)
    singles = singles.select("anchor", F.explode(holders).alias("id"))

    def judge(batches):
        """Compares the groups, which come in order of anchor; the last one read may go on."""
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            anchors = held.column("anchor").to_numpy()
            if cut := int(np.searchsorted(anchors, anchors[-1])):
                yield from _judged(held.slice(0, cut), compare, spec)
                held = held.slice(cut)
        if held is not None:
            yield from _judged(held, compare, spec)

    groups = fetched.where("mark is not null").repartition("anchor").sortWithinPartitions("anchor")
    partly = groups.mapInArrow(judge, "id long, mark long, mask binary")
    null = F.lit(None)
    whole = owners if spec.earlier else owners.where(F.col("n") < least)
    crowded = contested.where(F.col("rivals") > GROUP_RUNS).select("id", "mark", F.lit(REPEATS_ONLY).alias("mask"))
    rows = (
        whole.select(F.explode(holders).alias("id"), F.col("mark").alias("whole"), null.cast("struct<mark:bigint,mask:binary>").alias("partly"), null.cast("bigint").alias("single"))
        .unionByName(partly.unionByName(crowded).select("id", null.cast("bigint").alias("whole"), F.struct("mark", "mask").alias("partly"), null.cast("bigint").alias("single")))
        .unionByName(singles.select("id", null.cast("bigint").alias("whole"), null.cast("struct<mark:bigint,mask:binary>").alias("partly"), F.col("anchor").alias("single")))
    )
    lists = stored(rows.groupBy("id").agg(*(F.collect_list(c).alias(c) for c in ("whole", "partly", "single"))), "unrepeated-runs")
    discard(docs.sparkSession, made)
    return lists


def _judged(table: pa.Table, compare: Callable, spec: Windows):
    """Masks of the runs in ``table``; ``REPEATS_ONLY`` stands for a run without any other window."""
    anchors = table.column("anchor").to_numpy()
    edges = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1], True])
    kind = np.uint64 if spec.words else np.uint8
    runs = [
        (units := spec.units(np.frombuffer(u, kind)), len(units) - spec.width + 1, n, id_)
        for u, n, id_ in zip(*(table.column(c).to_pylist() for c in ("units", "n", "id")), strict=True)
    ]
    marks = table.column("mark").to_numpy()
    total = np.r_[0, np.cumsum([len(r[0]) for r in runs])][edges]
    for a, b in chunks_of(total, GROUP_UNITS):
        repeats = [m for group in compare([runs[x:y] for x, y in zip(edges[a:b], edges[a + 1 : b + 1], strict=True)]) for m in group]
        at = np.arange(edges[a], edges[b])
        masks = [REPEATS_ONLY if m.all() else np.packbits(~m).tobytes() for m in repeats]
        yield pa.RecordBatch.from_arrays([pa.array([runs[i][3] for i in at], pa.int64()), pa.array(marks[at]), pa.array(masks, pa.binary())], ["id", "mark", "mask"])


def covered(part: pa.RecordBatch, spec: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Which units of the rows of ``part`` (``text, whole, partly, single``) lie in a repeated
    window, and the row offsets."""
    sent, offsets = spec.read(part.column("text"))
    units = spec.units(sent)
    runs = find_runs(units, offsets, spec)
    hit = np.zeros(len(units) + 1, np.int32)
    if runs is None:
        return hit[:-1].astype(bool), offsets
    salt = runs.row.astype(np.uint64)

    def keys(column, field=None):
        lengths = np.asarray(column.value_lengths().fill_null(0))
        flat = column.flatten()
        values = np.asarray(flat.field(field) if field else flat).view(np.uint64)
        return mix64(values + np.repeat(np.arange(len(lengths)), lengths).astype(np.uint64)), flat

    own = mix64(runs.mark + salt)
    repeated = ~np.isin(own, keys(part.column("whole"))[0])
    at = np.arange(int(runs.count.sum())) + np.repeat(runs.start - (np.cumsum(runs.count) - runs.count), runs.count)
    flag = np.repeat(repeated, runs.count)
    first = np.cumsum(runs.count) - runs.count
    known, flat = keys(part.column("partly"), "mark")
    if len(known):
        masks = dict(zip(known.tolist(), flat.field("mask").to_pylist(), strict=True))
        for r in np.flatnonzero(np.isin(own, known)):
            flag[first[r] : first[r] + runs.count[r]] = np.unpackbits(np.frombuffer(masks[int(own[r])], np.uint8), count=runs.count[r]) == 0
    lone, _ = keys(part.column("single"))
    if len(lone):
        row = np.repeat(salt, runs.count)
        flag &= ~np.isin(mix64(runs.hasher.of(at, at + spec.width) + row), lone)
    starts = at[flag]
    hit = np.bincount(starts, minlength=len(hit)) - np.bincount(starts + spec.width, minlength=len(hit))
    return np.cumsum(hit[:-1]) > 0, offsets


def row_key(id_col: str, text_col: str) -> Column:
    """The row's id; rows without one come after all others, and only equal texts among them share a key."""
    own = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64(F.col(text_col).cast("string")), 2)
    return F.coalesce(F.col(id_col).cast("bigint"), own)


def with_cover(docs: DataFrame, lone: DataFrame, key: str) -> DataFrame:
    """``docs`` with the columns of :func:`unrepeated` joined on."""
    return docs.join(lone.withColumnRenamed("id", "_key"), F.col(key) == F.col("_key"), "left").drop("_key")


def cut_rows(docs: DataFrame, lone: DataFrame, key: Column, text_col: str, spec: Windows, fields: list[T.StructField], cut: Callable) -> DataFrame:
    """Applies ``cut(texts, cover, offsets)`` to the covered units of each slice of rows; it
    returns the columns ``fields`` by name, which follow those of ``docs``."""
    schema = with_fields(docs.schema, fields)
    names = schema.fieldNames()
    # Input columns travel as one, so their names can't clash with others.
    packed = with_cover(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), key.alias("key")), lone, "key")

    def run(batch):
        rows = batch.column("row")
        columns = dict(zip((f.name for f in rows.type), rows.flatten(), strict=True))
        places = list(columns)
        found = [batch.column(c) for c in ("whole", "partly", "single")]
        whole = pa.RecordBatch.from_arrays([columns[text_col], *found, *columns.values()], ["text", "whole", "partly", "single", *(f"row {c}" for c in places)])
        for part in batches_of(whole, "text"):
            cover, offsets = covered(part, spec)
            made = cut(part.column("text"), cover, offsets)
            yield pa.RecordBatch.from_arrays([made[n] if n in made else part.column(f"row {n}") for n in names], names)

    return map_arrow(packed, run, schema)
