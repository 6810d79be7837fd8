"""Removes long byte strings that occur more than once in a corpus.

Repeats are found in the order of all suffixes. The corpus is dealt into shards; each shard's
suffixes are sorted once into a Burrows-Wheeler transform, and transforms are merged by
refining their interleaving step by step. A merge reads only the two transforms: it never
sorts suffixes again, and the steps at which neighbours part give their common prefixes, so
repeated strings are the intervals that never part.

Which suffixes meet in one merge is decided by ``window_runs``: strings of the wanted length
that are equal share an anchor, so only texts around a shared anchor are merged, in bounded
groups, and texts without one never leave their place.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from svmframe.llm.common import Hasher, text_bytes
from svmframe.llm.window_runs import SEVERAL, Windows, cut_rows, row_key, unrepeated

#: Units in one shard's transform before merging.
SHARD_UNITS = 1 << 17


@dataclass
class Transform:
    """A shard's suffixes in order: the symbol before each, where it is, and whether it is
    equal to the suffix before it as far as compared.

    A symbol stands for ``step`` units, so ``rounds`` symbols cover the compared length.
    """

    before: np.ndarray
    place: np.ndarray
    same: np.ndarray


def _steps(width: int) -> tuple[int, int]:
    rounds = 1
    while rounds < 4 and width % (2 * rounds) == 0:
        rounds *= 2
    return width // rounds, rounds


def transform(strings: list[np.ndarray], places: list[int], width: int) -> Transform:
    """The transform of a shard; ``places`` numbers the first unit of each string."""
    step, rounds = _steps(width)
    size = np.array([len(s) + 1 for s in strings])
    first = np.cumsum(size) - size
    n = int(size.sum())
    units = np.zeros(n, np.uint64)
    left = np.zeros(n, np.int64)  # units from here to the string's end
    here = np.zeros(n, np.int64)
    for s, at, place in zip(strings, first, places, strict=True):
        units[at : at + len(s)] = s
        left[at : at + len(s) + 1] = np.arange(len(s), -1, -1)
        here[at : at + len(s) + 1] = np.arange(place, place + len(s) + 1)
    at = np.arange(n)
    symbol = np.zeros(n, np.uint64)
    full = np.flatnonzero(left >= step)
    symbol[full] = Hasher(units).of(full, full + step) | np.uint64(1)  # 0 is the end of a string
    before = np.zeros(n, np.uint64)
    before[full + step] = symbol[full]
    rank = np.unique(symbol, return_inverse=True)[1].astype(np.int64)
    length = step
    while length < width:
        after = np.zeros(n, np.int64)
        more = np.flatnonzero(left >= length)
        after[more] = rank[more + length] + 1
        rank = np.unique(rank * (n + 1) + after, return_inverse=True)[1].astype(np.int64)
        length *= 2
    order = at[np.argsort(rank, kind="stable")]
    ranked = rank[order]
    return Transform(before[order], here[order], np.r_[False, ranked[1:] == ranked[:-1]])


def merge(a: Transform, b: Transform, width: int) -> Transform:
    """Merges two transforms of strings compared over ``width`` units.

    After each step the interleaving is in order of one more symbol: suffixes move to where
    the symbol before them puts them, keeping their order otherwise.
    """
    na, nb = len(a.before), len(b.before)
    source = np.r_[np.zeros(na, bool), np.ones(nb, bool)]
    # Symbols as dense ranks that keep 0 first.
    ranks = np.unique(np.r_[np.zeros(1, np.uint64), a.before, b.before], return_inverse=True)[1][1:].astype(np.int32)
    ra, rb = ranks[:na], ranks[na:]
    block = np.zeros(na + nb, np.int32)
    for _ in range(_steps(width)[1]):
        symbol = np.empty(na + nb, np.int32)
        symbol[~source], symbol[source] = ra, rb
        order = np.argsort(symbol, kind="stable")
        source, symbol, block = source[order], symbol[order], block[order]
        parts = np.r_[False, (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])]
        block = np.cumsum(parts, dtype=np.int32)
    before, place = np.empty(na + nb, np.uint64), np.empty(na + nb, np.int64)
    before[~source], before[source] = a.before, b.before
    place[~source], place[source] = a.place, b.place
    return Transform(before, place, np.r_[False, block[1:] == block[:-1]])


def repeated_windows(strings: list[np.ndarray], weights: list[int], width: int, owners: list[int] | None = None, shard_units: int = SHARD_UNITS) -> list[np.ndarray]:
    """For each string, which of its windows of ``width`` units occur at least twice in all
    strings; a string of weight 2 stands for two. With ``owners``, a window
    must occur in strings of at least ``SEVERAL`` owners, and a string's weight is how many hold it."""
    size = np.array([len(s) + 1 for s in strings])
    first = np.cumsum(size) - size
    limit = min(shard_units, max(1, int(size.sum()) // 2))
    shards, at = [], 0
    while at < len(strings):
        to = max(at + 1, int(np.searchsorted(first, first[at] + limit)))
        shards.append(transform(strings[at:to], first[at:to].tolist(), width))
        at = to
    while len(shards) > 1:
        pairs = [merge(a, b, width) for a, b in zip(shards[::2], shards[1::2], strict=False)]
        shards = pairs + shards[2 * len(pairs) :]
    whole = shards[0]
    weight = np.repeat(np.asarray(weights), size)[whole.place]
    heads = np.flatnonzero(~whole.same)
    if owners is None:
        total = np.add.reduceat(weight, heads)
    else:
        owner = np.repeat(np.asarray(owners), size)[whole.place]
        group = np.cumsum(~whole.same) - 1
        order = np.lexsort((owner, group))
        new = np.r_[True, (owner[order][1:] != owner[order][:-1]) | (group[order][1:] != group[order][:-1])]
        total = np.maximum(np.maximum.reduceat(weight, heads), np.bincount(group[order][new]))
    flag = np.zeros(int(size.sum()), bool)
    flag[whole.place] = np.repeat(total >= (2 if owners is None else SEVERAL), np.diff(np.r_[heads, len(weight)]))
    return [flag[f : f + len(s) - width + 1] for f, s in zip(first, strings, strict=True)]


def remove_repeated_bytes(docs: DataFrame, width: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cuts every byte covered by a string of ``width`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes; matches never cross rows, overlaps count, and strings are judged on
    the input. A null text is empty; an empty or short text stays as it is; a null id and
    repeated ids are allowed (each row is judged by its own text).

    Returns the columns of ``docs`` plus ``kept`` (binary, the bytes left), ``n_bytes`` and
    ``spans`` (removed runs as ``start, end``). Input columns of these names are left out.
    """
    spec = Windows(width=width, gram=max(1, width // 5), words=False)

    def compare(groups):
        flat = [run for group in groups for run in group]
        flags = iter(repeated_windows([r[0] for r in flat], [r[2] for r in flat], width))
        return [[next(flags) for _ in group] for group in groups]

    key = row_key(id_col, text_col)
    rows = docs.select(key.alias("id"), F.col(text_col).cast("string").alias("text"))
    lone = unrepeated(rows, spec, compare)
    fields = [
        T.StructField("kept", T.BinaryType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
    ]
    return cut_rows(docs, lone, key, text_col, spec, fields, _cut_bytes)


def _cut_bytes(texts: pa.Array, cover: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    raw, _ = text_bytes(texts)
    kept = np.r_[0, np.cumsum(~cover)][offsets]
    begins, ends = cover.copy(), cover.copy()
    begins[1:] &= ~cover[:-1]
    ends[:-1] &= ~cover[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(cover))]
    begins[cuts], ends[cuts - 1] = cover[cuts], cover[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    span_rows = np.searchsorted(start, offsets)
    base = np.repeat(offsets[:-1], np.diff(span_rows))
    spans = pa.StructArray.from_arrays([pa.array(start - base), pa.array(end - base)], ["start", "end"])
    body = raw[~cover].tobytes()
    return {
        "kept": pa.array([body[a:b] for a, b in zip(kept[:-1].tolist(), kept[1:].tolist(), strict=True)], pa.binary()),
        "n_bytes": pa.array(np.diff(offsets)),
        "spans": pa.ListArray.from_arrays(pa.array(span_rows, pa.int32()), spans),
    }
