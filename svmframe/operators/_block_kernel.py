"""NumPy kernel that finds the nearest train rows of each query row, chunk by chunk.

Spark packs the rows of both sides into compressed chunks and pairs every query chunk with every
train chunk (see ``neighbors``); this module computes the distances of each pair of chunks and
keeps, per query, the candidates that can still be among its k nearest. Work grows with stored
values, not with the feature width:

* ``|q|^2 + |t|^2 - 2 q.t`` only rules pairs out. Features that many rows of the query chunk use go
  through a dense matrix product, rare ones are multiplied cell by cell. The product runs in single
  precision and its largest possible error is taken off, so that no near row is lost; where values are
  too large or too close for that, it is repeated in double precision.
* Pairs that may be nearer than a query's k-th candidate so far are computed exactly as the sum of
  squared differences over the union of their entries, so returned distances carry no
  cancellation error. Every further chunk meets a tighter bound.
* Rows with the same 128-bit vector key are identical (distance exactly 0). At most k copies of
  one train vector per chunk can matter (copies tie and are ordered by the tie key), so extra
  copies are dropped when rows are packed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A feature goes to the dense product when at least this share of the query chunk uses it.
_HEAD_SHARE = 1.0 / 32.0
_MAX_HEAD = 2048
# Upper bound on cell products materialised at once for the other features.
_TAIL_CHUNK = 20_000_000
# Rows of each side handled at once.
CHUNK_ROWS = 3000
# Pairs whose distance is computed exactly at once.
EXACT_PAIRS = 200_000
# Pairs returned at once when all are asked for.
PAIRS_PER_BATCH = 500_000


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenation of ``arange(s, s + c)`` for every (s, c)."""
    total = int(counts.sum())
    if total == 0:
        return np.zeros(0, dtype=np.int64)
    shift = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return np.arange(total, dtype=np.int64) + shift


def _ranks(values: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.unique(values.to_numpy(zero_copy_only=False), return_inverse=True)[1].reshape(-1)


def _without_extra_copies(rows: pa.Table, k: int) -> pa.Table:
    """At most ``k`` copies of each vector, those with the first tie keys."""
    h1, h2 = (rows.column(c).to_numpy() for c in ("h1", "h2"))
    order = np.lexsort((_ranks(rows.column("tie")), h2, h1))
    a, b = h1[order], h2[order]
    start = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
    first = np.repeat(start, np.diff(np.r_[start, len(order)]))
    keep = np.sort(order[np.arange(len(order)) - first < k])
    return rows if len(keep) == rows.num_rows else rows.take(pa.array(keep))


def _to_bytes(rows: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_table(rows.combine_chunks())
    return sink.getvalue().to_pybytes()


def pack_rows(batches, groups: list[str], copies: int | None, schema: pa.Schema):
    """Packs rows into chunks of up to ``CHUNK_ROWS`` rows of one group: ``*groups, chunk``.

    With ``copies``, a chunk keeps at most that many copies of one vector.
    """
    waiting: dict[tuple, list[pa.Table]] = {}

    def packed(key: tuple, rows: pa.Table) -> pa.RecordBatch:
        body = rows.drop_columns(groups) if groups else rows
        if copies is not None:
            body = _without_extra_copies(body.combine_chunks(), copies)
        return pa.RecordBatch.from_arrays([pa.array([v], schema.field(i).type) for i, v in enumerate((*key, _to_bytes(body)))], schema=schema)

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        places: dict[tuple, list[int]] = {}
        if groups:
            for i, key in enumerate(zip(*(rows.column(g).to_pylist() for g in groups), strict=True)):
                places.setdefault(key, []).append(i)
        for key, part in ((key, rows.take(pa.array(at))) for key, at in places.items()) if groups else [((), rows)]:
            held = pa.concat_tables([*waiting.pop(key, []), part])
            while held.num_rows >= CHUNK_ROWS:
                yield packed(key, held.slice(0, CHUNK_ROWS))
                held = held.slice(CHUNK_ROWS)
            if held.num_rows:
                waiting[key] = [held]
    for key, parts in waiting.items():
        yield packed(key, parts[0])


class _Chunk:
    """The rows of one packed chunk as flat arrays of their entries."""

    def __init__(self, packed: bytes):
        self.rows = pa.ipc.open_stream(packed).read_all().combine_chunks()
        self.n = self.rows.num_rows
        indices, vals = (self.rows.column(c).combine_chunks() for c in ("indices", "vals"))
        self.feature = pc.list_flatten(indices).to_numpy(zero_copy_only=False).astype(np.int64)
        self.value = pc.list_flatten(vals).to_numpy(zero_copy_only=False).astype(np.float64)
        self.length = pc.list_value_length(indices).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        self.offset = np.cumsum(self.length) - self.length
        self.row = np.repeat(np.arange(self.n), self.length)
        self.norm = np.bincount(self.row, weights=self.value * self.value, minlength=self.n)
        self.longest = int(self.length.max(initial=0))


def _exact(q: _Chunk, t: _Chunk, ri: np.ndarray, ci: np.ndarray) -> np.ndarray:
    """Root of the summed squared differences over the union of entries, for each (query, train) pair."""
    n = len(ri)
    cq, ct = q.length[ri], t.length[ci]
    pos_q, pos_t = _ranges(q.offset[ri], cq), _ranges(t.offset[ci], ct)
    pair = np.concatenate([np.repeat(np.arange(n), cq), np.repeat(np.arange(n), ct)])
    if len(pair) == 0:
        return np.zeros(n)
    width = int(max(q.feature.max(initial=0), t.feature.max(initial=0))) + 1
    key = pair * width + np.concatenate([q.feature[pos_q], t.feature[pos_t]])
    val = np.concatenate([q.value[pos_q], -t.value[pos_t]])
    order = np.argsort(key, kind="stable")
    key, val = key[order], val[order]
    start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    diff = np.add.reduceat(val, start)
    return np.sqrt(np.bincount(key[start] // width, weights=diff * diff, minlength=n))


def _same_vectors(q: _Chunk, t: _Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The (query, train) pairs of rows with equal vector keys."""
    keys = np.concatenate([np.stack([c.rows.column("h1").to_numpy(), c.rows.column("h2").to_numpy()], axis=1) for c in (q, t)])
    code = np.unique(np.ascontiguousarray(keys).view([("a", keys.dtype), ("b", keys.dtype)]).reshape(-1), return_inverse=True)[1].reshape(-1)
    order = np.argsort(code[q.n :], kind="stable")
    sorted_t = code[q.n :][order]
    low, high = (np.searchsorted(sorted_t, code[: q.n], side) for side in ("left", "right"))
    return np.repeat(np.arange(q.n), high - low), order[_ranges(low, high - low)]


class _Queries:
    """One query chunk, prepared for products with any number of train chunks."""

    def __init__(self, packed: bytes):
        self.q = q = _Chunk(packed)
        self.used, at, count = np.unique(q.feature, return_inverse=True, return_counts=True)
        at = at.reshape(-1)
        head = np.flatnonzero(count >= _HEAD_SHARE * q.n)
        if len(head) > _MAX_HEAD:
            head = head[np.argsort(-count[head], kind="stable")[:_MAX_HEAD]]
        self.column = np.full(len(self.used), -1, dtype=np.int64)
        self.column[head] = np.arange(len(head))
        in_head = self.column[at] >= 0
        self.width = len(head)
        self.head = np.zeros((q.n, self.width + 2))
        self.head[q.row[in_head], self.column[at[in_head]]] = -2.0 * q.value[in_head]
        self.head[:, self.width] = 1.0
        # Cells of the other features, by feature.
        rest = np.flatnonzero(~in_head)
        self.rest = rest[np.argsort(at[rest], kind="stable")]
        self.rest_count = np.where(self.column < 0, count, 0)
        self.rest_start = np.cumsum(self.rest_count) - self.rest_count

    def squares(self, t: _Chunk, dtype, least: bool = True) -> np.ndarray:
        """A matrix of squared distances; with ``least``, less what rounding can have added."""
        q = self.q
        # Rounding of a sum grows with its terms and the size of both vectors.
        terms = self.width + 2 + min(q.longest, t.longest)
        error = (terms + 8) * float(np.finfo(dtype).eps) if least else 0.0
        at = np.searchsorted(self.used, t.feature)
        at[at == len(self.used)] = 0
        known = self.used[at] == t.feature if len(self.used) else np.zeros(len(t.feature), dtype=bool)
        column = self.column[at] if len(self.used) else at
        dense = known & (column >= 0)
        right = np.zeros((t.n, self.width + 2), dtype=dtype)
        right[t.row[dense], column[dense]] = t.value[dense]
        right[:, self.width] = t.norm * (1 - 2 * error)
        right[:, self.width + 1] = 1.0
        left = self.head.astype(dtype)
        left[:, self.width + 1] = q.norm * (1 - 2 * error)
        out = left @ right.T
        cells = np.flatnonzero(known & (column < 0))
        if len(cells):
            flat = out.reshape(-1)
            per = self.rest_count[at[cells]]
            ends = np.cumsum(per)
            low = 0
            while low < len(cells):
                high = max(low + 1, int(np.searchsorted(ends, (ends[low - 1] if low else 0) + _TAIL_CHUNK, side="right")))
                some, n = cells[low:high], per[low:high]
                own = self.rest[_ranges(self.rest_start[at[some]], n)]
                product = q.value[own] * np.repeat(-2.0 * t.value[some], n)
                np.add.at(flat, q.row[own] * t.n + np.repeat(t.row[some], n), product.astype(dtype))
                low = high
        return out


def _first_k(query: np.ndarray, distance: np.ndarray, tie_rank: np.ndarray, k: int) -> np.ndarray:
    """Places of the first ``k`` candidates of each query by (distance to 9 decimals, tie)."""
    order = np.lexsort((tie_rank, np.round(distance, 9), query))
    ranked = query[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]


class _Nearest:
    """The first k candidates of each row of a query chunk over the train chunks seen so far."""

    def __init__(self, packed: bytes, k: int, exclude_zero: bool):
        self.side, self.k, self.exclude_zero = _Queries(packed), k, exclude_zero
        self.found: pa.Table | None = None
        self.bound = np.full(self.side.q.n, np.inf)
        self.dtype = np.float32

    def _keep(self, t: _Chunk, ri: np.ndarray, ci: np.ndarray) -> None:
        """Computes pairs exactly and merges them into the candidates."""
        dist = _exact(self.side.q, t, ri, ci)
        good = np.isfinite(dist) & ((dist > 0) | (not self.exclude_zero))
        ri, ci, dist = ri[good], ci[good], dist[good]
        if len(ri) == 0:
            return
        new = pa.table({"row": ri, "distance": dist, **{c: t.rows.column(c).take(pa.array(ci)) for c in ("tid", "label", "tie")}})
        both = new if self.found is None else pa.concat_tables([self.found, new]).combine_chunks()
        row, distance = both.column("row").to_numpy(), both.column("distance").to_numpy()
        best = _first_k(row, distance, _ranks(both.column("tie")), self.k)
        self.found = both.take(pa.array(best))
        row, distance = row[best], distance[best]
        last = np.zeros(len(self.bound))
        np.maximum.at(last, row, distance)
        full = np.bincount(row, minlength=len(last)) >= self.k
        # Distances count to 9 decimals, and ties at the last one are still open.
        self.bound[full] = (last[full] + 2e-9) ** 2 * (1 + 1e-12) + 1e-30

    def add(self, t: _Chunk) -> None:
        q, k = self.side.q, self.k
        if q.n == 0 or t.n == 0:
            return
        if max(q.norm.max(), t.norm.max()) > 1e30:
            self.dtype = np.float64
        same = _same_vectors(q, t) if self.exclude_zero else None
        loose = np.isinf(self.bound)
        while True:
            with np.errstate(all="ignore"):
                least = self.side.squares(t, self.dtype)
            if same is not None:
                least[same] = np.inf
            seen = np.zeros(0, dtype=np.int64)
            open_ = np.flatnonzero(loose)
            if len(open_) and t.n > k:
                # The k that look nearest give a first bound.
                near = np.argpartition(least[open_], k - 1, axis=1)[:, :k]
                ri, ci = np.repeat(open_, k), near.reshape(-1)
                far = ~np.isfinite(least[ri, ci])
                ri, ci = ri[~far], ci[~far]
                self._keep(t, ri, ci)
                least[ri, ci] = np.inf
                seen = ri * t.n + ci
            close = np.flatnonzero((least <= self.bound[:, None].astype(self.dtype) * (1 + 1e-6)) & (least < np.inf))
            if self.dtype is np.float64 or len(close) <= (4 * k + 32) * q.n:
                break
            # Too many pairs for single precision to tell apart: again, in double precision.
            self.dtype = np.float64
            loose[:] = True
            if len(seen):
                same = tuple(np.concatenate(both) for both in zip(same or (seen[:0], seen[:0]), (seen // t.n, seen % t.n), strict=True))
        for low in range(0, len(close), EXACT_PAIRS):
            some = close[low : low + EXACT_PAIRS]
            self._keep(t, some // t.n, some % t.n)

    def result(self) -> pa.Table | None:
        if self.found is None:
            return None
        ids = self.side.q.rows.column("qid").take(self.found.column("row"))
        return pa.table([ids, *(self.found.column(c) for c in ("tid", "label", "distance", "tie"))], names=["query_id", "train_id", "train_label", "distance", "tie"])


def _with_groups(key: tuple, rows: pa.Table, schema: pa.Schema):
    """``rows`` behind the columns of their group, as batches of ``schema``."""
    n = len(schema) - rows.num_columns
    named = [pa.repeat(pa.scalar(v, schema.field(i).type), rows.num_rows) for i, v in enumerate(key)]
    columns = [c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in rows.columns]
    return pa.Table.from_arrays([*named, *(c.cast(schema.field(n + i).type) for i, c in enumerate(columns))], schema=schema).to_batches()


def nearest_of_pairs(batches, k: int, exclude_zero: bool, schema: pa.Schema):
    """Candidates for the k nearest train rows of each query row.

    ``batches`` hold ``*groups, number, queries, train``: pairs of packed chunks, all pairs of a
    query chunk one after another. The result holds the first k candidates of each query by
    ``(round(distance, 9), tie)``, the order of the later merge, so that picks the exact global top
    k however many rows are equally far.
    """
    now, nearest, key = None, None, ()
    for batch in batches:
        *groups, numbers, queries, train = batch.columns
        for i, number in enumerate(numbers.to_pylist()):
            if number != now:
                if nearest is not None and (rows := nearest.result()) is not None:
                    yield from _with_groups(key, rows, schema)
                now, nearest, key = number, _Nearest(queries[i].as_py(), k, exclude_zero), tuple(g[i].as_py() for g in groups)
            nearest.add(_Chunk(train[i].as_py()))
    if nearest is not None and (rows := nearest.result()) is not None:
        yield from _with_groups(key, rows, schema)


def all_of_pairs(batches, schema: pa.Schema):
    """Every (query, train) pair of the paired chunks with its Euclidean distance.

    Identical vectors get exactly 0. Pairs whose squared distance is small next to their norms
    (where ``|q|^2 + |t|^2 - 2 q.t`` loses precision) are computed exactly.
    """
    now, side = None, None
    for batch in batches:
        *groups, numbers, queries, train = batch.columns
        for i, number in enumerate(numbers.to_pylist()):
            if number != now:
                now, side = number, _Queries(queries[i].as_py())
            t, q, key = _Chunk(train[i].as_py()), side.q, tuple(g[i].as_py() for g in groups)
            square = side.squares(t, np.float64, least=False)
            near = np.nonzero(~(square > 1e-6 * (q.norm[:, None] + t.norm[None, :])))
            dist = np.sqrt(np.maximum(square, 0.0))
            for low in range(0, len(near[0]), EXACT_PAIRS):
                ri, ci = (side_[low : low + EXACT_PAIRS] for side_ in near)
                dist[ri, ci] = _exact(q, t, ri, ci)
            step = max(1, PAIRS_PER_BATCH // max(1, t.n))
            for low in range(0, q.n, step):
                n = min(step, q.n - low)
                ci = pa.array(np.tile(np.arange(t.n), n))
                ids = q.rows.column("qid").take(pa.array(np.repeat(np.arange(low, low + n), t.n)))
                columns = [ids, t.rows.column("tid").take(ci), t.rows.column("label").take(ci), pa.array(dist[low : low + n].reshape(-1)), t.rows.column("tie").take(ci)]
                yield from _with_groups(key, pa.table(columns, names=["query_id", "train_id", "train_label", "distance", "tie"]), schema)
