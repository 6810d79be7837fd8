"""Packs documents into training sequences of several permitted lengths.

Each task packs the documents of its own partition, so nothing is shuffled. It packs some
million tokens at a time, which bounds its memory. The longest pieces go first, each into the open
sequence it fills best. Where none has room, the length that costs least per token it is likely to
hold is opened, and at the end each sequence is cut down to the shortest length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svmframe.llm.common import batches_of
from svmframe.llm.token_files import Encoder

CAPACITIES = (512, 1024, 2048, 4096, 8192)
#: Tokens packed at once, give or take the last text.
GROUP_TOKENS = 1 << 22
#: Pieces handed on at once.
BATCH_PIECES = 1000


def best_fit(sizes: np.ndarray, capacities: Sequence[int] = CAPACITIES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each piece its sequence and place in it, and the length of every sequence.

    A sequence costs its length, padding included, and attention that grows with the square of
    it. The pieces are packed once with long and once with short sequences preferred where one
    is opened, and the cheaper result stands. No piece may be longer than the largest capacity.
    """
    lengths = np.array(sorted(capacities))
    cost = dict(zip(lengths.tolist(), lengths * (1 + lengths / (20 * lengths[-1])), strict=True))
    plans = [_fill(sizes, lengths, lengths * (1 + taste * lengths / lengths[-1])) for taste in (-0.25, 0.25)]
    return min(plans, key=lambda plan: sum(cost[c] for c in plan[2].tolist()))


def _fill(sizes: np.ndarray, lengths: np.ndarray, price: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best fit in order of falling size; ``price`` decides which length is opened."""
    order = np.argsort(-sizes, kind="stable")
    rest = int(sizes.sum())
    where, place = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    used: list[int] = []
    room: dict[int, list[int]] = {}
    open_ = 0  # bit r is set while a sequence with r places left is open
    for i, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        if fits := open_ >> size:
            left = size + (fits & -fits).bit_length() - 1
            target = room[left].pop()
            if not room[left]:
                open_ ^= 1 << left
        else:
            can = lengths >= size
            cost = np.where(can, price / np.minimum(lengths, max(rest, size, 1)), np.inf)
            left, target = int(lengths[np.argmin(cost)]), len(used)
            used.append(0)
        where[i], place[i] = target, used[target]
        used[target] += size
        rest -= size
        if left > size:
            room.setdefault(left - size, []).append(target)
            open_ |= 1 << (left - size)
    return where, place, lengths[np.searchsorted(lengths, used)]


def pack_sequences(docs: DataFrame, tokenizer: str, capacities: Sequence[int] = CAPACITIES, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places every token of every document, with ``end_id`` after each, into sequences.

    Documents longer than the largest capacity are cut into pieces of that length. An empty or
    null text is just its end token; repeated rows are packed each by itself.

    Returns one row per piece: the id column, ``start`` (its first token in the document),
    ``n_tokens``, ``sequence`` (unique number), ``place`` (its first position there),
    ``capacity`` (length of that sequence) and ``tokens`` (its ids). The pieces of a sequence follow
    one another in order, also in files written from the result; what they leave of its capacity is
    padding.
    """
    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    largest = max(capacities)

    def pack(batches):
        from pyspark import TaskContext

        encoder, held, waiting = Encoder.of(tokenizer), [], 0
        number = np.int64(TaskContext.get().partitionId()) << 36
        for batch in batches:
            for part in batches_of(batch, "text"):
                ids, count = encoder.encode(part.column("text"))
                held.append((part.column("key"), np.insert(ids, np.cumsum(count), end_id), count + 1))
                waiting += len(held[-1][1])
                if waiting >= GROUP_TOKENS:
                    packed, sequences = _pack_group(held, largest, capacities, number)
                    yield from packed
                    held, waiting, number = [], 0, number + sequences
        if held:
            yield from _pack_group(held, largest, capacities, number)[0]

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(pack, f"key {kind}, start bigint, n_tokens bigint, sequence bigint, place bigint, capacity bigint, tokens array<int>").withColumnRenamed("key", id_col)


def _pack_group(held: list[tuple[pa.Array, np.ndarray, np.ndarray]], largest: int, capacities: Sequence[int], number: int) -> tuple[Iterator[pa.RecordBatch], int]:
    """The packed pieces of some documents, given as keys, tokens and token counts, and how many
    sequences they fill; these are numbered from ``number``."""
    keys, ids, count = (list(column) for column in zip(*held, strict=True))
    ids, count, keys = np.concatenate(ids, dtype=np.int32), np.concatenate(count), pa.concat_arrays(keys)
    pieces = -(-count // largest)
    row = np.repeat(np.arange(len(count)), pieces)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * largest
    size = np.minimum(largest, count[row] - start)
    where, place, capacity = best_fit(size, capacities)

    order = np.lexsort((place, where))
    begin = ((np.cumsum(count) - count)[row] + start)[order]
    row, start, size, where, place = (column[order] for column in (row, start, size, where, place))

    def batches():
        # Tokens are copied for one batch at a time.
        for low in range(0, len(row), BATCH_PIECES):
            some = slice(low, low + BATCH_PIECES)
            edges = np.r_[0, np.cumsum(size[some])]
            tokens = ids[np.repeat(begin[some] - edges[:-1], size[some]) + np.arange(edges[-1])]
            table = {
                "key": keys.take(pa.array(row[some])), "start": start[some], "n_tokens": size[some], "sequence": number + where[some], "place": place[some],
                "capacity": capacity[where[some]], "tokens": pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(tokens)),
            }
            yield pa.RecordBatch.from_pydict(table)

    return batches(), len(capacity)
