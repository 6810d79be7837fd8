"""Aligns the tokens of two tokenizers and tells how usual each link between them is.

Both tokenizers cut a text into tokens that end at certain bytes. Merging the two ascending
lists of ends gives all overlaps: at each step of the merge, the two tokens at hand overlap or
just meet. The merge of a whole Arrow batch is one path through a grid, which is cut into
pieces of equal length: binary searches along diagonals of the grid find where each piece
starts, so pieces don't wait for one another and are walked side by side. Pieces emit their
overlaps and count the ends that both tokenizers share; adding up these counts from piece to
piece joins the parts of groups that lie in neighbouring pieces.

How many documents hold a link between two ids is counted over the whole corpus. Documents are
stored in blocks, each with a list of its distinct id pairs; only these lists are shuffled, to
be summed up and sent back to their blocks.
"""

from __future__ import annotations

import os
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from svmframe.llm.common import batches_of, kept_in_worker, map_arrow, stored, text_bytes
from svmframe.llm.known_words import KnownWords
from svmframe.llm.merge_pieces import MARK, PieceModel, after_space

#: Steps of the merge in one piece.
PIECE = 256
#: Distinct pairs of ids, summed over documents, in one stored block.
BLOCK_PAIRS = 1 << 20
#: Bytes that can't begin a white-space character; a space before one of them starts a new word.
SOLID = np.zeros(256, bool)
SOLID[[*range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xF5)]] = True


class ByteTokens:
    """A byte-level tokenizer of the ``tokenizers`` library; special tokens in texts are plain text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        # Printable bytes stand for themselves, the others for characters from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = [b for b in range(256) if b not in plain]
        byte = {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, id_ in vocabulary.items():
            self.bytes[id_] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        self.sizes = np.array([len(b) for b in self.bytes])
        self.known = KnownWords(self._learn)

    @classmethod
    def of(cls, path: str) -> ByteTokens:
        return kept_in_worker(f"byte tokens {path}", lambda: cls(path))

    def _learn(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        # Words that begin with a space and something solid stay apart in one text.
        joined = [i for i, w in enumerate(words) if len(w) > 1 and SOLID[w[1]]]
        groups = [joined[at : at + 500] for at in range(0, len(joined), 500)]
        groups += [[i] for i in sorted(set(range(len(words))) - set(joined))]
        found = self.tokenizer.encode_batch_fast([b"".join(words[i] for i in g).decode() for g in groups], add_special_tokens=False)
        out: list = [None] * len(words)
        for group, encoded in zip(groups, found, strict=True):
            ids = np.array(encoded.ids, np.int32)
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(words[i]) for i in group])) + 1
            for i, a, b in zip(group, [0, *ends[:-1].tolist()], ends.tolist(), strict=True):
                out[i] = ids[a:b]
        return np.concatenate(out), np.array([len(x) for x in out])

    def encode(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts that are empty or begin with a space, and the number of ids of each."""
        begins = raw == 32
        begins[:-1] &= SOLID[raw[1:]]
        begins[-1:] = False
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(begins)
        ids, counts = self.known.encode(raw, start, np.r_[start[1:], len(raw)] if len(start) else start)
        return ids, np.diff(np.r_[0, np.cumsum(counts)][np.searchsorted(start, offsets)])


def overlaps(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all overlapping tokens of two tokenizations of the same bytes, and their groups.

    ``a`` and ``b`` are the ascending ends of the tokens; both end at the same byte.
    """
    na, nb = len(a), len(b)
    if not na:
        return (np.zeros(0, np.int64),) * 3
    diagonal = np.arange(0, na + nb, piece)
    low, high = np.maximum(0, diagonal - nb), np.minimum(diagonal, na)
    while (open_ := low < high).any():
        middle = (low + high) // 2
        first = a[np.minimum(middle, na - 1)] <= b[np.clip(diagonal - 1 - middle, 0, nb - 1)]
        low, high = np.where(open_ & first, middle + 1, low), np.where(open_ & ~first, middle, high)
    i, j = low, diagonal - low
    # An end beyond all others closes each list.
    a, b = np.r_[a, a[-1] + 1], np.r_[b, b[-1] + 1]
    at_a, at_b = np.empty((len(i), piece), np.int64), np.empty((len(i), piece), np.int64)
    for step in range(piece):
        at_a[:, step], at_b[:, step] = i, j
        takes_a = (a[i] <= b[j]) & (i < na)
        i = i + takes_a
        j = np.minimum(j + ~takes_a, nb)
    inside = (at_a < na) & (at_b < nb)
    begin_a, begin_b = np.r_[0, a][at_a], np.r_[0, b][at_b]
    end_a, end_b = a[at_a], b[at_b]
    linked = inside & (np.maximum(begin_a, begin_b) < np.minimum(end_a, end_b))
    closed = linked & (end_a == end_b)
    own = np.cumsum(closed, axis=1)
    before = np.cumsum(own[:, -1]) - own[:, -1]
    group = own - closed + before[:, None]
    return at_a[linked], at_b[linked], group[linked]


class Pair:
    """Two tokenizers and the forms in which their ids are written."""

    def __init__(self, a: str, b: str):
        self.a, self.b = ByteTokens.of(a), PieceModel.of(b)
        self.base = len(self.b.bytes)
        self.count = max(len(self.a.bytes), self.base)
        self.written = pa.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(self.count)], pa.large_binary())

    @classmethod
    def of(cls, a: str, b: str) -> Pair:
        return kept_in_worker(f"pair {a} {b}", lambda: cls(a, b))

    def align(self, texts: pa.Array) -> tuple[dict[str, np.ndarray], list[bytes], np.ndarray, np.ndarray, np.ndarray]:
        """Counts of each text and its written groups; then row, pair of ids and number of each kind of link."""
        spaced = after_space(texts)
        raw, offsets = text_bytes(spaced)
        a, n_a = self.a.encode(raw, offsets)
        b, n_b = self.b.encode(*text_bytes(pa.compute.replace_substring(spaced, MARK, " ")))
        good = _spells(a, n_a, self.a.bytes, raw, offsets) & _spells(b, n_b, self.b.bytes, raw, offsets)
        a, b = a[np.repeat(good, n_a)], b[np.repeat(good, n_b)]
        n_a, n_b = np.where(good, n_a, 0), np.where(good, n_b, 0)
        i, j, group = overlaps(np.cumsum(self.a.sizes[a]), np.cumsum(self.b.sizes[b]))
        rows = np.arange(len(n_a))
        row_a = np.repeat(rows, n_a)
        row = row_a[i]
        group_a, group_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        group_a[i], group_b[j] = group, group
        last_a, last_b = np.r_[group_a[1:] != group_a[:-1], True][: len(a)], np.r_[group_b[1:] != group_b[:-1], True][: len(b)]
        counts = {"n_a": n_a, "n_b": n_b, "n_groups": np.bincount(row_a[last_a], minlength=len(rows)), "n_links": np.bincount(row, minlength=len(rows))}
        # The groups in writing: the ids of A, then those of B, group by group.
        in_a, in_b = np.bincount(group_a), np.bincount(group_b)
        order = np.zeros(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + (np.cumsum(in_b) - in_b)[group_a]] = a + self.count * last_a
        order[np.arange(len(b)) + np.cumsum(in_a)[group_b]] = b + 2 * self.count * last_b
        body, ends = text_bytes(self.written.take(pa.array(order)))
        edges = ends[np.r_[0, np.cumsum(n_a + n_b)]].tolist()
        data = body.tobytes()
        written = [data[x : max(x, y - 1)] for x, y in zip(edges[:-1], edges[1:], strict=True)]
        kinds = len(self.a.bytes) * self.base
        kind, times = np.unique(row * kinds + a[i].astype(np.int64) * self.base + b[j], return_counts=True)
        return counts, written, kind // kinds, kind % kinds, times


def _spells(ids: np.ndarray, counts: np.ndarray, table: list[bytes], raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Which texts are spelled exactly by their tokens."""
    body, ends = text_bytes(pa.array(table, pa.large_binary()).take(pa.array(ids)))
    edges = ends[np.r_[0, np.cumsum(counts)]]
    if np.array_equal(edges, offsets) and np.array_equal(body, raw):
        return np.ones(len(counts), bool)
    return np.array([np.array_equal(body[a:b], raw[c:d]) for a, b, c, d in zip(edges[:-1], edges[1:], offsets[:-1], offsets[1:], strict=True)])


def align_tokens(docs: DataFrame, a: str, b: str, digest: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Aligns the tokens of a byte-level tokenizer ``a`` and a SentencePiece model ``b``, both read
    from files, over every whole text with one space in front.

    A text that is null or empty, or that one of the tokenizers can't spell exactly, has no
    tokens. Each row is a document of its own, repeated rows and rows without an id included.

    Returns the id column and, per row:

    * ``n_a``, ``n_b``: tokens; ``n_groups``: shortest stretches at whose ends both tokenizers
      cut; ``n_links``: pairs of tokens that share bytes
    * ``n_best``: links whose pair of ids is in as many documents as any pair with the same id of
      ``a``; ``count_sum``: sum, over links, of the documents that hold their pair
    * ``groups``: the ids of each group, as in ``1,2|7;3|8,9``; with ``digest`` their SHA-256 as
      lowercase hex instead (empty without tokens), since the text is longer than the document
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    totals = ("n_a", "n_b", "n_groups", "n_links")

    def write(batches):
        from pyspark import TaskContext

        pair, held, size = Pair.of(a, b), [], 0
        number = TaskContext.get().partitionId() << 32

        def block():
            ids = pa.concat_arrays([h[0] for h in held])
            every, which, count = np.unique(np.concatenate([h[4] for h in held]), return_inverse=True, return_counts=True)
            groups = [(sha256(g).hexdigest() if digest and g else g.decode()) for h in held for g in h[2]]
            lists = {n: pa.array(np.concatenate([h[1][n] for h in held])) for n in totals}
            lists |= {"groups": pa.array(groups, pa.string()), "kinds": pa.array(np.concatenate([h[3] for h in held])), "id": ids}
            table = {"block": pa.array([number]), "pairs": _one(pa.array(every)), "holders": _one(pa.array(count))}
            table |= {n: _one(v) for n, v in lists.items()}
            table |= {"which": pa.array([which.astype("<i4").tobytes()]), "times": pa.array([np.concatenate([h[5] for h in held]).astype("<i4").tobytes()])}
            return pa.RecordBatch.from_arrays([table[n] for n in names], names)

        for batch in batches:
            for part in batches_of(batch, "text"):
                counts, written, row, pairs, times = pair.align(part.column("text"))
                held.append((part.column("id"), counts, written, np.bincount(row, minlength=part.num_rows), pairs, times))
                size += len(pairs)
                if size >= BLOCK_PAIRS:
                    yield block()
                    held, size, number = [], 0, number + 1
        if held:
            yield block()

    names = ["block", "pairs", "holders", *totals, "groups", "kinds", "id", "which", "times"]
    schema = f"block bigint, pairs array<bigint>, holders array<bigint>, {', '.join(f'{n} array<bigint>' for n in totals)}, groups array<string>, kinds array<bigint>, id array<{kind}>, which binary, times binary"
    blocks = stored(rows.mapInArrow(write, schema), "aligned-tokens")

    listed = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "holders")).alias("place", "p")).select("block", "place", F.col("p.pairs").alias("pair"), F.col("p.holders").alias("n"))
    base = _pieces(b)
    # An id of A has at most as many pairs as B has ids.
    best = F.max("n").over(Window.partitionBy(F.expr(f"pair div {base}")))
    counted = listed.groupBy("pair").agg(F.sum("n").alias("n")).select("pair", "n", (F.col("n") == best).alias("best"))
    back = listed.drop("n").join(counted, "pair").groupBy("block").agg(F.collect_list(F.struct("place", "n", "best")).alias("known"))

    def read(batch):
        for r in range(batch.num_rows):
            known = batch.column("known")[r].values
            place = np.asarray(known.field("place"))
            n, top = np.zeros(len(place), np.int64), np.zeros(len(place), bool)
            n[place], top[place] = np.asarray(known.field("n")), known.field("best").to_numpy(zero_copy_only=False)
            which, times = (np.frombuffer(batch.column(c)[r].as_py(), "<i4") for c in ("which", "times"))
            edges = np.r_[0, np.cumsum(np.asarray(batch.column("kinds")[r].values))]
            sums = [np.diff(np.r_[0, np.cumsum(v)][edges]) for v in (times * top[which], times * n[which])]
            yield pa.RecordBatch.from_arrays([batch.column(c)[r].values for c in ("id", *totals)] + [pa.array(s) for s in sums] + [batch.column("groups")[r].values], ["id", *totals, "n_best", "count_sum", "groups"])

    # Blocks without any token have no pairs.
    joined = blocks.drop("pairs", "holders").join(back, "block", "left").withColumn("known", F.coalesce("known", F.expr("cast(array() as array<struct<place:int,n:bigint,best:boolean>>)")))
    out = map_arrow(joined, read, f"id {kind}, {', '.join(f'{n} bigint' for n in (*totals, 'n_best', 'count_sum'))}, groups string")
    return out.withColumnRenamed("id", id_col)


def _one(values: pa.Array) -> pa.Array:
    """A column of one row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _pieces(path: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=path).get_piece_size()
