"""Token files: documents as token ids, compressed by a grammar and readable at any place.

Each block of documents is compressed by Re-Pair: the pairs of ids that occur most often are
replaced by new ids, again and again, until no pair is frequent. A block stores the rules, how
many tokens each rule stands for, and the short sequence that is left. The expansion lengths
tell where any token lies, so a document or a range is decoded without the rest of the block.

Blocks are rows of a Parquet table, in ascending order of document ids, so any store that
Spark writes to can hold them, and a lost executor costs one partition's work.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from svmframe.llm.common import batches_of, kept_in_worker, map_arrow, text_bytes, word_spans
from svmframe.llm.known_words import KnownWords

#: Ids of the tokens themselves are below this; rules get the ids from here on.
FIRST_RULE = 1 << 24
BLOCK_TOKENS = 1 << 20
#: Words whose ids a worker remembers.
REMEMBERED = 2_000_000


class Encoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library, remembering words.

    The tokenizer must treat words between white space by themselves, as those do that drop
    white space; then equal words always have equal ids.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.known = KnownWords(self._learn, REMEMBERED)

    @classmethod
    def of(cls, path: str) -> Encoder:
        return kept_in_worker(f"encoder {path}", lambda: cls(path))

    def _learn(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        # Many words go through the tokenizer as one text; offsets tell their ids apart.
        for at in range(0, len(words), 500):
            part = [w.decode() for w in words[at : at + 500]]
            encoded = self.tokenizer.encode(" ".join(part), add_special_tokens=False)
            begin = np.array([o[0] for o in encoded.offsets], np.int64)
            ends = np.searchsorted(begin, np.cumsum([len(w) + 1 for w in part]))
            ids.append(np.array(encoded.ids, np.int32))
            counts.append(np.diff(ends, prepend=0))
        return np.concatenate(ids), np.concatenate(counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text; a null text has none."""
        raw, offsets = text_bytes(texts)
        start, end, rows = word_spans(raw, offsets)
        ids, length = self.known.encode(raw, start, end)
        return ids, np.diff(np.r_[0, np.cumsum(length)][rows])


@dataclass
class Grammar:
    """Rules (pairs of ids), the number of tokens each stands for, and the sequence left."""

    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def sizes(self, ids: np.ndarray) -> np.ndarray:
        out = np.ones(len(ids), np.int64)
        made = ids >= FIRST_RULE
        out[made] = self.lengths[ids[made] - FIRST_RULE]
        return out

    def expand(self, ids: np.ndarray) -> np.ndarray:
        """The tokens that ``ids`` stand for."""
        while len(made := np.flatnonzero(ids >= FIRST_RULE)):
            width = np.ones(len(ids), np.int64)
            width[made] = 2
            at = np.cumsum(width) - width
            out = np.empty(int(width.sum()), ids.dtype)
            out[at] = ids
            pair = self.rules[ids[made] - FIRST_RULE]
            out[at[made]], out[at[made] + 1] = pair[:, 0], pair[:, 1]
            ids = out
        return ids

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Tokens ``start`` to ``end`` of the block, decoding only what covers them."""
        edge = np.r_[0, np.cumsum(self.sizes(self.sequence))]
        a = int(np.searchsorted(edge, start, side="right")) - 1
        b = int(np.searchsorted(edge, end, side="left"))
        return self.expand(self.sequence[a:b])[start - edge[a] : end - edge[a]]


def compress(ids: np.ndarray, least: int = 8) -> Grammar:
    """Builds the grammar of a block.

    Each round counts all neighbouring pairs and replaces those that occur as often as the
    round's aim, from left to right. The aim falls from round to round down to ``least``, so
    the most frequent pairs come first. Rounds go on until no pair occurs ``least`` times.
    """
    sequence = ids.astype(np.int32)
    rules: list[np.ndarray] = []
    lengths = np.zeros(0, np.int64)
    aim = max(least, len(ids) // 256)
    while len(sequence) > 1:
        # A small table of hashed counts rules out rare pairs before exact counting.
        symbol = sequence.view(np.uint32)
        slot = (symbol[:-1] * np.uint32(0x9E3779B1) ^ symbol[1:] * np.uint32(0x85EBCA77)) >> np.uint32(14)
        often = np.flatnonzero((np.bincount(slot, minlength=1 << 18) >= aim)[slot])
        pair = (sequence[often].astype(np.int64) << 32) | sequence[often + 1]
        found, which, count = np.unique(pair, return_inverse=True, return_counts=True)
        chosen = count >= aim
        if not chosen.any() and aim == least:
            break
        aim = max(least, aim // 4)
        if not chosen.any():
            continue
        at = often[chosen[which]]
        # Of pairs that overlap, every second one is replaced.
        heads = np.r_[True, np.diff(at) != 1]
        place = np.arange(len(at))
        kept = (place - np.maximum.accumulate(np.where(heads, place, 0))) % 2 == 0
        number = np.cumsum(chosen) - 1 + FIRST_RULE + len(lengths)
        new = np.stack([found[chosen] >> 32, found[chosen] & 0xFFFFFFFF], axis=1).astype(np.int32)
        size = np.ones(new.shape, np.int64)
        size[new >= FIRST_RULE] = lengths[new[new >= FIRST_RULE] - FIRST_RULE]
        rules.append(new)
        lengths = np.r_[lengths, size.sum(1)]
        sequence[at[kept]] = number[which[chosen[which]][kept]]
        stay = np.ones(len(sequence), bool)
        stay[at[kept] + 1] = False
        sequence = sequence[stay]
    return Grammar(np.concatenate(rules) if rules else np.zeros((0, 2), np.int32), lengths, sequence)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes every whole text, appends ``end_id``, and writes the blocks to ``path``.

    Documents are in ascending order of id (null first; rows with equal ids by text). A null or
    empty text is just the end id.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))

    def blocks(batches):
        encoder, held, count, at, number = Encoder.of(tokenizer), [], 0, 0, 0

        def block():
            ids = np.concatenate([h[1] for h in held])
            sizes = np.concatenate([h[2] for h in held])
            names = pa.concat_arrays([h[0] for h in held])
            grammar = compress(ids)
            table = {
                "part": pa.array([part], pa.int32()), "block": pa.array([number], pa.int32()), "start": pa.array([at], pa.int64()),
                "n_tokens": pa.array([len(ids)], pa.int64()), "ids": pa.ListArray.from_arrays(pa.array([0, len(names)], pa.int32()), names),
                "sizes": pa.array([sizes.astype("<i4").tobytes()]), "rules": pa.array([grammar.rules.astype("<i4").tobytes()]),
                "lengths": pa.array([grammar.lengths.astype("<i4").tobytes()]), "sequence": pa.array([grammar.sequence.astype("<i4").tobytes()]),
            }
            return pa.RecordBatch.from_arrays(list(table.values()), list(table))

        part = None
        for batch in batches:
            for piece in batches_of(batch, "text"):
                if part is None:
                    from pyspark import TaskContext

                    part = TaskContext.get().partitionId()
                ids, sizes = encoder.encode(piece.column("text"))
                ends = np.cumsum(sizes + 1)
                out = np.empty(int(ends[-1]), np.int32)
                mask = np.ones(len(out), bool)
                mask[ends - 1] = False
                out[mask], out[ends - 1] = ids, end_id
                held.append((piece.column("id"), out, sizes + 1))
                count += len(out)
                if count >= BLOCK_TOKENS:
                    yield block()
                    held, at, count, number = [], at + count, 0, number + 1
        if held:
            yield block()

    schema = "part int, block int, start bigint, n_tokens bigint, ids array<bigint>, sizes binary, rules binary, lengths binary, sequence binary"
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(blocks, schema).write.parquet(path)


def read_token_files(spark, path: str) -> DataFrame:
    """One row per document of the files: ``id``, ``start`` (tokens of all documents before it),
    ``n_tokens`` and ``tokens`` (little-endian unsigned 32-bit ids), all with the end id."""
    blocks = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per written partition
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    def decode(batch):
        for i in range(batch.num_rows):
            raw = {n: np.frombuffer(batch.column(n)[i].as_py(), "<i4") for n in ("sizes", "rules", "lengths", "sequence")}
            grammar = Grammar(raw["rules"].reshape(-1, 2), raw["lengths"].astype(np.int64), raw["sequence"])
            data = grammar.expand(grammar.sequence).astype("<u4").tobytes()
            ends = np.r_[0, np.cumsum(raw["sizes"], dtype=np.int64)]
            start = ends[:-1] + batch.column("start")[i].as_py() + batch.column("base")[i].as_py()
            tokens = [data[4 * a : 4 * b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("ids")[i].values, pa.array(start), pa.array(np.diff(ends)), pa.array(tokens, pa.binary())], ["id", "start", "n_tokens", "tokens"])

    return map_arrow(blocks.join(F.broadcast(parts), "part"), decode, "id bigint, start bigint, n_tokens bigint, tokens binary")
