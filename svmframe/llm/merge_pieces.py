"""SentencePiece encoding and decoding for vocabularies made by merging pairs.

A text starts as single characters. An agenda holds every pair of neighbours that together are
a piece, best score first and leftmost among equals; the first pair is merged, its new
neighbours join the agenda, and so on until it is empty. Characters without a piece fall back
to their bytes.

Pieces never reach over the start of a word, so each distinct word goes through the agenda
once per worker. Every word that is new in an Arrow batch is also encoded by the
``sentencepiece`` library, and the job stops if the two differ.
"""

from __future__ import annotations

import re
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from svmframe.llm.common import batches_of, kept_in_worker, map_arrow, text_bytes, with_fields
from svmframe.llm.known_words import KnownWords

#: Stands for a space inside pieces.
MARK = "▁"


class PieceModel:
    """A model file's pieces with their ids and scores."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.library = model = SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(len(pieces))]
        usual = [i for i, s in enumerate(special) if not s]
        if any(re.search(f"[^{MARK}]{MARK}", pieces[i]) for i in usual) or model.normalize("a  bﬁ ") != f"{MARK}a{MARK}{MARK}bﬁ{MARK}":
            raise ValueError("only models that keep texts as they are and whose pieces stay inside words are supported")
        scores = sorted({model.get_score(i) for i in usual}, reverse=True)
        place = {s: n for n, s in enumerate(scores)}
        self.ids = {pieces[i]: i for i in usual}
        self.rank = {pieces[i]: place[model.get_score(i)] for i in usual}
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = [
            b"" if model.is_control(i) else bytes([int(p[3:5], 16)]) if model.is_byte(i) else b" \xe2\x81\x87 " if model.is_unknown(i) else p.replace(MARK, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.sizes = np.array([len(b) for b in self.bytes])
        self.known = KnownWords(self._learn)

    @classmethod
    def of(cls, path: str) -> PieceModel:
        return kept_in_worker(f"pieces {path}", lambda: cls(path))

    def merged(self, word: str) -> list[int]:
        """The ids of one word, in which spaces are written as ``MARK``."""
        rank = self.rank
        symbols: list = list(word)
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [(rank[pair], i, pair) for i in range(n - 1) if (pair := symbols[i] + symbols[i + 1]) in rank]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            # A pair is out of date if one of its halves has been merged since.
            if symbols[i] is None or (j := after[i]) >= n or len(symbols[i]) + len(symbols[j]) != len(pair):
                continue
            symbols[i], symbols[j] = pair, None
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (new := pair + symbols[k]) in rank:
                    heappush(agenda, (rank[new], i, new))
            if (h := before[i]) >= 0 and (new := symbols[h] + pair) in rank:
                heappush(agenda, (rank[new], h, new))
        ids = self.ids
        out = []
        for s in symbols:
            if s is not None:
                if (id_ := ids.get(s)) is not None:
                    out.append(id_)
                else:
                    out.extend(self.byte_ids[b] for b in s.encode())
        return out

    def _learn(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [w.decode() for w in words]
        found = [self.merged(t.replace(" ", MARK)) for t in texts]
        self._check(texts, found)
        return np.array([i for f in found for i in f], np.int32), np.array([len(f) for f in found], np.int64)

    def _check(self, words: list[str], found: list[list[int]]) -> None:
        """Compares ids with the library's.

        Words in a row are one text, but one of spaces only would run into the next. A letter in
        front takes the space that the library puts before a text.
        """
        blank = [not w.strip(" ") for w in words]
        groups = [[i for i, b in enumerate(blank) if not b], *([i] for i, b in enumerate(blank) if b)]
        first = self.library.encode("a", add_bos=False, add_eos=False)
        for group in groups:
            if self.library.encode("a" + "".join(words[i] for i in group), add_bos=False, add_eos=False) != first + [x for i in group for x in found[i]]:
                raise ValueError("the agenda and the sentencepiece library encode a word differently")

    def encode(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of texts that are empty or begin with a space, and the number of ids of each."""
        begins = raw == 32
        begins[1:] &= raw[:-1] != 32
        begins[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(begins)
        ids, counts = self.known.encode(raw, start, np.r_[start[1:], len(raw)] if len(start) else start)
        return ids, np.diff(np.r_[0, np.cumsum(counts)][np.searchsorted(start, offsets)])


def after_space(texts: pa.Array) -> pa.Array:
    """Each text with a space before it; null and empty texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    return pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar("", pa.large_string()), texts, pa.scalar(" ", pa.large_string())))


def encode_pieces(docs: DataFrame, model: str, text_col: str = "text") -> DataFrame:
    """Encodes every whole text exactly as the model's library does, without sampling.

    A null or empty text has no ids besides the begin and end id. Rows are handled one by one,
    so repeated rows and missing ids don't matter.

    Returns the columns of ``docs`` plus ``ids`` (binary: little-endian unsigned 32-bit ids,
    begin and end id included) and ``n_tokens``. Input columns of these names are left out.
    """
    schema = with_fields(docs.schema, [T.StructField("ids", T.BinaryType()), T.StructField("n_tokens", T.LongType())])
    return _row_step(docs, text_col, schema, model, _encoded)


def _encoded(pieces: PieceModel, texts: pa.Array) -> dict[str, pa.Array]:
    spaced = pc.replace_substring(after_space(texts), MARK, " ")
    ids, counts = pieces.encode(*text_bytes(spaced))
    ends = np.cumsum(counts + 2)
    out = np.zeros(int(ends[-1]), "<u4")
    inside = np.ones(len(out), bool)
    inside[ends - 1] = inside[ends - counts - 2] = False
    out[inside], out[ends - counts - 2], out[ends - 1] = ids, pieces.library.bos_id(), pieces.library.eos_id()
    return {"ids": _binary(out, np.r_[0, 4 * ends]), "n_tokens": pa.array(counts + 2)}


def decode_pieces(tokens: DataFrame, model: str, ids_col: str = "ids") -> DataFrame:
    """Turns ids (binary, little-endian unsigned 32-bit) back into texts, as the library does.

    Control ids stand for nothing and a space that starts the text is left out; bytes that
    aren't valid UTF-8 become U+FFFD. Null or empty ids give an empty text.

    Returns the columns of ``tokens`` plus ``decoded``; an input column of this name is left out.
    """
    schema = with_fields(tokens.schema, [T.StructField("decoded", T.StringType())])
    return _row_step(tokens, ids_col, schema, model, _decoded)


def _decoded(pieces: PieceModel, column: pa.Array) -> dict[str, pa.Array]:
    raw, offsets = text_bytes(column)
    ids = np.frombuffer(raw.tobytes(), "<u4").astype(np.int64)
    table = pa.array(pieces.bytes, pa.large_binary())
    data, ends = text_bytes(table.take(pa.array(ids)))
    edges = ends[offsets // 4]
    body = data.tobytes()
    texts = []
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        # One space belongs to the encoding, not to the text.
        texts.append(body[a + 1 if body[a : a + 1] == b" " and b > a else a : b].decode("utf-8", "replace"))
    return {"decoded": pa.array(texts, pa.string())}


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Stretches of ``values``, given in bytes, as a binary column."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values)])


def _row_step(df: DataFrame, column: str, schema: T.StructType, model: str, step) -> DataFrame:
    """Adds the columns that ``step(pieces, values of column)`` returns, slice by slice."""
    names = schema.fieldNames()
    kept = df.select(*(F.col(f"`{n}`") for n in df.columns if n in names or n == column))

    def run(batch):
        pieces = PieceModel.of(model)
        for part in batches_of(batch, column):
            made = step(pieces, part.column(column))
            yield pa.RecordBatch.from_arrays([made[n] if n in made else part.column(n) for n in names], names)

    return map_arrow(kept, run, schema)
