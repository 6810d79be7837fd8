"""Removes passages of words that an earlier document already holds.

Earlier documents are the reference. The reference is dealt into shards by anchor (see
``window_runs``); each shard is a suffix automaton, and the documents that share the shard's
anchor stream through it. While a document's words are read, the automaton tells how many of
the last words occur in a row in the reference; where that reaches the window length, the
window is a repeat. Shards are sent only to documents that can match them, so no automaton of
the whole corpus is ever held or broadcast.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from svmframe.llm.common import text_bytes, word_spans
from svmframe.llm.window_runs import Windows, cut_rows, row_key, unrepeated


class SuffixAutomaton:
    """All stretches of the sequences added so far, in linear space."""

    def __init__(self) -> None:
        self.next: list[dict] = [{}]
        self.link = [-1]
        self.length = [0]

    def add(self, sequence: list) -> None:
        next_, link, length = self.next, self.link, self.length
        last = 0
        for unit in sequence:
            to = next_[last].get(unit)
            if to is not None and length[to] == length[last] + 1:
                last = to
                continue
            if to is not None:
                last = self._split(last, unit, to)
                continue
            new = len(next_)
            next_.append({})
            length.append(length[last] + 1)
            link.append(0)
            p = last
            while p >= 0 and unit not in next_[p]:
                next_[p][unit] = new
                p = link[p]
            if p >= 0:
                q = next_[p][unit]
                link[new] = q if length[q] == length[p] + 1 else self._split(p, unit, q)
            last = new

    def _split(self, p: int, unit, q: int) -> int:
        """Gives the stretches of ``q`` that end the shorter way a state of their own."""
        copy = len(self.next)
        self.next.append(dict(self.next[q]))
        self.length.append(self.length[p] + 1)
        self.link.append(self.link[q])
        self.link[q] = copy
        while p >= 0 and self.next[p].get(unit) == q:
            self.next[p][unit] = copy
            p = self.link[p]
        return copy

    def matches(self, sequence: list) -> list[int]:
        """For each position, how many units up to it occur in a row in the automaton."""
        state = size = 0
        out = []
        next_, link, length = self.next, self.link, self.length
        for unit in sequence:
            while state and unit not in next_[state]:
                state = link[state]
                size = length[state]
            to = next_[state].get(unit)
            if to is not None:
                state, size = to, size + 1
            out.append(size)
        return out


def earlier_windows(group: list[tuple], width: int) -> list[np.ndarray]:
    """For runs ``(units, windows, weight, id)``, which windows occur under a smaller id (a null
    id counts as the largest)."""
    out: list = [None] * len(group)
    order = sorted(range(len(group)), key=lambda i: (group[i][3] is None, group[i][3] or 0))
    known, waiting, of = SuffixAutomaton(), [], None
    for n, i in enumerate(order):
        units, _, _, id_ = group[i]
        if n and id_ != of:
            for w in waiting:
                known.add(w)
            waiting = []
        of = id_
        sequence = units.tolist()
        out[i] = np.array(known.matches(sequence)[width - 1 :]) >= width
        waiting.append(sequence)
    return out


def remove_repeated_passages(docs: DataFrame, width: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cuts every word covered by ``width`` words in a row that also start in a document with a
    smaller id.

    Words are runs of bytes other than ASCII white space, compared unchanged; windows are
    judged on the input. A null text has no words; shorter texts stay as they are. Rows with
    equal ids count as one document. Rows without an id come after all others, each text a
    document of its own.

    Returns the columns of ``docs`` plus ``kept_text`` (kept words joined by one space),
    ``n_words`` and ``n_removed``. Input columns of these names are left out.
    """
    spec = Windows(width=width, gram=(width + 2) // 3, words=True, earlier=True)

    def compare(groups):
        return [earlier_windows(group, width) for group in groups]

    key = row_key(id_col, text_col)
    rows = docs.select(key.alias("id"), F.col(text_col).cast("string").alias("text"))
    lone = unrepeated(rows, spec, compare)
    fields = [T.StructField("kept_text", T.StringType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())]
    return cut_rows(docs, lone, key, text_col, spec, fields, _cut_words)


def _cut_words(texts: pa.Array, cover: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    raw, rows = text_bytes(texts)
    start, end, _ = word_spans(raw, rows)
    # Keep each kept word and one white space after it, then make that a space.
    length = end - start
    size = np.where(cover, 0, length + 1)
    at = np.arange(int(size.sum())) + np.repeat(start - (np.cumsum(size) - size), size)
    body = np.append(raw, np.uint8(32))[at]
    body[np.cumsum(size[~cover]) - 1] = 32
    ends = np.r_[0, np.cumsum(size)][offsets]
    data = body.tobytes()
    kept = [data[a : max(a, b - 1)].decode("utf-8") for a, b in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)]
    removed = np.r_[0, np.cumsum(cover)][offsets]
    return {"kept_text": pa.array(kept, pa.string()), "n_words": pa.array(np.diff(offsets)), "n_removed": pa.array(np.diff(removed))}
