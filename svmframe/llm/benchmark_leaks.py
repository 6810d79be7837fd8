"""Finds documents that hold benchmark questions, also with other numbers, names or units.

Texts become templates: numbers, names and units are replaced by placeholders. Windows of
template words are hash-joined with those of the benchmark, and so are windows of the words
themselves, which find every exact copy. A template's match counts only if the filled
places are consistent: equal fillings in the question stay equal in the document, and
different ones stay different.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from svmframe.llm.common import BYTE_VALUES, Hasher, batches_of, map_arrow, mix64, text_bytes, word_spans

NUMBER, UNIT, NAME = 1, 2, 3
#: Units of measure and money that stand for one another in questions.
UNITS = frozenset(
    "mm cm m km inch inches ft foot feet yd yard yards mile miles mg g gram grams kg kilogram kilograms lb lbs pound pounds oz ounce ounces ton tons "
    "ml l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
    "mph kmh kph degree degrees percent dollar dollars euro euros cent cents usd eur gbp".split()
)
DIGIT, NUMERIC, STOP, MARK = (np.zeros(256, bool) for _ in range(4))
DIGIT[list(b"0123456789")] = True
NUMERIC[list(b"0123456789.,:/")] = True
STOP[list(b".!?:")] = True
MARK[[b for b in range(128) if not chr(b).isalnum()]] = True
#: Endings of ordinal numbers, as two-byte integers.
ORDINALS = np.array([int.from_bytes(e, "big") for e in (b"st", b"nd", b"rd", b"th")])
#: Benchmark words handled in one pass over the documents.
BLOCK_WORDS = 2_000_000


def _punctuation(raw: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 text belong to punctuation marks (ASCII, Latin-1, general and CJK ones)."""
    out = MARK[raw]
    for lead, second, size in ((0xC2, range(0xA0, 0xC0), 2), (0xE2, (0x80, 0x81), 3), (0xE3, (0x80,), 3)):
        at = np.flatnonzero(raw[: len(raw) - size + 1] == lead)
        at = at[np.isin(raw[at + 1], list(second))]
        if lead == 0xC2:
            at = at[~np.isin(raw[at + 1], (0xAA, 0xB5, 0xBA))]  # these are letters
        for i in range(size):
            out[at + i] = True
    return out


def _is_capital(raw: np.ndarray, at: np.ndarray, low: np.ndarray, low_at: np.ndarray) -> np.ndarray:
    """Whether the letters of one or two bytes at ``at`` differ from their lower case at ``low_at``."""
    after, low_after = np.minimum(at + 1, len(raw) - 1), np.minimum(low_at + 1, len(low) - 1)
    return (raw[at] != low[low_at]) | (raw[at] >= 0xC3) & (raw[after] != low[low_after])


def read_templates(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template code and filling of each word that isn't just punctuation, and row offsets.

    Words are compared in lower case and without punctuation around them. Numbers, units and
    names (capitalised words inside a sentence) have their placeholder as code; all others have
    a hash of at least 8. The filling is the hash of the word in any case.
    """
    raw, offsets = text_bytes(texts)
    low, low_offsets = text_bytes(pc.utf8_lower(texts))
    start, _, rows = word_spans(raw, offsets)
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), rows
    low_start, low_end, _ = word_spans(low, low_offsets)
    core, at = ~_punctuation(low), np.arange(len(low))
    first = np.minimum.accumulate(np.where(core, at, len(low))[::-1])[::-1][low_start]
    real = first < low_end
    first = np.where(real, first, low_start)
    last = np.where(real, np.maximum.accumulate(np.where(core, at, -1))[low_end - 1], low_start - 1)

    # A capital marks a name only inside a sentence.
    stops = np.r_[0, np.cumsum(STOP[low])]
    inside = np.r_[False, stops[low_end[:-1]] == stops[last[:-1] + 1]]
    inside[rows[:-1][rows[:-1] < len(inside)]] = False

    start, first, last, inside, low_start = start[real], first[real], last[real], inside[real], low_start[real]
    word = Hasher(BYTE_VALUES[low]).of(first, last + 1)
    letters = np.r_[0, np.cumsum(~NUMERIC[low])]
    letters = letters[last + 1] - letters[first]
    ending = low[np.maximum(last - 1, 0)].astype(np.int64) * 256 + low[last]
    number = DIGIT[low[first]] & ((letters == 0) | (letters == 2) & np.isin(ending, ORDINALS))
    unit = UNIT_HASHES[np.minimum(np.searchsorted(UNIT_HASHES, word), len(UNIT_HASHES) - 1)] == word
    # Words all in capitals are no names, so the second letter must be a small one.
    begin = start + first - low_start
    second, low_second = begin + 1 + (raw[begin] >= 0xC0), first + 1 + (low[first] >= 0xC0)
    name = inside & (low_second <= last) & _is_capital(raw, begin, low, first)
    name[name] = ~_is_capital(raw, second[name], low, low_second[name])
    code = np.select([number, unit, name], [np.uint64(NUMBER), np.uint64(UNIT), np.uint64(NAME)], word | np.uint64(8))
    return code, word, np.r_[0, np.cumsum(real)][rows]


def hash_text(text: str) -> int:
    units = BYTE_VALUES[np.frombuffer(text.encode(), np.uint8)]
    return int(Hasher(units).of(np.array([0]), np.array([len(units)]))[0])


UNIT_HASHES = np.array(sorted(map(hash_text, UNITS)), np.uint64)


def _pattern(code: np.ndarray, filling: np.ndarray) -> np.ndarray:
    """For each row of windows, the first place with the same filling, for filled places."""
    same = (filling[:, :, None] == filling[:, None, :]) & (code[:, :, None] == code[:, None, :])
    return np.where(code < 8, same.argmax(axis=2), -1)


class Lookup:
    """Finds hashes among known ones, which may repeat."""

    def __init__(self, hashes: np.ndarray, places: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places = hashes[order], places[order]

    def find(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each match: its index in ``asked`` and the known hash's place."""
        if not len(self.hashes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        low = np.searchsorted(self.hashes, asked)
        hit = np.flatnonzero(self.hashes[np.minimum(low, len(self.hashes) - 1)] == asked)
        low = low[hit]
        count = np.searchsorted(self.hashes, asked[hit], side="right") - low
        return np.repeat(hit, count), self.places[np.arange(int(count.sum())) + np.repeat(low - (np.cumsum(count) - count), count)]


class Questions:
    """Windows of benchmark items: all by their words, and those that say enough also by their template."""

    def __init__(self, texts: list[str], width: int):
        code, word, rows = read_templates(pa.array(texts, pa.string()))
        by_code, by_word = Hasher(mix64(code)), Hasher(mix64(word))
        row = np.repeat(np.arange(len(texts)), np.diff(rows))
        size = np.diff(rows)[row]
        self.windows = {}
        for n in sorted({min(width, int(n)) for n in np.diff(rows) if n}):
            at = np.flatnonzero((np.arange(len(row)) + n <= rows[row + 1]) & ((size == n) | (n == width)))
            grid = at[:, None] + np.arange(n)
            # Very short or mostly filled templates say too little.
            telling = np.flatnonzero(((code[grid] >= 8).sum(1) * 2 > n) & (n >= min(width, 5)))
            words = Lookup(by_word.of(at, at + n), np.arange(len(at)))
            templates = Lookup(by_code.of(at[telling], at[telling] + n), telling)
            self.windows[n] = (words, templates, word[grid], _pattern(code[grid], word[grid]), row[at])

    def match(self, code: np.ndarray, word: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Rows of ``(text, item, exact)`` for each window that matches."""
        by_code, by_word, found = Hasher(mix64(code)), Hasher(mix64(word)), []
        row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        for n, (words, templates, known, pattern, item) in self.windows.items():
            if len(code) < n:
                continue
            at = np.flatnonzero(row[: len(row) - n + 1] == row[n - 1 :])
            each, other = words.find(by_word.of(at, at + n))
            hits = [(at[each], other)]
            # The first word of a question can look like a name inside a longer sentence.
            named = at[code[at] == NAME]
            plain = word[named] | np.uint64(8)
            for begin, first, hashes in ((at, code[at], by_code.of(at, at + n)), (named, plain, by_code.of(named, named + n, mix64(plain) - mix64(code[named])))):
                each, other = templates.find(hashes)
                grid = begin[each][:, None] + np.arange(n)
                codes = code[grid]
                codes[:, 0] = first[each]
                fits = (_pattern(codes, word[grid]) == pattern[other]).all(1)
                hits.append((begin[each][fits], other[fits]))
            place, other = np.unique(np.concatenate([np.stack(h, axis=1) for h in hits]), axis=0).T
            exact = (word[place[:, None] + np.arange(n)] == known[other]).all(1)
            found.append(np.stack([row[place], item[other], exact], axis=1))
        return np.concatenate(found) if found else np.zeros((0, 3), np.int64)


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 13, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Documents that hold ``width`` words in a row of a benchmark item, or their template.

    Items of up to ``width`` words are looked for as a whole; those without a word can't leak.
    Case and punctuation around words don't matter. Templates of fewer than 5 words, or with
    placeholders in half of their places, say too little: there only the same words count. Items
    without an id are looked for too. The benchmark is read in blocks of
    at most about ``BLOCK_WORDS`` words, each sent to one pass over the documents.

    Returns one row per document row and item: the id columns, ``windows`` matched, and
    ``changed``: whether all of them had other numbers, names or units.
    """
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text"))
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = max(1, -(-int(words) // BLOCK_WORDS))
    rows = docs.select(F.col(id_col).alias("key"), F.col(text_col).cast("string").alias("text"))
    types = [rows.schema["key"].dataType.simpleString(), items.schema["item"].dataType.simpleString()]
    passes = []
    for block in range(blocks):
        held = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        if held:
            passes.append(map_arrow(rows, _matcher(Questions([r.text for r in held], width), pa.array([r.item for r in held], to_arrow_type(items.schema["item"].dataType))), f"key {types[0]}, item {types[1]}, windows int, changed boolean"))
    if not passes:
        return docs.sparkSession.createDataFrame([], f"{id_col} {types[0]}, {item_col} {types[1]}, windows int, changed boolean")
    out = passes[0]
    for more in passes[1:]:
        out = out.unionByName(more)
    return out.withColumnRenamed("key", id_col).withColumnRenamed("item", item_col)


def _matcher(questions: Questions, items: pa.Array):
    def match(batch):
        for part in batches_of(batch, "text"):
            hits = questions.match(*read_templates(part.column("text")))
            pair, which, n = np.unique(hits[:, :2], axis=0, return_inverse=True, return_counts=True)
            exact = np.bincount(which.ravel(), hits[:, 2], minlength=len(pair)) if len(pair) else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(pair[:, 0])), items.take(pa.array(pair[:, 1])), pa.array(n.astype(np.int32)), pa.array(exact == 0)],
                ["key", "item", "windows", "changed"],
            )

    return match


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **columns) -> DataFrame:
    """``docs`` without the rows whose own text :func:`find_leaks` reports, whatever their ids."""
    text = F.col(text_col).cast("string")
    # Input columns travel as one, so their names can't clash with others.
    rows = docs.select(F.struct(*(f"`{c}`" for c in docs.columns)).alias("row"), F.xxhash64(text).alias("key"))
    leaks = find_leaks(docs.select(F.xxhash64(text).alias("key"), text.alias("text")), benchmark, id_col="key", **columns)
    return rows.join(leaks.select("key").distinct(), "key", "left_anti").select("row.*")
