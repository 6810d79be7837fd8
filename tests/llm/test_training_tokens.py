"""Token files and packed sequences give back the texts that went in.

All texts are made up for the tests.
"""

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from svmframe.llm import queries
from svmframe.llm.sequence_packing import pack_sequences
from svmframe.llm.token_files import Encoder, read_token_files, write_token_files
from svmframe.session import scratch_path


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeklmnorst", k=rng.randrange(1, 9))) for _ in range(300)]
    odd = [None, "", "x", " ".join(rng.choices(words, k=9000)), "é 日本 \U0001f600", "same text", "same text"]
    return odd + [" ".join(rng.choices(words, k=rng.randrange(1, 300))) for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # "key", "start" and "tokens" clash with names used inside.
    rows = [(i, t, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, key string, start string, tokens string").repartition(3).cache()


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(queries.tokenizer_file())


def encoded(library, text):
    return [*library.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("group", [1 << 22, 3000])
def test_packed_sequences_hold_every_token(docs, texts, library, monkeypatch, group):
    monkeypatch.setattr("svmframe.llm.sequence_packing.GROUP_TOKENS", group)
    pieces = pack_sequences(docs, queries.tokenizer_file(), (256, 1024)).collect()
    got, sequences = {}, {}
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        assert r.start == len(got.setdefault(r.doc_id, [])) and r.n_tokens == len(r.tokens)
        got[r.doc_id] += r.tokens
    assert got == {i: encoded(library, t) for i, t in enumerate(texts)}
    for i in range(7, len(texts)):
        assert library.decode(got[i][:-1]).replace(" ", "").replace("</w>", " ").strip() == texts[i]
    # The pieces of a sequence follow one another without a gap.
    for r in pieces:
        assert r.place == sequences.get(r.sequence, 0)
        sequences[r.sequence] = r.place + r.n_tokens
        assert sequences[r.sequence] <= r.capacity
    assert len([s for s, r in zip(pieces, pieces[1:], strict=False) if s.sequence != r.sequence]) == len(sequences) - 1


def test_token_files_read_back(spark, docs, texts, library, monkeypatch):
    monkeypatch.setattr("svmframe.llm.token_files.BLOCK_TOKENS", 2000)
    path = scratch_path(spark, "token-files")
    write_token_files(docs, path, queries.tokenizer_file())
    at = 0
    rows = read_token_files(spark, path).orderBy("id").collect()
    assert [r.id for r in rows] == list(range(len(texts)))
    for r in rows:
        want = np.array(encoded(library, texts[r.id]), "<u4").tobytes()
        assert (r.start, r.n_tokens, zlib.crc32(r.tokens)) == (at, len(want) // 4, zlib.crc32(want))
        at += r.n_tokens


def test_no_documents(spark, docs):
    none = docs.where("doc_id < 0")
    assert pack_sequences(none, queries.tokenizer_file()).count() == 0


def test_remembered_words_take_little_memory(library):
    encoder, n = Encoder(queries.tokenizer_file()), 100_000
    words = [f"{i * 7919 % 1_000_003:x}" for i in range(n)]
    tracemalloc.start()
    ids = sum(len(encoder.encode(pa.array([" ".join(words[at : at + 10_000])]))[0]) for at in range(0, n, 10_000))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    # Four bytes an id, and a hash, a number and a place for each word.
    assert held < 4 * ids + 40 * n
    assert encoder.encode(pa.array([words[5], None]))[0].tolist() == encoded(library, words[5])[:-1]
