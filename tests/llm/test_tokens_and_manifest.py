"""Manifest, piece encoding and token alignment against plain versions of themselves.

All texts are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from svmframe.llm import queries
from svmframe.llm.dataset_manifest import StateTree, manifest
from svmframe.llm.merge_pieces import decode_pieces, encode_pieces
from svmframe.llm.token_alignment import align_tokens, overlaps
from pyspark.sql import functions as F

ODD = [
    None, "", " ", "  a  b ", "a\tb\nc\n d", "▁x", "<|endoftext|> <s> <0x41>", "é \xa0x ﬁ  ", "日本語\U0001f600" * 40, "\0a", "x" * 3000,
    "ab" * 2000, " " * 100, "don't 's  'll 　 x  \n y", "�́ x",
]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß'-.", k=rng.randrange(1, 12))) for _ in range(80)]
    return ODD + [" ".join(rng.choices(words, k=rng.randrange(1, 60))) for _ in range(40)] + ["same text"] * 3


@pytest.fixture(scope="module")
def docs(spark, texts):
    # "ids", "groups", "at" and "part" clash with names used inside.
    rows = [(i, t, "x", "y", "z", "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, ids string, groups string, at string, part string").repartition(3).cache()


@pytest.fixture(scope="module")
def library():
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))


def test_pieces_equal_the_library_and_decode_back(docs, texts, library):
    path = queries.tokenizer_file("piece_bpe_32k.model")
    encoded = encode_pieces(docs, path)
    assert encoded.columns == ["doc_id", "text", "groups", "at", "part", "ids", "n_tokens"]
    rows = decode_pieces(encoded, path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.n_tokens == len(want)
        assert r.decoded == library.decode(want)
        assert (r.groups, r.at, r.part) == ("y", "z", "w")


def test_decoding_ids_in_any_order(spark, library):
    rng = np.random.default_rng(2)
    ids = [rng.integers(0, library.get_piece_size(), n).astype("<u4") for n in (0, 1, 5, 300)] + [np.array([0xE9 + 3, 300], "<u4"), np.array([1, 28705, 300], "<u4")]
    df = spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in enumerate(ids)] + [(99, None)], "n int, ids binary")
    got = {r.n: r.decoded for r in decode_pieces(df, queries.tokenizer_file("piece_bpe_32k.model")).collect()}
    assert got == {i: library.decode(x.tolist()) if len(x) else "" for i, x in enumerate(ids)} | {99: ""}


def aligned(texts, library):
    """Groups and links of each text by walking both lists of tokens once."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    docs = []
    for text in texts:
        whole = f" {text}"
        a = tokenizer.encode(whole, add_special_tokens=False)
        b = library.encode(text or "")
        # A character cut into several tokens belongs to all of them, so ends are counted in bytes of decoded ids.
        spelled = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [library.id_to_piece(i)]]
        if not text or b"".join(spelled) != whole.encode():
            docs.append(None)
            continue
        shown = {chr(c): c for c in [*range(33, 127), *range(161, 173), *range(174, 256)]}
        ends_a = np.cumsum([len(t) for t in a.tokens]).tolist()
        assert all(c in shown or ord(c) >= 256 for t in a.tokens for c in t)
        ends_b = np.cumsum([len(s) for s in spelled]).tolist()
        links = [(i, j) for i in range(len(a.ids)) for j in range(len(b)) if max([0, *ends_a][i], [0, *ends_b][j]) < min(ends_a[i], ends_b[j])]
        groups, last_a, last_b = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            i, j = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a.ids[last_a:i])) + "|" + ",".join(map(str, b[last_b:j])))
            last_a, last_b = i, j
        docs.append((len(a.ids), len(b), groups, [(a.ids[i], b[j]) for i, j in links]))
    return docs


def test_alignment_equals_a_plain_walk(docs, texts, library):
    short = [t if len(t or "") < 1000 else None for t in texts]
    found = aligned(short, library)
    holders = Counter(link for d in found if d for link in set(d[3]))
    most = Counter()
    for (a, _), n in holders.items():
        most[a] = max(most[a], n)
    want = {
        i: (0,) * 6 + ("",) if d is None else (d[0], d[1], len(d[2]), len(d[3]), sum(holders[k] == most[k[0]] for k in d[3]), sum(holders[k] for k in d[3]), ";".join(d[2]))
        for i, d in enumerate(found)
    }
    tokenizers = queries.tokenizer_file("byte_bpe_50k.json"), queries.tokenizer_file("piece_bpe_32k.model")
    rows = docs.withColumn("text", F.when(F.length("text") < 1000, F.col("text")))
    got = {r[0]: tuple(r[1:]) for r in align_tokens(rows, *tokenizers).collect()}
    assert got == want
    digests = {r.doc_id: r.groups for r in align_tokens(rows, *tokenizers, digest=True).collect()}
    assert digests == {i: hashlib.sha256(w[-1].encode()).hexdigest() if w[-1] else "" for i, w in want.items()}


@pytest.mark.parametrize("piece", [1, 3, 7, 1000])
def test_pieces_of_the_merge_path_join_up(piece):
    rng = np.random.default_rng(piece)
    for _ in range(20):
        size = int(rng.integers(1, 60))
        a, b = (np.unique(np.r_[rng.integers(1, size + 1, rng.integers(0, size + 1)), size]) for _ in range(2))
        i, j, group = overlaps(a, b, piece)
        want = [(x, y) for x in range(len(a)) for y in range(len(b)) if max(np.r_[0, a][x], np.r_[0, b][y]) < min(a[x], b[y])]
        assert list(zip(i.tolist(), j.tolist(), strict=True)) == want
        shared = np.intersect1d(a, b)
        assert group.tolist() == [int(np.searchsorted(shared, max(np.r_[0, a][x], np.r_[0, b][y]), side="right")) for x, y in want]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_manifest(rows, changed, fan):
    """Root, and per row its leaf, proof and folded root, from whole lists of digests."""

    def leaf(values):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))

    def tree(nodes):
        levels = [nodes]
        while len(levels[-1]) > 1:
            levels.append([digest(*levels[-1][i : i + fan]) for i in range(0, len(levels[-1]), fan)])
        return levels

    parts = sorted({r[1] for r in rows}, key=lambda p: (p is not None, (p or "").encode()))
    ordered = {p: sorted((r for r in rows if r[1] == p), key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))) for p in parts}
    trees = {p: tree([leaf(r) for r in ordered[p]]) for p in parts}
    top = tree([trees[p][-1][0] for p in parts])
    out = []
    for n, p in enumerate(parts):
        for i, r in enumerate(ordered[p]):
            folded, proof = leaf(changed(r)), []
            for levels, k in ((trees[p], i), (top, n)):
                for nodes in levels[:-1]:
                    first = k - k % fan
                    left, right = nodes[first:k], nodes[k + 1 : first + fan]
                    proof += left + right
                    folded, k = digest(*left, folded, *right), k // fan
            out.append((r[0], leaf(r), trees[p][-1][0], top[-1][0], "".join(proof), folded))
    return out


@pytest.mark.parametrize(("fan", "height"), [(2, 12), (2, 2), (3, 1)])
def test_manifest_equals_a_plain_tree(spark, fan, height):
    # Repeated rows, a repeated id, missing ids, parts and values, and a part with one row.
    rows = [(i, "abé"[i % 3] if i % 7 else None, None if i % 5 == 0 else f"text {i % 4}") for i in range(60)]
    rows += [(3, "a", "other"), (None, "b", None), (None, "b", None), (70, "lone", "")]
    df = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").repartition(4)
    now = {"text": F.when(F.col("doc_id") % 6 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))}
    out = manifest(df, ("doc_id", "lang", "text"), now=now, fan=fan, height=height).collect()
    got = sorted(((r.doc_id, r.leaf, r.subroot, r.root, "".join(r.proof), r.folded_root) for r in out), key=str)
    assert got == sorted(plain_manifest(rows, lambda r: (r[0], r[1], r[2] and r[2] + "!") if r[0] is not None and r[0] % 6 == 0 else r, fan), key=str)


def test_states_replace_one_leaf():
    leaves = [digest(str(i)).encode() for i in range(11)]
    tree = StateTree(leaves, 3)
    for i in range(11):
        assert tree.folded(i, b"new") == StateTree([*leaves[:i], b"new", *leaves[i + 1 :]], 3).top


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id bigint, source string, lang string, n_chars bigint, text string")
    model = queries.tokenizer_file("piece_bpe_32k.model")
    assert manifest(none).count() == 0
    assert encode_pieces(none, model).count() == 0
    assert align_tokens(none, queries.tokenizer_file("byte_bpe_50k.json"), model).count() == 0


def test_jobs_return_a_row_for_each_document(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    n = spark.read.parquet(os.path.join(base, "documents.parquet")).count()
    for job in (queries.verified_documents, queries.piece_round_trip, queries.aligned_tokens):
        assert job(spark, base).select("doc_id").distinct().count() == n
