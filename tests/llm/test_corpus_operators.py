"""Corpus operators against plain versions of themselves, on small rows with odd cases.

All texts are made up for the tests.
"""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_passages, keep_one_of_each
from svmframe.llm import near_duplicates as near_duplicates_module
from svmframe.llm.benchmark_leaks import NAME, NUMBER, UNIT, find_leaks, read_templates, without_leaks
from svmframe.llm.common import stored
from svmframe.llm.host_reputation import judge_urls
from svmframe.llm.main_text import extract_main_text, page_text
from svmframe.llm.near_duplicates import connected_groups, near_duplicates
from svmframe.llm.passage_quality import AttentionModel, score_quality, train_quality_model
from svmframe.llm.repeated_bytes import remove_repeated_bytes, repeated_windows
from svmframe.llm.repeated_passages import SuffixAutomaton, remove_repeated_passages
from svmframe.llm.sequence_packing import best_fit
from svmframe.llm.token_files import compress
from svmframe.llm.vector_index import nearest_vectors

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts(n=40, seed=3):
    """Random texts of few words, so that passages repeat; with copies, empty and null texts."""
    rng = random.Random(seed)
    words = [f"w{i}é" for i in range(30)]
    passage = " ".join(rng.choices(words, k=40))
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(5, 60))) + (" " + passage if i % 3 == 0 else ""), "x") for i in range(n)]
    return rows + [(n, rows[3][1], "x"), (n + 1, "", "x"), (n + 2, None, None), (n + 3, "ab " * 90, "x"), (None, rows[4][1], "x")]


@pytest.fixture(scope="module")
def docs(spark):
    # The column "kept" clashes with a result column of some operators.
    return spark.createDataFrame(texts(), "doc_id bigint, text string, kept string").cache()


def test_repeated_bytes_equal_plain_search(docs):
    width, rows = 40, [(i, (t or "").encode()) for i, t, _ in texts()]
    seen = {}
    for _, b in rows:
        for i in range(len(b) - width + 1):
            seen[b[i : i + width]] = seen.get(b[i : i + width], 0) + 1
    want = {}
    for id_, b in rows:
        cover = bytearray(len(b))
        for i in range(len(b) - width + 1):
            if seen[b[i : i + width]] > 1:
                cover[i : i + width] = b"\1" * width
        want[id_] = bytes(c for c, hit in zip(b, cover, strict=True) if not hit)
    got = {r.doc_id: bytes(r.kept) for r in remove_repeated_bytes(docs, width).collect()}
    assert got == want


def test_merged_transforms_find_repeats_across_shards():
    rng = np.random.default_rng(1)
    strings = [rng.integers(0, 3, rng.integers(8, 40)).astype(np.uint64) for _ in range(60)]
    flags = repeated_windows(strings, [1] * 60, 8, shard_units=200)
    seen = [tuple(s[i : i + 8]) for s in strings for i in range(len(s) - 7)]
    want = [seen.count(w) > 1 for w in seen]
    assert np.concatenate(flags).tolist() == want


def test_repeated_passages_keep_the_first_document(docs):
    width = 6
    rows = sorted(((i is None, i or 0), i, WORD.findall(t or "")) for i, t, _ in texts())
    first = {}
    for order, _, words in rows:
        for i in range(len(words) - width + 1):
            first.setdefault(tuple(words[i : i + width]), order)
    want = {}
    for order, id_, words in rows:
        hit = {j for i in range(len(words) - width + 1) if first[tuple(words[i : i + width])] < order for j in range(i, i + width)}
        want[id_] = (" ".join(w for j, w in enumerate(words) if j not in hit), len(words), len(hit))
    got = {r.doc_id: (r.kept_text, r.n_words, r.n_removed) for r in remove_repeated_passages(docs, width).collect()}
    assert got == want


def test_automaton_tells_longest_matches():
    rng = random.Random(5)
    known = [[rng.randrange(3) for _ in range(12)] for _ in range(6)]
    automaton = SuffixAutomaton()
    for k in known:
        automaton.add(k)
    asked = [rng.randrange(3) for _ in range(40)]
    inside = {tuple(k[i:j]) for k in known for i in range(12) for j in range(i + 1, 13)}
    want = [max((n for n in range(1, e + 2) if tuple(asked[e + 1 - n : e + 1]) in inside), default=0) for e in range(40)]
    assert automaton.matches(asked) == want


def test_near_duplicates(spark):
    base = [f"w{i}" for i in range(60)]
    near, far = base[:-3] + ["x", "y", "z"], base[:30] + [f"v{i}" for i in range(30)]
    rows = [(5, " ".join(base)), (2, " ".join(near).upper()), (9, " ".join(far)), (7, " ".join(base)), (1, ""), (3, None), (4, "one"), (6, "ONE"), (None, "one")]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {5: (56, 2, False), 2: (56, 2, True), 9: (56, 9, True), 7: (56, 2, False), 1: (0, 1, True), 3: (0, 3, True), 4: (1, 4, True), 6: (1, 4, False), None: (1, None, True)}


@pytest.mark.parametrize("copies", [0, 14])
def test_near_duplicates_that_share_frequent_words(spark, monkeypatch, copies):
    """Unlike texts with many common words meet in large postings, which are compared in cells.

    Near copies of one text are connected early and then meet only the others.
    """
    monkeypatch.setattr("svmframe.llm.near_duplicates.SMALL_POSTING", 2)
    monkeypatch.setattr("svmframe.llm.near_duplicates.CELL_ROWS", 4)
    rng = random.Random(9)
    common = [f"c{i}" for i in range(40)]
    rows = []
    for i in range(0, 60, 2):
        words = common + [f"w{rng.randrange(12)}" for _ in range(30)]
        rows += [(i, " ".join(words)), (i + 1, " ".join([*words[:-2], f"x{i}", f"y{i}"]))]
    rows += [(100 + i, rows[0][1] + f" z{i}") for i in range(copies)]
    sets = {i: set(zip(w := t.split(), w[1:], strict=False)) for i, t in rows}
    want = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and want[a] != want[b]:
                low, high = sorted((want[a], want[b]))
                want = {i: low if g == high else g for i, g in want.items()}
    got = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), 2).collect()}
    assert got == want and 1 < len(set(want.values())) < 60 + copies


def test_chain_is_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 9)] + [(20, 21)], "a bigint, b bigint")
    assert {r.id: r.group for r in connected_groups(links).collect()} == dict.fromkeys(range(1, 10), 1) | {20: 20, 21: 20}


def test_page_text_leaves_out_what_is_beside_the_article():
    page = (
        "<title>T</title><div class='cookie-notice'>Cookies</div><article><h1>Head &amp; tail</h1><p>One<b>two</b><br>three<!-- no --><div class=ad>Buy</div>"
        "<script>var a='</p>'</script><p>four<form>Mail</form><section id=comments>Me too</section></article><footer>End</footer>"
    )
    assert page_text(page) == ("Head & tail Onetwo three four", True)


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content no-sidebar'><article class='has-comments'>one<p>two</article></div>",
        "<form id=f><nav>Home</nav><div>one <p>two</div></form>",
        "<form><div class=menu>Home</div><article>one<p>two</article></form><aside><article>Other</article></aside>",
        "<div>Home</div><div class=search><article>one<p>two</article></div>",
        "<article>one<aside><article>Teaser</article></aside><p>two</p></article><footer>End</footer>",
        "<article>one<div class=comments><article class=comment>Me<div>too</div></article></div><article>two</article></article>",
        "<article>one<p class=notice>Old<p>two</div></article>",
    ],
)
def test_page_text_keeps_the_whole_article(page):
    assert page_text(page)[0] == "one two"


def test_pages_without_article_lose_what_their_host_repeats(spark):
    menu = " ".join(f"menu{i}" for i in range(12))
    rows = [(i, "http://a.org/x", f"<div>{menu}</div><p>{i} own text") for i in range(3)] + [(3, "http://b.org/", f"<div>{menu}</div>"), (4, None, None)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {0: "0 own text", 1: "1 own text", 2: "2 own text", 3: menu, 4: ""}


@pytest.mark.parametrize("group_runs", [4096, 1])
def test_copies_and_quotations_keep_their_text(spark, monkeypatch, group_runs):
    monkeypatch.setattr("svmframe.llm.window_runs.GROUP_RUNS", group_runs)
    menu, quote, story = (" ".join(f"{w}{i}" for i in range(12)) for w in ("menu", "quote", "story"))
    texts = [story, story, story, f"{menu} a {quote}", f"{menu} b {quote} c", f"d {menu}", f"{menu} {menu} e", "alone " + " ".join("fghijklmnop")]
    want = [story, story, story, f"a {quote}", f"b {quote} c", "d", "e", texts[-1]]
    rows = [(None if i in (1, 7) else i, f"http://a.org/{i}", f"<p>{t}") for i, t in enumerate(texts)]
    got = {r.url: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert got == {f"http://a.org/{i}": t for i, t in enumerate(want)}


def test_urls_are_judged_by_rule_then_by_host(spark):
    pages = spark.createDataFrame([(1, "http://Bad.com/a"), (2, "http://good.com?q"), (3, "ftp://x.net/en/1#a"), (4, None), (5, "none")], "page_id bigint, url string")
    outcomes = spark.createDataFrame([("bad.com", 1)] * 60 + [("good.com", 0)] * 60, "host string, bad int")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, outcomes, [("net/", "block"), ("x.net/en/", "allow")]).collect()}
    assert got == {1: ("bad.com", "/a", None, "block"), 2: ("good.com", "", None, "allow"), 3: ("x.net", "/en/1", "x.net/en/", "allow"), 4: ("", "", None, "allow"), 5: ("", "", None, "allow")}


def test_leaks_with_other_numbers_are_found(spark):
    item = "if a train runs 40 km in 2 hours how far does it run in 40 minutes on the same track today"
    docs = [(1, "before. " + item + " after"), (2, item.replace("40", "75")), (3, item.replace("40 km", "75 km")), (4, "nothing here"), (5, None)]
    got = {(r.doc_id, r.changed) for r in find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame([(7, item), (8, None)], "item_id bigint, text string"), width=20).collect()}
    assert got == {(1, False), (2, True)}


def test_short_and_mostly_filled_items_are_found(spark):
    items = [(1, "Who wrote Emma?"), (2, "12 + 7 - 3 = 16 km"), (None, "Name the largest lake in northern Italy"), (4, "What is the sum of 5 and 8 here"), (5, "?!"), (6, None)]
    docs = [(1, "so: who wrote emma"), (2, "x 12 + 7 - 3 = 16 km y"), (3, "12 + 7 - 3 = 17 km"), (4, "Task name the largest lake in northern Italy"), (5, "Question 7) What is the sum of 6 and 9 here"), (6, "who wrote it?!"), (None, "Who wrote Emma")]
    leaks = find_leaks(spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id, r.windows, r.changed) for r in leaks.collect()} == {(1, 1, 1, False), (2, 2, 1, False), (4, None, 1, False), (5, 4, 1, True), (None, 1, 1, False)}


def test_stages_judge_rows_that_share_an_id(spark):
    one, two, three, item = (" ".join(f"{w}{i}" for i in range(60)) for w in "abcd")
    rows = [(1, one), (2, two), (2, two), (3, one), (3, three), (None, three), (None, item), (5, f"{item} x"), (5, "clean")]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id bigint, text string, n_chars bigint")
    kept = [r.text for r in keep_one_of_each(spark, docs, "").collect()]
    assert len(kept) == 5 and {one, two, three, "clean"} < set(kept)
    assert sorted(r.text for r in cut_repeated_passages(spark, docs, "").collect() if r.text != "x") == sorted([one, two, three, item, "clean"])
    left = without_leaks(docs, spark.createDataFrame([(1, item)], "item_id bigint, text string"))
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == sorted((i or 0, t) for i, t in rows if item not in t)


def test_quality_of_unseen_documents(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("aeioustrnl", k=rng.randrange(2, 8)))
    rows = [(i, " ".join(word().upper() + "!!" if i % 4 == 0 and j > 40 else word() for j in range(100))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, None), (401, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in score_quality(docs, train_quality_model(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 4 != 0) for i in range(200, 400)]) > 0.95
    assert 0 <= scores[400] == scores[401] <= 1


@pytest.mark.parametrize("shard_rows", [8192, 400])
def test_nearest_vectors_recall_and_ties(spark, monkeypatch, shard_rows):
    monkeypatch.setattr("svmframe.llm.vector_index.SHARD_ROWS", shard_rows)
    x = np.random.default_rng(4).normal(size=(1500, 16))
    x[700:720] = x[5]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = {}
    for r in nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), 10, 16).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 1500, 50):
        s = (x * x[q]).sum(1)
        hits += len(set(got[q]) & set([i for i in np.lexsort((np.arange(1500), -s)) if i != q][:10]))
    assert len(got) == 30 and hits >= 0.9 * 300


def test_grammar_round_trip_and_ranges():
    ids = np.random.default_rng(6).integers(0, 20, 20_000)
    grammar = compress(ids)
    assert len(grammar.sequence) < len(ids)
    assert (grammar.expand(grammar.sequence) == ids).all() and (grammar.tokens(123, 4567) == ids[123:4567]).all()
    assert len(compress(np.zeros(0, np.int64)).sequence) == 0


def test_grammar_leaves_no_frequent_pair():
    ids = np.tile(np.random.default_rng(7).integers(0, 40_000, 4096), 12)
    grammar = compress(ids)
    pairs = np.stack([grammar.sequence[:-1], grammar.sequence[1:]])
    assert pairs.size == 0 or np.unique(pairs, axis=1, return_counts=True)[1].max() < 8
    assert (grammar.expand(grammar.sequence) == ids).all()


def test_best_fit_fills_without_overflow():
    sizes = np.random.default_rng(8).integers(1, 100, 500)
    where, place, capacity = best_fit(sizes, (32, 64, 100))
    used = np.bincount(where, sizes)
    assert (used <= capacity).all() and capacity.sum() < 1.1 * sizes.sum()
    order = np.lexsort((place, where))
    assert all(place[b] == place[a] + sizes[a] for a, b in zip(order, order[1:], strict=False) if where[a] == where[b])
    assert pa.array(capacity).type == pa.int64()


def test_templates_mark_numbers_units_and_names_inside_sentences():
    texts = ["On Tuesday Anna Müller ran 3.5 km in the 2nd HEAT. Then (Élan) won -- 40%", "", None, "-- !"]
    code, filling, rows = read_templates(pa.array(texts))
    kinds = [int(c) if c < 8 else 0 for c in code]
    assert kinds == [0, NAME, NAME, NAME, 0, NUMBER, UNIT, 0, 0, NUMBER, 0, 0, NAME, 0, NUMBER]
    assert rows.tolist() == [0, 15, 15, 15, 15]
    same, _, _ = read_templates(pa.array(["heat, (éLAN"]))
    assert same.tolist() == [filling[10] | np.uint64(8), filling[12] | np.uint64(8)]


CLASHES = ["whole", "partly", "single", "key", "row", "id", "mark", "anchor", "_key", "_text", "_host", "_row", "_id", "known", "score"]


def test_column_names_that_clash_come_back_unchanged(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [(i, f"{passage} own{i} and more", "en", "s", 9) for i in range(4)] + [(9, "short", None, None, None)]
    plain = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int")
    docs = plain.select("*", *(F.lit(f"{c} stays").alias(c) for c in CLASHES))
    items = spark.createDataFrame([("q", "short")], "item_id string, text string")
    pages = docs.withColumn("url", F.lit("http://a.example/"))
    outcomes = spark.createDataFrame([("a.example", 1)], "host string, bad int")
    results = [
        remove_repeated_bytes(docs, 40), remove_repeated_passages(docs), judge_urls(pages, outcomes), without_leaks(docs, items),
        keep_one_of_each(spark, docs, ""), cut_repeated_passages(spark, docs, ""),
    ]
    for out in results:
        got = out.select(CLASHES).distinct().collect()
        assert [tuple(r) for r in got] == [tuple(f"{c} stays" for c in CLASHES)]
    assert results[3].count() == 4 and results[5].columns == docs.columns


def test_rows_without_an_id_are_documents_of_their_own(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(None, f"{passage} own{i}") for i in range(5)] + [(7, passage)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = sorted(r.kept_text for r in remove_repeated_passages(docs).collect())
    assert kept == sorted([passage, *(f"own{i}" for i in range(5))])
    assert {bytes(r.kept) for r in remove_repeated_bytes(docs, 30).collect()} == {b"", *(str(i).encode() for i in range(5))}


def test_scoring_hands_only_texts_to_python(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    plan = score_quality(docs, AttentionModel({}, None, None))._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "MapInArrow" not in plan


def test_near_duplicates_move_only_texts_that_may_be_copies(spark, monkeypatch):
    plans = {}

    def noted(df, name, *made):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, name, *made)

    monkeypatch.setattr(near_duplicates_module, "stored", noted)
    # Made-up texts, each twice but for a word.
    once = [" ".join(f"{i}x{j}" for j in range(40)) for i in range(60)]
    rows = [(2 * i + more, text + " more" * more) for i, text in enumerate(once) for more in (0, 1)]
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "16KB")
    try:
        found = near_duplicates_module.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
        assert sorted(r.doc_id for r in found.where("not kept").collect()) == list(range(1, 120, 2))
    finally:
        spark.conf.set(threshold, before)
    assert "BroadcastHashJoin" in plans["candidates"] and "SortMergeJoin" not in plans["candidates"]
