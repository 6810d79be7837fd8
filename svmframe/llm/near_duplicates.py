"""Groups documents whose sets of word shingles are nearly equal.

1. Each set is reduced to a fingerprint and a signature of smallest hashes (MinHash). Equal
   sets fall together by fingerprint; only one of them goes on.
2. Every coordinate of a signature is posted under its value. Similar sets agree in at least
   ``MATCHES`` of ``COORDINATES`` values, so they must share one of each other's rarest
   ``COORDINATES - MATCHES + 1``; only those are kept. Most documents have that many values of
   their own and drop out. Postings are also divided by the size of the sets, since sets of
   very different sizes can't be similar.
3. In each posting the members are compared with its first member: the number of equal
   coordinates first, then the full sets. A posting is done when all its members are
   connected, so a group of thousands of copies costs one comparison each.
4. The postings that are left hold a value that unlike sets have. Their members are compared
   with one another in cells of bounded size, which hold the full sets. Two members are compared
   only at the first value they share, and a cell hands on just the links that join what
   wasn't connected in it: at most one fewer than it has members.

A pair at a similarity of exactly 0.8 agrees in fewer than ``MATCHES`` coordinates less than once
in a million times; it is then missed, unless other links join the two.

Links become groups by passing on the smallest id.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from svmframe.llm.common import BYTE_VALUES, Hasher, batches_of, discard, map_arrow, mix64, stored, text_bytes, word_spans

COORDINATES = 48
MATCHES = 24
#: Members, and shingles of all of them, on each side of a cell in which a posting is compared.
CELL_ROWS = 1024
CELL_SHINGLES = 1 << 22
#: How many times as many may stand on the side of a cell that needs no comparison within.
CROWD = 4
#: Postings up to this size are compared by Spark's own functions.
SMALL_POSTING = 24
#: Members compared with one set in one task.
SALT_ROWS = 2000
SEEDS = mix64(np.arange(101, 101 + COORDINATES, dtype=np.uint64)) | np.uint64(1)
LOWER_VALUES = BYTE_VALUES[[b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)]]


def shingle_sets(texts: pa.Array, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``k`` words of each text, in order of hash, and the row offsets.

    A-Z are lower-cased. A text with fewer words has one shingle of all its words; one without
    words has none.
    """
    raw, offsets = text_bytes(texts)
    start, end, rows = word_spans(raw, offsets)
    hasher = Hasher(Hasher(LOWER_VALUES[raw]).of(start, end))
    count = np.diff(rows)
    shingles = np.where(count > k, count - k + 1, np.minimum(count, 1))
    row = np.repeat(np.arange(len(count)), shingles)
    at = np.arange(len(row)) + np.repeat(rows[:-1] - (np.cumsum(shingles) - shingles), shingles)
    values = hasher.of(at, np.minimum(at + k, rows[row + 1]))
    order = np.lexsort((values, row))
    values, row = values[order], row[order]
    new = np.ones(len(row), bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    return values[new], np.searchsorted(row[new], np.arange(len(count) + 1))


def signatures(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The smallest hash of each set under each of ``COORDINATES`` hash functions; 0 for empty sets."""
    out = np.zeros((len(edges) - 1, COORDINATES), np.uint64)
    some = np.flatnonzero(np.diff(edges))
    if len(some):
        for c, seed in enumerate(SEEDS):
            out[some, c] = np.minimum.reduceat(values * seed, edges[:-1][some]) ^ seed
    return out


def _signatures(batch: pa.RecordBatch, k: int):
    for part in batches_of(batch, "text"):
        values, edges = shingle_sets(part.column("text"), k)
        size = np.diff(edges)
        some = np.flatnonzero(size)
        mark = np.zeros((len(size), 2), np.uint64)
        if len(some):
            at = edges[:-1][some]
            mark[some, 0], mark[some, 1] = np.add.reduceat(mix64(values), at), np.bitwise_xor.reduceat(values, at)
        body = signatures(values, edges).view(np.int64).ravel()
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.array(size), pa.array(mark[:, 0].view(np.int64)), pa.array(mark[:, 1].view(np.int64)), pa.ListArray.from_arrays(pa.array(np.arange(len(size) + 1) * COORDINATES, pa.int32()), pa.array(body))],
            ["id", "size", "mark", "mark2", "signature"],
        )


def _compare(k: int, percent: int):
    """Streams sets in order of the set they are compared with, which comes first."""

    def run(batches):
        current, first = None, None
        for batch in batches:
            for part in batches_of(batch, "text"):
                values, edges = shingle_sets(part.column("text"), k)
                keys = list(zip(part.column("a").to_pylist(), part.column("salt").to_pylist(), strict=True))
                b, a_out, b_out = part.column("b").to_pylist(), [], []
                for i, key in enumerate(keys):
                    own = values[edges[i] : edges[i + 1]]
                    if key != current:
                        current, first = key, own
                    elif len(own) and len(first):
                        at = np.searchsorted(first, own)
                        both = int((first[np.minimum(at, len(first) - 1)] == own).sum())
                        if 100 * both >= percent * (len(first) + len(own) - both):
                            a_out.append(key[0])
                            b_out.append(b[i])
                if a_out:
                    yield pa.RecordBatch.from_arrays([pa.array(a_out, pa.int64()), pa.array(b_out, pa.int64())], ["a", "b"])

    return run


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id of ``links`` (``a, b``): ``id, group``.

    Alternates two steps until nothing changes: each id hands the smallest id around it first
    to its larger neighbours, then to its smaller ones. Chains halve and stars settle at once.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        down = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(down, "u").select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        edges = stored(small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("id"), F.col("v").alias("group")).unionByName(edges.select(F.col("v").alias("id"), F.col("v").alias("group")).distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups documents linked by ``intersection >= percent / 100 * union`` of their shingles.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A text with
    fewer words than a shingle has one shingle of them all; a null or empty text has none and is
    linked with nothing, like rows without an id. Rows with equal ids are one document.

    Returns one row per row of ``docs``: the id column, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (whether it is that
    document; true without an id).
    """
    k = shingle_words
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    spark, over = docs.sparkSession, []
    sets = stored(map_arrow(rows, lambda batch: _signatures(batch, k), "id bigint, size bigint, mark bigint, mark2 bigint, signature array<bigint>"), "shingle-sets", over)
    key = ["mark", "mark2", "size"]
    distinct = sets.where("size > 0 and id is not null").groupBy(*key).agg(F.min(F.struct("id", "signature")).alias("s"), F.count("*").alias("copies"))
    distinct = stored(distinct.select(*key, "copies", "s.id", "s.signature"), "distinct-sets")
    sets = stored(sets.drop("signature"), "set-sizes")
    discard(spark, over)

    posted = distinct.select("id", "size", F.posexplode("signature").alias("coordinate", "value"))
    shared = posted.groupBy("value").agg(F.count("*").alias("n")).where("n > 1")
    own = posted.join(shared, "value").groupBy("id", "size").agg(F.sort_array(F.collect_list(F.struct("n", "value", "coordinate"))).alias("values"))
    # Values that no other set has are the rarest and fill the first places.
    places = F.size("values") - MATCHES + 1
    # Sizes of similar sets fall into the same class or the next, so each set is posted in two.
    size_class = F.floor(F.log("size") / -math.log(percent / 100)).cast("int")
    members = own.where(places > 0).select("id", "size", F.posexplode(F.array(size_class, size_class + 1)).alias("next", "class"), F.slice("values", 1, places).alias("values"))
    members = members.select("id", "size", "next", "class", F.explode("values").alias("v")).select(F.xxhash64("v.value", "class").alias("value"), "v.coordinate", "next", "id", "size")
    over = []
    members = stored(members, "postings", over)
    # Members that are all there as their next class have met in their own.
    heads = members.groupBy("value").agg(F.min("id").alias("a"), F.count("*").alias("n"), F.min("next").alias("next")).where("n > 1 and next = 0").select("value", "a")
    met = members.join(heads, "value").where("id != a")
    # Stored, so that its size is known and a short list doesn't move the texts of all documents.
    ids = stored(met.select("id").union(met.select("a")).distinct(), "candidate-ids", over)
    texts = stored(rows.join(ids, "id", "left_semi").groupBy("id").agg(F.max("text").alias("text")), "candidates")
    signed = stored(distinct.join(ids, "id", "left_semi").select("id", "signature"), "signatures")

    links = stored(_links(_agreeing(met.select("a", F.col("id").alias("b")), signed), texts, k, percent), "links")
    groups = connected_groups(links)

    # The first member has met all others, and those that are connected need not meet.
    left = met.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id"))
    mixed = left.groupBy("value").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("n"), F.sum("size").alias("shingles")).where("low != high").select("value", "n", "shingles")
    left = stored(left.drop("a").join(mixed, "value"), "postings")
    discard(spark, over)
    few = F.col("n") <= SMALL_POSTING
    pairs = stored(_agreeing(_pairs_within(left.where(few)), signed), "pairs")
    pairs = stored(pairs.unionByName(_links_in_cells(left.where(~few), signed, texts, k, percent)), "pairs")
    links = stored(_links(pairs.distinct(), texts, k, percent), "links")
    if not links.isEmpty():
        groups = connected_groups(links.unionByName(groups.select(F.col("id").alias("a"), F.col("group").alias("b"))))

    named = distinct.join(groups, "id", "left").where("copies > 1 or group is not null").select(*key, F.coalesce("group", "id").alias("component"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    out = sets.drop("signature").join(named, key, "left").select("id", "size", component.alias("component_id"))
    return out.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _agreeing(pairs: DataFrame, signed: DataFrame) -> DataFrame:
    """The distinct ``pairs`` (``a, b``) whose signatures have enough equal coordinates."""
    pairs = pairs.distinct()
    # Two bytes of each value are enough to tell most unlike ones; links are confirmed later.
    short = F.transform("signature", lambda v: (v.bitwiseAND(F.lit(0xFFFF)) - 0x8000).cast("smallint"))
    for side in ("a", "b"):
        pairs = pairs.join(signed.select(F.col("id").alias(side), short.alias(f"by_{side}")), side)
    equal = F.size(F.filter(F.arrays_zip("by_a", "by_b"), lambda c: c["by_a"] == c["by_b"]))
    return pairs.where(equal >= MATCHES).select("a", "b")


def _pairs_within(postings: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of members of small postings that aren't connected yet."""
    lists = postings.groupBy("value").agg(F.sort_array(F.collect_list(F.struct("id", "group"))).alias("m"))
    each = "flatten(transform(m, (a, i) -> transform(filter(slice(m, i + 2, size(m)), b -> b.group != a.group), b -> struct(a.id as a, b.id as b))))"
    return lists.select(F.explode(F.expr(each)).alias("p")).select("p.a", "p.b")


def _links_in_cells(postings: DataFrame, signed: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect the members of large postings.

    A posting is dealt into blocks, and each two blocks meet in one cell. If many members are
    connected already, they are the crowd: its blocks, numbered from -1 down, meet all others
    but not each other, and block -1 is also where each other block meets itself. Cells hold the upper half
    of each shingle's hash, so their links are still to be confirmed.
    """

    def sets_of(batch):
        for part in batches_of(batch, "text"):
            values, edges = shingle_sets(part.column("text"), k)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array((values >> np.uint64(32)).astype(np.uint32).view(np.int32)))], ["id", "shingles"])

    posted_at = postings.groupBy("id").agg(F.bit_or(F.expr("shiftleft(1L, coordinate)")).alias("posted_at"))
    sets = map_arrow(texts.join(posted_at, "id", "left_semi"), sets_of, "id bigint, shingles array<int>")
    largest = postings.groupBy("value", "n", "shingles", "group").agg(F.count("*").alias("crowd")).groupBy("value", "n", "shingles").agg(F.max(F.struct("crowd", "group")).alias("most"))
    crowd = F.when(F.col("most.crowd") > CELL_ROWS, F.col("most.crowd")).otherwise(0)
    blocks = lambda members: F.ceil(F.greatest(members / CELL_ROWS, F.least(members, F.col("shingles") / CELL_SHINGLES * members / F.col("n")))).cast("int")
    plan = largest.select("value", F.when(crowd > 0, F.col("most.group")).alias("crowd"), blocks(F.col("n") - crowd).alias("blocks"), blocks(crowd / CROWD).alias("crowd_blocks"))
    in_crowd = F.coalesce(F.col("group") == F.col("crowd"), F.lit(False))
    place = F.xxhash64("id")
    dealt = postings.drop("n", "shingles").join(plan, "value").withColumn("block", F.when(in_crowd, -1 - F.pmod(place, "crowd_blocks")).otherwise(F.pmod(place, "blocks")).cast("int"))
    meets = F.sequence(F.when(in_crowd, 0).otherwise(-F.col("crowd_blocks")), F.col("blocks") - 1)
    dealt = dealt.withColumn("other", F.explode(F.filter(meets, lambda other: (other != F.col("block")) | F.col("crowd").isNull())))
    dealt = dealt.select("value", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "coordinate", "next", "id", "group")
    cells = dealt.join(posted_at.join(signed, "id").join(sets, "id"), "id")

    def compare(table):
        table = table.combine_chunks()
        id_, group, block, later, posted = (table.column(c).to_numpy() for c in ("id", "group", "block", "next", "posted_at"))
        signature = table.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
        shingles = table.column("shingles").combine_chunks()
        edges, shingles = shingles.offsets.to_numpy() - shingles.offsets[0].as_py(), shingles.flatten().to_numpy().view(np.uint32)
        one = block == table.column("low")[0].as_py()
        first, second = np.flatnonzero(one), np.flatnonzero(~one)
        if table.column("low")[0] == table.column("high")[0]:
            second = first
        elif table.column("low")[0].as_py() == -1:
            first = np.arange(len(id_))
        here = table.column("coordinate")[0].as_py()
        equal = np.zeros((len(first), len(second)), np.uint8)
        elsewhere = (later[first] == 1)[:, None] & (later[second] == 1)
        for c in range(COORDINATES):
            same = signature[first, c][:, None] == signature[second, c]
            equal += same
            if c < here:
                both = (posted >> c & 1).astype(bool)
                elsewhere |= same & both[first][:, None] & both[second]
        candidates = (equal >= MATCHES) & ~elsewhere
        a, b = [], []
        group = group.copy()
        for i, row in zip(first, candidates, strict=True):
            others = second[row]
            others = others[group[others] != group[i]]
            if not len(others):
                continue
            own, count = shingles[edges[i] : edges[i + 1]], edges[others + 1] - edges[others]
            theirs = np.concatenate([shingles[edges[j] : edges[j + 1]] for j in others])
            found = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
            both = np.add.reduceat(found, np.cumsum(count) - count, dtype=np.int64)
            others = others[100 * both >= percent * (len(own) + count - both)]
            joined, at = np.unique(group[others], return_index=True)
            a += [id_[i]] * len(at)
            b += id_[others[at]].tolist()
            group[np.isin(group, joined)] = group[i]
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return cells.groupBy("value", "low", "high").applyInArrow(compare, "a bigint, b bigint")


def _links(pairs: DataFrame, texts: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose sets are similar enough."""
    salts = F.ceil(F.col("n") / SALT_ROWS)
    dealt = pairs.join(pairs.groupBy("a").agg(F.count("*").alias("n")), "a").select("a", "b", F.pmod(F.xxhash64("b"), salts).cast("int").alias("salt"))
    heads = dealt.select("a", "salt").distinct().join(texts.withColumnRenamed("id", "a"), "a").select("a", "salt", F.lit(None).cast("bigint").alias("b"), "text")
    others = dealt.join(texts.withColumnRenamed("id", "b"), "b").select("a", "salt", "b", "text")
    work = heads.unionByName(others).repartition("a", "salt").sortWithinPartitions("a", "salt", F.col("b").asc_nulls_first())
    return work.mapInArrow(_compare(k, percent), "a bigint, b bigint")
