"""A Merkle manifest of a table: one digest that stands for all rows, with a proof for each.

Rows are leaves. Within each part (such as a language) they lie in order of id, and every
``fan`` neighbours are hashed into their parent until one digest is left; the parts' digests
are joined into the root in the same way.

A parent keeps a copy of its hash state from before each child. To learn what the root would be
with another leaf, the state before that leaf is taken up again: it gets the new digest and
the siblings to the right, never those to the left.

Trees are built by runs of ``fan ** HEIGHT`` neighbours, one run in one task, and again over the
runs' results, so no task holds more than one run. On the way down, each run gets the siblings
of all nodes above it.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from svmframe.llm.common import stored

#: Levels of a tree that one task builds.
HEIGHT = 12


class StateTree:
    """Digests of neighbouring nodes and of all nodes above them, up to one or by ``levels``."""

    def __init__(self, digests: list[bytes], fan: int, levels: int | None = None):
        self.fan, self.levels, self.states = fan, [digests], []
        while len(self.levels[-1]) > 1 if levels is None else len(self.states) < levels:
            below, above, states = self.levels[-1], [], []
            for at in range(0, len(below), fan):
                state = sha256()
                for digest in below[at : at + fan]:
                    states.append(state.copy())
                    state.update(digest)
                above.append(state.hexdigest().encode())
            self.states.append(states)
            self.levels.append(above)

    @property
    def top(self) -> bytes:
        return self.levels[-1][0]

    def siblings(self, i: int) -> list[tuple[bytes, bytes]]:
        """The digests to the left and to the right of a leaf and of each node above it."""
        out = []
        for nodes in self.levels[:-1]:
            first = i - i % self.fan
            out.append((b"".join(nodes[first:i]), b"".join(nodes[i + 1 : first + self.fan])))
            i //= self.fan
        return out

    def folded(self, i: int, digest: bytes) -> bytes:
        """The top digest if leaf ``i`` had this digest."""
        for nodes, states in zip(self.levels, self.states, strict=False):
            state = states[i].copy()
            state.update(digest)
            for right in nodes[i + 1 : i - i % self.fan + self.fan]:
                state.update(right)
            digest = state.hexdigest().encode()
            i //= self.fan
        return digest


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as its length in bytes, ``:`` and itself, or ``-`` if it is null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds ``place``, the row's number in its ``part`` in the given order, and ``total``, the rows of the part."""
    # Rows that are equal throughout may have any order, so they are dealt out by where they were read.
    keys = ["part", *order, "spare"]
    spread = rows.withColumn("spare", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = stored(spread.drop("spare").withColumn("at", F.monotonically_increasing_id()), "manifest-order")
    ordered = ordered.withColumn("piece", F.shiftright("at", 33))
    pieces = ordered.groupBy("part", "piece").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("part")
    before = F.sum("n").over(whole.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select(F.col("part").alias("of"), F.col("piece").alias("from"), "first", F.coalesce(before, F.lit(0)).alias("before"), F.sum("n").over(whole).alias("total"))
    joined = ordered.join(pieces, (F.col("piece") == F.col("from")) & F.col("part").eqNullSafe(F.col("of")))
    return joined.withColumn("place", F.col("at") - F.col("first") + F.col("before")).drop("at", "piece", "of", "from", "first", "before")


def _tree(table: pa.Table, fan: int, height: int) -> StateTree:
    """The tree of one run; runs of one part all have the same height."""
    digests = [d.encode() for d in table.column("digest").to_pylist()]
    return StateTree(digests, fan, height if table.column("total")[0].as_py() > fan**height else None)


def _runs(nodes: DataFrame, fan: int, height: int):
    return nodes.withColumn("run", F.expr(f"place div {fan**height}")).groupBy("tree", "run")


def _climbed(nodes: DataFrame, fan: int, height: int) -> list[DataFrame]:
    """``nodes`` (``tree, place, total, digest``), the nodes above its runs, and so on up to one node a tree."""

    def top(table):
        table = table.sort_by("place")
        place, total = (table.column(c)[0].as_py() for c in ("place", "total"))
        return pa.table({"tree": table.column("tree")[:1], "place": [place // fan**height], "total": [-(-total // fan**height)], "digest": [_tree(table, fan, height).top.decode()]})

    nodes = nodes.select("tree", "place", "total", "digest")
    levels, most = [nodes], nodes.agg(F.max("total")).first()[0] or 0
    while len(levels) == 1 or most > 1:
        levels.append(stored(_runs(levels[-1], fan, height).applyInArrow(top, "tree bigint, place bigint, total bigint, digest string"), "manifest-nodes"))
        most = -(-most // fan**height)
    return levels


def _descended(nodes: DataFrame, above: DataFrame, fan: int, height: int) -> DataFrame:
    """Each node with the siblings of itself and of all nodes above it; ``above`` has those of the runs' tops."""

    def down(table, tops):
        table = table.sort_by("place")
        tree = _tree(table, fan, height)
        up = {c: tops.column(c)[0].as_py() for c in ("lefts", "rights", "subroot", "root")}
        own = [tree.siblings(i) for i in range(len(table))]
        lists = {c: pa.array([[s[k].decode() for s in o] + up[c] for o in own], pa.list_(pa.string())) for k, c in enumerate(("lefts", "rights"))}
        return pa.table({**{c: table.column(c) for c in ("tree", "place", "digest")}, **lists, **{c: pa.array([up[c]] * len(table), pa.string()) for c in ("subroot", "root")}})

    schema = "tree bigint, place bigint, digest string, lefts array<string>, rights array<string>, subroot string, root string"
    return _runs(nodes, fan, height).cogroup(above.groupBy("tree", "place")).applyInArrow(down, schema)


def _proven(leaves: DataFrame, above: DataFrame, fan: int, height: int) -> DataFrame:
    """Proof and folded root of each leaf (``id``, ``digest`` and ``new``)."""

    def prove(table, tops):
        table = table.sort_by("place")
        tree = _tree(table, fan, height)
        lefts, rights = (tops.column(c)[0].as_py() for c in ("lefts", "rights"))
        beside = [a + b for a, b in zip(lefts, rights, strict=True)]
        states = [(sha256(a.encode()), b.encode()) for a, b in zip(lefts, rights, strict=True)]
        proofs, roots = [], []
        for i, new in enumerate(table.column("new").to_pylist()):
            proofs.append([(a + b).decode() for a, b in tree.siblings(i)] + beside)
            digest = tree.folded(i, new.encode())
            for before, right in states:
                state = before.copy()
                state.update(digest)
                state.update(right)
                digest = state.hexdigest().encode()
            roots.append(digest.decode())
        same = {c: pa.array([tops.column(c)[0].as_py()] * len(table), pa.string()) for c in ("subroot", "root")}
        return pa.table({"id": table.column("id"), "leaf": table.column("digest"), **same, "proof": pa.array(proofs, pa.list_(pa.string())), "folded_root": pa.array(roots, pa.string())})

    kind = leaves.schema["id"].dataType.simpleString()
    schema = f"id {kind}, leaf string, subroot string, root string, proof array<string>, folded_root string"
    return _runs(leaves, fan, height).cogroup(above.groupBy("tree", "place")).applyInArrow(prove, schema)


def manifest(docs: DataFrame, columns: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text"), part_col: str = "lang", id_col: str = "doc_id", now: dict[str, Column] | None = None, fan: int = 2, height: int = HEIGHT) -> DataFrame:
    """Builds the manifest of ``docs`` over ``columns`` and folds each row's present state into it.

    Parts are in order of their names as UTF-8 bytes and rows in order of id, null first; rows
    with equal ids are in order of their digests. ``now`` gives columns that have other values
    today; such a row no longer folds to the root. An empty table gives no rows.

    Returns one row per row: the id column, ``leaf``, ``subroot`` (of its part) and ``root``,
    ``proof`` (level by level, the digests beside the row's own branch, left to right) and
    ``folded_root`` (the root as recomputed from the row as it is now).
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.col(part_col).cast("string").alias("part"),
        row_digest([F.col(c) for c in columns]).alias("digest"), row_digest([(now or {}).get(c, F.col(c)) for c in columns]).alias("new"),
    )
    leaves = _numbered(rows, ["id", "digest"])
    parts = _numbered(leaves.select(F.col("part").alias("name")).distinct().withColumn("part", F.lit(0)), ["name"])
    leaves = leaves.join(parts.select(F.col("place").alias("tree"), "name"), F.col("part").eqNullSafe(F.col("name"))).drop("part", "name")
    leaves = stored(leaves, "manifest-leaves")

    below = _climbed(leaves, fan, height)
    subroots = below[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(below[-1].count()).cast("bigint").alias("total"), "digest")
    upper = _climbed(subroots, fan, height)
    none = F.expr("cast(array() as array<string>)")
    above = upper[-1].select("tree", "place", none.alias("lefts"), none.alias("rights"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(upper[:-1]):
        above = _descended(nodes, above, fan, height)
    above = above.select(F.col("place").alias("tree"), F.lit(0).cast("bigint").alias("place"), "lefts", "rights", F.col("digest").alias("subroot"), "root")
    for nodes in reversed(below[1:-1]):
        above = _descended(nodes, above, fan, height).drop("digest")
    return _proven(leaves, above, fan, height).withColumnRenamed("id", id_col)
