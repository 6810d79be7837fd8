"""Exact k-nearest-neighbour joins, votes and distances on sparse rows.

Input tables are in sparse form with an id column. Distances are Euclidean over stored
values with absent entries 0; stored zeros are zeros.

The k-NN join packs the rows of both sides into compressed chunks of a few thousand rows, stores
them once under the shared checkpoint folder, and pairs every query chunk with every train chunk as a
cartesian product; an Arrow step computes each pair of chunks and keeps, per query, the k best
of all train chunks it met (``_block_kernel``). A window with a group limit then merges the
candidates per query. Rows are never copied to other blocks, so disk use grows with the rows
and not with the pairs. A task holds at most one query chunk, one train chunk and the packed
train rows of one partition, whatever the table size or key skew (ids are unique, so
hashing them spreads copies and hot groups evenly). Nothing goes through the driver except
row counts used to size the partitions.
"""

from __future__ import annotations

import math

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from svmframe.functions.sparse import nonzero_entries, nonzero_key, with_columns_once
from svmframe.operators import _block_kernel
from svmframe.operators._block_kernel import all_of_pairs, nearest_of_pairs, pack_rows
from svmframe.session import shared_dir

# The kernel runs in Python workers; ship its code with each task so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(_block_kernel)

# Query rows per partition.
DEFAULT_BLOCK_ROWS = 20000
# Train partitions are larger by this factor: each sends on k candidates of every query, and holds
# its rows packed.
TRAIN_BLOCKS = 10


def _prepare(df: DataFrame, id_col: str, extra: list[Column]) -> DataFrame:
    base = df.select(F.col(id_col).cast("bigint").alias("_id"), *extra, "size", "indices", "vals")
    ki, kv = nonzero_entries("indices", "vals")
    kept = with_columns_once(base, {"_ki": ki, "_kv": kv.cast("array<double>")})
    # Rows of different width with the same entries are at distance 0, too.
    key = nonzero_key(F.lit(0), "_ki", "_kv")
    names = [c for c in base.columns if c not in ("size", "indices", "vals")]
    return kept.select(
        *names,
        F.col("_ki").alias("indices"),
        F.col("_kv").alias("vals"),
        key["h1"].alias("h1"),
        key["h2"].alias("h2"),
    )


# Partitions are never cut below this many rows just to give idle cores work.
MIN_BLOCK_ROWS = 256
# Pairs of partitions per core, so that the last tasks don't keep the others waiting.
PAIRS_PER_CORE = 3


def _partitions(spark, n_queries: int, n_train: int, max_block_rows: int) -> tuple[int, int]:
    """Partitions of the query and of the train side; each pair of them is one task."""
    bq = max(1, math.ceil(n_queries / max_block_rows))
    bt = max(1, math.ceil(n_train / (TRAIN_BLOCKS * max_block_rows)))
    wanted = PAIRS_PER_CORE * max(1, spark.sparkContext.defaultParallelism)
    # More query partitions cost nothing; more train partitions send on more candidates.
    if bq * bt < wanted:
        bq = max(bq, min(math.ceil(n_queries / MIN_BLOCK_ROWS), math.ceil(wanted / bt)))
    if bq * bt < wanted:
        bt = max(bt, min(math.ceil(n_train / MIN_BLOCK_ROWS), math.ceil(wanted / bq)))
    return bq, bt


def _packed(rows: DataFrame, id_col: str, groups: list[str], parts: int, copies: int | None) -> DataFrame:
    """The rows in packed chunks, ``*groups, chunk``, dealt evenly over ``parts`` partitions and stored."""
    fields = [rows.schema[g] for g in groups] + [T.StructField("chunk", T.BinaryType())]
    arrow = to_arrow_schema(T.StructType(fields))

    def pack(batches):
        return pack_rows(batches, groups, copies, arrow)

    shared_dir(rows.sparkSession)
    return rows.repartition(parts, id_col).mapInArrow(pack, T.StructType(fields)).checkpoint()


def _group_sizes(queries: DataFrame, train: DataFrame, groups: list[str]) -> tuple[int, int]:
    """Row counts of the largest query group and the largest train group (two small aggregates)."""
    if not groups:
        return queries.count(), train.count()
    q = queries.groupBy(*groups).count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    t = train.groupBy(*groups).count().agg(F.coalesce(F.max("count"), F.lit(0))).first()[0]
    return int(q), int(t)


def knn_candidates(
    queries: DataFrame,
    train: DataFrame,
    k: int | None,
    *,
    query_id: str,
    train_id: str,
    tie: Column | None = None,
    exclude_zero: bool = True,
    max_block_rows: int = DEFAULT_BLOCK_ROWS,
    sizes: tuple[int, int] | None = None,
    groups: list[str] | None = None,
) -> DataFrame:
    """Per query, the candidates that can be among its k nearest train rows.

    ``queries`` and ``train`` are sparse tables (``size, indices, vals``; train also ``label``).
    ``tie`` orders train rows at equal rounded distance (default: the train id).
    With ``exclude_zero`` train rows at distance 0 (identical vectors) are never candidates.
    ``sizes`` may give upper bounds of both row counts (per group) to skip counting them.
    ``groups`` names columns that split both sides into independent searches (for example
    one per parameter setting of a sweep); they all run in the same blocked join.
    With ``k=None`` every pair is returned with its distance (identical vectors at exactly 0).
    Returns ``*groups, query_id, train_id, train_label, distance, tie``.
    """
    spark = queries.sparkSession
    groups = list(groups or [])
    # Fresh aliases: both sides may come from one source, and the cogroup needs distinct columns.
    gcols = [F.col(g).alias(g) for g in groups]
    tie_expr = (tie if tie is not None else F.col(train_id)).alias("tie")
    q = _prepare(queries, query_id, gcols).withColumnRenamed("_id", "qid")
    t = _prepare(train, train_id, [*gcols, F.col("label").cast("double").alias("label"), tie_expr]).withColumnRenamed(
        "_id", "tid"
    )
    tie_type = t.schema["tie"].dataType
    fields = [T.StructField(g, q.schema[g].dataType) for g in groups] + [
        T.StructField("query_id", T.LongType()),
        T.StructField("train_id", T.LongType()),
        T.StructField("train_label", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("tie", tie_type),
    ]
    out_type = T.StructType(fields)
    n_q, n_t = sizes if sizes is not None else _group_sizes(queries, train, groups)
    if n_q == 0 or n_t == 0:
        return spark.createDataFrame([], out_type)
    bq, bt = _partitions(spark, n_q, n_t, max_block_rows)
    kk, excl, arrow = (int(k) if k is not None else None), bool(exclude_zero), to_arrow_schema(out_type)
    qc = _packed(q, "qid", groups, bq, None).withColumn("number", F.monotonically_increasing_id())
    tc = _packed(t, "tid", groups, bt, kk).select(*(F.col(g).alias(f"_t_{g}") for g in groups), F.col("chunk").alias("train"))
    same = [F.col(g).eqNullSafe(F.col(f"_t_{g}")) for g in groups]
    # A plain product reads both stored sides in place, where any other join would shuffle copies.
    pairs = qc.join(tc.hint("shuffle_replicate_nl"), same or F.lit(True)).select(*groups, "number", F.col("chunk").alias("queries"), "train")

    def per_partition(batches):
        return all_of_pairs(batches, arrow) if kk is None else nearest_of_pairs(batches, kk, excl, arrow)

    return pairs.mapInArrow(per_partition, out_type)


def knn_neighbors(
    queries: DataFrame,
    train: DataFrame,
    k: int,
    *,
    query_id: str,
    train_id: str,
    tie: Column | None = None,
    exclude_zero: bool = True,
    max_block_rows: int = DEFAULT_BLOCK_ROWS,
    sizes: tuple[int, int] | None = None,
    groups: list[str] | None = None,
) -> DataFrame:
    """The k nearest train rows of each query:
    ``*groups, query_id, train_id, train_label, distance, rank``.

    Order: distance rounded to 9 decimals, then the tie key. A query with fewer candidates
    lists all of them; a query with none has no rows.
    """
    groups = list(groups or [])
    cand = knn_candidates(
        queries,
        train,
        k,
        query_id=query_id,
        train_id=train_id,
        tie=tie,
        exclude_zero=exclude_zero,
        max_block_rows=max_block_rows,
        sizes=sizes,
        groups=groups,
    )
    w = Window.partitionBy(*groups, "query_id").orderBy(F.round("distance", 9), F.col("tie"))
    return (
        cand.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*groups, "query_id", "train_id", "train_label", "distance", F.col("rank").cast("int"))
    )


def majority_vote(neighbors: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Most frequent neighbour label per query, the lowest on a tie: ``*groups, query_id, prediction``."""
    return neighbors.groupBy(*(groups or []), "query_id").agg(
        F.mode("train_label", deterministic=True).alias("prediction")
    )


def mean_vote(neighbors: DataFrame, threshold: float = 0.5, key: str = "query_id") -> DataFrame:
    """Binary vote per ``key``: 1.0 when the mean neighbour label is above ``threshold``, else 0.0."""
    return neighbors.groupBy(key).agg(
        F.when(F.avg("train_label") > threshold, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction")
    )


def knn_predict(
    queries: DataFrame,
    train: DataFrame,
    k: int,
    *,
    query_id: str,
    train_id: str,
    tie: Column | None = None,
    exclude_zero: bool = True,
    max_block_rows: int = DEFAULT_BLOCK_ROWS,
    sizes: tuple[int, int] | None = None,
    labels: DataFrame | None = None,
    groups: list[str] | None = None,
) -> DataFrame:
    """Every query row with its own label and the vote of its k nearest train rows.

    Returns ``*groups``, the query's id column, ``label`` and ``prediction`` (NULL without
    candidates). ``labels`` (groups, id and label of every query row) may be given when it is
    cheaper to read than ``queries`` itself.
    """
    groups = list(groups or [])
    nb = knn_neighbors(
        queries,
        train,
        k,
        query_id=query_id,
        train_id=train_id,
        tie=tie,
        exclude_zero=exclude_zero,
        max_block_rows=max_block_rows,
        sizes=sizes,
        groups=groups,
    )
    votes = majority_vote(nb, groups).withColumnRenamed("query_id", query_id)
    base = labels if labels is not None else queries
    return base.select(*groups, query_id, F.col("label").cast("double").alias("label")).join(
        votes, [*groups, query_id], "left"
    )


def pair_distances(queries: DataFrame, train: DataFrame, *, query_id: str, train_id: str, sizes=None) -> DataFrame:
    """Distance of every (query, train) pair: ``query_id, train_id, train_label, distance``.

    The output has |queries| x |train| rows by definition; it leaves each task in small batches
    and nothing of it is stored.
    """
    cand = knn_candidates(queries, train, None, query_id=query_id, train_id=train_id, sizes=sizes)
    return cand.select("query_id", "train_id", "train_label", "distance")


def distances_to_row(table: DataFrame, query: DataFrame, *, id_col: str) -> DataFrame:
    """Distance from one query row (a one-row sparse table) to every row of ``table``:
    ``id, label, distance``. An empty ``query`` gives no rows.

    The query row reaches every task as one map of its entries, so the table is only scanned.
    """
    entries = F.map_from_arrays("indices", F.col("vals").cast("array<double>"))
    # The map enters as a column first: lambdas cannot hold a subquery.
    rows = table.withColumn("_query", query.limit(1).select(entries.alias("q")).scalar()).where(F.col("_query").isNotNull())
    own = F.zip_with("indices", "vals", lambda i, v: v - F.coalesce(F.try_element_at("_query", i), F.lit(0.0)))
    only_query = F.transform(F.array_except(F.map_keys("_query"), "indices"), lambda i: F.try_element_at("_query", i))
    squares = F.aggregate(F.concat(own, only_query), F.lit(0.0), lambda total, d: total + d * d)
    return rows.select(id_col, F.col("label").cast("double").alias("label"), F.sqrt(squares).alias("distance"))
