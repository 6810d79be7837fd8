"""Loaders for stored tables, each returning a sparse or dense labelled table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svmframe.sources.feed import FEED_WIDTH


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def url_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Parsed URL rows: ``row_id, day, label, size, indices, vals``."""
    return spark.read.parquet(path).select(
        F.col("row_id").cast("bigint"),
        F.col("day").cast("int"),
        F.col("label").cast("double"),
        F.col("size").cast("int"),
        F.col("indices").cast("array<int>"),
        F.col("vals").cast("array<double>"),
    )


def embedding_rows(embeddings: DataFrame, dims: int = 64) -> DataFrame:
    """Dense embeddings as sparse rows ``id, label, size, indices, vals, features``.

    Rows with a NULL label, or an embedding that is NULL, not ``dims`` long, or holding a NULL
    or non-finite value, are left out.
    """
    emb = F.col("embedding").cast("array<double>")
    finite = F.forall(emb, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    rows = embeddings.where(
        F.col("label").isNotNull() & F.col("embedding").isNotNull() & (F.size("embedding") == dims) & finite
    ).select(F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("double").alias("label"), emb.alias("features"))
    pos = F.sequence(F.lit(0), F.lit(dims - 1))
    return rows.select(
        "id",
        "label",
        F.lit(dims).alias("size"),
        F.filter(pos, lambda j: F.element_at(F.col("features"), j + 1) != 0).alias("indices"),
        F.filter(F.col("features"), lambda x: x != 0).alias("vals"),
        "features",
    )


def dense_to_sparse(df: DataFrame, width: int) -> DataFrame:
    """Adds ``size, indices, vals`` built from a dense ``features`` array (zeros dropped)."""
    pos = F.sequence(F.lit(0), F.lit(width - 1))
    return df.withColumn("size", F.lit(width)).withColumn(
        "indices", F.filter(pos, lambda j: F.element_at(F.col("features"), j + 1) != 0)
    ).withColumn("vals", F.filter(F.col("features"), lambda x: x != 0))


def hashed_token_vectors(
    documents: DataFrame, labels: DataFrame, width: int = FEED_WIDTH
) -> DataFrame:
    """Wide sparse rows from labelled documents by hashing word tokens.

    Tokens are all matches of ``[A-Za-z0-9]+`` (case kept). A token's
    0-based feature is its first 8 md5 hex digits as an integer, modulo ``width``; every
    distinct feature has value 1.0. The label is ``quality`` as a double.
    """
    toks = F.regexp_extract_all(F.coalesce(F.col("text"), F.lit("")), F.lit("[A-Za-z0-9]+"), F.lit(0))
    feats = F.array_sort(
        F.array_distinct(
            F.transform(toks, lambda t: F.pmod(F.conv(F.substring(F.md5(t), 1, 8), 16, 10).cast("bigint"), F.lit(width)).cast("int"))
        )
    )
    docs = documents.select("doc_id", "text").join(labels.select("doc_id", "quality"), "doc_id", "inner")
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.col("quality").cast("double").alias("label"),
        F.lit(width).alias("size"),
        feats.alias("indices"),
    ).withColumn("vals", F.transform("indices", lambda _: F.lit(1.0)))
