"""Turns a table of documents into packed training sequences.

``STAGES`` lists the steps in order. Each is a function of the session, the documents that the
step before kept, and the folder of the other tables; all but the last return documents again,
with the same columns. ``run`` applies them one after the other, each result stored as Parquet
under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from svmframe.llm.benchmark_leaks import without_leaks
from svmframe.llm.common import stored
from svmframe.llm.near_duplicates import near_duplicates
from svmframe.llm.passage_quality import score_quality, train_quality_model
from svmframe.llm.queries import tokenizer_file
from svmframe.llm.repeated_passages import remove_repeated_passages
from svmframe.llm.sequence_packing import pack_sequences
from svmframe.sources.tables import read_table

#: Documents that score lower are left out.
LEAST_QUALITY = 0.3
#: Words in a row that count as a repeated passage.
PASSAGE_WORDS = 50


def packed(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one, so that their names can't clash with others."""
    return F.struct(*(f"`{c}`" for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that the quality model, learned from the labelled ones, rejects.

    Null and empty texts are scored like any other; repeated rows are judged alike.
    """
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    scored = score_quality(docs.select(packed(docs).alias("row"), "text"), model)
    return scored.where(F.col("score") >= LEAST_QUALITY).select("row.*")


def with_own_keys(docs: DataFrame) -> DataFrame:
    """Each row of ``docs`` as ``row``, its ``text`` and a ``key`` of its own; of rows that are equal
    throughout, one is left.

    The key is the document's id, or a hash of the whole row where several rows have that id or
    it is missing.
    """
    # Stored, so that its size is known and a short list doesn't move the documents.
    unclear = stored(docs.groupBy(F.col("doc_id").alias("id")).agg(F.count("*").alias("n")).where("n > 1 or id is null").select("id"), "unclear-ids")
    rows = docs.select(packed(docs).alias("row"), "text")
    same = F.col("row.doc_id").eqNullSafe(F.col("id"))
    clear = rows.join(unclear, same, "left_anti").withColumn("key", F.col("row.doc_id").cast("bigint"))
    return clear.unionByName(rows.join(unclear, same, "left_semi").distinct().withColumn("key", F.xxhash64("row")))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies.

    Documents without words are no copies of one another and stay, unless their rows are equal throughout.
    """
    rows = with_own_keys(docs)
    dropped = near_duplicates(rows, id_col="key").where("not kept").select("key")
    return rows.join(dropped, "key", "left_anti").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document holds, and drops documents of which nothing is left.

    Texts without such a passage, null and empty ones included, stay exactly as they are.
    """
    cut = remove_repeated_passages(with_own_keys(docs), PASSAGE_WORDS, id_col="key")
    changed = F.col("n_removed") > 0
    text = F.when(changed, F.col("kept_text")).otherwise(F.col("text"))
    length = F.when(changed, F.char_length("kept_text")).otherwise(F.col("row.n_chars")).cast(docs.schema["n_chars"].dataType)
    new = {"text": text.alias("text"), "n_chars": length.alias("n_chars")}
    return cut.where(~changed | (F.col("n_removed") < F.col("n_words"))).select(*(new.get(c, F.col(f"row.`{c}`")) for c in docs.columns))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that hold benchmark items."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places the tokens of all documents into training sequences."""
    return pack_sequences(docs, tokenizer_file())


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
