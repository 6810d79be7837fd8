"""Corpus jobs over stored tables: functions of the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from svmframe.llm import (
    benchmark_leaks,
    dataset_manifest,
    host_reputation,
    main_text,
    merge_pieces,
    near_duplicates,
    passage_quality,
    repeated_bytes,
    repeated_passages,
    sequence_packing,
    token_alignment,
    token_files,
    vector_index,
)
from svmframe.session import scratch_path
from svmframe.sources.tables import read_table

#: Rules for page addresses: host and path, and what they say.
URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unique_bytes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the 200-byte strings that occur more than once: sizes and a digest of what is left."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    out = repeated_bytes.remove_repeated_bytes(docs)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def unique_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the 13-word passages that earlier documents hold: counts and a digest of what is left."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    out = repeated_passages.remove_repeated_passages(docs)
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which page addresses to allow or block, by rule or else by the host's reputation.

    A page shows the document whose number ends its path; it is bad if that document is
    labelled poor or toxic.
    """
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    labels = read_table(spark, base_dir, "labels")
    host, path = host_reputation.host_and_path(F.col("url"))
    shown = pages.select(host.alias("host"), F.expr("try_cast(nullif(regexp_extract(url, '://[^/?#]*/[a-z]+/([0-9]+)', 1), '') as bigint)").alias("shown"))
    bad = labels.select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int").alias("bad"))
    outcomes = shown.join(bad, F.col("shown") == F.col("doc_id")).select("host", "bad")
    return host_reputation.judge_urls(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "bad_low")


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of all ids is never learned from."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, base_dir, "labels").where(~held_out)
    model = passage_quality.train_quality_model(docs, labels)
    out = passage_quality.score_quality(docs, model)
    return out.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_file_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes all documents as token files, reads them back, and lists where each document lies with a checksum."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(docs, path, tokenizer_file())
    out = token_files.read_token_files(spark, path)
    return out.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "embedding")
    return vector_index.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every stored web page."""
    out = main_text.extract_main_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return out.select("page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def leaked_questions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, as they are or with other numbers, names or units."""
    return benchmark_leaks.find_leaks(read_table(spark, base_dir, "documents").select("doc_id", "text"), read_table(spark, base_dir, "benchmark"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training sequences of 512 to 8192 tokens: the tokens of every document and where they lie."""
    return sequence_packing.pack_sequences(read_table(spark, base_dir, "documents").select("doc_id", "text"), tokenizer_file())


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their pairs of words, exact copies included."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return near_duplicates.near_duplicates(docs, shingle_words=2)


def verified_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """A manifest of all documents by language, and whether each row still folds to its root.

    To show that changes are found, about a seventh of the rows is checked with one more character
    in ``n_chars`` than the manifest was built from.
    """
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    longer = F.when(changed, F.col("n_chars").cast("decimal(20,0)") + 1).otherwise(F.col("n_chars"))
    out = dataset_manifest.manifest(docs, now={"n_chars": longer.cast("decimal(20,0)")})
    proof = F.sha2(F.array_join("proof", "").cast("binary"), 256)
    return out.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def piece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encodes every document into pieces and decodes it again: sizes and digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    tokens = merge_pieces.encode_pieces(docs, model).select("doc_id", "n_tokens", "ids")
    out = merge_pieces.decode_pieces(tokens, model)
    return out.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer cut every document, and how usual their links are."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    out = token_alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), digest=True)
    return out.withColumnRenamed("groups", "groups_sha256")
