"""Queries that apply the text operators to whole tables in a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, fluency, language, line_dedup, main_text, mixing, neighbours, quality_model, rules, shingle_join, warc
from tidemark.session import workspace


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents grouped by three-word shingles that agree to 90 % or more."""
    return shingle_join.near_duplicates(_table(spark, folder, "documents"), words=3, percent=90)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes when sources share 150 % of all words by weight."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word and symbol counts of every document and whether the quality rules keep it."""
    return rules.judge(_table(spark, folder, "documents").select("doc_id", "text")).select("doc_id", "quality.*")


def default_ranks() -> dict[bytes, int]:
    """The ranks of the multilingual byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; digests of the ids and of the decoded bytes."""
    ranks = default_ranks()
    decoded = bpe.decode(bpe.encode(_table(spark, folder, "documents").select("doc_id", "text"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(bpe.id_bytes(F.col("tokens.ids"), ranks), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality with a model that has not seen a third of the documents' labels."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = _table(spark, folder, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = quality_model.score(docs, quality_model.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, read the archives back and list their records."""
    path = workspace(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), path)
    page_of = r"<urn:page:(-?\d+)>"
    return warc.read_archives(spark, path).select(
        F.regexp_extract("record_id", page_of, 1).try_cast("long").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.regexp_extract("refers_to", page_of, 1).try_cast("long").alias("refers_to"),
        "quarantined",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    extracted = main_text.extract(_table(spark, folder, "pages"))
    return extracted.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every vector whose id is divisible by 20."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0"))


def document_fluency(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a network that is trained on all of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return fluency.score(docs, fluency.train(docs)).select("doc_id", "fluency.*")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that nearly repeat an earlier line of the corpus."""
    return line_dedup.drop_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has not seen a quarter of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.filter(~held_out))
    found = language.predict(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
