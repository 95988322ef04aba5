"""Turn raw documents into a tokenised training corpus.

Each stage takes (spark, docs, folder) and returns a DataFrame. :func:`run`
writes a stage's rows to the shared folder and reads them back for the next
stage. All stages but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bpe, line_dedup, mixing, rules, shingle_join
from tidemark.llm.blocks import stored
from tidemark.llm.queries import default_ranks


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that a quality rule rejects."""
    return rules.judge(docs).filter("quality.kept").select(*docs.columns)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat an earlier line; a document whose lines all go leaves too."""
    cleaned = line_dedup.drop_repeated_lines(docs).filter("removed_lines = 0 or trim(text) <> ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = shingle_join.near_duplicates(docs)
    return docs.join(groups.filter("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its share of the words."""
    mixed = mixing.mix_sources(docs).filter("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's token ids and the byte at which each token ends."""
    return bpe.encode(docs, default_ranks()).select(*docs.columns, "tokens.ids", "tokens.ends")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mix", mix_to_weights),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
