"""The training-data operators over a folder of tables.

Every function takes a session and the folder of input tables and returns a
DataFrame over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.catalog import table_path
from streamlens.llm.centroids import cluster_vectors
from streamlens.llm.conversations import longest_conversations
from streamlens.llm.exact_text import exact_duplicates
from streamlens.llm.language import held_out, identify, learn
from streamlens.llm.licences import licence_notices
from streamlens.llm.mixing import mix_sources
from streamlens.llm.near_text import near_duplicates
from streamlens.llm.near_vectors import near_duplicate_vectors
from streamlens.llm.packing import pack
from streamlens.llm.sharding import assign_shards
from streamlens.llm.token_counts import token_counts
from streamlens.llm.vector_search import largest_products

SHARDS = 40
TOKENIZER = "piece_bpe_32k.model"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table of documents, read by as many tasks as it has splits."""
    return spark.read.parquet(table_path(folder, "documents"))


def embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The table of labelled vectors."""
    return spark.read.parquet(table_path(folder, "embeddings"))


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations that are no snapshot of a longer one, in the chat template."""
    return longest_conversations(spark.read.parquet(table_path(folder, "conversations")))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the one that stays of all documents with its text."""
    found = exact_duplicates(spark, table_path(folder, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated or left out so that large sources weigh less."""
    return mix_sources(documents(spark, folder))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents; the tokenizer files lie in ``TOKENIZER_DIR``."""
    return token_counts(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return licence_notices(documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from two thirds of them."""
    docs = documents(spark, folder)
    found = identify(docs, learn(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes."""
    return assign_shards(documents(spark, folder), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences that hold every token of every document."""
    return pack(documents(spark, folder))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, the group of documents that share most of its word shingles."""
    return near_duplicates(documents(spark, folder), words=4)


def near_copies_of_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For each vector, its links and its group of near copies by cosine."""
    return near_duplicate_vectors(embeddings(spark, folder))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors of 64 components in eight clusters, with their squared distances."""
    return cluster_vectors(embeddings(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the five others with the largest inner products."""
    return largest_products(embeddings(spark, folder), F.col("vec_id") % 50 == 0)
