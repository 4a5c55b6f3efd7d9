"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), works on all the documents that the
stage before it kept, and returns them with the columns of the documents
table; the last one returns packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.credentials import find_secrets, mask_secrets
from tillroll.llm.language import UNKNOWN, identify_language, train_language_filters
from tillroll.llm.packing import pack_examples
from tillroll.llm.queries import secret_model
from tillroll.llm.simhash import group_near_duplicates
from tillroll.llm.storage import stored
from tillroll.llm.substrings import remove_repeated_passages
from tillroll.llm.text import small_batches
from tillroll.sources.tables import read_input


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, as they have no letters."""
    small_batches(spark)
    told = identify_language(docs, train_language_filters(docs))
    return told.where(F.col("lang_pred") != UNKNOWN).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near duplicates; documents without an id stay."""
    small_batches(spark)
    groups = group_near_duplicates(docs)
    extra = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def new_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document holds; other texts stay as they are."""
    small_batches(spark)
    left = remove_repeated_passages(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return left.withColumn("text", text).withColumn("n_chars", length_like(docs)).select(*docs.columns)


def masked_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace keys, tokens and passwords in the texts."""
    small_batches(spark)
    masked = mask_secrets(find_secrets(docs, secret_model(docs)))
    return masked.withColumn("n_chars", length_like(docs)).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of at most 2048 tokens, one row per piece of a document."""
    small_batches(spark)
    return pack_examples(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def length_like(docs: DataFrame):
    """The length of the text, in the type of the column ``n_chars``."""
    return F.length("text").cast(docs.schema["n_chars"].dataType)


STAGES = [
    ("language", known_languages),
    ("near duplicates", distinct_documents),
    ("repeated passages", new_passages),
    ("secrets", masked_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next one reads it."""
    docs = read_input(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
