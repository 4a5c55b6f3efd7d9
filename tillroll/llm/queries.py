"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.credentials import SecretModel, find_secrets, label_findings, train_secret_model
from tillroll.llm.language import identify_language, train_language_filters
from tillroll.llm.near_vectors import link_near_vectors
from tillroll.llm.neighbours import nearest_neighbours
from tillroll.llm.packing import pack_examples
from tillroll.llm.personal_data import find_personal_data
from tillroll.llm.pieces import add_decoded_text, add_piece_ids, load_pieces
from tillroll.llm.quality import labelled_sample, score_quality, train_byte_network
from tillroll.llm.simhash import group_near_duplicates
from tillroll.llm.storage import stored
from tillroll.llm.substrings import remove_repeated_passages
from tillroll.llm.text import small_batches
from tillroll.llm.vector_codes import encode_vectors, scaled_vectors, train_codebooks
from tillroll.llm.webpages import extract_main_text
from tillroll.sources.tables import read_input


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string")) % folds


def read_texts(spark: SparkSession, data_dir: str, name: str, batch_rows: int = 1000) -> DataFrame:
    """A table of long texts, which go to Python in batches of ``batch_rows`` rows."""
    small_batches(spark, batch_rows)
    return read_input(spark, data_dir, name)


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece with its ids' CRC-32."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_examples(read_texts(spark, data_dir, "documents"), tokenizer, max_segments=2048,
                           cached_chunks=500_000)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         F.col("example_tokens").alias("doc_tokens"), "sequence_id", "offset")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside the held-out quarter."""
    documents = read_texts(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    filters = train_language_filters(documents.where(~held_out))
    told = identify_language(documents.select("doc_id", held_out.alias("held_out"), "text"), filters)
    return told.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labels outside the held-out third."""
    documents = read_texts(spark, data_dir, "documents")
    held_out = F.coalesce(fold("doc_id", 3) == 1, F.lit(False))
    labels = read_input(spark, data_dir, "labels").where(~held_out).select("doc_id", "quality")
    net = train_byte_network(labelled_sample(documents, labels))
    scored = score_quality(documents.select("doc_id", held_out.alias("held_out"), "text"), net)
    return (scored.select("doc_id", "held_out", F.col("quality_score").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's 64-bit fingerprint of three-word shingles and its group at two differing bits."""
    groups = group_near_duplicates(read_texts(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in every document without 50-word windows that an earlier document holds, as counts and a digest."""
    documents = read_texts(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_main_text(read_texts(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").alias("n_chars").cast("long"))


def secret_model(documents: DataFrame, sample_rows: int = 20_000) -> SecretModel:
    """A forest trained on the findings that known formats label in about ``sample_rows`` documents, and the words of all."""
    share = min(1.0, sample_rows / max(1, documents.count()))
    sample = documents.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    return train_secret_model(label_findings(sample), documents)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every secret found in the documents: its place in the text, in characters, and the forest's score."""
    documents = read_texts(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(documents, secret_model(documents))
    return found.select("doc_id", F.explode("secrets").alias("secret")).select("doc_id", "secret.*")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9 or more."""
    return link_near_vectors(read_input(spark, data_dir, "embeddings"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every one whose id is divisible by 20."""
    return nearest_neighbours(read_input(spark, data_dir, "embeddings"), lambda vec_id: vec_id % 20 == 0)


def document_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and whether decoding them gives the text back."""
    pieces = load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    documents = read_texts(spark, data_dir, "documents", 4000).select("doc_id", "text")
    decoded = add_decoded_text(add_piece_ids(documents, pieces), pieces)
    return decoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_ids"),
                          (F.col("decoded_text") == F.coalesce("text", F.lit(""))).alias("restored"))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of the certain kinds, a digest of their places, and all places as text."""
    certain = ["email", "ip", "card", "phone"]
    documents = read_texts(spark, data_dir, "documents").select("doc_id", "text")
    found = find_personal_data(documents)

    def of_kinds(*kinds: str) -> Column:
        return F.filter("personal_data", lambda x: x["kind"].isin(*kinds))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    return found.select("doc_id", *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in certain),
                        F.sha2(places(of_kinds(*certain)), 256).alias("base_sha256"),
                        places(F.col("personal_data")).alias("spans"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings as codes of 16 bytes, with the error of each, the errors of its label, and a digest of the codebooks."""
    vectors = scaled_vectors(read_input(spark, data_dir, "embeddings"), "embedding", 256).select("vec_id", "label", "scaled")
    codebooks = train_codebooks(vectors, "vec_id")
    coded = stored(encode_vectors(vectors, codebooks), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
