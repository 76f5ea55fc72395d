"""The corpus operators over stored tables, with production parameters.

Each function takes ``(spark, source_dir)``, reads whole tables from ``source_dir`` (one Parquet
dataset per table) and returns one row per document unless it says otherwise.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citydesk.llm import bpe, exact_dedup, inner_products, license_scan, line_dedup, minhash, packing, pii, resampling
from citydesk.llm import token_files, toxicity, vector_codes
from citydesk.llm import nearest as _nearest
from citydesk.llm.tokens import tokenizer_text
from citydesk.session import configure, scratch_path


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of e-mail and IP addresses, card and phone numbers, and of identifiers found by
    the words before them."""
    return pii.identifier_report(read(spark, source_dir, "documents"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose texts are the same but for the case of A-Z."""
    return exact_dedup.exact_duplicates(read(spark, source_dir, "documents"))


def pack_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents packed into training sequences of 1,024 tokens; one row per piece."""
    return packing.pack_documents(read(spark, source_dir, "documents"), tokenizer_text("byte_bpe_50k.json"))


def scan_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence phrases, their places and labels."""
    return license_scan.scan_licenses(read(spark, source_dir, "documents"))


def dedup_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without lines that others repeat."""
    return line_dedup.dedup_lines(read(spark, source_dir, "documents"), digests=True)


def encode_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's BPE ids and of the text decoded from them."""
    return bpe.encoding_digests(read(spark, source_dir, "documents"), tokenizer_text("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth vector; one row per neighbour."""
    vectors = read(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return _nearest.nearest(vectors, vectors.where("id % 100 = 0"))


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from labels outside the held-out fifth."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, read(spark, source_dir, "labels"))
    scored = toxicity.score_documents(docs, model)
    return scored.select(
        "doc_id",
        toxicity.held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def write_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes the corpus as token files in the shared work folder and reads them back."""
    path = scratch_path(spark, "token-files")
    docs = read(spark, source_dir, "documents")
    token_files.write_token_files(docs, path, tokenizer_text("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path)


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their five-word shingles."""
    return minhash.near_duplicates(read(spark, source_dir, "documents"))


def highest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 highest integer inner products of every twentieth vector; one row per partner."""
    vectors = read(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return inner_products.highest_products(vectors, vectors.where("id % 20 = 0"))


def resample_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """A tenth of the documents, drawn by their likeness to the texts of ``benchmark``."""
    docs, target = read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark")
    return resampling.resample(docs, target).select("doc_id", "n_features", "weight", "score", "rank")


def compress_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vectors as eight codes of 16 entries each, with what the coding loses, also by label."""
    table = read(spark, source_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label")
    books = vector_codes.learn_codebooks(table)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    encoded = table.withColumn("coded", vector_codes.vector_encoder(books)("vector")).where("coded IS NOT NULL AND id IS NOT NULL")
    encoded = encoded.select("id", "label", F.lower(F.hex("coded.codes")).alias("code"), "coded.error").checkpoint()
    losses = encoded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "same")
    return encoded.join(losses, F.col("label").eqNullSafe(F.col("same"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
