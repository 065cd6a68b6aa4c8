"""Corpus jobs over the tables of a data folder: each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.chunks import tokenizer_path
from sitelens.llm.language import identify_languages, train_languages
from sitelens.llm.packing import pack_documents
from sitelens.llm.passages import remove_repeated_passages
from sitelens.llm.piece_codec import decode_documents, encode_documents
from sitelens.llm.piece_spans import encode_with_spans
from sitelens.llm.quality import score_quality, train_quality
from sitelens.llm.samples import fold
from sitelens.llm.shingle_join import link_similar_documents
from sitelens.llm.token_counts import count_tokens
from sitelens.llm.toxicity import score_toxicity, train_toxicity
from sitelens.llm.vector_links import link_vectors

CONTEXT_TOKENS = 4096
# The id that ends a document in packed sequences.
END_ID = 2


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def run_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    counts = count_tokens(documents(spark, sf_dir), tokenizer_path("piece_bpe_32k.model"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def run_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return remove_repeated_passages(documents(spark, sf_dir)).select("doc_id", "text", "removed_chars")


def run_vector_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate embeddings of the same label, grouped."""
    return link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def run_packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences, with a checksum of its ids."""
    pieces = pack_documents(documents(spark, sf_dir), tokenizer_path("word_bpe_49k.json"), END_ID, CONTEXT_TOKENS)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def run_toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from training."""
    docs = documents(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    return score_toxicity(docs, model).select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", "predicted")


def run_piece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids, and of the text decoded from them."""
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    decoded = decode_documents(encode_documents(documents(spark, sf_dir), tokenizer_file), tokenizer_file)
    return decoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document; a third of the documents is held out from training."""
    docs = documents(spark, sf_dir)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = train_quality(docs, labels.where(fold("doc_id", 3) != 1))
    return score_quality(docs, model).select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", "predicted")


def run_similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return link_similar_documents(documents(spark, sf_dir))


def run_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from training."""
    docs = documents(spark, sf_dir)
    labels = docs.select("doc_id", F.col("lang").alias("label")).where(fold("doc_id", 5) != 0)
    found = identify_languages(docs, train_languages(docs, labels))
    return found.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score")


def run_piece_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's pieces, of their places in the text, and of the text decoded from them."""
    encoded = encode_with_spans(documents(spark, sf_dir), tokenizer_path("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.sha2("spans", 256).alias("spans_sha256"),
    )
