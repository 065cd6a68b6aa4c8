"""Turns raw documents into packed training sequences, stage by stage.

    from corpus_pipeline import run
    sequences = run(spark, "/path/to/tables")

Every stage is a function of the session, the documents so far and the folder
of tables.  Its result is written before the next stage starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm.chunks import tokenizer_path
from sitelens.llm.hashing import row_key
from sitelens.llm.language import UNDETERMINED, language, train_languages
from sitelens.llm.packing import pack_documents
from sitelens.llm.passages import remove_repeated_passages
from sitelens.llm.queries import CONTEXT_TOKENS, END_ID, documents
from sitelens.llm.shingle_join import link_similar_documents
from sitelens.llm.storage import stored
from sitelens.llm.toxicity import toxicity, train_toxicity

# Below this score another language fits a text nearly as well, or fits much of it better.  Of labelled documents with
# over 40 characters, about 1 in 200 scores less.
LEAST_LANGUAGE_SCORE = 0.55


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and those whose language cannot be told."""
    samples = train_languages(docs, docs.select("doc_id", F.col("lang").alias("label")))
    found = docs.select(F.struct("*").alias("row"), language("text", samples).alias("found"))
    known = (F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= LEAST_LANGUAGE_SCORE)
    return found.where(known).select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts that the toxicity classifier flags.

    Null and empty texts count as texts without toxic words.  Repeated rows are judged alike.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = train_toxicity(docs, labels)
    scored = docs.select(F.struct("*").alias("row"), toxicity("text", model).alias("score"))
    return scored.where("score < 0.5").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of similar texts, once.

    Rows without an id come after those with one, in the order of a hash of
    their text, so they are kept only where no row of their group has an id.
    """
    others = F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"])
    keyed = docs.select(row_key("doc_id", "text").alias("key"), "text", others.alias("row"))
    groups = link_similar_documents(keyed.select(F.col("key").alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key", "text"]).select("row.*", "text").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has, and updates ``n_chars``.

    Null and empty texts stay as they are, and rows that share an id are not cut because of each other.
    """
    return remove_repeated_passages(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the remaining texts into sequences of 4096 tokens.

    Null and empty texts take only the token that ends a document.  Repeated rows are packed separately.
    """
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), END_ID, CONTEXT_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder of tables."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
