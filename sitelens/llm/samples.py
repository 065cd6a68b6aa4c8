"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.storage import stored


def labelled_sample(docs: DataFrame, labels: DataFrame, classes: list, per_class: int) -> DataFrame:
    """At most ``per_class`` documents of every class: columns ``doc_id``, ``text`` and ``label``.

    ``labels`` has ``doc_id`` and ``label``.  Documents are chosen by a hash of
    their id, so the same ones are chosen every time.  Only the chosen ids,
    whose number is bounded, are sent to all tasks that read the texts.
    """
    ids = labels.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "label").distinct()
    chosen = reduce(
        DataFrame.union, [ids.where(F.col("label") == one).orderBy(F.xxhash64("doc_id")).limit(per_class) for one in classes]
    )
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return stored(texts.join(F.broadcast(chosen), "doc_id"), "labelled-sample")


def fold(doc_id: str, folds: int) -> Column:
    """Which of several equal shares of the documents a row belongs to, from its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")), F.lit(0)) % folds
