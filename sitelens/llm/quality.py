"""Quality scores of documents from how well good and bad samples help to compress them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.compression import compressed_sizes, dictionary, excerpt, fit_logistic
from sitelens.llm.samples import labelled_sample

# Labelled documents used per class; a third of them fill the dictionaries, the others calibrate the score.
TRAINING_DOCUMENTS = 1500


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text, and the line that turns a size difference into log odds."""

    dictionaries: tuple[bytes, bytes]
    slope: float
    intercept: float

    def scores(self, texts: pd.Series) -> np.ndarray:
        odds = self.slope * size_difference(texts, self.dictionaries) + self.intercept
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def size_difference(texts: pd.Series, dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """How much smaller texts get with good samples than with bad ones, in percent of their length; 0 for empty texts."""
    sizes = compressed_sizes(texts, dictionaries)
    lengths = np.array([len((text or "").encode("utf-8")) for text in texts])
    return 100 * (sizes[:, 0] - sizes[:, 1]) / np.maximum(lengths, 1)


def train_quality(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fits a model to at most ``per_class`` documents of each class; ``labels`` has ``doc_id`` and ``label`` (0 or 1).

    Whole texts are read in Spark tasks, which return an excerpt and a size difference of each.
    """
    sample = labelled_sample(docs, labels, [0, 1], per_class)

    def collect(value: Column) -> pd.DataFrame:
        rows = sample.select("label", F.xxhash64("doc_id").alias("place"), value.alias("value")).toPandas()
        return rows.sort_values(["place", "label"], ignore_index=True)

    @F.pandas_udf("binary")
    def excerpts(texts: pd.Series) -> pd.Series:
        return texts.map(excerpt)

    rows = collect(excerpts("text"))
    first = rows.groupby("label").cumcount() < rows.groupby("label")["label"].transform("size") / 3
    if rows["label"].nunique() < 2:
        return QualityModel((b"", b""), 0.0, 30.0 * float(np.sign(rows["label"].mean() - 0.5)) if len(rows) else 0.0)
    content = tuple(dictionary(rows["value"][first & (rows["label"] == label)].tolist()) for label in (0, 1))

    @F.pandas_udf("double")
    def differences(texts: pd.Series) -> pd.Series:
        return pd.Series(size_difference(texts, content))

    rest = collect(differences("text"))[~first]
    slope, intercept = fit_logistic(rest[["value"]].to_numpy(), rest["label"].to_numpy())
    # Where the bound cuts a class, each of its sampled documents stands for several, which the odds make up for.
    sizes = {row["label"]: row["count"] for row in labels.where("label in (0, 1)").groupBy("label").count().collect()}
    bad, good = (np.log(sizes[label] / min(sizes[label], per_class)) for label in (0, 1))
    return QualityModel(content, float(slope), float(intercept + good - bad))


def quality(text: str, model: QualityModel) -> Column:
    """The score of a text column; see :func:`score_quality`."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series(model.scores(series))

    return score(F.col(text))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5) of every whole ``text``.

    Null and empty texts get the score of a text that both dictionaries help
    equally.  Repeated rows and null ids are kept, other columns are ignored.
    """
    scores = docs.select(F.col("doc_id").cast("long"), quality("text", model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
