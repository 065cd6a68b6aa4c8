"""Language of documents, from how well samples of each language help to compress them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.compression import dictionary, excerpt, part_sizes
from sitelens.llm.samples import labelled_sample

TRAINING_DOCUMENTS = 300
UNDETERMINED = "und"
# Texts are compared in parts of about this size, so that a change of language inside a text shows.
PART_BYTES = 512
# A part that gets smaller by this share than with any other language is clear; more does not count.
CLEAR_ADVANTAGE = 0.08


def train_languages(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS) -> dict[str, bytes]:
    """A dictionary of sample text for each language.

    ``labels`` has ``doc_id`` and ``label``, the language.  At most
    ``per_class`` documents of each are used.
    """
    found = labels.where("label is not null").select("label").distinct().collect()
    languages = sorted(row["label"] for row in found)
    if not languages:
        return {}
    sample = labelled_sample(docs, labels, languages, per_class)

    @F.pandas_udf("binary")
    def excerpts(texts: pd.Series) -> pd.Series:
        return texts.str.lower().map(excerpt)

    rows = sample.select("label", excerpts("text").alias("excerpt"), F.xxhash64("doc_id").alias("place")).toPandas()
    rows = rows.sort_values("place")
    return {language: dictionary(found.tolist()) for language, found in rows.groupby("label")["excerpt"]}


def clearness(sizes: np.ndarray, best: int, lengths: np.ndarray) -> float:
    """How clearly parts of a text fit the best language (a column of ``sizes``): 0, as well as another, to 1."""
    own, other = sizes[:, best], np.delete(sizes, best, axis=1).min(axis=1)
    advantage = (other - own) / np.maximum(own, other)
    return max(0.0, float(np.average(np.clip(advantage / CLEAR_ADVANTAGE, -1, 1), weights=lengths)))


def predict(texts: pd.Series, samples: dict[str, bytes]) -> pd.DataFrame:
    """Language and score of each text.

    Texts are compared in lower case.  The language is the one with the smallest total size.  Its advantage over the
    best other language is measured in each part, relative to the part's size, so the length of a text does not matter.
    The score is the mean advantage, as a share of a clear one; parts that fit another language better count against it.
    """
    names = np.array([*samples, UNDETERMINED], object)
    known = np.array([bool(samples) and bool(text) and any(map(str.isalpha, text)) for text in texts], bool)
    best, score = np.full(len(texts), len(samples)), np.zeros(len(texts))
    for i in np.flatnonzero(known):
        sizes, lengths = part_sizes(texts.iloc[i].lower(), tuple(samples.values()), PART_BYTES)
        best[i] = sizes.sum(axis=0).argmin()
        score[i] = clearness(sizes, best[i], lengths) if len(samples) > 1 else 1
    return pd.DataFrame({"lang_pred": names[best], "score": score})


def language(text: str, samples: dict[str, bytes]) -> Column:
    """A struct of ``lang_pred`` and ``score`` for a text column; see :func:`identify_languages`."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for series in texts:
            yield predict(series, samples)

    return identify(F.col(text))


def identify_languages(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of every whole ``text``.

    The language is the one whose samples compress the text best.  A low score
    means that another does nearly as well, or better in much of the text;
    callers reject such texts.  With a single language there is no other, and
    the score is 1.  Texts of under about 30 characters rarely show a language.  A text
    that is null or has no letter is ``und``, with score 0.  Repeated rows and
    null ids are kept, other columns are ignored.
    """
    found = docs.select(F.col("doc_id").cast("long"), language("text", samples).alias("found"))
    return found.select("doc_id", "found.*")
