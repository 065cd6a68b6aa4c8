"""Toxicity scores from weak supervision: many imperfect voters, a model of their errors, and a linear classifier."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.llm.compression import fit_logistic
from sitelens.llm.samples import labelled_sample
from sitelens.llm.storage import stored

TRAINING_DOCUMENTS = 6000
# Terms kept for lexicons, and the voters they are dealt to.
MOST_TERMS = 400
LEXICON_VOTERS = 9
# A term must occur in this many toxic documents and this share of them, and be that much likelier there than elsewhere.
LEAST_DOCUMENTS = 3
LEAST_SHARE = 0.015
LEAST_LIFT = 20.0
STEM_LETTERS = 4
WORD = re.compile(r"[^\W\d_]+")
# Patterns of general use: insults aimed at a reader, calls to harm, and common insults.
PATTERNS = (
    re.compile(r"\b(?:you|your|you're)\s+(?:\w+\s+){0,3}(?:idiot|moron|loser|fool|clown|trash|scum)s?\b"),
    re.compile(r"\b(?:kill yourself|drop dead|go to hell|shut up|hate you)\b"),
    re.compile(r"\b(?:idiot|moron|loser|scum|stupid|pathetic|worthless|disgusting|dumb|trash)s?\b"),
)


def terms(text: str) -> set[str]:
    """The distinct words of a text in lower case, and the stems of its longer words (marked by a hyphen)."""
    words = set(WORD.findall(text.lower()))
    return words | {word[:STEM_LETTERS] + "-" for word in words if len(word) > STEM_LETTERS}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of terms and the intercept of the linear classifier."""

    weights: dict[str, float] = field(default_factory=dict)
    intercept: float = -3.0

    def scores(self, texts: pd.Series) -> np.ndarray:
        known = self.weights.keys()
        odds = [self.intercept + sum(self.weights[term] for term in known & terms(text or "")) for text in texts]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, prior: float, rounds: int = 100) -> np.ndarray:
    """Probability of a toxic document for each combination of votes.

    ``patterns`` holds one row of 0/1 votes per combination and ``counts`` how
    many documents have it.  Expectation maximisation estimates how often each
    voter fires for either class.  Voters that still agree within a class are
    correlated: their votes count for less, by the sum of their correlations.
    """
    rates = np.stack([np.full(patterns.shape[1], 0.002), np.full(patterns.shape[1], 0.2)])
    weight = np.ones(patterns.shape[1])
    toxic = np.zeros(len(patterns))
    for _ in range(rounds):
        fired = np.log(rates[1] / rates[0]) * weight
        silent = np.log((1 - rates[1]) / (1 - rates[0])) * weight
        odds = np.log(prior / (1 - prior)) + patterns @ fired + (1 - patterns) @ silent
        updated = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        shares = np.stack([(1 - updated) * counts, updated * counts])
        rates = (shares @ patterns + [[0.1], [1.0]]) / (shares.sum(axis=1, keepdims=True) + 2)
        rates = np.clip(rates, 1e-5, 1 - 1e-5)
        rates[1] = np.maximum(rates[1], rates[0] * 1.01)
        prior = float(np.clip(shares[1].sum() / counts.sum(), 1e-4, 0.9))
        excess = np.zeros((patterns.shape[1],) * 2)
        for rate, share in zip(rates, shares):
            apart = (patterns - rate) / np.sqrt(rate * (1 - rate))
            excess += (apart * share[:, None]).T @ apart / counts.sum()
        np.fill_diagonal(excess, 0)
        weight = 1 / (1 + np.clip(excess, 0, 1).sum(axis=1))
        if np.abs(updated - toxic).max() < 1e-6:
            break
        toxic = updated
    return toxic


def train_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Trains on at most ``per_class`` documents of each class; ``labels`` has ``doc_id`` and ``label`` (1: toxic).

    Labels serve to find the terms of the lexicons.  These are dealt to
    several voters, beside the fixed patterns; each fires if the text holds
    one of its terms.  The label model turns all votes into a probability for
    every sampled document, and a logistic regression on the terms is fitted
    to these probabilities.
    """
    sample = labelled_sample(docs, labels, [0, 1], per_class)

    def read_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, label, text in zip(batch.column("doc_id"), batch.column("label"), batch.column("text")):
                low = text.as_py().lower()
                found = [*terms(low), *(f"#{i}" for i, pattern in enumerate(PATTERNS) if pattern.search(low)), ""]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array([doc.as_py()] * len(found), pa.int64()),
                    "label": pa.array([label.as_py()] * len(found), pa.int32()),
                    "term": found,
                })

    found = stored(
        sample.select("doc_id", F.col("label").cast("int"), "text").mapInArrow(read_terms, "doc_id long, label int, term string"),
        "document-terms",
    )
    totals = {row["label"]: row["count"] for row in found.where("term = ''").groupBy("label").count().collect()}
    if len(totals) < 2:
        return ToxicityModel(intercept=3.0 if 1 in totals else -3.0)
    lift = (F.col("toxic") / totals[1]) / ((F.col("clean") + 1) / totals[0])
    lexicon = (
        found.where("term != '' and term not like '#%'")
        .groupBy("term")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .where((F.col("toxic") >= max(LEAST_DOCUMENTS, LEAST_SHARE * totals[1])) & (lift >= LEAST_LIFT))
        .orderBy(F.desc("toxic"), "term")
        .limit(MOST_TERMS)
        .toPandas()["term"].tolist()
    )
    voters = {f"#{i}": LEXICON_VOTERS + i for i in range(len(PATTERNS))}
    voters |= {term: i % LEXICON_VOTERS for i, term in enumerate(lexicon)}
    names = found.sparkSession.createDataFrame([*voters.items(), ("", -1)], "term string, voter int")
    hits = found.join(F.broadcast(names), "term").select("doc_id", "term", "voter").toPandas()
    doc, place = np.unique(hits["doc_id"], return_inverse=True)
    votes = np.zeros((len(doc), LEXICON_VOTERS + len(PATTERNS)))
    cast = (hits["voter"] >= 0).to_numpy()
    votes[place[cast], hits["voter"][cast]] = 1
    patterns, which, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    toxic = fit_label_model(patterns, counts, totals[1] / sum(totals.values()))[which.ravel()]
    columns = {term: i for i, term in enumerate(lexicon)}
    features = np.zeros((len(doc), len(lexicon)), np.float32)
    used = hits["term"].isin(columns).to_numpy()
    features[place[used], hits["term"][used].map(columns)] = 1
    *weights, intercept = fit_logistic(features, toxic, penalty=1e-4).tolist()
    return ToxicityModel(dict(zip(lexicon, weights)), intercept)


def toxicity(text: str, model: ToxicityModel) -> Column:
    """The score of a text column; see :func:`score_toxicity`."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series(model.scores(series))

    return score(F.col(text))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (1 from 0.5) of every whole ``text``.

    Null and empty texts get the score of a text without any known term.
    Repeated rows and null ids are kept, other columns are ignored.
    """
    scores = docs.select(F.col("doc_id").cast("long"), toxicity("text", model).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
