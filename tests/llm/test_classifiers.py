"""Classifiers by their accuracy on documents that were not used for training; all texts are made up."""

from __future__ import annotations

import random

import pytest

from sitelens.llm.language import identify_languages, train_languages
from sitelens.llm.quality import score_quality, train_quality
from sitelens.llm.toxicity import score_toxicity, train_toxicity

SYLLABLES = {"aa": "ka to mi re su no ha ki", "bb": "der sch ung ein ver lich keit", "cc": "tion eau oui ment elle que"}
ODD = [(9000, None), (9001, ""), (9002, "123 ... ½ ² ①"), (None, "x"), (9003, "x"), (9003, "x")]


def prose(source, language="aa", count=60):
    syllables = SYLLABLES[language].split()
    return " ".join("".join(source.choices(syllables, k=source.randint(1, 4))) for _ in range(count)) + "."


@pytest.fixture()
def source():
    return random.Random(1)


def accuracy(scores, labels, column="predicted"):
    rows = {row.doc_id: row for row in scores.collect()}
    return sum(rows[i][column] == label for i, label in labels) / len(labels)


def split(spark, labels, kind):
    return spark.createDataFrame([x for x in labels if x[0] % 4], f"doc_id long, label {kind}"), [x for x in labels if not x[0] % 4]


def test_languages(spark, make_docs, source):
    labels = [(i, source.choice(list(SYLLABLES))) for i in range(240)]
    docs = make_docs([(i, prose(source, language)) for i, language in labels] + ODD)
    known, held_out = split(spark, labels, "string")
    found = identify_languages(docs, train_languages(docs, known))
    assert accuracy(found, held_out, "lang_pred") > 0.95
    odd = {row.doc_id: (row.lang_pred, row.score) for row in found.where("doc_id in (9000, 9001, 9002)").collect()}
    assert set(odd.values()) == {("und", 0.0)}
    assert found.count() == 240 + len(ODD)
    assert identify_languages(docs, train_languages(docs, known.limit(0))).where("lang_pred != 'und'").count() == 0


def test_quality(spark, make_docs, source):
    labels = [(i, source.randint(0, 1)) for i in range(240)]
    texts = [(i, prose(source) if good else prose(source).upper().replace(" ", "!! ")) for i, good in labels]
    docs = make_docs(texts + ODD)
    known, held_out = split(spark, labels, "int")
    scores = score_quality(docs, train_quality(docs, known))
    assert accuracy(scores, held_out) > 0.95
    assert scores.where("score between 0 and 1").count() == 240 + len(ODD)
    assert score_quality(docs, train_quality(docs, known.limit(0))).where("score is null").count() == 0


def test_long_documents_are_learned_from_as_a_whole(spark, make_docs, source):
    labels = [(i, i // 4 % 2) for i in range(80)]
    texts = [(i, "same start " * 6500 + 6 * prose(source, "bb" if label else "aa", 2000)) for i, label in labels]
    docs = make_docs(texts)
    known, held_out = split(spark, labels, "int")
    assert accuracy(score_quality(docs, train_quality(docs, known)), held_out) > 0.95
    short = make_docs([(i, prose(source, "bb" if label else "aa")) for i, label in held_out])
    languages = train_languages(docs, known.selectExpr("doc_id", "if(label = 1, 'bb', 'aa') AS label"))
    assert accuracy(identify_languages(short, languages), [(i, "bb" if label else "aa") for i, label in held_out], "lang_pred") > 0.95


def test_toxicity(spark, make_docs, source):
    insults = ["grumfel", "snorkit", "blasgor", "wuzzock", "idiot"]
    labels = [(i, int(i % 3 == 0)) for i in range(600)]
    texts = [(i, " ".join([prose(source), *source.sample(insults, 2)] if toxic else [prose(source)])) for i, toxic in labels]
    docs = make_docs(texts + ODD)
    known, held_out = split(spark, labels, "int")
    scores = score_toxicity(docs, train_toxicity(docs, known))
    assert accuracy(scores, held_out) > 0.95
    assert scores.where("score between 0 and 1").count() == 600 + len(ODD)
    assert score_toxicity(docs, train_toxicity(docs, known.limit(0))).where("predicted = 1").count() == 0


def test_quality_scores_keep_the_share_of_good_documents_whatever_the_bound(spark, make_docs, source):
    # Good and bad texts overlap, so that scores are not all close to 0 or 1.
    labels = [(i, int(source.random() < 0.8)) for i in range(600)]
    texts = [(i, " ".join(prose(source, "aa" if source.random() < (0.62 if good else 0.38) else "bb", 3) for _ in range(6))) for i, good in labels]
    docs = make_docs(texts)
    known, held_out = split(spark, labels, "int")
    share = sum(good for _, good in held_out) / len(held_out)
    for per_class in (80, 1500):
        scores = {row.doc_id: row.score for row in score_quality(docs, train_quality(docs, known, per_class)).collect()}
        assert sum(scores[i] for i, _ in held_out) / len(held_out) == pytest.approx(share, abs=0.08)
