"""The corpus pipeline end to end on a small table."""

from __future__ import annotations

import random

import corpus_pipeline

# Syllables of made-up languages.
SYLLABLES = {"aa": "ka to mi re su no ha ki", "bb": "der sch ung ein ver lich keit", "other": "wy zlo bju gra pfi xe"}


def prose(source, language, count):
    syllables = SYLLABLES[language].split()
    return " ".join("".join(source.choices(syllables, k=source.randint(1, 4))) for _ in range(count))


def test_texts_without_one_clear_language_are_dropped(spark):
    source = random.Random(5)
    rows = [(i, prose(source, language, 80), language) for i, language in enumerate(["aa", "bb"] * 100)]
    clear = [(1000 + i, prose(source, language, count), None) for i, (language, count) in enumerate([("aa", 12), ("bb", 12), ("aa", 3000), ("bb", 3000)])]
    unclear = [prose(source, "aa", count) + " " + prose(source, "bb", count) for count in (100, 300, 2000)]
    unclear += [prose(source, "other", count) for count in (12, 300, 3000)]
    unclear += ["".join(source.choices("abcdefghijklmnopqrstuvwxyz ", k=2000)), "q", "1 2 3", "", None]
    rows += clear + [(2000 + i, text, None) for i, text in enumerate(unclear)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {row.doc_id for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert kept == {row[0] for row in rows if row[0] < 2000}


def test_stages_keep_the_columns_and_drop_copies(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    copies = docs.limit(20).withColumn("doc_id", docs.doc_id + 1_000_000)
    kept = dict(corpus_pipeline.STAGES)["similar documents"](spark, docs.union(copies), folder)
    assert kept.columns == docs.columns
    assert kept.where("doc_id >= 1000000").count() == 0
    assert kept.count() <= docs.count()


def test_similar_documents_without_ids_stay_once(make_docs):
    source = random.Random(8)
    one, two, three = (prose(source, "aa", 100) for _ in range(3))
    rows = [(None, one), (9, one), (12, f"{one} su"), (None, two), (None, two), (None, f"{two} su"), (None, three), (None, None)]
    docs = make_docs(rows).selectExpr("*", "'mine' as similar_key", "'mine' as key")
    kept = corpus_pipeline.keep_one_of_similar(None, docs, "").collect()
    assert {(row.similar_key, row.key) for row in kept} == {("mine", "mine")}
    texts = [row.text for row in kept]
    assert [row.text for row in kept if row.doc_id is not None] == [one]
    assert len(kept) == 4 and {one, three, None} < set(texts)
    assert (two in texts) != (f"{two} su" in texts)


def test_run_packs_the_remaining_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    pieces = corpus_pipeline.run(spark, folder)
    assert 100 < pieces.select("doc_id").distinct().count() <= 200
    assert pieces.where("sequence_tokens > 4096").count() == 0
