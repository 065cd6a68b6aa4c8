"""Duplicate operators against brute force on small made-up tables."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from sitelens.llm import shingle_join, vector_links
from sitelens.llm.fingerprints import likeness, replace_by_fingerprints, with_fingerprints
from sitelens.llm.passages import remove_repeated_passages
from sitelens.llm.shingle_join import link_similar_documents
from sitelens.llm.vector_links import link_vectors
from sitelens.operators.components import connected_components


def smallest_reachable(nodes, linked):
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def words(source, count):
    return [f"w{source.randrange(5000)}" for _ in range(count)]


def near_copies(source, base, count):
    for _ in range(count):
        copy = list(base)
        for _ in range(source.randrange(5)):
            copy[source.randrange(len(copy))] = "new"
        yield " ".join(copy)


@pytest.mark.parametrize("rare_sets", [2, shingle_join.RARE_SETS])
def test_similar_documents_equal_brute_force(make_docs, monkeypatch, rare_sets):
    monkeypatch.setattr(shingle_join, "RARE_SETS", rare_sets)
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 20)
    source = random.Random(11)
    texts = [text for size in (12, 60, 150, 400) for text in near_copies(source, words(source, size), 35)]
    texts += ["", None, " \n", "One two", "one  TWO", "three", *(" ".join(words(source, 40)) for _ in range(20))]
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set())
    linked = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    roots = smallest_reachable(range(len(sets)), linked)
    rows = link_similar_documents(make_docs(enumerate(texts))).collect()
    assert sorted(rows) == [(i, len(one), roots[i]) for i, one in enumerate(sets)]


def test_similar_documents_without_ids_or_rows(make_docs):
    rows = link_similar_documents(make_docs([(None, "a b"), (4, "a b"), (4, "a b"), (None, "c")])).collect()
    assert sorted(rows, key=str) == [(4, 1, 4), (4, 1, 4), (None, 1, 4), (None, 1, None)]
    assert link_similar_documents(make_docs([])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 100), (7, 3)], "x long, y long")
    assert sorted(connected_components(links).collect()) == [(i, 0) for i in range(41)]


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", 16)
    source = np.random.default_rng(2)
    centers = source.standard_normal((6, 32))
    vectors = [c + 0.2 * s * source.standard_normal(32) for c in centers for s in source.random(30)]
    rows = [(i, [float(x) for x in v.astype(np.float32)], i % 2) for i, v in enumerate(vectors)]
    rows += [(1000, rows[0][1], 0), (1001, rows[0][1], None), (1002, None, 0), (1003, [0.0] * 32, 0), (1004, [], 0)]
    rows += [(1005, [float("nan")] * 32, 0), (1006, [None, *rows[0][1][1:]], 0), (1007, [x * 3 for x in rows[0][1]], 0)]
    usable = {i: (np.array(v) / np.linalg.norm(v), label) for i, v, label in rows if i < 1001 or i == 1007}
    linked = [(a, b) for a in usable for b in usable if a != b and usable[a][1] == usable[b][1] and usable[a][0] @ usable[b][0] >= 0.93]
    roots = smallest_reachable([row[0] for row in rows], linked)
    found = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    assert sorted(found) == [(i, sum(a == i for a, _ in linked), roots[i], roots[i] == i) for i, _, _ in rows]


def test_small_buckets_are_compared_together():
    groups = [(bucket, 0, 0, [0] * (2 + bucket % 2)) for bucket in range(300)] + [(300, 0, 0, [0] * 9), (300, 0, 1, [0, 1, 1, 0, 1])]
    rows = [(bucket, i, j, part) for bucket, i, j, parts in groups for part in parts]
    table = pa.table(dict(zip(("bucket", "i", "j", "part"), map(pa.array, zip(*rows)))))
    tables = list(vector_links.whole_buckets(iter(table.slice(0, 0).to_batches() + table.to_batches(max_chunksize=100))))
    assert pa.concat_tables(tables).equals(table)
    compared = [(rows, left, right) for rows in tables for left, right in vector_links.sides(rows)]
    assert len(compared) <= 2 * len(tables) + 2
    found = [
        (rows["bucket"][int(a[0])].as_py(), *(rows["part"].take(pa.array(side)).to_pylist() for side in (a, b)))
        for rows, left, right in compared
        for a, b in zip(left, right)
    ]
    assert sorted(found) == [(bucket, parts, parts) for bucket, _, _, parts in groups[:300]] + [(300, [0] * 2, [1] * 3), (300, [0] * 9, [0] * 9)]


def test_vector_links_with_vectors_of_two_lengths_and_repeated_ids(spark):
    source = np.random.default_rng(5)
    rows = []
    for length in (8, 24):
        for center in source.standard_normal((5, length)):
            near = center + 0.1 * source.standard_normal((6, length))
            rows += [(len(rows) + i, [float(x) for x in vector.astype(np.float32)], 1) for i, vector in enumerate(near)]
    rows += [rows[0], (None, rows[1][1], 1), (None, None, 1), (70, [], None)]
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    links = [sum(bool(a and b) and len(a) == len(b) and cosine(a, b) >= 0.93 for _, b, _ in rows) - bool(a) for _, a, _ in rows]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
        found = [(row.vec_id or -1, row.n_links) for row in link_vectors(table).collect()]
        assert link_vectors(table.limit(0)).count() == 0
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert sorted(found) == sorted((row[0] or -1, count) for row, count in zip(rows, links))


def test_repeated_passages_stay_once(make_docs):
    source = random.Random(4)

    def sentence() -> str:
        return " ".join(words(source, 9)) + "."

    passage = " ".join(sentence() for _ in range(7))
    own = [" ".join(sentence() for _ in range(4)) for _ in range(5)]
    docs = [(3, f"{own[0]} {passage} {own[1]}"), (1, f"{own[2]} {passage}"), (5, passage), (6, own[3]), (7, None), (8, ""), (None, own[4])]
    docs.append((9, f"{own[0][:20]}. Yes. No. Yes. No."))
    rows = {row.doc_id: row for row in remove_repeated_passages(make_docs(docs)).collect()}
    assert rows[3].text == f"{own[0]} {own[1]}"
    assert rows[5].text == "" and rows[5].removed_chars == len(passage)
    assert all(rows[i].text == text and rows[i].removed_chars == 0 for i, text in docs if i not in (3, 5))
    assert (rows[3].part, rows[3]["set"], rows[3].row) == (7, "x", None)
    assert remove_repeated_passages(make_docs([])).count() == 0


def test_repeated_passages_with_clashing_column_and_missing_ids(make_docs):
    source = random.Random(14)
    passage = " ".join(" ".join(words(source, 9)) + "." for _ in range(7))
    docs = make_docs([(None, passage), (4, passage), (4, passage), (10**12, passage)]).selectExpr("*", "'x' as removed_chars")
    rows = remove_repeated_passages(docs).collect()
    assert sorted((row.doc_id or 0, row.text, row.removed_chars) for row in rows) == [
        (0, "", len(passage)), (4, passage, 0), (4, passage, 0), (10**12, "", len(passage)),
    ]


def test_repeated_passages_in_a_very_long_text(make_docs):
    source = random.Random(15)
    own = [" ".join(" ".join(words(source, 9)) + "." for _ in range(count)) for count in (20_000, 8, 20_000)]
    docs = make_docs([(1, own[1]), (2, " ".join(own))])
    assert {row.doc_id: row.text for row in remove_repeated_passages(docs).collect()} == {1: own[1], 2: f"{own[0]} {own[2]}"}


@pytest.mark.parametrize(
    ("first", "last", "end"), [(0x4E00, 0x9FFF, "。"), (0x3041, 0x3096, "！"), (0x0E01, 0x0E2E, " "), (0x4E00, 0x9FFF, "，")]
)
def test_repeated_passages_without_spaces_between_words(make_docs, first, last, end):
    source = random.Random(6)

    def sentences_of(count) -> str:
        return "".join("".join(chr(source.randint(first, last)) for _ in range(25)) + end for _ in range(count))

    passage, short = sentences_of(8), sentences_of(1)
    own = [sentences_of(4) for _ in range(3)]
    docs = [(1, own[0] + passage), (2, own[1] + passage + own[2]), (3, passage), (4, short), (5, short)]
    texts = {row.doc_id: row.text for row in remove_repeated_passages(make_docs(docs)).collect()}
    assert texts == {1: own[0] + passage, 2: own[1] + own[2], 3: "", 4: short, 5: short}


def test_likeness_estimates_common_shingles(make_docs):
    source = random.Random(9)
    base = words(source, 2000)
    docs = make_docs([(i, " ".join(base[:size] + words(source, 2000 - size))) for i, size in enumerate((2000, 1600, 1000, 0))])
    pairs = docs.crossJoin(make_docs([(0, " ".join(base))]).selectExpr("text as other"))
    prints = with_fingerprints(pairs, {"text": "a", "other": "b"}).withColumn("near", likeness("a", "b"))
    found = [row.near for row in prints.orderBy("doc_id").collect()]
    assert found[0] == 1
    assert found == pytest.approx([1, 1600 / 2400, 1000 / 3000, 0], abs=0.12)


def test_fingerprints_of_texts_without_words(make_docs):
    docs = with_fingerprints(make_docs([(0, None), (1, ""), (2, "a")]), {"text": "a"}).selectExpr("*", "'' as b")
    assert [(row.a == "", row.near) for row in docs.withColumn("near", likeness("a", "b")).orderBy("doc_id").collect()] == [
        (True, 1.0), (True, 1.0), (False, 0.0),
    ]


def test_texts_replaced_by_fingerprints_in_one_python_step(make_docs, capsys):
    source = random.Random(8)
    texts = [" ".join(words(source, 80)) for _ in range(20)] + ["", None]
    pairs = make_docs(enumerate(texts)).selectExpr("*", "concat(text, ' one two') as other")
    apart = with_fingerprints(pairs, {"text": "a", "other": "b"}).withColumn("near", likeness("a", "b"))
    together = replace_by_fingerprints(pairs, {"text": "a", "other": "b"}, {"near": ("text", "other")})
    assert sorted(together.select("doc_id", "a", "b", "near").collect()) == sorted(apart.select("doc_id", "a", "b", "near").collect())
    assert "text" not in together.columns and {"part", "set", "row"} <= set(together.columns)
    together.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "ArrowEvalPython" not in plan
