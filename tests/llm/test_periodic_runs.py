"""Periodic runs of made-up texts against a comparison of all words at all distances."""

import random

from sitelens.llm.periodic_runs import find_periodic_runs, runs_of_texts


def expected_runs(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(24, 3 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def expected_text(words):
    dropped = {i for start, length, period in expected_runs(words) for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def repeating_words(source):
    """Words from a small or large vocabulary, in which some stretches repeat, also inside each other."""
    vocabulary = source.choice([1, 2, 3, 60])
    words = [str(source.randrange(vocabulary)) for _ in range(source.randrange(320))]
    for _ in range(source.randrange(4)):
        if len(words) > 8:
            start, period = source.randrange(len(words)), source.randint(1, len(words) // 4)
            for i in range(start, min(len(words), start + source.randint(1, 6) * period)):
                words[i] = words[start + (i - start) % period]
    return words


def test_runs_equal_a_comparison_at_all_distances():
    source = random.Random(5)
    for _ in range(150):
        texts = [repeating_words(source) for _ in range(source.randint(1, 5))]
        found, collapsed = runs_of_texts([" ".join(words) for words in texts])
        for words, runs, text in zip(texts, found, collapsed):
            assert [tuple(run.values()) for run in runs] == expected_runs(words)
            assert text == expected_text(words)


def test_a_long_text_with_a_long_period():
    period = [f"w{i}" for i in range(30_000)]
    words = ["start", *period * 4, "end"]
    runs, collapsed = runs_of_texts([" ".join(words)])
    assert runs == [[{"start": 1, "length": 120_000, "period": 30_000}]]
    assert collapsed == [" ".join(["start", *period, "end"])]


def test_words_are_split_at_ascii_space_and_compared_exactly(spark, make_docs):
    texts = {
        1: "go\ton\x0b" * 12, 2: "Go go " * 12, 3: "a b " * 24, 4: None, 5: "", 6: " \n ", 7: "one two three", 8: "x " * 23,
    }
    found = {row.doc_id: row for row in find_periodic_runs(make_docs([*texts.items(), (1, "again"), (None, "x " * 24)])).collect() if row.collapsed != "again"}
    periods = {i: [(run.start, run.length, run.period) for run in row.runs] for i, row in found.items()}
    assert periods == {1: [(0, 24, 2)], 2: [(0, 24, 2)], 3: [(0, 24, 1)], 4: [], 5: [], 6: [], 7: [], 8: [], None: [(0, 24, 1)]}
    assert (found[1].collapsed, found[3].collapsed, found[4].collapsed, found[8].collapsed) == ("go on", "a b", "", "x " * 22 + "x")


def test_without_documents_there_are_no_rows(make_docs):
    assert find_periodic_runs(make_docs([])).count() == 0
