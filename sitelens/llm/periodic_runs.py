"""Finds stretches of words that repeat with a period, and collapses them to their first period."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.hashing import mix, text_groups

LEAST_WORDS = 24
LEAST_REPEATS = 3
# Up to this period, words are compared at every distance directly.
DIRECT_PERIODS = 8
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


class WordHashes:
    """Hashes of all stretches of 1, 2, 4 ... words of several texts laid end to end."""

    def __init__(self, words: np.ndarray, longest: int):
        self.levels = [mix(words)]
        while 1 << len(self.levels) <= longest:
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(mix(last[:-half] * np.uint64(0x9E3779B97F4A7C15) + last[half:]))

    def equal_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words are equal from positions ``left`` and ``right`` (behind ``left``) on."""
        at = right.copy()
        distance = right - left
        # Fewer words are equal than two of the longest stretches have, so every level is needed once at most.
        for level in range(len(self.levels) - 1, -1, -1):
            hashes = self.levels[level]
            inside = np.flatnonzero(at < len(hashes))
            same = inside[hashes[at[inside]] == hashes[at[inside] - distance[inside]]]
            at[same] += 1 << level
        return at - right

    def equal_before(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words are equal just before positions ``left`` and ``right``."""
        at = left.copy()
        distance = right - left
        for level in range(len(self.levels) - 1, -1, -1):
            inside = np.flatnonzero(at >= 1 << level)
            start = at[inside] - (1 << level)
            same = inside[self.levels[level][start] == self.levels[level][start + distance[inside]]]
            at[same] -= 1 << level
        return left - at


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values, from minima up to and from the edges of blocks of that size."""
    blocks = -(-len(values) // width)
    padded = np.full(blocks * width, np.iinfo(values.dtype).max, values.dtype)
    padded[: len(values)] = values
    forward = np.minimum.accumulate(padded.reshape(-1, width), axis=1).ravel()
    backward = np.minimum.accumulate(padded.reshape(-1, width)[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(backward[:count], forward[width - 1 : width - 1 + count])


def small_period_runs(words: np.ndarray) -> np.ndarray:
    """All runs with a period of up to :data:`DIRECT_PERIODS`: rows of start, end and period."""
    found = [np.zeros((0, 3), np.int64)]
    for period in range(1, min(DIRECT_PERIODS, len(words) - 1) + 1):
        edges = np.flatnonzero(np.diff(words[period:] == words[:-period], prepend=False, append=False))
        start, end = edges[::2], edges[1::2] + period
        found.append(np.stack([start, end, np.full(len(start), period)], axis=1)[end - start >= LEAST_REPEATS * period])
    return np.concatenate(found)


def synchronizing_set(hashes: WordHashes, level: int, runs: np.ndarray) -> np.ndarray:
    """Positions chosen by the ``2 * 2**level`` words that follow them, so equal contexts are chosen alike.

    A position is chosen if, of the stretches of ``2**level`` words that start up to ``2**level`` words after it, the
    one with the least hash is the first or the last.  Stretches within one of ``runs`` that hold its period three
    times don't count; without them some position is chosen in every part that has no such period.
    """
    width = 1 << level
    values = mix(hashes.levels[level] + np.uint64(level))
    highest = np.iinfo(values.dtype).max
    edges = np.zeros(len(values) + 1, np.int64)
    repeating = runs[(runs[:, 1] - runs[:, 0] >= width) & (LEAST_REPEATS * runs[:, 2] <= width)]
    np.add.at(edges, repeating[:, 0], 1)
    np.add.at(edges, repeating[:, 1] - width + 1, -1)
    values = np.where(np.cumsum(edges[:-1]) > 0, highest, values)
    if len(values) <= width:
        return np.zeros(0, np.int64)
    least = window_minima(values, width + 1)
    return np.flatnonzero((least < highest) & ((least == values[: len(least)]) | (least == values[width:])))


def proposed_periods(chosen: np.ndarray, contexts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of chosen positions with equal contexts, from 2 to less than 4 ``width`` apart.

    Equal contexts are over a third of ``width`` apart, so only a few can lie between the two.
    """
    order = np.lexsort((chosen, contexts))
    position, context = chosen[order], contexts[order]
    left, right = [], []
    for step in range(1, len(position)):
        a, b = position[:-step], position[step:]
        near = (context[:-step] == context[step:]) & (b - a < 4 * width)
        if not near.any():
            break
        near &= b - a >= 2 * width
        left.append(a[near])
        right.append(b[near])
    empty = np.zeros(0, np.int64)
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])


def distinct_runs(runs: np.ndarray) -> np.ndarray:
    """Runs by start and end, each once, with its smallest period."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    return runs[np.append(True, (np.diff(runs[:, :2], axis=0) != 0).any(axis=1))[: len(runs)]]


def find_runs(words: np.ndarray, longest: int) -> np.ndarray:
    """Every maximal stretch of at least three of its smallest period: rows of start, end and period.

    ``words`` are numbers that stand for words.  Texts laid end to end must be separated by numbers that occur once,
    and ``longest`` is the length of the longest.
    """
    runs = distinct_runs(small_period_runs(words))
    if longest <= LEAST_REPEATS * DIRECT_PERIODS:
        return runs
    hashes = WordHashes(words, longest)
    level = (DIRECT_PERIODS // 2).bit_length() - 1
    # A run with a period of 2 to 4 widths has six of them, and so two equal contexts one period apart.
    while LEAST_REPEATS * 2 << level <= longest:
        width = 1 << level
        chosen = synchronizing_set(hashes, level, runs)
        chosen = chosen[chosen < len(hashes.levels[level + 1])]
        left, right = proposed_periods(chosen, hashes.levels[level + 1][chosen], width)
        start = left - hashes.equal_before(left, right)
        end = right + hashes.equal_after(left, right)
        period = right - left
        long = end - start >= LEAST_REPEATS * period
        runs = distinct_runs(np.concatenate([runs, np.stack([start, end, period], axis=1)[long]]))
        level += 1
    return runs


def collapse(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by single spaces, without those that repeat the first period of a run."""
    if len(runs):
        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(dropped[:-1]) == 0)]
    return b" ".join(words).decode()


def runs_of_texts(texts: list[str]) -> tuple[list[list[dict]], list[str]]:
    """For each text its runs of at least :data:`LEAST_WORDS` words, and the text without their repeats."""
    split = [text.encode().split() for text in texts]
    lengths = np.array([len(words) + 1 for words in split])
    ends = np.cumsum(lengths)
    numbers = np.fromiter((hash(word) for words in split for word in (*words, b"")), np.int64, int(ends[-1])).view(np.uint64)
    # No word is empty, so what follows each text is told apart by its position.
    numbers = numbers.copy()
    numbers[ends - 1] = mix(np.arange(1, len(ends) + 1, dtype=np.uint64))
    found = find_runs(numbers, int(lengths.max()) - 1)
    found = found[found[:, 1] - found[:, 0] >= LEAST_WORDS]
    found = found[np.lexsort((found[:, 2], found[:, 0]))]
    bounds = np.searchsorted(found[:, 0], np.concatenate([[0], ends]))
    listed, collapsed = [], []
    for i, words in enumerate(split):
        runs = found[bounds[i] : bounds[i + 1]] - [ends[i] - lengths[i], ends[i] - lengths[i], 0]
        listed.append([{"start": s, "length": e - s, "period": p} for s, e, p in runs.tolist()])
        collapsed.append(collapse(words, runs))
    return listed, collapsed


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every whole ``text``.

    Words are separated by spaces and by tabs to carriage returns, and compared exactly.  A run is a stretch of words
    with smallest period p: words p apart are equal, and no neighbouring word goes on like that.  Reported are all
    runs of at least 24 words that hold their period three times, by start and period, with ``start`` counted from 0.
    ``collapsed`` is the text, its words joined by single spaces, without what follows the first period of a run.

    Periods up to 8 are found by comparing words directly.  For longer ones, positions are chosen by the hashes of the
    words that follow, at every power of two; two positions with equal contexts propose their distance as a period,
    which is then extended both ways.

    Null, empty and blank texts have no runs and are empty when collapsed.  Repeated rows and ids stay separate rows,
    null ids are kept, and other columns are ignored.  A text takes about 200 bytes of memory a word.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in text_groups(batch.column("text").to_pylist()):
                runs, collapsed = runs_of_texts(group)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(group)),
                        pa.array(runs, pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))),
                        pa.array(collapsed, pa.string()),
                    ],
                    ["doc_id", "runs", "collapsed"],
                )
                at += len(group)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(find, f"doc_id long, runs {RUNS}, collapsed string")
