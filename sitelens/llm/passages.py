"""Removes passages that already occurred in an earlier document."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.hashing import mix, row_key
from sitelens.llm.storage import stored
from sitelens.llm.worker_caches import free_other_caches

RUN_SENTENCES = 3
LEAST_WORDS = 30
# A sentence ends at final marks or line breaks.  One of more words than this counts as several: its clauses,
# and of long clauses every so many words.
SENTENCE_WORDS = 16
SENTENCES = re.compile(r"[^.!?\n。！？｡．]*[.!?\n。！？｡．]+\s*|[^.!?\n。！？｡．]+")
CLAUSES = re.compile(r"[^,;:|，、；：]*[,;:|，、；：]+\s*|[^,;:|，、；：]+")
# Scripts written without spaces between words: Chinese and Japanese, with about two characters a word, and Thai, Lao,
# Burmese and Khmer, with about four.
IDEOGRAPHS = r"\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
SYLLABICS = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff"
UNSPACED_WORDS = re.compile(f"[{IDEOGRAPHS}]{{1,2}}|[{SYLLABICS}]{{1,4}}")
# There, a space ends a phrase.
PHRASE_ENDS = re.compile(rf"(?<=[{IDEOGRAPHS}{SYLLABICS}]\s)(?=\S)")
CLAUSE_PARTS = re.compile(
    rf"\s*(?:(?:{UNSPACED_WORDS.pattern}|[^\s{IDEOGRAPHS}{SYLLABICS}]+)\s*){{1,{SENTENCE_WORDS}}}"
)


def unspaced_words(text: str) -> int:
    """About how many words a text has in scripts without spaces."""
    return 0 if text.isascii() else len(UNSPACED_WORDS.findall(text))


def sentences(text: str) -> list[str]:
    """Splits a text into sentences of bounded length; joined, they are the text again."""
    unspaced = not text.isascii() and UNSPACED_WORDS.search(text) is not None

    def is_short(part: str) -> bool:
        return part.count(" ") + (unspaced_words(part) if unspaced else 0) < SENTENCE_WORDS

    parts: list[str] = []
    for sentence in SENTENCES.findall(text):
        if is_short(sentence):
            parts.append(sentence)
            continue
        for clause in CLAUSES.findall(sentence):
            for phrase in PHRASE_ENDS.split(clause) if unspaced and not is_short(clause) else [clause]:
                parts += [phrase] if is_short(phrase) or phrase.isspace() else CLAUSE_PARTS.findall(phrase)
    return parts


def run_hashes(parts: list[str], run_sentences: int = RUN_SENTENCES) -> np.ndarray:
    """A hash for every run of consecutive sentences, by its first; shorter lists are one run."""
    hashes = np.array([xxhash.xxh3_64_intdigest(part.strip()) for part in parts], np.uint64)
    factors = mix(np.arange(1, run_sentences + 1, dtype=np.uint64)) | np.uint64(1)
    count = max(1, len(hashes) - run_sentences + 1) if len(hashes) else 0
    padded = np.concatenate([hashes, np.zeros(run_sentences, np.uint64)])
    runs = np.zeros(count, np.uint64)
    for i in range(run_sentences):
        runs += padded[i : i + count] * factors[i]
    return mix(runs)


def without_runs(parts: list[str], starts: np.ndarray, run_sentences: int, least_words: int) -> str:
    """The text without the sentences of the given runs, where these cover at least ``least_words`` words in a row."""
    covered = np.zeros(len(parts) + 2, np.int8)
    for i in range(run_sentences):
        covered[np.minimum(starts + i, len(parts) - 1) + 1] = 1
    edges = np.flatnonzero(np.diff(covered)).tolist()
    kept, at = [], 0
    for start, end in zip(edges[::2], edges[1::2]):
        if sum(len(part.split()) + unspaced_words(part) for part in parts[start:end]) >= least_words:
            kept += parts[at:start]
            at = end
    return "".join(kept + parts[at:])


def remove_repeated_passages(
    docs: DataFrame, run_sentences: int = RUN_SENTENCES, least_words: int = LEAST_WORDS
) -> DataFrame:
    """Cuts out of every ``text`` the passages that occur earlier: in a smaller ``doc_id`` or further up.

    Every run of ``run_sentences`` consecutive sentences is hashed, and the
    hashes are compared over all documents.  Sentences in a run that occurred
    before are removed where they add up to ``least_words`` words in a row, so
    short stock phrases stay.  In scripts without spaces, words are estimated
    from the number of characters.  The first occurrence always stays.

    Returns all rows and columns of ``docs`` with the new ``text``, and
    ``removed_chars``.  Null and empty texts are unchanged.  A copy of an
    earlier text becomes empty if it has ``least_words`` words; a shorter one
    stays.  Rows that share an id count as one document,
    so none is cut because of another; rows without an id come after those with
    one, ordered by a hash of their text.  A column ``removed_chars`` of
    ``docs`` is replaced.
    """
    docs = docs.drop("removed_chars")

    def emit_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_other_caches(__name__)
        for batch in batches:
            for rows in (batch.slice(i, 512) for i in range(0, batch.num_rows, 512)):
                ids, runs, positions = [], [], []
                for doc, text in zip(rows.column("doc").to_pylist(), rows.column("text")):
                    first = np.unique(run_hashes(sentences(text.as_py()), run_sentences), return_index=True)
                    ids.append(np.full(len(first[0]), doc))
                    runs.append(first[0].view(np.int64))
                    positions.append(first[1].astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(values)) for values in (runs, ids, positions)], ["run", "doc", "position"]
                )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for value, starts in zip(batch.column("row").field(text_column), batch.column("starts")):
                text = value.as_py()
                parts = sentences(text or "")
                runs = run_hashes(parts, run_sentences)
                again = np.ones(len(runs), bool)
                again[np.unique(runs, return_index=True)[1]] = False
                again[starts.as_py() or []] = True
                kept = without_runs(parts, np.flatnonzero(again), run_sentences, least_words) if again.any() else text
                texts.append(kept)
                removed.append(len(text or "") - len(kept or ""))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(texts, pa.string()), pa.array(removed, pa.int64())],
                ["row", "text", "removed_chars"],
            )

    text_column = [name.lower() for name in docs.columns].index("text")
    rows = docs.select(row_key("doc_id", "text").alias("doc"), F.struct("*").alias("row"))
    texts = docs.where("text is not null").select(row_key("doc_id", "text").alias("doc"), "text")
    runs = stored(texts.mapInArrow(emit_runs, "run long, doc long, position int"), "sentence-runs")
    first = runs.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last")
    repeats = runs.join(first, "run").where("doc > first").groupBy("doc").agg(F.collect_set("position").alias("starts"))
    row_type = rows.schema["row"].dataType.simpleString()
    return (
        rows.join(repeats, "doc", "left")
        .select("row", "starts")
        .mapInArrow(cut, f"row {row_type}, text string, removed_chars long")
        .select(F.col("row").withField("text", F.col("text")).alias("row"), "removed_chars")
        .select("row.*", "removed_chars")
    )
