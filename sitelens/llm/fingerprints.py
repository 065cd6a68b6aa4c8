"""Short fingerprints of texts whose likeness estimates how many word shingles two texts share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitelens.llm.hashing import SEED, shingle_hashes, text_groups
from sitelens.llm.worker_caches import free_other_caches

# 256 bins of 4 bits make a fingerprint of 128 bytes, with a standard error of at most 0.034.
BIN_BITS = 8
KEPT_BITS = 4
EMPTY = np.uint64(2**64 - 1)
# Rows whose texts are fingerprinted together.
BATCH_ROWS = 256


def _bin_minima(shingles: np.ndarray) -> np.ndarray:
    """The least shingle hash in each bin; the highest bits of a hash choose its bin."""
    bins = np.arange(1 << BIN_BITS, dtype=np.uint64) << np.uint64(64 - BIN_BITS)
    first = np.searchsorted(shingles, bins)
    found = np.append(shingles, EMPTY)[first]
    return np.where(found >> np.uint64(64 - BIN_BITS) == np.arange(1 << BIN_BITS, dtype=np.uint64), found, EMPTY)


def densify(minima: np.ndarray) -> np.ndarray:
    """Fills empty bins of each row from bins of the same row that hold a hash.

    Every empty bin tries other bins in an order that is random but the same
    for all texts, so two texts fill it alike as often as they share shingles.
    """
    minima, held = minima.copy(), minima != EMPTY
    source = np.random.default_rng(SEED)
    rows, bins = np.nonzero(~held & held.any(axis=1, keepdims=True))
    while len(rows):
        tried = source.integers(0, minima.shape[1], minima.shape[1])[bins]
        hit = held[rows, tried]
        minima[rows[hit], bins[hit]] = minima[rows[hit], tried[hit]]
        rows, bins = rows[~hit], bins[~hit]
    return minima


def fingerprint_texts(texts: list[str]) -> list[str]:
    """Hexadecimal fingerprints; that of a text without words is empty."""
    prints: list[str] = []
    for group in text_groups(texts, 1 << 18):
        minima = densify(np.stack([_bin_minima(shingles) for shingles in shingle_hashes(group)]))
        low = (minima & np.uint64((1 << KEPT_BITS) - 1)).astype(np.uint8)
        packed = low[:, ::2] << KEPT_BITS | low[:, 1::2]
        prints += ["" if row[0] == EMPTY else bits.tobytes().hex() for row, bits in zip(minima, packed)]
    return prints


def with_fingerprints(df: DataFrame, outputs: dict[str, str]) -> DataFrame:
    """Adds for each text column in ``outputs`` a fingerprint column of the given name.

    A fingerprint is a one-permutation MinHash of the text's runs of five
    words: every run is hashed once, the hashes are dealt into bins, and the
    lowest bits of each bin's minimum are kept.  Equal texts have equal
    fingerprints.  A null text is treated as empty; a text without words has
    an empty fingerprint.  Other columns and repeated rows are kept; a column
    that has the name of an output is replaced.
    """

    @F.pandas_udf("string")
    def fingerprint(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for series in texts:
            yield pd.Series(fingerprint_texts(series.fillna("").tolist()), dtype=object)

    return df.withColumns({output: fingerprint(F.col(text)) for text, output in outputs.items()})


def likenesses(left: list[str], right: list[str]) -> np.ndarray:
    """Estimated share of common shingles of the texts of two lists of fingerprints."""
    bins, chance = 1 << BIN_BITS, 1 / (1 << KEPT_BITS)
    blank = "0" * (bins * KEPT_BITS // 4)
    codes = [np.frombuffer("".join([one or blank for one in side]).encode(), np.uint8).reshape(-1, bins) for side in (left, right)]
    estimate = np.clip(((codes[0] == codes[1]).mean(axis=1) - chance) / (1 - chance), 0, 1)
    empty = np.array([not a or not b for a, b in zip(left, right)], bool)
    equal = np.array([a == b for a, b in zip(left, right)], bool)
    return np.where(empty, equal, estimate)


def likeness(a: str, b: str) -> Column:
    """Estimated share of common shingles (0 to 1) of the texts of two fingerprint columns.

    Bins of unrelated texts agree by chance once in 16 times, which the
    estimate corrects.  Two empty fingerprints are alike, an empty one is
    unlike any other, and a null fingerprint gives null.
    """

    @F.pandas_udf("double")
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        found = pd.Series(likenesses(left.fillna("").tolist(), right.fillna("").tolist()), left.index)
        return found.where(left.notna() & right.notna())

    return compare(F.col(a), F.col(b))


def replace_by_fingerprints(df: DataFrame, outputs: dict[str, str], compared: dict[str, tuple[str, str]]) -> DataFrame:
    """Replaces text columns by their fingerprints and compares these, reading every text once.

    ``outputs`` names the fingerprint column of each text column, and ``compared`` two text columns for each column of
    likenesses.  A text that stands in several columns or rows near each other is fingerprinted once.  Other columns
    and repeated rows are kept; see :func:`with_fingerprints` and :func:`likeness` for null and empty texts.
    """
    others = [name for name in df.columns if name not in outputs]

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_other_caches(__name__)
        for batch in batches:
            for rows in (batch.slice(i, BATCH_ROWS) for i in range(0, batch.num_rows, BATCH_ROWS)):
                texts = {name: [text or "" for text in rows.column(name).to_pylist()] for name in outputs}
                distinct = list(dict.fromkeys(text for column in texts.values() for text in column))
                prints = dict(zip(distinct, fingerprint_texts(distinct)))
                found = {name: [prints[text] for text in column] for name, column in texts.items()}
                columns = {name: rows.column(name) for name in others}
                columns |= {outputs[name]: pa.array(column, pa.string()) for name, column in found.items()}
                columns |= {name: pa.array(likenesses(found[a], found[b]), pa.float64()) for name, (a, b) in compared.items()}
                yield pa.RecordBatch.from_pydict(columns)

    schema = StructType([df.schema[name] for name in others])
    for name in outputs.values():
        schema = schema.add(name, "string")
    for name in compared:
        schema = schema.add(name, "double")
    return df.mapInArrow(replace, schema)
