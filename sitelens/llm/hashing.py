"""64-bit hashes of words and word shingles, computed for many texts at once with NumPy."""

from __future__ import annotations

import functools

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 20_240_917
SHINGLE_WORDS = 5
# Word separators: space, and tab to carriage return.
SEPARATORS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def row_key(doc_id: str, text: str) -> Column:
    """The id of a document; without one, a hash of its text from 2**62 up, after all smaller ids."""
    return F.coalesce(F.col(doc_id).cast("long"), F.shiftrightunsigned(F.xxhash64(text), 2) + F.lit(1 << 62))


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@functools.lru_cache(maxsize=1)
def _byte_values() -> np.ndarray:
    """A random odd number per byte value; A to Z share those of a to z."""
    values = np.random.default_rng(SEED).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    base = 0x9E3779B97F4A7C15
    forward, back = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 2**64), np.uint64)
    forward[0] = back[0] = 1
    return np.cumprod(forward), np.cumprod(back)


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in order, and for each text where its words start (and the last end).

    Words are separated by spaces and by tabs to carriage returns; letters A to Z count as a to z.
    """
    encoded = [text.encode("utf-8") for text in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]) or b" ", np.uint8)
    text_ends = np.cumsum([len(text) + 1 for text in encoded])
    inside = ~SEPARATORS[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    size = 1 << max(20, int(len(data)).bit_length())
    forward, back = _powers(size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_byte_values()[data] * forward[: len(data)])])
    hashes = mix((sums[ends] - sums[starts]) * back[starts])
    return hashes, np.concatenate([[0], np.searchsorted(starts, text_ends)]).astype(np.int64)


def shingle_hashes(texts: list[str], words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    A text with fewer words has one shingle, of all its words; one without any word has none.
    """
    hashes, bounds = word_hashes(texts)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    runs = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        runs += padded[i : i + len(hashes)] * factors[i]
    runs = mix(runs)
    shingles = []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= words:
            shingles.append(np.unique(runs[start : end - words + 1]))
        elif end > start:
            shingles.append(mix((hashes[start:end] * factors[: end - start]).sum(keepdims=True)))
        else:
            shingles.append(np.zeros(0, np.uint64))
    return shingles


def text_groups(texts: list[str], max_chars: int = 1 << 20) -> list[list[str]]:
    """Consecutive texts in lists of about ``max_chars`` characters, which bounds the size of their arrays."""
    groups: list[list[str]] = []
    chars = 0
    for text in texts:
        if not groups or chars + len(text) > max_chars:
            groups.append([])
            chars = 0
        groups[-1].append(text)
        chars += len(text)
    return groups
