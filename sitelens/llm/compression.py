"""Text classes told apart by how well samples of each help to compress a text."""

from __future__ import annotations

import numpy as np
import pandas as pd

from sitelens.llm.worker_caches import free_other_caches, worker_cache

# A text is compressed in parts of this size, so that a long one cannot serve as its own sample.
PART_BYTES = 2048
DICTIONARY_BYTES = 110 * 1024
EXCERPT_BYTES = 512
LEVEL = 6


def excerpt(text: str) -> bytes:
    """A short piece from the middle of a whole text."""
    data = text.encode("utf-8")
    start = max(0, (len(data) - EXCERPT_BYTES) // 2)
    return data[start : start + EXCERPT_BYTES]


def dictionary(excerpts: list[bytes], size: int = DICTIONARY_BYTES) -> bytes:
    """Raw content for a dictionary: of every excerpt as much as fits if all get the same share of the size."""
    share = size // max(1, len(excerpts)) - 1
    return b"\n".join(excerpt[:share] for excerpt in excerpts)


def _compressor(content: bytes):
    import zstandard

    loaded = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    parameters = zstandard.ZstdCompressionParameters.from_level(
        LEVEL,
        source_size=PART_BYTES,
        dict_size=len(content),
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    loaded.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=loaded, compression_params=parameters)


@worker_cache(maxsize=1)
def _compressors(dictionaries: tuple[bytes, ...]) -> list:
    return [_compressor(content).compress for content in dictionaries]


def compressed_sizes(texts: pd.Series, dictionaries: tuple[bytes, ...]) -> np.ndarray:
    """Bytes that each whole text takes with each dictionary: one row per text."""
    free_other_caches(__name__)
    compressors = _compressors(dictionaries)
    sizes = np.zeros((len(texts), len(dictionaries)), np.int64)
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8")
        for start in range(0, len(data), PART_BYTES):
            part = data[start : start + PART_BYTES]
            sizes[i] += [len(compress(part)) for compress in compressors]
    return sizes


def part_sizes(text: str, dictionaries: tuple[bytes, ...], part_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes that each part of a text takes with each dictionary, and the parts' lengths; parts are about equally long."""
    free_other_caches(__name__)
    compressors = _compressors(dictionaries)
    data = text.encode("utf-8")
    count = max(1, round(len(data) / part_bytes))
    edges = [len(data) * i // count for i in range(count + 1)]
    sizes = [[len(compress(data[start:end])) for compress in compressors] for start, end in zip(edges, edges[1:])]
    return np.array(sizes, float), np.diff(edges)


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-3, rounds: int = 50) -> np.ndarray:
    """Weights and, last, the intercept of a logistic regression, by Newton's method; labels may be probabilities."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([penalty * len(x)] * (x.shape[1] - 1) + [1e-6])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ weights)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights
