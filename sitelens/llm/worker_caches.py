"""What Python workers keep between tasks: one operator's resources at a time."""

from __future__ import annotations

import functools
from collections.abc import Callable

_caches: dict[str, list[Callable]] = {}


def worker_cache(maxsize: int) -> Callable[[Callable], Callable]:
    """Like ``functools.lru_cache``, for results that :func:`free_other_caches` may drop."""

    def cached(function: Callable) -> Callable:
        kept = functools.lru_cache(maxsize=maxsize)(function)
        _caches.setdefault(function.__module__, []).append(kept)
        return kept

    return cached


def free_other_caches(module: str) -> None:
    """Drops what operators other than that of ``module`` keep.

    Spark reuses Python workers, so without this a worker would hold the tokenizers and encodings of every stage that
    it ever ran.
    """
    for name, functions in _caches.items():
        if name != module:
            for function in functions:
                function.cache_clear()
