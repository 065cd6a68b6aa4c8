"""Text normalisation by a SentencePiece model's compiled character map, with the source of every byte."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

SPACE = 0x20
# Numbers of the fields in a model file that are read here.
NORMALIZER = 3
CHARACTER_MAP, DUMMY_PREFIX, REMOVE_SPACES = 2, 3, 4


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a serialised protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
            continue
        size = {1: 8, 5: 4}[kind] if kind != 2 else number()
        yield field, data[at : at + size]
        at += size


def trie_entries(units: np.ndarray) -> Iterator[tuple[bytes, int]]:
    """All keys of a double-array trie and their values.

    A unit holds the byte that leads to it (lowest 8 bits), whether a value follows (bit 8), and where its children
    are (from bit 10, in steps of 256 if bit 9 is set).  Values have the highest bit.
    """

    def children(place: int) -> int:
        unit = int(units[place])
        return place ^ (unit >> 10 << (unit >> 9 & 1) * 8)

    labels = units & (1 << 31 | 255)
    following = np.arange(1, 256)
    waiting = [(b"", children(0))]
    while waiting:
        key, base = waiting.pop()
        places = base ^ following
        for byte in following[(places < len(units)) & (labels[places % len(units)] == following)].tolist():
            longer, place = key + bytes([byte]), base ^ byte
            below = children(place)
            if int(units[place]) >> 8 & 1:
                yield longer, int(units[below]) & (1 << 31) - 1
            waiting.append((longer, below))


def read_character_map(data: bytes) -> dict[str, str]:
    """What a compiled map replaces: the trie's size, the trie, then all replacements, each ended by a zero byte."""
    if not data:
        return {}
    size = int.from_bytes(data[:4], "little")
    texts = data[4 + size :]
    return {
        key.decode(): texts[start : texts.index(b"\0", start)].decode()
        for key, start in trie_entries(np.frombuffer(data[4 : 4 + size], "<u4"))
    }


def characters(values: Iterable[str]) -> str:
    """Single characters as the inside of a regular expression's class, neighbours as ranges."""
    codes = np.array(sorted({ord(value) for value in values}))
    ranges = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    return "".join(f"{re.escape(chr(part[0]))}-{re.escape(chr(part[-1]))}" for part in ranges)


class Normalized(NamedTuple):
    """A normalised text, and for each of its UTF-8 bytes the source bytes it comes from (``begin`` up to ``end``)."""

    text: str
    begin: np.ndarray
    end: np.ndarray


class Normalizer:
    """Replaces the longest mapped string at every position, as the model in ``model_proto`` was trained to expect."""

    def __init__(self, model_proto: bytes):
        settings = dict(message_fields(dict(message_fields(model_proto))[NORMALIZER]))
        self.replacements = read_character_map(settings.get(CHARACTER_MAP, b""))
        self.dummy_prefix = bool(settings.get(DUMMY_PREFIX, 1))
        self.remove_spaces = bool(settings.get(REMOVE_SPACES, 1))
        self.longest = max(map(len, self.replacements), default=0)
        single = {key for key in self.replacements if len(key) == 1}
        pairs = [key[:2] for key in self.replacements if len(key) > 1]
        starts = [f"[{characters(single)}]"] if single else []
        if pairs:
            starts.append(f"[{characters(pair[0] for pair in pairs)}](?=[{characters(pair[1] for pair in pairs)}])")
        # Where a mapped string may start; most texts have few such places.
        self.starts = re.compile("|".join(starts)) if starts else None

    def mapped_strings(self, text: str) -> Iterator[tuple[int, str]]:
        """Positions of the longest mapped strings from left to right, without overlaps."""
        at = 0
        while self.starts and (found := self.starts.search(text, at)):
            start = at = found.start()
            for size in range(self.longest, 0, -1):
                key = text[start : start + size]
                if len(key) == size and key in self.replacements:
                    yield start, key
                    at += size
                    break
            else:
                at += 1

    def normalize(self, text: str) -> Normalized:
        """The text with all replacements, but without the space that the model puts before it."""
        mapped = list(self.mapped_strings(text))
        size = len(text.encode())
        begin, end, parts = np.arange(size), np.arange(1, size + 1), [text]
        if mapped:
            begins, ends, parts, at, byte = [], [], [], 0, 0
            for place, key in mapped:
                kept, new = text[at:place], self.replacements[key]
                start = byte + len(kept.encode())
                stop = start + len(key.encode())
                count = len(new.encode())
                begins += [begin[byte:start], np.full(count, start)]
                ends += [end[byte:start], np.full(count, stop)]
                parts += [kept, new]
                at, byte = place + len(key), stop
            parts.append(text[at:])
            begin, end = np.concatenate([*begins, begin[byte:]]), np.concatenate([*ends, end[byte:]])
        result = "".join(parts)
        if self.remove_spaces:
            data = np.frombuffer(result.encode(), np.uint8)
            space = data == SPACE
            kept = ~(space & np.concatenate([[True], space[:-1]])[: len(space)])
            if len(space) and space[-1]:
                kept[np.flatnonzero(kept)[-1:]] &= ~space[np.flatnonzero(kept)[-1:]]
            result, begin, end = data[kept].tobytes().decode(), begin[kept], end[kept]
        return Normalized(result, begin, end)
