"""Encodings of text chunks, computed once per Python worker.

Tokenizers split text at white space before they merge pieces, so a text's
encoding is the concatenation of its chunks' encodings.  Natural text repeats
its chunks, and looking one up costs far less than encoding it again.
"""

from __future__ import annotations

import os
import re
import string
import unicodedata
from collections.abc import Callable

WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORDS = re.compile(f"[^{WHITE_SPACE}]+")
SPACED_WORDS = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def words(text: str) -> list[str]:
    """The parts of a text between white space."""
    # ``str.split`` is faster, but also splits at these characters, which are not white space to tokenizers.
    return WORDS.findall(text) if any(mark in text for mark in "\x1c\x1d\x1e\x1f") else text.split()


class ChunkCache(dict):
    """Maps chunks to their encodings; ``encode`` is called for a chunk that is looked up for the first time.

    At most ``max_entries`` results are kept.  When that is reached the cache
    starts again empty, which costs time but changes no result.
    """

    def __init__(self, encode: Callable[[str], object], max_entries: int = 600_000):
        super().__init__()
        self._encode = encode
        self._max_entries = max_entries

    def __missing__(self, chunk: str):
        if len(self) >= self._max_entries:
            self.clear()
        self[chunk] = encoded = self._encode(chunk)
        return encoded


def byte_characters() -> dict[int, int]:
    """The character that byte-level models write for each byte: visible Latin-1 ones as themselves, the rest from 256."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {byte: byte for byte in visible} | {byte: 256 + i for i, byte in enumerate(hidden)}


def open_tokenizer(tokenizer_file: str):
    """A tokenizer without truncation and padding, which leaves the use of cores to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    import tokenizers

    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def chunk_encoder(tokenizer, lower: bool) -> Callable[[str], bytes]:
    """Encodes a chunk to ids as little-endian unsigned 32-bit integers.

    A word of letters, with at most one space before and ASCII marks after it,
    goes straight to the merges, which takes a third of the time; its letters
    are a token group of their own under the split patterns used here.  All
    else is encoded by the whole tokenizer.  ``lower`` says that the tokenizer
    composes letters and puts them in lower case.
    """
    shown = byte_characters()
    merge, marks = tokenizer.model.tokenize, {"": b""}
    codes = [i.to_bytes(4, "little") for i in range(tokenizer.get_vocab_size())]

    def whole(chunk: str) -> bytes:
        return b"".join([codes[i] for i in tokenizer.encode(chunk, add_special_tokens=False).ids])

    def encode(chunk: str) -> bytes:
        # Composed first: some letters are taken apart by it, and marks among them are not letters.
        chunk = unicodedata.normalize("NFC", chunk) if lower else chunk
        word = chunk.rstrip(string.punctuation)
        letters = word[1:] if word[:1] == " " else word
        if not letters.isalpha() or (lower and ("\u03a3" in letters or "\u0130" in letters)):
            return whole(chunk)
        tail = chunk[len(word) :]
        if tail not in marks:
            if len(marks) > 1000:
                return whole(chunk)
            marks[tail] = whole(tail)
        if lower:
            word = word.lower()
        data = word.encode("utf-8").decode("latin-1").translate(shown)
        return b"".join([codes[token.id] for token in merge(data)]) + marks[tail]

    return encode
