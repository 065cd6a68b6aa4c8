"""Byte-level BPE encoding and decoding of documents, with long texts encoded in parallel parts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.chunks import SPACED_WORDS, ChunkCache, byte_characters, chunk_encoder, open_tokenizer
from sitelens.llm.worker_caches import free_other_caches, worker_cache

ID_TYPE = np.dtype("<u4")
LEAF_CHARS = 32_768
# Tokens that must come out the same at each end of a re-encoded window.
AGREEING_TOKENS = 8
ENCODED = "doc_id long, n_tokens long, ids binary"


@worker_cache(maxsize=2)
def _tokenizer(tokenizer_file: str):
    return open_tokenizer(tokenizer_file)


@worker_cache(maxsize=2)
def _chunk_ids(tokenizer_file: str) -> ChunkCache:
    return ChunkCache(chunk_encoder(_tokenizer(tokenizer_file), lower=False))


def encode_text(text: str, tokenizer_file: str) -> bytes:
    """Ids of a text as little-endian unsigned 32-bit integers."""
    return b"".join(map(_chunk_ids(tokenizer_file).__getitem__, SPACED_WORDS.findall(text)))


@worker_cache(maxsize=2)
def _token_bytes(tokenizer_file: str) -> list[bytes]:
    """The bytes that each id stands for."""
    tokenizer = _tokenizer(tokenizer_file)
    data = {chr(character): bytes([byte]) for byte, character in byte_characters().items()}
    return [b"".join(map(data.__getitem__, tokenizer.id_to_token(i))) for i in range(tokenizer.get_vocab_size())]


def decode_ids(ids: np.ndarray, tokenizer_file: str) -> str:
    """The text of token ids, special tokens included; bytes that form no character become U+FFFD."""
    return b"".join(map(_token_bytes(tokenizer_file).__getitem__, ids.tolist())).decode("utf-8", "replace")


def join_encodings(
    left: np.ndarray, right: np.ndarray, encode: Callable[[str], np.ndarray], decode: Callable[[np.ndarray], str]
) -> np.ndarray:
    """The encoding of two adjoining texts, from the encodings of each.

    A window of tokens around the join is decoded and encoded again.  It grows
    until its first and last tokens come out as they were, so that what lies
    outside the window is not affected by the join.
    """
    width = 4 * AGREEING_TOKENS
    while True:
        start, stop = max(0, len(left) - width), min(len(right), width)
        window = encode(decode(np.concatenate([left[start:], right[:stop]])))
        same_start = start == 0 or np.array_equal(window[:AGREEING_TOKENS], left[start : start + AGREEING_TOKENS])
        same_end = stop == len(right) or np.array_equal(window[-AGREEING_TOKENS:], right[stop - AGREEING_TOKENS : stop])
        if same_start and same_end:
            return np.concatenate([left[:start], window, right[stop:]])
        width *= 2


def join_tree(parts: list[np.ndarray], encode: Callable[[str], np.ndarray], decode: Callable[[np.ndarray], str]) -> np.ndarray:
    """Joins neighbouring encodings pair by pair until one is left."""
    while len(parts) > 1:
        pairs = [join_encodings(parts[i], parts[i + 1], encode, decode) for i in range(0, len(parts) - 1, 2)]
        parts = pairs + parts[len(parts) - len(parts) % 2 :]
    return parts[0]


def encode_documents(docs: DataFrame, tokenizer_file: str, leaf_chars: int = LEAF_CHARS) -> DataFrame:
    """Token ids of every whole ``text``: ``doc_id``, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit).

    Texts of up to ``leaf_chars`` characters are encoded where they are read.
    A longer one is cut into parts of that size, wherever the cuts fall.  Tasks
    encode the parts in parallel, and a tree of joins re-encodes only the
    surroundings of each cut, so one huge text without any white space does
    not hold up a task.

    A null text is encoded as an empty one.  Repeated rows and ids stay
    separate rows, null ids are kept, and other columns are ignored.
    """

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_other_caches(__name__)
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                ids = [encode_text(text.as_py(), tokenizer_file) for text in rows.column("text")]
                counts = pa.array([len(value) // ID_TYPE.itemsize for value in ids], pa.int64())
                columns = {**{name: rows.column(name) for name in rows.schema.names if name != "text"}}
                yield pa.RecordBatch.from_pydict({**columns, "n_tokens": counts, "ids": pa.array(ids, pa.binary())})

    def join_parts(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        numbers = parts.column("part").to_numpy()
        first = np.flatnonzero(np.diff(numbers, prepend=-1))
        joined = join_tree(
            [np.frombuffer(parts.column("ids")[int(i)].as_py(), ID_TYPE) for i in first],
            lambda text: np.frombuffer(encode_text(text, tokenizer_file), ID_TYPE),
            lambda ids: decode_ids(ids, tokenizer_file),
        )
        copies = int((numbers == 0).sum())
        return pa.table({
            "doc_id": parts.column("doc_id").slice(0, copies),
            "n_tokens": pa.array([len(joined)] * copies, pa.int64()),
            "ids": pa.array([joined.tobytes()] * copies, pa.binary()),
        })

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    is_long = F.char_length("text") > leaf_chars
    short = rows.where(~is_long).mapInArrow(encode_rows, ENCODED)
    parts = (
        rows.where(is_long)
        .withColumn("digest", F.sha2("text", 256))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.floor((F.char_length("text") - 1) / leaf_chars).cast("int"))))
        .withColumn("text", F.substring("text", F.col("part") * leaf_chars + 1, F.lit(leaf_chars)))
        .repartition("digest", "part")
        .mapInArrow(encode_rows, "doc_id long, digest string, part int, n_tokens long, ids binary")
    )
    return short.unionByName(parts.groupBy("doc_id", "digest").applyInArrow(join_parts, ENCODED))


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """Adds the decoded ``text`` to the rows of :func:`encode_documents`, special tokens included."""

    def decode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_other_caches(__name__)
        for batch in batches:
            for rows in (batch.slice(i, 256) for i in range(0, batch.num_rows, 256)):
                texts = [decode_ids(np.frombuffer(ids.as_py(), ID_TYPE), tokenizer_file) for ids in rows.column("ids")]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(texts, pa.string())], [*rows.schema.names, "text"])

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(decode_rows, f"{ENCODED}, text string")
