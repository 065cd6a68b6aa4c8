"""SentencePiece encoding of documents in which every piece keeps its place in the original text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.character_map import SPACE, Normalizer
from sitelens.llm.chunks import ChunkCache
from sitelens.llm.token_counts import SPACE_MARK, pre_tokens
from sitelens.llm.worker_caches import free_other_caches, worker_cache

ID_TYPE = np.dtype("<u4")
MARK_BYTES = len(SPACE_MARK.encode())
# Words remembered per Python worker, each with its ids and their sizes.
CACHED_WORDS = 300_000
ROWS = 256


class PieceEncoder:
    """Encodes texts to ids and spans, and ids back to text, as the library does for the same model."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.normalizer = Normalizer(self.model.serialized_model_proto())
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        if not self.normalizer.dummy_prefix or any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
            raise ValueError(f"{model_file} does not start every word with a space, so words cannot be encoded on their own")
        # What an id stands for, with its size in bytes, ready to be joined.
        sizes = [1 if self.model.is_byte(i) else len(piece.encode()) for i, piece in enumerate(pieces)]
        self.sized = [np.array(pair, ID_TYPE).tobytes() for pair in enumerate(sizes)]
        self.words = ChunkCache(self._encode_word, CACHED_WORDS)

    def _encode_word(self, word: str) -> bytes:
        """Pairs of an id and the number of normalised bytes it stands for; an empty word is a lone space."""
        ids = self.model.encode(word) if word else self.model.encode("a ")[-1:]
        if self.model.unk_id() in ids:
            sizes = [len(piece.encode()) for piece in self.model.encode(word, out_type=str)]
            return np.array([ids, sizes], ID_TYPE).T.tobytes()
        return b"".join([self.sized[i] for i in ids])

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids with begin and end, and for each the first source byte and the one after its last."""
        normal = self.normalizer.normalize(text)
        pairs = np.frombuffer(b"".join(map(self.words.__getitem__, pre_tokens(normal.text))), ID_TYPE).reshape(-1, 2)
        ids = np.concatenate([[self.model.bos_id()], pairs[:, 0], [self.model.eos_id()]]).astype(ID_TYPE)
        spans = np.zeros((len(ids), 2), ID_TYPE)
        spans[-1] = len(text.encode())
        if len(pairs):
            # A space is written as a mark of three bytes, and one stands before the text.
            size = np.where(np.frombuffer(normal.text.encode(), np.uint8) == SPACE, MARK_BYTES, 1)
            begin = np.concatenate([np.zeros(MARK_BYTES, np.int64), np.repeat(normal.begin, size)])
            end = np.concatenate([np.zeros(MARK_BYTES, np.int64), np.repeat(normal.end, size)])
            last = np.cumsum(pairs[:, 1], dtype=np.int64)
            spans[1:-1, 0] = begin[last - pairs[:, 1]]
            spans[1:-1, 1] = end[last - 1]
            # The first piece has no source where it is the added space alone; otherwise it starts with the text.
            spans[1, 0] = normal.begin[0] if pairs[0, 1] > MARK_BYTES else 0
        return ids, spans

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


@worker_cache(maxsize=1)
def _encoder(model_file: str) -> PieceEncoder:
    return PieceEncoder(model_file)


def encode_with_spans(docs: DataFrame, model_file: str) -> DataFrame:
    """Encodes every whole ``text``, with begin and end ids, and decodes it again.

    Columns, of which the binary ones hold little-endian unsigned 32-bit integers:

    * ``doc_id`` and ``n_tokens``, all ids counted;
    * ``ids``;
    * ``spans``: for each id the first byte of the UTF-8 source that it stands for, and the byte after the last;
    * ``decoded``: the text that the ids give.

    The text is normalised by the longest entries of the model's character map, which records the source of every
    byte; words are encoded once per Python worker.  A piece made of replaced characters spans all of their source,
    and the begin, the end and an added space span nothing.

    A null text is encoded as an empty one.  Repeated rows and ids stay separate rows, null ids are kept, and other
    columns are ignored.  ``model_file`` must be readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_other_caches(__name__)
        encoder = _encoder(model_file)
        for batch in batches:
            for rows in (batch.slice(i, ROWS) for i in range(0, batch.num_rows, ROWS)):
                found = [encoder.encode(text.as_py() or "") for text in rows.column("text")]
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column("doc_id"),
                        pa.array([len(ids) for ids, _ in found], pa.int64()),
                        pa.array([ids.tobytes() for ids, _ in found], pa.binary()),
                        pa.array([spans.tobytes() for _, spans in found], pa.binary()),
                        pa.array([encoder.decode(ids) for ids, _ in found], pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids", "spans", "decoded"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, n_tokens long, ids binary, spans binary, decoded string"
    )
