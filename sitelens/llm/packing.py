"""Packs token streams into fixed-size training sequences, in document order."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.chunks import ChunkCache, chunk_encoder, open_tokenizer, words
from sitelens.llm.worker_caches import free_other_caches, worker_cache

ID_TYPE = np.dtype("<u4")
SENTENCE_ENDS = (".", "!", "?", "。", "！", "？")
# Costs of a cut, in tokens of padding: between documents none, after a sentence some, elsewhere more.
SENTENCE_CUT_COST = 4
OTHER_CUT_COST = 24
PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_tokens long"
)


@worker_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> tuple[ChunkCache, np.ndarray]:
    """Chunk encoder, and for every id whether it ends a sentence."""
    tokenizer = open_tokenizer(tokenizer_file)
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    marks = tuple(
        token
        for mark in SENTENCE_ENDS
        for token in (tokenizer.encode(mark, add_special_tokens=False).tokens[-1],)
    )
    for token, i in tokenizer.get_vocab().items():
        ends[i] = token.endswith(marks)

    return ChunkCache(chunk_encoder(tokenizer, lower=True)), ends


def cut_points(ids: np.ndarray, doc_ends: np.ndarray, ends_sentence: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which a stream of tokens may be cut, ascending, and the cost of each cut.

    Within a sentence longer than a 64th of the window there are further
    cuts at that distance, so that no two cuts are farther apart.
    """
    cost = np.full(len(ids) + 1, -1, np.int64)
    cost[1:][ends_sentence[np.minimum(ids, len(ends_sentence) - 1)]] = SENTENCE_CUT_COST
    cost[doc_ends] = 0
    cost[0] = 0
    known = np.flatnonzero(cost >= 0)
    step = max(1, window // 64)
    gaps = np.diff(known)
    for start, gap in zip(known[:-1][gaps > step], gaps[gaps > step]):
        cost[start + step : start + gap : step] = OTHER_CUT_COST
    points = np.flatnonzero(cost >= 0)
    return points, cost[points]


def best_cuts(points: np.ndarray, cost: np.ndarray, window: int) -> list[int]:
    """Indexes of the cuts that minimise total padding plus cutting costs; what follows the last cut is not padded.

    ``points`` are the allowed positions, from the start to the end of the
    stream.  The best total up to a cut is its own cost, plus the least, over
    earlier cuts within one window, of their total and the padding between.
    That padding is the window plus the earlier position less the later one,
    so a queue of candidates, with rising sums of total and position, gives the
    least in constant time per cut.
    """
    position, price = points.tolist(), cost.tolist()
    previous = [0] * len(position)
    sums = [0] * len(position)
    queue: deque[int] = deque([0])
    for i in range(1, len(position)):
        while position[queue[0]] < position[i] - window:
            queue.popleft()
        previous[i] = queue[0]
        sums[i] = sums[queue[0]] + window + price[i]
        while queue and sums[queue[-1]] >= sums[i]:
            queue.pop()
        queue.append(i)
    end = len(position) - 1
    tail = range(int(np.searchsorted(points, position[-1] - window)), end)
    cuts = [end, min(tail, key=lambda i: sums[i] - position[i])] if end else [0]
    while cuts[-1]:
        cuts.append(previous[cuts[-1]])
    return cuts[::-1]


def powers_of_two(length: int) -> list[int]:
    """Descending powers of two that add up to ``length``."""
    return [1 << bit for bit in range(length.bit_length() - 1, -1, -1) if length >> bit & 1]


class _Packer:
    """Packs the documents of one partition, a block of windows at a time."""

    def __init__(self, window: int, ends_sentence: np.ndarray, first_sequence: int):
        self.window, self.ends_sentence, self.sequence = window, ends_sentence, first_sequence
        self.docs: list[tuple] = []  # (id, tokens before, all tokens, remaining ids)
        self.tokens = 0

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.docs.append((doc_id, 0, len(ids), ids))
        self.tokens += len(ids)

    def pack(self, last: bool) -> dict[str, list]:
        """Pieces of the finished sequences; unless ``last``, the final window waits for more documents."""
        rows: dict[str, list] = {name.split()[0]: [] for name in PIECES.split(", ")}
        if not self.docs:
            return rows
        stream = np.concatenate([doc[3] for doc in self.docs])
        doc_ends = np.cumsum([len(doc[3]) for doc in self.docs])
        points, cost = cut_points(stream, doc_ends, self.ends_sentence, self.window)
        cuts = points[best_cuts(points, cost, self.window)].tolist()
        lengths = np.diff(cuts).tolist()
        tail = lengths.pop()
        if last:
            lengths += powers_of_two(tail)
        doc, used = 0, 0
        for length in lengths:
            offset = 0
            while offset < length:
                doc_id, start, total, ids = self.docs[doc]
                size = min(length - offset, len(ids) - used)
                for name, value in zip(rows, (
                    doc_id, start + used, size, ids[used : used + size].tobytes(), total, self.sequence, offset, length,
                )):
                    rows[name].append(value)
                offset, used = offset + size, used + size
                if used == len(ids):
                    doc, used = doc + 1, 0
            self.sequence += 1
        self.docs = self.docs[doc:]
        if used:
            doc_id, start, total, ids = self.docs[0]
            self.docs[0] = (doc_id, start + used, total, ids[used:].copy())
        self.tokens = 0 if last else tail
        return rows


def pack_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, window: int = 4096, block_windows: int = 128
) -> DataFrame:
    """Packs every whole ``text`` into sequences of at most ``window`` tokens; one row per piece.

    A document is its token ids followed by ``end_id``.  Documents keep the
    order in which a partition holds them and are laid end to end; the stream
    is then cut into sequences at ends of documents or sentences (elsewhere
    only inside very long sentences), where padding plus cutting costs are
    least.  The last stretch of a partition is cut into powers of two, which
    need no padding.  Partitions are packed on their own, without a shuffle,
    and in blocks of ``block_windows`` sequences, which bounds memory.

    Columns: ``doc_id``; ``start``, the document's tokens before the piece;
    ``length``; ``ids`` (little-endian unsigned 32-bit); ``doc_tokens``, all
    tokens of the document; ``sequence_id``; ``offset`` in the sequence;
    ``sequence_tokens``, the length of the sequence before padding.

    A null or empty text is ``end_id`` alone.  Repeated rows and ids are packed
    once for each row, null ids are kept, and other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_other_caches(__name__)
        chunk_ids, ends_sentence = _encoder(tokenizer_file)
        encode = chunk_ids.__getitem__
        packer = _Packer(window, ends_sentence, TaskContext.get().partitionId() << 40)
        end = np.array([end_id], ID_TYPE).tobytes()
        schema = pa.schema([
            ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
            ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("sequence_tokens", pa.int64()),
        ])
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                ids = b"".join([*map(encode, words(text.as_py() or "")), end])
                packer.add(doc_id.as_py(), np.frombuffer(ids, ID_TYPE))
                if packer.tokens >= window * block_windows:
                    yield pa.RecordBatch.from_pydict(packer.pack(last=False), schema)
        yield pa.RecordBatch.from_pydict(packer.pack(last=True), schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
