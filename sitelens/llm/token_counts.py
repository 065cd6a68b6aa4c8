"""Token counts of documents under a SentencePiece model, without producing token ids.

Every distinct pre-token of the corpus is encoded once, and its number of pieces is joined to the documents that use it.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.storage import stored
from sitelens.llm.worker_caches import free_other_caches, worker_cache

# The model writes a space as this character, and reads it as a space.
SPACE_MARK = "▁"
PRE_TOKENS = re.compile(" *[^ ]+| +")
# Distinct pre-tokens that a task counts before it passes them on.
COUNTED_AT_ONCE = 200_000
# The most frequent pre-tokens are sent to every task; the rest is joined by a shuffle.
FREQUENT_PRE_TOKENS = 400_000
# Longer pre-tokens are known by their digest.
KEY_CHARS = 64
BATCH_ROWS = 256

RARE_USES = pa.list_(pa.struct([("key", pa.string()), ("uses", pa.int64())]))


@worker_cache(maxsize=2)
def _piece_counter(model_file: str) -> Callable[[str], int]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
        raise ValueError(f"{model_file} joins words across spaces, so words cannot be counted on their own")
    lone_space = len(model.encode("a ")) - len(model.encode("a"))

    return lambda pre_token: len(model.encode(pre_token)) if pre_token else lone_space


def pre_tokens(text: str) -> list[str]:
    """The parts of a text that the model encodes independently, each without its first space.

    A part is a run of spaces and the word after it.  The model puts a space
    before every text it encodes, which stands for the one left out here.
    """
    text = text.replace(SPACE_MARK, " ")
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [part[1:] for part in PRE_TOKENS.findall(" " + text)]
    return text.split(" ")


def key_of(pre_token: str) -> str:
    """The pre-token itself, or a digest of a long one; the space at its end keeps it apart from pre-tokens."""
    return pre_token if len(pre_token) <= KEY_CHARS else hashlib.sha256(pre_token.encode()).hexdigest() + " "


def distinct_pre_tokens(docs: DataFrame) -> DataFrame:
    """Every ``pre_token`` of the texts and how often it is used, added up within tasks first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_other_caches(__name__)
        uses = Counter()
        for batch in batches:
            for text in batch.column("text"):
                uses.update(pre_tokens(text.as_py()))
                if len(uses) >= COUNTED_AT_ONCE:
                    yield pa.RecordBatch.from_pydict({"pre_token": list(uses), "uses": list(uses.values())})
                    uses.clear()
        if uses:
            yield pa.RecordBatch.from_pydict({"pre_token": list(uses), "uses": list(uses.values())})

    counted = docs.select("text").where("text is not null").mapInArrow(count, "pre_token string, uses long")
    return counted.groupBy("pre_token").agg(F.sum("uses").alias("uses"))


def count_pieces(distinct: DataFrame, model_file: str) -> DataFrame:
    """``key``, ``uses`` and number of ``pieces`` of every distinct pre-token."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_other_caches(__name__)
        pieces_of = _piece_counter(model_file)
        for batch in batches:
            texts = batch.column("pre_token").to_pylist()
            columns = {"key": [*map(key_of, texts)], "uses": batch.column("uses"), "pieces": [*map(pieces_of, texts)]}
            yield pa.RecordBatch.from_pydict(columns)

    return distinct.mapInArrow(encode, "key string, uses long, pieces long")


def count_tokens(docs: DataFrame, model_file: str, frequent: int = FREQUENT_PRE_TOKENS) -> DataFrame:
    """Number of tokens of every whole ``text``: columns ``doc_id``, ``n_bytes`` and ``n_tokens``.

    Each distinct pre-token is encoded once.  A document's count is the sum, over its pre-tokens, of their pieces times
    their uses in it.  The pieces of the ``frequent`` most used pre-tokens are sent to all tasks; the others are joined
    to the documents by a shuffle, in which no key is frequent.

    A null text counts as empty, with no bytes and no tokens.  Repeated rows
    and ids stay separate rows, null ids are kept, and other columns are ignored.
    ``model_file`` must be readable on every executor.
    """
    pieces = stored(count_pieces(distinct_pre_tokens(docs), model_file), "pre-token-pieces")
    most_used = pieces.orderBy(F.desc("uses"), "key").limit(frequent).select("key", "pieces").toArrow()
    known = docs.sparkSession.sparkContext.broadcast(dict(zip(*(column.to_pylist() for column in most_used.columns))))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_other_caches(__name__)
        pieces_of = known.value
        for batch in batches:
            for rows in (batch.slice(i, BATCH_ROWS) for i in range(0, batch.num_rows, BATCH_ROWS)):
                totals, rare = [], []
                for text in rows.column("text"):
                    parts = pre_tokens(text.as_py() or "")
                    found = [*map(pieces_of.get, parts)]
                    others = {}
                    if None in found:
                        uses = Counter(key_of(part) for part, count in zip(parts, found) if count is None)
                        found = [count or 0 for count in found]
                        found += [pieces_of[key] * times for key, times in uses.items() if key in pieces_of]
                        others = {key: times for key, times in uses.items() if key not in pieces_of}
                    totals.append(sum(found))
                    rare.append([{"key": key, "uses": times} for key, times in others.items()])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("n_bytes"), pa.array(totals, pa.int64()), pa.array(rare, RARE_USES)],
                    ["doc_id", "n_bytes", "n_tokens", "rare"],
                )

    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    added = docs.select(F.col("doc_id").cast("long"), "text", n_bytes).mapInArrow(
        add_up, "doc_id long, n_bytes long, n_tokens long, rare array<struct<key: string, uses: long>>"
    )
    # Written with its row numbers, so that these stay the same in both uses below.
    added = stored(added.withColumn("row", F.monotonically_increasing_id()), "frequent-token-counts")
    uses = added.select("row", F.explode("rare").alias("rare")).select("row", "rare.key", "rare.uses")
    joined = uses.join(pieces.select("key", "pieces"), "key").groupBy("row").agg(F.sum(F.col("uses") * F.col("pieces")).alias("others"))
    total = F.col("n_tokens") + F.coalesce("others", F.lit(0))
    return added.join(joined, "row", "left").select("doc_id", "n_bytes", total.alias("n_tokens"))
