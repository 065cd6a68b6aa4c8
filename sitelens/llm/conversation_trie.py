"""The trie of all conversations: which beginnings they share, and what encoding each beginning once would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.storage import stored

DIGEST_BYTES = 16
# Conversations and turns sorted and searched together.
BLOCK_CONVERSATIONS = 16_384
BLOCK_TURNS = 1 << 18
# Conversation ids per text of a long list of ids.
LISTED_IDS = 512
NO_IDS = hashlib.sha256(b"").hexdigest()

TURNS = "array<struct<digest: binary, chars: bigint>>"
BLOCK_ROWS = (
    "prefix binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "parent binary, parent_conv_id long, is_open boolean, ends_sha256 string, "
    "ends array<struct<first: bigint, ids: string>>, "
    "edge struct<first: binary, first_id: bigint, chars: binary, last: binary>"
)
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id`` with its ``turns`` in order, each as a digest of role and text and the text's length.

    Turns are ordered by ``turn``, a null one first, and equal ones by role and text.  A null role or text counts as
    empty.  Rows without a ``conv_id`` are left out, repeated rows are turns of their own, and other columns are
    ignored.  A conversation takes about 40 bytes a turn in one task, whatever the length of its texts.
    """
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long"),
        F.col("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    content = F.concat_ws(":", F.char_length("role"), "role", "text")
    return (
        turns.withColumn("place", F.row_number().over(order))
        .select(
            "conv_id",
            F.struct("place", F.unhex(F.md5(content)).alias("digest"), F.char_length("text").cast("long").alias("chars")).alias("turn"),
        )
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .withColumn("turns", F.transform("turns", lambda turn: F.struct(turn["digest"].alias("digest"), turn["chars"].alias("chars"))))
    )


def prefix_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort keys: for every turn in order a digest of all turns up to it, so equal beginnings are equal leading bytes."""
    for batch in batches:
        keys, chars = [], []
        for turns in batch.column("turns"):
            digests, last = [], b""
            for turn in turns.values.field("digest").to_pylist() if turns.is_valid else []:
                last = hashlib.md5(last + turn).digest()
                digests.append(last)
            keys.append(b"".join(digests))
            chars.append(turns.values.field("chars").to_numpy().tobytes() if digests else b"")
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(keys, pa.binary()), pa.array(chars, pa.binary())], ["conv_id", "key", "chars"]
        )


class RangeMinimum:
    """A sparse table: the least value of any range from two of its entries."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while len(self.rows[-1]) > 1 << (len(self.rows) - 1):
            last, step = self.rows[-1], 1 << (len(self.rows) - 1)
            self.rows.append(np.minimum(last[:-step], last[step:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The least value from position ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.rows[0].dtype)
        for one in np.unique(level):
            here = level == one
            found[here] = np.minimum(self.rows[one][first[here]], self.rows[one][last[here] + 1 - (1 << one)])
        return found


def member_intervals(common: RangeMinimum, row: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last sorted row that begin with the first ``depth`` turns of ``row``.

    ``common`` holds for every row how many turns it shares with the one before it.  Both ends are found by binary
    search, for each prefix by itself.
    """
    first, last = row.copy(), row.copy()
    for level in range(len(common.rows) - 1, -1, -1):
        step, least = 1 << level, common.rows[level]
        after = last + 1
        inside = after < len(least)
        last[inside] += step * (least[after[inside]] >= depth[inside])
        before = first - step + 1
        inside = before > 0
        first[inside] -= step * (least[before[inside]] >= depth[inside])
    return first, last


def block_nodes(keys: list[bytes], chars: list[bytes], ids: np.ndarray) -> pa.RecordBatch:
    """All nodes of conversations sorted by key and id, and a last row with the first and last key.

    A node at either end of the block may go on in the next one.  It is marked open, and its figures are those of this
    block alone.
    """
    distinct = np.array([i for i in range(len(keys)) if not i or keys[i] != keys[i - 1]])
    copies = np.diff(distinct, append=len(keys))
    length = np.array([len(keys[i]) // DIGEST_BYTES for i in distinct])
    start = np.cumsum(length) - length
    digests = np.frombuffer(b"".join([keys[i] for i in distinct]), np.uint64).reshape(-1, 2)
    turn_chars = np.frombuffer(b"".join([chars[i] for i in distinct]), np.int64)

    row = np.repeat(np.arange(len(distinct)), length)
    place = np.arange(len(row)) - start[row]
    compared = np.flatnonzero((row > 0) & (place < length[row - 1]))
    same = np.zeros(len(row), bool)
    same[compared] = (digests[compared] == digests[start[row[compared] - 1] + place[compared]]).all(axis=1)
    shared = np.bincount(row, same, len(distinct)).astype(np.int64)
    shared[0] = -1

    # Every prefix once, by the first row that has it; the root comes first.
    fresh = np.flatnonzero(~same)
    node_row = np.concatenate([[0], row[fresh]])
    depth = np.concatenate([[0], place[fresh] + 1])
    node_chars = np.concatenate([[0], turn_chars[fresh]])
    nodes_before = np.searchsorted(node_row, np.arange(len(distinct) + 1))
    common = RangeMinimum(shared)
    first, last = member_intervals(common, node_row, depth)

    members = np.concatenate([[0], np.cumsum(copies)])
    n_convs = members[last + 1] - members[first]
    childless = np.append(shared[1:], -1) != length
    leaves = np.concatenate([[0], np.cumsum(childless)])
    saved = np.concatenate([[0], np.cumsum((n_convs - 1) * node_chars)])
    parent_row, _ = member_intervals(common, node_row, np.maximum(depth - 1, 0))
    parent = nodes_before[parent_row] + depth - 2 - shared[parent_row]
    parent[0] = 0
    smallest = RangeMinimum(ids[distinct]).least(first, last)
    is_open = (first == 0) | (last == len(distinct) - 1)

    prefix = [b"", *(digests[i].tobytes() for i in fresh)]
    ends_sha256 = [NO_IDS] * len(prefix)
    ends: list[list[dict] | None] = [None] * len(prefix)
    for i, node in enumerate((nodes_before[:-1] + length - 1 - shared).tolist()):
        listed = ids[distinct[i] : distinct[i] + copies[i]].tolist()
        if is_open[node]:
            parts = [listed[at : at + LISTED_IDS] for at in range(0, len(listed), LISTED_IDS)]
            ends[node] = [{"first": part[0], "ids": ",".join(map(str, part))} for part in parts]
        else:
            ends_sha256[node] = hashlib.sha256(",".join(map(str, listed)).encode()).hexdigest()
    edge = {"first": keys[0], "first_id": int(ids[0]), "chars": chars[0], "last": keys[-1]}

    open_parent = is_open[parent]
    open_parent[0] = False
    known_parent = ~open_parent
    known_parent[0] = False
    columns = [
        pa.array(prefix, pa.binary()), depth, smallest, n_convs, np.bincount(parent[1:], minlength=len(prefix)),
        leaves[last + 1] - leaves[first], saved[nodes_before[last + 1]] - saved[:-1],
        pa.array([prefix[p] if flag else None for p, flag in zip(parent.tolist(), open_parent.tolist())], pa.binary()),
        pa.array(smallest[parent], mask=~known_parent), is_open, pa.array(ends_sha256),
        pa.array(ends, pa.list_(pa.struct([("first", pa.int64()), ("ids", pa.string())]))),
    ]
    edge_type = pa.struct([("first", pa.binary()), ("first_id", pa.int64()), ("chars", pa.binary()), ("last", pa.binary())])
    arrays = [pa.concat_arrays([pa.array(column), pa.nulls(1, pa.array(column).type)]) for column in columns]
    names = [field.split()[0] for field in BLOCK_ROWS.split(", ends array")[0].split(", ")] + ["ends", "edge"]
    return pa.RecordBatch.from_arrays([*arrays, pa.array([*[None] * len(prefix), edge], edge_type)], names)


def search_blocks(batches: Iterator[pa.RecordBatch], block_conversations: int) -> Iterator[pa.RecordBatch]:
    """Nodes of the sorted rows of a partition, a block at a time."""
    keys: list[bytes] = []
    chars: list[bytes] = []
    ids: list[int] = []
    turns = 0
    for batch in batches:
        for conv_id, key, sizes in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "key", "chars"))):
            keys.append(key)
            chars.append(sizes)
            ids.append(conv_id)
            turns += len(key) // DIGEST_BYTES
            if len(keys) == block_conversations or turns > BLOCK_TURNS:
                yield block_nodes(keys, chars, np.array(ids, np.int64))
                keys, chars, ids, turns = [], [], [], 0
    if keys:
        yield block_nodes(keys, chars, np.array(ids, np.int64))


def correct_seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What neighbouring blocks counted twice, for every prefix that the last row of one and the first of the next share."""
    for batch in batches:
        for before, key, chars in zip(*(batch.column(name).to_pylist() for name in ("before", "first", "chars"))):
            left, right = (np.frombuffer(one, np.uint64).reshape(-1, 2) for one in (before, key))
            size = min(len(left), len(right))
            shared = int((left[:size] == right[:size]).all(axis=1).sum())
            depth = np.arange(shared + 1)
            sizes = np.frombuffer(chars, np.int64)[:shared]
            path = np.cumsum(np.concatenate([[0], sizes])[::-1])[::-1]
            yield pa.RecordBatch.from_pydict({
                "prefix": pa.array([key[max(d - 1, 0) * DIGEST_BYTES : d * DIGEST_BYTES] for d in depth.tolist()], pa.binary()),
                "depth": depth,
                "n_children": -(depth < shared).astype(np.int64),
                "n_leaves": np.full(shared + 1, -int(len(left) == shared)),
                "saved_tokens": path,
            })


def hash_listed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each prefix, whose parts arrive in order."""
    current, digest = None, hashlib.sha256()

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])], ["prefix", "ends"])

    for batch in batches:
        for prefix, ids in zip(batch.column("prefix"), batch.column("ids")):
            if current == prefix.as_py():
                digest.update(b",")
            else:
                if current is not None:
                    yield result()
                current, digest = prefix.as_py(), hashlib.sha256()
            digest.update(ids.as_py().encode())
    if current is not None:
        yield result()


def conversation_trie(sequences: DataFrame, block_conversations: int = BLOCK_CONVERSATIONS) -> DataFrame:
    """One row per distinct beginning of the conversations in ``sequences`` (see :func:`turn_sequences`).

    A node of depth d stands for a sequence of d turns; its members are the conversations that begin with it.  The root
    has depth 0 and all conversations as members, those without turns included.  Columns:

    * ``conv_id``: the smallest member; ``depth``; ``parent_conv_id``: the parent's ``conv_id``, null for the root;
    * ``n_convs``: members; ``n_children``; ``n_leaves``: nodes without children in the subtree, the node included;
    * ``saved_tokens``: over the subtree, members but one times the characters of the node's last text;
    * ``ends_sha256``: SHA-256 of the ids of the members that end here, ascending and joined by commas.

    Conversations are range-partitioned by their turns, so one that is very common, or a common first turn, is spread
    over many tasks.  Each block of sorted conversations finds its prefixes and their members on its own.  Prefixes
    that reach the end of a block are then added up, less what neighbours counted twice.  That step orders one row per
    block in a single task.

    Null ``turns`` count as none.  Rows without a ``conv_id`` are left out, repeated rows are members of their own,
    and other columns are ignored.  Without conversations there is no node.
    """
    keyed = sequences.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.col("turns").cast(TURNS))
    keyed = keyed.mapInArrow(prefix_keys, "conv_id long, key binary, chars binary")
    ordered = keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    blocks = stored(
        ordered.mapInArrow(lambda batches: search_blocks(batches, block_conversations), BLOCK_ROWS), "conversation-blocks"
    )
    nodes = blocks.where("edge is null")

    edges = blocks.where("edge is not null").select("edge.*")
    order = Window.orderBy("first", "first_id")
    seams = edges.withColumn("before", F.lag("last").over(order)).where("before is not null").select("before", "first", "chars")
    twice = seams.mapInArrow(correct_seams, "prefix binary, depth long, n_children long, n_leaves long, saved_tokens long")
    listed = nodes.where("ends is not null").select("prefix", F.explode("ends").alias("part")).select("prefix", "part.*")
    ends = listed.repartition("prefix").sortWithinPartitions("prefix", "first").mapInArrow(hash_listed_ids, "prefix binary, ends string")
    added = (
        nodes.where("is_open").select("prefix", "depth", "conv_id", "parent", *SUMS)
        .unionByName(twice, allowMissingColumns=True)
        .groupBy("prefix", "depth")
        .agg(F.min("conv_id").alias("conv_id"), F.max("parent").alias("parent"), *(F.sum(name).alias(name) for name in SUMS))
    )
    merged = stored(
        added.join(ends, "prefix", "left").withColumn("ends_sha256", F.coalesce("ends", F.lit(NO_IDS))).drop("ends"), "open-nodes"
    )

    everything = nodes.where("not is_open").unionByName(merged, allowMissingColumns=True)
    parents = merged.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("found"))
    under_open = everything.where("parent is not null").join(parents, "parent").withColumn("parent_conv_id", F.col("found"))
    return everything.where("parent is null").select(NODE).union(under_open.select(NODE))
