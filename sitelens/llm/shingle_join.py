"""Exact similarity join of documents on their sets of five-word shingles.

Similar sets must share tokens among their rarest ones, so only a prefix of
each set, rarest tokens first, is indexed.  A token that many sets hold says
little by itself: such tokens are indexed in pairs, for which the prefix is
extended (see :func:`signatures`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.llm.components import reachable_roots
from sitelens.llm.hashing import SEED, mix, shingle_hashes, text_groups
from sitelens.llm.storage import stored
from sitelens.llm.worker_caches import free_other_caches
from sitelens.operators.components import connected_components

PERCENT = 80
# Tokens in more sets than this are frequent, and are indexed in pairs.
RARE_SETS = 24
# Frequent tokens per class, about; pairs are formed within a class.
CLASS_TOKENS = 4
# Ratio of neighbouring size bands; more than the 1.25 by which similar sets may differ.
BAND_RATIO = 1.3
# Share of all hash values whose tokens are looked at to find sets that may have a partner.
SCREENED_SHARE = 1 / 3
SCREEN_BLOCK = 1 << 20
# Rows and characters of a batch that are hashed together, which bounds a worker's memory.
BATCH_ROWS = 512
BATCH_CHARS = 1 << 18
# Sets compared with each other in one task at a time, and the tokens looked at together.
BLOCK_SETS = 1024
BLOCK_TOKENS = 4096
NONE = np.int64(-(2**63))


def most_missing(size, percent: int = PERCENT):
    """How many tokens of a set of ``size`` a similar set can lack."""
    return size - -(-size * percent // 100)


def set_key(shingles: np.ndarray) -> int:
    """One 64-bit key for a whole set; equal sets have equal keys."""
    total = mix(shingles).sum(keepdims=True, dtype=np.uint64)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0])


def _sets(batch: pa.RecordBatch) -> Iterator[list[np.ndarray]]:
    """The shingles of the texts in a batch, for a small part of them at a time."""
    free_other_caches(__name__)
    for start in range(0, batch.num_rows, BATCH_ROWS):
        for group in text_groups(batch.column("text").slice(start, BATCH_ROWS).to_pylist(), BATCH_CHARS):
            yield shingle_hashes(group)


def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and key of every document's set; no key where it is empty."""
    for batch in batches:
        found = [(len(one), set_key(one) if len(one) else None) for group in _sets(batch) for one in group]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(values, pa.int64()) for values in zip(*found))], ["doc_id", "n_shingles", "set"]
        )


def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokens from a fixed share of the hash range, to find those that several sets hold.

    Yields for each set how many such tokens must be shared for it to have a
    partner (``needed``) less those seen in other sets of the same block, and
    a row per remaining token.  A token shared within a block is sent once,
    without a set, however many sets hold it.
    """
    limit = np.uint64(int(SCREENED_SHARE * 2**64))

    def block(keys: list[int], tokens: list[np.ndarray], sizes: list[int]) -> pa.RecordBatch:
        owner = np.repeat(np.arange(len(keys)), [len(part) for part in tokens])
        distinct, index, counts = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        shared = counts[index] > 1
        known = np.bincount(owner[shared], minlength=len(keys))
        needed = np.array([len(part) - most_missing(size) for part, size in zip(tokens, sizes)]) - known
        sets, alone, common = np.array(keys, np.int64), ~shared, distinct[counts > 1]
        columns = (
            np.concatenate([sets, distinct[index[alone]].view(np.int64), common.view(np.int64)]),
            np.concatenate([sets, sets[owner[alone]], np.full(len(common), NONE)]),
            np.concatenate([needed, np.full(alone.sum() + len(common), NONE)]).astype(np.int64),
        )
        return pa.RecordBatch.from_arrays([pa.array(c, mask=c == NONE) for c in columns], ["token", "set", "needed"])

    keys: dict[int, None] = {}
    tokens: list[np.ndarray] = []
    sizes: list[int] = []
    for batch in batches:
        for sets in _sets(batch):
            for one in sets:
                key = set_key(one) if len(one) else None
                if key is not None and key not in keys:
                    keys[key] = None
                    tokens.append(one[one < limit])
                    sizes.append(len(one))
            if sum(map(len, tokens)) > SCREEN_BLOCK:
                yield block(list(keys), tokens, sizes)
                keys, tokens, sizes = {}, [], []
    if tokens:
        yield block(list(keys), tokens, sizes)


def find_candidate_sets(texts: DataFrame) -> DataFrame:
    """Keys of the sets that share enough tokens with others to have a similar one."""
    same_token = Window.partitionBy("token")
    shared = F.max(F.col("set").isNull()).over(same_token) | (F.min("set").over(same_token) < F.max("set").over(same_token))
    return (
        texts.mapInArrow(screen, "token long, set long, needed long")
        .withColumn("shared", shared)
        .where("set is not null and (needed is not null or shared)")
        .groupBy("set")
        .agg(F.sum(F.coalesce("needed", F.lit(-1))).alias("needed"))
        .where("needed <= 0")
        .select("set")
    )


def class_count(band: int) -> int:
    """Classes of frequent tokens for sets of a size band; none for small sets, which index single tokens."""
    return int(most_missing(1000) / 1000 * BAND_RATIO**band / CLASS_TOKENS)


def signatures(size: int, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What to index of a set, given its shared tokens, rarest first, and how many sets hold each.

    Two similar sets have ``m + 1`` common tokens among the first
    ``most_missing(size) + m + 1`` of each.  With frequent tokens dealt into
    ``m`` classes, they thus share a rare token or two frequent tokens of one
    class.  ``m`` depends on the size band.  A set is indexed for its own band
    and for the one below, since similar sets are in the same or in
    neighbouring bands.
    """
    held_alone = size - len(tokens)
    band = int(np.log(size) / np.log(BAND_RATIO))
    found = [np.zeros(0, np.uint64)]
    for classes in {class_count(band), class_count(max(band - 1, 0))}:
        length = max(0, most_missing(size) + classes + 1 - held_alone)
        prefix, frequent = tokens[:length], counts[:length] > RARE_SETS
        if not classes:
            found.append(prefix)
            continue
        found.append(prefix[~frequent])
        common = np.sort(prefix[frequent])
        group = mix(common) % np.uint64(classes)
        for one in np.unique(group):
            members = common[group == one]
            first, second = np.triu_indices(len(members), 1)
            found.append(mix(mix(members[first]) + members[second]))
    return np.unique(np.concatenate(found))


def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sets in _sets(batch):
            sets = [one for one in sets if len(one)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([set_key(one) for one in sets], pa.int64()),
                    pa.array([one.view(np.int64) for one in sets], pa.list_(pa.int64())),
                ],
                ["set", "tokens"],
            )


def index_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for key, size, ranked in zip(batch.column("set"), batch.column("size"), batch.column("ranked")):
            tokens = ranked.values.field("token").to_numpy().view(np.uint64)
            found = signatures(size.as_py(), tokens, ranked.values.field("sets").to_numpy())
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(np.full(len(found), key.as_py()), pa.int64())], ["signature", "set"]
            )


def similar_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs ``a``, ``b`` of set keys whose sets are similar."""
    left = sets.select(F.col("set").alias("a"), F.col("tokens").alias("a_tokens"))
    right = sets.select(F.col("set").alias("b"), F.col("tokens").alias("b_tokens"))
    both = F.size(F.array_intersect("a_tokens", "b_tokens"))
    return (
        pairs.join(left, "a").join(right, "b")
        .withColumn("common", both)
        .where(F.col("common") * (100 + PERCENT) >= (F.size("a_tokens") + F.size("b_tokens")) * PERCENT)
        .select("a", "b")
    )


def common_tokens(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many tokens each set on the left has in common with each on the right."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    common = np.zeros((len(left), len(right)), np.float32)

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        tokens = np.concatenate(sets)
        place = np.minimum(np.searchsorted(shared, tokens), max(len(shared) - 1, 0))
        known = np.flatnonzero(shared[place] == tokens) if len(shared) else np.zeros(0, np.int64)
        return np.repeat(np.arange(len(sets)), [len(one) for one in sets])[known], place[known]

    sides = [places(left), places(right)]
    for start in range(0, len(shared), BLOCK_TOKENS):
        held = []
        for (owner, place), sets in zip(sides, (left, right)):
            inside = (place >= start) & (place < start + BLOCK_TOKENS)
            held.append(np.zeros((len(sets), BLOCK_TOKENS), np.float32))
            held[-1][owner[inside], place[inside] - start] = 1
        common += held[0] @ held[1].T
    return common


def compare_block(rows: pa.Table) -> pa.Table:
    """Compares the sets of one part of a cluster with those of another, or with each other; yields links that connect all similar ones."""
    parts, keys = rows.column("part").to_numpy(), rows.column("set").to_numpy()
    sets = [tokens.values.to_numpy() for tokens in rows.column("tokens")]
    left, right = (np.flatnonzero(parts == rows.column(side)[0].as_py()) for side in ("i", "j"))
    if not len(left) or not len(right):
        return pa.table({"a": keys[:0], "b": keys[:0]})
    common = common_tokens([sets[i] for i in left], [sets[j] for j in right])
    sizes = np.array([len(one) for one in sets])
    near = common * (100 + PERCENT) >= (sizes[left][:, None] + sizes[right]) * PERCENT
    root = reachable_roots(near, keys, left, right)
    return pa.table({"a": root[root != keys], "b": keys[root != keys]})


def link_clusters(index: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between all similar sets that have a common signature in ``index``.

    Sets connected by common signatures form a cluster.  Each cluster is cut
    into parts, and every two parts are compared in one task, so a pair with
    many common signatures is compared once, and only found links are returned.
    """
    centers = index.groupBy("signature").agg(F.min("set").alias("a"))
    spokes = index.join(centers, "signature").select("a", F.col("set").alias("b")).distinct()
    members = connected_components(spokes).toDF("set", "cluster")
    parts = F.ceil(F.col("members") / BLOCK_SETS).cast("int")
    blocks = (
        members.join(members.groupBy("cluster").agg(F.count("*").alias("members")), "cluster")
        .withColumn("part", F.pmod(F.xxhash64("set", F.lit(SEED)), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("cluster", "set", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    )
    return blocks.join(sets, "set").groupBy("cluster", "i", "j").applyInArrow(compare_block, "a long, b long")


def link_sets(sets: DataFrame) -> DataFrame:
    """``node`` and ``component`` of all sets with a similar one; ``sets`` has distinct keys ``set`` and their ``tokens``.

    Sets with a common signature are first compared with one of them only.
    Where that connects all sets of a signature, they need no more comparisons;
    the rest are compared by :func:`link_clusters`.
    """
    tokens = sets.select("set", F.size("tokens").alias("size"), F.explode("tokens").alias("token"))
    held = tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = (
        tokens.join(held, "token")
        .groupBy("set", "size")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "token"))).alias("ranked"))
    )
    index = stored(ranked.mapInArrow(index_sets, "signature long, set long"), "signatures")
    centers = index.groupBy("signature").agg(F.min("set").alias("a"), F.max("set").alias("last")).where("a < last")
    spokes = index.join(centers, "signature").where("set > a").select("a", F.col("set").alias("b")).distinct()
    links = stored(similar_pairs(spokes, sets), "similar")
    connected = connected_components(links).withColumnRenamed("node", "set")
    placed = index.join(connected, "set", "left").withColumn("component", F.coalesce("component", "set"))
    unsettled = placed.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = stored(index.join(unsettled.select("signature"), "signature"), "unsettled")
    return connected_components(links.union(link_clusters(rest, sets)))


def link_similar_documents(docs: DataFrame) -> DataFrame:
    """Groups documents connected by links between similar texts: ``doc_id``, ``n_shingles``, ``component_id``.

    A text's set holds its distinct runs of five words (all its words as one,
    if it has fewer).  Words are separated by ASCII white space, and A to Z
    count as a to z.  Texts are linked when their sets' common part is at least
    80 % of their union; this is exact, whatever the sizes of groups.
    ``component_id`` is the smallest ``doc_id`` that links lead to.

    Equal sets are treated as one.  Sets without enough shared tokens to have a
    partner are left out early; the rest are joined by :func:`link_sets`.

    A null, empty or blank text has no shingles and no links, and is its own
    component.  Repeated rows and ids stay separate rows.  A row without an id
    gets the component of its group, or null if none there has one.  Other
    columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    summary = stored(rows.mapInArrow(summarize, "doc_id long, n_shingles long, set long"), "document-sets")
    candidates = stored(find_candidate_sets(rows.select("text")), "candidate-sets")
    readers = summary.join(candidates, "set", "left_semi").groupBy("set").agg(F.min("doc_id").alias("reader"))
    texts = rows.join(readers.select("reader").distinct(), F.col("doc_id").eqNullSafe(F.col("reader")), "left_semi")
    sets = texts.select("text").mapInArrow(read_sets, "set long, tokens array<long>").dropDuplicates(["set"])
    groups = link_sets(stored(sets, "sets")).withColumnRenamed("node", "set")
    placed = stored(
        summary.join(groups, "set", "left").withColumn("component", F.coalesce("component", "set")), "document-groups"
    )
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return placed.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
