"""Links nearly equal embeddings, found by random rotations and screened with one-bit codes."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.llm.components import reachable_roots
from sitelens.llm.hashing import SEED
from sitelens.llm.storage import stored
from sitelens.operators.components import connected_components

# A pair at the threshold shares a bucket in some table with at least this probability; closer pairs nearly always do.
RECALL = 0.999
# Standard errors that an estimate from codes may be off.
CONFIDENCE = 5.0
BLOCK_ROWS = 2048
# The number of the rotation for codes; tables use the numbers from 0.
CODE_ROTATION = 1_000_000


@functools.lru_cache(maxsize=256)
def rotation(size: int, number: int) -> np.ndarray:
    """A random rotation of ``size`` dimensions, always the same for a number."""
    q, r = np.linalg.qr(np.random.default_rng([SEED, size, number]).standard_normal((size, size)))
    return (q * np.sign(np.diag(r))).astype(np.float32)


def nearest_axis(vectors: np.ndarray, number: int) -> np.ndarray:
    """The signed axis that each vector is closest to after a rotation."""
    turned = vectors @ rotation(vectors.shape[1], number)
    axis = np.abs(turned).argmax(axis=1)
    return axis * 2 + (turned[np.arange(len(turned)), axis] < 0)


@functools.lru_cache(maxsize=8)
def table_sizes(size: int, count: int, threshold: float) -> tuple[int, int]:
    """Number of tables, and of rotations whose axes make a bucket.

    Buckets get finer as vectors get more, so that unrelated vectors seldom meet.  The number of tables follows from
    how often two random vectors at the threshold have the same nearest axis.
    """
    source = np.random.default_rng(SEED)
    a = source.standard_normal((4000, size))
    a /= np.linalg.norm(a, axis=1, keepdims=True)
    b = source.standard_normal((4000, size))
    b -= (a * b).sum(axis=1, keepdims=True) * a
    b /= np.maximum(np.linalg.norm(b, axis=1, keepdims=True), 1e-9)
    b = threshold * a + math.sqrt(1 - threshold**2) * b
    agree = (nearest_axis(a.astype(np.float32), 0) == nearest_axis(b.astype(np.float32), 0)).mean()
    rotations = max(1, math.ceil(math.log(max(count, 2)) / math.log(2 * size)))
    hit = min(agree**rotations, 1 - 1e-9)
    return math.ceil(math.log(1 - RECALL) / math.log(1 - hit)), rotations


def codes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signs of unit vectors' coordinates after a rotation, as packed bits, and the correction factor of each code.

    The factor is the inner product of a vector with its own code.  Dividing
    by it makes the inner product of a code with another vector an unbiased
    estimate of that of the two vectors.
    """
    turned = vectors @ rotation(vectors.shape[1], CODE_ROTATION)
    return np.packbits(turned >= 0, axis=1), np.abs(turned).sum(axis=1) / np.float32(math.sqrt(vectors.shape[1]))


def may_be_linked(left: np.ndarray, right: np.ndarray, code: np.ndarray, factor: np.ndarray, threshold: float) -> np.ndarray:
    """Which pairs of unit vectors may reach the threshold's cosine, estimated from codes.

    ``code`` and ``factor`` are the stored codes of the left vectors.  The first axis of all inputs numbers the buckets.
    """
    size = left.shape[2]
    signs = (np.unpackbits(code, axis=2, count=size).astype(np.float32) * 2 - 1) / np.float32(math.sqrt(size))
    turned = right.astype(np.float32) @ rotation(size, CODE_ROTATION)
    error = np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(max(size - 1, 1))
    return signs @ turned.swapaxes(1, 2) / factor[:, :, None] + CONFIDENCE * error[:, :, None] >= threshold


def first_met(keys: np.ndarray, tables: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which pairs of rows ``a`` and ``b`` share no bucket of a table before their own, as numbers."""
    pairs = np.arange(len(a))
    for earlier in range(tables[a].max(initial=0)):
        pairs = pairs[(keys[a[pairs], earlier] != keys[b[pairs], earlier]) | (tables[a[pairs]] <= earlier)]
        if not len(pairs):
            break
    return pairs


def compare(rows: dict[str, np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> dict[str, np.ndarray]:
    """Links within buckets, or between two parts of them: how many each vector has, and enough of them to connect all.

    ``left`` and ``right`` hold the numbers of the rows to compare, a line for each bucket; they are the same object for
    links within buckets.  Pairs that also share a bucket of an earlier table are left to that table.
    """
    copies, ids, within = rows["copies"], rows["id"], left is right

    def unit(side: np.ndarray) -> np.ndarray:
        vectors = rows["vector"][side].astype(np.float64)
        return vectors / np.linalg.norm(vectors, axis=2, keepdims=True)

    from_left = unit(left)
    from_right = from_left if within else unit(right)
    near = may_be_linked(from_left, from_right, rows["code"][left], rows["factor"][left], threshold)
    if within:
        near = np.triu(near | near.swapaxes(1, 2), 1)
    places = np.flatnonzero(near)
    for start in range(0, len(places), 1 << 16):
        k, i, j = np.unravel_index(places[start : start + (1 << 16)], near.shape)
        near[k, i, j] = False
        new = first_met(rows["keys"], rows["table"], left[k, i], right[k, j])
        k, i, j = k[new], i[new], j[new]
        near[k, i, j] = np.einsum("ij,ij->i", from_left[k, i], from_right[k, j]) >= threshold
    if within:
        near |= near.swapaxes(1, 2)
    counts = np.zeros(len(ids), np.int64)
    counts[left] += (near @ copies[right][:, :, None])[:, :, 0]
    if not within:
        counts[right] += (near.swapaxes(1, 2) @ copies[left][:, :, None])[:, :, 0]
    root = reachable_roots(near, ids, left, right)
    found = counts > 0
    return {"id": ids[found], "links": counts[found], "near": root[found]}


def bucket_starts(rows: pa.Table) -> np.ndarray:
    """Where a bucket, or a pair of parts of one, begins in sorted rows."""
    keys = np.stack([rows.column(name).to_numpy() for name in ("bucket", "i", "j")])
    return np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))


def whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The same sorted rows, in tables that end where a bucket ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.Table.from_batches([*held, batch])
            last = bucket_starts(rows)[-1]
            if last:
                yield rows.slice(0, last)
            held = rows.slice(last).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def sides(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of the rows to compare with each other, for :func:`compare`.

    Most buckets hold a few vectors, so those of equal size are compared together, up to ``BLOCK_ROWS`` rows at a time.
    """
    i, j, part = (rows.column(name).to_numpy() for name in ("i", "j", "part"))
    starts = bucket_starts(rows)
    sizes = np.diff(starts, append=rows.num_rows)
    within = i[starts] == j[starts]
    for size in np.unique(sizes[within]):
        alike = starts[within & (sizes == size)]
        step = max(1, BLOCK_ROWS // size)
        for first in range(0, len(alike), step):
            numbers = alike[first : first + step, None] + np.arange(size)
            yield numbers, numbers
    for start, size in zip(starts[~within], sizes[~within]):
        numbers = np.arange(start, start + size)
        on_left = part[numbers] == i[start]
        yield numbers[None, on_left], numbers[None, ~on_left]


def link_vectors(vectors: DataFrame, threshold: float = 0.93) -> DataFrame:
    """Links ``embedding`` rows of the same ``label`` whose cosine is at least ``threshold``.

    Returns ``vec_id``; ``n_links``, the number of other vectors linked to it;
    ``component_id``, the smallest ``vec_id`` that links lead to; and ``kept``,
    whether that is the row's own.

    Equal vectors are treated as one with a count.  Random rotations deal the
    rest into buckets in several tables, and vectors are compared within each
    bucket.  Signs of rotated coordinates and a stored correction factor give
    an estimate of each cosine with its error bound; only pairs that may reach
    the threshold are computed exactly, in double precision.  A link is thus
    never wrong; one right at the threshold is missed with a probability of at
    most 0.001.  Large buckets are split into parts that are compared in
    separate tasks.

    A vector without a label, or that is null, empty, zero or holds null or
    non-finite numbers, is linked with nothing.  Repeated rows are linked with
    each other, null ids are kept, and other columns are ignored.
    """
    norm = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding", F.col("label").cast("string").alias("label"))
    usable = F.col("label").isNotNull() & (norm > 0) & (norm < float("inf"))
    keyed = rows.select("vec_id", "embedding", F.when(usable, F.xxhash64("label", "embedding")).alias("id"), "label")
    distinct = stored(
        keyed.where("id is not null")
        .groupBy("id")
        .agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    size, count = distinct.agg(F.max(F.size("embedding")), F.count("*")).first()
    tables, rotations = table_sizes(size or 1, count, threshold)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for length in np.unique(sizes):
                part = batch.take(pa.array(np.flatnonzero(sizes == length)))
                flat = part.column("embedding").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                flat = flat.reshape(-1, length)
                unit = (flat / np.linalg.norm(flat, axis=1, keepdims=True)).astype(np.float32)
                keys = np.zeros((len(unit), tables), np.int64)
                for table in range(tables):
                    for i in range(rotations):
                        keys[:, table] = keys[:, table] * (2 * length) + nearest_axis(unit, table * rotations + i)
                code, factor = codes(unit)
                added = [
                    pa.array(list(keys), pa.list_(pa.int64())), pa.array([row.tobytes() for row in code], pa.binary()), pa.array(factor)
                ]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "keys", "code", "factor"])

    def compare_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in whole_buckets(batches):
            lengths = pc.list_value_length(buckets.column("embedding")).to_numpy()
            for length in np.unique(lengths):
                part = buckets.take(np.flatnonzero(lengths == length)).combine_chunks()
                rows = {name: part.column(name).to_numpy() for name in ("id", "copies", "table", "factor")}
                rows["code"] = np.frombuffer(b"".join(part.column("code").to_pylist()), np.uint8).reshape(part.num_rows, -1)
                for name, column in (("vector", "embedding"), ("keys", "keys")):
                    rows[name] = pc.list_flatten(part.column(column)).to_numpy().reshape(part.num_rows, -1)
                for left, right in sides(part):
                    yield pa.RecordBatch.from_pydict(compare(rows, left, right, threshold))

    coded = stored(
        distinct.mapInArrow(
            deal, "id long, label string, embedding array<float>, copies long, keys array<long>, code binary, factor float"
        ),
        "coded-vectors",
    )
    slots = coded.select("id", "label", F.size("embedding").alias("size"), F.posexplode("keys").alias("table", "key")).select(
        "id", "table", F.xxhash64("table", "label", "size", "key").alias("bucket")
    )
    shared = slots.groupBy("bucket").agg(F.count("*").alias("rows")).where("rows > 1")
    parts = F.ceil(F.col("rows") / BLOCK_ROWS).cast("int")
    pairs = (
        slots.join(shared, "bucket")
        .withColumn("part", F.pmod(F.xxhash64("id", F.lit(SEED)), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .select("id", "bucket", "table", "part", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    )
    links = stored(
        pairs.join(coded.select("id", "embedding", "copies", "keys", "code", "factor"), "id")
        .repartition("bucket", "i", "j")
        .sortWithinPartitions("bucket", "i", "j")
        .mapInArrow(compare_buckets, "id long, links long, near long"),
        "vector-links",
    )
    groups = connected_components(links.select("id", "near")).toDF("id", "component")
    totals = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = distinct.select("id", "copies").join(totals, "id", "left").join(groups, "id", "left")
    placed = stored(
        keyed.select("vec_id", "id")
        .join(found, "id", "left")
        .select(
            "vec_id",
            F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
            F.coalesce("component", "id").alias("component"),
        ),
        "placed-vectors",
    )
    smallest = placed.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    component_id = F.when(F.col("component").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (
        placed.join(smallest, "component", "left")
        .select("vec_id", "n_links", component_id.alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
