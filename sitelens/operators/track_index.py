"""The most similar tracks of every track, found through an index of cells."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.operators.components import dealt, written
from sitelens.operators.tracks import latest_audio_features

MEASURES = (
    "acousticness", "danceability", "energy", "instrumentalness", "liveness", "loudness", "speechiness", "tempo", "valence",
)
NEIGHBORS = 10
# Points per cell, on average, up to the most cells; more points then share a cell, whose searches are split.
CELL_POINTS = 256
MOST_CELLS = 4096
# Cells searched for each point: those whose centres are nearest.
SEARCHED_CELLS = 12
BLOCK_ROWS = 256


def measured_points(track_ids: DataFrame, features: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """``track_id`` and ``point``: the measures of each listed track, in units of their standard deviation.

    Tracks with a missing or non-finite measure are left out, as are measures that are the same for all.
    """
    values = latest_audio_features(features).select("track_id", *(F.col(name).cast("double").alias(name) for name in measures))
    finite = [F.col(name).isNotNull() & ~F.isnan(name) & (F.abs(name) < float("inf")) for name in measures]
    listed = track_ids.select("track_id").distinct()
    known = written(values.where(F.forall(F.array(*finite), lambda one: one)).join(listed, "track_id"), "measured-tracks")
    spread = known.agg(*(F.stddev_pop(name).alias(f"{name}_spread") for name in measures))
    scaled = F.array(*(F.when(F.col(f"{name}_spread") > 0, F.col(name) / F.col(f"{name}_spread")) for name in measures))
    return known.crossJoin(F.broadcast(spread)).select("track_id", F.array_compact(scaled).alias("point"))


def track_neighbors(points: DataFrame, neighbors: int = NEIGHBORS, searched_cells: int = SEARCHED_CELLS) -> DataFrame:
    """For every track its most similar others: ``track_id``, ``rank`` from 1, ``neighbor_id`` and ``distance``.

    ``points`` is as :func:`measured_points` returns it; distance is Euclidean, and ties are in the order of ids.
    Tracks at the same point are searched for once, and as few of them are found as any list can hold.

    A bounded number of points are the centres of cells.  Every point belongs to the cell of its nearest centre and is
    compared with the members of its ``searched_cells`` nearest ones, so a near point in a cell farther away can be
    missed.  With no more cells than that, the result is exact.
    """
    held = neighbors + 1
    order = Window.partitionBy("point").orderBy("track_id")
    spots = written(
        points.withColumn("place", F.row_number().over(order)).where(F.col("place") <= held)
        .groupBy("point").agg(F.sort_array(F.collect_list("track_id")).alias("ids")),
        "track-points",
    )
    count = spots.count()
    cells = min(MOST_CELLS, -(-count // CELL_POINTS))
    chosen = spots.select("point").orderBy(F.xxhash64("point"), "point").limit(cells).collect()
    centers = np.array([row.point for row in chosen], float)
    parts = -(-count // (8 * CELL_POINTS * max(cells, 1)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every point in its own cell, and as a question in all cells to be searched."""
        for batch in batches:
            for rows in (batch.slice(i, BLOCK_ROWS) for i in range(0, batch.num_rows, BLOCK_ROWS)):
                at = np.array(rows.column("point").to_pylist(), float).reshape(rows.num_rows, -1)
                distance = ((at[:, None] - centers) ** 2).sum(axis=2)
                near = np.argsort(distance, axis=1)[:, :searched_cells]
                part = np.arange(rows.num_rows) % parts
                row = np.concatenate([np.repeat(np.arange(rows.num_rows), near.shape[1]), np.repeat(np.arange(rows.num_rows), parts)])
                asked = np.arange(len(row)) < near.size
                yield pa.RecordBatch.from_pydict({
                    "cell": np.concatenate([near.ravel(), np.repeat(near[:, 0], parts)]),
                    "part": np.concatenate([np.repeat(part, near.shape[1]), np.tile(np.arange(parts), rows.num_rows)]),
                    "asked": asked,
                    "point": rows.column("point").take(pa.array(row)),
                    "ids": pa.array([None if q else ids for q, ids in zip(asked, rows.column("ids").take(pa.array(row)).to_pylist())], pa.list_(pa.string())),
                })

    def search(rows: pa.Table) -> pa.Table:
        asked = rows.column("asked").to_numpy()
        at = np.array(rows.column("point").to_pylist(), float).reshape(len(asked), -1)
        questions, members = np.flatnonzero(asked), np.flatnonzero(~asked)
        ids = rows.column("ids").filter(pa.array(~asked)).to_pylist()
        found = []
        for start in range(0, len(questions) if len(members) else 0, BLOCK_ROWS):
            block = at[questions[start : start + BLOCK_ROWS]]
            distance = np.sqrt(sum((block[:, i, None] - at[members, i]) ** 2 for i in range(at.shape[1])))
            # A point gives at least one id, and those at the last distance are all looked at, so ties end up in order.
            last = np.partition(distance, min(held, len(members)) - 1, axis=1)[:, min(held, len(members)) - 1]
            for one, limit in zip(distance, last):
                near = sorted((one[j], track) for j in np.flatnonzero(one <= limit) for track in ids[j])[:held]
                found.append([{"distance": float(far), "neighbor_id": track} for far, track in near])
        kept = questions[: len(found)]
        near_type = pa.list_(pa.struct([("distance", pa.float64()), ("neighbor_id", pa.string())]))
        return pa.table({"point": rows.column("point").take(pa.array(kept)), "near": pa.array(found, near_type)})

    near = "array<struct<distance: double, neighbor_id: string>>"
    placed = spots.mapInArrow(place, "cell long, part long, asked boolean, point array<double>, ids array<string>")
    answers = (
        dealt(placed, "cell", "part").groupBy("cell", "part").applyInArrow(search, f"point array<double>, near {near}")
        .groupBy("point").agg(F.slice(F.sort_array(F.flatten(F.collect_list("near"))), 1, held).alias("near"))
    )
    others = F.slice(F.filter("near", lambda one: one["neighbor_id"] != F.col("track_id")), 1, neighbors)
    return points.join(answers, "point").select("track_id", F.posexplode(others).alias("place", "found")).select(
        "track_id", (F.col("place") + 1).alias("rank"), "found.neighbor_id", "found.distance"
    )
