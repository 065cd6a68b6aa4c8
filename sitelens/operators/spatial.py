"""Distance questions about current stores: competitors nearby, trade areas and complementary businesses.

Stores are first counted by small squares, whose side is so short that moving a store to the middle of its square
changes no distance by more than 1 % of the radius.  However many stores share a spot, it is one row from there on,
and a densely built area holds a bounded number of squares.

Squares within the radius of each other are found with a grid over the three-dimensional space around the globe:
every square goes to its own cube and to those that the radius around it touches.  Cubes have the same size at every
latitude and know no date line.  Within a cube, squares are sorted by row and longitude.  The near ones of any square
are then a range in each of a fixed number of rows, so the work grows with the squares and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.text import null_tokens_to_null
from sitelens.operators.cleaning import filter_valid_coordinates, parse_coordinates
from sitelens.operators.components import connected_components, dealt, written

EARTH_RADIUS_M = 6_371_000.0
WALKING_DISTANCE_M = 500.0
TRADE_AREA_STORES = 10
NEIGHBOR_DISTANCE_M = 100.0
# Distances are computed for this many squares at a time.
BLOCK_ROWS = 256
# Cubes are this long, or four times the radius if that is more.
CUBE_M = 3000.0
# Squares per side and radius: a diagonal is then just under 1 % of the radius.
SQUARES_PER_RADIUS = 143
# More than the squares along a circle of longitude.
ROW_FACTOR = 1 << 32
# Longitudes are compared to this fraction of a square.
STEPS = 1024
# At least so many sorted squares are found with a table, if it has no more cells than this; others by binary search.
TABLE_SQUARES = 10_000
TABLE_CELLS = 1 << 24
# Kinds with at least this many squares in a cube are looked up on their own.
COMMON_SQUARES = 200
# The nearest square is first sought in this many rows to either side.
CLOSE_ROWS = 12
# Kinds of neighbours are found by comparing all squares of a cube if there are no more than this.
COMPARED_SQUARES = 1000
# Up to this many pairs are compared one by one.
COMPARED_PAIRS = 5_000_000


def current_stores(latest: DataFrame) -> DataFrame:
    """Stores of the newest delivery with a valid point: ``store_id``, ``subcategory``, ``longitude``, ``latitude``."""
    listed = latest.where("in_latest").select("store_id", "subcategory", "longitude", "latitude")
    return listed.transform(parse_coordinates).transform(filter_valid_coordinates)


def square_number(radius_m: float) -> Column:
    """The number of the small square that holds a point."""
    side = radius_m / SQUARES_PER_RADIUS / EARTH_RADIUS_M * 180 / np.pi
    row = F.floor((F.col("latitude") + 90) / side)
    return row * ROW_FACTOR + F.floor((F.col("longitude") + 180) / side)


def square_points(squares: np.ndarray, radius_m: float) -> np.ndarray:
    """Metres from the centre of the globe to the middle of each square: x, y and z."""
    side = radius_m / SQUARES_PER_RADIUS / EARTH_RADIUS_M
    latitude = np.minimum((squares // ROW_FACTOR + 0.5) * side, np.pi) - np.pi / 2
    longitude = (squares % ROW_FACTOR + 0.5) * side - np.pi
    return EARTH_RADIUS_M * np.stack(
        [np.cos(latitude) * np.cos(longitude), np.cos(latitude) * np.sin(longitude), np.sin(latitude)], axis=1
    )


def chord_length(distance_m: float) -> float:
    """The straight line through the globe between points this far apart on its surface."""
    return 2 * EARTH_RADIUS_M * float(np.sin(distance_m / 2 / EARTH_RADIUS_M))


def by_cube(squares: DataFrame, radius_m: float, cube_m: float = CUBE_M) -> DataFrame:
    """Every row of ``squares`` once per cube that the radius around it touches; ``home`` marks its own cube."""
    side = radius_m / SQUARES_PER_RADIUS / EARTH_RADIUS_M
    row, column = F.floor(F.col("square") / ROW_FACTOR), F.col("square") % ROW_FACTOR
    latitude, longitude = F.least((row + 0.5) * side, F.lit(np.pi)) - np.pi / 2, (column + 0.5) * side - np.pi
    points = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    edge, names = max(cube_m, 4 * radius_m), ("x", "y", "z")
    placed = squares.withColumns({f"at_{name}": value * EARTH_RADIUS_M for name, value in zip(names, points)})
    for name in names:
        at = F.col(f"at_{name}")
        placed = placed.withColumn(name, F.explode(F.sequence(F.floor((at - radius_m) / edge), F.floor((at + radius_m) / edge))))
    home = [F.col(name) == F.floor(F.col(f"at_{name}") / edge) for name in names]
    return dealt(placed.withColumn("home", home[0] & home[1] & home[2]).drop(*(f"at_{name}" for name in names)), *names)


def near_blocks(points: np.ndarray, others: np.ndarray, radius_m: float):
    """For a few points at a time, their positions and their straight distances to ``others``; farther ones are infinite."""
    if not len(points) or not len(others):
        return
    middle = others.mean(axis=0)
    others, limit = others - middle, chord_length(radius_m)
    for start in range(0, len(points), BLOCK_ROWS):
        block = points[start : start + BLOCK_ROWS] - middle
        distance = np.sqrt(sum((block[:, i, None] - others[:, i]) ** 2 for i in range(3)))
        yield np.arange(start, start + len(block)), np.where(distance <= limit, distance, np.inf)


class SortedSquares:
    """Squares of one cube by kind, row and longitude, to look up those of the same kind within the radius."""

    def __init__(self, square: np.ndarray, kind: np.ndarray, radius_m: float):
        self.side = radius_m / SQUARES_PER_RADIUS / EARTH_RADIUS_M
        self.turn = round(2 * np.pi / self.side * STEPS)
        self.middle, self.first_row = square[0] % ROW_FACTOR * STEPS, square.min() // ROW_FACTOR
        self.radius, self.offsets = radius_m, np.arange(-SQUARES_PER_RADIUS, SQUARES_PER_RADIUS + 1)[:, None]
        self.rows = square.max() // ROW_FACTOR - self.first_row + 1 + 2 * SQUARES_PER_RADIUS
        row, at = self.row_and_longitude(square)
        position = np.arange(len(square))
        if at.max() - at.min() > self.turn // 2:
            # Around a pole, squares are listed again a full turn to either side.
            row, kind, position = (np.tile(values, 3) for values in (row, kind, position))
            at = np.concatenate([at - self.turn, at, at + self.turn])
        self.west, self.span = at.min(), at.max() - at.min() + 1
        keys = self.keys(kind, row, at)
        order = np.argsort(keys)
        self.sorted, self.position = keys[order], position[order]
        self.columns, self.table = (self.span - 1) // STEPS + 1, None
        cells = (int(kind.max()) + 1) * int(self.rows) * int(self.columns)
        if len(square) >= TABLE_SQUARES and cells <= TABLE_CELLS and not ((at - self.west) % STEPS).any():
            cell = (kind * self.rows + row + SQUARES_PER_RADIUS) * self.columns + (at - self.west) // STEPS
            self.table = np.zeros(cells + 1, np.int32)
            np.cumsum(np.bincount(cell, minlength=cells), out=self.table[1:])

    def row_and_longitude(self, square: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = (square % ROW_FACTOR * STEPS - self.middle + self.turn // 2) % self.turn
        return square // ROW_FACTOR - self.first_row, at

    def keys(self, kind: np.ndarray, row: np.ndarray, at: np.ndarray) -> np.ndarray:
        return (kind * self.rows + row + SQUARES_PER_RADIUS) * self.span + np.clip(at - self.west, 0, self.span - 1)

    def ranges(self, kind: np.ndarray, row: np.ndarray, at: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the squares of each row that are at most ``reach`` to the west or east begin and end in the sorted order."""
        if self.table is None:
            first = np.searchsorted(self.sorted, self.keys(kind, row, at - reach))
            return first, np.searchsorted(self.sorted, self.keys(kind, row, at + reach), "right")
        start, column = (kind * self.rows + row + SQUARES_PER_RADIUS) * self.columns, (at - self.west) // STEPS
        reach = reach // STEPS
        west, east = np.maximum(column - reach, 0), np.minimum(column + reach + 1, self.columns)
        return self.table[start + west], self.table[start + east]

    def around(self, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Terms of the haversine formula between each row and those around it: the part of latitude, and the factor of longitude."""
        latitude, other = (
            np.minimum((self.first_row + rows + 0.5) * self.side, np.pi) - np.pi / 2 for rows in (row, row + self.offsets)
        )
        return np.sin((other - latitude) / 2) ** 2, np.maximum(np.cos(other) * np.cos(latitude), 1e-30)

    def near(self, square: np.ndarray, kind: np.ndarray):
        """For a few squares at a time: their positions, and per row the range of near ones in the sorted order."""
        row, at = self.row_and_longitude(square)
        order = np.lexsort((at, row, kind))
        for block in (order[start : start + BLOCK_ROWS] for start in range(0, len(order), BLOCK_ROWS)):
            rows, place = np.unique(row[block], return_inverse=True)
            north, factor = self.around(rows)
            part = np.clip((np.sin(self.radius / 2 / EARTH_RADIUS_M) ** 2 - north) / factor, 0, 1)
            reach = np.minimum(2 * np.arcsin(np.sqrt(part)) / self.side * STEPS, (self.turn - 1) // 2).astype(np.int64)[:, place]
            yield block, *self.ranges(kind[block], row[block] + self.offsets, at[block], reach)

    def count(self, stores: np.ndarray, square: np.ndarray, kind: np.ndarray) -> np.ndarray:
        """How many ``stores``, given per sorted square, each of the asked squares has within the radius."""
        before, total = np.concatenate([[0], np.cumsum(stores[self.position])]), np.zeros(len(square), np.int64)
        for block, first, last in self.near(square, kind):
            total[block] = (before[last] - before[first]).sum(axis=0)
        return total

    def nearest(self, square: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Straight distance to the nearest other square of the same kind, and its position; infinite if there is none."""
        every_row = self.offsets
        self.offsets = every_row[abs(every_row[:, 0]) <= CLOSE_ROWS]
        distance, found = self.nearest_in_rows(square, kind)
        self.offsets = every_row
        # Squares in other rows are farther away than this.
        far = np.flatnonzero(distance >= chord_length(CLOSE_ROWS * self.side * EARTH_RADIUS_M))
        distance[far], found[far] = self.nearest_in_rows(square[far], kind[far])
        return distance, found

    def nearest_in_rows(self, square: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance, found = np.full(len(square), np.inf), np.zeros(len(square), np.int64)
        row, at = self.row_and_longitude(square)
        for block, first, last in self.near(square, kind):
            own = self.keys(kind[block], row[block] + self.offsets, at[block])
            east = self.ranges(kind[block], row[block] + self.offsets, at[block], np.int64(0))[0]
            west, best = east - 1, np.full(len(block), np.inf)
            north, factor = self.around(row[block])
            east = east + ((self.offsets == 0) & (self.sorted[np.minimum(east, len(self.sorted) - 1)] == own))
            for side, known in ((west, west >= first), (east, east < last)):
                side = np.clip(side, 0, len(self.sorted) - 1)
                gap = np.sin((self.sorted[side] - own) * (self.side / STEPS / 2)) ** 2
                half = np.where(known, north + factor * gap, np.inf)
                closest = half.argmin(axis=0), np.arange(len(block))
                nearer = half[closest] < best
                best = np.where(nearer, half[closest], best)
                found[block] = np.where(nearer, self.position[side[closest]], found[block])
            distance[block] = 2 * EARTH_RADIUS_M * np.sqrt(best)
        return distance, found


def by_frequency(kind: np.ndarray) -> list[np.ndarray]:
    """Positions of each common kind, and those of all rare ones together; negative kinds are left out."""
    order = np.argsort(kind, kind="stable")
    order = order[np.searchsorted(kind[order], 0) :]
    groups = np.split(order, np.flatnonzero(np.diff(kind[order])) + 1)
    rare = [group for group in groups if len(group) < COMMON_SQUARES]
    return [group for group in groups if len(group) >= COMMON_SQUARES] + ([np.concatenate(rare)] if rare else [])


def count_nearby(radius_m: float) -> Callable[[pa.Table], pa.Table]:
    """Counts for the home squares of one cube, per kind of store."""

    def count(rows: pa.Table) -> pa.Table:
        square, stores, home = (rows.column(name).to_numpy() for name in ("square", "stores", "home"))
        kind = rows.column("kind").combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy().astype(np.int64)
        places, place = np.unique(square, return_inverse=True)
        own, total = np.unique(place[home]), np.zeros(len(places), np.int64)
        anything = np.zeros(len(places), np.int64)
        if len(own):
            at_place = np.bincount(place, stores, len(places)).astype(np.int64)
            total[own] = SortedSquares(places, anything, radius_m).count(at_place, places[own], anything[own])
        same, nearest = np.zeros(len(square), np.int64), np.full(len(square), np.inf)
        for members in by_frequency(kind):
            asked = members[home[members]]
            if not len(asked):
                continue
            number = np.zeros(len(kind), np.int64)
            number[members] = np.unique(kind[members], return_inverse=True)[1]
            kinds = SortedSquares(square[members], number[members], radius_m)
            same[asked] = kinds.count(stores[members], square[asked], number[asked]) - 1
            nearest[asked[stores[asked] > 1]] = 0
            apart = asked[(stores[asked] == 1) & (same[asked] > 0)]
            nearest[apart] = kinds.nearest(square[apart], number[apart])[0]
        arc = 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(nearest[home], EARTH_RADIUS_M) / 2 / EARTH_RADIUS_M)
        return pa.table({
            "square": square[home],
            "kind": rows.column("kind").filter(pa.array(home)),
            "competitors": same[home],
            "stores_nearby": total[place[home]] - 1,
            "nearest_m": pa.array(arc, mask=np.isinf(nearest[home])),
        })

    return count


def in_squares(stores: DataFrame, radius_m: float) -> DataFrame:
    """Stores with their small ``square`` and their ``kind``, null where the subcategory is missing."""
    return stores.withColumn("square", square_number(radius_m)).withColumn("kind", null_tokens_to_null("subcategory"))


def nearby_competition(stores: DataFrame, radius_m: float = WALKING_DISTANCE_M) -> DataFrame:
    """For every store its ``competitors`` and all ``stores_nearby`` within the radius, and the nearest competitor.

    ``stores`` is as :func:`current_stores` returns it.  A competitor is another store of the same subcategory; a store
    without one has none.  ``nearest_m`` is null if there is none within the radius.  Distances run along the
    globe and are right to within 1 % of the radius.
    """
    placed = in_squares(stores, radius_m)
    squares = placed.groupBy("square", "kind").agg(F.count("*").alias("stores"))
    counts = by_cube(squares, radius_m).groupBy("x", "y", "z").applyInArrow(
        count_nearby(radius_m), "square long, kind string, competitors long, stores_nearby long, nearest_m double"
    )
    counts = counts.withColumnsRenamed({"square": "counted_square", "kind": "counted_kind"})
    same = (F.col("square") == F.col("counted_square")) & F.col("kind").eqNullSafe(F.col("counted_kind"))
    return placed.join(counts, same).select("store_id", "subcategory", "competitors", "stores_nearby", "nearest_m")


def count_all(radius_m: float) -> Callable[[pa.Table], pa.Table]:
    """All stores within the radius of the home squares of one cube."""

    def count(rows: pa.Table) -> pa.Table:
        square, stores, home = (rows.column(name).to_numpy() for name in ("square", "stores", "home"))
        own, kind = square[home], np.zeros(len(square), np.int64)
        total = SortedSquares(square, kind, radius_m).count(stores, own, kind[home]) if len(own) else kind[home]
        return pa.table({"square": own, "nearby": total})

    return count


def cell_numbers(squares: np.ndarray, radius_m: float) -> np.ndarray:
    """The number of the cell that holds each square; cells are so small that all squares in one are near each other."""
    edge = chord_length(radius_m) / np.sqrt(3)
    x, y, z = np.floor((square_points(squares, radius_m) + EARTH_RADIUS_M) / edge).astype(np.int64).T
    return (x << 42) + (y << 21) + z


def small_cells(points: np.ndarray, edge: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The cell of each point, the middle of every cell's points, and how far they lie from it at most."""
    x, y, z = np.floor((points - points.min(axis=0)) / edge).astype(np.int64).T
    cell = np.unique((x << 42) + (y << 21) + z, return_inverse=True)[1]
    middle = np.stack([np.bincount(cell, points[:, i]) for i in range(3)], axis=1) / np.bincount(cell)[:, None]
    spread = np.zeros(len(middle))
    np.maximum.at(spread, cell, np.sqrt(((points - middle[cell]) ** 2).sum(axis=1)))
    return cell, middle, spread


def local_areas(radius_m: float) -> Callable[[pa.Table], pa.Table]:
    """Links every cell with dense squares to the first one that a chain of near dense squares leads to.

    Rows with a ``square`` give the cell of a dense home square, or the cell nearest to another one, if any is near.
    """

    def link(rows: pa.Table) -> pa.Table:
        square, core, home = (rows.column(name).to_numpy() for name in ("square", "core", "home"))
        if not core.any():
            own, nothing = square[home], pa.nulls(int(home.sum()), pa.int64())
            return pa.table({"square": own, "core": core[home], "cell": nothing, "linked": nothing})
        sorted_squares = SortedSquares(square, np.where(core, 0, 1), radius_m)
        cells, dense_cell = np.unique(cell_numbers(square[core], radius_m), return_inverse=True)
        cell = np.full(len(square), -1)
        cell[core] = dense_cell
        in_order = cell[sorted_squares.position]
        linked = np.eye(len(cells), dtype=bool)
        # Squares in a range are near the same one, so each is linked with the next.
        changes = np.zeros(len(in_order) + 1, np.int64)
        asked = np.flatnonzero(core & home)
        for block, first, last in sorted_squares.near(square[asked], np.zeros(len(asked), np.int64)):
            some = last > first
            own = np.broadcast_to(cell[asked[block]], some.shape)[some]
            first, last = first[some], last[some]
            linked[own, in_order[first]] = True
            low, length = first.min(), last.max() - first.min()
            changes[low : low + length] += np.bincount(first - low, minlength=length) - np.bincount(last - 1 - low, minlength=length)
        joined = np.flatnonzero(np.cumsum(changes)[: len(in_order) - 1] > 0)
        linked[in_order[joined], in_order[joined + 1]] = True
        linked |= linked.T
        root, before = np.arange(len(cells)), None
        while before is None or not np.array_equal(root, before):
            before, root = root, np.where(linked, root, len(cells)).min(axis=1)
        guests = np.flatnonzero(~core & home)
        distance, closest = sorted_squares.nearest(square[guests], np.zeros(len(guests), np.int64))
        cell[guests] = np.where(np.isfinite(distance), cell[closest], -1)
        of_square, of_cell = cell[home], np.arange(len(cells))
        is_square = np.arange(len(of_square) + len(cells)) < len(of_square)
        return pa.table({
            "square": pa.array(np.concatenate([square[home], cells]), mask=~is_square),
            "core": pa.array(np.concatenate([core[home], of_cell >= 0]), mask=~is_square),
            "cell": pa.array(cells[np.concatenate([of_square, of_cell])], mask=np.concatenate([of_square, of_cell]) < 0),
            "linked": pa.array(cells[np.concatenate([of_square, root])], mask=is_square),
        })

    return link


def trade_areas(stores: DataFrame, radius_m: float = WALKING_DISTANCE_M, least_stores: int = TRADE_AREA_STORES) -> DataFrame:
    """Clusters of densely packed stores: ``core`` and ``trade_area`` for every store, with its coordinates.

    A store is core if at least ``least_stores`` stores, itself included, lie within the radius.  Core stores within
    the radius of each other, or linked by a chain of such pairs, share a trade area.  Another store within the radius
    of a core store joins its area, and the rest have none.  A pair between 99 % and 101 % of the radius apart may
    count either way.  Areas are named after one of their squares, so names differ between runs on different stores.
    """
    placed = stores.withColumn("square", square_number(radius_m))
    squares = placed.groupBy("square").agg(F.count("*").alias("stores"))
    counts = by_cube(squares, radius_m).groupBy("x", "y", "z").applyInArrow(count_all(radius_m), "square long, nearby long")
    dense = written(counts.select("square", (F.col("nearby") >= least_stores).alias("core")), "dense-squares")
    found = written(
        by_cube(dense, radius_m).groupBy("x", "y", "z").applyInArrow(
            local_areas(radius_m), "square long, core boolean, cell long, linked long"
        ),
        "area-links",
    )
    areas = connected_components(found.where("square is null").select("cell", "linked")).withColumnRenamed("node", "cell")
    cells = found.where("core").groupBy("cell").agg(F.min("square").alias("first")).join(areas, "cell", "left").select(
        "cell", "first", F.coalesce("component", "cell").alias("area")
    )
    names = cells.groupBy("area").agg(F.min("first").cast("string").alias("trade_area"))
    named = found.where("square is not null").join(cells.join(names, "area").select("cell", "trade_area"), "cell", "left")
    return placed.join(named, "square").select("store_id", "longitude", "latitude", "core", "trade_area")


def count_neighbor_kinds(radius_m: float) -> Callable[[pa.Table], pa.Table]:
    """For one cube, how many home stores of each kind have a store of each other kind within the radius.

    Small cells are compared first.  Where all of a cell is near a whole cell that holds some kind, so are its stores.
    Only kinds that may or may not be near a cell's stores are then looked for from each of its squares.
    """

    def count(rows: pa.Table) -> pa.Table:
        square, stores, home = (rows.column(name).to_numpy() for name in ("square", "stores", "home"))
        kinds = rows.column("kind").combine_chunks().dictionary_encode()
        kind, size = kinds.indices.to_numpy().astype(np.int64), len(kinds.dictionary)
        points = square_points(square, radius_m)
        # In a cube with few squares, each is its own cell.
        cell, middle, spread = small_cells(points, radius_m / (4 if len(square) > COMPARED_SQUARES else 100_000))
        held = np.zeros((len(middle), size), np.float32)
        held[cell, kind] = 1
        at_home = np.bincount(cell[home] * size + kind[home], stores[home], len(middle) * size).reshape(-1, size)
        own = np.unique(cell[home])
        apart = np.sqrt(sum((middle[own, i, None] - middle[:, i]) ** 2 for i in range(3)))
        reach, slack = chord_length(radius_m), spread[own, None] + spread + 1e-6
        near, unsure = np.zeros((2, len(middle), size), bool)
        near[own] = (apart + slack <= reach).astype(np.float32) @ held > 0
        unsure[own] = ((apart - slack <= reach).astype(np.float32) @ held > 0) & ~near[own]
        found = at_home.T @ near
        own_rows = np.flatnonzero(home)
        for other in np.flatnonzero(unsure.any(axis=0)):
            asked, others = own_rows[unsure[cell[own_rows], other]], kind == other
            if len(asked) * np.count_nonzero(others) <= COMPARED_PAIRS:
                blocks = near_blocks(points[asked], points[others], radius_m)
                has = np.concatenate([(distance < np.inf).any(axis=1) for _, distance in blocks])
            else:
                sorted_squares = SortedSquares(square, np.where(others, 0, 1), radius_m)
                has = sorted_squares.count(np.ones(len(square), np.int64), square[asked], np.zeros(len(asked), np.int64)) > 0
            found[:, other] += np.bincount(kind[asked], stores[asked] * has, size)
        np.fill_diagonal(found, 0)
        one, other = np.nonzero(found)
        return pa.table({
            "subcategory": kinds.dictionary.take(pa.array(one)),
            "neighbor": kinds.dictionary.take(pa.array(other)),
            "with_neighbor": found[one, other].astype(np.int64),
        })

    return count


def complementary_businesses(stores: DataFrame, radius_m: float = NEIGHBOR_DISTANCE_M) -> DataFrame:
    """Which kinds of business have each other as neighbours more often than usual.

    One row per ordered pair of subcategories that occur within the radius of each other: ``stores`` of the first,
    those ``with_neighbor``, their ``share``, and ``lift``, the share over that of all stores of any kind but the
    neighbour's.  Stores without a subcategory are left out.
    """
    placed = in_squares(stores, radius_m).where("kind is not null")
    squares = placed.groupBy("square", "kind").agg(F.count("*").alias("stores"))
    pairs = by_cube(squares, radius_m, 4 * radius_m).groupBy("x", "y", "z").applyInArrow(
        count_neighbor_kinds(radius_m), "subcategory string, neighbor string, with_neighbor long"
    )
    pairs = written(pairs.groupBy("subcategory", "neighbor").agg(F.sum("with_neighbor").alias("with_neighbor")), "neighbor-kinds")
    sizes = placed.groupBy(F.col("kind").alias("subcategory")).agg(F.count("*").alias("stores"))
    everywhere = sizes.agg(F.sum("stores").alias("all_stores"))
    usual = (
        pairs.groupBy("neighbor").agg(F.sum("with_neighbor").alias("with_any"))
        .join(sizes.withColumnsRenamed({"subcategory": "neighbor", "stores": "own_stores"}), "neighbor")
        .crossJoin(F.broadcast(everywhere))
        .select("neighbor", (F.col("with_any") / (F.col("all_stores") - F.col("own_stores"))).alias("usual_share"))
    )
    share = F.col("with_neighbor") / F.col("stores")
    return pairs.join(sizes, "subcategory").join(usual, "neighbor").select(
        "subcategory", "neighbor", "stores", "with_neighbor", share.alias("share"), (share / F.col("usual_share")).alias("lift")
    )
