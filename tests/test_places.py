"""Distances between stores against a comparison of all pairs, and laws of the market tables; all stores are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sitelens.operators import markets, spatial

STORES = "store_id string, subcategory string, longitude double, latitude double"


def distances(stores) -> np.ndarray:
    """Great-circle metres between all stores, by the haversine formula."""
    longitude, latitude = (np.radians([store[i] for store in stores])[:, None] for i in (2, 3))
    half = np.sin((latitude - latitude.T) / 2) ** 2 + np.cos(latitude) * np.cos(latitude.T) * np.sin((longitude - longitude.T) / 2) ** 2
    return 2 * 6_371_000 * np.arcsin(np.minimum(np.sqrt(half), 1))


@pytest.fixture(scope="module")
def stores():
    """Clusters at the equator, far north, across the date line and at a pole, and 300 stores on one spot."""
    source = random.Random(4)
    found = []
    for longitude, latitude, spread in ((127.0, 37.5, 0.02), (25.0, 78.0, 0.05), (180.0, -16.0, 0.01), (0.0, 90.0, 0.01), (10.0, 0.0, 0.02)):
        for _ in range(160):
            east = (longitude + source.gauss(0, spread) / max(0.01, np.cos(np.radians(latitude))) + 180) % 360 - 180
            found.append((source.choice(["cafe", "bakery", "bar", None]), float(east), min(90.0, latitude + source.gauss(0, spread) / 2)))
    found += [("cafe", 127.0, 37.5)] * 300
    return [(f"s{i}", *store) for i, store in enumerate(found)]


@pytest.fixture(scope="module")
def store_table(spark, stores):
    return spark.createDataFrame(stores, STORES)


def test_competitors_equal_a_comparison_of_all_pairs(stores, store_table):
    apart = distances(stores)
    np.fill_diagonal(apart, np.inf)
    kinds = np.array([store[1] or f"none {i}" for i, store in enumerate(stores)])
    same = kinds[:, None] == kinds
    found = {row.store_id: row for row in spatial.nearby_competition(store_table).collect()}
    assert len(found) == len(stores)
    for i, store in enumerate(stores):
        row = found[store[0]]
        assert (apart[i] <= 495).sum() <= row.stores_nearby <= (apart[i] <= 505).sum()
        assert (same[i] & (apart[i] <= 495)).sum() <= row.competitors <= (same[i] & (apart[i] <= 505)).sum()
        nearest = apart[i][same[i]].min(initial=np.inf)
        if row.nearest_m is None:
            assert nearest > 495
        else:
            assert abs(row.nearest_m - nearest) <= 5


def test_trade_areas_follow_their_definition(stores, store_table):
    apart = distances(stores)
    rows = {row.store_id: row for row in spatial.trade_areas(store_table).collect()}
    found = [rows[store[0]] for store in stores]
    core = np.array([row.core for row in found])
    area = np.array([row.trade_area or "" for row in found])
    near, far = apart <= 495, apart <= 505
    assert (core >= (near.sum(axis=1) >= 10)).all() and (core <= (far.sum(axis=1) >= 10)).all()
    assert len(set(area[core])) > 3
    chained = near & core & core[:, None]
    for i in np.flatnonzero(core):
        assert area[i] and (area[chained[i]] == area[i]).all()
    for name in set(area[core]):
        # All core stores of an area can be reached from any one of them.
        members = np.flatnonzero(core & (area == name))
        reached = np.zeros(len(stores), bool)
        reached[members[0]] = True
        for _ in members:
            reached |= (far & core)[reached].any(axis=0)
        assert reached[members].all()
    for i in np.flatnonzero(~core):
        joined = core & (area == area[i])
        assert (far[i] & joined).any() if area[i] else not (near[i] & core).any()


def test_complementary_businesses_equal_a_comparison_of_all_pairs(stores, store_table):
    apart = distances(stores)
    kinds = np.array([store[1] or "" for store in stores])
    pairs = {(row.subcategory, row.neighbor): row for row in spatial.complementary_businesses(store_table).collect()}
    weighted = {}
    for one in ("cafe", "bakery", "bar"):
        for other in {"cafe", "bakery", "bar"} - {one}:
            low, high = (((apart <= limit) & (kinds == other)).any(axis=1)[kinds == one].sum() for limit in (99, 101))
            row = pairs[one, other]
            assert low <= row.with_neighbor <= high
            assert (row.stores, row.share) == ((kinds == one).sum(), row.with_neighbor / row.stores)
            weighted[other] = weighted.get(other, 0) + row.lift * row.stores
    for other, total in weighted.items():
        assert total / ((kinds != other) & (kinds != "")).sum() == pytest.approx(1)


def test_densely_packed_stores_are_looked_up_by_row_and_not_in_pairs(monkeypatch):
    asked = []
    monkeypatch.setattr(np, "searchsorted", lambda a, v, *side, search=np.searchsorted: asked.append(np.size(v)) or search(a, v, *side))
    for size in (40, 80):
        row, column = np.divmod(np.arange(size * size), size)
        square = (row + 30_000) * spatial.ROW_FACTOR + column + 70_000
        rows = {"square": square, "stores": np.ones(len(square), np.int64), "home": np.ones(len(square), bool)}
        found = spatial.count_all(500.0)(pa.table(rows))
        assert (found["nearby"].to_numpy() == len(square)).all()
    assert sum(asked) == 5 * 40 * 40 * 2 * (2 * spatial.SQUARES_PER_RADIUS + 1)


def dense_cube(radius_m, size, kinds):
    """Squares of one cube, a few apart, each with one store."""
    source = np.random.default_rng(3)
    row, column = np.divmod(np.arange(size * size), size)
    side = radius_m / spatial.SQUARES_PER_RADIUS / spatial.EARTH_RADIUS_M * 180 / np.pi
    square = (row * 8 + int(127 / side)) * spatial.ROW_FACTOR + column * 8 + int(300 / side)
    kind = pa.array([f"k{i}" for i in np.minimum(source.zipf(1.5, len(square)), kinds)])
    return pa.table({"square": square, "kind": kind, "stores": np.ones(len(square), np.int64), "home": np.ones(len(square), bool)})


def test_kinds_near_dense_squares_are_found_without_comparing_all_pairs(monkeypatch):
    cube, compared = dense_cube(100.0, 60, 40), []
    blocks = spatial.near_blocks
    monkeypatch.setattr(spatial, "near_blocks", lambda a, b, r: compared.append(len(a) * len(b)) or blocks(a, b, r))
    found = {tuple(row.values()) for row in spatial.count_neighbor_kinds(100.0)(cube).to_pylist()}
    assert sum(compared) < cube.num_rows**2 / 4
    monkeypatch.setattr(spatial, "COMPARED_PAIRS", 0)
    assert found == {tuple(row.values()) for row in spatial.count_neighbor_kinds(100.0)(cube).to_pylist()}
    points, kind = spatial.square_points(cube["square"].to_numpy(), 100.0), np.array(cube["kind"].to_pylist())
    near = np.concatenate([distance < np.inf for _, distance in blocks(points, points, 100.0)])
    expected = {
        (one, other, int(count))
        for other in set(kind) for one in set(kind) - {other}
        if (count := near[:, kind == other].any(axis=1)[kind == one].sum())
    }
    assert found == expected


def test_squares_are_found_alike_by_table_and_by_search(monkeypatch):
    cube, found = dense_cube(500.0, 60, 5), []
    for least, searched in ((0, False), (1 << 24, True)):
        monkeypatch.setattr(spatial, "TABLE_SQUARES", least)
        square = cube["square"].to_numpy()
        assert (spatial.SortedSquares(square, np.zeros(len(square), np.int64), 500.0).table is None) == searched
        found.append(spatial.count_nearby(500.0)(cube))
    assert found[0].equals(found[1])


def test_cubes_with_few_bytes_are_spread_over_tasks(store_table):
    squares = spatial.in_squares(store_table, 500.0).groupBy("square").agg(F.count("*").alias("stores"))
    assert sum(1 for part in spatial.by_cube(squares, 500.0).rdd.glom().collect() if part) > 3


def test_without_stores_there_are_no_rows(store_table):
    empty = store_table.limit(0)
    for job in (spatial.nearby_competition, spatial.trade_areas, spatial.complementary_businesses):
        assert job(empty).count() == 0


def test_gaps_add_up_and_do_not_depend_on_how_often_rows_repeat(spark):
    source = random.Random(2)
    rows = [
        (source.choice("PQ"), source.choice("abc"), "food", source.choice(["cafe", "bar", "deli", None])) for _ in range(60)
    ] + [("P", "a", "repair", "shoes"), (None, "a", "food", "cafe")]
    clean = spark.createDataFrame(rows, "province string, neighborhood string, middle_category string, subcategory string")
    gaps = markets.market_gaps(clean)
    sums = gaps.groupBy("middle_category", "subcategory").agg(F.sum("count"), F.sum("expected")).collect()
    assert len(sums) == 4 and all(count == pytest.approx(expected) for _, _, count, expected in sums)
    twice = markets.market_gaps(clean.union(clean))
    keys = ["province", "neighborhood", "middle_category", "subcategory", F.round("saturation", 9)]
    assert sorted(gaps.select(keys).collect()) == sorted(twice.select(keys).collect())


def test_density_keeps_places_of_either_side(spark):
    clean = spark.createDataFrame([("P", "d", "a")] * 3 + [("P", "e", "a"), ("P", None, "a")], "province string, district string, neighborhood string")
    areas = spark.createDataFrame(
        [("P", "d", "a", 1.5), ("P", "f", "a", 2.0), ("P", "g", "a", 0.0), ("P", "h", "a", float("nan"))],
        "province string, district string, neighborhood string, area_km2 double",
    )
    found = {row.district: (row.stores, row.stores_per_km2) for row in markets.neighborhood_density(clean, areas).collect()}
    assert found == {"d": (3, 2.0), "e": (1, None), "f": (0, 0.0), "g": (0, None), "h": (0, None)}
