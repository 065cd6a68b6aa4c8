"""Relisted shops against a comparison of all pairs; all stores are made up for the test."""

from __future__ import annotations

import random
import unicodedata

import numpy as np

from sitelens.operators.matches import old_and_new_stores, relisted_stores
from sitelens.operators.snapshots import CURRENT_COLUMNS

STORES = "store_id string, store_name string, longitude double, latitude double"


def edits(one: str, other: str) -> int:
    """Characters to insert, delete or replace between two names."""
    row = list(range(len(other) + 1))
    for i, character in enumerate(one, 1):
        previous, row[0] = row[0], i
        for j, wanted in enumerate(other, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (character != wanted))
    return row[-1]


def metres(one, other) -> float:
    (east, north), (other_east, other_north) = np.radians(one), np.radians(other)
    half = np.sin((north - other_north) / 2) ** 2 + np.cos(north) * np.cos(other_north) * np.sin((east - other_east) / 2) ** 2
    return float(2 * 6_371_000 * np.arcsin(np.sqrt(half)))


def plain(name: str) -> str:
    return unicodedata.normalize("NFC", "".join(name.split()).lower())


def changed(source: random.Random, name: str) -> str:
    for _ in range(source.randrange(4)):
        at = source.randrange(len(name) + 1)
        name = name[:at] + source.choice(["", "a", "나", " "]) + name[at + source.randrange(2) :]
    return name


def test_matches_equal_a_comparison_of_all_pairs(spark):
    source = random.Random(8)
    names = ["".join(source.choices("abcd가나다", k=source.randrange(1, 24))) for _ in range(40)]
    names += ["Café Été", "a" * 30, "ab" * 60, "", " ", "은행", "😀😀😀😀😀"]

    def stores(prefix):
        found = []
        for i in range(450):
            longitude, latitude = source.choice([(127.0, 37.5), (180.0, -16.0), (20.0, 80.0)])
            east = longitude + source.gauss(0, 0.0003) / np.cos(np.radians(latitude))
            name = changed(source, source.choice(names))
            name = unicodedata.normalize("NFD", name.upper()) if i % 5 == 0 else name
            found.append((f"{prefix}{i}", name, float((east + 180) % 360 - 180), latitude + source.gauss(0, 0.0003)))
        return [*found, *[(f"{prefix}same{i}", "one name", 127.0, 37.5) for i in range(30)]]

    old, new = stores("o"), stores("n")
    incomplete = [("x", None, 127.0, 37.5), (None, "one name", 127.0, 37.5), ("y", "one name", None, 37.5)]
    tables = [spark.createDataFrame(rows + rows[:50] + incomplete, STORES) for rows in (old, new)]
    rows = relisted_stores(*tables).collect()
    found = {(row.old_id, row.new_id): row for row in rows}
    assert len(found) == len(rows)

    certain = 0
    for one in old:
        for other in new:
            apart = metres(one[2:], other[2:])
            row = found.pop((one[0], other[0]), None)
            if apart > 50.5:
                assert row is None
                continue
            one_name, other_name = plain(one[1]), plain(other[1])
            distance = edits(one_name, other_name)
            if distance * 5 > max(len(one_name), len(other_name)):
                assert row is None
            elif row is not None:
                assert row.name_distance == distance and abs(row.distance_m - apart) < 0.01
            else:
                assert apart > 49.5, (one, other)
            certain += row is not None
    assert not found and certain > 1200


def test_old_and_new_stores_follow_the_deliveries(spark):
    def row(store, month, name="a shop", longitude="127", number=1):
        return {"store_id": store, "snapshot_month": month, "store_name": name, "longitude": longitude, "latitude": "37", "ingest_seq": number}

    rows = [
        row("closed", "202303"), row("stays", "202303"), row("stays", "202306"), row("opened", "202306"), row("opened", "202306", "renamed", number=2),
        row("returned", "202212"), row("returned", "202306"), row("nameless", "202303", "NaN"), row("lost", "202303", longitude="0"),
        row("lost", "202306", longitude="nowhere", number=2),
    ]
    schema = ", ".join(f"{name} {'long' if name == 'ingest_seq' else 'string'}" for name in CURRENT_COLUMNS)
    old, new = old_and_new_stores(spark.createDataFrame([tuple(r.get(name) for name in CURRENT_COLUMNS) for r in rows], schema))
    assert [tuple(r) for r in old.collect()] == [("closed", "a shop", 127.0, 37.0)]
    assert [tuple(r) for r in new.collect()] == [("opened", "renamed", 127.0, 37.0)]
    assert relisted_stores(old, new.limit(0)).count() == 0
