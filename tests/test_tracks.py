"""Track pages, audio features and the similar-track search, checked against a brute-force version."""

from __future__ import annotations

import json

import numpy as np

from sitelens.operators import tracks
from sitelens.operators.track_index import measured_points, track_neighbors
from sitelens.operators.tracks import explode_track_pages
from sitelens.plans.tracks import audio_features, track_pages


def page(items):
    return json.dumps({"tracks": {"items": items, "limit": 50, "offset": 0, "total": len(items)}}, ensure_ascii=False)


def item(track_id, name, artists, url=True):
    out = {"id": track_id, "name": name, "artists": [{"name": a, "type": "artist"} for a in artists],
           "popularity": 5, "duration_ms": 1000, "explicit": False, "uri": f"music:track:{track_id}"}
    if url:
        out["external_urls"] = {"spotify": f"https://tracks.example.net/track/{track_id}"}
    return out


PAGES = "request_id long, query_year int, market string, page_offset long, page_json string"


def test_catalog_flattening(spark):
    # Made-up search pages: empty page, no artist, two artists, missing URL, repeated track, quotes.
    pages = spark.createDataFrame([
        (1, 2023, "KR", 0, page([item("a", 'say "hi" 🎵', ["x", "y"]), item("b", "b", [], url=False)])),
        (2, 2023, "KR", 50, page([item("a", 'say "hi" 🎵', ["x", "y"])])),
        (3, 2023, "KR", 100, page([])),
        (4, 2022, "KR", 0, page([item("c", "c", ["z"])])),
        (5, 2023, "KR", 150, '{"tracks": {"items": [{"id": "broken"'),
    ], PAGES)
    rows = sorted(map(tuple, tracks.track_catalog(pages, 2023).collect()))
    assert rows == [
        ("a", 'say "hi" 🎵', "x", "https://tracks.example.net/track/a"),
        ("a", 'say "hi" 🎵', "x", "https://tracks.example.net/track/a"),
        ("b", "b", None, None),
    ]
    exploded = {(r["request_id"], r["item_pos"]): r["artists"] for r in tracks.explode_track_pages(pages).collect()}
    assert exploded[(1, 0)] == ["x", "y"] and exploded[(1, 1)] == []
    assert [r["request_id"] for r in tracks.unreadable_pages(pages).collect()] == [5]


def test_similar_tracks_matches_brute_force(spark, sf001):
    pages = spark.read.parquet(f"{sf001}/track_pages.parquet")
    features = spark.read.parquet(f"{sf001}/audio_features.parquet")
    catalog = tracks.catalog_rows(pages)
    title = catalog.filter("track_name IS NOT NULL").orderBy("track_id").first()["track_name"]
    got = tracks.similar_tracks(catalog, features, title, 10).collect()

    names = catalog.toPandas().dropna(subset=["track_id"]).sort_values(["track_id", "track_name"])
    names = names.groupby("track_id", as_index=False).first()
    latest = tracks.latest_audio_features(features).toPandas()
    measures = list(tracks.SIMILARITY_FEATURES)
    table = names.merge(latest, on="track_id").dropna(subset=measures)
    x = table[measures].to_numpy(dtype=float)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    query = z[(table["track_name"] == title).to_numpy()].mean(axis=0)
    others = (table["track_name"] != title).to_numpy()
    dist = np.sqrt(((z[others] - query) ** 2).sum(axis=1))
    expected = table.loc[others, ["track_id"]].assign(distance=dist).sort_values(["distance", "track_id"]).head(10)

    assert [r["track_id"] for r in got] == list(expected["track_id"])
    assert np.allclose([r["distance"] for r in got], expected["distance"].to_numpy(), rtol=1e-9)
    assert [r["rank"] for r in got] == list(range(1, 11))


def test_most_similar_tracks_of_every_track(spark, sf001):
    points = measured_points(explode_track_pages(track_pages(spark, sf001)), audio_features(spark, sf001)).cache()
    rows = points.orderBy("track_id").collect()
    ids, at = [row.track_id for row in rows], np.array([row.point for row in rows])
    assert np.allclose(at.std(axis=0), 1)
    found = {}
    for row in track_neighbors(points).collect():
        found.setdefault(row.track_id, {})[row.rank] = (row.neighbor_id, row.distance)
    place = {track: i for i, track in enumerate(ids)}
    near = 0
    for i in range(0, len(ids), max(1, len(ids) // 1000)):
        apart = np.sqrt(((at - at[i]) ** 2).sum(axis=1))
        apart[i] = np.inf
        limit = np.sort(apart)[9]
        answers = found[ids[i]]
        assert sorted(answers) == list(range(1, 11)) and len({track for track, _ in answers.values()}) == 10
        assert all(abs(apart[place[track]] - distance) < 1e-9 for track, distance in answers.values())
        near += sum(distance <= limit + 1e-9 for _, distance in answers.values()) / 10
    assert near / len(range(0, len(ids), max(1, len(ids) // 1000))) >= 0.95


def test_tracks_at_one_point_are_neighbors(spark):
    points = spark.createDataFrame([(f"t{i:02}", [1.0, 2.0]) for i in range(30)] + [("far", [5.0, 5.0])], "track_id string, point array<double>")
    found = {}
    for row in track_neighbors(points).orderBy("track_id", "rank").collect():
        found.setdefault(row.track_id, []).append((row.neighbor_id, row.distance))
    assert found["t00"] == [(f"t{i:02}", 0.0) for i in range(1, 11)]
    assert found["t20"] == [(f"t{i:02}", 0.0) for i in range(10)]
    assert found["far"] == [(f"t{i:02}", 5.0) for i in range(10)]
    assert track_neighbors(points.limit(2)).count() == 2 and track_neighbors(points.limit(0)).count() == 0
