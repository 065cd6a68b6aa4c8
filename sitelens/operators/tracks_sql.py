"""Reference SQL (DuckDB dialect) for the track queries; views ``track_pages`` and ``audio_features``."""

from __future__ import annotations

_ITEMS = """
    SELECT p.request_id, p.query_year, p.page_offset, u.pos - 1 AS item_pos, u.item
    FROM (
        SELECT request_id, query_year, page_offset,
               CASE WHEN json_valid(page_json) THEN json_extract(page_json, '$.tracks.items') END AS items
        FROM track_pages
    ) p,
    LATERAL (SELECT unnest(CAST(p.items AS JSON[])) AS item, generate_subscripts(CAST(p.items AS JSON[]), 1) AS pos) u
"""

EXPLODE_TRACK_PAGES_SQL = f"""
SELECT request_id, query_year, page_offset, CAST(item_pos AS INTEGER) AS item_pos,
       json_extract_string(item, '$.id') AS track_id,
       json_extract_string(item, '$.name') AS track_name,
       COALESCE(CAST(json_extract_string(item, '$.artists[*].name') AS VARCHAR[]), []::VARCHAR[]) AS artists,
       CAST(json_extract(item, '$.popularity') AS INTEGER) AS popularity,
       CAST(json_extract(item, '$.duration_ms') AS BIGINT) AS duration_ms,
       CAST(json_extract(item, '$.explicit') AS BOOLEAN) AS explicit
FROM ({_ITEMS}) i
"""

TRACK_CATALOG_2023_SQL = f"""
SELECT json_extract_string(item, '$.id') AS track_id,
       json_extract_string(item, '$.name') AS track_name,
       json_extract_string(item, '$.artists[0].name') AS track_artist,
       json_extract_string(item, '$.external_urls.spotify') AS track_url
FROM ({_ITEMS}) i WHERE query_year = 2023
"""

TRACK_AUDIO_FEATURES_2023_SQL = f"""
WITH latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY track_id
                                     ORDER BY fetched_at DESC, acousticness ASC NULLS LAST) AS rn
        FROM audio_features
    ) t WHERE rn = 1
)
SELECT c.track_id, c.track_name, c.track_artist, c.track_url,
       f.acousticness, f.danceability, f.energy, f.instrumentalness, f.key, f.liveness, f.loudness, f.mode,
       f.speechiness, f.tempo, f.valence
FROM ({TRACK_CATALOG_2023_SQL}) c LEFT JOIN latest f ON f.track_id = c.track_id
"""

TRACK_CATALOG_ALL_YEARS_SQL = f"""
SELECT json_extract_string(item, '$.id') AS track_id,
       json_extract_string(item, '$.name') AS track_name,
       json_extract_string(item, '$.artists[0].name') AS track_artist,
       json_extract_string(item, '$.external_urls.spotify') AS track_url,
       query_year
FROM ({_ITEMS}) i
"""
