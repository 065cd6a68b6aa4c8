"""Reference SQL (DuckDB dialect) for the profiling and audit queries.

Each constant reads the raw registry as a view named ``store_rows``.
"""

from __future__ import annotations

from sitelens.operators.scoring_sql import CLEAN_STORES_SQL, PARSED_STORES_SQL, RAW_COLUMNS, _TOKENS
from sitelens.schema import REGION_SLUGS

_STRING_COLUMNS = [c for c in RAW_COLUMNS if c != "ingest_seq"]


def _missing_counts(by: str) -> str:
    parts = []
    for i, c in enumerate(RAW_COLUMNS):
        cond = f"{c} IS NULL" if c == "ingest_seq" else f"({c} IS NULL OR {c} IN ({_TOKENS}))"
        select_by = f"{by}, " if by else ""
        group = f"GROUP BY {by}" if by else ""
        parts.append(
            f"SELECT {select_by}'{c}' AS column_name, {i} AS pos, "
            f"CAST(COUNT(*) FILTER (WHERE {cond}) AS BIGINT) AS missing, CAST(COUNT(*) AS BIGINT) AS rows "
            f"FROM store_rows {group}"
        )
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = f"""
SELECT column_name, missing, rows, 100.0 * missing / rows AS missing_pct
FROM ({_missing_counts('')}) t ORDER BY pos
"""

NULL_PROFILE_BY_FILE_SQL = f"""
SELECT source_file, column_name, missing, rows, 100.0 * missing / rows AS missing_pct
FROM ({_missing_counts('source_file')}) t ORDER BY source_file, pos
"""

DISTINCT_VALUES_SQL = "SELECT DISTINCT major_category FROM store_rows ORDER BY major_category NULLS FIRST"

VALUE_COUNTS_SQL = f"""
SELECT zone, CAST(COUNT(*) AS BIGINT) AS stores FROM ({CLEAN_STORES_SQL}) c
WHERE zone IS NOT NULL GROUP BY zone ORDER BY stores DESC, zone
"""

DEDUP_BY_STORE_ID_SQL = """
SELECT store_id, store_name, source_file, ingest_seq FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY ingest_seq) AS rn FROM store_rows
) t WHERE rn = 1
"""

DUPLICATE_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(DISTINCT store_id) + MAX(CASE WHEN store_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS kept,
       CAST(COUNT(*) - COUNT(DISTINCT store_id) - MAX(CASE WHEN store_id IS NULL THEN 1 ELSE 0 END) AS BIGINT)
           AS removed
FROM store_rows
"""

INVALID_COORDINATES_SQL = f"""
SELECT ingest_seq, store_id, lon AS longitude, lat AS latitude FROM ({PARSED_STORES_SQL}) p
WHERE (lon IS NOT NULL AND NOT lon BETWEEN -180 AND 180) OR (lat IS NOT NULL AND NOT lat BETWEEN -90 AND 90)
"""

MISSING_COORDINATES_SQL = f"""
SELECT CAST(COUNT(*) FILTER (WHERE lon IS NULL) AS BIGINT) AS missing_longitude,
       CAST(COUNT(*) FILTER (WHERE lat IS NULL) AS BIGINT) AS missing_latitude,
       CAST(COUNT(*) FILTER (WHERE lon IS NULL OR lat IS NULL) AS BIGINT) AS missing_any,
       CAST(COUNT(*) FILTER (WHERE (lon IS NOT NULL AND NOT lon BETWEEN -180 AND 180)
                             OR (lat IS NOT NULL AND NOT lat BETWEEN -90 AND 90)) AS BIGINT) AS out_of_range
FROM ({PARSED_STORES_SQL}) p
"""

TOP_INDUSTRIES_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY stores DESC, industry_name) AS INTEGER) AS rank, industry_name, stores
FROM (SELECT industry_name, CAST(COUNT(*) AS BIGINT) AS stores FROM ({CLEAN_STORES_SQL}) c GROUP BY industry_name) t
ORDER BY rank LIMIT 10
"""

PREVIEW_ROWS_SQL = """
SELECT * FROM (
    SELECT 'head' AS "end", CAST(ROW_NUMBER() OVER (ORDER BY ingest_seq) AS INTEGER) AS pos,
           ingest_seq, store_id, store_name, source_file
    FROM store_rows
    UNION ALL
    SELECT 'tail' AS "end", CAST(ROW_NUMBER() OVER (ORDER BY ingest_seq DESC) AS INTEGER) AS pos,
           ingest_seq, store_id, store_name, source_file
    FROM store_rows
) t WHERE pos <= 5 ORDER BY "end", pos
"""


def _whole_or_zero(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    v = f"TRY_CAST({t} AS DOUBLE)"
    return (
        f"COALESCE(CASE WHEN {c} IS NOT NULL AND {c} NOT IN ({_TOKENS}) "
        f"AND regexp_matches({t}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
        f"AND isfinite({v}) THEN CAST(trunc({v}) AS BIGINT) END, 0) AS {c}"
    )


FILL_ZERO_CODES_SQL = f"""
SELECT ingest_seq, {_whole_or_zero('lot_main_no')}, {_whole_or_zero('road_code')},
       {_whole_or_zero('building_main_no')}, {_whole_or_zero('old_postal_code')}
FROM store_rows
"""

_SLUG_CASE = "CASE token " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in REGION_SLUGS.items()) + " ELSE token END"
_KNOWN = ", ".join(f"'{k}'" for k in REGION_SLUGS)

FILE_REGION_SLUGS_SQL = f"""
SELECT source_file, token, {_SLUG_CASE} AS slug, token IS NOT NULL AS valid,
       COALESCE(token IN ({_KNOWN}), false) AS known, rows
FROM (
    SELECT source_file,
           CASE WHEN len(string_split(source_file, '_')) >= 3 THEN string_split(source_file, '_')[3] END AS token,
           CAST(COUNT(*) AS BIGINT) AS rows
    FROM store_rows GROUP BY source_file
) t ORDER BY source_file
"""

FILE_ROW_COUNTS_SQL = """
SELECT source_file, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT store_id) AS BIGINT) AS distinct_ids,
       CAST(COUNT(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS null_ids,
       CAST(COUNT(*) - COUNT(DISTINCT ingest_seq) AS BIGINT) AS repeated_lines
FROM store_rows GROUP BY source_file ORDER BY source_file
"""

ZONE_COUNTS_BY_PROVINCE_SQL = f"""
SELECT province, zone, stores, CAST(stores AS DOUBLE) / SUM(stores) OVER (PARTITION BY province) AS share
FROM (SELECT province, zone, CAST(COUNT(*) AS BIGINT) AS stores FROM ({CLEAN_STORES_SQL}) c GROUP BY ALL) t
ORDER BY province NULLS FIRST, zone
"""

AMBIGUOUS_SUBCATEGORIES_SQL = f"""
SELECT subcategory, list_sort(list(DISTINCT middle_category)) AS middle_categories, CAST(COUNT(*) AS BIGINT) AS stores
FROM ({CLEAN_STORES_SQL}) c
WHERE subcategory IS NOT NULL AND middle_category IS NOT NULL
GROUP BY subcategory HAVING COUNT(DISTINCT middle_category) >= 2 ORDER BY subcategory
"""

NEIGHBORHOOD_NAME_COLLISIONS_SQL = f"""
SELECT province, neighborhood, list_sort(list(DISTINCT district)) AS districts, CAST(COUNT(*) AS BIGINT) AS stores
FROM ({CLEAN_STORES_SQL}) c
WHERE province IS NOT NULL AND district IS NOT NULL AND neighborhood IS NOT NULL
GROUP BY province, neighborhood HAVING COUNT(DISTINCT district) >= 2 ORDER BY province, neighborhood
"""

STORE_CENTROIDS_SQL = f"""
WITH c AS ({CLEAN_STORES_SQL})
SELECT province, NULL::VARCHAR AS neighborhood, AVG(latitude) AS lat, AVG(longitude) AS lng,
       CAST(COUNT(*) AS BIGINT) AS stores
FROM c WHERE province IS NOT NULL GROUP BY province
UNION ALL
SELECT province, neighborhood, AVG(latitude), AVG(longitude), CAST(COUNT(*) AS BIGINT)
FROM c WHERE province IS NOT NULL AND neighborhood IS NOT NULL GROUP BY province, neighborhood
ORDER BY province, neighborhood NULLS FIRST
"""

CLASSIFY_ZONE_SQL = f"""
SELECT ingest_seq, latitude, longitude,
       CASE WHEN latitude > 37.5 AND longitude > 126.9 THEN '중심상권' ELSE '기타' END AS zone
FROM ({CLEAN_STORES_SQL}) c
"""

LATEST_STORE_PER_ID_SQL = """
WITH tagged AS (
    SELECT *, regexp_replace(string_split(source_file, '_')[4], '\\.csv$', '') AS snapshot_month
    FROM store_rows
    WHERE store_id IS NOT NULL AND len(string_split(source_file, '_')) >= 4
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY snapshot_month DESC, ingest_seq DESC) AS rn
    FROM tagged WHERE snapshot_month <> ''
)
SELECT store_id, store_name, province, neighborhood, subcategory, longitude, latitude, snapshot_month,
       snapshot_month = (SELECT MAX(snapshot_month) FROM ranked) AS in_latest
FROM ranked WHERE rn = 1
"""

SNAPSHOT_CHANGES_SQL = """
WITH tagged AS (
    SELECT *, regexp_replace(string_split(source_file, '_')[4], '\\.csv$', '') AS snapshot_month
    FROM store_rows
    WHERE store_id IS NOT NULL AND len(string_split(source_file, '_')) >= 4
),
months AS (
    SELECT MAX(snapshot_month) AS new_month,
           (SELECT MAX(snapshot_month) FROM tagged
            WHERE snapshot_month < (SELECT MAX(snapshot_month) FROM tagged WHERE snapshot_month <> '')
              AND snapshot_month <> '') AS old_month
    FROM tagged WHERE snapshot_month <> ''
),
latest AS (
    SELECT * FROM (
        SELECT t.*, ROW_NUMBER() OVER (PARTITION BY store_id, snapshot_month ORDER BY ingest_seq DESC) AS rn
        FROM tagged t
    ) x WHERE rn = 1
),
o AS (SELECT l.* FROM latest l, months m WHERE l.snapshot_month = m.old_month),
n AS (SELECT l.* FROM latest l, months m WHERE l.snapshot_month = m.new_month),
paired AS (
    SELECT COALESCE(o.store_id, n.store_id) AS store_id, o.store_name AS os, n.store_name AS ns,
           o.province AS op, n.province AS np, o.neighborhood AS onb, n.neighborhood AS nnb,
           o.subcategory AS osub, n.subcategory AS nsub, o.longitude AS olon, n.longitude AS nlon,
           o.latitude AS olat, n.latitude AS nlat, o.store_id IS NOT NULL AS in_old, n.store_id IS NOT NULL AS in_new
    FROM o FULL OUTER JOIN n ON o.store_id = n.store_id
),
diffs AS (
    SELECT *, list_filter([
        CASE WHEN os IS DISTINCT FROM ns THEN 'store_name' END,
        CASE WHEN op IS DISTINCT FROM np THEN 'province' END,
        CASE WHEN onb IS DISTINCT FROM nnb THEN 'neighborhood' END,
        CASE WHEN osub IS DISTINCT FROM nsub THEN 'subcategory' END,
        CASE WHEN olon IS DISTINCT FROM nlon THEN 'longitude' END,
        CASE WHEN olat IS DISTINCT FROM nlat THEN 'latitude' END
    ], lambda x: x IS NOT NULL) AS d
    FROM paired
)
SELECT store_id,
       CASE WHEN NOT in_old THEN 'opened' WHEN NOT in_new THEN 'closed'
            WHEN len(d) > 0 THEN 'changed' ELSE 'unchanged' END AS status,
       CASE WHEN in_old AND in_new THEN d ELSE []::VARCHAR[] END AS changed_fields,
       os AS old_store_name, ns AS new_store_name, olon AS old_longitude, nlon AS new_longitude,
       olat AS old_latitude, nlat AS new_latitude, (SELECT old_month FROM months) AS old_month,
       (SELECT new_month FROM months) AS new_month
FROM diffs
"""

_SPARK_TYPE = (
    "CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'DOUBLE' THEN 'double' "
    "WHEN 'INTEGER' THEN 'int' ELSE lower(column_type) END"
)

TABLE_SHAPE_SQL = f"""
WITH raw_cols AS (
    SELECT column_name, {_SPARK_TYPE} AS column_type, ROW_NUMBER() OVER () AS position
    FROM (DESCRIBE SELECT * FROM store_rows)
),
clean_cols AS (
    SELECT column_name, {_SPARK_TYPE} AS column_type, ROW_NUMBER() OVER () AS position
    FROM (DESCRIBE {CLEAN_STORES_SQL})
)
SELECT 'clean' AS stage, CAST(position AS INTEGER) AS position, column_name, column_type,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM ({CLEAN_STORES_SQL}) c) AS rows
FROM clean_cols
UNION ALL
SELECT 'raw', CAST(position AS INTEGER), column_name, column_type, (SELECT CAST(COUNT(*) AS BIGINT) FROM store_rows)
FROM raw_cols
ORDER BY stage, position
"""
