"""Reference SQL (DuckDB dialect) for the history of stores and the repair of their coordinates."""

from __future__ import annotations

from sitelens.operators.geo_sql import GAZETTEER_FROM_RESPONSES_SQL
from sitelens.operators.scoring_sql import PARSED_STORES_SQL, _tok

STORE_HISTORY_SQL = """
WITH tagged AS (
    SELECT *, regexp_replace(string_split(source_file, '_')[4], '\\.csv$', '') AS month
    FROM store_rows WHERE store_id IS NOT NULL AND len(string_split(source_file, '_')) >= 4
),
described AS (
    SELECT * FROM tagged WHERE month <> ''
    QUALIFY ROW_NUMBER() OVER (PARTITION BY store_id, month ORDER BY ingest_seq DESC) = 1
),
deliveries AS (SELECT month, ROW_NUMBER() OVER (ORDER BY month) AS delivery FROM (SELECT DISTINCT month FROM described)),
islands AS (
    SELECT *, delivery - ROW_NUMBER() OVER (
        PARTITION BY store_id, store_name, province, neighborhood, subcategory, longitude, latitude ORDER BY delivery
    ) AS island FROM described JOIN deliveries USING (month)
)
SELECT store_id, MIN(month) AS first_month, MAX(month) AS last_month,
       MAX(month) = (SELECT MAX(month) FROM deliveries) AS is_current,
       store_name, province, neighborhood, subcategory, longitude, latitude
FROM islands GROUP BY store_id, store_name, province, neighborhood, subcategory, longitude, latitude, island
"""


def _latest_point(key: str) -> str:
    return f"SELECT {key}, arg_max([lon, lat], ingest_seq) AS point FROM own WHERE {key} <> '' GROUP BY {key}"


REPAIR_COORDINATES_SQL = f"""
WITH placed AS (
    SELECT ingest_seq, store_id, lon, lat, {_tok('store_id')} AS store,
           trim(string_split({_tok('road_address')}, '(')[1]) AS address,
           {_tok('province')} || ' ' || {_tok('neighborhood')} AS place,
           COALESCE(lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90, false) AS has_point
    FROM ({PARSED_STORES_SQL})
    WHERE {_tok('store_name')} IS NOT NULL AND {_tok('industry_code')} IS NOT NULL AND {_tok('industry_name')} IS NOT NULL
),
own AS (SELECT * FROM placed WHERE has_point),
stores AS ({_latest_point('store')}),
addresses AS ({_latest_point('address')}),
neighborhoods AS (
    SELECT place, [lng, lat] AS point FROM ({GAZETTEER_FROM_RESPONSES_SQL})
    WHERE place_level = 'neighborhood' AND lng BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
),
found AS (
    SELECT ingest_seq, store_id,
           CASE WHEN has_point THEN [lon, lat] ELSE COALESCE(s.point, a.point, n.point) END AS point,
           CASE WHEN has_point THEN 'own' WHEN s.point IS NOT NULL THEN 'store' WHEN a.point IS NOT NULL THEN 'address'
                WHEN n.point IS NOT NULL THEN 'neighborhood' END AS source
    FROM placed LEFT JOIN stores s USING (store) LEFT JOIN addresses a USING (address) LEFT JOIN neighborhoods n USING (place)
)
SELECT ingest_seq, store_id, point[1] AS longitude, point[2] AS latitude, source FROM found
"""
