"""Reference SQL (DuckDB dialect) for what neighborhoods have, lack and hold per area."""

from __future__ import annotations

from sitelens.operators.scoring_sql import CLEAN_STORES_SQL

MARKET_GAPS_SQL = f"""
WITH stores AS (
    SELECT province, neighborhood, middle_category, subcategory FROM ({CLEAN_STORES_SQL})
    WHERE province IS NOT NULL AND neighborhood IS NOT NULL AND middle_category IS NOT NULL
),
places AS (
    SELECT province, neighborhood, middle_category, COUNT(*) AS middle_category_count
    FROM stores GROUP BY ALL
),
kinds AS (
    SELECT middle_category, subcategory, COUNT(*) AS in_country FROM stores
    WHERE subcategory IS NOT NULL GROUP BY ALL
),
categories AS (SELECT middle_category, COUNT(*) AS in_country FROM stores GROUP BY ALL),
counts AS (
    SELECT province, neighborhood, middle_category, subcategory, COUNT(*) AS count FROM stores GROUP BY ALL
),
usual AS (
    SELECT p.*, k.subcategory, p.middle_category_count * (k.in_country / c.in_country) AS expected
    FROM places p JOIN kinds k USING (middle_category) JOIN categories c USING (middle_category)
)
SELECT province, neighborhood, middle_category, subcategory, COALESCE(c.count, 0) AS count,
       middle_category_count, expected, COALESCE(c.count, 0) / expected AS saturation
FROM usual LEFT JOIN counts c USING (province, neighborhood, middle_category, subcategory)
"""

NEIGHBORHOOD_DENSITY_SQL = f"""
WITH stores AS (
    SELECT province, district, neighborhood, COUNT(*) AS stores FROM ({CLEAN_STORES_SQL})
    WHERE province IS NOT NULL AND district IS NOT NULL AND neighborhood IS NOT NULL GROUP BY ALL
),
areas AS (SELECT DISTINCT province, district, neighborhood, area_km2 FROM neighborhood_areas)
SELECT province, district, neighborhood, COALESCE(stores, 0) AS stores, area_km2,
       CASE WHEN area_km2 > 0 AND isfinite(area_km2) THEN COALESCE(stores, 0) / area_km2 END AS stores_per_km2
FROM stores FULL JOIN areas USING (province, district, neighborhood)
"""
