"""Reference SQL (DuckDB dialect) stating what the cleaning and scoring queries return.

Each constant reads the raw registry as a view named ``store_rows`` and is
written independently of the DataFrame code: it counts, totals and joins in
the textbook order rather than through the fused aggregate the library uses.
Parameters are the documented defaults (Seoul, set-meal target).
"""

from __future__ import annotations

from sitelens.schema import DEFAULT_PROVINCE, DEFAULT_TARGET, DROPPED_COLUMNS, MAIN_BRANCH, NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)

# Raw registry columns as delivered, in table order.
RAW_COLUMNS = (
    "store_id", "store_name", "branch_name", "major_category_code", "major_category",
    "middle_category_code", "middle_category", "subcategory_code", "subcategory", "industry_code",
    "industry_name", "province_code", "province", "district_code", "district", "neighborhood_code",
    "neighborhood", "legal_neighborhood_code", "legal_neighborhood", "lot_code", "land_type_code",
    "land_type", "lot_main_no", "lot_sub_no", "lot_address", "road_code", "road_name",
    "building_main_no", "building_sub_no", "building_id", "building_name", "road_address",
    "old_postal_code", "new_postal_code", "block_info", "floor_info", "unit_info", "longitude",
    "latitude", "source_file", "ingest_seq",
)
CLEAN_COLUMNS = tuple(c for c in RAW_COLUMNS if c not in DROPPED_COLUMNS) + ("zone",)


def _tok(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def _num(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    v = f"TRY_CAST({t} AS DOUBLE)"
    return (
        f"CASE WHEN {c} IS NOT NULL AND {c} NOT IN ({_TOKENS}) "
        f"AND regexp_matches({t}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
        f"AND isfinite({v}) THEN {v} END"
    )


def _clean_select() -> str:
    cols = []
    for c in CLEAN_COLUMNS:
        if c == "branch_name":
            cols.append(f"COALESCE({_tok('branch_name')}, '{MAIN_BRANCH}') AS branch_name")
        elif c in ("longitude", "latitude"):
            cols.append(f"lon AS longitude" if c == "longitude" else "lat AS latitude")
        elif c == "ingest_seq":
            cols.append("ingest_seq")
        elif c == "zone":
            cols.append("CASE WHEN lat > 37.5 AND lon > 126.9 THEN '중심상권' ELSE '기타' END AS zone")
        else:
            cols.append(f"{_tok(c)} AS {c}")
    return ",\n    ".join(cols)


def _parsed(source: str) -> str:
    return f"""
SELECT *, {_num('longitude')} AS lon, {_num('latitude')} AS lat
FROM {source}
"""


def _cleaned(source: str) -> str:
    return f"""
SELECT
    {_clean_select()}
FROM ({_parsed(source)}) p
WHERE {_tok('store_name')} IS NOT NULL
  AND {_tok('industry_code')} IS NOT NULL
  AND {_tok('industry_name')} IS NOT NULL
  AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
"""


# Raw registry rows with parsed coordinates ``lon`` and ``lat``.
PARSED_STORES_SQL = _parsed("store_rows")

# Standard cleaning: null tokens, required fields, coordinate parsing and range filter, zone label.
CLEAN_STORES_SQL = _cleaned("store_rows")

# Integration cleaning: required fields, then the first loaded row per store id, then the rest.
INTEGRATE_AND_CLEAN_SQL = _cleaned(f"""(
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY store_id ORDER BY ingest_seq) AS rn
        FROM store_rows
        WHERE {_tok('store_name')} IS NOT NULL AND {_tok('industry_code')} IS NOT NULL
          AND {_tok('industry_name')} IS NOT NULL
    ) d WHERE rn = 1
)""")


def _ranking(target: str, province: str | None, order: str, scored: bool = True) -> str:
    scope = f"AND province = '{province}'" if province else ""
    score_cols = (
        ", CAST(middle_category_count AS DOUBLE) / (SELECT AVG(middle_category_count) FROM joined)"
        " AS weighted_middle_category"
    ) if scored else ""
    final = (
        "SELECT *, subcategory_ratio + weighted_middle_category AS combined_score FROM weighted"
        if scored else "SELECT * FROM weighted"
    )
    return f"""
WITH clean AS ({CLEAN_STORES_SQL}),
keyed AS (
    SELECT * FROM clean
    WHERE province IS NOT NULL AND neighborhood IS NOT NULL AND middle_category IS NOT NULL {scope}
),
counts AS (
    SELECT province, neighborhood, middle_category, subcategory, CAST(COUNT(*) AS BIGINT) AS count
    FROM keyed GROUP BY ALL
),
totals AS (
    SELECT province, neighborhood, middle_category, CAST(SUM(count) AS BIGINT) AS middle_category_count
    FROM counts GROUP BY ALL
),
joined AS (
    SELECT c.province, c.neighborhood, c.middle_category, c.subcategory, c.count, t.middle_category_count,
           CAST(c.count AS DOUBLE) / t.middle_category_count AS subcategory_ratio
    FROM counts c JOIN totals t USING (province, neighborhood, middle_category)
    WHERE c.subcategory = '{target}'
),
weighted AS (SELECT *{score_cols} FROM joined)
{final}
ORDER BY {order} DESC, province, neighborhood, middle_category
"""


RANK_IN_PROVINCE_SQL = _ranking(DEFAULT_TARGET, DEFAULT_PROVINCE, "combined_score")
RANK_BY_SCORE_SQL = _ranking(DEFAULT_TARGET, None, "combined_score")
RANK_BY_RATIO_SQL = _ranking(DEFAULT_TARGET, None, "subcategory_ratio", scored=False)
RANK_BY_VOLUME_SQL = _ranking(DEFAULT_TARGET, None, "middle_category_count", scored=False)

BEST_PER_PROVINCE_SQL = f"""
WITH ranked AS ({RANK_BY_SCORE_SQL}),
numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY province
                                 ORDER BY combined_score DESC, neighborhood, middle_category) AS rn
    FROM ranked
)
SELECT province, neighborhood, middle_category, subcategory, count, middle_category_count,
       subcategory_ratio, weighted_middle_category, combined_score
FROM numbered WHERE rn = 1 ORDER BY province
"""

TOP_3_PER_PROVINCE_SQL = f"""
WITH ranked AS ({RANK_BY_SCORE_SQL}),
numbered AS (
    SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY province
                   ORDER BY combined_score DESC, neighborhood, middle_category) AS INTEGER) AS rank
    FROM ranked
)
SELECT * FROM numbered WHERE rank <= 3 ORDER BY province, rank
"""

SUBCATEGORY_COUNTS_SQL = f"""
SELECT province, neighborhood, middle_category, subcategory, CAST(COUNT(*) AS BIGINT) AS count
FROM ({CLEAN_STORES_SQL}) c GROUP BY ALL
"""

MIDDLE_CATEGORY_TOTALS_SQL = f"""
SELECT province, neighborhood, middle_category, CAST(COUNT(*) AS BIGINT) AS middle_category_count
FROM ({CLEAN_STORES_SQL}) c GROUP BY ALL
"""

MEAN_MIDDLE_COUNT_IN_PROVINCE_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS groups, AVG(middle_category_count) AS mean_middle_count
FROM ({RANK_IN_PROVINCE_SQL}) r
"""

TOP_10_IN_PROVINCE_SQL = f"""
SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY combined_score DESC, province, neighborhood, middle_category)
               AS INTEGER) AS rank
FROM ({RANK_IN_PROVINCE_SQL}) r
ORDER BY rank LIMIT 10
"""

MEAN_RATIO_BY_CATEGORY_SQL = f"""
SELECT middle_category, AVG(subcategory_ratio) AS mean_ratio, CAST(COUNT(*) AS BIGINT) AS groups
FROM ({RANK_IN_PROVINCE_SQL}) r
GROUP BY middle_category ORDER BY mean_ratio DESC, middle_category
"""

RANK_ALL_TARGETS_SQL = f"""
WITH clean AS ({CLEAN_STORES_SQL}),
keyed AS (
    SELECT * FROM clean
    WHERE province IS NOT NULL AND neighborhood IS NOT NULL AND middle_category IS NOT NULL
),
counts AS (
    SELECT province, neighborhood, middle_category, subcategory, CAST(COUNT(*) AS BIGINT) AS count
    FROM keyed GROUP BY ALL
),
totals AS (
    SELECT province, neighborhood, middle_category, CAST(SUM(count) AS BIGINT) AS middle_category_count
    FROM counts GROUP BY ALL
),
joined AS (
    SELECT c.province, c.neighborhood, c.middle_category, c.subcategory, c.count, t.middle_category_count,
           CAST(c.count AS DOUBLE) / t.middle_category_count AS subcategory_ratio
    FROM counts c JOIN totals t USING (province, neighborhood, middle_category)
    WHERE c.subcategory IS NOT NULL
),
weighted AS (
    SELECT *, CAST(middle_category_count AS DOUBLE)
              / AVG(middle_category_count) OVER (PARTITION BY subcategory) AS weighted_middle_category
    FROM joined
)
SELECT *, subcategory_ratio + weighted_middle_category AS combined_score FROM weighted
ORDER BY subcategory, combined_score DESC, province, neighborhood, middle_category
"""

BEST_PER_PROVINCE_ALL_TARGETS_SQL = f"""
WITH scored AS ({RANK_ALL_TARGETS_SQL}),
numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY subcategory, province
                                 ORDER BY combined_score DESC, neighborhood, middle_category) AS rn
    FROM scored
)
SELECT province, neighborhood, middle_category, subcategory, count, middle_category_count,
       subcategory_ratio, weighted_middle_category, combined_score
FROM numbered WHERE rn = 1 ORDER BY subcategory, province
"""

RANK_IN_EACH_PROVINCE_SQL = f"""
WITH clean AS ({CLEAN_STORES_SQL}),
keyed AS (
    SELECT * FROM clean
    WHERE province IS NOT NULL AND neighborhood IS NOT NULL AND middle_category IS NOT NULL
),
groups AS (
    SELECT province, neighborhood, middle_category, '{DEFAULT_TARGET}' AS subcategory,
           CAST(COUNT(*) FILTER (WHERE subcategory = '{DEFAULT_TARGET}') AS BIGINT) AS count,
           CAST(COUNT(*) AS BIGINT) AS middle_category_count
    FROM keyed GROUP BY province, neighborhood, middle_category
),
kept AS (SELECT *, CAST(count AS DOUBLE) / middle_category_count AS subcategory_ratio FROM groups WHERE count > 0),
weighted AS (
    SELECT *, CAST(middle_category_count AS DOUBLE)
              / AVG(middle_category_count) OVER (PARTITION BY province) AS weighted_middle_category
    FROM kept
),
scored AS (SELECT *, subcategory_ratio + weighted_middle_category AS combined_score FROM weighted)
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY province
               ORDER BY combined_score DESC, neighborhood, middle_category) AS INTEGER) AS rank
FROM scored ORDER BY province, rank
"""

RANK_BY_SCORE_WITH_DISTRICT_SQL = f"""
WITH clean AS ({CLEAN_STORES_SQL}),
keyed AS (
    SELECT * FROM clean
    WHERE province IS NOT NULL AND district IS NOT NULL AND neighborhood IS NOT NULL
      AND middle_category IS NOT NULL
),
groups AS (
    SELECT province, district, neighborhood, middle_category, '{DEFAULT_TARGET}' AS subcategory,
           CAST(COUNT(*) FILTER (WHERE subcategory = '{DEFAULT_TARGET}') AS BIGINT) AS count,
           CAST(COUNT(*) AS BIGINT) AS middle_category_count
    FROM keyed GROUP BY province, district, neighborhood, middle_category
),
kept AS (SELECT *, CAST(count AS DOUBLE) / middle_category_count AS subcategory_ratio FROM groups WHERE count > 0),
weighted AS (
    SELECT *, CAST(middle_category_count AS DOUBLE) / (SELECT AVG(middle_category_count) FROM kept)
           AS weighted_middle_category
    FROM kept
)
SELECT *, subcategory_ratio + weighted_middle_category AS combined_score FROM weighted
ORDER BY combined_score DESC, province, district, neighborhood, middle_category
"""

STREAM_CLEAN_STORES_SQL = f"""
SELECT store_name, branch_name, province, neighborhood, middle_category, subcategory, longitude, latitude,
       ingest_seq, zone
FROM ({CLEAN_STORES_SQL}) c
"""

RANK_IN_PROVINCE_ALL_TARGETS_SQL = f"""
WITH clean AS ({CLEAN_STORES_SQL}),
keyed AS (
    SELECT * FROM clean
    WHERE province IS NOT NULL AND neighborhood IS NOT NULL AND middle_category IS NOT NULL
),
counts AS (
    SELECT province, neighborhood, middle_category, subcategory, CAST(COUNT(*) AS BIGINT) AS count
    FROM keyed GROUP BY ALL
),
totals AS (
    SELECT province, neighborhood, middle_category, CAST(SUM(count) AS BIGINT) AS middle_category_count
    FROM counts GROUP BY ALL
),
joined AS (
    SELECT c.province, c.neighborhood, c.middle_category, c.subcategory, c.count, t.middle_category_count,
           CAST(c.count AS DOUBLE) / t.middle_category_count AS subcategory_ratio
    FROM counts c JOIN totals t USING (province, neighborhood, middle_category)
    WHERE c.subcategory IS NOT NULL
),
weighted AS (
    SELECT *, CAST(middle_category_count AS DOUBLE)
              / AVG(middle_category_count) OVER (PARTITION BY subcategory, province) AS weighted_middle_category
    FROM joined
),
scored AS (SELECT *, subcategory_ratio + weighted_middle_category AS combined_score FROM weighted)
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY subcategory, province
               ORDER BY combined_score DESC, neighborhood, middle_category) AS INTEGER) AS rank
FROM scored ORDER BY subcategory, province, rank
"""

TARGET_COVERAGE_SQL = f"""
SELECT province, CAST(COUNT(*) AS BIGINT) AS groups, CAST(SUM(count) AS BIGINT) AS target_stores,
       CAST(SUM(middle_category_count) AS BIGINT) AS market_stores,
       AVG(middle_category_count) AS mean_middle_count
FROM ({RANK_BY_SCORE_SQL}) r
GROUP BY province ORDER BY target_stores DESC, province
"""

RANK_CHANGES_SQL = f"""
WITH clean AS ({CLEAN_STORES_SQL}),
dated AS (
    SELECT *, regexp_replace(string_split(source_file, '_')[4], '\\.csv$', '') AS month
    FROM clean WHERE len(string_split(source_file, '_')) >= 4
),
months AS (
    SELECT MAX(month) AS new_month,
           (SELECT MAX(month) FROM dated WHERE month <> ''
              AND month < (SELECT MAX(month) FROM dated WHERE month <> '')) AS old_month
    FROM dated WHERE month <> ''
),
tagged AS (
    SELECT d.*, CASE WHEN d.month = m.new_month THEN 'new' ELSE 'old' END AS which
    FROM dated d, months m WHERE d.month = m.new_month OR d.month = m.old_month
),
groups AS (
    SELECT which, province, neighborhood, middle_category,
           COUNT(*) FILTER (WHERE subcategory = '{DEFAULT_TARGET}') AS cnt, COUNT(*) AS total
    FROM tagged
    WHERE province IS NOT NULL AND neighborhood IS NOT NULL AND middle_category IS NOT NULL
    GROUP BY which, province, neighborhood, middle_category
),
scored AS (
    SELECT *, CAST(cnt AS DOUBLE) / total
              + CAST(total AS DOUBLE) / AVG(total) OVER (PARTITION BY which, province) AS score
    FROM groups WHERE cnt > 0
),
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY which, province
                                 ORDER BY score DESC, neighborhood, middle_category) AS rnk
    FROM scored
)
SELECT province, neighborhood, middle_category, '{DEFAULT_TARGET}' AS subcategory,
       MAX(rnk) FILTER (WHERE which = 'old') AS old_rank,
       MAX(rnk) FILTER (WHERE which = 'new') AS new_rank,
       MAX(rnk) FILTER (WHERE which = 'old') - MAX(rnk) FILTER (WHERE which = 'new') AS rank_change,
       MAX(score) FILTER (WHERE which = 'old') AS old_score,
       MAX(score) FILTER (WHERE which = 'new') AS new_score
FROM ranked GROUP BY province, neighborhood, middle_category
ORDER BY province, new_rank NULLS LAST, old_rank NULLS LAST, neighborhood, middle_category
"""

RANK_IN_EACH_DISTRICT_SQL = f"""
WITH clean AS ({CLEAN_STORES_SQL}),
groups AS (
    SELECT province, district, neighborhood, middle_category, '{DEFAULT_TARGET}' AS subcategory,
           CAST(COUNT(*) FILTER (WHERE subcategory = '{DEFAULT_TARGET}') AS BIGINT) AS count,
           CAST(COUNT(*) AS BIGINT) AS middle_category_count
    FROM clean
    WHERE province IS NOT NULL AND district IS NOT NULL AND neighborhood IS NOT NULL
      AND middle_category IS NOT NULL
    GROUP BY province, district, neighborhood, middle_category
),
kept AS (SELECT *, CAST(count AS DOUBLE) / middle_category_count AS subcategory_ratio FROM groups WHERE count > 0),
weighted AS (
    SELECT *, CAST(middle_category_count AS DOUBLE)
              / AVG(middle_category_count) OVER (PARTITION BY province, district) AS weighted_middle_category
    FROM kept
),
scored AS (SELECT *, subcategory_ratio + weighted_middle_category AS combined_score FROM weighted)
SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY province, district
               ORDER BY combined_score DESC, neighborhood, middle_category) AS INTEGER) AS rank
FROM scored ORDER BY province, district, rank
"""


def _numbered(ranking: str, query: str, metric: str, scored: bool = True) -> str:
    scores = "weighted_middle_category, combined_score" if scored else "NULL AS weighted_middle_category, NULL AS combined_score"
    return f"""
SELECT '{ranking}' AS ranking,
       ROW_NUMBER() OVER (ORDER BY {metric} DESC, province, neighborhood, middle_category) AS rank,
       province, neighborhood, middle_category, subcategory, count, middle_category_count, subcategory_ratio, {scores}
FROM ({query})
"""


# Every ranking of the default target, each as its own query gives it.
RECOMMENDATION_REPORT_SQL = " UNION ALL ".join([
    _numbered("ratio", RANK_BY_RATIO_SQL, "subcategory_ratio", scored=False),
    _numbered("volume", RANK_BY_VOLUME_SQL, "middle_category_count", scored=False),
    _numbered("score", RANK_BY_SCORE_SQL, "combined_score"),
    _numbered("province", RANK_IN_PROVINCE_SQL, "combined_score"),
    _numbered("best", BEST_PER_PROVINCE_SQL, "combined_score"),
])
