"""Reference SQL (DuckDB dialect) for the captured-text readers, the gazetteer and marker tables.

Views: ``result_lines``, ``geocode_responses`` and ``store_rows``.  The row-dump
patterns consume the next field's separator instead of looking ahead, since the
DuckDB regular-expression engine has no look-around.
"""

from __future__ import annotations

from sitelens.operators.scoring_sql import BEST_PER_PROVINCE_SQL, RANK_BY_SCORE_SQL, RANK_IN_PROVINCE_SQL

_KEYS = {
    "province": "시도명",
    "neighborhood": "행정동명",
    "middle_category": "상권업종중분류명",
    "subcategory": "상권업종소분류명",
}
_END = r"(?:,(?: [^=,']*(?:=|$)|$)|\)$)"
_DEC = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _q(pattern: str) -> str:
    return pattern.replace("'", "''")


def _text(key: str) -> str:
    pat = _q(rf"(?:^Row\(|, ){key}='(.*?)'(?:,(?: [^=,']*(?:=|$)|$)|\)$|$)")
    return f"CASE WHEN regexp_matches(line, '{pat}') THEN regexp_extract(line, '{pat}', 1) END"


def _raw(key: str) -> str:
    pat = _q(rf"(?:^Row\(|, ){key}=([^,)]*){_END}")
    return f"CASE WHEN regexp_matches(line, '{pat}') THEN regexp_extract(line, '{pat}', 1) END"


def _int(expr: str) -> str:
    return f"CASE WHEN regexp_matches(trim({expr}), '^[+-]?[0-9]+$') THEN TRY_CAST(trim({expr}) AS BIGINT) END"


def _float(expr: str) -> str:
    return f"CASE WHEN regexp_matches(trim({expr}), '{_DEC}') THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


ROW_DUMP_SCAN_SQL = f"""
SELECT dump_name, line_no,
       {_text(_KEYS['province'])} AS province,
       {_text(_KEYS['neighborhood'])} AS neighborhood,
       {_text(_KEYS['middle_category'])} AS middle_category,
       {_text(_KEYS['subcategory'])} AS subcategory,
       {_int(_raw('count'))} AS count,
       {_int(_raw('middle_category_count'))} AS middle_category_count,
       {_float(_raw('subcategory_ratio'))} AS subcategory_ratio,
       {_float(_raw('weighted_middle_category'))} AS weighted_middle_category,
       {_float(_raw('combined_score'))} AS combined_score
FROM result_lines WHERE starts_with(line, 'Row(')
"""


def _cell(source: str) -> str:
    v = f"trim(cells[list_position(header, '{source}')])"
    return f"CASE WHEN list_position(header, '{source}') IS NOT NULL AND {v} <> '' THEN {v} END"


TABLE_DUMP_SCAN_SQL = f"""
WITH piped AS (
    SELECT dump_name, line_no,
           string_split(regexp_replace(regexp_replace(line, '^\\|', ''), '\\|$', ''), '|') AS cells
    FROM result_lines WHERE starts_with(line, '|')
),
headers AS (
    SELECT dump_name, line_no AS header_line, list_transform(cells, lambda x: trim(x)) AS header
    FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY dump_name ORDER BY line_no) AS rn FROM piped) t
    WHERE rn = 1
)
SELECT p.dump_name, p.line_no,
       {_cell(_KEYS['province'])} AS province,
       {_cell(_KEYS['neighborhood'])} AS neighborhood,
       {_cell(_KEYS['middle_category'])} AS middle_category,
       {_cell(_KEYS['subcategory'])} AS subcategory,
       {_int(_cell('count'))} AS count,
       {_int(_cell('middle_category_count'))} AS middle_category_count,
       {_float(_cell('subcategory_ratio'))} AS subcategory_ratio,
       {_float(_cell('weighted_middle_category'))} AS weighted_middle_category,
       {_float(_cell('combined_score'))} AS combined_score
FROM piped p JOIN headers h ON p.dump_name = h.dump_name AND p.line_no > h.header_line
"""

GAZETTEER_FROM_RESPONSES_SQL = """
WITH keyed AS (
    SELECT place_level, trim(regexp_replace(query, '\\s+', ' ', 'g')) AS place, fetched_at, request_id,
           response_json
    FROM geocode_responses
),
latest AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY place_level, place
                                     ORDER BY fetched_at DESC, request_id DESC) AS rn
        FROM keyed
    ) t WHERE rn = 1
),
parsed AS (
    SELECT place_level, place, fetched_at,
           CASE WHEN json_valid(response_json) AND json_type(response_json) = 'ARRAY'
                THEN response_json::JSON END AS j
    FROM latest
)
SELECT place_level, place,
       TRY_CAST(json_extract(j, '$[0].geometry.location.lat') AS DOUBLE) AS lat,
       TRY_CAST(json_extract(j, '$[0].geometry.location.lng') AS DOUBLE) AS lng,
       CAST(json_array_length(j) AS INTEGER) AS candidates,
       fetched_at
FROM parsed
"""

PROVINCE_MARKERS_SQL = f"""
WITH best AS (
    SELECT dump_name, province AS place, MAX(combined_score) AS combined_score
    FROM ({TABLE_DUMP_SCAN_SQL}) t
    WHERE dump_name LIKE '%\\_best.txt' ESCAPE '\\' AND province IS NOT NULL
    GROUP BY dump_name, province
),
gaz AS ({GAZETTEER_FROM_RESPONSES_SQL})
SELECT b.dump_name, b.place, b.combined_score, g.lat, g.lng,
       b.place || ': ' || format('{{:.2f}}', b.combined_score) || ' Combined Score' AS popup,
       b.place || ' 위치' AS tooltip
FROM best b JOIN gaz g ON g.place_level = 'province' AND g.place = b.place
WHERE g.lat IS NOT NULL AND g.lng IS NOT NULL
ORDER BY b.dump_name, b.place
"""

GEOCODE_SCORES_SQL = f"""
WITH gaz AS ({GAZETTEER_FROM_RESPONSES_SQL})
SELECT r.province, r.neighborhood, r.middle_category, r.combined_score, g.lat, g.lng
FROM ({RANK_BY_SCORE_SQL}) r
LEFT JOIN gaz g ON g.place_level = 'neighborhood' AND g.place = r.province || ' ' || r.neighborhood
ORDER BY r.combined_score DESC, r.province, r.neighborhood, r.middle_category
"""

PROVINCE_MARKERS_FROM_SCORES_SQL = f"""
WITH gaz AS ({GAZETTEER_FROM_RESPONSES_SQL})
SELECT b.province AS place, b.combined_score, g.lat, g.lng,
       b.province || ': ' || format('{{:.2f}}', b.combined_score) || ' Combined Score' AS popup,
       b.province || ' 위치' AS tooltip
FROM ({BEST_PER_PROVINCE_SQL}) b
JOIN gaz g ON g.place_level = 'province' AND g.place = b.province
WHERE g.lat IS NOT NULL AND g.lng IS NOT NULL
ORDER BY place
"""

# The ranking the Row(...) export writes, one line per row; the line text itself is checked by
# reading it back with the row-dump reader.
SCORE_ROW_DUMP_RANKS_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY combined_score DESC, province, neighborhood, middle_category)
            AS INTEGER) AS rank, *
FROM ({RANK_IN_PROVINCE_SQL}) r
"""

NEIGHBORHOOD_MARKERS_SQL = f"""
WITH parsed AS ({ROW_DUMP_SCAN_SQL}),
complete AS (
    SELECT * FROM parsed
    WHERE dump_name LIKE '%\\_rank.txt' ESCAPE '\\'
      AND province IS NOT NULL AND neighborhood IS NOT NULL AND middle_category IS NOT NULL
      AND subcategory IS NOT NULL AND count IS NOT NULL AND middle_category_count IS NOT NULL
      AND subcategory_ratio IS NOT NULL AND weighted_middle_category IS NOT NULL AND combined_score IS NOT NULL
),
top AS (
    SELECT * FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY dump_name
                                     ORDER BY combined_score DESC, province, neighborhood, middle_category) AS rn
        FROM complete
    ) t WHERE rn <= 10
),
gaz AS ({GAZETTEER_FROM_RESPONSES_SQL})
SELECT t.dump_name, t.neighborhood AS place, t.combined_score, g.lat, g.lng,
       t.neighborhood || ': ' || CAST(t.combined_score AS VARCHAR) AS popup, t.neighborhood AS tooltip
FROM top t JOIN gaz g ON g.place_level = 'neighborhood' AND g.place = t.province || ' ' || t.neighborhood
WHERE g.lat IS NOT NULL AND g.lng IS NOT NULL
ORDER BY t.dump_name, t.combined_score DESC, place
"""
