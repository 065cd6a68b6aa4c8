"""Column names, lookup values and declared schemas shared across the library.

Every registry column arrives as text.  Inside the library columns carry the
English names below; ``SOURCE_TO_ENGLISH`` renames delivered Korean headers at
the boundary (see :mod:`sitelens.sources.registry`).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Delivered registry header (Korean) -> English column name used by the library.
SOURCE_TO_ENGLISH: dict[str, str] = {
    "상가업소번호": "store_id",
    "상호명": "store_name",
    "지점명": "branch_name",
    "상권업종대분류코드": "major_category_code",
    "상권업종대분류명": "major_category",
    "상권업종중분류코드": "middle_category_code",
    "상권업종중분류명": "middle_category",
    "상권업종소분류코드": "subcategory_code",
    "상권업종소분류명": "subcategory",
    "표준산업분류코드": "industry_code",
    "표준산업분류명": "industry_name",
    "시도코드": "province_code",
    "시도명": "province",
    "시군구코드": "district_code",
    "시군구명": "district",
    "행정동코드": "neighborhood_code",
    "행정동명": "neighborhood",
    "법정동코드": "legal_neighborhood_code",
    "법정동명": "legal_neighborhood",
    "지번코드": "lot_code",
    "대지구분코드": "land_type_code",
    "대지구분명": "land_type",
    "지번본번지": "lot_main_no",
    "지번부번지": "lot_sub_no",
    "지번주소": "lot_address",
    "도로명코드": "road_code",
    "도로명": "road_name",
    "건물본번지": "building_main_no",
    "건물부번지": "building_sub_no",
    "건물관리번호": "building_id",
    "건물명": "building_name",
    "도로명주소": "road_address",
    "구우편번호": "old_postal_code",
    "신우편번호": "new_postal_code",
    "동정보": "block_info",
    "층정보": "floor_info",
    "호정보": "unit_info",
    "경도": "longitude",
    "위도": "latitude",
}
ENGLISH_TO_SOURCE: dict[str, str] = {v: k for k, v in SOURCE_TO_ENGLISH.items()}

# Text values that stand for a missing value in delivered registry files.
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Sparse or unused registry columns that standard cleaning removes (absent names are ignored).
DROPPED_COLUMNS: tuple[str, ...] = (
    "store_id", "lot_sub_no", "building_sub_no", "block_info", "floor_info", "unit_info",
    "building_name", "building_id", "old_postal_code", "legal_neighborhood_code",
    "neighborhood_code", "lot_code", "land_type_code", "road_name", "building_main_no",
    "lot_main_no", "major_category_code", "middle_category_code", "province_code", "road_code",
)

# Columns a cleaned store must have.
REQUIRED_COLUMNS: tuple[str, ...] = ("store_name", "industry_code", "industry_name")

# Filled in when a store has no branch name: "main branch".
MAIN_BRANCH = "본점"

# Zone labels: central trade area and other.
ZONE_CENTRAL = "중심상권"
ZONE_OTHER = "기타"
ZONE_LAT_MIN = 37.5
ZONE_LON_MIN = 126.9

# Short province names used in delivered file names -> Latin region slugs.
REGION_SLUGS: dict[str, str] = {
    "서울": "seoul",
    "부산": "busan",
    "대구": "daegu",
    "인천": "incheon",
    "광주": "gwangju",
    "대전": "daejeon",
    "울산": "ulsan",
    "세종": "sejong",
    "경기": "gyeonggi",
    "강원": "gangwon",
    "충북": "chungbuk",
    "충남": "chungnam",
    "전북": "jeonbuk",
    "전남": "jeonnam",
    "경북": "gyeongbuk",
    "경남": "gyeongnam",
    "제주": "jeju",
}

# Place and business keys of the score table.
PLACE_KEYS: tuple[str, ...] = ("province", "neighborhood")
GROUP_KEYS: tuple[str, ...] = ("province", "neighborhood", "middle_category")

SCORE_SCHEMA = T.StructType([
    T.StructField("province", T.StringType()),
    T.StructField("neighborhood", T.StringType()),
    T.StructField("middle_category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("count", T.LongType()),
    T.StructField("middle_category_count", T.LongType()),
    T.StructField("subcategory_ratio", T.DoubleType()),
    T.StructField("weighted_middle_category", T.DoubleType()),
    T.StructField("combined_score", T.DoubleType()),
])
SCORE_COLUMNS: tuple[str, ...] = tuple(SCORE_SCHEMA.fieldNames())
RATIO_COLUMNS: tuple[str, ...] = SCORE_COLUMNS[:7]

# The ranking that jobs give unless told otherwise: set-meal restaurants in Seoul.
DEFAULT_PROVINCE = "서울특별시"
DEFAULT_TARGET = "가정식백반"

# Field names of the captured score text (Row(...) dumps and ASCII tables) -> score columns.
DUMP_FIELD_NAMES: dict[str, str] = {
    "시도명": "province",
    "행정동명": "neighborhood",
    "상권업종중분류명": "middle_category",
    "상권업종소분류명": "subcategory",
    "count": "count",
    "middle_category_count": "middle_category_count",
    "subcategory_ratio": "subcategory_ratio",
    "weighted_middle_category": "weighted_middle_category",
    "combined_score": "combined_score",
}

# The eleven audio measures kept per track.
AUDIO_FEATURES: tuple[str, ...] = (
    "acousticness", "danceability", "energy", "instrumentalness", "key", "liveness",
    "loudness", "mode", "speechiness", "tempo", "valence",
)
