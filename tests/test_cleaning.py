"""Cleaning: null tokens, required fields, coordinate parsing, range filter, zone, deduplication order."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import plan_text
from sitelens.functions.text import (
    extract_number,
    parse_decimal,
    parse_whole_number,
    region_slug,
    region_token,
    snapshot_month,
)
from sitelens.operators.cleaning import clean_stores, integrate_clean
from sitelens.operators.profiling import invalid_coordinates, missing_coordinates

SCHEMA = (
    "ingest_seq long, store_id string, store_name string, branch_name string, industry_code string, "
    "industry_name string, longitude string, latitude string, floor_info string"
)

# Invented registry rows covering each cleaning rule.
CASES = [
    (1, "k1", "a", None, "I1", "N", "127.0", "37.6", "1"),
    (2, "k1", "b", "x", "I1", "N", "127.0", "37.6", None),
    (3, "k2", "c", "x", "I1", "N", "126.9", "37.6", None),
    (4, "k3", "d", "x", "I1", "N", "127.0", "37.5", None),
    (5, "k4", None, "x", "I1", "N", "127.0", "37.6", None),
    (6, "k4", "e", "x", "I1", "N", "180", "90", None),
    (7, "k5", "f", "x", "I1", "N", "181", "37.6", None),
    (8, "k5", "g", "x", "I1", "N", "127.0", "37.6", None),
    (9, "k6", "h", "x", "I1", "N", "bad", "37.6", None),
    (10, "k7", "i", "x", "I1", "N", "NaN", "37.6", None),
    (11, "k8", "j", "x", None, "N", "127.0", "37.6", None),
    (12, "k9", "k", "x", "I1", "N", None, "-91", None),
]


@pytest.fixture()
def cases(spark):
    return spark.createDataFrame(CASES, SCHEMA)


def test_clean_stores_keeps_the_documented_rows(cases):
    out = {r["ingest_seq"]: r for r in clean_stores(cases).collect()}
    assert sorted(out) == [1, 2, 3, 4, 6, 8]
    assert out[1]["branch_name"] == "본점"
    assert out[3]["zone"] == "기타" and out[4]["zone"] == "기타"
    assert {out[i]["zone"] for i in (1, 2, 6, 8)} == {"중심상권"}
    assert "store_id" not in clean_stores(cases).columns and "floor_info" not in clean_stores(cases).columns


def test_clean_stores_is_idempotent(cases):
    once = clean_stores(cases)
    twice = clean_stores(once)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.select(*once.columns).collect()))


def test_integration_deduplicates_before_the_coordinate_filter(cases):
    assert sorted(r["ingest_seq"] for r in integrate_clean(cases).collect()) == [1, 3, 4, 6]


def test_outliers_are_not_the_complement_of_the_range_filter(cases):
    assert sorted(r["ingest_seq"] for r in invalid_coordinates(cases).collect()) == [7, 12]
    counts = missing_coordinates(cases).first().asDict()
    assert counts == {"missing_longitude": 3, "missing_latitude": 0, "missing_any": 3, "out_of_range": 2}


def test_null_tokens_and_text_forms(spark):
    # Made-up coordinate texts, including the dirty forms delivered files contain.
    texts = [" 127.5 ", "1.27E2", "127.0.1", "NaN", "nan", "None", "", "bad", "1.5d", "0", "-91.0", "Infinity", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got == [127.5, 127.0, None, None, None, None, None, None, None, 0.0, -91.0, None, 0.5]


def test_whole_numbers_read_exactly(spark):
    texts = ["120.0", "111100000001.0", " 7 ", "12.5", "NA", None, "1e3", "9007199254740993", "-3.9", ".5", "12.5e1", "1.2.3"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_whole_number("t")).collect()]
    assert got == [120, 111100000001, 7, 12, None, None, 1000, 9007199254740993, -3, 0, 125, None]


def test_file_name_parts(spark):
    names = ["storeinfo_open_서울_202409.csv", "storeinfo_경기.csv", "storeinfo_open_세종시_202406.csv"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = df.select(region_token("n").alias("t"), region_slug(region_token("n")).alias("s"), snapshot_month("n")).collect()
    assert [tuple(r) for r in got] == [
        ("서울", "seoul", "202409"),
        (None, None, None),
        ("세종시", "세종시", "202406"),
    ]


def test_cleaning_plan_has_no_shuffle_and_no_python(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/store_rows.parquet")
    plan = plan_text(clean_stores(raw))
    assert "Exchange" not in plan
    assert "Python" not in plan
    assert "[codegen id" in plan
    pruned = plan_text(clean_stores(raw).select("province", F.col("zone")))
    read_schema = [line for line in pruned.splitlines() if "ReadSchema" in line]
    assert read_schema and all("building_id" not in line for line in read_schema)


def test_first_number_in_text(spark):
    texts = ["score=1e-05)", "count=35,", "no digits", "-2.5 and 3", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(extract_number("t")).collect()] == [1e-05, 35.0, None, -2.5, None]
