"""Scoring: worked cases, saved golden values, laws of the score, and plan shape."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import plan_text
from sitelens.operators import profiling, scoring
from sitelens.plans.scores import load_clean_stores

SPEC = "province string, district string, neighborhood string, middle_category string, subcategory string, n int"

# Invented stores, one line per group of identical stores; the target is "t".
CASES = [
    ("P", "D1", "A", "M", "t", 2),
    ("P", "D2", "A", "M", "t", 1),
    ("P", "D1", "A", "M", "u", 2),
    ("P", "D1", "A", "M", None, 1),
    ("P", "D1", "A", "X", "v", 5),
    ("P", "D1", "B", "M", "t", 1),
    ("P", "D1", "B", "M", "u", 1),
    ("P", "D1", "C", "M", "u", 9),
    ("P", "D1", None, "M", "t", 7),
    ("Q", "D3", "E", "M", "t", 3),
    ("Q", "D3", "E", "M", "u", 9),
    ("Q", "D3", "F", "M", "t", 3),
    ("Q", "D3", "F", "M", "u", 9),
]


def expand(spec_df):
    """One row per store from (group, n) lines."""
    return spec_df.withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("n")))).drop("_i", "n")


@pytest.fixture()
def stores(spark):
    return expand(spark.createDataFrame(CASES, SPEC))


def scores_by_place(df, metric):
    return [(r["province"], r["neighborhood"], r[metric]) for r in df.collect()]


def test_rank_by_ratio_and_volume(stores):
    assert scores_by_place(scoring.rank_by_ratio(stores, "t"), "subcategory_ratio") == [
        ("P", "A", 0.5), ("P", "B", 0.5), ("Q", "E", 0.25), ("Q", "F", 0.25)
    ]
    assert scores_by_place(scoring.rank_by_volume(stores, "t"), "middle_category_count") == [
        ("Q", "E", 12), ("Q", "F", 12), ("P", "A", 6), ("P", "B", 2)
    ]


def test_rank_by_score_uses_the_mean_of_output_groups(stores):
    assert scores_by_place(scoring.rank_by_score(stores, "t"), "combined_score") == [
        ("Q", "E", 1.75), ("Q", "F", 1.75), ("P", "A", 1.25), ("P", "B", 0.75)
    ]
    mean = scoring.mean_middle_count(stores, "t").first()
    assert (mean["groups"], mean["mean_middle_count"]) == (4, 8.0)


def test_rank_in_province_is_not_a_filter_of_the_national_ranking(stores):
    assert scores_by_place(scoring.rank_in_province(stores, "P", "t"), "combined_score") == [
        ("P", "A", 2.0), ("P", "B", 1.0)
    ]


def test_best_per_province_and_top_k(stores):
    best = scoring.best_per_province(stores, "t").collect()
    assert [(r["province"], r["neighborhood"], r["combined_score"]) for r in best] == [
        ("P", "A", 1.25), ("Q", "E", 1.75)
    ]
    top1 = scoring.top_k_per_province(stores, "t", 1).drop("rank").collect()
    assert sorted(map(tuple, top1)) == sorted(map(tuple, best))
    ranked = scoring.rank_in_each_province(stores, "t").collect()
    assert [(r["province"], r["neighborhood"], r["rank"]) for r in ranked] == [
        ("P", "A", 1), ("P", "B", 2), ("Q", "E", 1), ("Q", "F", 2)
    ]


def test_district_key_keeps_same_named_neighborhoods_apart(stores):
    rows = scoring.rank_by_score_with_district(stores, "t").collect()
    keys = sorted((r["province"], r["district"], r["neighborhood"]) for r in rows)
    assert keys == [("P", "D1", "A"), ("P", "D1", "B"), ("P", "D2", "A"), ("Q", "D3", "E"), ("Q", "D3", "F")]


def test_unknown_target_gives_an_empty_table_with_the_full_schema(stores):
    out = scoring.rank_by_score(stores, "no such target")
    assert out.count() == 0
    assert out.columns == list(scoring.SCORE_COLUMNS)
    assert scoring.mean_middle_count(stores, "no such target").first()["groups"] == 0


def test_all_targets_equal_each_single_target(stores):
    every = scoring.rank_all_targets(stores).filter(F.col("subcategory") == "t").collect()
    assert [tuple(r) for r in every] == [tuple(r) for r in scoring.rank_by_score(stores, "t").collect()]


GOLDEN_SPEC = "province string, neighborhood string, n_target int, n_total int"
TARGET = "백반/한정식"


def golden_stores(spark, rows, fillers):
    """Stores rebuilt from saved (count, total) pairs plus filler neighborhoods with one target store each."""
    spec = spark.createDataFrame(rows, GOLDEN_SPEC)
    for i, (groups, size) in enumerate(fillers):
        filler = spark.range(groups).select(
            F.lit("서울특별시").alias("province"),
            F.concat(F.lit(f"filler{i}-"), F.col("id").cast("string")).alias("neighborhood"),
            F.lit(1).alias("n_target"),
            F.lit(size).alias("n_total"),
        )
        spec = spec.unionByName(filler)
    idx = F.explode(F.sequence(F.lit(1), F.col("n_total"))).alias("i")
    stores = spec.select("province", "neighborhood", "n_target", idx)
    return stores.select(
        "province",
        "neighborhood",
        F.lit("한식").alias("middle_category"),
        F.when(F.col("i") <= F.col("n_target"), F.lit(TARGET)).otherwise(F.lit("기타 한식")).alias("subcategory"),
    )


def test_saved_seoul_scores_are_reproduced_exactly(spark):
    rows = [
        ("서울특별시", "역삼1동", 494, 895),
        ("서울특별시", "종로1.2.3.4가동", 481, 863),
        ("서울특별시", "여의동", 428, 711),
        ("서울특별시", "응봉동", 4, 9),
        ("서울특별시", "신정6동", 4, 9),
        ("서울특별시", "잠실4동", 1, 4),
    ]
    stores = golden_stores(spark, rows, [(336, 103), (82, 102)])
    got = {r["neighborhood"]: r["combined_score"] for r in scoring.rank_in_province(stores, "서울특별시", TARGET).collect()}
    assert len(got) == 424
    assert got["역삼1동"] == 8.89896276387564
    assert got["종로1.2.3.4가동"] == 8.605925019846655
    assert got["여의동"] == 7.232943696382459
    assert got["응봉동"] == got["신정6동"] == 0.5283808322763077
    assert got["잠실4동"] == 0.2873050612586059


def test_saved_national_scores_are_reproduced_exactly(spark):
    rows = [
        ("경기도", "중앙동", 637, 1376),
        ("경상남도", "중앙동", 506, 932),
        ("대구광역시", "다사읍", 158, 359),
        ("서울특별시", "역삼1동", 494, 895),
    ]
    stores = golden_stores(spark, rows, [(3237, 92), (28, 91)])
    best = {r["province"]: r for r in scoring.best_per_province(stores, TARGET).collect()}
    assert best["경기도"]["combined_score"] == 15.263649406212068
    assert best["경상남도"]["combined_score"] == 10.56782023636063
    assert best["대구광역시"]["combined_score"] == 4.301634746290472
    assert best["서울특별시"]["neighborhood"] == "역삼1동"
    assert best["서울특별시"]["combined_score"] == 10.178872790497959


def test_laws_on_the_tables(spark, sf001):
    clean = load_clean_stores(spark, sf001)
    target = "가정식백반"
    base = scoring.rank_by_score(clean, target).collect()
    doubled = scoring.rank_by_score(clean.unionByName(clean), target).collect()

    def scores(rows):
        return [(r[0], r[1], r[2], r["subcategory_ratio"], r["weighted_middle_category"], r["combined_score"]) for r in rows]

    assert scores(base) == scores(doubled)
    weights = [r["weighted_middle_category"] for r in base]
    assert abs(sum(weights) / len(weights) - 1.0) < 1e-9
    assert all(0.0 < r["subcategory_ratio"] <= 1.0 for r in base)
    one = scoring.rank_by_score(clean.repartition(1), target).collect()
    many = scoring.rank_by_score(clean.repartition(13), target).collect()
    assert [tuple(r) for r in one] == [tuple(r) for r in many] == [tuple(r) for r in base]


def test_flagship_plan_prunes_and_pushes_the_province_filter(spark, sf001):
    clean = load_clean_stores(spark, sf001, "서울특별시")
    plan = plan_text(scoring.rank_in_province(clean, "서울특별시", "가정식백반"))
    scan = [line for line in plan.splitlines() if line.startswith("PushedFilters") or line.startswith("ReadSchema")]
    assert any("EqualTo(province,서울특별시)" in line for line in scan)
    read_schema = next(line for line in scan if line.startswith("ReadSchema"))
    assert "road_address" not in read_schema and "lot_code" not in read_schema
    assert "Python" not in plan
    assert "BroadcastExchange" in plan or "BroadcastNestedLoopJoin" in plan


def test_target_filed_under_two_middle_categories_gives_two_rows(spark):
    # Made-up stores: the target "t" appears under middle categories M and N in one neighborhood.
    rows = expand(spark.createDataFrame([
        ("P", "D1", "A", "M", "t", 1),
        ("P", "D1", "A", "M", "u", 1),
        ("P", "D1", "A", "N", "t", 3),
    ], SPEC))
    got = [(r["middle_category"], r["count"], r["middle_category_count"]) for r in scoring.rank_by_score(rows, "t").collect()]
    assert sorted(got) == [("M", 1, 2), ("N", 3, 3)]
    flagged = profiling.ambiguous_subcategories(rows).collect()
    assert [(r["subcategory"], r["middle_categories"], r["stores"]) for r in flagged] == [("t", ["M", "N"], 4)]


def test_counting_totalling_and_joining_equals_the_fused_aggregate(stores):
    counts = scoring.subcategory_counts(stores.filter("neighborhood IS NOT NULL"))
    totals = scoring.middle_category_totals(stores.filter("neighborhood IS NOT NULL"))
    joined = scoring.join_middle_totals(counts.filter(F.col("subcategory") == "t"), totals)
    fused = scoring.target_groups(stores, "t")
    columns = ["province", "neighborhood", "middle_category", "subcategory", "count", "middle_category_count"]
    assert sorted(map(tuple, joined.select(*columns).collect())) == sorted(map(tuple, fused.select(*columns).collect()))


def test_flagship_scans_the_registry_once(spark, sf001):
    ranking = scoring.rank_in_province(load_clean_stores(spark, sf001, "서울특별시"), "서울특별시", "가정식백반")
    ranking.collect()
    final = plan_text(ranking, mode="simple").split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    assert "ReusedExchange" in final
