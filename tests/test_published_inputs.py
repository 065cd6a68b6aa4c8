"""Rankings from published tables, reports from text files, and tables read with their declared types."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, plan_text
from sitelens.__main__ import main
from sitelens.operators import scoring
from sitelens.plans import ingest, profiles, scores
from sitelens.sources import sinks

RANKINGS = [
    scores.run_rank_in_province, scores.run_rank_by_score, scores.run_rank_by_ratio, scores.run_rank_by_volume,
    scores.run_best_per_province, scores.run_top_k_per_province, scores.run_mean_middle_count,
    scores.run_mean_ratio_by_category, scores.run_rank_in_each_province, scores.run_target_coverage,
    scores.run_rank_in_province_all_targets, scores.run_middle_category_totals,
]


@pytest.fixture(scope="module")
def published(spark, sf001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("published")
    profiles.run_clean_stores(spark, sf001, table=f"{folder}/clean")
    scores.run_subcategory_counts(spark, sf001, table=f"{folder}/counts")
    return folder


@pytest.mark.parametrize("ranking", RANKINGS, ids=lambda job: job.__name__)
def test_rankings_are_the_same_from_published_tables(spark, sf001, published, ranking):
    expected = ranking(spark, sf001).collect()
    assert expected
    for table in ("clean", "counts"):
        ranked = ranking(spark, sf001, stores=f"{published}/{table}")
        assert_same_rows(ranked.collect(), expected)
        assert "store_rows" not in plan_text(ranked)


def test_counts_stand_for_as_many_stores(spark):
    counts = spark.createDataFrame(
        [("P", "A", "M", "t", 3), ("P", "A", "M", None, 1), ("P", "B", "M", "u", 5), ("P", "B", "M", "t", 1)],
        "province string, neighborhood string, middle_category string, subcategory string, count long",
    )
    ranked = scoring.rank_by_volume(counts, "t").collect()
    assert [(r.neighborhood, r["count"], r.middle_category_count) for r in ranked] == [("B", 1, 6), ("A", 3, 4)]


def test_a_partitioned_table_keeps_numeric_text(spark, scratch):
    rows = spark.createDataFrame([(1, "0101"), (2, "7")], "n long, code string")
    sinks.publish_parquet(rows, f"{scratch}/codes", partition_by=["code"])
    assert_same_rows(sinks.read_published(spark, f"{scratch}/codes", rows.schema).collect(), rows.collect())


def test_the_command_line_converts_parameters_by_their_type(spark, sf001, scratch):
    main(["top_n_by_metric", "--data", sf001, "--param", "target=1984", "--param", "n=3", "--out", f"{scratch}/none"])
    assert spark.read.parquet(f"{scratch}/none").count() == 0
    with pytest.raises(ValueError, match="unknown parameter"):
        main(["clean_stores", "--data", sf001, "--param", "colour=red"])


def test_recommendations_are_the_same_from_every_starting_table(spark, sf001, scratch):
    stores, counts = f"{scratch}/stores", f"{scratch}/counts"
    ingest.publish_clean_stores(profiles.raw_stores(spark, sf001), stores)
    scores.run_subcategory_counts(spark, sf001, counts)
    expected = sorted(scores.run_recommendation_report(spark, sf001).collect())
    # There is no registry to read in the empty folder.
    assert sorted(scores.run_recommendation_report(spark, scratch, stores=stores).collect()) == expected
    assert sorted(scores.run_recommendation_report(spark, scratch, counts=counts).collect()) == expected
    assert {row.ranking for row in expected} == {"ratio", "volume", "score", "province", "best"}
    unknown = scores.run_recommendation_report(spark, scratch, province="nowhere", counts=counts)
    assert {row.ranking for row in unknown.collect()} == {"ratio", "volume", "score", "best"}
    assert scores.run_recommendation_report(spark, scratch, target="nothing", counts=counts).count() == 0
