"""Scoring jobs over a data folder holding ``store_rows.parquet``.

Each job reads the raw registry, applies standard cleaning and returns the
ranking as a lazy DataFrame.  Province and target are parameters; they default
to a Seoul ranking for set-meal restaurants.

With ``stores``, a job starts from a published table instead of the raw
registry: clean stores, or the shared counts that ``run_subcategory_counts``
publishes, which are far smaller and serve every province and target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators import scoring
from sitelens.operators.cleaning import clean_stores
from sitelens.plans.ingest import publish_clean_stores
from sitelens.schema import DEFAULT_PROVINCE, DEFAULT_TARGET, SCORE_COLUMNS, SCORE_SCHEMA
from sitelens.session import new_run_path
from sitelens.sources import sinks
from sitelens.sources.registry import read_store_rows


def load_clean_stores(
    spark: SparkSession, data_dir: str, province: str | None = None, stores: str | None = None
) -> DataFrame:
    """The cleaned registry of a data folder (lazy; Catalyst prunes unread columns).

    With ``province`` the raw scan is restricted to it first, as a plain equality the Parquet
    reader can use to skip row groups (and partitions, on a table partitioned by province).
    Scoring still filters the cleaned rows, so the result is the same either way.
    With ``stores`` the newest version of that published table is read instead.
    """
    if stores is not None:
        return sinks.read_published(spark, stores)
    raw = read_store_rows(spark, f"{data_dir}/store_rows.parquet")
    if province is not None:
        raw = raw.filter(F.col("province") == F.lit(province))
    return clean_stores(raw)


def run_rank_in_province(
    spark, data_dir, province: str = DEFAULT_PROVINCE, target: str = DEFAULT_TARGET, stores: str | None = None
):
    """One province's neighborhoods ranked by combined score against the province's own mean."""
    return scoring.rank_in_province(load_clean_stores(spark, data_dir, province, stores=stores), province, target)


def run_rank_by_score(spark, data_dir, target: str = DEFAULT_TARGET, stores: str | None = None):
    """National ranking by combined score."""
    return scoring.rank_by_score(load_clean_stores(spark, data_dir, stores=stores), target)


def run_rank_by_ratio(spark, data_dir, target: str = DEFAULT_TARGET, stores: str | None = None):
    """National ranking by the target's share of its middle category."""
    return scoring.rank_by_ratio(load_clean_stores(spark, data_dir, stores=stores), target)


def run_rank_by_volume(spark, data_dir, target: str = DEFAULT_TARGET, stores: str | None = None):
    """National ranking by middle-category size, over groups holding the target."""
    return scoring.rank_by_volume(load_clean_stores(spark, data_dir, stores=stores), target)


def run_best_per_province(spark, data_dir, target: str = DEFAULT_TARGET, stores: str | None = None):
    """Best group of each province against the national mean."""
    return scoring.best_per_province(load_clean_stores(spark, data_dir, stores=stores), target)


def run_top_k_per_province(spark, data_dir, target: str = DEFAULT_TARGET, k: int = 3, stores: str | None = None):
    """The k best groups of every province against the national mean."""
    return scoring.top_k_per_province(load_clean_stores(spark, data_dir, stores=stores), target, k)


def run_subcategory_counts(spark, data_dir, table: str | None = None):
    """Shared store counts per place, middle category and subcategory; ``table`` publishes them for other jobs."""
    counts = scoring.subcategory_counts(load_clean_stores(spark, data_dir))
    if table is None:
        return counts
    sinks.publish_parquet(counts, table, name="subcategory_counts")
    return sinks.read_published(spark, table)


def run_middle_category_totals(spark, data_dir, stores: str | None = None):
    """Store totals per place and middle category."""
    return scoring.middle_category_totals(load_clean_stores(spark, data_dir, stores=stores))


def run_mean_middle_count(
    spark, data_dir, target: str = DEFAULT_TARGET, province: str | None = DEFAULT_PROVINCE, stores: str | None = None
):
    """The scalar mean behind the market-size weight (province scope by default)."""
    return scoring.mean_middle_count(load_clean_stores(spark, data_dir, province, stores=stores), target, province)


def run_top_n_by_metric(
    spark, data_dir, province: str = DEFAULT_PROVINCE, target: str = DEFAULT_TARGET,
    metric: str = "combined_score", n: int = 10,
    stores: str | None = None,
):
    """The n best rows of a province ranking by a chosen metric."""
    clean = load_clean_stores(spark, data_dir, province, stores=stores)
    return scoring.top_n_by_metric(clean, province, target, metric, n)


def run_mean_ratio_by_category(
    spark, data_dir, province: str = DEFAULT_PROVINCE, target: str = DEFAULT_TARGET, stores: str | None = None
):
    """Mean target share per middle category over a province ranking."""
    return scoring.mean_ratio_by_category(load_clean_stores(spark, data_dir, province, stores=stores), province, target)


def publish_all_targets(scores: DataFrame, table: str) -> str:
    """Publishes the all-targets score table as a new version partitioned by subcategory.

    Rows are hash-partitioned by subcategory first, so each subcategory folder gets one file
    instead of one per task.  One writer per subcategory is safe here: the score table has
    one row per (place, middle category, subcategory), bounded by geography and taxonomy
    rather than by the number of stores, so even a dominant subcategory is a small file.
    """
    clustered = scores.repartition("subcategory")
    return sinks.publish_parquet(clustered, table, partition_by=["subcategory"], name="all_target_scores")


def run_rank_all_targets(spark, data_dir, table: str | None = None, stores: str | None = None):
    """Every subcategory's national ranking, written partitioned by subcategory and read back in rank order."""
    table = table or new_run_path(spark, "all_target_scores")
    path = publish_all_targets(scoring.score_all_targets(load_clean_stores(spark, data_dir, stores=stores)), table)
    published = spark.read.schema(SCORE_SCHEMA).parquet(path).select(*SCORE_COLUMNS)
    return published.orderBy(
        "subcategory", F.col("combined_score").desc(), "province", "neighborhood", "middle_category"
    )


def run_best_per_province_all_targets(spark, data_dir, stores: str | None = None):
    """Best group of each province for every subcategory."""
    return scoring.best_per_province_all_targets(load_clean_stores(spark, data_dir, stores=stores))


def run_rank_in_each_province(spark, data_dir, target: str = DEFAULT_TARGET, stores: str | None = None):
    """Every province's own ranking in one run."""
    return scoring.rank_in_each_province(load_clean_stores(spark, data_dir, stores=stores), target)


def run_rank_by_score_with_district(spark, data_dir, target: str = DEFAULT_TARGET):
    """National ranking keyed by district as well as neighborhood."""
    return scoring.rank_by_score_with_district(load_clean_stores(spark, data_dir), target)


def run_approx_score_quantiles(spark, data_dir, stores: str | None = None):
    """Approximate combined-score quantiles per subcategory."""
    return scoring.approx_score_quantiles(scoring.score_all_targets(load_clean_stores(spark, data_dir, stores=stores)))


def run_rank_in_province_all_targets(spark, data_dir, stores: str | None = None):
    """Every target's ranking within every province, each against its own province mean."""
    return scoring.rank_in_province_all_targets(load_clean_stores(spark, data_dir, stores=stores))


def run_target_coverage(spark, data_dir, target: str = DEFAULT_TARGET, stores: str | None = None):
    """Per province: groups, target stores and market size behind a target's ranking."""
    return scoring.target_coverage(load_clean_stores(spark, data_dir, stores=stores), target)


def run_rank_changes(spark, data_dir, target: str = DEFAULT_TARGET):
    """How the target's province rankings moved between the two newest delivery months."""
    return scoring.rank_changes(load_clean_stores(spark, data_dir), target)


def run_rank_in_each_district(spark, data_dir, target: str = DEFAULT_TARGET):
    """Every district's own neighborhood ranking for the target."""
    return scoring.rank_in_each_district(load_clean_stores(spark, data_dir), target)


def run_recommendation_report(
    spark, data_dir, province: str = DEFAULT_PROVINCE, target: str = DEFAULT_TARGET,
    stores: str | None = None, counts: str | None = None,
):
    """Cleans once, publishes clean stores and shared counts, and returns every ranking of one target.

    With ``counts``, the rankings start from that published table and nothing else is read or written.  With
    ``stores``, new counts are published from that table of clean stores, without reading the raw registry.
    """
    if counts is None:
        if stores is None:
            stores = new_run_path(spark, "clean_stores")
            publish_clean_stores(read_store_rows(spark, f"{data_dir}/store_rows.parquet"), stores)
        counts = new_run_path(spark, "subcategory_counts")
        sinks.publish_parquet(scoring.subcategory_counts(sinks.read_published(spark, stores)), counts, name="subcategory_counts")
    return scoring.recommendation_tables(sinks.read_published(spark, counts), province, target)
