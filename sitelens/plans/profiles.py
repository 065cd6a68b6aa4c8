"""Profiling and audit jobs over a data folder holding ``store_rows.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.operators import profiling
from sitelens.operators.cleaning import clean_stores, dedup_first_by, fill_zero_codes, integrate_clean
from sitelens.operators.snapshots import flag_latest, merge_latest, snapshot_changes, snapshot_rows
from sitelens.plans.ingest import integrate_and_clean, publish_clean_stores, read_latest_stores
from sitelens.plans.ingest import upsert_latest_stores
from sitelens.plans.scores import load_clean_stores
from sitelens.schema import ZONE_CENTRAL, ZONE_LAT_MIN, ZONE_LON_MIN, ZONE_OTHER
from sitelens.session import new_run_path
from sitelens.sources import sinks
from sitelens.sources.registry import read_store_rows
from sitelens.sources.sinks import read_csv_export


def raw_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_store_rows(spark, f"{data_dir}/store_rows.parquet")


def run_table_shape(spark, data_dir):
    """Columns, types and row counts of the raw registry and of its cleaned form."""
    raw = raw_stores(spark, data_dir)
    return profiling.table_shape(spark, {"raw": raw, "clean": clean_stores(raw)})


def run_null_profile(spark, data_dir):
    """Missing values per raw registry column."""
    return profiling.null_profile(raw_stores(spark, data_dir))


def run_null_profile_by_file(spark, data_dir):
    """Missing values per raw registry column, per delivered file."""
    return profiling.null_profile(raw_stores(spark, data_dir), by=["source_file"])


def run_approx_distinct_profile(spark, data_dir):
    """Approximate distinct values per raw registry column."""
    return profiling.approx_distinct_profile(raw_stores(spark, data_dir))


def run_distinct_values(spark, data_dir):
    """Distinct major categories, NULL included."""
    return profiling.distinct_values(raw_stores(spark, data_dir), "major_category")


def run_value_counts(spark, data_dir):
    """Stores per zone label among cleaned stores."""
    return profiling.value_counts(load_clean_stores(spark, data_dir), "zone", "stores")


def run_dedup_by_store_id(spark, data_dir):
    """The first loaded row of each store id."""
    raw = raw_stores(spark, data_dir).select("store_id", "store_name", "source_file", "ingest_seq")
    return dedup_first_by(raw, "store_id", "ingest_seq")


def run_duplicate_count(spark, data_dir):
    """Rows removed by store-id deduplication."""
    return profiling.duplicate_count(raw_stores(spark, data_dir), "store_id")


def run_invalid_coordinates(spark, data_dir):
    """Rows with a present, out-of-range coordinate."""
    return profiling.invalid_coordinates(raw_stores(spark, data_dir))


def run_missing_coordinates(spark, data_dir):
    """Counts of missing or unreadable coordinates, apart from outliers."""
    return profiling.missing_coordinates(raw_stores(spark, data_dir))


def run_top_industries(spark, data_dir, n: int = 10, province: str | None = None):
    """The n most frequent standard industry names among cleaned stores."""
    clean = load_clean_stores(spark, data_dir)
    if province is not None:
        clean = clean.filter(F.col("province") == F.lit(province))
    return profiling.top_values(clean, "industry_name", n, "stores").select(
        F.col("rank").cast("int"), "industry_name", "stores"
    )


def run_preview_rows(spark, data_dir, n: int = 5):
    """First and last n raw rows in load order."""
    return profiling.preview_rows(
        raw_stores(spark, data_dir), n, "ingest_seq", ["store_id", "store_name", "source_file"]
    ).select("end", F.col("pos").cast("int"), "ingest_seq", "store_id", "store_name", "source_file")


def run_fill_zero_codes(spark, data_dir):
    """Lot, road, building and old postal numbers as integers, missing as zero."""
    raw = raw_stores(spark, data_dir).select(
        "ingest_seq", "lot_main_no", "road_code", "building_main_no", "old_postal_code"
    )
    return fill_zero_codes(raw)


def run_file_region_slugs(spark, data_dir):
    """Region token, slug and row count per delivered file."""
    return profiling.file_region_slugs(raw_stores(spark, data_dir))


def run_file_row_counts(spark, data_dir):
    """Rows, distinct ids and repeated lines per delivered file."""
    return profiling.file_row_counts(raw_stores(spark, data_dir))


def run_zone_counts_by_province(spark, data_dir):
    """Central versus other stores per province."""
    return profiling.zone_counts_by_province(load_clean_stores(spark, data_dir))


def run_ambiguous_subcategories(spark, data_dir):
    """Subcategories filed under more than one middle category."""
    return profiling.ambiguous_subcategories(load_clean_stores(spark, data_dir))


def run_neighborhood_name_collisions(spark, data_dir):
    """Neighborhood names shared by several districts of one province."""
    return profiling.neighborhood_name_collisions(load_clean_stores(spark, data_dir))


def run_store_centroids(spark, data_dir):
    """Mean store coordinates per province and per neighborhood."""
    return profiling.store_centroids(load_clean_stores(spark, data_dir))


def run_classify_zone(
    spark, data_dir, lat_min: float = ZONE_LAT_MIN, lon_min: float = ZONE_LON_MIN,
    central: str = ZONE_CENTRAL, other: str = ZONE_OTHER,
):
    """Quadrant zone label per cleaned store, thresholds and labels as parameters."""
    return profiling.classify_zone_table(load_clean_stores(spark, data_dir), lat_min, lon_min, central, other)


def run_latest_store_per_id(spark, data_dir):
    """One current row per store id across quarterly snapshots, newest snapshot first."""
    current = merge_latest(snapshot_rows(raw_stores(spark, data_dir)))
    return flag_latest(current).drop("ingest_seq")


def run_clean_stores(spark, data_dir, table: str | None = None):
    """Standard cleaning published as a Parquet table (default: under the shared checkpoint folder)."""
    table = table or new_run_path(spark, "clean_stores")
    publish_clean_stores(raw_stores(spark, data_dir), table)
    return sinks.read_published(spark, table)


def run_integrate_and_clean(spark, data_dir, out_dir: str | None = None):
    """Integration cleaning with deduplication: CSV export and audit reports, returning the exported rows.

    The rows are read back from the CSV export with the clean schema; cleaning leaves no empty
    text (it is a null token), so the export round-trips exactly.
    """
    raw = raw_stores(spark, data_dir)
    out_dir = out_dir or new_run_path(spark, "integrate_and_clean")
    integrate_and_clean(spark, raw, out_dir)
    return read_csv_export(spark, f"{out_dir}/stores", integrate_clean(raw).schema)


def run_latest_store_per_id_table(spark, data_dir, table: str | None = None):
    """Upserts the registry into a current-store table keyed by store id and reads it back."""
    table = table or new_run_path(spark, "latest_stores")
    upsert_latest_stores(spark, raw_stores(spark, data_dir), table)
    return read_latest_stores(spark, table)


def run_snapshot_changes(spark, data_dir, old_month: str | None = None, new_month: str | None = None):
    """Stores opened, closed or changed between two delivery months (default: the two newest)."""
    return snapshot_changes(raw_stores(spark, data_dir), old_month, new_month)
