"""Location jobs over a data folder: distances between current stores, and what places have and lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sitelens.operators import geo, markets, spatial
from sitelens.operators.closures import closure_risk
from sitelens.operators.components import written
from sitelens.operators.history import delivery_descriptions, store_history
from sitelens.operators.matches import RELISTED_DISTANCE_M, old_and_new_stores, relisted_stores
from sitelens.operators.repairs import repair_coordinates
from sitelens.operators.snapshots import flag_latest, merge_latest, snapshot_rows
from sitelens.plans.reports import geocode_responses
from sitelens.plans.scores import load_clean_stores
from sitelens.session import new_run_path
from sitelens.sources import sinks
from sitelens.sources.registry import read_store_rows


def latest_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per store id of the registry, with ``in_latest``."""
    return flag_latest(merge_latest(snapshot_rows(read_store_rows(spark, f"{data_dir}/store_rows.parquet"))))


def located_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stores with a valid point, written once for the steps that follow."""
    return written(spatial.current_stores(latest_stores(spark, data_dir)), "located-stores")


def run_nearby_competition(spark, data_dir, radius_m: float = spatial.WALKING_DISTANCE_M):
    """Competitors and all stores within walking distance of every current store."""
    return spatial.nearby_competition(located_stores(spark, data_dir), radius_m)


def run_trade_areas(
    spark, data_dir, radius_m: float = spatial.WALKING_DISTANCE_M, least_stores: int = spatial.TRADE_AREA_STORES
):
    """The trade area of every current store."""
    return spatial.trade_areas(located_stores(spark, data_dir), radius_m, least_stores)


def run_complementary_businesses(spark, data_dir, radius_m: float = spatial.NEIGHBOR_DISTANCE_M):
    """Kinds of business that settle next to each other more often than usual."""
    return spatial.complementary_businesses(located_stores(spark, data_dir), radius_m)


def run_market_gaps(spark, data_dir, stores: str | None = None):
    """Missing and scarce kinds of business in every neighborhood; ``stores`` is a published table to start from."""
    return markets.market_gaps(load_clean_stores(spark, data_dir, stores=stores))


def run_neighborhood_density(spark, data_dir, stores: str | None = None):
    """Stores per square kilometre of every neighborhood; ``stores`` is a published table of clean stores."""
    areas = spark.read.parquet(f"{data_dir}/neighborhood_areas.parquet")
    return markets.neighborhood_density(load_clean_stores(spark, data_dir, stores=stores), areas)


def run_closure_risk(spark, data_dir):
    """How likely each kind of business is to close in each province by the next delivery."""
    return closure_risk(read_store_rows(spark, f"{data_dir}/store_rows.parquet"))


def run_repair_coordinates(spark, data_dir, placed: str | None = None, quarantine: str | None = None):
    """Places stores without valid coordinates; publishes those placed and, apart, those that cannot be."""
    gazetteer = geo.gazetteer_from_responses(geocode_responses(spark, data_dir))
    raw = read_store_rows(spark, f"{data_dir}/store_rows.parquet")
    repaired = written(repair_coordinates(raw, gazetteer), "repaired-coordinates")
    sinks.publish_parquet(repaired.where("source is not null"), placed or new_run_path(spark, "placed_stores"), name="placed_stores")
    sinks.publish_parquet(
        repaired.where("source is null"), quarantine or new_run_path(spark, "unplaced_stores"), name="unplaced_stores"
    )
    return repaired


def merge_delivery(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Merges delivered rows into the history kept under ``table``, and returns the new history.

    What each delivery said of a store is kept in ``<table>/descriptions``, and ``<table>/history`` is made from all of
    it, so a late older delivery corrects what newer ones gave.  Both are replaced only when complete, and merging the
    same rows again changes nothing, so a stopped run is simply repeated.
    """
    kept = f"{table}/descriptions"
    stored = [sinks.read_published(spark, kept)] if sinks.latest_version(spark, kept) else []
    sinks.publish_parquet(delivery_descriptions(rows, *stored), kept, name="store_descriptions")
    sinks.publish_parquet(store_history(sinks.read_published(spark, kept)), f"{table}/history", name="store_history")
    return sinks.read_published(spark, f"{table}/history")


def run_store_history(spark, data_dir, table: str | None = None):
    """Every store's history across the deliveries in the registry, merged into a stored table."""
    rows = snapshot_rows(read_store_rows(spark, f"{data_dir}/store_rows.parquet"))
    return merge_delivery(spark, rows, table or new_run_path(spark, "store_history"))


def run_store_matches(spark, data_dir, radius_m: float = RELISTED_DISTANCE_M):
    """Stores that left the registry, with those that the newest delivery lists near by under a new id and a similar name."""
    rows = snapshot_rows(read_store_rows(spark, f"{data_dir}/store_rows.parquet"))
    return relisted_stores(*old_and_new_stores(rows), radius_m)
