"""Track catalog jobs over a data folder holding ``track_pages.parquet`` and ``audio_features.parquet``."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from sitelens.operators import tracks
from sitelens.operators.components import written
from sitelens.operators.track_index import NEIGHBORS, measured_points, track_neighbors
from sitelens.session import new_run_path
from sitelens.sources import sinks

log = logging.getLogger("sitelens")

DEFAULT_YEAR = 2023


def track_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/track_pages.parquet")


def audio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/audio_features.parquet")


def run_explode_track_pages(spark, data_dir):
    """One row per track item across all stored pages."""
    return tracks.explode_track_pages(track_pages(spark, data_dir))


def publish_track_catalog(catalog: DataFrame, out_dir: str) -> dict[str, str]:
    """Writes the catalog as Parquet, then the same stored rows as UTF-8 CSV (header, no index).

    The CSV is written from the Parquet output, so both hold the same rows and the pages are
    parsed once.
    """
    spark = catalog.sparkSession
    csv_path, parquet_path = f"{out_dir}/csv", f"{out_dir}/parquet"
    catalog.write.mode("errorifexists").parquet(parquet_path)
    sinks.write_csv(spark.read.parquet(parquet_path), csv_path)
    return {"csv": csv_path, "parquet": parquet_path}


def run_track_catalog(spark, data_dir, year: int = DEFAULT_YEAR, out_dir: str | None = None):
    """The year's four-column track table, written as CSV and Parquet; unreadable pages are reported."""
    seen = Observation("track_catalog_pages")
    catalog = tracks.track_catalog(track_pages(spark, data_dir), year, seen)
    paths = publish_track_catalog(catalog, out_dir or new_run_path(spark, "track_catalog"))
    figures = seen.get
    if figures.get("unreadable"):
        log.warning("track_catalog: %d of %d page(s) for year %d were unreadable and skipped",
                    figures["unreadable"], figures["pages"], year)
    return spark.read.parquet(paths["parquet"])


def run_track_audio_features(spark, data_dir, year: int = DEFAULT_YEAR):
    """The year's catalog joined with the latest audio features of each track."""
    catalog = tracks.track_catalog(track_pages(spark, data_dir), year)
    return tracks.track_audio_features(catalog, audio_features(spark, data_dir))


def most_popular_title(pages: DataFrame, features: DataFrame) -> DataFrame:
    """One-row table: the title of the most popular listed track that has audio features (ties by id)."""
    items = tracks.explode_track_pages(pages).filter(F.col("track_name").isNotNull())
    complete = F.lit(True)
    for m in tracks.SIMILARITY_FEATURES:
        complete = complete & F.col(m).isNotNull()
    with_features = tracks.latest_audio_features(features).filter(complete).select("track_id")
    candidates = items.join(with_features, "track_id", "left_semi")
    return candidates.orderBy(F.col("popularity").desc_nulls_last(), "track_id").limit(1).select("track_name")


def run_similar_tracks(spark, data_dir, title: str | None = None, n: int = 10):
    """The n tracks most similar in audio features to a title (default: the most popular track with features)."""
    pages = track_pages(spark, data_dir)
    features = audio_features(spark, data_dir)
    if title is None:
        first = most_popular_title(pages, features).first()
        title = "" if first is None else first["track_name"]
    return tracks.similar_tracks(tracks.catalog_rows(pages), features, title, n)


def run_track_neighbors(spark, data_dir, neighbors: int = NEIGHBORS):
    """The most similar tracks of every listed track with audio features."""
    listed = tracks.explode_track_pages(track_pages(spark, data_dir))
    return track_neighbors(written(measured_points(listed, audio_features(spark, data_dir)), "track-measures"), neighbors)
