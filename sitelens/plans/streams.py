"""Streaming jobs run to completion over the files present in a data folder.

Each run uses a fresh sink and checkpoint under the shared checkpoint folder and
an available-now trigger, then reads the committed result back.
"""

from __future__ import annotations

from sitelens.session import new_run_path
from sitelens.sources import hadoop_fs
from sitelens.streaming import stores, tracks


def table_files(spark, data_dir: str, name: str) -> tuple[str, str]:
    """The folder and file pattern to stream a table from, which is a folder of files or one file."""
    path = f"{data_dir}/{name}.parquet"
    return (path, "*.parquet") if hadoop_fs.is_folder(spark, path) else (data_dir, f"{name}.parquet")


def run_stream_clean_stores(spark, data_dir):
    """Streams the registry through standard cleaning into an append-only table."""
    base = new_run_path(spark, "stream_clean_stores")
    rows = stores.registry_stream(spark, *table_files(spark, data_dir, "store_rows"))
    stores.start_clean_stores_stream(rows, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/table")


def run_stream_subcategory_counts(spark, data_dir):
    """Streams the registry into the shared counts and reads the current counts."""
    base = new_run_path(spark, "stream_subcategory_counts")
    rows = stores.registry_stream(spark, *table_files(spark, data_dir, "store_rows"))
    stores.start_subcategory_counts_stream(rows, f"{base}/updates", f"{base}/checkpoint").awaitTermination()
    return stores.current_counts(spark, f"{base}/updates")


def run_stream_track_catalog(spark, data_dir):
    """Streams stored search pages into the catalog table."""
    base = new_run_path(spark, "stream_track_catalog")
    pages = tracks.pages_stream(spark, *table_files(spark, data_dir, "track_pages"))
    tracks.start_track_catalog_stream(pages, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/table")
