"""Structured Streaming job that flattens track search pages into the catalog as pages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sitelens.operators.tracks import CATALOG_COLUMNS, catalog_rows


def pages_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stored search pages matching ``file_glob`` in ``folder`` as a stream (schema from their footers)."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_track_catalog_stream(
    pages: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Appends the catalog rows of every arriving page, with its search year (exactly-once file sink)."""
    rows = catalog_rows(pages).select(*CATALOG_COLUMNS, "query_year")
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)
