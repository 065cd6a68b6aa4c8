"""Structured Streaming jobs that keep the clean store table and the shared counts up to date.

Registry rows arrive as files.  Each job reads them with the file stream source
and keeps its progress in a checkpoint folder, so a stopped job restarts where
it left off with nothing lost or written twice:

* the clean table uses the Parquet file sink, whose commit log makes appends
  exactly-once;
* the counts are a stateful aggregation (state checkpointed with the query)
  whose updated rows are appended per micro-batch into a folder per batch id; a
  replayed batch rewrites the same rows, readers take each key's row from the
  newest batch, and a compaction step folds old batches into a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sitelens.operators.cleaning import clean_stores
from sitelens.schema import GROUP_KEYS
from sitelens.sources import hadoop_fs, sinks

STREAM_CLEAN_COLUMNS = (
    "store_name", "branch_name", "province", "neighborhood", "middle_category", "subcategory",
    "longitude", "latitude", "ingest_seq", "zone",
)
COUNT_KEYS = (*GROUP_KEYS, "subcategory")


def registry_stream(
    spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Registry Parquet files matching ``file_glob`` in ``folder`` as a stream (schema from their footers)."""
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def start_clean_stores_stream(
    rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Cleans streamed registry rows and appends them to a Parquet table (exactly-once file sink)."""
    clean = clean_stores(rows).select(*STREAM_CLEAN_COLUMNS)
    writer = clean.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink)


def _append_updates(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        tagged.write.mode("append").partitionBy("batch_id").parquet(sink)

    return write


def start_subcategory_counts_stream(
    rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintains store counts per (province, neighborhood, middle category, subcategory) from a stream.

    The aggregation's state lives in the checkpoint; each micro-batch appends the keys it
    changed, with their new totals and the batch id, to ``sink``.
    """
    counts = clean_stores(rows).groupBy(*COUNT_KEYS).agg(F.count(F.lit(1)).alias("count"))
    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_append_updates(sink))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest_per_key(updates: DataFrame) -> DataFrame:
    latest = F.max(F.struct("batch_id", "count")).alias("_u")
    return updates.groupBy(*COUNT_KEYS).agg(latest).select(
        *COUNT_KEYS, F.col("_u.batch_id").alias("batch_id"), F.col("_u.count").alias("count")
    )


def _updates_since_snapshot(spark: SparkSession, sink: str, compacted: str | None) -> DataFrame:
    """Update rows, with the newest compacted snapshot standing in for the batches it covers."""
    columns = [*COUNT_KEYS, "count", "batch_id"]
    updates = spark.read.parquet(sink).select(*columns)
    if compacted is None or sinks.latest_version(spark, compacted) is None:
        return updates
    snapshot = sinks.read_published(spark, compacted).select(*columns)
    through = snapshot.agg(F.max("batch_id")).first()[0]
    if through is None:
        return updates
    return snapshot.unionByName(updates.filter(F.col("batch_id") > F.lit(through)))


def current_counts(spark: SparkSession, sink: str, compacted: str | None = None) -> DataFrame:
    """The latest count of every key (newest batch wins; a replayed batch repeats identical rows).

    With ``compacted`` (a table published by :func:`compact_counts`), only the update batches
    after the snapshot are read; the batch folders before it are pruned by partition.
    """
    return _latest_per_key(_updates_since_snapshot(spark, sink, compacted)).select(*COUNT_KEYS, "count")


def compact_counts(spark: SparkSession, sink: str, compacted: str, checkpoint: str) -> str:
    """Folds the appended updates into a published snapshot of the current counts.

    Only batches that the stream's ``checkpoint`` lists as committed are folded in: a later one
    may be half written, and is read from its own folder once the stream has written it again.

    Each row keeps the batch id of its latest update, so later reads combine the snapshot with
    the newer batches only.  Returns the published version path.
    """
    committed = [int(name) for name in hadoop_fs.list_names(spark, f"{checkpoint}/commits") if name.isdigit()]
    updates = _updates_since_snapshot(spark, sink, compacted).filter(F.col("batch_id") <= max(committed, default=-1))
    latest = _latest_per_key(updates)
    return sinks.publish_parquet(latest, compacted, name="subcategory_counts")
