"""Streaming jobs: results equal the batch queries, and a restart loses and repeats nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from helpers import assert_same_rows
from sitelens.operators.cleaning import clean_stores
from sitelens.operators.scoring import subcategory_counts
from sitelens.streaming import stores


def split_registry(spark, sf_dir: str, folder: str, parts: int) -> list:
    """The registry cut into delivery-sized pieces that together hold every row once."""
    raw = spark.read.parquet(f"{sf_dir}/store_rows.parquet")
    pieces = [raw.filter(F.col("ingest_seq") % parts == i) for i in range(parts)]
    return pieces


def test_clean_stream_survives_a_restart(spark, scratch, odd):
    pieces = split_registry(spark, odd, f"{scratch}/in", 3)
    for i in range(2):
        pieces[i].write.parquet(f"{scratch}/in/part{i}")
    sink, checkpoint = f"{scratch}/clean", f"{scratch}/ckpt"
    schema = spark.read.parquet(f"{odd}/store_rows.parquet").schema

    def run():
        rows = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
            "recursiveFileLookup", True).parquet(f"{scratch}/in")
        stores.start_clean_stores_stream(rows, sink, checkpoint).awaitTermination()

    run()
    pieces[2].write.parquet(f"{scratch}/in/part2")
    run()
    run()
    expected = clean_stores(spark.read.parquet(f"{odd}/store_rows.parquet")).select(*stores.STREAM_CLEAN_COLUMNS)
    assert_same_rows(spark.read.parquet(sink).collect(), expected.collect())


def test_count_stream_survives_a_restart(spark, scratch, odd):
    pieces = split_registry(spark, odd, f"{scratch}/in", 2)
    pieces[0].write.parquet(f"{scratch}/in/part0")
    sink, checkpoint = f"{scratch}/updates", f"{scratch}/ckpt"
    schema = spark.read.parquet(f"{odd}/store_rows.parquet").schema

    def run():
        rows = spark.readStream.schema(schema).option("recursiveFileLookup", True).parquet(f"{scratch}/in")
        stores.start_subcategory_counts_stream(rows, sink, checkpoint).awaitTermination()

    run()
    stores.compact_counts(spark, sink, f"{scratch}/compacted", checkpoint)
    pieces[1].write.parquet(f"{scratch}/in/part1")
    run()
    expected = subcategory_counts(clean_stores(spark.read.parquet(f"{odd}/store_rows.parquet"))).collect()
    assert_same_rows(stores.current_counts(spark, sink).collect(), expected)
    assert_same_rows(stores.current_counts(spark, sink, f"{scratch}/compacted").collect(), expected)
    stores.compact_counts(spark, sink, f"{scratch}/compacted", checkpoint)
    assert_same_rows(stores.current_counts(spark, sink, f"{scratch}/compacted").collect(), expected)
