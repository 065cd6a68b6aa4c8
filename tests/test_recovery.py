"""Jobs that are stopped, rerun or fed unusual deliveries; all rows are made up."""

from __future__ import annotations

import csv
import io
import os
import zipfile

import pytest

from helpers import assert_same_rows
from sitelens.operators import profiling
from sitelens.operators.tracks import CATALOG_COLUMNS, catalog_rows
from sitelens.plans import ingest, scores, streams
from sitelens.sources import hadoop_fs, registry
from sitelens.sources.zip_csv import zip_csv_scan
from sitelens.streaming import stores, tracks

HEADER = ["store_id", "store_name", "province", "neighborhood", "middle_category", "subcategory", "longitude", "latitude",
          "industry_code", "industry_name"]


def deliver(folder: str, members: dict[str, list[list[str]]]) -> str:
    os.makedirs(folder, exist_ok=True)
    with zipfile.ZipFile(f"{folder}/delivery.zip", "w") as archive:
        for name, rows in members.items():
            text = io.StringIO()
            csv.writer(text).writerows(rows)
            archive.writestr(name, text.getvalue())
    return folder


def store(name: str, province: str, neighborhood: str = "가동") -> list[str]:
    return [name, name, province, neighborhood, "한식", "가정식백반", "127.0", "37.5", "I1", "식당"]


def test_scheduled_run_ranks_rows_of_malformed_files(spark, scratch):
    seoul = "서울특별시"
    folder = deliver(f"{scratch}/in", {
        "storeinfo_open_서울_202409.csv": [HEADER, store("a", seoul), store("b", "경기도")],
        "storeinfo_서울.csv": [HEADER, store("c", seoul)],
    })
    run = ingest.quarterly_refresh_and_rank(spark, folder, f"{scratch}/q", "2024Q3", seoul, "가정식백반")
    assert [row["count"] for row in spark.read.parquet(run["ranking"]).collect()] == [2]
    with pytest.raises(ValueError, match="other parameters"):
        ingest.quarterly_refresh_and_rank(spark, folder, f"{scratch}/q", "2024Q3", "경기도", "가정식백반")


def test_half_written_manifests_are_not_read(spark, scratch):
    hadoop_fs.write_text(spark, f"{scratch}/published/2024Q2.json", '{"run_id": "2024Q2"}' + " " * (1 << 21))
    hadoop_fs.write_text(spark, f"{scratch}/published/2024Q3.json.x.partial", '{"run')
    assert ingest.published_run(spark, scratch) == {"run_id": "2024Q2"}
    with pytest.raises(FileExistsError):
        hadoop_fs.write_text(spark, f"{scratch}/published/2024Q2.json", "{}")


def test_members_are_read_by_tasks_of_their_own(spark, scratch):
    folder = deliver(f"{scratch}/in", {f"m{i}.csv": [["a", "b"], [f"{i}", 'x, "y"\nz']] for i in range(17)})
    rows = zip_csv_scan(spark, folder)
    assert sum(1 for part in rows.rdd.glom().collect() if part) == 17
    assert {(row.a, row.b) for row in rows.collect()} == {(str(i), 'x, "y"\nz') for i in range(17)}


def test_members_with_korean_and_english_headers_load_together(spark, scratch):
    folder = deliver(f"{scratch}/in", {
        "storeinfo_open_서울_202409.csv": [["상가업소번호", "상호명"], ["S1", "a"]],
        "storeinfo_open_부산_202409.csv": [["store_id", "store_name"], ["S2", "b"]],
    })
    table, _ = ingest.snapshot_from_archives(spark, folder)
    assert {(row.store_id, row.store_name) for row in table.collect()} == {("S1", "a"), ("S2", "b")}


def test_published_scores_keep_numeric_names_as_text(spark, scratch, sf001):
    raw = spark.read.parquet(f"{sf001}/store_rows.parquet")
    raw.limit(500).drop("subcategory").selectExpr("*", "'0101' as subcategory").write.parquet(f"{scratch}/a/store_rows.parquet")
    raw.limit(0).write.parquet(f"{scratch}/b/store_rows.parquet")
    assert {row.subcategory for row in scores.run_rank_all_targets(spark, f"{scratch}/a").collect()} == {"0101"}
    assert scores.run_rank_all_targets(spark, f"{scratch}/b").count() == 0


def test_scans_read_partition_columns_and_names_with_brackets(spark, scratch):
    spark.createDataFrame([("a", "seoul")], "x string, region string").write.partitionBy("region").parquet(f"{scratch}/t")
    assert registry.parquet_scan(spark, f"{scratch}/t").collect() == [("a", "seoul")]
    with open(f"{scratch}/part[1].csv", "w") as file:
        file.write("store_id\nS1\n")
    assert [row.store_id for row in registry.csv_scan(spark, scratch).collect()] == ["S1"]


def test_streams_read_tables_of_several_files(spark, scratch, odd):
    for name in ("store_rows", "track_pages"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for run in (streams.run_stream_clean_stores, streams.run_stream_subcategory_counts, streams.run_stream_track_catalog):
        assert_same_rows(run(spark, scratch).collect(), run(spark, odd).collect())


def test_compaction_leaves_out_half_written_batches(spark, scratch, odd):
    raw = spark.read.parquet(f"{odd}/store_rows.parquet")
    raw.write.parquet(f"{scratch}/in")
    sink, checkpoint, compacted = (f"{scratch}/{name}" for name in ("updates", "checkpoint", "compacted"))
    stores.start_subcategory_counts_stream(stores.registry_stream(spark, f"{scratch}/in"), sink, checkpoint).awaitTermination()
    before = stores.current_counts(spark, sink)
    key = before.drop("count").limit(2).collect()
    late = spark.createDataFrame([(*row, 1000, 99) for row in key], f"{before.drop('count').schema.simpleString()[7:-1]}, count long, batch_id long")
    late.limit(1).write.mode("append").partitionBy("batch_id").parquet(sink)
    stores.compact_counts(spark, sink, compacted, checkpoint)
    late.subtract(late.limit(1)).write.mode("append").partitionBy("batch_id").parquet(sink)
    assert stores.current_counts(spark, sink, compacted).where("count = 1000").count() == 2


def test_track_stream_survives_a_restart(spark, scratch, odd):
    pages = spark.read.parquet(f"{odd}/track_pages.parquet")
    for part in range(2):
        pages.where(f"request_id % 2 = {part}").write.mode("append").parquet(f"{scratch}/in")
        for _ in range(2):
            rows = tracks.pages_stream(spark, f"{scratch}/in")
            tracks.start_track_catalog_stream(rows, f"{scratch}/table", f"{scratch}/checkpoint").awaitTermination()
    expected = catalog_rows(pages).select(*CATALOG_COLUMNS, "query_year")
    assert_same_rows(spark.read.parquet(f"{scratch}/table").collect(), expected.collect())


def test_profiles_avoid_expanding_and_sorting_the_table(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/store_rows.parquet")

    def plan(df) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    sketches = plan(profiling.approx_distinct_profile(raw))
    assert "Expand" not in sketches and "Generate explode" not in sketches
    assert plan(profiling.preview_rows(raw, columns=["store_id"])).count("TakeOrderedAndProject") >= 2
