"""Publishing, refresh, the scheduled run and the snapshot merge: replacement only after success, reruns."""

from __future__ import annotations

import json
import os
import zipfile

from pyspark.sql import functions as F

from sitelens.operators.snapshots import CURRENT_COLUMNS, snapshot_changes
from sitelens.plans import ingest
from sitelens.sources import sinks


def test_readers_see_only_complete_versions(spark, scratch):
    table = f"{scratch}/t"
    first = sinks.publish_parquet(spark.range(3), table)
    os.makedirs(f"{table}/v9999999999999999-stopped")
    with open(f"{table}/v9999999999999999-stopped/part-0.parquet", "w") as f:
        f.write("half written")
    assert sinks.latest_version(spark, table) == first
    second = sinks.publish_parquet(spark.range(5), table)
    assert sinks.latest_version(spark, table) in (second,)
    assert sinks.read_published(spark, table).count() == 5


def make_archive(path: str, members: dict[str, str]) -> None:
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)


HEADER = "store_id,store_name,industry_code,industry_name,province,neighborhood,middle_category,subcategory,"
HEADER += "longitude,latitude,ingest_seq\r\n"


def delivery(folder: str) -> None:
    os.makedirs(folder, exist_ok=True)
    make_archive(f"{folder}/a.zip", {
        "storeinfo_open_서울_202409.csv": HEADER
        + "S1,a,I,N,서울특별시,가동,한식,가정식백반,127.0,37.6,1\r\n"
        + "S2,b,I,N,서울특별시,가동,한식,기타,127.0,37.6,2\r\n",
        "storeinfo_경기.csv": HEADER + "S3,c,I,N,경기도,나동,한식,가정식백반,127.0,37.6,3\r\n",
    })
    make_archive(f"{folder}/b.zip", {
        "storeinfo_open_서울_202406.csv": HEADER + "S4,d,I,N,서울특별시,나동,한식,가정식백반,127.0,37.6,4\r\n",
        "storeinfo_open_세종시_202409.csv": HEADER + "S5,e,I,N,세종특별자치시,다동,한식,기타,127.0,36.6,5\r\n",
    })


def test_refresh_lists_rejected_files_and_partitions_by_region(spark, scratch):
    delivery(f"{scratch}/in")
    path, rejected = ingest.refresh_snapshot(spark, f"{scratch}/in", f"{scratch}/raw")
    assert rejected == ["storeinfo_경기.csv"]
    table = spark.read.parquet(path)
    got = sorted((r["store_id"], r["region"], r["ingest_seq"]) for r in table.collect())
    assert got == [("S1", "seoul", 1), ("S2", "seoul", 2), ("S4", "seoul", 4), ("S5", "세종시", 5)]
    listed = sorted(n for n in os.listdir(path.removeprefix("file:")) if not n.startswith("."))
    assert listed == ["_SUCCESS", "region=seoul", "region=세종시"]
    again, _ = ingest.refresh_snapshot(spark, f"{scratch}/in", f"{scratch}/raw")
    assert sorted(map(tuple, spark.read.parquet(again).collect())) == sorted(map(tuple, table.collect()))


def test_refresh_drops_index_columns(spark, scratch):
    os.makedirs(f"{scratch}/in")
    with zipfile.ZipFile(f"{scratch}/in/one.zip", "w") as archive:
        archive.writestr("storeinfo_open_서울_202409.csv", ",store_id,Unnamed: 5\n0,S1,x\n")
        archive.writestr("storeinfo_open_부산_202409.csv", "store_id,store_name\nS2,a\n")
    table, _ = ingest.snapshot_from_archives(spark, f"{scratch}/in")
    assert set(table.columns) == {"store_id", "store_name", "source_file", "region", "ingest_seq"}
    assert sorted(map(tuple, table.select("store_id", "store_name").collect())) == [("S1", None), ("S2", "a")]


def test_scheduled_run_resumes_and_publishes_once_complete(spark, scratch):
    delivery(f"{scratch}/in")
    base = f"{scratch}/q"
    first = ingest.quarterly_refresh_and_rank(spark, f"{scratch}/in", base, "2024Q3", "서울특별시", "가정식백반")
    assert ingest.published_run(spark, base) == first
    resumed = ingest.quarterly_refresh_and_rank(spark, f"{scratch}/in", base, "2024Q3", "서울특별시", "가정식백반")
    assert resumed == first
    ranking = spark.read.parquet(first["ranking"]).collect()
    assert [(r["neighborhood"], r["count"], r["middle_category_count"]) for r in ranking] == [
        ("가동", 1, 2), ("나동", 1, 1)
    ]
    manifest = json.loads(open(f"{base}/published/2024Q3.json", encoding="utf-8").read())
    assert manifest["run_id"] == "2024Q3"


def test_snapshot_merge_is_idempotent_and_order_free(spark, scratch):
    raw = spark.createDataFrame(
        [
            ("S1", "old", "storeinfo_open_서울_202406.csv", 10),
            ("S1", "new", "storeinfo_open_서울_202409.csv", 2),
            ("S2", "gone", "storeinfo_open_서울_202406.csv", 11),
            (None, "no id", "storeinfo_open_서울_202409.csv", 12),
            ("S3", "no month", "storeinfo_경기.csv", 13),
        ],
        "store_id string, store_name string, source_file string, ingest_seq long",
    )
    for c in CURRENT_COLUMNS:
        if c not in raw.columns and c != "snapshot_month":
            raw = raw.withColumn(c, F.lit(None).cast("string"))
    table = f"{scratch}/latest"
    ingest.upsert_latest_stores(spark, raw, table)
    once = sorted(map(tuple, ingest.read_latest_stores(spark, table).collect()))
    ingest.upsert_latest_stores(spark, raw.filter(F.col("source_file").contains("202406")), table)
    twice = sorted(map(tuple, ingest.read_latest_stores(spark, table).collect()))
    assert once == twice
    got = {r["store_id"]: (r["store_name"], r["snapshot_month"], r["in_latest"])
           for r in ingest.read_latest_stores(spark, table).collect()}
    assert got == {"S1": ("new", "202409", True), "S2": ("gone", "202406", False)}


def test_integration_job_writes_csv_and_reports(spark, scratch, sf001):
    raw = spark.read.parquet(f"{sf001}/store_rows.parquet")
    figures = ingest.integrate_and_clean(spark, raw, f"{scratch}/out")
    assert figures["duplicates_removed"] > 0 and figures["out_of_range"] > 0
    back = spark.read.option("header", True).csv(f"{scratch}/out/stores")
    assert "zone" in back.columns and "store_id" not in back.columns
    assert sorted(os.listdir(f"{scratch}/out/reports")) == ["duplicates", "missing", "out_of_range", "shape"]


def test_integration_job_reads_its_input_once_for_figures_and_once_for_the_export(spark, scratch):
    # Made-up stores: repeated and missing ids, a missing name, null tokens and wrong coordinates.
    rows = [
        ("S1", "a", "I1", "food", "127.0", "37.5", 1),
        ("S1", "a again", "I1", "food", "127.0", "37.5", 2),
        (None, "b", "I1", "food", "127.0", "37.5", 3),
        (None, "c", "I1", "food", "127.0", "37.5", 4),
        ("S2", None, "I1", "food", "127.0", "37.5", 5),
        ("S3", "d", "NaN", "food", "127.0", "37.5", 6),
        ("S4", "e", "I1", "food", "1270", "37.5", 7),
        ("S5", "", "I1", "food", None, "137.5", 8),
    ]
    columns = "store_id string, store_name string, industry_code string, industry_name string, longitude string, latitude string"
    table = spark.createDataFrame(rows, f"{columns}, ingest_seq long").withColumn("branch_name", F.lit(None).cast("string"))
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    figures = ingest.integrate_and_clean(spark, table.mapInArrow(counted, table.schema), f"{scratch}/out")
    assert read.value == 2 * len(rows)
    assert figures == {"rows_in": 8, "rows_out": 2, "duplicates_removed": 2, "out_of_range": 2}
    assert spark.read.json(f"{scratch}/out/reports/duplicates").select("rows", "kept", "removed").collect() == [(5, 3, 2)]
    assert ingest.integrate_and_clean(spark, table.limit(0), f"{scratch}/none") == dict.fromkeys(figures, 0)


def test_snapshot_changes_classifies_each_store(spark):
    rows = spark.createDataFrame(
        [
            ("S1", "a", "storeinfo_open_서울_202406.csv", 1, "127.0"),
            ("S1", "a", "storeinfo_open_서울_202409.csv", 2, "127.0"),
            ("S2", "b", "storeinfo_open_서울_202406.csv", 3, "127.0"),
            ("S2", "b2", "storeinfo_open_서울_202409.csv", 4, "127.5"),
            ("S3", "c", "storeinfo_open_서울_202406.csv", 5, "127.0"),
            ("S4", "d", "storeinfo_open_서울_202409.csv", 6, "127.0"),
            ("S5", "e", "storeinfo_open_서울_202403.csv", 7, "127.0"),
        ],
        "store_id string, store_name string, source_file string, ingest_seq long, longitude string",
    )
    for c in ("province", "neighborhood", "subcategory", "latitude"):
        rows = rows.withColumn(c, F.lit("x"))
    got = {r["store_id"]: (r["status"], r["changed_fields"]) for r in snapshot_changes(rows).collect()}
    assert got == {
        "S1": ("unchanged", []),
        "S2": ("changed", ["store_name", "longitude"]),
        "S3": ("closed", []),
        "S4": ("opened", []),
    }
