"""Round trips through the registry readers: CSV files, ZIP archives and Parquet folders."""

from __future__ import annotations

import csv
import io
import os
import zipfile

from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from sitelens.sources import zip_csv
from sitelens.sources.registry import csv_scan, drop_columns_matching, files_with_quoted_breaks, parquet_scan, strip_headers, union_regions
from sitelens.sources.zip_csv import zip_csv_scan


def write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_csv_scan_groups_files_by_header(spark, scratch):
    # Made-up registry files: different column orders, a missing column, quotes, a line break,
    # padded and dirty coordinates, a byte-order mark and an empty field.
    write(f"{scratch}/a/storeinfo_open_서울_202409.csv",
          "﻿상가업소번호,상호명,경도,위도,extra\r\n"
          'S1,"Kim ""Best"" Shop",127.0.1, 90 ,e1\r\n'
          'S2,"two\nlines",NaN,,e2\r\n')
    write(f"{scratch}/b/storeinfo_open_부산_202409.csv",
          "위도,상호명,상가업소번호\r\n"
          "35.1,부산가게,S3\r\n")
    rows = csv_scan(spark, [f"{scratch}/a", f"{scratch}/b"])
    got = sorted(map(tuple, rows.select("store_id", "store_name", "longitude", "latitude", "extra").collect()))
    assert got == [
        ("S1", 'Kim "Best" Shop', "127.0.1", " 90 ", "e1"),
        ("S2", "two\nlines", "NaN", None, "e2"),
        ("S3", "부산가게", None, "35.1", None),
    ]


def test_csv_files_without_quoted_breaks_are_read_in_parts(spark, scratch):
    # Made-up registry files whose names hold a space and characters of patterns.
    plain, broken = f"{scratch}/s/상가 (1)[a].csv", f"{scratch}/s/상가 (2)[a].csv"
    write(plain, "store_id,store_name\n" + "".join(f'S{i},"shop ""{i}"", open"\n' for i in range(400)))
    write(broken, 'store_id,store_name\nT1,"two\nlines"\nT2,one\n')
    assert [path[-9:] for path in files_with_quoted_breaks(spark, [plain, broken])] == ["(2)[a].csv"[-9:]]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        rows = csv_scan(spark, f"{scratch}/s").select("store_id", "store_name", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    expected = {(f"S{i}", f'shop "{i}", open') for i in range(400)} | {("T1", "two\nlines"), ("T2", "one")}
    assert len(rows) == 402 and {(row.store_id, row.store_name) for row in rows} == expected
    assert len({row.part for row in rows if row.store_id[0] == "S"}) > 1


def test_csv_scan_finds_quoted_breaks_without_naming_each_file(spark, scratch, monkeypatch):
    # Made-up registry files: no quotation marks, pairs of them, broken lines of each kind, none and only blank lines.
    texts = {
        "plain": ("S0,가게\n", ["가게"]),
        "pairs": ('S0,"가게 ""1"", 2층"\n', ['가게 "1", 2층']),
        "feed": ('S0,"가\n게"\nS1,"""나"""\n', ["가\n게", '"나"']),
        "return": ('S0,"가\r\n게"\n', ["가\n게"]),
        "none": ("", []),
        "blank": ("\n \n", []),
    }
    for name, (text, _) in texts.items():
        write(f"{scratch}/f/{name}/region=1/{name}.csv", "store_id,store_name\n" + text)
    write(f"{scratch}/f/notes.txt", 'not a "table\n')
    given, text = [], DataFrameReader.text
    monkeypatch.setattr(DataFrameReader, "text", lambda self, paths, **options: given.append(paths) or text(self, paths, **options))
    rows = csv_scan(spark, f"{scratch}/f").select("store_name", F.input_file_name().alias("file")).collect()
    assert given == [[f"{scratch}/f"]]
    found = sorted((row.file.rsplit("/", 1)[-1][:-4], row.store_name.replace("\r", "")) for row in rows)
    assert found == sorted((name, value) for name, (_, values) in texts.items() for value in values)


def test_zip_scan_reads_top_level_csv_members_only(spark, scratch):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("storeinfo_open_서울_202409.csv", 'store_id,store_name\r\nS1,"a, ""b""\nc"\r\nS2,\r\n')
        zf.writestr("sub/storeinfo_open_부산_202409.csv", "store_id,store_name\r\nS9,x\r\n")
        zf.writestr("readme.txt", "not data\n")
    os.makedirs(f"{scratch}/zips")
    with open(f"{scratch}/zips/one.zip", "wb") as f:
        f.write(buf.getvalue())
    with zipfile.ZipFile(f"{scratch}/zips/two.zip", "w") as zf:
        zf.writestr("storeinfo_경기.csv", "store_name,store_id,ingest_seq\r\ny,S3,7\r\n")
    rows = zip_csv_scan(spark, f"{scratch}/zips")
    got = sorted(map(tuple, rows.select("store_id", "store_name", "ingest_seq", "member_name").collect()))
    assert got == [
        ("S1", 'a, "b"\nc', None, "storeinfo_open_서울_202409.csv"),
        ("S2", None, None, "storeinfo_open_서울_202409.csv"),
        ("S3", "y", "7", "storeinfo_경기.csv"),
    ]


def test_parquet_scan_merges_schemas_and_ignores_other_files(spark, scratch):
    spark.createDataFrame([("S1", "a", 1)], "store_id string, store_name string, ingest_seq long").write.parquet(
        f"{scratch}/p/one")
    spark.createDataFrame([("S2", 2)], "store_id string, ingest_seq long").write.parquet(f"{scratch}/p/two")
    write(f"{scratch}/p/notes.txt", "a text file\n")
    rows = parquet_scan(spark, f"{scratch}/p").select("store_id", "store_name", "ingest_seq")
    assert sorted(map(tuple, rows.collect())) == [("S1", "a", 1), ("S2", None, 2)]
    assert "store_id" in rows.columns and rows.filter(F.col("store_id").isNull()).count() == 0


def test_header_helpers(spark):
    df = spark.createDataFrame([(1, "a", "x", 2)], "`Unnamed: 0` int, ` store_id ` string, name string, _c3 int")
    cleaned = drop_columns_matching(strip_headers(df))
    assert cleaned.columns == ["store_id", "name"]
    merged = union_regions([cleaned, spark.createDataFrame([("b",)], "store_id string")])
    assert sorted(map(tuple, merged.collect())) == [("a", "x"), ("b", None)]


def test_a_large_archive_member_is_parsed_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(zip_csv, "TASK_BYTES", 20_000)
    # Made-up fields with line breaks, stray quotation marks and missing or further fields.
    records = [[str(i), 'x, "y"\r\nz' * (i % 3), f"{i}\n" * (i % 2)][: 1 + i % 4] + ["more"] * (i % 5 == 3) for i in range(6000)]
    text = io.StringIO()
    csv.writer(text).writerows([["a", "b", "c"], *records])
    with zipfile.ZipFile(f"{scratch}/large.zip", "w") as archive:
        archive.writestr("large.csv", text.getvalue() + '6000,in"side,"\r\n\r\n')
        archive.writestr("small.csv", "c,a\n1,2\n")
    rows = zip_csv_scan(spark, scratch, ["a", "b", "c"], with_line_numbers=True)
    assert sum(1 for part in rows.where("member_name = 'large.csv'").rdd.glom().collect() if part) > 3
    expected = [(*((value or None) for value in (record + [""] * 3)[:3]), "large.csv", i) for i, record in enumerate(records, 1)]
    expected += [("6000", 'in"side', "\r\n\r\n", "large.csv", 6001), ("2", None, "1", "small.csv", 1)]
    assert sorted(map(tuple, rows.collect()), key=repr) == sorted(expected, key=repr)


def test_archive_fields_may_be_long(spark, scratch):
    name = "가" * 200_000
    with zipfile.ZipFile(f"{scratch}/long.zip", "w") as archive:
        archive.writestr("long.csv", f"store_id,store_name\nS1,{name}\n")
    assert [row.store_name for row in zip_csv_scan(spark, scratch).collect()] == [name]


def test_large_archive_members_are_dealt_out_in_pieces_of_equal_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(zip_csv, "TASK_BYTES", 50_000)
    with zipfile.ZipFile(f"{scratch}/large.zip", "w") as archive:
        for name, lines in (("a.csv", 30_000), ("b.csv", 10_000)):
            archive.writestr(name, "x,y\n" + "12345,789\n" * lines)
    rows = zip_csv_scan(spark, scratch, with_line_numbers=True).select("member_name", "member_line")
    parts = [part for part in rows.rdd.glom().collect() if part]
    assert sum(map(len, parts)) == 40_000
    assert max(map(len, parts)) < 7_000
    for part in parts:
        for name in {row.member_name for row in part}:
            numbers = sorted(row.member_line for row in part if row.member_name == name)
            assert numbers == list(range(numbers[0], numbers[0] + len(numbers)))
