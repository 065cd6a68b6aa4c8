"""Readers for the store registry: the raw Parquet table, delivered CSV files and region folders.

Registry CSV files are read as text with Spark's CSV source.  Delivered files
may order their columns differently or lack some, and a multi-file CSV scan
matches columns by position, so files are grouped by header first: a small
Spark job lists the files and reads each one's header line (tasks open the
files through Arrow's file systems and read only the first line), then each
group is one scan with the header as its declared all-text schema, Korean
headers are renamed to the library's English names, and the groups are unioned
by name.  Only (file, header) pairs reach the driver.
"""

from __future__ import annotations

import csv
import io
import logging
import re
from urllib.parse import unquote

import pandas as pd

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.functions.text import file_base_name
from sitelens.schema import SOURCE_TO_ENGLISH
from sitelens.sources import hadoop_fs
from sitelens.sources.arrow_files import open_input_stream

log = logging.getLogger("sitelens")


def read_store_rows(spark: SparkSession, path: str) -> DataFrame:
    """The raw store table (all registry columns as text, plus ``source_file`` and ``ingest_seq``)."""
    return spark.read.parquet(path)


def english_name(name: str) -> str:
    """The library's name for a delivered column; unknown names pass through."""
    return SOURCE_TO_ENGLISH.get(name, name)


def rename_to_english(df: DataFrame) -> DataFrame:
    """Renames delivered Korean column names to the library's English names."""
    return df.toDF(*[english_name(c) for c in df.columns])


def parse_header(line: str) -> tuple[str, ...]:
    """Column names of a CSV header line (quoted names allowed, byte-order mark removed)."""
    line = line.lstrip("﻿")
    return tuple(next(csv.reader([line])) if line else ())


def _header_lines(batches):
    for pdf in batches:
        out = []
        for path in pdf["path"]:
            with open_input_stream(path) as stream:
                first = io.TextIOWrapper(stream, encoding="utf-8", newline="").readline()
            out.append((path, first.rstrip("\r\n")))
        yield pd.DataFrame(out, columns=["path", "header"])


def _files_under(spark: SparkSession, suffix: str) -> DataFrameReader:
    """A reader of all files under the paths it gets whose names end in ``suffix``."""
    return spark.read.option("pathGlobFilter", f"*{suffix}").option("recursiveFileLookup", True)


def file_headers(spark: SparkSession, paths: str | list[str], suffix: str = ".csv") -> list[tuple[str, str]]:
    """(path, header line) of every file under the given paths whose name ends in ``suffix``."""
    listed = _files_under(spark, suffix).format("binaryFile").load(paths).select("path")
    return [(r["path"], r["header"]) for r in listed.mapInPandas(_header_lines, "path string, header string").collect()]


def _literal_path(path: str) -> str:
    """A path whose special characters are not read as a pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def files_with_quoted_breaks(spark: SparkSession, files: list[str], paths: list[str] | None = None) -> set[str]:
    """Those CSV files in which a quoted field contains a line break.

    Such a field leaves an odd number of quotation marks on the line where it starts.  Lines are read in parts of
    files, so this also works for files too large for one task.  If ``files`` are all CSV files under some ``paths``,
    giving these too saves looking up each file by its name.
    """
    # The lengths in bytes differ by the number of marks, and need no decoding; most lines have no marks at all.
    marks = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    odd = F.contains("value", F.lit('"')) & (marks % 2 == 1)
    if paths is None:
        lines = spark.read.text([_literal_path(file) for file in files])
    else:
        lines = _files_under(spark, ".csv").text(paths)
    found = lines.where(odd).select(file_base_name("_metadata.file_path").alias("name")).distinct().collect()
    names = {row["name"] for row in found}
    return {file for file in files if unquote(file.rsplit("/", 1)[-1]) in names}


def _read_csv_group(spark: SparkSession, files: list[str], header: tuple[str, ...], multi_line: bool) -> DataFrame:
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(header))])
    df = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv([_literal_path(file) for file in files])
    )
    return df.toDF(*[english_name(c.strip()) for c in header])


def csv_scan(spark: SparkSession, paths: str | list[str], multi_line: bool | None = None) -> DataFrame:
    """Registry CSV files (or folders of them) as one all-text table with English column names.

    Empty fields are NULL; nothing else is trimmed or converted.  A column absent from a file
    is NULL for its rows; columns outside the mapping pass through.  A file with line breaks
    inside quoted fields is read by one task, any other file in parts.  ``multi_line`` says which kind all files are;
    by default their lines are read once more to find out.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    headers = file_headers(spark, paths, ".csv")
    if not headers:
        raise FileNotFoundError(f"no CSV files under {paths}")
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, header in sorted(headers):
        groups.setdefault(parse_header(header), []).append(path)
    files = [path for path, _ in headers]
    whole = files_with_quoted_breaks(spark, files, paths) if multi_line is None else set(files if multi_line else [])
    scans = []
    for header, members in groups.items():
        for one_task in (True, False):
            chosen = [file for file in members if (file in whole) == one_task]
            if chosen:
                scans.append(_read_csv_group(spark, chosen, header, one_task))
    return union_regions(scans)


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.parquet`` file of a folder (marker and text files ignored) as one table, by column name.

    Schemas are merged, so a column missing from some files is NULL for their rows.  In a
    partitioned table, the columns in folder names are read too.
    """
    partitioned = any("=" in name for name in hadoop_fs.list_names(spark, folder))
    return (
        spark.read.option("pathGlobFilter", "*.parquet")
        .option("mergeSchema", True)
        .option("recursiveFileLookup", not partitioned)
        .parquet(folder)
    )


def count_rows(df: DataFrame, name: str) -> int:
    """Counts and logs the rows of a scan (Parquet answers this from file footers)."""
    n = df.count()
    log.info("%s: %d rows", name, n)
    return n


def strip_headers(df: DataFrame) -> DataFrame:
    """Trims white space from column names (delivered headers are sometimes padded)."""
    return df.toDF(*[c.strip() for c in df.columns])


def drop_columns_matching(df: DataFrame, pattern: str = r"^(Unnamed|_c\d+$|$)") -> DataFrame:
    """Drops columns whose names match a pattern: by default index columns and blank headers."""
    keep = [c for c in df.columns if not re.search(pattern, c)]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def union_regions(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL of regional tables aligned by column name; a column a table lacks is NULL there."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
