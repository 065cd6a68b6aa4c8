"""Sinks: versioned Parquet publishing, CSV and text exports.

A published table is a folder of versions, ``<table>/v<millis>-<id>``.  A
version is complete when Spark's job commit has written its ``_SUCCESS``
marker, and readers take the newest complete version.  Writing a new version
therefore replaces the table for readers only after the whole write has
succeeded; a failed or stopped write leaves an incomplete folder that readers
ignore, and the previous version stays readable.  Nothing is deleted: pruning
old versions is left to the table's owner.
"""

from __future__ import annotations

import logging
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sitelens.sources import hadoop_fs

log = logging.getLogger("sitelens")

SUCCESS_MARKER = "_SUCCESS"


def new_version_name() -> str:
    """A version folder name that sorts by creation time."""
    return f"v{int(time.time() * 1000):016d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest complete version of a published table, or None."""
    names = sorted(
        (p for p in hadoop_fs.list_names(spark, table) if p.startswith("v")), reverse=True
    )
    for name in names:
        path = f"{table}/{name}"
        if hadoop_fs.exists(spark, f"{path}/{SUCCESS_MARKER}"):
            return path
    return None


def read_published(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
    """The newest complete version of a published Parquet table.

    A partitioned table needs its ``schema``: Spark guesses the types of partition columns from
    the folder names, so text such as ``0101`` would come back as a number.
    """
    path = latest_version(spark, table)
    if path is None:
        raise FileNotFoundError(f"no complete version under {table}")
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def publish_parquet(
    df: DataFrame,
    table: str,
    partition_by: list[str] | tuple[str, ...] = (),
    name: str = "table",
) -> str:
    """Writes ``df`` as a new version of ``table`` and returns the version path.

    The output row count is observed on the write itself (no second pass) and logged.
    """
    spark = df.sparkSession
    hadoop_fs.ensure_commit_marker(spark)
    obs = Observation(f"{name}_out")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    path = f"{table}/{new_version_name()}"
    writer = observed.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    log.info("%s: wrote %s rows to %s", name, obs.get.get("rows"), path)
    return path


def write_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header and no index column; values are written untrimmed, quotes doubled."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    """Reads back a CSV export written by :func:`write_csv` with its declared schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """One UTF-8 text line per row of ``column``."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)
