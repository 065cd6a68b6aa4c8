"""What the registry listed where, from when to when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitelens.operators.snapshots import COMPARED_FIELDS, CURRENT_COLUMNS


def delivery_descriptions(*rows: DataFrame) -> DataFrame:
    """One row per store and delivery month: the one loaded last.

    ``rows`` are tables as ``snapshot_rows`` gives them.  The result is the same in whatever order, and however
    often, they are merged.
    """
    union = rows[0].select(*CURRENT_COLUMNS)
    for table in rows[1:]:
        union = union.unionByName(table.select(*CURRENT_COLUMNS))
    last = union.groupBy("store_id", "snapshot_month").agg(F.max(F.struct("ingest_seq", *COMPARED_FIELDS)).alias("last"))
    return last.select("store_id", "snapshot_month", "last.*").select(*CURRENT_COLUMNS)


def store_history(descriptions: DataFrame) -> DataFrame:
    """One row per store and longest run of consecutive deliveries that describe it alike.

    ``first_month`` and ``last_month`` bound the run, and ``is_current`` says that it reaches the newest delivery.  A
    delivery without the store ends its run.  A store has one row per delivery here, so the window by store is short.
    """
    months = descriptions.groupBy("snapshot_month").agg(F.count("*").alias("stores"))
    # One row per delivery, numbered in one task.
    numbered = months.select(
        "snapshot_month",
        F.row_number().over(Window.orderBy("snapshot_month")).alias("delivery"),
        (F.max("snapshot_month").over(Window.partitionBy()) == F.col("snapshot_month")).alias("newest"),
    )
    by_store = Window.partitionBy("store_id").orderBy("delivery")
    before = F.lag(F.struct("delivery", *COMPARED_FIELDS)).over(by_store)
    goes_on = F.struct((F.col("delivery") - 1).alias("delivery"), *COMPARED_FIELDS).eqNullSafe(F.col("before"))
    runs = (
        descriptions.join(F.broadcast(numbered), "snapshot_month").withColumn("before", before)
        .withColumn("run", F.sum(F.when(goes_on, 0).otherwise(1)).over(by_store))
    )
    return (
        runs.groupBy("store_id", "run", *COMPARED_FIELDS)
        .agg(F.min("snapshot_month").alias("first_month"), F.max("snapshot_month").alias("last_month"), F.max("newest").alias("is_current"))
        .select("store_id", "first_month", "last_month", "is_current", *COMPARED_FIELDS)
    )
