"""Merging quarterly registry snapshots into one current store table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.text import snapshot_month

# Columns of the current store table; ingest_seq is kept to break ties between equal months.
CURRENT_COLUMNS = (
    "store_id", "store_name", "province", "neighborhood", "subcategory", "longitude", "latitude",
    "snapshot_month", "ingest_seq",
)


def snapshot_rows(raw: DataFrame) -> DataFrame:
    """Registry rows tagged with their delivery month; rows without an id or a month are skipped."""
    month = snapshot_month("source_file")
    return (
        raw.withColumn("snapshot_month", month)
        .filter(F.col("store_id").isNotNull() & F.col("snapshot_month").isNotNull() & (F.col("snapshot_month") != ""))
        .select(*CURRENT_COLUMNS)
    )


def merge_latest(*tables: DataFrame) -> DataFrame:
    """One row per store id: the greatest snapshot month, then the greatest ``ingest_seq``.

    An aggregate of ``max(struct(month, ingest_seq, ...))``: associative and commutative, so
    merging the current table with any new or old snapshot in any order gives the same result,
    and a hot id is reduced map-side.
    """
    union = tables[0].select(*CURRENT_COLUMNS)
    for t in tables[1:]:
        union = union.unionByName(t.select(*CURRENT_COLUMNS))
    rest = [c for c in CURRENT_COLUMNS if c not in ("store_id", "snapshot_month", "ingest_seq")]
    latest = F.max(F.struct("snapshot_month", "ingest_seq", *rest)).alias("_latest")
    return union.groupBy("store_id").agg(latest).select(
        "store_id", *[F.col(f"_latest.{c}").alias(c) for c in ["snapshot_month", "ingest_seq", *rest]]
    ).select(*CURRENT_COLUMNS)


def flag_latest(current: DataFrame) -> DataFrame:
    """Adds ``in_latest``: whether the store's month is the newest month of the whole table."""
    newest = current.agg(F.max("snapshot_month").alias("_newest"))
    return (
        current.crossJoin(F.broadcast(newest))
        .withColumn("in_latest", F.col("snapshot_month") == F.col("_newest"))
        .drop("_newest")
    )


COMPARED_FIELDS = ("store_name", "province", "neighborhood", "subcategory", "longitude", "latitude")


def compared_months(rows: DataFrame, old_month: str | None = None, new_month: str | None = None) -> DataFrame:
    """One row with the months to compare, ``_old`` and ``_new``: by default the two newest of ``rows``."""
    # Delivery months are few (one per quarter), so their distinct set is a small, bounded
    # aggregate; it reads only the file-name column.
    newest_first = F.sort_array(F.collect_set("snapshot_month"), asc=False)
    new = F.lit(new_month) if new_month is not None else F.get("_months", 0)
    old = F.lit(old_month) if old_month is not None else F.array_max(F.filter("_months", lambda m: m < new))
    return rows.agg(newest_first.alias("_months")).select(new.alias("_new"), old.alias("_old"))


def snapshot_changes(raw: DataFrame, old_month: str | None = None, new_month: str | None = None) -> DataFrame:
    """Stores opened, closed or changed between two delivery months (default: the two newest).

    Per store id and month the row loaded last represents the store.  ``status`` is
    ``opened`` (only in the new month), ``closed`` (only in the old one), ``changed`` (in both,
    with a different name, place, subcategory or coordinate text) or ``unchanged``;
    ``changed_fields`` lists what differs.  Stores in neither month are not listed.  The two
    months come from one small aggregate joined as a one-row broadcast; the comparison is one
    aggregate by store id.
    """
    rows = snapshot_rows(raw)
    months = compared_months(rows, old_month, new_month)
    tagged = rows.crossJoin(F.broadcast(months)).filter(F.col("snapshot_month").isin(F.col("_old"), F.col("_new")))
    fields = F.struct("ingest_seq", *COMPARED_FIELDS)
    per_store = tagged.groupBy("store_id").agg(
        F.max(F.when(F.col("snapshot_month") == F.col("_old"), fields)).alias("_o"),
        F.max(F.when(F.col("snapshot_month") == F.col("_new"), fields)).alias("_n"),
        F.first("_old").alias("old_month"),
        F.first("_new").alias("new_month"),
    ).filter(F.col("_o").isNotNull() | F.col("_n").isNotNull())
    differs = F.filter(
        F.array(*[F.when(~F.col(f"_o.{c}").eqNullSafe(F.col(f"_n.{c}")), F.lit(c)) for c in COMPARED_FIELDS]),
        lambda x: x.isNotNull(),
    )
    status = (
        F.when(F.col("_o").isNull(), F.lit("opened"))
        .when(F.col("_n").isNull(), F.lit("closed"))
        .when(F.size(differs) > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    both = F.col("_o").isNotNull() & F.col("_n").isNotNull()
    return per_store.select(
        "store_id",
        status.alias("status"),
        F.when(both, differs).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
        F.col("_o.store_name").alias("old_store_name"),
        F.col("_n.store_name").alias("new_store_name"),
        F.col("_o.longitude").alias("old_longitude"),
        F.col("_n.longitude").alias("new_longitude"),
        F.col("_o.latitude").alias("old_latitude"),
        F.col("_n.latitude").alias("new_latitude"),
        "old_month",
        "new_month",
    )
