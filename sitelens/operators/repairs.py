"""Points for stores whose own coordinates are missing or wrong."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitelens.functions.text import null_tokens_to_null
from sitelens.operators.cleaning import drop_missing_required, parse_coordinates, valid_coordinates

REPAIRED_COLUMNS = ("ingest_seq", "store_id", "longitude", "latitude", "source")


def street_address(address: str) -> Column:
    """A road address without what follows in brackets, and without spaces around it; null where it is missing."""
    return F.btrim(F.regexp_extract(null_tokens_to_null(address), r"^[^(]*", 0))


def repair_coordinates(raw: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """The best known point of every row that has the required fields, and its ``source``.

    ``own`` coordinates come first, then those of another row of the same ``store``, then of the same road
    ``address``, each from the row loaded last, then the ``neighborhood`` in the gazetteer.  Without any, point and
    source are null.  Only rows without a point of their own take part in the joins.
    """
    rows = raw.transform(drop_missing_required).transform(parse_coordinates).select(
        "ingest_seq",
        "store_id",
        "longitude",
        "latitude",
        null_tokens_to_null("store_id").alias("store"),
        street_address("road_address").alias("address"),
        F.concat(null_tokens_to_null("province"), F.lit(" "), null_tokens_to_null("neighborhood")).alias("neighborhood"),
        F.coalesce(valid_coordinates(), F.lit(False)).alias("own"),
    )
    own = rows.where("own")
    lost = rows.where("not own").drop("longitude", "latitude")
    sources = ("store", "address", "neighborhood")
    points = {
        name: own.where(F.col(name).isNotNull() & (F.col(name) != "")).groupBy(name)
        .agg(F.max(F.struct("ingest_seq", "longitude", "latitude")).alias(f"{name}_point"))
        .select(name, F.struct(f"{name}_point.longitude", f"{name}_point.latitude").alias(f"{name}_point"))
        for name in ("store", "address")
    }
    points["neighborhood"] = gazetteer.where((F.col("place_level") == "neighborhood") & valid_coordinates("lng", "lat")).select(
        F.col("place").alias("neighborhood"),
        F.struct(F.col("lng").alias("longitude"), F.col("lat").alias("latitude")).alias("neighborhood_point"),
    )
    for name in sources:
        lost = lost.join(points[name], name, "left")
    point = F.coalesce(*(F.col(f"{name}_point") for name in sources))
    source = F.coalesce(*(F.when(F.col(f"{name}_point").isNotNull(), name) for name in sources))
    repaired = lost.withColumn("source", source).withColumn("point", point).select("*", "point.longitude", "point.latitude")
    return own.withColumn("source", F.lit("own")).select(*REPAIRED_COLUMNS).union(repaired.select(*REPAIRED_COLUMNS))
