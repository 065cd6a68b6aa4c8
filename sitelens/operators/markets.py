"""What neighborhoods have, lack and hold per area."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.operators.scoring import subcategory_counts
from sitelens.schema import GROUP_KEYS

PLACE_KEYS = ("province", "district", "neighborhood")


def market_gaps(clean: DataFrame) -> DataFrame:
    """Each neighborhood's stores of every kind in its middle categories, beside the number usual for its size.

    ``clean`` holds clean stores or their shared counts.  Every subcategory that the country has in a middle category
    gives a row in each place that has the category, with ``count`` 0 where it is missing.  ``expected`` is the place's
    total times the subcategory's national share of the category, and ``saturation`` is ``count`` over ``expected``.

    Stores are counted once.  A place's counts become one map, bounded by the kinds in a category, so the missing ones
    are filled in without joining the counts a second time.
    """
    counts = subcategory_counts(clean.dropna(subset=list(GROUP_KEYS)))
    known = F.when(F.col("subcategory").isNotNull(), F.struct("subcategory", "count"))
    places = counts.groupBy(*GROUP_KEYS).agg(
        F.sum("count").alias("middle_category_count"), F.map_from_entries(F.collect_list(known)).alias("counts")
    )
    national = counts.groupBy("middle_category", "subcategory").agg(F.sum("count").alias("stores"))
    kinds = national.groupBy("middle_category").agg(
        F.sum("stores").alias("all_stores"),
        F.collect_list(F.when(F.col("subcategory").isNotNull(), F.struct("subcategory", "stores"))).alias("kinds"),
    )
    expected = F.col("middle_category_count") * (F.col("kind.stores") / F.col("all_stores"))
    return (
        places.join(kinds, "middle_category")
        .select("*", F.explode("kinds").alias("kind"))
        .select(
            *GROUP_KEYS,
            "kind.subcategory",
            F.coalesce(F.try_element_at("counts", F.col("kind.subcategory")), F.lit(0)).cast("long").alias("count"),
            "middle_category_count",
            expected.alias("expected"),
        )
        .withColumn("saturation", F.col("count") / F.col("expected"))
    )


def neighborhood_density(clean: DataFrame, areas: DataFrame) -> DataFrame:
    """``stores``, ``area_km2`` and ``stores_per_km2`` of every place that has stores or a listed area.

    A place is a province, district and neighborhood.  The density is null where the area is missing or not a finite
    number above 0.  Repeated rows of ``areas`` count once.
    """
    stores = clean.dropna(subset=list(PLACE_KEYS)).groupBy(*PLACE_KEYS).agg(F.count("*").alias("stores"))
    listed = areas.groupBy(*PLACE_KEYS).agg(F.max("area_km2").alias("area_km2"))
    area = F.col("area_km2")
    measured = (area > 0) & ~F.isnan(area) & (area < float("inf"))
    return stores.join(listed, list(PLACE_KEYS), "full").select(
        *PLACE_KEYS,
        F.coalesce("stores", F.lit(0)).cast("long").alias("stores"),
        "area_km2",
        F.when(measured, F.coalesce("stores", F.lit(0)) / area).alias("stores_per_km2"),
    )
