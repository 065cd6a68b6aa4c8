"""Profiling and audit operators for the registry: shapes, missing values, duplicates, outliers.

Every profile is one scan with one (partially aggregated) aggregate; per-column
profiles compute all columns in a single ``agg`` and unpivot the one-row (or
one-row-per-file) result, rather than scanning once per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.functions.text import is_null_token, parse_decimal, region_slug, region_token, is_known_region
from sitelens.operators.cleaning import out_of_range_coordinates, zone_label
from sitelens.schema import ZONE_CENTRAL, ZONE_LAT_MIN, ZONE_LON_MIN, ZONE_OTHER


def missing_value(df: DataFrame, name: str):
    """True when a value of the column is missing: NULL, a null token (text) or NaN (doubles)."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return is_null_token(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_shape(spark: SparkSession, stages: dict[str, DataFrame]) -> DataFrame:
    """One row per (stage, column): position, name, Spark type name and the stage's row count.

    Column metadata comes from each DataFrame's schema; row counts are Spark aggregates.
    """
    parts = []
    for stage, df in stages.items():
        meta = spark.createDataFrame(
            [(stage, i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
            "stage string, position int, column_name string, column_type string",
        )
        rows = df.agg(F.count(F.lit(1)).alias("rows"))
        parts.append(meta.crossJoin(F.broadcast(rows)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("stage", "position")


def _unpivot_counts(agg: DataFrame, ids: Sequence[str], columns: Sequence[str], value: str) -> DataFrame:
    return agg.unpivot(list(ids), [f"_{i}" for i in range(len(columns))], "_slot", value).withColumn(
        "column_name",
        F.element_at(F.array(*[F.lit(c) for c in columns]), F.regexp_extract("_slot", r"_(\d+)", 1).cast("int") + 1),
    ).drop("_slot")


def null_profile(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Missing values per column (NULL, a null token, or NaN in a double), as counts and percentages.

    With ``by`` (say, the delivered file) the profile is computed per group.  White space is not
    missing.
    """
    by = list(by)
    columns = list(df.columns)
    aggs = [F.count_if(missing_value(df, c)).alias(f"_{i}") for i, c in enumerate(columns)]
    counted = (df.groupBy(*by) if by else df).agg(F.count(F.lit(1)).alias("rows"), *aggs)
    long = _unpivot_counts(counted, [*by, "rows"], columns, "missing")
    pos = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return (
        long.select(
            *by, "column_name", "missing", "rows",
            (F.lit(100.0) * F.col("missing") / F.col("rows")).alias("missing_pct"),
        )
        .orderBy(*by, pos)
    )


def approx_distinct_profile(df: DataFrame, lg_size: int = 14) -> DataFrame:
    """Estimated distinct non-NULL values per column (HyperLogLog sketches), with the exact row count.

    One aggregate keeps a sketch per column.  A sketch has ``2**lg_size`` slots; with 14, the
    standard error is below 1 %.  Values compare as text.
    """
    columns = list(df.columns)
    sketches = [F.hll_sketch_agg(F.col(f"`{c}`").cast("string"), F.lit(lg_size)).alias(f"_{i}") for i, c in enumerate(columns)]
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *sketches)
    estimates = [
        F.struct(F.lit(c).alias("column_name"), F.coalesce(F.hll_sketch_estimate(f"_{i}"), F.lit(0)).alias("approx_distinct"))
        for i, c in enumerate(columns)
    ]
    return totals.select("rows", F.inline(F.array(*estimates))).select("column_name", "approx_distinct", "rows")


def distinct_values(df: DataFrame, column: str = "major_category") -> DataFrame:
    """Distinct values of one column, compared exactly; NULL is one value of its own."""
    return df.select(column).distinct().orderBy(F.col(column).asc_nulls_first())


def value_counts(df: DataFrame, column: str = "zone", name: str = "stores") -> DataFrame:
    """Frequency of each non-NULL value, most frequent first, ties by value."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias(name))
        .orderBy(F.col(name).desc(), F.col(column).asc())
    )


def duplicate_count(df: DataFrame, key: str = "store_id") -> DataFrame:
    """Rows, distinct key values (NULL counted as one value) and the rows deduplication removes.

    Grouping by the key first (partial aggregation absorbs a hot key) and then counting groups
    keeps NULL ids as one group, which ``count(DISTINCT ...)`` would skip.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.sum("_n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("kept"),
    ).select(
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        "kept",
        (F.coalesce("rows", F.lit(0).cast("long")) - F.col("kept")).alias("removed"),
    )


def coordinates(df: DataFrame) -> DataFrame:
    """Adds parsed ``lon`` and ``lat`` doubles (NULL when missing, unreadable or NaN)."""
    return df.withColumn("lon", parse_decimal("longitude")).withColumn("lat", parse_decimal("latitude"))


def invalid_coordinates(df: DataFrame) -> DataFrame:
    """Rows with a present coordinate out of range (missing or unreadable ones are not outliers)."""
    parsed = coordinates(df)
    return parsed.filter(out_of_range_coordinates("lon", "lat")).select(
        "ingest_seq", "store_id", F.col("lon").alias("longitude"), F.col("lat").alias("latitude")
    )


def missing_coordinates(df: DataFrame) -> DataFrame:
    """Counts of missing longitude, latitude, either, and of out-of-range rows, in one pass."""
    parsed = coordinates(df)
    lon_missing = F.col("lon").isNull()
    lat_missing = F.col("lat").isNull()
    return parsed.agg(
        F.count_if(lon_missing).alias("missing_longitude"),
        F.count_if(lat_missing).alias("missing_latitude"),
        F.count_if(lon_missing | lat_missing).alias("missing_any"),
        F.count_if(out_of_range_coordinates("lon", "lat")).alias("out_of_range"),
    )


def top_values(df: DataFrame, column: str, n: int = 10, name: str = "stores") -> DataFrame:
    """The n most frequent values, ties by value ascending, ranked from 1."""
    order = [F.col(name).desc(), F.col(column).asc()]
    top = df.groupBy(column).agg(F.count(F.lit(1)).alias(name)).orderBy(*order).limit(n)
    # Numbering runs over the n rows the ordered limit kept, in one task.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", column, name).orderBy("rank")


def preview_rows(df: DataFrame, n: int = 5, order: str = "ingest_seq", columns: Sequence[str] = ()) -> DataFrame:
    """The first and last n rows in load order, numbered from each end.

    Each end is an ordered limit, for which every task keeps n rows at most.
    """
    cols = list(columns) or [c for c in df.columns if c != order]
    ends = []
    for end, by in (("head", F.col(order).asc_nulls_last()), ("tail", F.col(order).desc_nulls_last())):
        rows = df.select(F.lit(end).alias("end"), order, *cols).orderBy(by).limit(n)
        ends.append(rows.withColumn("pos", F.row_number().over(Window.partitionBy("end").orderBy(by))))
    return ends[0].union(ends[1]).select("end", "pos", order, *cols).orderBy("end", "pos")


def file_region_slugs(df: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Per delivered file: its region token, slug, whether the name is valid and known, and its rows."""
    per_file = df.groupBy(file_column).agg(F.count(F.lit(1)).alias("rows"))
    token = region_token(F.col(file_column))
    return per_file.select(
        F.col(file_column).alias("source_file"),
        token.alias("token"),
        region_slug(token).alias("slug"),
        token.isNotNull().alias("valid"),
        F.coalesce(is_known_region(token), F.lit(False)).alias("known"),
        "rows",
    ).orderBy("source_file")


def file_row_counts(df: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Per delivered file: rows, distinct non-NULL store ids, NULL ids and lines loaded more than once."""
    return (
        df.groupBy(file_column)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("store_id").alias("distinct_ids"),
            F.count_if(F.col("store_id").isNull()).alias("null_ids"),
            F.count_distinct("ingest_seq").alias("_seqs"),
        )
        .select(
            F.col(file_column).alias("source_file"), "rows", "distinct_ids", "null_ids",
            (F.col("rows") - F.col("_seqs")).alias("repeated_lines"),
        )
        .orderBy("source_file")
    )


def zone_counts_by_province(clean: DataFrame) -> DataFrame:
    """Central versus other store counts per province, with each zone's share of its province.

    The per-province total is a window over the already aggregated (province, zone) rows.
    """
    counts = clean.groupBy("province", "zone").agg(F.count(F.lit(1)).alias("stores"))
    total = F.sum("stores").over(Window.partitionBy("province"))
    return counts.withColumn("share", F.col("stores") / total).orderBy(
        F.col("province").asc_nulls_first(), "zone"
    )


def values_with_several(
    df: DataFrame, keys: Sequence[str], varying: str, out_name: str
) -> DataFrame:
    """Key values seen with two or more distinct values of another column, with those values and row counts.

    The distinct values per key are a partially aggregated set (bounded by the taxonomy or the
    districts of a province), never the rows themselves.
    """
    keys = list(keys)
    cond = F.col(varying).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    grouped = df.filter(cond).groupBy(*keys).agg(
        F.array_sort(F.collect_set(varying)).alias(out_name),
        F.count(F.lit(1)).alias("stores"),
    )
    return grouped.filter(F.size(out_name) >= 2).orderBy(*keys)


def ambiguous_subcategories(clean: DataFrame) -> DataFrame:
    """Subcategories filed under two or more middle categories (they split a target's ranking)."""
    return values_with_several(clean, ["subcategory"], "middle_category", "middle_categories")


def neighborhood_name_collisions(clean: DataFrame) -> DataFrame:
    """Neighborhood names shared by several districts of one province (the default key merges them)."""
    return values_with_several(clean, ["province", "neighborhood"], "district", "districts")


def store_centroids(clean: DataFrame) -> DataFrame:
    """Mean store coordinates per province and per (province, neighborhood), as a derived gazetteer.

    One ``rollup`` aggregate produces both levels from a single scan; the grouping id separates
    a province subtotal from a genuinely NULL neighborhood.
    """
    rolled = clean.rollup("province", "neighborhood").agg(
        F.avg("latitude").alias("lat"),
        F.avg("longitude").alias("lng"),
        F.count(F.lit(1)).alias("stores"),
        F.grouping_id().alias("_gid"),
    )
    keep = ((F.col("_gid") == 0) & F.col("neighborhood").isNotNull() & F.col("province").isNotNull()) | (
        (F.col("_gid") == 1) & F.col("province").isNotNull()
    )
    return rolled.filter(keep).select("province", "neighborhood", "lat", "lng", "stores").orderBy(
        "province", F.col("neighborhood").asc_nulls_first()
    )


def classify_zone_table(
    clean: DataFrame,
    lat_min: float = ZONE_LAT_MIN,
    lon_min: float = ZONE_LON_MIN,
    central: str = ZONE_CENTRAL,
    other: str = ZONE_OTHER,
) -> DataFrame:
    """Per store: its coordinates and the quadrant zone label under the given thresholds and labels."""
    label = zone_label("latitude", "longitude", lat_min, lon_min, central, other)
    return clean.select("ingest_seq", "latitude", "longitude", label.alias("zone"))
