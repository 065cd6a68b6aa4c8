"""Standard cleaning of the raw store registry.

Every step is a narrow ``DataFrame -> DataFrame`` transformation (projections
and filters only), so a whole cleaning chain runs inside one scan stage with no
shuffle, and Catalyst prunes the registry columns a later query does not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.functions.text import (
    null_tokens_to_null,
    parse_decimal,
    present,
    whole_number_or_zero,
)
from sitelens.schema import (
    DROPPED_COLUMNS,
    MAIN_BRANCH,
    REQUIRED_COLUMNS,
    ZONE_CENTRAL,
    ZONE_LAT_MIN,
    ZONE_LON_MIN,
    ZONE_OTHER,
)

# Integer-like registry codes that the integration step normalizes, missing as zero.
ZERO_FILLED_CODES: tuple[str, ...] = ("lot_main_no", "road_code", "building_main_no", "old_postal_code")


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def normalize_null_tokens(df: DataFrame) -> DataFrame:
    """Turns every text value that is a delivered null token into NULL."""
    strings = set(_string_columns(df))
    return df.select(*[null_tokens_to_null(c).alias(c) if c in strings else F.col(c) for c in df.columns])


def drop_columns(df: DataFrame, names=DROPPED_COLUMNS) -> DataFrame:
    """Removes the sparse and unused registry columns; absent names are ignored."""
    return df.drop(*names)


def fill_branch_name(df: DataFrame, value: str = MAIN_BRANCH) -> DataFrame:
    """A missing branch name becomes the main-branch label."""
    if "branch_name" not in df.columns:
        return df
    return df.withColumn("branch_name", F.coalesce(null_tokens_to_null("branch_name"), F.lit(value)))


def has_required(names=REQUIRED_COLUMNS) -> Column:
    """True when no required column is missing (NULL or a null token)."""
    cond = F.lit(True)
    for c in names:
        cond = cond & present(c)
    return cond


def drop_missing_required(df: DataFrame, names=REQUIRED_COLUMNS) -> DataFrame:
    """Drops rows missing any required column (NULL or a null token)."""
    return df.filter(has_required(names))


def _coordinate(df: DataFrame, name: str) -> Column:
    if isinstance(df.schema[name].dataType, T.StringType):
        return parse_decimal(name)
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_coordinates(df: DataFrame) -> DataFrame:
    """Reads longitude and latitude as finite doubles (text is parsed); anything else becomes NULL.

    Already numeric coordinates keep their finite values, so cleaning is idempotent.
    """
    return df.withColumn("longitude", _coordinate(df, "longitude")).withColumn("latitude", _coordinate(df, "latitude"))


def valid_coordinates(lon: Column | str = "longitude", lat: Column | str = "latitude") -> Column:
    """Longitude in [-180, 180] and latitude in [-90, 90], inclusive; a missing value fails."""
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    # One reference per coordinate (|x| <= bound rather than two comparisons): the parse
    # behind each column is inlined into the filter, which evaluates every reference.
    return (F.abs(lon) <= F.lit(180.0)) & (F.abs(lat) <= F.lit(90.0))


def out_of_range_coordinates(lon: Column | str = "longitude", lat: Column | str = "latitude") -> Column:
    """A present longitude outside [-180, 180] or a present latitude outside [-90, 90].

    Missing coordinates are not outliers, so this is not the complement of :func:`valid_coordinates`.
    """
    lon = F.col(lon) if isinstance(lon, str) else lon
    lat = F.col(lat) if isinstance(lat, str) else lat
    # A missing coordinate makes its comparison NULL, which counts as false here.
    return F.coalesce((F.abs(lon) > F.lit(180.0)) | (F.abs(lat) > F.lit(90.0)), F.lit(False))


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keeps rows whose parsed coordinates are both present and in range."""
    return df.filter(valid_coordinates())


def zone_label(
    lat: Column | str = "latitude",
    lon: Column | str = "longitude",
    lat_min: float = ZONE_LAT_MIN,
    lon_min: float = ZONE_LON_MIN,
    central: str = ZONE_CENTRAL,
    other: str = ZONE_OTHER,
) -> Column:
    """Central when latitude > lat_min and longitude > lon_min (strict), otherwise the other label."""
    lat = F.col(lat) if isinstance(lat, str) else lat
    lon = F.col(lon) if isinstance(lon, str) else lon
    return F.when((lat > F.lit(lat_min)) & (lon > F.lit(lon_min)), F.lit(central)).otherwise(F.lit(other))


def classify_zone(df: DataFrame, **params) -> DataFrame:
    """Adds the ``zone`` label from the coordinate quadrant; thresholds and labels are parameters."""
    return df.withColumn("zone", zone_label(**params))


def fill_zero_codes(df: DataFrame, names=ZERO_FILLED_CODES) -> DataFrame:
    """Reads lot, road, building and old postal numbers as whole numbers, missing or unreadable as 0."""
    out = df
    for c in names:
        if c in df.columns:
            out = out.withColumn(c, whole_number_or_zero(c))
    return out


def clean_stores(raw: DataFrame) -> DataFrame:
    """Standard cleaning without deduplication.

    Null tokens become NULL, the 20 unused columns go, a missing branch becomes the main
    branch, rows missing a required field go, coordinates are parsed and range-checked,
    and a zone label is added.  Narrow transformations only: no shuffle.  Idempotent.
    """
    return (
        raw.transform(drop_missing_required)
        .transform(parse_coordinates)
        .transform(filter_valid_coordinates)
        .transform(drop_columns)
        .transform(normalize_null_tokens)
        .transform(fill_branch_name)
        .transform(classify_zone)
    )


def dedup_first_by(df: DataFrame, key: str = "store_id", order: str = "ingest_seq") -> DataFrame:
    """Keeps, per key value, the row with the smallest ``order`` value; NULL keys form one group.

    Implemented as an aggregate of ``min(struct(order, *rest))`` rather than a window, so a hot
    key (a third of all rows under one id) is reduced map-side before the shuffle instead of
    landing whole in one task.  Rows tied on ``order`` must be identical.
    """
    rest = [c for c in df.columns if c not in (key, order)]
    picked = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_first")
    return df.groupBy(key).agg(picked).select(key, *[F.col(f"_first.{c}").alias(c) for c in [order, *rest]]).select(
        *df.columns
    )


def integration_base(raw: DataFrame) -> DataFrame:
    """First integration steps: null tokens, branch fill and the required-field filter.

    The columns cleaning drops (except the store id, the deduplication key) go here already:
    they are never output, and dropping them first narrows the deduplication shuffle.
    """
    early = [c for c in DROPPED_COLUMNS if c != "store_id"]
    return (
        raw.transform(drop_missing_required)
        .drop(*early)
        .transform(normalize_null_tokens)
        .transform(fill_branch_name)
    )


def integration_finish(deduplicated: DataFrame) -> DataFrame:
    """Last integration steps: column drop, coordinate parsing, range filter and zone label."""
    return (
        deduplicated.transform(drop_columns)
        .transform(parse_coordinates)
        .transform(filter_valid_coordinates)
        .transform(classify_zone)
    )


def integrate_clean(raw: DataFrame) -> DataFrame:
    """Cleaning with store-id deduplication, in the integration order.

    Branch fill, required-field filter, then one row per store id (smallest ``ingest_seq``),
    then the column drop, coordinate parsing, range filter and zone label.  Deduplication comes
    before the coordinate filter, so a store whose first row is badly located disappears.
    """
    return integration_finish(dedup_first_by(integration_base(raw), "store_id", "ingest_seq"))
