"""Record linkage between deliveries: shops that left the registry and came back under a new store id.

Two stores match if they are near each other and their names differ by a few characters.  Only stores that share a
cube of space and one of the rarer character pairs of their names are compared.  Few edits leave at least one such pair
intact, so no match is lost.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sitelens.functions.text import present
from sitelens.operators.cleaning import filter_valid_coordinates, parse_coordinates
from sitelens.operators.components import written
from sitelens.operators.snapshots import flag_latest, merge_latest
from sitelens.operators.spatial import EARTH_RADIUS_M, chord_length

RELISTED_DISTANCE_M = 50.0
# Names may differ in one of this many characters.
CHARACTERS_PER_EDIT = 5
# Side of a cube in radii: longer ones are shared by more stores, shorter ones need more copies of each store.
CUBE_RADII = 8
AXES = ("x", "y", "z")
DESCRIBED = ("store_id", "store_name", "longitude", "latitude")
SPOT = ("name", "longitude", "latitude")


@F.pandas_udf(StringType())
def comparable_name(names: pd.Series) -> pd.Series:
    """Names in lower case and composed form, without white space."""
    return names.map(lambda name: unicodedata.normalize("NFC", "".join(name.split()).lower()), na_action="ignore")


def old_and_new_stores(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stores that the newest delivery no longer lists, and those that it is the first to list.

    ``rows`` is as :func:`~sitelens.operators.snapshots.snapshot_rows` returns it.  Each store is described by its
    latest row: ``store_id``, ``store_name``, ``longitude`` and ``latitude``.  Stores without a name or a valid point are
    left out.
    """
    first = rows.groupBy("store_id").agg(F.min("snapshot_month").alias("first_month"))
    stores = (
        flag_latest(merge_latest(rows)).join(first, "store_id").where(present("store_name"))
        .transform(parse_coordinates).transform(filter_valid_coordinates)
    )
    is_first = (F.col("first_month") == F.col("snapshot_month")).alias("is_first")
    stores = written(stores.select(*DESCRIBED, "in_latest", is_first), "named-stores")
    return stores.where("not in_latest").select(*DESCRIBED), stores.where("in_latest and is_first").select(*DESCRIBED)


def most_edits(length: Column) -> Column:
    """The most edits between a name of this length and any name, shorter or longer, that matches it."""
    return F.floor(length / (CHARACTERS_PER_EDIT - 1)).cast("int")


def name_keys(names: DataFrame) -> DataFrame:
    """``name`` and ``key``: names that match share at least one key.

    An edit changes at most two of the pairs of neighbouring characters in a name.  Of ``e`` edits apart, two names thus
    lack at most ``2 e`` of each other's pairs, and the first pair they share, in any common order, is among the first
    ``2 e + 1`` of both.  Pairs are ordered from rare to frequent.  Names too short for an edit are keys themselves.
    """
    length = F.char_length("name")
    pairs = F.array_distinct(F.transform(F.sequence(F.lit(1), length - 1), lambda i: F.substring("name", i, F.lit(2))))
    longer = names.where(most_edits(length) > 0).select("name", F.explode(pairs).alias("key"))
    frequency = longer.groupBy("key").agg(F.count("*").alias("names"))
    ordered = F.sort_array(F.collect_list(F.struct("names", "key"))).alias("pairs")
    ordered = longer.join(frequency, "key").groupBy("name").agg(ordered)
    rare = ordered.select("name", F.explode(F.slice("pairs", F.lit(1), 2 * most_edits(length) + 1)).alias("pair"))
    return rare.select("name", "pair.key").union(names.where(most_edits(length) == 0).select("name", F.col("name").alias("key")))


def in_space(spots: DataFrame) -> DataFrame:
    """Adds ``x``, ``y`` and ``z``: metres from the centre of the globe."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    values = (F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude))
    return spots.withColumns({axis: value * EARTH_RADIUS_M for axis, value in zip(AXES, values)})


def relisted_stores(old: DataFrame, new: DataFrame, radius_m: float = RELISTED_DISTANCE_M) -> DataFrame:
    """Pairs of an old and a new store that are probably the same shop.

    The columns are ``old_id``, ``new_id``, ``name_distance`` and ``distance_m``.  Both tables have ``store_id``, ``store_name``, ``longitude`` and ``latitude``; other columns are ignored, and so are rows
    where one of the four is null.  The stores of a pair are at most ``radius_m`` apart, along the globe.
    ``name_distance`` counts the characters to insert, delete or replace, at most a fifth of the longer name; letter
    case, white space and the way accents are composed don't count.  Repeated rows change nothing.

    Stores of the same name on the same spot are compared once, however many they are, and only then told apart.
    """
    sides = {}
    for side, stores in (("old", old), ("new", new)):
        distinct = stores.select(*DESCRIBED).dropna().distinct().withColumnRenamed("store_id", f"{side}_id")
        named = distinct.select(f"{side}_id", comparable_name("store_name").alias("name"), "longitude", "latitude")
        sides[side] = written(named, f"{side}-names")
    names = sides["old"].select("name").union(sides["new"].select("name")).distinct()
    keys = written(name_keys(names), "name-keys")

    edge = CUBE_RADII * radius_m
    spots = {side: in_space(stores.select(*SPOT).distinct()).join(keys, "name") for side, stores in sides.items()}
    cubes = [f"cube_{axis}" for axis in AXES]
    here = spots["old"].withColumns({f"cube_{axis}": F.floor(F.col(axis) / edge) for axis in AXES})
    around = spots["new"]
    for axis in AXES:
        touched = F.sequence(F.floor((F.col(axis) - radius_m) / edge), F.floor((F.col(axis) + radius_m) / edge))
        around = around.withColumn(f"cube_{axis}", F.explode(touched))

    here = here.withColumnsRenamed({name: f"old_{name}" for name in (*SPOT, *AXES)})
    around = around.withColumnsRenamed({name: f"new_{name}" for name in (*SPOT, *AXES)})
    apart = F.sqrt(sum(((F.col(f"old_{axis}") - F.col(f"new_{axis}")) ** 2 for axis in AXES), F.lit(0.0)))
    lengths = [F.char_length("old_name"), F.char_length("new_name")]
    allowed = F.floor(F.greatest(*lengths) / CHARACTERS_PER_EDIT)
    similar_length = F.abs(lengths[0] - lengths[1]) <= allowed
    near = here.join(around, ["key", *cubes]).where(similar_length & (apart <= chord_length(radius_m)))
    compared = near.withColumn("name_distance", F.levenshtein("old_name", "new_name")).where(F.col("name_distance") <= allowed)
    matches = compared.select(
        *(f"{side}_{name}" for side in sides for name in SPOT),
        "name_distance",
        (2 * EARTH_RADIUS_M * F.asin(apart / (2 * EARTH_RADIUS_M))).alias("distance_m"),
    ).distinct()
    for side, stores in sides.items():
        renamed = {name: f"{side}_{name}" for name in SPOT}
        matches = matches.join(stores.withColumnsRenamed(renamed), [*renamed.values()])
    return matches.select("old_id", "new_id", "name_distance", "distance_m")
