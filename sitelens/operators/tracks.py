"""Music-track catalog: flattening stored search pages, joining audio features, similar tracks.

Pages are parsed with ``from_json`` against a declared schema and exploded in
the scan stage; nothing is parsed in Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sitelens.schema import AUDIO_FEATURES

ARTIST_SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("type", T.StringType())])

TRACK_ITEM_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("artists", T.ArrayType(ARTIST_SCHEMA)),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("explicit", T.BooleanType()),
    T.StructField("uri", T.StringType()),
    T.StructField("external_urls", T.MapType(T.StringType(), T.StringType())),
])

# One stored search result page.
TRACK_PAGE_SCHEMA = T.StructType([
    T.StructField(
        "tracks",
        T.StructType([
            T.StructField("items", T.ArrayType(TRACK_ITEM_SCHEMA)),
            T.StructField("limit", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("total", T.LongType()),
        ]),
    )
])

CATALOG_COLUMNS = ("track_id", "track_name", "track_artist", "track_url")

# Continuous audio measures used for similarity (key and mode are categorical codes).
SIMILARITY_FEATURES: tuple[str, ...] = (
    "acousticness", "danceability", "energy", "instrumentalness", "liveness", "loudness",
    "speechiness", "tempo", "valence",
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Adds ``page``: the parsed page, NULL when the JSON is unreadable or has no track list."""
    parsed = F.from_json(F.col("page_json"), TRACK_PAGE_SCHEMA, {"mode": "PERMISSIVE"})
    return pages.withColumn("page", F.when(parsed["tracks"]["items"].isNotNull(), parsed))


def unreadable_pages(pages: DataFrame) -> DataFrame:
    """Pages whose JSON cannot be read as a track list (reported, never silently skipped)."""
    return parse_pages(pages).filter(F.col("page").isNull()).select("request_id", "query_year", "page_offset")


def explode_track_pages(pages: DataFrame) -> DataFrame:
    """One row per track item of every page, with its 0-based position and its artists' names."""
    items = parse_pages(pages).select(
        "request_id", "query_year", "page_offset",
        F.posexplode(F.col("page.tracks.items")).alias("item_pos", "item"),
    )
    return items.select(
        "request_id",
        "query_year",
        "page_offset",
        F.col("item_pos").cast("int").alias("item_pos"),
        F.col("item.id").alias("track_id"),
        F.col("item.name").alias("track_name"),
        F.coalesce(F.transform("item.artists", lambda a: a["name"]), F.array().cast("array<string>")).alias("artists"),
        F.col("item.popularity").alias("popularity"),
        F.col("item.duration_ms").alias("duration_ms"),
        F.col("item.explicit").alias("explicit"),
    )


def catalog_rows(pages: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Four-column catalog rows for every item of the given pages, duplicates kept, plus the year.

    With an ``observation``, the pages read and the unreadable ones are counted while the rows
    are produced (no extra pass): metrics ``pages`` and ``unreadable``.
    """
    parsed = parse_pages(pages)
    if observation is not None:
        parsed = parsed.observe(
            observation,
            F.count(F.lit(1)).alias("pages"),
            F.count_if(F.col("page").isNull()).alias("unreadable"),
        )
    items = parsed.select("query_year", F.explode(F.col("page.tracks.items")).alias("item"))
    return items.select(
        F.col("item.id").alias("track_id"),
        F.col("item.name").alias("track_name"),
        F.get(F.col("item.artists"), 0)["name"].alias("track_artist"),
        F.try_element_at(F.col("item.external_urls"), F.lit("spotify")).alias("track_url"),
        "query_year",
    )


def track_catalog(pages: DataFrame, year: int, observation: Observation | None = None) -> DataFrame:
    """The four-column track table of one search year (a track on several pages repeats)."""
    return catalog_rows(pages.filter(F.col("query_year") == F.lit(year)), observation).select(*CATALOG_COLUMNS)


def latest_audio_features(features: DataFrame) -> DataFrame:
    """One feature row per track: the latest answer, ties by the smallest acousticness (NULL last).

    A ``max(struct(...))`` aggregate, so a track answered many times is reduced map-side.
    """
    pick = F.max(F.struct(
        F.col("fetched_at"),
        F.col("acousticness").isNotNull().alias("_has"),
        (-F.col("acousticness")).alias("_neg"),
        *[F.col(c) for c in AUDIO_FEATURES],
    )).alias("_f")
    return features.groupBy("track_id").agg(pick).select(
        "track_id", *[F.col(f"_f.{c}").alias(c) for c in AUDIO_FEATURES]
    )


def track_audio_features(catalog: DataFrame, features: DataFrame) -> DataFrame:
    """Every catalog row with its track's eleven audio features (NULL when the track has none)."""
    latest = latest_audio_features(features)
    return catalog.join(latest, on="track_id", how="left").select(*CATALOG_COLUMNS, *AUDIO_FEATURES)


def similar_tracks(
    catalog: DataFrame,
    features: DataFrame,
    title: str,
    n: int = 10,
    measures: Sequence[str] = SIMILARITY_FEATURES,
) -> DataFrame:
    """The n tracks closest in audio features to the tracks titled ``title``.

    Features are the latest answer per track, standardized by their mean and standard
    deviation over all tracks (a one-row aggregate).  The query point is the mean standardized
    vector of the tracks with that exact title (also one row), so it is cross-joined as a
    broadcast of one row.  Distance is Euclidean; tracks with the query title are excluded, and
    ties break by track id.  The top n is an ordered limit: each task keeps n candidates.
    """
    measures = list(measures)
    names = catalog.groupBy("track_id").agg(
        F.min(F.struct("track_name", "track_artist")).alias("_n")
    ).select("track_id", F.col("_n.track_name").alias("track_name"), F.col("_n.track_artist").alias("track_artist"))
    feats = latest_audio_features(features)
    complete = F.lit(True)
    for m in measures:
        complete = complete & F.col(m).isNotNull()
    tracks = names.join(feats.filter(complete), "track_id", "inner")
    stats = tracks.agg(
        *[F.avg(m).alias(f"_mu_{m}") for m in measures],
        *[F.stddev_pop(m).alias(f"_sd_{m}") for m in measures],
    )

    def z(m: str) -> F.Column:
        sd = F.col(f"_sd_{m}")
        return F.when(sd > 0, (F.col(m) - F.col(f"_mu_{m}")) / sd).otherwise(F.lit(0.0))

    scaled = tracks.crossJoin(F.broadcast(stats)).select(
        "track_id", "track_name", "track_artist", *[z(m).alias(f"_z_{m}") for m in measures]
    )
    query = scaled.filter(F.col("track_name") == F.lit(title)).agg(
        *[F.avg(f"_z_{m}").alias(f"_q_{m}") for m in measures]
    )
    sq = None
    for m in measures:
        d = F.col(f"_z_{m}") - F.col(f"_q_{m}")
        sq = d * d if sq is None else sq + d * d
    candidates = (
        scaled.filter(~F.col("track_name").eqNullSafe(F.lit(title)))
        .crossJoin(F.broadcast(query))
        .filter(F.col(f"_q_{measures[0]}").isNotNull())
        .select("track_id", "track_name", "track_artist", F.sqrt(sq).alias("distance"))
    )
    top = candidates.orderBy("distance", "track_id").limit(n)
    # Numbering runs over the n rows the ordered limit kept, in one task.
    return top.select(
        F.row_number().over(Window.orderBy("distance", "track_id")).cast("int").alias("rank"),
        "track_id", "track_name", "track_artist", "distance",
    ).orderBy("rank")
