"""Neighborhood scoring for a target kind of business.

For a target subcategory ``t`` and every group ``g`` = (province, neighborhood,
middle category) holding at least one store of ``t``::

    count(g)                    = stores of g whose subcategory is t
    middle_category_count(g)    = all stores of g (a NULL subcategory included)
    subcategory_ratio(g)        = count(g) / middle_category_count(g)
    weighted_middle_category(g) = middle_category_count(g) / M
    combined_score(g)           = subcategory_ratio(g) + weighted_middle_category(g)

``M`` is the plain mean of ``middle_category_count`` over the groups that are
output, so it depends on the scope (one province, or the whole country).

Rankings by these keys start from cleaned stores or from the shared counts of
:func:`subcategory_counts`; both give the same rows.

Plan shape: the count, the total and the target filter collapse into one
hash aggregate (partial aggregation before the shuffle, so a
hot neighborhood or category is combined map-side).  The mean is a one-row
aggregate over the grouped table, cross-joined as a broadcast; the grouped
table is bounded by geography times taxonomy, not by the number of stores.
Rows with a NULL place or middle category are dropped before grouping.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitelens.functions.text import snapshot_month
from sitelens.schema import GROUP_KEYS, RATIO_COLUMNS, SCORE_COLUMNS

METRICS = ("combined_score", "subcategory_ratio", "middle_category_count")


def _not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _stores(rows: DataFrame) -> Column:
    """How many stores a row stands for: its count in a table of shared counts, else one."""
    return F.col("count") if "count" in rows.columns else F.lit(1).cast("long")


def subcategory_counts(clean: DataFrame) -> DataFrame:
    """Stores per (province, neighborhood, middle category, subcategory); NULL is a value of its own."""
    keys = [*GROUP_KEYS, "subcategory"]
    return clean.groupBy(*keys).agg(F.sum(_stores(clean)).alias("count"))


def middle_category_totals(clean: DataFrame) -> DataFrame:
    """Stores per (province, neighborhood, middle category), whatever their subcategory."""
    return clean.groupBy(*GROUP_KEYS).agg(F.sum(_stores(clean)).alias("middle_category_count"))


def target_groups(clean: DataFrame, target: str, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Groups holding the target, with the target's count and the group's total.

    One aggregate replaces counting, totalling, joining and filtering by target.  The target is
    compared exactly; a group without a target store is absent (it is never zero-filled).
    """
    keys = list(keys)
    return (
        clean.select(*keys, "subcategory", _stores(clean).alias("stores"))
        .filter(_not_null(keys))
        .groupBy(*keys)
        .agg(
            F.sum(F.when(F.col("subcategory") == F.lit(target), F.col("stores")).otherwise(0)).alias("count"),
            F.sum("stores").alias("middle_category_count"),
        )
        .filter(F.col("count") > 0)
        .select(*keys, F.lit(target).alias("subcategory"), "count", "middle_category_count")
    )


def with_ratio(groups: DataFrame) -> DataFrame:
    """Adds the target's share of its middle category."""
    return groups.withColumn("subcategory_ratio", F.col("count") / F.col("middle_category_count"))


def with_scores(groups: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Adds ratio, weight and combined score; the mean is taken over ``groups`` within ``scope``.

    With no scope the mean is one scalar: a one-row aggregate joined as a broadcast (its size
    is one row whatever the input).  With a scope (say, per subcategory) the mean is a window
    average partitioned by the scope keys: one shuffle of the grouped table, whose partitions
    are bounded by the places of one scope, not by the number of stores.
    """
    scope = list(scope)
    if scope:
        joined = groups.withColumn("_mean", F.avg("middle_category_count").over(Window.partitionBy(*scope)))
    else:
        mean = groups.agg(F.avg("middle_category_count").alias("_mean"))
        joined = groups.crossJoin(F.broadcast(mean))
    return (
        joined.transform(with_ratio)
        .withColumn("weighted_middle_category", F.col("middle_category_count") / F.col("_mean"))
        .withColumn("combined_score", F.col("subcategory_ratio") + F.col("weighted_middle_category"))
        .drop("_mean")
    )


def order_by_metric(df: DataFrame, metric: str = "combined_score", keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Sorts by the metric, highest first; ties break by the place keys ascending."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    return df.orderBy(F.col(metric).desc(), *[F.col(k).asc() for k in keys])


def rank_by_ratio(clean: DataFrame, target: str) -> DataFrame:
    """Neighborhood groups holding the target, ranked by the target's share."""
    out = target_groups(clean, target).transform(with_ratio).select(*RATIO_COLUMNS)
    return order_by_metric(out, "subcategory_ratio")


def rank_by_volume(clean: DataFrame, target: str) -> DataFrame:
    """Neighborhood groups holding the target, ranked by the size of their middle category."""
    out = target_groups(clean, target).transform(with_ratio).select(*RATIO_COLUMNS)
    return order_by_metric(out, "middle_category_count")


def score_target(clean: DataFrame, target: str, keys: Sequence[str] = GROUP_KEYS) -> DataFrame:
    """Unordered combined scores of every group holding the target, against the mean of them all."""
    return with_scores(target_groups(clean, target, keys))


def rank_by_score(clean: DataFrame, target: str) -> DataFrame:
    """National ranking by combined score."""
    return order_by_metric(score_target(clean, target).select(*SCORE_COLUMNS))


def rank_in_province(clean: DataFrame, province: str, target: str) -> DataFrame:
    """One province's ranking, scored against that province's own mean.

    The province filter comes before counting, so it reaches the scan (and partition
    pruning on a table partitioned by province).  This is not a filter of the national
    ranking: the mean differs.
    """
    scoped = clean.filter(F.col("province") == F.lit(province))
    return order_by_metric(score_target(scoped, target).select(*SCORE_COLUMNS))


def rank_by_score_with_district(clean: DataFrame, target: str) -> DataFrame:
    """National ranking with the district in the place key, so same-named neighborhoods stay apart."""
    keys = ("province", "district", "neighborhood", "middle_category")
    cols = ["province", "district", *SCORE_COLUMNS[1:]]
    return order_by_metric(score_target(clean, target, keys).select(*cols), keys=keys)


def pick_best(
    df: DataFrame,
    partition: Sequence[str],
    metric: str = "combined_score",
    tie_keys: Sequence[str] = ("neighborhood", "middle_category"),
) -> DataFrame:
    """Exactly one row per partition: the highest metric, ties by ``tie_keys`` ascending.

    An aggregate of ``min(struct(-metric, *tie_keys, *rest))``: partial aggregation keeps the
    shuffle to one row per partition value per task, however skewed the partition keys are.
    """
    partition = list(partition)
    rest = [c for c in df.columns if c not in partition and c not in tie_keys and c != metric]
    best = F.min(F.struct(
        (-F.col(metric)).alias("_neg"),
        *[F.col(c) for c in tie_keys],
        F.col(metric),
        *[F.col(c) for c in rest],
    )).alias("_best")
    picked = df.groupBy(*partition).agg(best)
    return picked.select(*partition, *[F.col(f"_best.{c}").alias(c) for c in [*tie_keys, metric, *rest]]).select(
        *df.columns
    )


def best_per_province(clean: DataFrame, target: str) -> DataFrame:
    """The best group of each province, scored against the national mean (one row per province)."""
    scored = score_target(clean, target).select(*SCORE_COLUMNS)
    return pick_best(scored, ["province"]).orderBy("province")


def _rank_within(partition: Sequence[str], keys: Sequence[str]) -> Column:
    w = Window.partitionBy(*partition).orderBy(F.col("combined_score").desc(), *[F.col(k).asc() for k in keys])
    return F.row_number().over(w)


def top_k_per_province(clean: DataFrame, target: str, k: int = 3) -> DataFrame:
    """The k best groups of every province, against the national mean, with their rank.

    ``row_number`` over a per-province window followed by ``rank <= k``: Catalyst plans a
    group limit before the shuffle, so each task forwards at most k rows per province.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    scored = score_target(clean, target).select(*SCORE_COLUMNS)
    ranked = scored.withColumn("rank", _rank_within(["province"], ["neighborhood", "middle_category"]))
    return ranked.filter(F.col("rank") <= k).orderBy("province", "rank")


def mean_middle_count(clean: DataFrame, target: str, province: str | None = None) -> DataFrame:
    """The mean normalizing market size, with the number of groups it is taken over.

    No groups gives one row with ``groups`` 0 and a NULL mean.
    """
    scoped = clean if province is None else clean.filter(F.col("province") == F.lit(province))
    groups = target_groups(scoped, target)
    return groups.agg(
        F.count(F.lit(1)).alias("groups"),
        F.avg("middle_category_count").alias("mean_middle_count"),
    )


def top_n_by_metric(
    clean: DataFrame, province: str, target: str, metric: str = "combined_score", n: int = 10
) -> DataFrame:
    """The n best rows of a province ranking by the chosen metric, numbered from 1.

    A per-province row number with ``rank <= n``: Catalyst keeps at most n rows per task
    before the shuffle (a group limit).
    """
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    scoped = clean.filter(F.col("province") == F.lit(province))
    scored = score_target(scoped, target).select(*SCORE_COLUMNS)
    order = [F.col(metric).desc(), *[F.col(k).asc() for k in GROUP_KEYS]]
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("province").orderBy(*order)))
    return ranked.filter(F.col("rank") <= n).orderBy("rank")


def mean_ratio_by_category(clean: DataFrame, province: str, target: str) -> DataFrame:
    """Mean target share per middle category over a province ranking (a mean of ratios)."""
    scoped = clean.filter(F.col("province") == F.lit(province))
    scored = target_groups(scoped, target).transform(with_ratio)
    return (
        scored.groupBy("middle_category")
        .agg(F.avg("subcategory_ratio").alias("mean_ratio"), F.count(F.lit(1)).alias("groups"))
        .orderBy(F.col("mean_ratio").desc(), F.col("middle_category").asc())
    )


def join_middle_totals(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Attaches each group's total to its per-subcategory counts (many-to-one inner equi-join)."""
    return counts.join(totals, on=list(GROUP_KEYS), how="inner")


def counts_with_totals(clean: DataFrame) -> DataFrame:
    """Per-subcategory counts of every group with the group's total, for non-NULL subcategories.

    The total is a window sum over the group's counts (a NULL subcategory counts in it), which
    replaces rolling the counts up and joining them back: the grouped counts are shuffled once
    by the group keys.
    """
    counts = subcategory_counts(clean.filter(_not_null(GROUP_KEYS)))
    total = F.sum("count").over(Window.partitionBy(*GROUP_KEYS))
    return (
        counts.withColumn("middle_category_count", total.cast("long"))
        .filter(F.col("subcategory").isNotNull())
    )


def score_all_targets(clean: DataFrame) -> DataFrame:
    """Combined scores of every subcategory as a target at once, each against its own national mean."""
    return with_scores(counts_with_totals(clean), scope=["subcategory"]).select(*SCORE_COLUMNS)


def rank_all_targets(clean: DataFrame) -> DataFrame:
    """Every target's national ranking in one table, ordered by subcategory then rank order."""
    return score_all_targets(clean).orderBy(
        "subcategory", F.col("combined_score").desc(), *[F.col(k).asc() for k in GROUP_KEYS]
    )


def best_per_province_all_targets(clean: DataFrame) -> DataFrame:
    """The best group of each province for every subcategory, each against its own national mean."""
    return pick_best(score_all_targets(clean), ["subcategory", "province"]).orderBy("subcategory", "province")


def rank_in_each_province(clean: DataFrame, target: str) -> DataFrame:
    """Every province's own ranking (own mean) in one run, with the position within the province."""
    groups = target_groups(clean, target)
    scored = with_scores(groups, scope=["province"]).select(*SCORE_COLUMNS)
    ranked = scored.withColumn("rank", _rank_within(["province"], ["neighborhood", "middle_category"]))
    return ranked.orderBy("province", "rank")


def approx_score_quantiles(
    scores: DataFrame, probabilities: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate combined-score quantiles per subcategory without a full sort.

    ``percentile_approx`` keeps a mergeable quantile summary per group (rank error at most
    1/accuracy of the group size) and returns values that occur in the data.
    """
    probs = [float(p) for p in probabilities]
    q = F.percentile_approx("combined_score", F.array(*[F.lit(p) for p in probs]), accuracy)
    per_sub = scores.groupBy("subcategory").agg(q.alias("_q"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("v"))
    return (
        per_sub.select("subcategory", F.explode(pairs).alias("_pv"))
        .select("subcategory", F.col("_pv.p").alias("p"), F.col("_pv.v").alias("combined_score"))
        .orderBy("subcategory", "p")
    )


def rank_in_province_all_targets(clean: DataFrame) -> DataFrame:
    """Every subcategory's ranking within every province, each against its own (province, target) mean.

    The per-province counterpart of :func:`score_all_targets`: any province ranking for any
    target becomes a lookup in one table, computed from one shared count.
    """
    out = with_scores(counts_with_totals(clean), scope=["subcategory", "province"]).select(*SCORE_COLUMNS)
    rank = F.row_number().over(
        Window.partitionBy("subcategory", "province").orderBy(
            F.col("combined_score").desc(), F.col("neighborhood").asc(), F.col("middle_category").asc()
        )
    )
    return out.withColumn("rank", rank).orderBy("subcategory", "province", "rank")


def target_coverage(clean: DataFrame, target: str) -> DataFrame:
    """How much evidence a target's ranking rests on, per province.

    One row per province with at least one group holding the target: ``groups`` (ranked
    neighborhood groups), ``target_stores`` and ``market_stores`` (stores of those groups'
    middle categories), and ``mean_middle_count`` (the province's own mean, the scale of its
    market-size weight).  Computed from the same single aggregate as the rankings.
    """
    groups = target_groups(clean, target)
    return (
        groups.groupBy("province")
        .agg(
            F.count(F.lit(1)).alias("groups"),
            F.sum("count").cast("long").alias("target_stores"),
            F.sum("middle_category_count").cast("long").alias("market_stores"),
            F.avg("middle_category_count").alias("mean_middle_count"),
        )
        .orderBy(F.col("target_stores").desc(), F.col("province").asc())
    )


def rank_changes(clean: DataFrame, target: str, old_month: str | None = None, new_month: str | None = None) -> DataFrame:
    """How a target's province rankings moved between two delivery months (default: the two newest).

    Each month's stores (month = the ``yyyyMM`` part of ``source_file``) are scored on their
    own, every province against its own mean, and ranked as in :func:`rank_in_each_province`.
    One row per group ranked in either month: ranks and scores of both months (NULL where the
    group is absent) and ``rank_change`` = old rank - new rank (positive: moved up).  The
    months come from one small aggregate joined as a one-row broadcast.
    """
    dated = clean.withColumn("_month", snapshot_month("source_file")).filter(F.col("_month").isNotNull() & (F.col("_month") != ""))
    newest_first = F.sort_array(F.collect_set("_month"), asc=False)
    new = F.lit(new_month) if new_month is not None else F.get("_months", 0)
    old = F.lit(old_month) if old_month is not None else F.array_max(F.filter("_months", lambda m: m < new))
    months = dated.agg(newest_first.alias("_months")).select(new.alias("_new"), old.alias("_old"))
    tagged = dated.crossJoin(F.broadcast(months)).filter(
        (F.col("_month") == F.col("_new")) | (F.col("_month") == F.col("_old"))
    ).withColumn("_which", F.when(F.col("_month") == F.col("_new"), F.lit("new")).otherwise(F.lit("old")))
    keys = ["_which", *GROUP_KEYS]
    groups = target_groups(tagged, target, keys)
    scored = with_scores(groups, scope=["_which", "province"])
    ranked = scored.withColumn("_rank", _rank_within(["_which", "province"], ["neighborhood", "middle_category"]))

    def side(which: str) -> Column:
        return F.max(F.when(F.col("_which") == F.lit(which), F.struct("_rank", "combined_score")))

    both = ranked.groupBy(*GROUP_KEYS).agg(side("old").alias("_o"), side("new").alias("_n"))
    return both.select(
        *GROUP_KEYS,
        F.lit(target).alias("subcategory"),
        F.col("_o._rank").alias("old_rank"),
        F.col("_n._rank").alias("new_rank"),
        (F.col("_o._rank") - F.col("_n._rank")).alias("rank_change"),
        F.col("_o.combined_score").alias("old_score"),
        F.col("_n.combined_score").alias("new_score"),
    ).orderBy("province", F.col("new_rank").asc_nulls_last(), F.col("old_rank").asc_nulls_last(), "neighborhood",
              "middle_category")


def rank_in_each_district(clean: DataFrame, target: str) -> DataFrame:
    """Every district's own ranking of its neighborhoods, each against the district's own mean.

    Groups are (province, district, neighborhood, middle category), so same-named
    neighborhoods of different districts stay apart; rows with a NULL district are ignored.
    ``rank`` is the position within (province, district).
    """
    keys = ["province", "district", "neighborhood", "middle_category"]
    groups = target_groups(clean, target, keys)
    scored = with_scores(groups, scope=["province", "district"])
    ranked = scored.withColumn("rank", _rank_within(["province", "district"], ["neighborhood", "middle_category"]))
    return ranked.select("province", "district", *SCORE_COLUMNS[1:], "rank").orderBy("province", "district", "rank")


def recommendation_tables(stores: DataFrame, province: str, target: str) -> DataFrame:
    """Every ranking of one target in one table, told apart by ``ranking`` and numbered from 1 by ``rank``.

    ``stores`` holds clean stores or their shared counts, which give the same rows.  ``ratio``, ``volume``, ``score``
    and ``province`` are the rankings of the same name, and ``best`` has the best group of each province, highest score
    first.  The national groups are counted once for all of them; a ranking is as long as there are places, whatever
    the number of stores.
    """
    groups = target_groups(stores, target).transform(with_ratio)
    scored = with_scores(target_groups(stores, target))
    in_province = score_target(stores.filter(F.col("province") == F.lit(province)), target)
    tables = {
        "ratio": (groups, "subcategory_ratio"),
        "volume": (groups, "middle_category_count"),
        "score": (scored, "combined_score"),
        "province": (in_province, "combined_score"),
        "best": (pick_best(scored.select(*SCORE_COLUMNS), ["province"]), "combined_score"),
    }
    ranked = [
        table.withColumns({"ranking": F.lit(name), "metric": F.col(metric).cast("double")}) for name, (table, metric) in tables.items()
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), ranked)
    order = Window.partitionBy("ranking").orderBy(F.col("metric").desc(), *GROUP_KEYS)
    return stacked.select("ranking", F.row_number().over(order).cast("int").alias("rank"), *SCORE_COLUMNS)
