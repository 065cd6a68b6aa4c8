"""Profiles whose answers are estimates or metadata: sketches, quantiles and table shapes."""

from __future__ import annotations

from pyspark.sql import functions as F

from sitelens.operators import profiling, scoring
from sitelens.operators.cleaning import clean_stores
from sitelens.plans.scores import load_clean_stores


def test_approx_distinct_within_five_percent(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/store_rows.parquet")
    approx = {r["column_name"]: (r["approx_distinct"], r["rows"]) for r in profiling.approx_distinct_profile(raw).collect()}
    exact = raw.agg(*[F.count_distinct(F.col(c).cast("string")).alias(c) for c in raw.columns]).first().asDict()
    total = raw.count()
    assert set(approx) == set(raw.columns)
    for column, n in exact.items():
        estimate, rows = approx[column]
        assert rows == total
        assert abs(estimate - n) <= 0.05 * n, (column, estimate, n)


def test_approx_quantiles_are_within_one_percent_in_rank(spark, sf001):
    scores = scoring.score_all_targets(load_clean_stores(spark, sf001))
    got = scoring.approx_score_quantiles(scores).collect()
    values = {}
    for r in scores.select("subcategory", "combined_score").collect():
        values.setdefault(r["subcategory"], []).append(r["combined_score"])
    assert {r["subcategory"] for r in got} == set(values)
    for r in got:
        vs = values[r["subcategory"]]
        n = len(vs)
        below = sum(1 for v in vs if v < r["combined_score"])
        at_most = sum(1 for v in vs if v <= r["combined_score"])
        assert r["combined_score"] in vs
        # With tied scores the rank of a value is the interval [below + 1, at_most].
        target = r["p"] * n
        assert below <= target + 0.01 * n and at_most >= target - 0.01 * n, (r, n, below, at_most)


def test_table_shape_lists_every_column_with_its_type_and_rows(spark, odd):
    raw = spark.read.parquet(f"{odd}/store_rows.parquet")
    shape = profiling.table_shape(spark, {"raw": raw, "clean": clean_stores(raw)}).collect()
    raw_rows = [r for r in shape if r["stage"] == "raw"]
    assert [r["column_name"] for r in raw_rows] == raw.columns
    assert {r["rows"] for r in raw_rows} == {raw.count()}
    types = {(r["stage"], r["column_name"]): r["column_type"] for r in shape}
    assert types[("raw", "ingest_seq")] == "bigint" and types[("clean", "longitude")] == "double"
