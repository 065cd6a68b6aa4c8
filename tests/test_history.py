"""Store histories over several deliveries, and the chance of closing; all rows are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sitelens.operators.closures import closure_risk, fit_closures
from sitelens.operators.snapshots import snapshot_rows
from sitelens.plans.places import merge_delivery

ROWS = (
    "store_id string, store_name string, province string, neighborhood string, subcategory string, longitude string, "
    "latitude string, source_file string, ingest_seq long"
)


def delivered(spark, rows):
    """Registry rows from (store, name, month, load order)."""
    full = [(store, name, "P", "n", "cafe", "127", "37", f"storeinfo_open_x_{month}.csv", seq) for store, name, month, seq in rows]
    return snapshot_rows(spark.createDataFrame(full, ROWS))


def test_history_is_the_same_in_every_order_of_deliveries(spark, scratch):
    march = [("a", "A", "202403", 1), ("b", "B", "202403", 2), ("c", None, "202403", 3)]
    june = [("a", "A", "202406", 4), ("b", "B2", "202406", 5), ("b", "B", "202406", 4), ("d", "D", "202406", 6)]
    september = [("a", "A", "202409", 7), ("b", "B", "202409", 8), ("c", None, "202409", 9)]
    expected = [
        ("a", "202403", "202409", True), ("b", "202403", "202403", False), ("b", "202406", "202406", False),
        ("b", "202409", "202409", True), ("c", "202403", "202403", False), ("c", "202409", "202409", True),
        ("d", "202406", "202406", False),
    ]
    for i, order in enumerate([(march, june, september), (september, march, june, june)]):
        for rows in order:
            history = merge_delivery(spark, delivered(spark, rows), f"{scratch}/{i}")
        assert sorted(tuple(row)[:4] for row in history.collect()) == expected


def test_risk_is_the_optimum_of_its_model(spark):
    import pandas as pd

    source = random.Random(7)
    rows = [(p, s, n := source.randint(1, 40), source.randint(0, n)) for p in "PQR" for s in "abcdefg"]
    groups = pd.DataFrame(rows, columns=["province", "subcategory", "stores", "closed"])
    risk = fit_closures(groups)
    assert (risk * groups["stores"]).sum() == pytest.approx(groups["closed"].sum())
    # At the optimum each effect is what its group has closed beyond the expected, and log odds are sums of effects.
    beyond = groups["closed"] - risk * groups["stores"]
    effects = sum(beyond.groupby(groups[name]).transform("sum") for name in ("province", "subcategory"))
    common = np.log(risk / (1 - risk)) - effects
    assert common.max() - common.min() < 1e-6
    assert fit_closures(groups.assign(closed=0)).max() == 0
    assert fit_closures(groups.assign(closed=groups["stores"])).min() == 1


def test_closures_are_counted_between_the_two_newest_deliveries(spark):
    rows = [("old", "202403"), *((f"s{i}", "202406") for i in range(6)), *((f"s{i}", "202409") for i in range(4)), ("new", "202409")]
    full = [(store, store, "P", "n", "cafe", "1", "1", f"storeinfo_open_x_{month}.csv", i) for i, (store, month) in enumerate(rows)]
    full += [("s9", "x", None, "n", "cafe", "1", "1", "storeinfo_open_x_202406.csv", 90)]
    table = spark.createDataFrame(full, ROWS)
    [row] = closure_risk(table.union(table)).collect()
    assert tuple(row)[:4] == ("P", "cafe", 6, 2) and row.risk == pytest.approx(1 / 3)
    assert closure_risk(table.where("source_file like '%202409.csv'")).count() == 0
