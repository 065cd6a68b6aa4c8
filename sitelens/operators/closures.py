"""How likely kinds of business are to close, from what happened between two deliveries."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.functions.text import present
from sitelens.operators.snapshots import compared_months, snapshot_rows

MOST_STEPS = 100


def fit_closures(groups: pd.DataFrame) -> np.ndarray:
    """The chance of closing for each row of ``province``, ``subcategory``, ``stores`` and ``closed``.

    A logistic regression with an effect of each province and subcategory.  Half the sum of all squared effects is
    added to the loss, which draws rare ones towards the average.  Fitted by Newton's method.
    """
    stores, closed = groups["stores"].to_numpy(float), groups["closed"].to_numpy(float)
    if closed.sum() in (0, stores.sum()):
        return np.full(len(groups), float(closed.sum() > 0))
    province, subcategory = (pd.factorize(groups[name])[0] for name in ("province", "subcategory"))
    provinces = province.max() + 1
    x = np.zeros((len(groups), 1 + provinces + subcategory.max() + 1))
    rows = np.arange(len(groups))
    x[:, 0] = x[rows, 1 + province] = x[rows, 1 + provinces + subcategory] = 1
    penalty = np.ones(x.shape[1])
    penalty[0] = 0

    def loss(effects: np.ndarray) -> float:
        odds = x @ effects
        return float((stores * np.logaddexp(0, odds) - closed * odds).sum() + (penalty * effects**2).sum() / 2)

    effects = np.zeros(x.shape[1])
    effects[0] = np.log(closed.sum() / (stores - closed).sum())
    for _ in range(MOST_STEPS):
        chance = 1 / (1 + np.exp(-x @ effects))
        slope = x.T @ (stores * chance - closed) + penalty * effects
        curve = (x * (stores * chance * (1 - chance))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        while loss(effects - step) > loss(effects) + 1e-9:
            step /= 2
        effects -= step
        if np.abs(step).max() < 1e-10:
            break
    return 1 / (1 + np.exp(-x @ effects))


def closure_risk(raw: DataFrame) -> DataFrame:
    """``stores``, ``closed`` and the ``risk`` of closing by the next delivery, per province and subcategory.

    The stores are those of the second-newest delivery, each by the row loaded last; one is closed if the newest
    delivery does not list it.  Stores without a province or subcategory are left out.  Counting is distributed; the
    model is fitted in one task to the counts, whose number the provinces and kinds of business bound.
    """
    rows = snapshot_rows(raw)
    months = compared_months(rows)
    tagged = rows.crossJoin(F.broadcast(months)).where(F.col("snapshot_month").isin(F.col("_old"), F.col("_new")))
    described = F.when(F.col("snapshot_month") == F.col("_old"), F.struct("ingest_seq", "province", "subcategory"))
    stores = (
        tagged.groupBy("store_id")
        .agg(F.max(described).alias("before"), F.max(F.col("snapshot_month") == F.col("_new")).alias("listed"))
        .where("before is not null").select("before.*", "listed")
    )
    groups = (
        stores.where(present("province") & present("subcategory")).groupBy("province", "subcategory")
        .agg(F.count("*").alias("stores"), F.count_if(~F.col("listed")).alias("closed"))
    )
    return groups.groupBy().applyInPandas(
        lambda counts: counts.assign(risk=fit_closures(counts)),
        "province string, subcategory string, stores long, closed long, risk double",
    )
