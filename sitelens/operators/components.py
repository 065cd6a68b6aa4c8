"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitelens.session import new_run_path


def written(df: DataFrame, name: str) -> DataFrame:
    """The same rows, read from a new folder that all executors share, so that nothing before them runs again."""
    path = new_run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def dealt(df: DataFrame, *keys: str) -> DataFrame:
    """The same rows, dealt out by key to as many tasks as the session shuffles to.

    For groups that take long for their size: Spark would otherwise join partitions with few bytes into one task.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def _large_star(links: DataFrame) -> DataFrame:
    """Connects each node's larger neighbours to the smallest node near it."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connects each node and its smaller neighbours to the smallest of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    nearest = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(nearest, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(nearest).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of all nodes in ``links``.

    ``links`` has two columns of ids, in any order and with repeats; a link of a node to itself is ignored.  Each
    round of star contractions keeps one link per node, to an ever smaller one, until every link points to the
    smallest node of its component.  No node gathers its neighbours in one task: they are reduced to a minimum before
    the shuffle.
    """
    a, b = links.columns
    current = written(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct(), "links")
    seen = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            roots = current.select(F.col("b").alias("node")).distinct()
            return current.toDF("node", "component").union(roots.select("node", "node"))
        seen = state
        current = written(_small_star(_large_star(current)), "links")
