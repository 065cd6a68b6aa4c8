"""Intermediate tables in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sitelens.session import new_run_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes a table to a new folder that all executors share, and reads it back.

    What follows starts from the written rows: nothing before them is computed
    twice, and a lost executor takes no part of them along.
    """
    path = new_run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
