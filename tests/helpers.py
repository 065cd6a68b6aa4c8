"""Comparison helpers: run reference SQL in DuckDB over the same Parquet tables and compare rows."""

from __future__ import annotations

import math

import duckdb

TABLES = ("store_rows", "geocode_responses", "track_pages", "audio_features", "result_lines", "neighborhood_areas")


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(r) for r in con.sql(sql).fetchall()]


def canon(value, digits: int = 9):
    """A comparable form: floats rounded (averages depend on summation order), UTC-naive times."""
    if isinstance(value, float):
        return round(value, digits) if math.isfinite(value) else value
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, digits) for v in value)
    if hasattr(value, "tzinfo") and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def as_multiset(rows) -> list:
    return sorted((canon(tuple(r)) for r in rows), key=repr)


def assert_same_rows(got, expected, ordered: bool = False) -> None:
    got = [tuple(r) for r in got]
    expected = [tuple(r) for r in expected]
    assert len(got) == len(expected), (len(got), len(expected))
    if ordered:
        assert [canon(r) for r in got] == [canon(r) for r in expected]
    else:
        assert as_multiset(got) == as_multiset(expected)


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``explain`` prints it."""
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode=mode)
    return buf.getvalue()
