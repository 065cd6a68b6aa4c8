"""Plan shape: native expressions only, pushed-down scans, and no single-partition steps on raw rows."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from helpers import plan_text
from sitelens.functions.text import parse_decimal
from sitelens.plans import scores


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_text(scores.run_best_per_province(spark, sf001))
    read_schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas
    for line in read_schemas:
        assert "building_id" not in line and "lot_code" not in line and "road_address" not in line


@settings(max_examples=8, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1, max_size=200))
def test_decimal_text_reads_back_like_python(spark, values):
    texts = [t for v in values for t in (repr(v), f" {v!r} ", f"{v:e}")]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i long, t string")
    got = [r[1] for r in df.select("i", parse_decimal("t")).orderBy("i").collect()]
    assert got == [float(t) for t in texts]
