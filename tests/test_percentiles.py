"""Exact percentiles against NumPy, and the row of assignments without a shift type. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from rosterlens.model import SCHEMAS, Roster
from rosterlens.operators import quality
from rosterlens.operators.percentiles import exact_percentiles
from rosterlens.plans.summary import shift_gap_vs_overtime


def test_percentiles_of_distinct_repeated_and_few_values(spark):
    rng = np.random.default_rng(3)
    n = 40_000
    table = {
        "distinct": rng.permutation(n) * 7 - 1000,
        "hot": np.where(rng.random(n) < 0.7, 5, rng.integers(0, 1000, n)),
        "few": rng.integers(0, 3, n),
    }
    rows = [tuple(map(int, row)) for row in zip(*table.values())]
    df = spark.createDataFrame(rows, "distinct long, hot long, few long").repartition(6)
    points = (0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0)
    found = {r.column_name: r.percentiles for r in exact_percentiles(df, list(table), points).collect()}
    for name, values in table.items():
        assert found[name] == pytest.approx(np.quantile(values, points).tolist(), abs=1e-6)


@pytest.mark.parametrize("values", [[None], [None, 4], [1, 2], [9, 1, None, 4, 2]])
def test_quartiles_of_short_columns(spark, values):
    df = spark.createDataFrame([(v, None) for v in values], "a int, b decimal(4,1)")
    profile = {r.column_name: r for r in quality.describe_all(df).collect()}
    known = [v for v in values if v is not None]
    quartiles = np.quantile(known, [0.25, 0.5, 0.75]).tolist() if known else [None] * 3
    assert [profile["a"][q] for q in ("q25", "q50", "q75")] == quartiles
    assert tuple(profile["b"])[1:] == (0, *[None] * 10)


def test_assignments_without_a_shift_type_have_their_own_row(spark):
    day, half = dt.date(2025, 3, 3), Decimal("0.5")
    shifts = [
        ("R1", "E1", "U1", "D1", day, "Night", half, half, 1, False),
        ("R2", "E2", "U1", "D1", day, None, half, Decimal("1.5"), 1, False),
        ("R3", "E3", "U1", "D1", day, None, half, None, 1, False),
        ("R4", "E3", "U1", "D1", day, "Evening", half, half, 0, True),
    ]
    tables = {name: spark.createDataFrame([], SCHEMAS[name]) for name in ("staff", "dates", "role_benchmark")}
    department = spark.createDataFrame([("U1", "Alpha", 3, "High")], SCHEMAS["department"])
    r = Roster(spark.createDataFrame(shifts, SCHEMAS["shifts"]), department=department, **tables)
    assert [tuple(row) for row in shift_gap_vs_overtime(r).collect()] == [("Night", 2.0, 0.5), (None, 1.0, 1.5)]
