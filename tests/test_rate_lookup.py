"""The dated hourly-rate lookup against a brute-force search over each person's versions.

The rows are made up for the test: a person with no stored row, a version
starting on the day of a shift, a version with a NULL rate, shifts with no
date, a person with no versions at all, and one person holding a third of
all rows.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import types as T

from rosterlens.plans import staff_versions

VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("staff_id", T.StringType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("hourly_rate", T.DecimalType(10, 2)),
    ]
)
FACTS_SCHEMA = T.StructType(
    [
        T.StructField("staff_id", T.StringType()),
        T.StructField("dept_name", T.StringType()),
        T.StructField("shift_date", T.DateType()),
        T.StructField("ot_sum", T.DecimalType(14, 1)),
    ]
)

D = dt.date


def _versions():
    return [
        ("A", None, Decimal("100.00")),
        ("A", D(2024, 3, 1), Decimal("110.00")),
        ("A", D(2024, 6, 1), None),
        ("A", D(2024, 9, 1), Decimal("130.00")),
        # No stored row: nothing is in force before the first update.
        ("B", D(2024, 2, 1), Decimal("90.00")),
        ("B", D(2024, 2, 2), Decimal("95.00")),
        ("C", None, Decimal("70.00")),
    ] + [("H", D(2024, 1, 1) + dt.timedelta(days=7 * k), Decimal(200 + k)) for k in range(40)] + [
        ("H", None, Decimal("199.00"))
    ]


def _facts():
    rnd = random.Random(11)
    rows = [
        ("A", "Ward", None, Decimal("1.0")),
        ("A", "Ward", D(2024, 1, 5), Decimal("2.0")),
        ("A", "Ward", D(2024, 3, 1), Decimal("3.0")),
        ("A", "ICU", D(2024, 5, 31), Decimal("4.0")),
        ("A", "ICU", D(2024, 6, 1), Decimal("5.0")),
        ("A", "ICU", D(2024, 12, 31), None),
        ("B", "Ward", None, Decimal("1.5")),
        ("B", "Ward", D(2024, 1, 31), Decimal("2.5")),
        ("B", "Ward", D(2024, 2, 1), Decimal("3.5")),
        ("B", "ICU", D(2024, 2, 3), Decimal("4.5")),
        ("C", "Ward", D(2025, 1, 1), Decimal("0.5")),
        # A person with no versions at all.
        ("Z", "Ward", D(2024, 4, 4), Decimal("9.9")),
        (None, "Ward", D(2024, 4, 4), Decimal("9.9")),
    ]
    days = [D(2023, 12, 1) + dt.timedelta(days=k) for k in range(330)]
    rows += [("H", rnd.choice(["Ward", "ICU", "ER"]), d, Decimal(rnd.randint(0, 40)) / 10) for d in days]
    rows += [(None if k % 97 == 0 else "H", "ER", None, Decimal("0.1")) for k in range(3)]
    return rows


def _brute_force(versions, facts):
    """For each row: the person's latest version starting on or before its date (stored row if none)."""
    out = []
    for staff_id, dept, day, ot in facts:
        mine = [v for v in versions if v[0] == staff_id]
        stored = [v for v in mine if v[1] is None]
        if day is None:
            chosen = stored[0] if stored else None
        else:
            dated = sorted((v for v in mine if v[1] is not None and v[1] <= day), key=lambda v: v[1])
            chosen = dated[-1] if dated else (stored[0] if stored else None)
        if chosen is not None:
            out.append((staff_id, dept, day, ot, chosen[2]))
    return out


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def test_rate_lookup_equals_brute_force(spark):
    versions, facts = _versions(), _facts()
    got = staff_versions.rate_in_force(
        spark.createDataFrame(versions, VERSIONS_SCHEMA),
        spark.createDataFrame(facts, FACTS_SCHEMA).repartition(4),
    )
    assert got.columns == ["staff_id", "dept_name", "shift_date", "ot_sum", "hourly_rate"]
    want = _brute_force(versions, facts)
    assert sorted(map(tuple, got.collect()), key=_key) == sorted(want, key=_key)


def test_rate_lookup_pairs_no_rows(spark):
    got = staff_versions.rate_in_force(
        spark.createDataFrame(_versions(), VERSIONS_SCHEMA), spark.createDataFrame(_facts(), FACTS_SCHEMA)
    )
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "CartesianProduct" not in plan
    assert "Window" in plan
