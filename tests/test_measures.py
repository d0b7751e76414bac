"""Shared measures: exact half-up rounding, safe correlation, spread from moments, weekday numbers."""

from __future__ import annotations

import math
import statistics
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rosterlens.functions.measures import exact_quotient, exact_std, round_ratio, safe_corr, weekday_number


def _half_up(n: Fraction, places: int) -> float:
    scaled = abs(n) * 10**places
    whole = math.floor(scaled + Fraction(1, 2))
    return math.copysign(whole, n) / 10**places if whole else 0.0


@settings(max_examples=40, deadline=None)
@given(
    pairs=st.lists(
        st.tuples(st.integers(min_value=-10**9, max_value=10**9), st.integers(min_value=1, max_value=10**6)),
        min_size=1,
        max_size=30,
    ),
    places=st.integers(min_value=0, max_value=3),
)
def test_round_ratio_is_exact_half_away_from_zero(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [row.v for row in df.select(round_ratio("n", "d", places).alias("v")).collect()]
    want = [_half_up(Fraction(n, d), places) for n, d in pairs]
    assert got == want


def test_round_ratio_on_decimal_sums_and_zero_denominator(spark):
    schema = T.StructType([T.StructField("n", T.DecimalType(14, 1)), T.StructField("d", T.LongType())])
    rows = [(Decimal("0.5"), 2), (Decimal("-0.5"), 2), (Decimal("2.3"), 80), (Decimal("1.0"), 0), (None, 3)]
    df = spark.createDataFrame(rows, schema)
    got = [row.v for row in df.select(round_ratio("n", "d", 1).alias("v")).collect()]
    # 0.25 -> 0.3 and -0.25 -> -0.3 (half away from zero); 2.3/80 = 0.02875 -> 0.0; zero or NULL -> NULL.
    assert got == [0.3, -0.3, 0.0, None, None]
    exact = Decimal("23") / Decimal("80") * 100
    assert float(exact.quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)) == 28.8
    pct = spark.createDataFrame([(23, 80)], "a long, b long").select(round_ratio(F.col("a") * 100, "b", 1)).first()[0]
    assert pct == 28.8


def test_safe_corr_is_null_for_constant_or_short_input(spark):
    df = spark.createDataFrame([(1.0, 5.0, 2.0), (2.0, 5.0, 4.0), (3.0, 5.0, 7.0)], "x double, c double, y double")
    row = df.agg(safe_corr("y", "x").alias("r"), safe_corr("c", "x").alias("k")).first()
    assert row.r == pytest.approx(statistics.correlation([1.0, 2.0, 3.0], [2.0, 4.0, 7.0]))
    assert row.k is None
    one = spark.createDataFrame([(1.0, 2.0)], "x double, y double").agg(safe_corr("y", "x")).first()[0]
    assert one is None


@settings(max_examples=25, deadline=None)
@given(values=st.lists(st.integers(min_value=0, max_value=94), min_size=1, max_size=40))
def test_spread_from_moments_matches_statistics(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p int")
    m = df.agg(
        F.count("p").alias("n"), F.sum("p").alias("s1"), F.sum(F.col("p").cast("long") ** 2).cast("long").alias("s2")
    )
    row = m.select(
        exact_std("n", "s1", "s2", sample=False).alias("pop"), exact_std("n", "s1", "s2", sample=True).alias("samp")
    ).first()
    assert row.pop == pytest.approx(statistics.pstdev(values), abs=1e-9)
    if len(values) > 1:
        assert row.samp == pytest.approx(statistics.stdev(values), abs=1e-9)
    else:
        assert row.samp is None


def test_weekday_numbers_match_names_exactly(spark):
    names = ["Monday", "Sunday", "monday", " Friday", None, "Thursday"]
    df = spark.createDataFrame([(n,) for n in names], "d string")
    got = [row.n for row in df.select(weekday_number("d").alias("n")).collect()]
    assert got == [1, 7, None, None, None, 4]


def test_spread_and_ratio_of_very_large_sums(spark):
    """Four billion patients in one role, and a ratio beyond what doubles hold exactly."""
    moments = spark.range(1).selectExpr("400000000L AS n", "4000000000L AS s1", "44000000000L AS s2", "9007199254740993L AS big")
    row = moments.select(
        exact_std("n", "s1", "s2", sample=False).alias("std"), exact_quotient(F.col("big"), F.lit(1)).alias("quotient")
    ).first()
    assert row["std"] == pytest.approx(10**0.5)
    assert row["quotient"] == 9007199254740993
