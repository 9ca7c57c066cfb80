"""The rounded ratio against exact rational arithmetic on random counts."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from epiwatch.functions.rates import per_100_rounded


def exact_rounded(x: int, y: int) -> float:
    if y == 0:
        return float("inf") if x > 0 else float("-inf") if x < 0 else 0.0
    value = Fraction(100 * x, y)
    hundredths = abs(value) * 100
    rounded = int(hundredths + Fraction(1, 2))
    return (rounded if value >= 0 else -rounded) / 100


counts = st.integers(min_value=-(10**17), max_value=10**17)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(counts, counts), min_size=200, max_size=200))
def test_per_100_rounded_matches_exact_arithmetic(spark, pairs):
    pairs = pairs + [(201, 20000), (1, 200), (-1, 200), (5, 0), (-5, 0), (0, 0), (1, 3), (9 * 10**17, 7)]
    df = spark.createDataFrame(pairs, "x bigint, y bigint")
    got = [r[0] for r in df.select(per_100_rounded("x", "y")).collect()]
    assert got == [exact_rounded(x, y) for x, y in pairs]
