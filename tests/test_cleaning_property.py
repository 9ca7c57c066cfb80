"""The cleaned panel against a plain-Python version on random panels.

Random rows mix aliases, repeated keys and NULL counts; all are made up
for the test.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st

from epiwatch.functions.names import DEFAULT_ALIASES
from epiwatch.operators.cleaning import clean_panel
from epiwatch.sources.schemas import COUNTRY_DAILY

NAMES = ["US", "USA", "Korea", "South Korea", "us", "Elsewhere "]
counts = st.one_of(st.none(), st.integers(min_value=-3, max_value=5))
rows = st.tuples(
    st.sampled_from(NAMES),
    st.integers(min_value=0, max_value=3).map(lambda d: dt.date(2023, 3, 1) + dt.timedelta(days=d)),
    st.integers(min_value=0, max_value=5),
    st.integers(min_value=0, max_value=5),
    counts, counts, counts, counts, counts,
    st.sampled_from(["R1", "R2", None]),
)


def python_clean(panel):
    def key_of(value):
        # NULL lowest, as the cleaning rule compares
        return (value is not None, value if value is not None else 0)

    best = {}
    for row in panel:
        row = (DEFAULT_ALIASES.get(row[0], row[0]),) + row[1:]
        key = (row[0], row[1])
        rank = tuple(key_of(v) for v in row[2:])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, row)
    return sorted((r for _, r in best.values()), key=repr)


@settings(max_examples=3, deadline=None)
@given(st.lists(rows, min_size=1, max_size=60))
def test_clean_panel_matches_python(spark, panel):
    df = spark.createDataFrame(panel, COUNTRY_DAILY)
    got = sorted((tuple(r) for r in clean_panel(df).collect()), key=repr)
    assert got == python_clean(panel)
