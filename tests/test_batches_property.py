"""Tables stored by batches against a plain-Python model under random writes and replays."""

from __future__ import annotations

import tempfile

from hypothesis import given, settings
from hypothesis import strategies as st

from epiwatch.sources.batches import read_batches, write_batch

rows = st.lists(st.tuples(st.sampled_from("abc"), st.one_of(st.none(), st.integers(0, 9))), max_size=4)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), rows), max_size=6))
def test_a_batch_replaces_only_itself(spark, writes):
    path = tempfile.mkdtemp(prefix="batches-") + "/table"
    schema = "k string, v bigint"
    assert read_batches(spark, path, schema).count() == 0
    model = {}
    for batch, content in writes:
        write_batch(spark.createDataFrame(content, schema), path, batch)
        model[batch] = content
    stored = [tuple(r) for r in read_batches(spark, path, schema).collect()]
    assert sorted(stored, key=str) == sorted(((*row, b) for b, content in model.items() for row in content), key=str)
