"""Tests that rebatching keeps each group in one batch, regardless of input batch boundaries."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from plumewatch.llm.batches import rebatch_by_group


@settings(max_examples=100)
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_groups_are_not_split_across_batches(keys, batch_size):
    rows = pa.record_batch({"key": pa.array(keys, pa.int64())})
    batches = (
        rows.slice(start, batch_size) for start in range(0, len(keys), batch_size)
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")]
    assert [key for batch in rebatched for key in batch] == keys
    assert all(first[-1] < second[0] for first, second in pairwise(rebatched))
    assert all(len(batch) < batch_size + batch.count(batch[0]) for batch in rebatched)
