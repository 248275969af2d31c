from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from fieldtally.llm import arrays

KEYS = st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-3, 3), unique=True)


@given(KEYS, KEYS)
def test_key_index_lookup_matches_list_index(keys, lookup_keys):
    index = arrays.KeyIndex(keys[:3])
    index.add(np.array(keys[3:], np.int64))
    expected = [keys.index(key) if key in keys else -1 for key in lookup_keys + keys]
    assert index.find(np.array(lookup_keys + keys, np.int64)).tolist() == expected


def test_rebatch_by_key_splits_at_group_boundaries():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2, 2], [2, 3, 4], [4])
    ]
    assert [
        batch["key"].to_pylist() for batch in arrays.rebatch_by_key(batches, "key")
    ] == [[1], [2, 2, 2, 2, 3], [4, 4]]
