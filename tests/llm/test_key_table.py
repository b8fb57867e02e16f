"""Test lookups in the frequent-key index against a Python dict."""

from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from profilekit.llm import key_table
from profilekit.llm.text import hash_strings

INTEGERS = st.integers(-20, 20) | st.integers(-(2**63), 2**63 - 1)
STRINGS = st.text("aé\0", max_size=12)


def colliding_hashes(strings):
    return hash_strings(strings) & np.uint64(3 << 61)


@pytest.mark.parametrize(
    "keys, key_type, hashes",
    [
        (INTEGERS, pa.int64(), None),
        (STRINGS, pa.string(), hash_strings),
        (STRINGS, pa.string(), colliding_hashes),
    ],
    ids=["integers", "strings", "strings whose hashes collide"],
)
@settings(database=None, deadline=None)
@given(data=st.data())
def test_lookup_returns_stored_value_or_zero_if_missing(data, keys, key_type, hashes):
    counts = data.draw(st.dictionaries(keys, st.integers(1, 1000)))
    lookup_keys = data.draw(st.lists(keys)) + 2 * list(counts)
    columns = {
        "key": pa.array(list(counts), key_type),
        "occurrences": pa.array(list(counts.values()), pa.int64()),
    }
    table = key_table.KeyTable(pa.table(columns), ["occurrences"])
    with patch.object(key_table, "hash_strings", hashes):
        row_indices = table.rows_of(pa.array(lookup_keys, key_type))
    assert table.values["occurrences"][row_indices].tolist() == [
        counts.get(key, 0) for key in lookup_keys
    ]
