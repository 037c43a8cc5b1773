"""Test vectorized hashing and string sorting against naive reference implementations."""

import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tillbook.llm import hashing
from tillbook.llm.string_sort import sort_strings


@pytest.mark.parametrize("window", [1, 2, 16, 32])
def test_gear_hashes_match_rolling_hash(window):
    data = random.Random(0).randbytes(200)
    gear_table = hashing.gear_hashes(np.arange(256), 1).tolist()
    expected, state = [], 0
    for byte in data:
        state = ((state << 32 // window) + gear_table[byte]) % 2**32
        expected.append(state)
    actual = hashing.gear_hashes(np.frombuffer(data, np.uint8), window)
    assert actual.tolist() == expected[window - 1 :]


def test_minimizers_and_word_hashes_are_independent_of_block_boundaries(monkeypatch):
    data = bytes(random.Random(1).choices(b"ab \n", weights=[9, 9, 1, 1], k=3000))
    hashes = hashing.gear_hashes(np.frombuffer(data, np.uint8), 8)
    expected = [
        start + hashes[start : start + 20].argmin() for start in range(len(hashes) - 19)
    ]

    monkeypatch.setattr(hashing, "_BLOCK", 7)
    positions, window_starts = hashing.gear_minima(data, 8, 20)
    assert positions.tolist() == sorted(set(expected))
    assert window_starts.tolist() == [
        expected.index(position) for position in positions
    ]
    assert hashing.word_hashes(data).tolist() == hashing.digests(data.split()).tolist()


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 1, 1, 255]), max_size=20).map(bytes), min_size=1
    )
)
def test_sort_strings_returns_order_and_common_prefix_lengths(strings):
    order, lcp = sort_strings(strings, 20)
    padded = [string.ljust(20, b"\0") for string in strings]
    assert sorted(order) == list(range(len(strings)))
    assert [padded[index] for index in order] == sorted(padded)
    assert lcp.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(sorted(padded))),
    ]
