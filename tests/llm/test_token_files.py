import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtside.llm import packing
from tests.llm.corpus import documents

EDGE_CASE_STRINGS = [
    *(" ", "\n", "\t", "\x0b", "\xa0", " ", "\x00", "\x1c", "́", "̌"),
    *(
        "a",
        "J",
        "Σ",
        "İ",
        "é",
        "7",
        "漢",
        "🏀",
        ".",
        ",",
        "'",
        "'s",
        "<|endoftext|>",
        "word",
    ),
]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 200)), max_size=6),
    st.sampled_from([0, 50, 90, 100]),
)
def test_packing_round_trips_arbitrary_values(segments, percentile):
    rng = np.random.default_rng(1)
    expected = [
        value
        for bit_width, count in segments
        for value in rng.integers(0, 2**bit_width, count)
    ]
    values = np.array(expected, np.uint32)
    assert (
        packing.unpack_blocks(*packing.pack_blocks(values, percentile))[
            : len(values)
        ].tolist()
        == expected
    )


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    values = np.array([40_000 + n % 8 for n in range(256)], np.uint32)
    values[5] = 2**32 - 1
    data, offsets = packing.pack_blocks(values)
    header_bytes = 7
    bit_plane_bytes = 3 * 16
    exception_bytes = 1 + 4
    assert offsets.tolist() == [0, header_bytes + bit_plane_bytes + exception_bytes]
    assert len(data) == 2 * (header_bytes + bit_plane_bytes) + exception_bytes
    assert packing.unpack_blocks(data, offsets).tolist() == values.tolist()


def test_block_index_supports_random_access():
    values = np.random.default_rng(2).zipf(1.3, 1000).astype(np.uint32)
    data, offsets = packing.pack_blocks(values)
    data[: offsets[5]] = 0
    assert (
        packing.unpack_blocks(data, offsets[5:6]).tolist() == values[640:768].tolist()
    )
