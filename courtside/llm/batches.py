"""Executor-side NumPy and Arrow helpers. Ragged arrays are stored as flat values and offsets."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_MAX_BATCH_TEXT_BYTES = 1 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts.

    ``codes[offsets[i]:offsets[i + 1]]`` holds the ``vocabulary`` indices for text ``i``.
    """

    codes: np.ndarray
    offsets: np.ndarray
    vocabulary: pa.Array


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent list index for each value in a ragged array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[find_run_offsets(sorted_values)[:-1]]


def slice_by_bytes(
    texts: pa.Array, max_bytes: int = _MAX_BATCH_TEXT_BYTES
) -> Iterator[slice]:
    """Yield contiguous slices of ``texts``, each exceeding ``max_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    for start, stop in pairwise(
        find_run_offsets(lengths_to_offsets(sizes)[:-1] // max_bytes)
    ):
        yield slice(start, stop)


def limit_batch_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _MAX_BATCH_TEXT_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by ``text`` size to limit the memory used by per-word arrays."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], max_bytes):
            yield batch[row_slice]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of complete groups with their group offsets. Input must be sorted by ``keys``."""
    pending_group = None
    for batch in filter(len, batches):
        if pending_group is not None:
            batch = pa.concat_batches([pending_group, batch])
        group_offsets = find_run_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
        if group_offsets[-1]:
            yield batch[: group_offsets[-1]], group_offsets
        pending_group = batch[group_offsets[-1] :]
    if pending_group is not None:
        yield pending_group, np.array([0, len(pending_group)])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace. Null text produces no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    offsets = lengths_to_offsets(is_non_empty)[token_lists.offsets.to_numpy()]
    return TokenizedTexts(
        encoded.indices.to_numpy()[is_non_empty], offsets, encoded.dictionary
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Compute 64-bit hashes that are deterministic across processes."""
    raw_bytes = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return pd.util.hash_array(raw_bytes, categorize=False)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_ngrams(
    hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-grams of each list. Lists shorter than ``n`` are zero-padded to one n-gram."""
    lengths = np.diff(offsets)
    padded = np.insert(hashes, np.repeat(offsets[1:], np.maximum(n - lengths, 0)), 0)
    lengths = np.maximum(lengths, n)
    ngram_hashes = padded
    for shift in range(1, n):
        ngram_hashes = ngram_hashes[:-1] * 0x9E3779B97F4A7C15 + padded[shift:]
    is_valid_start = np.ones(len(padded), bool)
    is_valid_start[np.cumsum(lengths)[:, None] - np.arange(1, n)] = False
    return splitmix64(
        ngram_hashes[is_valid_start[: len(ngram_hashes)]]
    ), lengths_to_offsets(lengths - n + 1)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged numeric array to one binary value per list without copying the data."""
    byte_offsets = (offsets * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
