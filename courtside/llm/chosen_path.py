"""The chosen-path similarity join of Christiani, Pagh and Sivertsen (2018), on MinHash sketches.

Each set is embedded as 128 tokens, and the fraction two sets share estimates their Jaccard
similarity. A run starts with all sets in one bucket. Each bucket samples ``1 / threshold`` token
positions on average and splits on the token at each, so a pair at the threshold is expected to
collide in exactly one child. Large buckets are split recursively; small ones are brute-forced.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    splitmix64,
    rebatch_by_group,
)
from courtside.llm.components import find_local_roots
from courtside.operators.relational import union_all
from courtside.operators.skew import join_skew_aware
from courtside.workspace import materialize, materialize_with_metrics

NUM_PERMUTATIONS = 128

# Number of splits between bucket size counts, since each count requires a shuffle.
_LEVELS_PER_PASS = 4
_PERMUTATIONS = (
    splitmix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32)
    | 1
)


@dataclass(frozen=True)
class SearchConfig:
    """Parameters for the chosen-path similarity search.

    Each pair with similarity of at least ``threshold`` is found with probability at least
    ``recall``. A bucket is brute-forced once it has at most ``bucket_size`` sets. If it is still
    larger after ``max_depth`` splits, its sets are highly similar and all become candidates.
    """

    threshold: float = 0.8
    recall: float = 0.99
    bucket_size: int = 128
    max_depth: int = 12
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1 and self.max_depth > 0):
            raise ValueError(
                "Need 0 < threshold <= 1, 0 < recall < 1 and a positive depth"
            )

    def _shared_token_chances(self) -> np.ndarray:
        p = self.threshold
        return np.array(
            [
                comb(NUM_PERMUTATIONS, k) * p**k * (1 - p) ** (NUM_PERMUTATIONS - k)
                for k in range(NUM_PERMUTATIONS + 1)
            ]
        )

    def min_shared_tokens(self) -> int:
        """Return the sketch match cutoff, which uses up to 10% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._shared_token_chances()), (1 - self.recall) / 10
            )
        )

    def runs(self) -> int:
        """Return the runs needed for ``recall`` in the worst case: at threshold and full depth."""
        shared_counts = np.arange(self.min_shared_tokens(), NUM_PERMUTATIONS + 1)
        num_samples, p_extra_sample = divmod(1 / self.threshold, 1)
        p_miss = np.zeros(len(shared_counts))
        for _ in range(self.max_depth):
            p_branch_miss = 1 - shared_counts / NUM_PERMUTATIONS * (1 - p_miss)
            p_miss = p_branch_miss**num_samples * (
                1 - p_extra_sample + p_extra_sample * p_branch_miss
            )
        p_shared = self._shared_token_chances()[shared_counts]
        return next(
            runs for runs in count(1) if p_shared @ (1 - p_miss**runs) >= self.recall
        )


def compute_minhash_sketches(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a sketch of each non-empty hash list, using 16 bits of each permutation's minimum."""
    odd_hashes = hashes.astype(np.uint32) | 1
    min_hashes = np.column_stack(
        [
            np.minimum.reduceat(odd_hashes * multiplier, offsets[:-1])
            for multiplier in _PERMUTATIONS
        ]
    )
    return to_binary_array(
        (min_hashes >> 1).astype("<u2"), np.arange(len(offsets)) * NUM_PERMUTATIONS
    )


def _decode_sketches(sketches: pa.Array) -> np.ndarray:
    buffer = b"".join(sketches.to_numpy(zero_copy_only=False))
    return np.frombuffer(buffer, "<u2").reshape(-1, NUM_PERMUTATIONS)


def _split_buckets(
    batches: Iterable[pa.RecordBatch], fanout: float, levels: int
) -> Iterator[pa.RecordBatch]:
    """Assign each set to buckets ``levels`` splits deeper, seeding the sampling by bucket path."""
    for batch in batches:
        tokens = _decode_sketches(batch["sketch"])
        paths = batch["paths"].flatten().to_numpy().view(np.uint64)
        row_indices = offsets_to_parent_indices(batch["paths"].offsets.to_numpy())
        for _ in range(levels):
            child_offsets = lengths_to_offsets(
                (fanout + paths / 2.0**64).astype(np.int64)
            )
            parents = offsets_to_parent_indices(child_offsets)
            branches = (np.arange(len(parents)) - child_offsets[parents]).astype(
                np.uint64
            )
            row_indices = row_indices[parents]
            branch_hashes = splitmix64(paths[parents] + branches)
            paths = splitmix64(
                branch_hashes + tokens[row_indices, branch_hashes % NUM_PERMUTATIONS]
            )
        yield pa.record_batch(
            {"path": paths.view(np.int64), "node": batch["node"].take(row_indices)}
        )


def _brute_force_buckets(
    batches: Iterable[pa.RecordBatch], min_shared: int
) -> Iterator[pa.RecordBatch]:
    """Compare all sketch pairs in each bucket and emit a spanning forest of the matches."""
    for batch, offsets in rebatch_by_group(batches, ["path"]):
        tokens = _decode_sketches(batch["sketch"])
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        remaining_in_bucket = (
            offsets[1:][offsets_to_parent_indices(offsets)] - np.arange(len(batch)) - 1
        )
        left, right = [], []
        for gap in range(1, remaining_in_bucket.max() + 1):
            row_indices = np.flatnonzero(remaining_in_bucket >= gap)
            matches = row_indices[
                (tokens[row_indices] == tokens[row_indices + gap]).sum(axis=1)
                >= min_shared
            ]
            left.append(node_indices[matches])
            right.append(node_indices[matches + gap])
        roots = nodes[
            find_local_roots(len(nodes), np.concatenate(left), np.concatenate(right))
        ]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def find_candidate_edges(sketches: DataFrame, search: SearchConfig) -> DataFrame:
    """Return edges (``node``, ``root``) connecting similar sets in the materialized ``sketches``.

    All runs share the same passes. The edges span the candidate pairs instead of enumerating them,
    so the edge count is linear in the number of sets rather than quadratic in group size.
    """
    initial_paths = F.array(
        *(F.xxhash64(F.lit(search.seed), F.lit(run)) for run in range(search.runs()))
    )
    sketches = sketches.select("node", "sketch")
    frontier = sketches.withColumn("paths", initial_paths)
    small_buckets = []
    is_large = F.col("size") > search.bucket_size
    for depth in range(0, search.max_depth, _LEVELS_PER_PASS):
        levels = min(_LEVELS_PER_PASS, search.max_depth - depth)
        split = partial(_split_buckets, fanout=1 / search.threshold, levels=levels)
        assignments = materialize(frontier.mapInArrow(split, "path long, node long"))
        bucket_sizes = assignments.groupBy("path").agg(
            F.count("*").alias("size"), F.min("node").alias("root")
        )
        buckets, metrics = materialize_with_metrics(
            bucket_sizes.filter(F.col("size") > 1),
            count=F.count("*"),
            large=F.count_if(is_large),
        )
        members = join_skew_aware(
            assignments, buckets, metrics["count"], ["path"], ["node"]
        )
        small_buckets.append(members.filter(~is_large).select("path", "node"))
        large_buckets = members.filter(is_large)
        if not metrics["large"]:
            break
        paths = large_buckets.groupBy("node").agg(F.collect_list("path").alias("paths"))
        frontier = paths.join(sketches, "node")
    compare = partial(_brute_force_buckets, min_shared=search.min_shared_tokens())
    return (
        union_all(small_buckets)
        .join(sketches, "node")
        .repartition("path")
        .sortWithinPartitions("path")
        .mapInArrow(compare, "node long, root long")
        .unionByName(large_buckets.select("node", "root"))
    )
