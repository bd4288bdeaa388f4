"""Word shingling and exact Jaccard similarity linking within candidate groups.

Each group is split into tiles, and a task compares two tiles at a time using a matrix product. It
emits only a link count and one edge per text, never all pairs. In a large group, texts within half
the maximum distance of the consensus shingle set form the core. The triangle inequality guarantees
that core texts are linked to each other, so those comparisons are skipped.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import (
    limit_batch_size,
    hash_ngrams,
    offsets_to_parent_indices,
    find_run_offsets,
    sorted_distinct,
    split_words,
    hash_strings,
    rebatch_by_group,
)
from courtside.llm.components import find_local_roots
from courtside.operators.relational import broadcast_if_small
from courtside.operators.skew import join_skew_aware
from courtside.workspace import materialize_with_count

_TILE_BYTES = 2 << 20
_MATRIX_COLUMNS = 4096
_CONSENSUS_SAMPLE_SIZE = 9
_CELL_KEY = ["group", "low_tile", "high_tile"]
_TILE_KEY = ["group", "tile"]


def hash_shingles(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return 64-bit hashes of all lowercased shingles of ``words`` words, with per-text offsets."""
    tokenized = split_words(pc.utf8_lower(texts))
    return hash_ngrams(
        hash_strings(tokenized.vocabulary)[tokenized.codes], tokenized.offsets, words
    )


def _shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    hashes, offsets = hash_shingles(texts, words)
    return [sorted_distinct(hashes[start:end]) for start, end in pairwise(offsets)]


def jaccard_matrix(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the pairwise Jaccard similarity of ``sets``, each of which must be non-empty."""
    sizes = np.array([len(values) for values in sets])
    values = np.concatenate(sets)
    order = np.argsort(values)
    doc_freqs = np.diff(find_run_offsets(values[order]))
    # Only values that appear in multiple sets get a column in the incidence matrix.
    row_indices = np.repeat(np.arange(len(sets)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    col_offsets = np.concatenate([[0], np.cumsum(doc_freqs[doc_freqs > 1])])
    intersections = np.zeros((len(sets), len(sets)))
    for first_col in range(0, len(col_offsets) - 1, _MATRIX_COLUMNS):
        chunk_offsets = col_offsets[first_col : first_col + _MATRIX_COLUMNS + 1]
        incidence = np.zeros((len(sets), len(chunk_offsets) - 1), np.float32)
        incidence[
            row_indices[chunk_offsets[0] : chunk_offsets[-1]],
            offsets_to_parent_indices(chunk_offsets),
        ] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)


def _link_cells(
    batches: Iterable[pa.RecordBatch], words: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    for batch, cell_offsets in rebatch_by_group(limit_batch_size(batches), _CELL_KEY):
        sets = _shingle_sets(batch["text"], words)
        nodes, tiles, copies, low_tiles, high_tiles = (
            batch[name].to_numpy()
            for name in ("node", "tile", "copies", *_CELL_KEY[1:])
        )
        roots = nodes.copy()
        link_counts = np.zeros(len(batch), np.int64)
        for start, end in pairwise(cell_offsets):
            cell = slice(start, end)
            side_ids = (
                nodes[cell] if low_tiles[start] == high_tiles[start] else tiles[cell]
            )
            adjacency = (jaccard_matrix(sets[cell]) >= threshold) & (
                side_ids[:, None] != side_ids
            )
            link_counts[cell] = adjacency @ copies[cell]
            roots[cell] = nodes[cell][
                find_local_roots(end - start, *np.nonzero(np.triu(adjacency)))
            ]
        yield pa.record_batch(
            {"node": nodes, "root": roots, "links": link_counts}
        ).filter(link_counts > 0)


def _filter_near_consensus(
    batches: Iterable[pa.RecordBatch], words: int, similarity: float
) -> Iterator[pa.RecordBatch]:
    """Yield the nodes whose Jaccard similarity to the consensus exceeds ``similarity``.

    The consensus is the set of shingles in a majority of the tile's sampled texts (``is_juror``).
    """
    for batch, tile_offsets in rebatch_by_group(limit_batch_size(batches), _TILE_KEY):
        sets = _shingle_sets(batch["text"], words)
        is_sample = batch["is_juror"].to_numpy(zero_copy_only=False)
        is_near = np.zeros(len(batch), bool)
        for start, end in pairwise(tile_offsets):
            sample_shingles = np.sort(
                np.concatenate([sets[i] for i in range(start, end) if is_sample[i]])
            )
            run_offsets = find_run_offsets(sample_shingles)
            consensus = sample_shingles[
                run_offsets[:-1][2 * np.diff(run_offsets) > is_sample[start:end].sum()]
            ]
            for i in range(start, end):
                overlap = len(np.intersect1d(sets[i], consensus, assume_unique=True))
                is_near[i] = (
                    overlap / (len(sets[i]) + len(consensus) - overlap) > similarity
                )
        yield batch.select(["node"]).filter(is_near & ~is_sample)


def _index_range(count: Column) -> Column:
    return F.when(count > 0, F.sequence(F.lit(0), count - 1))


def _node_hash_bucket(num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_buckets)


def _with_group(members_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    return join_skew_aware(
        members_df, *materialize_with_count(groups_df), ["group"], ["node"]
    )


def _find_core_nodes(
    members_df: DataFrame, tile_fraction: Column, words: int, threshold: float
) -> DataFrame:
    """Return the nodes close to their group's consensus, for groups spanning multiple tiles.

    A small sample of the group (``jurors``) is replicated to every tile. Its consensus approximates
    the original text of the near-duplicates, even if that text is absent. The consensus only
    determines which comparisons can be skipped.
    """
    sample_nodes = (
        F.min_by("node", F.xxhash64("node", F.lit(seed)))
        for seed in range(_CONSENSUS_SAMPLE_SIZE)
    )
    groups_df = members_df.groupBy("group").agg(
        F.ceil(F.sum(tile_fraction)).alias("tiles"),
        F.array(*sample_nodes).alias("jurors"),
    )
    multi_tile_df = _with_group(members_df, groups_df.filter(F.col("tiles") > 1))
    sample_flags = F.array_distinct(
        F.array(F.lit(False), F.array_contains("jurors", F.col("node")))
    )
    num_tiles = F.col("tiles")
    target_tiles = F.when(F.col("is_juror"), _index_range(num_tiles)).otherwise(
        F.array(_node_hash_bucket(num_tiles))
    )
    filter_core_nodes = partial(
        _filter_near_consensus, words=words, similarity=(1 + threshold) / 2
    )
    return (
        multi_tile_df.withColumn("is_juror", F.explode(sample_flags))
        .select(
            "group", "node", "text", "is_juror", F.explode(target_tiles).alias("tile")
        )
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(filter_core_nodes, "node long")
    )


def find_exact_links(
    members_df: DataFrame, words: int, threshold: float, tile_size: int
) -> DataFrame:
    """Link texts in each group whose shingle sets have Jaccard similarity of at least ``threshold``.

    ``members_df`` must be materialized, with columns ``group``, ``node``, ``text``, ``bytes`` and
    ``copies``. The output edges (``node``, ``root``) form the same connected components as the full
    similarity graph. A node's ``links`` sum to the total copies of all other texts linked to it.
    """
    tile_fraction = F.greatest(
        F.lit(1 / tile_size), F.least(F.col("bytes") / _TILE_BYTES, F.lit(1.0))
    )
    core_nodes_df = _find_core_nodes(
        members_df, tile_fraction, words, threshold
    ).withColumn("core", F.lit(True))
    flagged_df = members_df.join(
        broadcast_if_small(*materialize_with_count(core_nodes_df)), "node", "left"
    )
    in_core = F.isnotnull("core")
    layout_df = flagged_df.groupBy("group").agg(
        F.ceil(F.sum(F.when(in_core, 0).otherwise(tile_fraction))).alias("rim_tiles"),
        F.ceil(F.sum(F.when(in_core, tile_fraction).otherwise(0))).alias("core_tiles"),
        F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
        F.min(F.when(in_core, F.col("node"))).alias("root"),
    )
    joined_df = _with_group(flagged_df, layout_df)
    num_noncore_tiles = F.col("rim_tiles")
    num_core_tiles = F.col("core_tiles")
    tile = F.when(
        in_core, num_noncore_tiles + _node_hash_bucket(num_core_tiles)
    ).otherwise(_node_hash_bucket(num_noncore_tiles))
    tiles_to_compare = _index_range(
        F.when(in_core, num_noncore_tiles).otherwise(num_noncore_tiles + num_core_tiles)
    )
    core_links_df = joined_df.filter(in_core).selectExpr(
        "node", "root", "core_copies - copies AS links"
    )
    compare_tiles = partial(_link_cells, words=words, threshold=threshold)
    return (
        joined_df.withColumn("tile", tile)
        .withColumn("facing", F.explode(tiles_to_compare))
        .withColumn("low_tile", F.least("tile", "facing"))
        .withColumn("high_tile", F.greatest("tile", "facing"))
        .select(*_CELL_KEY, "tile", "node", "copies", "text")
        .repartition(*_CELL_KEY)
        .sortWithinPartitions(*_CELL_KEY, "node")
        .mapInArrow(compare_tiles, "node long, root long, links long")
        .unionByName(core_links_df)
    )
