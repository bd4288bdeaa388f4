"""SimHash fingerprints and exact neighbor search within a small Hamming distance.

The fingerprint follows Charikar (2002), and the search uses the permuted block tables of Manku,
Jain and Das Sarma (2007).
"""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.documents import text_or_empty
from courtside.operators.skew import join_skew_aware
from courtside.workspace import materialize, materialize_with_count

BITS = 64

_MAX_TERM_COUNT = 3
_MAX_TERM_LENGTH = 12


def simhash(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return each document's ``keys`` and a 64-bit ``fingerprint`` computed from its text alone.

    Terms are lowercased runs of letters and digits. Each term's hash bits are weighted by its
    length (capped at 12) times its count (capped at 3), so short, common words do not dominate.
    Tied bits are 0, so a text without terms has fingerprint 0. Rows with the same keys and text
    are reported once.
    """
    terms = F.array_remove(
        F.split(F.lower(text_or_empty()), r"[^\p{L}\p{M}\p{N}]+"), ""
    )
    exceeds_max_count = F.col("term") == F.get(
        "terms", F.col("position") - _MAX_TERM_COUNT
    )
    weight = F.least(F.coalesce(F.length("term"), F.lit(0)), F.lit(_MAX_TERM_LENGTH))
    weighted_terms = (
        docs.select(
            F.struct(*keys).alias("key"),
            F.xxhash64(text_or_empty()).alias("text_hash"),
            F.sort_array(terms).alias("terms"),
        )
        .select("*", F.posexplode_outer("terms").alias("position", "term"))
        .filter(~exceeds_max_count.eqNullSafe(True))
        .select(
            "key", "text_hash", F.xxhash64("term").alias("hash"), weight.alias("weight")
        )
    )
    # Sign-extend each bit into a full-width mask to select the weight without branching.
    bit_weights = (
        f"sum(shiftright(shiftleft(hash, {BITS - 1 - bit}), 63) & weight)"
        for bit in range(BITS)
    )
    bit_exprs = (
        f"if(2 * {bit_weight} > sum(weight), shiftleft(1L, {bit}), 0)"
        for bit, bit_weight in enumerate(bit_weights)
    )
    fingerprints = weighted_terms.groupBy("text_hash", "key").agg(
        F.expr(" | ".join(bit_exprs)).alias("fingerprint")
    )
    return fingerprints.select("key.*", "fingerprint")


def hamming_distance(left: Column, right: Column) -> Column:
    return F.bit_count(left.bitwiseXOR(right))


def simhash_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(left, right) / BITS


def to_hex(fingerprint: Column) -> Column:
    return F.lower(F.lpad(F.hex(fingerprint), BITS // 4, "0"))


def _table_masks(radius: int, key_blocks: int) -> Column:
    """Return each table's prefix mask. Any ``radius`` bit flips leave some prefix unchanged."""
    num_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or num_blocks > BITS:
        raise ValueError(f"Cannot cut {BITS} bits into {radius} + {key_blocks} blocks")
    boundaries = [BITS * block // num_blocks for block in range(num_blocks + 1)]
    block_masks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = (
        sum(subset).to_bytes(8) for subset in combinations(block_masks, key_blocks)
    )
    return F.lit([int.from_bytes(mask, signed=True) for mask in masks]).cast(
        "array<bigint>"
    )


def _build_tiles(fingerprints: DataFrame, masks: Column, tile_size: int) -> DataFrame:
    """Split each table's buckets of two or more fingerprints into tiles of about ``tile_size``."""
    entries = (
        materialize(fingerprints.select("fingerprint").dropna().distinct())
        .withColumn("mask", F.explode(masks))
        .withColumn("prefix", F.col("fingerprint").bitwiseAND(F.col("mask")))
        .withColumn("bucket", F.xxhash64("mask", "prefix"))
    )
    candidate_buckets = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    tile_counts = candidate_buckets.select(
        "bucket", F.ceil(F.col("count") / tile_size).alias("tiles")
    )
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles")).alias("tile")
    return (
        join_skew_aware(
            entries, *materialize_with_count(tile_counts), ["bucket"], ["fingerprint"]
        )
        .groupBy("prefix", "mask", "tiles", tile)
        .agg(F.collect_list("fingerprint").alias("members"))
    )


def find_hamming_neighbors(
    fingerprints: DataFrame, radius: int = 3, key_blocks: int = 3, tile_size: int = 256
) -> DataFrame:
    """Return each distinct ``fingerprint`` and its ``neighbors``: others within ``radius`` bits.

    The bits are split into ``radius + key_blocks`` blocks, and each combination of ``key_blocks``
    blocks forms one table's prefix. More key blocks give more tables with smaller buckets. Large
    buckets are compared tile by tile across tasks, so a fingerprint's neighbors may span several
    rows, but each appears exactly once. Null fingerprints and those without neighbors are omitted.
    """
    masks = _table_masks(radius, key_blocks)
    tiles = materialize(_build_tiles(fingerprints, masks, tile_size))
    left_tiles = tiles.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    right_tiles = left_tiles.selectExpr(
        "prefix", "mask", "other AS tile", "tile AS other", "members AS candidates"
    )

    def is_new_neighbor(candidate: Column) -> Column:
        diff_bits = candidate.bitwiseXOR(F.col("fingerprint"))
        first_matching_mask = F.get(
            F.filter(masks, lambda mask: diff_bits.bitwiseAND(mask) == 0), 0
        )
        return F.bit_count(diff_bits).between(1, radius) & (
            first_matching_mask == F.col("mask")
        )

    return (
        left_tiles.join(right_tiles, ["prefix", "mask", "tile", "other"])
        .withColumn("fingerprint", F.explode("members"))
        .select(
            "fingerprint", F.filter("candidates", is_new_neighbor).alias("neighbors")
        )
        .filter(F.size("neighbors") > 0)
    )


def count_neighbors(fingerprints: DataFrame, radius: int = 3) -> DataFrame:
    """Count the rows (``n_equal``) and neighbors (``n_near``) of each ``fingerprint``."""
    exact_matches = (
        fingerprints.select("fingerprint").dropna().withColumn("n_equal", F.lit(1))
    )
    near_matches = find_hamming_neighbors(fingerprints, radius).selectExpr(
        "fingerprint", "size(neighbors) AS n_near"
    )
    totals = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("n_equal", "n_near")
    )
    return (
        exact_matches.unionByName(near_matches, allowMissingColumns=True)
        .groupBy("fingerprint")
        .agg(*totals)
    )
