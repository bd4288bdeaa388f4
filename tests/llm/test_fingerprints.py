import random
from collections import Counter
from math import acos, pi

import pytest
import regex
import xxhash
from pyspark.sql import functions as F

from courtside.llm import fingerprints
from tests.comparing import assert_same_rows, collect_rows, collect_values
from tests.llm.corpus import documents, prose, make_dataframe, with_colliding_columns


def to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def compute_reference_simhash(text: str | None) -> int:
    votes = [0] * 64
    for term, count in Counter(
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    ).items():
        weight = min(count, 3) * min(len(term), 12)
        term_hash = xxhash.xxh64_intdigest(term.encode(), 42)
        for bit in range(64):
            votes[bit] += weight if term_hash >> bit & 1 else -weight
    return to_signed_int64(sum(1 << bit for bit, vote in enumerate(votes) if vote > 0))


def test_simhash_matches_reference_implementation(spark):
    rows = [
        (1, prose(1, 200)),
        (1, prose(1, 200)),
        (1, "the same id with another text"),
        (2, "The the THE the the Écureuil 12 supercalifragilistic"),
        (3, "tie vow"),
        (4, prose(2, 30_000)),
        (5, "?!"),
        (6, ""),
        (None, None),
    ]
    expected = [
        {"doc_id": doc_id, "fingerprint": compute_reference_simhash(text)}
        for doc_id, text in set(rows)
    ]
    assert_same_rows(
        collect_rows(
            fingerprints.simhash(with_colliding_columns(documents(spark, rows)))
        ),
        expected,
    )


@pytest.mark.parametrize("changed", [0, 0.02, 0.5, 1])
def test_mean_simhash_similarity_approximates_angular_similarity(spark, changed):
    num_changed = int(200 * changed)
    rows = [
        (
            compute_reference_simhash(prose(seed, 200)),
            f"{prose(seed, 200 - num_changed)} {prose(100 + seed, num_changed)}",
        )
        for seed in range(60)
    ]
    fingerprints_df = fingerprints.simhash(
        make_dataframe(spark, "original bigint, text string", rows), ["original"]
    )
    mean_df = fingerprints_df.agg(
        F.avg(fingerprints.simhash_similarity(F.col("fingerprint"), F.col("original")))
    )
    assert mean_df.first()[0] == pytest.approx(1 - acos(1 - changed) / pi, abs=0.025)


@pytest.mark.parametrize("radius, key_blocks, tile_size", [(3, 3, 16), (5, 1, 256)])
def test_finds_each_hamming_neighbor_exactly_once(spark, radius, key_blocks, tile_size):
    rng = random.Random(radius)
    centers = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    values = [
        to_signed_int64(
            center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
        for center in [*centers * 5, *[centers[-1]] * 200]
    ]
    fingerprints_df = make_dataframe(
        spark, "fingerprint bigint", [(value,) for value in [*values, None]]
    )
    neighbors_df = fingerprints.find_hamming_neighbors(
        with_colliding_columns(fingerprints_df), radius, key_blocks, tile_size
    )
    pairs = [
        (row["fingerprint"], neighbor)
        for row in collect_rows(neighbors_df)
        for neighbor in row["neighbors"]
    ]
    expected = [
        (a, b) for a in set(values) for b in set(values) if 0 < distance(a, b) <= radius
    ]
    assert sorted(pairs) == sorted(expected)


def test_duplicate_fingerprints_are_counted_but_not_paired(spark):
    fingerprints_df = make_dataframe(
        spark, "fingerprint bigint", [(0,)] * 1000 + [(7,), (15,), (None,)]
    )
    counts = collect_values(
        fingerprints.count_neighbors(fingerprints_df),
        "fingerprint",
        "n_equal",
        "n_near",
    )
    assert counts == [(0, 1000, 1), (7, 1, 2), (15, 1, 1)]


def test_empty_input(spark):
    assert fingerprints.count_neighbors(
        fingerprints.simhash(documents(spark, []))
    ).isEmpty()
