import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from courtside.llm import sharding
from tests.comparing import collect_rows, collect_values
from tests.llm.corpus import (
    colliding_columns_preserved,
    documents,
    make_dataframe,
    with_colliding_columns,
)


def compute_reference_jump_hash(key: int, num_shards: int) -> int:
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


@pytest.mark.parametrize("shards", [1, 2, 16, 1000, 2**31 - 1])
def test_jump_hash_matches_reference_implementation(spark, shards):
    rng = random.Random(shards)
    keys = sorted(
        {
            0,
            1,
            -1,
            -(2**63),
            2**63 - 1,
            *(rng.getrandbits(64) - 2**63 for _ in range(300)),
        }
    )
    keys_df = make_dataframe(spark, "key bigint", [(key,) for key in keys])
    result_df = keys_df.withColumn("shard", sharding.jump_hash(F.col("key"), shards))
    assert collect_values(result_df, "key", "shard") == [
        (key, compute_reference_jump_hash(key, shards)) for key in keys
    ]


def test_shards_are_balanced_and_resharding_moves_minimal_rows(spark):
    df = spark.range(16_000).toDF("doc_id")
    shard_sizes = Counter(collect_values(sharding.assign_shards(df, 16), "shard"))
    assert len(shard_sizes) == 16 and all(
        880 < size < 1120 for size in shard_sizes.values()
    )
    moved_rows = collect_values(sharding.find_rows_to_move(df, 16, 20), "new_shard")
    assert set(moved_rows) == {(16,), (17,), (18,), (19,)}
    assert len(moved_rows) == pytest.approx(16_000 / 5, rel=0.06)


def test_slots_are_contiguous_with_null_and_duplicate_keys(spark):
    docs = documents(
        spark,
        [(None, None), (None, ""), *[(7, "same")] * 50, *((n, "") for n in range(99))],
    )
    colliding_df = with_colliding_columns(docs).withColumns(
        {"shard": F.lit("old"), "slot": F.lit("old")}
    )
    rows = collect_rows(sharding.build_shard_manifest(colliding_df, 4).orderBy("slot"))
    assert len(rows) == 151 and colliding_columns_preserved(rows)
    assert len({(row["doc_id"], row["shard"]) for row in rows}) == 100
    for shard in range(4):
        shard_rows = [row for row in rows if row["shard"] == shard]
        ids = [-1 if row["doc_id"] is None else row["doc_id"] for row in shard_rows]
        assert [row["slot"] for row in shard_rows] == list(
            range(len(shard_rows))
        ) and ids == sorted(ids)


def test_hot_key_slots_are_independent_of_input_order(spark):
    rows = [(n, "", "hot") for n in range(200)]
    first, second = (
        collect_values(
            sharding.build_shard_manifest(documents(spark, input_rows), 4, "source"),
            "slot",
            "doc_id",
        )
        for input_rows in (rows, rows[::-1])
    )
    assert first == second and [slot for slot, _ in first] == list(range(200))


def test_empty_input_and_invalid_shard_count(spark):
    assert sharding.build_shard_manifest(documents(spark, []), 3).isEmpty()
    with pytest.raises(ValueError, match="positive"):
        sharding.assign_shards(documents(spark, []), 0)
