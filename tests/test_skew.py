"""Tests for skewed joins where one hot key accounts for a third of the rows."""

import pytest
from pyspark.sql import functions as F

from courtside.operators.skew import hot_key_condition, join_skew_aware
from courtside.session import unless_set
from tests.comparing import assert_same_rows, collect_rows, collect_values


@pytest.fixture
def rows(spark):
    join_key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 10 != 1, F.col("id"))
    return spark.range(900).withColumn("key", join_key)


@pytest.fixture
def lookup(spark):
    return spark.range(500).selectExpr("id AS key", "id + 1 AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, as_if_huge, how):
    salted_df = join_skew_aware(rows, lookup, 500, ["key"], ["id"], how)
    assert_same_rows(
        collect_rows(salted_df), collect_rows(rows.join(lookup, "key", how))
    )


def test_hot_key_is_distributed_across_partitions(spark, rows, lookup, as_if_huge):
    with unless_set(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        joined_df = join_skew_aware(rows, lookup, 500, ["key"], ["id"])
        key_partitions = collect_values(
            joined_df.withColumn("task", F.spark_partition_id()), "key", "task"
        )
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) >= 4


def test_small_lookup_is_broadcast_without_salting(rows, lookup, capsys):
    join_skew_aware(rows, lookup, 500, ["key"], ["id"]).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_hot_key_detection_uses_weight_column_for_aggregated_rows(spark, as_if_huge):
    counts = spark.range(10).selectExpr("id AS key", "id AS copies")
    is_hot = hot_key_condition(counts, 45, ["key"], weight="copies")
    assert collect_values(counts.filter(is_hot), "key") == [(7,), (8,), (9,)]
    assert hot_key_condition(counts, 10, ["key"]) is None
