"""Task count scales with input size so that per-task memory stays bounded."""

import re

import pytest
from pyspark.sql import GroupedData
from pyspark.sql import functions as F

from courtside.operators import game_states, matchups
from courtside.operators.field_profile import profile_fields
from courtside.operators.skew import (
    HOT_KEY_SETTING,
    make_skew_partitioner,
    hot_key_condition,
    repartition_by_row_count,
)
from courtside.session import unless_set
from tests.building import make_document, event, make_dataframe, make_game
from tests.comparing import explain_plans, collect_values

# 150 teams, each of which beat the next one at home.
CYCLIC_SCHEDULE = [make_game(n, n, (n + 1) % 150) for n in range(150)]


def get_shuffle_partition_counts(df) -> list[int]:
    """Return the partition count of each hash shuffle in the plan, last shuffle first."""
    return [
        int(n)
        for n in re.findall(
            r"Exchange hashpartitioning\(.*, (\d+)\)", explain_plans(df)
        )
    ]


def test_state_history_partition_count_scales_with_input(spark, small_tasks):
    polls = [
        make_document(minute, *(event(str(n), home_score=score) for n in range(100)))
        for minute, score in enumerate("002")
    ]
    history_df = game_states.build_state_history(
        make_dataframe(spark, "scoreboard_docs", polls)
    )
    assert get_shuffle_partition_counts(history_df) == [
        max(30, spark.sparkContext.defaultParallelism)
    ]
    assert (
        collect_values(history_df, "version_no", "sightings")
        == [(1, 2)] * 100 + [(2, 1)] * 100
    )


def test_tier_aggregation_uses_bounded_partitions_without_sorting(
    spark, small_tasks, as_if_huge, written
):
    records_df = matchups.record_by_opponent_tier(
        make_dataframe(spark, "schedules", CYCLIC_SCHEDULE)
    )
    num_partitions = max(30, spark.sparkContext.defaultParallelism)
    assert (
        get_shuffle_partition_counts(written[0]) == [num_partitions]
        and get_shuffle_partition_counts(records_df)[0] == num_partitions
    )
    assert "Sort" not in explain_plans(records_df)
    actual = collect_values(records_df, "opponent_tier", "wins", "losses", "opponents")
    assert actual == [(2, 1, 1, 2)] * 150


def test_hot_key_is_split_across_partitions_and_aggregated_correctly(
    spark, small_tasks, as_if_huge
):
    df = spark.range(200).selectExpr("id", "if(id < 100, 0, id) AS key")
    repartitioned_df = make_skew_partitioner(df, ["key"], ["id"])(df)
    key_partitions = collect_values(
        repartitioned_df.withColumn("task", F.spark_partition_id()), "key", "task"
    )
    assert len({partition_id for key, partition_id in key_partitions if key == 0}) >= 10
    assert collect_values(repartitioned_df.groupBy("key").count(), "count") == [
        (1,)
    ] * 100 + [(100,)]


def test_field_profile_shuffles_counts_not_document_bodies(spark):
    polls = [
        make_document(n, body='{"a": [1, 2]}' if n % 2 else '{"a": [3]}')
        for n in range(40)
    ]
    profile_df = profile_fields(make_dataframe(spark, "scoreboard_docs", polls))
    assert len(get_shuffle_partition_counts(profile_df)) == 1
    seen_range = (polls[0]["fetched_at"], polls[-1]["fetched_at"])
    columns = ("json_path", "occurrences", "documents", "first_seen_at", "last_seen_at")
    assert collect_values(profile_df, *columns) == [
        ("$.a", 40, 40, *seen_range),
        ("$.a[]", 60, 40, *seen_range),
    ]


@pytest.mark.parametrize(
    "count, width", [(1990, 199), (2010, 200), (32000, 200), (32010, 3201)]
)
def test_shuffle_partition_count_is_capped_until_row_limit_is_exceeded(
    spark, small_tasks, count, width
):
    assert get_shuffle_partition_counts(
        repartition_by_row_count(spark.range(count), count, "id")
    ) == [width]


@pytest.mark.parametrize("copies, hot", [(1000, []), (1001, [(None,), (0,)])])
def test_detects_hot_keys_without_counting_every_key(
    spark, small_tasks, monkeypatch, copies, hot
):
    aggregated_dfs, original_agg = [], GroupedData.agg

    def spy_agg(grouped_data, *columns):
        aggregated_dfs.append(original_agg(grouped_data, *columns))
        return aggregated_dfs[-1]

    monkeypatch.setattr(GroupedData, "agg", spy_agg)
    key = F.when(F.col("id") < copies, 0).when(F.col("id") >= 2 * copies, F.col("id"))
    df = spark.range(20_000).select(key.alias("key"))
    with unless_set(spark, {HOT_KEY_SETTING: 1000}):
        is_hot = hot_key_condition(df, 20_000, ["key"])
    assert (
        [] if is_hot is None else collect_values(df.filter(is_hot).distinct(), "key")
    ) == hot
    assert max(counts_df.count() for counts_df in aggregated_dfs) < 2000
