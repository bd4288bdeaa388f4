from itertools import groupby
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from courtside.operators.timeline import Timeline
from courtside.session import unless_set
from courtside.workspace import materialize
from tests.comparing import assert_same_rows, collect_rows


def generate_readings() -> list[dict]:
    rng = Random(5)
    keys = ["hot"] * 300 + ["warm"] * 30 + [f"cold-{n // 3}" for n in range(30)]
    rows = [
        {"key": key, "at": rng.randint(-20, 20) ** 13, "tie": n}
        for n, key in enumerate(keys)
    ]
    # Include a long run of nulls so that some slices have no value to carry forward.
    for row in rows:
        row["value"] = (
            None if 0 < row["at"] < 15**13 else rng.choice([1, 1, 1, 2, None])
        )
    return rows


def compute_expected_timeline(rows: list[dict], descending: bool) -> list[dict]:
    sorted_rows = sorted(
        rows, key=lambda row: (row["key"], row["at"], row["tie"]), reverse=descending
    )
    expected = []
    for _, group in groupby(sorted_rows, lambda row: row["key"]):
        values = []
        for row in group:
            preceding_values = [value for value in values if value is not None]
            values.append(row["value"])
            non_null_values = [value for value in values if value is not None]
            expected.append(
                {
                    **row,
                    "previous": preceding_values[-1] if preceding_values else None,
                    "total": sum(non_null_values) if non_null_values else None,
                    "least": min(non_null_values, default=None),
                    "most": max(non_null_values, default=None),
                    "run": len(list(groupby(values))),
                }
            )
    return expected


@pytest.mark.parametrize("backwards", [False, True])
@pytest.mark.parametrize("sliced", [False, True])
def test_timeline_matches_python_reference(spark, request, sliced, backwards):
    if sliced:
        request.getfixturevalue("as_if_huge")
    rows = generate_readings()
    value_col = F.col("value")
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    timeline = Timeline.of(df, ["key"], ["at", "tie"])
    result = (
        (timeline.reversed() if backwards else timeline)
        .previous("previous", value_col)
        .running_sum("total", value_col)
        .running_min("least", value_col)
        .running_max("most", value_col)
        .run_number("run", "value")
    )
    assert_same_rows(
        collect_rows(result.rows), compute_expected_timeline(rows, backwards)
    )


def test_hot_key_is_split_across_partitions(spark):
    df = spark.range(1_200_000).selectExpr(
        "if(id % 2 = 0, -1, id % 999) AS key", "id * id AS at"
    )
    result_df = Timeline.of(df, ["key"], ["at"]).running_sum("number", F.lit(1)).rows
    hot_key_df = result_df.withColumn("task", F.spark_partition_id()).filter("key = -1")
    stats_df = hot_key_df.groupBy("task").agg(
        F.count("*").alias("size"), F.sum("number").alias("total")
    )
    partition_stats = stats_df.collect()
    assert sum(stats.total for stats in partition_stats) == 600_000 * 600_001 // 2
    assert max(stats.size for stats in partition_stats) < 200_000


def test_rows_tied_on_first_sort_column_are_split_across_partitions(spark, as_if_huge):
    df = spark.range(4000).selectExpr("1 AS key", "0 AS day", "id")
    with unless_set(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": 1}
    ):
        result_df = (
            Timeline.of(df, ["key"], ["day", "id"]).running_sum("number", F.lit(1)).rows
        )
        actual = collect_rows(result_df.withColumn("task", F.spark_partition_id()))
    assert all(row["number"] == row["id"] + 1 for row in actual)
    assert len({row["task"] for row in actual}) > 2


def test_hot_key_is_materialized_once_for_multiple_columns(
    spark, as_if_huge, monkeypatch
):
    materialized_dfs = []
    monkeypatch.setattr(
        "courtside.operators.timeline.materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    df = spark.range(100).selectExpr("1 AS key", "id", "id div 10 AS tens")
    timeline = Timeline.of(df, ["key"], ["id"]).run_number("run", "tens").reversed()
    actual = collect_rows(timeline.running_sum("left", F.lit(1)).rows)
    assert sorted((row["id"], row["run"], row["left"]) for row in actual) == [
        (n, n // 10 + 1, 100 - n) for n in range(100)
    ]
    assert len(materialized_dfs) == 1
