"""Test that schedule jobs limit shuffle size and count and agree across execution paths. Games are synthetic."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from courtside.operators import conferences, matchups, schedule_quality, skew
from courtside.operators.team_facts import TeamFacts
from courtside.session import unless_set
from tests.building import NOON, make_dataframe, make_game
from tests.comparing import explain_plans, collect_values

EXECUTION_SCENARIOS = {
    "one task": [],
    "many tasks": ["small_tasks"],
    "hot keys": ["small_tasks", "as_if_huge"],
}
# A cycle of 50 teams in which each beats the next at home, with one game per day.
CYCLIC_SCHEDULE = [
    make_game(n, n, (n + 1) % 50, game_date=date(2026, 1, 1) + timedelta(n))
    for n in range(50)
]


@pytest.fixture(params=EXECUTION_SCENARIOS)
def every_route(request) -> None:
    for fixture_name in EXECUTION_SCENARIOS[request.param]:
        request.getfixturevalue(fixture_name)


def count_shuffles(*dfs) -> int:
    # Force a new plan, since an executed adaptive query shows both its initial and final plans.
    return explain_plans(*(df.select("*") for df in dfs)).count(
        "Exchange hashpartitioning"
    )


def make_scheduled_game(game_id, home_id, away_id, offset_hours, **overrides) -> dict:
    return make_game(
        game_id,
        home_id,
        away_id,
        game_time=NOON + timedelta(hours=offset_hours),
        **overrides
    )


def test_hot_key_bypasses_shared_shuffle(spark, small_tasks, as_if_huge):
    df = spark.range(0, 200, 1, 4).selectExpr("id", "if(id % 2 = 0, null, id) AS key")
    partitioned_df = skew.apply_with_single_shuffle(
        df,
        ["key"],
        lambda subset_df: subset_df.withColumn("task", F.spark_partition_id()),
    )
    assert collect_values(partitioned_df, "id") == [(n,) for n in range(200)]
    assert (
        len(
            {
                partition_id
                for key, partition_id in collect_values(partitioned_df, "key", "task")
                if key is None
            }
        )
        == 4
    )


def test_booking_conflicts_filters_candidates_before_join(spark, written):
    daily_games = [make_scheduled_game(n, 1, 2, 24 * n) for n in range(50)]
    rows = [*daily_games, *daily_games, make_scheduled_game(99, 3, 1, 24 * 7 + 1)]
    conflicts = schedule_quality.booking_conflicts(
        make_dataframe(spark, "schedules", rows)
    )
    assert collect_values(written[0], "team_id", "game_id") == [(1, 7), (1, 99)]
    assert count_shuffles(written[0]) == 1 and "SortMergeJoin" in explain_plans(
        conflicts
    )
    assert collect_values(conflicts, "game_id", "other_game_id", "gap_minutes") == [
        (7, 99, 60)
    ]


def test_booking_conflicts_with_duplicate_rescheduled_and_incomplete_rows(
    spark, every_route
):
    rows = [
        *[make_scheduled_game(1, 1, 2, 0)] * 7,
        make_scheduled_game(1, 1, None, 1),
        make_scheduled_game(2, None, 1, 19),
        make_scheduled_game(3, 3, 3, 0),
        make_scheduled_game(4, 3, 4, 0),
        make_scheduled_game(5, 4, 5, 20),
        make_scheduled_game(6, 5, None, 39.999),
        make_scheduled_game(7, 1, 2, 0, sport="mbb"),
        make_scheduled_game(8, 1, 2, 0, season=2025),
        make_scheduled_game(None, 1, 2, 0),
        make_game(9, 1, 2, game_time=None),
    ]
    conflicts = schedule_quality.booking_conflicts(
        make_dataframe(spark, "schedules", rows)
    )
    actual = collect_values(
        conflicts, "team_id", "game_id", "other_game_id", "gap_minutes"
    )
    assert actual == [
        (1, 1, 2, 18 * 60),
        (1, 1, 2, 19 * 60),
        (3, 3, 4, 0),
        (5, 5, 6, 1199),
    ]


def test_pregame_records_shuffle_once_for_totals_then_only_for_joins(
    spark, small_tasks, as_if_huge, written
):
    records = matchups.pregame_records(
        make_dataframe(spark, "schedules", CYCLIC_SCHEDULE)
    )
    assert (count_shuffles(*written), count_shuffles(records)) == (1, 4)
    assert "HashAggregate" not in explain_plans(*written, records)
    home_away_flags = collect_values(written[0], "plays_home", "plays_away")
    assert home_away_flags == [(False, True)] * 50 + [(True, False)] * 50


def test_pregame_records_with_duplicate_same_day_and_incomplete_rows(
    spark, every_route
):
    def make_game_on_day(day, *args, **overrides) -> dict:
        return make_game(*args, game_date=date(2026, 1, day), **overrides)

    rows = [
        *[make_game_on_day(1, 1, 1, 2)] * 7,
        make_game_on_day(1, 2, 3, 1),
        make_game_on_day(1, None, 3, None),
        make_game_on_day(2, 3, 3, 4, home_winner=None),
        make_game_on_day(2, 4, 4, 3),
        make_game_on_day(2, 4, 4, 5),
        make_game_on_day(3, 5, 5, 5),
        make_game_on_day(4, 1, 1, 3, status_type_completed=None),
        make_game_on_day(5, 6, 5, 1, status_type_completed=False),
        make_game_on_day(6, 7, 1, 2, sport="mbb"),
        make_game(8, 1, 3, game_date=None),
    ]
    records = matchups.pregame_records(make_dataframe(spark, "schedules", rows))
    assert collect_values(
        records, "game_id", "home_id", "away_id", *records.columns[-4:]
    ) == [
        (1, 1, 2, 0, 0, 0, 0),
        (1, 1, 3, 7, 1, 2, 2),
        (2, 3, 1, 0, 0, 0, 0),
        (3, 3, 4, 2, 0, 0, 0),
        (4, 4, 3, 0, 0, 2, 0),
        (4, 4, 5, 0, 0, 0, 0),
        (5, 5, 5, 0, 1, 0, 1),
        (6, 5, 1, 1, 2, 7, 1),
        (7, 1, 2, 0, 0, 0, 0),
    ]


def test_cleaned_records_shuffle_once_each_for_conference_resolution_and_deduplication(
    spark, small_tasks, written
):
    records = conferences.compute_cleaned_records(
        make_dataframe(spark, "schedules", CYCLIC_SCHEDULE * 2)
    )
    assert [(count_shuffles(df), df.count()) for df in written] == [(1, 50), (1, 50)]
    assert collect_values(records, *records.columns[-5:]) == [(10, 1, 1, 1, 1)] * 50


def test_conference_joins_distribute_hot_team_pair_across_partitions(
    spark, as_if_huge, monkeypatch
):
    joined_dfs = []

    def spy_on(join_method):
        def wrapper(*args, **kwargs):
            joined_dfs.append(join_method(*args, **kwargs))
            return joined_dfs[-1]

        return wrapper

    for name in ("for_opponent", "for_both"):
        monkeypatch.setattr(TeamFacts, name, spy_on(getattr(TeamFacts, name)))
    skewed_df = make_dataframe(
        spark, "schedules", [make_game(n, 1, 2) for n in range(200)]
    )
    with unless_set(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        records = conferences.compute_cleaned_records(skewed_df)
        partitions_per_join = [
            set(df.select(F.spark_partition_id()).collect()) for df in joined_dfs
        ]
    assert len(partitions_per_join) == 2 and min(map(len, partitions_per_join)) >= 4
    assert collect_values(records, "team_id", "conf_wins", "conf_losses") == [
        (1, 200, 0),
        (2, 0, 200),
    ]


def test_cleaned_records_with_duplicate_superseded_and_incomplete_rows(
    spark, every_route
):
    rows = [
        *[make_game(1, 1, 2, home_conference_id=9)] * 7,
        make_game(2, 1, 3, away_conference_id=12),
        make_scheduled_game(3, 1, 3, 0, away_conference_id=11),
        make_scheduled_game(3, 2, 3, 1, home_won=False, away_conference_id=None),
        make_game(3, 6, 7, game_time=None),
        make_game(
            4, 4, 5, home_conference_id=None, away_conference_id=None, away_winner=None
        ),
        make_game(5, 1, 2, away_winner=True),
        make_game(6, 1, 1),
        make_game(7, 1, None),
        make_game(None, 1, 2),
    ]
    records = conferences.compute_cleaned_records(
        make_dataframe(spark, "schedules", rows)
    )
    assert collect_values(records, *records.columns[2:]) == [
        (1, 10, 2, 0, 1, 0),
        (2, 10, 0, 2, 0, 1),
        (3, 11, 1, 1, 0, 0),
        (4, None, 1, 0, 0, 0),
        (5, None, 0, 1, 0, 0),
    ]
