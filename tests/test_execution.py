"""Tests for the physical plan and workspace properties that determine how the jobs scale."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from courtside import workspace
from courtside.plans.catalog import JOBS
from courtside.session import unless_set


@pytest.fixture
def plan_of(spark, sample_tables, capsys):
    def explain(name: str) -> str:
        JOBS[name](spark, sample_tables).explain("formatted")
        return capsys.readouterr().out

    return explain


def operators(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


def test_conference_records_use_one_filtered_pruned_scan_and_one_shuffle(plan_of):
    plan = plan_of("conference_records")
    assert (operators(plan, "Scan"), operators(plan, "Exchange")) == (1, 1)
    assert "Or(EqualTo(home_conference_id,10),EqualTo(away_conference_id,10))" in plan
    assert "EqualTo(status_type_completed,true)" in plan
    assert "game_id" not in plan


@pytest.mark.parametrize(
    "name", ["scoreboard_typed_games", "halftime_lead_outcomes", "group_games"]
)
def test_game_filters_do_not_duplicate_json_parsing(plan_of, name):
    assert plan_of(name).count("from_json(StructField(values") == 1


def test_group_filter_is_pushed_down_to_scan(plan_of):
    assert "EqualTo(group_id,10)" in plan_of("group_games")


@pytest.mark.parametrize("name", ["conference_leaders", "biggest_upsets"])
def test_top_n_applies_window_group_limit_before_and_after_shuffle(plan_of, name):
    assert operators(plan_of(name), "WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "name", ["schedule_conflicts", "common_opponents", "feed_health"]
)
def test_plan_has_no_cartesian_or_nested_loop_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(name))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(spark):
    def get_file_path(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    retained_path = get_file_path(workspace.materialize(spark.range(3)))
    with workspace.scratch_space(spark):
        scratch_path = get_file_path(workspace.materialize(spark.range(3)))
        assert scratch_path.exists() and scratch_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert retained_path.exists() and not scratch_path.exists()


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_config_defaults_are_temporary_and_do_not_override_explicit_values(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    with unless_set(spark, {configured_key: 3, unset_key: 3}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "3")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )
