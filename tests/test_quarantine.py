"""Tests for the output of the data quality jobs. The malformed bodies are synthetic."""

import json
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from courtside.operators import coverage, schedule_quality
from courtside.plans import feeds, quality, scoreboards, sql
from courtside.sources.landing import Landing
from tests.building import (
    NOON,
    make_document,
    event,
    make_dataframe,
    make_game,
    write_landing_tables,
)
from tests.comparing import assert_same_rows, collect_rows, sql_rows, collect_values


def test_union_of_valid_and_quarantined_rows_equals_input(spark, odd_tables, tmp_path):
    quality.schedule_validation(spark, odd_tables, str(tmp_path))
    validated_df = spark.read.parquet(f"{tmp_path}/checked_schedules")
    assert {
        (row.quarantined, bool(row.broken_rules)) for row in validated_df.collect()
    } == {
        ("true", True),
        ("false", False),
    }
    schedules = Landing(spark, odd_tables).schedules()
    assert_same_rows(
        collect_rows(validated_df.select(*schedules.columns)), collect_rows(schedules)
    )


def test_deduplicate_is_idempotent(spark, odd_tables):
    first_pass = schedule_quality.deduplicate(Landing(spark, odd_tables).schedules())
    second_pass = schedule_quality.deduplicate(first_pass)
    assert_same_rows(
        *(
            collect_rows(df.drop("copies", "conflicting"))
            for df in (first_pass, second_pass)
        )
    )


def test_unreadable_documents_are_quarantined_unchanged_and_reported(spark, tmp_path):
    polls = [
        make_document(1, event("a")),
        make_document(2, body=" <é>\n"),
        make_document(3, body=None),
    ]
    source = write_landing_tables(tmp_path / "in", scoreboard_docs=polls)
    feeds.scoreboard_validation(spark, source, str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/verdicts/quarantined=true")
    assert collect_values(quarantined_df, "snapshot_id", "verdict", "body") == [
        (2, "malformed", " <é>\n"),
        (3, "missing", None),
    ]
    counts = json.loads((tmp_path / "reports" / "verdict_counts.json").read_text())
    assert counts == {"ok": 1, "malformed": 1, "missing": 1}

    games = scoreboards.scoreboard_flatten(spark, source, str(tmp_path))
    report = spark.read.parquet(f"{tmp_path}/reports/scoreboard_flatten_unreadable")
    assert collect_values(report, "snapshot_id") == [(2,), (3,)]
    assert all(f"{tmp_path}/game_rows/" in path for path in games.inputFiles())


def test_archive_compaction_preserves_every_body(spark, odd_tables, tmp_path):
    feeds.scoreboard_archive_compaction(spark, odd_tables, str(tmp_path))
    runs = spark.read.parquet(f"{tmp_path}/compacted_documents").collect()
    for poll in Landing(spark, odd_tables).documents().collect():
        assert [poll.body] == [
            run.body
            for run in runs
            if (run.sport, run.group_id) == (poll.sport, poll.group_id)
            and run.first_snapshot_id <= poll.snapshot_id <= run.last_snapshot_id
        ]


def test_file_ingest_lists_all_files_and_reports_unreadable_ones(spark, tmp_path):
    indented_json = json.dumps(
        {"events": [event("é"), event("b")]}, indent=2, ensure_ascii=False
    )
    contents = [indented_json.encode(), b"{}", b"", b'{"events": [', b'{"a": "\xff"}']
    for group_id, content in enumerate(contents):
        partition_dir = (
            tmp_path
            / "in"
            / "sport=3%2F3 a+b"
            / f"group_id={group_id}"
            / f"snapshot_id={2**40}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "scoreboard.json").write_bytes(content)

    files = feeds.scoreboard_file_ingest(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert set(collect_values(files, "sport", "snapshot_id")) == {("3/3 a+b", 2**40)}
    assert collect_values(
        files, "group_id", "file_bytes", "readable", "game_count"
    ) == [
        (group_id, len(content), count is not None, count)
        for group_id, (content, count) in enumerate(
            zip(contents, [2, 0, None, None, None])
        )
    ]
    report = spark.read.parquet(f"{tmp_path}/out/reports/unreadable_files")
    reported_partitions = [
        path.split("/")[-3] for (path,) in collect_values(report, "path")
    ]
    assert reported_partitions == ["group_id=2", "group_id=3", "group_id=4"]


@pytest.mark.parametrize("tables", ["odd_tables", "larger_tables"])
def test_coverage_estimates_are_within_tolerance_for_any_date_range(
    spark, tmp_path, request, tables
):
    source = request.getfixturevalue(tables)
    games = sql_rows(source, sql.load_statement("scoreboard_archive_stream"))

    def assert_within_tolerance(estimate, start_date: date, end_date: date) -> None:
        rows = [g for g in games if g["sport"] == estimate.sport]
        rows = [g for g in rows if start_date <= g["fetch_date"] <= end_date]
        game_ids = {g["game_id"] for g in rows} - {None}
        team_ids = {g[f"{side}_team_id"] for g in rows for side in ("home", "away")} - {
            None
        }
        assert estimate.game_rows == len(rows)
        assert estimate.approx_games == pytest.approx(len(game_ids), rel=0.02)
        assert estimate.approx_teams == pytest.approx(len(team_ids), rel=0.02)

    estimates = feeds.scoreboard_coverage_estimate(
        spark, source, str(tmp_path)
    ).collect()
    expected_keys = {
        (g["sport"], day) for g in games for day in (g["fetch_date"], None)
    }
    assert {(row.sport, row.fetch_date) for row in estimates} == expected_keys
    for row in estimates:
        assert_within_tolerance(
            row, row.fetch_date or date.min, row.fetch_date or date.max
        )

    date_range = (date(2026, 2, 12), date(2026, 2, 18))
    summaries = spark.read.parquet(f"{tmp_path}/daily_coverage")
    for row in coverage.estimate_coverage_between(summaries, *date_range).collect():
        assert_within_tolerance(row, *date_range)


def test_conflict_pairs_for_hot_team_span_multiple_partitions(spark):
    rows = [
        make_game(n, 1, None, game_time=NOON + timedelta(minutes=n)) for n in range(200)
    ]
    conflicts = schedule_quality.booking_conflicts(
        make_dataframe(spark, "schedules", rows), bookings_per_share=5
    )
    pairs = collect_values(
        conflicts.withColumn("task", F.spark_partition_id()),
        "game_id",
        "other_game_id",
        "task",
    )
    assert [pair[:2] for pair in pairs] == [
        (a, b) for a in range(200) for b in range(a + 1, 200)
    ]
    assert len({partition_id for *_, partition_id in pairs}) >= 4


def test_deeply_nested_body_is_profiled_or_raises_with_snapshot_id(spark, tmp_path):
    def make_nested_document(snapshot_id: int, depth: int) -> dict:
        return make_document(
            snapshot_id, body='{"a": ' + "[" * depth + "]" * depth + "}"
        )

    source = write_landing_tables(
        tmp_path,
        scoreboard_docs=[make_nested_document(1, 1100), make_nested_document(2, 1100)],
    )
    profile = feeds.scoreboard_field_profile(spark, source)
    assert collect_values(profile, "occurrences", "documents") == [(2, 2)] * 1100
    write_landing_tables(tmp_path, scoreboard_docs=[make_nested_document(77, 200_000)])
    with pytest.raises(Exception, match="Snapshot 77 nests too deeply"):
        feeds.scoreboard_field_profile(spark, source).collect()
