"""Streaming results match batch results regardless of arrival order, batching and restarts."""

from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from courtside.filesystem import FileSystem
from courtside.plans import sql, streams
from courtside.plans.catalog import JOBS
from courtside.session import unless_set
from courtside.sources.landing import BATCH_BYTES_SETTING, Landing
from courtside.streaming import standings
from courtside.streaming.job import CheckpointError
from tests import odd_data
from tests.building import (
    make_document,
    event,
    make_game,
    write_landing_tables,
    make_release,
)
from tests.comparing import assert_same_rows, collect_rows, sql_rows, collect_values

INPUTS = {
    "standings_stream": "schedules",
    "release_standings_stream": "schedule_releases",
    "scoreboard_refresh_stream": "scoreboard_docs",
    "scoreboard_archive_stream": "scoreboard_docs",
    "final_results_stream": "scoreboard_docs",
    "close_game_alerts_stream": "scoreboard_docs",
    "feed_activity_stream": "scoreboard_docs",
    "polling_sessions_stream": "scoreboard_docs",
}


def remove_last_checkpoint_commit(output_dir: Path) -> None:
    """Simulate a failure after a batch is written but before it is committed to the checkpoint."""
    last_commit = max(output_dir.glob("*/checkpoint/commits/[0-9]*"))
    last_commit.with_name(f".{last_commit.name}.crc").unlink()
    last_commit.unlink()


@pytest.mark.parametrize("name", INPUTS)
def test_stream_matches_batch_with_out_of_order_input_restarts_and_replay(
    spark, tmp_path, name
):
    tables = odd_data.tables(seed=2)
    rows = tables.pop(INPUTS[name])
    Random(3).shuffle(rows)
    source = write_landing_tables(tmp_path / "in", **tables)
    output_dir = tmp_path / "out"
    for batch_index in range(3):
        write_landing_tables(tmp_path / "in", **{INPUTS[name]: rows[batch_index::3]})
        result_df = JOBS[name](spark, source, str(output_dir))
        if batch_index == 1:
            remove_last_checkpoint_commit(output_dir)
    assert_same_rows(
        collect_rows(result_df), sql_rows(source, sql.load_statement(name))
    )


def test_only_newer_valid_documents_update_scoreboard(spark, tmp_path):
    def ingest_batch(*polls) -> list[tuple]:
        source = write_landing_tables(tmp_path / "in", scoreboard_docs=list(polls))
        scoreboards_df = streams.scoreboard_refresh_stream(spark, source, str(tmp_path))
        return collect_values(scoreboards_df, "group_id", "game_id")

    initial_docs = [
        make_document(10 + group, event(f"g{group}"), group_id=group)
        for group in (1, 2, 3)
    ]
    assert ingest_batch(*initial_docs) == [(1, "g1"), (2, "g2"), (3, "g3")]
    late_doc = make_document(5, event("stale"), group_id=1)
    empty_doc = make_document(20, group_id=2)
    # The third document's JSON body is intentionally truncated.
    assert ingest_batch(
        late_doc, empty_doc, make_document(21, body="{", group_id=3)
    ) == [(1, "g1"), (3, "g3")]

    output_dir = tmp_path / "current_scoreboards"
    rewritten_df = spark.read.parquet(str(max(output_dir.glob("boards/0*")) / "rows"))
    assert collect_values(rewritten_df, "group_id") == [(2,)]
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine")
    assert collect_values(quarantined_df, "snapshot_id", "verdict", "body") == [
        (21, "malformed", "{")
    ]


def test_standings_reflect_only_latest_release(spark, tmp_path):
    def ingest_batch(rows) -> list[tuple]:
        source = write_landing_tables(tmp_path / "in", schedule_releases=rows)
        standings_df = streams.release_standings_stream(spark, source, str(tmp_path))
        return collect_values(standings_df, "release_id", "team_id", "wins")

    assert ingest_batch(make_release(5, make_game(1, 1, 2))) == [(5, 1, 1), (5, 2, 0)]
    assert (
        ingest_batch(make_release(7, make_game(1, 1, 2, status_type_completed=False)))
        == []
    )
    assert ingest_batch(make_release(6, make_game(1, 1, 2))) == []
    assert ingest_batch(make_release(7, make_game(2, 3, None))) == [
        (7, None, 0),
        (7, 3, 1),
    ]


def test_game_is_announced_exactly_once_despite_corrections_and_failures(
    spark, tmp_path
):
    def ingest_batch(*polls):
        source = write_landing_tables(tmp_path / "in", scoreboard_docs=list(polls))
        return streams.final_results_stream(spark, source, str(tmp_path / "out"))

    ingest_batch(
        make_document(1, event("a", "70", "60"), event("b", status="Halftime"))
    )
    with patch.object(FileSystem, "create_marker", side_effect=InterruptedError):
        with pytest.raises(StreamingQueryException):
            ingest_batch(
                make_document(2, event("a", "72", "60"), event("b", "50", "51"))
            )
    streams.final_results_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    remove_last_checkpoint_commit(tmp_path / "out")
    results_df = ingest_batch(make_document(3, event("b", "50", "51")))

    scores = collect_values(results_df, "game_id", "home_score", "revised")
    assert scores == [("a", "72", True), ("b", "50", False)]
    announcements_df = spark.read.parquet(f"{tmp_path}/out/final_results/announcements")
    assert collect_values(announcements_df, "game_id", "home_score") == [
        ("a", "70"),
        ("b", "50"),
    ]


def test_late_poll_merges_two_sessions(spark, tmp_path):
    def ingest_batch(*minutes: int) -> list[tuple]:
        source = write_landing_tables(
            tmp_path / "in",
            scoreboard_docs=[make_document(minute) for minute in minutes],
        )
        return collect_values(
            streams.polling_sessions_stream(spark, source, str(tmp_path)), "documents"
        )

    assert ingest_batch(0, 45, 135, 181) == [(1,), (1,), (2,)]
    assert ingest_batch(90) == [(1,), (4,)]


def test_running_query_processes_new_files(spark, tmp_path):
    source = write_landing_tables(tmp_path / "in", schedules=[make_game(1, 1, 2)])
    stream_df = Landing(spark, source, max_files_per_batch=1).schedule_stream()
    job = standings.records_job(stream_df, str(tmp_path / "out"))
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        write_landing_tables(tmp_path / "in", schedules=[make_game(2, 1, 2)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_values(job.result(), "team_id", "overall_display") == [
        (1, "2-0"),
        (2, "0-2"),
    ]


def test_missing_checkpoint_raises_instead_of_dropping_batches(spark, tmp_path):
    source = write_landing_tables(tmp_path / "in", schedules=[make_game(1, 1, 2)])
    output_dir = tmp_path / "running_standings"
    streams.standings_stream(spark, source, str(tmp_path))
    write_landing_tables(tmp_path / "in", schedules=[make_game(2, 1, 2)])
    (output_dir / "checkpoint").rename(tmp_path / "backup")
    with pytest.raises(CheckpointError):
        streams.standings_stream(spark, source, str(tmp_path))
    (tmp_path / "backup").rename(output_dir / "checkpoint")
    assert collect_values(
        streams.standings_stream(spark, source, str(tmp_path)), "wins"
    ) == [(0,), (2,)]


@pytest.mark.parametrize(
    "name", ["scoreboard_refresh_stream", "scoreboard_archive_stream"]
)
def test_backlog_is_processed_in_bounded_batches(spark, tmp_path, name):
    polls = odd_data.tables(seed=2)["scoreboard_docs"]
    for batch_index in range(3):
        source = write_landing_tables(
            tmp_path / "in", scoreboard_docs=polls[batch_index::3]
        )
    with unless_set(spark, {BATCH_BYTES_SETTING: 1000}):
        result_df = JOBS[name](spark, source, str(tmp_path))
    assert len(list(tmp_path.glob("*/checkpoint/commits/[0-9]*"))) == 3
    assert_same_rows(
        collect_rows(result_df), sql_rows(source, sql.load_statement(name))
    )


def test_late_poll_rewrites_only_its_four_windows(spark, tmp_path):
    for minutes in (range(0, 600, 20), [1, 599]):
        source = write_landing_tables(
            tmp_path / "in",
            scoreboard_docs=[make_document(minute) for minute in minutes],
        )
        streams.feed_activity_stream(spark, source, str(tmp_path))
    rewritten_df = spark.read.parquet(
        str(max(tmp_path.glob("feed_activity/windows/0*")) / "rows")
    )
    assert rewritten_df.count() == 2 * 4
