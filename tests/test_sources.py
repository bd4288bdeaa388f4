"""Tests for the directory layouts and column types supported in the landing zone."""

import os
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courtside.plans import feeds, publishing, quality, streams
from courtside.sources import declared
from courtside.sources.declared import SchemaError
from courtside.sources.landing import Landing
from courtside.sources.schemas import DOCUMENTS, SCHEDULES
from courtside.streaming.standings import records_job
from tests.building import (
    NOON,
    make_arrow_table,
    make_document,
    event,
    make_game,
    write_landing_tables,
)
from tests.comparing import assert_same_rows, collect_rows, collect_values


def test_accepts_any_integer_width_and_rejects_incompatible_types(spark, tmp_path):
    table = make_arrow_table("schedules", [make_game(1, 1, 2)])
    path = tmp_path / "schedules.parquet"
    type_overrides = {
        "game_id": pa.int32(),
        "season": pa.int64(),
        "game_time": pa.timestamp("us"),
    }
    schema = pa.schema(
        {f.name: type_overrides.get(f.name, f.type) for f in table.schema}
    )
    pq.write_table(table.cast(schema), path)
    schedules = Landing(spark, str(tmp_path)).schedules()
    assert (schedules.dtypes, collect_rows(schedules)) == (
        list(SCHEDULES.items()),
        table.to_pylist(),
    )
    pq.write_table(table.set_column(0, "game_id", pa.array(["5"])), path)
    with pytest.raises(SchemaError, match="game_id is string, not bigint"):
        quality.schedule_validation(spark, str(tmp_path))


def test_reads_schedules_partitioned_by_sport_and_season(spark, tmp_path):
    table = make_arrow_table(
        "schedules", [make_game(1, 1, 2), make_game(2, 1, 2, sport="mbb", season=2025)]
    )
    pq.write_to_dataset(table, tmp_path / "schedules.parquet", ["sport", "season"])
    assert_same_rows(
        collect_rows(Landing(spark, str(tmp_path)).schedules()), table.to_pylist()
    )


def test_stream_accepts_empty_source_but_rejects_missing_column(spark, tmp_path):
    table_dir = tmp_path / "schedules.parquet"
    table_dir.mkdir()
    assert streams.standings_stream(spark, str(tmp_path)).count() == 0
    table = make_arrow_table("schedules", [make_game(1, 1, 2)]).drop_columns(
        ["home_winner"]
    )
    pq.write_table(table, table_dir / "part-0.parquet")
    with pytest.raises(SchemaError, match="home_winner is missing"):
        streams.standings_stream(spark, str(tmp_path))


def test_ingests_raw_files_regardless_of_modification_time(spark, tmp_path):
    def write_raw_file(
        snapshot_id: int, group_id: int, mtime_days: int, game_id: str
    ) -> None:
        partition_dir = tmp_path / f"in/scoreboard_files/sport=wbb/group_id={group_id}"
        path = partition_dir / f"snapshot_id={snapshot_id}" / "reply.json"
        path.parent.mkdir(parents=True)
        path.write_text(make_document(snapshot_id, event(game_id))["body"])
        os.utime(path, (0, mtime_days * 86_400))

    source = str(tmp_path / "in")
    output = str(tmp_path / "out")
    write_raw_file(8, 10, mtime_days=20_000, game_id="old")
    write_raw_file(9, 10, mtime_days=20_001, game_id="new")
    assert Landing(spark, source).documents_to_parse().dtypes == list(DOCUMENTS.items())
    assert collect_values(
        publishing.scoreboard_refresh(spark, source, output), "game_id"
    ) == [("new",)]

    streams.scoreboard_refresh_stream(spark, source, output)
    write_raw_file(1, 11, mtime_days=19_000, game_id="backfilled")
    scoreboards = streams.scoreboard_refresh_stream(spark, source, output)
    assert collect_values(scoreboards, "group_id", "game_id") == [
        (10, "new"),
        (11, "backfilled"),
    ]


@pytest.mark.parametrize("tasks_can_open", [True, False])
def test_schema_error_identifies_invalid_file_and_preserves_existing_output(
    spark, tmp_path, monkeypatch, tasks_can_open
):
    monkeypatch.setattr(declared, "_tasks_can_open", lambda *_: tasks_can_open)
    source = write_landing_tables(tmp_path / "in é", schedules=[make_game(1, 1, 2)])
    table = make_arrow_table("schedules", [make_game(2, 1, 2)])
    second_path = f"{source}/schedules.parquet/z.parquet"
    pq.write_table(
        table.set_column(2, "season", pa.array([2026], pa.int64())), second_path
    )
    assert collect_values(
        publishing.standings_refresh(spark, source, str(tmp_path)), "wins"
    ) == [(0,), (2,)]
    before = (tmp_path / "records" / "wbb_2026_records.json").read_bytes()
    for invalid_table, expected_error in [
        (table.drop_columns(["home_winner"]), "home_winner is missing"),
        (table.set_column(0, "game_id", pa.array(["2"])), "game_id is string"),
    ]:
        pq.write_table(invalid_table, second_path)
        with pytest.raises(SchemaError, match=f"z.parquet: {expected_error}"):
            publishing.standings_refresh(spark, source, str(tmp_path))
    assert (tmp_path / "records" / "wbb_2026_records.json").read_bytes() == before


def test_stream_fails_on_schema_mismatch_in_file_added_after_setup(spark, tmp_path):
    source = write_landing_tables(tmp_path / "in", schedules=[make_game(1, 1, 2)])
    job = records_job(Landing(spark, source).schedule_stream(), str(tmp_path / "out"))
    job.catch_up()
    table = make_arrow_table("schedules", [make_game(2, 1, 2)])
    second_path = f"{source}/schedules.parquet/z.parquet"
    pq.write_table(table.drop_columns(["home_winner"]), second_path)
    with pytest.raises(SchemaError, match="z.parquet: home_winner is missing$"):
        job.catch_up()
    assert collect_values(job.result(), "overall_display") == [("0-1",), ("1-0",)]


def write_response_file(
    source: str, snapshot_id: int, file_name: str, content: bytes, delay: int = 0
) -> None:
    partition_dir = (
        f"{source}/scoreboard_files/sport=mbb/group_id=10/snapshot_id={snapshot_id}"
    )
    os.makedirs(partition_dir)
    with open(f"{partition_dir}/{file_name}", "wb") as file:
        file.write(content)
    os.utime(file.name, (0, (NOON + timedelta(seconds=delay)).timestamp()))


def test_unions_raw_files_with_table_without_dropping_files_or_imputing_values(
    spark, tmp_path
):
    source = write_landing_tables(
        tmp_path, scoreboard_docs=[make_document(1, event("a"))]
    )
    (tmp_path / "scoreboard_files").mkdir()
    assert Landing(spark, source).documents().count() == 1
    write_response_file(source, 2, "20260211T120000Z_200.json", b"{}")
    write_response_file(source, 3, "20260211T120000Z_none.json", b"")
    # These bytes are deliberately invalid UTF-8.
    write_response_file(
        source, 4, "20260211T120000Z_503.json", b'{"a": "\xff"}', delay=61
    )
    validation_results = collect_values(
        feeds.scoreboard_validation(spark, source), "snapshot_id", "verdict"
    )
    assert validation_results == [
        (1, "ok"),
        (2, "no_events"),
        (3, "missing"),
        (4, "malformed"),
    ]
    files = Landing(spark, source).documents().filter("sport = 'mbb'")
    assert collect_values(files, "http_status", "fetched_at", "landed_at") == [
        (None, NOON, NOON),
        (200, NOON, NOON),
        (503, NOON, NOON + timedelta(seconds=61)),
    ]
    write_response_file(source, 5, "unstamped.json", b"{}")
    with pytest.raises(Exception, match="states no fetch time.*unstamped.json"):
        feeds.feed_health(spark, source)


def test_reports_file_outside_partition_layout(spark, tmp_path):
    write_response_file(str(tmp_path), 1, "reply.json", b"{}")
    (tmp_path / "scoreboard_files" / "stray.json").write_text("{}")
    with pytest.raises(SchemaError, match="stray.json"):
        Landing(spark, str(tmp_path)).documents()
    assert (
        feeds.scoreboard_file_ingest(
            spark, f"{tmp_path}/scoreboard_files", str(tmp_path)
        ).count()
        == 1
    )
    report = spark.read.parquet(f"{tmp_path}/reports/unreadable_files")
    assert collect_values(report, "path") == [
        (f"{tmp_path}/scoreboard_files/stray.json",)
    ]
