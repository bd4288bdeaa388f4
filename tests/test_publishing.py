"""Tests for published output files. All games are synthetic, and some files are deliberately corrupted."""

import json
import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from courtside.operators import standings
from courtside.plans import publishing
from courtside.refresh import RefreshConfig, RefreshError, run_refreshes
from courtside.session import unless_set
from courtside.sinks.json_files import to_json_array_elements, write_json_arrays
from courtside.sinks.tables import Table
from courtside.sources import results
from courtside.sources.declared import SchemaError
from courtside.sources.schemas import GAME_FIELDS, RECORD_FIELDS
from tests.building import (
    make_arrow_table,
    make_document,
    event,
    make_dataframe,
    make_game,
    write_landing_tables,
)
from tests.comparing import collect_values

NULL_GAME_JSON = json.dumps(dict.fromkeys(GAME_FIELDS))


def published(directory: Path) -> dict[str, list]:
    return {
        path.name: json.loads(path.read_text("utf-8"))
        for path in directory.glob("*.json")
    }


def read_published_field(directory: Path, field: str) -> dict[str, list]:
    return {
        file: [row[field] for row in rows]
        for file, rows in published(directory).items()
    }


def test_standings_refresh_writes_one_sorted_array_per_sport_and_season(
    spark, tmp_path, caplog
):
    rows = [make_game(1, 3, None), make_game(2, 3, 2), make_game(3, 2, 1)]
    rows += [
        make_game(4, 1, 2, season=2025, status_type_completed=False),
        make_game(5, 1, 2, sport="../x"),
    ]
    source = write_landing_tables(tmp_path / "in", schedules=rows)
    output = tmp_path / "new" / "out"
    with caplog.at_level(logging.INFO, "courtside"):
        publishing.standings_refresh(spark, source, str(output))

    assert read_published_field(output / "records", "team_id") == {
        "wbb_2026_records.json": [3, 2, None, 1],
        "wbb_2025_records.json": [],
        "..%2Fx_2026_records.json": [1, 2],
    }
    for record in published(output / "records")["wbb_2026_records.json"]:
        assert list(record) == list(RECORD_FIELDS)
    path = f"{output}/records/wbb_2026_records.json"
    assert published(output / "reports")["standings_refresh.json"][path] == 4
    assert path in caplog.text

    before = {path: path.read_bytes() for path in (output / "records").iterdir()}
    publishing.standings_refresh(spark, source, str(output))
    assert {
        path: path.read_bytes() for path in (output / "records").iterdir()
    } == before


def test_refresh_overwrites_stale_records_and_preserves_unrelated_files(
    spark, tmp_path
):
    output = tmp_path / "out"
    first_source = write_landing_tables(
        tmp_path / "first",
        schedules=[make_game(1, 1, 2), make_game(2, 1, 2, season=2025)],
    )
    publishing.standings_refresh(spark, first_source, str(output))
    (output / "records" / "notes.txt").write_text("mine")

    second_source = write_landing_tables(
        tmp_path / "second", schedules=[make_game(1, 7, 8, home_conference_id=4)]
    )
    publishing.standings_refresh(spark, second_source, str(output), conference_id=4)
    teams = read_published_field(output / "records", "team_id")
    assert teams == {"wbb_2026_records.json": [7], "wbb_2025_records.json": []}
    assert (output / "records" / "notes.txt").read_text() == "mine"


def test_standings_refresh_validates_only_required_columns(spark, tmp_path):
    table = make_arrow_table("schedules", [make_game(1, 1, 2)])
    path = tmp_path / "schedules.parquet"
    pq.write_table(table.drop_columns(["notes", "home_score"]), path)
    assert publishing.standings_refresh(spark, str(tmp_path)).count() == 2
    pq.write_table(table.drop_columns(["away_winner"]), path)
    with pytest.raises(SchemaError, match="away_winner is missing"):
        publishing.standings_refresh(spark, str(tmp_path))


def test_scoreboard_refresh_publishes_only_latest_readable_document(
    spark, tmp_path, caplog
):
    output = tmp_path / "out"

    def refresh_with(*polls) -> dict[str, list]:
        source = write_landing_tables(tmp_path / "in", scoreboard_docs=list(polls))
        publishing.scoreboard_refresh(spark, source, str(output))
        return read_published_field(output / "scoreboards", "game_id")

    assert refresh_with(
        make_document(1, event("gone"), event("a")),
        make_document(2, event("b"), event(None), event("a")),
        make_document(3, event("elsewhere"), group_id=11),
        make_document(4, body='{"events": ['),
        make_document(5, event("m"), sport="mbb"),
    ) == {"wbb_scoreboard.json": ["b", None, "a"], "mbb_scoreboard.json": ["m"]}
    assert list(published(output / "scoreboards")["wbb_scoreboard.json"][1]) == list(
        GAME_FIELDS
    )
    report = spark.read.parquet(f"{output}/reports/scoreboard_refresh_unreadable")
    assert collect_values(report, "snapshot_id") == [(4,)]
    assert "1 unreadable documents" in caplog.text

    game_ids = refresh_with(make_document(6, body='{"code": 429}'))
    assert game_ids == {"wbb_scoreboard.json": [], "mbb_scoreboard.json": ["m"]}


def test_unreadable_document_is_not_treated_as_empty_scoreboard(spark, tmp_path):
    output = tmp_path / "out"
    valid_polls = [
        make_document(1, event("a")),
        make_document(2, event("m"), sport="mbb"),
    ]
    publishing.scoreboard_refresh(
        spark,
        write_landing_tables(tmp_path / "good", scoreboard_docs=valid_polls),
        str(output),
    )
    invalid_source = write_landing_tables(
        tmp_path / "bad", scoreboard_docs=[make_document(3, body="")]
    )
    publishing.scoreboard_refresh(spark, invalid_source, str(output))
    games = read_published_field(output / "scoreboards", "game_id")
    assert games == {"wbb_scoreboard.json": ["a"], "mbb_scoreboard.json": []}


def test_refresh_all_outputs_distinguishes_empty_result_from_missing_input(
    spark, tmp_path
):
    rows = [
        make_game(1, 1, 2),
        make_game(2, 1, 2, sport="mbb", season=2025),
        make_game(3, 1, 2, sport="other"),
    ]
    polls = [make_document(1, body="<html>"), make_document(2, sport="mbb")]
    source = write_landing_tables(
        tmp_path / "in", schedules=rows, scoreboard_docs=polls
    )
    manifest = publishing.refresh_all_outputs(spark, source, str(tmp_path / "out"))
    assert dict(collect_values(manifest, "file_name", "row_count")) == {
        "wbb_records.json": 2,
        "mbb_records.json": None,
        "wbb_scoreboard.json": None,
        "mbb_scoreboard.json": 0,
    }
    row_counts = {name: len(rows) for name, rows in published(tmp_path / "out").items()}
    assert row_counts == {"wbb_records.json": 2, "mbb_scoreboard.json": 0}


def test_failed_refresh_preserves_output_and_does_not_block_other_refresh(
    spark, tmp_path
):
    source = write_landing_tables(
        tmp_path / "in",
        schedules=[make_game(1, 1, 2)],
        scoreboard_docs=[make_document(1)],
    )
    config = RefreshConfig(source, str(tmp_path / "out"))
    run_refreshes(spark, config)
    before = published(tmp_path / "out")

    write_landing_tables(
        tmp_path / "in", scoreboard_docs=[make_document(2, event("a"))]
    )
    Path(source, "schedules.parquet", "part-9.parquet").write_text("not parquet")
    with pytest.raises(RefreshError) as exc_info:
        run_refreshes(spark, config)
    assert list(exc_info.value.failures) == ["records"]
    assert [file.name for file in exc_info.value.published] == ["wbb_scoreboard.json"]
    after = published(tmp_path / "out")
    assert after["wbb_records.json"] == before["wbb_records.json"]
    assert len(after["wbb_scoreboard.json"]) == 1


def test_large_arrays_preserve_order_and_failed_write_leaves_output_unchanged(
    spark, tmp_path
):
    df = spark.range(30_000, numPartitions=7).selectExpr(
        "id", "id % 2 || '.json' AS file_name"
    )
    write_json_arrays(df, df, str(tmp_path), ["id"], [-F.col("id")])
    expected = {f"{n}.json": list(range(29_998 + n, -1, -2)) for n in (0, 1)}
    assert read_published_field(tmp_path, "id") == expected

    failing_df = df.withColumn(
        "id", F.expr("if(id = 29999, raise_error('lost'), id + 1)")
    )
    with pytest.raises(Exception, match="lost"):
        write_json_arrays(failing_df, df, str(tmp_path), ["id"], ["id"])
    assert read_published_field(tmp_path, "id") == expected
    assert not [path for path in tmp_path.iterdir() if path.is_dir()]


def test_exported_payloads_are_fetched_by_key(spark, tmp_path):
    rows = [make_game(1, 1, 2, away_conference_id=None)]
    source = write_landing_tables(
        tmp_path / "in", schedules=rows, scoreboard_docs=[make_document(1)]
    )
    publishing.records_json_export(spark, source, str(tmp_path))
    publishing.scoreboard_json_export(spark, source, str(tmp_path))
    records_path = f"{tmp_path}/record_payloads"
    scoreboards_path = f"{tmp_path}/scoreboard_payloads"

    payload = results.fetch_payload(
        spark, records_path, sport="wbb", season=2026, conference_id=None
    )
    assert [record["team_id"] for record in json.loads(payload)] == [2]
    assert (
        results.fetch_payload(spark, scoreboards_path, sport="wbb", group_id=10) == "[]"
    )
    with pytest.raises(results.ResultNotFoundError):
        results.fetch_payload(spark, scoreboards_path, sport="mbb", group_id=10)
    with pytest.raises(ValueError, match="more than one"):
        results.fetch_payload(spark, records_path, sport="wbb")


@pytest.mark.parametrize("read", [results.read_result, results.read_published])
def test_invalid_requests_and_missing_results_raise_different_errors(
    spark, tmp_path, read
):
    with pytest.raises(ValueError, match="sport"):
        read(None, str(tmp_path), "WBB", "records")
    with pytest.raises(ValueError, match="data type"):
        read(None, str(tmp_path), "wbb", "standings")
    with pytest.raises(results.ResultNotFoundError):
        read(spark, str(tmp_path), "wbb", "records")
    assert not list(tmp_path.iterdir())


def test_read_result_distinguishes_empty_from_missing(spark, tmp_path):
    output = str(tmp_path / "out")
    first_source = write_landing_tables(
        tmp_path / "first",
        schedules=[make_game(1, 1, 2), make_game(2, 1, 2, sport="mbb")],
    )
    publishing.stored_records_read_back(spark, first_source, output)
    second_source = write_landing_tables(
        tmp_path / "second", schedules=[make_game(1, 1, 2, status_type_completed=False)]
    )
    publishing.stored_records_read_back(spark, second_source, output)
    assert (
        results.read_result(spark, f"{output}/results", "wbb", "records").count() == 0
    )
    with pytest.raises(results.ResultNotFoundError):
        results.read_result(spark, f"{output}/results", "mbb", "records")


@pytest.mark.parametrize(
    "text",
    [
        *(
            "",
            '[{"game_id": "1"',
            "[null]",
            "{}",
            "[] x",
            '[{"period": "x"}]',
            "\n",
            "[]\n[]",
        ),
        *("[{}]", '[{"oops": 1}]', json.dumps([dict.fromkeys(RECORD_FIELDS, 1)])),
        *(
            template.replace("G", NULL_GAME_JSON)
            for template in ("[G\n,G\n", "[G\nG\n]", "[\n,G\n]")
        ),
    ],
)
def test_corrupt_published_file_raises(spark, tmp_path, text):
    (tmp_path / "wbb_scoreboard.json").write_text(text)
    with pytest.raises(results.CorruptResultError):
        results.read_published(spark, str(tmp_path), "wbb", "scoreboard")


@pytest.mark.parametrize(
    "line",
    [
        "{}",
        *(
            f'{{"group_id": 1, "games": [{suffix}'
            for suffix in ("", "null]}", "{}]}", '{"a": 1}]}')
        ),
    ],
)
def test_corrupt_stored_line_raises(spark, tmp_path, line):
    partition_dir = tmp_path / "scoreboard" / "sport=wbb"
    partition_dir.mkdir(parents=True)
    (partition_dir / "part-0.txt").write_text('{"group_id": 2, "games": []}\n' + line)
    with pytest.raises(results.CorruptResultError):
        results.read_result(spark, str(tmp_path), "wbb", "scoreboard")


@pytest.mark.parametrize("bytes_kept", [40, 0])
def test_truncated_result_file_raises(spark, tmp_path, bytes_kept):
    source = write_landing_tables(tmp_path / "in", schedules=[make_game(1, 1, 2)])
    publishing.stored_records_read_back(spark, source, str(tmp_path))
    for part_file in tmp_path.glob("results/records/sport=wbb/part-*"):
        part_file.write_bytes(part_file.read_bytes()[:bytes_kept])
    with pytest.raises(results.CorruptResultError):
        results.read_result(spark, f"{tmp_path}/results", "wbb", "records")


def test_reports_all_unreadable_documents_in_group_regardless_of_age(spark, tmp_path):
    deeply_nested_body = '{"ignored": ' + "[" * 1100 + "]" * 1100 + "}"
    polls = [
        make_document(1, body=None),
        make_document(2, body="{" + "[" * 3000),
        make_document(3, body=deeply_nested_body),
    ]
    polls += [
        *(make_document(n, event("a")) for n in range(4, 9)),
        make_document(9, body="", group_id=11),
    ]
    publishing.scoreboard_refresh(
        spark,
        write_landing_tables(tmp_path / "in", scoreboard_docs=polls),
        str(tmp_path),
    )
    report = spark.read.parquet(f"{tmp_path}/reports/scoreboard_refresh_unreadable")
    expected = [(1, "missing"), (2, "malformed"), (3, "too_deep")]
    assert collect_values(report, "snapshot_id", "verdict") == expected


def test_large_conference_is_split_across_partitions_with_identical_output(
    spark, tmp_path
):
    rows = [
        make_game(n, n * 1000, (n % 97) * 1000, home_won=n % 3 > 0) for n in range(1500)
    ]
    records = standings.team_records(make_dataframe(spark, "schedules", rows))
    sorted_rows = standings.sort_standings(records).select(*RECORD_FIELDS).collect()
    elements = [json.dumps(row.asDict(), separators=(",", ":")) for row in sorted_rows]
    output_df = records.withColumn("file_name", F.lit("wbb_records.json"))
    sort_order = standings.table_order()
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
        "spark.sql.files.maxPartitionBytes": 100_000,
    }
    with unless_set(spark, small_partition_conf):
        partition_counts = (
            to_json_array_elements(output_df, RECORD_FIELDS, sort_order)
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert (
            max(row["count"] for row in partition_counts.collect())
            < len(sorted_rows) / 3
        )
        write_json_arrays(
            output_df, output_df, str(tmp_path), RECORD_FIELDS, sort_order
        )
        published_df = results.read_published(spark, str(tmp_path), "wbb", "records")
    assert (tmp_path / "wbb_records.json").read_text() == "[" + "\n,".join(
        elements
    ) + "\n]\n"
    assert collect_values(published_df, "row_pos", "team_id") == list(
        enumerate(r.team_id for r in sorted_rows)
    )
    assert max(collect_values(standings.payload_chunks(records), "team_count")) <= (17,)
    payloads = standings.conference_payloads(records)
    assert collect_values(payloads, "payload") == [(f"[{','.join(elements)}]",)]


@pytest.mark.parametrize("indent", [None, 2])
def test_read_published_accepts_reformatted_json(spark, tmp_path, indent):
    games = [dict.fromkeys(GAME_FIELDS) | {"game_id": game_id} for game_id in "ba"]
    (tmp_path / "wbb_scoreboard.json").write_text(json.dumps(games, indent=indent))
    published_df = results.read_published(spark, str(tmp_path), "wbb", "scoreboard")
    assert collect_values(published_df, "row_pos", "game_id") == [(0, "b"), (1, "a")]


def test_failed_replace_preserves_existing_table(spark, tmp_path):
    table = Table(spark, str(tmp_path), "numbers", ["odd"])
    df = spark.range(4)
    df = df.withColumn("odd", F.col("id") % 2)
    table.replace(df)
    with pytest.raises(Exception, match="lost"):
        table.replace(
            df.withColumn("id", F.expr("if(id = 3, raise_error('lost'), 9L)"))
        )
    assert collect_values(table.read(df.schema), "id") == [(0,), (1,), (2,), (3,)]
    assert collect_values(table.replace(df.filter("id = 1")), "id") == [(1,)]
    assert [path.name for path in tmp_path.iterdir()] == ["numbers"]
