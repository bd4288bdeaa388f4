from unittest.mock import patch

import pytest

from courtside import loads
from courtside.filesystem import FileSystem
from courtside.keys import GAME_KEY, POLLED_GAME_KEY, RECORD_KEY
from courtside.operators import game_states, releases, standings
from courtside.plans import loads as jobs
from courtside.sinks.keyed_table import KeyedTable
from tests.building import (
    make_document,
    event,
    make_dataframe,
    make_game,
    write_landing_tables,
    make_release,
)
from tests.comparing import assert_same_rows, collect_rows, collect_values

INITIAL_ROWS = [make_game(1, 1, 2), make_game(2, 3, 4), make_game(3, 1, 2, season=2025)]
REPUBLISHED_ROWS = [make_game(1, 1, 2, home_won=False), make_game(4, 5, 1)]
EXPECTED_ROWS_AFTER_RELOAD = [*REPUBLISHED_ROWS, INITIAL_ROWS[2]]


def interrupt_before_commit():
    return patch.object(FileSystem, "create_marker", side_effect=InterruptedError)


def test_keyed_table_applies_changes_idempotently_across_snapshots(spark, tmp_path):
    def make_changes_df(rows_sql: str):
        values_clause = f"VALUES {rows_sql} AS t(k, v, change_type)"
        return spark.sql(f"SELECT int(k) AS k, v, change_type FROM {values_clause}")

    schema = make_changes_df("(1, 1, 'insert')").drop("change_type").schema
    table = KeyedTable(spark, str(tmp_path), schema, ["k"], commits_per_snapshot=3)
    assert table.read().count() == 0
    steps = [
        ("(1, 10, 'insert'), (NULL, 20, 'insert')", {1: 10, None: 20}),
        ("(NULL, 21, 'update'), (2, 30, 'insert')", {1: 10, None: 21, 2: 30}),
        ("(2, 30, 'delete'), (1, 10, 'delete')", {None: 21}),
        ("(1, 11, 'insert')", {1: 11, None: 21}),
        ("(NULL, 21, 'delete'), (1, 11, 'delete')", {}),
    ]
    for step, (rows_sql, expected) in enumerate(steps):
        assert table.apply(f"step-{step}", make_changes_df(rows_sql))
        assert not table.apply(f"step-{step}", make_changes_df("(9, 9, 'insert')"))
        stored_rows = table.read().collect()
        assert len(stored_rows) == len(expected) and dict(stored_rows) == expected


def test_release_overwrites_only_its_season_partition(spark, tmp_path):
    output_dir = tmp_path / "out"

    def load(name: str, release_rows: list[dict]) -> list[tuple]:
        source = write_landing_tables(
            tmp_path / name, schedules=INITIAL_ROWS, schedule_releases=release_rows
        )
        totals_df = jobs.schedule_release_load(spark, source, str(output_dir))
        return collect_values(totals_df, "season", "release_id", "row_count")

    def list_partition_files(season: int) -> set:
        return set(output_dir.glob(f"schedule/sport=wbb/season={season}/part-*"))

    assert load("first", []) == [(2025, None, 1), (2026, None, 2)]
    files_2025 = list_partition_files(2025)
    newer_release = make_release(8, *REPUBLISHED_ROWS, *REPUBLISHED_ROWS)
    assert load("newer", newer_release) == [(2025, None, 1), (2026, 8, 4)]
    files_2026 = list_partition_files(2026)
    assert load("older", make_release(7, make_game(9, 1, 2))) == [
        (2025, None, 1),
        (2026, 8, 4),
    ]
    assert load("again", newer_release) == [(2025, None, 1), (2026, 8, 4)]
    assert (list_partition_files(2025), list_partition_files(2026)) == (
        files_2025,
        files_2026,
    )


def test_partially_loaded_season_is_completed_on_next_run(spark, tmp_path):
    source = write_landing_tables(
        tmp_path / "in", schedule_releases=make_release(8, REPUBLISHED_ROWS[0])
    )
    jobs.schedule_release_load(spark, source, str(tmp_path))
    write_landing_tables(
        tmp_path / "in", schedule_releases=make_release(8, REPUBLISHED_ROWS[1])
    )
    totals_df = jobs.schedule_release_load(spark, source, str(tmp_path))
    assert collect_values(totals_df, "release_id", "row_count") == [(8, 2)]


def test_merge_recovers_from_interruption_and_is_idempotent(spark, tmp_path):
    release_rows = make_release(8, *REPUBLISHED_ROWS) + make_release(
        7, make_game(9, 1, 2)
    )
    source = write_landing_tables(tmp_path / "in", schedules=INITIAL_ROWS)
    jobs.schedule_release_merge(spark, source, str(tmp_path))
    write_landing_tables(tmp_path / "in", schedule_releases=release_rows)
    with interrupt_before_commit(), pytest.raises(InterruptedError):
        jobs.schedule_release_merge(spark, source, str(tmp_path))

    changes_df = jobs.schedule_release_merge(spark, source, str(tmp_path))
    change_types = dict(collect_values(changes_df, "game_id", "change_type"))
    assert change_types == {1: "update", 2: "delete", 4: "insert"}
    assert jobs.schedule_release_merge(spark, source, str(tmp_path)).count() == 0
    expected_df = releases.game_table(
        make_dataframe(spark, "schedules", EXPECTED_ROWS_AFTER_RELOAD)
    )
    table = KeyedTable.open(spark, f"{tmp_path}/scheduled_games", GAME_KEY)
    assert_same_rows(collect_rows(table.read()), collect_rows(expected_df))


def test_incremental_record_update_matches_full_recompute(spark, tmp_path):
    voided_game_release = make_release(
        3, make_game(5, 1, 2, sport="mbb", status_type_completed=False)
    )
    source = write_landing_tables(
        tmp_path / "in",
        schedules=[*INITIAL_ROWS, make_game(5, 1, 2, sport="mbb")],
        schedule_releases=make_release(8, *REPUBLISHED_ROWS) + voided_game_release,
    )
    record_changes = collect_rows(
        jobs.standings_release_update(spark, source, str(tmp_path))
    )
    stale_source = write_landing_tables(
        tmp_path / "older", schedule_releases=make_release(7, make_game(9, 1, 2))
    )
    jobs.standings_release_update(spark, stale_source, str(tmp_path))
    assert len(record_changes) == 7
    assert_same_rows(
        collect_rows(jobs.standings_release_update(spark, source, str(tmp_path))),
        record_changes,
    )
    expected_df = standings.team_records(
        make_dataframe(spark, "schedules", EXPECTED_ROWS_AFTER_RELOAD)
    )
    table = KeyedTable.open(spark, f"{tmp_path}/team_records", RECORD_KEY)
    assert_same_rows(collect_rows(table.read()), collect_rows(expected_df))


def test_game_state_upsert_is_idempotent_and_order_independent(spark, tmp_path):
    polls = [
        make_document(n, event("a", str(n)), event(f"only-in-{n}")) for n in range(4)
    ]
    expected_df = game_states.get_latest_states(
        make_dataframe(spark, "scoreboard_docs", polls)
    )
    table = KeyedTable(spark, str(tmp_path), expected_df.schema, POLLED_GAME_KEY)

    def load(*indices: int) -> int:
        docs_df = make_dataframe(spark, "scoreboard_docs", [polls[n] for n in indices])
        return loads.upsert_game_states(table, docs_df)

    assert load(1, 3) == 2
    with interrupt_before_commit(), pytest.raises(InterruptedError):
        load(0, 1, 2)
    assert load(0, 1, 2) == 2
    assert load(0, 1, 2, 3) == 0
    assert_same_rows(collect_rows(table.read()), collect_rows(expected_df))


def test_loads_only_weeks_with_unprocessed_documents(spark, tmp_path):
    def load_and_count_commits(*weeks: int) -> int:
        polls = [
            make_document(week, event("a"), minute=week * 7 * 24 * 60) for week in weeks
        ]
        jobs.game_state_upsert(
            spark,
            write_landing_tables(tmp_path / "in", scoreboard_docs=polls),
            str(tmp_path),
        )
        return len(list(tmp_path.glob("game_states/0*")))

    assert load_and_count_commits(1, 2) == 2
    with patch.object(
        KeyedTable, "consumed", autospec=True, side_effect=KeyedTable.consumed
    ) as consumed_spy:
        assert load_and_count_commits(3) == 3
    assert consumed_spy.call_count == 1


def test_correction_with_same_release_id_replaces_season_regardless_of_row_count(
    spark, tmp_path
):
    def load_and_get_home_wins(name: str, *results: bool) -> list[tuple]:
        release_rows = make_release(
            8, *(make_game(n, 1, 2, won) for n, won in enumerate(results))
        )
        source = write_landing_tables(tmp_path / name, schedule_releases=release_rows)
        records_df = jobs.standings_release_update(spark, source, str(tmp_path)).filter(
            "team_id = 1"
        )
        totals_df = jobs.schedule_release_load(spark, source, str(tmp_path))
        return collect_values(records_df, "wins") + collect_values(
            totals_df, "home_wins"
        )

    assert load_and_get_home_wins("first", True, True) == [(2,), (2,)]
    assert load_and_get_home_wins("overturned", False, False) == [(0,), (0,)]
    assert load_and_get_home_wins("restored", True, True) == [(2,), (2,)]
    assert load_and_get_home_wins("shorter", True) == [(1,), (1,)]


def test_late_arriving_season_is_loaded_into_games_and_records_tables(spark, tmp_path):
    write_landing_tables(
        tmp_path / "in", schedule_releases=make_release(8, *REPUBLISHED_ROWS)
    )
    for rows in (INITIAL_ROWS, [make_game(7, 1, 2, season=2027)]):
        source = write_landing_tables(tmp_path / "in", schedules=rows)
        jobs.schedule_release_merge(spark, source, str(tmp_path))
        jobs.standings_release_update(spark, source, str(tmp_path))
    final_schedules_df = make_dataframe(
        spark, "schedules", [*EXPECTED_ROWS_AFTER_RELOAD, *rows]
    )
    for name, keys, expected_df in [
        ("scheduled_games", GAME_KEY, releases.game_table(final_schedules_df)),
        ("team_records", RECORD_KEY, standings.team_records(final_schedules_df)),
    ]:
        stored_df = KeyedTable.open(spark, f"{tmp_path}/{name}", keys).read()
        assert_same_rows(collect_rows(stored_df), collect_rows(expected_df))


def test_writer_expires_only_its_own_commits_and_retains_consumed_keys(spark, tmp_path):
    def make_writer() -> KeyedTable:
        return KeyedTable(
            spark, str(tmp_path), spark.range(1).schema, ["id"], commits_per_snapshot=3
        )

    previous_writer = make_writer()
    current_writer = make_writer()
    for index in range(11):
        batch_df = spark.range(index, index + 1, numPartitions=1)
        (current_writer if index else previous_writer).upsert(
            f"load-{index}", batch_df, consumed=batch_df
        )
    expected_ids = [(index,) for index in range(11)]
    assert (
        collect_values(make_writer().read(), "id")
        == collect_values(make_writer().consumed(batch_df.schema), "id")
        == expected_ids
    )
    generations = sorted(
        int(path.name.partition(".")[0]) for path in tmp_path.glob("0*")
    )
    assert generations == [0, 2, 2, 2, 3, 3]
