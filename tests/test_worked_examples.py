"""Test jobs against small synthetic seasons with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from courtside.plans.catalog import JOBS
from tests.building import (
    NOON,
    make_document,
    event,
    make_game,
    write_landing_tables,
    make_release,
)
from tests.comparing import collect_values

SCHEDULED_STATUS = {"status_type_completed": False, "status_type_name": "scheduled"}
POSTPONED_STATUS = {"status_type_completed": False, "status_type_name": "postponed"}


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: JOBS[job_name](
        spark, write_landing_tables(tmp_path, **tables)
    )


def minutes_after_noon(minutes: float):
    return NOON + timedelta(minutes=minutes)


def test_title_race(run):
    rows = [
        make_game(1, 1, 2),
        make_game(2, 1, 3),
        make_game(3, 2, 3),
        make_game(4, 2, 3, **SCHEDULED_STATUS),
    ]
    rows += [make_game(5, 3, 9, away_conference_id=11, **SCHEDULED_STATUS)]
    rows += [make_game(6, 8, 9, home_conference_id=11, away_conference_id=11)]
    title_race_df = run("title_race", schedules=rows)
    assert collect_values(
        title_race_df, "team_id", "conf_wins", "max_wins", "magic_number", "race_state"
    ) == [
        (1, 2, 2, 1, "alive"),
        (2, 1, 2, 2, "alive"),
        (3, 0, 1, 3, "eliminated"),
        (8, 1, 1, 0, "clinched"),
        (9, 0, 0, 2, "eliminated"),
    ]


def test_standings_by_week(run):
    sunday = date(2026, 1, 11)
    monday = date(2026, 1, 26)
    rows = [
        make_game(1, 1, 2, game_date=sunday),
        *[make_game(2, 2, 3, game_date=monday)] * 2,
    ]
    standings_df = run(
        "standings_by_week", schedules=[*rows, make_game(3, 3, 1, game_date=None)]
    )
    assert collect_values(
        standings_df, "week_start", "team_id", "wins", "losses", "standing"
    ) == [
        (date(2026, 1, 5), 1, 1, 0, 1),
        (date(2026, 1, 5), 2, 0, 1, 2),
        (monday, 1, 1, 0, 1),
        (monday, 2, 2, 1, 2),
        (monday, 3, 0, 2, 3),
    ]


def test_live_standings(run):
    rows = [
        make_game(1, 1, 2),
        *(make_game(game_id, 1, 2, **SCHEDULED_STATUS) for game_id in (2, 3, 4)),
    ]
    polls = [
        make_document(
            1, event("1", "10", "99"), event("2", "80", "70"), event("3", "80", "70")
        ),
        make_document(
            2,
            event("2", "9", "70"),
            event("3", "80", "70", "Halftime"),
            event("4", "7", "7"),
        ),
    ]
    standings_df = run("live_standings", schedules=rows, scoreboard_docs=polls)
    assert collect_values(
        standings_df, "team_id", "wins", "losses", "scoreboard_games"
    ) == [
        (1, 1, 1, 1),
        (2, 1, 1, 1),
    ]


def test_team_form(run):
    rows = [
        make_game(day, 1, 2, home_won=result == "W", game_date=date(2026, 1, day))
        for day, result in enumerate("WWWWLLWLLLWW", 1)
    ]
    streak_columns = ("current_streak", "longest_win_streak", "longest_loss_streak")
    assert collect_values(
        run("team_form", schedules=rows[::-1]), "team_id", *streak_columns, "last_ten"
    ) == [
        (1, "W2", 4, 3, "5-5"),
        (2, "L2", 3, 4, "5-5"),
    ]


def test_feed_health(run):
    polls = [
        make_document(1, landed_at=minutes_after_noon(2)),
        make_document(2, body=None, landed_at=minutes_after_noon(3.5)),
        make_document(3, body="<html>"),
        make_document(4, http_status=500),
        make_document(5, body=""),
        make_document(14, body="", group_id=11),
    ]
    metric_columns = (
        "documents",
        "unreadable",
        "late",
        "overtaken",
        "longest_failure_run",
        "stale_seconds",
    )
    assert collect_values(
        run("feed_health", scoreboard_docs=polls), "group_id", *metric_columns
    ) == [
        (10, 5, 3, 1, 1, 2, 600),
        (11, 1, 1, 0, 0, 1, None),
    ]


def test_scoreboard_as_of_tip_off(run):
    rows = [
        make_game(minute, 1, 2, game_time=minutes_after_noon(minute))
        for minute in (5, 10, 35, 40)
    ]
    polls = [
        make_document(10, event("10")),
        make_document(20, event("35"), event("40"), landed_at=minutes_after_noon(40)),
        make_document(30, body=""),
    ]
    snapshots_df = run(
        "scoreboard_as_of_tip_off", schedules=rows, scoreboard_docs=polls
    )
    assert collect_values(
        snapshots_df, "game_id", "snapshot_id", "age_seconds", "game_listed"
    ) == [
        (5, None, None, None),
        (10, 10, 0, True),
        (35, 10, 1500, False),
        (40, 20, 1200, True),
    ]


def test_situational_records(run):
    rows = [
        make_game(1, 1, 2, status_period=4),
        make_game(2, 2, 1, neutral_site=True, status_period=5),
    ]
    records_df = run(
        "situational_records", schedules=[*rows, make_game(3, 2, 1, home_won=False)]
    )
    record_columns = ("own_court", "neutral_court", "opponent_court", "overtime")
    assert collect_values(records_df, "team_id", *record_columns) == [
        (1, "1-0", "0-1", "1-0", "0-1"),
        (2, "0-1", "1-0", "0-1", "1-0"),
    ]


def test_postponement_tracker_uses_latest_release(run):
    rescheduled_fields = {"game_date": date(2026, 1, 12)}
    initial_rows = [
        make_game(game_id, 1, 2, **POSTPONED_STATUS) for game_id in (1, 2, 3, 4)
    ]
    initial_rows += [
        make_game(5, 1, 2, season=2025, **POSTPONED_STATUS),
        make_game(5, 1, 2, season=2025, **rescheduled_fields),
    ]
    release_rows = make_release(
        8,
        make_game(1, 1, 2, **rescheduled_fields),
        make_game(2, 1, 2, **SCHEDULED_STATUS, **rescheduled_fields),
        initial_rows[2],
    )
    release_rows += make_release(7, make_game(3, 1, 2, **rescheduled_fields))
    postponements_df = run(
        "postponement_tracker", schedules=initial_rows, schedule_releases=release_rows
    )
    assert collect_values(postponements_df, "game_id", "outcome", "days_moved") == [
        (1, "played", 7),
        (2, "rescheduled", 7),
        (3, "pending", None),
        (4, "withdrawn", None),
        (5, "played", 7),
    ]


def test_result_publication_lag(run):
    polls = [
        make_document(0, event("2", status="Halftime")),
        make_document(40, *map(event, "123")),
    ]
    release_rows = make_release(1, make_game(2, 1, 2)) + make_release(
        2, make_game(2, 1, 2), make_game(3, 1, 2, **SCHEDULED_STATUS)
    )
    tables = {
        "schedules": [make_game(1, 1, 2)],
        "scoreboard_docs": polls,
        "schedule_releases": release_rows,
    }
    lags_df = run("result_publication_lag", **tables)
    assert collect_values(lags_df, "game_id", "lag_minutes") == [
        (2, 24 * 60 - 40),
        (3, None),
    ]


def test_team_directory_refresh(spark, tmp_path):
    def make_event_with_teams(*teams: tuple) -> dict:
        competitors = [
            {"team": {"id": team_id, "displayName": name}} for team_id, name in teams
        ]
        return {"competitions": [None, {"competitors": competitors}]}

    polls = [
        make_document(
            2,
            make_event_with_teams(
                ("1", "Owls"), (1, " Ówls\t "), ("2", 76), ("04", "Padded"), ("5", " ")
            ),
        ),
        make_document(1, make_event_with_teams(("1", "Older"), ("2", "Two"))),
        make_document(3, make_event_with_teams(("1", None))),
        make_document(4, body="{"),
    ]
    team_names = {1: "Owls", 2: "Two", 3: None}
    teams = [
        {"team_id": team_id, "team_name": name, "abbreviation": f"T{team_id}"}
        for team_id, name in team_names.items()
    ]
    source = write_landing_tables(tmp_path / "in", scoreboard_docs=polls, teams=teams)
    changes_df = JOBS["team_directory_refresh"](spark, source, str(tmp_path))
    assert collect_values(changes_df, *changes_df.columns) == [
        (1, "Ówls\t", "T1", "Owls", "update", 4),
        (2, "Two", "T2", "Two", "keep", 2),
        (3, None, "T3", None, "keep", 0),
        (5, None, None, None, "insert", 1),
    ]
    directory_df = spark.read.parquet(f"{tmp_path}/team_directory")
    assert collect_values(directory_df, *directory_df.columns) == collect_values(
        changes_df, *teams[0]
    )
    report_df = spark.read.parquet(
        f"{tmp_path}/reports/team_directory_refresh_unreadable"
    )
    assert collect_values(report_df, "snapshot_id") == [(4,)]
