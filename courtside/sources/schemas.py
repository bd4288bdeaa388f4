"""Schemas of the landing tables and published results, as column name-to-type mappings."""

from collections.abc import Mapping

Columns = Mapping[str, str]

SCHEDULES: Columns = {
    "game_id": "bigint",
    "sport": "string",
    "season": "int",
    "season_type": "int",
    "game_date": "date",
    "game_time": "timestamp",
    "neutral_site": "boolean",
    "home_id": "bigint",
    "away_id": "bigint",
    "home_conference_id": "bigint",
    "away_conference_id": "bigint",
    "home_score": "int",
    "away_score": "int",
    "home_winner": "boolean",
    "away_winner": "boolean",
    "status_type_completed": "boolean",
    "status_type_name": "string",
    "status_period": "int",
    "attendance": "int",
    "notes": "string",
}

RELEASES: Columns = {"release_id": "bigint", "released_at": "timestamp", **SCHEDULES}

DOCUMENTS: Columns = {
    "snapshot_id": "bigint",
    "sport": "string",
    "group_id": "bigint",
    "fetched_at": "timestamp",
    "landed_at": "timestamp",
    "http_status": "int",
    "body": "string",
}

TEAMS: Columns = {"team_id": "bigint", "team_name": "string"}

TEAM_DIRECTORY: Columns = {**TEAMS, "abbreviation": "string"}

CONFERENCES: Columns = {"conference_id": "bigint", "conference_name": "string"}

# The fields of a published team record, in the order in which clients receive them.
RECORD_FIELDS: Columns = {
    "team_id": "bigint",
    "conference_id": "bigint",
    "wins": "bigint",
    "home_wins": "bigint",
    "road_wins": "bigint",
    "conf_wins": "bigint",
    "home_games": "bigint",
    "road_games": "bigint",
    "conf_games": "bigint",
    "total_games": "bigint",
    "losses": "bigint",
    "home_losses": "bigint",
    "road_losses": "bigint",
    "conf_losses": "bigint",
    "overall_display": "string",
    "home_display": "string",
    "road_display": "string",
    "conf_display": "string",
    "win_pct": "double",
    "conf_win_pct": "double",
}

# The fields of a published scoreboard game, in the order in which clients receive them.
GAME_FIELDS: Columns = {
    "game_id": "string",
    "home_team_id": "string",
    "away_team_id": "string",
    "home_score": "string",
    "away_score": "string",
    "period": "bigint",
    "status": "string",
}


def ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
