"""Aggregate schedules into team records and conference standings.

``keys`` are the grouping columns that identify a competition. With ``keys=()`` the input is one
season of one sport, and the output has only the twenty published record fields.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.json_text import to_compact_json
from courtside.functions.records import difference, is_true, format_record, win_pct
from courtside.keys import CONFERENCE_KEY, DEFAULT_CONFERENCE_ID, SEASON_KEY
from courtside.operators import games
from courtside.operators.ranking import with_rank
from courtside.operators.relational import sums
from courtside.sources.schemas import RECORD_FIELDS

NEEDED_COLUMNS = (*SEASON_KEY, *games.RESULT_COLUMNS, "status_type_completed")
RECORD_COUNTS = ("wins", "losses", "conf_wins", "conf_losses")
STANDING_SCORES = ("conf_win_pct", "win_pct")
INDICATORS = (
    "wins",
    "home_wins",
    "road_wins",
    "conf_wins",
    "home_games",
    "road_games",
    "conf_games",
)

# Maps each display column to its games, wins and losses columns.
SPLITS = {
    "overall_display": ("total_games", "wins", "losses"),
    "home_display": ("home_games", "home_wins", "home_losses"),
    "road_display": ("road_games", "road_wins", "road_losses"),
    "conf_display": ("conf_games", "conf_wins", "conf_losses"),
}

# A payload chunk spans this many low bits of the team id, so it has at most 16,384 records.
_CHUNK_ID_BITS = 14


def outcome_indicators(sides: DataFrame) -> DataFrame:
    """Add the ``INDICATORS`` columns to each team-game as non-null 0/1 flags."""
    won = is_true("won")
    splits = {
        "home": F.col("is_home"),
        "road": ~F.col("is_home"),
        "conf": is_true("is_conf_game"),
    }
    flags = {
        "wins": won,
        **{f"{split}_wins": won & condition for split, condition in splits.items()},
        **{f"{split}_games": condition for split, condition in splits.items()},
    }
    return sides.withColumns(
        {name: flag.cast("tinyint") for name, flag in flags.items()}
    )


def team_totals(indicators: DataFrame, keys: Sequence[str] = SEASON_KEY) -> DataFrame:
    """Sum the indicators per team and conference. A team listed in two conferences has two rows."""
    return indicators.groupBy(*keys, "team_id", "conference_id").agg(
        *sums(*INDICATORS), F.count("*").alias("total_games")
    )


def with_losses(totals: DataFrame) -> DataFrame:
    return totals.withColumns(
        {losses: difference(played, wins) for played, wins, losses in SPLITS.values()}
    )


def with_displays(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            display: format_record(wins, losses)
            for display, (_, wins, losses) in SPLITS.items()
        }
    )


def with_win_pcts(counts: DataFrame) -> DataFrame:
    return counts.withColumns(
        {
            "win_pct": win_pct("wins", "losses"),
            "conf_win_pct": win_pct("conf_wins", "conf_losses"),
        }
    )


def filter_conference(rows: DataFrame, conference_id: int | None) -> DataFrame:
    """Filter to one conference's teams, regardless of opponent. ``None`` disables the filter."""
    return (
        rows
        if conference_id is None
        else rows.filter(F.col("conference_id") == conference_id)
    )


def team_game_log(schedules: DataFrame, keys: Sequence[str] = SEASON_KEY) -> DataFrame:
    """Return two rows per completed game: one for the home team and one for the away team."""
    results = games.select_game_columns(games.filter_completed_games(schedules), keys)
    team_games = games.team_games(results).select(*keys, *games.TEAM_GAME_COLUMNS)
    return games.flag_conference_games(team_games)


def team_records(
    schedules: DataFrame,
    conference_id: int | None = None,
    keys: Sequence[str] = SEASON_KEY,
) -> DataFrame:
    """Compute unsorted overall, home, road and conference records. Supports streaming input."""
    if conference_id is not None:
        # Spark cannot push the team-level filter below the home/away unpivot, so filter the scan.
        schedules = schedules.filter(games.involves_conference(conference_id))
    return (
        team_game_log(schedules, keys)
        .transform(filter_conference, conference_id)
        .transform(outcome_indicators)
        .transform(team_totals, keys)
        .transform(with_losses)
        .transform(with_displays)
        .transform(with_win_pcts)
        .select(*keys, *RECORD_FIELDS)
    )


def with_standing(records: DataFrame, keys: Sequence[str] = SEASON_KEY) -> DataFrame:
    """Add each team's conference rank. Teams with equal rounded win percentages share a rank."""
    return with_rank(records, [*keys, "conference_id"], STANDING_SCORES)


def table_order() -> list[Column]:
    """Return ascending sort keys that put the best record first and break ties by id."""
    return [
        *(-F.col(score) for score in STANDING_SCORES),
        F.col("team_id"),
        F.col("conference_id"),
    ]


def sort_standings(records: DataFrame, keys: Sequence[str] = SEASON_KEY) -> DataFrame:
    return records.orderBy(*keys, *table_order())


def standings(
    schedules: DataFrame,
    conference_id: int | None = DEFAULT_CONFERENCE_ID,
    keys: Sequence[str] = SEASON_KEY,
) -> DataFrame:
    """Return a conference's standings in display order."""
    return sort_standings(team_records(schedules, conference_id, keys), keys)


def _concat_json_in_order(
    rows: DataFrame, keys: Sequence[str], sort_key: Column
) -> DataFrame:
    fragments = F.sort_array(F.collect_list(F.struct(sort_key, "json")))["json"]
    return rows.groupBy(*keys).agg(
        *sums("team_count"), F.array_join(fragments, ",").alias("json")
    )


def payload_chunks(records: DataFrame) -> DataFrame:
    """Serialize each conference's standings to JSON chunks, keyed by scores and team id range."""
    chunk_key = F.struct(*table_order()[:2], F.shiftright("team_id", _CHUNK_ID_BITS))
    serialized = records.withColumns(
        {
            "chunk": chunk_key,
            "json": to_compact_json(F.struct(*RECORD_FIELDS)),
            "team_count": F.lit(1),
        }
    )
    return _concat_json_in_order(
        serialized, [*CONFERENCE_KEY, "chunk"], F.col("team_id")
    )


def conference_payloads(records: DataFrame) -> DataFrame:
    """Return one row per conference, with its standings as a JSON array string in ``payload``.

    Large conferences are sorted and serialized in parallel; the last step only concatenates chunks.
    """
    merged = _concat_json_in_order(
        payload_chunks(records), CONFERENCE_KEY, F.col("chunk")
    )
    payload = F.concat(F.lit("["), "json", F.lit("]")).alias("payload")
    return merged.select(*CONFERENCE_KEY, "team_count", payload)
