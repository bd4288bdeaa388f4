"""Filter schedule rows and unpivot games into team-games (one row per team per game)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from courtside.functions.records import is_true
from courtside.keys import SEASON_KEY, TEAM_KEY
from courtside.operators.skew import make_skew_partitioner

# Columns of a completed game that are required to compute standings.
RESULT_COLUMNS = (
    "game_id",
    "home_id",
    "away_id",
    "home_winner",
    "away_winner",
    "home_conference_id",
    "away_conference_id",
)

TEAM_GAME_COLUMNS = (
    "game_id",
    "team_id",
    "opponent_id",
    "is_home",
    "won",
    "conference_id",
    "opponent_conference_id",
)

# Maps each team-game column to its source columns for the (home, away) rows.
_SIDE_COLUMN_MAP = {
    "team_id": ("home_id", "away_id"),
    "opponent_id": ("away_id", "home_id"),
    "won": ("home_winner", "away_winner"),
    "conference_id": ("home_conference_id", "away_conference_id"),
    "opponent_conference_id": ("away_conference_id", "home_conference_id"),
    "scored": ("home_score", "away_score"),
    "allowed": ("away_score", "home_score"),
}


def is_completed() -> Column:
    return is_true("status_type_completed")


def is_upcoming() -> Column:
    return F.col("status_type_name").eqNullSafe("scheduled") & ~is_completed()


def has_two_teams() -> Column:
    return F.col("home_id") != F.col("away_id")


def has_one_winner() -> Column:
    return is_true("home_winner") != is_true("away_winner")


def has_scores() -> Column:
    return (F.col("home_score") > 0) & (F.col("away_score") > 0)


def is_decided() -> Column:
    return is_completed() & has_two_teams() & has_one_winner()


def is_conference_game() -> Column:
    return F.col("home_conference_id") == F.col("away_conference_id")


def involves_conference(conference_id: int) -> Column:
    home = F.col("home_conference_id")
    away = F.col("away_conference_id")
    return (home == conference_id) | (away == conference_id)


def filter_completed_games(schedules: DataFrame) -> DataFrame:
    """Keep rows marked as completed, excluding null statuses. Does not deduplicate."""
    return schedules.filter("status_type_completed")


def filter_scored_games(schedules: DataFrame) -> DataFrame:
    """Keep completed games where both teams have a positive score."""
    return filter_completed_games(schedules).filter(has_scores())


def filter_decided_games(schedules: DataFrame) -> DataFrame:
    """Keep completed games with two teams and exactly one winner; add ``winner_id`` and ``loser_id``."""
    home_won = is_true("home_winner")
    return schedules.filter(is_decided()).withColumns(
        {
            "winner_id": F.when(home_won, F.col("home_id")).otherwise(F.col("away_id")),
            "loser_id": F.when(home_won, F.col("away_id")).otherwise(F.col("home_id")),
        }
    )


def select_game_columns(
    games: DataFrame, keys: Sequence[str] = SEASON_KEY
) -> DataFrame:
    return games.select(*keys, *RESULT_COLUMNS)


def _with_side_columns(games: DataFrame, is_home: Column) -> DataFrame:
    available_cols = set(games.columns)
    return games.withColumn("is_home", is_home).withColumns(
        {
            name: F.when(F.col("is_home"), F.col(home_source)).otherwise(
                F.col(away_source)
            )
            for name, (home_source, away_source) in _SIDE_COLUMN_MAP.items()
            if {home_source, away_source} <= available_cols
        }
    )


def to_home_games(games: DataFrame) -> DataFrame:
    """Return the home team's row for each game; see ``team_games``."""
    return _with_side_columns(games, F.lit(True))


def to_away_games(games: DataFrame) -> DataFrame:
    """Return the away team's row for each game; see ``team_games``."""
    return _with_side_columns(games, F.lit(False))


def team_games(games: DataFrame) -> DataFrame:
    """Unpivot each game into a home row and an away row in a single scan.

    Adds ``is_home`` and a team-relative column for each home/away column pair in ``games``.
    ``won`` is the team's own winner flag, not the negation of its opponent's, so it may be null.
    """
    return _with_side_columns(games, F.explode(F.lit([True, False])))


def known_team_games(games: DataFrame) -> DataFrame:
    """Return team-games with a non-null ``team_id``."""
    return team_games(games).filter(F.col("team_id").isNotNull())


def result_sides(results: DataFrame) -> DataFrame:
    """Unpivot ``winner_id`` and ``loser_id`` into two rows of ``team_id``, ``opponent_id``, ``won``."""
    stack_args = "winner_id, loser_id, true, loser_id, winner_id, false"
    return results.selectExpr(
        "*", f"stack(2, {stack_args}) AS (team_id, opponent_id, won)"
    )


def flag_conference_games(df: DataFrame) -> DataFrame:
    """Add ``is_conf_game`` to team-games. It is null, not true, when neither team has a conference."""
    same_conference = F.col("conference_id") == F.col("opponent_conference_id")
    return df.withColumn("is_conf_game", same_conference)


def win_loss_counts(prefix: str = "", among: Column | None = None) -> list[Column]:
    """Return ``wins`` and ``losses`` aggregates over team-games. A null ``won`` counts as a loss."""
    won = is_true("won")
    condition = F.lit(True) if among is None else among
    return [
        F.count_if(condition & won).alias(f"{prefix}wins"),
        F.count_if(condition & ~won).alias(f"{prefix}losses"),
    ]


def matchup_counts() -> list[Column]:
    """Return ``games``, ``wins``, ``losses`` and ``road_wins`` aggregates over team-games."""
    road_wins = F.count_if(is_true("won") & ~F.col("is_home"))
    return [
        F.count("*").alias("games"),
        *win_loss_counts(),
        road_wins.alias("road_wins"),
    ]


def season_records(schedules: DataFrame) -> DataFrame:
    """Count wins and losses per team and season, regardless of conference."""
    return (
        known_team_games(filter_completed_games(schedules))
        .groupBy(*TEAM_KEY)
        .agg(*win_loss_counts())
    )


def group_by_opponent(games: DataFrame) -> GroupedData:
    """Group team-games by team and opponent, keeping each team in one partition if it fits.

    Few matchups repeat often, so map-side aggregation would hold a whole file in memory for little gain.
    """
    team_games_df = team_games(games)
    partition_by_team = make_skew_partitioner(team_games_df, TEAM_KEY, ["opponent_id"])
    return partition_by_team(team_games_df).groupBy(*TEAM_KEY, "opponent_id")


def opponent_records(schedules: DataFrame) -> DataFrame:
    """Compute ``matchup_counts`` for each team and opponent over decided games."""
    return group_by_opponent(filter_decided_games(schedules)).agg(*matchup_counts())
