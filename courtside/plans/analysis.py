"""Jobs that compute team and matchup statistics from schedules."""

from pyspark.sql import DataFrame, SparkSession

from courtside.operators import matchups, scoring, teams
from courtside.sources.landing import Landing


def team_form(spark: SparkSession, source: str) -> DataFrame:
    """Compute each team's win and loss streaks and its record over the last ten games.

    Returns one row per team and season. Games without a date cannot be ordered and are excluded.
    """
    return teams.team_form(Landing(spark, source).schedules())


def situational_records(spark: SparkSession, source: str) -> DataFrame:
    """Compute each team's home, neutral-site, road and overtime records.

    The published home and road records instead count a neutral-site game as a home game for the
    designated home team.
    """
    return teams.situational_records(Landing(spark, source).schedules())


def season_over_season(spark: SparkSession, source: str) -> DataFrame:
    """Rank teams by improvement in win-loss differential over the previous season.

    Improvement and rank are null for teams that did not play in the immediately preceding season.
    """
    return teams.season_over_season(Landing(spark, source).schedules())


def rest_day_splits(spark: SparkSession, source: str) -> DataFrame:
    """Compute home and away win percentages by days since the last game, capped at seven.

    ``days_since`` is null for a team's first game day of the season.
    """
    return teams.rest_day_splits(Landing(spark, source).schedules())


def team_scoring(spark: SparkSession, source: str) -> DataFrame:
    """Compute each team's scoring statistics, for comparing actual and expected wins.

    Returns points for and against, the median margin, games within five points, and
    ``expected_wins`` by the Pythagorean formula.
    """
    return scoring.team_scoring(Landing(spark, source).schedules())


def home_advantage_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Measure home-court advantage as home win percentage and mean margin.

    ``grain`` is the aggregation level: the home team's ``conference``, ``season``, ``sport`` or
    ``all``. Neutral-site games are excluded.
    """
    return scoring.home_advantage(Landing(spark, source).schedules())


def margin_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute the 50th, 90th and 99th percentiles of the scoring margin.

    ``grain`` is the aggregation level: the home team's ``conference`` or the whole ``season``.
    """
    return scoring.margin_quantiles(Landing(spark, source).schedules())


def head_to_head_series(spark: SparkSession, source: str) -> DataFrame:
    """Summarize each head-to-head series across all seasons: its leader, start and last winner."""
    return matchups.head_to_head_series(Landing(spark, source).schedules())


def record_by_opponent_tier(spark: SparkSession, source: str) -> DataFrame:
    """Split each team's record into four tiers by opponent win percentage."""
    return matchups.record_by_opponent_tier(Landing(spark, source).schedules())


def common_opponents(spark: SparkSession, source: str) -> DataFrame:
    """Compare the teams in each upcoming game by their results against common opponents.

    Returns the number of common opponents and each team's record against them.
    """
    return matchups.common_opponents(Landing(spark, source).schedules())


def pregame_records(spark: SparkSession, source: str) -> DataFrame:
    """Compute both teams' point-in-time records before each game.

    Same-day results are excluded, so the rows can be used as model features without data leakage.
    """
    return matchups.pregame_records(Landing(spark, source).schedules())


def biggest_upsets(spark: SparkSession, source: str) -> DataFrame:
    """Rank each season's top 25 upsets by how far the winner's record trailed the loser's.

    The gap uses win-loss differentials before the day of the game. Ties for 25th are included.
    """
    return matchups.biggest_upsets(Landing(spark, source).schedules())
