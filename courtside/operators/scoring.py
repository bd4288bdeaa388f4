"""Statistics derived from final scores: team scoring, home advantage and margin distributions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.records import is_true
from courtside.keys import SEASON_KEY, TEAM_KEY
from courtside.operators import games
from courtside.operators.relational import all_not_null, sums

CLOSE_GAME_POINTS = 5
PYTHAGOREAN_EXPONENT = 11.5
MARGIN_PERCENTILES = (50, 90, 99)
PROFILE_COLUMNS = ("home_scored", "home_allowed", "away_scored", "away_allowed")

_HOME_CONFERENCE_KEYS = (*SEASON_KEY, "home_conference_id")


def team_scoring(schedules: DataFrame) -> DataFrame:
    """Compute each team's point totals, median margin, close games and Pythagorean expected wins."""
    margin = F.col("scored") - F.col("allowed")
    is_close = F.abs(margin) <= CLOSE_GAME_POINTS
    loss_odds = F.pow(
        F.col("points_against") / F.col("points_for"), PYTHAGOREAN_EXPONENT
    )
    return (
        games.known_team_games(games.filter_scored_games(schedules))
        .groupBy(*TEAM_KEY)
        .agg(
            F.count("*").alias("games"),
            F.count_if("won").alias("wins"),
            F.sum("scored").alias("points_for"),
            F.sum("allowed").alias("points_against"),
            # Spark keeps one counter per distinct margin, so the exact median needs little memory.
            F.median(margin).alias("median_margin"),
            F.count_if(is_close).alias("close_games"),
            F.count_if(is_close & F.col("won")).alias("close_wins"),
        )
        .withColumn("expected_wins", F.col("games") / (1 + loss_odds))
    )


def scoring_profiles(schedules: DataFrame) -> DataFrame:
    """Compute mean points scored and allowed at home and away, for teams that have played both."""
    is_home = F.col("is_home")
    means = (
        F.avg(F.when(condition, F.col(points))).alias(f"{side}_{points}")
        for side, condition in (("home", is_home), ("away", ~is_home))
        for points in ("scored", "allowed")
    )
    team_games = games.known_team_games(games.filter_scored_games(schedules))
    return (
        team_games.groupBy(*TEAM_KEY).agg(*means).filter(all_not_null(*PROFILE_COLUMNS))
    )


def home_advantage(schedules: DataFrame) -> DataFrame:
    """Compute home win share and mean margin by conference with rollups, excluding neutral sites."""
    margin = F.when(games.has_scores(), F.col("home_score") - F.col("away_score"))
    # The rollup copies each input row once per grain, so pre-aggregate the games first.
    by_conference = (
        games.filter_completed_games(schedules)
        .filter(~is_true("neutral_site"))
        .groupBy(*_HOME_CONFERENCE_KEYS)
        .agg(
            F.count("*").alias("games"),
            F.count_if("home_winner").alias("home_wins"),
            F.sum(margin).alias("margin"),
            F.count(margin).alias("scored_games"),
        )
    )
    grain = F.get(
        F.lit(["conference", "season", "sport", "all"]), F.bit_count(F.grouping_id())
    )
    totals = by_conference.rollup(*_HOME_CONFERENCE_KEYS).agg(
        *sums("games", "home_wins"),
        (F.sum("home_wins") / F.sum("games")).alias("home_win_share"),
        F.try_divide(F.sum("margin"), F.sum("scored_games")).alias("mean_margin"),
        grain.alias("grain"),
    )
    return totals.select("grain", *totals.columns[:-1])


def margin_quantiles(schedules: DataFrame) -> DataFrame:
    """Compute percentiles of the winning margin per home conference and per season.

    Margins are small integers, so an exact histogram is no larger than a quantile sketch would be.
    """
    margin = F.abs(F.col("home_score") - F.col("away_score")).alias("margin")
    grouping_sets = [[*_HOME_CONFERENCE_KEYS, "margin"], [*SEASON_KEY, "margin"]]
    grain = F.when(F.grouping("home_conference_id") == 1, "season").otherwise(
        "conference"
    )
    group_window = Window.partitionBy("grain", *_HOME_CONFERENCE_KEYS)
    percentiles = (
        F.min(
            F.when(100 * F.col("up_to") >= p * F.col("total"), F.col("margin"))
        ).alias(f"p{p}")
        for p in MARGIN_PERCENTILES
    )
    return (
        games.filter_scored_games(schedules)
        .select(*_HOME_CONFERENCE_KEYS, margin)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(grain.alias("grain"), F.count("*").alias("games"))
        .withColumn("up_to", F.sum("games").over(group_window.orderBy("margin")))
        .withColumn("total", F.sum("games").over(group_window))
        .groupBy("grain", *_HOME_CONFERENCE_KEYS)
        .agg(*sums("games"), *percentiles)
    )
