"""Elo ratings with one rating period per week."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.times import week_start
from courtside.keys import SEASON_KEY, TEAM_KEY
from courtside.operators import games
from courtside.operators.relational import (
    broadcast_if_small,
    high_cardinality_first,
    sums,
    union_all,
)
from courtside.workspace import (
    checkpoint,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

START_RATING = 1500.0
K_FACTOR = 20
POINTS_PER_TENFOLD_ODDS = 400

# A checkpoint preserves Spark's size estimate, which each week's two joins square. Periodically
# materializing to a table resets the estimate before it grows large enough to slow query planning.
_WEEKS_PER_TABLE = 8


def _update_weekly_ratings(
    ratings: DataFrame, team_count: int, results: DataFrame
) -> DataFrame:
    """Apply one week's results to all ratings. Teams with no games get a null ``week_start``."""
    ratings = ratings.select(*TEAM_KEY, "rating")
    for role in ("winner", "loser"):
        role_ratings = ratings.toDF(*SEASON_KEY, f"{role}_id", f"{role}_rating")
        join_keys = high_cardinality_first(*SEASON_KEY, f"{role}_id")
        results = results.join(broadcast_if_small(role_ratings, team_count), join_keys)
    scaled_diff = (
        F.col("winner_rating") - F.col("loser_rating")
    ) / POINTS_PER_TENFOLD_ODDS
    rating_gain = F.col("games") * K_FACTOR / (1 + F.pow(10.0, scaled_diff))
    rating_changes = results.withColumn("gain", rating_gain).selectExpr(
        *SEASON_KEY,
        "week_start",
        "games",
        "stack(2, winner_id, games, gain, loser_id, 0L, -gain) AS (team_id, wins, rating)",
    )
    return (
        ratings.unionByName(rating_changes, allowMissingColumns=True)
        .groupBy(*TEAM_KEY)
        .agg(F.max("week_start").alias("week_start"), *sums("games", "wins", "rating"))
    )


def elo_ratings(schedules: DataFrame) -> DataFrame:
    """Compute each team's rating after every week it played, starting each season at 1500.

    Weeks are sequential but seasons are independent, so each iteration processes the n-th week of
    every season. The iteration count equals the number of weeks in the longest season.
    """
    results = (
        games.filter_decided_games(schedules)
        .filter(F.col("game_date").isNotNull())
        .select(
            *SEASON_KEY,
            week_start("game_date").alias("week_start"),
            "winner_id",
            "loser_id",
        )
    )
    week_no = F.row_number().over(Window.partitionBy(*SEASON_KEY).orderBy("week_start"))
    calendar, metrics = materialize_with_metrics(
        results.select(*SEASON_KEY, "week_start")
        .distinct()
        .withColumn("week_no", week_no),
        weeks=F.coalesce(F.max("week_no"), F.lit(1)),
    )
    # Sort by week so that each iteration can skip the Parquet pages of other weeks.
    results = materialize(
        results.groupBy(*results.columns)
        .agg(F.count("*").alias("games"))
        .join(calendar, [*SEASON_KEY, "week_start"])
        .sortWithinPartitions("week_no")
    )
    teams = results.select(
        *SEASON_KEY, F.explode(F.array("winner_id", "loser_id")).alias("team_id")
    )
    ratings, team_count = materialize_with_count(
        teams.distinct().withColumn("rating", F.lit(START_RATING))
    )

    history = []
    for week in range(1, metrics["weeks"] + 1):
        persist = checkpoint if week % _WEEKS_PER_TABLE else materialize
        ratings = persist(
            _update_weekly_ratings(
                ratings, team_count, results.filter(F.col("week_no") == week)
            )
        )
        history.append(ratings)
    return union_all(history).filter(F.col("week_start").isNotNull())
