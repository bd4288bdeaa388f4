"""Per-team season metrics: recent form, improvement, rest splits and projected records."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.records import is_true, format_record, win_odds, win_pct
from courtside.functions.text import regulation_periods
from courtside.keys import SEASON_KEY, TEAM_KEY
from courtside.operators import games
from courtside.operators.ranking import with_rank
from courtside.operators.relational import high_cardinality_first, sums, zero_filled
from courtside.operators.team_facts import TeamFacts
from courtside.operators.timeline import Timeline
from courtside.workspace import materialize, materialize_with_count

RECENT_GAMES = 10
FULL_REST_DAYS = 7


def _dated_team_games(schedules: DataFrame) -> DataFrame:
    dated_games = games.filter_completed_games(schedules).filter(
        F.col("game_date").isNotNull()
    )
    return games.known_team_games(dated_games).withColumn("won", is_true("won"))


def team_form(schedules: DataFrame) -> DataFrame:
    """Compute each team's current and longest streaks, and its record over the last ten games."""
    outcomes = (
        _dated_team_games(schedules)
        .groupBy(*TEAM_KEY, F.unix_date("game_date").alias("day"), "game_id", "won")
        .agg(F.count("*").alias("games"))
    )
    later_game_count = F.col("games_from_end") - F.col("games")
    recent_count = F.least(
        F.col("games"), F.greatest(RECENT_GAMES - later_game_count, F.lit(0))
    )
    streaks = (
        Timeline.of(outcomes, TEAM_KEY, ["day", "game_id", "won"])
        .reversed()
        .running_sum("games_from_end", F.col("games"))
        .run_number("streaks_from_end", "won")
        .rows.groupBy(*TEAM_KEY, "streaks_from_end", "won")
        .agg(*sums("games"), F.sum(recent_count).alias("recent"))
    )
    won = F.col("won")

    def value_or_zero(condition: Column, col_name: str) -> Column:
        return F.when(condition, F.col(col_name)).otherwise(0)

    streak_type = F.when(F.min_by(won, "streaks_from_end"), "W").otherwise("L")
    streak_length = F.min_by("games", "streaks_from_end").cast("string")
    return streaks.groupBy(*TEAM_KEY).agg(
        *sums("games"),
        F.concat(streak_type, streak_length).alias("current_streak"),
        F.max(value_or_zero(won, "games")).alias("longest_win_streak"),
        F.max(value_or_zero(~won, "games")).alias("longest_loss_streak"),
        format_record(
            F.sum(value_or_zero(won, "recent")), F.sum(value_or_zero(~won, "recent"))
        ).alias("last_ten"),
    )


def situational_records(schedules: DataFrame) -> DataFrame:
    """Compute each team's home, neutral-site, road and overtime records."""
    won = is_true("won")
    is_neutral = is_true("neutral_site")
    situations = {
        "own_court": F.col("is_home") & ~is_neutral,
        "neutral_court": is_neutral,
        "opponent_court": ~F.col("is_home") & ~is_neutral,
        "overtime": F.col("status_period") > regulation_periods(),
    }
    record_cols = (
        format_record(F.count_if(condition & won), F.count_if(condition & ~won)).alias(
            name
        )
        for name, condition in situations.items()
    )
    return (
        games.known_team_games(games.filter_completed_games(schedules))
        .groupBy(*TEAM_KEY)
        .agg(*record_cols)
    )


def season_over_season(schedules: DataFrame) -> DataFrame:
    """Compare each record with the previous season's and rank by gain in win-loss differential."""
    prev_season_window = (
        Window.partitionBy("sport", "team_id").orderBy("season").rangeBetween(-1, -1)
    )
    comparison = (
        games.season_records(schedules)
        .withColumns(
            {
                f"previous_{c}": F.max(c).over(prev_season_window)
                for c in ("wins", "losses")
            }
        )
        .withColumn(
            "improvement", F.expr("(wins - losses) - (previous_wins - previous_losses)")
        )
    )
    return with_rank(comparison, SEASON_KEY, ["improvement"], "place").select(
        *comparison.columns,
        F.when(F.col("improvement").isNotNull(), F.col("place")).alias(
            "improvement_rank"
        ),
    )


def rest_day_splits(schedules: DataFrame) -> DataFrame:
    """Compute home and away records by days since the last game, capped at ``FULL_REST_DAYS``."""
    window = Window.partitionBy(high_cardinality_first(*TEAM_KEY)).orderBy("day")
    rest_days = F.col("day") - F.max("day").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        _dated_team_games(schedules)
        .groupBy(*TEAM_KEY, F.unix_date("game_date").alias("day"), "is_home")
        .agg(F.count("*").alias("games"), *games.win_loss_counts())
        .withColumn(
            "days_since",
            F.when(rest_days > FULL_REST_DAYS, FULL_REST_DAYS).otherwise(rest_days),
        )
        .groupBy(*SEASON_KEY, "is_home", "days_since")
        .agg(*sums("games", "wins", "losses"))
        .withColumn("win_pct", win_pct("wins", "losses"))
        .drop("losses")
    )


def projected_records(schedules: DataFrame) -> DataFrame:
    """Project each team's final record by adding expected wins and losses in its remaining games.

    A team's odds are (wins + 1) / (losses + 1), and its win probability is
    odds / (odds + opponent_odds).
    """
    records, team_count = materialize_with_count(games.season_records(schedules))
    odds_lookup = TeamFacts(
        records.select(*TEAM_KEY, win_odds().alias("odds")), team_count
    )
    upcoming = games.team_games(
        schedules.filter(games.is_upcoming() & games.has_two_teams())
    )
    odds, opponent_odds = (
        F.coalesce(name, F.lit(1.0)) for name in ("odds", "opponent_odds")
    )
    expected_results = (
        odds_lookup.for_both(
            materialize(upcoming.groupBy(*TEAM_KEY, "opponent_id").count()), "left"
        )
        .groupBy(*TEAM_KEY)
        .agg(
            F.sum("count").alias("games_left"),
            F.sum(F.col("count") * odds / (odds + opponent_odds)).alias("wins_to_come"),
            F.sum(F.col("count") * opponent_odds / (odds + opponent_odds)).alias(
                "losses_to_come"
            ),
        )
    )
    count_cols = ("wins", "losses", "games_left")
    return (
        records.join(expected_results, list(TEAM_KEY), "full")
        .transform(zero_filled, *count_cols, "wins_to_come", "losses_to_come")
        .select(
            *TEAM_KEY,
            *count_cols,
            (F.col("wins") + F.col("wins_to_come")).alias("projected_wins"),
            (F.col("losses") + F.col("losses_to_come")).alias("projected_losses"),
        )
    )
