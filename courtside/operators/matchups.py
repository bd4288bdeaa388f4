"""Team comparisons: head-to-head series, common opponents, pregame records, and upsets."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.records import is_true
from courtside.keys import GAME_KEY, SEASON_KEY, SIDES, TEAM_KEY
from courtside.operators import games
from courtside.operators.ranking import top_ranked
from courtside.operators.relational import (
    all_not_null,
    deduplicate_sorted,
    high_cardinality_first,
    sums,
    zero_filled,
)
from courtside.operators.skew import make_skew_partitioner, apply_with_single_shuffle
from courtside.operators.team_facts import TeamFacts
from courtside.workspace import materialize

FIXTURE_COLUMNS = (*GAME_KEY, "game_date", "home_id", "away_id")
UPSETS_PER_SEASON = 25
TIERS = 4


def head_to_head_series(schedules: DataFrame) -> DataFrame:
    """Return the all-time series for each pair of teams that have played. ``team_a`` is the lower id."""
    team_a_won = F.col("winner_id") < F.col("loser_id")
    latest_game = F.max(F.struct("season", "game_date", "game_id", "winner_id"))
    series = (
        games.filter_decided_games(schedules)
        .groupBy(
            F.least("home_id", "away_id").alias("team_a"),
            F.greatest("home_id", "away_id").alias("team_b"),
            "sport",
        )
        .agg(
            F.count("*").alias("games"),
            F.count_if(team_a_won).alias("a_wins"),
            F.count_if(~team_a_won).alias("b_wins"),
            F.size(F.collect_set("season")).cast("bigint").alias("seasons"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            latest_game["winner_id"].alias("last_winner_id"),
        )
    )
    return series.select("sport", *series.drop("sport").columns)


def record_by_opponent_tier(schedules: DataFrame) -> DataFrame:
    """Return each team's record by opponent tier, from 1 (won 75 percent or more) to 4."""
    opponent_records = materialize(games.opponent_records(schedules))
    tier = F.greatest(F.ceil(TIERS * F.sum("losses") / F.sum("games")), F.lit(1))
    tiers = TeamFacts.of(
        opponent_records.groupBy(*TEAM_KEY).agg(tier.cast("int").alias("tier"))
    )
    return (
        tiers.for_opponent(opponent_records)
        .transform(make_skew_partitioner(opponent_records, TEAM_KEY, ["opponent_id"]))
        .groupBy(*TEAM_KEY, "opponent_tier")
        .agg(*sums("wins", "losses", "road_wins"), F.count("*").alias("opponents"))
    )


def common_opponents(schedules: DataFrame) -> DataFrame:
    """Return both teams' records against their common opponents for each upcoming matchup.

    Only the shorter of the two opponent lists is expanded and then joined to the other team's
    records, so a team with very many opponents does not cause join fan-out in its matchups.
    """
    matchup_keys = (*SEASON_KEY, "home_id", "away_id")
    opponent_records = materialize(
        games.opponent_records(schedules).drop("games", "road_wins")
    )
    opponent_counts = opponent_records.groupBy(*TEAM_KEY).count()

    matchups = schedules.filter(games.is_upcoming() & games.has_two_teams()).select(
        *matchup_keys
    )
    matchups = matchups.distinct()
    for side in SIDES:
        counts = opponent_counts.toDF(*SEASON_KEY, f"{side}_id", f"{side}_met")
        matchups = matchups.join(
            counts, high_cardinality_first(*SEASON_KEY, f"{side}_id"), "left"
        )

    def pick_by_shorter_list(if_home: str, if_away: str) -> Column:
        home_is_shorter = F.zeroifnull("home_met") <= F.zeroifnull("away_met")
        return F.when(home_is_shorter, F.col(if_home)).otherwise(F.col(if_away))

    def prefix_records(role: str) -> DataFrame:
        return opponent_records.toDF(
            *SEASON_KEY, f"{role}_id", "opponent_id", f"{role}_wins", f"{role}_losses"
        )

    def sum_common_results(if_home: str, if_away: str) -> Column:
        is_common = F.col("long_wins").isNotNull()
        return F.sum(
            F.when(is_common, pick_by_shorter_list(if_home, if_away)).otherwise(0)
        )

    return (
        matchups.withColumn("short_id", pick_by_shorter_list("home_id", "away_id"))
        .withColumn("long_id", pick_by_shorter_list("away_id", "home_id"))
        .join(
            prefix_records("short"),
            high_cardinality_first(*SEASON_KEY, "short_id"),
            "left",
        )
        .join(
            prefix_records("long"),
            high_cardinality_first(*SEASON_KEY, "long_id", "opponent_id"),
            "left",
        )
        .groupBy(*matchup_keys)
        .agg(
            F.count("long_wins").alias("common_opponents"),
            sum_common_results("short_wins", "long_wins").alias("home_team_wins"),
            sum_common_results("short_losses", "long_losses").alias("home_team_losses"),
            sum_common_results("long_wins", "short_wins").alias("away_team_wins"),
            sum_common_results("long_losses", "short_losses").alias("away_team_losses"),
        )
    )


def sum_earlier_days(days: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace the ``names`` columns with season-to-date sums that exclude the current day.

    ``days`` must have one row per team and day.
    """
    team_window = Window.partitionBy(high_cardinality_first(*TEAM_KEY)).orderBy(
        "game_date"
    )
    prior_days_window = team_window.rowsBetween(Window.unboundedPreceding, -1)
    totals = days.withColumns(
        {name: F.sum(name).over(prior_days_window) for name in names}
    )
    return zero_filled(totals, *names)


def cumulative_totals_before_day(
    team_games: DataFrame, measures: Mapping[str, Column], **same_day_aggs: Column
) -> DataFrame:
    """Return season-to-date sums of ``measures`` per team and game date, excluding that date.

    One sort by team and date serves both the daily sums and the running total. Hot team keys are
    pre-aggregated by day before the shuffle instead, so they sort at most one row per day of the
    season. Null measures are ignored. ``same_day_aggs`` aggregate only that date's team-games.
    """
    daily_aggs = {
        name: F.sum(measure) for name, measure in measures.items()
    } | same_day_aggs
    team_window = Window.partitionBy(high_cardinality_first(*TEAM_KEY)).orderBy(
        "game_date"
    )
    same_day_window = team_window.rangeBetween(Window.currentRow, Window.currentRow)

    def aggregate_with_window(df: DataFrame) -> DataFrame:
        agg_columns = (
            agg.over(same_day_window).alias(name) for name, agg in daily_aggs.items()
        )
        daily_totals = deduplicate_sorted(
            df.select(*TEAM_KEY, "game_date", *agg_columns), team_window
        )
        return sum_earlier_days(daily_totals, list(measures))

    def aggregate_with_group_by(df: DataFrame) -> DataFrame:
        agg_columns = (agg.alias(name) for name, agg in daily_aggs.items())
        return sum_earlier_days(
            df.groupBy(*TEAM_KEY, "game_date").agg(*agg_columns), list(measures)
        )

    valid_games = team_games.filter(all_not_null("team_id", "game_date"))
    return apply_with_single_shuffle(
        valid_games, TEAM_KEY, aggregate_with_window, hot_steps=aggregate_with_group_by
    )


def join_both_teams(
    fixtures: DataFrame, daily_stats: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a table keyed by team and day once per side, as ``home_team_*`` and ``away_team_*``.

    If it has the ``plays_home`` and ``plays_away`` flags, they pre-filter the input of each join.
    """
    flags = {
        side: f"plays_{side}"
        for side in SIDES
        if f"plays_{side}" in daily_stats.columns
    }
    value_columns = daily_stats.drop(*TEAM_KEY, "game_date", *flags.values()).columns
    daily_stats = materialize(daily_stats)
    for side in SIDES:
        renames = {
            "team_id": f"{side}_id",
            **{name: f"{side}_team_{name}" for name in value_columns},
        }
        join_keys = high_cardinality_first(*SEASON_KEY, f"{side}_id", "game_date")
        side_stats = daily_stats.filter(flags.get(side, "true")).drop(*flags.values())
        fixtures = fixtures.join(side_stats.withColumnsRenamed(renames), join_keys, how)
    return fixtures


def _distinct_fixtures(schedules: DataFrame) -> DataFrame:
    """Return distinct fixtures without nulls, partitioned and sorted to join on home team and date."""
    # With the date first, adjacent rows share most of their key and compress well in the next shuffle.
    partition_keys = ["game_date", *SEASON_KEY, "home_id"]
    dedup_window = Window.partitionBy(partition_keys).orderBy("game_id", "away_id")
    return apply_with_single_shuffle(
        schedules.filter(all_not_null(*FIXTURE_COLUMNS)).select(*FIXTURE_COLUMNS),
        partition_keys,
        lambda df: deduplicate_sorted(df, dedup_window),
        hot_steps=lambda df: df.distinct(),
    )


def pregame_records(schedules: DataFrame) -> DataFrame:
    """Return every game, played or not, with both teams' records as of the previous day."""
    won = is_true("won")
    completed = games.is_completed()
    records = cumulative_totals_before_day(
        games.team_games(schedules),
        {
            "wins": (completed & won).cast("int"),
            "losses": (completed & ~won).cast("int"),
        },
        plays_home=F.bool_or("is_home"),
        plays_away=F.bool_or(~F.col("is_home")),
    )
    return join_both_teams(_distinct_fixtures(schedules), records).select(
        *FIXTURE_COLUMNS,
        "home_team_wins",
        "home_team_losses",
        "away_team_wins",
        "away_team_losses",
    )


def biggest_upsets(
    schedules: DataFrame, max_rank: int = UPSETS_PER_SEASON
) -> DataFrame:
    """Return each season's top upsets, ranked by the winner's pregame deficit in wins minus losses."""
    result_columns = (*GAME_KEY, "game_date", "winner_id", "loser_id")
    results = materialize(
        games.filter_decided_games(schedules)
        .filter(all_not_null(*result_columns))
        .select(*result_columns)
        .distinct()
    )
    balance_delta = F.when(F.col("won"), 1).otherwise(-1)
    balances = materialize(
        cumulative_totals_before_day(
            games.result_sides(results), {"balance": balance_delta}
        )
    )
    for role in ("winner", "loser"):
        role_balances = balances.toDF(
            *SEASON_KEY, f"{role}_id", "game_date", f"{role}_balance"
        )
        results = results.join(
            role_balances,
            high_cardinality_first(*SEASON_KEY, f"{role}_id", "game_date"),
        )
    gap = F.col("loser_balance") - F.col("winner_balance")
    upsets = results.filter(gap > 0).select(
        *result_columns, "winner_balance", "loser_balance", gap.alias("gap")
    )
    return top_ranked(upsets, SEASON_KEY, ["gap"], max_rank, "upset_rank")
