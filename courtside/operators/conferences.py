"""Conference tables beyond basic standings: membership, weekly history, title races, matchups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.records import is_true, format_record, win_pct
from courtside.functions.times import week_start
from courtside.keys import CONFERENCE_KEY, GAME_KEY, RECORD_KEY, SPORTS, TEAM_KEY
from courtside.operators import games, standings
from courtside.operators.ranking import top_ranked, with_rank
from courtside.operators.relational import (
    all_not_null,
    deduplicate_sorted,
    high_cardinality_first,
    max_row_per_key,
    most_common,
    sums,
)
from courtside.operators.skew import apply_with_single_shuffle
from courtside.operators.standings import RECORD_COUNTS
from courtside.operators.team_facts import TeamFacts
from courtside.session import unless_set
from courtside.workspace import materialize


def resolve_memberships(schedules: DataFrame) -> DataFrame:
    """Return each team's most frequent conference per season, overriding occasional mislabels."""
    return most_common(games.known_team_games(schedules), TEAM_KEY, "conference_id")


def build_membership_history(schedules: DataFrame) -> DataFrame:
    """Return one row per run of consecutive seasons that a team spent in the same conference."""
    team_window = Window.partitionBy("sport", "team_id").orderBy("season")
    previous_conference = F.lag("conference_id").over(team_window)
    is_continuation = (previous_conference == F.col("conference_id")) & (
        F.lag("season").over(team_window) == F.col("season") - 1
    )
    return (
        resolve_memberships(schedules)
        .withColumns(
            {
                "previous": previous_conference,
                "starts": ~is_continuation.eqNullSafe(True),
            }
        )
        .withColumn("spell", F.count_if("starts").over(team_window))
        .groupBy("sport", "team_id", "conference_id", "spell")
        .agg(
            F.min("season").alias("first_season"),
            F.max("season").alias("last_season"),
            F.min_by("previous", "season").alias("previous_conference_id"),
        )
        .drop("spell")
    )


def _most_frequent_conferences(decided_games: DataFrame) -> TeamFacts:
    """Return the conference under which each team is listed in the most distinct games."""
    team_key = high_cardinality_first(*TEAM_KEY)
    dedup_window = Window.partitionBy(team_key).orderBy("conference_id", "game_id")
    memberships = apply_with_single_shuffle(
        games.team_games(decided_games)
        .select(*RECORD_KEY, "game_id")
        .filter(all_not_null("conference_id")),
        team_key,
        lambda df: most_common(
            deduplicate_sorted(df, dedup_window), team_key, "conference_id"
        ),
        hot_steps=lambda df: most_common(df.distinct(), team_key, "conference_id"),
    )
    # The rows are already sorted after deduplication, so sort aggregation avoids hash tables.
    with unless_set(
        decided_games.sparkSession, {"spark.sql.execution.replaceHashWithSortAgg": True}
    ):
        return TeamFacts.of(memberships)


def compute_cleaned_records(schedules: DataFrame) -> DataFrame:
    """Compute team records from deduplicated decided games, with one conference per team."""
    decided_games = games.filter_decided_games(schedules).filter(
        F.col("game_id").isNotNull()
    )
    memberships = _most_frequent_conferences(decided_games)

    results = max_row_per_key(
        decided_games, GAME_KEY, ["game_time", "winner_id", "loser_id"]
    )
    # Keep one row per game, from the winner's perspective, until both conferences are joined.
    winner_rows = materialize(
        results.drop("game_time").toDF(*GAME_KEY, "team_id", "opponent_id")
    )
    with_conferences = memberships.for_both(
        winner_rows, "left", spread_by=["game_id"]
    ).withColumnsRenamed({"team_id": "winner_id", "opponent_id": "loser_id"})
    won = F.col("won")
    winner_conference = F.col("conference_id")
    loser_conference = F.col("opponent_conference_id")
    same_conference = winner_conference == loser_conference
    team_results = games.result_sides(with_conferences).select(
        *TEAM_KEY,
        "won",
        F.when(won, winner_conference)
        .otherwise(loser_conference)
        .alias("conference_id"),
        F.when(same_conference & won, 1).otherwise(0).alias("conf_wins"),
        F.when(same_conference & ~won, 1).otherwise(0).alias("conf_losses"),
    )
    return team_results.groupBy(*RECORD_KEY).agg(
        *games.win_loss_counts(), *sums("conf_wins", "conf_losses")
    )


def compute_weekly_standings(schedules: DataFrame) -> DataFrame:
    """Compute each conference's standings after every week in which any of its teams played."""
    weekly_counts = materialize(
        games.team_games(games.filter_completed_games(schedules))
        .filter(all_not_null("team_id", "conference_id", "game_date"))
        .groupBy(*RECORD_KEY, week_start("game_date").alias("week_start"))
        .agg(
            *games.win_loss_counts(),
            *games.win_loss_counts("conf_", games.is_conference_game()),
        )
    )
    # The collected arrays are bounded at one entry per week, regardless of conference size.
    conference_weeks = weekly_counts.groupBy(*CONFERENCE_KEY).agg(
        F.collect_set("week_start").alias("weeks")
    )
    week_entries = F.collect_list(F.struct("week_start", F.struct(*RECORD_COUNTS)))
    teams = weekly_counts.groupBy(*RECORD_KEY).agg(
        F.map_from_entries(week_entries).alias("played")
    )
    cumulative_window = Window.partitionBy(high_cardinality_first(*RECORD_KEY)).orderBy(
        "week_start"
    )
    totals = (
        teams.join(conference_weeks, list(CONFERENCE_KEY))
        .withColumn("week_start", F.explode("weeks"))
        .withColumn("counts", F.try_element_at("played", "week_start"))
        .select(*RECORD_KEY, "week_start", "counts.*")
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in RECORD_COUNTS}
        )
        .filter(F.col("wins").isNotNull())
        .transform(standings.with_win_pcts)
    )
    ranked = with_rank(
        totals, [*CONFERENCE_KEY, "week_start"], standings.STANDING_SCORES
    )
    return ranked.select(
        *CONFERENCE_KEY, "week_start", "team_id", *RECORD_COUNTS, "standing"
    )


def get_conference_leaders(
    records: DataFrame, teams: DataFrame, conferences: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each conference's ``top_n`` teams, including ties, with team and conference names."""
    members = records.filter(all_not_null("team_id", "conference_id"))
    return (
        top_ranked(
            members, CONFERENCE_KEY, standings.STANDING_SCORES, top_n, "standing"
        )
        .join(teams, "team_id", "left")
        .join(conferences, "conference_id", "left")
        .select(
            *CONFERENCE_KEY,
            "conference_name",
            "team_id",
            "team_name",
            "standing",
            "conf_display",
            *standings.STANDING_SCORES,
        )
    )


def title_race(schedules: DataFrame) -> DataFrame:
    """Compute each team's magic number and status in the race for the most conference wins."""
    is_eligible = games.is_conference_game() & (
        games.is_completed() | games.is_upcoming()
    )
    contenders = materialize(
        games.known_team_games(schedules.filter(is_eligible))
        .groupBy(*CONFERENCE_KEY, "team_id")
        .agg(
            F.count_if(games.is_completed() & is_true("won")).alias("conf_wins"),
            F.count_if(games.is_upcoming()).alias("games_left"),
        )
        .withColumn("max_wins", F.col("conf_wins") + F.col("games_left"))
    )
    # Compare each team against the conference's highest max_wins, or against the second highest if
    # that team is the only one with the highest.
    max_wins_window = Window.partitionBy(*CONFERENCE_KEY).orderBy(F.desc("ceiling"))
    conference_maxima = (
        contenders.groupBy(*CONFERENCE_KEY, F.col("max_wins").alias("ceiling"))
        .agg(F.count("*").alias("teams"), F.max("conf_wins").alias("most_wins"))
        .withColumns(
            {
                "place": F.row_number().over(max_wins_window),
                "next_ceiling": F.lead("ceiling").over(max_wins_window),
                "most_wins": F.max("most_wins").over(
                    Window.partitionBy(*CONFERENCE_KEY)
                ),
            }
        )
        .filter(F.col("place") == 1)
    )
    has_unique_max = (F.col("max_wins") == F.col("ceiling")) & (F.col("teams") == 1)
    rival_max_wins = F.when(has_unique_max, F.col("next_ceiling")).otherwise(
        F.col("ceiling")
    )
    magic_number = F.greatest(rival_max_wins + 1 - F.col("conf_wins"), F.lit(0))
    race_state = (
        F.when(magic_number == 0, "clinched")
        .when(F.col("most_wins") > F.col("max_wins"), "eliminated")
        .otherwise("alive")
    )
    return contenders.join(conference_maxima, list(CONFERENCE_KEY)).select(
        *contenders.columns,
        magic_number.alias("magic_number"),
        race_state.alias("race_state"),
    )


def compute_combined_program_standings(
    schedules: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return each school's women's and men's conference records, ranked by the combined record."""
    standings_key = ("season", "conference_id")
    display_cols = [f"{sport}_display" for sport in SPORTS]
    conference_games = games.filter_completed_games(schedules).filter(
        F.col("sport").isin(*SPORTS) & games.is_conference_game()
    )

    def format_sport_record(sport: str) -> Column:
        in_sport = F.col("sport") == sport
        won = is_true("won")
        record = format_record(F.count_if(in_sport & won), F.count_if(in_sport & ~won))
        return F.when(F.bool_or(in_sport), record).alias(f"{sport}_display")

    programs = (
        games.known_team_games(conference_games)
        .groupBy(*standings_key, "team_id")
        .agg(*map(format_sport_record, SPORTS), *games.win_loss_counts("conf_"))
        .withColumn("conf_win_pct", win_pct("conf_wins", "conf_losses"))
    )
    return (
        with_rank(programs, standings_key, ["conf_win_pct"])
        .join(teams, "team_id", "left")
        .select(
            *standings_key,
            "team_id",
            "team_name",
            *display_cols,
            "conf_wins",
            "conf_losses",
            "conf_win_pct",
            "standing",
        )
    )


def compute_conference_matchups(
    schedules: DataFrame, conferences: DataFrame
) -> DataFrame:
    """Compute each conference's head-to-head record against every other conference it played."""
    count_cols = ("games", "wins", "losses", "road_wins")
    conference_names = conferences.select("conference_id", "conference_name")
    opponent_names = conference_names.toDF(
        "opponent_conference_id", "opponent_conference_name"
    )
    return (
        games.team_games(
            games.filter_completed_games(schedules).filter(~games.is_conference_game())
        )
        .groupBy(*CONFERENCE_KEY, "opponent_conference_id")
        .agg(*games.matchup_counts())
        .join(conference_names, "conference_id", "left")
        .join(opponent_names, "opponent_conference_id", "left")
        .select(
            *CONFERENCE_KEY,
            "opponent_conference_id",
            "conference_name",
            "opponent_conference_name",
            *count_cols,
            win_pct("wins", "losses").alias("win_pct"),
        )
    )
