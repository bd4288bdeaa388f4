"""Join and reconcile live scoreboards with the schedule.

Scoreboard ids are strings and schedule ids are numeric. They match only when the string is the
number's canonical decimal representation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.records import format_record
from courtside.functions.text import parse_canonical_id, is_final, parse_score
from courtside.functions.times import MINUTE, SECOND, micros_between, micros_to_units
from courtside.keys import (
    CURRENT_SEASON,
    FEED_KEY,
    POLLED_GAME_KEY,
    POSITION_COLUMNS,
    SIDES,
)
from courtside.operators import games
from courtside.operators.game_states import get_latest_finals
from courtside.operators.relational import (
    all_not_null,
    high_cardinality_first,
    fits_broadcast,
    zero_filled,
)
from courtside.operators.scoreboards import (
    SCORES,
    TEAM_IDS,
    parse_documents,
    scoreboard_rows,
)
from courtside.operators.timeline import Timeline
from courtside.workspace import materialize, materialize_with_count


def _unanimous_value(name: str) -> Column:
    """Aggregate a column to the value shared by all completed rows, as a string; otherwise null."""
    completed = games.is_completed()
    value = F.when(completed, F.col(name))
    all_equal = (F.min(value) == F.max(value)) & (
        F.count(value) == F.count_if(completed)
    )
    return F.when(all_equal, F.min(value)).cast("string")


def reconcile_finals(docs: DataFrame, schedules: DataFrame) -> DataFrame:
    """Check whether the teams and scores of each scoreboard final match the schedule."""
    join_keys = high_cardinality_first("sport", "number")
    finals = get_latest_finals(docs).withColumn(
        "number", parse_canonical_id(F.col("game_id"))
    )
    finals, finals_count = materialize_with_count(finals)
    schedule_rows = schedules.withColumnRenamed("game_id", "number")
    if fits_broadcast(docs.sparkSession, finals_count):
        schedule_rows = schedule_rows.join(
            F.broadcast(finals.select(join_keys)), join_keys, "left_semi"
        )
    schedule_summary = schedule_rows.groupBy(join_keys).agg(
        F.count("*").alias("schedule_rows"),
        F.bool_or(games.is_completed()).alias("completed"),
        F.array(*map(_unanimous_value, ("home_id", "away_id", *SCORES))).alias(
            "agreed"
        ),
    )
    compare_cols = (*TEAM_IDS, *SCORES)
    verdict = (
        F.when(F.col("completed").isNull(), "not_in_schedule")
        .when(~F.col("completed"), "not_completed")
        .when(
            all_not_null(*compare_cols) & (F.col("agreed") == F.array(*compare_cols)),
            "match",
        )
        .otherwise("mismatch")
    )
    return (
        finals.join(schedule_summary, join_keys, "left")
        .select(*POLLED_GAME_KEY, *SCORES, "schedule_rows", verdict.alias("verdict"))
        .transform(zero_filled, "schedule_rows")
    )


def publication_lag(
    docs: DataFrame, schedules: DataFrame, releases: DataFrame
) -> DataFrame:
    """Compute the lag from a final's first scoreboard arrival to its first release as completed."""
    scoreboard_finals = (
        scoreboard_rows(parse_documents(docs), ["sport", "landed_at"])
        .filter(is_final())
        .groupBy("sport", parse_canonical_id(F.col("game_id")).alias("game_id"))
        .agg(F.min("landed_at").alias("shown_at"))
        .filter(F.col("game_id").isNotNull())
    )
    completed_keys = (
        games.filter_completed_games(schedules).select(*POLLED_GAME_KEY).distinct()
    )
    first_releases = (
        games.filter_completed_games(releases)
        .groupBy(*POLLED_GAME_KEY)
        .agg(F.min("released_at").alias("released_at"))
    )
    return (
        scoreboard_finals.join(
            completed_keys, high_cardinality_first(*POLLED_GAME_KEY), "left_anti"
        )
        .join(first_releases, high_cardinality_first(*POLLED_GAME_KEY), "left")
        .select(*scoreboard_finals.columns, "released_at")
        .withColumn(
            "lag_minutes",
            micros_to_units(micros_between("shown_at", "released_at"), MINUTE),
        )
    )


def live_records(
    schedules: DataFrame, docs: DataFrame, season: int = CURRENT_SEASON
) -> DataFrame:
    """Compute season records, using scoreboard finals for games not yet completed in the schedule."""
    season_games = schedules.filter(F.col("season") == season)
    completed_games = games.select_game_columns(
        games.filter_completed_games(season_games), ["sport"]
    )

    margin = parse_score(F.col("home_score")) - parse_score(F.col("away_score"))
    results = get_latest_finals(docs).filter(margin != 0)
    results = results.select(
        "sport",
        parse_canonical_id(F.col("game_id")).alias("game_id"),
        (margin > 0).alias("home_winner"),
        (margin < 0).alias("away_winner"),
    )
    newly_completed = (
        season_games.filter(~games.is_completed())
        .drop("home_winner", "away_winner")
        .join(results, high_cardinality_first(*POLLED_GAME_KEY))
        .join(
            completed_games.select(*POLLED_GAME_KEY).distinct(),
            high_cardinality_first(*POLLED_GAME_KEY),
            "left_anti",
        )
        .select(*completed_games.columns, F.lit(True).alias("from_scoreboard"))
    )
    return (
        games.team_games(
            completed_games.unionByName(newly_completed, allowMissingColumns=True)
        )
        .groupBy("sport", "team_id", "conference_id")
        .agg(
            *games.win_loss_counts(),
            *games.win_loss_counts("conf_", games.is_conference_game()),
            F.count_if("from_scoreboard").alias("scoreboard_games"),
        )
    )


def _join_home_away_lookup(
    df: DataFrame, lookup_df: DataFrame, value_col: str
) -> DataFrame:
    """Add ``home_<value_col>`` and ``away_<value_col>`` from a lookup keyed by its other columns."""
    join_keys = [name for name in lookup_df.columns if name != value_col]
    for side in SIDES:
        df = (
            df.withColumn("team_id", parse_canonical_id(F.col(f"{side}_team_id")))
            .join(
                lookup_df.withColumnRenamed(value_col, f"{side}_{value_col}"),
                join_keys,
                "left",
            )
            .drop("team_id")
        )
    return df


def with_team_names(df: DataFrame, teams: DataFrame) -> DataFrame:
    """Add ``home_name`` and ``away_name`` to game rows; null for an unknown team."""
    return _join_home_away_lookup(
        df, teams.select("team_id", F.col("team_name").alias("name")), "name"
    )


def ticker(
    boards: DataFrame,
    schedules: DataFrame,
    teams: DataFrame,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Return each board's games enriched with both teams' names and season records."""
    records = games.season_records(schedules.filter(F.col("season") == season)).select(
        "sport", "team_id", format_record("wins", "losses").alias("record")
    )
    with_names = with_team_names(scoreboard_rows(boards, FEED_KEY), teams)
    return _join_home_away_lookup(with_names, records, "record").select(
        *FEED_KEY,
        *POSITION_COLUMNS,
        "game_id",
        *(f"{side}_{suffix}" for suffix in ("name", "record") for side in SIDES),
        *SCORES,
        "status",
    )


def boards_at_tip_off(
    schedules: DataFrame, docs: DataFrame, season: int = CURRENT_SEASON
) -> DataFrame:
    """Return the home conference feed's board as of each game's start time, with the board's age.

    This as-of join unions document arrivals and tip-offs into one timeline per feed, then
    forward-fills the latest document. That avoids joining each game to every earlier document.
    """
    boards = materialize(
        parse_documents(docs)
        .filter("readable")
        .select(
            *FEED_KEY,
            "snapshot_id",
            "fetched_at",
            "landed_at",
            F.col("events.id").alias("ids"),
        )
    )
    arrivals = boards.select(
        *FEED_KEY,
        F.unix_micros("landed_at").alias("moment"),
        F.lit(False).alias("is_tip_off"),
        F.struct("snapshot_id", "fetched_at").alias("board"),
    )
    tip_off_cols = ("sport", "game_id", "game_time", "home_conference_id")
    tip_offs = (
        schedules.filter((F.col("season") == season) & all_not_null(*tip_off_cols))
        .select(
            *POLLED_GAME_KEY,
            F.col("home_conference_id").alias("group_id"),
            F.unix_micros("game_time").alias("moment"),
            F.lit(True).alias("is_tip_off"),
        )
        .distinct()
    )
    timeline_events = arrivals.unionByName(tip_offs, allowMissingColumns=True)
    as_of_boards = (
        Timeline.of(timeline_events, FEED_KEY, ["moment", "is_tip_off"])
        .running_max("board", F.col("board"))
        .rows.filter("is_tip_off")
        .select(
            *POLLED_GAME_KEY,
            F.timestamp_micros("moment").alias("game_time"),
            F.col("group_id").alias("home_conference_id"),
            "board.*",
        )
    )
    listed_games = boards.select(
        "snapshot_id", F.explode(F.array_distinct("ids")).alias("id")
    ).select(
        "snapshot_id",
        parse_canonical_id(F.col("id")).alias("game_id"),
        F.lit(True).alias("listed"),
    )
    return as_of_boards.join(listed_games, ["snapshot_id", "game_id"], "left").select(
        *tip_off_cols,
        "snapshot_id",
        micros_to_units(micros_between("fetched_at", "game_time"), SECOND).alias(
            "age_seconds"
        ),
        F.when(F.col("snapshot_id").isNotNull(), F.col("listed").isNotNull()).alias(
            "game_listed"
        ),
    )
