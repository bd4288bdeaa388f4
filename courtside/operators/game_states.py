"""Track changes in each game's score and status across polls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import text
from courtside.keys import FEED_KEY, POLL_ORDER, POLLED_GAME_KEY
from courtside.operators import scoreboards
from courtside.operators.relational import max_row_per_key
from courtside.operators.scoreboards import SCORES, TEAM_IDS
from courtside.operators.timeline import Timeline

PROGRESS_COLUMNS = (*SCORES, "period", "status")
STATE_COLUMNS = (*TEAM_IDS, *PROGRESS_COLUMNS)


def get_latest_finals(docs: DataFrame) -> DataFrame:
    """Return games whose latest observation across all groups has a final status."""
    latest = max_row_per_key(
        scoreboards.game_observations(docs),
        POLLED_GAME_KEY,
        [*POLL_ORDER, *STATE_COLUMNS],
    )
    return latest.filter(text.is_final())


def merge_states(states: DataFrame) -> DataFrame:
    """Merge states from disjoint sets of documents into one row per game, regardless of order."""
    return max_row_per_key(
        states,
        POLLED_GAME_KEY,
        ["snapshot_id", *STATE_COLUMNS],
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.sum("sightings").alias("sightings"),
    ).select(
        *POLLED_GAME_KEY,
        *STATE_COLUMNS,
        "snapshot_id",
        "first_seen_at",
        "last_seen_at",
        "sightings",
    )


def get_latest_states(docs: DataFrame) -> DataFrame:
    """Return each game's latest state, first and last seen times, and observation count."""
    fetched_at = F.col("fetched_at")
    return merge_states(
        scoreboards.distinct_observations(docs).withColumns(
            {
                "first_seen_at": fetched_at,
                "last_seen_at": fetched_at,
                "sightings": F.lit(1),
            }
        )
    )


def build_state_history(docs: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of scores, period and status; the latest ``valid_to`` is null."""
    polls = scoreboards.distinct_observations(docs).drop("group_id", *TEAM_IDS)
    versioned = (
        Timeline.of(polls, POLLED_GAME_KEY, ["snapshot_id"])
        .reversed()
        .previous("next_fetched_at", F.col("fetched_at"))
        .reversed()
        .run_number("version_no", *PROGRESS_COLUMNS)
        .rows
    )
    return versioned.groupBy(
        *POLLED_GAME_KEY,
        F.col("version_no").cast("int").alias("version_no"),
        *PROGRESS_COLUMNS,
    ).agg(
        F.min_by("fetched_at", "snapshot_id").alias("valid_from"),
        F.max_by("next_fetched_at", "snapshot_id").alias("valid_to"),
        F.count("*").alias("sightings"),
    )


def _has_numeric_scores(game: Column) -> Column:
    return (
        text.parse_score(game["home_score"]).isNotNull()
        & text.parse_score(game["away_score"]).isNotNull()
    )


def find_score_regressions(docs: DataFrame) -> DataFrame:
    """Find polls where a score is lower than in the same feed's previous poll of that game."""
    polls = scoreboards.distinct_observations(docs, _has_numeric_scores).select(
        *FEED_KEY,
        "game_id",
        "snapshot_id",
        *(text.parse_score(F.col(name)).alias(name) for name in SCORES),
    )
    return (
        Timeline.of(polls, [*FEED_KEY, "game_id"], ["snapshot_id"])
        .previous("before", F.struct("snapshot_id", *SCORES))
        .rows.select(
            *FEED_KEY,
            "game_id",
            "snapshot_id",
            F.col("before.snapshot_id").alias("previous_snapshot_id"),
            (F.col("home_score") - F.col("before.home_score")).alias("home_change"),
            (F.col("away_score") - F.col("before.away_score")).alias("away_change"),
        )
        .filter(F.least("home_change", "away_change") < 0)
    )


def compute_game_flow(docs: DataFrame) -> DataFrame:
    """Compute each game's lead changes, largest lead per side, and the winner's largest deficit."""
    polls = scoreboards.scored_observations(docs).select(
        *POLLED_GAME_KEY, *POLL_ORDER, "margin", text.is_final().alias("is_final")
    )
    margin = F.col("margin")
    home_leads = F.when(margin != 0, margin > 0)
    home_won = F.when(F.col("is_final"), home_leads)
    lead_stats = (
        Timeline.of(polls, POLLED_GAME_KEY, POLL_ORDER)
        .previous("home_led", home_leads)
        .rows.groupBy(*POLLED_GAME_KEY)
        .agg(
            F.count("*").alias("observations"),
            F.count_if(home_leads != F.col("home_led")).alias("lead_changes"),
            F.greatest(F.max(margin), F.lit(0)).alias("largest_home_lead"),
            F.greatest(F.max(-margin), F.lit(0)).alias("largest_away_lead"),
            F.max_by(home_won, F.struct(*POLL_ORDER)).alias("home_won"),
        )
    )
    comeback = F.when(F.col("home_won"), F.col("largest_away_lead")).when(
        ~F.col("home_won"), F.col("largest_home_lead")
    )
    return lead_stats.withColumn("comeback", comeback).drop("home_won")


def halftime_lead_outcomes(docs: DataFrame) -> DataFrame:
    """Compute the halftime leader's win rate by sport, leading side and lead size."""
    is_halftime = F.col("status") == text.HALFTIME
    is_final = text.is_final()

    def latest_margin(condition: Column) -> Column:
        return F.max_by("margin", F.when(condition, F.struct(*POLL_ORDER)))

    halftime_margin = F.col("half")
    final_margin = F.col("final")
    return (
        scoreboards.scored_observations(docs)
        .filter(is_halftime | is_final)
        .groupBy(*POLLED_GAME_KEY)
        .agg(
            latest_margin(is_halftime).alias("half"),
            latest_margin(is_final).alias("final"),
        )
        .filter((halftime_margin != 0) & (final_margin != 0))
        .groupBy(
            "sport",
            (halftime_margin > 0).alias("home_leads"),
            F.abs(halftime_margin).alias("lead_points"),
        )
        .agg(
            F.count("*").alias("games"),
            F.count_if((halftime_margin > 0) == (final_margin > 0)).alias(
                "leader_wins"
            ),
        )
        .withColumn("hold_share", F.col("leader_wins") / F.col("games"))
    )
