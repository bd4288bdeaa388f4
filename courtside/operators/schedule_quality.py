"""Schedule rows that would distort the standings: broken, repeated, moved or double-booked."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.records import is_true
from courtside.functions.times import (
    HOUR,
    MINUTE,
    micros_between,
    time_bucket,
    micros_to_units,
)
from courtside.keys import GAME_KEY, TEAM_KEY
from courtside.operators import games
from courtside.operators.relational import (
    all_not_null,
    has_conflicting_values,
    deduplicate_sorted,
    high_cardinality_first,
    max_row_per_key,
)
from courtside.operators.skew import apply_with_single_shuffle, target_split_count
from courtside.workspace import materialize, materialize_with_count

# Of several reports of one game the greatest in this order is trusted: completed, then latest.
REPORT_ORDER = (
    "status_type_completed",
    "game_time",
    "home_score",
    "away_score",
    "home_winner",
    "away_winner",
)
MIN_HOURS_BETWEEN_GAMES = 20


def _rules() -> dict[str, Column]:
    home = F.col("home_score")
    away = F.col("away_score")
    winner_outscored_loser = F.when(is_true("home_winner"), home > away).otherwise(
        away > home
    )
    for_results = {
        "missing_team": ~all_not_null("home_id", "away_id"),
        "same_team": ~games.has_two_teams(),
        "no_single_winner": ~games.has_one_winner(),
        "bad_score": ~games.has_scores().eqNullSafe(True),
        "winner_contradicts_score": (
            games.has_one_winner() & games.has_scores() & ~winner_outscored_loser
        ),
    }
    return {
        "missing_game_id": F.col("game_id").isNull(),
        "repeated_game_id": F.col("copies").isNotNull(),
        "unknown_status": F.col("status_type_completed").isNull(),
        **{name: games.is_completed() & broken for name, broken in for_results.items()},
    }


def with_failed_rules(schedules: DataFrame) -> DataFrame:
    """Add ``broken_rules``, the names of the rules that the row breaks; empty for a sound row."""
    copies = schedules.groupBy(*GAME_KEY).agg(F.count("game_id").alias("copies"))
    # Repeats are usually few. Knowing their size lets the full rows pass without a shuffle.
    repeated = materialize(copies.filter(F.col("copies") > 1))
    broken = F.array_compact(
        F.array(*(F.when(test, name) for name, test in _rules().items()))
    )
    return schedules.join(repeated, list(GAME_KEY), "left").select(
        *schedules.columns, broken.alias("broken_rules")
    )


def violations(checked: DataFrame) -> DataFrame:
    """One row for each rule that each row breaks."""
    return checked.select(
        *GAME_KEY, "home_id", "away_id", F.explode("broken_rules").alias("rule_name")
    )


def deduplicate(schedules: DataFrame) -> DataFrame:
    """The trusted report of each game, its number of copies, and whether they disagree."""
    compared = (*REPORT_ORDER, "home_id", "away_id")
    return max_row_per_key(
        schedules.filter(F.col("game_id").isNotNull()),
        GAME_KEY,
        compared,
        F.count("*").alias("copies"),
        has_conflicting_values(*compared).alias("conflicting"),
    )


def postponements(reports: DataFrame) -> DataFrame:
    """For each game that was ever listed as postponed, what became of it and how much later.

    Only the ``reports`` with ``is_current`` set decide the outcome; see ``releases.all_reports``.
    """
    status = F.lower(F.trim("status_type_name"))
    current = F.col("is_current")
    postponed = status == "postponed"
    played = current & games.is_completed()
    planned = current & (status == "scheduled")
    outcome = (
        F.when(F.bool_or(played), "played")
        .when(F.bool_or(current & (status == "canceled")), "canceled")
        .when(F.bool_or(planned), "rescheduled")
        .when(F.bool_or(current), "pending")
        .otherwise("withdrawn")
    )

    def dates(chosen: Column) -> Column:
        return F.when(chosen, F.col("game_date"))

    new_date = F.when(outcome == "rescheduled", F.max(dates(planned)))
    return (
        reports.filter(F.col("game_id").isNotNull())
        .groupBy(*GAME_KEY)
        .agg(
            F.bool_or(postponed).alias("was_postponed"),
            F.min(dates(postponed)).alias("original_date"),
            outcome.alias("outcome"),
            new_date.otherwise(F.max(dates(played))).alias("new_date"),
        )
        .filter("was_postponed")
        .drop("was_postponed")
        .withColumn("days_moved", F.datediff("new_date", "original_date"))
    )


def _conflict_candidates(listings: DataFrame, reach: int) -> DataFrame:
    """The distinct bookings that start less than ``reach`` from the team's previous or next one."""
    by_time = Window.partitionBy(high_cardinality_first(*TEAM_KEY)).orderBy(
        "game_time", "game_id"
    )
    since_previous = micros_between(F.lag("game_time").over(by_time), "game_time")
    until_next = micros_between("game_time", F.lead("game_time").over(by_time))
    return (
        deduplicate_sorted(listings, by_time)
        .withColumn("nearest", F.least(since_previous, until_next))
        .filter(F.col("nearest") < reach)
        .drop("nearest")
    )


def booking_conflicts(
    schedules: DataFrame,
    hours: int = MIN_HOURS_BETWEEN_GAMES,
    bookings_per_share: int = 200,
) -> DataFrame:
    """Pairs of different games for which one team is listed less than ``hours`` apart.

    Only a booking that is this close to the team's previous or next one can be in a pair, so the
    rest are dropped first. Those of a hot team are too many to sort in one task, and all stay.

    Time is cut into slots of that length, and a booking meets only those of its own slot and the
    two beside it, so the work follows the number of conflicts and not the length of a season. A
    crowded slot is dealt into shares of about ``bookings_per_share``, which different tasks pair.
    """
    reach = hours * HOUR
    team_slot = high_cardinality_first(*TEAM_KEY, "slot")
    sides = games.known_team_games(
        schedules.filter(all_not_null("game_id", "game_time"))
    )
    candidates = apply_with_single_shuffle(
        sides.select(*TEAM_KEY, "game_id", "game_time"),
        TEAM_KEY,
        lambda listings: _conflict_candidates(listings, reach),
        hot_steps=lambda listings: listings.distinct(),
    )
    bookings = materialize(
        candidates.withColumn("slot", time_bucket("game_time", reach))
    )
    sizes = bookings.groupBy(team_slot).agg(
        F.ceil(F.count("*") / bookings_per_share).alias("shares")
    )
    crowded, crowded_count = materialize_with_count(sizes.filter(F.col("shares") > 1))

    def dealt(rows: DataFrame, share: str) -> DataFrame:
        sized = rows.join(crowded, team_slot, "left").fillna(1, "shares")
        rows = sized.withColumn("share", F.expr(share)).drop("shares")
        if not crowded_count:
            return rows
        # A crowded slot's input is small beside its pairs, so its tasks must not be merged by size.
        return rows.repartition(
            target_split_count(rows.sparkSession), *team_slot, "share"
        )

    around = bookings.withColumn(
        "slot", F.expr("explode(sequence(slot - 1, slot + 1))")
    )
    others = dealt(
        bookings, "pmod(xxhash64(game_id, game_time), shares)"
    ).withColumnsRenamed({"game_id": "other_game_id", "game_time": "other_game_time"})
    gap = F.abs(micros_between("game_time", "other_game_time"))
    # Close bookings are few but grow with the schedule, so they are merged and never broadcast.
    return (
        dealt(around, "explode(sequence(0, shares - 1))")
        .join(others.hint("merge"), [*team_slot, "share"])
        .filter((F.col("game_id") < F.col("other_game_id")) & (gap < reach))
        .select(*TEAM_KEY, "game_id", "game_time", "other_game_id", "other_game_time")
        .withColumn("gap_minutes", micros_to_units(gap, MINUTE))
    )
