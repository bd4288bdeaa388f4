"""Head-to-head tiebreakers for conference standings, and tournament bracket seeding."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.records import format_record, win_pct
from courtside.keys import CONFERENCE_KEY, RECORD_KEY
from courtside.operators import games
from courtside.operators.conferences import resolve_memberships
from courtside.operators.ranking import with_rank
from courtside.operators.relational import sums, union_all, zero_filled
from courtside.operators.timeline import Timeline
from courtside.workspace import materialize, materialize_with_metrics

POSTSEASON = 3

_MEMBER_KEYS = (*CONFERENCE_KEY, "team_id")
# Tied teams share a standing, so the standing identifies the tie group.
_TIE_GROUP_KEYS = (*CONFERENCE_KEY, "standing")


def _split_tied_groups(tied_teams: DataFrame, matchups: DataFrame) -> DataFrame:
    """Split tie groups by head-to-head win-loss differential and flag new ties as ``unsettled``."""
    opponents = tied_teams.select(
        *_TIE_GROUP_KEYS, F.col("team_id").alias("opponent_id")
    )
    differentials = (
        matchups.join(tied_teams.select(*_MEMBER_KEYS, "standing"), list(_MEMBER_KEYS))
        .join(opponents, [*_TIE_GROUP_KEYS, "opponent_id"])
        .groupBy(*_MEMBER_KEYS)
        .agg(F.sum(F.col("conf_wins") - F.col("conf_losses")).alias("balance"))
    )
    scored = zero_filled(
        tied_teams.join(differentials, list(_MEMBER_KEYS), "left"), "balance"
    )
    tie_count = F.col("still_tied")
    return (
        with_rank(scored, _TIE_GROUP_KEYS, ["balance"], "place", ties="still_tied")
        .withColumns(
            {
                "standing": F.col("standing") + F.col("place") - 1,
                "unsettled": (tie_count > 1) & (tie_count < F.col("tied_teams")),
                "tied_teams": tie_count,
            }
        )
        .select(*tied_teams.columns)
    )


def head_to_head_standings(schedules: DataFrame) -> DataFrame:
    """Compute conference standings, breaking ties by head-to-head results among the tied teams.

    When a group splits, the tiebreaker is reapplied within each subgroup that is still tied. A
    group that does not split is final, so each iteration processes smaller groups.
    """
    matchups = materialize(
        games.team_games(
            games.filter_decided_games(schedules).filter(games.is_conference_game())
        )
        .groupBy(*_MEMBER_KEYS, "opponent_id")
        .agg(*games.win_loss_counts("conf_"))
    )
    records = (
        matchups.groupBy(*_MEMBER_KEYS)
        .agg(*sums("conf_wins", "conf_losses"))
        .withColumn("share", win_pct("conf_wins", "conf_losses"))
    )
    standings = with_rank(records, CONFERENCE_KEY, ["share"], ties="tied_teams").select(
        *_MEMBER_KEYS,
        "conf_wins",
        "conf_losses",
        F.col("standing").alias("standing_before"),
        "standing",
        "tied_teams",
        (F.col("tied_teams") > 1).alias("unsettled"),
    )
    resolved_dfs = []
    while True:
        standings, metrics = materialize_with_metrics(
            standings, unsettled=F.count_if("unsettled")
        )
        resolved_dfs.append(standings.filter(~F.col("unsettled")))
        if not metrics["unsettled"]:
            return union_all(resolved_dfs).drop("unsettled")
        standings = _split_tied_groups(standings.filter("unsettled"), matchups)


def _seeds(schedules: DataFrame) -> DataFrame:
    """Seed each conference's teams, starting at 1, by regular-season conference results."""
    regular_season = schedules.filter(~F.col("season_type").eqNullSafe(POSTSEASON))
    overall_records = (
        games.known_team_games(regular_season)
        .groupBy(*RECORD_KEY)
        .agg(
            *games.win_loss_counts(among=games.is_completed()),
            F.count_if(games.is_upcoming() & games.is_conference_game()).alias(
                "games_left"
            ),
        )
    )
    entrants = (
        head_to_head_standings(regular_season)
        .join(resolve_memberships(regular_season), list(RECORD_KEY))
        .join(overall_records, list(RECORD_KEY))
        .withColumn("loss_pct", 1 - win_pct("wins", "losses"))
    )
    return (
        Timeline.of(entrants, CONFERENCE_KEY, ["standing", "loss_pct", "team_id"])
        .running_sum("seed", F.lit(1))
        .rows.withColumn("seed", F.col("seed").cast("int"))
    )


def tournament_brackets(schedules: DataFrame, conferences: DataFrame) -> DataFrame:
    """Build each conference's single-elimination bracket: seeds, byes and first-round pairings.

    Teams are seeded by conference win percentage, then head-to-head results, then overall win
    percentage, then id. A team enters only its most frequently listed conference. The bracket size
    is rounded up to a power of two, empty slots become byes for the top seeds, and the other seeds
    are paired highest against lowest. ``provisional`` flags conferences with games remaining.
    """
    seeds = materialize(_seeds(schedules))
    bracket_sizes = (
        seeds.groupBy(*CONFERENCE_KEY)
        .agg(
            F.max("seed").alias("field_size"),
            (F.sum("games_left") > 0).alias("provisional"),
        )
        .withColumn(
            "bracket_size", F.expr("shiftleft(1, length(bin(2 * field_size - 1)) - 1)")
        )
    )
    opponent_seed = F.col("bracket_size") + 1 - F.col("seed")
    has_bye = (opponent_seed > F.col("field_size")) | (F.col("field_size") == 1)
    opponents = seeds.select(
        *CONFERENCE_KEY,
        F.col("seed").alias("opponent_seed"),
        F.col("team_id").alias("opponent_id"),
    )
    return (
        seeds.join(bracket_sizes, list(CONFERENCE_KEY))
        .withColumns(
            {"has_bye": has_bye, "opponent_seed": F.when(~has_bye, opponent_seed)}
        )
        .join(opponents, [*CONFERENCE_KEY, "opponent_seed"], "left")
        .join(conferences, "conference_id", "left")
        .select(
            *CONFERENCE_KEY,
            "conference_name",
            "seed",
            "team_id",
            "wins",
            "losses",
            format_record("conf_wins", "conf_losses").alias("conf_display"),
            "field_size",
            "bracket_size",
            "has_bye",
            "opponent_seed",
            "opponent_id",
            "provisional",
        )
    )
