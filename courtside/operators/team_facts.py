"""Join per-team attributes to matchups, which may be heavily skewed toward one team."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.keys import SEASON_KEY, TEAM_KEY
from courtside.operators.relational import high_cardinality_first, fits_broadcast
from courtside.operators.skew import hot_key_condition, join_salted, join_skew_aware
from courtside.workspace import materialize_with_count

_TEAM_KEYS = high_cardinality_first(*TEAM_KEY)
_OPPONENT_KEYS = high_cardinality_first(*SEASON_KEY, "opponent_id")


class TeamFacts(NamedTuple):
    """A narrow, materialized lookup with one row per team, broadcast if small and otherwise salted.

    Each matchup has a team and an ``opponent_id``. Matchups may be scanned several times, so they
    should also be materialized. If a pair of teams can have many rows, pass the columns that
    distinguish those rows as ``spread_by`` to include them in the salt.
    """

    rows: DataFrame
    team_count: int

    @classmethod
    def of(cls, team_df: DataFrame) -> "TeamFacts":
        return cls(*materialize_with_count(team_df))

    def for_opponent(
        self, matchups: DataFrame, how: str = "inner", spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Join the opponent's attributes, prefixing their column names with ``opponent_``."""
        renames = {
            name: f"opponent_{name}"
            for name in self.rows.columns
            if name not in TEAM_KEY
        }
        opponents = self.rows.withColumnsRenamed({"team_id": "opponent_id", **renames})
        if not fits_broadcast(matchups.sparkSession, self.team_count):
            # A shuffle hash join holds one partition of teams per task and avoids sorting matchups.
            opponents = opponents.hint("shuffle_hash")
        salt_cols = ["team_id", *spread_by]
        return join_skew_aware(
            matchups, opponents, self.team_count, _OPPONENT_KEYS, salt_cols, how
        )

    def for_both(
        self, matchups: DataFrame, how: str = "inner", spread_by: Sequence[str] = ()
    ) -> DataFrame:
        """Join the opponent's attributes (prefixed) and the team's own attributes (unprefixed)."""
        enriched = self.for_opponent(matchups, how, spread_by)
        if fits_broadcast(matchups.sparkSession, self.team_count):
            return enriched.join(F.broadcast(self.rows), _TEAM_KEYS, how)
        is_hot = hot_key_condition(matchups, matchups.count(), _TEAM_KEYS)
        return join_salted(
            enriched, self.rows, _TEAM_KEYS, is_hot, ["opponent_id", *spread_by], how
        )
