"""Streaming jobs for per-game notifications: final results and close-game alerts.

Both jobs aggregate by poll order, so their results do not depend on arrival order, and their
state is one small row per game.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import text
from courtside.keys import POLL_ORDER, POLLED_GAME_KEY
from courtside.operators import live, scoreboards
from courtside.operators.relational import has_conflicting_values, max_row_per_key
from courtside.operators.scoreboards import SCORES, TEAM_IDS
from courtside.sinks.keyed_table import KeyedTable
from courtside.sinks.tables import Table
from courtside.streaming.job import StreamJob, batch_label, upsert_updates
from courtside.workspace import materialize

CLOSE_POINTS = 3


def final_results_job(docs: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts each finished game's latest score into ``<folder>/results``.

    The first batch in which a game is final also writes it to ``<folder>/announcements``. A later
    correction updates the result and marks it ``revised``, but is not announced again.
    """
    results = max_row_per_key(
        scoreboards.game_observations(docs).filter(text.is_final()),
        POLLED_GAME_KEY,
        [*POLL_ORDER, *SCORES, "status"],
        F.min("fetched_at").alias("first_final_at"),
        has_conflicting_values(*SCORES).alias("revised"),
    ).select(*POLLED_GAME_KEY, "first_final_at", *SCORES, "status", "revised")
    spark = docs.sparkSession
    table = KeyedTable(spark, f"{folder}/results", results.schema, POLLED_GAME_KEY)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        updates = materialize(batch)
        if not table.has_committed(batch_label(batch_id)):
            # Write announcements before committing, so a replay detects the same new games.
            newly_final = updates.join(table.read(), list(POLLED_GAME_KEY), "left_anti")
            Table(spark, folder, f"announcements/batch={batch_id}").replace(newly_final)
            table.upsert(batch_label(batch_id), updates)

    return StreamJob(results, folder, write_batch, table.read)


def close_game_alerts_job(docs: DataFrame, teams: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts each game's first close late-game poll into ``<folder>/alerts``."""
    is_close = (
        (F.abs("margin") <= CLOSE_POINTS)
        & (F.col("period") >= text.regulation_periods())
        & (F.col("status") != "")
        & ~text.is_final()
    )
    first_close_polls = (
        scoreboards.scored_observations(docs)
        .filter(is_close)
        .groupBy(*POLLED_GAME_KEY)
        .agg(F.min(F.struct(*POLL_ORDER, "period", *SCORES, *TEAM_IDS)).alias("first"))
        .select(*POLLED_GAME_KEY, "first.*")
    )

    def build_alerts(polls: DataFrame) -> DataFrame:
        enriched = live.with_team_names(polls, teams)
        snapshot_columns = ("snapshot_id", "period", *SCORES)
        return enriched.select(
            *POLLED_GAME_KEY, *snapshot_columns, "home_name", "away_name"
        )

    schema = build_alerts(first_close_polls).schema
    table = KeyedTable(docs.sparkSession, f"{folder}/alerts", schema, POLLED_GAME_KEY)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        upsert_updates(table, build_alerts(batch), batch_id)

    return StreamJob(first_close_polls, folder, write_batch, table.read)
