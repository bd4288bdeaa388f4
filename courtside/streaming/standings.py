"""Streaming jobs that update team records as schedule rows and republished seasons arrive."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.keys import DEFAULT_CONFERENCE_ID, RECORD_KEY, SEASON_KEY, TEAM_KEY
from courtside.operators import games, releases, standings
from courtside.operators.relational import diff_snapshots, sums
from courtside.operators.standings import RECORD_COUNTS
from courtside.sinks.keyed_table import KeyedTable
from courtside.streaming.job import StreamJob, batch_label, upsert_updates
from courtside.workspace import materialize

_COUNT_KEYS = (*TEAM_KEY, "is_record")


def records_job(schedules: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts team records into ``<folder>/records``.

    The state is eight counters per record. There is no watermark, because results must be counted
    no matter how late they arrive.
    """
    records = standings.team_records(schedules)
    table = KeyedTable(
        schedules.sparkSession, f"{folder}/records", records.schema, RECORD_KEY
    )
    return StreamJob(records, folder, partial(upsert_updates, table), table.read)


def _release_counts(release_rows: DataFrame, conference_id: int) -> DataFrame:
    """Aggregate win/loss counts per release for each team in the conference.

    All other team-game rows collapse into one placeholder row per release with ``is_record``
    false. This tracks the current release even when it has no team records.
    """
    is_record = games.is_completed() & F.col("conference_id").eqNullSafe(conference_id)
    return (
        games.team_games(release_rows)
        .withColumns(
            {"is_record": is_record, "team_id": F.when(is_record, F.col("team_id"))}
        )
        .groupBy(*_COUNT_KEYS, "release_id")
        .agg(
            *games.win_loss_counts(),
            *games.win_loss_counts("conf_", games.is_conference_game()),
        )
    )


def release_standings_job(
    release_rows: DataFrame, folder: str, conference_id: int = DEFAULT_CONFERENCE_ID
) -> StreamJob:
    """Build a job that maintains one conference's records from each season's latest release.

    The ``<folder>/standings`` table is the only state, so nothing is retained for superseded
    releases. Rows from the current release add to its counts, a newer release replaces them, and
    an older release is ignored.
    """
    schema = _release_counts(release_rows, conference_id).schema
    table = KeyedTable(
        release_rows.sparkSession, f"{folder}/standings", schema, _COUNT_KEYS
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(_release_counts(batch, conference_id))
        existing = releases.filter_to_seasons(
            table.read(), incoming.select(*SEASON_KEY).distinct()
        )
        counts = existing.unionByName(incoming)
        latest_releases = counts.groupBy(*SEASON_KEY).agg(
            F.max("release_id").alias("release_id")
        )
        latest_counts = releases.filter_to_releases(counts, latest_releases)
        totals = latest_counts.groupBy(*_COUNT_KEYS, "release_id").agg(
            *sums(*RECORD_COUNTS)
        )
        table.apply(
            batch_label(batch_id), diff_snapshots(existing, totals, _COUNT_KEYS)
        )

    def read_result() -> DataFrame:
        records = (
            table.read()
            .filter("is_record")
            .select(*TEAM_KEY, "release_id", *RECORD_COUNTS)
        )
        return standings.with_win_pcts(records)

    projected = release_rows.select("release_id", *standings.NEEDED_COLUMNS)
    return StreamJob(projected, folder, write_batch, read_result)
