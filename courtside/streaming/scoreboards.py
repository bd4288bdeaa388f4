"""Streaming jobs that maintain current scoreboards and a flattened archive of game rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.times import utc_date
from courtside.keys import DOCUMENT_KEY, FEED_KEY
from courtside.operators import current, feeds, scoreboards
from courtside.sinks.keyed_table import KeyedTable
from courtside.sinks.reports import report_documents
from courtside.sinks.tables import Table
from courtside.streaming.job import StreamJob, batch_label
from courtside.workspace import cached


def _decode_documents(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Parse documents, retaining the raw body only for those that must be quarantined."""
    return scoreboards.parse_documents(docs).select(
        *DOCUMENT_KEY,
        *extra_columns,
        "readable",
        "events",
        feeds.parse_failure_reason().alias("verdict"),
        F.when(~F.col("readable"), F.col("body")).alias("body"),
    )


def _quarantine(parsed: DataFrame, folder: str, batch_id: int) -> None:
    table = Table(parsed.sparkSession, folder, f"quarantine/batch={batch_id}")
    report_documents(
        parsed.filter(~F.col("readable")).select(*DOCUMENT_KEY, "verdict", "body"),
        table,
    )


def current_boards_job(docs: DataFrame, folder: str) -> StreamJob:
    """Build a job that upserts each feed's latest readable document into ``<folder>/boards``.

    A scoreboard is stored as one row, so a newer document fully replaces it, even if it has no
    games. Each batch writes only the feeds for which it has a newer document. Unreadable documents
    go to ``<folder>/quarantine``.
    """
    parsed = _decode_documents(docs)
    schema = parsed.select(*FEED_KEY, "snapshot_id", "events").schema
    table = KeyedTable(docs.sparkSession, f"{folder}/boards", schema, FEED_KEY)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            _quarantine(batch, folder, batch_id)
            incoming = current.filter_readable_boards(
                current.get_latest_readable(batch)
            )
            table.upsert(
                batch_label(batch_id),
                current.filter_newer_than_boards(incoming, table.read()),
            )

    def read_result() -> DataFrame:
        return scoreboards.scoreboard_rows(table.read(), [*FEED_KEY, "snapshot_id"])

    return StreamJob(parsed, folder, write_batch, read_result)


def archive_job(docs: DataFrame, folder: str) -> StreamJob:
    """Build a job that appends every document's game rows to ``<folder>/games``.

    The table is partitioned by sport, UTC fetch date and batch id, so a replay overwrites its own
    partitions instead of adding duplicates. Unreadable documents go to ``<folder>/quarantine``.
    """
    parsed = _decode_documents(docs, utc_date("fetched_at").alias("fetch_date"))
    table = Table(docs.sparkSession, folder, "games", ["sport", "fetch_date", "batch"])

    def to_archive_rows(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = scoreboards.scoreboard_rows(batch, [*DOCUMENT_KEY, "fetch_date"])
        return rows.withColumn("batch", F.lit(batch_id).cast("bigint"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            _quarantine(batch, folder, batch_id)
            table.replace_partitions(to_archive_rows(batch, batch_id))

    def read_result() -> DataFrame:
        return table.read(to_archive_rows(parsed, 0).schema).drop("batch")

    return StreamJob(parsed, folder, write_batch, read_result)
