"""Streaming jobs that monitor feed polling: sliding-window activity and polling sessions.

Documents can arrive days late and must still be counted, so neither job uses a watermark. Each
batch recomputes only the affected windows or feeds.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import documents, text
from courtside.functions.times import MINUTE, micros_between, time_bucket
from courtside.keys import FEED_KEY
from courtside.operators.relational import diff_snapshots, join_null_safe, sums
from courtside.operators.scoreboards import parse_documents
from courtside.sinks.keyed_table import KeyedTable
from courtside.streaming.job import StreamJob, batch_label
from courtside.workspace import materialize, materialize_with_metrics

WINDOW_STEP = 15 * MINUTE
STEPS_PER_WINDOW = 4
SESSION_GAP = 45 * MINUTE

_OVERLAP = STEPS_PER_WINDOW - 1
_SLOT_MEMBER_KEYS = ("sport", "slot", "game_id")
_WINDOW_KEYS = ("sport", "window_start")
_SESSION_KEYS = (*FEED_KEY, "session_start")


def _slot_members(docs: DataFrame) -> DataFrame:
    """Return a row per live game per 15-minute slot, plus a null-game row with the poll counts."""
    games = documents.extract_games(F.col("events"))
    live_games = F.filter(
        games, lambda game: text.is_in_play(game["status"], game["period"])
    )
    game_ids = F.concat(F.array(F.lit(None)), F.array_compact(live_games["game_id"]))
    is_poll = F.col("game_id").isNull()
    return (
        parse_documents(docs)
        .withColumn("slot", time_bucket("fetched_at", WINDOW_STEP))
        .withColumn("game_id", F.explode(game_ids))
        .groupBy(*_SLOT_MEMBER_KEYS)
        .agg(
            F.count_if(is_poll).alias("documents"),
            F.count_if(is_poll & ~F.col("readable")).alias("unreadable"),
        )
    )


def _explode_sliding_windows(members: DataFrame) -> DataFrame:
    start_slots = F.sequence(F.col("slot") - _OVERLAP, F.col("slot"))
    return members.withColumn("first_slot", F.explode(start_slots)).withColumn(
        "window_start", F.timestamp_micros(F.col("first_slot") * WINDOW_STEP)
    )


def _window_counts(windowed: DataFrame) -> DataFrame:
    live_games = F.count_distinct("game_id").alias("live_games")
    return windowed.groupBy(*_WINDOW_KEYS).agg(
        *sums("documents", "unreadable"), live_games
    )


def feed_activity_job(docs: DataFrame, folder: str) -> StreamJob:
    """Build a job that counts polls, failures and distinct live games per one-hour sliding window.

    Streaming aggregations do not support exact distinct counts, so the live games in each
    15-minute slot are stored in a table. That table is the only state, and the counts in
    ``<folder>/windows`` are computed from it.
    """
    spark = docs.sparkSession
    members = _slot_members(docs)
    slots = KeyedTable(
        spark, f"{folder}/quarter_hours", members.schema, _SLOT_MEMBER_KEYS
    )
    schema = _window_counts(_explode_sliding_windows(members)).schema
    windows = KeyedTable(spark, f"{folder}/windows", schema, _WINDOW_KEYS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        incoming, slot_bounds = materialize_with_metrics(
            _slot_members(batch),
            first=F.min("slot") - _OVERLAP,
            last=F.max("slot") + _OVERLAP,
        )
        in_range = F.col("slot").between(
            F.lit(slot_bounds["first"]), F.lit(slot_bounds["last"])
        )
        existing = join_null_safe(
            slots.read().filter(in_range), incoming, _SLOT_MEMBER_KEYS, "left_semi"
        )
        grouped = existing.unionByName(incoming).groupBy(*_SLOT_MEMBER_KEYS)
        slots.upsert(
            batch_label(batch_id), grouped.agg(*sums("documents", "unreadable"))
        )
        affected_keys = materialize(
            _explode_sliding_windows(incoming).select(*_WINDOW_KEYS).distinct()
        )
        candidate_rows = _explode_sliding_windows(slots.read().filter(in_range))
        affected_rows = candidate_rows.join(
            affected_keys, list(_WINDOW_KEYS), "left_semi"
        )
        windows.upsert(batch_label(batch_id), _window_counts(affected_rows))

    return StreamJob(
        docs.select("sport", "fetched_at", "body"), folder, write_batch, windows.read
    )


def _polling_spans(docs: DataFrame) -> DataFrame:
    """Pre-aggregate each feed's fetches into time buckets of length ``SESSION_GAP``.

    Fetches in the same bucket always belong to the same session.
    """
    return (
        docs.groupBy(*FEED_KEY, time_bucket("fetched_at", SESSION_GAP).alias("slot"))
        .agg(
            F.min("fetched_at").alias("session_start"),
            F.max("fetched_at").alias("session_end"),
            F.count("*").alias("documents"),
            F.count_if(~F.col("http_status").eqNullSafe(200)).alias("failed_fetches"),
        )
        .drop("slot")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge a feed's spans that overlap or are at most ``SESSION_GAP`` apart."""
    by_start = Window.partitionBy(*FEED_KEY).orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_gap", micros_between(prev_max_end, "session_start") > SESSION_GAP
        )
        .withColumn("session", F.count_if("after_gap").over(by_start))
        .groupBy(*FEED_KEY, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            *sums("documents", "failed_fetches"),
        )
        .drop("session")
    )


def polling_sessions_job(docs: DataFrame, folder: str) -> StreamJob:
    """Build a job that sessionizes each feed's fetches into ``<folder>/sessions``.

    Spark's session windows emit a session only after the watermark closes it. Here open sessions
    are visible immediately, and a late-arriving fetch can still merge two existing sessions.
    """
    fetches = docs.select(*FEED_KEY, "fetched_at", "http_status")
    schema = _polling_spans(fetches).schema
    table = KeyedTable(docs.sparkSession, f"{folder}/sessions", schema, _SESSION_KEYS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spans = materialize(_polling_spans(batch))
        existing = table.read().join(
            spans.select(*FEED_KEY).distinct(), list(FEED_KEY), "left_semi"
        )
        sessions = _merge_spans(existing.unionByName(spans))
        table.apply(
            batch_label(batch_id), diff_snapshots(existing, sessions, _SESSION_KEYS)
        )

    return StreamJob(fetches, folder, write_batch, table.read)
