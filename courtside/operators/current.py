"""Derive each feed's current scoreboard from its latest readable document.

A *board* is one row per feed with that document's ``snapshot_id`` and all its parsed ``events``.
Both are null if the feed has no readable documents, which is distinct from an empty board.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import documents
from courtside.functions.json_text import to_compact_json
from courtside.keys import DOCUMENT_KEY, FEED_KEY
from courtside.operators import scoreboards
from courtside.operators.feeds import parse_failure_reason
from courtside.operators.relational import (
    broadcast_if_small,
    high_cardinality_first,
    fits_broadcast,
)
from courtside.workspace import materialize, materialize_with_metrics

_RECENT_DOCS_PER_FEED = 3


def get_latest_readable(parsed: DataFrame, keys: Sequence[str] = FEED_KEY) -> DataFrame:
    """Return the latest readable document per key, and the lowest snapshot id as ``oldest_seen``."""
    readable_id = F.when(F.col("readable"), F.col("snapshot_id"))
    return parsed.groupBy(*keys).agg(
        F.max(readable_id).alias("snapshot_id"),
        F.max_by("events", readable_id).alias("events"),
        F.min("snapshot_id").alias("oldest_seen"),
    )


def parse_boards_and_failures(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse once and return each feed's board and each unreadable document with its ``verdict``."""
    failure = F.when(
        ~F.col("readable"),
        F.struct("snapshot_id", parse_failure_reason().alias("verdict")),
    )
    parsed = scoreboards.parse_documents(docs).withColumn("failure", failure)
    aggregated = materialize(get_latest_readable(parsed, [*FEED_KEY, "failure"]))
    boards = get_latest_readable(
        aggregated.withColumn("readable", F.isnull("failure"))
    ).drop("oldest_seen")
    failures = aggregated.filter(F.isnotnull("failure")).select(*FEED_KEY, "failure.*")
    return boards, failures.select(*DOCUMENT_KEY, "verdict")


def _get_recent_documents(docs: DataFrame) -> DataFrame:
    """Return each feed's recent documents, ranking only ids to avoid sorting or shuffling old bodies."""
    newest_first = Window.partitionBy(high_cardinality_first(*FEED_KEY)).orderBy(
        F.desc("snapshot_id")
    )
    ranked = docs.select(*DOCUMENT_KEY, F.row_number().over(newest_first).alias("age"))
    recent = ranked.filter(F.col("age") <= _RECENT_DOCS_PER_FEED)
    bounds, metrics = materialize_with_metrics(
        recent.groupBy(*FEED_KEY).agg(F.min("snapshot_id").alias("since")),
        feeds=F.count("*"),
        oldest=F.min("since"),
    )
    docs = docs.filter(F.col("snapshot_id") >= F.lit(metrics["oldest"]))
    if not fits_broadcast(docs.sparkSession, metrics["feeds"]):
        return (
            docs  # Parsing the extra bodies is cheaper than shuffling them for a join.
        )
    # Recent documents tend to be concentrated in a few files, so repartition before parsing.
    recent_docs = docs.join(F.broadcast(bounds), list(FEED_KEY)).filter(
        "snapshot_id >= since"
    )
    return recent_docs.drop("since").repartition(*FEED_KEY)


def get_current_boards(docs: DataFrame) -> DataFrame:
    """Return the current board for each feed in an archive of raw documents.

    Parsing is the main cost, and most of the archive is superseded. Only the latest few documents
    per feed are parsed, falling back to a feed's older documents if none of those are readable.
    Jobs that also report failures use ``parse_boards_and_failures``, which returns the same boards.
    """
    is_unresolved = F.col("snapshot_id").isNull()
    boards, metrics = materialize_with_metrics(
        get_latest_readable(scoreboards.parse_documents(_get_recent_documents(docs))),
        unresolved=F.count_if(is_unresolved),
    )
    if metrics["unresolved"]:
        unresolved_feeds = boards.filter(is_unresolved).select(*FEED_KEY, "oldest_seen")
        older_docs = docs.join(
            broadcast_if_small(unresolved_feeds, metrics["unresolved"]), list(FEED_KEY)
        ).filter(F.col("snapshot_id") <= F.col("oldest_seen"))
        fallback = materialize(
            get_latest_readable(scoreboards.parse_documents(older_docs))
        )
        boards = boards.filter(~is_unresolved).unionByName(fallback)
    return boards.drop("oldest_seen")


def filter_readable_boards(boards: DataFrame) -> DataFrame:
    return boards.filter(F.col("snapshot_id").isNotNull())


def filter_newer_than_boards(df: DataFrame, boards: DataFrame) -> DataFrame:
    """Keep rows that are newer than their feed's board, or whose feed has no board."""
    board_ids = boards.select(*FEED_KEY, F.col("snapshot_id").alias("shown_id"))
    is_newer = F.col("shown_id").isNull() | (F.col("snapshot_id") > F.col("shown_id"))
    return df.join(board_ids, list(FEED_KEY), "left").filter(is_newer).drop("shown_id")


def extract_board_games(boards: DataFrame) -> DataFrame:
    """Return one row per readable board, with the published game fields in a ``games`` array."""
    games = documents.extract_games(F.col("events")).alias("games")
    return filter_readable_boards(boards).select(*FEED_KEY, "snapshot_id", games)


def explode_games(board_games: DataFrame) -> DataFrame:
    """Explode ``games`` into one row per game, with its zero-based position in ``row_pos``."""
    exploded = board_games.select(
        *FEED_KEY, F.posexplode("games").alias("row_pos", "game")
    )
    return exploded.select(*FEED_KEY, "row_pos", "game.*")


def preview_boards(boards: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` games of each board."""
    return explode_games(
        extract_board_games(boards).withColumn("games", F.slice("games", 1, limit))
    )


def serialize_boards(boards: DataFrame) -> DataFrame:
    """Serialize each board to a JSON array in ``payload``. An empty board becomes ``[]``."""
    return extract_board_games(boards).select(
        *FEED_KEY,
        "snapshot_id",
        F.size("games").cast("bigint").alias("game_count"),
        to_compact_json(F.col("games")).alias("payload"),
    )
