"""Document-level data quality checks and change history for the scoreboard feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import documents
from courtside.functions.json_text import exceeds_max_depth
from courtside.functions.times import SECOND, micros_between, micros_to_units
from courtside.keys import DOCUMENT_KEY, FEED_KEY
from courtside.operators.relational import broadcast_if_small, sums
from courtside.operators.scoreboards import SCORES, TEAM_IDS, parse_documents
from courtside.operators.timeline import Timeline
from courtside.workspace import materialize_with_count

LATE_THRESHOLD = 60 * SECOND


def _build_fetch_timeline(df: DataFrame) -> Timeline:
    return Timeline.of(df, FEED_KEY, ["snapshot_id"])


def count_games_by_feed(docs: DataFrame) -> DataFrame:
    """Count each feed's readable documents, their total games, and the games in the latest one."""
    with_counts = parse_documents(docs).withColumn(
        "games", documents.game_count(F.col("events"))
    )
    return with_counts.groupBy(*FEED_KEY).agg(
        F.count_if("readable").alias("documents"),
        F.sum("games").alias("game_rows"),
        F.max_by("games", F.when(F.col("readable"), F.col("snapshot_id"))).alias(
            "current_games"
        ),
    )


def build_file_inventory(files: DataFrame) -> DataFrame:
    """List each landed file with a ``readable`` flag and its game count (null if unreadable)."""
    game_count = F.when(F.col("readable"), documents.game_count(F.col("events"))).alias(
        "game_count"
    )
    parsed = parse_documents(files)
    return parsed.select(
        *FEED_KEY, "snapshot_id", "file_bytes", "readable", game_count, "path"
    )


def parse_failure_reason() -> Column:
    """Classify a parse failure as ``missing``, ``malformed`` or ``too_deep``; null if readable."""
    is_missing = F.col("body").isNull() | (F.col("body") == "")
    reason = F.when(exceeds_max_depth(F.col("body")), "too_deep").otherwise("malformed")
    return F.when(is_missing, "missing").when(~F.col("readable"), reason)


def _is_incomplete(game: Column) -> Column:
    required_fields = F.array(*(game[name] for name in ("game_id", *TEAM_IDS, *SCORES)))
    return F.exists(required_fields, lambda value: value.isNull() | (value == ""))


def validate_documents(docs: DataFrame) -> DataFrame:
    """Return each document's ``verdict`` and game counts, keeping ``body`` only if unreadable."""
    events = F.col("events")
    readable = F.col("readable")
    incomplete_count = F.size(
        F.filter(documents.extract_games(events), _is_incomplete)
    ).cast("bigint")
    with_counts = parse_documents(docs).withColumns(
        {
            "game_rows": F.when(readable, documents.game_count(events)),
            "incomplete_rows": F.when(readable, incomplete_count),
        }
    )
    verdict = (
        parse_failure_reason()
        .when(events.isNull(), "no_events")
        .when(F.col("game_rows") == 0, "empty")
        .when(F.col("incomplete_rows") > 0, "incomplete")
        .otherwise("ok")
    )
    return with_counts.select(
        *DOCUMENT_KEY,
        verdict.alias("verdict"),
        "game_rows",
        "incomplete_rows",
        (~readable).alias("quarantined"),
        F.when(~readable, F.col("body")).alias("body"),
    )


def feed_health(docs: DataFrame) -> DataFrame:
    """Compute each feed's failed, late and out-of-order fetches, longest outage and staleness."""
    readable = F.col("readable")
    fetches = (
        _build_fetch_timeline(
            parse_documents(docs).drop("body", "events", "http_status")
        )
        .running_max("last_good_id", F.when(readable, F.col("snapshot_id")))
        .reversed()
        .running_min("first_landing_since", F.col("landed_at"))
        .rows
    )
    # Each segment is one readable document and the consecutive failures that follow it.
    segments = fetches.groupBy(*FEED_KEY, "last_good_id").agg(
        F.count("*").alias("documents"),
        F.count_if(~readable).alias("unreadable"),
        F.count_if(micros_between("fetched_at", "landed_at") > LATE_THRESHOLD).alias(
            "late"
        ),
        F.count_if(F.col("first_landing_since") < F.col("landed_at")).alias(
            "overtaken"
        ),
        F.max(F.when(readable, F.col("fetched_at"))).alias("last_good_at"),
    )
    last_fetch = docs.agg(F.max("fetched_at")).scalar()
    return (
        segments.groupBy(*FEED_KEY)
        .agg(
            *sums("documents", "unreadable", "late", "overtaken"),
            F.max("unreadable").alias("longest_failure_run"),
            F.max("last_good_at").alias("last_good_at"),
        )
        .withColumn("last_fetch", last_fetch)
        .withColumn(
            "stale_seconds",
            micros_to_units(micros_between("last_good_at", "last_fetch"), SECOND),
        )
        .drop("last_fetch")
    )


def diff_snapshots(docs: DataFrame) -> DataFrame:
    """Return the games added, removed or changed between a feed's consecutive readable documents.

    Each document stays in a single row and its games array is compared with the previous
    document's, which avoids a game-level join.
    """
    games = documents.deduplicate_games(F.col("events")).alias("games")
    boards = parse_documents(docs).filter("readable").select(*DOCUMENT_KEY, games)
    with_previous = (
        _build_fetch_timeline(boards)
        .previous("before", F.struct("snapshot_id", "games"))
        .rows
    )
    return with_previous.select(
        *FEED_KEY,
        "snapshot_id",
        F.col("before.snapshot_id").alias("previous_snapshot_id"),
        F.inline(documents.diff_games(F.col("before.games"), F.col("games"))),
    )


def compact_archive(docs: DataFrame) -> DataFrame:
    """Collapse each run of consecutive, byte-identical polls into one row with its ``body``.

    Runs are detected using SHA-256 digests to avoid sorting the bodies, which are joined back later.
    """
    digests = docs.select(
        *DOCUMENT_KEY,
        "fetched_at",
        F.unhex(F.sha2("body", 256)).alias("digest"),
        F.octet_length("body").cast("bigint").alias("body_bytes"),
    )
    runs, run_count = materialize_with_count(
        _build_fetch_timeline(digests)
        .run_number("run", "digest")
        .rows.groupBy(*FEED_KEY, "run")
        .agg(
            F.min("snapshot_id").alias("first_snapshot_id"),
            F.max("snapshot_id").alias("last_snapshot_id"),
            F.min_by("fetched_at", "snapshot_id").alias("first_fetched_at"),
            F.max_by("fetched_at", "snapshot_id").alias("last_fetched_at"),
            F.count("*").alias("documents"),
            F.max("body_bytes").alias("body_bytes"),
        )
        .drop("run")
    )
    bodies = docs.select(F.col("snapshot_id").alias("first_snapshot_id"), "body")
    compacted = bodies.join(broadcast_if_small(runs, run_count), "first_snapshot_id")
    return compacted.select(*runs.columns, "body")
