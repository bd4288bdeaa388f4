"""Jobs that monitor the scoreboard feeds and maintain the raw archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import coverage, feeds, game_states
from courtside.operators.field_profile import profile_fields
from courtside.sinks.reports import report_documents, report_figures
from courtside.sinks.tables import Table
from courtside.sources.document_files import DocumentFiles
from courtside.sources.landing import Landing
from courtside.workspace import output_folder


def scoreboard_file_ingest(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build an inventory of documents landed as individual files, to detect failed fetches.

    ``source`` is a directory partitioned as ``sport=/group_id=/snapshot_id=``. Overwrites
    ``file_inventory``, and lists the paths of empty, corrupt and misplaced files under ``reports``.
    """
    output_dir = output_folder(spark, output)
    files = DocumentFiles(spark, source)
    table = Table(spark, output_dir, "file_inventory")
    inventory = table.replace(feeds.build_file_inventory(files.documents()))
    unreadable = inventory.filter(~F.col("readable")).select("path", "file_bytes")
    report_table = Table(spark, output_dir, "reports/unreadable_files")
    report_documents(unreadable.unionByName(files.misplaced()), report_table)
    return inventory.drop("path")


def scoreboard_validation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate every document in the archive and quarantine unreadable ones.

    Reports the count of each verdict: ``missing``, ``malformed``, ``no_events``, ``empty``,
    ``incomplete``, ``ok``, or ``too_deep`` for nesting beyond Spark's parser limit. Overwrites
    ``verdicts``, whose ``quarantined=true`` partition keeps unreadable bodies unchanged.
    """
    output_dir = output_folder(spark, output)
    table = Table(spark, output_dir, "verdicts", ["quarantined"])
    verdicts = table.replace(
        feeds.validate_documents(Landing(spark, source).documents_to_parse())
    )
    counts = dict(verdicts.groupBy("verdict").count().collect())
    report_figures(spark, output_dir, "verdict_counts", counts)
    return verdicts.drop("quarantined", "body")


def scoreboard_game_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count each feed's games, both in total and on its current scoreboard.

    ``current_games`` is 0 for an empty scoreboard and null for a feed with no readable documents.
    """
    return feeds.count_games_by_feed(Landing(spark, source).documents_to_parse())


def feed_health(spark: SparkSession, source: str) -> DataFrame:
    """Return one row of outage, latency and staleness metrics per feed.

    A fetch is late if it took over a minute to land, and overtaken (out of order) if a newer one
    landed first. Staleness is measured against the latest fetch across all feeds.
    """
    return feeds.feed_health(Landing(spark, source).documents_to_parse())


def score_regressions(spark: SparkSession, source: str) -> DataFrame:
    """Detect stale or incorrect documents by finding polls in which a score decreased.

    Returns each such poll with the previous poll and both teams' score changes.
    """
    return game_states.find_score_regressions(
        Landing(spark, source).documents_to_parse()
    )


def scoreboard_snapshot_diff(spark: SparkSession, source: str) -> DataFrame:
    """Convert full scoreboard snapshots into a change feed for incremental consumers.

    Returns a row for each game that a readable poll ``added``, ``removed`` or ``changed``.
    """
    return feeds.diff_snapshots(Landing(spark, source).documents_to_parse())


def scoreboard_archive_compaction(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate consecutive identical polls to save storage, preserving every distinct body.

    Overwrites ``compacted_documents``, which has one row per run of identical polls of a feed. The
    source is not modified.
    """
    table = Table(spark, output_folder(spark, output), "compacted_documents")
    return table.replace(
        feeds.compact_archive(Landing(spark, source).documents())
    ).drop("body")


def scoreboard_field_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the JSON paths and types in use, since the feed has no fixed schema.

    A path that recently appeared or disappeared indicates schema drift.
    """
    return profile_fields(Landing(spark, source).documents_to_parse())


def scoreboard_coverage_estimate(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct games and teams in the feeds, per UTC day and in total.

    Overwrites ``daily_coverage``, whose sketches can be merged for any date range without rereading
    the documents; see ``coverage.estimate_coverage_between``.
    """
    summaries = coverage.build_daily_summaries(
        Landing(spark, source).documents_to_parse()
    )
    table = Table(spark, output_folder(spark, output), "daily_coverage")
    return coverage.estimate_coverage_by_day(table.replace(summaries))
