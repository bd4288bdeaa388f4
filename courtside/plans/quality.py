"""Data quality jobs that validate the schedule before it is used for standings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import live, releases, schedule_quality
from courtside.sinks.tables import Table
from courtside.sources.landing import Landing
from courtside.workspace import output_folder


def schedule_validation(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Validate schedule rows and quarantine those that fail.

    Stores every input row in ``checked_schedules`` in a single write: valid rows in partition
    ``quarantined=false``, and invalid rows, with their ``broken_rules``, in ``quarantined=true``.
    Returns one row per rule violation.
    """
    validated = schedule_quality.with_failed_rules(Landing(spark, source).schedules())
    table = Table(
        spark, output_folder(spark, output), "checked_schedules", ["quarantined"]
    )
    stored = table.replace(
        validated.withColumn("quarantined", F.size("broken_rules") > 0)
    )
    return schedule_quality.violations(stored.filter("quarantined"))


def schedule_deduplication(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the schedule by game, since season files contain duplicate and conflicting rows.

    Overwrites ``distinct_games``. Completed rows take precedence, then later start times;
    ``conflicting`` flags games whose source rows disagreed.
    """
    games = schedule_quality.deduplicate(Landing(spark, source).schedules())
    return Table(spark, output_folder(spark, output), "distinct_games").replace(games)


def schedule_conflicts(spark: SparkSession, source: str) -> DataFrame:
    """Detect double bookings: two games for the same team starting less than 20 hours apart.

    Returns each pair once, lower game id first, with the gap in minutes.
    """
    return schedule_quality.booking_conflicts(Landing(spark, source).schedules())


def postponement_tracker(spark: SparkSession, source: str) -> DataFrame:
    """Track postponed games, since any that go unplayed leave teams with unequal game counts.

    ``outcome`` is the first of ``played``, ``canceled``, ``rescheduled`` and ``pending`` that
    applies in the season's latest release, or ``withdrawn`` if that release omits the game.
    """
    landing = Landing(spark, source)
    release_rows = releases.all_release_rows(landing.schedules(), landing.releases())
    return schedule_quality.postponements(release_rows)


def schedule_scoreboard_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile final scoreboard results against the schedule.

    Each is classified as ``match``, ``mismatch``, ``not_completed`` or ``not_in_schedule``.
    """
    landing = Landing(spark, source)
    return live.reconcile_finals(landing.documents_to_parse(), landing.schedules())


def result_publication_lag(spark: SparkSession, source: str) -> DataFrame:
    """Measure the per-game lag between the scoreboards and the standings.

    Returns each final result not marked completed in the initially landed schedule, with the time
    it reached a scoreboard and the first release that marks it completed. The release and the lag
    are null until such a release lands.
    """
    landing = Landing(spark, source)
    docs = landing.documents_to_parse()
    return live.publication_lag(docs, landing.schedules(), landing.releases())
