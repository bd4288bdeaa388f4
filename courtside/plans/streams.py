"""Streaming jobs that process all available input and then stop.

Each job stores its checkpoint and tables in its own folder under ``output`` and resumes from there.
To run one continuously, call ``start`` on the ``StreamJob`` from ``courtside.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession

from courtside.keys import DEFAULT_CONFERENCE_ID
from courtside.sources.landing import Landing
from courtside.streaming import games, monitoring, scoreboards, standings
from courtside.workspace import output_folder


def scoreboard_refresh_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update each feed's scoreboard as polls arrive, without reprocessing the archive.

    Returns the games on all scoreboards.
    """
    folder = f"{output_folder(spark, output)}/current_scoreboards"
    docs = Landing(spark, source).document_stream()
    return scoreboards.current_boards_job(docs, folder).catch_up()


def scoreboard_archive_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Append flattened game rows to the archive as polls arrive, parsing each document only once.

    Returns the full archive.
    """
    folder = f"{output_folder(spark, output)}/scoreboard_archive"
    return scoreboards.archive_job(
        Landing(spark, source).document_stream(), folder
    ).catch_up()


def standings_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update all team records as schedule rows arrive, without recomputing the season.

    Returns the records, which match those of a batch run over the same rows.
    """
    folder = f"{output_folder(spark, output)}/running_standings"
    return standings.records_job(
        Landing(spark, source).schedule_stream(), folder
    ).catch_up()


def release_standings_stream(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    conference_id: int = DEFAULT_CONFERENCE_ID,
) -> DataFrame:
    """Keep one conference's records in sync with each season's latest release.

    Releases may span micro-batches and arrive out of order. Returns the records with their source
    release.
    """
    folder = f"{output_folder(spark, output)}/release_standings_{conference_id}"
    releases = Landing(spark, source).release_stream()
    return standings.release_standings_job(releases, folder, conference_id).catch_up()


def final_results_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Deduplicate final results across scoreboard polls into one result per game.

    Returns each finished game with its latest score and whether the final score ever changed.
    """
    folder = f"{output_folder(spark, output)}/final_results"
    return games.final_results_job(
        Landing(spark, source).document_stream(), folder
    ).catch_up()


def close_game_alerts_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Emit alerts for games within three points in the final period or overtime.

    Returns one alert per game, from the first qualifying poll, with both team names.
    """
    folder = f"{output_folder(spark, output)}/close_games"
    landing = Landing(spark, source)
    job = games.close_game_alerts_job(
        landing.document_stream(), landing.teams(), folder
    )
    return job.catch_up()


def feed_activity_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Count polls, failures and live games for a dashboard (1-hour window, 15-minute slide)."""
    folder = f"{output_folder(spark, output)}/feed_activity"
    return monitoring.feed_activity_job(
        Landing(spark, source).document_stream(), folder
    ).catch_up()


def polling_sessions_stream(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Sessionize each feed's polls, starting a new session after a gap of more than 45 minutes.

    Gaps between a feed's sessions indicate outages or inactive days.
    """
    folder = f"{output_folder(spark, output)}/polling_sessions"
    docs = Landing(spark, source).document_stream()
    return monitoring.polling_sessions_job(docs, folder).catch_up()
