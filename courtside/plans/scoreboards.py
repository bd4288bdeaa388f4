"""Jobs that parse scoreboard documents into game rows and track game state."""

from pyspark.sql import DataFrame, SparkSession

from courtside.keys import CURRENT_SEASON, DOCUMENT_KEY
from courtside.operators import current, game_states, live, scoreboards
from courtside.sinks.reports import report_unreadable
from courtside.sinks.tables import Table
from courtside.sources.landing import Landing
from courtside.workspace import output_folder


def scoreboard_flatten(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Flatten the full archive of JSON documents into one row per game and poll.

    Ids and scores remain raw strings. Overwrites ``game_rows``. Unreadable documents are written
    to the ``readable=false`` partition and also listed in ``reports``.
    """
    folder = output_folder(spark, output)
    rows = scoreboards.rows_and_failures(Landing(spark, source).documents_to_parse())
    stored = Table(spark, folder, "game_rows", ["readable"]).replace(rows)
    report_unreadable(
        stored.filter("NOT readable").select(*DOCUMENT_KEY),
        folder,
        "scoreboard_flatten",
    )
    return stored.filter("readable").drop("readable")


def scoreboard_preview(spark: SparkSession, source: str) -> DataFrame:
    """Return the first ten games on each feed's current scoreboard."""
    return current.preview_boards(
        current.get_current_boards(Landing(spark, source).documents())
    )


def scoreboard_ticker(
    spark: SparkSession, source: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Enrich the current scoreboards with team names and records for a score ticker.

    Games with an unmatched team are retained, with a null name or record.
    """
    landing = Landing(spark, source)
    boards = current.get_current_boards(landing.documents())
    return live.ticker(boards, landing.schedules(), landing.teams(), season)


def scoreboard_typed_games(spark: SparkSession, source: str) -> DataFrame:
    """Cast ids and scores to numeric types and derive the game phase and seconds remaining.

    Strings that are not plain numbers become null instead of failing the job.
    """
    docs = Landing(spark, source).documents_to_parse()
    return scoreboards.typed_games(scoreboards.scoreboard(docs))


def scoreboard_as_of_tip_off(
    spark: SparkSession, source: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Return the poll displayed as of each tip-off, its age, and whether it listed the game.

    Considers only documents that had landed by tip-off in the home team's conference feed.
    """
    landing = Landing(spark, source)
    return live.boards_at_tip_off(
        landing.schedules(), landing.documents_to_parse(), season
    )


def game_state_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Build an SCD Type 2 history of each game's score, period and status.

    Overwrites ``game_history``, which supports point-in-time queries. Each game's current version
    has a null ``valid_to``.
    """
    history = game_states.build_state_history(
        Landing(spark, source).documents_to_parse()
    )
    return Table(spark, output_folder(spark, output), "game_history").replace(history)


def game_flow(spark: SparkSession, source: str) -> DataFrame:
    """Compute lead changes, largest leads and comebacks to help identify exciting games.

    Metrics use polled scores only, so a lead gained and lost between two polls is missed.
    """
    return game_states.compute_game_flow(Landing(spark, source).documents_to_parse())


def halftime_lead_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Compute how often the halftime leader wins, by lead size and leading side.

    Excludes games that were tied at halftime or ended in a tie.
    """
    return game_states.halftime_lead_outcomes(
        Landing(spark, source).documents_to_parse()
    )
