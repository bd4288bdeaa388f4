"""Standings and scoreboard refresh stages as standalone jobs, for tracing data lineage."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside import refresh
from courtside.functions.documents import extract_competitor_fields
from courtside.functions.records import safe_ratio
from courtside.keys import (
    DEFAULT_CONFERENCE_ID,
    DEFAULT_GROUP_ID,
    DOCUMENT_KEY,
    POLL_ORDER,
    RECORD_KEY,
    SEASON_KEY,
    SPORTS,
)
from courtside.operators import games, scoreboards, standings
from courtside.operators.relational import union_all
from courtside.sinks.tables import empty_dataframe
from courtside.sources import results
from courtside.sources.landing import Landing
from courtside.sources.schemas import ddl
from courtside.workspace import output_folder

_TEAM_GAME_COLUMNS = (*SEASON_KEY, *games.TEAM_GAME_COLUMNS)


def landed_schedules(spark: SparkSession, source: str) -> DataFrame:
    """Read the season files with their declared schema."""
    return Landing(spark, source).schedules()


def completed_rows(spark: SparkSession, source: str) -> DataFrame:
    """Filter the schedule to completed games, which count towards the standings."""
    return games.filter_completed_games(landed_schedules(spark, source))


def game_results(spark: SparkSession, source: str) -> DataFrame:
    """Select the teams, winner flags and conferences of each completed game."""
    schedules = Landing(spark, source).schedules(standings.NEEDED_COLUMNS)
    return games.select_game_columns(games.filter_completed_games(schedules))


def home_sides(spark: SparkSession, source: str) -> DataFrame:
    """Return each completed game from the home team's perspective."""
    return games.to_home_games(game_results(spark, source)).select(*_TEAM_GAME_COLUMNS)


def away_sides(spark: SparkSession, source: str) -> DataFrame:
    """Return each completed game from the away team's perspective."""
    return games.to_away_games(game_results(spark, source)).select(*_TEAM_GAME_COLUMNS)


def both_sides(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per team for each completed game."""
    return games.team_games(game_results(spark, source)).select(*_TEAM_GAME_COLUMNS)


def flagged_sides(spark: SparkSession, source: str) -> DataFrame:
    """Add a conference-game flag to each team-game row."""
    return games.flag_conference_games(both_sides(spark, source))


def side_indicators(spark: SparkSession, source: str) -> DataFrame:
    """Return the outcome indicators that each team-game row contributes to the team's totals."""
    indicators = standings.outcome_indicators(flagged_sides(spark, source))
    return indicators.select(*RECORD_KEY, "game_id", *standings.INDICATORS)


def record_totals(spark: SparkSession, source: str) -> DataFrame:
    """Count each team's games and wins for the overall, home, away and conference splits."""
    return standings.team_totals(side_indicators(spark, source))


def record_losses(spark: SparkSession, source: str) -> DataFrame:
    """Derive each team's four loss counts from its games and wins."""
    loss_cols = (loss_col for _, _, loss_col in standings.SPLITS.values())
    return standings.with_losses(record_totals(spark, source)).select(
        *RECORD_KEY, *loss_cols
    )


def record_displays(spark: SparkSession, source: str) -> DataFrame:
    """Format each team's four records as display strings."""
    counts = standings.with_losses(record_totals(spark, source))
    return standings.with_displays(counts).select(*RECORD_KEY, *standings.SPLITS)


def exact_win_shares(spark: SparkSession, source: str) -> DataFrame:
    """Return each team's overall and conference win percentages at full precision."""
    return record_totals(spark, source).select(
        *RECORD_KEY,
        safe_ratio(F.col("wins"), F.col("total_games")).alias("win_share"),
        safe_ratio(F.col("conf_wins"), F.col("conf_games")).alias("conf_win_share"),
    )


def rounded_win_shares(spark: SparkSession, source: str) -> DataFrame:
    """Return each team's win percentages rounded to three decimals, as used to sort standings."""
    counts = standings.with_losses(record_totals(spark, source))
    return standings.with_win_pcts(counts).select(
        *RECORD_KEY, *standings.STANDING_SCORES
    )


def conference_records(
    spark: SparkSession, source: str, conference_id: int = DEFAULT_CONFERENCE_ID
) -> DataFrame:
    """Return the unsorted team records for one conference."""
    schedules = Landing(spark, source).schedules(standings.NEEDED_COLUMNS)
    return standings.team_records(schedules, conference_id)


def sorted_records(spark: SparkSession, source: str) -> DataFrame:
    """Sort each season's records from best to worst across all conferences."""
    schedules = Landing(spark, source).schedules(standings.NEEDED_COLUMNS)
    return standings.standings(schedules, conference_id=None)


def conference_table(
    spark: SparkSession, source: str, conference_id: int = DEFAULT_CONFERENCE_ID
) -> DataFrame:
    """Return one conference's standings in display order, without writing output."""
    schedules = Landing(spark, source).schedules(standings.NEEDED_COLUMNS)
    return standings.standings(schedules, conference_id)


def group_documents(
    spark: SparkSession, source: str, group_id: int = DEFAULT_GROUP_ID
) -> DataFrame:
    """Select the raw documents for one group."""
    docs = scoreboards.filter_group(Landing(spark, source).documents(), group_id)
    return docs.select(*DOCUMENT_KEY, "http_status", "body")


def _read_parsed_documents(spark: SparkSession, source: str) -> DataFrame:
    return scoreboards.parse_documents(Landing(spark, source).documents_to_parse())


def _read_competitions(spark: SparkSession, source: str) -> DataFrame:
    return scoreboards.explode_competitions(
        scoreboards.explode_events(_read_parsed_documents(spark, source))
    )


def decoded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Parse each document and return its ``readable`` flag and event count."""
    event_count = F.array_size("events").alias("event_count")
    return _read_parsed_documents(spark, source).select(
        *DOCUMENT_KEY, "readable", event_count
    )


def listed_events(spark: SparkSession, source: str) -> DataFrame:
    """Explode readable documents into events, including events without a competition."""
    return scoreboards.explode_events(_read_parsed_documents(spark, source)).drop(
        "competitions"
    )


def listed_competitions(spark: SparkSession, source: str) -> DataFrame:
    """Explode events into one row per competition."""
    return _read_competitions(spark, source).select(*POLL_ORDER, "game_id")


def listed_competitors(spark: SparkSession, source: str) -> DataFrame:
    """Return every competitor as received, including duplicate and mislabeled entries."""
    competitors = F.posexplode("competition.competitors").alias(
        "competitor_pos", "competitor"
    )
    exploded = _read_competitions(spark, source).select(*POLL_ORDER, competitors)
    return exploded.withColumns(extract_competitor_fields(F.col("competitor"))).drop(
        "competitor"
    )


def competition_sides(spark: SparkSession, source: str) -> DataFrame:
    """Return the home and away team ids and scores for each competition."""
    sides = scoreboards.pivot_sides(_read_competitions(spark, source))
    return sides.select(*POLL_ORDER, *scoreboards.TEAM_IDS, *scoreboards.SCORES)


def competition_statuses(spark: SparkSession, source: str) -> DataFrame:
    """Return the period and status label for each competition."""
    statuses = scoreboards.game_status(_read_competitions(spark, source))
    return statuses.select(*POLL_ORDER, "period", "status")


def game_fields(spark: SparkSession, source: str) -> DataFrame:
    """Return only the seven published fields for each game in each document."""
    return scoreboards.scoreboard_rows(
        _read_parsed_documents(spark, source), keys=(), positions=False
    )


def group_games(
    spark: SparkSession, source: str, group_id: int = DEFAULT_GROUP_ID
) -> DataFrame:
    """Flatten all documents for one group, without writing output."""
    docs = Landing(spark, source).documents_to_parse()
    return scoreboards.scoreboard(scoreboards.filter_group(docs, group_id))


def _publish_and_read(
    spark: SparkSession, source: str, output: str | None, data_type: str
) -> DataFrame:
    folder = output_folder(spark, output)
    refresh.run_refreshes(spark, refresh.RefreshConfig(source, folder), [data_type])
    columns = {
        "sport": "string",
        "row_pos": "int",
        **results.PUBLISHED_FIELDS[data_type],
    }
    dfs = [empty_dataframe(spark, StructType.fromDDL(ddl(columns)))]
    for sport in SPORTS:
        with suppress(results.ResultNotFoundError):
            dfs.append(results.read_published(spark, folder, sport, data_type))
    return union_all(dfs)


def published_records(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish both ``<sport>_records.json`` files and read them back as a client would."""
    return _publish_and_read(spark, source, output, "records")


def published_scoreboards(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish both ``<sport>_scoreboard.json`` files and return their elements in order."""
    return _publish_and_read(spark, source, output, "scoreboard")
