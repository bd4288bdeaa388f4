"""Jobs that load tables incrementally. A rerun against the same output applies only new data."""

from pyspark.sql import DataFrame, SparkSession

from courtside import loads
from courtside.keys import GAME_KEY, POLLED_GAME_KEY, RECORD_KEY, SEASON_KEY
from courtside.operators import directory, game_states, releases, standings
from courtside.sinks.keyed_table import KeyedTable
from courtside.sinks.reports import report_unreadable
from courtside.sinks.tables import Table
from courtside.sources.landing import Landing
from courtside.sources.schemas import TEAM_DIRECTORY
from courtside.workspace import output_folder


def schedule_release_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load exactly one release per season into ``schedule`` to avoid double-counting games.

    A newer release, or a correction with the same release id, overwrites the season's partition.
    Other partitions are not rewritten. Returns daily control totals.
    """
    landing = Landing(spark, source)
    incoming = landing.releases().unionByName(
        landing.schedules(), allowMissingColumns=True
    )
    table = Table(spark, output_folder(spark, output), "schedule", SEASON_KEY)
    return releases.daily_totals(loads.load_seasons(table, incoming))


def schedule_release_merge(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Detect changes in the latest releases and merge them into ``scheduled_games``.

    Returns one row per inserted, updated or deleted game.
    """
    landing = Landing(spark, source)
    baseline = landing.schedules()
    schema = releases.game_table(baseline).schema
    table = KeyedTable(
        spark, f"{output_folder(spark, output)}/scheduled_games", schema, GAME_KEY
    )
    return loads.merge_games(table, baseline, landing.releases())


def standings_release_update(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Update ``team_records`` for republished seasons only.

    Returns every record in those seasons, with count deltas against the initially landed schedule.
    """
    landing = Landing(spark, source)
    baseline = landing.schedules(standings.NEEDED_COLUMNS)
    schema = standings.team_records(baseline).schema
    table = KeyedTable(
        spark, f"{output_folder(spark, output)}/team_records", schema, RECORD_KEY
    )
    return loads.update_records(
        table, baseline, landing.releases().select("release_id", *baseline.columns)
    )


def game_state_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert each game's latest state into ``game_states``, since scoreboards drop old games.

    Only unprocessed documents are parsed. Rows also record when and how often the game was seen.
    """
    docs = Landing(spark, source).documents_to_parse()
    schema = game_states.get_latest_states(docs).schema
    table = KeyedTable(
        spark, f"{output_folder(spark, output)}/game_states", schema, POLLED_GAME_KEY
    )
    loads.upsert_game_states(table, docs)
    return table.read()


def team_directory_refresh(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert teams into the directory using their latest scoreboard names.

    Overwrites ``team_directory``, which has the same schema as the landed ``teams`` table. The
    landed table is not modified. Returns each team with its previous name and whether it was
    inserted, updated or unchanged.
    """
    landing = Landing(spark, source)
    folder = output_folder(spark, output)
    sightings, unreadable = directory.aggregate_team_sightings(
        landing.documents_to_parse()
    )
    refreshed = directory.refresh_directory(landing.teams(TEAM_DIRECTORY), sightings)
    Table(spark, folder, "team_directory").replace(refreshed.select(*TEAM_DIRECTORY))
    report_unreadable(unreadable, folder, "team_directory_refresh")
    return refreshed
