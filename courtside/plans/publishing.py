"""Jobs that publish JSON for clients and read it back."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import refresh
from courtside.keys import DEFAULT_CONFERENCE_ID, DEFAULT_GROUP_ID, SEASON_KEY, SPORTS
from courtside.operators import current, scoreboards, standings
from courtside.operators.relational import union_all
from courtside.sinks.json_files import write_json_lines
from courtside.sinks.reports import report_unreadable
from courtside.sinks.tables import Table
from courtside.sources import results
from courtside.sources.landing import Landing
from courtside.workspace import output_folder


def standings_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    conference_id: int = DEFAULT_CONFERENCE_ID,
) -> DataFrame:
    """Fully recompute and publish one conference's standings for each sport and season.

    Writes ``records/<sport>_<season>_records.json`` in rank order and reports each path. A season
    with no records, or no longer in the schedule, is written as ``[]``. The full refresh means
    corrected results need no rollback. Returns the records with their ``standing``.
    """
    schedules = Landing(spark, source).schedules(standings.NEEDED_COLUMNS)
    ranked = standings.with_standing(standings.team_records(schedules, conference_id))
    folder = output_folder(spark, output)
    files = refresh.publish_records(
        ranked, schedules, f"{folder}/records", clear_others=True
    )
    refresh.report_files(spark, folder, "standings_refresh", files)
    return ranked


def scoreboard_refresh(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    group_id: int = DEFAULT_GROUP_ID,
) -> DataFrame:
    """Publish each sport's scoreboard for one group from the latest readable poll.

    Writes ``scoreboards/<sport>_scoreboard.json`` in document order and reports each game count and
    path. Unreadable documents are skipped so that a failed poll cannot clear the scoreboard. All of
    them are listed under ``reports``, regardless of age. Returns the published games.
    """
    folder = output_folder(spark, output)
    docs = scoreboards.filter_group(
        Landing(spark, source).documents_to_parse(), group_id
    )
    boards, failures = current.parse_boards_and_failures(docs)
    report_unreadable(failures, folder, "scoreboard_refresh")
    files = refresh.publish_boards(boards, f"{folder}/scoreboards", clear_others=True)
    refresh.report_files(spark, folder, "scoreboard_refresh", files)
    return scoreboards.scoreboard_rows(boards, ["sport", "snapshot_id"])


def refresh_all_outputs(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Publish the four client-facing files: the women's and men's records and scoreboards.

    Returns one row per file. ``row_count`` is null for a file that had no input and was therefore
    not written.
    """
    config = refresh.RefreshConfig(source, output_folder(spark, output))
    row_counts = {
        file.name: file.row_count for file in refresh.run_refreshes(spark, config)
    }
    manifest = []
    for sport in SPORTS:
        for data_type in results.DATA_TYPES:
            file_name = results.published_name(sport, data_type)
            row_count = F.lit(row_counts.get(file_name)).cast("bigint")
            manifest.append(
                F.struct(F.lit(sport), F.lit(data_type), F.lit(file_name), row_count)
            )
    return spark.tvf.inline(F.array(manifest)).toDF(
        "sport", "data_type", "file_name", "row_count"
    )


def records_json_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Serialize each conference's standings to JSON so they can be served with a single lookup.

    The ``record_payloads`` table is partitioned by sport and season and sorted by conference; see
    ``results.fetch_payload``.
    """
    records = standings.team_records(
        Landing(spark, source).schedules(standings.NEEDED_COLUMNS)
    )
    payloads = standings.conference_payloads(records).sortWithinPartitions(
        *SEASON_KEY, "conference_id"
    )
    return Table(
        spark, output_folder(spark, output), "record_payloads", SEASON_KEY
    ).replace(payloads)


def scoreboard_json_export(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Serialize each feed's scoreboard to JSON so it can be served with a single lookup.

    The ``scoreboard_payloads`` table is partitioned by sport and sorted by group; see
    ``results.fetch_payload``. An empty scoreboard is serialized as ``[]``.
    """
    payloads = current.serialize_boards(
        current.get_current_boards(Landing(spark, source).documents())
    )
    table = Table(spark, output_folder(spark, output), "scoreboard_payloads", ["sport"])
    return table.replace(payloads.sortWithinPartitions("sport", "group_id"))


def _store_and_read_back(
    rows: DataFrame, sports: DataFrame, output: str | None, data_type: str
) -> DataFrame:
    spark = rows.sparkSession
    folder = f"{output_folder(spark, output)}/results"
    write_json_lines(rows, sports, folder, data_type)
    dfs = [rows.limit(0)]
    for sport in SPORTS:
        with suppress(results.ResultNotFoundError):
            dfs.append(results.read_result(spark, folder, sport, data_type))
    return union_all(dfs)


def stored_records_read_back(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all records as JSON Lines and read them back as a consumer would.

    Files are written to ``results/records``, one folder per sport; see ``results.read_result``.
    """
    schedules = Landing(spark, source).schedules(standings.NEEDED_COLUMNS)
    return _store_and_read_back(
        standings.team_records(schedules), schedules, output, "records"
    )


def stored_scoreboard_read_back(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all scoreboards as JSON Lines and read their games back as a consumer would.

    Files are written to ``results/scoreboard``, one folder per sport and one line per feed; see
    ``results.read_result``. ``row_pos`` is the game's position on its scoreboard.
    """
    boards = current.get_current_boards(Landing(spark, source).documents())
    games = current.extract_board_games(boards).drop("snapshot_id")
    return current.explode_games(
        _store_and_read_back(games, games, output, "scoreboard")
    )
