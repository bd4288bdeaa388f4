"""Refresh jobs that publish conference standings and scoreboard JSON for clients."""

import json
import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import keys
from courtside.filesystem import FileSystem
from courtside.operators import current, scoreboards, standings
from courtside.sinks.json_files import PublishedFile, write_json_arrays
from courtside.sinks.reports import report_figures, report_unreadable
from courtside.sources.landing import Landing
from courtside.sources.results import DATA_TYPES
from courtside.sources.schemas import GAME_FIELDS, RECORD_FIELDS
from courtside.workspace import scratch_space

logger = logging.getLogger(__name__)


class ConfigError(ValueError):
    """Raised when a config file is invalid JSON or its keys do not match ``RefreshConfig``."""


@dataclass(frozen=True)
class RefreshConfig:
    """Source path, output directory and filters for a refresh."""

    source: str
    output_dir: str
    season: int = keys.CURRENT_SEASON
    conference_id: int = keys.DEFAULT_CONFERENCE_ID
    group_id: int = keys.DEFAULT_GROUP_ID

    @classmethod
    def from_file(cls, path: str) -> "RefreshConfig":
        """Load a JSON object whose keys are the fields of this class."""
        try:
            return cls(**json.loads(Path(path).read_text(encoding="utf-8")))
        except (TypeError, json.JSONDecodeError) as error:
            raise ConfigError(
                f"{path} is not a valid configuration: {error}"
            ) from error


class RefreshError(Exception):
    """Raised when a refresh fails. Its existing files are kept and other refreshes still finish."""

    def __init__(
        self, failures: dict[str, Exception], published: list[PublishedFile]
    ) -> None:
        super().__init__(f"The refresh of {' and '.join(failures)} failed")
        self.failures = failures
        self.published = published


def _file_name(name_by: Sequence[str], data_type: str) -> Column:
    """A name such as ``wbb_records.json``, escaped so that no value can point to another folder."""
    parts = (F.url_encode(F.col(column).cast("string")) for column in name_by)
    return F.concat_ws("_", *parts, F.lit(f"{data_type}.json")).alias("file_name")


def _list_existing_files(
    spark: SparkSession, output_dir: str, data_type: str
) -> DataFrame:
    names = [
        n
        for n in FileSystem(spark).names(output_dir)
        if n.endswith(f"_{data_type}.json")
    ]
    return spark.tvf.explode(F.lit(names).cast("array<string>")).toDF("file_name")


def report_files(
    spark: SparkSession, output_dir: str, name: str, files: list[PublishedFile]
) -> None:
    """Report the path and row count of each published file."""
    report_figures(
        spark, output_dir, name, {file.path: file.row_count for file in files}
    )


def publish_records(
    records: DataFrame,
    schedules: DataFrame,
    output_dir: str,
    name_by: Sequence[str] = keys.SEASON_KEY,
    clear_others: bool = False,
) -> list[PublishedFile]:
    """Write one standings file per ``name_by`` key in ``schedules``; ``[]`` if it has no records.

    With ``clear_others``, stale record files in ``output_dir`` are also overwritten with ``[]``.
    """
    file_name = _file_name(name_by, "records")
    files = schedules.select(*name_by).distinct().select(file_name)
    if clear_others:
        files = files.unionByName(
            _list_existing_files(records.sparkSession, output_dir, "records")
        )
    order_by = standings.table_order()
    return write_json_arrays(
        records.select("*", file_name), files, output_dir, RECORD_FIELDS, order_by
    )


def publish_boards(
    boards: DataFrame, output_dir: str, clear_others: bool = False
) -> list[PublishedFile]:
    """Write one group's scoreboard per sport. Sports with no readable data keep their old files.

    With ``clear_others``, files for sports absent from ``boards`` are overwritten with ``[]``.
    """
    file_name = _file_name(["sport"], "scoreboard")
    files = current.filter_readable_boards(boards).select(file_name)
    if clear_others:
        existing_files = _list_existing_files(
            boards.sparkSession, output_dir, "scoreboard"
        )
        files = files.unionByName(
            existing_files.join(boards.select(file_name), "file_name", "left_anti")
        )
    games = scoreboards.scoreboard_rows(boards, ["sport"]).select("*", file_name)
    return write_json_arrays(
        games, files, output_dir, GAME_FIELDS, keys.POSITION_COLUMNS
    )


def refresh_standings(
    spark: SparkSession, config: RefreshConfig
) -> list[PublishedFile]:
    """Overwrite ``<sport>_records.json`` for each sport that has rows in the configured season."""
    schedules = Landing(spark, config.source).schedules(standings.NEEDED_COLUMNS)
    season_games = schedules.filter(
        (F.col("season") == config.season) & F.col("sport").isin(*keys.SPORTS)
    )
    records = standings.team_records(season_games, config.conference_id)
    return publish_records(records, season_games, config.output_dir, name_by=["sport"])


def refresh_scoreboard(
    spark: SparkSession, config: RefreshConfig
) -> list[PublishedFile]:
    """Replace ``<sport>_scoreboard.json`` for each sport that has a readable document."""
    docs = Landing(spark, config.source).documents_to_parse()
    docs = scoreboards.filter_group(docs, config.group_id).filter(
        F.col("sport").isin(*keys.SPORTS)
    )
    boards, failures = current.parse_boards_and_failures(docs)
    report_unreadable(failures, config.output_dir, "published_scoreboard")
    return publish_boards(boards, config.output_dir)


def run_refreshes(
    spark: SparkSession, config: RefreshConfig, data_types: Sequence[str] = DATA_TYPES
) -> list[PublishedFile]:
    """Run the requested refreshes concurrently.

    A failure in one does not stop the other; see ``RefreshError``.
    """
    refresh_jobs = {"records": refresh_standings, "scoreboard": refresh_scoreboard}
    if unknown := set(data_types) - set(refresh_jobs):
        raise ValueError(
            f"Unknown data types {sorted(unknown)}; expected some of {DATA_TYPES}"
        )

    def run_refresh(data_type: str) -> list[PublishedFile]:
        with scratch_space(spark):
            files = refresh_jobs[data_type](spark, config)
        report_files(spark, config.output_dir, f"published_{data_type}", files)
        return files

    with ThreadPoolExecutor(len(refresh_jobs)) as pool:
        futures = {
            data_type: pool.submit(
                inheritable_thread_target(spark)(run_refresh), data_type
            )
            for data_type in sorted(set(data_types))
        }
    published, failures = [], {}
    for data_type, future in futures.items():
        if error := future.exception():
            logger.error("The %s refresh failed: %s", data_type, error)
            failures[data_type] = error
        else:
            published += future.result()
    if failures:
        raise RefreshError(failures, published) from next(iter(failures.values()))
    return published
