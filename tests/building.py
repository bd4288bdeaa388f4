"""Test data builders for synthetic games and documents."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from courtside.sources import schemas

NOON = datetime(2026, 2, 11, 12, tzinfo=UTC)

TABLES = {
    "schedules": schemas.SCHEDULES,
    "schedule_releases": schemas.RELEASES,
    "scoreboard_docs": schemas.DOCUMENTS,
    "teams": schemas.TEAM_DIRECTORY,
    "conferences": schemas.CONFERENCES,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_game(game_id, home_id, away_id, home_won=True, **overrides) -> dict:
    """Build a schedule row, by default a completed 2026 women's game within conference 10."""
    return {
        "game_id": game_id,
        "sport": "wbb",
        "season": 2026,
        "season_type": 2,
        "game_date": date(2026, 1, 5),
        "game_time": NOON,
        "home_id": home_id,
        "away_id": away_id,
        "home_conference_id": 10,
        "away_conference_id": 10,
        "home_score": 70 if home_won else 60,
        "away_score": 65,
        "home_winner": home_won,
        "away_winner": not home_won,
        "status_type_completed": True,
        "status_type_name": "final",
        **overrides,
    }


def make_release(release_id: int, *games: dict) -> list[dict]:
    released_at = NOON + timedelta(days=release_id)
    return [
        {"release_id": release_id, "released_at": released_at, **row} for row in games
    ]


def event(game_id, home_score="0", away_score="0", status="Final", period=4) -> dict:
    """Build a scoreboard event in which team 1 hosts team 2."""
    competitors = [
        {"homeAway": "home", "score": home_score, "team": {"id": "1"}},
        {"homeAway": "away", "score": away_score, "team": {"id": "2"}},
    ]
    game_status = {"period": period, "type": {"shortDetail": status}}
    return {
        "id": game_id,
        "competitions": [{"competitors": competitors, "status": game_status}],
    }


def make_document(snapshot_id: int, *events: dict, minute=None, **overrides) -> dict:
    """Build a women's group 10 document, by default fetched ``snapshot_id`` minutes after noon."""
    fetched_at = NOON + timedelta(minutes=snapshot_id if minute is None else minute)
    return {
        "snapshot_id": snapshot_id,
        "sport": "wbb",
        "group_id": 10,
        "fetched_at": fetched_at,
        "landed_at": fetched_at,
        "http_status": 200,
        "body": json.dumps({"events": list(events)}),
        **overrides,
    }


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLES[table].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def make_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_landing_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one file to each given table in ``folder``. Other missing tables are created empty."""
    for table in TABLES:
        target = Path(folder, f"{table}.parquet")
        if table in tables or not target.exists():
            target.mkdir(parents=True, exist_ok=True)
            part_file = target / f"part-{len(list(target.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(table, tables.get(table, [])), target / "_incoming"
            )
            (target / "_incoming").rename(part_file)
    return str(folder)
