"""Parse raw scoreboard documents and flatten them into game rows.

These transformations are stateless and shuffle-free, so they also work on streaming DataFrames.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import documents, text
from courtside.keys import DOCUMENT_KEY, POLL_ORDER, POSITION_COLUMNS
from courtside.operators.relational import all_not_null
from courtside.sources.schemas import GAME_FIELDS

SCORES = ("home_score", "away_score")
TEAM_IDS = ("home_team_id", "away_team_id")


def filter_group(docs: DataFrame, group_id: int | None) -> DataFrame:
    """Keep the feeds of one group. ``None`` keeps all."""
    return docs if group_id is None else docs.filter(F.col("group_id") == group_id)


@lru_cache(maxsize=1)
def _parsed_body(context: SparkContext) -> Column:
    """Build the expression that parses ``body``. Cached per context, as it takes many JVM calls."""
    # The generator blocks predicate pushdown, which would parse the same body a second time.
    return F.explode(F.array(documents.parse_document(F.col("body"))))


def parse_documents(docs: DataFrame) -> DataFrame:
    """Parse ``body`` and add the ``readable`` flag and the ``events`` array."""
    return (
        docs.withColumn("document", _parsed_body(docs.sparkSession.sparkContext))
        .withColumns(
            {"readable": F.isnotnull("document"), "events": F.col("document.events")}
        )
        .drop("document")
    )


def explode_events(
    parsed_docs: DataFrame, keys: Sequence[str] = DOCUMENT_KEY, outer: bool = False
) -> DataFrame:
    """Explode to one row per event. With ``outer``, a document with no events yields a row of nulls."""
    events = (F.posexplode_outer if outer else F.posexplode)("events")
    return parsed_docs.select(*keys, events.alias("event_pos", "event")).select(
        *keys, "event_pos", F.col("event.id").alias("game_id"), "event.competitions"
    )


def explode_competitions(events: DataFrame, outer: bool = False) -> DataFrame:
    """Explode to one row per competition, so a game id may repeat."""
    competitions = (F.posexplode_outer if outer else F.posexplode)("competitions")
    exploded = events.select("*", competitions.alias("competition_pos", "competition"))
    return exploded.drop("competitions")


def pivot_sides(competitions: DataFrame) -> DataFrame:
    """Add the home and away team ids and scores."""
    return competitions.withColumns(documents.extract_side_fields(F.col("competition")))


def game_status(competitions: DataFrame) -> DataFrame:
    """Add ``period`` and ``status``."""
    return competitions.withColumns(
        documents.extract_status_fields(F.col("competition"))
    )


def scoreboard_rows(
    parsed_docs: DataFrame, keys: Sequence[str] = DOCUMENT_KEY, positions: bool = True
) -> DataFrame:
    """Return one row per competition with ``keys``, optional array positions, and the game fields."""
    return (
        explode_events(parsed_docs, keys)
        .transform(explode_competitions)
        .transform(pivot_sides)
        .transform(game_status)
        .select(*keys, *(POSITION_COLUMNS if positions else ()), *GAME_FIELDS)
    )


def scoreboard(
    docs: DataFrame, keys: Sequence[str] = DOCUMENT_KEY, positions: bool = True
) -> DataFrame:
    """Return the game rows of every parseable document."""
    return scoreboard_rows(parse_documents(docs), keys, positions)


def rows_and_failures(docs: DataFrame) -> DataFrame:
    """Return the game rows, plus one row with no game for each document that is not ``readable``."""
    return (
        explode_events(parse_documents(docs), [*DOCUMENT_KEY, "readable"], outer=True)
        .transform(explode_competitions, outer=True)
        .filter(F.isnotnull("competition_pos") | ~F.col("readable"))
        .transform(pivot_sides)
        .transform(game_status)
        .select("readable", *DOCUMENT_KEY, *POSITION_COLUMNS, *GAME_FIELDS)
    )


def game_observations(docs: DataFrame) -> DataFrame:
    """Return the game rows that have a ``game_id``, with their ``fetched_at`` timestamp."""
    observations = scoreboard(docs, [*DOCUMENT_KEY, "fetched_at"]).filter(
        F.col("game_id").isNotNull()
    )
    # Callers filter on scores and status. The generator stops pushdown from recomputing them.
    fields = F.inline(F.array(F.struct(*GAME_FIELDS)))
    return observations.select(*DOCUMENT_KEY, "fetched_at", *POSITION_COLUMNS, fields)


def scored_observations(docs: DataFrame) -> DataFrame:
    """Return observations with two numeric scores, parsed as integers, and add the home ``margin``."""
    return (
        game_observations(docs)
        .withColumns({score: text.parse_score(F.col(score)) for score in SCORES})
        .filter(all_not_null(*SCORES))
        .withColumn("margin", F.col("home_score") - F.col("away_score"))
    )


def distinct_observations(
    docs: DataFrame, predicate: documents.GamePredicate | None = None
) -> DataFrame:
    """Deduplicate by game id within each document, keeping the last row that matches ``predicate``."""
    games = F.inline(documents.deduplicate_games(F.col("events"), predicate))
    return parse_documents(docs).select(*DOCUMENT_KEY, "fetched_at", games)


def typed_games(df: DataFrame) -> DataFrame:
    """Parse the ids and scores of game rows as numbers, and add the margin, phase and clock."""
    numeric_columns = ("game_id", *TEAM_IDS, *SCORES)
    return df.withColumns(
        {name: text.parse_long(F.col(name)) for name in numeric_columns}
    ).select(
        *POLL_ORDER,
        *numeric_columns,
        (F.col("home_score") - F.col("away_score")).alias("margin"),
        "period",
        text.game_phase().alias("phase"),
        text.parse_clock_seconds().alias("clock_seconds"),
    )
