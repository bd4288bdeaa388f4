"""Update the team directory with team names observed on the scoreboards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.text import parse_canonical_id
from courtside.keys import DOCUMENT_KEY
from courtside.operators.scoreboards import parse_documents
from courtside.workspace import materialize

# VARIANT preserves the JSON type, which distinguishes the string "76" from the number 76.
_TEAMS_SCHEMA = """
    events ARRAY<STRUCT<competitions ARRAY<STRUCT<
        competitors ARRAY<STRUCT<team STRUCT<id STRING, displayName VARIANT>>>
    >>>>
"""


def _extract_teams(body: Column) -> Column:
    """Extract the ``team`` of every competitor, in document order."""
    competitions = F.flatten(
        F.array_compact(F.from_json(body, _TEAMS_SCHEMA)["events"]["competitions"])
    )
    return F.flatten(F.array_compact(competitions["competitors"]))["team"]


def aggregate_team_sightings(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each team's ``sightings`` and latest ``shown_name``, and the unreadable documents."""
    display_name = F.col("team.displayName")
    name = F.when(
        F.schema_of_variant(display_name) == "STRING",
        F.trim(display_name.cast("string")),
    )
    teams = F.posexplode_outer(F.when(F.col("readable"), _extract_teams(F.col("body"))))
    aggregated = materialize(
        parse_documents(docs)
        .select(*DOCUMENT_KEY, "readable", teams.alias("place", "team"))
        .select(
            parse_canonical_id(F.col("team.id")).alias("team_id"),
            F.when(~F.col("readable"), F.struct(*DOCUMENT_KEY)).alias("failure"),
            F.when(
                name != "", F.struct("snapshot_id", "place", name.alias("name"))
            ).alias("named"),
        )
        .groupBy("team_id", "failure")
        .agg(
            F.count("*").alias("sightings"), F.max("named")["name"].alias("shown_name")
        )
    )
    observed_teams = aggregated.filter(F.isnotnull("team_id")).drop("failure")
    return observed_teams, aggregated.filter(F.isnotnull("failure")).select("failure.*")


def refresh_directory(teams: DataFrame, observed_teams: DataFrame) -> DataFrame:
    """Return the directory with observed teams upserted and a ``change_type`` on each row."""
    existing_teams = teams.selectExpr(
        "team_id", "abbreviation", "team_name AS previous_name", "true AS known"
    )
    current_name = F.coalesce("shown_name", "previous_name")
    change_type = (
        F.when(F.isnull("known"), "insert")
        .when(current_name.eqNullSafe(F.col("previous_name")), "keep")
        .otherwise("update")
    )
    return existing_teams.join(observed_teams, "team_id", "full").select(
        "team_id",
        current_name.alias("team_name"),
        "abbreviation",
        "previous_name",
        change_type.alias("change_type"),
        F.zeroifnull("sightings").alias("sightings"),
    )
