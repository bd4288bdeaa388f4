"""Column expressions for parsing and comparing scoreboard documents.

A body is *readable* if it is exactly one well-formed JSON object and every field in
``_SCHEMA_TEMPLATE`` is missing, null or of the expected type: an integer for ``period``, strings or
integers for ids and scores, and strings for labels. Other keys are ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.json_text import parse_strict_json_object, evaluate_once

# ``status.type`` is a map because a struct cannot distinguish a missing key from a null value.
_SCHEMA_TEMPLATE = """
    events ARRAY<STRUCT<
        id {leaf},
        competitions ARRAY<STRUCT<
            competitors ARRAY<STRUCT<homeAway {leaf}, score {leaf}, team STRUCT<id {leaf}>>>,
            status STRUCT<period BIGINT, type MAP<STRING, {leaf}>>
        >>
    >>
"""

# Match the string representations of JSON values with the wrong type.
_NON_TEXT_PATTERN = r"\A(?:[\[{]|(?:true|false|-?[0-9][0-9.eE+-]*)\z)"
_NON_ID_PATTERN = r"\A(?:[\[{]|true\z|false\z|-?[0-9]++[.eE])"

# Allowed variant types for each kind of leaf field. Very large integers are parsed as decimals.
_TEXT_TYPES = r"\A(?:STRING|VOID)\z"
_ID_TYPES = r"\A(?:STRING|VOID|BIGINT|DECIMAL\((?:19|[23][0-9]),0\))\z"

LeafPredicate = Callable[[Column], Column]
GamePredicate = Callable[[Column], Column]


def _any_leaf_matches(
    events: Column, label_predicate: LeafPredicate, id_predicate: LeafPredicate
) -> Column:
    def competitor_matches(side: Column) -> Column:
        return (
            label_predicate(side["homeAway"])
            | id_predicate(side["score"])
            | id_predicate(side["team"]["id"])
        )

    def competition_matches(competition: Column) -> Column:
        labels = competition["status"]["type"]
        return (
            F.exists(competition["competitors"], competitor_matches)
            | label_predicate(labels["shortDetail"])
            | label_predicate(labels["description"])
        )

    def event_matches(event: Column) -> Column:
        return id_predicate(event["id"]) | F.exists(
            event["competitions"], competition_matches
        )

    return F.exists(events, event_matches).eqNullSafe(True)


def parse_document(body: Column) -> Column:
    """Parse ``body`` into a struct with string leaf fields, or return null if it is not readable.

    Parsing leaves as strings is fast but cannot distinguish ``true`` from ``"true"``. The rare body
    with such an ambiguous leaf is parsed again using variants, which preserve the JSON types.
    """
    has_type_mismatch = _any_leaf_matches(
        F.from_json(body, _SCHEMA_TEMPLATE.format(leaf="VARIANT"))["events"],
        lambda leaf: ~F.schema_of_variant(leaf).rlike(_TEXT_TYPES),
        lambda leaf: ~F.schema_of_variant(leaf).rlike(_ID_TYPES),
    )

    def has_valid_types(document: Column) -> Column:
        has_ambiguous_leaf = _any_leaf_matches(
            document["events"],
            lambda leaf: leaf.rlike(_NON_TEXT_PATTERN),
            lambda leaf: leaf.rlike(_NON_ID_PATTERN),
        )
        return ~(has_ambiguous_leaf & has_type_mismatch)

    return parse_strict_json_object(
        body, _SCHEMA_TEMPLATE.format(leaf="STRING"), has_valid_types
    )


def extract_competitor_fields(competitor: Column) -> dict[str, Column]:
    """Extract a competitor's side, team id and score as untrimmed strings (null if missing)."""
    return {
        "side": competitor["homeAway"],
        "team_id": competitor["team"]["id"],
        "score": competitor["score"],
    }


def _find_last_match(entries: Column, field: str, value: str) -> Column:
    return F.try_element_at(
        F.filter(entries, lambda entry: entry[field] == value), F.lit(-1)
    )


def extract_side_fields(competition: Column) -> dict[str, Column]:
    """Extract home and away team ids and scores, taking both from each side's last competitor."""
    home, away = (
        extract_competitor_fields(
            _find_last_match(competition["competitors"], "homeAway", side)
        )
        for side in ("home", "away")
    )
    return {
        "home_team_id": home["team_id"],
        "away_team_id": away["team_id"],
        "home_score": home["score"],
        "away_score": away["score"],
    }


def extract_status_fields(competition: Column) -> dict[str, Column]:
    """Extract the period and status, using the first label key present even if its value is null."""
    status = competition["status"]
    labels = F.map_entries(status["type"])
    label_entry = F.coalesce(
        _find_last_match(labels, "key", "shortDetail"),
        _find_last_match(labels, "key", "description"),
        F.expr("named_struct('key', '', 'value', '')"),
    )
    return {"period": status["period"], "status": label_entry["value"]}


def extract_games(events: Column) -> Column:
    """Flatten events into an array of games, one per competition, in document order."""

    def build_game(event: Column, competition: Column) -> Column:
        fields = {
            "game_id": event["id"],
            **extract_side_fields(competition),
            **extract_status_fields(competition),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    games_per_event = F.transform(
        events, lambda e: F.transform(e["competitions"], lambda c: build_game(e, c))
    )
    return F.coalesce(F.flatten(F.array_compact(games_per_event)), F.array())


def deduplicate_games(events: Column, predicate: GamePredicate | None = None) -> Column:
    """Return the last game matching ``predicate`` for each non-null game id, sorted by id."""
    games = F.filter(extract_games(events), lambda game: game["game_id"].isNotNull())
    if predicate:
        games = F.filter(games, predicate)

    def build_sort_entry(game: Column, index: Column) -> Column:
        return F.struct(
            game["game_id"].alias("id"), index.alias("index"), game.alias("game")
        )

    def keep_last_per_id(entries: Column) -> Column:
        return F.filter(
            entries, lambda e, i: ~e["id"].eqNullSafe(F.get(entries, i + 1)["id"])
        )

    return evaluate_once(
        F.sort_array(F.transform(games, build_sort_entry)), keep_last_per_id
    )["game"]


def diff_games(old_games: Column, new_games: Column) -> Column:
    """Diff two ``deduplicate_games`` arrays, returning ``game_id`` and ``change_type`` per change.

    The arrays are merged and sorted so that a game's old entry immediately precedes its new one.
    Either array may be null.
    """

    def tag_games(games: Column, is_new: bool) -> Column:
        def build_entry(game: Column) -> Column:
            is_new_col = F.lit(is_new).alias("is_new")
            return F.struct(game["game_id"].alias("id"), is_new_col, game.alias("game"))

        return F.coalesce(F.transform(games, build_entry), F.array())

    def compare_adjacent(sorted_entries: Column) -> Column:
        def classify_change(entry: Column, index: Column) -> Column:
            adjacent_entry = F.get(
                sorted_entries, F.when(entry["is_new"], index - 1).otherwise(index + 1)
            )
            is_unmatched = ~entry["id"].eqNullSafe(adjacent_entry["id"])
            change_type = (
                F.when(is_unmatched & entry["is_new"], "added")
                .when(is_unmatched, "removed")
                .when(
                    entry["is_new"] & (entry["game"] != adjacent_entry["game"]),
                    "changed",
                )
            )
            return F.struct(
                entry["id"].alias("game_id"), change_type.alias("change_type")
            )

        return F.filter(
            F.transform(sorted_entries, classify_change),
            lambda change: change["change_type"].isNotNull(),
        )

    merged_entries = F.concat(tag_games(old_games, False), tag_games(new_games, True))
    return evaluate_once(F.sort_array(merged_entries), compare_adjacent)


def game_count(events: Column) -> Column:
    """Count the games in a document, treating missing arrays as empty."""
    competitions = F.flatten(F.array_compact(events["competitions"]))
    return F.coalesce(F.array_size(competitions), F.lit(0)).cast("bigint")
