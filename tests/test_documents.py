"""Tests for scoreboard parsing. All bodies are synthetic, and some are intentionally malformed."""

import json

from courtside.operators import current, scoreboards
from courtside.operators.field_profile import profile_fields
from courtside.sources.schemas import GAME_FIELDS
from tests.building import make_document, event, make_dataframe
from tests.comparing import collect_values

BODY = """{"events": [
  {"id": "g1", "competitions": [
    {"competitors": [{"homeAway": "away", "score": "64", "team": {"id": "2"}},
                     {"homeAway": "home", "score": 71, "team": {"id": 1}}],
     "status": {"period": 4, "type": {"shortDetail": "Final", "description": "Ended"}}}]},
  {"id": "g2", "competitions": [
    {"competitors": [{"homeAway": "home", "score": " 10", "team": {"id": "3"}}],
     "status": {"period": 1, "type": {"description": "In Progress", "completed": false}}},
    {}]},
  {"id": "g3", "competitions": [
    {"competitors": [{"homeAway": "home", "score": "5", "team": {"id": "4"}},
                     {"homeAway": "home", "team": {"id": "5"}},
                     {"homeAway": "HOME", "score": "9", "team": {"id": "6"}},
                     {"homeAway": "away", "score": ""}],
     "status": {"type": {"shortDetail": null, "description": "Scheduled"}}}]},
  {"id": "g4", "competitions": []},
  {"id": "g5"},
  null,
  {"competitions": [{"competitors": null, "status": {"period": 0}}]},
  {"id": "old", "\\u0069d": 123456789012345678901234567890, "competitions": [
    {"status": {"type": {"shortDetail": "old", "shortDetail": "caf\\u00e9"}}}]}
]}"""
EXPECTED_GAMES = [
    ("g1", "1", "2", "71", "64", 4, "Final"),
    ("g2", "3", None, " 10", None, 1, "In Progress"),
    ("g2", None, None, None, None, None, ""),
    ("g3", "5", None, None, "", None, None),
    (None, None, None, None, None, 0, ""),
    ("123456789012345678901234567890", None, None, None, None, None, "café"),
]


def make_competition_body(competition_json: str) -> str:
    return '{"events": [{"competitions": [' + competition_json + "]}]}"


VALID_BODIES = [
    "{}",
    ' \n{"code": 500, "message": "busy"}\r\n',
    '{"events": null, "_fence": [1], "corrupt": true, "values": 3}',
    '{"Events": 7}',
    '{"events": [{"id": "true"}, {"id": "1.5"}, {"id": "{}"}, {"id": -4}, {"id": null}]}',
    '{"events": [{"id": "1e3"}, {"id": 12345678901234567890123}]}',
    make_competition_body(
        '{"competitors": [null, {"homeAway": "1", "score": "[", "team": null}]}'
    ),
    make_competition_body(
        '{"status": {"type": {"shortDetail": "12", "other": {"a": 1, "a": 2}}}}'
    ),
]
INVALID_BODIES = [
    None,
    "",
    "  ",
    "null",
    "7",
    "[]",
    "[{}]",
    "<html></html>",
    '{"events": [',
    "{'events': []}",
    "{events: []}",
    '{"events": [],}',
    '{"a": NaN}',
    '{"a": 01}',
    '{"a": "tab\there"}',
    '{"a": "\\x"}',
    "{} // note",
    "{} {}",
    "{},{}",
    "{}]}",
    '{}],"values":[{},{}',
    '{"events": ""}',
    '{"events": {}}',
    '{"events": [1]}',
    '{"events": [{"id": true}]}',
    '{"events": [{"id": 71.0}]}',
    '{"events": [{"id": 1e3}]}',
    '{"events": [{"id": {}}]}',
    '{"events": [{"competitions": {}}]}',
    make_competition_body("[]"),
    make_competition_body('{"competitors": "none"}'),
    make_competition_body('{"competitors": [{"homeAway": 1}]}'),
    make_competition_body('{"competitors": [{"score": [70]}]}'),
    make_competition_body('{"competitors": [{"team": "1"}]}'),
    make_competition_body('{"competitors": [{"team": {"id": false}}]}'),
    make_competition_body('{"status": "Final"}'),
    make_competition_body('{"status": {"period": "2"}}'),
    make_competition_body('{"status": {"period": 2.0}}'),
    make_competition_body('{"status": {"type": []}}'),
    make_competition_body('{"status": {"type": {"shortDetail": 12}}}'),
    make_competition_body(
        '{"status": {"type": {"shortDetail": "Final", "description": false}}}'
    ),
]


def create_documents_df(spark, bodies):
    return make_dataframe(
        spark,
        "scoreboard_docs",
        [make_document(n, body=b) for n, b in enumerate(bodies)],
    )


def test_parses_document_into_expected_games(spark):
    games_df = scoreboards.scoreboard(
        create_documents_df(spark, [BODY]), keys=(), positions=False
    )
    assert games_df.dtypes == list(GAME_FIELDS.items())
    assert [tuple(row) for row in games_df.collect()] == EXPECTED_GAMES


def test_serialized_board_matches_expected_games(spark):
    (row,) = current.serialize_boards(
        current.get_current_boards(create_documents_df(spark, [BODY]))
    ).collect()
    expected = [dict(zip(GAME_FIELDS, values)) for values in EXPECTED_GAMES]
    assert row.payload == json.dumps(
        expected, separators=(",", ":"), ensure_ascii=False
    )


def test_only_strict_json_objects_matching_schema_are_readable(spark):
    parsed_df = scoreboards.parse_documents(
        create_documents_df(spark, VALID_BODIES + INVALID_BODIES)
    )
    readable_by_body = dict(parsed_df.select("body", "readable").collect())
    assert readable_by_body == {
        body: body in VALID_BODIES for body in VALID_BODIES + INVALID_BODIES
    }


def test_current_board_falls_back_to_latest_readable_document(spark):
    polls = [make_document(1, event("old")), make_document(2, event("shown"))]
    polls += [make_document(n, body="<html>") for n in range(3, 12)]
    polls += [make_document(20, body=None, group_id=11)]
    polls += [make_document(21, body="", group_id=12), make_document(22, group_id=12)]
    docs_df = make_dataframe(spark, "scoreboard_docs", polls)
    full_parse_boards_df, failures_df = current.parse_boards_and_failures(docs_df)
    for boards_df in (current.get_current_boards(docs_df), full_parse_boards_df):
        assert collect_values(boards_df, "group_id", "snapshot_id") == [
            (10, 2),
            (11, None),
            (12, 22),
        ]
    assert collect_values(failures_df, "snapshot_id") == [
        (n,) for n in (*range(3, 12), 20, 21)
    ]


def test_profile_fields_traverses_arbitrary_json_objects(spark):
    bodies = [
        '{"a": 1, "a": [[null, "7"], [2.5, 3]], "\\u00e9.": {"": true}}',
        '{"a": []}',
    ]
    bodies += ['{"events": 7}', '{"a": Infinity}', "[1]", '{"b": 1} x', None]
    profile_df = profile_fields(create_documents_df(spark, bodies))
    assert collect_values(
        profile_df, "json_path", "json_type", "occurrences", "documents"
    ) == [
        ("$.a", "array", 2, 2),
        ("$.a[]", "array", 2, 1),
        ("$.a[][]", "null", 1, 1),
        ("$.a[][]", "number", 2, 1),
        ("$.a[][]", "string", 1, 1),
        ("$.events", "number", 1, 1),
        ("$.é.", "object", 1, 1),
        ("$.é..", "boolean", 1, 1),
    ]
