"""Small synthetic tables with a high rate of edge cases.

Values are sampled from short lists to produce duplicate IDs, tied records, and boundary timestamps.
The malformed document bodies are intentional.
"""

import json
from datetime import date, timedelta
from random import Random

from tests.building import NOON, make_document, make_game, make_release

BIG_ID = 2**53 + 1

_SPORTS = ["wbb"] * 5 + ["mbb"] * 3 + ["3×3/co-ed =%*:", ""]
_TEAMS = [*range(1, 9), -3, BIG_ID]
_GAMES = [*range(1, 40), BIG_ID]
_STATUSES = [
    "Final",
    "Final",
    "Final/OT",
    "Halftime",
    "Halftime",
    "8:39 - 2nd",
    "10:05 - 1st",
]
_EDGE_CASE_STATUSES = [
    "final",
    "Postponed",
    "Canceled",
    "",
    None,
    "123:45 - 1st",
    'é / "🏀"\\',
    "12",
]
_EDGE_CASE_NUMBERS = [
    None,
    "",
    "-",
    " 7",
    "007",
    "7\n",
    "-3",
    7,
    "٧",
    "1234567890",
    "9" * 19,
    "1.5",
]
_MALFORMED_BODIES = [
    None,
    "",
    " ",
    "<html>",
    '{"events": [',
    "{'events': []}",
    "{} {}",
    "[]",
    "null",
]
_SCHEMA_MISMATCH_BODIES = [
    '{"events": {}}',
    '{"events": [{"id": 1.5}]}',
    '{"events": [7]}',
]
_BODIES_WITHOUT_GAMES = [
    "{}",
    '{"code": 429}',
    '{"events": null}',
    '{"events": []}',
    '{"events": [{}]}',
]


def _sample_with_edge_cases(rng: Random, typical_value, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.12 else typical_value


def _generate_game(rng: Random, seasons: list[int]) -> dict:
    home = rng.choice(_TEAMS)
    away = rng.choice(_TEAMS)
    season = rng.choice(seasons)
    completed = rng.random() < 0.8
    status = "final" if completed else "scheduled"
    home_won = rng.random() < 0.6
    start_time = NOON + timedelta(hours=rng.choice([-10, 0, 1, 3, 10, 20, 30, 40, 200]))
    return make_game(
        _sample_with_edge_cases(rng, rng.choice(_GAMES), None),
        _sample_with_edge_cases(rng, home, None, home),
        _sample_with_edge_cases(rng, away, None, away),
        sport=rng.choice(_SPORTS),
        season=season,
        season_type=_sample_with_edge_cases(rng, 2, 3, None),
        game_date=_sample_with_edge_cases(
            rng, date(season, 1, 1) + timedelta(days=rng.randint(-12, 12)), None
        ),
        game_time=_sample_with_edge_cases(
            rng, start_time, None, start_time - timedelta(microseconds=1)
        ),
        neutral_site=_sample_with_edge_cases(rng, False, True, None),
        home_conference_id=_sample_with_edge_cases(
            rng, 10 + (home + season // 2026) // 6 % 2, None, 12
        ),
        away_conference_id=_sample_with_edge_cases(
            rng, 10 + (away + season // 2026) // 6 % 2, None, 12
        ),
        home_score=_sample_with_edge_cases(rng, rng.randint(58, 72), None, 0, -1),
        away_score=_sample_with_edge_cases(rng, rng.randint(55, 70), None, 0, -(2**31)),
        home_winner=_sample_with_edge_cases(
            rng, completed and home_won, None, True, False
        ),
        away_winner=_sample_with_edge_cases(
            rng, completed and not home_won, None, True, False
        ),
        status_type_completed=_sample_with_edge_cases(rng, completed, None),
        status_type_name=_sample_with_edge_cases(
            rng, status, None, "scheduled", "FINAL"
        ),
        notes=_sample_with_edge_cases(rng, None, "Two\nlines"),
    )


def _drop_or_nullify_fields(rng: Random, **fields) -> dict:
    retained_fields = {
        name: value for name, value in fields.items() if rng.random() > 0.04
    }
    return {
        name: value if rng.random() > 0.03 else None
        for name, value in retained_fields.items()
    }


def _generate_competition(rng: Random) -> dict | None:
    sides = _sample_with_edge_cases(
        rng, ["away", "home"], ["home"], ["home", "away", "home"], ["HOME", "away"], []
    )
    competitors = [
        _drop_or_nullify_fields(
            rng,
            homeAway=side,
            score=_sample_with_edge_cases(
                rng, str(rng.randint(60, 66)), *_EDGE_CASE_NUMBERS
            ),
            team=_drop_or_nullify_fields(
                rng,
                id=_sample_with_edge_cases(
                    rng, str(rng.choice(_TEAMS)), *_EDGE_CASE_NUMBERS
                ),
            ),
        )
        for side in sides
    ]
    short_detail = _sample_with_edge_cases(
        rng, rng.choice(_STATUSES), *_EDGE_CASE_STATUSES
    )
    status_type = _drop_or_nullify_fields(
        rng, shortDetail=short_detail, description="Final", completed=True
    )
    status = _drop_or_nullify_fields(rng, period=rng.randint(0, 5), type=status_type)
    return _sample_with_edge_cases(
        rng,
        _drop_or_nullify_fields(rng, competitors=competitors, status=status),
        {},
        None,
    )


def _generate_event(rng: Random) -> dict:
    competitions = [
        _generate_competition(rng) for _ in range(_sample_with_edge_cases(rng, 1, 0, 2))
    ]
    game_id = _sample_with_edge_cases(rng, str(rng.choice(_GAMES)), *_EDGE_CASE_NUMBERS)
    return _drop_or_nullify_fields(
        rng, id=game_id, competitions=competitions, **{"odds.é": [[1.5], {}]}
    )


def _generate_documents(rng: Random) -> list[dict]:
    documents, events_by_feed, minute = [], {}, 0
    for index in range(-5, 220):
        feed = (rng.choice(_SPORTS), rng.choice([10, 10, 10, 11, 12]))
        if rng.random() < 0.75:
            new_events = [
                _generate_event(rng) for _ in range(_sample_with_edge_cases(rng, 4, 14))
            ]
            events_by_feed[feed] = events_by_feed.get(feed, [])[-2:] + new_events
        indent = _sample_with_edge_cases(rng, None, 1)
        body = json.dumps(
            {"events": events_by_feed.get(feed)}, ensure_ascii=False, indent=indent
        )
        if rng.random() < (0.2 if feed[1] < 12 else 0.8):
            body = rng.choice(
                _MALFORMED_BODIES + _SCHEMA_MISMATCH_BODIES + _BODIES_WITHOUT_GAMES
            )
        minute += _sample_with_edge_cases(rng, rng.choice([0, 0, 15]), 45, 46, 1200)
        poll = make_document(
            index * 10**15, minute=minute, sport=feed[0], group_id=feed[1], body=body
        )
        poll["fetched_at"] -= timedelta(
            seconds=_sample_with_edge_cases(rng, 0, 3600, 0.5)
        )
        poll["landed_at"] += timedelta(seconds=rng.choice([0, 0, 60, 60.000001, 7200]))
        documents.append(
            {**poll, "http_status": _sample_with_edge_cases(rng, 200, 500, None)}
        )
    rng.shuffle(documents)
    return documents


def tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    games = [_generate_game(rng, [2022, 2024, 2025, 2026, 2026]) for _ in range(700)]
    games += rng.choices(games, k=60)
    for row, status in zip(games[:90], ["postponed", "POSTPONED ", "canceled"] * 30):
        status_overrides = {"status_type_name": status, "status_type_completed": False}
        games.append(row | status_overrides | {"game_id": rng.choice(_GAMES)})
    republished = [
        row for row in games if row["season"] == 2026 and row["sport"] != "mbb"
    ]
    releases = make_release(7, *(_generate_game(rng, [2026, 2027]) for _ in range(80)))
    releases += make_release(9, *rng.sample(republished, 150))
    releases += make_release(
        2, make_game(None, 1, 2, season=2024, status_type_completed=False)
    )
    team_names = ["Ärde", None, " Padded ", '"Quoted"', "Plain", "Other"]
    return {
        "schedules": games,
        "schedule_releases": releases,
        "scoreboard_docs": _generate_documents(rng),
        "teams": [
            {"team_id": t, "team_name": n} for t, n in zip(_TEAMS[::-1], team_names)
        ],
        "conferences": [
            {"conference_id": 10, "conference_name": "Ten"},
            {"conference_id": 12},
        ],
    }


def has_two_teams(row: dict) -> bool:
    return len({row["home_id"], row["away_id"]} - {None}) == 2


def get_decided_games(rows: list[dict]) -> list[dict]:
    """Return completed games with two distinct teams and one winner, whose ID is in ``winner``."""
    results = []
    for row in rows:
        winning_sides = [side for side in ("home", "away") if row[f"{side}_winner"]]
        if (
            row["status_type_completed"]
            and has_two_teams(row)
            and len(winning_sides) == 1
        ):
            winner_id = row[f"{winning_sides[0]}_id"]
            conference_id = row[f"{winning_sides[0]}_conference_id"]
            loser_id = row["home_id"] + row["away_id"] - winner_id
            outcome = {
                "winner": winner_id,
                "loser": loser_id,
                "winner_conference_id": conference_id,
            }
            results.append(row | outcome)
    return results


def group_by_season(rows: list[dict]) -> dict[tuple, list[dict]]:
    rows_by_season = {}
    for row in rows:
        rows_by_season.setdefault((row["sport"], row["season"]), []).append(row)
    return rows_by_season
