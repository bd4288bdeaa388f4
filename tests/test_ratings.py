"""Compare the iterative ratings with reference implementations on small synthetic seasons."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from courtside.ratings import connectivity, elo
from tests import odd_data
from tests.building import make_dataframe, make_game
from tests.comparing import assert_same_rows, collect_rows
from tests.odd_data import group_by_season, get_decided_games

# Edge-case rows, plus one heavily duplicated game and a disconnected pair of teams.
ROWS = (
    odd_data.tables(seed=4)["schedules"]
    + [make_game(1, 1, 2)] * 400
    + [make_game(2, 50, 51)]
)


@pytest.fixture
def schedules(spark):
    return make_dataframe(spark, "schedules", ROWS)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_route(request):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_huge")


def index_by_key(df, *columns: str) -> dict:
    rows = collect_rows(df)
    values_by_key = {
        (r["sport"], r["season"], r["team_id"], c): r[c] for r in rows for c in columns
    }
    assert len(values_by_key) == len(rows) * len(columns)
    return values_by_key


def build_win_matrices():
    """Yield (season, teams, win matrix), where entry [i, j] counts team i's wins over team j."""
    for season, results in group_by_season(get_decided_games(ROWS)).items():
        teams = sorted(
            {result[role] for result in results for role in ("winner", "loser")}
        )
        win_matrix = np.zeros((len(teams), len(teams)))
        for result in results:
            win_matrix[teams.index(result["winner"]), teams.index(result["loser"])] += 1
        yield season, teams, win_matrix


def index_by_team(season: tuple, teams: list, **columns: np.ndarray) -> dict:
    return {
        (*season, team, name): value
        for name, values in columns.items()
        for team, value in zip(teams, values)
    }


@pytest.fixture
def many_chains(spark):
    """Return a schedule of 900 teams in three-team win chains (A beats B, B beats C)."""
    return make_dataframe(
        spark, "schedules", [make_game(n, n, n + 1) for n in range(900) if n % 3 < 2]
    )


def test_elo_matches_weekly_replay(schedules):
    expected = []
    for (sport, season), results in group_by_season(get_decided_games(ROWS)).items():
        games_by_week = defaultdict(list)
        ratings = defaultdict(lambda: 1500.0)
        for result in results:
            if day := result["game_date"]:
                games_by_week[day - timedelta(day.weekday())].append(
                    (result["winner"], result["loser"])
                )
        for week_start, pairs in sorted(games_by_week.items()):
            wins = Counter(winner for winner, _ in pairs)
            win_probs_by_team = defaultdict(list)
            for team, opponent in pairs + [pair[::-1] for pair in pairs]:
                win_probs_by_team[team].append(
                    1 / (1 + 10 ** ((ratings[opponent] - ratings[team]) / 400))
                )
            for team, win_probs in win_probs_by_team.items():
                ratings[team] += 20 * (wins[team] - sum(win_probs))
                key = {
                    "sport": sport,
                    "season": season,
                    "team_id": team,
                    "week_start": week_start,
                }
                metrics = {
                    "games": len(win_probs),
                    "wins": wins[team],
                    "rating": ratings[team],
                }
                expected.append(key | metrics)
    assert_same_rows(collect_rows(elo.elo_ratings(schedules)), expected)


def test_connected_components_match_flood_fill_including_long_chains(spark):
    chain = Random(6).sample(range(100, 5000), 400)
    rows = ROWS + [
        make_game(n, a, b) for n, (a, b) in enumerate(pairwise(chain)) if n != 250
    ]
    rows += [make_game(1, 60, 60), make_game(2, None, 61)]
    expected = {}
    for season, completed_games in group_by_season(
        [r for r in rows if r["status_type_completed"]]
    ).items():
        adjacency = defaultdict(set)
        for row in completed_games:
            pair = {row["home_id"], row["away_id"]} - {None}
            for team in pair:
                adjacency[team] |= pair - {team}
        for team in adjacency:
            visited, frontier = set(), {team}
            while frontier:
                visited |= frontier
                frontier = (
                    set().union(*(adjacency[node] for node in frontier)) - visited
                )
            columns = {"component_id": [min(visited)], "component_size": [len(visited)]}
            expected |= index_by_team(
                season, [team], opponents=[len(adjacency[team])], **columns
            )
    result = connectivity.schedule_components(make_dataframe(spark, "schedules", rows))
    assert (
        index_by_key(result, "component_id", "component_size", "opponents") == expected
    )


def test_win_chains_match_breadth_first_search(spark):
    other_conference = {"home_conference_id": 3, "away_conference_id": 3}
    rows = ROWS + [
        make_game(1, a, b, **other_conference)
        for a, b in pairwise([1, *range(120, 108, -1)])
    ]
    rows += [make_game(1, 1, 2, season=1999, **other_conference)]
    expected = {}
    for season, results in group_by_season(get_decided_games(rows)).items():
        wins = Counter(r["winner"] for r in results if r["winner_conference_id"] == 10)
        if not wins:
            continue
        leader = min(wins, key=lambda team: (-wins[team], team))
        chains = {leader: (0, None)}
        for length in range(len(results)):
            for winner, loser in sorted({(r["winner"], r["loser"]) for r in results}):
                if winner in chains and chains[winner][0] == length:
                    chains.setdefault(loser, (length + 1, winner))
        for team in {r[role] for r in results for role in ("winner", "loser")}:
            length, predecessor = chains.get(team, (None, None))
            columns = {
                "leader_id": [leader],
                "chain_length": [length],
                "beaten_by": [predecessor],
            }
            expected |= index_by_team(season, [team], **columns)
    result = connectivity.win_chains(make_dataframe(spark, "schedules", rows))
    assert index_by_key(result, "leader_id", "chain_length", "beaten_by") == expected
