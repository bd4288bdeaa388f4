from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, groupby
from random import Random

from courtside.operators import tiebreaks
from tests import odd_data
from tests.building import make_dataframe, make_game
from tests.comparing import collect_rows, collect_values


def group_by_score(teams, score_fn) -> list[list]:
    return [
        list(tied_teams)
        for _, tied_teams in groupby(
            sorted(teams, key=score_fn, reverse=True), score_fn
        )
    ]


def break_ties_recursively(teams: list, results: list[tuple]) -> list[list]:
    head_to_head = [
        (winner, loser)
        for winner, loser in results
        if winner in teams and loser in teams
    ]
    groups = group_by_score(
        teams,
        lambda team: sum(
            (winner == team) - (loser == team) for winner, loser in head_to_head
        ),
    )
    if len(groups) == 1:
        return groups
    return [
        subgroup
        for group in groups
        for subgroup in break_ties_recursively(group, results)
    ]


def assign_ranks(groups: list[list]) -> dict:
    return {
        team: (1 + sum(map(len, groups[:i])), len(group))
        for i, group in enumerate(groups)
        for team in group
    }


def test_tiebreaks_match_recursive_reference(spark):
    rng = Random(7)
    rows = odd_data.tables(seed=7)["schedules"]
    for conference_id in range(20, 50):
        conference_fields = {
            "home_conference_id": conference_id,
            "away_conference_id": conference_id,
        }
        pairs = combinations(range(rng.choice([5, 9, 15])), 2)
        rows += [
            make_game(1, home, away, rng.random() < 0.5, **conference_fields)
            for home, away in pairs
        ]

    results_by_conference = defaultdict(list)
    for row in odd_data.get_decided_games(rows):
        if row["home_conference_id"] == row["away_conference_id"] is not None:
            key = (row["sport"], row["season"], row["home_conference_id"])
            results_by_conference[key].append((row["winner"], row["loser"]))
    expected = []
    for key, results in results_by_conference.items():
        wins, losses = map(Counter, zip(*results))
        win_pcts = {
            team: round(Fraction(wins[team], games), 3)
            for team, games in (wins + losses).items()
        }
        tied_groups = group_by_score(win_pcts, win_pcts.get)
        final_ranks = assign_ranks(
            [
                subgroup
                for group in tied_groups
                for subgroup in break_ties_recursively(group, results)
            ]
        )
        expected += [
            (
                *key,
                team,
                wins[team],
                losses[team],
                assign_ranks(tied_groups)[team][0],
                *final_ranks[team],
            )
            for team in win_pcts
        ]

    standings_df = tiebreaks.head_to_head_standings(
        make_dataframe(spark, "schedules", rows)
    )
    assert collect_values(standings_df, *standings_df.columns) == sorted(expected)


def test_bracket_matches_hand_computed_result(spark):
    # The lower id wins, except that 5 beats 3, so 3, 4 and 5 tie on record and head-to-head.
    rows = [
        make_game(1, home, away, (home, away) != (3, 5))
        for home, away in combinations(range(1, 7), 2)
    ]
    rows += [make_game(2, 5, 99, away_conference_id=None)]
    rows += [make_game(3, 6, 1, season_type=tiebreaks.POSTSEASON)] * 9
    conferences_df = make_dataframe(
        spark, "conferences", [{"conference_id": 10, "conference_name": "Ten"}]
    )
    bracket_df = tiebreaks.tournament_brackets(
        make_dataframe(spark, "schedules", rows), conferences_df
    )
    assert collect_values(
        bracket_df, "seed", "team_id", "has_bye", "opponent_seed", "opponent_id"
    ) == [
        (1, 1, True, None, None),
        (2, 2, True, None, None),
        (3, 5, False, 6, 6),
        (4, 3, False, 5, 4),
        (5, 4, False, 4, 3),
        (6, 6, False, 3, 5),
    ]
    bracket_metadata = collect_values(
        bracket_df, "conference_name", "field_size", "bracket_size", "provisional"
    )
    assert set(bracket_metadata) == {("Ten", 6, 8, False)}


def test_brackets_have_valid_seeds_byes_and_pairings(spark):
    schedules_df = make_dataframe(
        spark, "schedules", odd_data.tables(seed=8)["schedules"]
    )
    rows = collect_rows(
        tiebreaks.tournament_brackets(
            schedules_df, make_dataframe(spark, "conferences", [])
        )
    )
    assert len({(row["sport"], row["season"], row["team_id"]) for row in rows}) == len(
        rows
    )
    assert any(row["provisional"] for row in rows)
    brackets = defaultdict(dict)
    for row in rows:
        brackets[row["sport"], row["season"], row["conference_id"]][row["seed"]] = row
    for rows_by_seed in brackets.values():
        bracket_size = rows_by_seed[1]["bracket_size"]
        assert sorted(rows_by_seed) == list(range(1, rows_by_seed[1]["field_size"] + 1))
        assert (
            bracket_size.bit_count() == 1
            and bracket_size / 2 < len(rows_by_seed) <= bracket_size
        )
        for seed, row in rows_by_seed.items():
            assert row["has_bye"] == (
                seed <= bracket_size - len(rows_by_seed) or len(rows_by_seed) == 1
            )
            if not row["has_bye"]:
                assert (
                    rows_by_seed[row["opponent_seed"]]["opponent_id"] == row["team_id"]
                )
