"""Check bracket and season probabilities against exhaustive enumeration of all outcomes."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product
from math import prod
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from courtside.operators import odds, trials
from tests.building import make_dataframe, make_game
from tests.comparing import assert_same_rows, collect_rows


def compute_bracket_probabilities(
    records: list[tuple[int, int]], bracket_size: int
) -> dict[tuple, float]:
    strength = {
        seed: (wins + 1) / (losses + 1)
        for seed, (wins, losses) in enumerate(records, 1)
    }
    advance_probabilities = defaultdict(float)

    def enumerate_outcomes(slots: list, round_no: int, probability: float) -> None:
        pairs = [(slots[n], slots[-1 - n]) for n in range(len(slots) // 2)]
        matchups = [[seed for seed in pair if seed in strength] for pair in pairs]
        for winners in product(*matchups) if pairs else ():
            win_probabilities = (
                strength[w] / sum(map(strength.get, m))
                for w, m in zip(winners, matchups)
            )
            outcome_probability = probability * prod(win_probabilities)
            for seed in winners:
                advance_probabilities[seed, round_no] += outcome_probability
            enumerate_outcomes(list(winners), round_no + 1, outcome_probability)

    enumerate_outcomes(list(range(1, bracket_size + 1)), 1, 1.0)
    return advance_probabilities


def test_advancement_odds_are_exact_with_byes_and_equal_records(spark):
    rng, seeds, expected = Random(1), [], []
    for num_teams, bracket_size in [(1, 1), (2, 2), (3, 4), (8, 8), (11, 16)]:
        records = [(rng.randint(0, 2) * 5, rng.randint(0, 1)) for _ in range(num_teams)]
        key = {"sport": "wbb", "season": 2026, "conference_id": num_teams}
        for seed, (wins, losses) in enumerate(records, 1):
            team = {**key, "team_id": 100 * num_teams + seed, "seed": seed}
            seeds.append(
                {**team, "bracket_size": bracket_size, "wins": wins, "losses": losses}
            )
        for (seed, round_no), probability in compute_bracket_probabilities(
            records, bracket_size
        ).items():
            team = {**key, "team_id": 100 * num_teams + seed, "seed": seed}
            expected.append(
                {**team, "round_no": round_no, "advance_chance": probability}
            )
    actual_df = odds.advancement_odds(
        spark.createDataFrame(pa.Table.from_pylist(seeds))
    )
    assert_same_rows(collect_rows(actual_df), expected)


def compute_final_standings(results: list[dict]) -> dict[tuple, int]:
    records = defaultdict(Counter)
    for row, side in product(results, ("home", "away")):
        is_conference_game = row["home_conference_id"] == row["away_conference_id"]
        won = bool(row[f"{side}_winner"])
        if row[f"{side}_conference_id"] is not None:
            record = records[row[f"{side}_conference_id"], row[f"{side}_id"]]
            record.update(
                games=1,
                wins=won,
                conf_games=is_conference_game,
                conf_wins=is_conference_game and won,
            )
    win_rates = {
        key: [
            round(Fraction(r[f"{prefix}wins"], r[f"{prefix}games"] or 1), 3)
            for prefix in ("conf_", "")
        ]
        for key, r in records.items()
    }
    return {
        key: 1
        + sum(
            other_key[0] == key[0] and win_rates[other_key] > win_rates[key]
            for other_key in win_rates
        )
        for key in win_rates
    }


def test_simulation_approximates_exact_probabilities_and_is_deterministic(spark):
    def make_scheduled_game(home, away, **overrides) -> dict:
        return make_game(
            0,
            home,
            away,
            status_type_completed=None,
            status_type_name="scheduled",
            **overrides,
        )

    completed_conference = {"home_conference_id": 12, "away_conference_id": 12}
    completed_games = [
        make_game(0, 1, 2),
        make_game(0, 1, 3),
        make_game(0, 2, None),
        make_game(0, 8, 9, **completed_conference),
    ]
    remaining_games = [
        make_scheduled_game(2, 1),
        make_scheduled_game(2, 1),
        make_scheduled_game(3, 4),
        make_scheduled_game(4, 1),
        make_scheduled_game(3, 2),
    ]
    remaining_games += [
        make_scheduled_game(4, 5, away_conference_id=11),
        make_scheduled_game(1, 6, away_conference_id=None),
    ]
    strength = defaultdict(lambda: 1.0, {1: 3.0, 3: 0.5})
    expected = defaultdict(lambda: [0.0, 0.0, 0.0])
    for outcome in product([True, False], repeat=len(remaining_games)):
        scenario_games = [
            r | {"home_winner": won, "away_winner": not won}
            for r, won in zip(remaining_games, outcome)
        ]
        strength_pairs = (
            (strength[row["home_id"]], strength[row["away_id"]])
            for row in remaining_games
        )
        probability = prod(
            pair[not won] / sum(pair) for pair, won in zip(strength_pairs, outcome)
        )
        for key, standing in compute_final_standings(
            completed_games + scenario_games
        ).items():
            for n, value in enumerate([standing == 1, standing <= 3, standing]):
                expected[key][n] += probability * value

    rows = [
        *completed_games,
        *remaining_games,
        make_scheduled_game(7, 7),
        make_scheduled_game(7, None),
    ]
    actual = collect_rows(
        odds.simulate_seasons(make_dataframe(spark, "schedules", rows))
    )
    assert_same_rows(
        collect_rows(
            odds.simulate_seasons(make_dataframe(spark, "schedules", rows[::-1]))
        ),
        actual,
    )
    assert {row["team_id"]: row["games_left"] for row in actual} == {
        **{1: 4, 2: 3, 3: 2, 4: 3, 5: 1},
        **dict.fromkeys([None, 8, 9], 0),
    }
    for row in actual:
        *probabilities, standing = expected[row["conference_id"], row["team_id"]]
        tolerance = 0.03 if row["conference_id"] == 10 else 1e-9
        assert [row["title_chance"], row["top_three_chance"]] == pytest.approx(
            probabilities, abs=tolerance
        )
        assert row["expected_standing"] == pytest.approx(standing, abs=3 * tolerance)


def test_random_draws_match_spark_xxhash64_of_game_and_trial(spark):
    game_trials_df = spark.range(-2, 3).selectExpr(
        "id", "explode(array(1, 4096)) AS trial"
    )
    hashes_df = game_trials_df.selectExpr(
        "xxhash64(id)", "trial", "xxhash64(id, trial) >>> 11"
    )
    for seed, trial, expected_bits in hashes_df.collect():
        assert (
            trials._random_draws(
                np.array([seed]).view(np.uint64), np.array([trial], np.uint64)
            )
            == expected_bits
        )


def test_simulation_does_not_explode_trials_and_is_independent_of_block_size(
    spark, monkeypatch, capsys
):
    scheduled_status = {"status_type_completed": False, "status_type_name": "scheduled"}
    rows = [make_game(n, n, n + 1) for n in range(40)]
    rows += [make_game(n, n, n + 7, **scheduled_status) for n in range(40)]
    single_block_df = odds.simulate_seasons(
        make_dataframe(spark, "schedules", rows), 1000
    )
    single_block_df.explain()
    assert capsys.readouterr().out.count("Generate") == 1
    monkeypatch.setattr(odds, "_DRAWS_PER_TASK", 10_000)
    multi_block_df = odds.simulate_seasons(
        make_dataframe(spark, "schedules", rows), 1000
    )
    assert_same_rows(collect_rows(multi_block_df), collect_rows(single_block_df))
