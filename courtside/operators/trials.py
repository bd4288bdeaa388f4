"""Executor-side Monte Carlo season simulation for one conference and one block of trials."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

COUNT_COLUMNS = ("games_left", "titles", "top_threes", "standings")

_DRAWS_PER_BATCH = 1 << 15


def _random_draws(seeds: np.ndarray, trial_ids: np.ndarray) -> np.ndarray:
    """Return 53 pseudorandom bits per trial and seed: the high bits of the trial's seeded XXH64."""
    bits = (seeds + 0x27D4EB2F165667C9) ^ (trial_ids[:, None] * 0x9E3779B185EBCA87)
    bits = (bits << 23) | (bits >> 41)
    bits *= 0xC2B2AE3D27D4EB4F
    bits += 0x165667B19E3779F9
    for shift, factor in ((33, 0xC2B2AE3D27D4EB4F), (29, 0x165667B19E3779F9)):
        bits ^= bits >> shift
        bits *= factor
    return (bits ^ (bits >> 32)) >> 11


def _rank_scores(scores: np.ndarray) -> np.ndarray:
    """Rank the scores in each row, where rank is 1 plus the number of higher scores."""
    indices = np.arange(scores.shape[1])
    sorted_keys = np.sort((-scores << 32) | indices)
    is_new_score = np.diff(sorted_keys >> 32, prepend=1) != 0
    ranks = np.empty_like(scores)
    sorted_ranks = np.maximum.accumulate(is_new_score * indices, axis=1) + 1
    np.put_along_axis(ranks, sorted_keys & 0xFFFFFFFF, sorted_ranks, axis=1)
    return ranks


def run_trials(entries: pa.Table, keys: list[str]) -> pa.Table:
    """Run ``first_trial`` to ``last_trial`` and return ``keys`` and ``COUNT_COLUMNS`` per team."""
    entries = entries.sort_by("team_id")
    teams = (
        entries["team_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    team_offsets = np.flatnonzero(np.diff(teams.indices.to_numpy(), prepend=-1))

    def sum_by_team(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, team_offsets, axis=-1, dtype=np.int64)

    # Treat completed games as away games with zero home win probability so their wins always count.
    seeds = entries["seed"].to_numpy().view(np.uint64)
    thresholds = np.ceil(
        entries["home_chance"].fill_null(0).to_numpy() * 2.0**53
    ).astype(np.uint64)
    is_home = entries["is_home"].fill_null(False).to_numpy()
    splits = [
        (
            entries[f"{prefix}wins"].to_numpy(),
            sum_by_team(entries[f"{prefix}games"].to_numpy()).clip(1),
        )
        for prefix in ("conf_", "")
    ]
    first, last = (entries[name][0].as_py() for name in ("first_trial", "last_trial"))
    trial_ids = np.arange(first, last + 1, dtype=np.uint64)
    batch_size = _DRAWS_PER_BATCH // len(entries) + 1
    counts = np.zeros((3, len(team_offsets)), np.int64)
    for start in range(0, len(trial_ids), batch_size):
        won = (
            _random_draws(seeds, trial_ids[start : start + batch_size]) < thresholds
        ) == is_home
        conf_score, overall_score = (
            np.rint(1000 * sum_by_team(won * wins) / games) for wins, games in splits
        )
        standings = _rank_scores((1001 * conf_score + overall_score).astype(np.int64))
        counts += [
            metric.sum(axis=0) for metric in (standings == 1, standings <= 3, standings)
        ]
    games_left = sum_by_team(entries["games_left"].to_numpy())
    columns = [*entries.select(keys).take(team_offsets).columns, games_left, *counts]
    return pa.table(columns, [*keys, *COUNT_COLUMNS])
