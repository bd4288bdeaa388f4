"""Probabilities derived from team records: exact for brackets, Monte Carlo estimates for seasons.

A team's odds are (wins + 1) / (losses + 1). Its probability of winning a game is its odds divided
by the sum of both teams' odds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.records import is_true, round_ratio, safe_ratio, win_odds
from courtside.keys import CONFERENCE_KEY, RECORD_KEY, SEASON_KEY, SIDES, TEAM_KEY
from courtside.operators import games
from courtside.operators.ranking import with_rank
from courtside.operators.relational import (
    broadcast_if_small,
    high_cardinality_first,
    union_all,
)
from courtside.operators.trials import COUNT_COLUMNS, run_trials
from courtside.workspace import materialize, materialize_with_metrics

TRIALS = 4096

_DRAWS_PER_TASK = 1 << 27
_LEAST_TRIALS_PER_BLOCK = 64
_ODDS_GROUP_KEYS = (*CONFERENCE_KEY, "slots", "slot", "odds")
_COUNT_COLUMNS = ("wins", "conf_wins", "games", "conf_games", "games_left")


def _slot_in_round(place: Column, slot_count: Column) -> Column:
    """Map slot ``place`` of an earlier round to its slot in a round with ``slot_count`` slots."""
    offset = F.pmod(place - 1, 2 * slot_count)
    return F.least(offset + 1, 2 * slot_count - offset)


def _with_round_win_probability(odds_groups: DataFrame) -> DataFrame:
    """Add each odds group's ``win`` probability. ``holds`` is its probability of occupying its slot."""
    opposing_slot = (F.col("slots") + 1 - F.col("slot")).alias("slot")
    opponents = odds_groups.select(
        *CONFERENCE_KEY, opposing_slot, F.struct("odds", "holds").alias("rival")
    )
    weighted_win_prob = (
        F.col("rival.holds") * F.col("odds") / (F.col("odds") + F.col("rival.odds"))
    )
    return (
        odds_groups.join(
            opponents, high_cardinality_first(*CONFERENCE_KEY, "slot"), "left"
        )
        .groupBy(*_ODDS_GROUP_KEYS, "holds")
        .agg(F.least(F.sum(weighted_win_prob), F.lit(1.0)).alias("win"))
    )


def advancement_odds(seeds: DataFrame) -> DataFrame:
    """Compute each seeded team's exact ``advance_chance`` for each round of its bracket.

    Teams with equal odds that feed into the same slot have the same win probability, so they are
    evaluated as one group. Cost is therefore quadratic in distinct records rather than in teams.
    """
    teams, metrics = materialize_with_metrics(
        seeds.select(*RECORD_KEY, "seed", "bracket_size", win_odds().alias("odds")),
        largest=F.max("bracket_size"),
    )
    odds_groups = teams.selectExpr(
        *CONFERENCE_KEY, "bracket_size AS slots", "seed AS slot", "odds", "1D AS holds"
    )
    rounds = [_with_round_win_probability(odds_groups.limit(0))]
    for _ in range((metrics["largest"] or 1).bit_length() - 1):
        rounds.append(
            materialize(
                _with_round_win_probability(odds_groups.filter(F.col("slots") > 1))
            )
        )
        odds_groups = (
            rounds[-1]
            .withColumn("slots", F.shiftright("slots", 1))
            .withColumn("slot", _slot_in_round(F.col("slot"), F.col("slots")))
            .groupBy(*_ODDS_GROUP_KEYS)
            .agg(F.sum(F.col("holds") * F.col("win")).alias("holds"))
        )
    cumulative_window = Window.partitionBy(high_cardinality_first(*TEAM_KEY)).orderBy(
        "round_no"
    )
    return (
        teams.filter(F.col("bracket_size") > 1)
        .withColumn(
            "round_no", F.expr("explode(sequence(1, bit_count(bracket_size - 1)))")
        )
        .withColumn("slots", F.expr("shiftright(bracket_size, round_no - 1)"))
        .withColumn("slot", _slot_in_round(F.col("seed"), F.col("slots")))
        .join(union_all(rounds), high_cardinality_first(*_ODDS_GROUP_KEYS))
        .withColumn("advance_chance", F.product("win").over(cumulative_window))
        .select(*CONFERENCE_KEY, "team_id", "seed", "round_no", "advance_chance")
    )


def _games_to_simulate(schedules: DataFrame) -> DataFrame:
    """Return upcoming games with ``home_chance`` and a deterministic, content-based ``seed``."""
    odds = materialize(games.season_records(schedules).select(*TEAM_KEY, win_odds()))
    matchup_keys = [
        *SEASON_KEY,
        *(f"{side}_{name}" for side in SIDES for name in ("id", "conference_id")),
    ]
    upcoming = (
        schedules.filter(games.is_upcoming() & games.has_two_teams())
        .groupBy(matchup_keys)
        .count()
    )
    for side in SIDES:
        side_odds = odds.toDF(*SEASON_KEY, f"{side}_id", f"{side}_odds")
        upcoming = upcoming.join(
            side_odds, high_cardinality_first(*SEASON_KEY, f"{side}_id"), "left"
        )
    return (
        upcoming.fillna(1.0, [f"{side}_odds" for side in SIDES])
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "count")))
        .withColumn(
            "seed", F.xxhash64(*matchup_keys, F.isnull("home_conference_id"), "copy")
        )
        .withColumn("home_chance", F.expr("home_odds / (home_odds + away_odds)"))
    )


def _build_simulation_entries(schedules: DataFrame) -> DataFrame:
    """Build each record's simulation input: a row of completed totals, and one per upcoming game."""
    in_conference = games.is_conference_game().eqNullSafe(True)
    won = is_true("won")
    completed = games.team_games(games.filter_completed_games(schedules)).groupBy(
        *RECORD_KEY
    )
    completed = completed.agg(
        F.count_if(won).alias("wins"),
        F.count_if(won & in_conference).alias("conf_wins"),
        F.count("*").alias("games"),
        F.count_if(in_conference).alias("conf_games"),
        F.lit(0).alias("games_left"),
    )
    increments = (
        in_conference.cast("int") if "conf" in name else F.lit(1)
        for name in _COUNT_COLUMNS
    )
    upcoming = games.team_games(_games_to_simulate(schedules)).select(
        *RECORD_KEY,
        "seed",
        "home_chance",
        "is_home",
        *(v.alias(n) for v, n in zip(increments, _COUNT_COLUMNS)),
    )
    entries = completed.unionByName(upcoming, allowMissingColumns=True)
    return entries.filter(F.col("conference_id").isNotNull())


def _deterministic_probabilities(records: DataFrame) -> DataFrame:
    win_pcts = {
        f"{prefix}win_pct": round_ratio(
            safe_ratio(F.col(f"{prefix}wins"), F.col(f"{prefix}games"))
        )
        for prefix in ("conf_", "")
    }
    team_win_pcts = records.withColumns(win_pcts).select(*RECORD_KEY, *win_pcts)
    return with_rank(team_win_pcts, CONFERENCE_KEY, list(win_pcts)).selectExpr(
        *CONFERENCE_KEY,
        "team_id",
        "0L AS games_left",
        "double(standing = 1) AS title_chance",
        "double(standing <= 3) AS top_three_chance",
        "double(standing) AS expected_standing",
    )


def _simulate_probabilities(
    entries: DataFrame, entry_count: int, trials: int
) -> DataFrame:
    """Run the trials on ``entries``, whose ``size`` column is the entry count of their conference."""
    keys = [*CONFERENCE_KEY, "team_id"]
    block_keys = high_cardinality_first(*CONFERENCE_KEY, "first_trial")
    parallelism = entries.sparkSession.sparkContext.defaultParallelism
    trials_per_block = F.expr(
        f"int(greatest({_DRAWS_PER_TASK} div size, {_LEAST_TRIALS_PER_BLOCK}))"
    )
    output_template = entries.select(
        *keys, *(F.lit(None).cast("bigint").alias(name) for name in COUNT_COLUMNS)
    )
    return (
        entries.withColumn("seed", F.xxhash64("seed"))
        .withColumn(
            "first_trial",
            F.explode(F.sequence(F.lit(1), F.lit(trials), trials_per_block)),
        )
        .withColumn(
            "last_trial",
            F.least(F.col("first_trial") + trials_per_block - 1, F.lit(trials)),
        )
        .repartition(
            max(parallelism, entry_count * trials // _DRAWS_PER_TASK), *block_keys
        )
        .groupBy(*block_keys)
        .applyInArrow(lambda table: run_trials(table, keys), output_template.schema)
        .groupBy(*keys, "games_left")
        .agg(
            (F.sum("titles") / trials).alias("title_chance"),
            (F.sum("top_threes") / trials).alias("top_three_chance"),
            (F.sum("standings") / trials).alias("expected_standing"),
        )
    )


def simulate_seasons(schedules: DataFrame, trials: int = TRIALS) -> DataFrame:
    """Estimate each record's first-place and top-three probabilities, and its expected standing.

    Upcoming games are simulated ``trials`` times, so a probability has a standard error of at most
    ``0.5 / sqrt(trials)``. Each random draw is a hash of game and trial, so both teams get the same
    winner without a join, and reruns are reproducible. A conference with no upcoming games is
    ranked once. Work is partitioned by conference and block of trials, so a large conference spans
    many tasks. Trials are vectorized, and only their aggregated counts are emitted as rows.
    """
    entries = materialize(_build_simulation_entries(schedules))
    conference_sizes = entries.groupBy(*CONFERENCE_KEY).agg(
        F.count("*").alias("size"), (F.sum("games_left") > 0).alias("is_open")
    )
    active_conferences, metrics = materialize_with_metrics(
        conference_sizes.filter("is_open").drop("is_open"),
        conferences=F.count("*"),
        entries=F.zeroifnull(F.sum("size")),
    )
    active_conferences = broadcast_if_small(active_conferences, metrics["conferences"])
    keys = high_cardinality_first(*CONFERENCE_KEY)
    simulated = _simulate_probabilities(
        entries.join(active_conferences, keys), metrics["entries"], trials
    )
    return simulated.unionByName(
        _deterministic_probabilities(
            entries.join(active_conferences, keys, "left_anti")
        )
    )
