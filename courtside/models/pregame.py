"""Models that predict a game's winner and scores from data available the day before.

They are trained on the seasons before the target season. To avoid leakage, a game's features use
only earlier days of its own season and the full previous season, never the game day or later.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.keys import CURRENT_SEASON, SEASON_KEY, SIDES, TEAM_KEY
from courtside.models.fitting import (
    Evaluation,
    with_feature_vector,
    fit_and_reload,
    logistic_regression,
)
from courtside.operators import games
from courtside.operators.matchups import (
    FIXTURE_COLUMNS,
    join_both_teams,
    sum_earlier_days,
)
from courtside.operators.relational import all_not_null, high_cardinality_first, sums
from courtside.operators.skew import make_skew_partitioner, repartition_by_row_count
from courtside.workspace import materialize, materialize_with_metrics

# Weight of the previous season, in current-season games.
_PRIOR_GAMES = 5
# The mean score assumed for a sport that has no earlier season.
_DEFAULT_MEAN_SCORE = 70.0
_MIN_PROBABILITY = 1e-4
_PREDICTED_GAME_COLUMNS = ("sport", "game_id", "game_date", "home_id", "away_id")

# Each feature is a per-game mean, defined as (total column, game count column, per-game baseline
# for an average team).
_TEAM_FEATURES = {
    "offense": ("scored", "scored_games", "par"),
    "defense": ("allowed", "scored_games", "par"),
    "record": ("net_wins", "decided_games", "0"),
}
_TEAM_FEATURE_COLUMNS = [
    f"{feature}_{suffix}" for feature in _TEAM_FEATURES for suffix in ("now", "before")
]


def _is_scored() -> Column:
    return games.is_completed() & games.has_scores()


def _with_baseline_score(
    fixtures: DataFrame, schedules: DataFrame, season: int
) -> DataFrame:
    """Add ``par``, the sport's mean score over the training seasons."""
    train_games = games.filter_scored_games(schedules).filter(F.col("season") < season)
    means = train_games.groupBy("sport").agg(
        F.expr("(avg(home_score) + avg(away_score)) / 2 AS par")
    )
    joined = fixtures.join(F.broadcast(materialize(means)), "sport", "left")
    return joined.withColumn("par", F.coalesce("par", F.lit(_DEFAULT_MEAN_SCORE)))


def _cumulative_totals_by_day(schedules: DataFrame) -> DataFrame:
    """Return each team's running totals before each day, with prior-season totals as ``last_*``."""
    stats = {
        "scored_games": F.when(_is_scored(), 1),
        "scored": F.when(_is_scored(), F.col("scored")),
        "allowed": F.when(_is_scored(), F.col("allowed")),
        "decided_games": F.when(games.is_decided(), 1),
        "net_wins": F.when(games.is_decided(), F.when(F.col("won"), 1).otherwise(-1)),
    }
    team_games = games.known_team_games(schedules).select(
        *TEAM_KEY,
        "game_date",
        "is_home",
        *(stat.alias(name) for name, stat in stats.items()),
    )
    partition_cols = ["team_id", "sport"]
    previous_season_window = (
        Window.partitionBy(partition_cols).orderBy("season").rangeBetween(-1, -1)
    )
    venue_flags = (
        F.expr("any(is_home) AS plays_home"),
        F.expr("any(NOT is_home) AS plays_away"),
    )
    return (
        team_games.transform(
            make_skew_partitioner(team_games, partition_cols, ["game_date"])
        )
        .groupBy(*TEAM_KEY, "game_date")
        .agg(*sums(*stats), *venue_flags)
        .withColumns(
            {f"last_{name}": F.sum(name).over(previous_season_window) for name in stats}
        )
        .filter(all_not_null("game_date"))
        .transform(sum_earlier_days, list(stats))
    )


def _team_features(side: str) -> list[Column]:
    """Build a side's features from its totals. Last season's weight decays as games are played."""
    current_prefix = f"{side}_team_"
    previous_prefix = f"{side}_team_last_"
    features = []
    for feature, (total_col, count_col, baseline) in _TEAM_FEATURES.items():
        current_mean, previous_mean = (
            F.expr(
                f"({prefix}{total_col} - {prefix}{count_col} * {baseline}) / ({prefix}{count_col} + {_PRIOR_GAMES})"
            )
            for prefix in (current_prefix, previous_prefix)
        )
        decayed_mean = (
            _PRIOR_GAMES
            * previous_mean
            / (F.col(current_prefix + count_col) + _PRIOR_GAMES)
        )
        features.append(
            F.zeroifnull(current_mean).alias(f"{current_prefix}{feature}_now")
        )
        features.append(
            F.zeroifnull(decayed_mean).alias(f"{current_prefix}{feature}_before")
        )
    return features


def build_fixture_features(
    schedules: DataFrame, season: int = CURRENT_SEASON
) -> DataFrame:
    """Return one row per distinct game up to ``season``, with both teams' features and the outcome.

    Duplicate rows for a game are aggregated into its outcome columns, and their count is the game's
    weight in training and evaluation. A game without a date, or a side without an id, gets the
    features of an average team.
    """
    in_scope = schedules.filter(F.col("season") <= season)
    partitioned = repartition_by_row_count(
        in_scope,
        in_scope.count(),
        *high_cardinality_first(*SEASON_KEY, "home_id", "game_date"),
    )
    home_won = F.when(games.is_decided(), F.col("home_winner").eqNullSafe(True))
    home_score, away_score = (
        F.when(_is_scored(), F.col(f"{side}_score")) for side in SIDES
    )
    fixtures = partitioned.groupBy(*FIXTURE_COLUMNS).agg(
        F.min(F.when(F.col("neutral_site"), 0).otherwise(1)).alias("home_court"),
        F.count(home_won).alias("decided_games"),
        F.count_if(home_won).alias("home_wins"),
        F.count(home_score).alias("scored_games"),
        F.avg(home_score).alias("home_score"),
        F.avg(away_score).alias("away_score"),
        (F.var_pop(home_score) + F.var_pop(away_score)).alias("disagreement"),
    )
    # Divide last: small integers compress well in shuffles and storage, but their ratios do not.
    totals = materialize(
        join_both_teams(fixtures, _cumulative_totals_by_day(in_scope), "left")
    )
    return _with_baseline_score(totals, schedules, season).select(
        *fixtures.columns, "par", *_team_features("home"), *_team_features("away")
    )


def _select_fixtures_to_predict(fixtures: DataFrame, season: int) -> DataFrame:
    return fixtures.filter((F.col("season") == season) & all_not_null(*FIXTURE_COLUMNS))


def _log_loss(probability: Column) -> Column:
    away_wins = F.col("decided_games") - F.col("home_wins")
    loss = -F.col("home_wins") * F.log(probability) - away_wins * F.log(1 - probability)
    return F.try_divide(F.sum(loss), F.sum("decided_games"))


def _clip_probability(probability: Column) -> Column:
    lower_bounded = F.greatest(probability, F.lit(_MIN_PROBABILITY))
    return F.least(lower_bounded, F.lit(1 - _MIN_PROBABILITY))


def predict_winners(
    schedules: DataFrame, model_path: str, season: int = CURRENT_SEASON
) -> tuple[DataFrame, Evaluation]:
    """Predict the home win probability for each game of ``season`` with logistic regression.

    The baseline always predicts the home win rate of the training seasons.
    """
    feature_diffs = (
        F.col(f"home_team_{name}") - F.col(f"away_team_{name}")
        for name in _TEAM_FEATURE_COLUMNS
    )
    features = F.array(F.col("home_court"), *feature_diffs)
    fixtures = build_fixture_features(schedules, season).withColumn("inputs", features)
    train_fixtures = fixtures.filter(F.col("season") < season)
    examples = train_fixtures.filter(F.col("decided_games") > 0).selectExpr(
        "inputs", "home_wins / decided_games AS label", "decided_games AS weight"
    )
    model = fit_and_reload(
        logistic_regression(), examples, 1 + len(_TEAM_FEATURE_COLUMNS), model_path
    )

    (home_win_rate,) = train_fixtures.agg(
        F.try_divide(F.sum("home_wins"), F.sum("decided_games"))
    ).first()
    predictions, metrics = materialize_with_metrics(
        model.transform(
            with_feature_vector(_select_fixtures_to_predict(fixtures, season))
        ).select(
            *_PREDICTED_GAME_COLUMNS,
            _clip_probability(F.col("prediction")).alias("home_win_probability"),
            "decided_games",
            "home_wins",
        ),
        cases=F.zeroifnull(F.sum("decided_games")),
        error=_log_loss(F.col("home_win_probability")),
        baseline_error=_log_loss(
            _clip_probability(F.lit(0.5 if home_win_rate is None else home_win_rate))
        ),
    )
    return predictions.drop("decided_games", "home_wins"), Evaluation(
        "log loss", **metrics
    )


def _score_features(side: str) -> Column:
    opponent, venue_sign = ("away", 1) if side == "home" else ("home", -1)
    feature_cols = (
        f"{team}_team_{name}"
        for team in (side, opponent)
        for name in _TEAM_FEATURE_COLUMNS
    )
    return F.array(venue_sign * F.col("home_court"), *feature_cols)


def _rmse(prediction_prefix: str) -> Column:
    """Return the RMSE over all source rows, including duplicates.

    Each game contributes the squared error of its mean score plus the variance across its rows.
    """
    home_error, away_error = (
        F.col(f"{side}_score") - F.col(f"{prediction_prefix}_{side}_score")
        for side in SIDES
    )
    squared_error = (
        F.col("scored_games")
        * (home_error * home_error + away_error * away_error + F.col("disagreement"))
        / 2
    )
    return F.sqrt(F.try_divide(F.sum(squared_error), F.sum("scored_games")))


def _mean_score(side: str) -> Column:
    return F.expr(
        f"sum(scored_games * {side}_score) / sum(scored_games) AS usual_{side}_score"
    )


def predict_scores(
    schedules: DataFrame, model_path: str, season: int = CURRENT_SEASON
) -> tuple[DataFrame, Evaluation]:
    """Predict both final scores for each game of ``season`` with one shared linear regression.

    The baseline always predicts the training seasons' mean score for that sport and side.
    """
    fixtures = build_fixture_features(schedules, season)
    train_fixtures = fixtures.filter(
        (F.col("season") < season) & (F.col("scored_games") > 0)
    )
    side_examples = (
        F.struct(
            _score_features(side).alias("inputs"),
            F.expr(f"{side}_score - par AS label"),
        )
        for side in SIDES
    )
    examples = train_fixtures.select(
        F.inline(F.array(*side_examples)), F.col("scored_games").alias("weight")
    )
    estimator = LinearRegression(regParam=1e-3, solver="normal")
    model = fit_and_reload(
        estimator, examples, 1 + 2 * len(_TEAM_FEATURE_COLUMNS), model_path
    )

    baseline_scores = train_fixtures.groupBy("sport").agg(*map(_mean_score, SIDES))
    target_fixtures = _select_fixtures_to_predict(fixtures, season).join(
        F.broadcast(baseline_scores), "sport", "left"
    )
    for side in SIDES:
        scored = model.transform(
            with_feature_vector(
                target_fixtures.withColumn("inputs", _score_features(side))
            )
        )
        score = F.greatest(F.col("par") + F.col("prediction"), F.lit(1.0))
        target_fixtures = scored.select(
            *target_fixtures.columns, score.alias(f"predicted_{side}_score")
        )
    score_cols = [name for name in target_fixtures.columns if name.endswith("_score")]
    predictions, metrics = materialize_with_metrics(
        target_fixtures.select(
            *_PREDICTED_GAME_COLUMNS, "scored_games", "disagreement", *score_cols
        ),
        cases=F.zeroifnull(F.sum("scored_games")),
        error=_rmse("predicted"),
        baseline_error=_rmse("usual"),
    )
    return (
        predictions.select(
            *_PREDICTED_GAME_COLUMNS, "predicted_home_score", "predicted_away_score"
        ),
        Evaluation("root mean squared error", **metrics),
    )
