"""In-game home win probability, predicted from the score margin and the time remaining."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import text
from courtside.keys import POLL_ORDER, POLLED_GAME_KEY
from courtside.models.fitting import (
    Evaluation,
    with_feature_vector,
    fit_and_reload,
    logistic_regression,
)
from courtside.operators.scoreboards import scored_observations
from courtside.workspace import materialize

TRAIN_UNTIL = datetime(2026, 2, 16, tzinfo=UTC)
DECISIVE_LEAD = 40

# About one possession, as a fraction of the game. Keeps the outcome uncertain until the game ends.
_LAST_POSSESSION_FRACTION = 0.01


def _fraction_remaining() -> Column:
    """Return the remaining fraction of the 40-minute game. A null clock (a break) counts as 0."""
    periods = text.regulation_periods()
    later_periods_fraction = F.greatest(periods - F.col("period"), F.lit(0)) / periods
    return F.least(
        later_periods_fraction + F.zeroifnull(text.parse_clock_seconds()) / (40 * 60),
        F.lit(1.0),
    )


def _feature_columns(decisive_lead: int) -> list[Column]:
    """Build features from the clipped lead and the square root of the time remaining.

    The square root comes from modelling the margin as a random walk (Stern, 1994).
    """
    clipped_lead = F.least(
        F.greatest("margin", F.lit(-decisive_lead)), F.lit(decisive_lead)
    )
    sqrt_time_left = F.sqrt(F.col("share_left") + _LAST_POSSESSION_FRACTION)
    return [clipped_lead / sqrt_time_left, clipped_lead, sqrt_time_left]


def _with_outcome(in_play: DataFrame, polls: DataFrame) -> DataFrame:
    """Add ``label`` (1 for a home win), dropping games with no final result in ``polls``."""
    home_won = F.max_by((F.col("margin") > 0).cast("int"), F.struct(*POLL_ORDER))
    outcomes = (
        polls.filter("is_final").groupBy(*POLLED_GAME_KEY).agg(home_won.alias("label"))
    )
    return in_play.join(outcomes, list(POLLED_GAME_KEY))


def predict_in_game(
    docs: DataFrame,
    model_path: str,
    train_until: datetime = TRAIN_UNTIL,
    decisive_lead: int = DECISIVE_LEAD,
) -> tuple[DataFrame, Evaluation]:
    """Train on the polls before ``train_until`` and score each later poll of a game in progress.

    Leads are clipped to ``decisive_lead`` so that an erroneous score cannot distort the fit. The
    baseline is the best constant prediction for the held-out polls.
    """
    polls = materialize(
        scored_observations(docs)
        .filter(text.is_final() | text.is_in_play(F.col("status"), F.col("period")))
        .select(
            *POLL_ORDER,
            *POLLED_GAME_KEY,
            "margin",
            text.is_final().alias("is_final"),
            F.when(~text.is_final(), _fraction_remaining()).alias("share_left"),
            (F.col("fetched_at") < train_until).alias("is_past"),
        )
    )
    features = _feature_columns(decisive_lead)
    in_play = polls.filter(~F.col("is_final")).withColumn("inputs", F.array(*features))
    train_polls = _with_outcome(in_play.filter("is_past"), polls.filter("is_past"))
    # Lead and clock values have bounded cardinality, so the aggregated training set stays small.
    examples = train_polls.groupBy("inputs", "label").agg(F.count("*").alias("weight"))
    model = fit_and_reload(
        logistic_regression(), materialize(examples), len(features), model_path
    )

    predictions = model.transform(
        with_feature_vector(in_play.filter(~F.col("is_past")))
    ).select(
        *POLL_ORDER, *POLLED_GAME_KEY, F.col("prediction").alias("home_win_probability")
    )
    residual = F.col("home_win_probability") - F.col("label")
    labelled = _with_outcome(predictions, polls)
    metrics = labelled.agg(F.count("*"), F.avg(residual * residual), F.var_pop("label"))
    return predictions, Evaluation("mean squared error", *metrics.first())
