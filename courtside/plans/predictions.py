"""Jobs that train models on historical games and run inference."""

from collections.abc import Callable
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courtside.keys import CURRENT_SEASON
from courtside.models import in_game, neighbors, pregame, styles
from courtside.models.fitting import Evaluation
from courtside.operators.scoring import scoring_profiles
from courtside.sinks.reports import report_figures
from courtside.sinks.tables import Table
from courtside.sources.landing import Landing
from courtside.workspace import output_folder


def _fit_and_predict(
    predict: Callable[[DataFrame, str], tuple[DataFrame, Evaluation]],
    rows: DataFrame,
    output: str | None,
    model_name: str,
) -> DataFrame:
    folder = output_folder(rows.sparkSession, output)
    predictions, evaluation = predict(rows, f"{folder}/{model_name}")
    report_figures(rows.sparkSession, folder, model_name, asdict(evaluation))
    return predictions


def game_winner_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Predict the home win probability for each game in a season, as of the previous day.

    Trains and saves ``winner_model``, predicts with the saved model, and reports its log loss.
    """
    predict = partial(pregame.predict_winners, season=season)
    return _fit_and_predict(
        predict, Landing(spark, source).schedules(), output, "winner_model"
    )


def game_score_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Predict the home and away scores for each game in a season, as of the previous day.

    Trains and saves ``score_model``, predicts with the saved model, and reports its error.
    """
    predict = partial(pregame.predict_scores, season=season)
    return _fit_and_predict(
        predict, Landing(spark, source).schedules(), output, "score_model"
    )


def live_win_probability(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    train_until: datetime = in_game.TRAIN_UNTIL,
    decisive_lead: int = in_game.DECISIVE_LEAD,
) -> DataFrame:
    """Predict the home win probability for each live score.

    Trains ``in_game_model`` on polls before ``train_until``, scores all later polls with the saved
    model, and reports its error. Leads are capped at ``decisive_lead``.
    """
    predict = partial(
        in_game.predict_in_game, train_until=train_until, decisive_lead=decisive_lead
    )
    docs = Landing(spark, source).documents_to_parse()
    return _fit_and_predict(predict, docs, output, "in_game_model")


def team_style_clusters(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Cluster team seasons into six styles per sport by points scored and allowed, home and away.

    Writes the centroids to ``style_centers`` and returns each profile with its ``cluster_id``.
    """
    clustered = styles.assign_styles(
        scoring_profiles(Landing(spark, source).schedules())
    )
    centers_table = Table(spark, output_folder(spark, output), "style_centers")
    centers_table.replace(styles.compute_style_centers(clustered))
    return clustered


def similar_teams(
    spark: SparkSession, source: str, season: int = CURRENT_SEASON
) -> DataFrame:
    """Find each current team's five nearest historical neighbors by scoring profile.

    Candidates include the team's own earlier seasons.
    """
    return neighbors.find_similar_teams(
        scoring_profiles(Landing(spark, source).schedules()), season
    )
