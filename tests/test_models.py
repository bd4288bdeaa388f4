import json
import re
from datetime import UTC, date, datetime
from math import dist
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import GeneralizedLinearRegressionModel
from pyspark.sql import functions as F

from courtside.keys import SIDES
from courtside.models import in_game, neighbors, pregame, styles
from courtside.operators import games
from courtside.operators.scoring import PROFILE_COLUMNS, scoring_profiles
from courtside.plans import predictions, sql
from courtside.sources.landing import Landing
from tests import odd_data
from tests.building import make_dataframe, make_game
from tests.comparing import (
    assert_same_rows,
    explain_plans,
    collect_rows,
    sql_rows,
    collect_values,
)

GAME_COLUMNS = ["sport", "game_id", "game_date", "home_id", "away_id"]
PREGAME_MODELS = [pregame.predict_winners, pregame.predict_scores]


def test_winner_model_beats_baseline_on_holdout_season(spark, larger_tables, tmp_path):
    schedules_df = Landing(spark, larger_tables).schedules()
    predictions_df, evaluation = pregame.predict_winners(
        schedules_df, f"{tmp_path}/model"
    )
    winner_probability_sql = (
        "if(winner_id = home_id, home_win_probability, 1 - home_win_probability)"
    )
    holdout_df = (
        games.filter_decided_games(schedules_df)
        .where("season = 2026")
        .join(predictions_df, GAME_COLUMNS)
    )
    assert evaluation.error == pytest.approx(
        holdout_df.selectExpr(f"avg(-ln({winner_probability_sql}))").first()[0]
    )
    assert (
        evaluation.cases > 1000 and evaluation.error < 0.8 * evaluation.baseline_error
    )
    assert GeneralizedLinearRegressionModel.load(f"{tmp_path}/model").numFeatures > 1


def test_score_model_beats_baseline_on_holdout_season(spark, larger_tables, tmp_path):
    schedules_df = Landing(spark, larger_tables).schedules()
    predictions_df, evaluation = pregame.predict_scores(
        schedules_df, f"{tmp_path}/model"
    )
    squared_error_sql = " + ".join(
        f"pow({side}_score - predicted_{side}_score, 2)" for side in SIDES
    )
    holdout_df = (
        games.filter_scored_games(schedules_df)
        .where("season = 2026")
        .join(predictions_df, GAME_COLUMNS)
    )
    rmse = holdout_df.selectExpr(f"sqrt(avg({squared_error_sql}) / 2)").first()[0]
    assert evaluation.error == pytest.approx(rmse)
    assert (
        evaluation.cases > 1000 and evaluation.error < 0.85 * evaluation.baseline_error
    )


@pytest.mark.parametrize("predict", PREGAME_MODELS)
def test_predicts_every_game_without_data_leakage(spark, odd_tables, tmp_path, predict):
    schedules_df = Landing(spark, odd_tables).schedules()
    cutoff = date(2026, 1, 1)
    on_or_after_cutoff = (F.col("season") == 2026) & (F.col("game_date") >= cutoff)
    overrides = {"home_score": 150, "home_winner": True, "away_winner": False}
    altered_df = schedules_df.withColumns(
        {
            name: F.when(on_or_after_cutoff, value).otherwise(F.col(name))
            for name, value in overrides.items()
        }
    )
    predictions_df, altered_predictions_df = (
        predict(df, f"{tmp_path}/model")[0] for df in (schedules_df, altered_df)
    )
    assert_same_rows(
        *(
            collect_rows(df.where(F.col("game_date") <= cutoff))
            for df in (predictions_df, altered_predictions_df)
        )
    )

    games_query = (
        f"SELECT DISTINCT {', '.join(GAME_COLUMNS)} FROM schedules WHERE season = 2026"
    )
    expected_games = [
        row for row in sql_rows(odd_tables, games_query) if None not in row.values()
    ]
    assert_same_rows(collect_rows(predictions_df.select(*GAME_COLUMNS)), expected_games)
    upper_bound = 1 if predict is pregame.predict_winners else 200
    assert all(
        0 < value < upper_bound
        for row in predictions_df.drop(*GAME_COLUMNS).collect()
        for value in row
    )


@pytest.mark.parametrize("predict", PREGAME_MODELS)
def test_predicts_first_season_without_history(spark, tmp_path, predict):
    predictions_df, _ = predict(
        make_dataframe(spark, "schedules", [make_game(1, 1, 2)]), f"{tmp_path}/model"
    )
    (values,) = predictions_df.drop(*GAME_COLUMNS).collect()
    assert all(0 < value < 200 for value in values)


def test_score_model_uses_only_broadcast_joins_on_sport(
    spark, tmp_path, as_if_huge, written
):
    rows = [make_game(1, 1, 2, season=2025), make_game(2, 1, 2)]
    pregame.predict_scores(
        make_dataframe(spark, "schedules", rows), f"{tmp_path}/model"
    )
    join_strategies = re.findall(r"(\w+Join) \[sport#\d+\]", explain_plans(*written))
    assert set(join_strategies) == {"BroadcastHashJoin"}


def test_team_features_are_derived_from_integer_totals_after_all_joins(
    spark, small_tasks, written
):
    first_day = date(2026, 1, 5)
    second_day = date(2026, 1, 6)
    rows = [make_game(n, 1, 2, season=2025, game_date=None) for n in range(15)]
    rows += [
        make_game(20, 1, 2, game_date=first_day),
        make_game(21, 2, 1, game_date=second_day),
    ]
    rows += [
        make_game(22, 1, 3, game_date=second_day),
        make_game(23, 1, 2, game_date=None),
    ]
    features_df = pregame.build_fixture_features(
        make_dataframe(spark, "schedules", rows)
    ).where("season = 2026")
    features_by_game = {row["game_id"]: row for row in collect_rows(features_df)}

    def get_features(game_id: int, side: str) -> list[float]:
        names = ("offense_now", "offense_before", "record_now", "record_before")
        return [features_by_game[game_id][f"{side}_team_{name}"] for name in names]

    assert get_features(20, "home") == pytest.approx([0, 1.875, 0, 0.75])
    after_one_win = pytest.approx([2.5 / 6, 1.875 * 5 / 6, 1 / 6, 0.75 * 5 / 6])
    assert (
        get_features(21, "away") == after_one_win
        and get_features(22, "home") == after_one_win
    )
    assert get_features(22, "away") == get_features(23, "home") == [0, 0, 0, 0]
    double_columns = {
        name for df in written for name, dtype in df.dtypes if dtype == "double"
    }
    assert double_columns == {"par", "home_score", "away_score", "disagreement"}


def test_in_game_model_beats_constant_baseline_without_data_leakage(
    spark, larger_tables, tmp_path
):
    docs_df = Landing(spark, larger_tables).documents()
    predictions_df, evaluation = in_game.predict_in_game(docs_df, f"{tmp_path}/model")
    assert (
        evaluation.cases > 1000 and evaluation.error < 0.65 * evaluation.baseline_error
    )

    earlier_docs_df = docs_df.where(
        F.col("fetched_at") < datetime(2026, 2, 18, 23, tzinfo=UTC)
    )
    earlier_predictions_df, _ = in_game.predict_in_game(
        earlier_docs_df, f"{tmp_path}/model"
    )
    expected = collect_rows(
        predictions_df.join(earlier_docs_df, "snapshot_id", "left_semi")
    )
    assert expected and all(0 <= row["home_win_probability"] <= 1 for row in expected)
    assert_same_rows(collect_rows(earlier_predictions_df), expected)


def test_live_predictions_cover_exactly_in_progress_polls_from_cutoff(
    spark, odd_tables, tmp_path
):
    cutoff = datetime(2026, 2, 14, tzinfo=UTC)
    predictions_df = predictions.live_win_probability(
        spark, odd_tables, str(tmp_path), cutoff
    )
    in_progress_query = f"""
        SELECT snapshot_id, event_pos, competition_pos, sport, game_id
        FROM ({sql.load_statement("shared/numeric_rows")})
        WHERE fetched_at >= '{cutoff}' AND period >= 1 AND status NOT LIKE 'Final%'
    """
    valid_df = predictions_df.where("home_win_probability BETWEEN 0 AND 1").drop(
        "home_win_probability"
    )
    assert_same_rows(collect_rows(valid_df), sql_rows(odd_tables, in_progress_query))
    report = json.loads((tmp_path / "reports" / "in_game_model.json").read_text())
    assert (
        report["cases"] > 0
        and 0 < report["baseline_error"] <= 0.25
        and report["error"] > 0
    )


def test_scoring_profile_requires_scored_home_and_away_games(spark):
    rows = [
        make_game(1, 1, 2),
        make_game(2, 1, 3, home_score=81),
        make_game(3, None, 1, False),
    ]
    rows += [
        make_game(4, 2, 1, home_score=0),
        make_game(5, 3, 1, status_type_completed=False),
    ]
    profiles_df = scoring_profiles(make_dataframe(spark, "schedules", rows))
    assert collect_values(profiles_df, "team_id", *PROFILE_COLUMNS) == [
        (1, 75.5, 65.0, 65.0, 60.0)
    ]


def create_profiles_df(spark, points: list[tuple]):
    """Create profiles from (sport, season, coordinates) tuples, using the list index as team ID."""
    rows = [
        {
            "sport": sport,
            "season": season,
            "team_id": n,
            **dict(zip(PROFILE_COLUMNS, map(float, coords))),
        }
        for n, (sport, season, coords) in enumerate(points)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_similar_teams_match_brute_force_nearest_neighbors(spark):
    rng = Random(9)

    def sample_cluster(size: int, center: float, stddev: float) -> list[tuple]:
        samples = (
            [rng.gauss(center, stddev) for _ in PROFILE_COLUMNS] for _ in range(size)
        )
        return [("wbb", rng.choice([2024, 2025, 2026]), coords) for coords in samples]

    points = (
        sample_cluster(900, 70, 6)
        + sample_cluster(400, 61, 0.5)
        + sample_cluster(200, 66, 0)
        + sample_cluster(4, 300, 50)
    )
    points += [
        ("mbb", season, [60 + n] * 4)
        for n, season in enumerate([2025, 2024, 2026, 2027])
    ]
    points += [("new", 2026, [70] * 4)]
    expected = []
    for team_id, (sport, season, coords) in enumerate(points):
        if season == 2026:
            candidates = [
                other for s, year, other in points if s == sport and year < 2026
            ]
            distances = sorted(dist(coords, other) for other in candidates)
            expected += [
                (team_id, n, pytest.approx(d)) for n, d in enumerate(distances[:5], 1)
            ]

    actual = neighbors.find_similar_teams(create_profiles_df(spark, points)).collect()
    assert (
        sorted((row.team_id, row.neighbor_no, row.distance) for row in actual)
        == expected
    )
    assert len({(row.team_id, row.similar_team_id) for row in actual}) == len(actual)
    for row in actual:
        sport, season, coords = points[row.similar_team_id]
        assert (sport, season) == (row.sport, row.similar_season)
        assert dist(coords, points[row.team_id][2]) == pytest.approx(row.distance)


def test_six_style_clusters_explain_most_of_the_variance(
    spark, larger_tables, tmp_path
):
    assignments_pdf = predictions.team_style_clusters(
        spark, larger_tables, str(tmp_path)
    ).toPandas()
    centers_pdf = spark.read.parquet(f"{tmp_path}/style_centers").toPandas()
    for sport, sport_pdf in assignments_pdf.groupby("sport"):
        assert set(sport_pdf.cluster_id) == set(range(6))
        points = sport_pdf[list(PROFILE_COLUMNS)].to_numpy()
        sport_centers_pdf = centers_pdf[centers_pdf.sport == sport].set_index(
            "cluster_id"
        )
        assigned_centers = sport_centers_pdf.loc[
            sport_pdf.cluster_id, list(PROFILE_COLUMNS)
        ].to_numpy()
        total_sum_of_squares = np.square(points - points.mean(0)).sum()
        assert np.square(points - assigned_centers).sum() < 0.38 * total_sum_of_squares


def test_few_distinct_profiles_get_one_cluster_each(spark):
    points = [("wbb", 2026, [60] * 4)] * 300 + [
        ("wbb", 2025, [60 + n / 10] * 4) for n in range(6)
    ]
    points += [("mbb", 2026, [60 + n % 3] * 4) for n in range(9)] + [
        ("solo", 2026, [50] * 4)
    ]
    assignments_df = styles.assign_styles(create_profiles_df(spark, points))
    clusters_df = assignments_df.select("sport", "cluster_id", "home_scored").distinct()
    assert collect_values(clusters_df, "sport", "cluster_id") == [
        (sport, n)
        for sport, count in (("mbb", 3), ("solo", 1), ("wbb", 6))
        for n in range(count)
    ]


def test_baselines_use_all_prior_season_games_including_undated(spark, tmp_path):
    rows = odd_data.tables(seed=1)["schedules"]
    schedules_df = make_dataframe(spark, "schedules", rows)

    def split_train_holdout(game_rows: list[dict]) -> tuple[list[dict], list[dict]]:
        holdout = [
            r
            for r in game_rows
            if r["season"] == 2026 and None not in map(r.get, GAME_COLUMNS)
        ]
        return [row for row in game_rows if row["season"] < 2026], holdout

    train_rows, holdout_rows = split_train_holdout(odd_data.get_decided_games(rows))
    home_win_rate = np.mean([bool(row["home_winner"]) for row in train_rows])
    log_loss = np.mean(
        [
            -np.log(home_win_rate if row["home_winner"] else 1 - home_win_rate)
            for row in holdout_rows
        ]
    )
    assert pregame.predict_winners(schedules_df, f"{tmp_path}/a")[
        1
    ].baseline_error == pytest.approx(log_loss)

    score_columns = [f"{side}_score" for side in SIDES]
    completed = [row for row in rows if row["status_type_completed"]]
    train_rows, holdout_rows = split_train_holdout(
        [row for row in completed if all((row[c] or 0) > 0 for c in score_columns)]
    )
    residuals = [
        row[column]
        - np.mean(
            [
                train_row[column]
                for train_row in train_rows
                if train_row["sport"] == row["sport"]
            ]
        )
        for row in holdout_rows
        for column in score_columns
    ]
    rmse = np.sqrt(np.mean(np.square(residuals)))
    assert pregame.predict_scores(schedules_df, f"{tmp_path}/b")[
        1
    ].baseline_error == pytest.approx(rmse)
