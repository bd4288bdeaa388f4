import json
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtside.functions.json_text import to_compact_json
from courtside.functions.records import safe_ratio, win_pct
from courtside.operators import games, standings
from courtside.sources.landing import combine_feeds
from courtside.sources.schemas import RECORD_FIELDS
from tests.building import make_dataframe, make_game
from tests.comparing import assert_same_rows, collect_rows, collect_values

COLUMNS = (*games.RESULT_COLUMNS, "status_type_completed")
SEASON_GAMES = [
    (1, 1, 2, True, False, 10, 10, True),
    (2, 3, 1, False, True, 10, 10, True),
    (
        3,
        1,
        4,
        False,
        True,
        10,
        20,
        True,
    ),  # Non-conference game; still counts toward the overall record.
    (4, 2, 5, True, False, 10, None, True),
    (5, 2, 3, True, False, 10, 10, True),
    (6, 3, 2, False, False, 10, 10, False),
    (7, 3, 1, True, False, 10, 10, None),
    (8, 6, 5, None, None, 10, None, True),  # Team 6 has only null winner flags.
    (9, 4, 3, False, True, 20, 10, True),
    (9, 4, 3, False, True, 20, 10, True),  # A duplicated row counts twice.
    (10, 1, 4, True, False, 20, 20, True),  # Team 1 appears under a second conference.
    (
        11,
        7,
        4,
        False,
        False,
        10,
        20,
        True,
    ),  # A game with no winner counts as a loss for both teams.
]
EXPECTED_STANDINGS = [
    (1, 10, 2, 1, 1, 2, 2, 1, 2, 3, 1, 1, 0, 0, "2-1", "1-1", "1-0", "2-0", 0.667, 1.0),
    (2, 10, 2, 2, 0, 1, 2, 1, 2, 3, 1, 0, 1, 1, "2-1", "2-0", "0-1", "1-1", 0.667, 0.5),
    (3, 10, 2, 0, 2, 0, 1, 3, 2, 4, 2, 1, 1, 2, "2-2", "0-1", "2-1", "0-2", 0.5, 0.0),
    (6, 10, 0, 0, 0, 0, 1, 0, 0, 1, 1, 1, 0, 0, "0-1", "0-1", "0-0", "0-0", 0.0, 0.0),
    (7, 10, 0, 0, 0, 0, 1, 0, 0, 1, 1, 1, 0, 0, "0-1", "0-1", "0-0", "0-0", 0.0, 0.0),
]


def create_season_df(spark):
    return make_dataframe(
        spark, "schedules", [dict(zip(COLUMNS, row)) for row in SEASON_GAMES]
    ).select(*COLUMNS)


def test_standings_match_hand_computed_results(spark):
    standings_df = standings.standings(create_season_df(spark), keys=())
    assert standings_df.columns == list(RECORD_FIELDS)
    assert [tuple(row) for row in standings_df.collect()] == EXPECTED_STANDINGS


def test_standings_are_computed_independently_per_sport(spark):
    combined_df = combine_feeds(
        {"wbb": create_season_df(spark), "mbb": create_season_df(spark)}
    )
    actual = standings.standings(combined_df, keys=["sport"]).collect()
    assert [tuple(row) for row in actual] == [
        (s, *row) for s in ("mbb", "wbb") for row in EXPECTED_STANDINGS
    ]


def test_tied_records_have_same_rank(spark):
    ranked_df = standings.with_standing(
        standings.team_records(create_season_df(spark), 10, ()), ()
    )
    assert collect_values(ranked_df, "team_id", "standing") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (6, 4),
        (7, 4),
    ]


def test_null_conference_ids_do_not_count_as_conference_game(spark):
    rows = [make_game(1, 1, 2, home_conference_id=None, away_conference_id=None)]
    records = standings.team_records(make_dataframe(spark, "schedules", rows))
    assert collect_values(records, "team_id", "conf_games", "total_games") == [
        (1, 0, 1),
        (2, 0, 1),
    ]


def test_team_games_equals_union_of_home_and_away_games(spark):
    season_df = create_season_df(spark)
    expected_df = games.to_home_games(season_df).unionByName(
        games.to_away_games(season_df)
    )
    assert_same_rows(
        collect_rows(games.team_games(season_df)), collect_rows(expected_df)
    )


def test_safe_ratio_defaults_to_zero_only_for_zero_denominator(spark):
    values = "(1, NULL, 0), (2, NULL, 2), (3, 1, NULL), (4, 1, 4)"
    pairs = spark.sql(f"FROM VALUES {values} AS t(n, a, b)")
    ratios = pairs.withColumn("ratio", safe_ratio(F.col("a"), F.col("b")))
    assert collect_values(ratios, "n", "ratio") == [
        (1, 0.0),
        (2, None),
        (3, None),
        (4, 0.25),
    ]


def test_win_pct_rounds_half_to_even_and_serializes_as_plain_decimal(spark):
    records = spark.range(2001).selectExpr("id AS wins", "2000 - id AS losses")
    win_pcts = records.withColumn(
        "text", to_compact_json(F.array(win_pct("wins", "losses")))
    )
    assert collect_values(win_pcts, "wins", "text") == [
        (wins, json.dumps([float(round(Fraction(wins, 2000), 3))]))
        for wins in range(2001)
    ]


ids = st.none() | st.integers(1, 4)
nullable_booleans = st.none() | st.booleans()


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            ids,
            ids,
            ids,
            nullable_booleans,
            nullable_booleans,
            ids,
            ids,
            nullable_booleans,
        ),
        max_size=30,
    )
)
def test_splits_reconcile_with_totals_for_any_schedule(spark, rows):
    schedule = make_dataframe(
        spark, "schedules", [dict(zip(COLUMNS, row)) for row in rows]
    )
    records = collect_rows(standings.team_records(schedule, keys=()))
    assert sum(r["total_games"] for r in records) == 2 * sum(
        row[-1] is True for row in rows
    )
    for record in records:
        for metric in ("wins", "losses"):
            assert record[f"home_{metric}"] + record[f"road_{metric}"] == record[metric]
            assert 0 <= record[f"conf_{metric}"] <= record[metric]
