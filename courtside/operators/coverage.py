"""Approximate distinct counts of scoreboard games and teams, using HyperLogLog sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.times import utc_date
from courtside.operators.scoreboards import scoreboard

# 2**14 registers give a standard error of 0.8 percent in about 16 KB.
_HLL_LG_CONFIG_K = 14


def _hll_sketch(col_name: str) -> Column:
    # Hash the values first: the sketch ignores empty strings, but an empty id must be counted.
    return F.hll_sketch_agg(
        F.when(F.col(col_name).isNotNull(), F.xxhash64(col_name)), _HLL_LG_CONFIG_K
    )


def build_daily_summaries(docs: DataFrame) -> DataFrame:
    """Count game rows and build game and team sketches for each sport and UTC day."""
    return (
        scoreboard(docs, ["sport", "fetched_at"])
        .groupBy("sport", utc_date("fetched_at").alias("fetch_date"))
        .agg(
            F.count("*").alias("game_rows"),
            _hll_sketch("game_id").alias("games"),
            F.hll_union(_hll_sketch("home_team_id"), _hll_sketch("away_team_id")).alias(
                "teams"
            ),
        )
    )


def _coverage_aggregates() -> Sequence[Column]:
    return (
        F.sum("game_rows").alias("game_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("games")).alias("approx_games"),
        F.hll_sketch_estimate(F.hll_union_agg("teams")).alias("approx_teams"),
    )


def estimate_coverage_by_day(summaries: DataFrame) -> DataFrame:
    """Estimate coverage per sport and day, plus a per-sport total with a null ``fetch_date``."""
    grouping_sets = [["sport", "fetch_date"], ["sport"]]
    return summaries.groupingSets(grouping_sets, "sport", "fetch_date").agg(
        *_coverage_aggregates()
    )


def estimate_coverage_between(
    summaries: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate coverage per sport over an inclusive date range."""
    in_range = summaries.filter(F.col("fetch_date").between(start_date, end_date))
    return in_range.groupBy("sport").agg(*_coverage_aggregates())
