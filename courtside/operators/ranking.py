"""Competition ranking (1, 2, 2, 4) that avoids sorting a hot key's rows in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtside.operators.relational import high_cardinality_first, join_null_safe
from courtside.operators.skew import hot_key_condition
from courtside.workspace import materialize_with_count


def _ranking_window(keys: Sequence[str], score_columns: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(high_cardinality_first(*keys)).orderBy(
        *map(F.desc, score_columns)
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    score_columns: Sequence[str],
    rank_column: str = "standing",
    ties: str | None = None,
) -> DataFrame:
    """Materialize ``df`` and add a rank: 1 plus the number of rows in the group with higher scores.

    ``ties`` optionally names an extra column for the number of rows that share the rank.

    One conference or season may contain a large fraction of all teams, but scores such as a win
    percentage rounded to three decimals have low cardinality. If any key is hot, only the distinct
    scores and their counts are sorted, and the ranks are joined back.
    """
    window = _ranking_window(keys, score_columns)

    def build_rank_columns(weight: Column) -> dict[str, Column]:
        tie_count = F.sum(weight).over(
            window.rangeBetween(Window.currentRow, Window.currentRow)
        )
        rank = F.sum(weight).over(window) - tie_count + 1
        return {rank_column: rank.cast("int")} | (
            {ties: tie_count.cast("int")} if ties else {}
        )

    df, row_count = materialize_with_count(df)
    if hot_key_condition(df, row_count, keys) is None:
        return df.withColumns(build_rank_columns(F.lit(1)))
    score_ranks = (
        df.groupBy(*keys, *score_columns)
        .count()
        .withColumns(build_rank_columns(F.col("count")))
        .drop("count")
    )
    return join_null_safe(df, score_ranks, [*keys, *score_columns], "inner")


def top_ranked(
    df: DataFrame,
    keys: Sequence[str],
    score_columns: Sequence[str],
    max_rank: int,
    rank_column: str,
) -> DataFrame:
    """Return the rows ranked ``max_rank`` or better in each group, including ties.

    Spark applies the limit in every task before the shuffle, so only candidate rows are shuffled.
    """
    ranked = df.withColumn(
        rank_column, F.rank().over(_ranking_window(keys, score_columns))
    )
    return ranked.filter(F.col(rank_column) <= max_rank)
