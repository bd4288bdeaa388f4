"""Relational helpers shared across operators."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from courtside.keys import SEASON_KEY

# Maximum row count for broadcasting a DataFrame with a few narrow columns.
BROADCAST_SETTING = "spark.courtside.maxBroadcastRows"
_DEFAULT_BROADCAST_ROWS = 1_000_000


def fits_broadcast(spark: SparkSession, row_count: int) -> bool:
    return row_count <= int(
        spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_ROWS))
    )


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if it is within the row limit; otherwise let the join shuffle."""
    return F.broadcast(rows) if fits_broadcast(rows.sparkSession, row_count) else rows


def high_cardinality_first(*keys: str) -> list[str]:
    """Reorder the keys of a large join or window so that sport and season come last.

    Spark sorts on a packed prefix of the first key and compares whole rows only on a tie, so a
    low-cardinality first key makes every comparison slow.
    """
    return sorted(keys, key=lambda key: key in SEASON_KEY)


def sums(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(name).alias(name) for name in names]


def zero_filled(rows: DataFrame, *names: str) -> DataFrame:
    """Replace nulls with 0 in the given columns, e.g. after an outer join."""
    return rows.withColumns({name: F.coalesce(name, F.lit(0)) for name in names})


def all_not_null(*names: str) -> Column:
    """Return a predicate that all columns are non-null. It can be pushed down to the Parquet scan."""
    return reduce(
        lambda left, right: left & right, (F.col(name).isNotNull() for name in names)
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping one copy of each key column."""
    right_keys = {key: f"_right_{key}" for key in high_cardinality_first(*keys)}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: F.coalesce(key, right_key) for key, right_key in right_keys.items()}
        )
    return joined.drop(*right_keys.values())


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the maximum row per key, comparing ``columns`` in order with nulls lowest.

    This uses an aggregate rather than a window, so rows are partially aggregated before the shuffle.
    """
    max_row = F.max(F.struct(*columns)).alias("_greatest")
    grouped = rows.groupBy(high_cardinality_first(*keys)).agg(max_row, *aggregates)
    return grouped.select(*keys, "_greatest.*", *grouped.columns[len(keys) + 1 :])


def deduplicate_sorted(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Deduplicate rows that tie in the ordering of ``window``.

    An arbitrary row is kept, so tied rows should match in every column used downstream. If the rows
    already need this sort order, this uses no extra memory, unlike ``distinct``.
    """
    is_first = F.row_number().over(window) == F.rank().over(window)
    return rows.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def has_conflicting_values(*columns: str) -> Column:
    """Return an aggregate that is true if a group's rows differ in ``columns`` (null-safe)."""
    return F.min(F.struct(*columns)) != F.max(F.struct(*columns))


def most_common(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the most frequent non-null value of ``column`` per key, taking the lowest on a tie."""
    value_counts = rows.filter(F.col(column).isNotNull()).groupBy(*keys, column).count()
    return value_counts.groupBy(*keys).agg(
        F.min_by(column, F.struct(-F.col("count"), column)).alias(column)
    )


def diff_snapshots(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row-level changes from ``old`` to ``new``, which must both be unique on ``keys``.

    ``change_type`` is ``insert``, ``update`` or ``delete``. A delete carries the old values. All
    comparisons are null-safe.
    """
    value_columns = [name for name in new.columns if name not in keys]
    before, after = F.col("_before"), F.col("_after")
    change_type = F.when(before.isNull(), "insert").when(after.isNull(), "delete")
    joined = join_null_safe(
        old.select(*keys, F.struct(*value_columns).alias("_before")),
        new.select(*keys, F.struct(*value_columns).alias("_after")),
        keys,
        "full",
    )
    return joined.filter(~before.eqNullSafe(after)).select(
        *keys,
        change_type.otherwise("update").alias("change_type"),
        *(F.coalesce(after, before)[name].alias(name) for name in value_columns),
    )
