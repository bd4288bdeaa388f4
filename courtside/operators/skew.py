"""Data skew handling: hot key detection, repartitioning and salted joins."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.relational import fits_broadcast

# Row count above which a key is hot. The default is based on the mean rows per shuffle partition.
HOT_KEY_SETTING = "spark.courtside.hotKeyRows"
# Target number of rows for one task to sort or aggregate in memory.
TASK_ROWS_SETTING = "spark.courtside.rowsPerTask"

_DEFAULT_TASK_ROWS = 250_000
_MIN_HOT_KEY_ROWS = 50_000
_MAX_SPLITS = 2048
_BUCKETS_PER_SPLIT = 64
# A task with this multiple of the target row count is about as large as an input split.
_MAX_TASK_SIZE_FACTOR = 16
_SALT = "_salt"


def target_split_count(spark: SparkSession) -> int:
    """Return the number of splits to distribute a table across, based on the shuffle partitions."""
    return min(max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2), _MAX_SPLITS)


def _task_count(spark: SparkSession, row_count: int) -> int:
    return ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )


def _shuffle_partition_count(spark: SparkSession, num_tasks: int) -> int:
    """Choose a partition count for ``num_tasks`` that balances map-side and reduce-side memory.

    Up to Spark's bypass merge threshold, a map task streams its rows to disk; above it, the task
    sorts its whole input split in memory. Larger reduce tasks are preferred while they cost less.
    """
    cores = spark.sparkContext.defaultParallelism
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if (
        cores
        <= bypass_threshold
        < num_tasks
        <= bypass_threshold * _MAX_TASK_SIZE_FACTOR
    ):
        return bypass_threshold
    return max(num_tasks, cores)


def repartition_by_row_count(
    df: DataFrame, row_count: int, *keys: str | Column
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count to bound the rows per task.

    Spark sizes tasks by compressed bytes, which greatly underestimates the memory that narrow rows
    need. A window or aggregation on these keys needs no further shuffle. Small inputs are returned
    unchanged.
    """
    spark = df.sparkSession
    num_tasks = _task_count(spark, row_count)
    if num_tasks <= 1:
        return df
    return df.repartition(_shuffle_partition_count(spark, num_tasks), *keys)


def hot_key_condition(
    df: DataFrame, row_count: int, keys: Sequence[str], weight: str | None = None
) -> Column | None:
    """Return a predicate matching rows with hot keys, or None if no key is hot.

    By default a hot key exceeds one split, so there are fewer than ``target_split_count`` of them.
    For pre-aggregated input, ``weight`` names the column holding each row's contribution to
    ``row_count``.
    """
    spark = df.sparkSession
    default_threshold = max(_MIN_HOT_KEY_ROWS, row_count // target_split_count(spark))
    threshold = int(spark.conf.get(HOT_KEY_SETTING, str(default_threshold)))
    if row_count <= threshold:
        return None
    key_hash = F.xxhash64(*keys)
    group_size = F.sum(weight) if weight else F.count("*")

    def find_hot_groups(input_df: DataFrame, group_key: Column) -> list[int]:
        group_counts = input_df.groupBy(group_key.alias("group")).agg(
            group_size.alias("count")
        )
        return [
            row.group
            for row in group_counts.filter(F.col("count") > threshold).collect()
        ]

    if _task_count(spark, row_count) > 1:
        # Counts for every key may not fit in one task, so prefilter by hash bucket.
        # Only a bucket over the threshold can contain a hot key.
        bucket = F.pmod(
            key_hash, _BUCKETS_PER_SPLIT * ceil(row_count / max(threshold, 1))
        )
        hot_buckets = find_hot_groups(df, bucket)
        if not hot_buckets:
            return None
        df = df.filter(bucket.isin(hot_buckets))
    hot_hashes = find_hot_groups(df, key_hash)
    return key_hash.isin(hot_hashes) if hot_hashes else None


def make_skew_partitioner(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a skew-aware ``repartition_by_row_count`` transform to apply before aggregating.

    It applies to ``df`` or any DataFrame with the same ``keys``. The keys are counted eagerly, so
    they should be cheap to read. Hot keys are salted with a hash of the ``spread_by`` columns, and
    Spark then merges their partial aggregates.
    """
    count = df.count()
    is_hot = (
        hot_key_condition(df, count, keys)
        if _task_count(df.sparkSession, count) > 1
        else None
    )
    salt = [] if is_hot is None else [F.when(is_hot, F.xxhash64(*spread_by))]
    return lambda input_df: repartition_by_row_count(input_df, count, *keys, *salt)


def apply_with_single_shuffle(
    df: DataFrame,
    keys: Sequence[str],
    steps: Callable[[DataFrame], DataFrame],
    hot_steps: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Repartition by ``keys`` once and apply ``steps``, which must process each key independently.

    The keys are counted eagerly, so they should be cheap to read. To avoid overloading one task,
    hot keys skip the repartition and go through ``hot_steps`` (default: ``steps``), which shuffle
    as needed.
    """
    count = df.count()
    if _task_count(df.sparkSession, count) <= 1:
        return steps(df.repartition(*keys))
    is_hot = hot_key_condition(df, count, keys)
    if is_hot is None:
        return steps(repartition_by_row_count(df, count, *keys))
    non_hot_df = steps(repartition_by_row_count(df.filter(~is_hot), count, *keys))
    return non_hot_df.unionByName(df.filter(is_hot).transform(hot_steps or steps))


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the keys that match ``is_hot``.

    Hot key rows are salted with a hash of the ``spread_by`` columns, and the matching ``lookup``
    row is replicated for every salt value. The salt is deterministic, so task retries are safe. The
    join keys must have the same types on both sides.
    """
    if is_hot is None:
        return df.join(lookup, list(keys), how)
    num_salts = (
        F.when(is_hot, target_split_count(df.sparkSession)).otherwise(1).cast("bigint")
    )
    salted_df = df.withColumn(_SALT, F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated_lookup = lookup.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, _SALT], how).drop(_SALT)


def join_skew_aware(
    df: DataFrame,
    lookup: DataFrame,
    lookup_count: int,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Broadcast join a narrow ``lookup`` if it is small enough; otherwise use ``join_salted``.

    The fallback first scans ``df`` for hot keys, so its join keys should be cheap to read.
    """
    if fits_broadcast(df.sparkSession, lookup_count):
        return df.join(F.broadcast(lookup), list(keys), how)
    return join_salted(
        df, lookup, keys, hot_key_condition(df, df.count(), keys), spread_by, how
    )
