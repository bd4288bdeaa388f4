"""Re-published season files. A release supersedes all earlier rows of its sport and season."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.keys import GAME_KEY, RECORD_KEY, SEASON_KEY
from courtside.operators import games
from courtside.operators.relational import max_row_per_key, join_null_safe, zero_filled
from courtside.operators.schedule_quality import REPORT_ORDER
from courtside.operators.standings import RECORD_COUNTS
from courtside.workspace import materialize

RELEASE_KEYS = (*SEASON_KEY, "release_id")
VERSION_COLUMNS = ("release_id", "row_count", "content_hash")


def release_versions(df: DataFrame) -> DataFrame:
    """Return each release's ``row_count`` and a ``content_hash`` that is independent of row order."""
    value_columns = sorted(set(df.columns) - set(RELEASE_KEYS))
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = F.xxhash64(*value_columns, *map(F.isnull, value_columns)).cast(
        "decimal(28, 0)"
    )
    return df.groupBy(*RELEASE_KEYS).agg(
        F.count("*").alias("row_count"), F.sum(row_hash).alias("content_hash")
    )


def as_initial_release(schedules: DataFrame) -> DataFrame:
    """Tag the original season files with a null ``release_id``, which any other release supersedes."""
    return schedules.withColumn("release_id", F.lit(None).cast("bigint"))


def all_release_rows(schedules: DataFrame, releases: DataFrame) -> DataFrame:
    """Return the rows of all releases, with ``is_current`` set on each season's latest release."""
    latest_ids = releases.groupBy(*SEASON_KEY).agg(F.max("release_id").alias("newest"))
    return (
        releases.unionByName(schedules, allowMissingColumns=True)
        .join(materialize(latest_ids), list(SEASON_KEY), "left")
        .withColumn("is_current", F.col("release_id").eqNullSafe(F.col("newest")))
        .drop("newest")
    )


def filter_to_releases(df: DataFrame, releases: DataFrame) -> DataFrame:
    """Keep the rows whose release appears in ``releases``."""
    return join_null_safe(df, releases.select(*RELEASE_KEYS), RELEASE_KEYS, "left_semi")


def filter_to_seasons(df: DataFrame, seasons: DataFrame) -> DataFrame:
    """Keep the rows whose season appears in ``seasons``."""
    return df.join(seasons.select(*SEASON_KEY), list(SEASON_KEY), "left_semi")


def releases_to_load(available: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return each season's latest available release if it should replace the loaded one.

    Both inputs come from ``release_versions``. A release qualifies if nothing is loaded, if its id
    is higher (nulls lowest), or if it has the same id but different content, e.g. after a
    correction, a partial delivery or a partial write.
    """
    latest_loaded = loaded.groupBy(*SEASON_KEY).agg(
        F.max(F.struct(*VERSION_COLUMNS)).alias("held")
    )
    candidates = max_row_per_key(available, SEASON_KEY, VERSION_COLUMNS).join(
        latest_loaded, list(SEASON_KEY), "left"
    )
    not_older = F.isnull("held.release_id") | (
        F.col("release_id") >= F.col("held.release_id")
    )
    return candidates.filter(
        not_older & ~F.struct(*VERSION_COLUMNS).eqNullSafe(F.col("held"))
    ).drop("held")


def daily_totals(schedule: DataFrame) -> DataFrame:
    """Compute control totals for a stored schedule: rows, results and distinct games per day."""
    return schedule.groupBy(*SEASON_KEY, "game_date", "release_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(games.is_completed()).alias("completed_rows"),
        F.count_if(games.is_completed() & F.col("home_winner")).alias("home_wins"),
        F.count_distinct("game_id").alias("games"),
    )


def game_table(schedules: DataFrame) -> DataFrame:
    """Return one row per game with the status, time, scores and flags of its highest-priority report."""
    return max_row_per_key(
        schedules.filter(F.col("game_id").isNotNull()), GAME_KEY, REPORT_ORDER
    )


def record_deltas(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each record's new counts and their deltas from ``old``. A missing record counts as 0."""
    old_columns = [f"old_{name}" for name in RECORD_COUNTS]
    old_counts = old.select(*RECORD_KEY, *RECORD_COUNTS).toDF(*RECORD_KEY, *old_columns)
    joined = join_null_safe(
        new.select(*RECORD_KEY, *RECORD_COUNTS), old_counts, RECORD_KEY, "full"
    )
    return zero_filled(joined, *RECORD_COUNTS, *old_columns).select(
        *RECORD_KEY,
        *RECORD_COUNTS,
        *(
            (F.col(name) - F.col(f"old_{name}")).alias(f"{name}_change")
            for name in RECORD_COUNTS
        ),
    )
