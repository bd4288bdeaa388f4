"""Incremental table loads. Each is idempotent and safe to rerun after an interruption."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.times import utc_date, week_start
from courtside.keys import POLLED_GAME_KEY, SEASON_KEY
from courtside.operators import game_states, releases, standings
from courtside.operators.relational import (
    broadcast_if_small,
    diff_snapshots,
    max_row_per_key,
)
from courtside.sinks.keyed_table import KeyedTable
from courtside.sinks.tables import Table
from courtside.workspace import materialize, materialize_with_count


def load_seasons(table: Table, source: DataFrame) -> DataFrame:
    """Overwrite each season with a pending release in ``source`` and return the stored schedule.

    ``table`` is partitioned by sport and season. A season's initial file has a null ``release_id``.
    A season left incomplete by an interrupted write is reloaded.
    """
    loaded_versions = releases.release_versions(table.read(source.schema))
    pending = materialize(
        releases.releases_to_load(releases.release_versions(source), loaded_versions)
    )
    table.replace_partitions(releases.filter_to_releases(source, pending))
    return table.read(source.schema)


def _apply_releases(
    table: KeyedTable, published: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Recompute the seasons with a pending release, then apply and return the changes.

    Release versions are committed atomically with the changes, so a replayed release or a
    late-arriving older one is a no-op.
    """
    source_versions = releases.release_versions(published)
    load_history = table.consumed(
        source_versions.withColumn("load_no", F.lit(0)).schema
    )
    loaded_versions = max_row_per_key(
        load_history, SEASON_KEY, ["load_no", *releases.VERSION_COLUMNS]
    )
    pending, pending_count = materialize_with_count(
        releases.releases_to_load(source_versions, loaded_versions)
        .join(loaded_versions.select(*SEASON_KEY, "load_no"), list(SEASON_KEY), "left")
        .withColumn("load_no", F.zeroifnull("load_no") + 1)
    )
    old = releases.filter_to_seasons(table.read(), pending)
    new = transform(releases.filter_to_releases(published, pending))
    changes = diff_snapshots(old, new, table.keys)
    if not pending_count:
        return changes.limit(0)
    changes = materialize(changes)
    table.apply(f"releases-{uuid4().hex}", changes, consumed=pending)
    return changes


def merge_games(
    table: KeyedTable, schedules: DataFrame, published: DataFrame
) -> DataFrame:
    """Load the games of newly landed seasons, then merge in each season's latest release.

    Returns the changes made by the releases.
    """
    _apply_releases(table, releases.as_initial_release(schedules), releases.game_table)
    return _apply_releases(table, published, releases.game_table)


def update_records(
    table: KeyedTable, schedules: DataFrame, published: DataFrame
) -> DataFrame:
    """Recompute the stored team records for newly landed and republished seasons only.

    Returns every record of the released seasons with its delta from the initial load.
    """
    _apply_releases(
        table, releases.as_initial_release(schedules), standings.team_records
    )
    _apply_releases(table, published, standings.team_records)
    released_seasons = materialize(published.select(*SEASON_KEY).distinct())
    initial_records = standings.team_records(
        releases.filter_to_seasons(schedules, released_seasons)
    )
    return releases.record_deltas(
        initial_records, releases.filter_to_seasons(table.read(), released_seasons)
    )


def _upsert_batch(
    table: KeyedTable, docs: DataFrame, snapshot_ids: DataFrame, id_count: int
) -> None:
    new_docs = docs.join(
        broadcast_if_small(snapshot_ids, id_count), "snapshot_id", "left_semi"
    )
    incoming = materialize(game_states.get_latest_states(new_docs))
    stored = table.read().join(incoming, list(POLLED_GAME_KEY), "left_semi")
    states = game_states.merge_states(stored.unionByName(incoming))
    table.upsert(f"load-{uuid4().hex}", states, consumed=snapshot_ids)


def upsert_game_states(table: KeyedTable, docs: DataFrame) -> int:
    """Upsert game states from unprocessed documents and return the number of documents processed.

    Documents are batched by landing week so that a long backfill checkpoints its progress. Their
    ids are committed atomically with the states, so each document is processed exactly once even if
    calls repeat, overlap or arrive out of order.
    """
    processed_ids = table.consumed(docs.select("snapshot_id").schema)
    pending = materialize(
        docs.select("snapshot_id", "landed_at").join(
            processed_ids, "snapshot_id", "anti"
        )
    )
    landed_micros = F.unix_micros("landed_at")
    by_week = pending.groupBy(week_start(utc_date("landed_at")))
    batches = sorted(
        by_week.agg(F.min(landed_micros), F.max(landed_micros), F.count("*")).collect()
    )
    for _, *bounds, count in batches:
        in_week = F.col("landed_at").between(
            *(F.timestamp_micros(F.lit(bound)) for bound in bounds)
        )
        _upsert_batch(
            table,
            docs.filter(in_week),
            pending.filter(in_week).select("snapshot_id"),
            count,
        )
    return sum(count for *_, count in batches)
