"""Idempotent, crash-safe upserts and deletes on plain Parquet.

Each commit writes a new directory and then an empty marker file; readers ignore directories without
a marker. Most commits are deltas containing only changed rows, and every tenth is a full snapshot,
so a reader merges at most nine deltas. Each snapshot starts a new generation of markers, and only
the latest generation is listed. A writer deletes the directories it created once they are two
generations old. Concurrent writers are not supported.
"""

from bisect import bisect_left
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside.filesystem import FileSystem
from courtside.operators.relational import join_null_safe, union_all
from courtside.sinks.tables import empty_dataframe


class _Commit(NamedTuple):
    number: str
    kind: str
    attempt: str
    label: str

    @property
    def folder(self) -> str:
        return "-".join(self[:-1])


def _live_commits(spark: SparkSession, path: str) -> list[_Commit]:
    """Return the latest snapshot and subsequent commits, using binary search over generations."""
    fs = FileSystem(spark)

    def is_missing(generation: int) -> bool:
        return not fs.exists(f"{path}/_commits/{generation}")

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    # An interrupted write can leave a new generation's directory without its first marker.
    for generation in reversed(
        range(bisect_left(range(upper_bound), True, key=is_missing))
    ):
        if markers := fs.names(f"{path}/_commits/{generation}"):
            return [_Commit(*marker.split("-", 3)) for marker in markers]
    return []


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with one row per key. ``keys`` are compared with null-safe equality."""

    spark: SparkSession
    path: str
    schema: StructType
    keys: Sequence[str]
    commits_per_snapshot: int = 10
    _own_folders: deque[tuple[int, Callable[[], None]]] = field(
        default_factory=deque, init=False
    )

    @classmethod
    def open(cls, spark: SparkSession, path: str, keys: Sequence[str]) -> "KeyedTable":
        """Open an existing table, inferring its schema from the latest commit."""
        commits = _live_commits(spark, path)
        if not commits:
            raise FileNotFoundError(f"No table has been committed at {path}")
        latest_df = spark.read.parquet(f"{path}/{commits[-1].folder}/rows")
        return cls(spark, path, latest_df.drop("change_type").schema, keys)

    def read(self) -> DataFrame:
        """Read the latest committed state. The result stays valid through the next generation."""
        return self._rows(self._commits())

    def has_committed(self, label: str) -> bool:
        """Return whether the latest snapshot or any subsequent commit has ``label``."""
        return any(commit.label == label for commit in self._commits())

    def consumed(self, schema: StructType) -> DataFrame:
        """Return all inputs recorded as ``consumed`` by completed commits."""
        paths = self._ledgers(self._commits())
        if not paths:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def upsert(
        self, label: str, df: DataFrame, consumed: DataFrame | None = None
    ) -> bool:
        """Insert the rows of ``df``, replacing existing rows with matching keys; see ``apply``."""
        return self.apply(
            label, df.withColumn("change_type", F.lit("update")), consumed
        )

    def apply(
        self, label: str, changes: DataFrame, consumed: DataFrame | None = None
    ) -> bool:
        """Commit rows with a ``change_type`` column, unless ``has_committed(label)``.

        ``consumed`` lists the inputs that produced the changes and is committed atomically with
        them. Returns whether anything was written.
        """
        fs = FileSystem(self.spark)
        commits = self._commits()
        if any(commit.label == label for commit in commits):
            return False
        commit_df = changes.select(*self.schema.names, "change_type")
        kind = "changes"
        generation = int(commits[0].number.partition(".")[0]) if commits else -1
        commit_index = len(commits)
        if not 0 < commit_index < self.commits_per_snapshot:
            commit_df = self._rows(commits, commit_df)
            kind = "snapshot"
            generation, commit_index = generation + 1, 0
            if consumed_paths := self._ledgers(commits):
                prior_inputs = self.spark.read.parquet(*consumed_paths)
                consumed = (
                    prior_inputs
                    if consumed is None
                    else prior_inputs.unionByName(consumed)
                )
        commit_dir, cleanup = fs.new_folder(
            f"{self.path}/{generation:09d}.{commit_index:04d}-{kind}"
        )
        self._own_folders.append((generation, cleanup))
        commit_df.write.parquet(f"{commit_dir}/rows")
        if consumed is not None:
            consumed.write.parquet(f"{commit_dir}/consumed")
        marker = f"{commit_dir.rpartition('/')[2]}-{label}"
        fs.create_marker(f"{self.path}/_commits/{generation}/{marker}")
        while self._own_folders[0][0] < generation - 1:
            _, cleanup = self._own_folders.popleft()
            cleanup()
        return True

    def _commits(self) -> list[_Commit]:
        return _live_commits(self.spark, self.path)

    def _ledgers(self, commits: list[_Commit]) -> list[str]:
        candidates = (f"{self.path}/{commit.folder}/consumed" for commit in commits)
        return list(filter(FileSystem(self.spark).exists, candidates))

    def _content(self, commit: _Commit) -> DataFrame:
        schema = StructType(list(self.schema))
        if commit.kind == "changes":
            schema.add("change_type", "string")
        return self.spark.read.schema(schema).parquet(
            f"{self.path}/{commit.folder}/rows"
        )

    def _rows(
        self, commits: list[_Commit], pending: DataFrame | None = None
    ) -> DataFrame:
        """Merge the committed deltas, followed by ``pending``, into the snapshot."""
        snapshot, *deltas = [*map(self._content, commits)] or [
            empty_dataframe(self.spark, self.schema)
        ]
        if pending is not None:
            deltas.append(pending)
        if not deltas:
            return snapshot
        changes = self._last_change_per_key(deltas)
        unchanged = join_null_safe(
            snapshot, changes.select(*self.keys), self.keys, "left_anti"
        )
        upserts = changes.filter(F.col("change_type") != "delete").drop("change_type")
        return unchanged.unionByName(upserts)

    def _last_change_per_key(self, deltas: list[DataFrame]) -> DataFrame:
        if len(deltas) == 1:
            return deltas[0]
        indexed = (
            delta.withColumn("_layer", F.lit(i)) for i, delta in enumerate(deltas)
        )
        value_columns = [name for name in deltas[0].columns if name not in self.keys]
        latest = F.max_by(F.struct(*value_columns), "_layer").alias("last")
        return (
            union_all(indexed)
            .groupBy(*self.keys)
            .agg(latest)
            .select(*self.keys, "last.*")
        )
