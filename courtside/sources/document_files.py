"""Scoreboard documents landed as files: ``sport=<s>/group_id=<g>/snapshot_id=<n>/<name>``.

A name such as ``20260211T120000Z_200.json`` states when the poll was made and its reply code, with
``none`` for no reply. Any other name will do for the jobs that need neither; those that do fail and
name the file. ``landed_at`` is the file's modification time.
"""

from functools import partial
from math import ceil, inf

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from courtside.filesystem import FileSystem
from courtside.operators.relational import all_not_null
from courtside.sources import task_files
from courtside.sources.schemas import DOCUMENTS, ddl
from courtside.workspace import materialize_with_metrics

_PARTITION_KEYS = {"sport": "string", "group_id": "bigint", "snapshot_id": "bigint"}
_PARTITION_PATH_PATTERN = "".join(f"/{key}=([^/]*)" for key in _PARTITION_KEYS) + "/"
_FILE_NAME_PATTERN = r"/(\d{8}T\d{6}Z)_(\d{3}|none)\.json$"
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_BYTES_PER_TASK = 64 << 20


def _require_valid_file_name(value: Column) -> Column:
    message = F.concat(F.lit("The name states no fetch time and reply code: "), "path")
    return F.when(F.col("path").rlike(_FILE_NAME_PATTERN), value).otherwise(
        F.raise_error(message)
    )


def _document_columns() -> dict[str, Column]:
    """Derive the document columns from a file's ``path`` and ``content``.

    Invalid UTF-8 bytes are replaced with U+FFFD, and another is prepended so that parsing fails.
    """
    text = F.col("content").cast("string")
    malformed_body = F.concat(F.lit("�"), F.make_valid_utf8(text))
    fetched_at = F.to_timestamp(
        F.regexp_extract("path", _FILE_NAME_PATTERN, 1), "yyyyMMdd'T'HHmmssX"
    )
    return {
        "fetched_at": _require_valid_file_name(fetched_at),
        "http_status": _require_valid_file_name(
            F.regexp_extract("path", _FILE_NAME_PATTERN, 2).try_cast("int")
        ),
        "body": F.coalesce(F.try_validate_utf8(text), malformed_body),
    }


def stream_document_files(reader: DataStreamReader, root: str) -> DataFrame:
    """Stream the files under ``root`` as documents. Spark's file source skips zero-byte files."""
    files = reader.load(root, "binaryFile", f"{_FILE_SCHEMA}, {ddl(_PARTITION_KEYS)}")
    docs = files.withColumns(
        {"landed_at": F.col("modificationTime"), **_document_columns()}
    )
    return docs.select(*DOCUMENTS)


def _partition_columns() -> dict[str, Column]:
    def extract_value(group: int) -> Column:
        escaped = F.when(
            F.col("path").rlike(_PARTITION_PATH_PATTERN),
            F.regexp_extract("path", _PARTITION_PATH_PATTERN, group),
        )
        return F.try_url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))

    return {
        key: extract_value(i).try_cast(dtype)
        for i, (key, dtype) in enumerate(_PARTITION_KEYS.items(), 1)
    }


class DocumentFiles:
    """A listing of every file under ``root``, computed eagerly on the executors.

    A regular scan would list the files in a single process and skip zero-byte files, which
    represent failed fetches and must be accounted for.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        if not FileSystem(spark).exists(root):
            raise FileNotFoundError(f"Nothing has landed at {root}")
        self._system, root_path = task_files.resolve_uri(FileSystem(spark).uri(root))
        parallelism = spark.sparkContext.defaultParallelism

        def expand_directories(entries: DataFrame, depth: float) -> DataFrame:
            list_entries = partial(
                task_files.list_folders, system=self._system, levels=depth
            )
            return entries.mapInArrow(
                list_entries, from_arrow_schema(task_files.FILE_ENTRY_SCHEMA)
            )

        root_df = spark.createDataFrame(
            pa.Table.from_pylist([{"path": root_path}], task_files.FILE_ENTRY_SCHEMA)
        )
        feed_entries = expand_directories(root_df, 2).repartition(parallelism, "path")
        snapshot_entries = expand_directories(feed_entries, 1).repartition(
            parallelism, "path"
        )
        self._files, metrics = materialize_with_metrics(
            expand_directories(snapshot_entries, inf).withColumns(_partition_columns()),
            misplaced=F.count_if(~all_not_null(*_PARTITION_KEYS)),
            empty=F.count_if(F.col("file_bytes") == 0),
            size=F.zeroifnull(F.sum("file_bytes")),
        )
        self.misplaced_count: int = metrics["misplaced"]
        self.empty_count: int = metrics["empty"]
        self._tasks = max(parallelism, ceil(metrics["size"] / _BYTES_PER_TASK))

    def misplaced(self) -> DataFrame:
        """Return ``path`` and ``file_bytes`` for files with missing or invalid partition values."""
        return self._files.where(~all_not_null(*_PARTITION_KEYS)).select(
            "path", "file_bytes"
        )

    def documents(self) -> DataFrame:
        """Read correctly partitioned files as documents, including ``path`` and ``file_bytes``.

        Filtering on the partition keys prunes files before they are read.
        """
        fs = self._system

        @F.arrow_udf("binary")
        def read_content(paths: pa.Array) -> pa.Array:
            return task_files.read_files(paths, fs)

        return (
            self._files.where(all_not_null(*_PARTITION_KEYS))
            .repartition(self._tasks, "path")
            .withColumn("content", read_content("path"))
            .withColumn("landed_at", F.expr("timestamp_micros(modified_ns div 1000)"))
            .withColumns(_document_columns())
            .select(*DOCUMENTS, "path", "file_bytes")
        )
