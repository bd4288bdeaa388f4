"""Batch and streaming readers for landing zone tables."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from courtside.filesystem import FileSystem
from courtside.operators.relational import union_all
from courtside.sources import schemas
from courtside.sources.declared import SchemaError, read_declared, stream_declared
from courtside.sources.document_files import DocumentFiles, stream_document_files
from courtside.sources.schemas import Columns

logger = logging.getLogger(__name__)

# Maximum on-disk bytes per micro-batch. Documents expand about 30x when decompressed.
BATCH_BYTES_SETTING = "spark.courtside.maxBytesPerBatch"
_BATCH_BYTES_PER_CORE = 16 << 20


def combine_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-sport inputs into one DataFrame with a ``sport`` column."""
    return union_all(
        df.withColumn("sport", F.lit(sport)) for sport, df in feeds.items()
    )


@dataclass(frozen=True)
class Landing:
    """A landing zone in which each table is a file or directory named ``<table>.parquet``.

    Documents may also be raw JSON files under ``scoreboard_files``; see ``document_files``. If both
    sources exist, they are unioned. Streams process a backlog in micro-batches of bounded size.
    """

    spark: SparkSession
    folder: str
    max_files_per_batch: int | None = None

    def _path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def _read(self, table: str, columns: Columns) -> DataFrame:
        return read_declared(self.spark, self._path(table), columns)

    def _stream_reader(self) -> DataStreamReader:
        # By default Spark ignores files a week older than the newest, which would skip backfills.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if self.max_files_per_batch:
            return reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        default_max_bytes = (
            _BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        return reader.option(
            "maxBytesPerTrigger",
            self.spark.conf.get(BATCH_BYTES_SETTING, str(default_max_bytes)),
        )

    def _stream(self, table: str, columns: Columns) -> DataFrame:
        return stream_declared(
            self.spark, self._stream_reader(), self._path(table), columns
        )

    def _all_documents(
        self,
        read_table: Callable[[], DataFrame],
        read_files: Callable[[str], DataFrame],
    ) -> DataFrame:
        fs = FileSystem(self.spark)
        root = f"{self.folder}/scoreboard_files"
        if not fs.exists(self._path("scoreboard_docs")) and fs.exists(root):
            return read_files(root)
        return (
            read_table().unionByName(read_files(root))
            if fs.names(root)
            else read_table()
        )

    def _listed_files(self, root: str) -> DocumentFiles:
        files = DocumentFiles(self.spark, root)
        if files.misplaced_count:
            (example,) = files.misplaced().agg(F.min("path")).first()
            raise SchemaError(
                f"{files.misplaced_count} files name no feed and poll, as {example}"
            )
        return files

    def _file_documents(self, root: str) -> DataFrame:
        return self._listed_files(root).documents().select(*schemas.DOCUMENTS)

    def _file_stream(self, root: str) -> DataFrame:
        if empty_count := self._listed_files(root).empty_count:
            logger.warning(
                "A stream does not see the %d zero-byte files in %s", empty_count, root
            )
        return stream_document_files(self._stream_reader(), root)

    def _table_documents(self) -> DataFrame:
        return self._read("scoreboard_docs", schemas.DOCUMENTS)

    def _on_all_cores(self, docs: DataFrame) -> DataFrame:
        parallelism = self.spark.sparkContext.defaultParallelism
        source_df = self.spark.read.schema("snapshot_id bigint").parquet(
            self._path("scoreboard_docs")
        )
        if 2 * source_df.rdd.getNumPartitions() >= parallelism:
            return docs
        return docs.repartition(parallelism, "snapshot_id")

    def schedules(self, columns: Iterable[str] = schemas.SCHEDULES) -> DataFrame:
        """Read the season schedules. Only ``columns`` are required in the source files."""
        return self._read(
            "schedules", {name: schemas.SCHEDULES[name] for name in columns}
        )

    def releases(self) -> DataFrame:
        return self._read("schedule_releases", schemas.RELEASES)

    def documents(self) -> DataFrame:
        return self._all_documents(self._table_documents, self._file_documents)

    def documents_to_parse(self) -> DataFrame:
        """Read the documents, repartitioning if the input splits would leave most cores idle."""
        return self._all_documents(
            lambda: self._on_all_cores(self._table_documents()), self._file_documents
        )

    def teams(self, columns: Columns = schemas.TEAMS) -> DataFrame:
        return self._read("teams", columns)

    def conferences(self) -> DataFrame:
        return self._read("conferences", schemas.CONFERENCES)

    def schedule_stream(self) -> DataFrame:
        return self._stream("schedules", schemas.SCHEDULES)

    def release_stream(self) -> DataFrame:
        return self._stream("schedule_releases", schemas.RELEASES)

    def document_stream(self) -> DataFrame:
        return self._all_documents(
            lambda: self._on_all_cores(
                self._stream("scoreboard_docs", schemas.DOCUMENTS)
            ),
            self._file_stream,
        )
