"""Parquet readers that validate every file's schema and return exactly the declared columns.

Spark infers a directory's schema from one file and fills columns missing from other files with
nulls. Without validation, a season missing its winner flags would be read as a season of losses.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from courtside.filesystem import FileSystem
from courtside.sources import task_files
from courtside.sources.schemas import Columns, ddl

_VALIDATION_RESULT_SCHEMA = pa.schema(
    {"problem": pa.string(), "wide": pa.list_(pa.string())}
)
# Delimits the schema error within a streaming query exception, which reaches Python only as text.
_SCHEMA_ERROR_MARKER = "[unfit file]"


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""

    @classmethod
    def behind(cls, error: Exception) -> "SchemaError | None":
        """Extract the schema error from a streaming query failure, or return None if absent."""
        parts = str(error).split(_SCHEMA_ERROR_MARKER)
        return cls(parts[1].strip()) if len(parts) > 2 else None


def _tasks_can_open(spark: SparkSession, path: str) -> bool:
    try:
        task_files.resolve_uri(FileSystem(spark).uri(path))
    except (pa.ArrowException, OSError):
        return False
    return True


def _validate_files(spark: SparkSession, path: str, columns: Columns) -> Iterable[dict]:
    """Validate Parquet footers on the executors and return one result per schema variant."""
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    uris = files.select("_metadata.file_path").coalesce(
        spark.sparkContext.defaultParallelism
    )
    if not _tasks_can_open(spark, path):
        return (
            task_files.validate_file_schema(
                uri, dict(spark.read.parquet(file_path).dtypes), columns
            )
            for uri, file_path in files.select(
                "_metadata.file_path", "path"
            ).toLocalIterator()
        )

    def validate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = task_files.validate_footers(batch[0].to_pylist(), columns)
            yield pa.RecordBatch.from_pylist(list(results), _VALIDATION_RESULT_SCHEMA)

    results_df = uris.mapInArrow(
        validate_batches, from_arrow_schema(_VALIDATION_RESULT_SCHEMA)
    )
    return results_df.groupBy("wide").agg(F.min("problem").alias("problem")).collect()


def _resolve_scan_schema(spark: SparkSession, path: str, columns: Columns) -> str:
    """Return the scan schema for ``path``, or raise ``SchemaError`` naming an incompatible file."""
    fs = FileSystem(spark)
    if not fs.exists(path):
        raise FileNotFoundError(f"Nothing has landed at {path}")
    single_file = fs.sole_file(path)
    bigint_columns = set()
    for result in () if single_file else _validate_files(spark, path, columns):
        if result["problem"]:
            raise SchemaError(result["problem"])
        bigint_columns.update(result["wide"])
    actual_types = dict(spark.read.parquet(path).dtypes)
    if mismatches := task_files.describe_schema_mismatches(actual_types, columns):
        raise SchemaError(f"{single_file or path}: {mismatches}")
    # A scan can widen integer types but not narrow them, so a checked cast narrows them later.
    bigint_columns.update(
        name for name, dtype in actual_types.items() if dtype == "bigint"
    )
    return ddl(
        {
            name: "bigint" if name in bigint_columns else dtype
            for name, dtype in columns.items()
        }
    )


def _cast_to_declared(rows: DataFrame, columns: Columns) -> DataFrame:
    return rows.selectExpr(
        *(f"CAST({name} AS {dtype}) AS {name}" for name, dtype in columns.items())
    )


def read_declared(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a Parquet file or directory, enforcing the schema in ``columns``."""
    reader = spark.read.schema(_resolve_scan_schema(spark, path, columns))
    return _cast_to_declared(reader.parquet(path), columns)


def _with_schema_check(stream: DataFrame, columns: Columns) -> DataFrame:
    """Add a zero-row branch that fails a micro-batch on a schema mismatch before it commits."""

    def assert_valid_schemas(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for result in task_files.validate_footers(batch[0].to_pylist(), columns):
                if result["problem"]:
                    raise ValueError(
                        f"{_SCHEMA_ERROR_MARKER} {result['problem']} {_SCHEMA_ERROR_MARKER}"
                    )
        return iter(())

    uris = stream.where("_metadata.row_index = 0").select("_metadata.file_path")
    return stream.union(uris.mapInArrow(assert_valid_schemas, stream.schema))


def stream_declared(
    spark: SparkSession, reader: DataStreamReader, path: str, columns: Columns
) -> DataFrame:
    """Stream a Parquet file or directory, enforcing the schema in ``columns``."""
    try:
        schema = _resolve_scan_schema(spark, path, columns)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        schema = ddl(columns)  # No file has landed yet.
    if FileSystem(spark).is_file(path):
        # The streaming file source requires a directory or glob, so match the file with a glob.
        return _cast_to_declared(
            reader.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]"), columns
        )
    return _cast_to_declared(
        _with_schema_check(reader.schema(schema).parquet(path), columns), columns
    )
