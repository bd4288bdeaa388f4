"""List and read files on executors to get per-file details that Spark's scans do not expose."""

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import batched
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.errors import PySparkTypeError
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "file_bytes": pa.int64(), "modified_ns": pa.int64()}
)

_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
# Stored types accepted for each declared type. Timestamps without a time zone are treated as UTC.
_COMPATIBLE_TYPES = {
    "int": _INTEGER_TYPES,
    "bigint": _INTEGER_TYPES,
    "timestamp": ("timestamp", "timestamp_ntz"),
}


def resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    scheme, host, path, *_ = urlsplit(uri)
    scheme = _ARROW_SCHEMES.get(scheme, scheme)
    return fs.FileSystem.from_uri(f"{scheme}://{host}{quote(unquote(path))}")


def describe_schema_mismatches(
    actual: Mapping[str, str], expected: Mapping[str, str]
) -> str:
    """Describe missing columns and incompatible types, or return an empty string if none."""
    return "; ".join(
        (
            f"{name} is {actual[name]}, not {expected_type}"
            if name in actual
            else f"{name} is missing"
        )
        for name, expected_type in expected.items()
        if actual.get(name) not in _COMPATIBLE_TYPES.get(expected_type, [expected_type])
    )


def _type_name(data_type: pa.DataType) -> str:
    try:
        return from_arrow_type(data_type).simpleString()
    except PySparkTypeError:
        return str(data_type)


def validate_file_schema(
    uri: str, actual: Mapping[str, str], expected: Mapping[str, str]
) -> dict:
    """Return a file's schema error, if any, as ``problem`` and its bigint columns as ``wide``.

    Partition columns that appear in the path are skipped.
    """
    data_columns = {
        name: dtype for name, dtype in expected.items() if f"/{name}=" not in uri
    }
    mismatches = describe_schema_mismatches(actual, data_columns)
    bigint_cols = [name for name in data_columns if actual.get(name) == "bigint"]
    return {
        "problem": f"{unquote(uri)}: {mismatches}" if mismatches else None,
        "wide": bigint_cols,
    }


def validate_footers(
    uris: Sequence[str], expected: Mapping[str, str]
) -> Iterator[dict]:
    for uri in uris:
        system, path = resolve_uri(uri)
        actual = {
            f.name: _type_name(f.type) for f in pq.read_schema(path, filesystem=system)
        }
        yield validate_file_schema(uri, actual, expected)


def _walk_directory(
    system: fs.FileSystem, entry: dict, levels: float
) -> Iterator[dict]:
    if entry["file_bytes"] is not None or not levels:
        yield entry
        return
    for info in system.get_file_info(fs.FileSelector(entry["path"])):
        if not info.base_name.startswith((".", "_")):
            size = info.size if info.is_file else None
            child = {
                "path": info.path,
                "file_bytes": size,
                "modified_ns": info.mtime_ns,
            }
            yield from _walk_directory(system, child, levels - 1)


def list_folders(
    batches: Iterable[pa.RecordBatch], system: fs.FileSystem, levels: float
) -> Iterator[pa.RecordBatch]:
    """Expand each directory entry into its contents, up to ``levels`` deep.

    Batches follow ``FILE_ENTRY_SCHEMA``, where a null size marks a directory. As in Spark, names
    that start with a dot or an underscore are skipped as in-progress or metadata files.
    """
    entries = (entry for batch in batches for entry in batch.to_pylist())
    expanded = (
        child for entry in entries for child in _walk_directory(system, entry, levels)
    )
    for chunk in batched(expanded, 10_000):
        yield pa.RecordBatch.from_pylist(list(chunk), FILE_ENTRY_SCHEMA)


def read_files(paths: pa.Array, system: fs.FileSystem) -> pa.Array:
    def read_bytes(path: str) -> bytes:
        with system.open_input_stream(path, compression=None) as file:
            return file.read()

    return pa.array(map(read_bytes, paths.to_pylist()), pa.binary())
