"""Read stored JSON results as typed DataFrames. Reading never triggers a refresh."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.filesystem import FileSystem
from courtside.functions.json_text import parse_strict_json_object
from courtside.keys import SPORTS
from courtside.operators.timeline import Timeline
from courtside.sources.schemas import GAME_FIELDS, RECORD_FIELDS, Columns, ddl

DATA_TYPES = ("records", "scoreboard")

PUBLISHED_FIELDS = {"records": RECORD_FIELDS, "scoreboard": GAME_FIELDS}
_LINE_FIELDS = {
    "records": {"season": "int", **RECORD_FIELDS},
    "scoreboard": {"group_id": "bigint", "games": f"array<struct<{ddl(GAME_FIELDS)}>>"},
}
_MAY_BE_NULL = ("team_id", "conference_id", *GAME_FIELDS)


class ResultNotFoundError(FileNotFoundError):
    """The result was never written. An empty result is not an error."""


class CorruptResultError(Exception):
    """The stored text is not valid JSON or does not match the expected schema."""


def published_name(sport: str, data_type: str) -> str:
    return f"{sport}_{data_type}.json"


def _check_request(sport: str, data_type: str) -> None:
    if sport not in SPORTS:
        raise ValueError(f"Unknown sport {sport!r}; expected one of {SPORTS}")
    if data_type not in DATA_TYPES:
        raise ValueError(
            f"Unknown data type {data_type!r}; expected one of {DATA_TYPES}"
        )


def _read_text(spark: SparkSession, path: str, whole_files: bool) -> DataFrame:
    filesystem = FileSystem(spark)
    if not filesystem.exists(path):
        raise ResultNotFoundError(f"Nothing is stored at {path}; run the refresh first")
    # Spark silently skips zero-byte files. We never write one, even for an empty result.
    if empty_files := [
        name for name, size in filesystem.file_sizes(path).items() if not size
    ]:
        raise CorruptResultError(
            f"{path} has lost the content of {', '.join(empty_files)}"
        )
    return spark.read.text(path, wholetext=whole_files)


def _is_corrupt(value: Column, fields: Columns) -> Column:
    """Check whether a decoded object is null or has a null in a required field."""
    is_corrupt = value.isNull()
    for name in fields:
        if name not in _MAY_BE_NULL:
            is_corrupt |= value[name].isNull()
    return is_corrupt


def _has_missing_key(keys: Column, fields: Columns) -> Column:
    """Check for missing keys. Nulls are written explicitly, so a valid object has every key."""
    return F.size(F.array_except(F.lit(list(fields)), keys)) > 0


def _has_invalid_elements(text: Column, array_field: str, fields: Columns) -> Column:
    objects = F.from_json(text, f"{array_field} array<map<string, string>>")[
        array_field
    ]
    return F.exists(
        objects, lambda obj: obj.isNull() | _has_missing_key(F.map_keys(obj), fields)
    )


@contextmanager
def _translate_checksum_errors(path: str) -> Iterator[None]:
    try:
        yield
    except (Py4JJavaError, PySparkException) as error:
        if "ChecksumException" not in str(error):
            raise
        raise CorruptResultError(f"{path} was altered after it was written") from error


def _decode(text_df: DataFrame, text: Column, schema: str) -> DataFrame:
    return text_df.withColumn(
        "decoded", F.explode(F.array(parse_strict_json_object(text, schema)))
    )


def read_result(
    spark: SparkSession, folder: str, sport: str, data_type: str
) -> DataFrame:
    """Read one sport's partition of a result written by ``write_json_lines``.

    A ``records`` row is one team record. A ``scoreboard`` row is one feed with its ``games``.
    The data is validated eagerly, so corruption raises here rather than in a later action.
    """
    _check_request(sport, data_type)
    path = f"{folder}/{data_type}/sport={sport}"
    fields = _LINE_FIELDS[data_type]
    line = F.col("value")
    decoded = _decode(
        _read_text(spark, path, whole_files=False).filter(line != ""), line, ddl(fields)
    )
    if "games" in fields:
        has_schema_mismatch = _has_invalid_elements(line, "games", GAME_FIELDS)
    else:
        has_schema_mismatch = _has_missing_key(F.json_object_keys(line), fields)
    with _translate_checksum_errors(path):
        if decoded.filter(
            _is_corrupt(F.col("decoded"), fields) | has_schema_mismatch
        ).count():
            raise CorruptResultError(
                f"{path} does not hold valid JSON of the expected shape"
            )
    return decoded.select(
        F.lit(sport).alias("sport"), *(f"decoded.{name}" for name in fields)
    )


def _decode_array_chunks(text_df: DataFrame, fields: Columns) -> DataFrame:
    """Decode JSON array chunks: a leading ``[`` or comma, complete elements, an optional ``]``."""
    text = F.btrim("value", F.lit(" \t\r\n"))
    wrapped_json = F.concat(
        F.lit('{"rows":['), F.regexp_replace(text, r"\A[\[,]|\]\z", ""), F.lit("]}")
    )
    indexed_chunks = text_df.filter(text != "").select(
        "value",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("line"),
    )
    rows = F.col("decoded.rows")
    is_corrupt = rows.isNull() | F.exists(rows, lambda row: _is_corrupt(row, fields))
    decoded = _decode(
        indexed_chunks, wrapped_json, f"rows array<struct<{ddl(fields)}>>"
    ).select(
        F.lit(0).alias("file"),
        F.struct("file_block_start", "line").alias("place"),
        F.left(text, F.lit(1)).alias("lead"),
        text.endswith("]").alias("closes"),
        rows,
        (is_corrupt | _has_invalid_elements(wrapped_json, "rows", fields)).alias(
            "damaged"
        ),
    )
    counted = (
        Timeline.of(decoded, ["file"], ["place"])
        .running_sum("before", F.size("rows"))
        .rows
    )
    return counted.withColumn("before", F.col("before") - F.size("rows"))


def _is_single_json_array(chunks: DataFrame) -> bool:
    needs_comma = (F.col("before") > 0) & (F.size("rows") > 0)
    all_valid = F.bool_and(~F.col("damaged") & (needs_comma == (F.col("lead") == ",")))
    opens_once = F.max(F.when(F.col("lead") == "[", F.col("place"))) == F.min("place")
    closes_once = F.min(F.when(F.col("closes"), F.col("place"))) == F.max("place")
    return bool(chunks.agg(all_valid & opens_once & closes_once).first()[0])


def read_published(
    spark: SparkSession, folder: str, sport: str, data_type: str
) -> DataFrame:
    """The elements of a published file such as ``wbb_records.json``, numbered in ``row_pos``.

    A file as it was published is read line by line, in parallel. Only one that was reformatted, so
    that its elements span lines, has to be parsed whole.
    """
    _check_request(sport, data_type)
    path = f"{folder}/{published_name(sport, data_type)}"
    fields = PUBLISHED_FIELDS[data_type]
    for whole_files in (False, True):
        with _translate_checksum_errors(path):
            chunks = _decode_array_chunks(_read_text(spark, path, whole_files), fields)
        if _is_single_json_array(chunks):
            rows = chunks.select("before", F.posexplode("rows").alias("offset", "row"))
            row_pos = (F.col("before") + F.col("offset")).cast("int").alias("row_pos")
            return rows.select(F.lit(sport).alias("sport"), row_pos, "row.*")
    raise CorruptResultError(f"{path} does not hold valid JSON of the expected shape")


def fetch_payload(spark: SparkSession, table_path: str, **key: str | int | None) -> str:
    """Return the exported JSON array for ``key``, such as ``sport="wbb", group_id=10``."""
    if not FileSystem(spark).exists(table_path):
        raise ResultNotFoundError(
            f"Nothing is stored at {table_path}; run the export first"
        )
    payloads = spark.read.parquet(table_path)
    for name, value in key.items():
        payloads = payloads.filter(F.col(name).eqNullSafe(value))
    matches = payloads.select("payload").take(2)
    if not matches:
        raise ResultNotFoundError(f"{table_path} has no payload for {key}")
    if len(matches) > 1:
        raise ValueError(f"{key} names more than one payload in {table_path}")
    return matches[0].payload
