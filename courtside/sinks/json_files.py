"""Client-facing JSON writers: one sorted array per file, or JSON Lines partitioned by sport."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.filesystem import FileSystem
from courtside.functions.json_text import to_compact_json


@dataclass(frozen=True)
class PublishedFile:
    folder: str
    name: str
    row_count: int

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"


def _parts_by_file(system: FileSystem, staging_dir: str) -> dict[str, list[str]]:
    """Map each ``file_name`` to its part files, sorted by the index of the writing task."""
    parts = {}
    for partition in system.names(staging_dir):
        if partition.startswith("file_name="):
            part_names = sorted(
                system.names(f"{staging_dir}/{partition}"),
                key=lambda n: int(n.split("-")[1]),
            )
            file_name = unquote(partition.removeprefix("file_name="))
            parts[file_name] = [
                f"{staging_dir}/{partition}/{name}" for name in part_names
            ]
    return parts


def to_json_array_elements(
    df: DataFrame, fields: Iterable[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Serialize rows as comma-prefixed JSON, range-partitioned to preserve order across tasks."""
    return (
        df.repartitionByRange("file_name", *order_by)
        .sortWithinPartitions("file_name", *order_by)
        .select(
            "file_name",
            F.concat(F.lit(","), to_compact_json(F.struct(*fields))).alias("line"),
        )
    )


def write_json_arrays(
    df: DataFrame,
    files: DataFrame,
    output_dir: str,
    fields: Iterable[str],
    order_by: Sequence[Column | str],
) -> list[PublishedFile]:
    """Publish ``fields`` as one sorted JSON array per ``file_name``, preserving nulls.

    ``files`` lists every output file; those with no rows are written as ``[]``. Elements are sorted
    and serialized in parallel, one per line, and the part files are concatenated as raw bytes.
    Existing files are replaced only after all new files are complete.
    """
    spark = df.sparkSession
    fs = FileSystem(spark)
    with fs.temporary_folder(output_dir) as temp_dir:
        staging_dir = f"{temp_dir}/parts"
        writer = to_json_array_elements(df, fields, order_by).write.partitionBy(
            "file_name"
        )
        writer.option("maxRecordsPerFile", 0).text(staging_dir, compression="none")
        lines = files.selectExpr("string(NULL) AS line", "file_name")
        if parts := _parts_by_file(fs, staging_dir):
            lines = lines.union(spark.read.schema(lines.schema).text(staging_dir))
        row_counts = sorted(lines.groupBy("file_name").agg(F.count("line")).collect())
        for name, _ in row_counts:
            # Replace the first element's leading comma with the opening bracket.
            segments = [
                (part, int(i == 0)) for i, part in enumerate(parts.get(name, []))
            ]
            fs.concatenate(f"{temp_dir}/whole/{name}", [b"[", *segments, b"]\n"])
        for name, _ in row_counts:
            fs.publish(f"{temp_dir}/whole/{name}", f"{output_dir}/{name}")
    return [PublishedFile(output_dir, name, count) for name, count in row_counts]


def write_json_lines(
    df: DataFrame, sports: DataFrame, output_dir: str, data_type: str
) -> None:
    """Overwrite the ``data_type`` output as JSON Lines, written in parallel.

    Every sport in ``sports`` also gets a blank line, which readers skip. This creates a partition
    directory for an empty result, distinguishing it from one that was never written.
    """
    fields = [name for name in df.columns if name != "sport"]
    lines = df.select("sport", to_compact_json(F.struct(*fields)).alias("line"))
    blank_lines = sports.select("sport", F.lit("").alias("line")).distinct()
    writer = lines.unionByName(blank_lines).write.mode("overwrite").partitionBy("sport")
    writer.option("partitionOverwriteMode", "static").text(f"{output_dir}/{data_type}")
