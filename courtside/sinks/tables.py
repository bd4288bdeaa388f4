"""Parquet tables in a job's output directory."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from courtside.filesystem import FileSystem


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


@dataclass(frozen=True)
class Table:
    """A Parquet table at ``<folder>/<name>``. Writes do not affect the rest of ``folder``."""

    spark: SparkSession
    folder: str
    name: str
    partition_by: Sequence[str] = ()

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.name}"

    def read(self, schema: StructType) -> DataFrame:
        """Read the table with ``schema``, or return an empty DataFrame if it does not exist."""
        if not FileSystem(self.spark).exists(self.path):
            return empty_dataframe(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(self.path)
        # Partition values are never null here, but Spark reads a '' partition back as null.
        string_columns = [
            name for name in self.partition_by if schema[name].dataType == StringType()
        ]
        return (df.fillna("", string_columns) if string_columns else df).select(
            *schema.names
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the rows read back from storage.

        An existing table is not modified until the new data is fully computed and staged.
        """
        fs = FileSystem(self.spark)
        if fs.exists(self.path):
            with fs.temporary_folder(self.folder) as temp_dir:
                staged_df = Table(
                    self.spark, temp_dir, self.name, self.partition_by
                ).replace(df)
                self._write(staged_df, "static")
        else:
            self._write(df, "static")
        return self.read(df.schema)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, committing once all are written."""
        self._write(df, "dynamic")

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = df.write.mode("overwrite").option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self.path, partitionBy=list(self.partition_by) or None)
