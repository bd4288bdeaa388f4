"""Document keys and helpers for joining small per-document results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators.relational import broadcast_if_small
from courtside.workspace import materialize, materialize_with_count


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a join key that tolerates null and reused ids; only duplicate rows share a key."""
    return F.struct(
        "doc_id", F.xxhash64(text_or_empty()).alias("text_hash"), *extra_cols
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, fixed_width: bool = True
) -> tuple[DataFrame, str]:
    """Left join ``lookup`` on its ``key`` column, adding the matching row as a struct, or null.

    Returns the joined DataFrame and the new column's name, chosen to avoid collisions. A
    ``fixed_width`` lookup is broadcast if it has few rows. For variable-width lookups, Spark
    decides based on the materialized size.
    """
    match_col = unique_column_name(df, "found")
    packed_lookup = lookup.select(F.struct("*").alias(match_col))
    right = (
        broadcast_if_small(*materialize_with_count(packed_lookup))
        if fixed_width
        else materialize(packed_lookup)
    )
    return df.join(right, key == F.col(match_col)["key"], "left"), match_col
