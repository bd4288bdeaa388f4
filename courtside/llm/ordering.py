"""Skew-resistant running aggregates that do not require all rows of a key in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.workspace import materialize


def with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``output_col`` with the sum, min or max of ``value`` over each key's preceding rows.

    The result is null if there are no preceding rows. Rows are range-partitioned evenly, so each
    key gets tasks in proportion to its row count. An extra row prepended to each partition carries
    the key's aggregate from earlier partitions. ``df`` is read twice and materialized once, so it
    should be narrow and cheap to compute.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumns(
            {"_slice": F.spark_partition_id(), "_value": value}
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    carry_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*preceding_frame)
    )
    carry_rows = (
        partitioned.groupBy(*keys, "_slice")
        .agg(agg_func("_value").alias("_value"))
        .withColumn("_value", agg_func("_value").over(carry_window))
    )
    local_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy("_is_row", *order_by)
        .rowsBetween(*preceding_frame)
    )
    return (
        partitioned.withColumn("_is_row", F.lit(True))
        .unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(output_col, agg_func("_value").over(local_window))
        .filter("_is_row")
        .drop("_slice", "_value", "_is_row")
    )


def with_row_index(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add a consecutive zero-based row index per key; see ``with_preceding_aggregate``."""
    indexed = with_preceding_aggregate(df, output_col, F.sum, F.lit(1), keys, order_by)
    return indexed.withColumn(output_col, F.coalesce(output_col, F.lit(0)))
