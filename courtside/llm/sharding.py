"""Stable shard assignment using jump consistent hashing (Lamping and Veach, 2014).

A row's shard depends only on its key and the shard count, so no lookup table is needed. Growing
from ``n`` to ``m`` shards moves only a fraction ``1 - n / m`` of the rows, all into the new shards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.ordering import with_row_index
from courtside.workspace import materialize

# The multiplier of the published algorithm's 64-bit linear congruential generator.
_LCG_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 2**32 - 1
# A key takes about ln(num_shards) jumps. The probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128


def _next_lcg_state(state: Column) -> Column:
    """Compute ``state * _LCG_MULTIPLIER + 1`` modulo 2**64.

    Uses 32-bit halves because ANSI arithmetic does not wrap on overflow.
    """
    factor_high = (_LCG_MULTIPLIER >> 32) + 1
    factor_low = (_LCG_MULTIPLIER & _LOW_32_MASK) - 2**32
    state_high = F.shiftright(state, 32)
    state_low = state.bitwiseAND(_LOW_32_MASK)
    low = state_low * factor_low + 1
    high = state_high * factor_low + state_low * factor_high + F.shiftright(low, 32)
    return F.shiftleft(high, 32).bitwiseOR(low.bitwiseAND(_LOW_32_MASK))


def jump_hash(key: Column, num_shards: int) -> Column:
    """Map a 64-bit integer key to a shard from 0 to ``num_shards - 1``."""
    if not 0 < num_shards < 2**31:
        raise ValueError(
            f"The number of shards must be a positive int, not {num_shards}"
        )

    def make_accumulator(state: Column, shard: Column) -> Column:
        return F.struct(state.alias("state"), shard.cast("bigint").alias("shard"))

    def get_next_shard(acc: Column) -> Column:
        jump_factor = float(2**31) / (F.shiftrightunsigned(acc["state"], 33) + 1)
        return F.floor((acc["shard"] + 1) * jump_factor)

    def jump(acc: Column, _: Column) -> Column:
        next_acc = make_accumulator(_next_lcg_state(acc["state"]), get_next_shard(acc))
        return F.when(get_next_shard(acc) < num_shards, next_acc).otherwise(acc)

    jumps = F.sequence(F.lit(1), F.lit(min(num_shards, _MAX_JUMPS)))
    return F.aggregate(jumps, make_accumulator(_next_lcg_state(key), F.lit(0)), jump)[
        "shard"
    ].cast("int")


def shard_for_key(key: str, num_shards: int) -> Column:
    """Return the shard for a key of any type, hashed as a string to be stable under type widening."""
    return jump_hash(F.xxhash64(F.col(key).cast("string")), num_shards)


def assign_shards(df: DataFrame, num_shards: int, key: str = "doc_id") -> DataFrame:
    """Add a ``shard`` column without a shuffle. Equal keys share a shard, as do all null keys."""
    return df.withColumn("shard", shard_for_key(key, num_shards))


def find_rows_to_move(
    df: DataFrame, num_shards: int, new_num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move when resharding, with their ``shard`` and ``new_shard``."""
    sharded_df = assign_shards(df, num_shards, key).withColumn(
        "new_shard", shard_for_key(key, new_num_shards)
    )
    return sharded_df.filter(F.col("shard") != F.col("new_shard"))


def build_shard_manifest(
    df: DataFrame, num_shards: int, key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard, ordered by key.

    Null keys sort first. Ties are broken by a content hash, which also spreads a hot key across
    tasks. Whole rows are sorted, so pass only the data that the manifest should list.
    """
    sharded_df = df.select(
        F.struct("*").alias("row"),
        F.col(key).alias("key"),
        F.xxhash64(F.to_json(F.struct("*"), {"timeZone": "UTC"})).alias("content"),
        shard_for_key(key, num_shards).alias("shard"),
    )
    indexed_df = with_row_index(
        materialize(sharded_df), "slot", ["shard"], ["key", "content"]
    )
    passthrough_cols = (
        name for name in df.columns if name.lower() not in ("shard", "slot")
    )
    return indexed_df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), "shard", "slot"
    )


def write_shards(
    df: DataFrame, path: str, num_shards: int, key: str = "doc_id"
) -> None:
    """Write Parquet partitioned by ``shard`` to a new ``path``, splitting large shards across tasks."""
    sharded_df = assign_shards(df, num_shards, key).hint("rebalance", "shard")
    sharded_df.write.partitionBy("shard").parquet(path)
