"""Resample a corpus so that each source contributes its target share of words.

Uses systematic sampling. Starting at a random offset, a source's documents occupy consecutive
intervals whose lengths are their expected copy counts, and each is sampled once per integer in its
interval. Documents are sorted by size, so a source misses its target by less than its longest text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.documents import document_key, join_lookup, text_or_empty
from courtside.llm.ordering import with_row_index, with_preceding_aggregate
from courtside.operators.relational import join_null_safe
from courtside.operators.skew import hot_key_condition, join_salted
from courtside.workspace import materialize, materialize_with_count

# Fixed-point scale for expected copies. Exact sums keep rounding independent of partitioning.
_PARTS = 10**12


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code point order, nulls last."""
    sources = materialize(docs.select("source").distinct())
    ranked = with_row_index(sources, "rank", [], [F.asc_nulls_last("source")])
    weight = F.get(F.lit(list(cycle)), (F.col("rank") % len(cycle)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def _compute_target_size(
    sources: DataFrame, size_factor: float, max_epochs: float
) -> Column:
    """Compute targets by water-filling: raise words per weight until no more sources are capped."""
    max_words = F.col("source_size") * float(max_epochs)
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * words_per_weight >= max_words
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_words).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return F.least(max_words, F.col("weight") * words_per_weight)
        words_per_weight = max(
            words_per_weight,
            (total_words * size_factor - capped_words) / uncapped_weight,
        )
        prev_num_capped = num_capped


def _compute_source_targets(
    units: DataFrame, weights: DataFrame, size_factor: float, max_epochs: float
) -> DataFrame:
    source_sizes = units.groupBy("source").agg(F.sum("words").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        join_null_safe(source_sizes, source_weights, ["source"], "left").withColumn(
            "weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
        )
    )
    target = _compute_target_size(sources, size_factor, max_epochs)
    return sources.select("source", "source_size", target.alias("target"))


def _with_targets(units: DataFrame, unit_count: int, targets: DataFrame) -> DataFrame:
    """Join each source's target, salting large sources. The struct key makes the join null-safe."""
    join_key = F.struct("source")
    keyed_units = units.withColumn("origin", join_key)
    is_hot = hot_key_condition(keyed_units, unit_count, ["origin"])
    lookup = targets.withColumn("origin", join_key).drop("source")
    return join_salted(keyed_units, lookup, ["origin"], is_hot, ["key"]).drop("origin")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    size_factor: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A budget of ``size_factor`` times the corpus word count is allocated by ``weights`` (``source``,
    ``weight``). Each target is capped at ``max_epochs`` times its source's size, and the excess is
    redistributed to the other sources by weight. Words are separated by ASCII whitespace.

    Returns ``key``, ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies``.
    Null is treated as a regular source. Sources with no words or no positive weight are not
    sampled, and a source listed twice uses its higher weight. Size ties are broken by id. Rows with
    the same id, text and source all count towards the size, but form one sampling unit and are
    reported once. The result is deterministic for a seed, regardless of row order or partitioning.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast(
        "bigint"
    )
    units, unit_count = materialize_with_count(
        docs.select(document_key("source").alias("key"), word_count.alias("size"))
        .groupBy("key", "size")
        .agg(F.sum("size").alias("words"))
        .withColumn("source", F.col("key.source"))
    )
    targets = _compute_source_targets(units, weights, size_factor, max_epochs)
    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    scaled_copies = F.round(epochs * _PARTS).cast("decimal(27, 0)")
    weighted_units = _with_targets(units, unit_count, targets).withColumn(
        "expected", scaled_copies
    )
    intervals = with_preceding_aggregate(
        weighted_units, "before", F.sum, F.col("expected"), ["source"], ["words", "key"]
    )
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(_PARTS))
    return intervals.withColumn(
        "start", F.coalesce("before", F.lit(0)) + offset
    ).select(
        "key",
        "key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.expr(f"(start + expected) div {_PARTS} - start div {_PARTS}").alias("copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to its copy count from ``plan_mix``."""
    copy_counts = plan.filter(F.col("copies") > 0).select("key", "copies")
    joined, match_col = join_lookup(
        docs, document_key("source"), copy_counts, fixed_width=False
    )
    copy_indices = F.sequence(F.lit(1), F.col(match_col)["copies"])
    return joined.withColumn(match_col, F.explode(copy_indices)).drop(match_col)
