"""Detect benchmark text in training documents and remove the contaminated spans or documents.

The hashes of all benchmark windows are broadcast as a set. Each document is scanned once without a
shuffle, and only windows with a matching hash are then verified word by word.
"""

import string
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.documents import document_key, join_lookup, text_or_empty
from courtside.operators.relational import union_all
from courtside.operators.skew import hot_key_condition, join_salted
from courtside.workspace import materialize, materialize_with_metrics

WINDOW_WORDS = 13

# All non-alphanumeric ASCII characters are word separators.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def _tokenize_text() -> Column:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.array_remove(F.split(lowercased, f"[{_SEPARATORS}]+"), "")


def build_benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct word ``window`` in the benchmark and the ``item_ids`` containing it."""
    items = benchmark.select(
        F.col("item_id").cast("string"), _tokenize_text().alias("words")
    )
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    windows = F.transform(
        F.sequence(F.lit(1), last_start),
        lambda start: F.slice("words", start, window_words),
    )
    return (
        items.select("item_id", F.explode(windows).alias("window"))
        .filter(F.size("window") > 0)
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def find_candidate_windows(
    docs: DataFrame, hashes: DataFrame, lengths: list[int]
) -> DataFrame:
    """Return the windows of the given ``lengths`` whose hash is in ``hashes``, which is broadcast.

    The row for each document's first word is always kept, so that clean documents are reported too.
    """
    window = F.slice("words", F.col("position") + 1, F.col("length"))
    is_candidate = F.col("hash").isNotNull()
    return (
        docs.select(document_key().alias("key"), _tokenize_text().alias("words"))
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .select("*", F.explode(F.lit(lengths)).alias("length"))
        .join(F.broadcast(hashes), F.xxhash64(window) == F.col("hash"), "left")
        .withColumn("position", F.coalesce("position", F.lit(0)))
        .filter(is_candidate | (F.col("position") == 0))
        .select(
            "key",
            F.size("words").cast("bigint").alias("n_words"),
            "position",
            F.when(is_candidate, window).alias("window"),
        )
    )


def _verify_candidates(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the candidates that exactly match a benchmark window, salting hot join keys."""
    hits = candidates.filter(F.isnotnull("window"))
    is_hot = hot_key_condition(hits, hits.count(), ["window"])
    return join_salted(hits, windows, ["window"], is_hot, ["key", "position"])


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    min_hit_percent: int = 5,
    max_broadcast_hashes: int = 5_000_000,
) -> DataFrame:
    """Measure each document's overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of an item, or the entire item if it is shorter. A
    document word is a hit if it falls within a matching window.

    Returns ``key``, ``doc_id``, ``n_words``, ``n_hit``, sorted ``hit_words`` (zero-based positions)
    and ``item_ids`` (as strings), and ``contaminated``, which requires at least one hit and a hit
    rate of at least ``min_hit_percent``. Null and empty texts in either table have no words. Items
    with a null id produce hits but are not listed. Rows with the same id and text are reported
    once. A benchmark with more than ``max_broadcast_hashes`` windows takes multiple scans, which
    does not affect the result.
    """
    windows, metrics = materialize_with_metrics(
        build_benchmark_windows(benchmark, window_words),
        count=F.count("*"),
        lengths=F.collect_set(F.size("window")),
    )
    lengths = sorted(metrics["lengths"]) or [window_words]
    hashes = windows.select(F.xxhash64("window").alias("hash"))
    num_scans = max(ceil(metrics["count"] / max_broadcast_hashes), 1)
    hash_shards = (
        hashes.filter(F.pmod("hash", F.lit(num_scans)) == scan)
        for scan in range(num_scans)
    )
    candidates = union_all(
        materialize(find_candidate_windows(docs, shard, lengths))
        for shard in hash_shards
    )

    hit_positions = F.sequence("position", F.col("position") + F.size("window") - 1)
    verified_hits = _verify_candidates(candidates, windows).select(
        "key", "n_words", "item_ids", hit_positions.alias("hit_words")
    )
    all_docs = candidates.filter(F.col("position") == 0).select("key", "n_words")
    merged_arrays = (
        F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)
        for name in ("hit_words", "item_ids")
    )
    n_hit = F.size("hit_words").cast("bigint")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_hit_percent * F.col("n_words"))
    return (
        verified_hits.unionByName(all_docs, allowMissingColumns=True)
        .groupBy("key", "n_words")
        .agg(*merged_arrays)
        .withColumns(
            {
                "doc_id": F.col("key.doc_id"),
                "n_hit": n_hit,
                "contaminated": is_contaminated,
            }
        )
    )


def remove_contaminated_documents(
    docs: DataFrame, contamination: DataFrame
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` flagged as contaminated."""
    contaminated_keys = contamination.filter("contaminated").select("key")
    joined, match_col = join_lookup(docs, document_key(), contaminated_keys)
    return joined.filter(F.col(match_col).isNull()).drop(match_col)


def remove_contaminated_spans(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Remove each hit word and its trailing separators from ``text``, keeping all rows."""
    hits = contamination.filter(F.col("n_hit") > 0).select("key", "hit_words")
    joined, match_col = join_lookup(docs, document_key(), hits, fixed_width=False)

    def remove_hit_words(tokens: Column) -> Column:
        clean_positions = F.array_except(
            F.sequence(F.lit(0), F.size(tokens) - 1), F.col(match_col)["hit_words"]
        )
        return F.array_join(
            F.transform(clean_positions, lambda position: tokens[position]), ""
        )

    leading_separators = F.regexp_extract("text", f"^[{_SEPARATORS}]*", 0)
    tokens = F.regexp_extract_all(
        "text", F.lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    # A one-element array binds the tokens to a lambda variable, so the text is split only once.
    cleaned_text = F.concat(
        leading_separators, F.transform(F.array(tokens), remove_hit_words)[0]
    )
    text = F.when(F.col(match_col).isNull(), F.col("text")).otherwise(cleaned_text)
    return joined.withColumn("text", text).drop(match_col)
