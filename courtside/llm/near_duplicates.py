"""Near-duplicate detection using a self-join on the Jaccard similarity of word n-grams.

Identical texts are deduplicated first. The chosen-path search then generates candidate groups, and
links within them are verified exactly on the full shingle sets. There are no false positives, and
a true link can be missed only if no path of candidate edges connects its two texts.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.batches import limit_batch_size
from courtside.llm.chosen_path import (
    SearchConfig,
    find_candidate_edges,
    compute_minhash_sketches,
)
from courtside.llm.components import connected_components
from courtside.llm.documents import text_or_empty
from courtside.llm.shingles import find_exact_links, hash_shingles
from courtside.operators.relational import broadcast_if_small, fits_broadcast
from courtside.operators.skew import hot_key_condition, join_salted, join_skew_aware
from courtside.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

SHINGLE_WORDS = 5
DEFAULT_SEARCH_CONFIG = SearchConfig()


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def _sketch_batches(
    batches: Iterable[pa.RecordBatch], words: int
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_size(batches):
        sketches = compute_minhash_sketches(*hash_shingles(batch["text"], words))
        yield batch.drop_columns("text").append_column("sketch", sketches)


def _deduplicate_texts(texts: DataFrame, words: int) -> DataFrame:
    """Return one row per distinct text, materialized to keep ``node`` ids stable downstream."""
    sketches = texts.mapInArrow(
        partial(_sketch_batches, words=words), "doc_id long, key binary, sketch binary"
    )
    return materialize(
        sketches.groupBy("key", "sketch")
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )


def _get_component_texts(
    texts: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the full text of each node that belongs to a component.

    Joins on the first copy's digest and id, so heavily duplicated texts do not become hot keys.
    """
    members = components.select(
        F.explode(F.array("node", "root")).alias("node"), F.col("root").alias("group")
    ).distinct()
    first_copy = F.struct("key", F.col("first_id").alias("doc_id")).alias("copy")
    lookup_and_count = materialize_with_count(
        members.join(nodes.select("node", first_copy, "copies"), "node")
    )
    return materialize(
        texts.select(F.struct("key", "doc_id").alias("copy"), "text")
        .join(broadcast_if_small(*lookup_and_count), "copy")
        .select(
            "node", "group", "copies", "text", F.octet_length("text").alias("bytes")
        )
        .dropDuplicates(["node"])
    )


def _find_duplicate_texts(
    docs: DataFrame, words: int, search: SearchConfig
) -> DataFrame:
    """Return the class, link count and representative flag of each exact or near-duplicate text.

    The result is keyed by text digest.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        _text_digest().alias("key"),
        text_or_empty().alias("text"),
    )
    nodes = _deduplicate_texts(texts, words)
    members = _get_component_texts(
        texts, nodes, connected_components(find_candidate_edges(nodes, search))
    )
    links = materialize(
        find_exact_links(members, words, search.threshold, search.bucket_size)
    )
    node_stats = (
        links.drop("root")
        .unionByName(connected_components(links), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("links").alias("links"), F.min("root").alias("root"))
    )
    duplicates = materialize(
        nodes.join(node_stats, "node", "left")
        .select(
            *("key", "copies", "first_id"),
            F.coalesce("root", "node").alias("root"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    classes = duplicates.groupBy("root").agg(
        F.min("first_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min_by("key", F.struct(F.isnull("first_id"), "first_id", "key")).alias(
            "first_key"
        ),
    )
    is_representative = (F.col("key") == F.col("first_key")).alias("is_first")
    return join_skew_aware(
        duplicates, *materialize_with_count(classes), ["root"], ["key"]
    ).select("key", "copies", "class_id", "class_size", "n_links", is_representative)


def _classify_documents(
    docs: DataFrame, words: int, search: SearchConfig, *extra_cols: Column
) -> DataFrame:
    """Return each row's ``doc_id``, ``extra_cols`` and duplicate metadata (null if unique)."""
    duplicates, metrics = materialize_with_metrics(
        _find_duplicate_texts(docs, words, search),
        texts=F.count("*"),
        copies=F.coalesce(F.sum("copies"), F.lit(0)),
    )
    keyed_docs = docs.select("doc_id", _text_digest().alias("key"), *extra_cols)
    if fits_broadcast(docs.sparkSession, metrics["texts"]):
        return keyed_docs.join(F.broadcast(duplicates), "key", "left")
    is_hot = hot_key_condition(duplicates, metrics["copies"], ["key"], weight="copies")
    return join_salted(keyed_docs, duplicates, ["key"], is_hot, ["doc_id"], "left")


def assign_similarity_classes(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    search: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for every row.

    Two rows are linked if their shingle sets have a Jaccard similarity of at least
    ``search.threshold``. A shingle is ``words`` consecutive words, lowercased and split on ASCII
    whitespace. A shorter text forms a single shingle, so all null and blank texts are duplicates.
    ``n_links`` counts the other rows linked to a row, including exact copies and repeated rows. A
    class is a connected component identified by its lowest ``doc_id``, or null if all ids are null.
    """
    return _classify_documents(docs, words, search).select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    search: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Keep only the row with the lowest id in each class from ``assign_similarity_classes``.

    Ties are broken by text digest. Among rows with the same id and text, an arbitrary one is kept.
    """
    classified_docs = _classify_documents(
        docs, words, search, F.struct("*").alias("row")
    )
    is_representative = F.col("is_first") & F.col("doc_id").eqNullSafe(
        F.col("class_id")
    )
    representatives = classified_docs.filter(is_representative).dropDuplicates(["key"])
    return (
        classified_docs.filter(F.isnull("class_size"))
        .union(representatives)
        .select("row.*")
    )
