from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from courtside.llm import near_duplicates, shingles
from courtside.llm.chosen_path import SearchConfig
from courtside.session import unless_set
from courtside.workspace import materialize
from tests.comparing import assert_same_rows, collect_rows, collect_values
from tests.llm.corpus import (
    colliding_columns_preserved,
    documents,
    prose,
    replace_random_words,
    with_colliding_columns,
    random_words,
)


def get_shingles(text: str | None) -> set:
    words = (text or "").lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def compute_expected_clusters(rows: list[tuple]) -> list[dict]:
    shingle_sets = [get_shingles(text) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        if 5 * intersection_size >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        ):
            link_counts.update([a, b])
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    return [
        {
            "doc_id": rows[index][0],
            "class_id": min(
                {rows[member][0] for member in members} - {None}, default=None
            ),
            "class_size": len(members),
            "n_links": link_counts[index],
        }
        for index, members in enumerate(clusters)
    ]


def window(seed: int, start: int, shingle_count: int = 90) -> str:
    """Return a window of seeded random text spanning ``shingle_count`` shingles.

    Two 90-shingle windows that start 10 words apart have a Jaccard similarity of exactly 0.8.
    """
    return " ".join(random_words(seed, 400)[start : start + shingle_count + 4])


LONG_TEXT = prose(1, 60_000)
EDGE_CASE_ROWS = [
    *((10 + step, window(2, 10 * step)) for step in range(6)),
    (20, window(3, 0)),
    (21, window(3, 11)),
    (31, LONG_TEXT),
    (30, replace_random_words(LONG_TEXT, 1, 500)),
    (32, f"{LONG_TEXT[:200_000]} {prose(4, 30_000)}"),
    (40, "Too  SHORT"),
    (41, "too\nshort"),
    (42, "too short still"),
    (50, None),
    (51, ""),
    (52, " \n"),
    *[(60, prose(5, 50))] * 3,
    (60, prose(6, 50)),
    (None, prose(6, 50)),
    *[(None, prose(7, 50))] * 2,
]


def test_edge_case_clusters_match_brute_force(spark):
    clusters_df = near_duplicates.assign_similarity_classes(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert_same_rows(
        collect_rows(clusters_df), compute_expected_clusters(EDGE_CASE_ROWS)
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = materialize(near_duplicates.drop_near_duplicates(docs))
    assert deduplicated_df.columns == docs.columns and colliding_columns_preserved(
        collect_rows(deduplicated_df)
    )
    ids = [doc_id for (doc_id,) in collect_values(deduplicated_df, "doc_id")]
    assert ids == [None, 10, 20, 21, 30, 32, 40, 42, 50, 60, 60]


def test_finds_all_links_in_groups_exceeding_bucket_size(spark, as_if_huge):
    original = prose(8, 200)
    boilerplate = prose(9, 100)
    texts = [
        *[original] * 40,
        *(replace_random_words(original, seed, 1 + seed % 4) for seed in range(150)),
        *(f"{boilerplate} {prose(100 + seed, 10 + seed)}" for seed in range(60)),
    ]
    rows = list(enumerate(texts))
    clusters_df = near_duplicates.assign_similarity_classes(
        documents(spark, rows), search=SearchConfig(bucket_size=16)
    )
    assert_same_rows(collect_rows(clusters_df), compute_expected_clusters(rows))


def test_skewed_duplicate_cluster_is_spread_across_partitions(spark, as_if_huge):
    original = prose(11, 100)
    rows = [(n, original if n % 3 == 0 else prose(200 + n, 20)) for n in range(240)]
    rows += [(-1, replace_random_words(original, 1, 1)), (None, original), (None, None)]
    docs = with_colliding_columns(documents(spark, rows))
    with unless_set(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        clusters_df = near_duplicates.assign_similarity_classes(docs)
        actual = collect_rows(clusters_df.withColumn("task", F.spark_partition_id()))
    assignments = [(row["class_id"], row.pop("task")) for row in actual]
    assert (
        len({partition_id for class_id, partition_id in assignments if class_id == -1})
        >= 4
    )
    assert_same_rows(actual, compute_expected_clusters(rows))
    deduplicated_rows = collect_rows(near_duplicates.drop_near_duplicates(docs))
    assert colliding_columns_preserved(deduplicated_rows)
    assert Counter(row["doc_id"] for row in deduplicated_rows) == Counter(
        {row["class_id"] for row in actual}
    )


def test_dense_cluster_is_linked_without_pairwise_comparison(spark):
    original = prose(10, 300)
    # Each variant is at a Jaccard distance of about 0.06 from the original (not in the input),
    # and therefore about 0.12 from any other variant.
    rows = [(seed, replace_random_words(original, seed, 2)) for seed in range(200)]
    members_df = documents(spark, rows).selectExpr(
        "0L AS group", "doc_id AS node", "text", "length(text) AS bytes", "1L AS copies"
    )
    links_df = shingles.find_exact_links(materialize(members_df), 5, 0.8, tile_size=10)
    assert collect_values(links_df, "node", "root", "links") == [
        (node, 0, 199) for node in range(200)
    ]


@pytest.mark.parametrize("recall", [0.7, 0.99])
def test_pairs_exactly_at_threshold_meet_target_recall(spark, recall):
    rows = [
        (2 * seed + side, window(seed, 10 * side))
        for seed in range(400)
        for side in (0, 1)
    ]
    config = SearchConfig(recall=recall, max_depth=4)
    clusters_df = near_duplicates.assign_similarity_classes(
        documents(spark, rows), search=config
    )
    sampling_error = 3 * (recall * (1 - recall) / 400) ** 0.5
    assert clusters_df.agg(F.avg("n_links")).first()[0] >= recall - sampling_error


def test_run_count_increases_with_recall_and_depth():
    assert (
        SearchConfig(recall=0.9).runs()
        < SearchConfig().runs()
        < SearchConfig(max_depth=24).runs()
    )
    assert SearchConfig(threshold=1).runs() == 1


def test_empty_input(spark):
    assert near_duplicates.drop_near_duplicates(documents(spark, [])).isEmpty()
