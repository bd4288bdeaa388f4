import random
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courtside.llm import batches
from courtside.llm.components import connected_components, find_local_roots
from courtside.llm.ordering import with_preceding_aggregate
from tests.comparing import collect_values
from tests.llm.corpus import make_dataframe


def test_running_sum_carries_across_hot_key_partitions(spark):
    rows = [("hot", n, n % 7) for n in range(300)] + [(None, n, 1) for n in range(5)]
    input_df = make_dataframe(spark, "key string, place int, amount int", rows)
    result_df = with_preceding_aggregate(
        input_df, "before", F.sum, F.col("amount"), ["key"], ["place"]
    )
    hot_key_sums = [None, *accumulate(n % 7 for n in range(299))]
    expected = [(None, n, n or None) for n in range(5)] + [
        ("hot", *pair) for pair in enumerate(hot_key_sums)
    ]
    assert collect_values(result_df, "key", "place", "before") == expected


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab \t\n\x0b\xa0é", max_size=12), min_size=1, max_size=6
    )
)
def test_words_are_split_on_ascii_whitespace(texts):
    result = batches.split_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = result.vocabulary.take(result.codes).to_pylist()
    expected = [
        [word.decode() for word in (text or "").encode().split()] for text in texts
    ]
    assert [words[start:end] for start, end in pairwise(result.offsets)] == expected


@settings(deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 3), max_size=7), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(sequences, n):
    values = batches.splitmix64(
        np.array([value for seq in sequences for value in seq], np.uint64)
    )
    hashes, offsets = batches.hash_ngrams(
        values, batches.lengths_to_offsets(list(map(len, sequences))), n
    )
    ngrams_by_seq = [
        [tuple(seq[i : i + n]) for i in range(max(len(seq) - n + 1, 1))]
        for seq in sequences
    ]
    all_ngrams = [ngram for ngrams in ngrams_by_seq for ngram in ngrams]
    assert np.diff(offsets).tolist() == list(map(len, ngrams_by_seq))
    assert len(set(all_ngrams)) == len(set(hashes)) == len(set(zip(all_ngrams, hashes)))


def test_rebatching_merges_groups_split_across_batches():
    batch_keys = [[1, 1], [], [1, 2], [2], [2, 3, 4]]
    rebatched = batches.rebatch_by_group(
        (pa.record_batch({"key": pa.array(keys, pa.int64())}) for keys in batch_keys),
        ["key"],
    )
    groups = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in rebatched
        for start, end in pairwise(offsets)
    ]
    assert groups == [[1, 1, 1], [2, 2, 2], [3], [4]]


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(1).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((99, leaf) for leaf in range(50, 70)),
        (80, 80),
        (99, 50),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 50) for node in (*range(51, 70), 99)
    ]
    components_df = connected_components(
        make_dataframe(spark, "node bigint, root bigint", edges)
    )
    assert collect_values(components_df, "node", "root") == expected
    roots = find_local_roots(100, *np.array(edges).T)
    assert [(node, root) for node, root in enumerate(roots) if node != root] == expected
