import random
from collections import Counter
from math import ceil, floor

import pytest

from courtside.llm import mixing
from courtside.workspace import materialize
from tests.comparing import collect_rows, collect_values
from tests.llm.corpus import documents, make_dataframe, with_colliding_columns


def make_text(num_words: int) -> str:
    return "word\t" * num_words


def weights(spark, *rows):
    return with_colliding_columns(
        make_dataframe(spark, "source string, share double", list(rows))
    ).selectExpr("source", "share AS weight", "key", "size")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 600 + ["B"] * 20 + ["a"] * 200 + [None] * 150 + ["é"] * 100
    rows = [
        (n, make_text(rng.randint(0, 40)), source) for n, source in enumerate(sources)
    ]
    return with_colliding_columns(documents(spark, rows))


def test_weights_cycle_in_code_point_order_with_nulls_last(docs):
    actual = collect_values(
        mixing.assign_cyclic_weights(docs, (5, 2, 1)), "source", "weight"
    )
    assert actual == [(None, 2), ("B", 5), ("a", 2), ("hot", 1), ("é", 5)]


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    sizes = {"a": 10, "b": 200, "c": 400, "d": 390, "blank": 0}
    docs = documents(
        spark, [(1, make_text(size), source) for source, size in sizes.items()]
    )
    weights_df = weights(
        spark, ("a", 5.0), ("b", 2.0), ("c", 1.0), ("d", 2.0), ("blank", 9.0)
    )
    # Of the 1,500-word budget, "a" is capped at 20. "b" reaches its cap of 400 only after that
    # excess is redistributed. The remainder is split 1:2 between "c" and "d".
    targets = dict(
        collect_values(mixing.plan_mix(docs, weights_df, 1.5, 2), "source", "target")
    )
    assert targets == pytest.approx({"a": 20, "b": 400, "c": 360, "d": 720, "blank": 0})


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        *[(1, "twice\xa0the same", "a")] * 2,
        (None, make_text(100_000), "a"),
        (2, None, "a"),
        (3, "no weight", "b"),
        (4, "negative weight", "c"),
    ]
    docs = documents(spark, rows)
    weights_df = weights(spark, ("a", 1.0), ("a", None), ("c", -1.0), ("absent", 7.0))
    plan_df = materialize(
        mixing.plan_mix(docs, weights_df, size_factor=9, max_epochs=3)
    )
    assert collect_values(plan_df, "doc_id", "size", "source_size", "copies") == [
        (None, 100_000, 100_004, 3),
        (1, 2, 100_004, 3),
        (2, 0, 100_004, 3),
        (3, 2, 2, 0),
        (4, 2, 2, 0),
    ]
    assert Counter(collect_values(mixing.apply_mix(docs, plan_df), "doc_id")) == {
        (None,): 3,
        (1,): 6,
        (2,): 3,
    }
