import numpy as np
import pyarrow as pa
import pytest

from courtside.llm import quality
from tests.comparing import collect_rows
from tests.llm.corpus import documents, prose, make_dataframe, with_colliding_columns


def junk(seed: int, count: int) -> str:
    """Generate deliberately corrupted text to use as a low-quality example."""
    return prose(seed, count).upper().replace(" ", "!! ")


def create_labels_df(spark, rows):
    return make_dataframe(spark, "doc_id bigint, label int", rows)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, (prose if n % 3 else junk)(n, 40)) for n in range(120)]
    return with_colliding_columns(
        documents(spark, [*rows, rows[1], (None, "no id"), (200, None), (201, "")])
    )


@pytest.fixture(scope="module")
def marks(spark):
    edge_cases = [(None, 1), (200, 0), (201, None), (3, 1), (4, 1), (5, 7), (999, 1)]
    return create_labels_df(
        spark, [*((n, int(n % 3 > 0)) for n in range(120)), *edge_cases]
    )


def test_coordinate_descent_finds_maximum_margin():
    points = [(-2.0, -1), (1.0, -1), (3.0, 1), (7.0, 1)]
    examples = [
        quality.TrainingExample(np.array([0]), np.array([x]), label)
        for x, label in points
    ]
    weights, bias = quality.fit_linear_svm(
        examples, 1, cost=100, tolerance=1e-7, max_epochs=5000
    )
    assert (weights[0], bias) == pytest.approx((1, -2), abs=1e-4)


def test_model_fit_on_bounded_sample_scores_unseen_texts_of_any_length(docs, marks):
    model = quality.fit_quality_model(
        docs, marks, max_fit_rows=60, max_fit_bytes=15_000
    )
    texts = [
        prose(500, 30),
        prose(501, 200_000),
        junk(502, 30),
        junk(503, 200_000),
        "",
        None,
    ]
    good, long_good, bad, long_bad, empty, null = model.scores(pa.array(texts))
    assert min(good, long_good) > 0.7 and max(bad, long_bad) < 0.3
    assert 0 < empty == null < 1
    assert model.scores(pa.array([f"{texts[1]} {texts[2]}"]))[0] < long_good


def test_handles_empty_labels_single_class_and_empty_corpus(spark, docs, marks):
    texts = pa.array([prose(1, 9), junk(2, 9)])
    assert quality.fit_quality_model(docs, create_labels_df(spark, [])).scores(
        texts
    ).tolist() == [0.5, 0.5]
    assert all(
        quality.fit_quality_model(docs, marks.filter("label = 1")).scores(texts) > 0.5
    )
    empty_df = documents(spark, [])
    assert empty_df.select(
        quality.quality_score(quality.fit_quality_model(empty_df, marks))
    ).isEmpty()


def test_bottom_k_sample_returns_smallest_hashes(spark):
    for num_rows, k in [(50_000, 300), (40, 300), (0, 5)]:
        df = spark.range(num_rows).selectExpr("xxhash64(id) AS draw")
        assert quality.collect_bottom_k(df, k) == sorted(df.collect())[:k]
