"""A quality classifier: a linear support vector machine on naive Bayes features.

This is the NBSVM of Wang and Manning (2012), fitted by the dual coordinate descent of Hsieh et al.
(2008). Each text has two feature groups: word n-grams and word-shape n-grams ("Hello," is "Aa,").
Shape features help the model generalize to words and languages absent from the labeled data.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from courtside.llm.batches import (
    to_binary_array,
    limit_batch_size,
    hash_ngrams,
    lengths_to_offsets,
    offsets_to_parent_indices,
    sorted_distinct,
    split_words,
    hash_strings,
    slice_by_bytes,
)
from courtside.llm.documents import document_key, text_or_empty
from courtside.operators.relational import broadcast_if_small
from courtside.workspace import materialize_with_count

# N-grams are hashed into this many features, so a model's size does not depend on the corpus.
_WORD_FEATURES, _SHAPE_FEATURES = 1 << 18, 1 << 16
_NUM_FEATURES = _WORD_FEATURES + _SHAPE_FEATURES
_CALIBRATION_SHARE = 5

# Lookup table from byte to word-shape character. Non-ASCII bytes are treated as lowercase letters.
_SHAPE_BYTES = np.frombuffer(
    bytes.maketrans(
        (string.digits + string.ascii_uppercase + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"0" * 10 + b"A" * 26 + b"a" * (26 + 128),
    ),
    np.uint8,
)


def _word_shapes(words: pa.Array) -> pa.Array:
    """Return each word's shape, collapsing runs of the same character class or symbol."""
    _, offsets_buffer, data = words.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(words) + 1)
    classes = _SHAPE_BYTES[np.frombuffer(data or b"", np.uint8, offsets[-1])]
    is_run_start = np.ones(len(classes) + 1, bool)
    is_run_start[1:-1] = classes[1:] != classes[:-1]
    is_run_start[offsets] = True
    return to_binary_array(
        classes[is_run_start[:-1]], lengths_to_offsets(is_run_start)[offsets]
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted feature indices as a flat array, with per-text offsets."""
    words = split_words(texts)
    normalized = pc.ascii_trim(pc.utf8_lower(words.vocabulary), string.punctuation)
    terms = hash_strings(normalized)[words.codes]
    # A word that repeats the previous word gets a different shape hash.
    is_repeat = np.zeros(len(terms) + 1, bool)
    is_repeat[1:-1] = terms[1:] == terms[:-1]
    is_repeat[words.offsets] = False
    shapes = hash_strings(_word_shapes(words.vocabulary))[words.codes] + is_repeat[:-1]

    packed_keys = []
    feature_groups = (
        (terms, 2, 0, _WORD_FEATURES),
        (shapes, 3, _WORD_FEATURES, _SHAPE_FEATURES),
    )
    for tokens, max_n, base_index, num_buckets in feature_groups:
        for n in range(1, max_n + 1):
            hashes, offsets = hash_ngrams(tokens, words.offsets, n)
            packed_keys.append(
                (offsets_to_parent_indices(offsets) << 32)
                + base_index
                + (hashes & (num_buckets - 1)).view(np.int64)
            )
    unique_keys = sorted_distinct(np.concatenate(packed_keys))
    return unique_keys.astype(np.int32), np.searchsorted(
        unique_keys, np.arange(len(texts) + 1) << 32
    )


def _scale_features(
    features: np.ndarray, offsets: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Return the features' log-count ratios, L2-normalized per text and feature group."""
    values = ratios[features]
    group_ids = 2 * offsets_to_parent_indices(offsets) + (features >= _WORD_FEATURES)
    norms = np.sqrt(np.bincount(group_ids, values**2))
    return (values / np.maximum(norms, 1e-9)[group_ids]).astype(np.float32)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


class QualityModel(NamedTuple):
    """A fitted NBSVM. The score is the sigmoid of ``bias`` plus the weighted, scaled features."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        margins = np.zeros(len(texts))
        for chunk in slice_by_bytes(texts):
            features, offsets = _extract_features(texts[chunk])
            contributions = self.weights[features] * _scale_features(
                features, offsets, self.ratios
            )
            margins[chunk] = np.add.reduceat(contributions, offsets[:-1])
        return _sigmoid(margins + self.bias)


class TrainingExample(NamedTuple):
    features: np.ndarray
    values: np.ndarray
    sign: int


def fit_linear_svm(
    examples: list[TrainingExample],
    num_features: int,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 200,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias minimizing half their squared L2 norm plus ``cost`` times hinge loss.

    Each step solves for one example's dual variable. Training stops after an epoch in which no
    projected gradient exceeded ``tolerance``, or after ``max_epochs``.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = [0.0] * len(examples)
    hessian_diag = [float(example.values @ example.values) + 1 for example in examples]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)):
            features, values, sign = examples[i]
            gradient = sign * (float(weights[features] @ values) + bias) - 1
            dual = min(max(duals[i] - gradient / hessian_diag[i], 0.0), cost)
            if step := (dual - duals[i]) * sign:
                weights[features] += step * values
                bias, duals[i], max_gradient = (
                    bias + step,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
        if max_gradient < tolerance:
            break
    return weights, bias


def _fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the Platt scaling slope and intercept, with a prior that dominates on small samples."""
    prior = np.array([3.0, 0.0])
    design = np.column_stack([margins, np.ones(len(margins))])
    # Using an upper bound on the Hessian guarantees that every step lowers the loss.
    inv_hessian_bound = np.linalg.inv(design.T @ design / 4 + np.eye(2))
    params = prior
    for _ in range(1000):
        params = params - inv_hessian_bound @ (
            design.T @ (_sigmoid(design @ params) - labels) + params - prior
        )
    return params


def _count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * _NUM_FEATURES, np.int64)
    for batch in limit_batch_size(batches):
        features, offsets = _extract_features(batch["text"])
        labels = batch["label"].to_numpy()[offsets_to_parent_indices(offsets)]
        counts += np.bincount(labels * _NUM_FEATURES + features, minlength=len(counts))
    nonzero_indices = np.flatnonzero(counts)
    yield pa.record_batch({"cell": nonzero_indices, "texts": counts[nonzero_indices]})


def _log_count_ratios(labeled_df: DataFrame) -> np.ndarray:
    """Compute each feature's log-count ratio of label 1 to label 0, with add-one smoothing."""
    partial_counts_df = labeled_df.select("text", "label").mapInArrow(
        _count_features, "cell long, texts long"
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("texts").alias("texts")).toArrow()
    )
    counts = np.ones((2, _NUM_FEATURES))
    counts.flat[totals["cell"].to_numpy()] += totals["texts"].to_numpy()
    log_p_negative, log_p_positive = np.log(counts / counts.sum(axis=1, keepdims=True))
    return np.where(counts.sum(axis=0) > 2, log_p_positive - log_p_negative, 0).astype(
        np.float32
    )


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_size(batches):
        features = to_binary_array(*_extract_features(batch["text"]))
        yield batch.select(["draw", "label"]).append_column("features", features)


def collect_bottom_k(df: DataFrame, k: int) -> list[Row]:
    """Collect the ``k`` rows with the lowest ``draw`` (a unique, uniform 64-bit hash), in order.

    A plain top-k would have every task send ``k`` rows. Filtering on a hash threshold first reduces
    this to about ``2 * k`` rows in total. The probability of keeping too few is below 1e-30.
    """
    materialized_df, row_count = materialize_with_count(df)
    threshold = min(2**64 * (2 * k + 200) // max(row_count, 1), 2**64 - 1) - 2**63
    return (
        materialized_df.filter(F.col("draw") <= threshold)
        .orderBy("draw")
        .limit(k)
        .collect()
    )


def _sample_training_rows(
    labeled_df: DataFrame, max_rows: int, max_bytes: int
) -> pa.Table:
    """Return features for the rows with the lowest ``draw``, up to the row and byte limits."""
    labeled_df = labeled_df.filter(F.octet_length("text") <= max_bytes // 16)
    sizes_df = labeled_df.select(
        "draw", F.octet_length("text").alias("size")
    ).distinct()
    candidates = collect_bottom_k(sizes_df, max_rows)
    sample_size = np.searchsorted(
        np.cumsum([row.size for row in candidates]), max_bytes, side="right"
    )
    sample_df = labeled_df.filter(
        F.col("draw") <= (candidates[sample_size - 1].draw if sample_size else None)
    )
    features_df = sample_df.mapInArrow(
        _featurize_batches, "draw long, label int, features binary"
    )
    return features_df.dropDuplicates(["draw"]).toArrow()


def _split_train_calibration(
    sample: pa.Table, ratios: np.ndarray
) -> tuple[list[TrainingExample], list[TrainingExample]]:
    """Split the sample into training and calibration examples, each ordered by ``draw``."""
    # A single buffer is released to the OS when freed, unlike thousands of small arrays.
    buffer = np.empty(sample["features"].nbytes // 4, np.float32)
    training = []
    calibration = []
    for sample_hash, label, feature_bytes in sorted(
        zip(*sample.columns), key=lambda row: row[0].as_py()
    ):
        features = np.frombuffer(feature_bytes.as_buffer(), np.int32)
        values, buffer = np.split(buffer, [len(features)])
        values[:] = _scale_features(features, np.array([0, len(features)]), ratios)
        split = training if sample_hash.as_py() % _CALIBRATION_SHARE else calibration
        split.append(TrainingExample(features, values, 2 * label.as_py() - 1))
    return training, calibration


def fit_quality_model(
    docs_df: DataFrame,
    labels_df: DataFrame,
    cost: float = 1.0,
    max_fit_rows: int = 20_000,
    max_fit_bytes: int = 32 << 20,
) -> QualityModel:
    """Train on ``docs_df`` joined by ``doc_id`` to the binary ``label`` in ``labels_df``.

    A fifth of the texts is held out for probability calibration. The log-count ratios are computed
    from all the rest. The SVM and its calibration are fitted on a uniform, deterministic sample of
    at most ``max_fit_rows`` whole texts and ``max_fit_bytes`` of text. Texts larger than a
    sixteenth of ``max_fit_bytes`` are excluded from the sample.

    Null ids and labels other than 0 and 1 are ignored. An id with both labels gets label 0.
    Duplicate rows all count toward the ratios but are deduplicated in the sample. With no labels,
    every text scores 0.5; with labels of only one class, every score is biased toward that class.
    """
    valid_labels = labels_df.filter(F.col("label").isin(0, 1)).groupBy("doc_id")
    valid_labels = materialize_with_count(
        valid_labels.agg(F.min("label").cast("int").alias("label"))
    )
    texts_df = docs_df.select(
        "doc_id",
        text_or_empty().alias("text"),
        F.xxhash64(document_key()).alias("draw"),
    )
    labeled_df = texts_df.join(broadcast_if_small(*valid_labels), "doc_id").drop(
        "doc_id"
    )
    ratios = _log_count_ratios(
        labeled_df.filter(F.col("draw") % _CALIBRATION_SHARE != 0)
    )

    training, calibration = _split_train_calibration(
        _sample_training_rows(labeled_df, max_fit_rows, max_fit_bytes), ratios
    )
    weights, bias = fit_linear_svm(training, _NUM_FEATURES, cost)
    slope, intercept = _fit_platt_scaling(
        np.array(
            [weights[features] @ values + bias for features, values, _ in calibration]
        ),
        np.array([example.sign > 0 for example in calibration], float),
    )
    return QualityModel(ratios, slope * weights, float(slope * bias + intercept))


def quality_score(model: QualityModel, text: Column | str = "text") -> Column:
    """Return the probability of label 1, based on the text alone. Null is treated as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)
