"""Detect credentials in text using known patterns, and statistical tests for unknown formats.

Every long run of encoding characters is a candidate, tested by ``randomness.assess_randomness``. A
corpus has millions, so any fixed cutoff would give many false positives. Candidates are therefore
pooled over the whole corpus by encoding and length, and the Benjamini-Hochberg procedure sets each
pool's cutoff. This keeps the many short words from being flagged or from masking long keys.
"""

import re
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from courtside.llm.batches import limit_batch_size
from courtside.llm.documents import document_key, join_lookup, text_or_empty
from courtside.llm.randomness import assess_randomness
from courtside.workspace import materialize

# Known formats: a regex whose last capture group is the secret, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
RANDOM_KIND = "random"

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "encoding": pa.string(),
            "p_random": pa.float64(),
            "p_text": pa.float64(),
        }
    )
)
# For pooling, p-values are rounded up to one of a few hundred log-scale steps, eight per halving.
_STEPS_PER_HALVING = 8
_MIN_P_VALUE = 2.0**-64


def _scan_text(text: str, min_length: int, with_names: bool) -> Iterator[dict]:
    """Yield matches of the known patterns, then the other candidates with their test results."""
    matched_spans = set()
    for kind, (pattern, min_secret_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text):
            start, end = match.span(match.lastindex)
            if end - start >= min_secret_length:
                matched_spans.add((start, end))
                yield {
                    "kind": kind,
                    "start": match.start() if with_names else start,
                    "end": end,
                }
    for match in re.finditer(f"[A-Za-z0-9+/_-]{{{min_length},}}", text):
        for start, token in _candidate_tokens(match, min_length):
            if (start, start + len(token)) not in matched_spans and (
                assessment := assess_randomness(token)
            ):
                span = {"kind": RANDOM_KIND, "start": start, "end": start + len(token)}
                yield span | assessment._asdict()


def _candidate_tokens(match: re.Match, min_length: int) -> Iterator[tuple[int, str]]:
    """Yield the match and its long alphanumeric parts, since a key may follow a prefix or path."""
    yield match.start(), match[0]
    if not match[0].isalnum():
        for part in re.finditer(f"[A-Za-z0-9]{{{min_length},}}", match[0]):
            yield match.start() + part.start(), part[0]


def _scan_batches(
    batches: Iterable[pa.RecordBatch], min_length: int, with_names: bool
) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_size(batches):
        findings = [
            sorted(
                _scan_text(text, min_length, with_names),
                key=lambda finding: finding["start"],
            )
            for text in batch["text"].to_pylist()
        ]
        yield pa.record_batch(
            {"key": batch["key"], "findings": pa.array(findings, _FINDINGS_TYPE)}
        )


def _pool_key(finding: Column) -> Column:
    """Build a grouping key from the encoding and length bucket, with two buckets per doubling."""
    length_bucket = F.floor(2 * F.log2(finding["end"] - finding["start"]))
    return F.concat_ws("/", finding["encoding"], length_bucket)


def _p_value_step(finding: Column) -> Column:
    return F.floor(
        -_STEPS_PER_HALVING * F.log2(F.greatest(finding["p_text"], F.lit(_MIN_P_VALUE)))
    )


def _compute_fdr_cutoffs(scanned_df: DataFrame, false_discovery_rate: float) -> Column:
    """Map each pool to its minimum significant p-value step. There are under 1,000 pools."""
    finding = F.col("finding")
    histogram_df = (
        scanned_df.select(F.explode("findings").alias("finding"))
        .where(finding["kind"] == RANDOM_KIND)
        .groupBy(_pool_key(finding).alias("pool"), _p_value_step(finding).alias("step"))
        .count()
    )
    pool_window = Window.partitionBy("pool")
    rank_fraction = F.sum("count").over(pool_window.orderBy(F.desc("step"))) / F.sum(
        "count"
    ).over(pool_window)
    p_value = F.pow(0.5, F.col("step") / _STEPS_PER_HALVING)
    tested_df = histogram_df.withColumn(
        "passes", p_value <= false_discovery_rate * rank_fraction
    )
    cutoffs = tested_df.where("passes").groupBy("pool").agg(F.min("step")).collect()
    entries = (F.lit(value) for cutoff in cutoffs for value in cutoff)
    return F.create_map(*entries).cast("map<string, bigint>")


def find_secrets(
    docs_df: DataFrame,
    false_discovery_rate: float = 0.05,
    structure_level: float = 0.001,
    min_length: int = 20,
    with_names: bool = False,
) -> DataFrame:
    """Return each row's ``key``, ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``).

    A span covers the secret itself, in code points with an exclusive end; ``with_names`` extends
    assignment spans to include the name. Matches of ``SECRET_PATTERNS`` are always reported. A span
    of kind ``random`` has at least ``min_length`` characters, shows no structure at significance
    level ``structure_level``, and differs from ordinary text at ``false_discovery_rate`` among all
    candidates of its encoding and length in ``docs_df``. Spans may overlap and are sorted by start,
    then by kind in declaration order. An empty text has no spans. Duplicate rows are each reported,
    and each counts toward the pools.
    """
    texts_df = docs_df.select(
        document_key().alias("key"), text_or_empty().alias("text")
    )
    schema = texts_df.select("key").schema.add(
        "findings", from_arrow_type(_FINDINGS_TYPE)
    )
    scan = partial(_scan_batches, min_length=min_length, with_names=with_names)
    scanned_df = materialize(texts_df.mapInArrow(scan, schema))
    cutoffs = _compute_fdr_cutoffs(scanned_df, false_discovery_rate)

    def is_secret(finding: Column) -> Column:
        is_significant = _p_value_step(finding) >= F.try_element_at(
            cutoffs, _pool_key(finding)
        )
        return (finding["kind"] != RANDOM_KIND) | (
            is_significant & (finding["p_random"] >= structure_level)
        )

    spans = F.transform(
        F.filter("findings", is_secret),
        lambda finding: finding.dropFields("encoding", "p_random", "p_text"),
    )
    return scanned_df.select("key", "key.doc_id", spans.alias("spans"))


def redact_secrets(
    docs_df: DataFrame, secrets_df: DataFrame, mask: str = "[secret]"
) -> DataFrame:
    """Return all rows of ``docs_df``, replacing the spans from ``find_secrets`` with ``mask``."""
    flagged_df = secrets_df.where(F.size("spans") > 0).select("key", "spans").distinct()
    joined_df, lookup_col = join_lookup(
        docs_df, document_key(), flagged_df, fixed_width=False
    )

    @F.udf("string", useArrow=True)
    def redact_spans(text: str | None, spans: list | None) -> str | None:
        parts, cursor = [], 0
        for span in spans or ():
            if span.start >= cursor:
                parts.append(text[cursor : span.start])
            cursor = max(cursor, span.end)
        return mask.join([*parts, text[cursor:]]) if spans else None

    # Only texts that contain a secret are sent to Python.
    redacted_text = redact_spans(
        F.when(F.isnotnull(lookup_col), F.col("text")), F.col(lookup_col)["spans"]
    )
    return joined_df.withColumn("text", F.coalesce(redacted_text, "text")).drop(
        lookup_col
    )
