"""Tests for secret scanning. All credentials are fake; most come from a seeded generator."""

import random
from hashlib import sha256

import pytest

from courtside.llm import randomness, secret_scan
from courtside.workspace import materialize
from tests.comparing import collect_rows, collect_values
from tests.llm.corpus import (
    colliding_columns_preserved,
    documents,
    prose,
    with_colliding_columns,
)

NOUNS = "score board team game home away final season conference record player coach ticket".split()


def make_random_token(seed: int, encoding: str, length: int) -> str:
    return "".join(
        random.Random(seed).choices(randomness.ENCODINGS[encoding], k=length)
    )


def make_random_identifier(seed: int) -> str:
    rng = random.Random(seed)
    parts = rng.sample(NOUNS, rng.randint(5, 7))
    styles = [
        "".join(map(str.title, parts)),
        "_".join(parts),
        "/".join(parts),
        "".join(parts),
    ]
    return rng.choice(styles) + rng.choice(["", "V2", "2026"])


def collect_spans_by_doc_id(findings_df) -> dict:
    return {
        row["doc_id"]: [tuple(span.values()) for span in row["spans"]]
        for row in collect_rows(findings_df)
    }


@pytest.mark.parametrize("encoding", ["hex", "base32", "base62"])
def test_random_string_rejection_rate_approximates_significance_level(encoding):
    results = [
        randomness.assess_randomness(make_random_token(seed, encoding, 48))
        for seed in range(2000)
    ]
    assert sum(result.encoding == encoding for result in results) > 1990
    assert 0.02 < sum(result.p_random < 0.05 for result in results) / 2000 < 0.08
    assert sum(result.p_random < 0.001 for result in results) < 12


@pytest.mark.parametrize(
    "structured",
    [
        *("a1" * 20, "deadbeef" * 5, "x" * 30),
        *(randomness.ENCODINGS["base62"], "A9B8C7D6E5F4G3H2I1J0KzLy"),
    ],
)
def test_structured_strings_fail_randomness_tests(structured):
    assert randomness.assess_randomness(structured).p_random < 0.001


def test_p_text_decreases_with_random_string_length():
    def median_p_text(length: int) -> float:
        return sorted(
            randomness.assess_randomness(make_random_token(n, "base62", length)).p_text
            for n in range(51)
        )[25]

    assert median_p_text(80) < median_p_text(40) / 100 < median_p_text(20) / 1000


def test_detects_known_patterns_in_edge_case_rows(spark):
    digest = make_random_token(1, "hex", 40)
    long_text = prose(1, 100_000)
    rows = [
        (1, f"🏀 API_Key\" : '{digest}'"),
        (2, "password=short secret=token=abc paſſword=notmatched"),
        (3, f"AKIA{'A' * 12} AKIA{'A' * 11} {'f' * 31}"),
        (4, f"{long_text} passwd:longenough"),
        (5, ""),
        (None, None),
        (None, None),
    ]
    findings_df = materialize(
        secret_scan.find_secrets(with_colliding_columns(documents(spark, rows)))
    )
    assert findings_df.count() == len(rows)
    assert collect_spans_by_doc_id(findings_df) == {
        1: [("assign", 14, 54), ("hex", 14, 54)],
        2: [("assign", 22, 31)],
        3: [("access", 0, 16)],
        4: [("assign", len(long_text) + 8, len(long_text) + 18)],
        5: [],
        None: [],
    }


def test_detects_unknown_key_formats_among_benign_identifiers(spark):
    key_formats = [
        ("base62", 32),
        ("base64", 44),
        ("base64url", 43),
        ("upper_hex", 64),
        ("base36", 48),
    ]
    key_rows = [
        (n, f"use {make_random_token(n, *key_formats[n % 5])} here") for n in range(100)
    ]
    prefixed_rows = [
        (100 + n, f"use team_score_board/{make_random_token(n, 'base62', 36)}")
        for n in range(20)
    ]
    benign_rows = [
        (1000 + n, f"see {make_random_identifier(n)} and {make_random_identifier(-n)}")
        for n in range(1500)
    ]
    spans_by_doc_id = collect_spans_by_doc_id(
        secret_scan.find_secrets(
            documents(spark, key_rows + prefixed_rows + benign_rows)
        )
    )
    flagged_ids = [doc_id for doc_id, spans in spans_by_doc_id.items() if spans]
    assert sum(doc_id < 1000 for doc_id in flagged_ids) >= 0.9 * 120
    assert sum(doc_id >= 1000 for doc_id in flagged_ids) <= 0.05 * len(flagged_ids)
    assert spans_by_doc_id[0] == [("random", 4, 36)]


def test_redaction_masks_overlapping_spans_once_and_keeps_every_row(spark):
    secret_text = f"a token={make_random_token(2, 'hex', 32)}.more, b {make_random_token(3, 'hex', 32)}"
    docs = with_colliding_columns(
        documents(spark, [(1, secret_text), (1, secret_text), (2, "clean"), (3, None)])
    )
    redacted_df = secret_scan.redact_secrets(docs, secret_scan.find_secrets(docs), "#")
    assert redacted_df.columns == docs.columns and colliding_columns_preserved(
        collect_rows(redacted_df)
    )
    assert collect_values(redacted_df, "text") == [
        (None,),
        *[("a token=#, b #",)] * 2,
        ("clean",),
    ]


def test_empty_input(spark):
    assert secret_scan.find_secrets(documents(spark, [])).isEmpty()
