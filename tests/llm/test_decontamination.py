import re
from pathlib import Path

import duckdb
import pytest

from courtside.llm import decontamination
from courtside.workspace import materialize
from tests.comparing import assert_same_rows, collect_rows, collect_values
from tests.llm.corpus import (
    colliding_columns_preserved,
    documents,
    plan_text,
    prose,
    make_dataframe,
    with_colliding_columns,
)

PASSAGE = prose(1, 20)
BENCHMARK_ITEMS = [
    (9, PASSAGE),
    (10, f"{PASSAGE} and more"),
    (10, "Écu Tiny item"),
    (3, "lone"),
    (None, prose(2, 13)),
    (4, None),
    (5, "?!"),
]
DOCS = [
    (1, f"{prose(3, 30)} {PASSAGE.upper().replace(' ', ', ')}. {prose(4, 30)}"),
    (2, " ".join(PASSAGE.split()[:12])),
    (3, "-- Écu tiny_ITEM, but not écu tiny item"),
    (4, f"{prose(5, 19)} lone"),
    (5, f"{prose(5, 20)} lone"),
    (6, f"{prose(6, 60_000)} {PASSAGE}"),
    (7, None),
    (8, ""),
    (None, prose(2, 13)),
    (9, PASSAGE),
    (9, PASSAGE),
    (9, "another text under the same id"),
]


def compute_expected_contamination(doc_id, text) -> dict:
    def tokenize(text):
        lowered = (text or "").encode().lower().decode()
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        n = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + n]) for i in range(len(item_words) - n + 1) if n
        }
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                item_ids.add(item_id)
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "hit_words": sorted(hit_positions),
        "item_ids": sorted(map(str, item_ids - {None})),
        "contaminated": bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    }


@pytest.fixture(scope="module")
def docs(spark):
    return with_colliding_columns(documents(spark, DOCS))


@pytest.fixture(scope="module")
def items(spark):
    return with_colliding_columns(
        make_dataframe(spark, "item_id bigint, text string", BENCHMARK_ITEMS)
    )


@pytest.fixture(scope="module")
def found(docs, items):
    return materialize(decontamination.find_contamination(docs, items))


def test_contamination_matches_brute_force(found):
    assert_same_rows(
        collect_rows(found.drop("key")),
        [compute_expected_contamination(*doc) for doc in set(DOCS)],
    )


def test_benchmark_over_broadcast_limit_matches_brute_force(docs, items, as_if_huge):
    result_df = decontamination.find_contamination(docs, items, max_broadcast_hashes=5)
    assert_same_rows(
        collect_rows(result_df.drop("key")),
        [compute_expected_contamination(*doc) for doc in set(DOCS)],
    )


def test_only_contaminated_documents_are_removed(docs, found):
    clean_df = decontamination.remove_contaminated_documents(docs, found)
    assert clean_df.columns == docs.columns and colliding_columns_preserved(
        collect_rows(clean_df)
    )
    assert collect_values(clean_df, "doc_id") == [(2,), (5,), (6,), (7,), (8,), (9,)]


def test_span_removal_preserves_surrounding_text(docs, found):
    clean_rows = collect_rows(decontamination.remove_contaminated_spans(docs, found))
    texts = {row["doc_id"]: row["text"] for row in clean_rows}
    assert len(clean_rows) == len(DOCS) and colliding_columns_preserved(clean_rows)
    assert texts[1] == f"{prose(3, 30)} {prose(4, 30)}"
    assert texts[3] == "-- but not écu tiny item"
    assert texts[6] == f"{prose(6, 60_000)} "
    assert (texts[2], texts[7], texts[8], texts[None]) == (DOCS[1][1], None, "", "")


def test_empty_inputs(docs, items):
    assert decontamination.find_contamination(docs.limit(0), items).isEmpty()
    unmatched_df = decontamination.find_contamination(docs, items.limit(0))
    assert collect_values(unmatched_df, "n_hit", "contaminated") == [(0, False)] * len(
        set(DOCS)
    )


def test_scan_uses_single_codegen_stage_to_avoid_copying_words_per_window(spark, docs):
    candidates_df = decontamination.find_candidate_windows(
        materialize(docs), spark.range(3).toDF("hash"), [2, 13]
    )
    candidates_df.collect()
    final_plan = plan_text(candidates_df).split("Initial Plan")[0]
    stages = re.findall(r"(\S+) (?:Generate|BroadcastHashJoin)", final_plan)
    assert len(stages) == 3 and len(set(stages)) == 1 and stages[0].startswith("*")
    assert "hashpartitioning" not in final_plan
