from collections import Counter
from itertools import accumulate

import corpus_pipeline
from courtside.workspace import materialize
from tests.comparing import collect_rows, collect_values
from tests.llm.corpus import (
    colliding_columns_preserved,
    documents,
    prose,
    replace_random_words,
    make_dataframe,
    with_colliding_columns,
)

CLEAN_DOCS = [(n, prose(n, 120), ("a", "b", None)[n % 3]) for n in range(90)]
# Deliberately corrupted documents, to be labelled low quality and filtered out.
LOW_QUALITY_DOCS = [
    (100 + n, prose(100 + n, 80).replace(" ", "$$$ "), "a") for n in range(40)
]
DUPLICATE_DOCS = [
    (200, CLEAN_DOCS[0][1], "b"),
    (201, replace_random_words(CLEAN_DOCS[1][1], 1, 1), "a"),
    CLEAN_DOCS[2],
]
CONTAMINATED_DOC = (300, f"{prose(300, 100)} {prose(999, 30)}", "a")
EDGE_CASE_DOCS = [
    (None, prose(400, 50), "c"),
    (401, prose(401, 50_000), "c"),
    (402, None, "c"),
    (403, "", "c"),
]


def write_input_tables(spark, input_dir, docs, labels, benchmark_items) -> str:
    with_colliding_columns(documents(spark, docs)).write.parquet(
        f"{input_dir}/documents.parquet"
    )
    make_dataframe(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    make_dataframe(spark, "item_id bigint, text string", benchmark_items).write.parquet(
        f"{input_dir}/benchmark.parquet"
    )
    return str(input_dir)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    labels = [
        *((n, 1) for n in range(60)),
        *((100 + n, 0) for n in range(30)),
        (402, 1),
        (403, 1),
    ]
    rows = [
        *CLEAN_DOCS,
        *LOW_QUALITY_DOCS,
        *DUPLICATE_DOCS,
        CONTAMINATED_DOC,
        *EDGE_CASE_DOCS,
    ]
    input_dir = write_input_tables(spark, tmp_path, rows, labels, [(1, prose(999, 30))])
    docs, ids_by_stage = spark.read.parquet(f"{input_dir}/documents.parquet"), {}
    input_columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns and colliding_columns_preserved(
            collect_rows(docs)
        )
        docs = materialize(stage(spark, docs, input_dir))
        ids_by_stage[name] = Counter(
            doc_id for (doc_id,) in collect_values(docs, "doc_id")
        )

    assert Counter(row[0] for row in rows) - ids_by_stage["quality"] == Counter(
        range(100, 140)
    )
    assert ids_by_stage["quality"] - ids_by_stage["near_duplicates"] == Counter(
        [2, 200, 201, 403]
    )
    assert ids_by_stage["near_duplicates"] - ids_by_stage["decontamination"] == Counter(
        [300]
    )
    assert set(ids_by_stage["mixing"]) == set(ids_by_stage["decontamination"])
    assert set(ids_by_stage["mixing"].values()) == {1, 2}
    assert ids_by_stage["tokens"] == ids_by_stage["mixing"]
    starts, lengths = zip(*collect_values(docs, "start", "n_tokens"))
    assert list(starts) == [0, *accumulate(lengths[:-1])]


def test_empty_inputs(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(
        spark, write_input_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
