"""Helpers for building small synthetic test corpora."""

import random
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Names of the operators' intermediate columns, plus one name that requires quoting.
COLLIDING_COLUMN_NAMES = (
    *(
        "key",
        "found",
        "found_",
        "words",
        "terms",
        "position",
        "window",
        "hash",
        "size",
        "weight",
    ),
    *(
        "count",
        "copies",
        "node",
        "root",
        "group",
        "label",
        "draw",
        "spans",
        "section",
        "entry",
    ),
    *("row", "copy", "origin", "class_id", "_salt", "_slice", "_value", "a.b"),
)


def make_dataframe(
    spark: SparkSession, schema_ddl: str, rows: list[tuple]
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return make_dataframe(spark, "doc_id bigint, text string, source string", rows)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in COLLIDING_COLUMN_NAMES})


def colliding_columns_preserved(rows: list[dict]) -> bool:
    return bool(rows) and all(
        row[name] == "mine" for row in rows for name in COLLIDING_COLUMN_NAMES
    )


def random_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    return ["".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(count)]


def prose(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced by new ones."""
    words = text.split()
    for index, word in zip(
        random.Random(seed).sample(range(len(words)), num_replacements),
        random_words(seed, num_replacements),
    ):
        words[index] = f"new{word}"
    return " ".join(words)


def stored_rows(directory: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(directory, f"{table_name}.parquet")).to_pylist()


def plan_text(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
