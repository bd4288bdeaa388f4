"""Profile the JSON paths and types in the documents to detect schema drift.

The traversal has no fixed depth or schema, so Spark expressions cannot do it in one pass. Each
task deduplicates bodies within a batch, traverses them, and emits weighted partial counts.
Most bodies are distinct, so deduplicating them globally first would only add memory pressure.
"""

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.operators.relational import sums

_FIELD_KEY = ["sport", "json_path", "json_type"]
_PARTIAL_COUNTS_SCHEMA = (
    "sport string, json_path string, json_type string,"
    " occurrences bigint, documents bigint, first_seen bigint, last_seen bigint"
)
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}


def profile_fields(docs: DataFrame) -> DataFrame:
    """Compute counts and first/last seen times for each path and type in JSON object bodies.

    A body nested too deeply to parse (many thousands of levels) raises an error with its snapshot id.
    """

    # Nested functions are serialized by value, so executors do not need to import this package.
    def reject_constant(name: str) -> None:
        raise ValueError(f"{name} is not JSON")

    def count_fields(body: str, snapshot_id: int) -> Counter:
        try:
            root = json.loads(body, parse_int=float, parse_constant=reject_constant)
        except ValueError:
            return Counter()
        except RecursionError:
            raise ValueError(
                f"Snapshot {snapshot_id} nests too deeply to be profiled"
            ) from None
        nodes = [("$", root)] if type(root) is dict else []
        for path, value in nodes:
            if type(value) is dict:
                nodes += [(f"{path}.{key}", member) for key, member in value.items()]
            elif type(value) is list:
                nodes += [(f"{path}[]", element) for element in value]
        return Counter([(path, type(value)) for path, value in nodes[1:]])

    def deduplicate_bodies(batch: pd.DataFrame) -> pd.DataFrame:
        aggregations = {
            "copies": ([], "count_all"),
            "snapshot_id": ("snapshot_id", "min"),
            "first_seen": ("seen", "min"),
            "last_seen": ("seen", "max"),
        }
        bodies = pa.Table.from_pandas(batch, nthreads=1).replace_schema_metadata()
        deduplicated = bodies.group_by(["sport", "body"], use_threads=False).aggregate(
            [*aggregations.values()]
        )
        return deduplicated.rename_columns(["sport", "body", *aggregations]).to_pandas(
            use_threads=False
        )

    def profile_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            occurrences, docs_by_field = Counter(), {}
            for doc in deduplicate_bodies(batch).itertuples(index=False):
                for field, count in count_fields(doc.body, doc.snapshot_id).items():
                    occurrences[doc.sport, field] += count * doc.copies
                    docs_by_field.setdefault((doc.sport, field), []).append(doc)
            if docs_by_field:
                yield pd.DataFrame(
                    (
                        sport,
                        path.encode(errors="replace").decode(),
                        _JSON_TYPES[value_type],
                        occurrences[sport, (path, value_type)],
                        sum(doc.copies for doc in field_docs),
                        min(doc.first_seen for doc in field_docs),
                        max(doc.last_seen for doc in field_docs),
                    )
                    for (sport, (path, value_type)), field_docs in docs_by_field.items()
                )

    return (
        docs.where(F.col("body").isNotNull())
        .select(
            "sport", "body", "snapshot_id", F.unix_micros("fetched_at").alias("seen")
        )
        .mapInPandas(profile_batches, _PARTIAL_COUNTS_SCHEMA)
        .groupBy(*_FIELD_KEY)
        .agg(
            *sums("occurrences", "documents"),
            F.timestamp_micros(F.min("first_seen")).alias("first_seen_at"),
            F.timestamp_micros(F.max("last_seen")).alias("last_seen_at"),
        )
    )
