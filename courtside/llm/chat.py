"""Reconstruct conversations from event logs and render them for fine-tuning.

Each event has ``conv_id``, ``turn`` and ``message_id``, which identify a message and its position,
``seq``, which orders the events of that message, and ``kind``, ``role`` and ``text``:

- ``message`` and ``edit`` set the text, and ``delta`` appends a streamed chunk.
- ``regenerate`` clears the accumulated text, and ``delete`` removes the message.

Each message is rendered as ``<|im_start|>role``, a newline, its text, ``<|im_end|>`` and a newline.
Every ``<|`` in the text is escaped with a backslash so it cannot be mistaken for a turn delimiter.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from courtside.llm.batches import limit_batch_size
from courtside.llm.documents import text_or_empty
from courtside.operators.relational import has_conflicting_values
from courtside.operators.skew import join_skew_aware
from courtside.workspace import materialize_with_count

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

_LAST_SECTION = 2**63 - 1
_MAX_BATCH_CHARS = 1 << 20
_PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "is_whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class Message(NamedTuple):
    role: str
    text: str


def escape(text: str) -> str:
    return re.sub(r"<(?=\\*\|)", r"<\\", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(?=\\*\|)", "<", text)


def parse_messages(formatted_text: str) -> Iterator[Message]:
    """Parse a rendered conversation losslessly back into its original messages."""
    for turn in formatted_text.split(TURN_END)[:-1]:
        role, _, text = turn.removeprefix(TURN_START).partition("\n")
        yield Message(unquote(role), unescape(text))


def _resolve_message_state(events: Iterable[dict]) -> Message | None:
    """Replay sorted events into a message's final state, or None if deleted or never created."""
    role, chunks = "", None
    for (_, kind, event_role, text), _ in groupby(
        events, itemgetter("seq", "kind", "role", "text")
    ):
        role = event_role or role
        if kind in ("message", "edit"):
            chunks = [text]
        elif kind == "delta":
            chunks = chunks or []
            chunks.append(text)
        elif kind == "regenerate":
            chunks = []
        elif kind == "delete":
            chunks = None
    return None if chunks is None else Message(role, "".join(chunks))


def _render_messages(
    messages: Iterable[Message], is_whole: bool, loss_role: str, max_chars: int
) -> Iterator[dict]:
    """Render messages into parts, splitting at a turn boundary once ``max_chars`` is reached."""
    turns, spans, length = [], [], 0
    for role, text in messages:
        if length >= max_chars:
            yield {"text": "".join(turns), "loss_spans": spans, "is_whole": False}
            turns, spans, length, is_whole = [], [], 0, False
        header = f"{TURN_START}{quote(role)}\n"
        body = escape(text)
        if role == loss_role:
            spans.append(
                {"start": length + len(header), "end": length + len(header) + len(body)}
            )
        turns.append(header + body + TURN_END)
        length += len(turns[-1])
    if turns:
        yield {"text": "".join(turns), "loss_spans": spans, "is_whole": is_whole}


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in limit_batch_size(batches):
        yield from batch.to_pylist()


def _rows_to_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffered_rows, char_count = [], 0
    for row in rows:
        buffered_rows.append(row)
        char_count += sum(
            len(value) for value in row.values() if isinstance(value, str)
        )
        if char_count >= _MAX_BATCH_CHARS:
            yield pa.RecordBatch.from_pylist(buffered_rows, schema)
            buffered_rows, char_count = [], 0
    if buffered_rows:
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def _replay_events(
    events: Iterable[dict], loss_role: str, max_chars: int
) -> Iterator[dict]:
    sections = groupby(events, itemgetter("conv_id", "section", "is_whole"))
    for (conv_id, section, is_whole), section_events in sections:
        messages = (
            _resolve_message_state(history)
            for _, history in groupby(section_events, itemgetter("turn", "message_id"))
        )
        parts = _render_messages(filter(None, messages), is_whole, loss_role, max_chars)
        for part_index, part in enumerate(parts):
            yield {"conv_id": conv_id, "section": section, "part": part_index, **part}


def format_conversations(
    events: DataFrame,
    loss_role: str = "assistant",
    section_turns: int = 1024,
    max_part_chars: int = 1 << 22,
) -> DataFrame:
    """Replay an event log into its final messages and render them with a loss mask.

    Returns ``conv_id``, ``section``, ``part``, ``text`` and ``loss_spans``, the code point ranges
    of the ``loss_role`` message bodies. A typical conversation produces one row with ``is_whole``
    set. Very large ones are partitioned into sections of ``section_turns`` turns, then split at a
    turn boundary once ``max_part_chars`` is reached. Order by section and part to reassemble them.

    Exact duplicate events are applied once, and remaining ties in ``seq`` are broken by kind, role
    and text. A null ``seq`` sorts first and a null ``turn`` last. Messages within a turn are ordered
    by ``message_id``. Null ids are treated as regular key values. Each message takes the last role
    specified for it, defaulting to an empty string. Events with a null or unknown kind leave the
    text unchanged. Conversations with no remaining messages are dropped.
    """
    section = F.coalesce(F.floor(F.col("turn") / section_turns), F.lit(_LAST_SECTION))
    event_log_df = events.select(
        F.col("conv_id").cast("bigint"),
        section.alias("section"),
        *("turn", "message_id", "seq", "kind", "role"),
        text_or_empty().alias("text"),
    )
    keyed_df = event_log_df.withColumn("key", F.struct("conv_id"))
    split_keys_df = (
        keyed_df.groupBy("key")
        .agg(has_conflicting_values("section").alias("is_split"))
        .where("is_split")
    )
    flagged_df = join_skew_aware(
        keyed_df, *materialize_with_count(split_keys_df), ["key"], ["section"], "left"
    )
    replay = partial(_replay_events, loss_role=loss_role, max_chars=max_part_chars)
    return (
        flagged_df.select(*event_log_df.columns, F.isnull("is_split").alias("is_whole"))
        .repartition("conv_id", "section")
        .sortWithinPartitions(*event_log_df.columns)
        .mapInArrow(
            lambda batches: _rows_to_batches(replay(_rows(batches)), _PART_SCHEMA),
            from_arrow_schema(_PART_SCHEMA),
        )
    )


def _compute_digests(rows: Iterable[dict]) -> Iterator[dict]:
    for conv_id, parts in groupby(rows, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = {
            "conv_id": conv_id,
            "n_turns": 0,
            "loss_chars": 0,
            "formatted_chars": 0,
        }
        for part in parts:
            totals["formatted_chars"] += len(part["text"])
            for role, text in parse_messages(part["text"]):
                totals["n_turns"] += 1
                turns_hash.update(f"{role}\n{text}\n".encode())
            for span in part["loss_spans"]:
                loss_text = unescape(part["text"][span["start"] : span["end"]])
                totals["loss_chars"] += len(loss_text)
                loss_hash.update(loss_text.encode())
        yield {
            **totals,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }


def audit_conversations(formatted_df: DataFrame) -> DataFrame:
    """Parse rendered conversations and compute checksums of their turns and loss span text.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over newline-terminated roles and texts),
    ``loss_chars``, ``loss_sha256`` and ``formatted_chars``. Unsplit conversations are processed
    without a shuffle. SHA-256 cannot be parallelized, so the parts of a split conversation are
    shuffled to one task and streamed in order.
    """
    parts_df = formatted_df.select(*_PART_SCHEMA.names)
    split_parts_df = (
        parts_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
    )
    whole_digests_df, split_digests_df = (
        df.mapInArrow(
            lambda batches: _rows_to_batches(
                _compute_digests(_rows(batches)), _DIGEST_SCHEMA
            ),
            from_arrow_schema(_DIGEST_SCHEMA),
        )
        for df in (parts_df.where("is_whole"), split_parts_df)
    )
    return whole_digests_df.union(split_digests_df)
