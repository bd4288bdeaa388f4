"""Write a corpus as a single packed stream of token ids, and read it back.

The stream is split into shards, one file each, and each shard into segments of a few megabytes of
text. The files are Parquet, so they use Spark's commit protocol on any file system. Each row is one
segment:

    shard, first_token   the segment's shard, and its token offset within that shard
    doc_ids, lengths     its document ids, and the token count of each document
    blocks               the token ids in patched frame-of-reference blocks; see ``packing``
    block_starts         the offset of each block, for random access to any token
"""

import re
import string
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtside.llm.batches import (
    to_binary_array,
    limit_batch_size,
    lengths_to_offsets,
    split_words,
)
from courtside.llm.documents import text_or_empty
from courtside.llm.packing import BLOCK_VALUES, pack_blocks, unpack_blocks
from courtside.operators.relational import broadcast_if_small
from courtside.session import unless_set
from courtside.workspace import materialize_with_count

_SEGMENT_SCHEMA = (
    "shard int, first_token bigint, doc_ids array<bigint>, lengths array<bigint>,"
    " block_starts array<bigint>, blocks binary"
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
# Rows are large and already packed. Small row groups keep a reader's batches small.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
_SEGMENT_BYTES = 4 << 20
_PROBE_TEXT = f" It's  half,time. 42 to 1... {string.ascii_lowercase} Été"
_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 256


def _split_at_punctuation(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, "([a-z])([.,])", r"\1 \2")


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    """Tokenize the words, returning one binary value of token ids per word."""
    ids, counts = [], []
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = (
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoded = tokenizer.encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoded.ids
        counts.append(
            np.bincount(np.array(encoded.word_ids, int), minlength=len(chunk))
        )
    lengths = np.concatenate(counts) if counts else []
    return to_binary_array(np.array(ids, np.uint32), lengths_to_offsets(lengths))


class Encoder:
    """Encodes texts as token ids, with a per-word cache where the tokenizer allows it.

    Some tokenizers drop whitespace, split words at periods and commas, and pass lowercase ASCII
    words to their model unchanged. They encode a word independently of its context, so each
    distinct word is encoded once and cached. Other tokenizers are run on the full texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._bare_model = Tokenizer(self._tokenizer.model)
        self._forget()
        self.by_word = self._treats_words_alone()

    def _treats_words_alone(self) -> bool:
        def pre_tokenize(texts: pa.Array) -> list[str]:
            pre_tokens = self._tokenizer.pre_tokenizer.pre_tokenize_str(
                texts[0].as_py()
            )
            return [pre_token for pre_token, _ in pre_tokens]

        probe = pa.array(
            [_PROBE_TEXT.replace(" ", separator) for separator in string.whitespace]
        )
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            self._tokenizer.pre_tokenizer is not None
            and pre_tokenize(probe) == pre_tokenize(_split_at_punctuation(probe))
            and all(
                re.fullmatch(r"[<\[][^\s.,]*[>\]]", token.content)
                for token in added_tokens
            )
            and all(map(np.array_equal, self._by_text(probe), self._by_word(probe)))
        )

    def _forget(self) -> None:
        self._known_words, self._known_ids = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, with per-text offsets."""
        return self._by_word(texts) if self.by_word else self._by_text(texts)

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, lengths_to_offsets([len(encoding) for encoding in encodings])

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(_split_at_punctuation(texts))
        if self._known_words.nbytes + self._known_ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        # Dictionary encoding preserves first-occurrence order, so cached words keep their indices.
        num_cached = len(self._known_words)
        merged = pa.concat_arrays(
            [self._known_words, words.vocabulary]
        ).dictionary_encode()
        self._known_words = merged.dictionary
        new_ids = self._learn(merged.dictionary[num_cached:])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        _, offsets_buffer, data = (
            self._known_ids.take(merged.indices[num_cached:])
            .take(words.codes)
            .buffers()
        )
        offsets = (
            np.frombuffer(offsets_buffer, np.int32)[words.offsets].astype(np.int64) // 4
        )
        return np.frombuffer(data or b"", np.uint32, offsets[-1]), offsets

    def _learn(self, words: pa.Array) -> pa.Array:
        is_ascii_lower = pc.match_substring_regex(words, r"\A[a-z]+\z")
        ids = words.cast(pa.binary())
        for tokenizer, mask in (
            (self._bare_model, is_ascii_lower),
            (self._tokenizer, pc.invert(is_ascii_lower)),
        ):
            ids = pc.replace_with_mask(
                ids, mask, _encode_words(tokenizer, words.filter(mask))
            )
        return ids


def _encode_segments(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder, token_offset = None, 0
    for batch in limit_batch_size(batches, _SEGMENT_BYTES):
        encoder = encoder or Encoder(definition)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        blocks, block_starts = pack_blocks(ids)
        yield pa.record_batch(
            {
                "shard": batch["shard"][:1],
                "first_token": [token_offset],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "lengths": [np.diff(offsets) + 1],
                "block_starts": [block_starts],
                "blocks": [blocks.tobytes()],
            }
        )
        token_offset += len(ids)


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_bytes: int = 64 << 20,
) -> None:
    """Write each text's token ids followed by ``end_id``, in ascending ``doc_id`` order.

    ``tokenizer_file`` is a JSON definition for the tokenizers library; no special tokens are added
    and nothing is truncated. ``path`` must not exist. A shard holds about ``shard_bytes`` of text.
    An empty text is written as just ``end_id``. Null document ids sort first. Rows are not
    deduplicated; different texts with the same ``doc_id`` are ordered by their hash.
    """
    spark = docs_df.sparkSession
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    texts_df = docs_df.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    total_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = max(
        ceil(total_bytes / shard_bytes), spark.sparkContext.defaultParallelism
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    segments_df = (
        texts_df.repartitionByRange(num_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("shard", F.spark_partition_id())
        .mapInArrow(
            partial(_encode_segments, definition=definition, end_id=end_id),
            _SEGMENT_SCHEMA,
        )
    )
    with unless_set(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": _SEGMENT_BYTES}
    ):
        segments_df.write.options(**_WRITE_OPTIONS).parquet(path)


def _decode_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, doc_ids, lengths, block_starts, blocks in zip(*batch.columns):
            data = np.frombuffer(blocks.as_buffer(), np.uint8)
            ids = unpack_blocks(data, block_starts.values.to_numpy()).astype(
                "<u4", copy=False
            )
            offsets = lengths_to_offsets(lengths.values.to_numpy())
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": lengths.values,
                    "ids": to_binary_array(ids, offsets),
                }
            )


def _read_segments_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the segments and add ``start``, each segment's token offset in the whole stream."""
    segments_df = spark.read.schema(_SEGMENT_SCHEMA).parquet(path)
    lengths_df = segments_df.select("shard", F.explode("lengths").alias("length"))
    shard_sizes_df = lengths_df.groupBy("shard").agg(F.sum("length").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_offsets_df = broadcast_if_small(
        *materialize_with_count(
            shard_sizes_df.select("shard", shard_offset.alias("before"))
        )
    )
    start = F.col("before") + F.col("first_token")
    return segments_df.join(shard_offsets_df, "shard").withColumn("start", start)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` is binary: little-endian unsigned 32-bit integers, readable with ``numpy.frombuffer``.
    """
    return (
        _read_segments_with_offsets(spark, path)
        .select("start", "doc_ids", "lengths", "block_starts", "blocks")
        .mapInArrow(_decode_documents, _DOCUMENT_SCHEMA)
    )


def _decode_token_range(
    batches: Iterable[pa.RecordBatch], start: int, stop: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment_start, segment_end, block_starts, blocks in zip(*batch.columns):
            low = max(start, segment_start.as_py())
            high = min(stop, segment_end.as_py())
            first_block, offset_in_block = divmod(
                low - segment_start.as_py(), BLOCK_VALUES
            )
            num_blocks = ceil((offset_in_block + high - low) / BLOCK_VALUES)
            data = np.frombuffer(blocks.as_buffer(), np.uint8)
            ids = unpack_blocks(
                data,
                block_starts.values.to_numpy()[first_block : first_block + num_blocks],
            ).astype("<u4")
            yield pa.record_batch(
                {"start": [low], "ids": [ids[offset_in_block:][: high - low].tobytes()]}
            )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at stream offsets ``[start, stop)``, for example for one training step.

    Each row has the ``start`` offset and binary ``ids`` of one segment's overlap with the range.
    Only overlapping shards are loaded, and only overlapping blocks are unpacked. An empty range
    returns no rows.
    """
    end = F.aggregate("lengths", F.col("start"), lambda total, length: total + length)
    overlaps = F.greatest("start", F.lit(start)) < F.least("end", F.lit(stop))
    segments_df = (
        _read_segments_with_offsets(spark, path).withColumn("end", end).filter(overlaps)
    )
    first_shard, last_shard = segments_df.agg(F.min("shard"), F.max("shard")).first()
    return (
        segments_df.filter(
            F.col("shard").between(F.lit(first_shard), F.lit(last_shard))
        )
        .select("start", "end", "block_starts", "blocks")
        .mapInArrow(
            partial(_decode_token_range, start=start, stop=stop),
            "start bigint, ids binary",
        )
    )
