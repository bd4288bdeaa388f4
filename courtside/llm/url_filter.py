"""Evaluate each web capture against the blocklist and allowlist as of its fetch time.

The list is a change log of entries with ``pattern``, ``action``, ``dated_at`` and ``expires_at``.
A pattern is a host with an optional path, such as ``example.com/forum``. It matches that host and
its subdomains, and that path and its subpaths. An entry is valid until it expires or a later entry
for the same pattern supersedes it. Matching ignores the scheme, user info, port, query and
fragment, and hosts are case-insensitive.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.documents import join_lookup
from courtside.llm.ordering import with_preceding_aggregate
from courtside.operators.skew import join_skew_aware
from courtside.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Valid actions in ascending priority, which breaks ties on the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_EARLIEST, _LATEST = -(2**63), 2**63 - 1
_URL_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/\\?#]*@)?([^/\\?#\s]*)([^?#]*)"
)


def _host_labels(url_col: str) -> Column:
    host = F.regexp_replace(F.regexp_extract(url_col, _URL_PATTERN, 1), r":\d*$", "")
    return F.array_remove(F.split(F.lower(host), r"\."), "")


def _path_segments(url_col: str) -> Column:
    """Return the decoded path segments, dropping empty ones and resolving ``.`` and ``..``."""
    path = F.rtrim(F.regexp_extract(url_col, _URL_PATTERN, 2))
    # Escape plus signs, which url_decode reads as spaces, and bare percent signs, which it rejects.
    escaped = F.regexp_replace(
        F.regexp_replace(path, r"%(?!\p{XDigit}{2})", "%25"), r"\+", "%2B"
    )
    decoded = F.url_decode(escaped)
    segments = F.array_remove(F.array_remove(F.split(decoded, r"[/\\]"), ""), ".")

    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return F.when(segment == "..", parent).otherwise(F.array_append(acc, segment))

    resolved = F.aggregate(segments, F.array().cast("array<string>"), resolve_segment)
    return F.when(decoded.contains(".."), resolved).otherwise(segments)


def _to_micros(col_name: str, default: int) -> Column:
    return F.coalesce(F.unix_micros(F.col(col_name).cast("timestamp")), F.lit(default))


def _to_timestamp(micros: Column) -> Column:
    return F.when(~micros.isin(_EARLIEST, _LATEST), F.timestamp_micros(micros))


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Return the intervals in which each normalized ``pattern`` had a block or allow ``action``.

    ``valid_from`` is inclusive, ``valid_to`` is exclusive, and null means unbounded. A pattern's
    intervals never overlap. An undated entry has no lower bound. Among otherwise identical entries,
    the latest expiry wins. Entries without a host or a known action are ignored.
    """
    labels = _host_labels("pattern")
    segments = _path_segments("pattern")
    action_rank = F.array_position(
        F.lit(list(ACTIONS)), F.lower(F.trim("action"))
    ).cast("int")
    changes = materialize(
        entries.filter((F.size(labels) > 0) & (action_rank > 0))
        .groupBy(
            F.concat_ws("/", F.array_join(labels, "."), segments).alias("pattern"),
            _to_micros("dated_at", _EARLIEST).alias("start"),
        )
        .agg(
            F.max(
                F.struct(
                    action_rank.alias("rank"),
                    _to_micros("expires_at", _LATEST).alias("expiry"),
                )
            ).alias("entry")
        )
    )
    with_next_start = with_preceding_aggregate(
        changes, "next_start", F.min, F.col("start"), ["pattern"], [F.desc("start")]
    )
    action = F.element_at(F.lit(list(ACTIONS)), F.col("entry.rank"))
    end = F.least("next_start", "entry.expiry")
    return with_next_start.filter((action != "remove") & (F.col("start") < end)).select(
        "pattern",
        action.alias("action"),
        _to_timestamp(F.col("start")).alias("valid_from"),
        _to_timestamp(end).alias("valid_to"),
    )


def _pattern_depth(pattern_col: str) -> Column:
    """Return the host label and path segment counts, which order patterns by specificity."""
    host = F.substring_index(pattern_col, "/", 1)
    return F.array(F.size(F.split(host, r"\.")), F.size(F.split(pattern_col, "/")) - 1)


def _build_probes(captures: DataFrame, depths: list[list[int]]) -> DataFrame:
    """Explode each distinct capture into its candidate patterns at the given ``depths``."""
    label_count = F.col("depth")[0]
    segment_count = F.col("depth")[1]
    host = F.array_join(F.slice("labels", -label_count, label_count), ".")
    listed_depths = F.lit([list(depth) for depth in depths]).cast("array<array<int>>")
    return (
        captures.select("url", "fetched_at")
        .distinct()
        .select(
            F.struct("url", "fetched_at").alias("key"),
            _to_micros("fetched_at", _LATEST).alias("at"),
            _host_labels("url").alias("labels"),
            _path_segments("url").alias("segments"),
        )
        .withColumn("depth", F.explode(listed_depths))
        .filter(
            (label_count <= F.size("labels")) & (segment_count <= F.size("segments"))
        )
        .withColumn(
            "pattern", F.concat_ws("/", host, F.slice("segments", 1, segment_count))
        )
        .select("key", "at", "pattern")
    )


def _prefilter_probes(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Drop probes whose pattern was never listed, using a semi join on the pattern hash.

    False positives from hash collisions are harmless because they match no entry later.
    """
    pattern_hash = F.xxhash64("pattern").alias("hash")
    hashes_with_count = materialize_with_count(
        intervals.select(pattern_hash).distinct()
    )
    hashed_probes = probes.select("*", pattern_hash)
    return join_skew_aware(
        hashed_probes, *hashes_with_count, ["hash"], ["key"], "left_semi"
    ).drop("hash")


def _join_as_of(probes: DataFrame, intervals: DataFrame) -> DataFrame:
    """Add the ``entry`` valid at each probe's timestamp, dropping unmatched probes.

    Probes and intervals are unioned into one timeline, so the join costs a sort regardless of how
    many captures a host has or how often its entries changed.
    """
    interval_starts = intervals.select(
        "pattern",
        _to_micros("valid_from", _EARLIEST).alias("at"),
        F.struct("valid_from", "valid_to", "action", "pattern").alias("opened"),
    )
    timeline = probes.unionByName(interval_starts, allowMissingColumns=True)
    # An interval start has a null key, so it sorts before probes with the same timestamp.
    merged = with_preceding_aggregate(
        timeline, "entry", F.max, F.col("opened"), ["pattern"], ["at", "key"]
    )
    is_expired = F.col("at") >= F.unix_micros("entry.valid_to")
    return merged.filter(
        F.isnotnull("key") & F.isnotnull("entry") & ~is_expired.eqNullSafe(True)
    )


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add the matching entry and a ``blocked`` flag to each capture (``url``, ``fetched_at``).

    Among entries valid at ``fetched_at``, the longest host wins, then the longest path, so an allow
    entry can exempt part of a blocked site. ``pattern``, ``action``, ``valid_from`` and
    ``valid_to`` are null if nothing matches, as for a null or hostless URL. A capture without a
    timestamp matches only open-ended entries. Duplicate captures are preserved.
    """
    intervals, metrics = materialize_with_metrics(
        build_validity_intervals(entries),
        depths=F.collect_set(_pattern_depth("pattern")),
    )
    probes = materialize(
        _prefilter_probes(_build_probes(captures, metrics["depths"]), intervals)
    )
    most_specific_entry = F.max_by("entry", _pattern_depth("pattern")).alias("entry")
    matches = _join_as_of(probes, intervals).groupBy("key").agg(most_specific_entry)
    joined, lookup_col = join_lookup(
        captures, F.struct("url", "fetched_at"), matches, fixed_width=False
    )
    entry_cols = {
        field: F.col(lookup_col)["entry"][field] for field in intervals.columns
    }
    return joined.withColumns(
        {**entry_cols, "blocked": entry_cols["action"].eqNullSafe("block")}
    ).drop(lookup_col)
