"""Tests for URL filtering. All hosts and blocklist entries are synthetic."""

import random
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from courtside.llm import url_filter
from tests.comparing import collect_rows, collect_values
from tests.llm.corpus import (
    colliding_columns_preserved,
    make_dataframe,
    with_colliding_columns,
)


def day_offset_to_timestamp(day_offset: int | None) -> datetime | None:
    return (
        None
        if day_offset is None
        else datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=day_offset)
    )


def create_entries_df(spark, rows):
    entries = [
        (pattern, action, day_offset_to_timestamp(start), day_offset_to_timestamp(end))
        for pattern, action, start, end in rows
    ]
    schema = "pattern string, action string, dated_at timestamp, expires_at timestamp"
    return with_colliding_columns(make_dataframe(spark, schema, entries))


def create_captures_df(spark, rows):
    captures = [
        (page_id, url, day_offset_to_timestamp(day))
        for page_id, (url, day, *_) in enumerate(rows)
    ]
    return with_colliding_columns(
        make_dataframe(spark, "page_id int, url string, fetched_at timestamp", captures)
    )


def test_builds_non_overlapping_validity_intervals(spark):
    entries = [
        ("A.test", "block", None, None),
        ("https://a.test/", "remove", 2, None),
        ("a.test", "allow", 4, None),
        ("a.test", " Block", 4, 5),
        ("a.test", "block", 4, 6),
        ("a.test", "block", 4, 6),
        ("a.test", "allow", 8, None),
        ("b.test", "block", 3, 3),
        ("a.test", "ponder", 9, None),
        ("a.test", None, 9, None),
        (None, "block", 1, None),
        ("/no/host", "block", 1, None),
    ]
    intervals_df = url_filter.build_validity_intervals(
        create_entries_df(spark, entries)
    )
    assert collect_values(
        intervals_df, "valid_from", "valid_to", "action", "pattern"
    ) == [
        (None, day_offset_to_timestamp(2), "block", "a.test"),
        (day_offset_to_timestamp(4), day_offset_to_timestamp(6), "block", "a.test"),
        (day_offset_to_timestamp(8), None, "allow", "a.test"),
    ]


def test_block_decisions_match_hand_computed_cases(spark):
    entries = [
        ("bad.test", "block", 10, None),
        ("bad.test", "remove", 20, None),
        ("bad.test/ok", "allow", 15, None),
        ("good.test/ads", "block", 0, None),
    ]
    cases = [
        ("http://bad.test/", 9, False),
        ("http://bad.test/", 10, True),
        ("http://bad.test/", 10, True),
        ("http://bad.test/", 20, False),
        ("http://bad.test/", None, False),
        (" HTTPS://good.test@WWW.Bad.Test.:8080?q=1", 12, True),
        ("http://notbad.test/", 12, False),
        ("http://bad.test.good.test/?u=@bad.test", 12, False),
        ("http://m.bad.test/ok/page", 14, True),
        ("http://m.bad.test/ok/page", 15, False),
        ("http://bad.test/ok/../page", 15, True),
        ("good.test//%61ds/./banner#top", None, True),
        ("http://good.test/adsense", 1, False),
        ("http://good.test/ads/100%", 1, True),
        ("http://good.test/%61ds/100%", 1, True),
        ("http://good.test/ads" + "/deep" * 50_000, 1, True),
        ("http://[::1]:80/ads", 1, False),
        ("", 12, False),
        (None, 12, False),
    ]
    captures_df = create_captures_df(spark, cases).withColumn(
        "blocked", F.lit("replaced")
    )
    results = collect_rows(
        url_filter.evaluate_captures(
            captures_df, create_entries_df(spark, entries)
        ).orderBy("page_id")
    )
    assert [row["blocked"] for row in results] == [blocked for *_, blocked in cases]
    assert colliding_columns_preserved(results)
    assert [
        results[9][name] for name in ("pattern", "action", "valid_from", "valid_to")
    ] == [*("bad.test/ok", "allow", day_offset_to_timestamp(15), None)]


def test_hot_host_with_long_history_matches_blocklist_replay(spark, as_if_huge):
    rng = random.Random(1)
    patterns_by_precedence = ["w.hot.test/a", "w.hot.test", "hot.test/a", "hot.test"]
    entries = [
        (pattern, rng.choice(url_filter.ACTIONS), day, rng.choice([None, day + 2]))
        for pattern in patterns_by_precedence
        for day in sorted(rng.sample(range(300), 60))
    ]
    cases = [
        (rng.choice(patterns_by_precedence), rng.randrange(300)) for _ in range(600)
    ]

    def compute_expected_action(url: str, day: int) -> str | None:
        for pattern in (
            pattern for pattern in patterns_by_precedence if pattern in url
        ):
            for _, action, _, end in [
                e for e in entries if e[0] == pattern and e[2] <= day
            ][-1:]:
                if action != "remove" and (end is None or day < end):
                    return action
        return None

    result_df = url_filter.evaluate_captures(
        create_captures_df(spark, cases), create_entries_df(spark, entries)
    )
    expected = [
        (page_id, compute_expected_action(*case)) for page_id, case in enumerate(cases)
    ]
    assert collect_values(result_df, "page_id", "action") == expected


def test_empty_inputs(spark):
    captures_df = create_captures_df(spark, [("a.test", 1)])
    entries_df = create_entries_df(spark, [("a.test", "block", 0, None)])
    assert url_filter.evaluate_captures(captures_df.limit(0), entries_df).isEmpty()
    assert collect_values(
        url_filter.evaluate_captures(captures_df, entries_df.limit(0)), "blocked"
    ) == [(False,)]
