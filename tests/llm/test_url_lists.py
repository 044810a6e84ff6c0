"""Tests for URL blocklists and allowlists. All hosts and lists are fictional."""

import random
from collections import Counter
from datetime import datetime, timedelta

from loadledger.llm.url_lists import drop_blocked, evaluate_captures, validity_intervals
from tests.helpers import collect_multiset, create_df, physical_plan, collect_rows
from tests.llm.corpora import with_conflicting_columns

CAPTURE_SCHEMA = "page_id bigint, url string, fetched_at timestamp_ntz"
LIST_CHANGE_SCHEMA = "list_name string, effect string, pattern string, action string, effective_at timestamp_ntz"


def day(offset):
    return datetime(2024, 3, 1) + timedelta(offset)


def test_builds_validity_intervals_from_change_log(spark):
    days_by_action = {"add": (1, 2, 2, 5, 6), "remove": (0, 3, 4, 5)}
    rows = [
        ("l", "block", "Bad.test/", action, day(n))
        for action in days_by_action
        for n in days_by_action[action]
    ]
    rows += [("l", "block", None, "add", day(1)), ("l", None, "x.test", "add", day(1))]
    rows += [
        ("l", "block", "x.test", None, day(1)),
        ("l", "block", "x.test", "add", None),
    ]

    intervals_df = validity_intervals(create_df(spark, rows, LIST_CHANGE_SCHEMA))

    assert collect_multiset(
        intervals_df.select("entry", "valid_from", "valid_to")
    ) == Counter([("bad.test", day(1), day(3)), ("bad.test", day(6), None)])


def test_block_decisions_match_change_log_replay(spark, many_tasks):
    rng = random.Random(10)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "xa.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    url_lists = [("one", "block"), (None, "block"), ("two", "allow")]
    entries = [
        (*rng.choice(url_lists), rng.choice(hosts), rng.choice(paths))
        for _ in range(300)
    ]
    history = [(*entry, rng.random() < 0.6, rng.randrange(30)) for entry in entries]
    sorted_history = sorted(history, key=lambda change: (change[5], change[4]))
    pages = [
        (n, rng.choice(hosts), rng.choice(paths), rng.randrange(32)) for n in range(600)
    ]

    def replay_changes(host, path, fetch_day):
        entry_states = {
            tuple(entry): not removed
            for *entry, removed, effective_day in sorted_history
            if effective_day <= fetch_day
        }
        active_matches = [
            (domain.count("."), prefix.count("/"), effect == "allow")
            for (_, effect, domain, prefix), is_listed in entry_states.items()
            if is_listed and f".{host}".endswith(f".{domain}")
            if f"{path}/".startswith(f"{prefix}/")
        ]
        return bool(active_matches) and not max(active_matches)[2], len(active_matches)

    changes = [
        (n, e, h + p, "remove" if r else "add", day(t)) for n, e, h, p, r, t in history
    ]
    captures = [
        (n, f"https://{host}{path}", day(fetch_day))
        for n, host, path, fetch_day in pages
    ]
    result_df = evaluate_captures(
        create_df(spark, captures, CAPTURE_SCHEMA),
        create_df(spark, changes, LIST_CHANGE_SCHEMA),
    )

    decisions = sorted(collect_rows(result_df.select("page_id", "blocked", "n_active")))
    assert decisions == [(n, *replay_changes(*page)) for n, *page in pages]
    assert "Python" not in physical_plan(result_df)


def test_normalizes_urls_and_handles_edge_case_captures(spark):
    changes_df = create_df(
        spark, [("l", "block", "bad.test/ads", "add", day(1))], LIST_CHANGE_SCHEMA
    )
    blocked_urls = [
        " HTTP://me:pw@WWW.Bad.Test.:80//ads/x?y#z",
        "bad.test/ads" + "/deep" * 20_000,
    ]
    allowed_urls = [
        "https://bad.test@good.test/ads",
        "https://bad.test/ADS",
        "https://bad.test?/ads",
    ]
    allowed_urls += [
        "https://good.test/bad.test/ads",
        "http://[::1]/ads",
        "::",
        "",
        None,
    ]
    allowed_rows = [(1, url, day(1)) for url in allowed_urls * 2] + [
        (2, blocked_urls[0], None)
    ]
    rows = allowed_rows + [(None, url, day(1)) for url in blocked_urls * 2]
    captures_df = with_conflicting_columns(create_df(spark, rows, CAPTURE_SCHEMA))

    assert collect_multiset(
        evaluate_captures(captures_df, changes_df).select(
            "blocked", "entry", "valid_from"
        )
    ) == {
        (True, "bad.test/ads", day(1)): 4,
        (False, None, None): len(allowed_rows),
    }
    filtered_df = drop_blocked(captures_df, with_conflicting_columns(changes_df))
    assert collect_multiset(filtered_df) == collect_multiset(
        with_conflicting_columns(create_df(spark, allowed_rows, CAPTURE_SCHEMA))
    )


def test_handles_empty_tables(spark):
    captures_df = create_df(spark, [(1, "http://a.test", day(2))], CAPTURE_SCHEMA)
    changes_df = create_df(
        spark, [("l", "block", "a.test", "add", day(1))], LIST_CHANGE_SCHEMA
    )

    assert evaluate_captures(captures_df.limit(0), changes_df).isEmpty()
    assert collect_rows(
        evaluate_captures(captures_df, changes_df.limit(0)).select("blocked")
    ) == [(False,)]
