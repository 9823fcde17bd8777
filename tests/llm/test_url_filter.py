import datetime
import random

import pytest

from partwise.llm.url_filter import ACTIONS, ENTRY_SCHEMA, classify_captures
from tests.llm.corpus import create_df, with_conflicting_columns

# All hosts and filter lists in these tests are synthetic.
SCHEMA = "page_id long, url string, fetched_at timestamp"


def day(offset):
    start = datetime.datetime(2024, 1, 1, tzinfo=datetime.UTC)
    return None if offset is None else start + datetime.timedelta(offset)


def run_url_filter(spark, captures, entries, **options):
    captures = create_df(
        spark,
        [(page_id, url, day(fetch_day)) for page_id, url, fetch_day in captures],
        SCHEMA,
    )
    entries = create_df(
        spark,
        [(*entry[:3], day(entry[3]), day(entry[4])) for entry in entries],
        ENTRY_SCHEMA,
    )
    return classify_captures(
        with_conflicting_columns(captures), with_conflicting_columns(entries), **options
    ).collect()


def reference_verdict(url, fetch_day, entries):
    host, _, path = url.partition("/")
    latest_entries = {}
    for entry in sorted(
        entries, key=lambda e: (e[3], ACTIONS.index(e[2]), e[4] or 10**9)
    ):
        if entry[3] <= fetch_day:
            latest_entries[entry[:2]] = entry
    matches = [(0, 0, "unlisted")]
    for _, pattern, action, _, expiry in latest_entries.values():
        domain, _, prefix = pattern.partition("/")
        matches_url = f".{host}".endswith(f".{domain}") and (
            not prefix or f"{path}/".startswith(f"{prefix}/")
        )
        if (
            matches_url
            and action != "remove"
            and (expiry is None or fetch_day < expiry)
        ):
            matches.append((len(domain), len(prefix), action))
    return max(matches)[2]


@pytest.mark.parametrize("slice_rows", [5, 100_000])
def test_verdicts_match_reference_implementation(spark, slice_rows):
    rng = random.Random(slice_rows)
    hosts = ["hot.test"] * 4 + ["a.hot.test", "b.a.hot.test", "shot.test", "other.test"]

    def generate_url():
        return rng.choice(hosts) + rng.choice(["", "", "/x", "/x/y", "/xy"])

    entries = [
        (
            rng.choice("pq"),
            generate_url(),
            rng.choice(ACTIONS),
            rng.randrange(80),
            rng.choice([None, rng.randrange(1, 100)]),
        )
        for _ in range(120)
    ]
    captures = [
        (page_id, generate_url(), rng.randrange(-5, 110)) for page_id in range(1500)
    ]
    actual = {
        row.page_id: row.verdict
        for row in run_url_filter(spark, captures, entries, slice_rows=slice_rows)
    }
    assert actual == {
        page_id: reference_verdict(url, fetch_day, entries)
        for page_id, url, fetch_day in captures
    }
    assert set(actual.values()) == {"allow", "block", "unlisted"}


def test_url_normalization_time_boundaries_and_invalid_rows(spark):
    entries = [
        ("l", "Bad.test", "BLOCK", 10, 20),
        ("l", "bad.test", "allow", 10, None),
        (None, "https://bad.test/ok/", "allow", None, None),
        ("l", "3.4", "block", 0, None),
        ("l", "[::1]", "block", 0, None),
        ("l", None, "block", 0, None),
        ("l", "good.test", None, 0, None),
    ]
    cases = [
        ("HTTPS://user:pw@WWW.bad.test.:8080/a?b#c", 10, "block"),
        ("http://bad.test?next=/ok", 19, "block"),
        ("http://" + "a." * 20_000 + "bad.test" + "/b" * 20_000, 15, "block"),
        ("http://[::1]:80/", 15, "block"),
        (" bad.test//ok/page ", 15, "allow"),
        ("bad.test", 9, "unlisted"),
        ("bad.test", 20, "unlisted"),
        ("http://bad.test@good.test/", 15, "unlisted"),
        ("http://1.2.3.4/", 15, "unlisted"),
        ("good.test", None, "undated"),
        *((url, 15, "bad_url") for url in (None, "", "http://", "/path", "not a url")),
    ]
    captures = [
        (page_id, url, fetch_day) for page_id, (url, fetch_day, _) in enumerate(cases)
    ] + [(None, "bad.test", 15)] * 2
    rows = sorted(
        run_url_filter(spark, captures, entries),
        key=lambda row: (row.page_id is None, row.page_id),
    )
    assert [row.verdict for row in rows] == [verdict for *_, verdict in cases] + [
        "block"
    ] * 2
    assert all(row.kept == (row.verdict in ("allow", "unlisted")) for row in rows)
    assert (rows[4].rule, rows[4].list_name) == ("bad.test/ok", "")


def test_empty_tables(spark):
    assert run_url_filter(spark, [], [("l", "a.test", "block", 0, None)]) == []
    assert [row.verdict for row in run_url_filter(spark, [(1, "a.test", 0)], [])] == [
        "unlisted"
    ]
