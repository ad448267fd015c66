"""Tests that approximate queries match exact results within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from shoptrail.operators import sketches
from shoptrail.plans import estimates
from shoptrail.settings import FUNNEL
from shoptrail.sources.stored import StoredTable
from tests.support import ShopRows, assert_rows_equal, group, collect_rows, write_shop


@pytest.fixture(params=["sample_shop", "awkward_shop", "empty_shop"])
def source(request):
    if request.param == "awkward_shop":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


def index_by_key(df, num_key_columns):
    rows = collect_rows(df)
    rows_by_key = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def about(count):
    return pytest.approx(count, rel=0.03)


def test_monthly_visitors(spark, source):
    shop = ShopRows(source)
    expected = {}
    for key, sessions in group(
        shop.sessions, lambda s: (s.at.date().replace(day=1), s.channel)
    ).items():
        visitors = {session.user for session in sessions} - {None}
        buyers = {session.user for session in sessions if session.id in shop.buyers} - {
            None
        }
        expected[key] = (len(sessions), about(len(visitors)), about(len(buyers)))
    assert index_by_key(estimates.approx_monthly_visitors(spark, source), 2) == expected


def test_page_reach_reads_only_persisted_sketches(spark, source, tmp_path):
    pages = {page for step in FUNNEL for page in step.pages}
    sessions = defaultdict(list)
    for view in ShopRows(source).views:
        day = view.at.date()
        periods = {
            "day": day,
            "week": day - timedelta(day.isoweekday() % 7),
            "month": day.replace(day=1),
            "all": None,
        }
        for period in periods.items() if view.url in pages else ():
            sessions[view.url, *period].append(view.session)
    reach_df = estimates.approx_page_reach(spark, source, str(tmp_path))
    assert index_by_key(reach_df, 3) == {
        key: (len(ids), about(len(set(ids)))) for key, ids in sessions.items()
    }
    assert set(reach_df.inputFiles()) == set(
        StoredTable(spark, f"{tmp_path}/daily_page_sketches").read().inputFiles()
    )


def test_session_duration(spark, source):
    shop = ShopRows(source)
    durations = defaultdict(list)
    for session in shop.sessions:
        if times := [view.at for view in shop.trails.get(session.id, [])]:
            durations[session.device, session.id in shop.buyers].append(
                int((max(times) - min(times)).total_seconds())
            )
    actual = index_by_key(estimates.approx_session_duration(spark, source), 2)
    assert actual.keys() == durations.keys()
    for key, (count, *quantiles) in actual.items():
        assert count == len(durations[key]) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, value in enumerate(sorted(durations[key]), 1)
                if value == quantile
            ]
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def assert_frequent_referrers(result_df, counts):
    total = counts.total()
    actual = index_by_key(result_df, 1)
    assert {
        (referrer,) for referrer, count in counts.items() if count >= total / 1000
    } <= actual.keys()
    for (referrer,), (estimate, reported_total) in actual.items():
        assert (
            counts[referrer] >= total / 2000 >= abs(estimate - counts[referrer])
            and reported_total == total
        )


def test_frequent_referrers(spark, source):
    counts = Counter(
        session.referrer
        for session in ShopRows(source).sessions
        if session.referrer is not None
    )
    assert_frequent_referrers(
        estimates.approx_frequent_referrers(spark, source), counts
    )


def test_frequent_referrers_when_cardinality_exceeds_sketch_capacity(spark):
    referrer_expr = "CASE WHEN id % 1000 = 0 THEN 'on the limit' WHEN id % 2020 = 1 THEN 'too rare' ELSE string(id) END"
    sessions_df = spark.range(200_000, numPartitions=3).selectExpr(
        f"{referrer_expr} AS http_referer"
    )
    assert_frequent_referrers(
        sketches.find_frequent_referrers(sessions_df),
        Counter(row[0] for row in collect_rows(sessions_df)),
    )


def test_channel_overlap(spark, source):
    identified_sessions = (
        session for session in ShopRows(source).sessions if session.user is not None
    )
    users = {
        channel: {s.user for s in sessions}
        for channel, sessions in group(identified_sessions, lambda s: s.channel).items()
    }
    expected = {}
    for a, b in combinations(sorted(users), 2):
        union_size = len(users[a] | users[b])
        intersection_size = len(users[a] & users[b])
        expected[a, b] = pytest.approx(
            (union_size, intersection_size), abs=max(0.03 * union_size, 3)
        )
    assert index_by_key(estimates.approx_channel_overlap(spark, source), 2) == expected


def test_channel_pairs_are_distributed_across_partitions(spark):
    pairs = collect_rows(
        sketches.generate_index_pairs(spark, 200).selectExpr(
            "*", "spark_partition_id()"
        )
    )
    assert sorted(pair[:2] for pair in pairs) == list(combinations(range(200), 2))
    assert (
        max(Counter(partition_id for _, _, partition_id in pairs).values())
        < len(pairs) / 4
    )


def test_channel_overlap_when_cardinality_exceeds_sketch_capacity(spark):
    sessions_df = spark.range(900_000).selectExpr(
        "if(id < 500000, 'a', 'b') AS utm_source",
        "string(NULL) AS http_referer",
        "id % 700000 AS user_id",
    )
    expected = {
        ("a", "b"): (about(700_000), pytest.approx(200_000, abs=0.02 * 700_000))
    }
    assert index_by_key(sketches.estimate_channel_overlap(sessions_df), 2) == expected


def test_sample_keeps_complete_sessions_for_all_buyers_and_ten_percent_of_non_buyers(
    spark, source
):
    shop = ShopRows(source)
    sample = collect_rows(estimates.weighted_session_sample(spark, source))
    sampled_ids = {row[0] for row in sample} | shop.buyers
    expected = [
        (
            session.id,
            view and view.id,
            view and view.url,
            1 if session.id in shop.buyers else 10,
        )
        for session in shop.sessions
        if session.id in sampled_ids
        for view in shop.trails.get(session.id, [None])
    ]
    assert_rows_equal(sample, expected)

    non_buyer_sessions = [
        session for session in shop.sessions if session.id not in shop.buyers
    ]
    for stratum_key in (
        lambda s: True,
        lambda s: s.device,
        lambda s: (s.at.year, s.at.month),
    ):
        for sessions in group(non_buyer_sessions, stratum_key).values():
            sampled_count = sum(session.id in sampled_ids for session in sessions)
            assert (
                abs(sampled_count - len(sessions) / 10)
                <= 1.5 * math.sqrt(len(sessions)) + 2
            )


def test_sample_is_independent_of_row_order(spark, awkward_shop, tmp_path):
    shop = ShopRows(awkward_shop)
    write_shop(
        tmp_path,
        sessions=shop.sessions[:0:-1],
        views=shop.views[::-1],
        orders=shop.orders[::-1],
    )
    reordered_shop = write_shop(tmp_path, sessions=shop.sessions[:1])
    sample = collect_rows(estimates.weighted_session_sample(spark, awkward_shop))
    assert_rows_equal(estimates.weighted_session_sample(spark, reordered_shop), sample)
