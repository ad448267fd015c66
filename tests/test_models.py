"""Validate fitted models against reference fits, holdout baselines and synthetic data with known effects."""

import math
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pytest

from shoptrail.plans.behaviour import (
    conversion_propensity,
    next_page_prediction,
    session_segments,
)
from shoptrail.plans.experiments import (
    adjusted_lander_effect,
    billing_lift_interval,
    billing_targeting_value,
    billing_uplift_targeting,
)
from shoptrail.plans.growth import daily_sessions_forecast
from shoptrail.settings import BILLING_PAGES, FUNNEL, LANDING_PAGES
from tests.support import (
    NOON,
    Order,
    Session,
    ShopRows,
    View,
    assert_rows_equal,
    group,
    collect_rows,
    make_views_from_routes,
    write_shop,
)

CUTOFF = datetime(2012, 11, 27)
BILLING_TEST_TIMESTAMP = datetime(2012, 10, 1)
STEP_BY_PAGE = {
    page: step_number
    for step_number, step in enumerate(FUNNEL, 1)
    for page in step.pages
}


@pytest.fixture(params=["sample_shop", "awkward_shop"])
def source(request):
    if request.param == "awkward_shop":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "query",
    [
        daily_sessions_forecast,
        conversion_propensity,
        next_page_prediction,
        session_segments,
        billing_uplift_targeting,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_shop, query):
    assert_rows_equal(query(spark, empty_shop), [])


def test_forecast_matches_least_squares_fit(spark, source):
    start_date, history_days = date(2012, 3, 19), 253
    days = np.arange(history_days + 28)
    design_matrix = np.column_stack([np.eye(7)[days % 7], days])
    expected = []
    for channel, sessions in group(
        ShopRows(source).sessions, lambda session: session.channel
    ).items():
        daily_counts = Counter(
            (session.at.date() - start_date).days for session in sessions
        )
        observed = [daily_counts[day] for day in range(history_days)]
        fitted = (
            design_matrix @ np.linalg.lstsq(design_matrix[:history_days], observed)[0]
        ).tolist()
        for day in range(history_days, history_days + 28) if any(observed) else ():
            expected.append(
                (
                    channel,
                    start_date + timedelta(day),
                    fitted[day] * (fitted[day] >= 1e-6),
                    sum(observed),
                )
            )
    assert_rows_equal(daily_sessions_forecast(spark, source), expected)


def test_lander_effect_maximises_session_level_likelihood(spark, sample_shop):
    shop = ShopRows(sample_shop)
    landing_urls = {
        session_id: views[0].url for session_id, views in shop.trails.items()
    }
    experiment_sessions = [
        session
        for session in shop.sessions
        if (session.source, session.campaign) == ("gsearch", "nonbrand")
        and date(2012, 6, 19) <= session.at.date() <= date(2012, 7, 28)
        and landing_urls.get(session.id) in LANDING_PAGES
    ]
    design_matrix = np.array(
        [
            (
                1,
                landing_urls[s.id] == "/lander-1",
                s.device == "mobile",
                s.at.weekday() > 4,
            )
            for s in experiment_sessions
        ]
    )
    converted = np.array([session.id in shop.buyers for session in experiment_sessions])

    terms, coefficients, odds_ratios, std_errors, session_counts = zip(
        *collect_rows(adjusted_lander_effect(spark, sample_shop))
    )
    probabilities = 1 / (1 + np.exp(-design_matrix @ coefficients))
    assert terms == ("intercept", "lander", "mobile", "weekend") and set(
        session_counts
    ) == {len(experiment_sessions)}
    assert design_matrix.T @ (converted - probabilities) == pytest.approx(
        np.zeros(4), abs=1e-8
    )
    assert std_errors == pytest.approx(
        np.sqrt(
            np.diag(
                np.linalg.inv(
                    design_matrix.T
                    * (probabilities * (1 - probabilities))
                    @ design_matrix
                )
            )
        )
    )
    assert odds_ratios == pytest.approx(np.exp(coefficients))


def test_lander_effect_is_null_without_a_finite_fit(spark, empty_shop, tmp_path):
    assert [
        row[1:] for row in collect_rows(adjusted_lander_effect(spark, empty_shop))
    ] == [(None, None, None, 0)] * 4
    sessions = [
        Session(n, datetime(2012, 7, 1 + n % 2), device=["mobile", None][n // 2 % 2])
        for n in range(16)
    ]
    views = [View(n, n, url=LANDING_PAGES[n // 8]) for n in range(16)]
    quasi_separated_shop = write_shop(
        tmp_path,
        sessions=sessions,
        views=views,
        orders=[Order(n, n) for n in range(8, 12)],
    )
    assert {
        row[1:]
        for row in collect_rows(adjusted_lander_effect(spark, quasi_separated_shop))
    } == {(None, None, None, 16)}


def make_billing_test_rows(outcomes):
    """Build billing A/B test rows with one session per (device, is_variant, revenue) tuple."""
    indexed_outcomes = list(enumerate(outcomes))
    return {
        "sessions": [
            Session(n, BILLING_TEST_TIMESTAMP, device=device)
            for n, (device, _, _) in indexed_outcomes
        ],
        "views": [
            View(n, n, url=BILLING_PAGES[is_variant])
            for n, (_, is_variant, _) in indexed_outcomes
        ],
        "orders": [
            Order(n, n, price=Decimal(revenue))
            for n, (_, _, revenue) in indexed_outcomes
            if revenue
        ],
    }


@pytest.mark.parametrize(
    "control, variant",
    [
        ([0] * 19 + [500], [0] * 15 + [50] * 10),
        ([50] * 20, [50] * 30),
        (list(range(900)), [n**2 // 500 for n in range(1000)]),
    ],
    ids=["one outlier", "no variance", "many prices"],
)
def test_lift_interval_matches_session_level_bootstrap(
    spark, tmp_path, control, variant
):
    tables = make_billing_test_rows(
        [
            (None, arm, revenue)
            for arm, revenues in enumerate((control, variant))
            for revenue in revenues
        ]
    )
    [result] = collect_rows(
        billing_lift_interval(spark, write_shop(tmp_path, **tables))
    )
    rng = np.random.default_rng(1)
    control_means, variant_means = (
        rng.choice(revenues, (10_000, len(revenues))).mean(1)
        for revenues in (control, variant)
    )
    bounds = np.percentile(variant_means - control_means, [1, 4, 96, 99])
    assert result[:3] == pytest.approx(
        (len(control), len(variant), np.mean(variant) - np.mean(control))
    )
    assert bounds[0] <= result[3] <= bounds[1] and bounds[2] <= result[4] <= bounds[3]


def test_lift_interval_is_independent_of_row_order(spark, tmp_path):
    tables = make_billing_test_rows([(None, n % 2, n) for n in range(700)])
    reversed_shop = write_shop(
        tmp_path / "backwards", **{name: rows[::-1] for name, rows in tables.items()}
    )
    original_shop = write_shop(tmp_path / "forwards", **tables)
    assert collect_rows(billing_lift_interval(spark, original_shop)) == collect_rows(
        billing_lift_interval(spark, reversed_shop)
    )


def test_lift_interval_is_null_below_minimum_sample_size(spark, empty_shop, tmp_path):
    assert_rows_equal(
        billing_lift_interval(spark, empty_shop), [(0, 0, None, None, None)]
    )
    shop = write_shop(
        tmp_path, **make_billing_test_rows([(None, 0, 10)] * 19 + [(None, 1, 30)] * 20)
    )
    assert_rows_equal(billing_lift_interval(spark, shop), [(19, 20, 20, None, None)])


def test_targeting_recovers_positive_and_negative_uplift(spark, tmp_path):
    rng = Random(0)
    conversion_rates = {
        ("desktop", 0): 0.3,
        ("desktop", 1): 0.7,
        ("mobile", 0): 0.5,
        ("mobile", 1): 0.3,
    }
    tables = make_billing_test_rows(
        [
            (*cell, 100 * (rng.random() < conversion_rates[cell]))
            for cell in conversion_rates
            for _ in range(600)
        ]
    )
    tables["sessions"] += [
        Session(-n, CUTOFF, device=device)
        for n, device in enumerate(["desktop", "mobile", None], 1)
    ]
    unseen_device, mobile, desktop = sorted(
        billing_uplift_targeting(spark, write_shop(tmp_path, **tables)).collect()
    )
    assert (
        desktop.billing_page == "/billing-2"
        and abs(desktop.predicted_uplift - 40) < 3 * desktop.std_error < 10
    )
    assert (
        mobile.billing_page == "/billing"
        and abs(mobile.predicted_uplift + 20) < 3 * mobile.std_error < 10
    )
    assert (
        unseen_device.predicted_uplift == pytest.approx(10, abs=6)
        and unseen_device.std_error > 20
    )


def test_targeting_increases_holdout_revenue_when_uplift_varies_by_audience(
    spark, tmp_path
):
    revenues = {
        ("desktop", 0): 30,
        ("desktop", 1): 70,
        ("mobile", 0): 50,
        ("mobile", 1): 30,
    }
    shop = write_shop(
        tmp_path,
        **make_billing_test_rows(
            [(*cell, revenues[cell]) for cell in revenues for _ in range(100)]
        ),
    )
    expected = [
        ("control", 400, 0.0, 40.0),
        ("variant", 400, 1.0, 50.0),
        ("targeted", 400, 0.5, 60.0),
    ]
    assert_rows_equal(billing_targeting_value(spark, shop).drop("std_error"), expected)


def test_targeting_does_not_overfit_small_audience(spark, tmp_path):
    desktop_outcomes = [
        ("desktop", arm, 100 * (n < 400 + 200 * arm))
        for arm in (0, 1)
        for n in range(1000)
    ]
    noisy_mobile_outcomes = [
        ("mobile", 0, 100),
        ("mobile", 0, 0),
        ("mobile", 1, 100),
        ("mobile", 1, 0),
        ("mobile", 1, 0),
    ]
    tables = make_billing_test_rows(desktop_outcomes + noisy_mobile_outcomes)
    tables["sessions"].append(Session(-1, CUTOFF, device="mobile"))
    assert (
        billing_uplift_targeting(spark, write_shop(tmp_path, **tables))
        .first()
        .billing_page
        == "/billing-2"
    )


def test_targeting_scores_every_post_experiment_session(spark, source):
    expected = [
        (session.id,)
        for session in ShopRows(source).sessions
        if session.at >= datetime(2012, 11, 11)
    ]
    assert_rows_equal(
        billing_uplift_targeting(spark, source).dropna().select("website_session_id"),
        expected,
    )


def test_propensity_outperforms_device_conversion_rate_baseline(spark, sample_shop):
    shop = ShopRows(sample_shop)
    train_by_device = group(
        (session for session in shop.sessions if session.at < CUTOFF),
        lambda session: session.device,
    )
    device_rates = {
        device: (sum(s.id in shop.buyers for s in sessions) + 1) / (len(sessions) + 2)
        for device, sessions in train_by_device.items()
    }
    baseline = {
        session.id: device_rates.get(session.device, 0.5)
        for session in shop.sessions
        if session.at >= CUTOFF
    }

    def log_loss(probabilities):
        return -np.mean(
            [
                math.log(p if session_id in shop.buyers else 1 - p)
                for session_id, p in probabilities.items()
            ]
        )

    predictions = collect_rows(conversion_propensity(spark, sample_shop))
    assert_rows_equal(
        [row[:2] for row in predictions],
        [(session_id, session_id in shop.buyers) for session_id in baseline],
    )
    assert log_loss(
        {session_id: probability for session_id, _, probability in predictions}
    ) < 0.99 * log_loss(baseline)


def test_propensity_has_no_leakage_from_post_landing_events(
    spark, awkward_shop, tmp_path
):
    shop = ShopRows(awkward_shop)
    holdout_ids = {session.id for session in shop.sessions if session.at >= CUTOFF}
    views = [
        view
        for view in shop.views
        if view.session not in holdout_ids or view == shop.trails[view.session][0]
    ]
    orders = [order for order in shop.orders if order.session not in holdout_ids]
    censored_shop = write_shop(
        tmp_path, sessions=shop.sessions, views=views, orders=orders
    )
    predictions = collect_rows(
        conversion_propensity(spark, awkward_shop).drop("converted")
    )
    assert len(predictions) == len(holdout_ids) and all(
        0 < probability < 1 for _, probability in predictions
    )
    assert_rows_equal(
        conversion_propensity(spark, censored_shop).drop("converted"), predictions
    )


def test_propensity_learns_from_150th_most_frequent_campaign(spark, tmp_path):
    campaigns = [f"campaign{rank}" for rank in range(1, 151) for _ in range(180 - rank)]
    sessions = [
        Session(session_id, campaign=campaign)
        for session_id, campaign in enumerate(campaigns)
    ]
    orders = [
        Order(s.id, s.id)
        for s in sessions
        if s.campaign == "campaign150" or s.id % 10 == 0
    ]
    holdout_sessions = [
        Session(-rank, CUTOFF, campaign=f"campaign{rank}") for rank in (149, 150)
    ]
    shop = write_shop(tmp_path, sessions=sessions + holdout_sessions, orders=orders)
    high_conversion_row, baseline_row = sorted(
        collect_rows(conversion_propensity(spark, shop))
    )
    assert high_conversion_row[2] > 0.4 and baseline_row[2] == pytest.approx(
        0.1, abs=0.03
    )


def test_propensity_handles_training_data_without_conversions(spark, tmp_path):
    shop = write_shop(
        tmp_path,
        sessions=[Session(1), Session(2), Session(3, CUTOFF, None, None, None)],
    )
    assert_rows_equal(conversion_propensity(spark, shop), [(3, False, 1 / 4)])


def test_next_step_accuracy_meets_most_frequent_transition_baseline(spark, source):
    shop = ShopRows(source)
    train_transitions, holdout_transitions = [], {}
    for session in shop.sessions:
        views = shop.trails.get(session.id, [])
        steps = [STEP_BY_PAGE.get(view.url, 0) for view in views] + [-1]
        for view, *transition in zip(views, steps, steps[1:]):
            if session.at < CUTOFF:
                train_transitions.append(transition)
            else:
                holdout_transitions[view.id, session.id] = transition
    successors = {
        step: sorted(transition[1] for transition in transitions)
        for step, transitions in group(train_transitions, lambda t: t[0]).items()
    }
    most_frequent_next = {
        step: Counter(next_steps).most_common(1)[0][0]
        for step, next_steps in successors.items()
    }
    baseline_accuracy = np.mean(
        [
            most_frequent_next.get(step, -1) == actual
            for step, actual in holdout_transitions.values()
        ]
    )

    predictions = collect_rows(next_page_prediction(spark, source))
    assert_rows_equal(
        [row[:3] for row in predictions],
        [(*key, actual) for key, (_, actual) in holdout_transitions.items()],
    )
    assert (
        np.mean([actual == predicted for *_, actual, predicted in predictions])
        >= baseline_accuracy
    )


def test_next_step_prediction_learns_device_specific_transitions(spark, tmp_path):
    routes = {"desktop": ["/home", "/products"], "mobile": ["/home"]}
    devices = ["desktop"] * 40 + ["mobile"] * 30 + ["desktop", "mobile"]
    sessions = [
        Session(n, CUTOFF - timedelta(days=n < 70), device=device)
        for n, device in enumerate(devices)
    ]
    shop = write_shop(
        tmp_path,
        sessions=sessions,
        views=make_views_from_routes(*(routes[device] for device in devices)),
    )
    assert_rows_equal(
        next_page_prediction(spark, shop).drop("website_pageview_id"),
        [(70, 2, 2), (70, -1, -1), (71, -1, -1)],
    )


def test_segments_converge_with_lower_inertia_than_duration_quantiles(spark, source):
    expected_features = []
    for session_id, views in ShopRows(source).trails.items():
        timestamps = [view.at for view in views]
        urls = {view.url for view in views} - {None}
        expected_features.append(
            (
                session_id,
                len(views),
                len(urls),
                (max(timestamps) - min(timestamps)) // timedelta(seconds=1),
            )
        )
    rows = sorted(
        collect_rows(session_segments(spark, source)), key=lambda row: (row[3], row[0])
    )
    assert_rows_equal([row[:4] for row in rows], expected_features)

    points = np.log1p([row[1:4] for row in rows])
    segments = np.array([row[4] for row in rows])
    assert set(segments) == set(range(5)) and len({row[1:] for row in rows}) == len(
        {row[1:4] for row in rows}
    )
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.99
    baseline_inertia = sum(
        ((bucket - bucket.mean(axis=0)) ** 2).sum()
        for bucket in np.array_split(points, 5)
    )
    assert ((points - centroids[segments]) ** 2).sum() < baseline_inertia


def test_segmentation_handles_fewer_distinct_points_than_segments(spark, tmp_path):
    shop = write_shop(
        tmp_path, views=make_views_from_routes(["/a"], ["/b"], ["/a", None, "/b"])
    )
    assert_rows_equal(
        session_segments(spark, shop),
        [(0, 1, 1, 0, 0), (1, 1, 1, 0, 0), (2, 3, 2, 120, 1)],
    )


def test_segmentation_separates_nearly_identical_sessions(spark, tmp_path):
    exit_views = [
        View(100 + n, n, NOON + timedelta(seconds=1000 + n)) for n in range(5)
    ]
    shop = write_shop(tmp_path, views=[View(n, n) for n in range(5)] + exit_views)
    assert_rows_equal(
        session_segments(spark, shop), [(n, 2, 1, 1000 + n, n) for n in range(5)]
    )


def test_outlier_session_is_assigned_to_unused_segment(spark, tmp_path):
    shop = write_shop(
        tmp_path, views=make_views_from_routes(["/a", "/b"], *[["/a"]] * 200)
    )
    assert_rows_equal(
        session_segments(spark, shop).groupBy("segment").count(), [(0, 200), (1, 1)]
    )
