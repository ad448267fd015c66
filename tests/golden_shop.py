"""Golden dataset: sixteen hand-written sessions covering the boundary conditions of the board reports."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import Order, Session, View

_PAGES = {
    "H": "/home",
    "L": "/lander-1",
    "P": "/products",
    "F": "/the-original-mr-fuzzy",
    "C": "/cart",
    "S": "/shipping",
    "1": "/billing",
    "2": "/billing-2",
    "T": "/thank-you-for-your-order",
}

# Fields: start time, source, campaign, device, referrer, page codes, and order as (items, price, cost) or None.
_VISITS = [
    (
        "2012-03-19 08:00",
        "gsearch",
        "nonbrand",
        "desktop",
        "gsearch",
        "HPFCS1T",
        (1, 50, 20),
    ),
    ("2012-03-25 09:00", "gsearch", "nonbrand", "mobile", "gsearch", "H", None),
    ("2012-04-02 10:00", "gsearch", "brand", "desktop", "gsearch", "HP", None),
    (
        "2012-06-19 00:00",
        "gsearch",
        "nonbrand",
        "desktop",
        "gsearch",
        "LPFCS1T",
        (1, 60, 25),
    ),
    ("2012-07-01 12:00", None, None, "mobile", "gsearch", "HPPF", None),
    ("2012-07-02 12:00", None, None, "desktop", None, "HPFCS1T", (1, 40, 15)),
    ("2012-07-10 12:00", "bsearch", "nonbrand", "desktop", "bsearch", "", None),
    ("2012-07-28 00:00", "gsearch", "nonbrand", "mobile", "gsearch", "H", None),
    ("2012-07-28 15:00", "gsearch", "nonbrand", "desktop", "gsearch", "LP", None),
    ("2012-07-29 00:00", "gsearch", "nonbrand", "mobile", "gsearch", "L", None),
    (
        "2012-09-10 00:00",
        "gsearch",
        "nonbrand",
        "mobile",
        "gsearch",
        "LPFCS2T",
        (2, 100, 40),
    ),
    (
        "2012-09-11 10:00",
        "gsearch",
        "brand",
        "desktop",
        "gsearch",
        "HPFCS1T",
        (1, 30, 10),
    ),
    ("2012-11-05 10:00", "gsearch", "nonbrand", "desktop", "gsearch", "LPFCS1", None),
    (
        "2012-11-06 10:00",
        "socialbook",
        "pilot",
        "mobile",
        "socialbook",
        "LPFCS2T",
        (1, 50, 20),
    ),
    ("2012-11-26 23:58", None, None, "desktop", "bsearch", "HPFCS2T", (1, 70, 30)),
    (
        "2012-11-27 00:00",
        "gsearch",
        "nonbrand",
        "desktop",
        "gsearch",
        "LPFCS2T",
        (1, 50, 20),
    ),
]

_ = None

# Hand-calculated results of the twelve board reports for these sessions.
EXPECTED_RESULTS = {
    "monthly_source_trend": [
        (3, 2, 1, 1, 50, 20, 30 / 50, 50),
        (4, 1, 0, _, _, _, _, _),
        (6, 1, 1, 1, 60, 25, 35 / 60, 60),
        (7, 3, 0, _, _, _, _, _),
        (9, 2, 2, 3, 130, 50, 80 / 130, 65),
        (11, 1, 0, _, _, _, _, _),
    ],
    "monthly_campaign_trend": [
        ("nonbrand", 3, 2, 1),
        ("brand", 4, 1, 0),
        ("nonbrand", 6, 1, 1),
        ("nonbrand", 7, 3, 0),
        ("nonbrand", 9, 1, 1),
        ("brand", 9, 1, 1),
        ("nonbrand", 11, 1, 0),
    ],
    "monthly_campaign_pivot": [
        (3, 1, 0, 2, 0),
        (4, 0, 0, 0, 1),
        (6, 1, 0, 1, 0),
        (7, 0, 0, 3, 0),
        (9, 1, 1, 1, 1),
        (11, 0, 0, 1, 0),
    ],
    "monthly_device_pivot": [
        (3, 1, 1, 0, 1),
        (6, 0, 1, 0, 1),
        (7, 2, 1, 0, 0),
        (9, 1, 0, 1, 0),
        (11, 0, 1, 0, 0),
    ],
    "monthly_channel_mix": [
        (3, 2, 0, 0, 1, 0, 0),
        (4, 1, 0, 0, 0, 0, 0),
        (6, 1, 0, 0, 1, 0, 0),
        (7, 4, 1, 0, 0, 0, 0),
        (9, 2, 0, 0, 2, 0, 0),
        (11, 1, 1, 1, 0, 1, 1),
    ],
    "monthly_conversion_rate": [
        (3, 2, 1, 50),
        (4, 1, 0, 0),
        (6, 1, 1, 100),
        (7, 6, 1, 100 / 6),
        (9, 2, 2, 100),
        (11, 3, 2, 200 / 3),
    ],
    "landing_test_phases": [
        ("during_test", 4, 1, 25, 15, 60),
        ("before_test", 2, 1, 50, 25, 50),
        ("after_test", 2, 1, 50, 50, 100),
    ],
    "funnel_step_counts": [
        ("/home", 3, 3, 2, 1, 1, 1, 1),
        ("/lander-1", 1, 1, 1, 1, 1, 1, 1),
        (_, 0, 0, 0, 0, 0, 0, 0),
    ],
    "funnel_click_through": [
        ("/home", 1, 2 / 3, 1 / 2, 1, 1, 1),
        ("/lander-1", 1, 1, 1, 1, 1, 1),
        (_, _, _, _, _, _, _),
    ],
    "weekly_billing_revenue": [
        (12, date(2012, 3, 19), 50, _, _),
        (13, date(2012, 3, 25), _, _, _),
        (14, date(2012, 4, 2), _, _, _),
        (25, date(2012, 6, 19), 60, _, _),
        (27, date(2012, 7, 1), 40, _, _),
        (28, date(2012, 7, 10), _, _, _),
        (30, date(2012, 7, 28), _, _, _),
        (31, date(2012, 7, 29), _, _, _),
        (37, date(2012, 9, 10), 30, 100, 65),
        (45, date(2012, 11, 5), _, 50, _),
        (48, date(2012, 11, 26), _, _, _),
    ],
    "billing_test_phases": [("before_test", 150 / 3), ("after_test", 250 / 4)],
    "monthly_billing_sessions": [
        (3, 1, 0, 1),
        (4, 0, 0, 0),
        (6, 1, 0, 1),
        (7, 1, 0, 1),
        (9, 1, 1, 2),
        (11, 1, 1, 2),
    ],
}


def build_golden_rows() -> dict[str, list]:
    sessions, views, orders = [], [], []
    for session_id, (
        start,
        source,
        campaign,
        device,
        referrer,
        pages,
        order,
    ) in enumerate(_VISITS, 1):
        started_at = datetime.fromisoformat(start)
        sessions.append(
            Session(
                session_id,
                started_at,
                source,
                campaign,
                device,
                referrer and f"https://www.{referrer}.example",
            )
        )
        for minute, page in enumerate(pages):
            views.append(
                View(
                    100 * session_id + minute + 1,
                    session_id,
                    started_at + timedelta(minutes=minute),
                    _PAGES[page],
                )
            )
        if order:
            items, price, cogs = order
            orders.append(
                Order(
                    session_id,
                    session_id,
                    items,
                    Decimal(price),
                    Decimal(cogs),
                    started_at,
                )
            )
    return {"sessions": sessions, "views": views, "orders": orders}
