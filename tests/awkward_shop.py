"""A small shop dataset of schema-valid edge cases.

It covers negative and sparse ids, tied and sub-second timestamps, rows on every date boundary and in a
daylight-saving gap, nulls, empty strings, orphan rows, and skew: one session and one visitor have a third of the rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from shoptrail.settings import FUNNEL
from tests.support import Order, Session, View

ONE_MICROSECOND = timedelta(microseconds=1)

_BOUNDARIES = [
    datetime.fromisoformat(text)
    for text in (
        "2011-11-14",
        "2012-01-01",
        "2012-03-11 02:30",
        "2012-03-19",
        "2012-06-19",
        "2012-07-28",
        "2012-07-29",
        "2012-09-10",
        "2012-10-27",
        "2012-11-04 01:30",
        "2012-11-11",
        "2012-11-27",
        "2012-12-31",
        "2013-01-06",
    )
]
_TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 1, 7, 60, 1800, 1801, 3600, 86_400, 7 * 86_400, 30 * 86_400)
]
_SOURCES = ["gsearch"] * 8 + [
    "bsearch",
    "socialbook",
    None,
    None,
    None,
    "",
    "GSEARCH",
    " gsearch ",
    "organic",
]
_CAMPAIGNS = ["nonbrand"] * 6 + [
    "brand",
    "brand",
    None,
    "",
    " Brand",
    "LÉTO",
    "léto",
    "冬 の",
]
_DEVICES = ["desktop", "desktop", "mobile", "mobile", "Mobile", "", None]
_REFERRERS = [
    None,
    None,
    "",
    "not a url",
    "://",
    "https://www.",
    "https://www.gsearch.example/?q=bsearch",
    "HTTP://WWW.Bsearch.example:80",
    "https://www.www.news.example#top",
    "app://é.example?to=https://x.example",
    *(f"https://site{number}.example/" for number in range(12)),
]
_EDGE_CASE_URLS = [
    None,
    "",
    "/HOME",
    "/cart ",
    "/a",
    "/b",
    "/a > /b",
    "/péče",
    "/products",
    "/billing",
    "/billing-2",
]
_PRICES = [
    Decimal(text)
    for text in ("0.00", "0.01", "49.99", "49.99", "59.99", "120.50", "9999.99")
]

# Synthetic export lines, deliberately malformed.
_EDGE_CASE_LINES = [
    "",
    " ",
    ",,,,,,",
    "website_session_id,created_at,utm_source,utm_campaign,device_type,http_referer,user_id",
    '"website_session_id",,,,,,',
    "website_session_id,created_at",
    '"007","2012-06-19 08:30:00","","a,""b""", x ,"""",""',
    "7,2012-03-11 02:30:00,#tag,back\\slash,\ttab,null,0",
    "8,0001-01-01 00:00:00,,,,,",
    "9,0000-01-01 00:00:00,,,,,",
    "10,2012-02-30 00:00:00,,,,,",
    "11,2012-06-19 24:00:00,,,,,",
    "12,2012-06-19T08:30:00,,,,,",
    "13,2012-06-19 08:30:00 ,,,,,",
    "14,,,,,,guest",
    "15,2012-06-19 08:30:00,,,,,-1",
    "16,2012-06-19 08:30:00,,,,,1\n",
    "17,2012-06-19 08:30:00,,,,,,",
    '18,2012-06-19 08:30:00,a"b,,,,',
    '19,2012-06-19 08:30:00,"a"b,,,,',
    '20,2012-06-19 08:30:00,,,,"cut off',
    '21,2012-06-19 08:30:00,,,,"' + 'x""' * 5000 + '",',
    "999999999999999999,2012-06-19 08:30:00,,,,,",
    "1000000000000000000,2012-06-19 08:30:00,,,,,",
    "+22,2012-06-19 08:30:00,,,,,",
    "２３,2012-06-19 08:30:00,,,,,",
]


def generate_edge_case_rows(seed: int = 0, num_sessions: int = 600) -> dict[str, list]:
    """Generate rows for all six tables, in random order."""
    rng = Random(seed)
    sessions = _sessions(rng, num_sessions)
    views = _views(rng, sessions)
    orders = _orders(rng, sessions, views)
    retained_sessions = [
        session for session in sessions if session is sessions[0] or rng.random() > 0.05
    ]
    tables = {
        "sessions": retained_sessions,
        "views": views,
        "orders": orders,
        "changes": _generate_order_changes(rng, orders, sessions),
        "feed": _generate_view_feed(rng, views, sessions),
        "lines": _generate_export_lines(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def _generate_increasing_ids(rng: Random, count: int) -> list[int]:
    ids = [-(2**62)]
    while len(ids) < count:
        ids.append(ids[-1] + rng.choices([1, 2**19, 2**41, 2**56], [90, 6, 2, 2])[0])
    return [value - ids[len(ids) // 2] for value in ids]


def _jitter_timestamp(rng: Random, timestamp: datetime) -> datetime:
    return (
        timestamp
        + rng.choice(_TIME_OFFSETS) * rng.choice([1, 1, 1, -1])
        + ONE_MICROSECOND * rng.choice([-1, 0, 0, 1])
    )


def _sessions(rng: Random, num_sessions: int) -> list[Session]:
    sessions = [
        Session(
            session_id,
            _jitter_timestamp(rng, rng.choice(_BOUNDARIES)),
            *map(rng.choice, (_SOURCES, _CAMPAIGNS, _DEVICES, _REFERRERS)),
            rng.choice([-7, -7, None, *rng.choices(range(num_sessions // 6), k=3)]),
        )
        for session_id in _generate_increasing_ids(rng, num_sessions)
    ]
    return [
        Session(
            sessions[0].id, rng.choice([datetime(2012, 6, 21), datetime(2012, 10, 28)])
        ),
        *sessions[1:],
    ]


def _views(rng: Random, sessions: list[Session]) -> list[View]:
    def generate_click_path() -> list[str | None]:
        urls = [
            rng.choice(step.pages)
            for step in FUNNEL[: rng.choice([0, 1, 1, 2, 3, 4, 5, 6, 7, 7])]
        ]
        for _ in range(rng.choice([0, 0, 1, 3])):
            urls.insert(rng.randint(0, len(urls)), rng.choice(_EDGE_CASE_URLS + urls))
        return [url for url in urls if rng.random() > 0.05]

    events = []
    for position, session in enumerate(sessions[1:]):
        timestamp = session.at
        for step, url in enumerate(generate_click_path()):
            timestamp = (
                _jitter_timestamp(rng, timestamp)
                if rng.random() < 0.3
                else timestamp + timedelta(seconds=rng.uniform(0, 90))
            )
            events.append((position + 3 * step, session.id, timestamp, url))
    crawler, crawler_urls = sessions[0], []
    while len(crawler_urls) < len(events) // 2:
        crawler_urls += generate_click_path()[::-1]
    crawler_timestamps = [
        _jitter_timestamp(rng, _jitter_timestamp(rng, crawler.at))
        for _ in range(len(crawler_urls) // 4)
    ]
    events += [
        (
            rng.triangular(0, len(sessions)),
            crawler.id,
            rng.choice(crawler_timestamps),
            url,
        )
        for url in crawler_urls
    ]
    for scraper, burst_duration in zip(
        sessions[1:3], (timedelta(seconds=60), timedelta(seconds=60) - ONE_MICROSECOND)
    ):
        burst_start = scraper.at + timedelta(minutes=59, seconds=30)
        events += [
            (0, scraper.id, burst_start + burst_duration * (i == 0), "/products")
            for i in range(20)
        ]
    events.sort(key=lambda event: event[0])
    return [
        View(view_id, *event[1:])
        for view_id, event in zip(_generate_increasing_ids(rng, len(events)), events)
    ]


def _orders(rng: Random, sessions: list[Session], views: list[View]) -> list[Order]:
    confirmed_session_ids = {
        view.session for view in views if view.url in FUNNEL[-1].pages
    }
    converted_sessions = [
        session
        for session in sessions
        if rng.random() < (0.7 if session.id in confirmed_session_ids else 0.03)
    ]
    converted_sessions += rng.choices(
        converted_sessions, k=len(converted_sessions) // 8
    ) + [sessions[0]] * (len(converted_sessions) // 3)
    order_rows = [
        (
            session.id,
            rng.randint(0, 3),
            rng.choice(_PRICES),
            rng.choice(_PRICES),
            _jitter_timestamp(rng, session.at),
        )
        for session in converted_sessions
    ]
    order_rows += rng.choices(order_rows, k=5)
    rng.shuffle(order_rows)
    return [
        Order(order_id, *order)
        for order_id, order in zip(
            _generate_increasing_ids(rng, len(order_rows)), order_rows
        )
    ]


def _generate_order_changes(
    rng: Random, orders: list[Order], sessions: list[Session]
) -> list[tuple]:
    order_ids = [order.id for order in orders[::2]] + [
        2**62 + offset for offset in range(10)
    ]
    changes = []
    for change_id in _generate_increasing_ids(rng, len(orders)):
        operation = rng.choice(["insert", "update", "update", "delete", "DELETE"])
        values = rng.choice(orders)._replace(session=rng.choice(sessions).id)[1:]
        payload = (
            None if operation == "delete" or rng.random() < 0.1 else value
            for value in values
        )
        changes.append(
            (
                change_id,
                rng.choice(order_ids),
                operation,
                rng.choice(_BOUNDARIES),
                *payload,
            )
        )
    return changes + rng.choices(changes, k=20)


def _generate_view_feed(
    rng: Random, views: list[View], sessions: list[Session]
) -> list[tuple]:
    new_ids = [sign * (2**63 - offset) for sign in (1, -1) for offset in range(1, 40)]
    view_ids = [view.id for view in rng.sample(views, 40)] + new_ids
    deliveries = {}
    for view_id in rng.choices(view_ids, k=300):
        session = rng.choice(sessions)
        values = (session.id, session.at, rng.choice(_EDGE_CASE_URLS))
        received_at = _jitter_timestamp(rng, session.at)
        deliveries[view_id, received_at] = (
            view_id,
            *(None if rng.random() < 0.1 else v for v in values),
            received_at,
        )
    return [*deliveries.values(), *rng.choices(list(deliveries.values()), k=60)]


def _generate_export_lines(rng: Random) -> list[tuple]:
    valid_lines = [
        f"{rng.randint(1, 30)},2012-06-19 08:30:{n:02},gsearch,c{n},,,{n}"
        for n in range(60)
    ]
    lines = (
        rng.sample(
            valid_lines + _EDGE_CASE_LINES, len(valid_lines) + len(_EDGE_CASE_LINES)
        )
        + _EDGE_CASE_LINES
    )
    return [
        (line_id, rng.choice("abc") + ".csv", line)
        for line_id, line in enumerate(lines, -20)
    ]
