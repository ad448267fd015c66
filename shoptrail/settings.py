"""Analysis configuration: traffic segments, funnel steps, A/B tests and the reporting cutoff."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace
from datetime import date, timedelta


@dataclass(frozen=True)
class Segment:
    """A traffic segment defined by UTM source and campaign. ``None`` matches any value."""

    source: str | None = None
    campaign: str | None = None


ALL_TRAFFIC = Segment()
GSEARCH = Segment("gsearch")
GSEARCH_NONBRAND = Segment("gsearch", "nonbrand")

# Dimension values that are pivoted into columns in the board reports.
SOURCES = ("gsearch", "bsearch", "socialbook")
SEARCH_ENGINES = ("gsearch", "bsearch")
CAMPAIGNS = ("nonbrand", "brand")
DEVICES = ("mobile", "desktop")


@dataclass(frozen=True)
class FunnelStep:
    """A funnel step's page URLs and the report column names for its pageview count and click-through rate."""

    name: str
    pages: tuple[str, ...]
    count_column: str
    rate_column: str | None = None


Funnel = tuple[FunnelStep, ...]

# The shop's pages from landing to order confirmation, with their column names in the funnel reports.
LANDING_PAGES = ("/home", "/lander-1")
BILLING_PAGES = ("/billing", "/billing-2")
CONFIRMATION_PAGE = "/thank-you-for-your-order"
FUNNEL: Funnel = (
    FunnelStep("homepage", LANDING_PAGES, "total_homepage_views"),
    FunnelStep(
        "products", ("/products",), "total_products_pageviews", "clicked_to_products"
    ),
    FunnelStep(
        "mrfuzzy",
        ("/the-original-mr-fuzzy",),
        "total_mrfuzzy_pageviews",
        "clicked_to_mr_fuzzy",
    ),
    FunnelStep("cart", ("/cart",), "total_cart_pageviews", "clicked_to_cart"),
    FunnelStep(
        "shipping", ("/shipping",), "total_shipping_pageviews", "clicked_to_shipping"
    ),
    FunnelStep(
        "billing", BILLING_PAGES, "total_billing_pageviews", "clicked_to_billing"
    ),
    FunnelStep(
        "thank_you",
        (CONFIRMATION_PAGE,),
        "total_thank_you_pageviews",
        "clicked_to_finish_order",
    ),
)


@dataclass(frozen=True)
class SplitTest:
    """An A/B test of two versions of a page, run on ``segment`` from ``first_day`` through ``last_day``.

    If ``on_landing`` is set, a session is included only if it lands on one of the two pages. Otherwise
    it is assigned to the arm of whichever page it views first.
    """

    name: str
    first_day: date
    last_day: date
    control_page: str
    variant_page: str
    segment: Segment = ALL_TRAFFIC
    on_landing: bool = False

    def __post_init__(self) -> None:
        if self.last_day < self.first_day:
            raise ValueError(
                f"the {self.name} test ends on {self.last_day}, before it begins"
            )

    @property
    def pages(self) -> tuple[str, str]:
        return self.control_page, self.variant_page

    @property
    def day_after(self) -> date:
        return self.last_day + timedelta(days=1)


LANDING_TEST = SplitTest(
    "landing",
    date(2012, 6, 19),
    date(2012, 7, 28),
    *LANDING_PAGES,
    GSEARCH_NONBRAND,
    on_landing=True,
)
BILLING_TEST = SplitTest(
    "billing", date(2012, 9, 10), date(2012, 11, 10), *BILLING_PAGES
)


@dataclass(frozen=True)
class Scorecard:
    """Segment scorecard configuration: the pages in each funnel step and the values to compare per dimension."""

    steps: tuple[tuple[str, ...], ...] = (
        ("/products", "/the-original-mr-fuzzy"),
        ("/cart",),
        BILLING_PAGES,
        (CONFIRMATION_PAGE,),
    )
    campaigns: tuple[str, ...] = ("brand", "pilot", "gift_week")
    devices: tuple[str, ...] = ("desktop", "mobile", "tablet")
    sources: tuple[str, ...] = ("gsearch", "newsletter", "partnerlink")
    engines: tuple[str, ...] = ("gsearch", "bsearch", "dogsearch")

    @classmethod
    def from_json(cls, json_text: str) -> Scorecard:
        """Parse a JSON object with ``steps`` (a list of page lists). Other fields are lists and default to empty."""
        config = {
            "campaigns": [],
            "devices": [],
            "sources": [],
            "engines": [],
        } | json.loads(json_text)
        steps = tuple(map(tuple, config.pop("steps", [])))
        return cls(steps, **{name: tuple(values) for name, values in config.items()})

    def __post_init__(self) -> None:
        if not self.steps:
            raise ValueError("a scorecard needs at least one step")


SCORECARD = Scorecard()


@dataclass(frozen=True)
class Study:
    """Board report configuration. Reports cover sessions that started before ``cutoff``.

    The ``funnel`` and the dimension values determine the report columns and can be overridden for other shops.
    """

    cutoff: date = date(2012, 11, 27)
    opening_day: date = date(2012, 3, 19)
    main_source: Segment = GSEARCH
    main_campaign: Segment = GSEARCH_NONBRAND
    landing_test: SplitTest = LANDING_TEST
    billing_test: SplitTest = BILLING_TEST
    funnel: Funnel = FUNNEL
    campaigns: tuple[str, ...] = CAMPAIGNS
    devices: tuple[str, ...] = DEVICES
    sources: tuple[str, ...] = SOURCES
    engines: tuple[str, ...] = SEARCH_ENGINES

    @property
    def landing_test_funnel(self) -> Funnel:
        """The funnel excluding the billing variant page, which went live after the landing-page test."""
        variant_url = self.billing_test.variant_page
        return tuple(
            replace(step, pages=tuple(url for url in step.pages if url != variant_url))
            for step in self.funnel
        )


STUDY = Study()
