"""Classify sessions by UTM tags and referrer, and pageviews by URL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    collate,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    trim,
    when,
)

from shoptrail.settings import FUNNEL, Funnel, Segment


def first_matching_label(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from ordered (condition, label) pairs, falling back to ``default``."""
    first_case, *remaining_cases = cases
    label = when(*first_case)
    for case in remaining_cases:
        label = label.when(*case)
    return label.otherwise(default)


def in_segment(segment: Segment) -> Column:
    """Return whether a session exactly matches every UTM tag specified by ``segment``."""
    condition = lit(True)
    for column, tag in (
        ("utm_source", segment.source),
        ("utm_campaign", segment.campaign),
    ):
        if tag is not None:
            condition &= col(column) == tag
    return condition


def channel() -> Column:
    """Return ``utm_source``, falling back to 'organic' if the session has a referrer and 'direct' otherwise."""
    fallback_channel = when(col("http_referer").isNotNull(), "organic").otherwise(
        "direct"
    )
    return coalesce("utm_source", fallback_channel).alias("channel")


def lower_case(text: Column) -> Column:
    """Lowercase ``text`` using the UNICODE collation so that the result does not depend on the JVM locale."""
    return lower(collate(text, "UNICODE")).cast("string")


def normalize_tag(tag: Column | str) -> Column:
    """Trim and lowercase a tag, returning null if the result is empty."""
    trimmed = trim(tag)
    return when(trimmed != "", lower_case(trimmed))


def extract_referrer_host(referrer: Column | str) -> Column:
    """Return the URL's lowercase host without a leading 'www.', or an empty string if it has no host."""
    authority = regexp_extract(referrer, "://([^/?#:]*)", 1)
    return regexp_replace(lower_case(authority), r"\Awww\.", "")


def funnel_step_number(funnel: Funnel = FUNNEL) -> Column:
    """Return a pageview's 1-based step number in ``funnel``, or 0 if its page is not in the funnel."""
    url = col("pageview_url")
    return first_matching_label(
        ((url.isin(*step.pages), number) for number, step in enumerate(funnel, 1)), 0
    )
