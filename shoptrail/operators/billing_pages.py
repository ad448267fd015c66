"""Revenue metrics for the two versions of the billing page.

Board reports count *billing records*: one per (order, billing view) pair in a session, with nulls for a
missing side. Only :func:`build_billing_records` expands the pairs into rows. The reports multiply
the two counts instead, using the session-level output of :func:`with_billing_totals` (``tallies``).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    when,
)

from shoptrail.functions.dates import (
    start_of_day,
    month_keys,
    in_date_range,
    week_keys,
    week_start,
)
from shoptrail.functions.measures import money_or_zero, safe_divide, sum_or_zero
from shoptrail.operators.sessions import with_week_calendar
from shoptrail.operators.skew import salted_join
from shoptrail.operators.split_tests import ARMS, in_arm
from shoptrail.settings import SplitTest
from shoptrail.sources.schemas import ORDER_ID, SESSION_ID, VIEW_ID

BILLING_TOTAL_COLUMNS = (
    "records_1",
    "records_2",
    "viewed_records",
    "revenue_1",
    "revenue_2",
    "record_revenue",
)

_PAGE_VERSIONS = (1, 2)


def is_billing_view(cutoff: date, test: SplitTest) -> Column:
    """Return whether a pageview is of either billing page and occurred before the ``cutoff`` date."""
    return col("pageview_url").isin(*test.pages) & (
        col("created_at") < start_of_day(cutoff)
    )


def billing_views(views: DataFrame, cutoff: date, test: SplitTest) -> DataFrame:
    """Return the pageviews matching :func:`is_billing_view`, including repeat views."""
    return views.filter(is_billing_view(cutoff, test)).select(
        VIEW_ID, SESSION_ID, "pageview_url"
    )


def count_version_views(url: Column, test: SplitTest) -> list[Column]:
    """Return aggregates that count the views of each page version, as ``views_1`` and ``views_2``."""
    return [
        count_if(url == page).alias(f"views_{n}")
        for n, page in zip(_PAGE_VERSIONS, test.pages)
    ]


def experiment_phase(test: SplitTest) -> Column:
    """Label sessions by whether they started before ``test``. Both pages stayed live, so no end date applies."""
    is_before_test = col("created_at") < start_of_day(test.first_day)
    return (
        when(is_before_test, "before_test").otherwise("after_test").alias("when_billed")
    )


def build_billing_records(
    sessions: DataFrame,
    orders: DataFrame,
    billing_pageviews: DataFrame,
    test: SplitTest,
) -> DataFrame:
    """Return one row per billing record of ``sessions``, with indicator and revenue columns per page version."""
    children = {
        ORDER_ID: orders.select(SESSION_ID, ORDER_ID, "price_usd"),
        VIEW_ID: billing_pageviews,
    }
    is_version = {
        version: col("pageview_url") == page
        for version, page in zip(_PAGE_VERSIONS, test.pages)
    }
    return salted_join(sessions, SESSION_ID, children).select(
        *month_keys(),
        *week_keys(),
        "created_at",
        experiment_phase(test),
        SESSION_ID,
        ORDER_ID,
        "price_usd",
        col("pageview_url").alias("billing_page_version"),
        *(when(is_version[n], 1).alias(f"billing_v{n}") for n in _PAGE_VERSIONS),
        *(
            when(is_version[n], col("price_usd")).alias(f"billing_{n}_revenue")
            for n in _PAGE_VERSIONS
        ),
    )


def with_billing_totals(
    totals: DataFrame, billing_pageviews: DataFrame, test: SplitTest
) -> DataFrame:
    """Add billing record counts and revenue totals to each session.

    ``records_1`` and ``records_2`` count the records of each page version, and ``viewed_records`` is their sum.
    ``revenue_1``, ``revenue_2`` and ``record_revenue`` sum the prices of each version's records and
    of all records; they are null where no such record has an order.
    """
    view_counts = billing_pageviews.groupBy(SESSION_ID).agg(
        *count_version_views(col("pageview_url"), test)
    )
    return derive_billing_totals(totals.join(view_counts, SESSION_ID, "left"))


def derive_billing_totals(totals: DataFrame) -> DataFrame:
    """Add the :func:`with_billing_totals` columns to totals that already have :func:`count_version_views` counts."""
    views = {n: coalesce(f"views_{n}", lit(0)) for n in _PAGE_VERSIONS}
    billing_columns = {
        **{f"records_{n}": views[n] * col("records") for n in _PAGE_VERSIONS},
        **{
            f"revenue_{n}": when(views[n] > 0, col("revenue") * views[n])
            for n in _PAGE_VERSIONS
        },
        "viewed_records": (views[1] + views[2]) * col("records"),
        "record_revenue": col("revenue") * greatest(views[1] + views[2], lit(1)),
    }
    return totals.withColumns(billing_columns).drop("views_1", "views_2")


def weekly_revenue(
    tallies: DataFrame,
    calendar: DataFrame,
    by_year: bool = False,
    null_safe_total: bool = False,
) -> DataFrame:
    """Return weekly revenue per billing record, for each version and pooled, sorted by week.

    The pooled value is null unless both versions have an order that week. With ``null_safe_total``,
    a version without orders counts as zero revenue.
    """
    pooled_sum = sum_or_zero if null_safe_total else F.sum
    weekly = tallies.groupBy(*week_keys(by_year)).agg(
        *(
            _revenue_per_record(n).alias(f"revenue_per_billing{n}_session")
            for n in _PAGE_VERSIONS
        ),
        safe_divide(
            pooled_sum("revenue_1") + pooled_sum("revenue_2"), F.sum("viewed_records")
        ).alias("revenue_per_billing_total"),
    )
    metrics = [column for column in weekly.columns if column not in calendar.columns]
    return (
        with_week_calendar(weekly, calendar)
        .select(*calendar.columns, *metrics)
        .orderBy(*calendar.columns)
    )


def phase_revenue(tallies: DataFrame, test: SplitTest) -> DataFrame:
    """Divide the revenue of all records by the number with a billing view, before and since the start of ``test``."""
    return tallies.groupBy(experiment_phase(test)).agg(
        safe_divide(F.sum("record_revenue"), F.sum("viewed_records")).alias(
            "revenue_per_billing_page_sessions"
        )
    )


def monthly_records(tallies: DataFrame, by_year: bool = False) -> DataFrame:
    """Count the billing records of each page version by month."""
    return tallies.groupBy(*month_keys(by_year=by_year)).agg(
        *(
            F.sum(f"records_{n}").alias(f"number_of_billing{n}_sessions")
            for n in _PAGE_VERSIONS
        ),
        F.sum("viewed_records").alias("number_of_total_billing_sessions"),
    )


def monthly_impact(tallies: DataFrame, test: SplitTest, as_of: date) -> DataFrame:
    """Return one row with the lift in revenue per record during ``test``, scaled to the month before ``as_of``."""
    in_test_period = in_date_range("created_at", test.first_day, test.last_day)
    is_recent = col("created_at") >= add_months(lit(as_of), -1).cast("timestamp_ntz")
    control_mean, variant_mean = (
        _revenue_per_record(n, in_test_period) for n in _PAGE_VERSIONS
    )
    recent_views = sum_or_zero(when(is_recent, col("viewed_records")))
    recent_variant_views = sum_or_zero(when(is_recent, col("records_2")))
    return tallies.filter(in_test_period | is_recent).agg(
        control_mean.alias("revenue_per_billing1"),
        variant_mean.alias("revenue_per_billing2"),
        (variant_mean - control_mean).alias("lift"),
        recent_views.alias("recent_billing_views"),
        recent_variant_views.alias("recent_billing2_views"),
        ((variant_mean - control_mean) * recent_views).alias("monthly_impact"),
        ((variant_mean - control_mean) * recent_variant_views).alias(
            "monthly_impact_billing2"
        ),
    )


def reconcile_monthly_totals(tallies: DataFrame) -> DataFrame:
    """Compare actual monthly sessions and revenue with the reported, record-based totals."""
    return tallies.groupBy(*month_keys()).agg(
        count("*").alias("sessions"),
        F.sum("records").alias("reported_sessions"),
        count_if(col("viewed_records") > 0).alias("billing_sessions"),
        F.sum("viewed_records").alias("reported_billing_sessions"),
        money_or_zero(F.sum("revenue")).alias("revenue"),
        money_or_zero(F.sum("record_revenue")).alias("reported_revenue"),
    )


def weekly_session_value(assignments: DataFrame) -> DataFrame:
    """Return weekly mean revenue per billing session, counting each once under the first version it viewed."""
    is_version = {n: in_arm(arm) for n, arm in zip(_PAGE_VERSIONS, ARMS)}
    mean_revenue = {
        n: safe_divide(
            sum_or_zero(when(is_version[n], col("revenue"))), count_if(is_version[n])
        )
        for n in _PAGE_VERSIONS
    }
    billing_sessions = assignments.filter(col("variant").isNotNull())
    return billing_sessions.groupBy(week_start("created_at").alias("week_start")).agg(
        *(
            count_if(is_version[n]).alias(f"billing{n}_sessions")
            for n in _PAGE_VERSIONS
        ),
        *(
            mean_revenue[n].alias(f"revenue_per_billing{n}_session")
            for n in _PAGE_VERSIONS
        ),
        safe_divide(sum_or_zero("revenue"), count("*")).alias(
            "revenue_per_billing_total"
        ),
    )


def _revenue_per_record(version: int, condition: Column | None = None) -> Column:
    revenue = col(f"revenue_{version}")
    records = col(f"records_{version}")
    if condition is not None:
        revenue = when(condition, revenue)
        records = when(condition, records)
    return safe_divide(F.sum(revenue), F.sum(records))
