"""Landing page performance and the incremental value of a landing page split test."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from shoptrail.functions.dates import (
    start_of_day,
    in_date_range,
    sunday_week_number,
    week_start,
)
from shoptrail.functions.labels import first_matching_label
from shoptrail.functions.measures import flag, money_sum, safe_divide, sum_or_zero
from shoptrail.operators.sessions import summarize_session_views, with_week_calendar
from shoptrail.operators.split_tests import in_arm
from shoptrail.settings import SplitTest
from shoptrail.sources.schemas import ORDER_ID, SESSION_ID

LIFT_METRICS = ("cvr_rate_in_percentage", "avg_revenue_per_session")

_PAGE_ARMS = {"home": "control", "lander": "variant"}


def phase(test: SplitTest) -> Column:
    """Label a session's start as before, during or after ``test``. The midnight that ends the test counts as during."""
    started_at = col("created_at")
    cases = [
        (started_at < start_of_day(test.first_day), "before_test"),
        (started_at <= start_of_day(test.day_after), "during_test"),
    ]
    return first_matching_label(cases, "after_test").alias("when_created")


def with_variant_flags(df: DataFrame, test: SplitTest) -> DataFrame:
    """Add ``home_session`` and ``lander_session`` to rows that have ``first_page_seen``."""
    landing_page = col("first_page_seen")
    return df.withColumns(
        {
            "home_session": flag(landing_page == test.control_page),
            "lander_session": flag(landing_page == test.variant_page),
        }
    )


def label_landing_records(
    landing_records: DataFrame, calendar: DataFrame, test: SplitTest
) -> DataFrame:
    """Label records that have ``first_page_seen`` with their week, test phase and landing variant."""
    labelled = with_variant_flags(landing_records, test).withColumn(
        "week_nr", sunday_week_number("created_at")
    )
    return with_week_calendar(labelled, calendar).select(
        "month_nr",
        "week_nr",
        "week_start_date",
        SESSION_ID,
        "created_at",
        phase(test),
        "utm_source",
        "utm_campaign",
        "first_page_seen",
        "home_session",
        "lander_session",
        ORDER_ID,
        "price_usd",
    )


def phase_summary(totals: DataFrame, test: SplitTest) -> DataFrame:
    """Summarize conversion and revenue before, during and after ``test``, sorted by descending phase label."""
    sessions = F.sum("sessions")
    orders = F.sum("orders")
    revenue = money_sum("revenue")
    phases = totals.groupBy(phase(test)).agg(
        sessions.alias("sessions_total"),
        orders.alias("orders_total"),
        (safe_divide(orders, sessions) * 100).alias("cvr_rate_in_percentage"),
        safe_divide(revenue, sessions).alias("avg_revenue_per_session"),
        revenue.alias("revenue_total"),
    )
    return phases.orderBy(desc("when_created"))


def relative_lift(
    phases: DataFrame, metrics: Sequence[str] = LIFT_METRICS
) -> DataFrame:
    """Return one row per metric of a :func:`phase_summary`, with its relative change from before to after the test."""

    def phase_value(metric: str, label: str) -> Column:
        return F.max(when(col("when_created") == f"{label}_test", col(metric))).alias(
            f"{label}_value"
        )

    metric_structs = [
        struct(
            lit(name).alias("metric"),
            phase_value(name, "before"),
            phase_value(name, "after"),
        )
        for name in metrics
    ]
    comparison = phases.agg(array(*metric_structs).alias("metrics")).select(
        inline("metrics")
    )
    return comparison.withColumn("lift", safe_divide("after_value", "before_value") - 1)


def estimate_incremental_value(arms: DataFrame, test: SplitTest) -> DataFrame:
    """Return one row that extrapolates the conversion gain during ``test`` to all sessions after it."""
    is_during_test = in_date_range("created_at", test.first_day, test.last_day)
    is_after_test = col("created_at") >= start_of_day(test.day_after)
    arm_conditions = {
        page: is_during_test & in_arm(arm) for page, arm in _PAGE_ARMS.items()
    }
    metrics = arms.agg(
        *(
            count_if(condition).alias(f"{page}_sessions")
            for page, condition in arm_conditions.items()
        ),
        *(
            safe_divide(_orders(condition), count_if(condition)).alias(f"{page}_rate")
            for page, condition in arm_conditions.items()
        ),
        count_if(is_after_test).alias("later_sessions"),
        safe_divide(
            F.sum(when(is_after_test, col("revenue"))), _orders(is_after_test)
        ).alias("avg_order_value"),
    )
    extra_orders = (col("lander_rate") - col("home_rate")) * col("later_sessions")
    return metrics.withColumns(
        {
            "extra_orders": extra_orders,
            "extra_revenue": extra_orders * col("avg_order_value"),
        }
    )


def compute_weekly_traffic_split(arms: DataFrame) -> DataFrame:
    """Compute weekly sessions, orders and orders per session for each tested landing page."""
    arm_conditions = {page: in_arm(arm) for page, arm in _PAGE_ARMS.items()}
    return arms.groupBy(week_start("created_at").alias("week_start")).agg(
        *(
            count_if(condition).alias(f"{page}_sessions")
            for page, condition in arm_conditions.items()
        ),
        count_if(col("variant").isNull()).alias("other_sessions"),
        *(
            _orders(condition).alias(f"{page}_orders")
            for page, condition in arm_conditions.items()
        ),
        *(
            safe_divide(_orders(condition), count_if(condition)).alias(f"{page}_rate")
            for page, condition in arm_conditions.items()
        ),
    )


def compute_bounce_rates(totals: DataFrame, views: DataFrame) -> DataFrame:
    """Compute bounce rate, conversion rate and revenue per session by landing page and device."""
    session_count = count("*")
    sessions_with_views = totals.join(summarize_session_views(views), SESSION_ID)
    return sessions_with_views.groupBy("landing_page", "device_type").agg(
        session_count.alias("sessions"),
        safe_divide(count_if(col("pageviews") == 1), session_count).alias(
            "bounce_rate"
        ),
        safe_divide(count_if("converted"), session_count).alias("conversion_rate"),
        safe_divide(sum_or_zero("revenue"), session_count).alias("revenue_per_session"),
    )


def _orders(condition: Column) -> Column:
    return sum_or_zero(when(condition, col("orders")))
