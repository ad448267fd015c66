"""Streaming metrics with exact distinct counts for hourly traffic and the billing test.

Each job deduplicates against a table of already counted visitors or sessions before updating its totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from shoptrail.functions.dates import hour_start, in_date_range
from shoptrail.functions.labels import channel, in_segment
from shoptrail.functions.measures import money_or_zero, safe_divide, sum_or_zero
from shoptrail.operators.sessions import prefilter_by_sessions, with_order_totals
from shoptrail.settings import STUDY, Study
from shoptrail.sources.schemas import SESSION_ID, SESSIONS, VIEWS
from shoptrail.sources.shop import SourceLike
from shoptrail.sources.sizes import force_sort_merge_join
from shoptrail.sources.staging import materialize
from shoptrail.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    StreamJob,
    TableUpdate,
    merge_by_sum,
)


def stream_hourly_traffic(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Count sessions, mobile sessions and exact distinct visitors per channel and clock hour."""
    job = StreamJob(spark, source, output, pace)
    hourly_traffic = job.table("hourly_traffic", "hour_start", "channel")
    counted_visitors = job.table("counted_visitors", "hour_start", "channel", "user_id")

    def find_new_visitors(sessions: DataFrame) -> DataFrame:
        return counted_visitors.unseen(
            sessions.select(counted_visitors.key).dropna().distinct()
        )

    def compute_deltas(sessions: DataFrame) -> DataFrame:
        combined = sessions.drop("user_id").unionByName(
            find_new_visitors(sessions), allowMissingColumns=True
        )
        return combined.groupBy(hourly_traffic.key).agg(
            count("mobile").alias("sessions"),
            count_if("mobile").alias("mobile_sessions"),
            count("user_id").alias("visitors"),
        )

    is_mobile = col("device_type").eqNullSafe("mobile").alias("mobile")
    stream = job.read(SESSIONS).select(
        hour_start("created_at").alias("hour_start"), channel(), "user_id", is_mobile
    )
    job.run(
        stream,
        [
            TableUpdate(hourly_traffic, compute_deltas, merge_by_sum(hourly_traffic)),
            TableUpdate(counted_visitors, find_new_visitors),
        ],
    )
    return hourly_traffic.read()


def stream_billing_test_monitor(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    study: Study = STUDY,
) -> DataFrame:
    """Aggregate views, sessions, orders and revenue by billing page and device for sessions in the billing test.

    Only views are streamed. Sessions and orders are read once, when the job starts.
    """
    job = StreamJob(spark, source, output, pace)
    billing_test = study.billing_test
    report = job.table("scoreboard", "billing_page_version", "device_type")
    counted_sessions = job.table("counted_sessions", SESSION_ID, "billing_page_version")
    eligible_sessions = job.shop.sessions.filter(
        in_date_range("created_at", billing_test.first_day, billing_test.last_day)
        & in_segment(billing_test.segment)
    )
    session_totals = with_order_totals(
        force_sort_merge_join(eligible_sessions), job.shop.orders
    )
    session_totals = materialize(
        session_totals.select(SESSION_ID, "device_type", "orders", "revenue")
    )

    def get_exposures(views: DataFrame) -> DataFrame:
        view_counts = views.groupBy(counted_sessions.key).agg(count("*").alias("views"))
        return view_counts.join(
            force_sort_merge_join(prefilter_by_sessions(session_totals, views)),
            SESSION_ID,
        )

    def compute_deltas(views: DataFrame) -> DataFrame:
        exposures = get_exposures(views)
        first_exposures = counted_sessions.unseen(exposures).drop("views")
        combined = exposures.select(*report.key, "views").unionByName(
            first_exposures, allowMissingColumns=True
        )
        return combined.groupBy(report.key).agg(
            F.sum("views").alias("views"),
            count(SESSION_ID).alias("sessions"),
            sum_or_zero("orders").alias("orders"),
            money_or_zero(F.sum("revenue")).alias("revenue"),
        )

    def find_new_sessions(views: DataFrame) -> DataFrame:
        return counted_sessions.unseen(get_exposures(views)).select(
            counted_sessions.key
        )

    def with_revenue_per_session(metrics: DataFrame) -> DataFrame:
        return metrics.withColumn(
            "revenue_per_session", safe_divide("revenue", "sessions")
        )

    page = col("pageview_url")
    stream = (
        job.read(VIEWS)
        .filter(page.isin(*billing_test.pages))
        .select(SESSION_ID, page.alias("billing_page_version"))
    )
    report_update = TableUpdate(
        report, compute_deltas, merge_by_sum(report), finish=with_revenue_per_session
    )
    job.run(stream, [report_update, TableUpdate(counted_sessions, find_new_sessions)])
    return report.read()
