"""Build all twelve board reports from the three base tables in one resumable run."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    to_date,
    when,
)
from pyspark.sql.types import NumericType

from shoptrail.functions.labels import in_segment
from shoptrail.operators import billing_pages, funnels, landing_pages, traffic
from shoptrail.operators.sessions import (
    get_first_views,
    in_scope,
    build_week_calendar,
    with_order_totals,
)
from shoptrail.session import run_concurrently
from shoptrail.settings import STUDY, Study
from shoptrail.sources.schemas import SESSION_ID
from shoptrail.sources.shop import Shop, SourceLike
from shoptrail.sources.sizes import in_range_of, fits_broadcast_threshold
from shoptrail.sources.staging import create_scratch_folder
from shoptrail.sources.stored import StoredTable

_PERIOD_COLUMNS = ("month", "month_nr", "week_nr")
_LABEL_COLUMNS = ("utm_campaign", "when_created", "first_page_seen", "when_billed")

ReportBuilders = Mapping[str, Callable[[], DataFrame]]


@dataclass(frozen=True)
class _ResumableRun:
    """Writes tables under ``output``, skipping those already completed by a run with the same ``edition``."""

    spark: SparkSession
    output: str
    edition: str

    def store(self, builders: ReportBuilders) -> dict[str, DataFrame]:
        jobs = (
            partial(self._store, name, builder) for name, builder in builders.items()
        )
        return dict(zip(builders, run_concurrently(self.spark, jobs)))

    def _store(self, name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        table = StoredTable(self.spark, f"{self.output}/{name}")
        if table.notes.get("edition") != self.edition:
            table.overwrite(builder(), edition=self.edition)
        return table.read()


def board_report_run(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    study: Study = STUDY,
    *,
    revision: str = "",
    by_year: bool = False,
) -> DataFrame:
    """Write the twelve board reports as tables under ``output`` and return their measures in long format.

    The result has one row per report, report row and measure. A rerun with the same source, study
    and ``revision`` reuses completed tables and builds only the missing ones. Pass a new ``revision``
    to force a full rebuild after the source data changes. With ``by_year``, months and weeks are
    also grouped by year, and the result includes a ``year`` column.
    """
    shop = Shop(spark, source, check=True)
    sessions, views, orders = shop.base_tables()
    run = _ResumableRun(
        spark,
        output or create_scratch_folder(spark, "board"),
        repr((shop.source, study, revision, by_year)),
    )
    [daily_totals] = run.store(
        {
            "staging/daily_tallies": partial(
                daily_tallies, sessions, views, orders, study
            )
        }
    ).values()
    reports = run.store(_report_builders(daily_totals, study, by_year))
    measures_df = reduce(
        DataFrame.union,
        (_unpivot_report(name, report) for name, report in reports.items()),
    )
    return measures_df if by_year else measures_df.drop("year")


def daily_tallies(
    sessions: DataFrame, views: DataFrame, orders: DataFrame, study: Study
) -> DataFrame:
    """Pre-aggregate by day and traffic dimensions so that all twelve reports share one pass over the base tables.

    Rows at exactly midnight are grouped separately because they can belong to a different test phase. Landing
    pages and funnel steps are counted only within the funnel window, with each view counted once per session record.
    """
    funnel = study.landing_test_funnel
    in_window = funnels.in_funnel_window(study.landing_test)
    is_billing_view = billing_pages.is_billing_view(study.cutoff, study.billing_test)
    if not fits_broadcast_threshold(views):
        views = views.filter(
            is_billing_view | in_range_of(sessions.filter(in_window), SESSION_ID)
        )
    version_counts = billing_pages.count_version_views(
        when(is_billing_view, col("pageview_url")), study.billing_test
    )
    view_stats = get_first_views(
        views, *funnels.count_step_views(funnel), *version_counts
    )
    session_totals = with_order_totals(
        traffic.with_referrer_flags(sessions, study.engines), orders
    )

    day = to_date("created_at")
    period_keys = day.alias("day"), (
        col("created_at") == day.cast("timestamp_ntz")
    ).alias("at_midnight")
    dimensions = (
        "utm_source",
        "utm_campaign",
        "device_type",
        *(f"{engine}_session1" for engine in study.engines),
    )
    measures = (
        "sessions",
        "records",
        "orders",
        "units",
        "revenue",
        "cogs",
        *billing_pages.BILLING_TOTAL_COLUMNS,
    )
    step_cols = (f"{step.name}_views" for step in funnel)
    return (
        billing_pages.derive_billing_totals(
            session_totals.join(view_stats, SESSION_ID, "left")
        )
        .groupBy(
            *period_keys,
            *dimensions,
            when(in_window, col("first_page_seen")).alias("first_page_seen"),
        )
        .agg(
            F.min("created_at").alias("created_at"),
            *(F.sum(measure).alias(measure) for measure in measures),
            *(
                F.sum(when(in_window, col(column) * col("records"))).alias(column)
                for column in step_cols
            ),
        )
    )


def _report_builders(
    daily_totals: DataFrame, study: Study, by_year: bool
) -> ReportBuilders:
    in_scope_df = daily_totals.filter(in_scope(study.cutoff))
    funnel = study.landing_test_funnel
    main_source_df = in_scope_df.filter(in_segment(study.main_source))
    by_campaign = traffic.with_value_flags(
        main_source_df, "utm_campaign", study.campaigns
    )
    by_device = traffic.with_value_flags(
        in_scope_df.filter(in_segment(study.main_campaign)),
        "device_type",
        study.devices,
    )
    by_source = traffic.with_source_flags(in_scope_df, study.sources)
    by_channel = traffic.with_channel_flags(by_source, study.sources, study.engines)
    test_segment_df = in_scope_df.filter(in_segment(study.landing_test.segment))
    funnel_window_df = daily_totals.filter(funnels.in_funnel_window(study.landing_test))
    step_counts = funnels.compute_step_counts(
        funnel_window_df.withColumn("records", lit(1)), funnel
    )
    calendar = build_week_calendar(daily_totals, "first_day_of_week", by_year)
    return {
        "monthly_source_trend": partial(traffic.revenue_trend, main_source_df, by_year),
        "monthly_campaign_trend": partial(
            traffic.campaign_trend, main_source_df, by_year
        ),
        "monthly_campaign_pivot": partial(
            traffic.campaign_pivot, by_campaign, study.campaigns, by_year
        ),
        "monthly_device_pivot": partial(
            traffic.device_pivot, by_device, study.devices, by_year
        ),
        "monthly_channel_mix": partial(
            traffic.channel_pivot, by_channel, study.sources, by_year
        ),
        "monthly_conversion_rate": partial(
            traffic.conversion_trend, in_scope_df, by_year
        ),
        "landing_test_phases": partial(
            landing_pages.phase_summary, test_segment_df, study.landing_test
        ),
        "funnel_step_counts": lambda: step_counts,
        "funnel_click_through": partial(funnels.click_through, step_counts, funnel),
        "weekly_billing_revenue": partial(
            billing_pages.weekly_revenue, in_scope_df, calendar, by_year
        ),
        "billing_test_phases": partial(
            billing_pages.phase_revenue, in_scope_df, study.billing_test
        ),
        "monthly_billing_sessions": partial(
            billing_pages.monthly_records, in_scope_df, by_year
        ),
    }


def _unpivot_report(name: str, report: DataFrame) -> DataFrame:
    def get_column_or_null(*candidates: str) -> Column:
        return next(
            (col(column) for column in candidates if column in report.columns),
            lit(None),
        )

    numeric_cols = (
        field.name for field in report.schema if isinstance(field.dataType, NumericType)
    )
    measures = [
        column for column in numeric_cols if column not in ("year", *_PERIOD_COLUMNS)
    ]
    measure_map = map_from_arrays(
        lit(measures), array(*(col(column).cast("double") for column in measures))
    )
    return report.select(
        lit(name).alias("report"),
        get_column_or_null("year").cast("int").alias("year"),
        get_column_or_null(*_PERIOD_COLUMNS).cast("int").alias("period_nr"),
        get_column_or_null(*_LABEL_COLUMNS).cast("string").alias("label"),
        explode(measure_map).alias("measure", "amount"),
    )
