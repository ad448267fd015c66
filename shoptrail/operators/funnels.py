"""Funnel metrics from landing page to order: view counts, session counts, and ordered step completion."""

from __future__ import annotations

from itertools import accumulate, pairwise
from string import ascii_lowercase
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from shoptrail.functions.dates import start_of_day
from shoptrail.functions.labels import first_matching_label, funnel_step_number
from shoptrail.functions.measures import flag, money_or_zero, safe_divide, sum_or_zero
from shoptrail.operators.sequences import concatenate_chunks, collect_chunks
from shoptrail.operators.sessions import (
    get_first_views,
    prefilter_by_sessions,
    with_landing_page,
)
from shoptrail.operators.skew import salted_join
from shoptrail.settings import Funnel, SplitTest
from shoptrail.sources.schemas import ORDER_ID, SESSION_ID, VIEW_ID


def in_funnel_window(test: SplitTest) -> Column:
    """Match the board report's funnel period: the start of ``test`` to 00:00 on its last day, inclusive."""
    return col("created_at").between(
        start_of_day(test.first_day), start_of_day(test.last_day)
    )


def with_step_flags(views: DataFrame, funnel: Funnel) -> DataFrame:
    """Add ``<step>_view``: 1 if the view is of one of the step's pages, else 0."""
    return views.withColumns(
        {
            f"{step.name}_view": flag(col("pageview_url").isin(*step.pages))
            for step in funnel
        }
    )


def build_flagged_records(
    sessions: DataFrame, views: DataFrame, orders: DataFrame, funnel: Funnel
) -> DataFrame:
    """Return one row per session, order and view, with the session's landing page and the view's step flags."""
    children = {
        ORDER_ID: orders.select(SESSION_ID, ORDER_ID),
        VIEW_ID: prefilter_by_sessions(views, sessions).select(
            SESSION_ID, VIEW_ID, "pageview_url"
        ),
    }
    records = salted_join(with_landing_page(sessions, views), SESSION_ID, children)
    columns = (
        SESSION_ID,
        "first_page_seen",
        VIEW_ID,
        "pageview_url",
        "created_at",
        ORDER_ID,
    )
    return with_step_flags(records.select(*columns), funnel)


def count_step_views(funnel: Funnel) -> list[Column]:
    """Return aggregate expressions that count the views of each step, as ``<step>_views``."""
    return [
        count_if(col("pageview_url").isin(*step.pages)).alias(f"{step.name}_views")
        for step in funnel
    ]


def with_step_view_counts(
    sessions: DataFrame, views: DataFrame, funnel: Funnel
) -> DataFrame:
    """Add each session's first view and :func:`count_step_views` columns; null for sessions without views."""
    return sessions.join(
        get_first_views(
            prefilter_by_sessions(views, sessions), *count_step_views(funnel)
        ),
        SESSION_ID,
        "left",
    )


def compute_step_counts(
    session_totals: DataFrame, funnel: Funnel, unit: Literal["view", "session"] = "view"
) -> DataFrame:
    """Count each step by landing page, from session totals enriched by :func:`with_step_view_counts`.

    With ``unit='view'``, every view counts once per record of its session. With ``unit='session'``, a
    session counts once in each step that it viewed.
    """
    if unit not in ("view", "session"):
        raise ValueError(f"unit must be 'view' or 'session', not {unit!r}")

    def count_step(view_count: Column) -> Column:
        return (
            sum_or_zero(view_count * col("records"))
            if unit == "view"
            else count_if(view_count > 0)
        )

    step_counts = (
        count_step(col(f"{step.name}_views")).alias(step.count_column)
        for step in funnel
    )
    return session_totals.groupBy("first_page_seen").agg(*step_counts)


def click_through(counts: DataFrame, funnel: Funnel) -> DataFrame:
    """Divide each count from :func:`compute_step_counts` by the previous one. Repeat views can push a rate above 1."""
    rates = (
        safe_divide(step.count_column, prior.count_column).alias(step.rate_column)
        for prior, step in pairwise(funnel)
    )
    return counts.select("first_page_seen", *rates)


def build_session_funnel(session_totals: DataFrame, funnel: Funnel) -> DataFrame:
    """For each landing page in the first step, count the sessions that reach each step and that convert."""
    reached = [col(f"{step.name}_views") > 0 for step in funnel] + [col("converted")]
    funnel_sessions = session_totals.filter(
        col("first_page_seen").isin(*funnel[0].pages)
    )
    step_counts = funnel_sessions.groupBy("first_page_seen").agg(
        array(*map(count_if, reached)).alias("sizes")
    )
    return step_counts.select(
        "*", posexplode("sizes").alias("index", "sessions")
    ).select(
        "first_page_seen",
        (col("index") + 1).alias("step_nr"),
        "sessions",
        safe_divide("sessions", get("sizes", col("index") - 1)).alias("step_rate"),
    )


def estimate_opportunities(
    totals: DataFrame, views: DataFrame, funnel: Funnel
) -> DataFrame:
    """Estimate the sessions and revenue gained by matching the shop-wide pass rate, by channel, device and step.

    A session has entered every step up to the highest that it viewed, and a converted session has passed them all.
    Each extra session that passes a step is valued at the shop-wide revenue per session that passed it.
    """
    highest_steps = (
        views.filter(funnel_step_number(funnel) > 0)
        .groupBy(SESSION_ID)
        .agg(F.max(funnel_step_number(funnel)).alias("highest"))
    )
    depth = (
        when(col("converted"), len(funnel) + 1).otherwise(col("highest")).alias("depth")
    )
    aggregates = count("*").alias("sessions"), F.sum("revenue").alias("revenue")
    depth_totals = (
        totals.join(highest_steps, SESSION_ID, "left")
        .groupBy("channel", "device_type", depth)
        .agg(*aggregates)
    )
    step = col("step_nr")
    step_numbers = explode(sequence(lit(1), lit(len(funnel))))
    entered_steps = depth_totals.withColumn("step_nr", step_numbers).filter(
        col("depth") >= step
    )
    segment_totals = entered_steps.groupBy("channel", "device_type", step).agg(
        F.sum("sessions").alias("entered"),
        sum_or_zero(when(col("depth") > step, col("sessions"))).alias("passed"),
        F.sum("revenue").alias("revenue"),
    )
    # Cast to decimal so that the product of two counts cannot overflow.
    step_window = Window.partitionBy(step)
    total_entered, total_passed = (
        F.sum(column).over(step_window).cast("decimal(18)")
        for column in ("entered", "passed")
    )
    missed_sessions = safe_divide(
        greatest(col("entered") * total_passed - col("passed") * total_entered, lit(0)),
        total_entered,
    )
    revenue_per_session = coalesce(
        safe_divide(money_or_zero(F.sum("revenue").over(step_window)), total_passed),
        lit(0.0),
    )
    metrics = {
        "shop_rate": safe_divide(total_passed, total_entered),
        "missed_sessions": missed_sessions,
        "extra_revenue": missed_sessions * revenue_per_session,
    }
    return segment_totals.withColumns(metrics).drop("revenue")


def ordered_funnel(
    sessions: DataFrame, views: DataFrame, funnel: Funnel, by: str = "device_type"
) -> DataFrame:
    """Count the sessions that reached each step in order and that stopped there, for each value of ``by``."""
    depth = col("depth")
    step_counts = (
        struct(
            lit(step_number).alias("step_nr"),
            count_if(depth >= step_number).alias("reached"),
            count_if(depth == step_number).alias("stopped"),
        )
        for step_number in range(1, len(funnel) + 1)
    )
    session_depths = sessions.join(
        compute_ordered_depth(views, funnel), SESSION_ID, "left"
    )
    return (
        session_depths.groupBy(by)
        .agg(array(*step_counts).alias("steps"))
        .select(by, inline("steps"))
    )


def compute_ordered_depth(views: DataFrame, funnel: Funnel) -> DataFrame:
    """Compute ``depth``, the number of steps completed in view id order, for each session with a funnel view.

    Views are encoded as a ``trail`` string with one letter per step. A chunk of that string affects the
    result only through the steps it completes from each starting depth. A long chunk is therefore
    compressed to just those steps, deepest start first so that one run cannot extend another.
    """
    step_codes = ascii_lowercase[: len(funnel)]
    max_compressed_length = len(step_codes) * (len(step_codes) + 1) // 2

    def compress(encoded_steps: Column) -> Column:
        suffixes = (step_codes[depth:] for depth in reversed(range(len(step_codes))))
        matched_prefixes = (
            left(lit(suffix), _subsequence_prefix_length(encoded_steps, suffix))
            for suffix in suffixes
        )
        return when(
            length(encoded_steps) > max_compressed_length, concat(*matched_prefixes)
        ).otherwise(encoded_steps)

    url = col("pageview_url")
    step_code = first_matching_label(
        (url.isin(*step.pages), code)
        for step, code in zip(funnel, step_codes, strict=True)
    )
    encoded_views = views.select(SESSION_ID, VIEW_ID, step_code.alias("trail")).filter(
        col("trail").isNotNull()
    )
    chunks = collect_chunks(encoded_views, SESSION_ID, VIEW_ID, "trail").withColumn(
        "trail", concat_ws("", "trail")
    )
    encoded_sessions = concatenate_chunks(
        chunks, SESSION_ID, VIEW_ID, "trail", compress
    )
    return encoded_sessions.select(
        SESSION_ID, _subsequence_prefix_length(col("trail"), step_codes).alias("depth")
    )


def _subsequence_prefix_length(encoded_steps: Column, pattern: str) -> Column:
    """Return the length of the longest prefix of ``pattern`` that is a subsequence of ``encoded_steps``."""

    def find_next(position: Column, code: str) -> Column:
        # A failed search returns position 0, and so does every search that starts from 0.
        return F.position(lit(code), encoded_steps, position)

    _, *positions = accumulate(pattern, find_next, initial=lit(1))
    return sum(least(position, lit(1)) for position in positions)
