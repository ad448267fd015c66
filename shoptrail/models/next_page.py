"""Predict a visitor's next funnel step, or exit, from the current page and device."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from shoptrail.functions.dates import start_of_day
from shoptrail.functions.labels import first_matching_label, funnel_step_number
from shoptrail.functions.measures import constant
from shoptrail.operators.sequences import with_next_values
from shoptrail.operators.sessions import prefilter_by_sessions
from shoptrail.operators.skew import salted_join
from shoptrail.settings import DEVICES, FUNNEL
from shoptrail.sources.schemas import SESSION_ID, VIEW_ID

EXIT = -1

# A context overrides its step's most frequent transition only with a lead of more than this many standard deviations.
MIN_LEAD = 2

# A context is a (page, device) pair. Known values are indexed from 1, and unknown values are encoded as 0.
_PAGES = [page for step in FUNNEL for page in step.pages]
_PAGE_TO_STEP = [
    0,
    *(index for index, step in enumerate(FUNNEL, 1) for _ in step.pages),
]


def predict_next_steps(
    sessions: DataFrame, views: DataFrame, cutoff: date
) -> DataFrame:
    """Train on sessions before ``cutoff`` and predict the next step for each pageview in the remaining sessions."""
    is_training = col("created_at") < start_of_day(cutoff)
    counts = (
        _build_transitions(sessions.filter(is_training), views)
        .groupBy("page", "device", "actual_next")
        .count()
    )
    predictions = constant(choose_transitions(counts.collect()), "array<array<int>>")
    return _build_transitions(sessions.filter(~is_training), views).select(
        VIEW_ID,
        SESSION_ID,
        "actual_next",
        predictions[col("page")][col("device")].alias("predicted_next"),
    )


def choose_transitions(counts: Iterable[tuple[int, int, int, int]]) -> list[list[int]]:
    """Build a ``[page][device]`` lookup table of predictions from (page, device, next step, count) rows."""
    by_step = defaultdict(Counter)
    by_context = defaultdict(Counter)
    for page, device, next_step, count in counts:
        by_step[_PAGE_TO_STEP[page]][next_step] += count
        by_context[page, device][next_step] += count

    def choose_next_step(page: int, device: int) -> int:
        observed = by_context[page, device]
        baseline = _most_frequent_transition(by_step[_PAGE_TO_STEP[page]])
        candidate = _most_frequent_transition(observed)
        return (
            candidate
            if observed[candidate] - observed[baseline]
            > MIN_LEAD * math.sqrt(observed[candidate] + observed[baseline])
            else baseline
        )

    return [
        [choose_next_step(page, device) for device in range(len(DEVICES) + 1)]
        for page in range(len(_PAGE_TO_STEP))
    ]


def _most_frequent_transition(counts: Counter) -> int:
    return min(
        counts, key=lambda next_step: (-counts[next_step], next_step), default=EXIT
    )


def _build_transitions(sessions: DataFrame, views: DataFrame) -> DataFrame:
    page = first_matching_label(
        ((col("pageview_url") == url, index) for index, url in enumerate(_PAGES, 1)), 0
    )
    device = first_matching_label(
        ((col("device_type") == name, index) for index, name in enumerate(DEVICES, 1)),
        0,
    )
    encoded_views = prefilter_by_sessions(views, sessions).select(
        SESSION_ID, VIEW_ID, page.alias("page"), funnel_step_number().alias("step")
    )
    transitions = with_next_values(encoded_views, SESSION_ID, VIEW_ID, ["step"]).select(
        SESSION_ID,
        VIEW_ID,
        "page",
        coalesce("next_step", lit(EXIT)).alias("actual_next"),
    )
    return salted_join(
        sessions.select(SESSION_ID, device.alias("device")),
        SESSION_ID,
        {VIEW_ID: transitions},
        "inner",
    )
