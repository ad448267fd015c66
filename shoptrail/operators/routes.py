"""Path analysis: the most common full session paths and frequent page sequences."""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    bit_xor,
    broadcast,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    floor,
    greatest,
    length,
    lit,
    row_number,
    sequence,
    size,
    substr,
    transform,
    when,
    xxhash64,
    zip_with,
)

from shoptrail.functions.measures import safe_divide, sum_or_zero
from shoptrail.operators.navigation import select_views_with_url
from shoptrail.operators.sequences import (
    compute_reverse_cumulative,
    collect_in_id_order,
    collect_chunks,
    with_lookahead,
)
from shoptrail.operators.sessions import with_order_totals
from shoptrail.operators.skew import salted_join
from shoptrail.session import run_concurrently
from shoptrail.sources.schemas import SESSION_ID, VIEW_ID
from shoptrail.sources.staging import Workspace, materialize

PATH_SEPARATOR = " > "
INITIAL_LOOKAHEAD = 16
# The paths of hot sessions are compared in sections of this many characters.
SECTION_CHARACTERS = 2**18


class _Routes(NamedTuple):
    """The ``urls`` that sessions viewed, whether they ``converted``, and how many ``sessions`` a row represents.

    Identical ``ordinary`` sessions are grouped into one row with a representative session id. A ``hot``
    (skewed) session has one row per chunk of its views; ``hot`` is None if there is no such session.
    """

    ordinary: DataFrame
    hot: DataFrame | None

    def session_counts(self) -> DataFrame:
        columns = SESSION_ID, "converted", "sessions"
        counts = self.ordinary.select(*columns)
        return (
            counts
            if self.hot is None
            else counts.union(self.hot.select(*columns).distinct())
        )

    def hot_with_following(self, pages: int) -> DataFrame:
        return with_lookahead(self.hot, SESSION_ID, VIEW_ID, "urls", pages)


def _build_routes(views: DataFrame, orders: DataFrame) -> _Routes:
    chunks = collect_chunks(
        select_views_with_url(views).withColumnRenamed("pageview_url", "urls"),
        SESSION_ID,
        VIEW_ID,
        "urls",
    )
    by_route = with_order_totals(chunks.filter(~col("hot")), orders).groupBy(
        "urls", "converted"
    )
    tables = by_route.agg(
        F.min(SESSION_ID).alias(SESSION_ID), F.count("*").alias("sessions")
    ), chunks.filter("hot")
    ordinary, hot = run_concurrently(
        views.sparkSession, (partial(materialize, df, long_rows=True) for df in tables)
    )
    if hot.isEmpty():
        return _Routes(ordinary, None)
    # The number of hot sessions has a fixed bound, so their outcomes can be broadcast.
    outcomes = with_order_totals(hot.select(SESSION_ID).distinct(), orders).select(
        SESSION_ID, "converted", "sessions"
    )
    return _Routes(ordinary, hot.join(broadcast(materialize(outcomes)), SESSION_ID))


def find_top_paths(views: DataFrame, orders: DataFrame, top: int = 20) -> DataFrame:
    """Find the ``top`` most common full paths of converted and of unconverted sessions, with reloads collapsed."""
    routes = _build_routes(views, orders)
    counts = _count_paths(
        routes.ordinary.withColumn(
            "path", array_join(_collapse_reloads(array()), PATH_SEPARATOR)
        )
    )
    if routes.hot is not None:
        counts = _with_top_hot_paths(routes, materialize(counts), top)
    # Safe to broadcast: there is only one row for each value of ``converted``.
    totals = (
        routes.session_counts()
        .groupBy("converted")
        .agg(F.sum("sessions").alias("total"))
    )
    top_paths = _rank_top_paths(counts, top).join(broadcast(totals), "converted")
    return top_paths.select(
        "converted",
        "position",
        "path",
        "sessions",
        safe_divide("sessions", "total").alias("share"),
    )


def _collapse_reloads(lookahead: Column) -> Column:
    """Remove consecutive duplicates from ``urls``, comparing the last URL with the first of ``lookahead``."""
    next_urls = F.slice(concat("urls", lookahead), 2, size("urls"))
    return array_compact(
        zip_with(
            "urls",
            next_urls,
            lambda url, next_url: when(~url.eqNullSafe(next_url), url),
        )
    )


def _count_paths(paths: DataFrame) -> DataFrame:
    representative_id = F.min(SESSION_ID).alias(SESSION_ID)
    return paths.groupBy("converted", "path").agg(
        F.sum("sessions").alias("sessions"), representative_id
    )


def _rank_top_paths(counts: DataFrame, top: int) -> DataFrame:
    """Rank paths per ``converted`` value. Spark limits the rank in each task first, so each shuffles only its ``top`` rows."""
    position = row_number().over(
        Window.partitionBy("converted").orderBy(desc("sessions"), "path")
    )
    return counts.withColumn("position", position).filter(col("position") <= top)


def _with_top_hot_paths(routes: _Routes, counts: DataFrame, top: int) -> DataFrame:
    """Return path counts that include the ``top`` paths of all sessions, given the ``counts`` of ordinary sessions.

    A hot session's path is assembled only if it ranks in the ``top``. Until then it stays in chunks, with a
    separator before every page.
    """
    text = concat_ws(
        PATH_SEPARATOR, lit(""), _collapse_reloads(col("following"))
    ).alias("text")
    with Workspace(counts.sparkSession) as workspace:
        chunks = routes.hot_with_following(1).select(
            SESSION_ID, VIEW_ID, "converted", "sessions", text
        )
        chunks = workspace.store(chunks, long_rows=True)
        hot_candidates = workspace.store(_find_candidate_sessions(chunks, counts, top))
        if not workspace.row_count(hot_candidates):
            return counts
        same_length_paths = counts.withColumn("length", length("path")).join(
            hot_candidates, ["converted", "length"], "semi"
        )
        ordinary_candidates = (
            _rank_top_paths(counts, top)
            .drop("position")
            .union(same_length_paths.select(counts.columns))
            .distinct()
        )
        ordinary_chunks = ordinary_candidates.withColumns(
            {VIEW_ID: lit(0), "text": concat(lit(PATH_SEPARATOR), "path")}
        )
        hot_chunks = salted_join(
            hot_candidates.select(SESSION_ID), SESSION_ID, {VIEW_ID: chunks}, "inner"
        )
        candidate_chunks = workspace.store(
            hot_chunks.unionByName(ordinary_chunks.select(chunks.columns)),
            long_rows=True,
        )
        sections = workspace.store(
            _split_paths_into_chunks(candidate_chunks), long_rows=True
        )
        return materialize(
            _whole_paths(_select_top_paths(workspace, sections, top), sections),
            long_rows=True,
        )


def _find_candidate_sessions(
    chunks: DataFrame, ordinary_counts: DataFrame, top: int
) -> DataFrame:
    """Find the hot sessions whose path could rank in the ``top``, based only on its ``length``.

    Equal paths have equal lengths, so the number of sessions, hot or not, with the same path length is an
    upper bound on a path's session count. The path is pruned if ``top`` other paths each exceed that bound.
    """
    path_lengths = chunks.groupBy(SESSION_ID, "converted").agg(
        (F.sum(length("text")) - len(PATH_SEPARATOR)).alias("length")
    )
    cutoff_paths = _rank_top_paths(ordinary_counts, top).filter(col("position") == top)
    thresholds = cutoff_paths.select("converted", col("sessions").alias("bar"))
    candidate_lengths = (
        path_lengths.select("converted", "length", lit(1).alias("sessions"))
        .union(ordinary_counts.select("converted", length("path"), "sessions"))
        .groupBy("converted", "length")
        .agg(F.sum("sessions").alias("at_most"))
        .join(broadcast(thresholds), "converted", "left")
        .filter(col("bar").isNull() | (col("at_most") >= col("bar")))
    )
    return path_lengths.join(candidate_lengths, ["converted", "length"], "semi")


def _split_paths_into_chunks(chunks: DataFrame) -> DataFrame:
    """Re-split paths at fixed character offsets, so that equal paths have identical numbered sections."""
    chunk_lengths = chunks.select(SESSION_ID, VIEW_ID, length("text").alias("ahead"))
    total_lengths = chunk_lengths.groupBy(SESSION_ID).agg(F.sum("ahead").alias("total"))
    remaining_lengths = compute_reverse_cumulative(
        chunk_lengths, SESSION_ID, VIEW_ID, {"ahead": F.sum}
    )
    chunks_with_lengths = chunks.join(
        salted_join(total_lengths, SESSION_ID, {VIEW_ID: remaining_lengths}, "inner"),
        [SESSION_ID, VIEW_ID],
    )
    # The leading separator gets a negative offset, so it falls before section 0.
    start_offset = col("total") - col("ahead") - len(PATH_SEPARATOR)
    section = col("section")
    section_range = sequence(
        *(
            floor(offset / SECTION_CHARACTERS)
            for offset in (start_offset, start_offset + length("text"))
        )
    )
    slice_offset = greatest(section * SECTION_CHARACTERS - start_offset, lit(0))
    slice_length = (section + 1) * SECTION_CHARACTERS - start_offset - slice_offset
    exploded = chunks_with_lengths.withColumn("section", explode(section_range)).filter(
        section >= 0
    )
    slices = exploded.withColumn(
        "text", substr("text", (slice_offset + 1).cast("int"), slice_length.cast("int"))
    )
    section_text = concat_ws("", collect_in_id_order(VIEW_ID, "text")).alias("text")
    return slices.groupBy(SESSION_ID, "converted", "sessions", "section").agg(
        section_text
    )


def _select_top_paths(workspace: Workspace, sections: DataFrame, top: int) -> DataFrame:
    """Return a representative session for each of the ``top`` paths, with the path's ``sessions``.

    Paths are identified by a 128-bit hash. Ties at the cutoff are broken by comparing one section at a time.
    """
    hashes = (bit_xor(xxhash64(lit(seed), "section", "text")) for seed in range(2))
    hashed_paths = sections.groupBy(SESSION_ID, "converted", "sessions").agg(
        array(*hashes).alias("path")
    )
    candidates = (
        _count_paths(hashed_paths).withColumn("place", -col("sessions")).drop("path")
    )
    rank = F.rank().over(Window.partitionBy("converted").orderBy("place", "text"))
    for section in count():
        section_texts = sections.filter(col("section") == section).select(
            SESSION_ID, "text"
        )
        ranked = candidates.join(section_texts, SESSION_ID, "left").withColumn(
            "place", rank
        )
        candidates = workspace.store(ranked.filter(col("place") <= top).drop("text"))
        if candidates.groupBy("converted").count().filter(col("count") > top).isEmpty():
            return candidates


def _whole_paths(winners: DataFrame, sections: DataFrame) -> DataFrame:
    top_sections = sections.select(SESSION_ID, "section", "text").join(
        broadcast(winners), SESSION_ID
    )
    path = concat_ws("", collect_in_id_order("section", "text")).alias("path")
    return top_sections.groupBy(SESSION_ID, "converted", "sessions").agg(path)


def find_frequent_sequences(
    views: DataFrame,
    orders: DataFrame,
    min_share: Fraction = Fraction(1, 200),
    min_sessions: int = 2,
) -> DataFrame:
    """Find the contiguous page sequences, of any length, that occur in at least ``min_share`` of sessions.

    Sequences are counted on the distinct routes, up to a maximum length. Every contiguous subsequence of a
    frequent sequence is frequent (the Apriori property), so the search is complete once none reaches that
    length; until then the length doubles. For the same reason only sequences that begin and end with a
    frequent pair of pages are counted.
    """
    routes = _build_routes(views, orders)
    total_sessions = routes.session_counts().agg(sum_or_zero("sessions")).first()[0]
    min_support = max(min_sessions, math.ceil(min_share * total_sessions))
    frequent_pairs = _filter_by_support(
        _explode_suffixes(routes, 2), min_support
    ).select(col("urls").alias("pair"))
    max_length = INITIAL_LOOKAHEAD
    while True:
        candidates = (
            _explode_suffixes(routes, max_length)
            .join(frequent_pairs, F.slice("urls", 1, 2) == col("pair"), "semi")
            .withColumn("length", explode(sequence(lit(2), size("urls"))))
            .withColumn("urls", F.slice("urls", 1, col("length")))
            .join(frequent_pairs, F.slice("urls", -2, 2) == col("pair"), "semi")
        )
        frequent_sequences = _filter_by_support(candidates, min_support)
        if frequent_sequences.filter(size("urls") == max_length).isEmpty():
            sequence_columns = array_join("urls", PATH_SEPARATOR).alias("pages"), size(
                "urls"
            ).alias("page_count")
            return frequent_sequences.select(
                *sequence_columns, "sessions", "converted_sessions"
            )
        max_length *= 2


def _explode_suffixes(routes: _Routes, max_length: int) -> DataFrame:
    """Explode each route into its suffixes of two or more ``urls``, truncated to ``max_length``."""
    chunks = routes.ordinary.withColumn("following", array().cast("array<string>"))
    if routes.hot is not None:
        chunks = chunks.union(
            routes.hot_with_following(max_length - 1).select(chunks.columns)
        )

    def slice_suffixes(extended_urls: Column) -> Column:
        return transform(
            "urls", lambda _, index: F.slice(extended_urls, index + 1, max_length)
        )

    # Pass the concatenation as a lambda argument so it is evaluated once per route, not once per position.
    suffixes = explode(
        transform(array(concat("urls", "following")), slice_suffixes)[0]
    ).alias("urls")
    return chunks.select(SESSION_ID, "converted", "sessions", suffixes).filter(
        size("urls") > 1
    )


def _filter_by_support(occurrences: DataFrame, min_support: int) -> DataFrame:
    distinct_occurrences = occurrences.select(
        "urls", SESSION_ID, "converted", "sessions"
    ).distinct()
    counts = distinct_occurrences.groupBy("urls").agg(
        F.sum("sessions").alias("sessions"),
        sum_or_zero(when(col("converted"), col("sessions"))).alias(
            "converted_sessions"
        ),
    )
    return materialize(counts.filter(col("sessions") >= min_support))
