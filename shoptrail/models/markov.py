"""Absorbing Markov chains over pages and over channels.

Both chains are estimated from finite paths, so every state can reach an absorbing state and the linear systems
have a unique solution. An ``edges`` table has the columns ``source``, ``target`` and ``chance``
(the transition probability).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    greatest,
    least,
    lit,
    stack,
    substr,
    when,
)

from shoptrail.functions.measures import safe_divide, sum_or_zero
from shoptrail.models.elimination import compute_expected_visits
from shoptrail.models.krylov import solve_linear_system
from shoptrail.operators.skew import salted_join
from shoptrail.sources.sizes import force_sort_merge_join
from shoptrail.sources.staging import Workspace, materialize

# Channel names are free text, so they are prefixed to avoid colliding with the conversion state.
_CONVERSION_STATE = "won"
_CHANNEL_PREFIX = ">"


def compute_page_values(transitions: DataFrame, goal_url: str) -> DataFrame:
    """Return each page's view count and its probability of eventually reaching ``goal_url``.

    Pages with a single successor are contracted first, because crawlers can create arbitrarily long chains and
    the solver advances one edge per iteration. The system for the remaining pages is then solved in Spark.
    URLs are free text whose cardinality grows with traffic, so page and transition tables are never broadcast.
    """
    source, target = col("source"), col("target")
    with Workspace(transitions.sparkSession) as workspace:
        transitions = workspace.store(
            transitions.select(
                col("from_url").alias("source"), col("to_url").alias("target"), "moves"
            )
        )
        # Self-loops (reloads) only delay absorption, so drop them and renormalize the other transitions.
        is_departure = ~source.eqNullSafe(target)
        is_out_edge = is_departure & target.isNotNull() & (source != goal_url)
        aggregates = (
            F.sum("moves"),
            F.sum(when(is_departure, col("moves"))),
            count_if(is_out_edge) == 1,
        )
        pages = workspace.store(
            transitions.groupBy("source")
            .agg(*aggregates)
            .toDF("source", "views", "departures", "one_way")
        )
        outgoing = salted_join(
            pages,
            "source",
            {"target": transitions.filter(is_out_edge)},
            "inner",
            broadcast=False,
        )
        edges = outgoing.select(
            "source",
            "target",
            safe_divide("moves", "departures").alias("chance"),
            "one_way",
        )

        endpoints = pages.filter("not one_way")
        shortcuts = _resolve_chain_ends(
            workspace, edges.filter("one_way").drop("one_way"), endpoints
        )
        contracted = _extend_edges(edges.filter("not one_way"), shortcuts).groupBy(
            "source", "target"
        )
        constants = endpoints.select(
            "source", (source == goal_url).cast("double").alias("constant")
        )
        solution = solve_linear_system(
            workspace,
            workspace.store(contracted.agg(F.sum("chance").alias("chance"))),
            constants,
        )

        page_values = salted_join(
            solution.toDF("target", "value"),
            "target",
            {"source": shortcuts},
            "inner",
            broadcast=False,
        )
        probability = least(greatest(col("chance") * col("value"), lit(0.0)), lit(1.0))
        columns = (
            source.alias("pageview_url"),
            "views",
            probability.alias("order_probability"),
        )
        return materialize(
            pages.join(force_sort_merge_join(page_values), "source", "left").select(
                *columns
            )
        )


def _extend_edges(edges: DataFrame, next_edges: DataFrame) -> DataFrame:
    """Extend each edge with the one in ``next_edges`` that starts at its target, multiplying their probabilities."""
    outgoing = next_edges.withColumnsRenamed({"source": "via", "chance": "then"})
    incoming = edges.select("source", col("target").alias("via"), "chance")
    joined = salted_join(
        outgoing, "via", {"source": incoming}, "inner", broadcast=False
    )
    return joined.withColumn("chance", col("chance") * col("then")).select(
        next_edges.columns
    )


def _resolve_chain_ends(
    workspace: Workspace, chain_edges: DataFrame, endpoints: DataFrame
) -> DataFrame:
    """Return an edge from each page to the first endpoint along ``chain_edges``. Endpoints map to themselves.

    Pointer jumping doubles the path length on each iteration. Pages that only lead into a cycle are dropped.
    """
    self_loops = endpoints.selectExpr(
        "source", "source AS target", "double(1) AS chance", "true AS done"
    )
    paths = workspace.store(
        self_loops.union(chain_edges.withColumn("done", lit(False)))
    )
    previous_unresolved = None
    while (unresolved := paths.filter("not done").count()) not in (
        0,
        previous_unresolved,
    ):
        extended_paths = workspace.store(_extend_edges(paths, paths))
        workspace.release(paths)
        paths = extended_paths
        previous_unresolved = unresolved
    return paths.filter("done").drop("done")


def compute_removal_attribution(transitions: DataFrame) -> DataFrame:
    """Compute each channel's removal effect and attribute conversions in proportion to it.

    Removing a channel loses the conversions of all paths that reach it. A channel with ``n`` sessions and
    ``g`` expected visits per path that reaches it is reached by ``n / g`` paths. Two values per channel
    from a single chain therefore give every removal effect, without solving a new chain for each removal.
    """
    source = col("source")
    target = col("target")
    conversion = lit(_CONVERSION_STATE)
    zero = lit(0.0)
    with Workspace(transitions.sparkSession) as workspace:
        states = (
            concat(lit(_CHANNEL_PREFIX), name) for name in ("channel", "next_channel")
        )
        transitions = workspace.store(
            transitions.select(*states, "moves", "wins").toDF(
                "source", "target", "moves", "wins"
            )
        )
        totals = F.sum("moves").alias("sessions"), F.sum("wins").alias("wins")
        channels = workspace.store(transitions.groupBy("source").agg(*totals))
        outgoing = salted_join(
            channels, "source", {"target": transitions.drop("wins").dropna()}, "inner"
        )
        # Add each channel's conversion edge, plus zero-weight edges that request its expected visits
        # to itself and to the conversion state.
        extra_edges = (
            (source, conversion, safe_divide("wins", "sessions")),
            (source, source, zero),
            (conversion, source, zero),
        )
        stacked = stack(
            lit(4),
            *(field for edge in extra_edges for field in edge),
            conversion,
            conversion,
            zero,
        )
        edges = outgoing.select(
            "source", "target", safe_divide("moves", "sessions").alias("chance")
        )
        visits = compute_expected_visits(
            workspace, edges.union(channels.select(stacked))
        )

        channel_stats = visits.groupBy(target.alias("channel")).agg(
            F.sum(when(source == target, col("visits"))).alias("own_visits"),
            sum_or_zero(when(source == conversion, col("visits"))).alias(
                "chance_to_win"
            ),
        )
        losses = channel_stats.join(
            channels.withColumnRenamed("source", "channel"), "channel"
        ).select(
            substr("channel", lit(len(_CHANNEL_PREFIX) + 1)).alias("channel"),
            (safe_divide("sessions", "own_visits") * col("chance_to_win")).alias(
                "lost_wins"
            ),
            "wins",
        )
        losses = materialize(losses)
    total_conversions, total_losses = (
        losses.agg(F.sum(column)).scalar() for column in ("wins", "lost_wins")
    )
    return losses.select(
        "channel",
        safe_divide("lost_wins", total_conversions).alias("removal_effect"),
        (safe_divide("lost_wins", total_losses) * total_conversions).alias(
            "attributed_conversions"
        ),
    )
