"""Expected visit counts in a Markov chain, computed only for pairs of states connected by an edge.

States are eliminated in passes, lowest degree first: paths through a state are replaced by shortcut edges between its
neighbours. Back substitution then derives the visits for each state's edges from the visits between its neighbours
(Takahashi, Fagan and Chin, 1973). Each pass eliminates many non-adjacent blocks of states in parallel. High-degree
states are deferred until their low-degree neighbours are eliminated, which avoids fill-in between those neighbours.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    log2,
    pmod,
    struct,
    when,
    xxhash64,
)

from shoptrail.operators.skew import salted_join
from shoptrail.sources.staging import Workspace

BLOCK_STATES = 64

_EDGE_KEYS = ["source", "target"]


def compute_expected_visits(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """For each edge, compute the expected ``visits`` to ``source`` of a random walk starting at ``target``.

    ``chance`` is the transition probability; use 0 to query a pair with no transition. Every state needs a self-loop.
    Visits are sums and products of non-negative numbers, so they are exactly 0 where no path exists.
    """
    edges = workspace.store(_sum_parallel_edges(edges))
    passes = []
    while workspace.row_count(edges):
        assigned_edges = workspace.store(_assign_elimination_blocks(workspace, edges))
        blocks = assigned_edges.filter("block is not null").groupBy("block")
        shortcuts = workspace.store(
            blocks.applyInArrow(
                _compute_shortcut_edges, f"block long, {edges.schema.toDDL()}"
            )
        )
        passes.append((blocks, shortcuts))
        workspace.release(edges)
        edges = workspace.store(
            _sum_parallel_edges(
                assigned_edges.filter("block is null").unionByName(
                    shortcuts, allowMissingColumns=True
                )
            )
        )
    visits = edges.withColumnRenamed("chance", "visits")
    for blocks, shortcuts in reversed(passes):
        shortcut_visits = shortcuts.join(visits, _EDGE_KEYS).select(
            col("block").alias("of_block"), *_EDGE_KEYS, "visits"
        )
        block_visits = blocks.cogroup(shortcut_visits.groupBy("of_block")).applyInArrow(
            _back_substitute_visits, visits.schema
        )
        visits = workspace.store(visits.union(block_visits))
    return visits


def _sum_parallel_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy(_EDGE_KEYS).agg(F.sum("chance").alias("chance"))


def _assign_elimination_blocks(workspace: Workspace, edges: DataFrame) -> DataFrame:
    """Tag each edge with the ``block`` that eliminates one of its endpoints in this pass, or null if none does.

    Blocks are numbered by degree tier (powers of two), then by state hash. A state is eliminated in this pass
    unless it has a neighbour in a lower-numbered block, so the lowest block is always eliminated in full.
    """
    endpoints = edges.select(explode(array(*_EDGE_KEYS)).alias("state"))
    degrees = workspace.store(
        endpoints.groupBy("state").agg(count("*").alias("degree"))
    )
    blocks_per_tier = -(-workspace.row_count(degrees) // BLOCK_STATES)
    tier = ceil(log2(greatest("degree", lit(2 * BLOCK_STATES))))
    state_blocks = degrees.select(
        "state",
        (tier * blocks_per_tier + pmod(xxhash64("state"), lit(blocks_per_tier))).alias(
            "block"
        ),
    )

    def join_endpoint_blocks(assignments: DataFrame) -> DataFrame:
        with_source_block = salted_join(
            assignments.toDF("source", "source_block"),
            "source",
            {"target": edges},
            "inner",
        )
        return salted_join(
            assignments.toDF("target", "target_block"),
            "target",
            {"source": with_source_block},
            "inner",
        )

    endpoint_structs = array(
        *(
            struct(col(key).alias("state"), col(f"{key}_block").alias("block"))
            for key in _EDGE_KEYS
        )
    )
    adjacent_blocks = join_endpoint_blocks(state_blocks).select(
        inline(endpoint_structs), least("source_block", "target_block").alias("lowest")
    )
    elimination_blocks = adjacent_blocks.groupBy("state").agg(
        when(F.min("lowest") == F.min("block"), F.min("block")).alias("block")
    )
    block = coalesce("source_block", "target_block").alias("block")
    return join_endpoint_blocks(workspace.store(elimination_blocks)).select(
        *_EDGE_KEYS, "chance", block
    )


class _EliminationStep(NamedTuple):
    """An eliminated state, its expected visits before leaving, and its edge probabilities at elimination time."""

    state: str
    stay: float
    sources: dict[str, float]
    targets: dict[str, float]


def _eliminate_states(
    block: pa.Table,
) -> tuple[list[_EliminationStep], dict[str, dict[str, float]]]:
    """Eliminate the states whose self-loop is in ``block``. Return the elimination steps and the remaining edges."""
    out_edges: dict[str, dict[str, float]] = defaultdict(dict)
    in_edges: dict[str, dict[str, float]] = defaultdict(dict)
    for source, target, prob in sorted(
        zip(*block.select([*_EDGE_KEYS, "chance"]).to_pydict().values())
    ):
        out_edges[source][target] = in_edges[target][source] = prob
    steps = []
    for state in sorted(
        (state for state in out_edges if state in out_edges[state]),
        key=lambda state: len(out_edges[state]),
    ):
        sources = in_edges.pop(state)
        targets = out_edges.pop(state)
        holding_time = 1 / (1 - targets.pop(state))
        del sources[state]
        for target in targets:
            del in_edges[target][state]
        for source, in_prob in sources.items():
            successors = out_edges[source]
            del successors[state]
            for target, out_prob in targets.items():
                successors[target] = in_edges[target][source] = (
                    successors.get(target, 0.0) + in_prob * holding_time * out_prob
                )
        steps.append(_EliminationStep(state, holding_time, sources, targets))
    return steps, out_edges


def _to_edge_table(values: dict[tuple[str, str], float], value_col: str) -> pa.Table:
    endpoints = (pa.array([edge[i] for edge in values], pa.string()) for i in range(2))
    return pa.table(
        [*endpoints, pa.array(values.values(), pa.float64())], [*_EDGE_KEYS, value_col]
    )


def _compute_shortcut_edges(block: pa.Table) -> pa.Table:
    _, remaining_edges = _eliminate_states(block)
    probs = {
        (source, target): prob
        for source in remaining_edges
        for target, prob in remaining_edges[source].items()
    }
    return _to_edge_table(probs, "chance").append_column(
        "block", pa.repeat(block["block"][0], len(probs))
    )


def _back_substitute_visits(block: pa.Table, known: pa.Table) -> pa.Table:
    """Compute the visits for a block's edges from the ``known`` visits for its shortcut edges.

    ``visits[a, b]`` is the expected number of visits to ``a`` starting from ``b``.
    """
    visits = {
        (row["source"], row["target"]): row["visits"] for row in known.to_pylist()
    }
    for state, holding_time, sources, targets in reversed(_eliminate_states(block)[0]):
        for source in sources:
            visits[source, state] = holding_time * sum(
                out_prob * visits[source, target]
                for target, out_prob in targets.items()
            )
        for target in (*targets, state):
            arrivals = sum(
                in_prob * visits[source, target] for source, in_prob in sources.items()
            )
            visits[state, target] = holding_time * (arrivals + (target == state))
    return _to_edge_table(
        {
            edge: visits[edge]
            for edge in zip(*block.select(_EDGE_KEYS).to_pydict().values())
        },
        "visits",
    )
