"""Solve ``x = b + Q x`` with GMRES (Saad and Schultz, 1986) for a sparse matrix stored as a DataFrame.

All vectors stay distributed, with one row per state. Each iteration is one Spark job: it multiplies the latest basis
vector by the matrix using a salted join and a sum, and observes the inner products needed to build the next vector.
Only those inner products and the small least-squares problem they define are held on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
    zip_with,
)

from shoptrail.functions.measures import constant, sum_or_zero
from shoptrail.operators.skew import find_hot_keys
from shoptrail.sources.sizes import force_sort_merge_join
from shoptrail.sources.staging import Workspace

# Convergence threshold on the estimated error. Relative to the solution's norm when that norm is below 1.
TOLERANCE = 1e-10


def solve_linear_system(
    workspace: Workspace, edges: DataFrame, constants: DataFrame
) -> DataFrame:
    """Solve for the ``value`` of each ``source``: its ``constant`` plus the sum of ``chance * value[target]``.

    ``constants`` must have one row per state. The solution is a linear combination of ``b``, ``Q b``, ``Q Q b``, etc.,
    so it is exactly 0 for states with no path to a nonzero constant. The basis is never truncated or restarted, so the
    solver always terminates. The iteration count depends on the graph structure, not on the length of its random walks.
    """
    hot_keys = broadcast(find_hot_keys(edges, "target", "source"))
    num_salts = coalesce("shares", lit(1))
    salt = pmod(xxhash64("source"), num_salts).alias("share")
    edges = workspace.store(
        edges.join(hot_keys, "target", "left").select(
            "source", "target", "chance", salt
        )
    )
    states = constants.join(
        hot_keys.withColumnRenamed("target", "source"), "source", "left"
    )
    vectors = states.select(
        "source", num_salts.alias("shares"), array("constant").alias("basis")
    )
    gram = np.zeros((0, 0))
    hessenberg = np.zeros((1, 0))
    staged_tables = []
    while True:
        basis_size = len(gram) + 1
        table, latest_dots, image_dots = _multiply_latest_basis_vector(
            workspace, edges, vectors, basis_size
        )
        workspace.release(*staged_tables)
        staged_tables = [table]
        gram = np.pad(gram, (0, 1))
        gram[-1] = gram[:, -1] = latest_dots
        norms = np.sqrt(gram.diagonal())
        if (weights := _solve_weights_if_converged(hessenberg, norms)) is not None:
            return table.select("source", _linear_combination(weights).alias("value"))

        projection_weights = (
            np.linalg.lstsq(gram / np.outer(norms, norms), image_dots / norms)[0]
            / norms
        )
        hessenberg = np.pad(hessenberg, (0, 1))
        hessenberg[:, -1] = [*projection_weights, norms[-1]]
        orthogonalized = (
            col("image") - _linear_combination(projection_weights)
        ) / float(norms[-1])
        vectors = table.select(
            "source", "shares", array_append("basis", orthogonalized).alias("basis")
        )


def _multiply_latest_basis_vector(
    workspace: Workspace, edges: DataFrame, vectors: DataFrame, basis_size: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Multiply the latest basis vector by the matrix and materialize the result as ``image`` alongside the basis.

    Return that table and the inner products of each basis vector with the latest vector and with its image.
    """
    exploded_salts = explode(sequence(lit(0), col("shares") - 1)).alias("share")
    latest_vector = vectors.select(
        col("source").alias("target"),
        exploded_salts,
        element_at("basis", -1).alias("newest"),
    )
    terms = edges.join(force_sort_merge_join(latest_vector), ["target", "share"])
    image = terms.groupBy("source").agg(
        F.sum(col("chance") * col("newest")).alias("image")
    )
    with_image = vectors.join(force_sort_merge_join(image), "source", "left").fillna(
        {"image": 0.0}
    )
    observation = Observation()
    pairs = (
        (operand, i)
        for operand in (f"basis[{basis_size - 1}]", "image")
        for i in range(basis_size)
    )
    dot_products = (
        sum_or_zero(expr(f"basis[{i}] * {operand}")).alias(f"{operand}{i}")
        for operand, i in pairs
    )
    table = workspace.store(with_image.observe(observation, *dot_products))
    observed = (
        list(observation.get.values())
        if workspace.row_count(table)
        else [0.0] * 2 * basis_size
    )
    return table, *np.reshape(observed, (2, basis_size))


def _solve_weights_if_converged(
    hessenberg: np.ndarray, norms: np.ndarray
) -> np.ndarray | None:
    """Return the basis weights that minimize the residual, or ``None`` if the estimated error exceeds the tolerance.

    Column ``k`` of ``hessenberg`` is ``Q`` times basis vector ``k``, expressed in basis coordinates.
    """
    if len(norms) == 1:
        return None if norms[0] else np.zeros(1)
    system = norms[:, None] * (np.eye(*hessenberg.shape) - hessenberg) / norms[:-1]
    q_factor, r_factor = np.linalg.qr(system, "complete")
    *rhs, residual = norms[0] * q_factor[0]
    solution, _, _, singular_values = np.linalg.lstsq(r_factor[:-1], rhs, rcond=0)
    if abs(residual) > TOLERANCE * singular_values[-1] * min(
        np.linalg.norm(solution), 1
    ):
        return None
    return np.append(solution / norms[:-1], 0)


def _linear_combination(weights: np.ndarray) -> Column:
    terms = zip_with(
        "basis",
        constant(weights.tolist(), "array<double>"),
        lambda value, weight: value * weight,
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)
