"""Near-duplicate vector detection using tiled int8 matrix products, with no false negatives.

A unit vector ``x`` is quantised to ``scale * codes`` with int8 codes, and stored with the exact norm ``e`` of its
quantisation error. By the Cauchy-Schwarz inequality, the dot product of two quantised vectors is within
``e1 + e2 + e1 * e2`` of their cosine similarity. The codes are split into blocks, and every pair of blocks (a tile)
is screened with that bound. Full vectors are then shuffled only to tiles where they may have a match, and only
candidate pairs are verified in double precision. A tile emits a neighbour count and one spanning edge per vector
instead of all matching pairs.

Screening is exhaustive, so its cost is quadratic in the number of distinct vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from shoptrail.llm.arrays import pack_binary, normalize_rows, unpack_binary
from shoptrail.llm.components import connected_components, union_roots, with_component
from shoptrail.llm.joins import salted_join
from shoptrail.operators.skew import find_hot_keys_from_sizes
from shoptrail.sources.staging import Workspace, materialize

# Approximate cap on int8 codes per block. A tile's full vectors take at most 16 times this many bytes.
MAX_BLOCK_CODES = 2**22
# Blocks are split further, down to this many vectors, so that every core gets some tiles.
MIN_BLOCK_ROWS = 1024
_TILES_PER_CORE = 4
_PRODUCT_ROWS = 512
# Allows for rounding error in the bound itself, which is computed in single precision.
_ROUNDING_MARGIN = 1e-5
_TILE_KEYS = ["dimensions", "first", "second"]


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as ``scales * codes``, with the norm of each quantisation error in ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        unit_vectors = normalize_rows(_rescale_rows(vectors))
        scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
        )

    def cosine_bounds(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return an upper bound on the cosine similarity of each pair of ``left`` and ``right`` rows."""
        # Float multiplication is exact for these integers, and faster than NumPy's integer routines.
        dtype = np.float32 if self.codes.shape[1] * 127**2 < 2**24 else np.float64
        bounds = self.codes[left].astype(dtype) @ self.codes[right].astype(dtype).T
        bounds *= self.scales[left, None].astype(dtype)
        bounds *= self.scales[right].astype(dtype)
        bounds += (
            self.errors[left, None] * (1 + self.errors[right].max()) + _ROUNDING_MARGIN
        ).astype(dtype)
        bounds += self.errors[right].astype(dtype)
        return bounds


def find_similar_vector_groups(
    vectors: DataFrame, *, min_cosine: float = 0.9
) -> DataFrame:
    """Group similar vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows are linked if the double-precision cosine similarity of their ``embedding`` arrays is at least
    ``min_cosine``; identical vectors are always linked. A component's id is its smallest integer ``vec_id``, and
    that row is kept. Null, empty and zero vectors, and those containing a null or non-finite value, have no links.
    Vectors of different dimensions are never linked. A row with a null id has no links and a null component. For
    duplicate ids, the vector that sorts last is used. Other columns are ignored, and empty input gives no groups.
    """
    input_df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_df = input_df.filter(
        col("vec_id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    with Workspace(vectors.sparkSession) as workspace:
        rows = valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
        rows = workspace.store(
            rows.withColumn(
                "digest", struct(xxhash64("embedding"), F.hash("embedding"))
            )
        )
        dedup_aggs = (
            F.min("vec_id").alias("node"),
            count("*").alias("copies"),
            F.first("embedding").alias("vector"),
        )
        distinct = workspace.store(rows.groupBy("digest").agg(*dedup_aggs))
        matches = workspace.store(
            _verify_candidates(
                _screen_candidates(
                    _replicate_to_tiles(workspace, distinct), min_cosine
                ),
                distinct,
                min_cosine,
            )
        )
        components = connected_components(workspace, matches.select("node", "root"))

        degrees = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
        node_stats = with_component(
            workspace, distinct.drop("vector").join(degrees, "node", "left"), components
        )
        n_links = (coalesce("partners", lit(0)) + col("copies") - 1).alias("n_links")
        by_digest = node_stats.select("digest", n_links, "component")
        hot_keys = find_hot_keys_from_sizes(distinct, "digest", "copies")
        by_id = salted_join(
            rows.select("vec_id", "digest"), by_digest, hot_keys, "vec_id"
        )
        component = coalesce("component", "vec_id")
        return materialize(
            input_df.join(by_id, "vec_id", "left").select(
                "vec_id",
                coalesce("n_links", lit(0)).alias("n_links"),
                component.alias("component_id"),
                component.eqNullSafe(col("vec_id")).alias("kept"),
            )
        )


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow and underflow when squaring. Cosines are unchanged."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _replicate_to_tiles(workspace: Workspace, distinct: DataFrame) -> DataFrame:
    """Quantise each vector and replicate its codes to every tile that includes its block."""

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for n_dims in batch["dimensions"].unique():
                rows = batch.filter(pc.equal(batch["dimensions"], n_dims))
                codes, scales, errors = QuantisedVectors.of(_to_matrix(rows["vector"]))
                packed_codes = pack_binary(
                    codes.ravel(), np.arange(len(rows) + 1) * n_dims.as_py()
                )
                columns = [
                    rows["node"],
                    rows["dimensions"],
                    packed_codes,
                    scales,
                    errors,
                ]
                yield pa.record_batch(
                    columns, ["node", "dimensions", "codes", "scale", "error"]
                )

    with_dims = distinct.select("node", size("vector").alias("dimensions"), "vector")
    codes = with_dims.mapInArrow(
        quantise, "node long, dimensions int, codes binary, scale double, error double"
    )
    n_vectors = col("count")
    n_cores = distinct.sparkSession.sparkContext.defaultParallelism
    min_blocks = least(
        ceil(n_vectors / MIN_BLOCK_ROWS), lit(math.isqrt(2 * _TILES_PER_CORE * n_cores))
    )
    n_blocks = greatest(
        min_blocks, ceil(n_vectors * col("dimensions") / MAX_BLOCK_CODES)
    )
    block_counts = workspace.store(
        with_dims.groupBy("dimensions")
        .count()
        .select("dimensions", n_blocks.alias("blocks"))
    )
    with_block = codes.join(workspace.lookup(block_counts), "dimensions").withColumns(
        {"block": pmod(xxhash64("node"), "blocks")}
    )
    replicated = with_block.withColumn(
        "partner", explode(sequence(lit(0).cast("long"), col("blocks") - 1))
    )
    tile_columns = {
        "first": least("block", "partner"),
        "second": greatest("block", "partner"),
    }
    return replicated.withColumns(tile_columns).drop("partner", "blocks")


def _iter_candidate_pairs(
    tile: pa.Table, quantised: QuantisedVectors, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of a tile's left and right row indices, each with a boolean mask of its candidate pairs."""
    first = tile["first"][0].as_py()
    second = tile["second"][0].as_py()
    sides = (
        np.flatnonzero(tile["block"].to_numpy() == block) for block in (first, second)
    )
    batches = (
        [
            rows[start : start + _PRODUCT_ROWS]
            for start in range(0, len(rows), _PRODUCT_ROWS)
        ]
        for rows in sides
    )
    for left, right in product(*batches):
        if first != second or left[0] <= right[0]:
            pair_mask = quantised.cosine_bounds(left, right) >= min_cosine
            if left[0] == right[0]:
                pair_mask = np.triu(pair_mask, 1)
            if pair_mask.any():
                yield left, right, pair_mask


def _repartition_by_tile(rows: DataFrame) -> DataFrame:
    """Repartition over all shuffle partitions. Tiles are small but compute-heavy, so they must not be coalesced."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *_TILE_KEYS
    )


def _screen_candidates(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Filter each tile to the vectors that appear in at least one of its candidate pairs."""
    output_schema = tiles.select(*_TILE_KEYS, "block", "node").schema

    def screen_tile(tile: pa.Table) -> pa.Table:
        codes = unpack_binary(tile["codes"], np.int8)[0].reshape(len(tile), -1)
        quantised = QuantisedVectors(
            codes, tile["scale"].to_numpy(), tile["error"].to_numpy()
        )
        is_candidate = np.zeros(len(tile), bool)
        for left, right, pair_mask in _iter_candidate_pairs(
            tile, quantised, min_cosine
        ):
            is_candidate[left] |= pair_mask.any(axis=1)
            is_candidate[right] |= pair_mask.any(axis=0)
        return tile.select(output_schema.names).filter(is_candidate)

    return (
        _repartition_by_tile(tiles)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(screen_tile, output_schema.toNullable())
    )


def _verify_candidates(
    candidates: DataFrame, distinct: DataFrame, min_cosine: float
) -> DataFrame:
    """Verify candidate pairs in double precision, returning one row per tile and matched vector.

    ``partners`` is the vector's neighbour count within the tile, including duplicates, and ``root`` is the root of
    its component within the tile.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        vectors = _rescale_rows(_to_matrix(tile["vector"]))
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        degrees = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for left, right, pair_mask in _iter_candidate_pairs(
            tile, QuantisedVectors.of(vectors), min_cosine
        ):
            for row in np.flatnonzero(pair_mask.any(axis=1)):
                columns = np.flatnonzero(pair_mask[row])
                source, targets = left[row], right[columns]
                pair_mask[row, columns] = (
                    vectors[targets]
                    @ vectors[source]
                    / (norms[targets] * norms[source])
                    >= min_cosine
                )
            degrees[left] += pair_mask @ copies[right]
            degrees[right] += copies[left] @ pair_mask
            rows, columns = np.nonzero(pair_mask)
            roots = union_roots(roots, left[rows], right[columns])
        return pa.table(
            {"node": nodes, "partners": degrees, "root": nodes[roots]}
        ).filter(degrees > 0)

    with_vectors = candidates.join(distinct.select("node", "copies", "vector"), "node")
    return (
        _repartition_by_tile(with_vectors)
        .groupBy(*_TILE_KEYS)
        .applyInArrow(verify_tile, "node long, partners long, root long")
    )
