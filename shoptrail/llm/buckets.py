"""Exact verification of candidate buckets that span multiple components, without enumerating document pairs.

Most such buckets come from boilerplate shared by unrelated documents. A document can reach a similarity of ``t``
with another only if at least a fraction ``t`` of its shingles occurs in other components, so counting those prunes
such buckets in linear time. The remaining candidates are partitioned into blocks of bounded size. Blocks that share a
bucket are compared pairwise by matrix multiplication, and only edges that connect components are emitted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    size,
    struct,
    xxhash64,
)

from shoptrail.llm.components import union_roots
from shoptrail.llm.joins import join_stored_table
from shoptrail.llm.shingles import shingle_sets
from shoptrail.llm.text import iter_batch_slices
from shoptrail.sources.staging import Workspace

# Target block size in shingles. A fixed per-document overhead also bounds the number of documents in a block.
BLOCK_SHINGLES = 2**20
_SHINGLES_PER_DOCUMENT = 1024
# A component with at least this many candidates gets dedicated blocks, which need not be compared with each other.
LARGE_COMPONENT = 64
_SHINGLES_PER_PRODUCT = 4096


def find_remaining_edges(
    workspace: Workspace,
    candidates: DataFrame,
    texts: DataFrame,
    min_percent: int,
    shingle_size: int,
) -> DataFrame | None:
    """Return edges connecting all components with similar members in a shared bucket, or ``None`` if there are none.

    ``candidates`` has columns ``node``, ``component`` and ``buckets``; ``texts`` has ``node`` and ``text``.
    """
    unresolved = workspace.store(_filter_cross_component_buckets(workspace, candidates))
    if not workspace.row_count(unresolved):
        return None
    unresolved_texts = texts.join(
        workspace.lookup(unresolved, "node", "component"), "node"
    )
    filtered = _filter_by_shared_shingles(
        workspace, unresolved_texts, min_percent, shingle_size
    )
    if not workspace.row_count(filtered):
        return None
    remaining = _filter_cross_component_buckets(
        workspace, unresolved.join(workspace.lookup(filtered, "node"), "node", "semi")
    )
    assigned = _assign_blocks(
        workspace,
        workspace.store(
            filtered.join(remaining, ["node", "component"]), long_rows=True
        ),
    )

    def compare_blocks(tile: pa.Table) -> pa.Table:
        return _find_spanning_edges(tile, min_percent)

    edges = workspace.store(
        _replicate_to_tiles(assigned)
        .groupBy("first", "second")
        .applyInArrow(compare_blocks, "one long, other long")
    )
    return edges if workspace.row_count(edges) else None


def _filter_cross_component_buckets(
    workspace: Workspace, candidates: DataFrame
) -> DataFrame:
    """Filter each candidate's ``buckets`` to those spanning multiple components, and add the largest as ``home``."""
    members = candidates.select("node", "component", explode("buckets").alias("bucket"))
    spans_components = (F.min("component") < F.max("component")).alias("spans")
    shared_buckets = workspace.store(
        members.groupBy("bucket")
        .agg(spans_components, count("*").alias("count"))
        .filter("spans")
    )
    largest_bucket = max_by("bucket", struct("count", "bucket")).alias("home")
    matched = join_stored_table(workspace, members, shared_buckets, "bucket", "count")
    return matched.groupBy("node", "component").agg(
        collect_list("bucket").alias("buckets"), largest_bucket
    )


def _filter_by_shared_shingles(
    workspace: Workspace, texts: DataFrame, min_percent: int, shingle_size: int
) -> DataFrame:
    """Keep texts that share at least ``min_percent`` of their shingles with other components, listed in ``shared``.

    The remaining shingles count toward a text's set size but cannot be in any cross-component intersection.
    """
    doc_columns = ["node", "component", "variant", "n_shingles"]

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_batch_slices(batch["text"])
        ):
            sets = list(shingle_sets(chunk["text"], shingle_size))
            sizes = list(map(len, sets))
            columns = (
                np.repeat(column, sizes)
                for column in (*chunk.drop_columns("text").columns, sizes)
            )
            yield pa.record_batch(
                [*columns, np.concatenate(sets)], [*doc_columns, "shingle"]
            )

    variants = texts.select(
        "node", "component", xxhash64("text").alias("variant"), "text"
    )
    occurrences = variants.mapInArrow(
        explode_shingles,
        ", ".join(f"{column} long" for column in (*doc_columns, "shingle")),
    )
    spans_components = (F.min("component") < F.max("component")).alias("spans")
    shared_shingles = workspace.store(
        occurrences.groupBy("shingle")
        .agg(spans_components, count("*").alias("count"))
        .filter("spans")
    )
    matched = join_stored_table(
        workspace, occurrences, shared_shingles, "shingle", how="semi"
    )
    shared_by_doc = matched.groupBy(*doc_columns).agg(
        array_distinct(collect_list("shingle")).alias("shared")
    )
    meets_threshold = 100 * size("shared").cast("long") >= min_percent * col(
        "n_shingles"
    )
    return workspace.store(
        shared_by_doc.filter(meets_threshold).drop("variant"), long_rows=True
    )


def _assign_blocks(workspace: Workspace, candidates: DataFrame) -> DataFrame:
    """Add the blocking key ``family``, its number of ``blocks``, and ``only``, the component id for dedicated blocks.

    Candidates are grouped by their largest bucket (``home``), so the members of a bucket span few blocking keys.
    """
    large_components = workspace.store(
        candidates.groupBy("component").count().filter(col("count") >= LARGE_COMPONENT)
    )
    flagged = join_stored_table(
        workspace,
        candidates,
        large_components,
        "component",
        col("component").alias("only"),
        how="left",
    )
    keyed = flagged.withColumn("family", xxhash64("home", "only"))
    num_blocks = ceil(F.sum(size("shared") + _SHINGLES_PER_DOCUMENT) / BLOCK_SHINGLES)
    block_counts = workspace.store(
        keyed.groupBy("family").agg(
            num_blocks.alias("blocks"), count("*").alias("count")
        )
    )
    return join_stored_table(workspace, keyed, block_counts, "family", "blocks")


def _replicate_to_tiles(candidates: DataFrame) -> DataFrame:
    """Replicate each candidate to every tile, or block pair (``first``, ``second``), in which it must be compared.

    The join key is ``block`` rather than ``family``, because only blocks have a bounded size.
    """

    def explode_range(count_column: str) -> Column:
        return explode(sequence(lit(0).cast("long"), col(count_column) - 1))

    left = candidates.select(
        explode("buckets").alias("bucket"), "family", "only", "blocks"
    ).distinct()
    right = left.toDF("bucket", "other_family", "other_only", "other_blocks")
    matched = left.join(right, "bucket").filter(
        coalesce(col("only") != col("other_only"), lit(True))
    )
    key_pairs = matched.select(
        "family", "blocks", "other_family", "other_blocks"
    ).distinct()
    pairs_by_block = key_pairs.withColumn("number", explode_range("blocks")).withColumn(
        "block", xxhash64("family", "number")
    )
    with_block = candidates.withColumn(
        "block", xxhash64("family", pmod(xxhash64("node"), "blocks"))
    )
    joined = with_block.join(
        pairs_by_block.select("block", "other_family", "other_blocks"), "block"
    )
    other_block = xxhash64("other_family", "number")
    return joined.withColumn("number", explode_range("other_blocks")).select(
        least("block", other_block).alias("first"),
        greatest("block", other_block).alias("second"),
        "block",
        "component",
        "n_shingles",
        "shared",
    )


def _find_spanning_edges(tile: pa.Table, min_percent: int) -> pa.Table:
    """Return a spanning forest of the edges between components in a tile's two blocks, which may be the same block."""
    block_ids = tile["block"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py())
        for side in ("first", "second")
    )
    shared_shingles = tile["shared"].combine_chunks()
    overlap = _intersection_sizes(
        shared_shingles.take(left), shared_shingles.take(right)
    )
    rows, columns = np.nonzero(
        100 * overlap >= min_percent * (sizes[left, None] + sizes[right] - overlap)
    )
    components, inverse = np.unique(tile["component"].to_numpy(), return_inverse=True)
    roots = components[
        union_roots(
            np.arange(len(components)), inverse[left[rows]], inverse[right[columns]]
        )
    ]
    return pa.table(
        {"one": components[roots != components], "other": roots[roots != components]}
    )


def _intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute pairwise intersection sizes of the left and right sets by multiplying binary incidence matrices."""
    sides = []
    for sets in (left, right):
        order = np.argsort(shingles := sets.flatten().to_numpy())
        sides.append(
            (shingles[order], sets.value_parent_indices().to_numpy()[order], len(sets))
        )
    common_shingles = np.intersect1d(sides[0][0], sides[1][0])

    def build_incidence_matrix(
        columns: np.ndarray,
        shingles: np.ndarray,
        row_indices: np.ndarray,
        num_rows: int,
    ) -> np.ndarray:
        span = slice(
            np.searchsorted(shingles, columns[0]),
            np.searchsorted(shingles, columns[-1], "right"),
        )
        column_indices = np.searchsorted(columns, shingles[span])
        is_match = columns[column_indices] == shingles[span]
        matrix = np.zeros((num_rows, len(columns)), np.float32)
        matrix[row_indices[span][is_match], column_indices[is_match]] = 1
        return matrix

    sizes = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(common_shingles), _SHINGLES_PER_PRODUCT):
        left_matrix, right_matrix = (
            build_incidence_matrix(
                common_shingles[start : start + _SHINGLES_PER_PRODUCT], *side
            )
            for side in sides
        )
        sizes += (left_matrix @ right_matrix.T).astype(np.int64)
    return sizes
