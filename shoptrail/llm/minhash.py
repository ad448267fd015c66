"""Near-duplicate detection using circulant MinHash (Li and Li, 2021), LSH banding and exact Jaccard verification.

Documents that share a signature band are candidates. A single bucket may hold a third of the corpus, so its pairs
are never enumerated:

1. Documents with identical shingle sets are linked directly and deduplicated to one representative.
2. Each candidate is verified against the most central document of its buckets. This links most near-duplicates with
   one comparison each.
3. Buckets whose members still span several components are resolved exactly (:mod:`shoptrail.llm.buckets`).

The result equals the connected components of all candidate pairs that meet the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    lit,
    max_by,
    min_by,
    mode,
    struct,
)

from shoptrail.llm.arrays import GOLDEN_GAMMA, to_list_array, mix64
from shoptrail.llm.buckets import find_remaining_edges
from shoptrail.llm.components import connected_components, with_component
from shoptrail.llm.joins import join_stored_table, salted_join
from shoptrail.llm.shingles import SHINGLE_WORDS, shingle_sets
from shoptrail.llm.text import make_text_udf
from shoptrail.operators.skew import find_hot_keys_from_sizes
from shoptrail.sources.staging import Workspace, materialize

_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash signatures of length ``bands * rows``, computed from only two permutations.

    The first permutation mixes the 64-bit shingle hashes, whose top bits give positions in a circular array. The second
    randomly permutes that array, and signature value ``k`` is its minimum over a set's positions shifted by ``k``.
    A pair with Jaccard similarity ``s`` shares no band with probability about ``(1 - s ** rows) ** bands``. With the
    defaults, this false negative rate is 5e-6 at 0.75 and 5e-8 at 0.8.
    """

    bands: int = 32
    rows: int = 4
    shingle_words: int = SHINGLE_WORDS
    circle_bits: int = 20
    seed: int = 0

    @cached_property
    def _shifts(self) -> np.ndarray:
        """A zero-copy view whose row ``i`` holds the second permutation at positions ``i``, ``i + 1``, and so on."""
        permutation = (
            np.random.default_rng(self.seed)
            .permutation(2**self.circle_bits)
            .astype(np.uint32)
        )
        n_hashes = self.bands * self.rows
        return sliding_window_view(
            np.resize(permutation, len(permutation) + n_hashes - 1), n_hashes
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of one set of shingle hashes."""
        positions = (
            mix64(shingles.view(np.uint64) ^ np.uint64(self.seed))
            >> (64 - self.circle_bits)
        ).astype(np.intp)
        min_hashes = np.full(self.bands * self.rows, 2**self.circle_bits, np.uint32)
        for start in range(0, len(positions), _SHINGLE_BATCH_SIZE):
            np.minimum(
                min_hashes,
                self._shifts[positions[start : start + _SHINGLE_BATCH_SIZE]].min(
                    axis=0
                ),
                out=min_hashes,
            )
        return min_hashes

    def sketch(self, text: Column | str) -> Column:
        """Return a struct of ``n_shingles``, a 128-bit ``digest`` of the shingle set and ``buckets`` (one per band)."""
        return make_text_udf(
            self._sketch, "n_shingles long, digest binary, buckets array<long>"
        )(text)

    def _sketch(self, texts: pa.Array) -> pa.Array:
        sets = list(shingle_sets(texts, self.shingle_words))
        signatures = np.array([self.signature(shingles) for shingles in sets]).reshape(
            -1, self.bands, self.rows
        )
        buckets = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.rows):
            buckets = mix64(buckets * GOLDEN_GAMMA + signatures[:, :, row])
        columns = [
            pa.array(list(map(len, sets)), pa.int64()),
            pa.array(
                [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
                pa.binary(),
            ),
            to_list_array(
                buckets.view(np.int64).ravel(), np.arange(len(sets) + 1) * self.bands
            ),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "digest", "buckets"])


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    min_percent: int = 75,
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are linked if the Jaccard similarity of their shingle sets is at least ``min_percent`` percent
    (inclusive). A component's id is its smallest integer ``doc_id``, and that document is kept. Texts are never
    truncated. Null and blank texts have no links. A row with a null id has no links and a null component. Rows with
    the same id are treated as one document with the links of all its texts. Other columns are ignored, and empty
    input gives no groups.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    docs = docs.select(
        col("doc_id").cast("long").alias("node"), col("text").cast("string")
    )
    with Workspace(docs.sparkSession) as workspace:
        sketches = workspace.store(
            docs.select("node", minhash.sketch("text").alias("sketch")).select(
                "node", "sketch.*"
            )
        )
        valid_sketches = sketches.filter("n_shingles > 0 and node is not null")
        dedup_aggs = (
            F.min("node").alias("node"),
            first("buckets").alias("buckets"),
            count("*").alias("copies"),
        )
        representatives = workspace.store(
            valid_sketches.groupBy("digest").agg(*dedup_aggs)
        )
        duplicate_digests = representatives.filter("copies > 1").select(
            "digest", col("node").alias("original")
        )
        duplicates = salted_join(
            valid_sketches,
            duplicate_digests,
            find_hot_keys_from_sizes(representatives, "digest", "copies"),
            "node",
        )

        candidates = _candidates(workspace, representatives)
        texts = workspace.store(
            docs.join(workspace.lookup(candidates, "node"), "node", "semi"),
            long_rows=True,
        )
        edges = _verify_against_centres(
            workspace, candidates, texts, min_percent, minhash.shingle_words
        )
        components = connected_components(
            workspace, duplicates.select("node", "original").union(edges)
        )

        labelled_candidates = with_component(
            workspace, candidates.select("node", "buckets"), components
        )
        if (
            extra_edges := find_remaining_edges(
                workspace,
                labelled_candidates,
                texts,
                min_percent,
                minhash.shingle_words,
            )
        ) is not None:
            components = connected_components(workspace, components.union(extra_edges))

        return materialize(
            with_component(
                workspace, sketches.select("node", "n_shingles"), components
            ).select(
                col("node").alias("doc_id"),
                "n_shingles",
                col("component").alias("component_id"),
                col("node").eqNullSafe(col("component")).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_near_duplicate_groups` marked as kept, preserving all columns.

    If a kept id has several rows, only the one whose text sorts last is returned. All rows with a null id are kept.
    """
    id_counts = groups.filter("doc_id is not null").groupBy("doc_id", "kept").count()
    affected_ids = materialize(id_counts.filter("not kept or count > 1"))
    join_condition = docs["doc_id"] == affected_ids["doc_id"]
    duplicate_ids = affected_ids.filter("kept")
    unique_docs = docs.join(affected_ids, join_condition, "anti")
    if duplicate_ids.isEmpty():
        return unique_docs
    duplicate_rows = docs.join(duplicate_ids, join_condition, "semi").select(
        "doc_id", struct("*").alias("row")
    )
    max_text_row = max_by("row", coalesce("row.text", lit(""))).alias("row")
    return unique_docs.union(
        duplicate_rows.groupBy("doc_id").agg(max_text_row).select("row.*")
    )


def _candidates(workspace: Workspace, representatives: DataFrame) -> DataFrame:
    """Return documents that share a bucket, with their shared ``buckets`` and the summed bucket sizes as ``reach``."""
    members = representatives.select("node", explode("buckets").alias("bucket"))
    shared_buckets = workspace.store(
        members.groupBy("bucket").count().filter("count > 1")
    )
    by_node = join_stored_table(workspace, members, shared_buckets).groupBy("node")
    return workspace.store(
        by_node.agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("reach")
        )
    )


def _verify_against_centres(
    workspace: Workspace,
    candidates: DataFrame,
    texts: DataFrame,
    min_percent: int,
    shingle_words: int,
) -> DataFrame:
    """Verify each candidate against the most frequent centre among its buckets.

    A bucket's centre is the member with the highest ``reach``. Among edited copies this is the original, which is
    closer to each copy than the other copies are. The text of a centre with many candidates is replicated across tasks.
    """

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = (
                shingle_sets(batch[column], shingle_words)
                for column in ("text", "centre_text")
            )
            is_match = pa.array(
                [_meets_jaccard_threshold(*pair, min_percent) for pair in zip(*sets)],
                pa.bool_(),
            )
            yield batch.select(["node", "centre"]).filter(is_match)

    members = candidates.select("node", "reach", explode("buckets").alias("bucket"))
    centre_node = min_by("node", struct(-col("reach"), "node"))
    centres = workspace.store(
        members.groupBy("bucket").agg(
            centre_node.alias("centre"), count("*").alias("count")
        )
    )
    member_centres = join_stored_table(
        workspace, members, centres, "bucket", "centre"
    ).filter("node != centre")
    pairs = workspace.store(
        member_centres.groupBy("node").agg(
            mode("centre", deterministic=True).alias("centre")
        )
    )
    centre_counts = workspace.store(pairs.groupBy("centre").count())
    member_texts = texts.join(workspace.lookup(pairs), "node")
    centre_texts = texts.toDF("centre", "centre_text").join(
        workspace.lookup(centre_counts, "centre"), "centre", "semi"
    )
    text_pairs = salted_join(
        member_texts,
        centre_texts,
        find_hot_keys_from_sizes(centre_counts, "centre", "count"),
        "node",
    )
    return text_pairs.mapInArrow(verify_pairs, "node long, centre long")


def _meets_jaccard_threshold(
    left: np.ndarray, right: np.ndarray, min_percent: int
) -> bool:
    n_common = len(np.intersect1d(left, right, assume_unique=True))
    return n_common > 0 and 100 * n_common >= min_percent * (
        len(left) + len(right) - n_common
    )
