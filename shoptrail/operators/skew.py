"""Hot key detection and skew-resistant joins. A hot key has too many rows for a single task.

Which keys are classified as hot affects only how the work is distributed. Every row is processed either
way, and the results are the same.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shoptrail.functions.measures import in_hash_sample
from shoptrail.sources.sizes import fits_broadcast_threshold, force_sort_merge_join
from shoptrail.sources.staging import materialize

HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 100_000
MAX_SALT_BUCKETS = 20_000
MAX_CUTS = 200_000

# Key sizes are estimated from a sample that contains about this many rows of a key with ``HOT_KEY_ROWS`` rows.
_SAMPLED_ROWS_PER_HOT_KEY = 50
# A key with ``HOT_KEY_ROWS`` rows gets about this many split points. Keys with under a third as many are not split.
_SPLIT_POINTS_PER_HOT_KEY = 10


def find_hot_keys(rows: DataFrame, key: str, row_id: str) -> DataFrame:
    """Return the keys estimated to exceed ``HOT_KEY_ROWS`` rows, with their salt bucket count in ``shares``.

    The result is limited to the ``MAX_HOT_KEYS`` largest keys, so it is safe to broadcast, and any key dropped by
    the limit has less than ``1 / MAX_HOT_KEYS`` of the rows. Sampling uses a hash of ``row_id``, so the result
    is the same wherever it appears in a plan and however often it is recomputed.
    """
    one_in = max(HOT_KEY_ROWS // _SAMPLED_ROWS_PER_HOT_KEY, 1)
    key_sizes = (
        rows.filter(in_hash_sample(one_in, key, row_id))
        .groupBy(key)
        .agg((count("*") * one_in).alias("size"))
    )
    return find_hot_keys_from_sizes(key_sizes, key, "size")


def find_hot_keys_from_sizes(key_sizes: DataFrame, key: str, size: str) -> DataFrame:
    """Find hot keys like :func:`find_hot_keys`, using the precomputed ``size`` of each key."""
    largest_keys = (
        key_sizes.filter(col(size) > HOT_KEY_ROWS)
        .orderBy(desc(size), key)
        .limit(MAX_HOT_KEYS)
    )
    return largest_keys.select(
        key,
        least(ceil(col(size) / HOT_KEY_ROWS), lit(MAX_SALT_BUCKETS)).alias("shares"),
    )


def may_have_hot_keys(rows: DataFrame) -> bool:
    """Return False for inputs so small (1 MB by default) that detecting hot keys would cost more than the skew."""
    return not fits_broadcast_threshold(rows, fraction=0.1)


def with_hot_flag(rows: DataFrame, key: str, row_id: str) -> DataFrame:
    """Add a ``hot`` flag that marks rows whose key is detected by :func:`find_hot_keys`."""
    if not may_have_hot_keys(rows):
        return rows.withColumn("hot", lit(False))
    hashed = rows.withColumn("_key_hash", xxhash64(key))
    flagged = hashed.join(
        F.broadcast(find_hot_keys(hashed, "_key_hash", row_id)), "_key_hash", "left"
    )
    return flagged.select(*rows.columns, col("shares").isNotNull().alias("hot"))


def with_hot_key_blocks(
    rows: DataFrame, key: str, order: Sequence[str]
) -> DataFrame | None:
    """Split hot keys into ranges by ``order``, adding ``_hot`` and a ``_block`` index. Return ``None`` if no key is hot.

    Split points are sampled from the rows, so blocks are roughly equal in size regardless of the data distribution.
    They are downsampled to about ``MAX_CUTS``, which makes them safe to broadcast. Other keys get a null block.
    """
    if not may_have_hot_keys(rows):
        return None
    sort_key = struct(*order)
    hashed = rows.withColumn("_key_hash", xxhash64(key))
    sampled = hashed.filter(
        in_hash_sample(math.ceil(HOT_KEY_ROWS / _SPLIT_POINTS_PER_HOT_KEY), key, *order)
    )
    candidates = materialize(
        sampled.select("_key_hash", sort_key.alias("cut")).distinct()
    )
    split_counts = (
        candidates.groupBy("_key_hash")
        .count()
        .filter(col("count") > _SPLIT_POINTS_PER_HOT_KEY / 3)
    )
    total_splits, max_splits = split_counts.agg(F.sum("count"), F.max("count")).first()
    if not total_splits:
        return None
    downsampled = candidates.filter(
        in_hash_sample(math.ceil(total_splits / MAX_CUTS), "cut", "_key_hash")
    ).join(split_counts, "_key_hash", "semi")
    split_points = downsampled.groupBy("_key_hash").agg(
        sort_array(collect_list("cut")).alias("_cuts")
    )

    # Binary search for the number of split points at or before each row, unrolled so that it stays in codegen.
    # Filter on ``_hot``: to push down a filter on ``_block``, Spark would inline every step into the next.
    blocks = hashed.join(F.broadcast(split_points), "_key_hash", "left").withColumn(
        "_block", array_size("_cuts") * 0
    )
    for bit in reversed(range(min(max_splits, 2 * MAX_CUTS).bit_length())):
        candidate_block = col("_block") + 2**bit
        should_advance = get("_cuts", candidate_block - 1) <= sort_key
        blocks = blocks.withColumn(
            "_block", when(should_advance, candidate_block).otherwise(col("_block"))
        )
    return blocks.select(
        *rows.columns, col("_cuts").isNotNull().alias("_hot"), "_block"
    )


def salted_join(
    parents: DataFrame,
    key: str,
    children: Mapping[str, DataFrame],
    how: Literal["left", "inner"] = "left",
    *,
    broadcast: bool = True,
) -> DataFrame:
    """Join ``parents``, which must be unique on ``key``, to each of ``children`` in turn, salting hot keys.

    Adaptive query execution cannot split skewed partitions on the right side of a left join or in a join
    with an aggregate, and those are the joins that expand a crawler's session into its views.

    Each child is keyed by a column that distinguishes its rows within a join key, such as its id. The rows of a
    hot key are assigned to salt buckets by the hash of that column, and matching rows are replicated to every bucket.

    With ``broadcast=False``, only the list of hot keys passes through the driver, regardless of table size estimates.
    """
    if (
        broadcast
        and how == "inner"
        and len(children) == 1
        and fits_broadcast_threshold(parents)
    ):
        [child] = children.values()
        return child.join(
            F.broadcast(parents), key, "semi" if parents.columns == [key] else "inner"
        )

    hot_keys_by_child = {
        row_id: find_hot_keys(child, key, row_id).toDF(key, f"_shares_{row_id}")
        for row_id, child in children.items()
        if not fits_broadcast_threshold(child)
    }
    salt_cols = [f"_salt_{row_id}" for row_id in hot_keys_by_child]

    def with_salts(rows: DataFrame, own_row_id: str | None = None) -> DataFrame:
        for (row_id, hot_keys), salt_col in zip(hot_keys_by_child.items(), salt_cols):
            num_buckets = coalesce(f"_shares_{row_id}", lit(1))
            hashed_salt = pmod(xxhash64(row_id), num_buckets)
            all_salts = explode(sequence(lit(0), num_buckets - 1))
            rows = rows.join(F.broadcast(hot_keys), key, "left")
            rows = rows.withColumn(
                salt_col, hashed_salt if row_id == own_row_id else all_salts
            )
        return rows

    joined = with_salts(parents)
    for row_id, child in children.items():
        salted_child = with_salts(child, row_id).select(
            *child.columns, *salt_cols, lit(True).alias("_matched")
        )
        joined = joined.join(
            salted_child if broadcast else force_sort_merge_join(salted_child),
            [key, *salt_cols],
            how,
        )
        if row_id in hot_keys_by_child:
            # A hot key always has matches, so drop unmatched replicas of its parent to avoid spurious null rows.
            joined = joined.filter(
                col("_matched").isNotNull() | col(f"_shares_{row_id}").isNull()
            )
        joined = joined.drop("_matched")
    return joined.drop(
        *salt_cols, *(f"_shares_{row_id}" for row_id in hot_keys_by_child)
    )
