"""Sharding by proportional stratified interleaving.

The rows of each stratum are ranked by a seeded hash. Sorting all rows by fractional rank (rank / stratum size) spreads
every stratum evenly over the global order, so any contiguous range, including every shard and every shard prefix, has
the same stratum proportions as the whole corpus.

Neither ranking moves a whole stratum into one task. Rows are ranked within many buckets of consecutive keys, then
offset by the cumulative row count of the preceding buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    floor,
    lit,
    row_number,
    shiftright,
    struct,
    xxhash64,
)

from shoptrail.sources.staging import Workspace, shuffles_freed

# Cap the row count of the bucket size table so it can be summed in one task and broadcast.
MAX_BUCKETS = 2**19


def write_shards(
    docs: DataFrame, path: str, n_shards: int, *, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Write ``docs`` as Parquet partitions ``shard=0``, ``shard=1``, ... in a new folder ``path``, and read them back.

    Adds ``shard`` and ``slot`` columns, replacing any existing ones. Shard sizes differ by at most one row. Slots are
    contiguous from 0 and ascend through a shard's files in filename order. The layout depends only on ``doc_id``, the
    stratum and the seed, not on the text. Null strata and ids are treated as ordinary values, rows with duplicate ids
    each get a slot, and empty input produces a folder with no shards.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = docs.sparkSession
    df = docs.drop("shard", "slot")
    n_rows = df.count()
    n_buckets = min(4 * math.isqrt(n_rows) + 1, MAX_BUCKETS)
    keyed = df.select(
        xxhash64(lit(seed), lit("stratum"), stratum).alias("stratum"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
        struct("*").alias("row"),
    )
    with Workspace(spark) as workspace, shuffles_freed(spark):
        ordered = _with_global_position(
            workspace.store(_with_fractional_rank(keyed, n_buckets)), n_buckets
        )
        position = col("position")
        total_rows = lit(max(n_rows, 1)).cast("long")
        shard = call_function("div", position * n_shards, total_rows)
        shard_start = call_function(
            "div", shard * total_rows + n_shards - 1, lit(n_shards)
        )
        sharded = ordered.select(
            "row.*",
            (position - shard_start).alias("slot"),
            shard.cast("int").alias("shard"),
        )
        sharded.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path, compression="zstd")
    return spark.read.schema(sharded.schema).parquet(path)


def _hash_to_unit_interval(hash_col: str) -> Column:
    """Map a signed 64-bit hash to [0, 1), preserving order."""
    return shiftright(hash_col, 32) / 2.0**32 + 0.5


def _with_fractional_rank(keyed: DataFrame, n_buckets: int) -> DataFrame:
    """Compute each row's rank within its stratum divided by the stratum size.

    Ranks get a per-stratum offset; otherwise all single-row strata would cluster in the middle of the order.
    """
    bucketed = keyed.withColumn(
        "bucket", floor(_hash_to_unit_interval("draw") * n_buckets)
    )
    by_stratum = Window.partitionBy("stratum")
    offset = F.sum("count").over(by_stratum.orderBy("bucket")) - col("count")
    sizes = bucketed.groupBy("stratum", "bucket").count()
    offsets = sizes.select(
        "stratum",
        "bucket",
        offset.alias("earlier"),
        F.sum("count").over(by_stratum).alias("size"),
    )
    rank = (
        col("earlier")
        + row_number().over(Window.partitionBy("stratum", "bucket").orderBy("draw"))
        - 1
    )
    fraction = (rank + _hash_to_unit_interval("stratum")) / col("size")
    return bucketed.join(offsets, ["stratum", "bucket"]).select(
        "stratum", fraction.alias("fraction"), "row"
    )


def _with_global_position(ranked: DataFrame, n_buckets: int) -> DataFrame:
    """Compute each row's zero-based global position by fractional rank. Each partition holds a contiguous range."""
    bucketed = ranked.withColumn("bucket", floor(col("fraction") * n_buckets))
    offset = F.sum("count").over(Window.orderBy("bucket")) - col("count")
    offsets = (
        bucketed.groupBy("bucket").count().select("bucket", offset.alias("earlier"))
    )
    row_num = row_number().over(
        Window.partitionBy("bucket").orderBy("fraction", "stratum")
    )
    numbered = (
        bucketed.repartitionByRange("bucket")
        .withColumn("within", row_num)
        .join(broadcast(offsets), "bucket")
    )
    return numbered.select(
        (col("earlier") + col("within") - 1).alias("position"), "row"
    )
