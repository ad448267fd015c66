"""Skew-resistant ordered operations over a session's views or a visitor's sessions.

A window partitioned by key alone would put all of a crawler's views into a single task. Instead, hot keys
are split into *blocks* of consecutive rows. Each block is pre-aggregated before the shuffle, and these
aggregates give each block one extra *carryover* row that summarizes the subsequent blocks.
A single standard window then handles both unsplit keys and blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    desc,
    flatten,
    lead,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    sort_array,
    struct,
    when,
)

from shoptrail.functions.measures import constant
from shoptrail.operators.skew import with_hot_key_blocks, with_hot_flag
from shoptrail.sources.staging import materialize

# Arrays cannot spill, so they need a hard size limit. Ids are unique, so dropping this many low bits gives
# at most 2**14 rows per chunk, 2**25 chunks per coarse block, and 2**25 coarse blocks per key.
CHUNK_BITS = 14
COARSE_BLOCK_BITS = 39

# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def _coarse_block_id(id_column: str) -> Column:
    return shiftright(id_column, COARSE_BLOCK_BITS)


def _add_carryover_rows(
    df: DataFrame, block_id: Column, carryover: DataFrame
) -> DataFrame:
    carryover = carryover.withColumn("_carried", lit(True))
    return df.withColumns({"_block": block_id, "_carried": lit(False)}).unionByName(
        carryover, allowMissingColumns=True
    )


def _drop_carryover_rows(df: DataFrame) -> DataFrame:
    return df.filter(~col("_carried")).drop("_block", "_carried")


def collect_in_id_order(id_column: str, column: str) -> Column:
    """Aggregate the values of ``column`` into an array ordered by ``id_column``. Use only on groups of bounded size."""
    return sort_array(collect_list(struct(id_column, column))).getField(column)


def with_next_values(
    df: DataFrame,
    key: str,
    id_column: str,
    columns: Sequence[str],
    time: str | None = None,
) -> DataFrame:
    """Add ``next_<column>`` with the value from the next row of the same ``key``, or null for the last row.

    Rows are ordered by the ``time`` column, if given, and then by the unique ``id_column``.
    """
    order = [time, id_column] if time else [id_column]

    def with_leads(input_df: DataFrame, window: WindowSpec) -> DataFrame:
        return input_df.withColumns(
            {f"next_{column}": lead(column).over(window) for column in columns}
        )

    blocks = with_hot_key_blocks(df, key, order)
    if blocks is None:
        return with_leads(df, Window.partitionBy(key).orderBy(*order))
    # A block's carryover row is the first row of the next block.
    first_row = F.min(struct(*dict.fromkeys([*order, *columns]))).alias("first")
    first_rows = blocks.filter("_hot").groupBy(key, "_block").agg(first_row)
    next_first_row = lead("first").over(Window.partitionBy(key).orderBy("_block"))
    carryover = first_rows.select(
        key, "_block", *(next_first_row[column].alias(column) for column in columns)
    )
    block_window = Window.partitionBy(key, "_block").orderBy("_carried", *order)
    return _drop_carryover_rows(
        with_leads(
            _add_carryover_rows(blocks.drop("_hot"), col("_block"), carryover),
            block_window,
        )
    )


def add_global_row_number(df: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """Add a zero-based global row ``number`` using a parallel sort by ``order``. Return the result and its row count."""
    sorted_df = materialize(
        df.orderBy(*order).withColumn("number", monotonically_increasing_id())
    )
    partition_id = shiftright("number", _ROW_BITS).cast("int")
    local_index = col("number") % 2**_ROW_BITS
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    return (
        sorted_df.withColumn(
            "number", constant(offsets, "array<long>")[partition_id] + local_index
        ),
        offsets[-1],
    )


def collect_chunks(df: DataFrame, key: str, id_column: str, column: str) -> DataFrame:
    """Collect the values of ``column`` into id-ordered arrays: one per key, or one per block for ``hot`` keys.

    ``id_column`` holds the first id of each chunk.
    """
    block_id = when(col("hot"), shiftright(id_column, CHUNK_BITS)).alias("_block")
    grouped = with_hot_flag(df, key, id_column).groupBy(key, "hot", block_id)
    return grouped.agg(
        F.min(id_column).alias(id_column),
        collect_in_id_order(id_column, column).alias(column),
    ).drop("_block")


def with_lookahead(
    chunks: DataFrame, key: str, id_column: str, column: str, count: int
) -> DataFrame:
    """Add ``following``, an array of the key's next ``count`` values, to each chunk from :func:`collect_chunks`.

    Chunks are never empty, so those values are always within the next ``count`` chunks.
    """

    def next_values(window: WindowSpec) -> Column:
        next_chunks = collect_list(F.slice(column, 1, count)).over(
            window.rowsBetween(1, count)
        )
        return F.slice(flatten(next_chunks), 1, count)

    block_id = _coarse_block_id(id_column)
    chunk_prefixes = chunks.select(
        key, id_column, F.slice(column, 1, count).alias(column)
    )
    rank = row_number().over(Window.partitionBy(key, block_id).orderBy(id_column))
    block_prefixes = (
        chunk_prefixes.withColumn("rank", rank)
        .filter(col("rank") <= count)
        .groupBy(key, block_id.alias("_block"))
        .agg(flatten(collect_in_id_order(id_column, column)).alias(column))
    )
    carryover = block_prefixes.withColumn(
        column, next_values(Window.partitionBy(key).orderBy("_block"))
    )
    block_window = Window.partitionBy(key, "_block").orderBy("_carried", id_column)
    lookahead = _drop_carryover_rows(
        _add_carryover_rows(chunk_prefixes, block_id, carryover).withColumn(
            "following", next_values(block_window)
        )
    )
    return chunks.join(lookahead.select(id_column, "following"), id_column)


def concatenate_chunks(
    chunks: DataFrame,
    key: str,
    id_column: str,
    column: str,
    compact: Callable[[Column], Column],
) -> DataFrame:
    """Concatenate the strings of each key's chunks (see :func:`collect_chunks`) in order, giving one row per ``key``.

    ``compact`` must reduce any string to an equivalent string of bounded length.
    """
    concatenated = concat_ws("", collect_in_id_order(id_column, column)).alias(column)
    compacted = compact(col(column))
    chunks = materialize(chunks)
    hot_chunks = chunks.filter("hot")
    for group_keys in ([key, _coarse_block_id(id_column)], [key]):
        hot_chunks = (
            hot_chunks.withColumn(column, compacted)
            .groupBy(*group_keys)
            .agg(F.min(id_column).alias(id_column), concatenated)
        )
    return (
        chunks.filter(~col("hot"))
        .select(key, column)
        .union(hot_chunks.select(key, column))
    )


def compute_reverse_cumulative(
    events: DataFrame,
    key: str,
    time: str,
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Return one row per ``key`` and ``time``, aggregating each column over the events at or after that time.

    ``agg_funcs`` maps columns to aggregate functions that can merge their own partial results, such as
    ``F.sum`` and ``F.min``. Events with the same timestamp are pre-aggregated before the shuffle.
    """
    aggregates = [
        agg_func(column).alias(column) for column, agg_func in agg_funcs.items()
    ]

    def aggregate_over(
        window: WindowSpec, frame_end: int = Window.currentRow
    ) -> list[Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return [
            agg_func(column).over(frame).alias(column)
            for column, agg_func in agg_funcs.items()
        ]

    blocks = with_hot_key_blocks(events, key, [time])
    if blocks is None:
        by_time = events.groupBy(key, time).agg(*aggregates)
        return by_time.select(
            key, time, *aggregate_over(Window.partitionBy(key).orderBy(desc(time)))
        )
    block_totals = blocks.filter("_hot").groupBy(key, "_block").agg(*aggregates)
    carryover = block_totals.select(
        key,
        "_block",
        *aggregate_over(Window.partitionBy(key).orderBy(desc("_block")), -1),
    )
    timeline = _add_carryover_rows(
        blocks.groupBy(key, time, "_block").agg(*aggregates), col("_block"), carryover
    )
    reverse_window = Window.partitionBy(key, "_block").orderBy(
        desc("_carried"), desc(time)
    )
    return _drop_carryover_rows(
        timeline.select(key, time, "_carried", *aggregate_over(reverse_window))
    )
