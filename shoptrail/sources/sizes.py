"""Plan-time size estimation, join hints and prefiltering of large inputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, octet_length

# During a sort, each row uses one 8-byte word per field, plus overhead for its null bitmap, length and sort pointer.
_FIELD_SIZE_BYTES = 8
_ROW_OVERHEAD_BYTES = 44


def fits_broadcast_threshold(df: DataFrame, fraction: float = 1) -> bool:
    """Return whether Spark's size estimate for ``df`` is at most ``fraction`` of the auto-broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        estimated_bytes
        <= fraction * df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size during a sort. Nested values are counted as fixed-width fields."""
    variable_width_columns = (
        f"`{name.replace('`', '``')}`"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    fixed_bytes = lit(_ROW_OVERHEAD_BYTES + _FIELD_SIZE_BYTES * len(df.columns)).cast(
        "long"
    )
    return sum(
        (coalesce(octet_length(name), lit(0)) for name in variable_width_columns),
        fixed_bytes,
    )


def force_sort_merge_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join on ``df``, which can spill and collects neither side to the driver.

    Spark chooses broadcast joins based on compressed file size, but IDs and URLs are many times larger in memory.
    """
    return df.hint("merge")


def in_range_of(keys_df: DataFrame, key_column: str) -> Column:
    """Build a predicate that checks whether ``key_column`` is between its minimum and maximum in ``keys_df``."""
    key_values_df = keys_df.select(col(key_column).alias("_wanted"))
    return col(key_column).between(
        *(
            key_values_df.agg(agg_func("_wanted")).scalar()
            for agg_func in (F.min, F.max)
        )
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key_column: str) -> DataFrame:
    """Prefilter ``df`` on the ``key_column`` values in ``keys_df`` without a shuffle. Unmatched rows may remain.

    IDs tend to increase over time, so filtering on the key range lets the scan skip most row groups.
    If the key set is small enough, a broadcast semi join also filters to exact matches.
    """
    if fits_broadcast_threshold(df):
        return df
    join_key = col(key_column)
    key_values_df = keys_df.select(col(key_column).alias("_wanted"))
    in_range_df = df.filter(in_range_of(keys_df, key_column) | join_key.isNull())
    if not fits_broadcast_threshold(key_values_df):
        return in_range_df
    return in_range_df.join(
        broadcast(key_values_df), join_key.eqNullSafe(col("_wanted")), "semi"
    )
