"""Lookup joins for skewed data, where a single join key may account for a third of the rows.

Typical hot keys are duplicate groups, buckets and component roots. A hot key's rows are salted across many tasks, and
its lookup rows are replicated for each salt. The choice of hot keys affects only partitioning, never the result.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from shoptrail.operators.skew import find_hot_keys_from_sizes
from shoptrail.sources.staging import Workspace

JoinType = Literal["inner", "left", "semi"]


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    hot: DataFrame,
    row_id: Column | str,
    how: JoinType = "inner",
) -> DataFrame:
    """Join ``df`` with ``lookup_df``, which has few rows per key, salting the keys listed in ``hot``.

    The first column of ``hot`` is the join key and the second is its number of salts. A row's salt comes from a hash
    of ``row_id``, so a retried task partitions its rows the same way.
    """
    join_key = hot.columns[0]
    hot_keys = broadcast(hot.toDF(join_key, "_shares"))
    n_salts = coalesce("_shares", lit(1))

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(hot_keys, join_key, "left")
            .withColumn("_salt", salt)
            .drop("_shares")
        )

    salted = add_salt(df, pmod(xxhash64(row_id), n_salts))
    replicated = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [join_key, "_salt"], how).drop("_salt")


def join_stored_table(
    workspace: Workspace,
    df: DataFrame,
    table: DataFrame,
    *columns: Column | str,
    how: JoinType = "inner",
    row_id: str = "node",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` with narrow ``columns`` of a stored ``table``, using the first column as the join key.

    A small table is broadcast. Otherwise the join is salted. By default, hot keys come from the table's ``count``
    column of rows per key, which avoids an extra pass over ``df``.
    """
    lookup_df = workspace.lookup(table, *columns)
    join_key = lookup_df.columns[0]
    if workspace.may_broadcast(table):
        return df.join(lookup_df, join_key, how)
    return salted_join(
        df,
        lookup_df,
        find_hot_keys_from_sizes(table, join_key, "count") if hot is None else hot,
        row_id,
        how,
    )
