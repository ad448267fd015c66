"""Job that writes a cleaned copy of the base tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shoptrail.functions.dates import month_start
from shoptrail.functions.measures import MONEY_TOTAL_TYPE, money_sum
from shoptrail.operators.cleaning import KEPT, classify_rows, classify_sessions
from shoptrail.sources.schemas import BASE_TABLES, ORDERS, SESSIONS, TableSpec
from shoptrail.sources.shop import Shop, SourceLike
from shoptrail.sources.staging import Workspace, create_scratch_folder
from shoptrail.sources.stored import StoredTable


def clean_clickstream(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Write the base tables without bots, duplicates or orphaned rows, and summarize all rows by month and outcome.

    Any query can read the cleaned tables via ``Source(output, "stored")``. Rejected rows are written to
    ``quarantine/<table>`` with their ``outcome``. A rerun overwrites all six tables.
    """
    output = output or create_scratch_folder(spark, "clean")
    input_dfs = Shop(spark, source, check=True).base_tables()
    with Workspace(spark) as workspace:
        sessions = workspace.store(classify_sessions(workspace, *input_dfs))
        summaries = []
        for df, spec in zip(input_dfs, BASE_TABLES):
            classified_df = (
                sessions
                if spec is SESSIONS
                else workspace.store(
                    classify_rows(workspace, df, spec.id_column, sessions)
                )
            )
            clean_table = StoredTable(spark, f"{output}/{spec.name}")
            quarantine = StoredTable(spark, f"{output}/quarantine/{spec.name}")
            quarantine.overwrite(classified_df.filter(col("outcome") != KEPT))
            clean_table.overwrite(
                classified_df.filter(col("outcome") == KEPT).drop("outcome")
            )
            summaries.append(
                _summarize_outcomes(
                    clean_table.read()
                    .withColumn("outcome", lit(KEPT))
                    .union(quarantine.read()),
                    spec,
                )
            )
    return reduce(DataFrame.union, summaries)


def _summarize_outcomes(classified_df: DataFrame, spec: TableSpec) -> DataFrame:
    revenue = (
        money_sum("price_usd") if spec is ORDERS else lit(None).cast(MONEY_TOTAL_TYPE)
    )
    group_keys = (
        lit(spec.name).alias("table_name"),
        month_start("created_at").alias("month_start"),
        "outcome",
    )
    return classified_df.groupBy(*group_keys).agg(
        count("*").alias("row_count"),
        F.min(spec.id_column).alias("min_id"),
        F.max(spec.id_column).alias("max_id"),
        revenue.alias("revenue"),
    )
