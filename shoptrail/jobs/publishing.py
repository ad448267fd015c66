"""Jobs that publish tables: a snapshot, the session facts, a study's scorecard and the daily summary."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from shoptrail.functions.dates import start_of_day, month_start, in_date_range
from shoptrail.functions.measures import MONEY_TOTAL_TYPE, money_sum
from shoptrail.operators.growth import daily_traffic
from shoptrail.operators.integrity import require_unique_ids
from shoptrail.operators.scorecard import scorecard
from shoptrail.operators.sessions import (
    with_channel_and_order_totals,
    prefilter_by_sessions,
    session_facts,
    with_order_totals,
)
from shoptrail.session import run_concurrently
from shoptrail.settings import SCORECARD, Scorecard
from shoptrail.sources.schemas import BASE_TABLES, ORDERS, SESSION_ID, TableSpec
from shoptrail.sources.shop import Shop, SourceLike
from shoptrail.sources.staging import create_scratch_folder
from shoptrail.sources.stored import StoredTable


def publish_clickstream_snapshot(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Write a snapshot of the three base tables, partitioned by month, and return its control totals.

    Nothing is written unless all three tables pass schema and id validation.
    """
    output = output or create_scratch_folder(spark, "snapshot")
    inputs = list(zip(Shop(spark, source, check=True).base_tables(), BASE_TABLES))
    run_concurrently(
        spark, (partial(require_unique_ids, df, spec) for df, spec in inputs)
    )

    def publish(df: DataFrame, spec: TableSpec) -> DataFrame:
        snapshot_table = StoredTable(
            spark, f"{output}/{spec.name}", month_of="created_at"
        )
        snapshot_table.overwrite(_repartition_by_month(df))
        return _compute_control_totals(snapshot_table.read(), spec)

    return reduce(
        DataFrame.union,
        run_concurrently(spark, (partial(publish, df, spec) for df, spec in inputs)),
    )


def _repartition_by_month(df: DataFrame) -> DataFrame:
    """Rebalance by month to avoid writing a small file for every task and month."""
    return (
        df.withColumn("_month", month_start("created_at"))
        .hint("rebalance", "_month")
        .drop("_month")
    )


def _compute_control_totals(df: DataFrame, spec: TableSpec) -> DataFrame:
    revenue = (
        money_sum("price_usd") if spec is ORDERS else lit(None).cast(MONEY_TOTAL_TYPE)
    )
    totals = df.groupBy(month_start("created_at").alias("month_start")).agg(
        count("*").alias("row_count"),
        F.min(spec.id_column).alias("min_id"),
        F.max(spec.id_column).alias("max_id"),
        (
            count("*") if spec.id_column == SESSION_ID else count_distinct(SESSION_ID)
        ).alias("sessions"),
        revenue.alias("revenue"),
    )
    return totals.select(lit(spec.name).alias("table_name"), "*")


def session_fact_table(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Write a fact table with one row per session: channel, landing and exit pages, funnel depth and order totals."""
    sessions, views, orders = Shop(spark, source, check=True).base_tables()
    fact_table = StoredTable(
        spark,
        f"{output or create_scratch_folder(spark, 'facts')}/session_facts",
        month_of="created_at",
    )
    fact_table.overwrite(
        _repartition_by_month(
            session_facts(with_channel_and_order_totals(sessions, orders), views)
        )
    )
    return fact_table.read()


def shop_study_scorecard(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    definition: Scorecard = SCORECARD,
) -> DataFrame:
    """Write the monthly funnel and revenue scorecard for the steps and segments in a study's ``definition``."""
    table = StoredTable(
        spark, f"{output or create_scratch_folder(spark, 'study')}/scorecard"
    )
    table.overwrite(
        scorecard(*Shop(spark, source, check=True).base_tables(), definition)
    )
    return table.read()


def backfill_daily_traffic(
    spark: SparkSession,
    source: SourceLike,
    output: str | None = None,
    *,
    first_month: date | None = None,
    last_month: date | None = None,
    redo: bool = False,
    months_per_step: int = 6,
) -> DataFrame:
    """Backfill the daily traffic summary from ``first_month`` through ``last_month`` (all months by default).

    Each batch of months is committed together with its completion metadata, so an interrupted backfill
    resumes with the remaining months. With ``redo``, months in the range are overwritten even if already complete.
    """
    shop = Shop(spark, source, check=True)
    sessions, orders = shop.sessions, shop.orders
    output = output or create_scratch_folder(spark, "backfill")
    summary_table = StoredTable(
        spark, f"{output}/daily_traffic", month_of="session_date"
    )
    completed_months = {
        date.fromisoformat(month)
        for month in summary_table.notes.get("complete_months", [])
    }
    range_start = (first_month or date.min).replace(day=1)
    range_end = last_month or date.max
    if first_month:
        sessions = sessions.filter(col("created_at") >= start_of_day(range_start))
    if last_month:
        sessions = sessions.filter(
            col("created_at") < start_of_day(range_end + timedelta(days=31))
        )
    months_with_traffic = {
        row[0]
        for row in sessions.select(month_start("created_at")).distinct().collect()
    }
    candidate_months = (
        months_with_traffic | completed_months
        if redo
        else months_with_traffic - completed_months
    )

    for months in batched(
        sorted(
            month for month in candidate_months if range_start <= month <= range_end
        ),
        months_per_step,
    ):
        completed_months.update(months)
        traffic_df = _compute_daily_traffic(sessions, orders, months)
        summary_table.replace_months(
            traffic_df,
            months,
            complete_months=sorted(map(date.isoformat, completed_months)),
        )
    if not summary_table.exists:
        summary_table.overwrite(
            daily_traffic(with_order_totals(sessions.limit(0), orders))
        )
    return summary_table.read()


def _compute_daily_traffic(
    sessions: DataFrame, orders: DataFrame, months: Sequence[date]
) -> DataFrame:
    # The range predicate is pushed down to the scan; isin then excludes any completed months within the range.
    in_range = in_date_range("created_at", months[0], months[-1] + timedelta(days=30))
    batch_sessions = sessions.filter(in_range & month_start("created_at").isin(*months))
    return daily_traffic(
        with_order_totals(batch_sessions, prefilter_by_sessions(orders, batch_sessions))
    )
