"""Jobs that ingest external data and audit its integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shoptrail.jobs.corrections import upsert_latest
from shoptrail.operators import integrity
from shoptrail.operators.exports import summarize_line_outcomes, parse_session_lines
from shoptrail.session import run_concurrently
from shoptrail.sources.schemas import BASE_TABLES, EXPORT_LINES, SESSION_ID, SESSIONS
from shoptrail.sources.shop import Shop, SourceLike
from shoptrail.sources.staging import materialize, create_scratch_folder
from shoptrail.sources.stored import StoredTable


def load_session_export(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Load CSV session exports into the ``sessions`` table, keeping the latest line for each session.

    Invalid lines are written to the ``quarantine`` table with their file name, line id and rejection reason.
    Reloading the same lines, or loading superseded ones later, leaves both tables unchanged.
    """
    output = output or create_scratch_folder(spark, "export")
    sessions_table = StoredTable(spark, f"{output}/sessions", key=[SESSION_ID])
    quarantine = StoredTable(spark, f"{output}/quarantine", key=["line_id"])

    is_invalid = col("fault").isNotNull()
    lines = Shop(spark, source, check=True).read(EXPORT_LINES)
    parsed_df = materialize(
        parse_session_lines(lines).withColumn(
            "raw_line", when(is_invalid, col("raw_line"))
        )
    )
    valid_df = parsed_df.filter(~is_invalid).select(*SESSIONS.schema.names, "line_id")
    rejected_df = parsed_df.filter(is_invalid).select(
        "file_name", "line_id", col("fault").alias("reason"), "raw_line"
    )
    writes = lambda: quarantine.append(
        quarantine.unseen(rejected_df)
    ), lambda: upsert_latest(sessions_table, valid_df, "line_id")
    run_concurrently(spark, writes)
    return sessions_table.read()


def validate_session_export(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Dry-run the load and count accepted, superseded and rejected lines per file, with rejection reasons."""
    return summarize_line_outcomes(
        parse_session_lines(Shop(spark, source).read(EXPORT_LINES))
    )


def clickstream_integrity_audit(
    spark: SparkSession, source: SourceLike, output: str | None = None
) -> DataFrame:
    """Write the ids of rows that fail any of the nine integrity checks and return the violation count per check."""
    input_dfs = Shop(spark, source, check=True).base_tables()
    violations_table = StoredTable(
        spark, f"{output or create_scratch_folder(spark, 'audit')}/violations"
    )
    violations_table.overwrite(integrity.violations(*input_dfs))
    return integrity.summarize_audit(
        violations_table.read(),
        {spec.name: df for spec, df in zip(BASE_TABLES, input_dfs)},
    )
