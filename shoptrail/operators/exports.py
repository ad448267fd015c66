"""Parse and validate session CSV exports.

Spark's CSV reader repairs stray quotes and drops some control characters. An export must be accepted
unmodified or rejected, so lines are split with a strict regex and then cast to the declared schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    size,
    split,
    stack,
    substring,
    transform,
    when,
)

from shoptrail.functions.labels import first_matching_label
from shoptrail.functions.measures import flag
from shoptrail.sources.schemas import SESSION_ID, SESSIONS

# The quantifiers are possessive, so that a field of any length is matched without backtracking.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_ID_PATTERN = r"\A[0-9]{1,18}\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def parse_csv_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields, or return null if it has an unclosed or unescaped quote."""

    def unquote(field: Column) -> Column:
        unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
        return when(field.startswith('"'), unescaped).otherwise(field)

    terminated_line = concat(line, lit(","))
    parsed_fields = transform(
        regexp_extract_all(terminated_line, lit(f"({_FIELD_PATTERN}),"), 1), unquote
    )
    has_valid_quoting = terminated_line.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z")
    return when(~line.contains('"'), split(line, ",")).when(
        has_valid_quoting, parsed_fields
    )


def parse_session_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed session columns, with the first validation error in ``fault`` (null if valid)."""
    fields = col("fields")
    raw_columns = {
        name: nullif(get(fields, index), lit(""))
        for index, name in enumerate(SESSIONS.schema.names)
    }
    typed_columns = {
        field.name: raw_columns[field.name].try_cast(field.dataType)
        for field in SESSIONS.schema
    }
    validation_rules = [
        (col("raw_line") == "", "blank"),
        (fields.isNull() | (size(fields) != len(raw_columns)), "bad_shape"),
        (raw_columns[SESSION_ID] == SESSION_ID, "header"),
        (
            raw_columns[SESSION_ID].isNull()
            | ~raw_columns[SESSION_ID].rlike(_ID_PATTERN),
            "bad_id",
        ),
        (
            typed_columns["created_at"].isNull()
            | ~raw_columns["created_at"].rlike(_TIMESTAMP_PATTERN),
            "bad_time",
        ),
        (~raw_columns["user_id"].rlike(_ID_PATTERN), "bad_user"),
    ]
    tokenized = lines.withColumn("fields", parse_csv_fields(col("raw_line")))
    return tokenized.withColumns(
        typed_columns | {"fault": first_matching_label(validation_rules)}
    ).drop("fields")


def summarize_line_outcomes(parsed_lines: DataFrame) -> DataFrame:
    """Return the line count and first line ID for each file and outcome.

    A valid line is 'accepted' if it is its session's latest across all files, and 'superseded' otherwise. Lines
    are pre-aggregated by session and file, so a session exported many times contributes one row per file.
    """
    is_valid = col("fault").isNull()
    line_counts = parsed_lines.groupBy(
        "file_name", "fault", when(is_valid, col(SESSION_ID)).alias(SESSION_ID)
    ).agg(
        count("*").alias("lines"),
        F.min("line_id").alias("first"),
        F.max("line_id").alias("last"),
    )
    has_latest_line = is_valid & (
        col("last") == F.max("last").over(Window.partitionBy(SESSION_ID))
    )
    accepted_count = col("accepted")
    outcomes = stack(
        lit(2),
        *(lit("accepted"), accepted_count, col("last")),
        *(
            coalesce("fault", lit("superseded")),
            col("lines") - accepted_count,
            col("first"),
        ),
    ).alias("outcome", "lines", "first")
    return (
        line_counts.withColumn("accepted", flag(has_latest_line).cast("long"))
        .select("file_name", outcomes)
        .filter(col("lines") > 0)
        .groupBy("file_name", "outcome")
        .agg(F.sum("lines").alias("line_count"), F.min("first").alias("first_line_id"))
    )
