"""Flags, ratios and sums with the null handling that the reports rely on."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import DecimalType

MONEY_TOTAL_TYPE = DecimalType(22, 2)


def flag(condition: Column) -> Column:
    """Return 1 if ``condition`` is true, and 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles without rounding. Division by zero returns null regardless of ANSI mode."""
    operands = (
        col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return try_divide(*(operand.cast("double") for operand in operands))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts as an exact decimal, returning null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL_TYPE)


def money_or_zero(amount: Column | str) -> Column:
    """Cast ``amount`` to ``MONEY_TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)


def constant(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a list or dict, avoiding the per-element JVM calls of ``F.lit``."""
    return from_json(lit(json.dumps(value)), data_type)


def in_hash_sample(one_in_n: int, *key_cols: Column | str) -> Column:
    """Return true for about 1 in ``one_in_n`` rows by hashing ``key_cols``, independent of row order and retries."""
    return xxhash64(*key_cols) <= -(2**63) + (2**64 - 1) // one_in_n
