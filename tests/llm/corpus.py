"""Helpers for building small test corpora. All languages, text and insults in these tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "north": "kar sten ulf bry thor wick grim holt skal dun fjor rak".split(),
    "south": "ma lé pio zza nu ció vi ta ñe lo qué sa".split(),
    "east": "zhi wo xan yu qi shu ji po ngo fei tsu hai".split(),
}
INSULTS = ("grumbak", "snivvet", "blorfa", "blorfo", "blorfin", "blorfus")

LONG_WORD = "x" * 100_000
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "123 456 !?",
    "\0",
    "\ufe0f\u0301",
    "word",
    "a\0b \U0001f600 Σ İ",
    LONG_WORD,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "address block bucket chunk component count digest draw kept label leaks node payload role row score shard size "
    "slot stratum with.dot"
).split()


def generate_text(seed: int, num_words: int = 80, language: str = "north") -> str:
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def add_insults(text: str, seed: int) -> str:
    rng, words = Random(seed), text.split()
    for insult in rng.choices(INSULTS, k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Return ``text`` with the words at the given positions replaced by placeholders."""
    return " ".join(
        f"new{mark}at{position}" if position in positions else word
        for position, word in enumerate(text.split())
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(3)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}
