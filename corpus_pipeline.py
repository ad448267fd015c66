"""Corpus preprocessing pipeline: language ID, toxicity filtering, near-deduplication, decontamination, tokenization.

Each stage takes the Spark session, the previous stage's output and the source table directory. Filter stages
preserve the input schema, including any extra columns, and every stage accepts an empty DataFrame.

Run with ``spark-submit corpus_pipeline.py SOURCE OUTPUT``. A rerun resumes after the last completed stage.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm.decontamination import drop_contaminated
from shoptrail.llm.language import fit_language_model, drop_unidentified
from shoptrail.llm.minhash import drop_near_duplicates, find_near_duplicate_groups
from shoptrail.llm.queries import (
    TOXICITY_THRESHOLD,
    load_production_tokenizer,
    read_labels,
    read_table,
    round_trip_tokenize,
)
from shoptrail.llm.text import configure_arrow_batch_size
from shoptrail.llm.toxicity import fit_lexicon, drop_toxic_documents
from shoptrail.session import start_spark
from shoptrail.sources.staging import Workspace, materialize
from shoptrail.sources.stored import StoredTable


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches none of the languages in the ``lang`` column."""
    configure_arrow_batch_size(spark)
    return drop_unidentified(docs, fit_language_model(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the labelled documents in ``sf_dir``. Null texts are kept."""
    lexicon = fit_lexicon(
        read_table(spark, sf_dir, "documents"), read_labels(spark, sf_dir, "toxic")
    )
    return drop_toxic_documents(docs, lexicon, TOXICITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate group, with one row per id. Texts without words are all kept."""
    configure_arrow_batch_size(spark)
    return drop_near_duplicates(docs, find_near_duplicate_groups(docs))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, token count, and digests of the ids and decoded text. Null text has no tokens."""
    configure_arrow_batch_size(spark)
    return round_trip_tokenize(docs, load_production_tokenizer())


STAGES = [
    ("language_id", identify_languages),
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each result to shared storage."""
    *filter_stages, (_, final_stage) = STAGES
    docs = raw_docs = read_table(spark, sf_dir, "documents")
    with Workspace(spark) as workspace:
        for _, stage in filter_stages:
            filtered_docs = workspace.store(stage(spark, docs, sf_dir))
            if docs is not raw_docs:
                workspace.release(docs)
            docs = filtered_docs
        return materialize(final_stage(spark, docs, sf_dir))


def materialize_stages(spark: SparkSession, source: str, output: str) -> dict[str, int]:
    """Write each stage's result to the table ``<output>/<stage>`` and return the input and per-stage row counts.

    Writes are atomic and stages with an existing table are skipped, so an interrupted run can be resumed.
    Raises ``ValueError`` if ``output`` was built from a different ``source``.
    """
    docs = read_table(spark, source, "documents")
    source = source.rstrip("/")
    row_counts = {"documents": docs.count()}
    for name, stage in STAGES:
        table = StoredTable(spark, f"{output}/{name}")
        if not table.exists:
            table.overwrite(stage(spark, docs, source), source=source)
        elif table.notes["source"] != source:
            raise ValueError(
                f"{table.path} was made from {table.notes['source']}; choose another output"
            )
        docs = table.read()
        row_counts[name] = docs.count()
    return row_counts


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and encode it as token ids."
    )
    parser.add_argument(
        "source", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="the folder for each stage's table; the last holds the token ids"
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    args = parser.parse_args(argv)
    for name, row_count in materialize_stages(
        start_spark(args.local), args.source, args.output
    ).items():
        print(f"{name:28}{row_count:>16,}")


if __name__ == "__main__":
    main()
