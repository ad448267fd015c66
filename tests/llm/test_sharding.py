"""Tests that shards are balanced by size and source distribution, and contain every row exactly once."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shoptrail.llm.sharding import write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import assert_rows_equal, group, collect_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
SOURCE_COUNTS = {"hot": 2000, "warm": 700, None: 250, "rare": 53}
ROWS = [
    (doc_id, f"text {doc_id}", source)
    for doc_id, source in enumerate(Counter(SOURCE_COUNTS).elements())
]


@pytest.mark.usefixtures("as_if_large")
def test_shards_and_prefixes_preserve_source_distribution_and_files_are_sorted(
    spark, tmp_path
):
    sharded_rows = collect_rows(
        write_shards(table(spark, DOCUMENTS_SCHEMA, ROWS), f"{tmp_path}/out", 7)
    )
    assert_rows_equal([row[:3] for row in sharded_rows], ROWS)
    for shard, rows in group(
        sorted(sharded_rows, key=lambda row: row[3]), lambda row: row[4]
    ).items():
        files = sorted(Path(tmp_path, "out", f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(429))
        for subset in (rows, rows[:60]):
            counts = Counter(row[2] for row in subset)
            assert all(
                abs(counts[source] - len(subset) * size / len(ROWS)) < 2
                for source, size in SOURCE_COUNTS.items()
            )


def test_shard_assignment_depends_on_seed_not_row_order(spark, tmp_path):
    def assign_shards(rows, seed, name):
        return set(
            collect_rows(
                write_shards(
                    table(spark, DOCUMENTS_SCHEMA, rows),
                    f"{tmp_path}/{name}",
                    4,
                    seed=seed,
                )
            )
        )

    baseline = assign_shards(ROWS[::7], 1, "first")
    assert (
        baseline == assign_shards(ROWS[::7][::-1], 1, "reversed")
        and len(baseline & assign_shards(ROWS[::7], 2, "other")) < 20
    )
    assert sorted(Counter(row[4] for row in baseline).values()) == [107, 107, 107, 108]


def test_preserves_edge_case_and_duplicate_rows_with_more_shards_than_rows(
    spark, tmp_path
):
    rows = [
        (doc_id, text, f"own{doc_id}") for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] + [(None, None, None), ROWS[0]] * 2
    docs_df = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))
    sharded_df = write_shards(docs_df, f"{tmp_path}/out", 24)
    assert sorted(sharded_df.columns) == sorted(docs_df.columns) and sharded_df.select(
        "shard"
    ).distinct().count() == len(rows)
    assert_rows_equal(
        sharded_df.select("doc_id", "text", "source", "slot", "row"),
        [(*row, 0, "extra") for row in rows],
    )
