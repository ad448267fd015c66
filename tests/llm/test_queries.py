"""Test the queries and the pipeline on small Parquet tables with edge-case rows, and on empty tables."""

import os
import zlib
from itertools import pairwise

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shoptrail.catalog import get_reference_sql
from shoptrail.llm import cli, queries
from shoptrail.sources.stored import StoredTable
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    replace_words,
    add_insults,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_rows, stopped_before

CLASSIFICATION_SCHEMA = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
TOKENS_SCHEMA = "doc_id:bigint,n_tokens:bigint,ids_sha256:string,decoded_sha256:string"
EXPECTED_SCHEMAS = {
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double,rejected:boolean",
    queries.document_toxicity: CLASSIFICATION_SCHEMA,
    queries.archived_pages: (
        "page_id:bigint,payload_bytes:bigint,payload_digest:string,record_type:string,refers_to:bigint"
    ),
    queries.document_quality: CLASSIFICATION_SCHEMA,
    queries.document_tokens: TOKENS_SCHEMA,
    queries.duplicate_documents: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.document_likelihoods: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    queries.document_shards: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    queries.duplicate_vectors: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.benchmark_leaks: (
        "doc_id:bigint,contaminated:boolean,n_items:bigint,item_ids:array<bigint>,similarity:double"
    ),
}
TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
BENCHMARK_ITEM = generate_text(5000, 30)
CLEAN_DOC_IDS = [doc_id for doc_id in range(180) if doc_id % 7]
EDGE_CASE_IDS_WITH_LETTERS = {
    183 + index
    for index, text in enumerate(EDGE_CASE_TEXTS)
    if any(map(str.isalpha, text or ""))
}

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


def in_fold(doc_id, num_folds, fold_index):
    return zlib.crc32(str(doc_id).encode()) % num_folds == fold_index


def build_sample_tables():
    """Build sample rows: clean and toxic documents, then a near-duplicate, a leak, a foreign text and edge cases."""
    languages = list(SYLLABLES) * 60
    texts = [
        generate_text(doc_id, 80, language) for doc_id, language in enumerate(languages)
    ]
    texts = [
        text if doc_id in CLEAN_DOC_IDS else add_insults(text, doc_id)
        for doc_id, text in enumerate(texts)
    ]
    texts += [
        replace_words(texts[1], 3),
        f"{generate_text(900)} {BENCHMARK_ITEM}",
        "широкая электрификация южных губерний даст толчок",
    ]
    texts += EDGE_CASE_TEXTS
    vectors = [
        [1.0, 0.0],
        [2.0, 0.5],
        [1.0, 0.6],
        None,
        [0.0, 0.0],
        [1.0, None],
        [-1.0, 0.0],
    ]
    return {
        "documents": [
            (
                doc_id,
                text,
                *((languages[doc_id], "web") if doc_id < 180 else (None, None)),
            )
            for doc_id, text in enumerate(texts)
        ],
        "labels": [
            (doc_id, int(doc_id in CLEAN_DOC_IDS), int(doc_id not in CLEAN_DOC_IDS))
            for doc_id in range(180)
        ]
        + [(183, None, None)],
        "benchmark": [(1, BENCHMARK_ITEM), (2, None)],
        "pages": [
            (page_id, None, text)
            for page_id, text in enumerate(texts[:20] * 2 + texts[40:])
        ],
        "embeddings": [(vec_id, vectors[vec_id % 7]) for vec_id in range(len(texts))],
    }


def write_tables(spark, output_dir, rows_by_table):
    for name, schema in TABLE_SCHEMAS.items():
        df = with_conflicting_columns(table(spark, schema, rows_by_table.get(name, [])))
        pq.write_table(df.toArrow(), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("small"), build_sample_tables())


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS)
def test_returns_expected_schema_and_one_row_per_input_row(spark, small, query):
    result_df = query(spark, small)
    rows = collect_rows(result_df)
    assert result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
    assert sorted(row[0] for row in rows) == list(range(183 + len(EDGE_CASE_TEXTS)))
    assert all(None not in row[:-1] for row in rows)
    if sql := get_reference_sql(query):
        with duckdb.connect() as connection:
            for name, schema in TABLE_SCHEMAS.items():
                columns = [column.split()[0] for column in schema.split(", ")]
                connection.register(
                    name, pq.read_table(f"{small}/{name}.parquet", columns=columns)
                )
            assert_rows_equal(rows, connection.sql(sql).fetchall())


@pytest.mark.parametrize("query", [*EXPECTED_SCHEMAS, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, empty, query):
    assert query(spark, empty).collect() == []


@pytest.mark.parametrize(
    "query, fold",
    [
        (queries.document_languages, (4, 2)),
        (queries.document_toxicity, (3, 1)),
        (queries.document_quality, (5, 0)),
    ],
)
def test_held_out_labels_do_not_affect_predictions(spark, small, tmp_path, query, fold):
    rows_by_table = build_sample_tables()
    rows_by_table["documents"] = [
        (*row[:2], "wrong", None) if in_fold(row[0], *fold) else row
        for row in rows_by_table["documents"]
    ]
    rows_by_table["labels"] = [
        (row[0], 0, 1) if in_fold(row[0], *fold) else row
        for row in rows_by_table["labels"]
    ]
    baseline_rows = collect_rows(query(spark, small))
    assert all(
        held_out == in_fold(doc_id, *fold) for doc_id, held_out, *_ in baseline_rows
    )
    assert_rows_equal(
        query(spark, write_tables(spark, tmp_path, rows_by_table)), baseline_rows
    )


def test_pipeline_encodes_only_clean_documents(spark, small):
    result_df = corpus_pipeline.run(spark, small)
    assert (
        result_df.schema.simpleString()
        == f"struct<{TOKENS_SCHEMA},token_ids:array<int>>"
    )
    assert (
        sorted(
            row[0]
            for row in collect_rows(result_df)
            if row[0] not in EDGE_CASE_IDS_WITH_LETTERS
        )
        == CLEAN_DOC_IDS
    )


def test_interrupted_pipeline_resumes_after_last_completed_stage(
    spark, small, empty, tmp_path
):
    with stopped_before("toxicity", 1):
        corpus_pipeline.materialize_stages(spark, small, str(tmp_path))
    committed_files = StoredTable(spark, f"{tmp_path}/language_id").files
    row_counts = corpus_pipeline.materialize_stages(spark, small, str(tmp_path))
    assert (
        committed_files
        and StoredTable(spark, f"{tmp_path}/language_id").files == committed_files
    )
    assert [before - after for before, after in pairwise(row_counts.values())][1:] == [
        180 - len(CLEAN_DOC_IDS),
        1,
        1,
        0,
    ]
    encoded_rows = collect_rows(StoredTable(spark, f"{tmp_path}/bpe_encoding").read())
    assert (
        sorted(
            row[0] for row in encoded_rows if row[0] not in EDGE_CASE_IDS_WITH_LETTERS
        )
        == CLEAN_DOC_IDS
    )
    with pytest.raises(ValueError, match="choose another output"):
        corpus_pipeline.materialize_stages(spark, empty, str(tmp_path))


def test_cli_lists_all_queries_and_exports_result(spark, small, tmp_path, capsys):
    cli.main([])
    assert {line.split()[0] for line in capsys.readouterr().out.splitlines()} == {
        query.__name__ for query in EXPECTED_SCHEMAS
    }
    cli.main(
        [
            "document_shards",
            "--source",
            small,
            "--output",
            f"{tmp_path}/shards",
            "--export",
            f"{tmp_path}/list",
        ]
    )
    assert (
        pq.read_table(tmp_path / "shards").num_rows
        == pq.read_table(tmp_path / "list").num_rows
        > 0
    )
    with pytest.raises(SystemExit):
        cli.main(
            ["document_tokens", "--source", small, "--output", f"{tmp_path}/tokens"]
        )
