"""Queries that run the operators with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Queries that train a model
hold out one fold of the documents for evaluation and flag it as ``held_out``.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_sort,
    coalesce,
    col,
    crc32,
    length,
    lit,
    size,
    when,
)

from shoptrail.llm.bpe import BatchEncoder, BytePairTokenizer
from shoptrail.llm.decontamination import with_leaks
from shoptrail.llm.embeddings import find_similar_vector_groups
from shoptrail.llm.joins import salted_join
from shoptrail.llm.language import fit_language_model
from shoptrail.llm.language_model import score_corpus
from shoptrail.llm.minhash import find_near_duplicate_groups
from shoptrail.llm.quality import fit_quality_model
from shoptrail.llm.sampling import in_fold
from shoptrail.llm.sharding import write_shards
from shoptrail.llm.text import make_text_udf, configure_arrow_batch_size
from shoptrail.llm.toxicity import fit_lexicon
from shoptrail.llm.warc import (
    archive_pages,
    hex_to_base32,
    parse_page_captures,
    read_archive,
)
from shoptrail.operators.skew import find_hot_keys
from shoptrail.sources.staging import materialize, create_scratch_folder

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 24
VOCABULARY_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from ``folder``. Also configures the session's Arrow batch size for large rows."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Read ``doc_id`` and the given column, aliased to ``label``, from the ``labels`` table."""
    return read_table(spark, folder, "labels").select(
        "doc_id", col(column).alias("label")
    )


def load_production_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the tokenizer from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return BytePairTokenizer.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a cosine similarity score, flagging those far from all known languages."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    prediction = fit_language_model(docs.filter(~held_out)).predict("text")
    predicted_df = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    language = col("found.lang").alias("lang_pred")
    return predicted_df.select(
        "doc_id", "held_out", language, "found.score", "found.rejected"
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity using a lexicon learned from the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(3, 1)
    lexicon = fit_lexicon(docs, read_labels(spark, folder, "toxic").filter(~held_out))
    return _classify_documents(
        docs, held_out, lexicon.assess("text")["score"], TOXICITY_THRESHOLD
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(5, 0)
    model = fit_quality_model(
        docs, read_labels(spark, folder, "quality").filter(~held_out)
    )
    return _classify_documents(
        docs, held_out, model.probability("text"), QUALITY_THRESHOLD
    )


def _classify_documents(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Archive all pages to ``output`` (default: a scratch folder), then read back each record's metadata."""
    output = output or f"{create_scratch_folder(spark, 'archive')}/pages"
    archive_pages(read_table(spark, folder, "pages"), output)
    captures = materialize(parse_page_captures(read_archive(spark, output)))
    responses = (
        captures.filter("record_type = 'response'")
        .withColumnRenamed("page_id", "response")
        .drop("record_type")
    )
    records = captures.select("page_id", "record_type", "response_id")
    resolved = salted_join(
        records,
        responses,
        find_hot_keys(records, "response_id", "page_id"),
        "page_id",
        "left",
    )
    return resolved.select(
        "page_id",
        "payload_bytes",
        hex_to_base32("sha1").alias("payload_digest"),
        "record_type",
        when(col("record_type") == "revisit", col("response")).alias("refers_to"),
    )


def document_tokens(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = round_trip_tokenize(
        read_table(spark, folder, "documents"), load_production_tokenizer(tokenizer_dir)
    )
    return encoded.drop("token_ids")


def round_trip_tokenize(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Encode and decode each row: ``doc_id``, ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and ``token_ids``.

    Both steps run in one UDF, so each task needs one Python worker and the ids cross the Python/JVM boundary once.
    """
    encode = BatchEncoder(tokenizer)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        token_ids = encode(texts)
        raw_ids = (ids.values.to_numpy().astype("<u4") for ids in token_ids)
        raw_texts = (text.as_buffer() for text in tokenizer.decode_batch(token_ids))
        digests = (
            pa.array([hashlib.sha256(raw).hexdigest() for raw in buffers])
            for buffers in (raw_ids, raw_texts)
        )
        columns = [token_ids.value_lengths().cast(pa.int64()), *digests, token_ids]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "ids_sha256", "decoded_sha256", "token_ids"]
        )

    schema = (
        "n_tokens long, ids_sha256 string, decoded_sha256 string, token_ids array<int>"
    )
    encoded = docs.select(
        "doc_id", make_text_udf(encode_and_decode, schema)("text").alias("encoded")
    )
    return encoded.select("doc_id", "encoded.*")


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the one to keep."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under interpolated trigram and add-one smoothed unigram models."""
    scored = score_corpus(read_table(spark, folder, "documents"), ~in_fold(7, 2))
    return scored.scores.select(
        "doc_id",
        (~col("trained_on")).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(scored.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def document_shards(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write all documents to ``output`` or a scratch folder as row-balanced, stratified shards, and return a manifest.

    ``size`` is the text's length in UTF-8 bytes plus 8 for the id. A null text has length 0 and checksum 0.
    """
    output = output or f"{create_scratch_folder(spark, 'shards')}/documents"
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return write_shards(
        read_table(spark, folder, "documents"), output, NUM_SHARDS
    ).select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether it is the one to keep."""
    return find_similar_vector_groups(read_table(spark, folder, "embeddings"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matching benchmark items and highest similarity."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_leaks(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("long").alias("n_items"),
        array_sort("leaks.item_id").alias("item_ids"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
    )
