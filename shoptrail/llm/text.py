"""Tokenize batches of texts into hashed words and n-grams, and wrap such batch functions as Arrow UDFs.

Words and n-grams are always compared by their 64-bit hashes. Null texts are treated as empty strings.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from shoptrail.llm.arrays import GOLDEN_GAMMA, mix64, unpack_binary

# Process texts in slices of about this size to keep temporary arrays small regardless of Spark's batch size.
SLICE_BYTES = 2**19
_BYTES_PER_ROW = 128
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**21

WHITESPACE = b" \t\n\v\f\r"
_WORD_BYTES = bytes(byte not in WHITESPACE for byte in range(256))
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class WordHashes(NamedTuple):
    """Concatenated word hashes for a batch of texts, with the start offset of each text."""

    hashes: np.ndarray
    offsets: np.ndarray


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already sets a limit.

    With Spark's 64 MB default, each text-processing task uses hundreds of megabytes off-heap for no benefit.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch on row boundaries into slices of about ``SLICE_BYTES`` plus one text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW, dtype=np.int64
    )
    split_points = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
        if stop > start
    )


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Build an Arrow UDF that applies ``batch_fn`` to slices of texts. Each task gets its own copy of ``batch_fn``."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_batch_slices(texts):
                yield batch_fn(texts[batch_slice])

    text_udf = arrow_udf(process_batches, return_type)
    return lambda text: text_udf(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def to_python_strings(texts: pa.Array) -> list[str]:
    """Decode the texts to Python strings, substituting the replacement character for invalid UTF-8."""
    return [
        raw.decode(errors="replace") if raw else ""
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]


def split_words(texts: pa.Array) -> WordHashes:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    return split_runs(pc.ascii_lower(texts), _WORD_BYTES)


def split_runs(texts: pa.Array, byte_classes: bytes) -> WordHashes:
    """Split texts into hashed runs of same-class bytes. Class 0 marks delimiters and must include the space."""
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    data, offsets = unpack_binary(
        pc.binary_join_element_wise(empty, texts.fill_null(""), empty, space), np.uint8
    )
    classes = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    boundaries = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    runs = np.flatnonzero(classes[boundaries])
    starts = boundaries[runs]
    return WordHashes(
        _hash_spans(data, starts, boundaries[runs + 1] - starts),
        np.searchsorted(starts, offsets),
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte spans in vectorized 8-byte chunks. Long spans are rare and are hashed individually."""
    chunks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = mix64(
        lengths.astype(np.uint64) * GOLDEN_GAMMA
        ^ chunks[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ chunks[starts[pending] + offset] & _LOW_BYTES[np.minimum(remaining, 8)]
        )
        pending = pending[remaining > 8]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``size`` hashes."""
    count = max(len(hashes) - size + 1, 0)
    combined = hashes[:count]
    for shift in range(1, size):
        combined = mix64(combined * GOLDEN_GAMMA + hashes[shift : shift + count])
    return combined


def letters_and_digits(character: str) -> str:
    """Case-fold letters, marks and digits, drop invisible format characters and map everything else to a space."""
    category = unicodedata.category(character)
    if category == "Cf":
        return ""
    return character.casefold() if category[0] in "LMN" else " "


def normalize_texts(
    texts: list[str], fold_char: Callable[[str], str], form: str = "NFKC"
) -> list[str]:
    """Normalize to Unicode ``form``, apply ``fold_char``, collapse repeated spaces and pad each end with one space.

    ``fold_char`` is called once per distinct character and must be idempotent.
    """
    joined = "".join(
        f" {unicodedata.normalize(form, text)} ".replace("\0", " ") + "\0"
        for text in texts
    )
    codes = to_code_points(joined)
    char_map = {
        chr(code): fold_char(chr(code))
        for code in np.flatnonzero(np.bincount(codes))
        if code
    }
    if length_changing_chars := [
        character
        for character, replacement in char_map.items()
        if len(replacement) != 1
    ]:
        for character in length_changing_chars:
            joined = joined.replace(character, char_map.pop(character))
        codes = to_code_points(joined)
    lookup_table = np.arange(codes.max(initial=0) + 1, dtype="<u4")
    lookup_table[list(map(ord, char_map))] = list(map(ord, char_map.values()))
    codes = lookup_table.take(codes)
    keep_mask = codes != ord(" ")
    keep_mask[:-1] |= keep_mask[1:]
    return codes[keep_mask].tobytes().decode("utf-32-le").split("\0")[:-1]


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
