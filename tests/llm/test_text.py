"""Tests for vectorised tokenisation and shingling against a pure-Python reference."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import text
from shoptrail.llm.shingles import shingle_sets
from shoptrail.llm.text import (
    normalize_texts,
    letters_and_digits,
    iter_batch_slices,
    split_words,
    to_python_strings,
)

TEXT_FRAGMENTS = [
    "a",
    "A",
    "é",
    "É",
    "\0",
    "\x1c",
    "\xa0",
    " ",
    "\n",
    "\v",
    "abcdefgh",
    "abcdefghijklmnopqrstuvwx",
]
TEXT_BATCH_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=6,
)


def plain_words(raw):
    return (raw or "").encode().lower().split()


@settings(deadline=None, database=None)
@given(TEXT_BATCH_STRATEGY)
def test_word_hashes_match_iff_words_match(batch):
    hashes, offsets = split_words(pa.array(["left out", *batch], pa.string())[1:])
    assert [stop - start for start, stop in pairwise(offsets)] == [
        len(plain_words(raw)) for raw in batch
    ]
    words = [word for raw in batch for word in plain_words(raw)]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@settings(deadline=None, database=None)
@given(TEXT_BATCH_STRATEGY)
def test_shingle_intersection_sizes_match_reference(batch):
    tokenized = map(plain_words, batch)
    reference = [
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} - {()}
        for words in tokenized
    ]
    hashed = [
        set(shingles) for shingles in shingle_sets(pa.array(batch, pa.string()), 3)
    ]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


def test_normalization_ignores_case_width_punctuation_and_invisible_characters():
    normalized = normalize_texts(
        ["Straße,  STRASSE!", "ｗｉ\u200bde\0x", "", "?!"], letters_and_digits
    )
    assert normalized == [" strasse strasse ", " wide x ", " ", " "]


def test_batch_slices_cover_all_rows_with_bounded_size(monkeypatch):
    monkeypatch.setattr(text, "SLICE_BYTES", 1000)
    batch = pa.array(["x" * 5000, None, *["y" * 100] * 30])
    chunks = [range(len(batch))[row_slice] for row_slice in iter_batch_slices(batch)]
    assert [index for chunk in chunks for index in chunk] == list(range(32)) and max(
        map(len, chunks)
    ) <= 5


def test_invalid_utf8_decodes_to_replacement_character():
    assert to_python_strings(pa.array([b"a\xffb", None]).view(pa.string())) == [
        "a\ufffdb",
        "",
    ]
