"""Test byte-pair encoding against the ``tokenizers`` library and a reference merge implementation."""

import json
import os
from itertools import pairwise
from pathlib import Path
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoptrail.llm import bpe
from shoptrail.llm.arrays import lengths_to_offsets
from shoptrail.llm.bpe import BytePairTokenizer
from shoptrail.llm.merging import MergeRules
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, table
from tests.support import collect_rows

EDGE_CASE_FRAGMENTS = [
    *"'s 'LL it's <|endoftext|> <|startoftext|> <|ENDOFTEXT|> </w>".split(),
    *"ΟΔΟΣ İ ǅ ẞ ﬁ e\u0301 Å 한글 \u1112\u1161 ½ ٣ 2024 ...".split(),
    *" \t\n\x1c\x1f\x85\xa0\u180e\u2028\u200b\u3000\ufeff\0aé漢\U0001f600",
]


def vocabulary(filename):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, name, monkeypatch):
    monkeypatch.setattr(bpe, "CACHE_BYTES", 1000)
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000, "south"),
        "".join(rng.choices("thein", k=20_000)),
    ]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 25)))
        for _ in range(600)
    ]
    tokenizer = BytePairTokenizer.from_file(vocabulary(name))
    reference = Tokenizer.from_file(vocabulary(name))
    encoded_df = documents(spark, texts).select(tokenizer.encode("text").alias("ids"))
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert collect_rows(encoded_df.select("ids", tokenizer.decode("ids"))) == [
        (ids, reference.decode(ids, False)) for ids in expected
    ]


def test_decode_handles_null_empty_and_invalid_ids(spark):
    path = vocabulary("byte_bpe_50k.json")
    ids_df = table(
        spark,
        "ids array<int>",
        [(None,), ([],), ([64, None, 10**6, -1, 65],), ([127],)],
    )
    decoded_df = ids_df.select(BytePairTokenizer.from_file(path).decode("ids"))
    assert collect_rows(decoded_df) == [(None,), ("",), ("ab",), ("\ufffd",)]


def reference_bpe_merge(word, merges):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    while candidates := [
        (ranks[pair], position)
        for position, pair in enumerate(pairwise(word))
        if pair in ranks
    ]:
        rank, position = min(candidates)
        word = [*word[:position], merges[rank][2], *word[position + 2 :]]
    return word


@pytest.mark.parametrize("count", [8, 800], ids=["one by one", "in step"])
def test_merges_leftmost_lowest_rank_pair_first(count):
    rng = Random(count)
    pairs = {
        (rng.randrange(3 + step // 6), rng.randrange(3 + step // 6)): None
        for step in range(60)
    }
    merges = rng.sample(
        [(*pair, 3 + index) for index, pair in enumerate(pairs)], len(pairs)
    )
    words = [rng.choices(range(3), k=rng.randint(0, 33)) for _ in range(count)]
    symbols = np.array([symbol for word in words for symbol in word])
    tokens, offsets = MergeRules(merges).apply(
        symbols, lengths_to_offsets(list(map(len, words)))
    )
    assert [tokens[start:end].tolist() for start, end in pairwise(offsets)] == [
        reference_bpe_merge(word, merges) for word in words
    ]


@pytest.mark.parametrize("part", ["normalizer", "pre_tokenizer", "decoder"])
def test_unsupported_tokenizer_component_raises(part):
    config = json.loads(
        Path(vocabulary("word_bpe_49k.json")).read_text(encoding="utf-8")
    )
    with pytest.raises(ValueError, match="unsupported"):
        BytePairTokenizer(config | {part: {"type": "Metaspace"}})
