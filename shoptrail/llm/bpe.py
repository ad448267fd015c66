"""Byte-pair encoding and decoding with a vocabulary in the JSON format of the ``tokenizers`` library.

Encoding requires no shuffle. Each task pre-tokenizes its texts into words, applies the merge rules to uncached words
(:mod:`shoptrail.llm.merging`) and stores the results in a size-limited cache.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shoptrail.llm.arrays import to_list_array, lengths_to_offsets, unpack_binary
from shoptrail.llm.merging import MergeRules
from shoptrail.llm.text import to_python_strings, make_text_udf

# Each task clears its cache of encoded words once the estimated size exceeds this limit.
CACHE_BYTES = 2**26
_BYTES_PER_ENTRY = 150
_DECODE_BATCH_ROWS = 256

# Default split pattern of the byte-level pre-tokenizer.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def _build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise a code point from 256 up."""
    fallback_chars = map(chr, range(256, 512))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(fallback_chars)
        )
        for byte in range(256)
    ]


class BytePairTokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix.

    Output matches the ``tokenizers`` library without added special tokens, truncation or padding. A tokenizer file
    that uses an unsupported step raises ``ValueError``. Encoding and decoding are column functions, so duplicate
    rows get identical results, other columns have no effect, and empty DataFrames are supported.
    """

    def __init__(self, definition: dict) -> None:
        model = definition["model"]
        added_tokens = definition.get("added_tokens") or []
        _require_supported(model.get("type", "BPE") == "BPE", "models other than BPE")
        for option in ("dropout", "continuing_subword_prefix", "ignore_merges"):
            _require_supported(not model.get(option), option)
        self._normalizers = [
            _build_normalizer(step)
            for step in _get_component_steps(
                definition.get("normalizer"), "normalizers"
            )
        ]
        for option in (
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if self._normalizers else []),
        ):
            _require_supported(
                not any(token.get(option) for token in added_tokens),
                f"added tokens with {option}",
            )
        self._word = regex.compile(
            _get_pretokenizer_pattern(
                _get_component_steps(definition.get("pre_tokenizer"), "pretokenizers")
            )
        )

        self._special_ids = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})"
        )

        vocab = model["vocab"]
        alphabet = _build_byte_alphabet()
        suffix = model.get("end_of_word_suffix") or ""
        _require_supported(
            all(char in vocab and char + suffix in vocab for char in alphabet),
            "bytes without a token",
        )
        self._byte_ids = np.array([vocab[char] for char in alphabet])
        self._last_byte_ids = np.array([vocab[char + suffix] for char in alphabet])
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._rules = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._spellings, self._separator = _spellings(
            vocab | self._special_ids, definition.get("decoder")
        )

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairTokenizer:
        """Load a tokenizer file on the driver. The tokenizer is serialized to the executors with the tasks."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, text: Column | str) -> Column:
        """Encode a text column as token ids, without truncation. Null and empty texts yield an empty array."""
        return make_text_udf(BatchEncoder(self), "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids, including special tokens. A null array yields null; null and unknown ids are skipped."""

        def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                    yield self.decode_batch(batch[start : start + _DECODE_BATCH_ROWS])

        return arrow_udf(decode_batches, "string")(ids)

    def decode_batch(self, batch: pa.Array) -> pa.Array:
        """Decode an Arrow array of token id lists within a task, with the same semantics as :meth:`decode`."""
        ids = batch.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(batch.value_lengths().fill_null(0))
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        if tokens.null_count:
            tokens, offsets = (
                tokens.drop_null(),
                lengths_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    offsets
                ],
            )
        texts = to_python_strings(
            pc.binary_join(to_list_array(tokens, offsets), self._separator)
        )
        return pc.if_else(batch.is_valid(), pa.array(texts, pa.string()), None)

    def words(self, text: str) -> list[str | int]:
        """Pre-tokenize a text into normalized words, replacing special tokens with their ids."""
        pretokens: list[str | int] = []
        for i, segment in enumerate(self._special.split(text)):
            if i % 2:
                pretokens.append(self._special_ids[segment])
            else:
                for normalize in self._normalizers:
                    segment = normalize(segment)
                pretokens += self._word.findall(segment, concurrent=False)
        return pretokens

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Return the token ids of each word, packed as little-endian 32-bit integers."""
        data, offsets = unpack_binary(pa.array(words, pa.large_string()), np.uint8)
        symbols = self._byte_ids[data]
        last_indices = offsets[1:] - 1
        symbols[last_indices] = self._last_byte_ids[data[last_indices]]
        tokens, offsets = self._rules.apply(symbols, offsets)
        packed = tokens.astype("<i4").tobytes()
        return [packed[start:stop] for start, stop in pairwise((4 * offsets).tolist())]


class BatchEncoder:
    """Encodes Arrow arrays of texts within a task, caching encoded words across batches."""

    def __init__(self, tokenizer: BytePairTokenizer) -> None:
        self._tokenizer = tokenizer
        self._known: dict[str | int, bytes] = {}
        self._known_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._known_bytes > CACHE_BYTES:
            self._known, self._known_bytes = {}, 0
        pretokenized = list(map(self._tokenizer.words, to_python_strings(texts)))
        self._learn(set(chain.from_iterable(pretokenized)).difference(self._known))
        encoded = [
            b"".join(map(self._known.__getitem__, words)) for words in pretokenized
        ]
        return to_list_array(
            np.frombuffer(b"".join(encoded), "<i4"),
            lengths_to_offsets(list(map(len, encoded))) // 4,
        )

    def _learn(self, uncached: set[str | int]) -> None:
        words = [word for word in uncached if isinstance(word, str)]
        encoded = self._tokenizer.encode_words(words)
        self._known.update(zip(words, encoded))
        self._known.update(
            (special_id, special_id.to_bytes(4, "little"))
            for special_id in uncached.difference(words)
        )
        self._known_bytes += (
            _BYTES_PER_ENTRY * len(words)
            + sum(map(len, words))
            + sum(map(len, encoded))
        )


def _require_supported(supported: bool, feature: str) -> None:
    if not supported:
        raise ValueError(f"unsupported in a tokenizer file: {feature}")


def _get_component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return [] if component is None else component.get(steps_key, [component])


def _lowercase_per_char(text: str) -> str:
    """Lowercase each character independently; plain ``str.lower`` would use a final sigma at the end of a word."""
    return text.replace("Σ", "σ").lower()


def _build_normalizer(step: dict) -> Callable[[str], str]:
    if step["type"] == "Lowercase":
        return _lowercase_per_char
    if step["type"] == "Replace":
        pattern = step["pattern"].get("Regex") or regex.escape(
            step["pattern"]["String"]
        )
        return partial(
            regex.compile(pattern).sub,
            step["content"].replace("\\", "\\\\"),
            concurrent=False,
        )
    _require_supported(
        step["type"] in ("NFC", "NFD", "NFKC", "NFKD"), f"the normalizer {step['type']}"
    )
    return partial(unicodedata.normalize, step["type"])


def _get_pretokenizer_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError("unsupported in a tokenizer file: this pre-tokenizer")


def _spellings(ids: dict[str, int], decoder: dict | None) -> tuple[pa.Array, bytes]:
    """Return the id-to-bytes lookup table and the token separator. Without a decoder, raw tokens are space-joined."""
    _require_supported(
        decoder is None or decoder["type"] == "ByteLevel", "this decoder"
    )
    char_to_byte = {char: byte for byte, char in enumerate(_build_byte_alphabet())}
    id_to_bytes: list[bytes | None] = [None] * (max(ids.values()) + 1)
    for token, token_id in ids.items():
        is_byte_level = decoder is not None and all(
            char in char_to_byte for char in token
        )
        id_to_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_level else token.encode()
        )
    return pa.array(id_to_bytes, pa.binary()), b"" if decoder else b" "
