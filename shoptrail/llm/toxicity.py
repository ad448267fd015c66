"""Toxicity scoring with a weighted lexicon.

Texts and lexicon terms are normalized to the same canonical form, so homoglyphs, leetspeak and invisible characters
cannot evade matching. An Aho-Corasick automaton finds all terms and exception phrases in a single pass. The score is
derived from the total weight of the matched terms, normalized by text length.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, explode_outer, left, lit

from shoptrail.llm.sampling import sample_labelled_documents
from shoptrail.llm.shingles import shingle_sets
from shoptrail.llm.text import (
    normalize_texts,
    letters_and_digits,
    to_python_strings,
    make_text_udf,
)
from shoptrail.sources.staging import Workspace

# Greek, Cyrillic and other letters that are visually confusable with a Latin letter.
HOMOGLYPHS = {
    "a": "АаΑαɑ",
    "b": "ВвΒβЬь",
    "c": "СсϹϲ",
    "d": "Ԁԁ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НнΗηҺһ",
    "i": "ІіΙιӀӏıİ",
    "j": "Јј",
    "k": "КкΚκ",
    "m": "МмΜμ",
    "n": "Ν",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "q": "Ԛԛ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υս",
    "v": "νѴѵ",
    "w": "Ԝԝ",
    "x": "ХхΧχ",
    "y": "УуΥҮү",
    "z": "Ζ",
}
# Digits used in place of letters. "1" can mean "i" or "l", so all three normalize to the same character.
LEETSPEAK_SUBSTITUTIONS = {
    "a": "4",
    "b": "8",
    "e": "3",
    "g": "69",
    "i": "1lL",
    "o": "0",
    "s": "5",
    "t": "7",
}

# Common English abusive terms by weight: threats and profanity, direct insults, and words that also have benign uses.
ENGLISH_ABUSIVE_TERMS = {
    2.0: "drop dead, fuck off, fuck you, go to hell, hope you die, kill yourself, piece of shit, son of a bitch",
    1.0: "asshole*, bastard, bitch, cretin, dickhead*, dimwit*, douchebag*, dumbass*, halfwit*, idiot, idiots, "
    "imbecile*, jackass, moron, morons, motherfuck*, scumbag*, screw you, shithead*, wanker*, waste of space",
    0.5: "clown, disgusting, dumb, freak, jerk, liar, loser, losers, pathetic, scum, shut up, stupid, trash, ugly, "
    "worthless",
}
# Benign phrases that contain a common insult.
EXCEPTION_PHRASES = (
    "circus clown",
    "clown fish",
    "dumb luck",
    "idiot proof",
    "pathetic fallacy",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
    "trash collection",
)

# Smoothing term added to the word count so that a single ambiguous word does not flag a short text.
LENGTH_PRIOR = 50
STEM_LENGTHS = range(3, 10)

_LOOKALIKES = {
    variant: letter
    for table in (HOMOGLYPHS, LEETSPEAK_SUBSTITUTIONS)
    for letter in table
    for variant in table[letter]
}
_AT_IN_WORD = re.compile(r"@(?<=\w@)(?=\w)")
_DOLLAR_IN_WORD = re.compile(r"\$(?=\$?[^\W\d])")
_TOXICITY_SCHEMA = "score double, density double, n_matches int"
_STEEPNESS = 4
# Target score for toxic examples. Kept below 1 (label smoothing) so the fit stays finite on perfectly separable data.
_TOXIC_TARGET = 0.98


def _to_skeleton(character: str) -> str:
    if character in _LOOKALIKES:
        return _LOOKALIKES[character]
    return "".join(
        _LOOKALIKES.get(folded_char, folded_char)
        for folded_char in letters_and_digits(character)
    )


def deobfuscate_texts(texts: Iterable[str]) -> list[str]:
    """Convert texts to the canonical form used for matching: normalized words with a space on either side."""
    return normalize_texts(
        [_AT_IN_WORD.sub("a", _DOLLAR_IN_WORD.sub("s", text)) for text in texts],
        _to_skeleton,
    )


@dataclass(frozen=True)
class Lexicon:
    """Weighted ``terms`` (words, phrases or stems ending in ``*``) and ``exceptions`` that suppress their matches.

    A text's density is its total match weight divided by ``sqrt(word_count + LENGTH_PRIOR)``, so isolated matches
    count for little in a long text, but padding cannot easily dilute abuse. The score increases with density from
    0 towards 1 and equals 0.5 at ``half_density``.
    """

    terms: Mapping[str, float]
    exceptions: tuple[str, ...] = EXCEPTION_PHRASES
    half_density: float = 0.08

    def assess(self, text: Column | str) -> Column:
        """Return a struct of ``score``, ``density`` and ``n_matches``; all are 0 for a null or empty text.

        Terms match whole words only. If several terms start at the same word, only the highest weight counts.
        Matches inside an exception phrase are ignored. Long texts are never truncated.
        """
        return make_text_udf(self._assess, _TOXICITY_SCHEMA)(text)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Automaton mapping each pattern to ``(length, weight)``. Exception phrases have a weight of ``None``."""
        automaton = ahocorasick.Automaton()
        entries = [
            *sorted(self.terms.items(), key=lambda item: item[1]),
            *((text, None) for text in self.exceptions),
        ]
        for (entry, weight), pattern in zip(
            entries, deobfuscate_texts(entry for entry, _ in entries)
        ):
            if pattern.strip():
                pattern = pattern.rstrip() if entry.endswith("*") else pattern
                automaton.add_word(pattern, (len(pattern), weight))
        automaton.make_automaton()
        return automaton

    def _matched_weights(self, text: str) -> list[float]:
        matches = list(self._automaton.iter(text)) if len(self._automaton) else []
        exception_ends: dict[int, int] = {}
        for end, (length, weight) in matches:
            if weight is None:
                exception_ends.update(dict.fromkeys(range(end - length, end), end))
        max_weight_by_start: dict[int, float] = {}
        for end, (length, weight) in matches:
            if weight is not None and end > exception_ends.get(end - length, -1):
                max_weight_by_start[end - length] = max(
                    weight, max_weight_by_start.get(end - length, 0.0)
                )
        return list(max_weight_by_start.values())

    def _assess(self, texts: pa.Array) -> pa.Array:
        rows = []
        for text in deobfuscate_texts(to_python_strings(texts)):
            weights = self._matched_weights(text)
            density = sum(weights) / math.sqrt(text.count(" ") - 1 + LENGTH_PRIOR)
            odds = (density / self.half_density) ** _STEEPNESS
            rows.append((odds / (1 + odds), density, len(weights)))
        return pa.array(
            rows,
            pa.struct(
                {
                    "score": pa.float64(),
                    "density": pa.float64(),
                    "n_matches": pa.int32(),
                }
            ),
        )


ENGLISH_LEXICON = Lexicon(
    {
        term: weight
        for weight, terms in ENGLISH_ABUSIVE_TERMS.items()
        for term in terms.split(", ")
    }
)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    *,
    base: Lexicon = ENGLISH_LEXICON,
    max_labelled_rows: int = 40_000,
    min_mentions: int = 3,
    min_ratio: float = 20.0,
) -> Lexicon:
    """Extend ``base`` with words and stems that are predictive of toxic texts, in any language.

    ``docs`` has ``doc_id`` and ``text``, and ``labels`` has ``doc_id`` and ``label`` (1 = toxic). At most
    ``max_labelled_rows`` labelled documents are used; exact duplicates and most near-duplicates count once. A term is
    kept if toxic texts mention it at least ``min_mentions`` times and at least ``min_ratio`` times the clean rate.
    Words in ``base`` are down-weighted by their usage in clean texts. Null labels and other columns are ignored.
    Returns ``base`` if no term qualifies, for example when the input is empty or contains only one class.
    """
    with Workspace(docs.sparkSession) as workspace:
        sample = sample_labelled_documents(docs, labels, max_labelled_rows)
        duplicate_groups = sample.groupBy(
            "label", make_text_udf(_min_shingle_hash, "long")("text").alias("kind")
        )
        examples = workspace.store(duplicate_groups.agg(F.min("text").alias("text")))
        word_counts = workspace.store(_count_word_mentions(examples))
        learned_terms = _learn_toxic_terms(word_counts, min_mentions, min_ratio)
        if not learned_terms:
            return base
        base_terms = {
            term: max(weight, learned_terms.get(term, 0.0))
            for term, weight in _discount_term_weights(base.terms, word_counts).items()
        }
        lexicon = replace(base, terms=learned_terms | base_terms)
        scored = examples.select(
            "label", lexicon.assess("text")["density"].alias("density")
        ).toArrow()
    return replace(
        lexicon,
        half_density=_fit_midpoint_density(
            scored["density"].to_numpy(), scored["label"].to_numpy()
        ),
    )


def drop_toxic_documents(
    docs: DataFrame, lexicon: Lexicon, threshold: float
) -> DataFrame:
    """Return the rows of ``docs`` whose ``text`` scores below ``threshold``, preserving all columns."""
    return docs.filter(lexicon.assess("text")["score"] < threshold)


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    return pa.array(
        [shingles[0] if len(shingles) else 0 for shingles in shingle_sets(texts)],
        pa.int64(),
    )


def _distinct_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        [
            list(set(text.split()))
            for text in deobfuscate_texts(to_python_strings(texts))
        ],
        pa.list_(pa.string()),
    )


def _count_word_mentions(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` examples that contain each ``word``."""
    tokenized = examples.select(
        "label", make_text_udf(_distinct_words, "array<string>")("text").alias("words")
    )
    by_word = tokenized.select(explode_outer("words").alias("word"), "label").groupBy(
        "word"
    )
    return by_word.agg(
        F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
    ).dropna()


def _discount_term_weights(
    terms: Mapping[str, float], word_counts: DataFrame
) -> dict[str, float]:
    """Scale each weight by the cube of the term's toxic mention fraction, smoothed with one extra toxic mention."""
    normalized_terms = [normalized.strip() for normalized in deobfuscate_texts(terms)]
    toxic_fraction = (col("toxic") + 1) / (col("toxic") + col("clean") + 1)
    factors = dict(
        word_counts.filter(col("word").isin(normalized_terms))
        .select("word", toxic_fraction**3)
        .collect()
    )
    return {
        term: terms[term] * factors.get(normalized, 1.0)
        for term, normalized in zip(terms, normalized_terms)
    }


def _learn_toxic_terms(
    word_counts: DataFrame, min_mentions: int, min_ratio: float
) -> dict[str, float]:
    """Select toxic terms, weighted by the cube of their toxic mention fraction smoothed with one extra clean mention.

    A stem is kept only if its toxic words diverge after it. If most continue with the same letter, the longer term
    is just as informative and produces fewer false positives.
    """
    word = col("word")
    toxic = col("toxic")
    clean = col("clean")
    sums = F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    [[total_toxic, total_clean]] = word_counts.agg(*sums).collect()
    if not total_toxic or not total_clean:
        return {}
    exploded = word_counts.withColumn("size", explode(lit(list(STEM_LENGTHS)))).filter(
        F.length(word) >= col("size")
    )
    stem = concat(left(word, col("size")), lit("*")).alias("word")
    branches = exploded.groupBy(stem, left(word, col("size") + 1)).agg(*sums)
    stems = (
        branches.groupBy("word")
        .agg(*sums, F.max(toxic).alias("largest"))
        .filter(2 * col("largest") <= toxic)
    )
    expected_toxic = (clean + 1) * (total_toxic / total_clean)
    toxic_terms = word_counts.union(stems.drop("largest")).filter(
        (toxic >= min_mentions) & (toxic >= min_ratio * expected_toxic)
    )
    return dict(toxic_terms.select(word, (toxic / (toxic + clean + 1)) ** 3).collect())


def _fit_midpoint_density(densities: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the midpoint density that minimizes log loss over examples with at least one match."""
    candidates = np.geomspace(0.005, 1, 200)
    logits = _STEEPNESS * np.log(densities[densities > 0] / candidates[:, None])
    losses = np.logaddexp(0, logits) - _TOXIC_TARGET * labels[densities > 0] * logits
    return float(candidates[losses.sum(axis=1).argmin()])
