"""Sets of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shoptrail.llm.text import ngram_hashes, iter_batch_slices, split_words

SHINGLE_WORDS = 5


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``size`` words as sorted signed hashes.

    A shorter text produces a single shingle of all its words, and a text with no words produces an empty array.
    """
    for row_slice in iter_batch_slices(texts):
        hashes, offsets = split_words(texts[row_slice])
        shingles = ngram_hashes(hashes, size).view(np.int64)
        for start, stop in pairwise(offsets.tolist()):
            if stop - start < size:
                yield ngram_hashes(hashes[start:stop], max(stop - start, 1)).view(
                    np.int64
                )
            else:
                sorted_shingles = np.sort(shingles[start : stop - size + 1])
                yield sorted_shingles[
                    np.concatenate(
                        [[True], sorted_shingles[1:] != sorted_shingles[:-1]]
                    )
                ]
