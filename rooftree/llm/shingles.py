"""TF-IDF weights of word shingles.

A shingle's weight is its count in the text times `1 + ln(documents / document frequency)`, using
exact frequencies at any corpus size (see `frequencies`). Duplicates of a text lower the IDF of its
shingles, so IDF is also computed relative to each text (see `relative_idf_weights`).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rooftree.llm.characters import DIGIT, CodePointBuffer, count_per_text, mix64


@dataclass(frozen=True)
class ShingleBags:
    """The distinct `shingles` of a batch of texts and their `counts`, grouped by text."""

    n_texts: int
    owners: np.ndarray
    shingles: np.ndarray
    counts: np.ndarray

    @staticmethod
    def joined(batches: Sequence[ShingleBags]) -> ShingleBags:
        """Concatenate batches, renumbering their texts consecutively."""
        offsets = np.cumsum([0, *(batch.n_texts for batch in batches)])
        return ShingleBags(
            int(offsets[-1]),
            np.concatenate(
                [batch.owners + offsets[i] for i, batch in enumerate(batches)]
            ),
            np.concatenate([batch.shingles for batch in batches]),
            np.concatenate([batch.counts for batch in batches]),
        )

    def where(self, mask: np.ndarray) -> ShingleBags:
        """Return the same texts with only the shingles selected by `mask`."""
        return ShingleBags(
            self.n_texts, self.owners[mask], self.shingles[mask], self.counts[mask]
        )


def shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Hash every n-gram of `width` words. A shorter text with at least one word gives one shingle.

    Words are lowercased runs of letters and digits.
    """
    characters = CodePointBuffer(texts, least_kind=DIGIT)
    starts, ends = characters.runs(characters.kinds >= DIGIT)
    text_ids = characters.owners(starts)
    # Zero-pad after each text so that shingles never cross text boundaries.
    positions = np.arange(len(starts)) + width * text_ids
    words = np.zeros(len(starts) + width * (len(texts) + 1), np.uint64)
    words[positions] = characters.hashes(starts, ends) | 1

    hashes = np.zeros(len(words) - width, np.uint64)
    for offset, factor in enumerate(mix64(np.arange(1, width + 1)) | 1):
        hashes += words[offset : offset + len(hashes)] * factor
    is_start = (words[positions + width - 1] != 0) | (words[positions - 1] == 0)
    return ShingleBags(
        len(texts),
        *count_per_text(text_ids[is_start], mix64(hashes[positions[is_start]])),
    )


def idf_weights(frequencies: np.ndarray, n_docs: int) -> np.ndarray:
    """Return each shingle's IDF, scaled so that a shingle found in only one document has weight 1."""
    return 1 - np.log(frequencies) / (1 + math.log(n_docs))


def relative_idf_weights(bags: ShingleBags, idf: np.ndarray) -> np.ndarray:
    """Divide each IDF weight by the median for its text, capping the result at 1.

    The more duplicates a text has, the lower its shingles' weights are compared with those an edit
    introduces, until a single changed word prevents a match. On the relative scale, an edit weighs
    the same as the surrounding text for any cluster size, while more frequent boilerplate is still
    down-weighted.
    """
    sizes = np.bincount(bags.owners, minlength=bags.n_texts)
    median_indices = np.cumsum(sizes) - sizes + sizes // 2
    sorted_idf = idf[np.lexsort((idf, bags.owners))]
    return np.minimum(idf / sorted_idf[median_indices[bags.owners]], 1)


def unit_weights(
    bags: ShingleBags, frequencies: np.ndarray, n_docs: int
) -> list[np.ndarray]:
    """Return the per-occurrence weights of each shingle: corpus IDF and text-relative IDF."""
    idf = idf_weights(frequencies, n_docs)
    return [idf, relative_idf_weights(bags, idf)]
