"""Vectorized tokenization and token hashing for batches of text, run with numpy on executors."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, SYMBOL, DIGIT, MARK, SMALL_LETTER, CAPITAL = range(6)

# Keyed by the first letter of the Unicode category. Separators and control characters are SPACE.
_KIND_BY_CATEGORY = {"P": SYMBOL, "S": SYMBOL, "N": DIGIT, "M": MARK, "L": SMALL_LETTER}
_HASH_BASE = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 2**20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate `arange(count)` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any of the equal-length key arrays changes value."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def count_per_text(text_ids: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct (text id, token) pairs and their counts. `text_ids` must be sorted."""
    tokens = tokens.copy()
    for start, end in pairwise([*run_starts(text_ids), len(text_ids)]):
        tokens[start:end].sort()
    starts = run_starts(text_ids, tokens)
    return text_ids[starts], tokens[starts], np.diff(starts, append=len(tokens))


class HashIndex:
    """Index over a sorted array of well-distributed 64-bit hashes, bucketed by leading bits."""

    def __init__(self, hashes: np.ndarray):
        bits = len(hashes).bit_length() + 1
        self._hashes = hashes
        self._shift = np.uint64(64 - bits)
        buckets = (hashes >> self._shift).astype(np.intp)
        self._bounds = np.cumsum(
            np.bincount(buckets + 1, minlength=2**bits + 1), dtype=np.int32
        )

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each hash in `keys`, or -1 if it is not found."""
        indices = np.full(len(keys), -1)
        buckets = (keys >> self._shift).astype(np.intp)
        pending = np.arange(len(keys))
        pos = self._bounds[buckets]
        ends = self._bounds[buckets + 1]
        while len(active := np.flatnonzero(pos < ends)):
            pending = pending[active]
            pos = pos[active]
            ends = ends[active]
            is_match = self._hashes[pos] == keys[pending]
            indices[pending[is_match]] = pos[is_match]
            pos = np.where(is_match, ends, pos + 1)
        return indices


class CodePointBuffer:
    """A batch of texts as one array of lowercase code points, with spaces around each text.

    Null texts are treated as empty. Characters whose kind is below `least_kind` become spaces.
    """

    def __init__(self, texts: pa.Array, least_kind: int = SYMBOL):
        strings = [
            (raw or b"").decode(errors="replace")
            for raw in _to_binary(texts).to_pylist()
        ]
        self.n_texts = len(strings)
        self._starts = np.cumsum([1, *(len(string) + 1 for string in strings)])
        joined = " ".join(["", *strings, ""]).encode("utf-32-le")
        code_points = np.frombuffer(joined, np.uint32).astype(np.intp)

        seen = np.zeros(code_points.max() + 1, bool)
        seen[code_points] = True
        kinds = np.zeros(len(seen), np.uint8)
        lowercase = np.full(len(seen), ord(" "), np.uint64)
        for code_point in np.flatnonzero(seen).tolist():
            category = unicodedata.category(chr(code_point))
            kind = (
                CAPITAL
                if category == "Lu"
                else _KIND_BY_CATEGORY.get(category[0], SPACE)
            )
            if kind >= least_kind:
                kinds[code_point], lowercase[code_point] = kind, ord(
                    chr(code_point).lower()[0]
                )
        self.kinds = kinds[code_points]

        # Prefix sums give the polynomial hash of any substring in constant time.
        self._powers = np.cumprod(
            np.broadcast_to(np.uint64(_HASH_BASE), len(code_points))
        )
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        terms = mix64(lowercase)[code_points]
        np.cumsum(np.multiply(terms, self._powers, out=terms), out=self._sums[1:])

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and exclusive ends of the True runs in `mask`. Spaces must be False."""
        boundaries = np.flatnonzero(mask[1:] != mask[:-1]) + 1
        return boundaries[::2], boundaries[1::2]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit hash of each span."""
        size = len(self._powers)
        aligned = (self._sums[ends] - self._sums[starts]) * self._powers[
            size - 1 - starts
        ]
        return mix64(aligned * np.uint64(pow(_HASH_BASE, -size, 2**64)))

    def owners(self, starts: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each offset. `starts` must be ascending."""
        return np.repeat(
            np.arange(self.n_texts), np.diff(np.searchsorted(starts, self._starts))
        )


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield whole texts in chunks of about 1 MB to limit a task's memory use."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 64
    for start, end in pairwise(
        [*run_starts(np.cumsum(sizes) // _CHUNK_BYTES), len(texts)]
    ):
        yield texts[start:end]


def _to_binary(texts: pa.Array) -> pa.Array:
    return texts.cast(pa.large_binary())
