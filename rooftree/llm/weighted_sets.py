"""Task-local weighted Jaccard similarity: sampled for signatures, exact for verification."""

from __future__ import annotations

import numpy as np

from rooftree.llm.characters import concat_ranges, run_starts, mix64
from rooftree.llm.shingles import ShingleBags

_CELLS_PER_BATCH = 2**20


def consistent_samples(
    bags: ShingleBags, weights: np.ndarray, n_samples: int
) -> np.ndarray:
    """Return one row of samples per text using improved consistent weighted sampling (Ioffe, 2010).

    The probability that two texts collide in a sample equals their weighted Jaccard similarity. A
    text without shingles gets zeros.

    Most shingles have weight 1. Among those, the minimum hash always has the minimum cost (see
    `_draw_icws_values`), and a shingle with weight below 1 can only cost less if its hash is
    smaller still. Logarithms are needed only for these candidates and for weights above 1.
    """
    is_unit = weights == 1
    unit_shingles = bags.shingles[is_unit]
    other_shingles = bags.shingles[~is_unit]
    unit_starts = run_starts(bags.owners[is_unit])
    unit_text_ids = bags.owners[is_unit][unit_starts]
    other_text_ids = bags.owners[~is_unit]
    other_log_weights = np.log(weights[~is_unit])
    is_above_one = weights[~is_unit] > 1
    min_hashes = np.full(bags.n_texts, 2**64 - 1, np.uint64)

    samples = np.zeros((n_samples, bags.n_texts), np.uint64)
    for sample, multiplier in zip(
        samples, mix64(~np.arange(n_samples)) | 1, strict=True
    ):
        min_hashes[unit_text_ids] = np.minimum.reduceat(
            unit_shingles * multiplier, unit_starts
        )
        other_hashes = other_shingles * multiplier
        candidates = np.flatnonzero(
            is_above_one | (other_hashes <= min_hashes[other_text_ids])
        )
        text_ids = np.concatenate([unit_text_ids, other_text_ids[candidates]])
        order = np.argsort(text_ids, kind="stable")
        text_ids = text_ids[order]
        hashes = np.concatenate([min_hashes[unit_text_ids], other_hashes[candidates]])[
            order
        ]
        log_weights = np.concatenate(
            [np.zeros(len(unit_text_ids)), other_log_weights[candidates]]
        )[order]
        costs, steps = _draw_icws_values(hashes, log_weights)
        starts = run_starts(text_ids)
        sizes = np.diff(starts, append=len(text_ids))
        argmins = np.flatnonzero(
            costs == np.repeat(np.minimum.reduceat(costs, starts), sizes)
        )
        sample[text_ids[argmins]] = hashes[argmins] ^ mix64(
            steps[argmins].astype(np.int64)
        )
    return samples.T


def _draw_icws_values(
    hashes: np.ndarray, log_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Ioffe's `ln a` and `t` from `r, c ~ Gamma(2, 1)` and `beta ~ Uniform(0, 1)`.

    All three variates are derived from independent exponentials. The sum of two exponentials is
    gamma-distributed and independent of either one's uniformly distributed share of that sum. This
    yields first `c` and one term of `r`, then `r` and `beta`. At weight 1, `a` reduces to the first
    exponential, which increases monotonically with the hash.
    """
    rehashed = mix64(hashes)
    first_exponential = -np.log1p(-_uniform(hashes >> 12, 52))
    log_c = np.log(first_exponential - np.log(_uniform(rehashed >> 32, 32)))
    beta_numerator = -np.log(_uniform(rehashed & 0xFFFFFFFF, 32))
    r = beta_numerator + log_c - np.log(first_exponential)
    beta = beta_numerator / r
    t = np.floor(log_weights / r + beta)
    return log_c - r * (t - beta + 1), t


def _uniform(values: np.ndarray, bits: int) -> np.ndarray:
    return (values.view(np.int64) + 0.5) * 2.0**-bits


def weighted_jaccard_matrix(bags: ShingleBags, unit_weights: np.ndarray) -> np.ndarray:
    """Return a square matrix of exact weighted Jaccard similarities between different texts.

    A shingle's weight is its count times its unit weight. Unit weights may differ between two texts
    as long as one text's are consistently lower. Each occurrence is expanded into its own element,
    so the sum of minima is the dot product of that text's weights and the other's indicator row.
    Elements unique to one text are excluded from the product, and elements that occur in the same
    set of texts share a column.
    """
    elements = np.repeat(bags.shingles, bags.counts) + concat_ranges(
        bags.counts
    ).astype(np.uint64)
    order = np.argsort(elements)
    text_ids = np.repeat(bags.owners, bags.counts)[order]
    weights = np.repeat(unit_weights, bags.counts)[order]

    starts = run_starts(elements[order])
    sizes = np.diff(starts, append=len(elements))
    text_set_hashes = np.add.reduceat(mix64(text_ids + 1), starts)[sizes > 1]
    starts = starts[sizes > 1]
    sizes = sizes[sizes > 1]
    unique_hashes, columns = np.unique(text_set_hashes, return_inverse=True)

    intersection = np.zeros((bags.n_texts, bags.n_texts))
    batch_size = max(_CELLS_PER_BATCH // bags.n_texts, 1)
    for offset in range(0, len(unique_hashes), batch_size):
        width = min(batch_size, len(unique_hashes) - offset)
        in_batch = (offset <= columns) & (columns < offset + width)
        entries = np.repeat(starts[in_batch], sizes[in_batch]) + concat_ranges(
            sizes[in_batch]
        )
        cells = text_ids[entries] * width + np.repeat(
            columns[in_batch] - offset, sizes[in_batch]
        )
        batch_matrix = np.bincount(
            cells, weights[entries], bags.n_texts * width
        ).reshape(-1, width)
        intersection += batch_matrix @ np.sign(batch_matrix).T
    intersection = np.minimum(intersection, intersection.T)

    totals = np.bincount(text_ids, weights, bags.n_texts).astype(float)
    union = totals[:, None] + totals
    union -= intersection
    return np.divide(intersection, union, out=intersection, where=union > 0)
