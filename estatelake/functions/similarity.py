"""Similarity metrics not built into Spark: Ratcliff/Obershelp for strings, Jaccard for sets."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BITS = 64
CANDIDATE_BLOCK_SIZE = 32
ELEMENTS_PER_PRODUCT = 4096


def similarity(candidate_col: str, target_col: str) -> Column:
    """Compute `ratio` for two string columns, returning null if either value is null."""

    def compute_ratios(candidates: pa.Array, targets: pa.Array) -> pa.Array:
        pairs = zip(candidates.to_pylist(), targets.to_pylist())
        return pa.array(
            [None if None in pair else ratio(*pair) for pair in pairs], pa.float64()
        )

    return F.arrow_udf(compute_ratios, "double")(candidate_col, target_col)


def ratio(candidate: str, target: str) -> float:
    """Return the Ratcliff/Obershelp similarity: 2 * matched characters / total characters.

    Matches the longest common substring (earliest in the candidate, then in the target), then
    repeats on the text to its left and right. The result depends on the argument order.
    """
    matched_chars, stack = 0, [(candidate, target)]
    while stack:
        left, right = stack.pop()
        start = length = 0
        # Slide a window one character longer than the best match over `left`; grow it on a match.
        for end in range(1, len(left) + 1):
            if left[end - length - 1 : end] in right:
                length += 1
                start = end - length
        if length:
            matched_chars += length
            before, _, after = right.partition(left[start : start + length])
            if before:
                stack.append((left[:start], before))
            if after:
                stack.append((left[start + length :], after))
    total_chars = len(candidate) + len(target)
    return 2 * matched_chars / total_chars if total_chars else 1.0


def find_best_matches(
    candidates: Sequence[str], targets: Sequence[str]
) -> list[tuple[int, float]]:
    """Return the index and `ratio` of each target's best candidate; ties go to the lowest index.

    Candidates are scored by descending upper bound, stopping once none can beat the best match.
    """
    results = []
    for target, bounds in zip(targets, ratio_upper_bounds(candidates, targets)):
        best_index, best_score = 0, -1.0
        while True:
            index = int(bounds.argmax())
            if (bounds[index], -index) < (best_score, -best_index):
                break
            score = ratio(candidates[index], target)
            if (score, -index) > (best_score, -best_index):
                best_index, best_score = index, score
            bounds[index] = -np.inf
        results.append((best_index, best_score))
    return results


def jaccard_matrix(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the pairwise Jaccard index of the sets (non-empty lists) in `left` and `right`.

    Intersection sizes come from multiplying indicator matrices over the elements common to both.
    """
    sizes = [np.diff(sets.offsets.to_numpy()) for sets in (left, right)]
    elements = [sets.flatten().to_numpy() for sets in (left, right)]
    set_ids = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
    distinct, codes = np.unique(np.concatenate(elements), return_inverse=True)
    side_membership = np.zeros((2, len(distinct)), bool)
    side_membership[(set_ids >= len(left)).astype(int), codes] = True
    is_common = side_membership.all(axis=0)
    set_ids = set_ids[is_common[codes]]
    columns = (np.cumsum(is_common) - 1)[codes[is_common[codes]]]

    intersection_sizes = np.zeros((len(left), len(right)))
    for start in range(0, is_common.sum(), ELEMENTS_PER_PRODUCT):
        width = min(ELEMENTS_PER_PRODUCT, is_common.sum() - start)
        in_block = (columns >= start) & (columns < start + width)
        indicators = np.zeros((len(left) + len(right), width), np.float32)
        indicators[set_ids[in_block], columns[in_block] - start] = 1
        intersection_sizes += indicators[: len(left)] @ indicators[len(left) :].T
    return intersection_sizes / (sizes[0][:, None] + sizes[1] - intersection_sizes)


def ratio_upper_bounds(candidates: Sequence[str], targets: Sequence[str]) -> np.ndarray:
    """Return upper bounds on `ratio` as a matrix of shape (targets, candidates).

    Matched characters form a common subsequence, so the longest common subsequence (LCS) bounds
    their count. LCS lengths are computed for all pairs at once with the bit-parallel algorithm of
    Hyyro (2004). Target characters beyond the first `WORD_BITS` are assumed to match.
    """
    codes = {char: code for code, char in enumerate(set("".join(candidates)), start=1)}
    masks_by_target = [[0] * (len(codes) + 1) for _ in targets]
    for masks, target in zip(masks_by_target, targets):
        for bit, char in enumerate(target[:WORD_BITS]):
            if char in codes:
                masks[codes[char]] |= 1 << bit
    masks_by_code = np.array(masks_by_target, np.uint64).T.copy()

    candidate_lengths = np.array([len(candidate) for candidate in candidates])
    encoded_candidates = np.zeros((len(candidates), candidate_lengths.max()), np.intp)
    for row, candidate in zip(encoded_candidates, candidates):
        row[: len(candidate)] = [codes[char] for char in candidate]
    unmatched = np.full((len(candidates), len(targets)), ~np.uint64(0))
    for start in range(0, len(candidates), CANDIDATE_BLOCK_SIZE):
        block = unmatched[start : start + CANDIDATE_BLOCK_SIZE]
        for column in encoded_candidates[start : start + CANDIDATE_BLOCK_SIZE].T:
            matches = block & masks_by_code[column]
            np.bitwise_or(block + matches, block - matches, out=block)

    target_lengths = np.array([[len(target)] for target in targets])
    lcs_bounds = np.bitwise_count(~unmatched).T + np.maximum(
        target_lengths - WORD_BITS, 0
    )
    total_lengths = target_lengths + candidate_lengths
    return np.where(
        total_lengths > 0, 2 * lcs_bounds / np.maximum(total_lengths, 1), 1.0
    )
