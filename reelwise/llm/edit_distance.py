"""Banded bit-parallel edit distance (Hyyrö, 2003), vectorised over string pairs."""

import numpy as np

# The band of 2k + 1 diagonals and its carry must fit into a signed 64-bit word.
MAX_EDITS = 30

_CHARACTERS_PER_BATCH = 2**20


def within_edit_distance(
    characters: np.ndarray,
    offsets: np.ndarray,
    a: np.ndarray,
    b: np.ndarray,
    max_edits: int,
) -> np.ndarray:
    """Return whether strings ``a[i]`` and ``b[i]`` are within Levenshtein distance ``max_edits``.

    Each pair has two bit vectors holding the positive (VP) and negative (VN) vertical deltas of the
    current column within the band. A pair is pruned as soon as the distance on its final diagonal
    exceeds ``max_edits``.
    """
    lengths = np.diff(offsets)
    bit_positions = np.arange(2 * max_edits + 1)
    band_mask = (1 << (2 * max_edits + 1)) - 1
    length_diff = lengths[a] - lengths[b]
    distance = np.abs(length_diff)
    column = np.zeros(len(a), np.int64)
    neg_deltas = np.full(len(a), (1 << max_edits) - 1)
    pos_deltas = band_mask ^ neg_deltas
    active = np.flatnonzero(distance <= max_edits)
    while len(active):
        # A column that decreases to a single minimum and then increases is unchanged while the
        # characters on the minimum's diagonal match, so skip that common prefix.
        vn = neg_deltas[active]
        unimodal = active[
            ((vn & (vn + 1)) == 0) & (pos_deltas[active] == band_mask ^ vn)
        ]
        min_row = column[unimodal] + np.bitwise_count(neg_deltas[unimodal]) - max_edits
        max_skip = np.minimum(
            lengths[a[unimodal]] - min_row, lengths[b[unimodal]] - column[unimodal]
        )
        column[unimodal] += _common_prefix_length(
            characters,
            offsets[a[unimodal]] + min_row,
            offsets[b[unimodal]] + column[unimodal],
            max_skip,
        )
        active = active[column[active] < lengths[b[active]]]

        rows = column[active, None] + bit_positions - max_edits
        in_bounds = (rows >= 0) & (rows < lengths[a[active], None])
        chars_a = characters.take(offsets[a[active], None] + rows, mode="clip")
        chars_b = characters[offsets[b[active]] + column[active]]
        match_mask = (in_bounds & (chars_a == chars_b[:, None])) @ (1 << bit_positions)

        vp, vn = pos_deltas[active], neg_deltas[active]
        d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
        hp, hn = vn | ~(d0 | vp), d0 & vp
        neg_deltas[active] = (d0 >> 1) & hp
        pos_deltas[active] = (hn | ~((d0 >> 1) | hp)) & band_mask
        distance[active] += 1 - ((d0 >> (max_edits + length_diff[active])) & 1)
        column[active] += 1
        active = active[distance[active] <= max_edits]
    return distance <= max_edits


def _common_prefix_length(
    characters: np.ndarray, a: np.ndarray, b: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Return the length of the common prefix at offsets ``a`` and ``b``, capped at ``limit``."""
    prefix_lengths = np.zeros(len(a), np.int64)
    active, width = np.flatnonzero(limit > 0), 4
    while len(active):
        width = max(min(4 * width, _CHARACTERS_PER_BATCH // len(active)), 1)
        positions = prefix_lengths[active, None] + np.arange(width)
        chars_a, chars_b = (
            characters.take(starts[active, None] + positions, mode="clip")
            for starts in (a, b)
        )
        stop_mask = (chars_a != chars_b) | (positions >= limit[active, None])
        is_done = stop_mask.any(axis=1)
        prefix_lengths[active] += np.where(is_done, stop_mask.argmax(axis=1), width)
        active = active[~is_done]
    return prefix_lengths
