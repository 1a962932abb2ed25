"""Simple-8b encoding of unsigned integers (Anh and Moffat, 2010), vectorised across blocks.

The top four bits of a 64-bit word select how many values are packed into its 60-bit payload, least
significant bits first. A value wider than 60 bits takes two words: an escape word with its high
bits, then the rest. Words never cross block boundaries, so decoding can start at any block offset.
"""

import numpy as np

from placelex.llm.arrays import lengths_to_offsets

PAYLOAD_BITS = 60
ESCAPE_SELECTOR = 0
# Values per word and bits per value, indexed by selector.
COUNTS = np.array([0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60, 120])
WIDTHS = (0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1, 0)
_PAYLOAD_MASK = (1 << PAYLOAD_BITS) - 1


def _best_selectors(values: np.ndarray, block_offsets: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most values starting at each position, within its block."""
    max_widths = np.frexp(values.astype(np.float64))[1].astype(np.uint8)
    # Give each block's first value an oversized sentinel width so it always starts a new word.
    lookahead_widths = np.concatenate([max_widths, np.full(COUNTS[-1], 255, np.uint8)])
    lookahead_widths[block_offsets] = 255
    best_selectors = np.ones(len(values), np.uint8)
    for selector in range(2, len(COUNTS)):
        for offset in range(COUNTS[selector - 1], COUNTS[selector]):
            np.maximum(
                max_widths,
                lookahead_widths[offset : offset + len(values)],
                out=max_widths,
            )
        fits = max_widths <= WIDTHS[selector]
        if not fits.any():
            break
        best_selectors += fits
    return best_selectors


def encode(
    values: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the blocks delimited by ``block_offsets``; return the words and per-block word offsets.

    Greedy packing is sequential within a block, so all blocks advance in lockstep, one word at a time.
    """
    best_selectors = _best_selectors(values, block_offsets)
    is_word_start = np.zeros(len(values), bool)
    cursors = block_offsets[:-1]
    ends = block_offsets[1:]
    while (is_active := cursors < ends).any():
        cursors = cursors[is_active]
        ends = ends[is_active]
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[best_selectors[cursors]]

    starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[starts]
    first_values = values[starts].astype(np.uint64)
    words = (selectors.astype(np.uint64) << PAYLOAD_BITS) | (
        first_values & _PAYLOAD_MASK
    )
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_indices]
        packed = words[word_indices]
        for slot in range(1, COUNTS[selector]):
            packed |= values[slot:][value_offsets].astype(np.uint64) << (
                slot * WIDTHS[selector]
            )
        words[word_indices] = packed

    overflow_indices = np.flatnonzero(first_values > _PAYLOAD_MASK)
    words = np.insert(
        words, overflow_indices, first_values[overflow_indices] >> PAYLOAD_BITS
    )
    return words, np.searchsorted(
        np.insert(starts, overflow_indices, starts[overflow_indices]), block_offsets
    )


def decode(words: np.ndarray) -> np.ndarray:
    """Decode the packed words of any number of complete blocks."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS[selectors])
    values = np.empty(starts[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_indices]
        packed = words[word_indices]
        width = WIDTHS[selector]
        for slot in range(COUNTS[selector]):
            values[slot:][value_offsets] = (packed >> (slot * width)) & (
                (1 << width) - 1
            )
    escape_indices = np.flatnonzero(selectors == ESCAPE_SELECTOR)
    values[starts[escape_indices]] |= words[escape_indices] << PAYLOAD_BITS
    return values
