"""Phrase scoring based on RAKE (Rose, Engel, Cramer and Cowley, 2010).

Within a text, a word's score is the mean length of the phrases it occurs in, and a phrase's score
is the sum of its word scores. In "Red wine and red cheese board", "red" scores (2 + 3) / 2, so
"red wine" scores 4.5 and "red cheese board" 8.5. Scores are fixed-point integers (millionths), so
ties do not depend on summation order.

Scoring is an aggregation within each row. Window functions would shuffle and sort every word, and
Spark's higher-order functions are interpreted and take five times as long as these Arrow kernels.
The kernels process a whole batch of texts in O(n log n), with no Python loop over rows or words.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from placelex.functions.phrases import PHRASE_DELIMITER_PATTERN, StopList
from placelex.session import register_module_by_value

register_module_by_value(__name__)

MICRO = 1_000_000


def _score_occurrences(texts: pa.Array, stop_words: list[str]) -> pa.RecordBatch:
    """Return ``(row, phrase, score_micro)`` for each phrase occurrence in lowercase ``texts``."""
    tokens = pc.ascii_split_whitespace(
        pc.replace_substring_regex(texts, PHRASE_DELIMITER_PATTERN, " . ")
    )
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = encoded.dictionary
    token_ids = encoded.indices.to_numpy()
    is_delimiter = np.asarray(
        pc.is_in(vocabulary, pa.array([*stop_words, ".", ""], texts.type))
    )

    positions = np.flatnonzero(~is_delimiter[token_ids])
    row_ids = pc.list_parent_indices(tokens).to_numpy()[positions]
    word_ids = token_ids[positions]
    # A phrase starts after a dropped delimiter or at the start of a new text.
    phrase_starts = np.flatnonzero(np.diff(positions + row_ids, prepend=-2) > 1)
    offsets = np.append(phrase_starts, len(word_ids))
    lengths = np.diff(offsets)

    row_word_ids = (
        pa.array(row_ids * len(vocabulary) + word_ids)
        .dictionary_encode()
        .indices.to_numpy()
    )
    degrees = np.bincount(row_word_ids, np.repeat(lengths, lengths)).astype(np.int64)
    frequencies = np.bincount(row_word_ids)
    word_scores = (
        degrees // frequencies * MICRO + degrees % frequencies * MICRO // frequencies
    )

    phrase_tokens = pa.ListArray.from_arrays(
        offsets, vocabulary.cast(pa.string()).take(word_ids)
    )
    return pa.record_batch(
        {
            "row": row_ids[phrase_starts],
            "phrase": pc.binary_join(phrase_tokens, " "),
            "score_micro": np.add.reduceat(word_scores[row_word_ids], phrase_starts),
        }
    )


def _rank_distinct_phrases(
    occurrences: pa.RecordBatch, limits: pa.Array
) -> pa.ListArray:
    """Return each row's distinct phrases in rank order, up to that row's limit."""
    sorted_batch = occurrences.sort_by(
        [("row", "ascending"), ("score_micro", "descending"), ("phrase", "ascending")]
    )
    row_ids = sorted_batch["row"].to_numpy()
    phrases = sorted_batch["phrase"]
    is_first_occurrence = np.diff(row_ids, prepend=-1) > 0
    is_first_occurrence[1:] |= np.asarray(pc.not_equal(phrases[1:], phrases[:-1]))

    row_ids = row_ids[is_first_occurrence]
    all_row_ids = np.arange(len(limits) + 1)
    ranks = (
        np.arange(1, len(row_ids) + 1) - np.searchsorted(row_ids, all_row_ids)[row_ids]
    )
    within_limit = ranks <= limits.fill_null(len(row_ids)).to_numpy()[row_ids]
    top_phrases = sorted_batch.drop_columns("row").take(
        np.flatnonzero(is_first_occurrence)[within_limit]
    )
    entries = top_phrases.append_column(
        "rank", pa.array(ranks[within_limit], pa.int32())
    ).to_struct_array()
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids[within_limit], all_row_ids), entries
    )


def score_phrases(
    text: Column | str, stop_list: StopList, limit: Column | int | None = None
) -> Column:
    """Score the distinct phrases of a text and sort them by score descending, then by phrase.

    Returns ``array<struct<phrase, score_micro, rank>>``, truncated to ``limit`` entries unless
    ``limit`` is null. The whole text is scored regardless of the limit.
    """
    stop_words = sorted(stop_list.words)

    @F.arrow_udf("array<struct<phrase: string, score_micro: bigint, rank: int>>")
    def rake(texts: pa.Array, limits: pa.Array) -> pa.Array:
        return _rank_distinct_phrases(_score_occurrences(texts, stop_words), limits)

    return rake(F.lower(text), F.lit(limit).cast("int"))
