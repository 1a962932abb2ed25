"""Keyword and phrase extraction.

A *word* is a maximal run of letters or numbers in the lowercased text. A *keyword* is a word of
three or more characters that is not on the stop list. A *phrase* is a maximal run of words
delimited by stop words, symbols, tabs or line feeds.

The functions take the name of the text column because they build SQL expressions, which pass a stop
list to Spark in a single call instead of one call per word.
"""

import json
import zlib
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from placelex.functions.text import LETTERS_AND_NUMBERS

MIN_KEYWORD_LENGTH = 3
KEYWORD_PATTERN = f"[{LETTERS_AND_NUMBERS}]{{{MIN_KEYWORD_LENGTH},}}"
PHRASE_DELIMITER_PATTERN = rf"[^{LETTERS_AND_NUMBERS} \r\x0B\f]+"
_MAX_SQL_LITERALS = 1000


def _quote_sql_string(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


@dataclass(frozen=True)
class StopList:
    """Lowercase stop words, which delimit phrases and are never counted."""

    words: frozenset[str]

    def holds(self, word_expr: str) -> str:
        """Build a SQL predicate that tests whether ``word_expr`` is a stop word in one hash lookup.

        Spark plans each literal separately, so a long list is passed as a single value: a hash
        table that is decoded once and sent to the executors with the stage's broadcast.
        """
        entries = sorted(self.words)
        if len(entries) <= _MAX_SQL_LITERALS:
            return (
                f"{word_expr} IN ({', '.join(map(_quote_sql_string, entries))})"
                if entries
                else "false"
            )
        buckets: list[list[str]] = [[] for _ in range(len(entries) // 4)]
        for entry in entries:
            buckets[zlib.crc32(entry.encode()) % len(buckets)].append(entry)
        hash_table = f"from_json({_quote_sql_string(json.dumps(buckets))}, 'array<array<string>>')"
        bucket_index = f"int(crc32(encode({word_expr}, 'UTF-8')) % {len(buckets)})"
        return f"array_contains({hash_table}[{bucket_index}], {word_expr})"


def _extract_keywords(text_cols: Iterable[str], stop_list: StopList) -> Column:
    concatenated = f"concat_ws(' ', {', '.join(f'`{text}`' for text in text_cols)})"
    candidates = f"regexp_extract_all(lower({concatenated}), r'{KEYWORD_PATTERN}', 0)"
    return F.expr(f"filter({candidates}, w -> NOT {stop_list.holds('w')})")


def extract_keywords(text: str, stop_list: StopList) -> Column:
    """Return every keyword occurrence, or an empty array for null text."""
    return _extract_keywords([text], stop_list)


def distinct_keywords(stop_list: StopList, *text_cols: str) -> Column:
    """Return the sorted distinct keywords of one or more columns."""
    return F.sort_array(F.array_distinct(_extract_keywords(text_cols, stop_list)))


def distinct_phrases(text: str, stop_list: StopList) -> Column:
    """Return the distinct phrases of a text, single-spaced and unscored."""
    # Symbols and stop words become empty tokens, which leave a double space between phrases.
    token_pattern = f"([{LETTERS_AND_NUMBERS}]+) *|{PHRASE_DELIMITER_PATTERN}"
    tokens = f"regexp_extract_all(lower(coalesce(`{text}`, '')), r'{token_pattern}', 1)"
    joined_tokens = (
        f"array_join(transform({tokens}, w -> if({stop_list.holds('w')}, '', w)), ' ')"
    )
    return F.expr(
        f"array_distinct(regexp_extract_all({joined_tokens}, '[^ ]+(?: [^ ]+)*+', 0))"
    )


def phrase_words(phrases: Column | str) -> Column:
    """Return every word occurrence in an array of phrases."""
    return F.array_remove(F.split(F.array_join(phrases, " "), " "), "")
