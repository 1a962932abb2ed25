"""Detection and redaction of personally identifiable information (PII) by anchor expansion.

A single Aho-Corasick pass finds anchors, the short strings that every match requires: an at-sign,
the ``://`` of a URL scheme, adjacent digits, or a keyword such as "password". A parser for each PII
kind then scans outwards from its anchor to find the boundaries and validates the match. Parsers
skip anchors inside their previous match, so the running time is linear in the text length.
"""

import re
from collections.abc import Callable, Container, Iterator
from itertools import product
from string import ascii_letters, digits

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelex.llm.corpus import sanitize_text

# A parser takes the text, the anchor's start and end, and the end of its previous match (``floor``).
# It returns the candidate's ``(start, end, is_valid)``, or None if nothing matches the format.
ParseResult = tuple[int, int, bool] | None
Parser = Callable[[str, int, int, int], ParseResult]
Span = tuple[str, int, int]

_EMAIL_LOCAL_CHARS = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN_PATTERN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_OBFUSCATED_DOMAIN_PATTERN = re.compile(
    r"(?ai) ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)++"
)
_IP_PATTERN = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HANDLE_PATTERN = re.compile(r"(?<![^\s(])@[A-Za-z][A-Za-z0-9_]{2,29}+(?![\w@(]|\.\w)")
_URL_CREDENTIALS_PATTERN = re.compile(r"([^\s/@:]++(?::[^\s/@]*+)?)@[\w\[]")
_IBAN_PATTERN = re.compile(r"[ :]{1,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_ACCOUNT_PATTERN = re.compile(
    r"(?i)(?: (?:number|no\.?|id))?[ :=#]{1,4}([0-9](?:[ -]?[0-9]){5,19})(?!\w)"
)
_ADDRESS_PREFIX_PATTERN = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]{1,19}){1,3}\Z"
)
_ACCESS_KEY_PATTERN = re.compile(r"\bAKIA[0-9A-Z]{16}\b")
_SECRET_PATTERN = re.compile(r"""["']? {0,2}[:=] {0,2}["']?([^\s"',;]{6,}+)""")


def _scan_left(text: str, start: int, floor: int, allowed_chars: Container[str]) -> int:
    while start > floor and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(number: str) -> list[int]:
    return [int(char) for char in number if char in digits]


def _make_email_parser(domain_pattern: re.Pattern) -> Parser:
    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        local_start = _scan_left(text, start, floor, _EMAIL_LOCAL_CHARS)
        domain_match = domain_pattern.match(text, end)
        return (
            (local_start, domain_match.end(), True)
            if domain_match and local_start < start
            else None
        )

    return parse


def _parse_ip(text: str, start: int, end: int, floor: int) -> ParseResult:
    if match := _IP_PATTERN.match(text, _scan_left(text, start, floor, digits)):
        octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
        return *match.span(), all(
            len(octet) == 3 and octet <= "255" for octet in octets
        )
    return None


def _parse_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _CARD_PATTERN.match(text, start)
    card_digits = _extract_digits(match[0])
    luhn_sum = sum(card_digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2]
    )
    return *match.span(), 16 <= len(card_digits) <= 19 and luhn_sum % 10 == 0


def _parse_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    match = _PHONE_PATTERN.match(text, start)
    return match and (*match.span(), 8 <= len(_extract_digits(match[0])) <= 15)


def _parse_street_address(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Match a house number and up to three capitalised words before the street suffix."""
    prefix_match = _ADDRESS_PREFIX_PATTERN.search(text, max(start - 70, floor), start)
    return prefix_match and (
        prefix_match.start(),
        end,
        not text[end : end + 1].isalpha(),
    )


def _make_anchored_parser(pattern: re.Pattern) -> Parser:
    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        match = pattern.match(text, start)
        return match and (*match.span(), True)

    return parse


def _parse_iban(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Match the longest run of whole groups with a valid checksum, as uppercase text may follow."""
    match = _IBAN_PATTERN.match(text, end)
    candidate = match[1] if match else ""
    while len(compact := candidate.replace(" ", "")) >= 15:
        if (
            int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
            == 1
        ):
            return match.start(1), match.start(1) + len(candidate), True
        candidate = candidate.rpartition(" ")[0]
    return None


def _make_value_parser(
    pattern: re.Pattern, is_valid: Callable[[str], bool] = bool
) -> Parser:
    def parse(text: str, start: int, end: int, floor: int) -> ParseResult:
        match = pattern.match(text, end)
        return match and (*match.span(1), is_valid(match[1]))

    return parse


def _is_not_plain_word(value: str) -> bool:
    return not value.rstrip(".!?").isalpha()


def _digit_separator_anchors(*separators: str) -> list[str]:
    return ["".join(parts) for parts in product(digits, separators, digits)]


def _case_variants(*words: str) -> list[str]:
    return [variant for word in words for variant in (word, word.title(), word.upper())]


# Anchors and parser for each PII kind. Entry order determines the order of the output spans.
PII_DETECTORS: dict[str, tuple[list[str], Parser]] = {
    "email": (["@"], _make_email_parser(_DOMAIN_PATTERN)),
    "ip": (_digit_separator_anchors("."), _parse_ip),
    "card": (_digit_separator_anchors("", " ", "-"), _parse_card),
    "phone": ([f"+{digit}" for digit in digits], _parse_phone),
    "spelled_email": (
        _case_variants("[at]", " [at]", "(at)", " (at)"),
        _make_email_parser(_OBFUSCATED_DOMAIN_PATTERN),
    ),
    "handle": (["@"], _make_anchored_parser(_HANDLE_PATTERN)),
    "street": (
        [" Street", " Avenue", " Road", " Lane", " Drive", " Boulevard"],
        _parse_street_address,
    ),
    "url_login": (["://"], _make_value_parser(_URL_CREDENTIALS_PATTERN)),
    "iban": (_case_variants("iban"), _parse_iban),
    "account": (
        _case_variants("account", "acct", "ssn", "passport"),
        _make_value_parser(_ACCOUNT_PATTERN),
    ),
    "secret": (
        _case_variants("password", "passwd", "token", "secret", "api_key", "apikey"),
        _make_value_parser(_SECRET_PATTERN, _is_not_plain_word),
    ),
    "access_key": (["AKIA"], _make_anchored_parser(_ACCESS_KEY_PATTERN)),
}


def build_automaton() -> ahocorasick.Automaton:
    """Build an Aho-Corasick automaton that maps each anchor to its length and candidate PII kinds."""
    automaton = ahocorasick.Automaton()
    for kind, (anchors, _) in PII_DETECTORS.items():
        for anchor in anchors:
            _, existing_kinds = automaton.get(anchor, (0, []))
            automaton.add_word(anchor, (len(anchor), [*existing_kinds, kind]))
    automaton.make_automaton()
    return automaton


def scan(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """Return ``(kind, start, end)`` for each PII match in ``text``, ordered by kind, then start."""
    last_ends = dict.fromkeys(PII_DETECTORS, 0)
    spans_by_kind: dict[str, list[Span]] = {kind: [] for kind in PII_DETECTORS}
    for last_index, (length, kinds) in automaton.iter(text):
        anchor_start = last_index + 1 - length
        for kind in kinds:
            _, parse = PII_DETECTORS[kind]
            if anchor_start >= last_ends[kind] and (
                result := parse(text, anchor_start, last_index + 1, last_ends[kind])
            ):
                start, last_ends[kind], is_valid = result
                if is_valid:
                    spans_by_kind[kind].append((kind, start, last_ends[kind]))
    return [span for spans in spans_by_kind.values() for span in spans]


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``(kind, start, end)`` of each PII match.

    Offsets are in code points and end-exclusive. Spans are ordered by kind as in ``PII_DETECTORS``,
    then by start. Matches of the same kind are leftmost and non-overlapping; a candidate that fails
    validation is discarded without retrying a shorter match.

    Rows are scanned independently regardless of ID, so duplicates are retained. Null and empty texts
    have no spans. All columns are preserved, except that an existing ``spans`` column is replaced.
    """
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def detect_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_automaton()
        for texts in batches:
            yield pa.array(
                [scan(text.as_py(), automaton) for text in texts], pa.list_(span_type)
            )

    return documents.withColumn("spans", detect_spans(sanitize_text()))


def redact(documents: DataFrame) -> DataFrame:
    """Replace each PII match with a placeholder such as ``[EMAIL]``. Null texts stay null.

    Overlapping matches are merged into one placeholder, named after the first match.
    """

    @F.arrow_udf("string")
    def redact_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_automaton()
        for batch in batches:
            texts = (text.as_py() for text in batch)
            masked = [
                text and _mask_spans(text, scan(text, automaton)) for text in texts
            ]
            yield pa.array(masked, pa.string())

    return documents.withColumn("text", redact_batches(F.make_valid_utf8("text")))
