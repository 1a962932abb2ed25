"""All addresses, numbers and credentials here are synthetic test data."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placelex.llm.personal_data import build_automaton, find_personal_data, redact, scan
from tests.llm.texts import documents, make_edge_case_rows

AUTOMATON = build_automaton()
TEXT_FRAGMENTS = [
    *"@.+-_ ()a0é٣",
    "1",
    "25",
    "256",
    "a@b.c",
    "1.2.",
    "10.0.0.1",
    "+1 (555) ",
    "010-0199",
]


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    weighted = [
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(text)))
    ]
    return 16 <= len(weighted) <= 19 and sum(extract_digits(str(weighted))) % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda ip: max(map(int, ip.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda phone: 8 <= len(extract_digits(phone)) <= 15,
    ),
}


def find_pii_matches(text: str) -> list[tuple[str, str]]:
    return [(kind, text[start:end]) for kind, start, end in scan(text, AUTOMATON)]


@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "4111 1111-1111 1111"]), max_size=25
    ).map("".join)
)
@settings(max_examples=1500, deadline=None)
def test_anchor_expansion_matches_full_regex_scan(text):
    expected = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert [span for span in scan(text, AUTOMATON) if span[0] in RULES] == expected


@pytest.mark.parametrize(
    "text, kind, value",
    [
        (
            "ask kim [at] example [dot] org.",
            "spelled_email",
            "kim [at] example [dot] org",
        ),
        ("follow @some_one today", "handle", "@some_one"),
        ("to 221B Old Mill Road, by noon", "street", "221B Old Mill Road"),
        (f"key AKIA{'X' * 16}.", "access_key", f"AKIA{'X' * 16}"),
        ("ftp://kim:pw@localhost/x", "url_login", "kim:pw"),
        (
            "IBAN: GB82 WEST 1234 5698 7654 32 BIC X",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        ("Account no. 12-345678, thanks", "account", "12-345678"),
        ('api_token = "abc123def"', "secret", "abc123def"),
    ],
)
def test_detects_additional_pii_types_from_context_cues(text, kind, value):
    assert find_pii_matches(text) == [(kind, value)]


def test_near_misses_produce_no_false_positives():
    text = """See https://example.org/a at 5 @ noon, IBAN GB82 WEST 1234 5698 7654 33, on account
        of 12 cats. The secret: patience. Version 1.2.3.400, card 4111 1111 1111 1112.
        Wall Street sold 3 Red Roadsters."""
    assert find_pii_matches(text) == []


@pytest.mark.parametrize("unit", ["a@", "1", "1.", "a", "+1 ", "token=", "://"])
def test_long_run_of_anchors_is_not_rescanned(unit):
    assert find_pii_matches(unit * 50_000 + " ; kim@example.org")[0] == (
        "email",
        "kim@example.org",
    )


def test_scans_every_row_and_preserves_input_columns(spark):
    rows = [
        (1, "😀 kim@example.org, http://kim@example.org", None),
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows)
    scanned_df = find_personal_data(docs_df)
    expected_spans = [("email", 2, 17), ("email", 26, 41), ("url_login", 26, 29)]
    assert [row.spans for row in scanned_df.collect()] == [expected_spans] + [[]] * len(
        make_edge_case_rows()
    )
    assert scanned_df.drop("spans").collect() == docs_df.drop("spans").collect()
    expected_texts = [
        "😀 [EMAIL], http://[EMAIL]",
        *(text for _, text, _ in make_edge_case_rows()),
    ]
    assert [row.text for row in redact(docs_df).collect()] == expected_texts
    assert find_personal_data(redact(documents(spark, []))).collect() == []
