"""Tests for PII detection: plain identifiers against regexes, obfuscated ones against known spans.

All addresses and numbers are synthetic test data.
"""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spanhouse.llm.personal_data import find_personal_data, detect_identifiers
from tests.llm.corpora import Doc, make_corpus

CARD_NUMBER = "4111 1111 1111 1111"


def digits(text):
    return [int(character) for character in text if character in "0123456789"]


def is_luhn_valid(card_digits):
    scaled = (digit * (1 + i % 2) for i, digit in enumerate(reversed(card_digits)))
    return sum(value - 9 * (value > 9) for value in scaled) % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda text: True),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text: 13 <= len(digits(text)) <= 19 and is_luhn_valid(digits(text)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}
FRAGMENTS = (
    *(
        "a",
        "b.c",
        "@",
        "@",
        ".",
        ".",
        "-",
        " ",
        "+",
        "(",
        "_",
        "0",
        "00",
        "12",
        "255",
        "256",
    ),
    *(
        "1.2",
        "3.4.",
        "555 0100",
        CARD_NUMBER,
        "é",
        "​",
        "２",
        " at ",
        " dot ",
        "one ",
        "İ",
        "😀",
    ),
)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_plain_identifiers_match_reference_patterns(text):
    findings = detect_identifiers(text)
    assert [finding[:3] for finding in findings if not finding.disguised] == [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    assert all(0 <= finding.start < finding.end <= len(text) for finding in findings)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "ann [at] example [dot] org"),
        ("email", "ann(at)mail(dot)example(dot)org"),
        ("email", "ann dot lee at example dot org"),
        ("email", "ann AT example DOT org"),
        ("email", "ann AT example.org"),
        ("email", "ann.lee at example.org"),
        ("email", "ann @ example . org"),
        ("email", "ann@example[.]org"),
        ("email", "ann＠example．org"),
        ("email", "аnn.lее@ехаmрlе.оrg"),
        ("email", "a​nn@exam​ple.org"),
        ("ip", "192[.]0[.]2[.]17"),
        ("ip", "192 dot 0 dot 2 dot 17"),
        ("ip", "one nine two dot zero dot two dot one seven"),
        ("ip", "１９２.０.２.１７"),
        ("card", "four " + " ".join(["one"] * 15)),
        ("card", "4111 one-one-one-one 1111 1111"),
        ("card", "٤" + "١" * 15),
        ("card", "𝟒𝟏𝟏𝟏 1111–1111 1111"),
        ("phone", "plus one two zero two five five five oh one four three"),
        ("phone", "+1 (202) Five Five Five-0143"),
        ("phone", "＋44 20 7946 0958"),
    ],
)
def test_maps_obfuscated_identifiers_to_source_offsets(kind, disguise):
    prefix = "İ😀 ​ﬁrst one two three four, then write "
    findings = detect_identifiers(f"{prefix}{disguise}, and wait.")
    assert findings == [(kind, len(prefix), len(prefix) + len(disguise), True)]


@pytest.mark.parametrize(
    "text",
    [
        "See us at example.org or at home. Then look at the dot on the map.",
        "One or two people met at nine. Someone won at sixes and sevens.",
        "Привет, как дела? Version 1.2.3 came out at 10.30, plus 4 more.",
    ],
)
def test_no_false_positives_in_prose(text):
    assert detect_identifiers(text) == []


def test_article_after_phone_number_is_not_parsed_as_digit():
    assert detect_identifiers("+1 (202) 555-0143 un soir") == [("phone", 0, 17, False)]


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "a@", "a.", "+1", "one ", "a dot ", "a at ", "е"]
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    detect_identifiers(unit * 60_000)
    assert time.process_time() - start_time < 5


def test_scans_and_redacts_full_text_of_every_row(spark):
    long_doc = Doc(1, "filler " * 50_000 + "ann@example.org")
    docs = [
        long_doc,
        long_doc,
        Doc(2, None),
        Doc(3, ""),
        Doc(None, f"😀 {CARD_NUMBER} or bo [at] example.org"),
    ]
    rows = find_personal_data(make_corpus(spark, docs)).orderBy("doc_id").collect()
    assert [(row.doc_id, list(map(tuple, row.spans))) for row in rows] == [
        (None, [("email", 25, 44, True), ("card", 2, 21, False)]),
        *[(1, [("email", 350_000, 350_015, False)])] * 2,
        (2, []),
        (3, []),
    ]
    assert (rows[0].redacted, rows[-1].redacted) == ("😀 [CARD] or [EMAIL]", None)
    assert find_personal_data(make_corpus(spark, [])).collect() == []
