"""Normalize obfuscated identifiers while tracking character offsets into the original text."""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from typing import NamedTuple

Span = tuple[int, int]

# Yields (start, end, replacement) edits for a text, from left to right.
Transducer = Callable[[str], Iterable[tuple[int, int, str]]]

# Maps Cyrillic and Greek letters, dashes and dots to their ASCII look-alikes.
_HOMOGLYPHS = str.maketrans(
    "аеорсухіјѕԁһԛԝӏкмАВЕКМНОРСТУХІЈЅ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "‐‑‒–—−。",
    "aeopcyxijsdhqwlkmABEKMHOPCTYXIJS" "aikvopuABEZHIKMNOPTYX" "------.",
)

# The digits from 0 to 9 as words: English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {"oh": "0"} | {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}

# When one of these is the only word in a digit sequence, it is more likely prose than a digit.
_AMBIGUOUS_DIGIT_WORDS = ("oh", "null", "un", "uno")

# Minimum number of digits in an identifier.
_MIN_DIGITS = 4

_NON_ASCII = re.compile(r"[^\x00-\x7f]")


def _bracketed_pattern(alternatives: str) -> str:
    return rf" ?[\[({{<] ?(?:{alternatives}) ?[\])}}>] ?"


_DOT = rf"""(?:{_bracketed_pattern("dot|[.]")}| dot |_dot_| \. )"""
_OBFUSCATED_AT = rf"""(?:{_bracketed_pattern("at|@")}|_at_| @ ?|@ )"""
_DIGIT = rf"""(?:[0-9]|{"|".join(sorted(_DIGITS, key=len, reverse=True))})"""

_DIGIT_RUN = re.compile(
    rf"(?<!\w)(?:plus |\+ )?{_DIGIT}(?:(?:{_DOT}| dash |[ ().-]{{0,3}}){_DIGIT})+(?![^\W\d])"
)
_DIGIT_PART = re.compile(rf"plus |\+ |{_DOT}| dash |{_DIGIT}| ")

# Email address patterns: the at sign plus domain, and the longest local part preceding it.
_LABEL = r"[a-z0-9-]{1,63}"
_DOMAIN = re.compile(
    rf"(?P<at>{_OBFUSCATED_AT}|@| at ){_LABEL}(?:(?:{_DOT}|\.)(?P<last>{_LABEL}))+"
)
_MAILBOX = re.compile(rf"(?<![a-z0-9._%+-])(?:[a-z0-9._%+-]|{_DOT}(?=[a-z0-9]))++\Z")
_MAILBOX_CHARS = 128
_DOT_PART = re.compile(_DOT)
_MAILBOX_HINT = re.compile(r"[a-z](?:[0-9]|[._][a-z0-9])")

# Common and reserved top-level domains, excluding those that are frequent English words.
_TOP_LEVEL_DOMAINS = frozenset(
    "com org net edu gov mil int info biz dev app io ai co eu uk de fr es nl ch se dk fi pl cz ru"
    " cn jp kr au nz ca br mx za example invalid test".split()
)


class Edit(NamedTuple):
    """A span in the rewritten text and the source span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class RewrittenText:
    """Text rewritten by a sequence of transducers, with an offset mapping to the original."""

    def __init__(self, text: str, transducers: Sequence[Transducer]):
        self.text = text
        self._passes: list[list[Edit]] = []
        for transducer in transducers:
            self._apply(transducer)

    @property
    def changed(self) -> bool:
        return bool(self._passes)

    def source_span(self, start: int, end: int) -> Span:
        """Map a non-empty span to the smallest span of the original text that produced it."""
        for edits in reversed(self._passes):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end

    def _apply(self, transducer: Transducer) -> None:
        parts, edits, read_pos, write_pos = [], [], 0, 0
        for start, end, replacement in transducer(self.text):
            write_pos += start - read_pos
            parts += self.text[read_pos:start], replacement
            edits.append(Edit(write_pos, write_pos + len(replacement), start, end))
            read_pos = end
            write_pos = write_pos + len(replacement)
        if edits:
            self.text = "".join([*parts, self.text[read_pos:]])
            self._passes.append(edits)


def homoglyphs(text: str) -> Iterator[tuple[int, int, str]]:
    """Map homoglyphs, digits, and full-width or styled characters to ASCII; drop invisible ones."""
    non_ascii_chars = () if text.isascii() else set(_NON_ASCII.findall(text))
    if any(_normalize_char(character) != character for character in non_ascii_chars):
        for match in _NON_ASCII.finditer(text):
            if _normalize_char(match[0]) != match[0]:
                yield *match.span(), _normalize_char(match[0])


def spelled_digits(text: str) -> Iterator[tuple[int, int, str]]:
    """Convert sequences such as ``plus four four ...`` or ``one nine two dot ...`` to digits."""
    lower = _lower_preserving_length(text)
    for run in _DIGIT_RUN.finditer(lower):
        tokens = list(_DIGIT_PART.finditer(lower, *run.span()))
        normalized = [_normalize_digit_part(token[0]) for token in tokens]
        digit_words = [token[0] for token in tokens if token[0] in _DIGITS]
        is_prose = len(digit_words) == 1 and digit_words[0] in _AMBIGUOUS_DIGIT_WORDS
        is_dotted = normalized.count(".") + run[0].count(".") >= 3
        if sum(map(str.isdigit, normalized)) >= _MIN_DIGITS and not is_prose:
            for token, char in zip(tokens, normalized):
                char = "" if char == " " and digit_words and is_dotted else char
                if char != token[0]:
                    yield *token.span(), char


def at_and_dot(text: str) -> Iterator[tuple[int, int, str]]:
    """Restore ``@`` and ``.`` in email addresses such as ``ann [at] example (dot) org``.

    The bare word "at" is replaced only if the address ends in a common top-level domain and there
    is further evidence: an obfuscated dot, an uppercase "AT" after a lowercase local part, or a
    local part that is not a plain word. This leaves prose such as "see us at example.org" and
    "look at the dot on it" unchanged.
    """
    lower = _lower_preserving_length(text)
    prev_end = 0
    for domain in _DOMAIN.finditer(lower):
        start, end = domain.span("at")
        mailbox = _MAILBOX.search(lower, max(prev_end, start - _MAILBOX_CHARS), start)
        if mailbox is None:
            continue
        mailbox_dots = _find_dot_replacements(lower, *mailbox.span())
        domain_dots = _find_dot_replacements(lower, end, domain.end())
        is_upper_at = (
            text[start:end].isupper() and text[mailbox.start() : start].islower()
        )
        has_hint = (
            mailbox_dots
            or domain_dots
            or is_upper_at
            or _MAILBOX_HINT.search(mailbox[0])
        )
        if domain["at"] != " at " or (
            has_hint and domain["last"] in _TOP_LEVEL_DOMAINS
        ):
            yield from (*mailbox_dots, (start, end, "@"), *domain_dots)
            prev_end = domain.end()


def _find_dot_replacements(
    text: str, start: int, end: int
) -> list[tuple[int, int, str]]:
    return [(*dot.span(), ".") for dot in _DOT_PART.finditer(text, start, end)]


def _get_source_span(edits: Sequence[Edit], position: int) -> Span:
    """Return the source span of the character at ``position`` in the rewritten text."""
    index = bisect_right(edits, position, key=lambda edit: edit.start)
    edit = edits[index - 1] if index else Edit(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_pos = edit.source_end + position - edit.end
    return source_pos, source_pos + 1


@cache
def _normalize_char(character: str) -> str:
    if unicodedata.category(character) == "Cf":
        return ""
    if character.isdecimal():
        return str(unicodedata.decimal(character))
    folded = unicodedata.normalize("NFKC", character).translate(_HOMOGLYPHS)
    return (
        folded
        if folded.isascii() and (len(folded) == 1 or folded.isalpha())
        else character
    )


def _normalize_digit_part(token: str) -> str:
    if token == " " or token.isdigit():
        return token
    return _DIGITS.get(token) or {"plus ": "+", "+ ": "+", " dash ": "-"}.get(
        token, "."
    )


def _lower_preserving_length(text: str) -> str:
    """Lowercase text, preserving offsets. Only dotted capital I would expand to two characters."""
    return text.replace("İ", "I").lower()
