"""Detect email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

The detectors run twice: on the original text and on the text normalized by the transducers. Spans
found in the normalized text are mapped back to their offsets in the original.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanhouse.llm.corpus import select_texts
from spanhouse.llm.tasks import Batches, Columns, rebatch_by_bytes, map_batches
from spanhouse.llm.transducers import (
    RewrittenText,
    Span,
    at_and_dot,
    homoglyphs,
    spelled_digits,
)

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"

# No pattern retries a run of characters, so matching takes linear time on any input.
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_OCTET_PATTERN = re.compile(r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})")
_DIGIT_PATTERN = re.compile(r"[0-9]")


class Finding(NamedTuple):
    """A detected identifier covering the code point range ``[start, end)`` of a text."""

    kind: str
    start: int
    end: int
    disguised: bool


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, PII ``spans`` and ``redacted`` text (null if it has no PII).

    ``spans`` is sorted by kind, in ``KINDS`` order, and then by position. It is empty for null or
    empty text. Each row is scanned in full and independently, so duplicate rows and null ids
    are preserved.
    """
    texts_df = select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    return map_batches(
        texts_df, _scan_batches, f"doc_id long, spans {_SPANS_TYPE}, redacted string"
    )


def detect_identifiers(text: str) -> list[Finding]:
    """Return all plain matches, plus obfuscated ones not contained in a match of the same kind."""
    rewritten = RewrittenText(text, (homoglyphs, spelled_digits, at_and_dot))
    findings = []
    for kind, detect in _DETECTORS.items():
        spans = [(*span, False) for span in detect(text)]
        if rewritten.changed:
            spans += [
                (*rewritten.source_span(*span), True) for span in detect(rewritten.text)
            ]
        max_end, kind_findings = 0, []
        for start, end, disguised in sorted(
            spans, key=lambda span: (span[0], -span[1], span[2])
        ):
            if not disguised or end > max_end:
                kind_findings.append(Finding(kind, start, end, disguised))
                max_end = max(max_end, end)
        findings += sorted(kind_findings)
    return findings


def redact(text: str, findings: list[Finding]) -> str:
    """Replace each finding with a placeholder such as ``[EMAIL]``, merging overlapping findings."""
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda finding: finding.start):
        if finding.start >= cursor:
            parts += text[cursor : finding.start], f"[{finding.kind.upper()}]"
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])


def _scan_batches(batches: Batches) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches):
        texts = batch["text"].to_pylist()
        spans = [detect_identifiers(text) for text in texts]
        redacted = [
            redact(text, findings) if findings else None
            for text, findings in zip(texts, spans)
        ]
        yield batch["doc_id"], spans, redacted


def _find_emails(text: str) -> Iterator[Span]:
    prev_email_end = prev_domain_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        min_start = max(prev_email_end, prev_domain_start)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            prev_email_end = domain.end()
        prev_domain_start = domain.start()


def _find_ip_addresses(text: str) -> Iterator[Span]:
    for match in _IP_PATTERN.finditer(text):
        if all(map(_OCTET_PATTERN.fullmatch, match[0].split("."))):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[Span]:
    for match in _CARD_PATTERN.finditer(text):
        digits = _DIGIT_PATTERN.findall(match[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(list(map(int, digits))):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[Span]:
    for match in _PHONE_PATTERN.finditer(text):
        if 9 <= len(_DIGIT_PATTERN.findall(match[0])) <= 15:
            yield match.span()


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


_DETECTORS = {
    "email": _find_emails,
    "ip": _find_ip_addresses,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
KINDS = tuple(_DETECTORS)
