"""Detect and redact personally identifiable information (PII).

A pattern finds candidate spans, a validator checks them, and context words raise or lower their scores.
Email addresses, IPv4 addresses, payment cards, international phone numbers and IBANs are reported regardless
of context. The other kinds are prone to false positives, so whether they are reported depends on context words.
Every pattern runs in linear time, even on long runs of digits or letters.
"""

from __future__ import annotations

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column

from polewright.llm.batches import map_texts

SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
SUPPORT, DOUBT = 0.3, 0.2
# Context words suggesting that a number is not PII.
NEGATIVE_CONTEXT_WORDS = frozenset(
    "build checksum commit dummy example invoice isbn order sample serial sku version".split()
)

_WORD = re.compile(r"[^\W\d_]+")
_DIGIT = re.compile("[0-9]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"

Span = tuple[str, int, int, float]
CandidateFinder = Callable[[str], Iterable[tuple[int, int]]]


@dataclass(frozen=True)
class Recognizer:
    """Detector for one kind of PII. ``score`` is a valid span's base score; ``context`` lists words that boost it."""

    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool]
    score: float
    context: str
    needs_digit: bool = True

    def spans(self, text: str) -> Iterator[Span]:
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                context_text = f"{text[max(0, start - CONTEXT_CHARACTERS) : start]} {text[end : end + CONTEXT_CHARACTERS]}"
                words = set(_WORD.findall(context_text.lower()))
                has_positive = not words.isdisjoint(self.context.split())
                has_negative = not words.isdisjoint(NEGATIVE_CONTEXT_WORDS)
                yield self.kind, start, end, round(
                    min(
                        1.0, self.score + SUPPORT * has_positive - DOUBT * has_negative
                    ),
                    6,
                )


def make_regex_finder(pattern: str, group: int = 0) -> CandidateFinder:
    """Return a candidate finder that yields the leftmost, non-overlapping matches of ``pattern``."""
    compiled = re.compile(pattern)
    return lambda text: (match.span(group) for match in compiled.finditer(text))


def email_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Yield leftmost, non-overlapping email spans. Scanning outward from each @ avoids rescanning long words."""
    search_start = 0
    for domain in _DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
            search_start = domain.end()
        else:
            search_start = domain.start()


def account_numbers(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans, trimmed to the longest valid prefix since an uppercase word can match as a last group."""
    for match in re.finditer(
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        text,
    ):
        candidate = match[0]
        while " " in candidate and not passes_mod_97(candidate):
            candidate = candidate.rpartition(" ")[0]
        yield match.start(), match.start() + len(candidate)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    compact = account.replace(" ", "")
    number = int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
    return 15 <= len(compact) <= 34 and number % 97 == 1


def _extract_digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def _is_ipv4(span: str) -> bool:
    octets = [octet.lstrip("0") for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(span: str) -> bool:
    digits = _extract_digits(span)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def _is_phone(span: str) -> bool:
    return 9 <= len(_extract_digits(span)) <= 15


def _is_ssn(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_ipv6(span: str) -> bool:
    try:
        ipaddress.IPv6Address(span)
    except ValueError:
        return False
    return sum(map(bool, span.split(":"))) >= 3


def _is_random_looking(span: str) -> bool:
    return len(set(span)) >= 8 and 0 < len(_extract_digits(span)) < len(span)


_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telefon telephone teléfono téléphone"
)
_IP_CONTEXT_WORDS = "address client host ip ipv login server"

RECOGNIZERS = (
    Recognizer(
        "email",
        email_addresses,
        bool,
        0.8,
        "contact correo courriel email mail mailto",
        needs_digit=False,
    ),
    Recognizer(
        "ip",
        make_regex_finder(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.7,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "card",
        make_regex_finder(r"[0-9](?:[ -]?[0-9]++)+"),
        _is_card,
        0.7,
        "amex card carte credit debit karte tarjeta visa",
    ),
    Recognizer(
        "phone",
        make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.7,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        account_numbers,
        passes_mod_97,
        0.8,
        "account bank compte cuenta iban konto transfer",
    ),
    Recognizer(
        "ipv6",
        make_regex_finder(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}\b"),
        _is_ipv6,
        0.6,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        make_regex_finder(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_ssn,
        0.4,
        "security social ssn",
    ),
    Recognizer(
        "local_phone",
        make_regex_finder(r"(?<![\w+])\(?[0-9]{2,5}\)?(?:[ ./-][0-9]{2,8}){1,4}\b"),
        _is_phone,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        make_regex_finder(
            r"""(?:[=:]|Bearer) ?["']?([A-Za-z0-9_+-][A-Za-z0-9_+/-]{15,})""", group=1
        ),
        _is_random_looking,
        0.4,
        "apikey bearer credential key passwd password secret token",
    ),
)


def find_spans(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return the PII spans in ``text``, sorted by start offset and then in the order of ``recognizers``.

    A span that only reaches ``min_score`` through a context boost is dropped if it overlaps a span from an
    earlier recognizer.
    """
    has_digit = _DIGIT.search(text)
    spans = []
    covered = bytearray(len(text))
    for recognizer in recognizers:
        if has_digit or not recognizer.needs_digit:
            for span in recognizer.spans(text):
                _, start, end, score = span
                if score >= min_score and (
                    recognizer.score >= min_score or not any(covered[start:end])
                ):
                    spans.append(span)
                    covered[start:end] = b"\1" * (end - start)
    return sorted(spans, key=lambda span: span[1])


def detect_pii(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array column of the PII spans in the full text, with ``kind``, ``start``, ``end`` and ``score``.

    Offsets are in code points, and ``end`` is exclusive. Null or empty text has no spans. Spans of different kinds
    may overlap. Rows are processed independently, so duplicates get identical spans. No other column is read.
    """

    def detect_batch(texts: list[str]) -> list[list[Span]]:
        return [find_spans(document, recognizers, min_score) for document in texts]

    return map_texts(text, detect_batch, SPANS_TYPE)


def redact_pii(
    text: Column | str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Replace each PII span with ``<KIND>``. Overlapping spans share one placeholder; null becomes an empty string."""

    def redact(document: str) -> str:
        parts, cursor = [], 0
        for kind, start, end, _ in find_spans(document, recognizers, min_score):
            if start >= cursor:
                parts += [document[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join(parts) + document[cursor:]

    def redact_batch(texts: list[str]) -> list[str]:
        return [redact(document) for document in texts]

    return map_texts(text, redact_batch, "string")
