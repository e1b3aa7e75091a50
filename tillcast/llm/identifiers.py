"""Linear-time detection of email addresses, IP addresses, card numbers and phone numbers."""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    """A range of code points in a text, from `start` (inclusive) to `end` (exclusive)."""

    kind: str
    start: int
    end: int


class IdentifierPattern(NamedTuple):
    """A `head + tail` regex whose leftmost non-overlapping matches are filtered by `is_valid`.

    A head with no matching tail is skipped entirely. Retrying inside it would fail at the same
    position and take quadratic time on a long run of letters or digits.
    """

    kind: str
    head: str
    tail: str
    is_valid: Callable[[str], bool] = bool
    canonical: Callable[[str], str] = str.lower

    def spans(self, text: str) -> Iterator[Span]:
        for match in re.finditer(f"{self.head}(?P<tail>{self.tail})?", text):
            if match["tail"] is not None and self.is_valid(match[0]):
                yield Span(self.kind, *match.span())


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _is_ip_address(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card_number(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_digits(value))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(value: str) -> bool:
    return 9 <= len(_digits(value)) <= 15


IDENTIFIER_PATTERNS = (
    IdentifierPattern(
        "email", r"[A-Za-z0-9._%+-]+", r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    IdentifierPattern("ip", r"[0-9]+", r"(?:\.[0-9]+){3}", _is_ip_address),
    IdentifierPattern(
        "card", r"[0-9]", r"(?:[\x20-]?[0-9])+", _is_card_number, _digits
    ),
    IdentifierPattern(
        "phone", r"\+[0-9]", r"[\x20().0-9-]+[0-9]", _is_phone_number, _digits
    ),
)


def build_name_pattern(kind: str, names: Sequence[str]) -> IdentifierPattern:
    """Build a case-insensitive pattern matching names or phrases between ASCII word boundaries."""
    longest_first = sorted(names, key=len, reverse=True)
    return IdentifierPattern(
        kind, rf"\b(?i:{'|'.join(map(re.escape, longest_first))})", r"\b"
    )


def find_spans(
    texts: pa.Array, patterns: Sequence[IdentifierPattern]
) -> dict[int, list[Span]]:
    """Map each matching text's row index to its spans, sorted by start, then by pattern order."""
    spans_by_row: dict[int, list[Span]] = {}
    for pattern in patterns:
        is_candidate = pc.match_substring_regex(texts, pattern.head + pattern.tail)
        for row in pc.indices_nonzero(is_candidate).to_pylist():
            spans_by_row.setdefault(row, []).extend(pattern.spans(texts[row].as_py()))
    return {
        row: sorted(spans, key=lambda s: s.start)
        for row, spans in spans_by_row.items()
        if spans
    }
