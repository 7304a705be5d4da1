"""Pattern-based PII detection for emails, IPv4 addresses, card numbers and international phone numbers.

Each PII type is matched independently, left to right and without overlaps. A match that fails validation is
discarded without retrying a shorter one. All four searches run in linear time.
"""

import re
import string
from collections.abc import Iterator

from jobstrata.llm.span_tagger import Span, is_card_number

PATTERN_KINDS = ("email", "ip", "card", "phone")
_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def pattern_spans(text: str) -> list[Span]:
    """Return the matched PII spans, ordered by `PATTERN_KINDS` and then by position."""
    spans = list(_find_emails(text))
    if any(digit in text for digit in string.digits):
        for kind, pattern, is_valid in zip(
            PATTERN_KINDS[1:], (_IP, _CARD, _PHONE), (_is_ip, is_card_number, _is_phone)
        ):
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning outwards from each @, since trying every start is quadratic in word length."""
    cursor = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        if start < domain.start():
            yield Span("email", start, domain.end())
            cursor = domain.end()
        else:
            cursor = domain.start() + 1


def _is_ip(match: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in match.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(str.isdigit, match)) <= 15
