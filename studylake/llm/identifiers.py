"""Rule-based detection of well-formed identifiers (seeds) and candidate identifiers in one text.

All searches run in time linear in the text length, for any input.
"""

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")
# A text without any of these characters cannot contain a seed or a candidate.
CANDIDATE_PREFILTER = "[0-9@_]"
MIN_CANDIDATE_CHARACTERS = 6

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Matches groups of digits, or a single token containing a digit, an at sign or an underscore.
_CANDIDATE = re.compile(
    r"(?<![\w.@+/-])(?:[+(]?[0-9]++(?:[ ().-]{1,2}[0-9]++(?![\w@]))++"
    r"|(?:[^\W0-9_]++|[.+/-])*+[0-9@_][\w.@+/-]*+)"
)
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_DIGITS = re.compile(r"[0-9]+")
_CONTEXT_CHARACTERS = 64


class Mention(NamedTuple):
    """A text span in code point offsets. `kind` is None unless it matches a known format."""

    kind: str | None
    start: int
    end: int


def find_seed_mentions(text: str) -> list[Mention]:
    """Return each kind's leftmost non-overlapping matches that validate, by kind and start."""
    mentions = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip_address),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        mentions += [
            Mention(kind, *m.span()) for m in pattern.finditer(text) if is_valid(m[0])
        ]
    return mentions


def find_candidate_mentions(
    text: str, known_mentions: list[Mention]
) -> Iterator[Mention]:
    """Yield identifier-like spans that do not overlap any known mention."""
    known_mentions = sorted(known_mentions, key=lambda mention: mention.start)
    starts = [mention.start for mention in known_mentions]
    max_ends = [0, *accumulate((mention.end for mention in known_mentions), max)]
    for match in _CANDIDATE.finditer(text):
        start = match.start()
        end = match.start() + len(match[0].rstrip(".@+/-"))
        if (
            end - start >= MIN_CANDIDATE_CHARACTERS
            and max_ends[bisect_left(starts, end)] <= start
        ):
            yield Mention(None, start, end)


def context_patterns(text: str, mention: Mention) -> list[str]:
    """Return patterns of up to three context tokens, with `<>` as the mention's placeholder."""
    before = _tokenize_context(
        text[max(mention.start - _CONTEXT_CHARACTERS, 0) : mention.start]
    )
    after = _tokenize_context(text[mention.end : mention.end + _CONTEXT_CHARACTERS])
    patterns = []
    for n_before, n_after in ((1, 0), (2, 0), (3, 0), (1, 1), (0, 2)):
        tokens = [*before[len(before) - n_before :], "<>", *after[:n_after]]
        if (
            n_before <= len(before)
            and n_after <= len(after)
            and any(map(str.isalpha, tokens))
        ):
            patterns.append(" ".join(tokens))
    return patterns


def _tokenize_context(text: str) -> list[str]:
    return _CONTEXT_TOKEN.findall(_DIGITS.sub("0", text.lower()))


def _find_emails(text: str) -> Iterator[Mention]:
    """Find emails by matching the domain and extending left, since few words precede a domain."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield Mention("email", start, domain.end())
            min_start = domain.end()
        else:
            min_start = domain.start() + 1


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = "".join(_DIGITS.findall(match))
    if not 13 <= len(digits) <= 19:
        return False
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= sum(map(len, _DIGITS.findall(match))) <= 15
