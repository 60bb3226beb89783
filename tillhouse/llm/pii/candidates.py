"""Candidate PII span generation. Spans may overlap, and most kinds must be confirmed by a classifier."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

# This order breaks ties between spans with the same start offset.
PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "birth_date", "secret")

# API key prefixes of some widely used services.
KEY_PREFIXES = ("AIza", "AKIA", "ASIA", "ghp_", "glpat-", "sk_live_", "xoxb-", "xoxp-")


class Candidate(NamedTuple):
    """A [start, end) span of code points. `certain` spans match a strict format and are always kept."""

    start: int
    end: int
    kind: str
    certain: bool


_DOMAIN = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_AT_DOMAIN = re.compile(f"@{_DOMAIN}")
_MAILBOX_CHARACTERS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_AT, _DOT = (
    rf"(?: ?[\[({{](?i:{word})[\])}}] ?| (?i:{word}) )" for word in ("at", "dot")
)
_OBFUSCATED_EMAIL = re.compile(
    rf"(?<![\w.%+-])[\w.%+-]{{1,64}}+(?:{_AT}| ?@ ?)"
    rf"[\w-]{{1,63}}+(?:(?:{_DOT}|\.)[\w-]{{2,63}}+){{1,4}}"
)
# Cheap prefilter that matches every address with a spelled-out "at".
_OBFUSCATED_EMAIL_HINT = re.compile(r"[ \[({](?i:at)[ \])}]")
_PREFIXED_KEY = re.compile(rf"\b(?:{'|'.join(KEY_PREFIXES)})[\w-]{{12,}}+", re.ASCII)
# Tokens have no maximum length. Each is matched in full before validation to avoid rescanning.
_TOKEN = re.compile(r"(?<![\w+])\w[\w+!#$%-]{7,}+", re.ASCII)
_DIGIT = re.compile("[0-9]")
_LETTER = re.compile("[A-Za-z]")

# Loose patterns are only applied near digits; no match extends more than _MARGIN from a digit.
_MARGIN = 70
_NEAR_DIGITS = re.compile(rf"[0-9](?:[^0-9]{{0,{2 * _MARGIN}}}+[0-9])*+")
_LOOSE_PATTERNS = {
    kind: re.compile(rf"(?<![\w+]){pattern}(?!\w)", re.ASCII)
    for kind, pattern in {
        "ip": r"(?<!:)[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}",
        "card": r"\d{4}([ .-]?)(?:\d{4}\1\d{4}\1\d{1,7}|\d{6}\1\d{4,5})",
        "phone": r"(?=(?:[ ().-]{0,2}\d){7})(?:\(\d{2,5}\)|\d{2,5})(?:[ .-]?\d{2,4}){1,4}",
        "ssn": r"\d{3}([ -]?)\d{2}\1\d{4}",
        "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?",
        "birth_date": r"(?:\d{1,2}([./-])\d{1,2}\1\d{4}|\d{4}-\d{2}-\d{2})",
    }.items()
}


def find_candidates(text: str) -> list[Candidate]:
    """Return all candidate spans in `text`. Runs in time linear in the text length."""
    candidates = {*_find_emails(text)}
    for digit_region in _NEAR_DIGITS.finditer(text):
        search_bounds = (
            max(digit_region.start() - _MARGIN, 0),
            digit_region.end() + _MARGIN,
        )
        for kind, pattern, is_valid in _STRICT_MATCHERS:
            matches = filter(
                lambda match: is_valid(match[0]), pattern.finditer(text, *search_bounds)
            )
            candidates.update(Candidate(*match.span(), kind, True) for match in matches)
        for kind, pattern in _LOOSE_PATTERNS.items():
            candidates.update(
                _to_uncertain_candidates(pattern.finditer(text, *search_bounds), kind)
            )
    if "+" in text:
        phones = (
            match
            for match in _PHONE.finditer(text)
            if 10 <= len(extract_digits(match[0])) <= 15
        )
        candidates.update(Candidate(*match.span(), "phone", True) for match in phones)
    if _DIGIT.search(text):
        tokens = (
            match
            for match in _TOKEN.finditer(text)
            if _has_letters_and_digits(match[0])
        )
        candidates.update(_to_uncertain_candidates(tokens, "secret"))
    if "@" in text or _OBFUSCATED_EMAIL_HINT.search(text):
        candidates.update(
            _to_uncertain_candidates(_OBFUSCATED_EMAIL.finditer(text), "email")
        )
    if any(prefix in text for prefix in KEY_PREFIXES):
        candidates.update(
            _to_uncertain_candidates(_PREFIXED_KEY.finditer(text), "secret")
        )
    return sorted(candidates)


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(value: str) -> int:
    """Return the ISO 7064 mod-97 remainder, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def checks_out(kind: str, value: str) -> bool:
    """Return whether an uncertain value passes the checksum, range or format check for its kind."""
    if kind == "card":
        return passes_luhn(extract_digits(value))
    if kind == "iban":
        return iban_remainder(value) == 1
    if kind == "ssn":
        return not re.match(r"000|666|9|...00|.....0000", extract_digits(value))
    if kind == "ip":
        return value.count("::") == 1 or value.count(":") == 7
    return kind == "secret" and value.startswith(KEY_PREFIXES)


def _is_ip(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(value: str) -> bool:
    return 14 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _has_letters_and_digits(value: str) -> bool:
    return bool(_DIGIT.search(value) and _LETTER.search(value))


_STRICT_MATCHERS = (("ip", _IP, _is_ip), ("card", _CARD, _is_card))


def _to_uncertain_candidates(
    matches: Iterator[re.Match], kind: str
) -> Iterator[Candidate]:
    return (Candidate(*match.span(), kind, False) for match in matches)


def _find_emails(text: str) -> Iterator[Candidate]:
    """Yield leftmost non-overlapping email addresses. Anchoring on @ avoids rescanning long words."""
    scan_offset = 0
    for match in _AT_DOMAIN.finditer(text):
        start = scan_offset + len(
            text[scan_offset : match.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        scan_offset = match.start()
        if start < match.start():
            yield Candidate(start, match.end(), "email", True)
            scan_offset = match.end()
