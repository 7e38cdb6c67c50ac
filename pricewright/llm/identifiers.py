"""Detection patterns, validation and format-preserving replacement for personal identifiers (PII)."""

from __future__ import annotations

import datetime
import functools
import ipaddress
import re
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

# Takes a tweak, one alphabet per position and the symbols at those positions, and returns replacement symbols.
type Permute = Callable[[str, Sequence[Sequence], Sequence], list]

# Country codes by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}

MONTHS = "January February March April May June July August September October November December".split()
_SHORT_MONTHS = [name[:3] for name in MONTHS]

# Ordinals of the dates that are treated as PII.
DATE_ORDINALS = range(
    datetime.date(1900, 1, 1).toordinal(), datetime.date(2100, 1, 1).toordinal()
)

# Valid area, group and serial values for US social security numbers.
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

# Valid IPv4 octet values by digit count.
_OCTETS = {1: range(10), 2: range(10, 100), 3: range(100, 256)}

# Valid values for the first group of a public IPv6 address, and for later groups by significant digit count.
_IPV6_PUBLIC_GROUPS = range(0x2000, 0x4000)
_IPV6_GROUPS = {digits: range(16**digits // 16, 16**digits) for digits in range(5)}

# English ordinal suffixes for the days of the month that do not use "th".
_ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}


@dataclass(frozen=True)
class IdentifierFormat:
    """A text format for one kind of identifier. ``replace`` returns None if a match fails validation."""

    kind: str
    pattern: re.Pattern[str]
    replace: Callable[[re.Match[str], Permute], str | None]


def luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit for a card number payload."""
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(payload))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    number = int("".join(str(int(symbol, 36)) for symbol in f"{account}{country}00"))
    return f"{98 - number % 97:02}"


def _replace_email(match: re.Match[str], permute: Permute) -> str | None:
    """Pseudonymize the local part of an email address, using the domain as the tweak."""
    local_part, domain = match[0].split("@")
    if not (symbols := _extract_alphanumeric(local_part)):
        return None
    return f"{_replace_alphanumeric(local_part, _permute_symbols(symbols, f'email {domain.lower()}', permute))}@{domain}"


def _replace_iban(match: re.Match[str], permute: Permute) -> str | None:
    symbols = _extract_alphanumeric(match[0])
    country = symbols[:2]
    check_digits = symbols[2:4]
    account = symbols[4:]
    if check_digits != iban_check_digits(country, account):
        return None
    account = _permute_symbols(account, f"iban {country}", permute)
    return _replace_alphanumeric(
        match[0], country + iban_check_digits(country, account) + account
    )


def _replace_card(match: re.Match[str], permute: Permute) -> str | None:
    """Pseudonymize a card number, preserving the first digit, which identifies the card network."""
    digits = _extract_alphanumeric(match[0])
    if digits[-1] != luhn_check_digit(digits[:-1]):
        return None
    payload = digits[0] + _permute_symbols(digits[1:-1], f"card {digits[0]}", permute)
    return _replace_alphanumeric(match[0], payload + luhn_check_digit(payload))


def _replace_ssn(match: re.Match[str], permute: Permute) -> str | None:
    parts = [int(part) for part in match[0].split("-")]
    if not _all_in_alphabets(parts, _SSN_PARTS):
        return None
    return "{:03}-{:02}-{:04}".format(*permute("ssn", _SSN_PARTS, parts))


def _replace_ipv4(match: re.Match[str], permute: Permute) -> str | None:
    raw_octets = match[0].split(".")
    octets = [int(octet) for octet in raw_octets]
    alphabets = [_OCTETS[len(octet)] for octet in raw_octets]
    if not _all_in_alphabets(octets, alphabets):
        return None
    return ".".join(
        map(
            str,
            permute(f"ipv4 {[len(octet) for octet in raw_octets]}", alphabets, octets),
        )
    )


def _replace_ipv6(match: re.Match[str], permute: Permute) -> str | None:
    """Pseudonymize only the non-zero groups, so that compressed and expanded forms map to the same address."""
    try:
        groups = [
            group.lstrip("0")
            for group in ipaddress.IPv6Address(match[0]).exploded.split(":")
        ]
    except ValueError:
        return None
    alphabets = [
        _IPV6_PUBLIC_GROUPS,
        *(_IPV6_GROUPS[len(group)] for group in groups[1:]),
    ]
    values = permute(
        f"ipv6 {[len(group) for group in groups]}",
        alphabets,
        [int(group or "0", 16) for group in groups],
    )
    new_groups = (f"{value:x}" for value in values if value)
    address = ":".join(
        next(new_groups).zfill(len(group)) if group.strip("0") else group
        for group in match[0].split(":")
    )
    return address.upper() if match[0].isupper() else address


def _replace_phone(match: re.Match[str], permute: Permute) -> str:
    """Pseudonymize only the digits after the country code, so that they map the same way with or without it."""
    return match["country"] + _replace_alphanumeric(
        match["number"],
        _permute_symbols(_extract_alphanumeric(match["number"]), "phone", permute),
    )


def _replace_date(
    match: re.Match[str], permute: Permute, lowest_day: int = 1
) -> str | None:
    """Pseudonymize a date consistently across formats.

    A format that is only unambiguous for days of at least ``lowest_day`` may get a different pseudonym,
    because the result must meet that minimum too.
    """
    month, day = match["month"].title(), match["day"]
    month_number = int(month) if month.isdigit() else _SHORT_MONTHS.index(month[:3]) + 1
    try:
        date = datetime.date(int(match["year"]), month_number, int(day))
    except ValueError:
        return None
    if date.toordinal() not in DATE_ORDINALS or date.day < lowest_day:
        return None
    while (
        date := datetime.date.fromordinal(
            *permute("date", [DATE_ORDINALS], [date.toordinal()])
        )
    ).day < lowest_day:
        pass
    return _format_date_like(match, date)


def _format_date_like(match: re.Match[str], date: datetime.date) -> str:
    """Format ``date`` with the field order, padding, month style, ordinal suffix and case of the matched date."""
    month = match["month"].title()
    is_abbreviated = month not in MONTHS or (
        month == "May" and match.string[match.end("month")] in "./-"
    )
    month_name = (_SHORT_MONTHS if is_abbreviated else MONTHS)[date.month - 1]
    parts = {
        "year": str(date.year),
        "month": str(date.month).zfill(len(month)) if month.isdigit() else month_name,
        "day": str(date.day).zfill(len(match["day"])),
    }
    if match.groupdict().get("ordinal"):
        parts |= {
            "day": str(date.day),
            "ordinal": _ORDINAL_SUFFIXES.get(date.day, "th"),
        }
    formatted = _replace_groups(match, **parts)
    return formatted.upper() if match["month"].isupper() else formatted


def _replace_groups(match: re.Match[str], **replacements: str) -> str:
    """Return the matched text with the given named groups replaced."""
    text = match[0]
    for name in sorted(replacements, key=match.start, reverse=True):
        start, end = (position - match.start() for position in match.span(name))
        text = text[:start] + replacements[name] + text[end:]
    return text


def _all_in_alphabets(
    values: Iterable[int], alphabets: Iterable[Sequence[int]]
) -> bool:
    return all(
        value in alphabet for value, alphabet in zip(values, alphabets, strict=True)
    )


def _extract_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _replace_alphanumeric(text: str, symbols: str) -> str:
    """Replace the letters and digits in ``text`` with ``symbols``, preserving all other characters."""
    replacements = iter(symbols)
    return "".join(
        next(replacements) if character.isalnum() else character for character in text
    )


def _permute_symbols(symbols: str, tweak: str, permute: Permute) -> str:
    return "".join(
        permute(tweak, [_get_alphabet(symbol) for symbol in symbols], symbols)
    )


@functools.cache
def _get_alphabet(symbol: str) -> str:
    """Return the characters that share the symbol's Unicode category and its block of 128 code points.

    Examples are 0-9, a-z and the Cyrillic capitals.
    """
    block = map(chr, range(ord(symbol) & ~127, (ord(symbol) | 127) + 1))
    return "".join(
        character
        for character in block
        if unicodedata.category(character) == unicodedata.category(symbol)
    )


def _compile_with_boundaries(pattern: str) -> re.Pattern[str]:
    """Compile ``pattern`` so that it does not match inside a longer number or code.

    A time suffix is allowed, as in 2001-02-03T04:05.
    """
    return re.compile(
        rf"(?<![0-9A-Za-z])(?<!\d\.)(?:{pattern})(?:(?![0-9A-Za-z]|\.\d)|(?=T\d\d:))",
        re.ASCII,
    )


_EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,254}+@(?:[\w-]{1,63}+\.){1,8}[^\W\d_]{2,63}"
_IBAN = "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_COUNTRIES.items()
)
_AMERICAN_PHONE = (
    r"(?P<country>(?:\+?1[ .-]?)?)(?P<number>(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4})"
)
_INTERNATIONAL_PHONE = (
    r"(?P<country>\+(?:[17]|\d\d))(?P<number>(?:[ .()-]{0,2}\d){7,13})"
)
_CARD = r"(?<!\+)(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5})"
_YEAR = r"(?P<year>\d{4})"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_SPELLINGS = "|".join([*MONTHS, "Sept", *_SHORT_MONTHS])
_MONTH_NAME = f"(?=[A-S])(?P<month>{_MONTH_SPELLINGS}|{_MONTH_SPELLINGS.upper()})"
_ORDINAL_DAY = f"{_DAY}(?P<ordinal>(?i:st|nd|rd|th))?"
_IPV6 = r"[23][0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){2,7}"

# Listed in priority order: if two valid matches overlap, the earlier format takes precedence.
FORMATS = (
    IdentifierFormat("email", re.compile(_EMAIL), _replace_email),
    IdentifierFormat(
        "iban",
        _compile_with_boundaries(f"(?=[A-Z][A-Z][0-9])(?:{_IBAN})"),
        _replace_iban,
    ),
    IdentifierFormat("ipv6", _compile_with_boundaries(_IPV6), _replace_ipv6),
    IdentifierFormat(
        "phone", _compile_with_boundaries(_AMERICAN_PHONE), _replace_phone
    ),
    IdentifierFormat("card", _compile_with_boundaries(_CARD), _replace_card),
    IdentifierFormat(
        "ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _replace_ssn
    ),
    IdentifierFormat(
        "ipv4", _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _replace_ipv4
    ),
    IdentifierFormat(
        "date",
        _compile_with_boundaries(rf"{_YEAR}([-/.]){_MONTH}\2{_DAY}"),
        _replace_date,
    ),
    IdentifierFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY}([-.]){_MONTH}\2{_YEAR}"),
        _replace_date,
    ),
    IdentifierFormat(
        "date", _compile_with_boundaries(f"{_MONTH}/{_DAY}/{_YEAR}"), _replace_date
    ),
    IdentifierFormat(
        "date",
        _compile_with_boundaries(f"{_DAY}/{_MONTH}/{_YEAR}"),
        functools.partial(_replace_date, lowest_day=13),
    ),
    IdentifierFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY}([-/]){_MONTH_NAME}\2{_YEAR}"),
        _replace_date,
    ),
    IdentifierFormat(
        "date",
        _compile_with_boundaries(
            rf"{_ORDINAL_DAY} (?:of |OF )?{_MONTH_NAME}\.?,? {_YEAR}"
        ),
        _replace_date,
    ),
    IdentifierFormat(
        "date",
        _compile_with_boundaries(rf"{_MONTH_NAME}\.? {_ORDINAL_DAY},? {_YEAR}"),
        _replace_date,
    ),
    IdentifierFormat(
        "phone", _compile_with_boundaries(_INTERNATIONAL_PHONE), _replace_phone
    ),
)

KINDS = tuple(dict.fromkeys(fmt.kind for fmt in FORMATS))

# Every identifier contains a match for this pattern, which Arrow can search for much faster.
# No format spans multiple lines.
PREFILTER_PATTERN = "|".join(
    [
        "@",
        r"[A-Z]{2}\d\d",
        r"(?:\d[ .()/-]{0,2}){6}",
        r"\d(?:\.\d+){3}",
        r"[23][0-9A-Fa-f]{3}:",
        rf"(?:{_MONTH_SPELLINGS}|{_MONTH_SPELLINGS.upper()})[ .,/-]+(?:\d\w*,? )?\d{{4}}",
    ]
)
