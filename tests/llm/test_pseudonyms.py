"""Tests for keyed permutations and pseudonymization. All keys, names, numbers and addresses are synthetic."""

import datetime
import ipaddress
import re

import pytest

from pricewright import InvalidInput
from pricewright.llm.feistel import KeyedPermutation
from pricewright.llm.identifiers import KINDS
from pricewright.llm.pseudonyms import IdentifierRewriter
from pricewright.llm.queries import (
    PSEUDONYM_KEY_SETTING,
    get_pseudonym_key,
    pseudonymized_texts,
)

KEY = b"made-up key"
FORWARD = IdentifierRewriter(KEY, KINDS, 1)
BACKWARD = IdentifierRewriter(KEY, KINDS, -1)

IDENTIFIERS = {
    "Jo.Doe+7@mail.example.com": "email",
    "jörg.иван@example.org": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "+1 (017) 555-0142": "phone",
    "415.555.0142": "phone",
    "+44 20 7946 0958": "phone",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "078-05-1120": "ssn",
    "192.0.2.17": "ipv4",
    "2000-02-29": "date",
    "31.12.1999": "date",
    "12/25/1990": "date",
    "25/12/1990": "date",
}


def pseudonym(value):
    return FORWARD.rewrite(value)[0]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def shape(text):
    return [
        (char.isdigit(), char.isupper()) if char.isalnum() else char for char in text
    ]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_permutation_is_bijective_and_neighbours_form_single_cycle(size):
    permutation = KeyedPermutation(KEY, "test", size)
    permuted = list(map(permutation.forward, range(size)))
    assert (
        sorted(permuted)
        == list(map(permutation.backward, permuted))
        == list(range(size))
    )
    assert {permutation.neighbour(0, step) for step in range(size)} == set(range(size))


def test_permutation_depends_on_key_and_tweak():
    key_tweak_pairs = [(KEY, "a"), (KEY, "b"), (b"other key", "a")]
    assert (
        len(
            {
                KeyedPermutation(key, tweak, 10**30).forward(5)
                for key, tweak in key_tweak_pairs
            }
        )
        == 3
    )


@pytest.mark.parametrize("value", IDENTIFIERS)
def test_pseudonymization_is_format_preserving_and_reversible(value):
    line = f"See 2024 ({value}), then {value}."
    rewritten, kinds = FORWARD.rewrite(line)
    assert kinds == [IDENTIFIERS[value]] * 2
    assert rewritten == line.replace(value, pseudonym(value)) != line
    assert shape(rewritten) == shape(line)
    assert BACKWARD.rewrite(rewritten) == (line, kinds)


@pytest.mark.parametrize(
    "text",
    [
        "4111111111111112",
        "DE88 3704 0044 0532 0130 00",
        "666-05-1120 or 078-00-1120",
        "256.1.1.1, 1.2.3.4.5 and version 4.0.",
        "2001-02-29, 1815-06-18, 13/13/2000",
        "3.4111111111111111 and ab4111111111111111cd",
        "@handle, a@b and +12 345",
        "2024:10:15, 2001::db8::1 and fe80::1:2",
        "31st of April 1990, 30-FEB-2001 and they may 1 1990",
    ],
)
def test_invalid_identifiers_are_unchanged(text):
    assert FORWARD.rewrite(text) == (text, [])


def test_pseudonyms_have_valid_luhn_and_iban_checksums():
    card, iban = "4111111111111111", "GB82WEST12345698765432"
    for _ in range(50):
        card, iban = pseudonym(card), pseudonym(iban)
        assert (
            sum(
                sum(divmod(int(digit) * (1 + index % 2), 10))
                for index, digit in enumerate(card[::-1])
            )
            % 10
            == 0
        )
        assert (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )


def test_pseudonyms_are_consistent_across_formats():
    assert extract_digits(pseudonym("4111 1111 1111 1111")) == pseudonym(
        "4111111111111111"
    )
    assert (
        len(
            {
                extract_digits(pseudonym(phone))[-10:]
                for phone in ("+14155550142", "(415) 555-0142", "1-415-555-0142")
            }
        )
        == 1
    )
    assert pseudonym("JO@EXAMPLE.COM").lower() == pseudonym("jo@example.com")
    date, formats = datetime.datetime(1984, 11, 23), [
        "%Y-%m-%dT00:00",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%d %B %Y",
        "%b %d, %Y",
    ]
    formats += ["%d-%b-%Y", "[%d/%b/%Y:00:00:00]", "%b. %d, %Y"]
    [pseudonymized_date] = {
        datetime.datetime.strptime(pseudonym(date.strftime(fmt)), fmt)
        for fmt in formats
    }
    assert pseudonymized_date != date


def test_date_pseudonym_preserves_case_and_updates_ordinal_suffix():
    def format_variants(date):
        suffix = (
            "th"
            if date.day // 10 == 1
            else {1: "st", 2: "nd", 3: "rd"}.get(date.day % 10, "th")
        )
        return (
            f"the {date.day}{suffix} of {date:%B %Y}; "
            + f"{date:%B} {date.day}{suffix}, {date:%Y; %d-%b-%Y}".upper()
        )

    for day_offset in range(366):
        date = datetime.date(1984, 1, 1) + datetime.timedelta(day_offset)
        assert pseudonym(format_variants(date)) == format_variants(
            datetime.date.fromisoformat(pseudonym(date.isoformat()))
        )


@pytest.mark.parametrize(
    "value", ["2001:db8::1", "2001:db8:0:a:1b:2c3:4d5e:6", "3fff::20:1"]
)
def test_ipv6_pseudonym_is_consistent_across_formats_and_reversible(value):
    variants = [value, value.upper(), ipaddress.IPv6Address(value).exploded]
    [pseudonymized_address] = {
        ipaddress.IPv6Address(pseudonym(variant)) for variant in variants
    }
    assert pseudonymized_address != ipaddress.IPv6Address(value)
    assert [len(pseudonym(variant)) for variant in variants] == list(map(len, variants))
    assert BACKWARD.rewrite(pseudonym(f"[{value}]:443")) == (f"[{value}]:443", ["ipv6"])


def test_adjacent_identifiers_are_pseudonymized_independently():
    assert pseudonym(" ".join(IDENTIFIERS)) == " ".join(map(pseudonym, IDENTIFIERS))


def test_missing_key_warns_and_empty_key_or_unknown_kind_raises(spark):
    with pytest.warns(UserWarning, match="public key"):
        get_pseudonym_key(spark)
    for key, kinds in ((b"", KINDS), (KEY, ["name"])):
        with pytest.raises(InvalidInput):
            IdentifierRewriter(key, kinds, 1)
