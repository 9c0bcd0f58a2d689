"""Detection, validation and format-preserving pseudonymization for each supported PII format.

Values are encrypted without their punctuation, so a value gets the same pseudonym however it is formatted.
"""

import re
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date
from ipaddress import IPv6Address
from string import digits as DIGITS
from typing import NamedTuple

from ledgersieve.llm.feistel import Cipher

# Every PII match contains this pattern, which is much cheaper to search for than the full patterns.
PII_PREFILTER_PATTERN = "[0-9@=]|AKIA|ASIA"

_DAYS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_MONTHS = "January February March April May June July August September October November December".split()
_SOCIAL_SECURITY_FIELDS = [
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
]
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}


class PiiFormat(NamedTuple):
    """A PII format. ``rewrite`` returns the pseudonym for a match's ``value`` group, or None if it is invalid."""

    kind: str
    pattern: re.Pattern
    rewrite: Callable[[re.Match, Cipher], str | None]


def _strip_non_alphanumeric(text: str) -> str:
    return "".join(filter(str.isalnum, text))


def _apply_layout(layout: str, characters: Iterable[str]) -> str:
    """Replace the letters and digits in ``layout`` with ``characters``, preserving separators."""
    replacements = iter(characters)
    return "".join(
        next(replacements) if character.isalnum() else character for character in layout
    )


def _get_alphabet(character: str) -> list[str]:
    """Return a character's substitution alphabet: a-z for "a", 0-9 for "7", and likewise for other scripts."""
    block_start = ord(character) // 128 * 128
    category = unicodedata.category(character)
    return [
        char
        for char in map(chr, range(block_start, block_start + 128))
        if unicodedata.category(char) == category
    ]


def _encrypt_alphanumeric(text: str, cipher: Cipher, tweak: str) -> str:
    characters = _strip_non_alphanumeric(text)
    return _apply_layout(
        text,
        cipher.replace(characters, [_get_alphabet(char) for char in characters], tweak),
    )


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit that completes a card number."""
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _pseudonymize_card(match: re.Match, cipher: Cipher) -> str | None:
    number = _strip_non_alphanumeric(match["value"])
    if luhn_check_digit(number[:-1]) != number[-1]:
        return None
    network, account = number[0], number[1:-1]
    payload = network + "".join(
        cipher.replace(account, [DIGITS] * len(account), f"card {network}")
    )
    return _apply_layout(match["value"], payload + luhn_check_digit(payload))


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(character, 36)) for character in f'{account}{country}00')) % 97:02d}"


def _pseudonymize_iban(match: re.Match, cipher: Cipher) -> str | None:
    number = _strip_non_alphanumeric(match["value"])
    country = number[:2]
    check_digits = number[2:4]
    account = number[4:]
    if iban_check_digits(country, account) != check_digits:
        return None
    account = _encrypt_alphanumeric(account, cipher, f"iban {country}")
    return _apply_layout(
        match["value"], country + iban_check_digits(country, account) + account
    )


def _pseudonymize_phone(match: re.Match, cipher: Cipher) -> str | None:
    number = _strip_non_alphanumeric(match["value"])
    is_international = match["value"].startswith("+")
    if re.fullmatch("1[2-9].{9}" if is_international else "1?[2-9].{9}", number):
        prefix = number[:-10]
        alphabets = [DIGITS[2:], *[DIGITS] * 9]
        tweak = "phone"
    elif is_international and 8 <= len(number) <= 15:
        prefix = number[:2]
        alphabets = [DIGITS] * (len(number) - 2)
        tweak = f"phone {number[:2]}"
    else:
        return None
    return _apply_layout(
        match["value"],
        [*prefix, *cipher.replace(number[len(prefix) :], alphabets, tweak)],
    )


def _pseudonymize_ssn(match: re.Match, cipher: Cipher) -> str | None:
    fields = [int(field) for field in match["value"].split("-")]
    if not all(
        field in valid_values
        for field, valid_values in zip(fields, _SOCIAL_SECURITY_FIELDS)
    ):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *cipher.replace(fields, _SOCIAL_SECURITY_FIELDS, "ssn")
    )


def _pseudonymize_ipv4(match: re.Match, cipher: Cipher) -> str | None:
    fields = match["value"].split(".")
    octets = [int(field) for field in fields]
    alphabets = [_OCTETS_BY_WIDTH[len(field)] for field in fields]
    if not all(octet in valid_values for octet, valid_values in zip(octets, alphabets)):
        return None
    return ".".join(map(str, cipher.replace(octets, alphabets, "ip")))


def _pseudonymize_ipv6(match: re.Match, cipher: Cipher) -> str | None:
    """Encrypt all but the first group and the zero groups, so compressed and expanded notation stay consistent."""
    try:
        IPv6Address(match["value"])
    except ValueError:
        return None
    prefix, *fields = match["value"].lower().split(":")
    groups = [digits for field in fields if (digits := field.lstrip("0"))]
    alphabets = [range(16 ** (len(digits) - 1), 16 ** len(digits)) for digits in groups]
    encrypted = iter(
        cipher.replace([int(digits, 16) for digits in groups], alphabets, "ipv6")
    )
    rewritten = (
        f"{next(encrypted):0{len(field)}x}" if field.lstrip("0") else field
        for field in fields
    )
    return ":".join([prefix, *rewritten]) if groups else None


def _pseudonymize_date(match: re.Match, cipher: Cipher) -> str | None:
    has_month_name = match["month"] in _MONTHS
    month = _MONTHS.index(match["month"]) + 1 if has_month_name else int(match["month"])
    try:
        ordinal = date(int(match["year"]), month, int(match["day"])).toordinal()
    except ValueError:
        return None
    new_date = date.fromordinal(*cipher.replace([ordinal], [_DAYS], "date"))
    width = (
        1 + match["day"].startswith("0")
        if has_month_name
        else min(len(match["day"]), len(match["month"]))
    )
    fields = {
        "year": str(new_date.year),
        "month": (
            _MONTHS[new_date.month - 1]
            if has_month_name
            else f"{new_date.month:0{width}d}"
        ),
        "day": f"{new_date.day:0{width}d}",
    }
    field_order = iter(sorted(fields, key=match.start))
    return re.sub(r"\w+", lambda _: fields[next(field_order)], match["value"])


def _pseudonymize_email(match: re.Match, cipher: Cipher) -> str:
    address, _, tld = match["value"].rpartition(".")
    return f"{_encrypt_alphanumeric(address.lower(), cipher, 'email')}.{tld}"


def _pseudonymize_secret(match: re.Match, cipher: Cipher) -> str | None:
    return (
        _encrypt_alphanumeric(match["value"], cipher, "secret")
        if _strip_non_alphanumeric(match["value"])
        else None
    )


def _compile_with_boundaries(
    pattern: str, end_boundary: str = r"(?!\w|\.[0-9])"
) -> re.Pattern:
    """Compile ``pattern`` so that it does not match inside a word or a longer number."""
    return re.compile(rf"(?<!\w)(?<![0-9]\.)(?P<value>(?a:{pattern})){end_boundary}")


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = f"(?P<month>{'|'.join(_MONTHS)})"
_CARD_PATTERN = (
    r"[2-6]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
)
_IBAN_PATTERN = r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}\d)[A-Z0-9]{1,4}){2,7})"
_US_PHONE_PATTERN = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}-\d{3}-|\d{3}\.\d{3}\.)\d{4}"
)
_INTERNATIONAL_PHONE_PATTERN = (
    r"\+1(?:[ .()-]{0,2}\d){10}|\+[2-9](?:[ ()-]{0,2}\d){7,14}"
)
_GLOBAL_IPV6_PATTERN = r"[23][0-9A-Fa-f]{3}(?:::?[0-9A-Fa-f]{1,4}){2,7}"
_EMAIL_PATTERN = (
    r"(?<![\w.%+-])(?P<value>[\w.%+-]{1,64}+@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24})\b"
)
_ACCESS_KEY_PATTERN = r"\b(?:AKIA|ASIA)(?P<value>[A-Z0-9]{16})\b"
_SECRET_ASSIGNMENT_PATTERN = (
    r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? ?(?:=|:(?= ?\S{0,64}\d)) ?[\"']?"
    r"(?P<value>[^\s\"']{6,4096})"
)

PII_FORMATS = (
    PiiFormat("card", _compile_with_boundaries(_CARD_PATTERN), _pseudonymize_card),
    PiiFormat("iban", _compile_with_boundaries(_IBAN_PATTERN), _pseudonymize_iban),
    PiiFormat("ssn", _compile_with_boundaries(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    PiiFormat(
        "phone", _compile_with_boundaries(_US_PHONE_PATTERN), _pseudonymize_phone
    ),
    PiiFormat(
        "phone",
        _compile_with_boundaries(_INTERNATIONAL_PHONE_PATTERN),
        _pseudonymize_phone,
    ),
    PiiFormat(
        "ip", _compile_with_boundaries(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ipv4
    ),
    PiiFormat("ip", _compile_with_boundaries(_GLOBAL_IPV6_PATTERN), _pseudonymize_ipv6),
    PiiFormat(
        "date",
        _compile_with_boundaries(f"{_YEAR}-{_MONTH}-{_DAY}", r"(?:\b|(?=T[0-9]))"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date", _compile_with_boundaries(f"{_MONTH}/{_DAY}/{_YEAR}"), _pseudonymize_date
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(rf"{_DAY}\.{_MONTH}\.{_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(f"{_MONTH_NAME_PATTERN} {_DAY},? {_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat(
        "date",
        _compile_with_boundaries(f"{_DAY} {_MONTH_NAME_PATTERN} {_YEAR}"),
        _pseudonymize_date,
    ),
    PiiFormat("email", re.compile(_EMAIL_PATTERN), _pseudonymize_email),
    PiiFormat("secret", re.compile(_ACCESS_KEY_PATTERN), _pseudonymize_secret),
    PiiFormat("secret", re.compile(_SECRET_ASSIGNMENT_PATTERN), _pseudonymize_secret),
)
