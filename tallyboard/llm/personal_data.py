"""PII types, with their detection patterns, validation rules and format-preserving pseudonyms.

Each pseudonym function takes the matched text and returns None if it is not a valid value of that type. The
normalized value is permuted, so a number gets the same pseudonym regardless of how it is punctuated.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from string import ascii_lowercase, ascii_uppercase, digits

from tallyboard.llm.feistel import FeistelCipher

# Dates are permuted within this range. Dates outside it are left unchanged.
FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()

MONTHS = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = (
    "(?i:" + "|".join(f"{name[:3]}(?:{name[3:]})?" for name in MONTHS) + ")"
)

# English ordinal suffixes by day of month. All other days use "th".
ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
_ORDINAL_SUFFIX_PATTERN = r"(?<=\d)(?:st|nd|rd|th)"
_DAY_PATTERN = rf"\d\d?(?:{_ORDINAL_SUFFIX_PATTERN})?"
_DATE_FIELD_PATTERN = r"\d+|[A-Za-z]{3,}"

# Lowercase Latin-1 letters that have a Latin-1 uppercase form, and all non-ASCII Latin-1 letters as regex ranges.
ACCENTED_LETTERS = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
LATIN_LETTERS = "À-ÖØ-öø-ÿ"

# Valid area numbers for a US Social Security number.
SSN_AREAS = [area for area in range(1, 900) if area != 666]


@dataclass(frozen=True)
class PiiType:
    """The detection pattern and pseudonym function for one type of PII."""

    pattern: str
    pseudonym: Callable[[str, FeistelCipher], str | None]


def _extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def _replace_symbols(text: str, symbols: Iterable[str], pattern: str = r"\d") -> str:
    """Replace each match of `pattern` in `text` (each digit by default) with the next item from `symbols`."""
    replacements = iter(symbols)
    return re.sub(pattern, lambda _: next(replacements), text)


def compute_luhn_check_digit(payload: str) -> str:
    """Return the Luhn check digit to append to a partial card number."""
    total = sum(
        sum(divmod(int(digit) * (2 - position % 2), 10))
        for position, digit in enumerate(reversed(payload))
    )
    return str(-total % 10)


def _pseudonymize_card(text: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a card number, preserving the first digit, which identifies the card network."""
    number = _extract_digits(text)
    if compute_luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + cipher.permute_symbols(
        number[1:-1], [digits], f"card {number[0]}"
    )
    return _replace_symbols(text, payload + compute_luhn_check_digit(payload))


def compute_iban_check_digits(country: str, account: str) -> str:
    """Return the two check digits of an international bank account number (IBAN)."""
    return f"{98 - int(''.join(str(int(symbol, 36)) for symbol in f'{account}{country}00')) % 97:02d}"


def _pseudonymize_iban(text: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IBAN, preserving the country code."""
    compact = text.replace(" ", "")
    country, account = compact[:2], compact[4:]
    if len(compact) < 15:
        return None
    if compute_iban_check_digits(country, account) != compact[2:4]:
        # The last group may be an unrelated word that follows the IBAN, so retry without it.
        prefix, separator, last_group = text.rpartition(" ")
        prefix_pseudonym = _pseudonymize_iban(prefix, cipher)
        return prefix_pseudonym and prefix_pseudonym + separator + last_group
    account = cipher.permute_symbols(
        account, [digits, ascii_uppercase], f"iban {country}"
    )
    return _replace_symbols(
        text, country + compute_iban_check_digits(country, account) + account, r"\w"
    )


def _pseudonymize_ssn(text: str, cipher: FeistelCipher) -> str | None:
    area, group, serial = map(int, text.split("-"))
    if area not in SSN_AREAS or not group or not serial:
        return None
    value = (SSN_AREAS.index(area) * 99 + group - 1) * 9999 + serial - 1
    value, serial = divmod(
        cipher.permute(value, len(SSN_AREAS) * 99 * 9999, "ssn"), 9999
    )
    return f"{SSN_AREAS[value // 99]:03d}-{value % 99 + 1:02d}-{serial + 1:04d}"


def _pseudonymize_phone(text: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a phone number, preserving country code 1 or the first two digits of other international numbers.

    A number maps to the same pseudonym with or without country code 1.
    """
    number = _extract_digits(text)
    is_international = text.startswith("+") and not number.startswith("1")
    if not (8 <= len(number) <= 15 if is_international else len(number) in (10, 11)):
        return None
    prefix_len = 2 if is_international else len(number) - 10
    region = number[:prefix_len] if is_international else "1"
    return _replace_symbols(
        text,
        number[:prefix_len]
        + cipher.permute_symbols(number[prefix_len:], [digits], f"phone {region}"),
    )


def _pseudonymize_ip_address(text: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    parts = text.split(".")
    ranges = [
        (range(10), range(10, 100), range(100, 256))[len(part) - 1] for part in parts
    ]
    if not all(int(part) in allowed for part, allowed in zip(parts, ranges)):
        return None
    alphabets = ["".join(map(chr, allowed)) for allowed in set(ranges)]
    octets = cipher.permute_symbols(
        "".join(chr(int(part)) for part in parts), alphabets, "ip address"
    )
    return ".".join(str(ord(octet)) for octet in octets)


def _pseudonymize_date(text: str, cipher: FeistelCipher) -> str | None:
    """Pseudonymize a date, preserving its format where possible.

    Dates with slashes or dashes and a trailing year are parsed month-first, unless only day-first is valid.
    Their pseudonyms stay day-first only if they would be parsed that way, so each maps back to a single date.
    """
    fields = re.findall(_DATE_FIELD_PATTERN, text)
    ambiguous_order = re.fullmatch(r"(?:\d\d?[/-]){2}\d{4}", text)
    month_first = fields[0].isalpha() or ambiguous_order and int(fields[0]) <= 12
    order = (
        "ymd"
        if len(_extract_digits(fields[0])) == 4
        else "mdy" if month_first else "dmy"
    )
    parts = dict(zip(order, fields))
    has_month_name = parts["m"].isalpha()
    month = (
        [name[:3] for name in MONTHS].index(parts["m"][:3].title()) + 1
        if has_month_name
        else int(parts["m"])
    )
    try:
        ordinal = date(int(parts["y"]), month, int(parts["d"])).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= ordinal <= LAST_DAY:
        return None
    new_date = date.fromordinal(
        FIRST_DAY
        + cipher.permute(ordinal - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, "date")
    )
    if ambiguous_order and new_date.day <= 12:
        order = "mdy"
    new_parts = {
        "y": str(new_date.year),
        "m": (
            _format_month_name(new_date.month, like=parts["m"])
            if has_month_name
            else str(new_date.month).zfill(len(parts["m"]))
        ),
        "d": str(new_date.day).zfill(1 if " " in text else len(parts["d"])),
    }
    new_text = _replace_symbols(
        text, [new_parts[field] for field in order], _DATE_FIELD_PATTERN
    )
    return re.sub(
        _ORDINAL_SUFFIX_PATTERN, ORDINAL_SUFFIXES.get(new_date.day, "th"), new_text
    )


def _format_month_name(month: int, like: str) -> str:
    """Return the month's name, matching the abbreviation and letter case of `like`."""
    name = MONTHS[month - 1] if like.title() in MONTHS else MONTHS[month - 1][:3]
    return name.upper() if like.isupper() else name.lower() if like.islower() else name


def _pseudonymize_email(text: str, cipher: FeistelCipher) -> str:
    """Pseudonymize an email address, preserving the domain and letter case.

    Addresses that differ only in case get pseudonyms that differ only in case.
    """
    local_part, _, domain = text.partition("@")
    permuted = cipher.permute_symbols(
        local_part.lower(),
        [digits, ascii_lowercase, ACCENTED_LETTERS],
        f"email {domain.lower()}",
    )
    return (
        "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(local_part, permuted)
        )
        + "@"
        + domain
    )


def _build_number_pattern(*alternatives: str) -> str:
    """Build a regex for values that may start a range but must not be part of a longer dotted or dashed number."""
    value_pattern = f"(?:{'|'.join(alternatives)})"
    return (
        rf"(?<!\d[.\-/]){value_pattern}(?:(?![.\-]\d)|(?=-{value_pattern}(?![.\-]?\d)))"
    )


# Order matters: if several types match at the same position, the first valid one is used.
PII_TYPES = {
    "email": PiiType(
        rf"[A-Za-z0-9{LATIN_LETTERS}][\w{LATIN_LETTERS}.%+-]{{0,63}}+"
        r"@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "iban": PiiType(
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)",
        _pseudonymize_iban,
    ),
    "card": PiiType(
        _build_number_pattern(
            r"[2-6]\d{12,18}",
            r"[7-9]\d{15}",
            r"1\d{14}",  # Airline cards. Lengths of 13, 16 or 19 digits would match Unix timestamps.
            r"[2-9]\d{3}(?:[ -]\d{4}){3}",
            r"3\d{3}[ -]\d{6}[ -]\d{4,5}",
        ),
        _pseudonymize_card,
    ),
    "ssn": PiiType(_build_number_pattern(r"\d{3}-\d\d-\d{4}"), _pseudonymize_ssn),
    "ip_address": PiiType(
        _build_number_pattern(r"\d{1,3}(?:\.\d{1,3}){3}"), _pseudonymize_ip_address
    ),
    "date": PiiType(
        _build_number_pattern(
            r"\d{4}(?:-\d\d-|/\d\d/)\d\d",
            r"\d\d?(?:/\d\d?/|-\d\d?-|\.\d\d?\.)\d{4}",
            rf"{_MONTH_PATTERN}\.? {_DAY_PATTERN},? \d{{4}}",
            rf"{_DAY_PATTERN}(?: {_MONTH_PATTERN},? |-{_MONTH_PATTERN}-)\d{{4}}",
        ),
        _pseudonymize_date,
    ),
    "phone": PiiType(
        _build_number_pattern(
            r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
            r"\+1\d{10}",
            r"\+[2-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}",
        ),
        _pseudonymize_phone,
    ),
}
