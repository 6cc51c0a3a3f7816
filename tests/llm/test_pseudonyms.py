"""Tests for PII pseudonymization. All keys, numbers and addresses are synthetic."""

import re
from datetime import date, datetime
from ipaddress import ip_address

import pytest

from tallyboard.llm.feistel import FeistelCipher
from tallyboard.llm.pseudonyms import Pseudonymizer, pseudonymize
from tests.llm.samples import EDGE_CASE_TEXTS, documents
from tests.support import collect_rows

KEY = b"a key made up for the tests"

PII_VALUES = [
    ("card", "4111111111111111"),
    ("card", "4111 1111 1111 1111"),
    ("card", "3782-822463-10005"),
    ("card", "9792 0000 0000 0011"),
    ("card", "122000000000003"),
    ("iban", "GB82WEST12345698765432"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("ssn", "078-05-1120"),
    ("phone", "+1 (136) 555-0147"),
    ("phone", "136.555.0147"),
    ("phone", "+44 20 7946 0958"),
    ("ip_address", "192.0.2.55"),
    ("date", "1984-02-29"),
    ("date", "29.02.1984"),
    ("date", "02/29/1984"),
    ("date", "02-29-1984"),
    ("date", "28-FEB-1984"),
    ("email", "Pat.Doe84@mail3.example.com"),
]

NON_PII_TEXT = (
    "card 4111111111111112, iban GB83WEST12345698765432, ssn 666-05-1120, host 192.0.2.256, version 1.2.3.4.5, "
    "2023-02-29, 1066-10-14, pi 3.4111111111111111, id a4111111111111111, 2.0, 12345, @handle and user@localhost, "
    "part 7-1984-02-29, part 1984-02-29-7, build 192.0.2.55-3, at 1700000000004 ms"
)


def rewritten(text, **options):
    return Pseudonymizer(options.pop("key", KEY), **options).rewrite(text)[0]


def shape(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.mark.parametrize("bound", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_invertible_permutation(bound):
    permuted = [
        FeistelCipher(KEY).permute(value, bound, "tweak") for value in range(bound)
    ]
    assert sorted(permuted) == [
        FeistelCipher(KEY, inverse=True).permute(value, bound, "tweak")
        for value in permuted
    ]
    assert len(set(permuted)) == bound


@pytest.mark.parametrize(("kind", "value"), PII_VALUES)
def test_pseudonym_is_format_preserving_key_dependent_and_reversible(kind, value):
    text, spans = Pseudonymizer(KEY).rewrite(f"é😀 see {value}!! ok.")
    assert spans == [(kind, 7, 7 + len(value))]
    assert value not in text and shape(text) == shape(f"é😀 see {value}!! ok.")
    assert rewritten(value) == text[7:-6] != rewritten(value, key=KEY[::-1])
    assert rewritten(rewritten(value), restore=True) == value


def test_pseudonyms_are_valid_values():
    card_digits = [int(digit) for digit in rewritten("4111111111111111")]
    assert (
        sum(card_digits[1::2])
        + sum(2 * digit - 9 * (digit > 4) for digit in card_digits[::2])
    ) % 10 == 0
    iban = rewritten("GB82WEST12345698765432")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert all(ip_address(rewritten(f"203.0.113.{host}")) for host in range(256))
    assert (
        len(
            {
                date.fromisoformat(rewritten(f"2024-01-{day:02d}"))
                for day in range(1, 32)
            }
        )
        == 31
    )


def test_pseudonyms_are_consistent_across_formats():
    assert extract_digits(rewritten("4111-1111-1111-1111")) == rewritten(
        "4111111111111111"
    )
    assert extract_digits(rewritten("+1 (136) 555-0147"))[1:] == extract_digits(
        rewritten("136-555-0147")
    )
    assert rewritten("PAT@EXAMPLE.COM").lower() == rewritten("pat@example.com")
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "February 29, 1984": "%B %d, %Y",
        "29 Feb 1984": "%d %b %Y",
    }
    assert (
        len(
            {
                datetime.strptime(rewritten(text), fmt)
                for text, fmt in date_formats.items()
            }
        )
        == 1
    )
    assert rewritten("1984-02-29T10:30:00Z") == rewritten("1984-02-29") + "T10:30:00Z"


@pytest.mark.parametrize("joiner", ["-", "/"])
@pytest.mark.parametrize(
    "ends",
    [
        ("1984-02-29", "1985-03-01"),
        ("29.02.1984", "01.03.1985"),
        ("192.0.2.1", "192.0.2.99"),
        ("136-555-0147", "136-555-0148"),
    ],
)
def test_replaces_both_ends_of_range(ends, joiner):
    pseudonymized = rewritten(joiner.join(ends))
    assert pseudonymized == joiner.join(map(rewritten, ends))
    assert rewritten(pseudonymized, restore=True) == joiner.join(ends)


def test_day_first_dates_round_trip_to_same_date():
    for day in range(13, 32):
        assert rewritten(rewritten(f"{day}/01/1984"), restore=True) in (
            f"{day}/01/1984",
            f"01/{day}/1984",
        )


def test_ordinal_suffix_matches_pseudonymized_day():
    suffixes = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}
    for year in range(1900, 2100):
        new_date = date.fromisoformat(rewritten(f"{year}-03-01"))
        assert (
            rewritten(f"March 1st, {year}")
            == f"{new_date:%B} {new_date.day}{suffixes.get(new_date.day, 'th')}, {new_date.year}"
        )


def test_replaces_entire_email_with_accented_local_part():
    address = "Émile.josé@example.com"
    pseudonymized, spans = Pseudonymizer(KEY).rewrite(address)
    assert (
        spans == [("email", 0, len(address))]
        and "mile" not in pseudonymized
        and "jos" not in pseudonymized
    )
    assert rewritten(pseudonymized, restore=True) == address


def test_skips_invalid_values_and_unselected_kinds_and_rejects_short_key():
    assert rewritten(NON_PII_TEXT) == NON_PII_TEXT
    assert rewritten("1984-02-29", kinds=["card"]) == "1984-02-29"
    with pytest.raises(ValueError, match="key"):
        Pseudonymizer(b"short")


def test_dataframe_pseudonymization_covers_full_text_and_is_reversible(spark):
    pii_text = " ".join(value for _, value in PII_VALUES)
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, "7" * 20_000, f"{EDGE_CASE_TEXTS[-1]} {pii_text}"]
        ),
        *[(None, pii_text)] * 2,
    ]
    pseudonymized_df = pseudonymize(documents(spark, rows), KEY)
    *clean_rows, long_row, first_duplicate, second_duplicate = collect_rows(
        pseudonymized_df.selectExpr("doc_id", "text", "pii.kind", "key")
    )
    assert clean_rows == [(*row, [], "theirs") for row in rows[:-3]]
    assert first_duplicate == second_duplicate and long_row[1].endswith(
        first_duplicate[1]
    )
    assert long_row[2] == [kind for kind, _ in PII_VALUES]
    assert (
        collect_rows(
            pseudonymize(pseudonymized_df, KEY, restore=True), "doc_id", "text"
        )
        == rows
    )
    assert pseudonymize(documents(spark, []), KEY).collect() == []
