"""Validation and decoding of PESEL national IDs and payment card numbers (ISO/IEC 7812).

Inputs are strings and are not trimmed or padded. Each is parsed to an integer, since integer
arithmetic is several times faster than extracting each digit as a substring. The transformations
in ``operators.identifiers`` ensure that parsing happens once per row.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName, as_column
from tallyard.functions.parsing import is_full_match

PESEL_PATTERN = "[0-9]{11}"
CARD_PATTERN = "[0-9]{12,19}"

# Weights of the eleven PESEL digits; the weighted sum of a valid number ends in 0.
PESEL_WEIGHTS = (1, 3, 7, 9, 1, 3, 7, 9, 1, 3, 1)

# The centuries that PESEL encodes by adding 0, 20, 40, 60 and 80 to the month.
PESEL_CENTURIES = (1900, 2000, 2100, 2200, 1800)

# Inclusive prefix ranges for each card network.
NETWORK_PREFIXES = (
    ("visa", "4", "4"),
    ("mastercard", "51", "55"),
    ("mastercard", "2221", "2720"),
    ("amex", "34", "34"),
    ("amex", "37", "37"),
    ("discover", "6011", "6011"),
    ("discover", "644", "649"),
    ("discover", "65", "65"),
)

# A card number can overflow 64 bits, so it is split into a head and a tail of this many digits.
_CARD_TAIL_DIGITS = 10


def _drop_trailing_digits(value: Column, count: int) -> Column:
    """Drop the last ``count`` digits of ``value``. The result modulo 10 is the preceding digit."""
    return F.call_function("div", value, F.lit(10**count))


def parse_pesel(number: ColumnOrName) -> Column:
    """Parse a string of exactly 11 ASCII digits to an integer; return null otherwise."""
    return F.when(
        is_full_match(number, PESEL_PATTERN), as_column(number).cast("bigint")
    )


def is_pesel_checksum_valid(value: Column) -> Column:
    """Check that a ``parse_pesel`` result has a valid checksum. Never returns null."""
    terms = (
        _drop_trailing_digits(value, pos) * weight
        for pos, weight in enumerate(reversed(PESEL_WEIGHTS))
    )
    return (reduce(add, terms) % 10).eqNullSafe(0)


def is_valid_pesel(number: ColumnOrName) -> Column:
    """Check that the string is 11 ASCII digits with a valid checksum. Never returns null."""
    return is_pesel_checksum_valid(parse_pesel(number))


def parse_card_number(number: ColumnOrName) -> tuple[Column, Column]:
    """Parse 12 to 19 ASCII digits into ``(head, tail)`` integers; return two nulls otherwise."""
    digits = F.when(is_full_match(number, CARD_PATTERN), as_column(number))
    head = F.substring(digits, 1, F.length(digits) - _CARD_TAIL_DIGITS).cast("bigint")
    return head, F.substring(digits, -_CARD_TAIL_DIGITS, _CARD_TAIL_DIGITS).cast(
        "bigint"
    )


def is_luhn_valid(head: Column, tail: Column) -> Column:
    """Check that a ``parse_card_number`` result has a valid Luhn checksum. Never returns null."""
    terms = []
    for part in (head, tail):
        for pos in range(0, _CARD_TAIL_DIGITS, 2):
            # Luhn sums the digits of each doubled value: modulo 10, the value plus its tens digit.
            doubled = _drop_trailing_digits(part, pos + 1) % 10 * 2
            terms += [
                _drop_trailing_digits(part, pos),
                doubled,
                _drop_trailing_digits(doubled, 1),
            ]
    return (reduce(add, terms) % 10).eqNullSafe(0)


def is_valid_card(number: ColumnOrName) -> Column:
    """Check for 12 to 19 ASCII digits with a valid Luhn checksum. Never returns null."""
    return is_luhn_valid(*parse_card_number(number))


def pesel_validation_status(number: ColumnOrName) -> Column:
    """Classify a PESEL as 'valid', 'missing', 'not_digits', 'wrong_length' or 'bad_checksum'."""
    return _validation_status(as_column(number), PESEL_PATTERN, is_valid_pesel(number))


def card_validation_status(number: ColumnOrName) -> Column:
    """Classify a card as 'valid', 'missing', 'not_digits', 'wrong_length' or 'bad_checksum'."""
    return _validation_status(as_column(number), CARD_PATTERN, is_valid_card(number))


def _validation_status(number: Column, pattern: str, is_valid: Column) -> Column:
    return (
        F.when(is_valid, "valid")
        .when(number.isNull() | (number == ""), "missing")
        .when(~is_full_match(number, "[0-9]+"), "not_digits")
        .when(~is_full_match(number, pattern), "wrong_length")
        .otherwise("bad_checksum")
    )


def pesel_birth_date(value: Column) -> Column:
    """Decode the birth date in the first six digits of a parsed PESEL; null for an invalid date."""
    year, encoded_month, day = (
        _drop_trailing_digits(value, count) % 100 for count in (9, 7, 5)
    )
    century = F.get(F.lit(list(PESEL_CENTURIES)), (encoded_month / 20).cast("int"))
    dash = F.lit("-")
    return F.concat(century + year, dash, encoded_month % 20, dash, day).try_cast(
        "date"
    )


def pesel_sex(value: Column) -> Column:
    """Return 'M' if the tenth digit of a ``parse_pesel`` result is odd, otherwise 'F'."""
    return F.when(_drop_trailing_digits(value, 1) % 2 == 1, "M").otherwise("F")


def card_network(number: ColumnOrName) -> Column:
    """Return the card network for the number's prefix, or 'other'. Does not run the Luhn check."""
    candidates = (
        F.when(F.substring(number, 1, len(low)).between(low, high), network)
        for network, low, high in NETWORK_PREFIXES
    )
    return F.coalesce(*candidates, F.lit("other"))
