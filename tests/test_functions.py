"""Test column expressions against fixed cases and plain Python. All identifiers are synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyard.functions import dates, identifiers, numbers, parsing
from tallyard.sources.files import literal_table

few_examples = settings(max_examples=15, deadline=None, database=None, derandomize=True)


def evaluate(spark, expression, schema, inputs):
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        value
        for (value,) in literal_table(spark, rows, schema).select(expression).collect()
    ]


def assert_cases(spark, expression, schema, cases):
    assert dict(zip(cases, evaluate(spark, expression, schema, cases))) == cases


def test_pesel_validation_status(spark):
    cases = {
        "93032703296": "valid",
        "44051401359": "valid",
        "02270803624": "valid",
        "90023012340": "valid",
        "00000000000": "valid",
        "00000000001": "bad_checksum",
        "11111111111": "bad_checksum",
        "12345": "wrong_length",
        "8001011234X": "not_digits",
        "44051401359\n": "not_digits",
        "": "missing",
        None: "missing",
    }
    assert_cases(spark, identifiers.pesel_validation_status("n"), "n string", cases)


def test_pesel_birth_date_in_every_century(spark):
    cases = {
        "99923100007": date(1899, 12, 31),
        "44051401359": date(1944, 5, 14),
        "00222900009": date(2000, 2, 29),
        "01410100000": date(2101, 1, 1),
        "00610100004": date(2200, 1, 1),
        "00022900003": None,
        "90130100000": None,
        "90200100000": None,
        "unknown": None,
    }
    birth_date = identifiers.pesel_birth_date(identifiers.parse_pesel("n"))
    assert_cases(spark, birth_date, "n string", cases)


def test_checksums_match_python_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("0123456789", k=rng.randrange(10, 21))) for _ in range(4000)
    ]

    def check_luhn(text):
        doubled = "".join(str(2 * int(digit)) for digit in text[-2::-2])
        return 12 <= len(text) <= 19 and sum(map(int, doubled + text[::-2])) % 10 == 0

    def check_pesel(text):
        weighted_sum = sum(
            int(digit) * int(weight) for digit, weight in zip(text, "13791379131")
        )
        return len(text) == 11 and weighted_sum % 10 == 0

    assert_cases(
        spark,
        identifiers.is_valid_card("n"),
        "n string",
        {n: check_luhn(n) for n in texts},
    )
    assert_cases(
        spark,
        identifiers.is_valid_pesel("n"),
        "n string",
        {n: check_pesel(n) for n in texts},
    )


def test_checksums_detect_single_digit_errors(spark):
    for validator, valid_id in (
        (identifiers.is_valid_pesel, "44051401359"),
        (identifiers.is_valid_card, "378282246310005"),
    ):
        variants = {
            valid_id[:i] + digit + valid_id[i + 1 :]
            for i in range(len(valid_id))
            for digit in "0123456789"
        }
        assert_cases(
            spark,
            validator("n"),
            "n string",
            {text: text == valid_id for text in variants},
        )


def test_card_network_prefix_boundaries(spark):
    networks = {
        "visa": "4000 4999",
        "mastercard": "5100 5599 2221 2720",
        "amex": "3400 3799",
        "discover": "6011 6440 6499 6500",
        "other": "5099 5600 2220 2721 3500 6012 6439 6600 0400",
    }
    cases = {
        prefix + "0" * 8: name
        for name, prefixes in networks.items()
        for prefix in prefixes.split()
    }
    assert_cases(spark, identifiers.card_network("n"), "n string", cases)


def test_elapsed_months(spark):
    cases = {
        (
            datetime(2019, 1, 1, 0, 0, 18),
            datetime(2020, 6, 21, 12, 13, 37),
        ): 17.66158864,
        (datetime(1996, 10, 30), datetime(1997, 2, 28, 10, 30)): 3.94959677,
        (datetime(2000, 1, 31, 8), datetime(2000, 2, 29, 20)): 1.0,
        (datetime(2020, 3, 7, 12), datetime(2020, 3, 8, 12)): 0.03225806,
        (None, datetime(2020, 1, 1)): None,
    }
    assert_cases(
        spark, dates.elapsed_months("a", "b"), "a timestamp_ntz, b timestamp_ntz", cases
    )


def test_age_in_calendar_and_completed_years(spark):
    cases = {
        (date(2020, 1, 1), date(1999, 12, 31)): [21, 20],
        (date(2021, 2, 28), date(2000, 2, 29)): [21, 20],
        (date(2021, 3, 1), date(2000, 2, 29)): [21, 21],
        (date(2020, 1, 1), date(2022, 6, 1)): [-2, -3],
    }
    ages = F.array(
        dates.age_years("ts", "dob"), dates.age_years("ts", "dob", exact=True)
    )
    assert_cases(spark, ages, "ts date, dob date", cases)


def test_miles_to_km_rounds_half_away_from_zero(spark):
    cases = {miles + 0.5: (161 * miles + 81) / 100 for miles in range(3000)}
    cases |= {-0.5: -0.81, None: None}
    assert_cases(spark, numbers.miles_to_km("miles"), "miles double", cases)


def test_percentages_round_half_to_even(spark):
    cases = {
        0.5: "50.00",
        0.00123: "0.12",
        0.12345: "12.34",
        0.12355: "12.36",
        12.5: "1,250.00",
        1e13: "1,000,000,000,000,000.00",
        None: None,
    }
    assert_cases(spark, numbers.percent_text("share"), "share double", cases)


def test_sum_money_avoids_floating_point_precision_loss(spark):
    amounts_df = spark.range(0, 100_001, numPartitions=1).select(
        F.when(F.col("id") == 0, 1e12).otherwise(0.01).alias("amt")
    )
    exact_sum, float_sum = amounts_df.agg(
        numbers.sum_money("amt"), F.round(F.sum("amt"), 2)
    ).first()
    assert exact_sum == 1e12 + 1000 != float_sum


@few_examples
@given(st.lists(st.lists(st.text('",\\ aé\U00020bb7'), min_size=2), min_size=10))
def test_parse_csv_line_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    lines = buffer.getvalue().splitlines()
    assert (
        evaluate(spark, parsing.parse_csv_line("line"), "line string", lines) == records
    )


@few_examples
@given(
    st.dictionaries(st.text(), st.text() | st.none()),
    st.sampled_from(["]", "}", ",{}", " x", ",{}]"]),
)
def test_parse_json_object_rejects_truncated_or_trailing_input(spark, record, suffix):
    body = json.dumps(record)
    malformed = [body + suffix, *(body[:length] for length in range(len(body)))]
    parsed = evaluate(
        spark, parsing.parse_json_object("body"), "body string", [body, *malformed]
    )
    assert parsed == [record, *[None] * len(malformed)]


def test_parse_json_object_preserves_numeric_literals(spark):
    cases = {
        '{"a": 48123456789.0, "b":555.0100 , "c":1e400}': {
            "a": "48123456789.0",
            "b": "555.0100",
            "c": "1e400",
        },
        '{"a": [1.50, {"b": -0, "c": "2.50"}], "d": 7}': {
            "a": '[1.50,{"b":-0,"c":"2.50"}]',
            "d": "7",
        },
        r'{"a": "x: 1.0, <\" 2.0}", "b": 1E+2}': {"a": 'x: 1.0, <" 2.0}', "b": "1E+2"},
        '{"a": 1.0, "b": 01}': None,
        '{"a": 1.0, 2: 3}': None,
        '{"a": 1.}': None,
    }
    assert_cases(spark, parsing.parse_json_object("body"), "body string", cases)
