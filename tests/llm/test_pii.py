"""Tests for PII detection: base spans vs. reference regexes, and boosted trees on held-out texts.

All names, numbers, addresses and keys in this file are synthetic test data.
"""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyard.llm.boosting import fit_trees, predict
from tallyard.llm.pii import (
    default_detector,
    redact_personal_data,
    redact_pii,
    train_detector,
)
from tallyard.llm.pii_examples import generate_examples
from tallyard.llm.pii_spans import (
    _CANDIDATE_PATTERNS,
    BASE_KINDS,
    find_base_spans,
    find_candidate_spans,
    sort_spans,
)
from tallyard.llm.reports import personal_data_report
from tallyard.sources.files import literal_table
from tests.llm.corpus import make_documents_df, generate_text, sample_rows

TEXT_FRAGMENTS = [
    "a",
    "b.c",
    "@",
    ".",
    "_",
    "-",
    " ",
    "+",
    "(",
    "1",
    "0255.",
    "256",
    "1.2.",
    "4111111111111111",
    "48123",
]


def find_strict_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_card_number(value):
        digits = extract_digits(value)[::-1]
        luhn_sum = sum(digits[::2]) + sum(sum(divmod(2 * n, 10)) for n in digits[1::2])
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0

    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (r"[0-9]+(\.[0-9]+){3}", lambda value: max(map(int, value.split("."))) <= 255),
        (r"[0-9]([ -]?[0-9])+", is_card_number),
        (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    ]
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in zip(BASE_KINDS, rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(max_examples=1000)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_base_spans_match_reference_regexes(text):
    assert sort_spans(find_base_spans(text)) == find_strict_spans(text)


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)
    trees = fit_trees(features[:2000], labels[:2000].astype(float))
    assert np.mean((predict(trees, features[2000:]) > 0) == labels[2000:]) > 0.96


def test_precision_and_recall_on_unseen_examples():
    texts, annotations = zip(*generate_examples(600, seed=1))

    def get_positions(spans_by_text):
        return {
            (n, i)
            for n, spans in enumerate(spans_by_text)
            for span in spans
            for i in range(*span[1:3])
        }

    predicted = get_positions(default_detector().find(texts))
    expected = get_positions(annotations)
    assert len(predicted & expected) > 0.97 * max(len(predicted), len(expected))


# These names, keys and addresses are synthetic test data.
@pytest.mark.parametrize(
    ("form", "kind", "value"),
    [
        ("name: {}", "name", "Alba Quince"),
        ('name="{}"', "name", "Alba Quince"),
        ("dear {}", "name", "Alba Quince"),
        ("token: {}", "secret", "9f86d081884c7d65"),
        ("PASSWORD: {}", "secret", "Hunter2024"),
        ("write to {}", "email", "ann at example [dot] org"),
    ],
)
def test_detects_value_after_context_keyword_regardless_of_other_text(
    form, kind, value
):
    text = form.format(value)
    for spans in default_detector().find([text, f"{text}\nDr x = y [at]"]):
        assert [
            (span_kind, text[start:end]) for span_kind, start, end, *_ in spans
        ] == [(kind, value)]


def test_candidate_spans_match_exhaustive_regex_scan():
    # These values are synthetic test data.
    texts = [
        "a[at)b.org",
        "ann at example.org",
        "key 'abc123'",
        "٠٢٠٧٩٤٦٠٩٥",
        "Éva Ödön",
    ]
    for text in texts + [text for text, _ in generate_examples(500, seed=2)]:
        expected = {
            (k, *m.span(1))
            for k, _, pattern in _CANDIDATE_PATTERNS
            for m in pattern.finditer(text)
        }
        assert find_candidate_spans(text) == sorted(expected)


def test_context_disambiguates_pii_from_similar_values(spark):
    redactions = {
        "Please call 0207946095 after six.": "Please call [PHONE] after six.",
        "Your order 0207946095 has shipped.": None,
        "She was born on 1984-03-12 in Lyon.": "She was born on [BIRTH_DATE] in Lyon.",
        "The treaty was signed on 1984-03-12.": None,
        'token = "9f86d081884c7d659a2feaa0c55ad015"': 'token = "[SECRET]"',
        "log in with password=Hunter2024 now": "log in with password=[SECRET] now",
        'set colour="turquoise" and pad=________': None,
        "Fixed in commit 9f86d081884c7d659a2feaa0c55ad015.": None,
        "Ask Dr. Alba Quince about New York.": "Ask Dr. [NAME] about New York.",
        "Write to ann [at] example [dot] org or bo@example.org": "Write to [EMAIL] or [EMAIL]",
        "Pay into GB82 WEST 1234 5698 7654 32 today.": "Pay into [IBAN] today.",
        "so +1 (202) 555-0143 4111111111111111 it": "so [PHONE] [CARD] it",
        "Pi is 3.14159265358979 and 12:30:45 is a time.": None,
        "a" * 10**6 + " " + "7" * 10**5: None,
    }
    redacted_rows = redact_personal_data(
        make_documents_df(spark, list(enumerate(redactions)))
    ).collect()
    for row in redacted_rows:
        assert row.redacted_text == (redactions[row.text] or row.text)


def test_redact_pii_overwrites_text_and_length_columns(spark):
    rows = [("é a@b.example", 13, "x"), ("clean", 99, "y"), (None, None, None)]
    docs_df = literal_table(spark, rows, "text string, n_chars bigint, spans string")
    assert redact_pii(docs_df, length_col="n_chars").collect() == [
        ("é [EMAIL]", 9, "x"),
        *rows[1:],
    ]


def test_detector_learns_from_annotations(spark):
    positives = [
        (f"order {10**9 + n} {generate_text(n, 5)}", [("phone", 6, 16)])
        for n in range(100)
    ]
    negatives = [(f"phone {10**9 + n} {generate_text(n, 5)}", None) for n in range(100)]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    detector = train_detector(
        spark.createDataFrame([*positives, *negatives, (None, None)], schema)
    )
    assert list(
        map(len, detector.find(["order 1000000777 x", "phone 1000000777 x"]))
    ) == [1, 0]
    untrained_detector = train_detector(spark.createDataFrame([], schema))
    assert untrained_detector.find(["call 1000000777, 192.0.2.1"]) == [
        [("ip", 17, 26, True, 1.0)]
    ]


def test_personal_data_report_on_sample_data(spark, larger_dir):
    texts = dict(sample_rows(larger_dir))
    rows = personal_data_report(spark, larger_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = find_strict_spans(texts[row.doc_id])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in BASE_KINDS
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])
