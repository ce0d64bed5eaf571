"""Detect and redact personally identifiable information (PII).

Strict patterns match unambiguous PII. Loose patterns generate overlapping candidates, which boosted
trees score by format and context before a calibrated per-kind threshold is applied. The detector
is only a few kilobytes and is serialized with the tasks, so no shuffle is needed.
"""

from collections.abc import Sequence
from functools import cache, partial
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyard.llm.boosting import fit_trees, predict
from tallyard.llm.frames import (
    nest_columns,
    expand_struct,
    make_text_udf,
    unnest_columns,
)
from tallyard.llm.logistic import fit_logistic, sigmoid
from tallyard.llm.pii_examples import generate_examples
from tallyard.llm.pii_spans import (
    KINDS,
    Span,
    find_base_spans,
    find_candidate_spans,
    sort_spans,
    extract_span_features,
)

_RESULT_SCHEMA = """
    spans array<struct<kind: string, start: int, end: int, base: boolean, probability: double>>,
    redacted_text string"""
_SCORING_BATCH_SIZE = 10_000


class PiiDetector:
    """A boosted-tree classifier for candidate spans, trained on texts with labeled PII spans.

    Every fourth text is held out to calibrate the scores. Each kind's threshold is the lowest
    probability, starting at 0.5, at which its held-out candidates reach ``min_precision``.
    """

    def __init__(
        self,
        examples: Sequence[tuple[str, Sequence[Span]]],
        min_precision: float = 0.97,
    ):
        features, labels, _ = _build_training_data(
            [example for i, example in enumerate(examples) if i % 4]
        )
        self.trees = fit_trees(features, labels)
        features, labels, kinds = _build_training_data(examples[::4])
        self.calibration = fit_logistic(predict(self.trees, features)[:, None], labels)
        probs = self.probabilities(features)
        self.thresholds = {
            kind: _select_threshold(
                probs[kinds == kind], labels[kinds == kind], min_precision
            )
            for kind in KINDS
        }

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated PII probability for each row of candidate features."""
        return sigmoid(self.calibration(predict(self.trees, features)[:, None]))

    def find(self, texts: Sequence[str]) -> list[list[tuple]]:
        """Return the sorted ``(kind, start, end, base, probability)`` spans for each text."""
        candidates = (
            (i, span)
            for i, text in enumerate(texts)
            for span in find_candidate_spans(text)
        )
        accepted = [[] for _ in texts]
        while batch := list(islice(candidates, _SCORING_BATCH_SIZE)):
            features = np.array(
                [extract_span_features(texts[i], span) for i, span in batch], float
            )
            for (i, span), prob in zip(batch, self.probabilities(features).tolist()):
                if prob >= self.thresholds[span.kind]:
                    accepted[i].append((prob, span))
        return [
            _select_spans(text, scored_spans)
            for text, scored_spans in zip(texts, accepted)
        ]


@cache
def default_detector() -> PiiDetector:
    """Return the default detector, trained deterministically on synthetic examples."""
    return PiiDetector(generate_examples())


def train_detector(annotated_df: DataFrame, max_examples: int = 20_000) -> PiiDetector:
    """Fit on at most ``max_examples`` rows of ``(text, spans)``; a span has kind, start and end."""
    examples_df = (
        annotated_df.select("text", "spans")
        .filter(F.col("text").isNotNull())
        .distinct()
    )
    sample = (
        examples_df.orderBy(F.xxhash64("text", "spans")).limit(max_examples).collect()
    )
    return PiiDetector(
        [
            (text, [Span(s.kind, s.start, s.end) for s in spans or ()])
            for text, spans in sample
        ]
    )


def redact_personal_data(
    documents: DataFrame, detector: PiiDetector | None = None, text_col: str = "text"
) -> DataFrame:
    """Add the detected PII ``spans`` and the ``redacted_text`` to each row.

    A span has a kind, half-open code point offsets, a ``base`` flag for strict pattern matches, and
    a probability. Base spans are always kept. Overlapping candidates are resolved by highest
    probability, then greatest length. Each span, or group of overlapping spans, is replaced with a
    placeholder such as [EMAIL].

    Null text yields no spans and an empty string. Rows are processed independently, including
    duplicates. Existing columns with the output names are overwritten. Text is never truncated,
    and empty input returns no rows.
    """
    return unnest_columns(
        nest_columns(documents, text_col), _build_redaction_column(detector)
    )


def redact_pii(
    documents: DataFrame,
    detector: PiiDetector | None = None,
    text_col: str = "text",
    length_col: str | None = None,
) -> DataFrame:
    """Redact PII in ``text_col``, keeping the same rows and columns.

    Rows with no detected spans are unchanged. In redacted rows, ``length_col``, if present, is set
    to the new text's length in code points.
    """
    redacted_row = F.col("row").withField(text_col, F.col("redacted_text"))
    if length_col in documents.columns:
        length = F.length("redacted_text").cast(documents.schema[length_col].dataType)
        redacted_row = redacted_row.withField(length_col, length)
    detections_df = nest_columns(documents, text_col).select(
        "row", expand_struct(_build_redaction_column(detector))
    )
    output_row = F.when(F.size("spans") > 0, redacted_row).otherwise(F.col("row"))
    return detections_df.select(output_row.alias("row")).select("row.*")


def _build_redaction_column(detector):
    return make_text_udf(
        partial(_redact_batch, detector or default_detector()), _RESULT_SCHEMA
    )("text")


def _build_training_data(examples):
    candidates = [
        (text, span, span in pii_spans)
        for text, pii_spans in examples
        for span in find_candidate_spans(text)
    ]
    num_features = len(extract_span_features("0", Span(KINDS[0], 0, 1)))
    return (
        np.array(
            [extract_span_features(text, span) for text, span, _ in candidates], float
        ).reshape(-1, num_features),
        np.array([label for *_, label in candidates], float),
        np.array([span.kind for _, span, _ in candidates], str),
    )


def _select_threshold(probs, labels, min_precision):
    for threshold in np.linspace(0.5, 0.99, 50):
        if (
            accepted_labels := labels[probs >= threshold]
        ).size and accepted_labels.mean() >= min_precision:
            return float(threshold)
    return np.inf


def _select_spans(text, scored_spans):
    spans = [(*span, True, 1.0) for span in find_base_spans(text)]
    if scored_spans:
        base_mask, selected_mask = np.zeros((2, len(text)), bool)
        for _, start, end, *_ in spans:
            base_mask[start:end] = True
        for prob, span in sorted(
            scored_spans, key=lambda c: (-c[0], c[1].start - c[1].end, c[1])
        ):
            if not (
                base_mask[span.start : span.end].all()
                or selected_mask[span.start : span.end].any()
            ):
                selected_mask[span.start : span.end] = True
                spans.append((*span, False, prob))
    return sort_spans(spans)


def _redact_batch(detector, encoded):
    texts = [text.decode(errors="replace") for text in encoded]
    spans = detector.find(texts)
    return {"spans": spans, "redacted_text": list(map(_mask_spans, texts, spans))}


def _mask_spans(text, spans):
    parts, position = [], 0
    for kind, start, end, *_ in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
