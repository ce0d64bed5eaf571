"""The two document feature views used for co-training, and the per-view classifier.

The *content* view contains the text's words and character statistics. The *page* view contains the
metadata columns and layout features, and excludes the words themselves.
"""

import string
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from tallyard.llm import arrays
from tallyard.llm.logistic import fit_logistic, sigmoid
from tallyard.llm.words import ALPHANUMERIC, TokenizedTexts

VIEWS = ("content", "page")
FEATURE_COLUMNS = ("content_tokens", "content_numbers", "page_tokens", "page_numbers")

# A feature is selected if adding it would reduce the deviance by at least this much.
_MIN_GAIN = 10.0
_CHARACTER_CLASSES = tuple(
    chars.encode()
    for chars in (
        string.ascii_uppercase,
        string.digits,
        ".,",
        "!?",
        "#*$%&<>=_~^{}[]\\",
        "|",
    )
)
_NUM_CONTENT_FEATURES = len(_CHARACTER_CLASSES) + 4
_NUM_LAYOUT_FEATURES = 4


def describe(
    texts: Sequence[bytes], categories: Sequence[list], measures: Sequence[list]
) -> dict:
    """Compute ``FEATURE_COLUMNS`` from document texts, hashed categories and numeric metadata."""
    words = TokenizedTexts(texts, ALPHANUMERIC)
    hashes = words.hashes().astype(np.uint32)
    features = {name: [] for name in FEATURE_COLUMNS}
    word_ranges = pairwise(words.bounds)
    for text, (start, end), category_hashes, numeric_metadata in zip(
        texts, word_ranges, categories, measures
    ):
        tokens, counts = np.unique(hashes[start:end], return_counts=True)
        lines, size, n_words = (
            text.splitlines() or [b""],
            len(text) + 1,
            end - start + 1,
        )
        content_features = [
            *(
                1 - (len(text.translate(None, char_class)) + 1) / size
                for char_class in _CHARACTER_CLASSES
            ),
            len(tokens) / n_words,
            counts.max(initial=0) / n_words,
            1 - sum(map(len, set(lines))) / size,
            np.log(n_words),
        ]
        bytes_per_space = size / (text.count(b" ") + 1)
        layout_features = [
            len(lines),
            size / len(lines),
            max(map(len, lines)),
            bytes_per_space,
        ]
        page_features = np.nan_to_num(
            np.array([*layout_features, *numeric_metadata], float), posinf=0, neginf=0
        )
        row = (
            tokens,
            np.float32(content_features),
            np.int32(category_hashes),
            np.float32(np.arcsinh(page_features)),
        )
        for column, values in zip(features.values(), row):
            column.append(values.tobytes())
    return features


class View(NamedTuple):
    """One feature view of a document batch: numeric features, and tokens with their row indices."""

    numbers: np.ndarray
    tokens: np.ndarray
    owner: np.ndarray

    def rows(self, mask: np.ndarray) -> "View":
        """Return the documents selected by a boolean mask."""
        token_mask = mask[self.owner]
        new_row_indices = mask.cumsum() - 1
        return View(
            self.numbers[mask],
            self.tokens[token_mask],
            new_row_indices[self.owner[token_mask]],
        )


def unpack_views(features: Sequence[Sequence[bytes]], n_measures: int) -> list[View]:
    """Decode the binary ``FEATURE_COLUMNS`` into one ``View`` per entry in ``VIEWS``."""
    widths = _NUM_CONTENT_FEATURES, _NUM_LAYOUT_FEATURES + n_measures
    return [
        View(
            np.frombuffer(b"".join(numbers), np.float32)
            .reshape(-1, width)
            .astype(float),
            np.frombuffer(b"".join(tokens), np.uint32),
            arrays.segment_ids(
                arrays.sizes_to_offsets([len(doc_tokens) // 4 for doc_tokens in tokens])
            ),
        )
        for tokens, numbers, width in zip(features[::2], features[1::2], widths)
    ]


class ViewClassifier:
    """Logistic regression with forward selection of a view's numeric and token features.

    A numeric feature must improve on those already selected. Tokens are then tested against the
    model fitted on all selected numeric features.
    """

    def __init__(self, view: View, labels: np.ndarray):
        n_rows = max(len(labels), 1)
        self.centre = view.numbers.sum(axis=0) / n_rows
        # The floor stops low-variance features from dominating predictions on unseen documents.
        self.scale = (
            np.sqrt(((view.numbers - self.centre) ** 2).sum(axis=0) / n_rows) + 0.02
        )
        scaled = (view.numbers - self.centre) / self.scale
        self.used = np.zeros(len(self.scale), bool)
        self.vocabulary = view.tokens[:0]
        while True:
            numeric_design = self._design(view)
            probs = sigmoid(fit_logistic(numeric_design, labels)(numeric_design))
            residuals, variances = labels - probs, probs * (1 - probs)
            newly_selected = (
                _passes_score_test(residuals @ scaled, variances @ scaled**2)
                & ~self.used
            )
            if not newly_selected.any():
                break
            self.used |= newly_selected

        tokens, inverse = np.unique(view.tokens, return_inverse=True)
        gradient, hessian_diag = (
            np.bincount(inverse, row_values[view.owner])
            for row_values in (residuals, variances)
        )
        self.vocabulary = tokens[_passes_score_test(gradient, hessian_diag)]
        self.model = fit_logistic(self._design(view), labels)

    def __call__(self, view: View) -> np.ndarray:
        """Return the uncalibrated log odds of the label."""
        return self.model(self._design(view))

    def _design(self, view):
        in_vocab = np.isin(view.tokens & 0xFFFF, self.vocabulary & 0xFFFF, kind="table")
        in_vocab[in_vocab] = np.isin(view.tokens[in_vocab], self.vocabulary)
        columns = self.vocabulary.searchsorted(view.tokens[in_vocab])
        numeric_features = ((view.numbers - self.centre) / self.scale)[:, self.used]
        return _DesignMatrix(
            numeric_features, view.owner[in_vocab], columns, len(self.vocabulary)
        )


def _passes_score_test(gradient, hessian_diag):
    """Apply the score test to each feature, given the loss gradient and Hessian diagonal."""
    return gradient**2 / (hessian_diag + 1) >= _MIN_GAIN


class _DesignMatrix:
    """Design matrix of dense ``numbers`` and ``width`` sparse binary columns in COO format."""

    # Make NumPy defer ``vector @ design`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __init__(self, numbers, rows, columns, width):
        self.numbers = numbers
        self.rows = rows
        self.columns = columns
        self.width = width
        self.shape = len(numbers), numbers.shape[1] + width

    def __matmul__(self, weights):
        dense_weights, sparse_weights = np.split(weights, [self.numbers.shape[1]])
        return self.numbers @ dense_weights + np.bincount(
            self.rows, sparse_weights[self.columns], self.shape[0]
        )

    def __rmatmul__(self, row_values):
        sparse_product = np.bincount(self.columns, row_values[self.rows], self.width)
        return np.concatenate([row_values @ self.numbers, sparse_product])
