"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. The CRF combines the features of a line and its two neighbours
with transition scores between labels. A document's score is the expected fraction of good text:
the lines' forward-backward marginals, weighted by line length.

Only documents are labelled, so line labels are latent during training. A line labelling is
penalized in proportion to the fraction of text that disagrees with the document label.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.llm.arrays import (
    mix64,
    lengths_to_offsets,
    segment_ids,
    run_offsets,
    segment_sums,
    text_bytes,
)
from kinledger.llm.corpus import (
    id_column,
    sample_labelled_docs,
    make_text_udf,
    text_column,
)
from kinledger.llm.optimize import minimize
from kinledger.llm.words import tokenize_whitespace

# Log-probability penalty when all of a document's text disagrees with its label.
DISAGREEMENT_COST = 10.0
# L2 regularization strength: the precision of the Gaussian prior on all parameters.
REGULARIZATION = 1.0

_PROSE_PUNCTUATION = ".,;:'\"-()"
_BYTE_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    string.whitespace,
    _PROSE_PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _PROSE_PUNCTUATION),
]
_CLASS_OF_BYTE = bytes(
    next((n for n, members in enumerate(_BYTE_CLASSES) if chr(byte) in members), 255)
    for byte in range(256)
)
_NUM_LINE_FEATURES = len(_BYTE_CLASSES) + 7


@dataclass(frozen=True)
class LineFeatures:
    """Features and byte sizes of the non-blank lines in a batch of texts, with per-text offsets."""

    features: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray

    @property
    def is_first(self) -> np.ndarray:
        """Boolean mask marking the first line of each text."""
        return np.isin(np.arange(len(self.sizes)), self.offsets)

    @property
    def shares(self) -> np.ndarray:
        """Each line's size as a fraction of the total for its text."""
        return self.sizes / np.repeat(
            segment_sums(self.sizes, self.offsets), np.diff(self.offsets)
        )


@dataclass(frozen=True)
class QualityModel:
    """CRF parameters: feature scaling, emission weights for good lines and transition scores."""

    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def line_marginals(self, lines: LineFeatures) -> np.ndarray:
        """Return the marginal probability that each line is good."""
        scores = _build_context_features(lines, self.center, self.scale) @ self.weights
        return forward_backward(scores, self.transitions, lines.is_first)[1]


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_rows: int = 4_000, max_lines: int = 128
) -> QualityModel:
    """Fit the CRF to ``labels`` (``doc_id, label``), where 1 means good.

    Samples ``max_rows`` labelled documents and trains on those with at most ``max_lines`` lines.
    See ``sample_labelled_docs`` for label edge cases. With no training data, the model gives every
    line a probability of 0.5.
    """
    features_udf = make_text_udf(_feature_rows, "array<float>").asNondeterministic()
    features_df = sample_labelled_docs(docs, labels, max_rows).select(
        F.xxhash64("text").alias("order"),
        "label",
        features_udf(F.col("text")).alias("values"),
    )
    width = _NUM_LINE_FEATURES + 1
    sample = features_df.filter(
        F.size("values").between(1, max_lines * width)
    ).toArrow()
    sample = sample.sort_by([("order", "ascending"), ("label", "ascending")])
    values = pc.list_flatten(sample["values"]).to_numpy().reshape(-1, width)
    counts = pc.list_value_length(sample["values"]).to_numpy() // width
    return _fit(
        LineFeatures(values[:, 1:], values[:, 0], lengths_to_offsets(counts)),
        sample["label"].to_numpy(),
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id, score, line_scores`` for each row of ``docs``, without a shuffle.

    ``line_scores`` holds the probability that each non-blank line is good. Null, empty and blank
    texts have no lines and score 0. Long texts are not truncated. Duplicate rows and null ids are
    preserved, empty input gives an empty result, and other columns are ignored.
    """
    score_udf = make_text_udf(
        partial(_score_texts, model), "score double, line_scores array<float>"
    )
    return docs.select(
        id_column(docs), score_udf(text_column(docs)).alias("found")
    ).select("doc_id", "found.*")


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log partition function, the marginals of label 1 and expected transition counts.

    ``scores`` are emission scores for label 1 relative to label 0. A new chain starts wherever
    ``is_first`` is true.
    """
    p_good = 1 / (1 + np.exp(-np.clip(scores, -30, 30)))
    emissions = np.stack([1 - p_good, p_good])
    potentials = np.exp(transitions)
    incoming = np.where(is_first, 1.0, potentials[:, :, None])
    outgoing = np.where(np.roll(is_first, -1), 1.0, potentials.T[:, :, None])
    forward = _prefix_products(incoming * emissions).sum(axis=0)
    backward = _prefix_products((outgoing * emissions)[:, :, ::-1]).sum(axis=0)[:, ::-1]
    messages = np.roll(forward, 1, axis=1)[:, None] * incoming
    pair_marginals = messages * backward
    pair_marginals /= pair_marginals.sum(axis=(0, 1))
    log_partition = np.log((messages * emissions).sum(axis=(0, 1))) + np.logaddexp(
        0, scores
    )
    return (
        log_partition.sum(),
        pair_marginals[:, 1].sum(axis=0),
        pair_marginals @ ~is_first,
    )


def _prefix_products(matrices: np.ndarray) -> np.ndarray:
    """Return the prefix products of 2 x 2 matrices on the last axis, each normalized to sum to 1.

    Uses a pairwise prefix scan, so the number of steps is logarithmic in the sequence length.
    """

    def multiply(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        result = left[:, :1] * right[0] + left[:, 1:] * right[1]
        return result / result.sum(axis=(0, 1))

    length = matrices.shape[-1]
    result = np.empty(matrices.shape)
    result[..., :1] = matrices[..., :1] / matrices[..., :1].sum(axis=(0, 1))
    if length > 1:
        result[..., 1::2] = _prefix_products(
            multiply(matrices[..., :-1:2], matrices[..., 1::2])
        )
        result[..., 2::2] = multiply(result[..., 1:-1:2], matrices[..., 2::2])
    return result


def _extract_line_features(texts: pa.Array) -> LineFeatures:
    split = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(split.flatten())
    non_blank = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(non_blank)
    offsets = lengths_to_offsets(non_blank)[split.offsets.to_numpy()]
    data, starts = text_bytes(lines)
    sizes = np.diff(starts)
    classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), "u1")

    words = tokenize_whitespace(lines)
    word_counts = words.counts
    line_ids = segment_ids(words.counts).view(np.uint64)
    word_keys = line_ids << np.uint64(32) | words.hashes >> np.uint64(32)
    run_counts, distinct_counts = (
        np.diff(np.searchsorted(run_offsets(values), words.offsets))
        for values in (word_keys, np.sort(word_keys))
    )
    line_keys = segment_sums(words.hashes, words.offsets, np.uint64) + mix64(
        segment_ids(np.diff(offsets))
    )
    _, inverse, occurrences = np.unique(
        line_keys, return_inverse=True, return_counts=True
    )

    features = [
        *(
            np.sqrt(segment_sums(classes == n, starts, np.int32) / sizes)
            for n in range(len(_BYTE_CLASSES))
        ),
        np.log(np.minimum(sizes, 1_024)),
        np.log(np.minimum(sizes / word_counts, 64)),
        run_counts / word_counts,
        distinct_counts / word_counts,
        occurrences[inverse] > 1,
        classes[starts[:-1]] == 0,
        np.isin(data[starts[1:] - 1], list(b".?\"')")),
    ]
    return LineFeatures(np.stack(features, axis=1, dtype=np.float32), sizes, offsets)


def _build_context_features(
    lines: LineFeatures, center: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Concatenate the bias term and standardized features of the current, previous and next line."""
    current = np.ones((len(lines.sizes), 1 + _NUM_LINE_FEATURES), np.float32)
    current[:, 1:] = np.clip((lines.features - center) / scale, -6, 6)
    has_prev = ~lines.is_first[:, None]
    return np.hstack(
        [
            current,
            np.roll(current, 1, axis=0) * has_prev,
            np.roll(current * has_prev, -1, axis=0),
        ]
    )


def _fit(lines: LineFeatures, labels: np.ndarray) -> QualityModel:
    n_weights = 3 * (1 + _NUM_LINE_FEATURES)
    if not len(labels):
        return QualityModel(
            np.zeros(1), np.ones(1), np.zeros(n_weights), np.zeros((2, 2))
        )
    center = lines.features.mean(axis=0)
    scale = lines.features.std(axis=0) + 0.01
    inputs = _build_context_features(lines, center, scale)
    is_first = lines.is_first
    evidence = (
        DISAGREEMENT_COST
        * lines.shares
        * np.repeat(2 * labels - 1, np.diff(lines.offsets))
    )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = (inputs @ params[:n_weights].astype(np.float32)).astype(np.float64)
        free, clamped = (
            forward_backward(values, params[n_weights:].reshape(2, 2), is_first)
            for values in (scores, scores + evidence)
        )
        loss = free[0] - clamped[0] + DISAGREEMENT_COST * labels.sum()
        gradient = np.append(
            (free[1] - clamped[1]).astype(np.float32) @ inputs, free[2] - clamped[2]
        )
        l2_grad = REGULARIZATION * params
        return (loss + l2_grad @ params / 2) / len(labels), (gradient + l2_grad) / len(
            labels
        )

    params = minimize(loss_and_gradient, n_weights + 4, iterations=60)
    return QualityModel(
        center, scale, params[:n_weights], params[n_weights:].reshape(2, 2)
    )


def _feature_rows(texts: pa.Array) -> pa.Array:
    lines = _extract_line_features(texts)
    values = np.column_stack([lines.sizes.astype(np.float32), lines.features])
    return pa.ListArray.from_arrays(lines.offsets * values.shape[1], values.ravel())


def _score_texts(model: QualityModel, texts: pa.Array) -> pa.Array:
    lines = _extract_line_features(texts)
    marginals = model.line_marginals(lines)
    scores = np.clip(segment_sums(marginals * lines.shares, lines.offsets), 0, 1)
    line_scores = pa.ListArray.from_arrays(lines.offsets, marginals.astype(np.float32))
    return pa.StructArray.from_arrays([scores, line_scores], ["score", "line_scores"])
