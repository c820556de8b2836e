"""Per-field agreement probabilities for matches (``m_prob``) and non-matches (``u_prob``).

These are the parameters of Fellegi and Sunter, "A theory for record linkage", 1969.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinledger.functions.keys import has_all_bits
from kinledger.schema import IDENTITY_FIELDS

EM_ITERATIONS = 20
INITIAL_SHARE = 0.5
INITIAL_M = 0.9
INITIAL_U = 0.1


class FieldEstimate(NamedTuple):
    """A field's agreement probabilities, and the proportion of true matches among all pairs."""

    field_name: str
    m_prob: float
    u_prob: float
    match_share: float


def estimate_supervised_weights(pairs: DataFrame) -> DataFrame:
    """Estimate each field's smoothed m and u probabilities and log2 weights from labelled pairs."""
    is_match = F.col("same_person")
    field_stats = []
    for index, name in enumerate(IDENTITY_FIELDS):
        comparable, agreeing = (
            has_all_bits(F.col(mask), 1 << index) for mask in ("comparable", "agreeing")
        )
        match_count = F.count_if(comparable & is_match)
        non_match_count = F.count_if(comparable & ~is_match)
        field_stats.append(
            F.struct(
                F.lit(name).alias("field_name"),
                match_count.alias("same_pairs"),
                non_match_count.alias("different_pairs"),
                ((F.count_if(agreeing & is_match) + 1) / (match_count + 2)).alias(
                    "m_prob"
                ),
                ((F.count_if(agreeing & ~is_match) + 1) / (non_match_count + 2)).alias(
                    "u_prob"
                ),
            )
        )
    return (
        pairs.agg(F.array(*field_stats).alias("fields"))
        .select(F.inline("fields"))
        .selectExpr(
            "*",
            "log2(m_prob / u_prob) AS agree_weight",
            "log2((1 - m_prob) / (1 - u_prob)) AS disagree_weight",
        )
    )


def estimate_em_weights(patterns: DataFrame) -> list[FieldEstimate]:
    """Fit a two-class mixture to ``agreeing, comparable, pairs`` rows by expectation-maximisation.

    Each of ten fields agrees, differs or is missing, so any number of pairs reduces to at most
    3 ** 10 patterns. The data is read once and the iterations run on that bounded summary.
    """
    summary = patterns.select(
        "agreeing", "comparable", F.col("pairs").cast("double")
    ).toArrow()
    if not summary.num_rows:
        return []
    summary = summary.sort_by([("agreeing", "ascending"), ("comparable", "ascending")])
    bits = np.arange(len(IDENTITY_FIELDS))
    agreeing, comparable = (
        summary[n].to_numpy()[:, None] >> bits & 1 for n in ("agreeing", "comparable")
    )
    pair_counts = summary["pairs"].to_numpy()

    def compute_likelihood(agreement_probs: np.ndarray) -> np.ndarray:
        return np.exp(
            agreeing @ np.log(agreement_probs)
            + (comparable - agreeing) @ np.log1p(-agreement_probs)
        )

    def estimate_agreement(weights: np.ndarray) -> np.ndarray:
        return (1 + weights @ agreeing) / (2 + weights @ comparable)

    match_share, m, u = (
        INITIAL_SHARE,
        np.full(len(bits), INITIAL_M),
        np.full(len(bits), INITIAL_U),
    )
    for _ in range(EM_ITERATIONS):
        joint_prob = match_share * compute_likelihood(m)
        expected_matches = (
            pair_counts
            * joint_prob
            / (joint_prob + (1 - match_share) * compute_likelihood(u))
        )
        match_share = expected_matches.sum() / pair_counts.sum()
        m, u = estimate_agreement(expected_matches), estimate_agreement(
            pair_counts - expected_matches
        )
    return [
        FieldEstimate(name, float(m_prob), float(u_prob), float(match_share))
        for name, m_prob, u_prob in zip(IDENTITY_FIELDS, m, u, strict=True)
    ]
