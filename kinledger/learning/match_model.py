"""Estimate the probability that two records are the same person from their field agreement.

The model is a logistic regression on the identity fields, compared ignoring case, accents and
punctuation. Its weights are constrained to be non-negative, so more agreement never lowers the
probability. This allows it to be converted to an equivalent set of match rules and applied to
whole tables with equi-joins, without pairwise scoring.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import combinations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinledger.functions.keys import has_all_bits
from kinledger.functions.pairs import PAIR_KEY
from kinledger.functions.text import folded
from kinledger.rules import Rules
from kinledger.schema import IDENTITY_FIELDS
from kinledger.sources.folders import get_latest_version, publishing_version
from kinledger.sources.scratch import materialize

FOLDS = 5
REGULARISATION = 0.002

# The other identity fields are excluded because their dots and dashes are significant.
_NORMALIZED_FIELDS = [
    "first_name",
    "last_name",
    "email",
    "postcode",
    "address1",
    "city",
    "username",
]
_ALL_AGREE_MASK = (1 << len(IDENTITY_FIELDS)) - 1


def normalize_for_comparison(rows: DataFrame) -> DataFrame:
    """Normalize case, accents and punctuation in text fields of cleansed records or master rows."""
    return rows.withColumns({name: folded(F.col(name)) for name in _NORMALIZED_FIELDS})


@dataclass(frozen=True)
class MatchModel:
    """A fitted logistic regression model for record matching."""

    regression: LogisticRegressionModel

    @property
    def weights(self) -> dict[str, float]:
        """The log-odds contribution of agreement on each identity field."""
        coefficients = self.regression.coefficients.toArray().tolist()
        return dict(zip(IDENTITY_FIELDS, coefficients, strict=True))

    def probability(self, agreement_mask: Column) -> Column:
        """Return the match probability for a bitmask of agreeing identity fields."""
        log_odds_terms = [
            F.when(has_all_bits(agreement_mask, 1 << bit_index), weight).otherwise(0.0)
            for bit_index, weight in enumerate(self.weights.values())
        ]
        return 1 / (1 + F.exp(-sum(log_odds_terms, F.lit(self.regression.intercept))))

    def as_rules(self) -> Rules:
        """Convert the model to rules that match exactly when the probability is at least 0.5.

        Each rule is a minimal set of fields whose weights reach the threshold. Records with no
        agreeing fields never match, regardless of their predicted probability.
        """
        weights = self.weights
        threshold = -self.regression.intercept
        rules: dict[str, list[str]] = {}
        for size in range(1, len(weights) + 1):
            for fields in combinations(weights, size):
                meets_threshold = sum(weights[name] for name in fields) >= threshold
                if meets_threshold and not any(
                    set(rule) <= set(fields) for rule in rules.values()
                ):
                    rules["+".join(fields)] = list(fields)
        return rules

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as the next numbered version in ``folder``."""
        with publishing_version(spark, folder) as staging_path:
            self.regression.save(staging_path)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MatchModel":
        """Load the latest model version from ``folder``."""
        version = get_latest_version(spark, folder)
        if not version:
            raise FileNotFoundError(f"No model has been saved in {folder}")
        return cls(LogisticRegressionModel.load(f"{folder}/{version}"))


def train(pairs: DataFrame) -> MatchModel:
    """Fit a model to all labelled pairs."""
    return _fit(_build_training_examples(pairs))


def cross_fit(pairs: DataFrame) -> tuple[DataFrame, MatchModel]:
    """Return the pairs with an out-of-fold ``match_prob``, and a model fitted to all pairs."""
    pairs = materialize(pairs)
    examples = _build_training_examples(pairs)
    training_sets = [examples.filter(F.col("fold") != fold) for fold in range(FOLDS)]
    with ThreadPoolExecutor() as pool:
        final_model, *fold_models = pool.map(_fit, [examples, *training_sets])
    fold_probabilities = F.array(
        *[model.probability(F.col("agreeing")) for model in fold_models]
    )
    return (
        pairs.withColumn("match_prob", fold_probabilities[_assign_fold()]),
        final_model,
    )


def _assign_fold() -> Column:
    return F.pmod(F.hash(*PAIR_KEY), F.lit(FOLDS)).alias("fold")


def _build_training_examples(pairs: DataFrame) -> DataFrame:
    """Build weighted examples (at most 2 * FOLDS * 1,024 rows), sorted for reproducible fits."""
    counts = pairs.groupBy(_assign_fold(), "agreeing", "same_person").count()
    # An all-agree match and a none-agree non-match act as a prior, keeping the fit well defined
    # with very few labels.
    prior = pairs.sparkSession.sql(
        f"VALUES (-1, {_ALL_AGREE_MASK}, true, 1L), (-1, 0, false, 1L)"
    )
    return materialize(
        counts.union(prior).repartition(1).sortWithinPartitions(counts.columns)
    )


def _fit(examples: DataFrame) -> MatchModel:
    n_fields = len(IDENTITY_FIELDS)
    agreement = F.expr(
        f"transform(sequence(0, {n_fields - 1}), n -> double(getbit(agreeing, n)))"
    )
    training_df = examples.select(
        array_to_vector(agreement).alias("features"),
        F.col("same_person").cast("double").alias("label"),
        "count",
    )
    estimator = LogisticRegression(
        weightCol="count",
        regParam=REGULARISATION,
        standardization=False,
        lowerBoundsOnCoefficients=Matrices.dense(1, n_fields, [0.0] * n_fields),
    )
    return MatchModel(estimator.fit(training_df))
