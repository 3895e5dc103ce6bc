"""A positive-unlabelled (PU) quality classifier trained on trusted documents and web text.

Labelling all web text as negative would be wrong, since much of it is high quality. Given the class
prior, the loss on negatives can be derived from the losses on the two samples, and clamping that
estimate at zero prevents overfitting (Kiryo et al., 2017). The prior itself is estimated from the
score range that only positives reach (Garg et al., 2021).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooktally.llm.fitting import (
    hash_sample,
    minimize_with_adam,
    sample_candidates,
    sigmoid,
    softplus,
    join_texts,
)
from rooktally.llm.tasks import make_text_udf, with_struct_fields
from rooktally.llm.text_profile import PROFILE_FEATURES, compute_text_profiles
from rooktally.operators.relational import union_with_label

# Z-score thresholds, relative to the trusted texts, beyond which a metric counts as an outlier.
DEVIATION_THRESHOLDS = (1.5, 3.0)
# L2 regularization strength, relative to the loss of a single example.
L2_PENALTY = 1.0


@dataclass(frozen=True, eq=False)
class DeviationFeaturizer:
    """Featurizes text profiles by how far each metric lies above or below the trusted range."""

    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def around(cls, trusted_profiles: np.ndarray) -> DeviationFeaturizer:
        """Fit on these profiles. Square roots give rare and common metrics similar variance."""
        sqrt_profiles = np.sqrt(trusted_profiles)
        return cls(sqrt_profiles.mean(axis=0), sqrt_profiles.std(axis=0) + 0.01)

    def features(self, profiles: np.ndarray) -> np.ndarray:
        """Return one feature row per profile, with an intercept in the first column."""
        z_scores = (np.sqrt(profiles) - self.mean) / self.spread
        excesses = [
            (z - threshold).clip(0)
            for z in (z_scores, -z_scores)
            for threshold in DEVIATION_THRESHOLDS
        ]
        return np.column_stack([np.ones(len(profiles)), *map(np.log1p, excesses)])


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A logistic regression model and the positive class ``prior`` it was fitted with."""

    deviations: DeviationFeaturizer
    weights: np.ndarray
    prior: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        probabilities = sigmoid(
            self.deviations.features(compute_text_profiles(texts)) @ self.weights
        )
        # Round for determinism: a matrix product's low-order bits can depend on the other rows.
        return pa.array(np.nan_to_num(probabilities).round(12))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality`` column with scores from 0 to 1.

    The score depends only on the full text, so identical texts get identical scores. Null, empty
    and whitespace-only texts score 0. An existing ``quality`` column is replaced, and empty input
    produces no rows. No shuffle is required.
    """
    score_udf = make_text_udf(documents.sparkSession, model.scores, pa.float64())
    return with_struct_fields(documents, F.struct(score_udf("text").alias("quality")))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the documents whose :func:`score_quality` score is at least ``threshold``, unchanged."""
    score_udf = make_text_udf(documents.sparkSession, model.scores, pa.float64())
    return documents.where(score_udf("text") >= threshold)


def train_quality_model(
    documents: DataFrame,
    trusted_ids: DataFrame,
    max_documents: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Train a model on up to ``max_documents`` each of trusted and unlabelled documents.

    Texts without words are excluded. If no trusted text remains, all texts with words score 0.5.

    Args:
        documents: the web corpus, which is sampled independently of any label.
        trusted_ids: the ``doc_id`` values of a representative set of known high-quality documents.
            Duplicate and unknown ids are ignored.
        prior: the fraction of high-quality documents, if known.
    """
    positives = sample_candidates(
        documents, trusted_ids.select("doc_id").distinct(), max_documents
    )
    unlabelled = hash_sample(documents.select("doc_id"), "doc_id", max_documents)
    sample = join_texts(
        union_with_label({"trusted": positives, "web": unlabelled}, "kind"), documents
    )
    profile_udf = make_text_udf(
        documents.sparkSession, _compute_profile_batch, pa.list_(pa.float64())
    )
    profiled = sample.select("doc_id", "kind", profile_udf("text").alias("profile"))
    table = profiled.toArrow().sort_by("doc_id")
    profiles = (
        table["profile"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PROFILE_FEATURES))
    )
    is_trusted = table["kind"].to_numpy() == "trusted"
    has_words = ~np.isnan(profiles[:, 0])
    return fit_quality_model(
        profiles[is_trusted & has_words], profiles[~is_trusted & has_words], prior
    )


def fit_quality_model(
    trusted_profiles: np.ndarray, web_profiles: np.ndarray, prior: float | None = None
) -> QualityModel:
    """Fit a model on the profiles of trusted and unlabelled texts."""
    if not len(trusted_profiles) or not len(web_profiles):
        zero_profile = np.zeros((1, len(PROFILE_FEATURES)))
        featurizer = DeviationFeaturizer.around(zero_profile)
        return QualityModel(featurizer, 0 * featurizer.features(zero_profile)[0], 0.5)
    featurizer = DeviationFeaturizer.around(trusted_profiles)
    positives = featurizer.features(trusted_profiles)
    unlabelled = featurizer.features(web_profiles)
    if prior is None:
        prior = estimate_prior(positives, unlabelled)
    return QualityModel(
        featurizer, minimize_pu_risk(positives, unlabelled, prior), prior
    )


def minimize_pu_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimize the non-negative PU risk under logistic loss."""

    def gradient(weights: np.ndarray) -> np.ndarray:
        positive_logits = positives @ weights
        unlabelled_logits = unlabelled @ weights
        if (
            softplus(unlabelled_logits).mean()
            < prior * softplus(positive_logits).mean()
        ):
            # The estimated loss on negatives is below zero, which is impossible, so clamp it to 0.
            risk_gradient = -prior * _mean_weighted_rows(
                positives, sigmoid(-positive_logits)
            )
        else:
            risk_gradient = (
                _mean_weighted_rows(unlabelled, sigmoid(unlabelled_logits))
                - prior * positive_mean
            )
        return risk_gradient + _l2_gradient(weights, len(positives))

    positive_mean = positives.mean(axis=0)
    return minimize_with_adam(
        gradient, np.zeros(positives.shape[1]), steps=400, rate=0.2
    )


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the fraction of positives in the unlabelled sample.

    A classifier is trained to separate the two samples and produces out-of-fold scores on two folds.
    Above a threshold that no negative reaches, the ratio of the samples' tail fractions equals the
    prior. The threshold that minimizes the upper confidence bound on that ratio is used.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return 0.5
    trusted_scores, web_scores = [], []
    for train_fold, test_fold in ((0, 1), (1, 0)):
        weights = _fit_discriminator(
            positives[train_fold::2], unlabelled[train_fold::2]
        )
        trusted_scores.append(positives[test_fold::2] @ weights)
        web_scores.append(unlabelled[test_fold::2] @ weights)
    trusted_scores, web_scores = (
        np.sort(np.concatenate(scores).round(9))
        for scores in (trusted_scores, web_scores)
    )
    trusted_tail, web_tail = (
        1 - np.searchsorted(s, trusted_scores) / len(s)
        for s in (trusted_scores, web_scores)
    )
    margin = sum(
        np.sqrt(np.log(4 / 0.1) / (2 * len(scores)))
        for scores in (trusted_scores, web_scores)
    )
    best_index = np.argmin((web_tail + margin) / trusted_tail)
    return min(float(web_tail[best_index] / trusted_tail[best_index]), 1.0)


def _compute_profile_batch(texts: pa.Array) -> pa.Array:
    return pa.array(list(compute_text_profiles(texts)), pa.list_(pa.float64()))


def _fit_discriminator(positives: np.ndarray, unlabelled: np.ndarray) -> np.ndarray:
    def gradient(weights: np.ndarray) -> np.ndarray:
        unlabelled_term = _mean_weighted_rows(unlabelled, sigmoid(unlabelled @ weights))
        positive_term = _mean_weighted_rows(positives, sigmoid(-(positives @ weights)))
        return unlabelled_term - positive_term + _l2_gradient(weights, len(positives))

    return minimize_with_adam(
        gradient, np.zeros(positives.shape[1]), steps=100, rate=0.1
    )


def _mean_weighted_rows(rows: np.ndarray, row_weights: np.ndarray) -> np.ndarray:
    return row_weights @ rows / len(rows)


def _l2_gradient(weights: np.ndarray, texts: int) -> np.ndarray:
    return np.r_[0, weights[1:]] * L2_PENALTY / texts
