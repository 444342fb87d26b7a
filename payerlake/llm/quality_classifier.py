"""Document quality classifier trained with positive-unlabelled (PU) learning, so no negative labels are needed.

Trusted documents are the positives, and the whole corpus is the unlabelled set. The class prior is estimated as in
Garg et al., "Mixture Proportion Estimation and PU Learning" (2021). A linear model then minimises the non-negative
unbiased risk of Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017).

Training scans the texts once to extract small feature vectors. The class prior and the unlabelled risk are SQL
aggregations over the full corpus. The optimiser runs on a bounded sample, whose risk is corrected against the full
corpus between runs. Inference is a narrow transformation, so filtering a corpus or a stream never shuffles text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    col,
    count_if,
    exp,
    expr,
    floor,
    lit,
    pmod,
    when,
    xxhash64,
)

from payerlake.functions.columns import select_with_pushdown_barrier
from payerlake.llm.batches import to_list_array, slice_columns
from payerlake.llm.fitting import minimise, sigmoid
from payerlake.llm.frames import (
    pack_row,
    empty_if_null,
    unpack_with_results,
    with_trusted_flag,
)
from payerlake.llm.text_shape import FEATURES, extract_shape_features
from payerlake.runtime import materialize

# Word count at which features get half weight. Shorter texts carry little signal, so they score near the prior.
HALF_EVIDENCE_WORDS = 3
SCORE_BINS = 1000


@dataclass(frozen=True)
class ClassifierSettings:
    """Classifier settings. ``max_examples`` caps each of the hash-based trusted and unlabelled samples."""

    threshold: float = 0.3
    max_examples: int = 20_000
    corrections: int = 2
    l2: float = 2e-3


@dataclass(frozen=True)
class LinearModel:
    """Logistic model of document quality over standardised features scaled by ``evidence``, plus an intercept."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    @classmethod
    def blank(cls, positives: pa.Table) -> "LinearModel":
        features = (
            _to_feature_matrix(positives)
            if len(positives)
            else np.zeros((1, len(FEATURES)))
        )
        # Offset the standard deviation so that a feature that is constant in trusted text cannot dominate the others.
        return cls(
            features.mean(axis=0),
            features.std(axis=0) + 0.05,
            np.zeros(len(FEATURES) + 1),
        )

    def inputs_of(self, sample: pa.Table) -> np.ndarray:
        standardised = (_to_feature_matrix(sample) - self.centre) / self.spread
        return np.c_[
            standardised * sample["evidence"].to_numpy()[:, None], np.ones(len(sample))
        ]

    def inputs(self) -> list[Column]:
        scales = enumerate(zip(self.centre.tolist(), self.spread.tolist()))
        return [
            *(
                expr(f"(features[{i}] - {mean}D) / {std}D * evidence")
                for i, (mean, std) in scales
            ),
            lit(1),
        ]

    def log_odds(self) -> Column:
        return sum(
            value * weight
            for value, weight in zip(self.inputs(), self.weights.tolist())
        )

    def score(self) -> Column:
        return when(col("evidence") > 0, 1 / (1 + exp(-self.log_odds()))).otherwise(0.0)


def _to_feature_matrix(sample: pa.Table) -> np.ndarray:
    return (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
        .astype(float)
    )


def _text_shape_column(text_col: str) -> Column:
    @arrow_udf("evidence double, features array<float>")
    def extract_features(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_columns(columns):
            n_words, features = extract_shape_features(texts)
            evidence = pa.array(n_words / (n_words + HALF_EVIDENCE_WORDS))
            vectors = to_list_array(
                features.ravel(), len(FEATURES) * np.arange(len(texts) + 1)
            )
            yield pa.StructArray.from_arrays(
                [evidence, vectors], ["evidence", "features"]
            )

    return extract_features(empty_if_null(text_col)).alias("shape")


def _compute_negative_risk(
    inputs: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean logistic loss and its gradient, treating every example as negative."""
    log_odds = inputs @ weights
    return np.logaddexp(0, log_odds).mean(), sigmoid(log_odds) @ inputs / len(inputs)


def _compute_corpus_negative_risk(
    corpus: DataFrame, model: LinearModel
) -> tuple[float, np.ndarray]:
    loss = expr("greatest(odds, 0) + log1p(exp(-abs(odds)))")
    score = expr("1 / (1 + exp(-odds))")
    scored = corpus.withColumn("odds", model.log_odds())
    risk, *gradient = scored.agg(
        avg(loss), *(avg(score * value) for value in model.inputs())
    ).first()
    return risk, np.array(gradient)


def _l2_penalty(positives: pa.Table, l2: float) -> np.ndarray:
    return np.append(np.full(len(FEATURES), l2 + 1 / len(positives)), 0)


def _fit_against_unlabelled(
    positives: pa.Table, unlabelled: pa.Table, l2: float
) -> LinearModel:
    """Fit a logistic regression of positive vs. unlabelled examples. Its scores rank well but are uncalibrated."""
    model = LinearModel.blank(positives)
    if not len(positives) or not len(unlabelled):
        return model
    x_pos = model.inputs_of(positives)
    x_unl = model.inputs_of(unlabelled)
    penalty = _l2_penalty(positives, l2)

    def gradient(weights: np.ndarray) -> np.ndarray:
        return (
            _compute_negative_risk(x_unl, weights)[1]
            - _compute_negative_risk(x_pos, -weights)[1]
            + penalty * weights
        )

    return replace(model, weights=minimise(gradient, model.weights, rate=0.1))


def _fit_non_negative_pu(
    corpus: DataFrame,
    positives: pa.Table,
    unlabelled: pa.Table,
    prior: float,
    settings: ClassifierSettings,
) -> LinearModel:
    """Minimise ``prior * R+(P) + max(0, R-(U) - prior * R-(P))``, where U is the whole corpus.

    A linear correction makes the sample's R-(U) match the full-corpus value and gradient at the previous run's weights.
    """
    model = LinearModel.blank(positives)
    x_pos = model.inputs_of(positives)
    x_unl = model.inputs_of(unlabelled)
    penalty = _l2_penalty(positives, settings.l2)
    pos_mean, risk_offset, grad_offset = (
        x_pos.mean(axis=0),
        0.0,
        np.zeros_like(model.weights),
    )

    def gradient(weights: np.ndarray) -> np.ndarray:
        (unl_risk, unl_grad), (pos_risk, pos_grad) = _compute_negative_risk(
            x_unl, weights
        ), _compute_negative_risk(x_pos, weights)
        grad = prior * (pos_grad - pos_mean) + penalty * weights
        is_risk_positive = (
            unl_risk + risk_offset + grad_offset @ (weights - model.weights)
            > prior * pos_risk
        )
        return grad + is_risk_positive * (unl_grad + grad_offset - prior * pos_grad)

    for run in range(settings.corrections + 1):
        if run:
            risk_offset, grad_offset = map(
                np.subtract,
                _compute_corpus_negative_risk(corpus, model),
                _compute_negative_risk(x_unl, model.weights),
            )
        model = replace(model, weights=minimise(gradient, model.weights, rate=0.1))
    return model


def _estimate_prior(
    features: DataFrame, positives: pa.Table, unlabelled: pa.Table, l2: float
) -> float:
    """Estimate the class prior as the fraction of all documents above a score cutoff over that of trusted documents.

    Uses two-fold cross-fitting: each fold is scored by a model trained on the other. The cutoff minimises an upper
    confidence bound.
    """

    def fit_excluding_fold(fold: int) -> LinearModel:
        train_samples = (
            sample.filter(sample["draw"].to_numpy() % 2 != fold)
            for sample in (positives, unlabelled)
        )
        return _fit_against_unlabelled(*train_samples, l2)

    even_model = fit_excluding_fold(0)
    odd_model = fit_excluding_fold(1)
    score = when(pmod("draw", lit(2)) == 0, even_model.score()).otherwise(
        odd_model.score()
    )
    bins = (
        features.groupBy(floor(score * SCORE_BINS))
        .agg(F.count("*"), count_if("trusted"))
        .collect()
    )
    _, cum_all, cum_trusted = np.cumsum(
        sorted(map(tuple, bins), reverse=True), axis=0
    ).T
    frac_all = cum_all[cum_trusted > 0] / cum_all[-1]
    frac_trusted = cum_trusted[cum_trusted > 0] / cum_trusted[-1]
    margin = sum(
        math.sqrt(math.log(40) / (2 * count))
        for count in (cum_all[-1], cum_trusted[-1])
    )
    cutoff_idx = np.argmin((frac_all + margin) / frac_trusted)
    return min(float(frac_all[cutoff_idx] / frac_trusted[cutoff_idx]), 1.0)


def _materialize_features(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    features = docs.select(
        col("doc_id").cast("long"),
        xxhash64("text").alias("text_hash"),
        _text_shape_column("text"),
    )
    return materialize(
        with_trusted_flag(
            features.select("doc_id", "text_hash", "shape.*"), trusted_ids
        ),
        "text-shapes",
    )


def _fit(
    features: DataFrame, settings: ClassifierSettings
) -> tuple[LinearModel, float | None]:
    non_empty = features.filter("evidence > 0").withColumn(
        "draw", xxhash64("doc_id", "text_hash")
    )
    positives, unlabelled = (
        df.orderBy("draw")
        .limit(settings.max_examples)
        .select("draw", "evidence", "features")
        .toArrow()
        for df in (non_empty.filter("trusted"), non_empty)
    )
    if not len(positives):
        return LinearModel.blank(positives), None
    prior = _estimate_prior(non_empty, positives, unlabelled, settings.l2)
    return (
        _fit_non_negative_pu(non_empty, positives, unlabelled, prior, settings),
        prior,
    )


def _with_predictions(
    features: DataFrame, model: LinearModel, settings: ClassifierSettings
) -> DataFrame:
    scored = features.withColumn("score", model.score())
    return scored.withColumn(
        "predicted", (col("score") >= settings.threshold).cast("int")
    )


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Fit the classifier and score every row, using the documents in ``trusted_ids`` as positives.

    Returns ``doc_id``, ``text_hash``, ``score`` (0 to 1), ``predicted`` (0 or 1) and ``class_prior``. For a given
    model, the score depends only on the full ``text``, so duplicate rows get the same score. A score equal to the
    threshold predicts 1.

    Texts that are null or have no words score 0 and are excluded from training. Rows with a null ``doc_id`` are
    unlabelled. If there is no trusted text, all remaining texts score 0.5 and the prior is null. Empty input produces
    empty output. Other columns are ignored.
    """
    features = _materialize_features(docs, trusted_ids)
    model, prior = _fit(features, settings)
    class_prior = lit(prior).cast("double").alias("class_prior")
    return _with_predictions(features, model, settings).select(
        "doc_id", "text_hash", "score", "predicted", class_prior
    )


def fit_quality_model(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> LinearModel:
    """Fit and return the same model as `score_quality`. Use `with_quality` to apply it to other documents."""
    return _fit(_materialize_features(docs, trusted_ids), settings)[0]


def with_quality(
    docs: DataFrame,
    model: LinearModel,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Add ``score`` and ``predicted``, computed from the full ``text``, to a batch or streaming DataFrame.

    Null or empty texts and threshold ties are handled as in `score_quality`. Rows are scored independently, so
    duplicate rows get identical results and empty input produces empty output. Other columns are preserved unless
    their names collide with an output column.
    """
    features = select_with_pushdown_barrier(
        docs, pack_row(docs), _text_shape_column("text")
    ).select("row", "shape.*")
    return unpack_with_results(
        _with_predictions(features, model, settings), "score", "predicted"
    )


def filter_by_predicted_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
) -> DataFrame:
    """Return the input rows that `score_quality` classifies as high quality, unchanged."""
    model = fit_quality_model(docs, trusted_ids, settings)
    packed = docs.select(pack_row(docs).alias("document"), "text")
    return (
        with_quality(packed, model, settings)
        .filter("predicted = 1")
        .select("document.*")
    )
