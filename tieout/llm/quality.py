"""Document quality scoring with an ordinal cumulative-link regression on hashed text features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, lit

from tieout.llm.features import (
    SampleLimit,
    feature_mask,
    hashed_features,
    labelled_sample,
    style,
    vocabulary,
)
from tieout.llm.frames import Batches, map_batches, slice_batches, select_texts
from tieout.llm.linear import FeatureSelection, SparseRows, minimize, screen, sigmoid

_FEATURE_EXTRACTORS = (vocabulary, style)


@dataclass(frozen=True)
class OrdinalModel:
    """``P(grade >= grades[k + 1]) = sigmoid(score - thresholds[k])``, with one score shared by all grades."""

    grades: np.ndarray
    thresholds: np.ndarray
    screen: FeatureSelection
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    sample_limit: SampleLimit = SampleLimit(),
    ridge: float = 0.05,
) -> OrdinalModel:
    """Fit the model to ``ratings`` (``doc_id`` and a numeric ``grade``) by L2-penalised maximum likelihood.

    Trains on a sample of the rated texts, capped by ``sample_limit``. Null grades and unknown ids are ignored,
    and a text with multiple ratings uses its highest grade. With only one distinct grade, the model always
    predicts that grade; with none, it predicts grade 0.
    """
    features, targets = labelled_sample(
        docs, ratings, ["grade"], _FEATURE_EXTRACTORS, sample_limit
    )
    grades, levels = np.unique(targets[:, 0], return_inverse=True)
    selection = screen(
        features,
        [levels >= cutoff for cutoff in range(1, len(grades))],
        np.ones(len(levels), bool),
    )
    if len(grades) < 2:
        return OrdinalModel(
            grades if len(grades) else np.zeros(1), np.empty(0), selection, np.empty(0)
        )
    weights, thresholds = _fit(
        selection.apply(features),
        len(selection.columns),
        levels,
        len(grades) - 1,
        ridge,
    )
    return OrdinalModel(grades, thresholds, selection, weights)


def _fit(
    features: SparseRows,
    num_features: int,
    levels: np.ndarray,
    num_thresholds: int,
    ridge: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and thresholds. Thresholds are parameterised as softplus increments to keep them ordered."""

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return params[:num_features], np.cumsum(
            [params[num_features], *np.logaddexp(0, params[num_features + 1 :])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        score = features.times(weights)
        bounds = np.array([-np.inf, *thresholds, np.inf])
        lower, upper = bounds[levels], bounds[levels + 1]
        # Factor P(grade) = sigmoid(score - lower) - sigmoid(score - upper) to avoid catastrophic cancellation.
        gap_factor = -np.expm1(lower - upper)
        loss = (
            np.logaddexp(0, lower - score)
            + np.logaddexp(0, score - upper)
            - np.log(gap_factor)
        )
        prob_below = sigmoid(lower - score)
        prob_above = sigmoid(score - upper)
        gap_grad = (1 - gap_factor) / gap_factor
        bound_grad = np.bincount(
            levels, prob_below + gap_grad, num_thresholds + 2
        ) - np.bincount(levels + 1, prob_above + gap_grad, num_thresholds + 2)
        increment_grad = bound_grad[-2:0:-1].cumsum()[::-1] * [
            1,
            *sigmoid(params[num_features + 1 :]),
        ]
        weight_grad = (
            features.transposed_times(prob_above - prob_below, num_features)
            + ridge * weights
        )
        return loss.sum() + ridge * (weights @ weights) / 2, np.concatenate(
            [weight_grad, increment_grad]
        )

    return unpack_params(minimize(objective, np.zeros(num_features + num_thresholds)))


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Grade every row of ``docs``, including duplicate rows and rows with a null id.

    Returns ``doc_id``, the latent ``score``, ``expected_grade``, ``tail_probability`` (``P(grade >= min_grade)``)
    and ``keep`` (``tail_probability >= min_probability``). An empty or null text is graded
    like a very short text.
    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        local_model = broadcast_model.value
        mask = feature_mask(local_model.screen.columns)
        for batch in slice_batches(batches):
            scores = local_model.screen.apply(
                hashed_features(batch["text"], _FEATURE_EXTRACTORS, mask)
            ).times(local_model.weights)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": scores.astype(np.float64)}
            )

    grades = model.grades.tolist()
    tail_probs = [
        lit(1.0),
        *[
            1 / (1 + exp(threshold - col("score")))
            for threshold in model.thresholds.tolist()
        ],
    ]
    expected_grade = sum(
        prob * (grade - prev_grade)
        for prob, grade, prev_grade in zip(tail_probs, grades, [0.0, *grades])
    )
    tail_prob = next(
        (prob for prob, grade in zip(tail_probs, grades) if grade >= min_grade),
        lit(0.0),
    )
    return map_batches(
        select_texts(docs), score_batches, "doc_id bigint, score double"
    ).withColumns(
        {
            "expected_grade": expected_grade,
            "tail_probability": tail_prob,
            "keep": tail_prob >= min_probability,
        }
    )
