"""Toxicity detection with a chain of linear classifiers, one per category."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, col, struct

from tieout.llm.features import (
    SampleLimit,
    feature_mask,
    hashed_features,
    labelled_sample,
    style,
    vocabulary,
)
from tieout.llm.frames import (
    Batches,
    map_batches,
    slice_batches,
    text_hash,
    select_texts,
    filter_by_text,
)
from tieout.llm.linear import FeatureSelection, SparseRows, minimize, screen, sigmoid

_FAMILIES = (vocabulary, style)


@dataclass(frozen=True)
class CategoryClassifier:
    """Logistic regression for one category, using text features and the probabilities of earlier categories."""

    screen: FeatureSelection
    text_weights: np.ndarray
    earlier_weights: np.ndarray
    bias: float

    def predict(self, features: SparseRows, earlier: np.ndarray) -> np.ndarray:
        """Return the category's probability for each row."""
        text_logits = self.screen.apply(features).times(self.text_weights)
        return sigmoid(text_logits + earlier @ self.earlier_weights + self.bias)


@dataclass(frozen=True)
class ClassifierChain:
    """A multi-label model with one classifier per category, in prediction order."""

    categories: tuple[str, ...]
    links: tuple[CategoryClassifier, ...]

    def predict(self, features: SparseRows) -> np.ndarray:
        """Return a probability matrix with one column per category."""
        probabilities = np.empty((features.height, len(self.links)))
        for index, classifier in enumerate(self.links):
            probabilities[:, index] = classifier.predict(
                features, probabilities[:, :index]
            )
        return probabilities

    def predict_texts(self, texts: pa.Array) -> np.ndarray:
        """Extract features from ``texts`` and run :meth:`predict`. Empty texts are harmless and get probability 0."""
        probabilities = self.predict(hashed_features(texts, _FAMILIES, self._wanted))
        probabilities[pc.binary_length(texts).to_numpy() == 0] = 0
        return probabilities

    def places_of(self, categories: Sequence[str] | None) -> list[int]:
        """Return the column indices of ``categories`` (default: all) in the probability matrix."""
        if unknown := set(categories or ()) - set(self.categories):
            raise ValueError(f"the chain does not predict {sorted(unknown)}")
        return [self.categories.index(name) for name in categories or self.categories]

    @cached_property
    def _wanted(self) -> np.ndarray:
        return feature_mask(
            np.concatenate([classifier.screen.columns for classifier in self.links])
        )


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    folds: int = 4,
    sample_limit: SampleLimit = SampleLimit(),
    ridge: float = 0.005,
) -> ClassifierChain:
    """Fit one classifier per category to ``labels`` (``doc_id`` and a 0/1 or boolean column per category).

    Later classifiers train on out-of-fold probabilities from earlier ones. These reflect the uncertainty
    on unseen documents, whereas in-sample predictions would be overconfident.

    Trains on a sample of the labelled texts, capped by ``sample_limit``. A null label excludes the text from that
    category only, and a text with conflicting labels counts as positive. A category with no positive
    examples always gets probability 0.
    """
    if not categories or folds < 2:
        raise ValueError("a chain needs at least one category and two folds")
    features, targets = labelled_sample(
        docs, labels, categories, _FAMILIES, sample_limit
    )
    fold_ids = np.arange(features.height) % folds
    out_of_fold = np.zeros(targets.shape)
    classifiers = []
    for index in range(len(categories)):
        positive = targets[:, index] > 0
        has_label = ~np.isnan(targets[:, index])
        earlier = out_of_fold[:, :index]
        classifiers.append(_fit_link(features, earlier, positive, has_label, ridge))
        for held_out_fold in range(folds if index + 1 < len(categories) else 0):
            fold_classifier = _fit_link(
                features,
                earlier,
                positive,
                has_label & (fold_ids != held_out_fold),
                ridge,
            )
            out_of_fold[fold_ids == held_out_fold, index] = fold_classifier.predict(
                features, earlier
            )[fold_ids == held_out_fold]
    return ClassifierChain(tuple(categories), tuple(classifiers))


def _fit_link(
    features: SparseRows,
    earlier: np.ndarray,
    positive: np.ndarray,
    used: np.ndarray,
    ridge: float,
) -> CategoryClassifier:
    selection = screen(features, [positive], used)
    text_features = selection.apply(features)
    num_features = len(selection.columns)
    if not (positive & used).any():
        return CategoryClassifier(
            selection, np.zeros(num_features), np.zeros(earlier.shape[1]), -np.inf
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = (
            text_features.times(weights) + earlier @ weights[num_features:] + params[-1]
        )
        residuals = used * (sigmoid(logits) - positive)
        weight_grad = (
            np.concatenate(
                [
                    text_features.transposed_times(residuals, num_features),
                    residuals @ earlier,
                ]
            )
            + ridge * weights
        )
        loss = (
            used @ (np.logaddexp(0, logits) - positive * logits)
            + ridge * (weights @ weights) / 2
        )
        return loss, np.append(weight_grad, residuals.sum())

    params = minimize(objective, np.zeros(num_features + earlier.shape[1] + 1))
    return CategoryClassifier(
        selection, params[:num_features], params[num_features:-1], params[-1]
    )


def classify_toxicity(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Run the chain on every row of ``docs``, including duplicate rows and rows with a null id.

    Returns ``doc_id``, ``text_hash``, per-category ``probabilities``, ``toxicity`` (the highest probability among
    the ``reject`` categories, by default all) and ``toxic`` (``toxicity >= threshold``). Empty or null texts
    are treated as harmless and get probability 0.
    Long texts are not truncated, extra columns are ignored, and empty input returns no rows.
    """
    reject_indices = chain.places_of(reject)
    broadcast_chain = docs.sparkSession.sparkContext.broadcast(chain)

    def predict_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            probabilities = broadcast_chain.value.predict_texts(batch["text"])
            probability_lists = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * probabilities.shape[1],
                probabilities.ravel(),
            )
            yield batch.drop_columns("text").append_column("found", probability_lists)

    predictions = map_batches(
        select_texts(docs, text_hash()),
        predict_batches,
        "doc_id bigint, text_hash bigint, found array<double>",
    )
    probability_cols = [
        col("found")[index].alias(name) for index, name in enumerate(chain.categories)
    ]
    toxicity = array_max(array(*[probability_cols[index] for index in reject_indices]))
    return predictions.select(
        "doc_id",
        "text_hash",
        struct(*probability_cols).alias("probabilities"),
        toxicity.alias("toxicity"),
        (toxicity >= threshold).alias("toxic"),
    )


def drop_toxic(
    docs: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop the rows that :func:`classify_toxicity` would flag, preserving duplicate rows and all columns.

    Rows are filtered within their partition, so the corpus is read once and never shuffled, however much is toxic.
    """
    reject_indices = chain.places_of(reject)
    broadcast_chain = docs.sparkSession.sparkContext.broadcast(chain)
    return filter_by_text(
        docs,
        lambda texts: broadcast_chain.value.predict_texts(texts)[:, reject_indices].max(
            axis=1
        )
        < threshold,
    )
