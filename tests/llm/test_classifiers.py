"""Test the quality and toxicity models on held-out documents."""

import random

import numpy as np
import pytest

from tests.llm.corpus import documents, create_df, edge_case_rows, words
from tests.support.compare import to_multiset
from tieout.llm import quality, toxicity
from tieout.llm.features import SampleLimit, labelled_sample, vocabulary
from tieout.llm.linear import SparseRows, sigmoid

# Synthetic placeholders for insults and threats.
INSULTS = ["grubnik", "florp", "snarglewit"]
THREATS = ["zapyou", "bonkem"]
CATEGORIES = ["insult", "threat", "severe"]
LABELS_SCHEMA = "doc_id bigint, insult int, threat boolean, severe int"
RATINGS_SCHEMA = "doc_id bigint, grade int"


def inject_words(
    rng: random.Random, tokens: list[str], extra_words: list[str], fraction: float
) -> list[str]:
    for word in rng.choices(
        extra_words, k=max(2, round(fraction * len(tokens))) if fraction else 0
    ):
        tokens.insert(rng.randrange(len(tokens)), word)
    return tokens


@pytest.fixture(scope="module")
def graded(spark):
    """Return documents, grades and a model fitted on two thirds of the data. Lower grades have more symbol noise."""
    rng = random.Random(1)
    noise_rates = {1: 0.6, 2: 0.25, 3: 0.07, 5: 0}
    grades = rng.choices(list(noise_rates), k=600)
    texts = [
        " ".join(
            inject_words(rng, words(rng, rng.randint(60, 200)), ["$$$"], noise_rates[g])
        )
        for g in grades
    ]
    docs = documents(spark, enumerate(texts))
    ratings = create_df(
        spark,
        [*enumerate(grades[:400]), (0, grades[0]), (401, None), (None, 1), (77777, 1)],
        RATINGS_SCHEMA,
    )
    return docs, grades, quality.fit_quality_model(docs, ratings)


@pytest.fixture(scope="module")
def abusive(spark):
    """Return documents, labels and a chain fitted on two thirds of the data. Severe means both insult and threat."""
    rng, texts, labels = random.Random(2), [], []
    for doc_id in range(900):
        is_insult = rng.random() < 0.3
        is_threat = rng.random() < 0.3
        tokens = inject_words(
            rng, words(rng, rng.randint(30, 200)), INSULTS, 0.04 * is_insult
        )
        texts.append(" ".join(inject_words(rng, tokens, THREATS, 0.04 * is_threat)))
        labels.append((doc_id, int(is_insult), is_threat, int(is_insult and is_threat)))
    docs = documents(spark, enumerate(texts))
    train_labels = create_df(
        spark,
        [*labels[:600], (600, None, None, None), (601, labels[601][1], None, None)],
        LABELS_SCHEMA,
    )
    return docs, labels, toxicity.fit_classifier_chain(docs, train_labels, CATEGORIES)


def test_ordinal_regression_recovers_true_parameters():
    rng = np.random.default_rng(0)
    inputs = rng.normal(size=(20_000, 2))
    weights = [1.5, -0.7]
    thresholds = [-1.0, 0.3, 2.0]
    levels = np.searchsorted(
        thresholds, inputs @ weights + rng.logistic(size=len(inputs))
    )
    features = SparseRows(
        *np.indices(inputs.shape).reshape(2, -1), inputs.ravel(), len(inputs)
    )
    fitted_params = quality._fit(features, 2, levels, 3, ridge=0.01)
    assert np.concatenate(fitted_params) == pytest.approx(
        weights + thresholds, abs=0.07
    )


def test_grades_and_keep_flags_are_accurate_on_held_out_documents(graded):
    docs, grades, model = graded
    assert (
        model.grades.tolist() == [1, 2, 3, 5] and (np.diff(model.thresholds) > 0).all()
    )
    rows = (
        quality.grade_documents(docs, model, min_grade=3)
        .filter("doc_id >= 400")
        .collect()
    )
    assert np.mean([abs(row.expected_grade - grades[row.doc_id]) for row in rows]) < 0.2
    assert np.mean([row.keep == (grades[row.doc_id] >= 3) for row in rows]) > 0.97
    grade_probs = -np.diff([1, *sigmoid(rows[0].score - model.thresholds), 0])
    assert rows[0].expected_grade == pytest.approx(grade_probs @ model.grades)
    assert rows[0].tail_probability == pytest.approx(grade_probs[2:].sum())


def test_grades_all_edge_case_rows(spark, graded):
    rows = quality.grade_documents(
        documents(spark, edge_case_rows()), graded[2], min_grade=3
    ).collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in edge_case_rows()]
    assert all(1 <= row.expected_grade <= 5 for row in rows)
    assert rows[0][1:] == rows[1][1:] and rows[-1] == rows[-2]


@pytest.mark.parametrize(("ratings", "grade"), [([], 0), ([(9004, 4)], 4)])
def test_predicts_constant_grade_with_fewer_than_two_classes(spark, ratings, grade):
    docs = documents(spark, edge_case_rows(100))
    model = quality.fit_quality_model(docs, create_df(spark, ratings, RATINGS_SCHEMA))
    assert {
        row.expected_grade for row in quality.grade_documents(docs, model, 1).collect()
    } == {grade}
    assert quality.grade_documents(documents(spark, []), model, 1).collect() == []


def test_chain_predicts_all_categories_on_held_out_documents(abusive):
    docs, labels, chain = abusive
    rows = (
        toxicity.classify_toxicity(docs, chain, reject=["severe"])
        .filter("doc_id > 601")
        .collect()
    )
    for index, category in enumerate(CATEGORIES, 1):
        assert (
            np.mean(
                [
                    (row.probabilities[category] > 0.5) == labels[row.doc_id][index]
                    for row in rows
                ]
            )
            > 0.97
        )
    assert all(row.toxic == (row.probabilities.severe >= 0.5) for row in rows)
    assert (chain.links[2].earlier_weights > 1).all()


def test_downstream_classifiers_train_on_out_of_fold_predictions(
    spark, abusive, monkeypatch
):
    fit_calls = []
    original_fit_link = toxicity._fit_link

    def spy_fit_link(features, upstream_probs, targets, train_mask, ridge):
        fit_calls.append(
            (
                features,
                upstream_probs.copy(),
                train_mask,
                original_fit_link(features, upstream_probs, targets, train_mask, ridge),
            )
        )
        return fit_calls[-1][-1]

    monkeypatch.setattr(toxicity, "_fit_link", spy_fit_link)
    toxicity.fit_classifier_chain(
        abusive[0],
        create_df(spark, abusive[1][:200], LABELS_SCHEMA),
        CATEGORIES[:2],
        folds=3,
    )
    _, *fold_fits, (_, out_of_fold_probs, _, _) = fit_calls
    assert (sum(~train_mask for _, _, train_mask, _ in fold_fits) == 1).all()
    for features, upstream_probs, train_mask, link in fold_fits:
        assert out_of_fold_probs[~train_mask, 0] == pytest.approx(
            link.predict(features, upstream_probs)[~train_mask]
        )


def test_drop_toxic_preserves_edge_case_rows(spark, abusive):
    docs = documents(spark, [*edge_case_rows(), (1, "ka ro GRUBNIK mi florp, tu")])
    filtered_df = toxicity.drop_toxic(docs, abusive[2])
    assert filtered_df.columns == docs.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        edge_case_rows()
    )


def test_drop_toxic_matches_classification_without_shuffle(spark, abusive, capsys):
    docs, _, chain = abusive
    filtered_df = toxicity.drop_toxic(docs, chain, CATEGORIES[1:], threshold=0.3)
    expected_df = toxicity.classify_toxicity(
        docs, chain, CATEGORIES[1:], threshold=0.3
    ).filter("NOT toxic")
    assert (
        to_multiset(filtered_df.select("doc_id"))
        == to_multiset(expected_df.select("doc_id"))
        and 0 < filtered_df.count() < docs.count()
    )
    filtered_df.explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "Exchange" not in plan


def test_chain_fitted_on_empty_data_predicts_zero_toxicity(spark):
    chain = toxicity.fit_classifier_chain(
        documents(spark, []), create_df(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert {
        row.toxicity
        for row in toxicity.classify_toxicity(
            documents(spark, edge_case_rows(100)), chain
        ).collect()
    } == {0}


def test_labelled_sample_respects_limits_and_deduplicates(spark):
    docs = documents(
        spark, [(doc_id, f"text number {doc_id % 30:02}") for doc_id in range(300)]
    )
    ratings = create_df(spark, [(doc_id, 1) for doc_id in range(300)], RATINGS_SCHEMA)
    for limit, expected_count in [
        (SampleLimit(), 30),
        (SampleLimit(texts=7), 7),
        (SampleLimit(text_bytes=50), 3),
    ]:
        assert (
            labelled_sample(docs, ratings, ["grade"], [vocabulary], limit)[0].height
            == expected_count
        )
