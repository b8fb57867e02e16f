"""Tests for toxicity scoring, based on accuracy on held-out documents."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from profilekit.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    ftrl_proximal,
    extract_hashed_features,
    score_toxicity,
)
from tests.compare import rows_of
from tests.llm.corpus import (
    TOXIC_WORDS,
    Doc,
    assert_same_rows,
    create_docs_df,
    collect_filtered_docs,
    odd_corpus,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_text(seed: int, n_words: int) -> str:
    first, second = random.Random(seed).sample(TOXIC_WORDS, 2)
    return f"{generate_text(seed, n_words)} {first.title()}! {generate_text(-seed, 20)} {second}, {generate_text(seed + 0.5, 5)}"


def make_labelled_docs(ids):
    return [
        Doc(n, generate_toxic_text(n, 60) if n % 5 == 0 else generate_text(n, 90))
        for n in ids
    ]


@pytest.fixture(scope="module")
def model(spark):
    ids = range(1000, 1400)
    edge_case_labels = [
        (None, 1),
        (1001, None),
        (1002, 7),
        (1005, 0),
        (1005, 1),
        (-77, 1),
    ]
    labels_df = spark.createDataFrame(
        [(n, int(n % 5 == 0)) for n in ids] + edge_case_labels, LABEL_SCHEMA
    )
    return fit_toxicity(
        create_docs_df(
            spark, [*make_labelled_docs(ids), *odd_corpus(), Doc(1001, None)]
        ),
        labels_df,
    )


def test_sparse_model_classifies_unseen_documents(spark, model):
    unseen = [
        *make_labelled_docs(range(2000, 2100)),
        Doc(3000, generate_toxic_text(1, 30_000)),
    ]
    scored_df = score_toxicity(create_docs_df(spark, unseen), model)
    assert_same_rows(
        scored_df.drop("score"),
        [(doc.doc_id, int(doc.doc_id % 5 == 0)) for doc in unseen],
    )
    assert len(model.features) < 200


def test_score_is_sigmoid_of_max_passage_margin_over_distinct_features(docs, model):
    weights = dict(zip(model.features.tolist(), model.weights, strict=True))
    step = model.settings.passage_step

    def compute_margin(passage):
        features = set(
            extract_hashed_features(pa.array([" ".join(passage)]), model.settings)[
                1
            ].tolist()
        )
        return model.intercept + sum(weights.get(feature, 0) for feature in features)

    def score(text):
        words = re.findall(r"[^\W_]+", text or "")
        max_margin = max(
            compute_margin(words[start : start + 2 * step])
            for start in range(0, max(len(words) - step, 1), step)
        )
        return 1 / (1 + np.exp(-max_margin))

    actual = sorted(row[1] for row in rows_of(score_toxicity(docs, model)))
    assert actual == pytest.approx(sorted(score(doc.text) for doc in odd_corpus()))


def test_detects_unseen_inflections_of_toxic_words(model):
    inflected = f"{generate_text(1, 60)} Nitwitted {generate_text(2, 20)} lummoxes!"
    assert model.predict(pa.array([inflected]))[0].as_py() >= 0.7


def test_weights_sum_within_passage_at_any_offset_but_not_across_passages():
    settings = ToxicitySettings(patterns=((),), stem_letters=(), passage_step=5)
    features = np.sort(extract_hashed_features(pa.array(["dolt dunce"]), settings)[1])
    model = ToxicityModel(settings, -3.0, features, np.array([2.0, 2.0]))

    def predict_labels(gap):
        texts = [
            f"{'so ' * n_before}dolt {'so ' * gap}dunce{' so' * n_after}"
            for n_before in range(22)
            for n_after in range(9)
        ]
        return set(model.predict(pa.array(texts)).to_numpy() >= 0.7)

    assert (predict_labels(0), predict_labels(4), predict_labels(9)) == (
        {True},
        {True},
        {False},
    )


def test_drop_toxic_preserves_clean_rows(spark, model):
    clean_docs = collect_filtered_docs(
        drop_toxic(
            create_docs_df(
                spark, [*odd_corpus(), Doc(None, generate_toxic_text(3, 40))]
            ),
            model,
        )
    )
    assert sorted(clean_docs, key=repr) == sorted(odd_corpus(), key=repr)


def test_skip_grams_distinguish_order_and_distance():
    features = [
        set(extract_hashed_features(pa.array([text]), ToxicitySettings())[1])
        for text in ("a x b", "a y b", "b x a")
    ]
    assert [
        len(features[0]),
        len(features[0] & features[1]),
        len(features[0] & features[2]),
    ] == [6, 3, 3]


def test_ftrl_converges_to_regularised_loss_optimum():
    rng = np.random.default_rng(0)
    x = np.column_stack([np.ones(400), rng.random((400, 6)) < 0.4])
    labels = (
        np.argsort(np.argsort(2 * x[:, 1] - x[:, 2] + rng.logistic(size=400))) // 200
    )
    settings = ToxicitySettings(passes=60, rate=0.2, rate_smoothing=1, l1=0.4)
    weights = ftrl_proximal(
        [np.flatnonzero(row) for row in x], labels, np.ones(7), settings
    )
    gradient = x.T @ (1 / (1 + np.exp(-x @ weights)) - labels)
    assert gradient[:3] == pytest.approx([0, -8, 8], abs=1.5)
    assert (weights == 0).sum() >= 2 and (np.abs(gradient) < 9.5).all()


def test_untrained_model_flags_nothing_and_handles_empty_input(spark, docs, no_docs):
    untrained = fit_toxicity(no_docs, spark.createDataFrame([], LABEL_SCHEMA))
    assert set(rows_of(score_toxicity(docs, untrained).drop("doc_id"))) == {(0.5, 0)}
    assert score_toxicity(no_docs, untrained).isEmpty()
