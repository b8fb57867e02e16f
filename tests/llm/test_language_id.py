"""Test forward-backward against a brute-force sum over all paths, and language identification on held-out text."""

from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from profilekit.llm.chain import forward_backward
from profilekit.llm.language_id import fit_language_model, identify_languages
from tests.llm.corpus import (
    SYLLABLES,
    Doc,
    assert_same_rows,
    create_docs_df,
    odd_corpus,
    generate_text,
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        create_docs_df(spark, [*odd_corpus(), Doc(500, "123", "digits")]),
        sample_bytes=30_000,
    )


def test_marginals_match_sum_over_all_paths():
    rng = np.random.default_rng(0)
    emissions = rng.random((3, 12)) ** 3
    transitions = rng.random((3, 3))
    boundaries = [0, 5, 6, 12]
    marginals = np.zeros((3, 12))
    transition_counts = np.zeros((3, 3))
    for start, stop in pairwise(boundaries):
        paths = np.array(list(product(range(3), repeat=stop - start)))
        positions = np.arange(start, stop)
        weights = emissions[paths, positions].prod(axis=1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            marginals[path, positions] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    actual = forward_backward(
        emissions, np.isin(np.arange(12), boundaries), transitions
    )
    np.testing.assert_allclose(actual[0], marginals)
    np.testing.assert_allclose(actual[1], transition_counts)


def test_evidence_propagates_across_long_sequence():
    emissions, p_stay = np.ones((2, 900)), 0.9995
    emissions[1, 0] = 1e-30
    marginals, _ = forward_backward(
        emissions,
        np.arange(900) == 0,
        np.array([[p_stay, 1 - p_stay], [1 - p_stay, p_stay]]),
    )
    np.testing.assert_allclose(
        marginals[0], 0.5 + 0.5 * (2 * p_stay - 1) ** np.arange(900)
    )


def test_identifies_language_of_short_held_out_texts(spark, model):
    held_out_docs = [
        Doc(n, generate_text(f"unseen {n}", 6, lang).upper(), lang)
        for n, lang in enumerate(list(SYLLABLES) * 20)
    ]
    result_df = identify_languages(
        create_docs_df(spark, [doc._replace(lang="north") for doc in held_out_docs]),
        model,
    )
    assert_same_rows(
        result_df.select("doc_id", "lang_pred"),
        [(doc.doc_id, doc.lang) for doc in held_out_docs],
    )
    assert model.languages == sorted(SYLLABLES)


def test_segments_code_switched_text_and_labels_shared_words_by_context(spark, model):
    segments = {
        "east": "кало нист in вора шеда",
        "south": "lami so an roción quedo teña in ñala",
        "north": "grávik skøy",
    }
    text = ", ".join(segments.values())
    row = identify_languages(
        create_docs_df(spark, [Doc(1, f"({text})")]), model
    ).first()
    assert {
        span.lang: f"({text})"[span.start : span.stop] for span in row.spans
    } == segments
    assert row.lang_pred == "south" and row.score == pytest.approx(8 / 15, abs=0.05)


def test_preserves_edge_case_rows_and_labels_texts_without_letters_undetermined(
    docs, model
):
    rows = identify_languages(docs, model).collect()
    expected_undetermined = Counter(
        (doc.doc_id, not any(map(str.isalpha, doc.text or ""))) for doc in odd_corpus()
    )
    assert (
        Counter((row.doc_id, row[1:] == ("und", 0, [])) for row in rows)
        == expected_undetermined
    )
    (longest,) = (row for row in rows if row.doc_id == 2**62)
    assert longest.lang_pred == "north" and longest.spans[-1].stop == max(
        len(doc.text or "") for doc in odd_corpus()
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_untrained_model_predicts_undetermined(spark, no_docs):
    untrained_model = fit_language_model(no_docs)
    result_df = identify_languages(
        create_docs_df(spark, [Doc(1, "words"), Doc(2, None)]), untrained_model
    )
    assert_same_rows(result_df.drop("spans"), [(1, "und", 0), (2, "und", 0)])
    assert identify_languages(no_docs, untrained_model).isEmpty()
