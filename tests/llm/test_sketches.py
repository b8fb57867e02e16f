"""Test scaled sketches against exact shingle sets."""

from collections import Counter

import pytest

from profilekit.llm.sketches import (
    sketch_to_hex,
    containment,
    merge,
    merge_sketches_by,
    estimate_jaccard,
    short_text_containment,
    sketch,
    sketch_documents,
)
from tests.llm.corpus import (
    Doc,
    create_docs_df,
    tokenize_lowercase,
    odd_corpus,
    generate_text,
    shingles,
    words,
)


def compare_sketches(spark, pairs):
    sketches_df = spark.createDataFrame(pairs, "a string, b string").select(
        sketch("a").alias("a"), sketch("b").alias("b")
    )
    a, b = sketches_df
    derived_columns = {
        "contained": containment(a, b),
        "like": estimate_jaccard(a, b),
        "merged": merge(a, b),
        "text": sketch_to_hex(a),
    }
    return sketches_df.withColumns(derived_columns).collect()


def test_sketch_keeps_hashes_below_threshold_or_falls_back_to_negated_hashes(docs):
    rows = docs.select(
        "doc_id", sketch("text", scale=1).alias("every"), sketch("text").alias("kept")
    ).collect()
    shingle_counts = Counter(
        (doc.doc_id, len(set(shingles(tokenize_lowercase(doc.text), 5))))
        for doc in odd_corpus()
    )
    assert Counter((row.doc_id, len(row.every)) for row in rows) == shingle_counts
    for _, all_hashes, sketch_hashes in rows:
        assert sketch_hashes == (
            [value for value in all_hashes if value < 2**60]
            or sorted(-value for value in all_hashes)
        )
    assert sorted(row.sketch for row in sketch_documents(docs).collect()) == sorted(
        row.kept for row in rows
    )


def test_containment_detects_excerpt_despite_low_jaccard_similarity(spark):
    long_text = generate_text("book", 50_000)
    excerpt = " ".join(words(long_text)[30_000:30_800])
    full_match, half_match, no_match = compare_sketches(
        spark,
        [
            (text, long_text)
            for text in (
                excerpt,
                f"{excerpt} {generate_text(1, 800)}",
                generate_text(2, 800),
            )
        ],
    )
    assert (full_match.contained, no_match.contained) == (
        1,
        0,
    ) and full_match.like < 0.03
    assert half_match.contained == pytest.approx(0.5, abs=0.1)


def test_merged_sketches_equal_sketch_of_shingle_union(spark):
    token_lists = [words(generate_text(size, size)) for size in (6, 7, 8, 9, 12, 400)]
    halves = [
        (
            " ".join(tokens[: len(tokens) // 2 + 2]),
            " ".join(tokens[len(tokens) // 2 - 2 :]),
        )
        for tokens in token_lists
    ]
    full_text_rows = compare_sketches(
        spark, [(" ".join(tokens), "") for tokens in token_lists]
    )
    assert [row.merged for row in compare_sketches(spark, halves)] == [
        row.a for row in full_text_rows
    ]
    merged_df = merge_sketches_by(
        sketch_documents(create_docs_df(spark, [Doc(1, half) for half in halves[-1]])),
        "doc_id",
    )
    assert sorted(row.hash for row in merged_df.collect()) == full_text_rows[-1].a


def test_short_and_empty_texts_match_only_when_tokens_are_equal(spark, no_docs):
    rows = compare_sketches(
        spark,
        [(None, " "), ("", "one"), ("One  two", "one two"), ("one two", "one three")],
    )
    assert [row.like for row in rows] == [1, 0, 1, 0]
    assert [len(row.text) for row in rows] == [0, 0, 16, 16]
    assert sketch_documents(no_docs).isEmpty()


def test_jaccard_is_exact_for_fallback_sketches(spark):
    pairs = [(f"a b c d {n} f", f"a b c d {n} g") for n in range(20)]
    similarities = [
        row.like
        for row in compare_sketches(spark, pairs)
        if row.a[0] < 0 and row.b[0] < 0
    ]
    assert similarities and similarities == pytest.approx([1 / 3] * len(similarities))


def test_detects_short_text_contained_in_long_text(spark):
    long_text = f"{generate_text(1, 5000)} One two\nthree  four five six"
    expected = {
        "one TWO": 1,
        "two three four five six": 1,
        "one two three four five x": 0.5,
        "ne two": 0,
        " ": None,
    }
    pairs_df = spark.createDataFrame(
        [(short_text, long_text) for short_text in expected],
        "part string, whole string",
    )
    assert (
        dict(pairs_df.select("part", short_text_containment("part", "whole")).collect())
        == expected
    )
