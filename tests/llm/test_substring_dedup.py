"""Test the FM-index against naive search and substring deduplication against brute-force window counts."""

import re
from collections import Counter
from itertools import batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from profilekit.llm.fm_index import FMIndex
from profilekit.llm.substring_dedup import remove_repeated_windows
from tests.llm.corpus import (
    Doc,
    assert_same_rows,
    create_docs_df,
    odd_corpus,
    generate_text,
    words,
)

symbol_texts = st.lists(st.integers(0, 5), max_size=150).map(
    lambda symbols: bytes([*symbols, 0])
)


def remove_duplicate_substrings(corpus, width):
    tokenised = [words(doc.text) for doc in corpus]
    windows = [
        [tuple(tokens[pos : pos + width]) for pos in range(len(tokens) - width + 1)]
        for tokens in tokenised
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for doc, tokens, doc_windows in zip(corpus, tokenised, windows, strict=True):
        covered = {
            pos + n
            for pos, window in enumerate(doc_windows)
            if counts[window] > 1
            for n in range(width)
        }
        deduped_text = " ".join(
            word for pos, word in enumerate(tokens) if pos not in covered
        )
        span_bounds = sorted(covered ^ {pos + 1 for pos in covered})
        yield doc.doc_id, len(tokens), len(covered), deduped_text, tuple(
            batched(span_bounds, 2)
        )


def make_corpus_with_duplicates():
    """Build a corpus with periodic text and duplicates around the window size, both across and within documents."""
    placements = [(size, n) for size in (34, 35, 90) for n in range(9)]
    texts = [
        f"{generate_text((n, size), n)}\n{generate_text(size, size)}  {generate_text((size, n), 40)}"
        for size, n in placements
    ]
    twice = generate_text("twice", 36)
    texts += [
        f"{twice} and {twice}",
        "ha " * 35,
        "ho " * 36,
        "tick tock " * 18,
        "so on and " * 90 + "end",
    ]
    texts += [
        generate_text("case", 50),
        generate_text("case", 50).upper(),
        " ".join(words(generate_text("long", 60_000))[-40:]),
    ]
    return [*odd_corpus(), *(Doc(1000 + n, text) for n, text in enumerate(texts))]


@settings(database=None, deadline=None)
@given(symbol_texts, symbol_texts, st.integers(1, 3))
def test_matching_statistics_match_naive_search(indexed, query, occurrences):
    def is_frequent(phrase):
        return (
            0 not in phrase
            and sum(indexed.startswith(phrase, pos) for pos in range(len(indexed)))
            >= occurrences
        )

    query += indexed[:30] + b"\0"
    ends = np.arange(len(query))
    expected = [
        sum(is_frequent(query[start : end + 1]) for start in range(end + 1))
        for end in ends
    ]
    index = FMIndex(np.array(list(indexed)))
    min_counts = np.full(len(ends), occurrences)
    assert (
        index.matching_statistics(np.array(list(query)), ends, min_counts).tolist()
        == expected
    )


@pytest.mark.parametrize("width, passages_per_anchor", [(35, 1000), (35, 2), (4, 1000)])
def test_deduplication_matches_brute_force(spark, width, passages_per_anchor):
    corpus = make_corpus_with_duplicates()
    shard_options = {
        "words_per_shard": 2000,
        "max_passages_per_anchor": passages_per_anchor,
    }
    cleaned = remove_repeated_windows(
        create_docs_df(spark, corpus), width, **shard_options
    ).collect()
    assert Counter((*row[:-1], tuple(row.removed)) for row in cleaned) == Counter(
        remove_duplicate_substrings(corpus, width)
    )


def test_keep_layout_preserves_whitespace(spark):
    def remove_spans(text, spans):
        leading, *segments = re.split(r"(?<![^ \t-\r])(?=[^ \t-\r])", text or "")
        removed_positions = {pos for start, stop in spans for pos in range(start, stop)}
        return leading + "".join(
            segment
            for pos, segment in enumerate(segments)
            if pos not in removed_positions
        )

    corpus = [
        *make_corpus_with_duplicates(),
        Doc(5000, f"  Title\n\n{generate_text(90, 90)}\nif so:\n\tend\n"),
    ]
    expected = [
        (doc.doc_id, remove_spans(doc.text, row[-1]))
        for doc, row in zip(corpus, remove_duplicate_substrings(corpus, 35))
    ]
    assert_same_rows(
        remove_repeated_windows(create_docs_df(spark, corpus), keep_layout=True).select(
            "doc_id", "text"
        ),
        expected,
    )
    assert expected[-1] == (5000, "  Title\n\nif so:\n\tend\n")


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_windows(no_docs).isEmpty()
