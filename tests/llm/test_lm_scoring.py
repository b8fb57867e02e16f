"""Test context-tree weighting against its recursive definition, and the unigram baseline against token counts."""

import math
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from profilekit.llm import context_tree, tallies
from profilekit.llm.context_tree import compute_code_lengths
from profilekit.llm.lm_scoring import score_documents
from tests.compare import rows_of
from tests.llm.corpus import Doc, create_docs_df, tokenize_lowercase, odd_corpus


class ReferenceContextTree:
    """Reference model: a bit's probability is the ratio of the root's weighted probability with and without it."""

    def __init__(self, texts: list[str], depth: int):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        for ngram, count in Counter(
            ngram for text in texts for ngram in self.grams(text)
        ).items():
            for bit_prefix, bit in self.decisions(ngram):
                for order in range(depth + 1):
                    self.counts[bit_prefix, ngram[depth - order : -1]][bit] += count
                    if order:
                        self.children[bit_prefix, ngram[depth - order + 1 : -1]].add(
                            ngram[depth - order : -1]
                        )
        self.below, self.cost = cache(self._below), cache(self._cost)

    def grams(self, text: str) -> list[bytes]:
        padded = b"\xff" * self.depth + text.encode() + b"\xff"
        return [
            padded[start : start + self.depth + 1]
            for start in range(len(padded) - self.depth)
        ]

    @staticmethod
    def decisions(ngram: bytes) -> list[tuple[str, int]]:
        return [(f"{ngram[-1]:08b}"[:n], int(f"{ngram[-1]:08b}"[n])) for n in range(8)]

    def _below(self, bit_prefix: str, context: bytes) -> float:
        return sum(
            self.weighted(bit_prefix, child)
            for child in self.children[bit_prefix, context]
        )

    def weighted(
        self,
        bit_prefix: str,
        context: bytes,
        ngram: bytes = b"",
        bit: int | None = None,
    ) -> float:
        zeros, ones = (
            count + (bit == value)
            for value, count in enumerate(self.counts[bit_prefix, context])
        )
        node_log_prob = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(context) == self.depth:
            return node_log_prob
        children_log_prob = self.below(bit_prefix, context)
        if ngram:
            child = ngram[self.depth - len(context) - 1 : -1]
            children_log_prob += self.weighted(
                bit_prefix, child, ngram, bit
            ) - self.weighted(bit_prefix, child)
        return float(np.logaddexp(node_log_prob, children_log_prob)) - math.log(2)

    def _cost(self, ngram: bytes) -> float:
        return sum(
            self.weighted(bit_prefix, b"") - self.weighted(bit_prefix, b"", ngram, bit)
            for bit_prefix, bit in self.decisions(ngram)
        )

    def bits(self, text: str) -> float:
        return sum(map(self.cost, self.grams(text))) / math.log(2)


def assert_close(result_df, expected):
    actual_rows, expected_rows = (
        sorted(rows, key=lambda row: (repr(row[0]), row[1:]))
        for rows in (rows_of(result_df), expected)
    )
    assert [row[0] for row in actual_rows] == [row[0] for row in expected_rows]
    np.testing.assert_allclose(
        [row[1:] for row in actual_rows], [row[1:] for row in expected_rows], rtol=1e-7
    )


def test_scores_match_reference_when_most_keys_are_not_broadcast(docs, monkeypatch):
    monkeypatch.setattr(tallies, "MAX_BROADCAST_BYTES", 2000)
    monkeypatch.setattr(context_tree, "GRAMS_PER_TASK", 500)
    train_tokens = [
        tokenize_lowercase(doc.text)
        for doc in odd_corpus()
        if doc.doc_id is not None and doc.doc_id % 5
    ]
    counts = Counter(token for tokens in train_tokens for token in [*tokens, None])
    total = counts.total()
    tree = ReferenceContextTree(
        [" ".join(tokens) for tokens in train_tokens], context_tree.DEPTH
    )

    def compute_expected_row(doc):
        text = " ".join(tokenize_lowercase(doc.text))
        tokens = [*tokenize_lowercase(doc.text), None]
        unigram_log_prob = sum(
            math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        tree_scores = -tree.bits(text) * math.log10(2), tree.bits(text) / (
            len(text.encode()) + 1
        )
        return (
            doc.doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
            unigram_log_prob,
            *tree_scores,
        )

    assert_close(
        score_documents(docs, col("doc_id") % 5 != 0),
        list(map(compute_expected_row, odd_corpus())),
    )


@pytest.mark.parametrize("depth", [2, 4, 6])
def test_held_out_text_has_shorter_code_length_than_reversed_text(spark, depth):
    train_docs = list(odd_corpus()[:44])
    held_out_docs = [
        Doc(1000, odd_corpus()[44].text),
        Doc(1001, odd_corpus()[44].text[::-1]),
        Doc(1002, None),
    ]
    lengths_df = compute_code_lengths(
        create_docs_df(spark, train_docs + held_out_docs), col("doc_id") < 1000, depth
    ).filter("doc_id >= 1000")
    original_row, reversed_row, empty_row = sorted(rows_of(lengths_df))
    tree = ReferenceContextTree([doc.text for doc in train_docs], depth)
    assert [original_row[1], reversed_row[1], empty_row[1]] == pytest.approx(
        [tree.bits(doc.text or "") for doc in held_out_docs]
    )
    assert original_row[2] < 2 and reversed_row[2] > 2 * original_row[2]


def test_untrained_model_scores_eight_bits_per_byte(spark, no_docs):
    scored_df = score_documents(
        create_docs_df(spark, [Doc(1, "ab  c"), Doc(2, None)]), lit(False)
    )
    assert_close(
        scored_df,
        [
            (1, 3, 0, 0, 0, -40 * math.log10(2), 8),
            (2, 1, 0, 0, 0, -8 * math.log10(2), 8),
        ],
    )
    assert score_documents(no_docs, lit(True)).isEmpty()
