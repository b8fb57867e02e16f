"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations, pairwise

import pytest
import xxhash

from profilekit.llm.components import connected_components
from profilekit.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from profilekit.operators import distribution
from tests.compare import physical_plan, rows_of
from tests.llm.corpus import (
    Doc,
    assert_same_rows,
    create_docs_df,
    collect_filtered_docs,
    tokenize_lowercase,
    odd_corpus,
    generate_text,
    shingles,
)


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def fingerprint(text):
    hashes = [
        xxhash.xxh64_intdigest(shingle.encode(), 42)
        for shingle in shingles(tokenize_lowercase(text), 3)
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )
    )


def components(nodes, edges) -> dict:
    groups = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return groups


def close_groups(fingerprints, max_distance):
    return components(
        fingerprints,
        (
            pair
            for pair in combinations(fingerprints, 2)
            if hamming_distance(*pair) <= max_distance
        ),
    )


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(spark):
    near_duplicates = [
        Doc(600 - n, f"{generate_text('original', 400)} {generate_text(n, n)}")
        for n in range(12)
    ]
    corpus = [*odd_corpus(), *near_duplicates, Doc(None, near_duplicates[0].text)]
    fingerprints = list(map(fingerprint, (doc.text for doc in corpus)))
    groups = close_groups(set(fingerprints), 2)
    assert max(map(len, groups.values())) > 2

    def get_min_doc_id(fp):
        ids = (
            doc.doc_id
            for doc, other_fp in zip(corpus, fingerprints, strict=True)
            if other_fp in groups[fp]
        )
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = [
        (doc.doc_id, fp, get_min_doc_id(fp))
        for doc, fp in zip(corpus, fingerprints, strict=True)
    ]
    assert_same_rows(
        find_near_duplicate_groups(create_docs_df(spark, corpus)), expected
    )
    deduplicated = [
        (doc.doc_id, fingerprints[corpus.index(doc)])
        for doc in collect_filtered_docs(
            drop_near_duplicates(create_docs_df(spark, corpus))
        )
    ]
    assert (
        len(deduplicated)
        == len({groups[fp] for _, fp in deduplicated})
        == len(set(groups.values()))
    )
    assert all(doc_id == get_min_doc_id(fp) for doc_id, fp in deduplicated)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_edges_respect_max_distance_and_connect_all_near_duplicates(
    spark, max_distance
):
    rng = random.Random(max_distance)
    bit_positions = [0, 1, 7, 13, 20, 31, 32, 40, 47, 55, 62, 63]
    fingerprints = {
        to_signed_int64(sum(rng.getrandbits(1) << bit for bit in bit_positions))
        for _ in range(300 // (1 + max_distance**2))
    }
    edges = rows_of(
        find_fingerprint_edges(
            spark.createDataFrame(zip(fingerprints), "fingerprint bigint"), max_distance
        )
    )
    assert all(hamming_distance(*edge) <= max_distance for edge in edges)
    assert components(fingerprints, edges) == close_groups(fingerprints, max_distance)


def test_connected_components_labels_chain_and_star_with_min_node(spark, monkeypatch):
    monkeypatch.setattr(distribution, "ROWS_PER_SALT", 50)
    edges = [
        *pairwise(random.Random(0).sample(range(-10, 14), 24)),
        *((999, n) for n in range(100, 300)),
        (500, 500),
    ]
    groups = components({node for edge in edges for node in edge}, edges)
    result_df = connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    assert_same_rows(
        result_df,
        [(node, min(group)) for node, group in groups.items() if len(group) > 1],
    )


def test_deduplication_does_not_shuffle_after_final_join(spark):
    post_join_plan, _, _ = physical_plan(
        drop_near_duplicates(create_docs_df(spark, odd_corpus()[:3]))
    ).partition("Join")
    assert "Aggregate" in post_join_plan and "Exchange" not in post_join_plan


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).isEmpty()
