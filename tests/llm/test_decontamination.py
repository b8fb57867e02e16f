"""Test the containment search against a brute-force comparison of all documents and benchmark items."""

import re
from collections import Counter

import duckdb
import pytest

from profilekit.llm import decontamination, sql
from profilekit.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    item_signatures,
)
from profilekit.operators import distribution
from tests.llm.corpus import (
    Doc,
    assert_same_rows,
    create_docs_df,
    collect_filtered_docs,
    odd_corpus,
    generate_text,
    shingles,
    words,
)

BENCHMARK_ITEM_SIZES = (5, 6, 9, 12, 14, 20, 21, 36, 37, 59, 300)
BENCHMARK_ITEMS = [
    *(
        (size, generate_text(f"item {size}", size, "south"))
        for size in BENCHMARK_ITEM_SIZES
    ),
    (1000, generate_text("item 14", 14, "south").upper()),
    (1001, "two words"),
    (1002, None),
    (1003, "?!"),
    (None, generate_text("no item id", 30)),
    (1004, " ".join(words(generate_text("long", 60_000))[-15:])),
]


def make_contaminated_corpus():
    """Embed full and truncated copies of each item so that containment scores fall on both sides of the threshold."""
    prefixes = [
        words(text)[: len(words(text)) - n_dropped]
        for _, text in BENCHMARK_ITEMS
        for n_dropped in (0, 1, 2, 3, 6, 7, 11, 12, 59, 60)
    ]
    texts = [
        f"{generate_text(n, 20)}: {', '.join(prefix).title()}.\n{generate_text(-n, 20)}"
        for n, prefix in enumerate(prefixes)
    ]
    texts.append(" / ".join(text for _, text in BENCHMARK_ITEMS[3:6]))
    return [
        *odd_corpus(),
        *(Doc(1000 + n, text) for n, text in enumerate(texts)),
        *[Doc(None, texts[0])] * 2,
    ]


def shingle_set(text, width=5):
    return frozenset(shingles(re.findall(r"[^\W_]+", (text or "").lower()), width))


def find_contained_items(doc, threshold):
    doc_shingles = {
        shingle for width in range(1, 6) for shingle in shingle_set(doc.text, width)
    }
    items = {shingle_set(text): item_id for item_id, text in reversed(BENCHMARK_ITEMS)}
    scores = [
        (item_id, len(item_shingles & doc_shingles) / len(item_shingles))
        for item_shingles, item_id in items.items()
        if item_shingles
    ]
    return sorted(
        (match for match in scores if match[1] >= threshold),
        key=lambda match: (-match[1], match[0]),
    )


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(
        BENCHMARK_ITEMS + BENCHMARK_ITEMS[:2], "item_id bigint, text string"
    )


@pytest.mark.parametrize("threshold, is_large", [(0.8, False), (0.3, True)])
def test_find_contamination_matches_brute_force(
    spark, benchmark, monkeypatch, threshold, is_large
):
    if is_large:
        monkeypatch.setattr(distribution, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(decontamination, "FILTER_BLOCK_BITS", 4)
        monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", 2)
    matches = [
        (doc.doc_id, find_contained_items(doc, threshold))
        for doc in make_contaminated_corpus()
    ]
    expected = [
        (doc_id, bool(items), len(items), *(items[0] if items else (None, None)))
        for doc_id, items in matches
    ]
    assert_same_rows(
        find_contamination(
            create_docs_df(spark, make_contaminated_corpus()),
            benchmark,
            threshold=threshold,
        ),
        expected,
    )


def test_drop_contaminated_preserves_clean_rows(spark, benchmark):
    clean_docs = collect_filtered_docs(
        drop_contaminated(create_docs_df(spark, make_contaminated_corpus()), benchmark)
    )
    assert sorted(clean_docs, key=repr) == sorted(
        (
            doc
            for doc in make_contaminated_corpus()
            if not find_contained_items(doc, 0.8)
        ),
        key=repr,
    )


@pytest.mark.parametrize("sizes", [(1, 2, 3, 4, 5, 9), (2, 4), (3,)])
def test_detects_short_items_at_any_position(spark, sizes):
    items = {
        size: " ".join(f"w{size}x{index}" for index in range(size)) for size in sizes
    }
    contaminated = [
        (size, template.format(item))
        for size, item in items.items()
        for template in ("{}", "a {}", "{} a b c d e")
    ]
    contaminated += [
        (size, f"a b c d e: {item.upper()}{suffix}")
        for size, item in items.items()
        for suffix in ("", ". f g")
    ]
    clean = [f"a b c d e{item.replace(' ', ' and ')}" for item in items.values()]
    clean += [item.replace(" ", " and ") for size, item in items.items() if size > 1]
    docs_df = create_docs_df(
        spark,
        [Doc(*row) for row in enumerate([text for _, text in contaminated] + clean)],
    )
    benchmark_df = spark.createDataFrame(
        list(items.items()), "item_id bigint, text string"
    )
    expected = [(n, True, 1, size, 1) for n, (size, _) in enumerate(contaminated)]
    expected += [
        (len(contaminated) + n, False, 0, None, None) for n in range(len(clean))
    ]
    assert_same_rows(find_contamination(docs_df, benchmark_df), expected)
    with duckdb.connect() as connection:
        connection.register("documents", docs_df.select("doc_id", "text").toArrow())
        connection.register("benchmark", benchmark_df.toArrow())
        assert Counter(connection.sql(sql.BENCHMARK_LEAKS).fetchall()) == Counter(
            expected
        )


def test_signatures_exclude_shared_instruction(spark):
    instruction = generate_text("instruction", 15)
    items = [
        (n, words(f"{instruction} {generate_text(n, 30, 'east')}")) for n in range(40)
    ]
    signatures = item_signatures(
        spark.createDataFrame(items, "item int, words array<string>"), 5, 0.8
    ).collect()
    assert {row.item for row in signatures} == set(range(40))
    assert (
        max(Counter(row.hash for row in signatures).values())
        <= decontamination.COMMON_SHINGLE_ITEM_THRESHOLD
    )


def test_detects_items_dominated_by_shared_instruction(spark, monkeypatch):
    monkeypatch.setattr(distribution, "ROWS_PER_SALT", 2)
    monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", 7)
    instruction = generate_text("instruction", 23)
    benchmark_df = spark.createDataFrame(
        [(n, f"{instruction} {n}") for n in range(30)], "item_id bigint, text string"
    )
    instruction_docs = [
        Doc(n, f"{generate_text(n, 9)} {instruction}") for n in range(6)
    ]
    docs_df = create_docs_df(
        spark,
        [
            *instruction_docs,
            Doc(6, f"{instruction} 17"),
            Doc(7, " ".join(words(instruction)[:19])),
        ],
    )
    expected = [(doc.doc_id, True, 30, 0, 0.95) for doc in instruction_docs] + [
        (6, True, 30, 17, 1),
        (7, False, 0, None, None),
    ]
    assert_same_rows(find_contamination(docs_df, benchmark_df), expected)


def test_empty_inputs_have_no_contamination(docs, no_docs, benchmark):
    assert find_contamination(no_docs, benchmark).isEmpty()
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(odd_corpus())
