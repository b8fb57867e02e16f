"""Tests for tokenisation and hashing on Arrow buffers, and for bounded sampling."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from profilekit.llm.frames import (
    select_keyed_texts,
    sample_per_class,
    limit_bytes_per_class,
)
from profilekit.llm.text import chunk_slices, hash_strings, split_words
from tests.llm.corpus import words

texts = st.lists(
    st.text(" \t\n\v\x00\x1cab1é日\N{NO-BREAK SPACE}\N{CLOUD WITH RAIN}", max_size=30),
    max_size=6,
)


@settings(database=None, deadline=None)
@given(texts)
def test_split_words_matches_regex_tokenisation(strings):
    sliced = pa.array(["skipped", *strings], pa.string())[1:]
    assert split_words(sliced).to_pylist() == [words(text) for text in strings]
    assert split_words(sliced, str.isalpha).to_pylist() == [
        re.findall("[abé日]+", text) for text in strings
    ]


@settings(database=None, deadline=None)
@given(texts)
def test_hashes_are_equal_for_equal_strings_only(strings):
    strings = [*strings, *(text + "\x00" for text in strings), *reversed(strings)]
    hashes = hash_strings(pa.array(strings, pa.string())).tolist()
    assert (
        len(set(strings))
        == len(set(hashes))
        == len(set(zip(strings, hashes, strict=True)))
    )


def test_chunk_slices_bounds_size_without_splitting_texts():
    strings = pa.array(["a" * size for size in (500, 0, 40, 40, 40, 1000, 3)])
    chunks = [
        strings[row_slice].to_pylist() for row_slice in chunk_slices(strings, 100)
    ]
    assert sum(chunks, []) == strings.to_pylist()
    assert all(sum(map(len, chunk[1:])) <= 100 for chunk in chunks)


def test_invalid_utf8_is_decoded_with_replacement_characters(spark):
    # The bytes are corrupted on purpose.
    invalid_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert select_keyed_texts(invalid_df).first().text == "a\N{REPLACEMENT CHARACTER}b"


def test_sampling_caps_large_classes_and_preserves_small_classes(spark):
    df = spark.range(5000).select(
        col("id").alias("doc_id"), (col("id") < 7).alias("rare")
    )
    sample_df = sample_per_class(df, "rare", 50)
    assert dict(sample_df.groupBy("rare").count().collect()) == {True: 7, False: 50}
    limited_df = limit_bytes_per_class(
        sample_df.withColumn("text", lit("x" * 9)), "rare", 100
    )
    assert dict(limited_df.groupBy("rare").count().collect()) == {True: 7, False: 10}
