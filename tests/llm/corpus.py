"""A small test corpus covering edge cases. All data, including the toxic text, is synthetic."""

import random
import re
import string
from collections import Counter
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.compare import rows_of

SYLLABLES = {
    "north": "sk ald rim thor vik ulf grá øy".split(),
    "south": "la mi ro ción que do ña te".split(),
    "east": "ка ло ни ст во ра ше да".split(),
}
SHARED_WORDS = ["an", "in", "so"]
TOXIC_WORDS = ["dolt", "nitwit", "lummox", "dunce"]
SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with columns created by the operators.
CONFLICTING_COLUMNS = "row_key row score key fingerprint first n_tokens topic words hash item draw toxic spans".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "12 345 !?",
    "it's they'll  'S I'd've x''s\n\n  end  ",
    "a\N{NO-BREAK SPACE}b \N{IDEOGRAPHIC SPACE} c\x85d\x1ce\x00f ÄÖ İstanbul ΟΔΟΣ e\N{COMBINING ACUTE ACCENT}",
    "日本語のテキスト \N{CLOUD WITH RAIN}\N{CLOUD WITH RAIN} ١٢٣",
    "before <|endoftext|>after<|startoftext|> <|endoftext|",
]


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = None
    source: str | None = None


def generate_text(seed: object, n_words: int, lang: str = "north") -> str:
    rng = random.Random(str(seed))
    synthetic_words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )
    return " ".join(
        rng.choice(SHARED_WORDS) if rng.random() < 0.15 else word
        for word in synthetic_words
    )


@cache
def odd_corpus() -> tuple[Doc, ...]:
    """Build a corpus of regular, edge-case and very long texts, duplicate texts and rows, and null and duplicate IDs."""
    languages = list(SYLLABLES)
    docs = [
        Doc(
            3 * n - 9,
            generate_text(n, 30 + 4 * n, languages[n % 3]),
            languages[n % 3],
            f"s{n % 4}",
        )
        for n in range(45)
    ]
    docs += [Doc(200 + n, text, source="s0") for n, text in enumerate(EDGE_CASE_TEXTS)]
    docs += [
        Doc(2**62, generate_text("long", 60_000), "north"),
        Doc(300, docs[20].text),
        Doc(301, f"{docs[44].text} Extra"),
    ]
    docs += [docs[5], docs[5], Doc(docs[6].doc_id, generate_text("same id", 50))]
    docs += [Doc(None, generate_text("no id", 50)), Doc(None, None)]
    return tuple(docs)


def create_docs_df(spark: SparkSession, docs) -> DataFrame:
    """Create a multi-partition DataFrame of documents, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist([doc._asdict() for doc in docs], SCHEMA)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def shingles(tokens: list[str], width: int) -> list[str]:
    return [
        " ".join(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    ]


def assert_same_rows(result_df: DataFrame, expected) -> None:
    """Assert that the rows match, including duplicate counts, ignoring order."""
    assert Counter(rows_of(result_df)) == Counter(map(tuple, expected))


def collect_filtered_docs(result_df: DataFrame) -> list[Doc]:
    """Collect a filter's output as documents, asserting that all input columns are preserved."""
    assert result_df.columns == [*SCHEMA.names, *CONFLICTING_COLUMNS]
    rows = rows_of(result_df)
    assert {value for row in rows for value in row[len(SCHEMA) :]} <= {"extra"}
    return [Doc(*row[: len(SCHEMA)]) for row in rows]
