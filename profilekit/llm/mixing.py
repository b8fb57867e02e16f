"""Resample a corpus to target weights with iterative proportional fitting (raking), using only DataFrame operations.

Targets are marginals: the desired share of sampled tokens for each source, language and topic. Token counts are
aggregated into cells, one per combination of levels. Raking then adjusts one factor per level, one dimension at a
time, until all marginals converge. A document's sampling probability is the product of its factors, capped at 1,
and raking accounts for that cap.

Targets and factors are tables joined to the cells and documents, so a dimension can have any cardinality and
each level still gets its own factor.
"""

import logging
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    log,
    make_valid_utf8,
    split,
    struct,
    when,
    xxhash64,
)

from profilekit.llm.frames import (
    row_key,
    materialise_step,
    text_or_empty,
    deterministic_uniform,
)
from profilekit.operators.distribution import (
    MAX_BROADCAST_KEYS,
    salted_left_join,
    get_shuffle_partitions,
)
from profilekit.sources.outputs import (
    create_local_dataframe,
    materialise_small,
    scratch_tables,
)

# Level weights per dimension, as a mapping or a DataFrame with one (``level``, ``weight``) row per level.
TargetShares = Mapping[str, Mapping[str, float] | DataFrame]
Dimensions = Mapping[str, Column]

# Fallback level for nulls and for values not listed in the targets.
OTHER_LEVEL = "(other)"
CELLS_PER_TASK = 100_000
HEADROOM = 0.8
MIN_GAIN = 0.01
EXPONENT, MAX_BOOST = 0.7, 1.5
GENERAL_TOPIC = "general"
# Keywords used to infer a topic when the corpus has no topic column. The first matching topic takes precedence.
TOPIC_KEYWORDS = {
    "legal": ("License", "Copyright", "All rights reserved"),
    "code": (" = ", "();"),
    "contact": ("@", "://"),
    "listing": (" | ",),
}

logger = logging.getLogger(__name__)


def count_words(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    normalised = text_or_empty(text)
    for whitespace in "\t\n\v\f\r":
        normalised = F.replace(normalised, lit(whitespace), lit(" "))
    return F.size(array_remove(split(normalised, " "), "")).cast("bigint")


def keyword_topic(
    text: Column | str, keywords: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS
) -> Column:
    """Return the first topic with a keyword in the text, or ``general`` if none matches."""
    matches = {
        topic: reduce(or_, map(text_or_empty(text).contains, words))
        for topic, words in keywords.items()
    }
    return coalesce(
        *(when(is_match, topic) for topic, is_match in matches.items()),
        lit(GENERAL_TOPIC),
    )


def _to_level(value: Column) -> Column:
    return coalesce(make_valid_utf8(value.cast("string")), lit(OTHER_LEVEL))


@dataclass(frozen=True)
class Levels:
    """A materialised table with one row per ``level``, held in memory if small and written to storage if large."""

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> "Levels":
        """Materialise a DataFrame whose row count is not yet known."""
        head = df.take(MAX_BROADCAST_KEYS + 1)
        if len(head) <= MAX_BROADCAST_KEYS:
            return cls(
                create_local_dataframe(
                    df.sparkSession, map(Row.asDict, head), df.schema
                ),
                len(head),
            )
        materialised = materialise_step(df, "levels")
        return cls(materialised, materialised.count())

    @property
    def is_stored(self) -> bool:
        """Whether there are too many levels to broadcast."""
        return self.size > MAX_BROADCAST_KEYS

    def updated(self, df: DataFrame) -> "Levels":
        """Return a copy with newly materialised rows for the same levels."""
        return replace(
            self,
            rows=(
                materialise_step(df, "levels")
                if self.is_stored
                else materialise_small(df, self.size)
            ),
        )

    def summary(self, *aggregates: Column) -> Row:
        """Compute the given aggregates over all levels."""
        return (
            self.rows.coalesce(self.size // CELLS_PER_TASK + 1).agg(*aggregates).first()
        )

    def with_factor(self, df: DataFrame, key: str) -> DataFrame:
        """Left-join each level's ``factor`` on ``key``. Non-broadcast joins are salted by ``draw`` to handle skew."""
        factors = self.rows.select(col("level").alias(key), "factor")
        return (
            salted_left_join(df, factors, key, "draw")
            if self.is_stored
            else df.join(broadcast(factors), key, "left")
        )


def _level_column_names(dimensions: Iterable[str]) -> dict[str, str]:
    """Map dimensions to internal column names so that their own names cannot collide with other columns."""
    return {name: f"level_{index}" for index, name in enumerate(dimensions)}


def _with_probability(
    df: DataFrame, factors: Mapping[str, Levels], default_factors: Mapping[str, float]
) -> DataFrame:
    """Add the product of each row's factors, capped at 1. Unmatched levels use ``default_factors``, or else 0."""
    df = df.withColumn("probability", lit(1.0))
    for name, key in _level_column_names(factors).items():
        product = col("probability") * coalesce(
            "factor", lit(default_factors.get(name, 0.0))
        )
        df = (
            factors[name]
            .with_factor(df, key)
            .withColumn("probability", product)
            .drop("factor")
        )
    return df.withColumn("probability", least("probability", lit(1.0)))


@dataclass(frozen=True)
class Mixture:
    """Raking result: each level's ``factor``, the expected token count and the maximum relative marginal error."""

    factors: Mapping[str, Levels]
    expected_tokens: float = 0.0
    error: float = 0.0

    def draw(
        self, df: DataFrame, dimensions: Dimensions, key: Column, seed: int = 42
    ) -> DataFrame:
        """Return each row as a ``row`` struct with its sampling ``probability`` and a ``selected`` flag.

        The probability is 0 if any of the row's values has no target. Selection depends on the row's ``key`` and
        the seed, not on partitioning.
        """
        levels = (
            _to_level(dimensions[name]).alias(alias)
            for name, alias in _level_column_names(self.factors).items()
        )
        draws = df.select(
            struct("*").alias("row"),
            deterministic_uniform(lit(seed), key).alias("draw"),
            *levels,
        )
        other_factor = coalesce(
            F.max(when(col("level") == OTHER_LEVEL, col("factor"))), lit(0.0)
        )
        default_factors = {
            name: factors.summary(other_factor)[0]
            for name, factors in self.factors.items()
        }
        selected = (col("draw") < col("probability")).alias("selected")
        return _with_probability(draws, self.factors, default_factors).select(
            "row", "probability", selected
        )

    def kept_by(self, retain: Callable[[DataFrame], DataFrame]) -> "Mixture":
        """Exclude stored factors from cleanup by the ``scratch_tables`` context that yielded ``retain``."""
        for factors in self.factors.values():
            if factors.is_stored:
                retain(factors.rows)
        return self


def _compute_tempered_shares(
    levels: Levels, exponent: float, max_boost: float
) -> DataFrame:
    """Compute capped, tempered shares, redistributing the excess until no further level reaches its cap."""
    tempered = F.pow("tokens", exponent)
    total_tokens, uncapped_weight = levels.summary(F.sum("tokens"), F.sum(tempered))
    cap = max_boost * col("tokens") / lit(total_tokens)
    scale = 0.0
    capped_share = 0.0
    n_capped = 0
    prev_n_capped = -1
    while uncapped_weight and n_capped > prev_n_capped:
        scale = (1 - capped_share) / uncapped_weight
        prev_n_capped = n_capped
        is_capped = scale * tempered >= cap
        n_capped, capped_share, uncapped_weight = levels.summary(
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0.0)),
            F.sum(when(~is_capped, tempered)),
        )
    return levels.rows.select("level", least(scale * tempered, cap).alias("weight"))


def compute_tempered_targets(
    token_counts: DataFrame,
    dimensions: Sequence[str],
    exponent: float,
    max_boost: float,
) -> dict[str, DataFrame]:
    """Compute targets proportional to each level's ``n_tokens ** exponent``; an exponent below 1 flattens them.

    Every ``level`` with tokens gets a ``weight``, capped at ``max_boost`` times its original share so that a rare
    level does not limit the overall sample size.
    """
    targets = {}
    for name in dimensions:
        levels = token_counts.groupBy(_to_level(col(name)).alias("level")).agg(
            F.sum("n_tokens").alias("tokens")
        )
        targets[name] = _compute_tempered_shares(
            Levels.of(levels.filter(col("tokens") > 0)), exponent, max_boost
        )
    return targets


def _initialise_factors(
    spark: SparkSession, weights: Mapping[str, float] | DataFrame
) -> Levels:
    """Return each ``level`` with its ``weight`` and an initial ``factor`` of 1, or 0 if its weight is 0."""
    if not isinstance(weights, DataFrame):
        level_names = (
            str(level).lower() if isinstance(level, bool) else str(level)
            for level in weights
        )
        rows = (
            {"level": level, "weight": float(weight)}
            for level, weight in zip(level_names, weights.values())
        )
        weights = create_local_dataframe(spark, rows, "level string, weight double")
    weight = col("weight").cast("double")
    columns = _to_level(col("level")), weight, (weight > 0).cast("double")
    levels = Levels.of(weights.select(*columns).toDF("level", "weight", "factor"))
    n_valid = count_distinct(when(weight >= 0, col("level")))
    if levels.summary(n_valid)[0] < levels.size:
        raise ValueError("no target may be negative or null, and no level may have two")
    return levels


def _aggregate_cells(
    token_counts: DataFrame, factors: Mapping[str, Levels]
) -> DataFrame:
    """Sum ``n_tokens`` per level combination and add a ``draw`` salt. Values without a target become ``(other)``."""
    keys = _level_column_names(factors)
    token_sum = F.sum("n_tokens").alias("n_tokens")
    salt = xxhash64(lit(0), *keys.values())
    levels = (_to_level(col(name)).alias(key) for name, key in keys.items())
    cells = (
        token_counts.filter(col("n_tokens") > 0)
        .groupBy(*levels)
        .agg(token_sum)
        .withColumn("draw", salt)
    )
    for name, key in keys.items():
        level = when(col("factor").isNotNull(), col(key)).otherwise(OTHER_LEVEL)
        cells = (
            factors[name].with_factor(cells, key).withColumn(key, level).drop("factor")
        )
    return cells.groupBy(*keys.values()).agg(token_sum).withColumn("draw", salt)


def _rake(
    token_counts: DataFrame, targets: TargetShares, token_share: float, tolerance: float
) -> Mixture:
    factors = {
        name: _initialise_factors(token_counts.sparkSession, weights)
        for name, weights in targets.items()
    }
    max_cells = math.prod(levels.size for levels in factors.values())
    n_tasks = min(max_cells // CELLS_PER_TASK + 1, get_shuffle_partitions(token_counts))
    cells = materialise_step(
        _aggregate_cells(token_counts, factors).coalesce(n_tasks), "cells"
    ).coalesce(n_tasks)
    keys = _level_column_names(factors)
    tokens = col("tokens")
    weight = col("weight")

    def compute_marginal(name: str) -> DataFrame:
        """Return the expected sampled ``tokens`` for each target level under the current factors."""
        sampled = _with_probability(cells, factors, {}).select(
            keys[name], col("n_tokens") * col("probability")
        )
        combined = sampled.toDF("level", "tokens").unionByName(
            factors[name].rows, allowMissingColumns=True
        )
        level_aggs = (F.max(column).alias(column) for column in ("weight", "factor"))
        totals = (
            combined.coalesce(n_tasks)
            .groupBy("level")
            .agg(*level_aggs, F.sum(tokens).alias("tokens"))
        )
        return totals.filter(weight.isNotNull())

    budget, total_weights = (
        token_share * (cells.agg(F.sum("n_tokens")).first()[0] or 0),
        {},
    )
    for name in targets:
        available = compute_marginal(name).filter(tokens > 0)
        total_weights[name], min_tokens_per_weight = available.agg(
            F.sum(weight), F.min(tokens / weight)
        ).first()
        if min_tokens_per_weight is not None:
            budget = min(budget, HEADROOM * min_tokens_per_weight * total_weights[name])

    def run_iteration() -> float:
        """Fit each dimension in turn and return the largest relative error corrected."""
        errors = [0.0]
        for name in targets:
            correction = when(
                tokens > 0, budget * (weight / lit(total_weights[name])) / tokens
            ).otherwise(1.0)
            updates = {
                "factor": col("factor") * correction,
                "miss": F.abs(log(correction)),
            }
            factors[name] = factors[name].updated(
                compute_marginal(name).withColumns(updates).drop("tokens")
            )
            errors.append(factors[name].summary(F.max("miss"))[0] or 0.0)
        return max(errors)

    run_iteration()
    prev_error, error = math.inf, run_iteration()
    while tolerance < error < (1 - MIN_GAIN) * prev_error:
        prev_error, error = error, run_iteration()
    if error > tolerance:
        logger.warning(
            "a marginal stays off by a share of %.2g; do the targets conflict?", error
        )
    return Mixture(factors, budget, error)


def rake(
    token_counts: DataFrame,
    targets: TargetShares,
    token_share: float,
    tolerance: float = 1e-3,
) -> Mixture:
    """Fit sampling factors so that a ``token_share`` fraction of all ``n_tokens`` matches the targets.

    ``token_counts`` must have a column for each target dimension. Weights need not sum to 1, and the share of a
    level without tokens is redistributed. Sampling is without replacement, so the sample shrinks if it would
    need more than 80% of any level's tokens. If targets conflict, raking stops with a warning once an iteration
    reduces the error by less than 1%. Rows without tokens do not affect the factors.
    """
    if not 0 < token_share <= 1:
        raise ValueError("token_share must be above 0 and at most 1")
    with scratch_tables() as retain:
        return _rake(token_counts, targets, token_share, tolerance).kept_by(retain)


def default_document_dimensions() -> dict[str, Column]:
    """Return the default mixing dimensions for a documents table."""
    return {
        "source": col("source"),
        "lang": col("lang"),
        "topic": keyword_topic("text"),
    }


def _fit_document_mixture(
    docs: DataFrame,
    targets: TargetShares | None,
    token_share: float,
    dimensions: Dimensions,
    n_tokens: Column | None,
) -> tuple[DataFrame, Mixture]:
    if unknown := set(targets or ()) - set(dimensions):
        raise ValueError(
            f"there are targets for {sorted(unknown)}, but the dimensions are {list(dimensions)}"
        )
    columns = (column.alias(name) for name, column in dimensions.items())
    size = (
        count_words("text")
        if n_tokens is None
        else greatest(n_tokens.cast("bigint"), lit(0))
    )
    token_counts = materialise_step(
        docs.select(row_key(docs).alias("row_key"), *columns, size.alias("n_tokens")),
        "document-sizes",
    )
    targets = targets or compute_tempered_targets(
        token_counts, list(dimensions), EXPONENT, MAX_BOOST
    )
    return token_counts, rake(token_counts, targets, token_share)


def plan_mixture(
    docs: DataFrame,
    targets: TargetShares | None = None,
    token_share: float = 0.5,
    seed: int = 42,
    *,
    dimensions: Dimensions | None = None,
    n_tokens: Column | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, dimension values, ``n_tokens``, ``probability`` and ``selected`` flag.

    By default, the dimensions are ``source``, ``lang`` and a keyword-based ``topic``, and tokens are words. Pass
    ``dimensions`` and ``n_tokens`` to use existing topics or token counts. Without ``targets``, the corpus
    marginals are tempered with an exponent of 0.7, and no share grows by more than 50%.

    Null dimension values map to ``(other)``, and null or negative counts become 0. A null or empty text has no
    tokens and gets its cell's probability, which is 0 if a level has no target. Long texts are not truncated.
    Rows with null or duplicate ids are preserved, and rows with the same id and text share one random draw.
    Other columns are ignored. Empty input produces empty output.
    """
    dimensions = dimensions or default_document_dimensions()
    token_counts, mixture = _fit_document_mixture(
        docs, targets, token_share, dimensions, n_tokens
    )
    dimension_cols = {name: col(name) for name in dimensions}
    fields = (f"row.{name}" for name in ("row_key.doc_id", *dimensions, "n_tokens"))
    return mixture.draw(token_counts, dimension_cols, col("row_key"), seed).select(
        *fields, "probability", "selected"
    )


def sample_mixture(
    docs: DataFrame,
    targets: TargetShares | None = None,
    token_share: float = 0.5,
    seed: int = 42,
    *,
    dimensions: Dimensions | None = None,
    n_tokens: Column | None = None,
) -> DataFrame:
    """Return the rows selected by ``plan_mixture``, with all their columns.

    Texts are shuffled only when a dimension has too many levels to broadcast.
    """
    dimensions = dimensions or default_document_dimensions()
    with scratch_tables() as retain:
        mixture = _fit_document_mixture(
            docs, targets, token_share, dimensions, n_tokens
        )[1].kept_by(retain)
    return (
        mixture.draw(docs, dimensions, row_key(docs), seed)
        .filter("selected")
        .select("row.*")
    )
