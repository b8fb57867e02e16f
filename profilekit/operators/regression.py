"""Distributed aggregations for fitting linear models, and their coefficient tables.

A single scan produces factors of a few megabytes. Any number of penalties, training modes or epochs can then be
fitted and validated exactly without rescanning the records.
"""

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, floor, lit, when

from profilekit.functions.vectors import literal_array, slice_array
from profilekit.layout import CHANNELS, N_COLUMNS, N_INPUTS, N_TARGETS, WINDOW_OFFSETS
from profilekit.models.least_squares import Factor
from profilekit.models.linear import add_intercept
from profilekit.models.shapes import (
    N_PROFILE_OUTPUTS,
    split_batches,
    level_windows,
    profile_view,
    record_matrices,
    split_targets,
    to_lists,
    to_matrix,
)
from profilekit.operators.distribution import cluster_by, repartition_if_small
from profilekit.operators.records import in_shards, record_rejection_reason
from profilekit.operators.sums import MAX_SUMMING_TASKS, Summarise, sum_vectors

VectorFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Records per matrix product, for one observation per record and one per level respectively.
RECORD_BLOCK_SIZE = 4096
LEVEL_BLOCK_SIZE = 64
MALFORMED_KEY = -2
FACTORS_PER_MERGE = 16
FACTOR_SCHEMA = "key bigint, task bigint, n_records bigint, factor binary"
N_KERNEL_FEATURES = len(WINDOW_OFFSETS) * len(CHANNELS)
COEFFICIENT_SCHEMA = "target_idx int, intercept double, coefficients array<double>, train_mse double, penalty double"


class RidgeModel(NamedTuple):
    """The 557 x 368 coefficients of a ridge fit (intercepts in the last row) and the penalty used to fit them."""

    coefficients: np.ndarray
    penalty: float


def _blocks_by_key(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for key in batch["key"].unique().to_pylist():
            for block in split_batches(
                [batch.filter(pc.equal(batch["key"], key))], block_size
            ):
                yield key, block


def summarise_by_key(vector_fn: VectorFn, block_size: int) -> Summarise:
    """Return a function that applies ``vector_fn`` to the ``x`` and ``targets`` of each ``key``, block by block."""

    def summarise(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for key, block in _blocks_by_key(batches, block_size):
            yield key, vector_fn(*record_matrices(block))

    return summarise


def _factor_row(
    key: int, task: int, n_records: int, factor: Factor | None
) -> pa.RecordBatch:
    payload = pa.array([factor and factor.to_bytes()], pa.binary())
    return pa.record_batch(
        {"key": [key], "task": [task], "n_records": [n_records], "factor": payload}
    )


def _merge_factor_rows(rows: pa.Table) -> tuple[int, Factor | None]:
    """Sum the record counts and merge the factors in task order, so that reruns are bitwise identical."""
    factors = [
        Factor.from_bytes(payload)
        for payload in rows.sort_by("task")["factor"].drop_null().to_pylist()
    ]
    return pc.sum(rows["n_records"]).as_py(), (
        Factor.merged(factors) if len(factors) > 1 else next(iter(factors), None)
    )


def _factors_by_key(
    keyed_df: DataFrame,
    factor_fn: Callable[[np.ndarray, np.ndarray], Factor],
    block_size: int,
) -> dict[int, tuple[int, Factor | None]]:
    """Return the record count and factor for each of a small number of keys. ``MALFORMED_KEY`` has no factor.

    Each task reduces its records to one factor per key. The factors are tree-reduced on the executors until
    few enough remain to collect on the driver.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, accumulated = Counter(), {}
        for key, block in _blocks_by_key(batches, block_size):
            counts[key] += len(block)
            if key != MALFORMED_KEY:
                factor = factor_fn(*record_matrices(block))
                accumulated[key] = Factor.merged(
                    [accumulated[key], factor] if key in accumulated else [factor]
                )
        return (
            _factor_row(
                key, TaskContext.get().partitionId(), counts[key], accumulated.get(key)
            )
            for key in counts
        )

    def merge_group(group_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        return pa.table(
            _factor_row(
                *(value.as_py() for value in group_key), *_merge_factor_rows(rows)
            )
        )

    coalesced_df = keyed_df.coalesce(MAX_SUMMING_TASKS)
    factors_df = coalesced_df.mapInArrow(reduce_partition, FACTOR_SCHEMA)
    n_remaining = coalesced_df.rdd.getNumPartitions()
    while n_remaining > FACTORS_PER_MERGE:
        clustered_df = cluster_by(
            factors_df.withColumn("group", floor(col("task") / FACTORS_PER_MERGE)),
            "key",
            "group",
        )
        factors_df = clustered_df.groupBy("key", "group").applyInArrow(
            merge_group, FACTOR_SCHEMA
        )
        n_remaining = -(-n_remaining // FACTORS_PER_MERGE)
    collected = factors_df.toArrow()
    return {
        key: _merge_factor_rows(collected.filter(pc.equal(collected["key"], key)))
        for key in sorted(set(collected["key"].to_pylist()))
    }


def compute_record_factors(
    records: DataFrame, shard_sets: Mapping[str, Collection[int]]
) -> tuple[dict[str, Factor], int]:
    """Return the factor of each shard set's well-formed records, and the number of malformed records.

    Sets without well-formed records are omitted. Sets may overlap: shards that belong to the same sets
    share a key, so every record is read and reduced only once.
    """
    shards = sorted(set().union(*shard_sets.values()))
    sets_by_shard = [
        tuple(name for name, shard_set in shard_sets.items() if shard in shard_set)
        for shard in range(shards[-1] + 1)
    ]
    sets_by_key = sorted(set(sets_by_shard))
    shard_key = literal_array(map(sets_by_key.index, sets_by_shard), "int")[
        col("shard")
    ]
    key = when(record_rejection_reason().isNull(), shard_key).otherwise(MALFORMED_KEY)
    keyed_df = records.filter(in_shards(shards)).select(
        key.alias("key"), "x", "targets"
    )

    results_by_key = _factors_by_key(keyed_df, Factor.of, RECORD_BLOCK_SIZE)
    n_malformed, _ = results_by_key.pop(MALFORMED_KEY, (0, None))
    factors = {
        name: (
            Factor.merged(partial_factors)
            if len(partial_factors) > 1
            else partial_factors[0]
        )
        for name in shard_sets
        if (
            partial_factors := [
                factor
                for key, (_, factor) in results_by_key.items()
                if name in sets_by_key[key]
            ]
        )
    }
    return factors, n_malformed


def _gram_products(x: np.ndarray, targets: np.ndarray) -> np.ndarray:
    design = add_intercept(x)
    return np.hstack([design.T @ design, design.T @ targets]).ravel()


def compute_gram_matrix(records: DataFrame) -> DataFrame:
    """Compute ``X.T @ X`` and ``X.T @ Y``, with one row per input feature and a final row for the intercept."""

    @arrow_udf("array<double>")
    def decode(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [np.frombuffer(payload) for payload in payloads.to_pylist()],
            pa.list_(pa.float64()),
        )

    n_features = N_INPUTS + 1
    row_length = N_COLUMNS + 1
    keyed_df = records.select(lit(0).alias("key"), "x", "targets")
    return (
        sum_vectors(
            keyed_df, summarise_by_key(_gram_products, RECORD_BLOCK_SIZE), row_length
        )
        .select(
            col("part").cast("int").alias("feature_idx"),
            decode("payload").alias("products"),
        )
        .select(
            "feature_idx",
            slice_array("products", range(n_features)).alias("with_inputs"),
            slice_array("products", range(n_features, row_length)).alias(
                "with_targets"
            ),
        )
    )


def _kernel_block_factor(x: np.ndarray, targets: np.ndarray) -> Factor:
    features = level_windows(profile_view(x)).reshape(-1, N_KERNEL_FEATURES)
    return Factor.of(features, split_targets(targets)[0].reshape(-1, N_PROFILE_OUTPUTS))


def compute_kernel_factor(records: DataFrame) -> Factor | None:
    """Return the factor for regressing the six target profiles on a level window's channels, or None if empty."""
    keyed_df = repartition_if_small(records, "record_id").select(
        lit(0).alias("key"), "x", "targets"
    )
    _, factor = _factors_by_key(keyed_df, _kernel_block_factor, LEVEL_BLOCK_SIZE).get(
        0, (0, None)
    )
    return factor


def build_coefficient_table(
    spark: SparkSession, train: Factor, penalty: float
) -> DataFrame:
    """Fit a ridge model and return its coefficients as a table with one row per target."""
    coefficients = train.ridge(penalty)
    columns = {
        "target_idx": np.arange(N_TARGETS, dtype=np.int32),
        "intercept": coefficients[-1],
        "coefficients": to_lists(coefficients[:-1].T),
        "train_mse": train.squared_errors(coefficients) / train.count,
        "penalty": np.full(N_TARGETS, float(penalty)),
    }
    return spark.createDataFrame(pa.table(columns), COEFFICIENT_SCHEMA)


def load_coefficients(table: DataFrame) -> RidgeModel | None:
    """Load a ridge model from a coefficient table, or return None if the table is empty."""
    collected = table.limit(N_TARGETS + 1).toArrow().sort_by("target_idx")
    if len(collected) == 0:
        return None
    if collected["target_idx"].to_pylist() != list(range(N_TARGETS)):
        raise ValueError(
            f"a coefficient table must have one row for each of the {N_TARGETS} targets"
        )
    slopes = to_matrix(collected["coefficients"].combine_chunks(), N_INPUTS).T
    return RidgeModel(
        np.vstack([slopes, collected["intercept"].to_numpy()]),
        collected["penalty"][0].as_py(),
    )
