"""Distributed training of all network weights, using local updates and periodic averaging.

Running one Spark job per batch would be dominated by scheduling overhead. Instead, in each round every worker runs
several Adam steps on its part of the batches, and the workers' states are then averaged (Stich, "Local SGD converges
fast and communicates little", 2019). Every epoch reassigns the records to rounds, workers and batches by hashing
their ids. The result therefore depends only on the records and the settings, not on the cluster, the file layout
or task retries.

Each epoch shuffles the records once. The shuffle has one partition per round and worker, identified by the
``share`` column, and each round runs as a job on its own partitions of that shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit, pmod, shiftright, xxhash64

from profilekit.layout import N_INPUTS, N_TARGETS
from profilekit.models.networks import Network
from profilekit.models.optimiser import Schedule, TrainingState, Weights, adam_step
from profilekit.models.shapes import split_batches, record_matrices
from profilekit.operators.batches import SEED
from profilekit.operators.distribution import repartition_if_small
from profilekit.sources.outputs import collect_at_most, materialise

# Records are serialised and scored in blocks of this size. This bounds task memory without affecting results.
RECORDS_PER_BLOCK = 1024
PACKED_RECORD_DTYPE = np.dtype(
    [("draw", "<i8"), ("x", "<f4", N_INPUTS), ("targets", "<f4", N_TARGETS)]
)


@dataclass(frozen=True)
class WorkerConfig:
    """Distributed training settings. Every batch is split evenly among ``n_workers``."""

    n_workers: int = 8
    steps_per_round: int = 16
    seed: int = SEED


def _flatten(state: TrainingState) -> np.ndarray:
    return np.concatenate(list(state.arrays().values()))


def _unflatten(template: TrainingState, flat: np.ndarray) -> TrainingState:
    arrays = template.arrays()
    parts = np.split(flat, np.cumsum([values.size for values in arrays.values()])[:-1])
    return TrainingState.from_arrays(
        {name: part.astype(arrays[name].dtype) for name, part in zip(arrays, parts)}
    )


def _serialise_by_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Serialise each block into one binary payload per target partition, which workers read without conversion."""
    for block in split_batches(batches, RECORDS_PER_BLOCK):
        records, partition_ids = (
            np.empty(len(block), PACKED_RECORD_DTYPE),
            block["share"].to_numpy(),
        )
        records["draw"] = block["draw"].to_numpy()
        records["x"], records["targets"] = record_matrices(block, np.float32)
        order = np.argsort(partition_ids, stable=True)
        unique_ids, offsets = np.unique(partition_ids[order], return_index=True)
        payloads = [
            records[indices].tobytes() for indices in np.split(order, offsets[1:])
        ]
        yield pa.record_batch({"share": unique_ids, "records": payloads})


def _train_partition(
    parcels: Iterator[Row],
    network: Network,
    state: TrainingState,
    rates: list[float],
    batch_size: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Run one worker's round. Partition sizes vary slightly, so any extra batches reuse the last learning rate."""
    buffer = bytearray()
    for row in parcels:
        buffer += row.records
    if buffer:
        records = np.frombuffer(buffer, PACKED_RECORD_DTYPE)
        order = np.argsort(records["draw"], stable=True)
        for step, batch_indices in enumerate(
            np.split(order, range(batch_size, len(records), batch_size))
        ):
            gradients = network.gradients(
                state.weights,
                records["x"][batch_indices],
                records["targets"][batch_indices],
            )
            state = adam_step(state, gradients, rates[min(step, len(rates) - 1)])
        yield len(records), _flatten(state)


def _squared_errors(
    batches: Iterator[pa.RecordBatch], network: Network, weights: Weights
) -> Iterator[pa.RecordBatch]:
    for block in split_batches(batches, RECORDS_PER_BLOCK):
        x, targets = record_matrices(block)
        errors = (
            np.square(network.predict(weights, x) - targets).sum(axis=1) / N_TARGETS
        )
        yield pa.record_batch({"name": block["name"], "error": errors})


class NetworkLearner:
    """Trains the network on well-formed records in single precision, and evaluates it in double precision.

    Each round sends the training state (230 KB) to every worker and collects an updated state from each.
    """

    def __init__(
        self,
        train: DataFrame,
        valid: DataFrame,
        network: Network,
        schedule: Schedule,
        workers: WorkerConfig,
    ):
        self._network = network
        self._schedule = schedule
        self._workers = workers
        self._records = train.withColumn("name", lit("train_mse")).union(
            valid.withColumn("name", lit("val_mse"))
        )
        if repartition_if_small(train, "record_id") is not train:
            # If the input is too small to use all cores, repartition it once here rather than in every epoch.
            parallelism = train.sparkSession.sparkContext.defaultParallelism
            self._records = materialise(
                self._records.repartition(parallelism, "record_id"), "few-records"
            )
        split_counts = dict(collect_at_most(self._records.groupBy("name").count(), 2))
        self.n_train = split_counts.get("train_mse", 0)
        self.n_valid = split_counts.get("val_mse", 0)

    def _shares(self, epoch: int, n_rounds: int) -> RDD[Row]:
        """Return the serialised training records with one partition per round and worker, in that order."""
        n_workers = self._workers.n_workers
        id_hash = xxhash64("record_id", lit(self._workers.seed), lit(epoch))
        partition_id = (
            pmod(shiftright(id_hash, 32), n_rounds) * n_workers
            + pmod(id_hash, n_workers)
        ).cast("int")
        return (
            self._records.filter("name = 'train_mse'")
            .select(partition_id.alias("share"), id_hash.alias("draw"), "x", "targets")
            .mapInArrow(_serialise_by_partition, "share int, records binary")
            .repartitionById(n_rounds * n_workers, "share")
            .rdd
        )

    def train_epoch(self, state: TrainingState, epoch: int) -> TrainingState:
        """Run one step per scheduled batch, averaging worker states after each round, weighted by record count."""
        n_workers = self._workers.n_workers
        n_steps = self._schedule.steps_per_epoch(self.n_train)
        steps_by_round = np.array_split(
            range(n_steps), math.ceil(n_steps / self._workers.steps_per_round)
        )
        batch_size = math.ceil(self._schedule.batch_size / n_workers)
        shuffled_rdd = self._shares(epoch, len(steps_by_round))
        for round_idx, steps in enumerate(steps_by_round):
            rates = [
                self._schedule.rate(epoch - 1 + step / n_steps)
                for step in steps.tolist()
            ]
            train_fn = partial(
                _train_partition,
                network=self._network,
                state=state,
                rates=rates,
                batch_size=batch_size,
            )
            partitions = list(range(round_idx * n_workers, (round_idx + 1) * n_workers))
            record_counts, states = zip(
                *shuffled_rdd.context.runJob(shuffled_rdd, train_fn, partitions),
                strict=True
            )
            state = _unflatten(state, np.average(states, axis=0, weights=record_counts))
        # Spark would otherwise keep every epoch's shuffle files until the next garbage collection.
        shuffled_rdd.cleanShuffleDependencies()
        return state

    def errors(self, weights: Weights) -> dict[str, float]:
        """Compute the MSE over the full training and validation sets in a single pass."""
        score_fn = partial(_squared_errors, network=self._network, weights=weights)
        scored_df = self._records.select("name", "x", "targets").mapInArrow(
            score_fn, "name string, error double"
        )
        return dict(sorted(scored_df.groupBy("name").avg("error").collect()))
