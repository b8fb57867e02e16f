"""Tests for the column layout and the numerical routines that run inside Spark tasks."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from profilekit import layout
from profilekit.functions.catalogue import CATALOGUE
from profilekit.models.networks import Network
from profilekit.models.normal import normal_cdf
from profilekit.models.optimiser import Schedule
from profilekit.operators.records import MONTHLY_SHARDS, TRAIN_SHARDS_BY_MODE
from tests.handmade import WEIGHT_SIZES


def test_column_positions_match_source_files():
    assert (
        layout.N_INPUTS,
        layout.N_TARGETS,
        len(layout.GROUPS),
        len(layout.CHANNELS),
    ) == (556, 368, 17, 25)
    expected_names = {
        59: "state_t_59",
        132: "state_q0002_12",
        360: "state_ps",
        375: "cam_in_SNOWHLAND",
        436: "pbuf_CH4_0",
        915: "ptend_v_59",
        923: "cam_out_SOLLD",
    }
    assert {pos: layout.COLUMN_NAMES[pos] for pos in expected_names} == expected_names


@pytest.mark.also_on("sf0.001")
def test_layout_matches_train_table_schema(spark, tables):
    assert spark.read.parquet(f"{tables.folder}/train_rows.parquet").columns[
        2:
    ] == list(layout.COLUMN_NAMES)


def test_train_modes_match_known_epoch_sizes_on_full_dataset():
    chunk_rows = 1_009_152
    grid_rows = len(CATALOGUE.hours) * layout.GRID_COLUMNS
    sizes = {
        mode: sum(
            len(range(shard % 10, chunk_rows, 10)) for shard in shards if shard < 100
        )
        + grid_rows * (set(MONTHLY_SHARDS) <= set(shards))
        for mode, shards in TRAIN_SHARDS_BY_MODE.items()
    }
    assert sizes == {"table": 9_284_198, "12files": 1_210_982, "additional": 22_487_040}


@settings(database=None, deadline=None)
@given(st.floats(-12, 12) | st.floats(allow_nan=False))
def test_normal_cdf_matches_erfc_reference(value):
    assert normal_cdf(np.array([value]))[0] == pytest.approx(
        math.erfc(-value / math.sqrt(2)) / 2, abs=1e-14, rel=0
    )


def test_learning_rate_warms_up_and_decays():
    assert [Schedule().rate(epoch) for epoch in (0, 1, 2, 26, 50)] == pytest.approx(
        [1e-5, 4.05e-4, 8e-4, 4.04e-4, 8e-6]
    )
    with pytest.raises(ValueError, match="warm-up"):
        Schedule(epochs=2)


def random_weights(rng):
    return {
        name: rng.normal(name == "norm_gain", 0.1, size)
        for name, size in WEIGHT_SIZES.items()
    }


@pytest.mark.parametrize("activation", ["gelu", "relu"])
def test_gradients_match_finite_differences(activation):
    network = Network(activation)
    rng = np.random.default_rng(0)
    weights = random_weights(rng)
    x = rng.normal(size=(11, 556))
    targets = rng.normal(size=(11, 368))
    gradients = network.gradients(weights, x, targets)

    def compute_loss(name, delta):
        return (
            (network.predict(weights | {name: weights[name] + delta}, x) - targets) ** 2
        ).mean()

    for name in weights:
        delta = rng.normal(0, 1e-9, weights[name].size)
        difference = compute_loss(name, delta) - compute_loss(name, -delta)
        assert 2 * gradients[name] @ delta == pytest.approx(
            difference, rel=1e-4, abs=1e-15
        )


def test_predictions_are_independent_of_other_records_in_batch():
    network, rng = Network(), np.random.default_rng(0)
    weights = random_weights(rng)
    x = rng.normal(size=(10, 556))
    np.testing.assert_allclose(
        network.predict(weights, x)[[9, 2]],
        network.predict(weights, x[[9, 2]]),
        atol=1e-10,
    )


def test_rejects_unknown_activation():
    with pytest.raises(ValueError, match="unknown activation"):
        Network("tanh")
