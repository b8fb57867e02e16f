"""Jobs that score the test table, convert predictions to physical units and apply constraints."""

import math

from pyspark.sql import DataFrame, SparkSession

from profilekit.functions.constraints import count_clamped
from profilekit.functions.vectors import count_equal
from profilekit.operators.distribution import repartition_if_small
from profilekit.operators.evaluation import current_outputs
from profilekit.operators.scoring import (
    Predictor,
    pack_inputs,
    score,
    with_physical_targets,
)
from profilekit.operators.submission import (
    summarise_constraint_hits,
    join_latest_outputs,
)
from profilekit.plans.inputs import (
    ModelChoice,
    load_saved_predictor,
    load_saved_scaling,
)
from profilekit.sources.tables import read_table


def standardise_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the test table into standardised input vectors for any scorer, without imputation or downcasting."""
    x = load_saved_scaling(spark, data_dir).inputs.standardise("inputs")
    rows = pack_inputs(read_table(spark, data_dir, "test_rows")).select(
        "row_id", "sample_id", x.alias("x")
    )
    return rows.withColumn(
        "n_not_finite",
        sum(count_equal("x", value) for value in (math.nan, math.inf, -math.inf)),
    )


def score_saved_model(
    spark: SparkSession,
    data_dir: str,
    *,
    model: ModelChoice = ModelChoice(),
    predictor: Predictor | None = None
) -> DataFrame:
    """Return standardised predictions for every test row, from a saved model or a custom ``predictor``."""
    packed = repartition_if_small(
        pack_inputs(read_table(spark, data_dir, "test_rows")), "row_id"
    )
    predictor = predictor or load_saved_predictor(spark, data_dir, model)
    return score(packed, load_saved_scaling(spark, data_dir), predictor).drop("inputs")


def destandardise_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sample's latest logged prediction back to weighted physical units."""
    outputs = current_outputs(
        read_table(spark, data_dir, "test_outputs"), ["sample_id"]
    )
    targets = load_saved_scaling(spark, data_dir).targets.restore("pred")
    return outputs.select("sample_id", "output_id", targets.alias("targets"))


def _read_rows_with_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_latest_outputs(
        *(read_table(spark, data_dir, name) for name in ("test_rows", "test_outputs"))
    )


def apply_physical_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Constrain logged predictions to remove all upper-level liquid water and keep water content non-negative."""
    constrained = with_physical_targets(
        _read_rows_with_outputs(spark, data_dir), load_saved_scaling(spark, data_dir)
    )
    n_clamped = count_clamped("unconstrained", "water").alias("n_clamped")
    return constrained.select("row_id", "sample_id", "targets", n_clamped)


def count_constraint_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often, and by how much, the constraints override predictions for each moisture target."""
    return summarise_constraint_hits(
        _read_rows_with_outputs(spark, data_dir), load_saved_scaling(spark, data_dir)
    )
