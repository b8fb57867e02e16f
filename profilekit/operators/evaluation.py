"""Evaluate logged predictions against the validation records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    lit,
    log2,
    posexplode_outer,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
    zip_with,
)

from profilekit.functions.aggregates import approx_quantiles, r_squared
from profilekit.functions.columns import target_group, target_name
from profilekit.functions.constraints import depletion_tendency, is_replaced
from profilekit.functions.scaling import Scaling
from profilekit.functions.vectors import (
    all_finite,
    inline_struct,
    has_length,
    literal_array,
    total,
)
from profilekit.layout import N_TARGETS, WATER
from profilekit.operators.distribution import (
    first_per_key,
    hint_sort_merge_join,
    get_shuffle_partitions,
)
from profilekit.operators.records import VALID_SHARDS, filter_well_formed_records
from profilekit.sources.outputs import materialise

RUN_KEYS = ("trial", "epoch")
ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Dividing a double by 2 ** (its exponent - MANTISSA_BITS) gives an integer that fits in a bigint.
MANTISSA_BITS = 54


def is_valid_prediction() -> Column:
    """Return a predicate checking that a logged ``pred`` has 368 values, all finite."""
    return has_length("pred", N_TARGETS) & all_finite("pred")


def current_outputs(outputs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest valid output per key, dropping rows with a null in any key column."""
    keys_not_null = expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    return latest_per_key(outputs.filter(keys_not_null & is_valid_prediction()), keys)


def latest_per_key(outputs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key by ``written_at``, breaking ties by the highest ``output_id``."""
    return first_per_key(outputs, keys, [desc("written_at"), desc("output_id")])


def join_validation_records(outputs: DataFrame, records: DataFrame) -> DataFrame:
    """Inner join the latest valid outputs to the well-formed validation records.

    Retries and duplicates are removed before the join, so a record matches at most one output per trial and epoch.
    """
    validation_records = hint_sort_merge_join(
        filter_well_formed_records(records, VALID_SHARDS)
    )
    return current_outputs(outputs, [*RUN_KEYS, "record_id"]).join(
        validation_records, "record_id"
    )


def _absolute_errors() -> Column:
    return zip_with(
        "pred", "targets", lambda pred, target: F.abs(pred.cast("double") - target)
    )


def record_mse() -> Column:
    """Return an expression for a record's mean squared error across all targets."""
    squared_errors = zip_with(
        "pred", "targets", lambda pred, target: F.pow(pred.cast("double") - target, 2)
    )
    return total(squared_errors) / N_TARGETS


def _explode_errors(predictions: DataFrame) -> DataFrame:
    target = col("targets")[col("target_idx")].cast("double")
    exploded = predictions.select(
        *RUN_KEYS, "targets", posexplode_outer("pred").alias("target_idx", "value")
    )
    return exploded.select(
        *RUN_KEYS,
        "target_idx",
        target.alias("target"),
        (col("value") - target).alias("error"),
    )


def compute_mse_by_run(scored: DataFrame) -> DataFrame:
    """Compute ``n_records`` and the mean ``record_mse`` per trial and epoch, independent of row order.

    Floating-point sums depend on row order and would break ties between equal losses nondeterministically. Terms
    with the same exponent are instead summed as exact integers, and the partial sums are added in ascending order.
    """
    unit = F.pow(2, floor(log2("record_mse")) - MANTISSA_BITS)
    exact_sum = F.sum(
        (col("record_mse") / col("unit")).cast("bigint").cast("decimal(28, 0)")
    )
    by_unit = (
        scored.withColumn("unit", unit)
        .groupBy(*RUN_KEYS, "unit")
        .agg(count("*").alias("n"), exact_sum.alias("sum"))
    )
    terms = sort_array(collect_list(col("sum").cast("double") * col("unit")))
    return by_unit.groupBy(*RUN_KEYS).agg(
        F.sum("n").alias("n_records"), (total(terms) / F.sum("n")).alias("val_mse")
    )


def compute_epoch_losses(
    predictions: DataFrame, n_validation_records: int
) -> DataFrame:
    """Compute the loss per trial and epoch, flagging the best epoch and those best-only checkpointing would save."""
    trial_window = Window.partitionBy("trial")
    loss = col("val_mse")
    previous_best_loss = F.min(loss).over(
        trial_window.orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        compute_mse_by_run(
            predictions.select(
                *RUN_KEYS, inline_struct(struct(record_mse().alias("record_mse")))
            )
        )
        .select(
            *RUN_KEYS,
            "n_records",
            (n_validation_records - col("n_records")).alias("n_unscored"),
            loss,
        )
        .withColumn("saved", coalesce(loss < previous_best_loss, lit(True)))
        .withColumn(
            "best",
            col("epoch") == F.max(when(col("saved"), col("epoch"))).over(trial_window),
        )
    )


def compute_target_metrics(predictions: DataFrame) -> DataFrame:
    """Compute bias, mean squared error and R-squared per trial, epoch and target."""
    error = col("error")
    metrics = (
        _explode_errors(predictions)
        .groupBy(*RUN_KEYS, "target_idx")
        .agg(
            count("*").alias("n_records"),
            avg(error).alias("bias"),
            avg(error * error).alias("mse"),
            r_squared(error, col("target")).alias("r2"),
        )
    )
    col_name = target_name(col("target_idx")).alias("col_name")
    return metrics.select(
        *RUN_KEYS, "target_idx", col_name, "n_records", "bias", "mse", "r2"
    )


def estimate_error_quantiles(predictions: DataFrame) -> DataFrame:
    """Compute the count, maximum and approximate quantiles of absolute errors per trial, epoch and target group.

    Predictions are first range-partitioned by run, with ``record_id`` as a salt. This limits the sketches
    per task; beyond 128, Spark falls back to sort-based aggregation.
    """
    abs_error = F.abs("error")
    partitioned = predictions.repartitionByRange(
        get_shuffle_partitions(predictions), *RUN_KEYS, "record_id"
    )
    return (
        _explode_errors(partitioned)
        .groupBy(*RUN_KEYS, target_group(col("target_idx")).alias("grp"))
        .agg(
            count("*").alias("n_values"),
            F.max(abs_error).alias("max_error"),
            *approx_quantiles(abs_error, ERROR_QUANTILES),
        )
    )


def get_highest_error_records(predictions: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` records with the highest MSE per trial and epoch, with their share of its loss.

    Each task keeps only its local top N before the shuffle, so no task sorts a whole epoch.
    """
    errors = col("errors")
    scored = predictions.withColumn("errors", _absolute_errors()).select(
        *RUN_KEYS,
        "record_id",
        (aggregate(errors, lit(0.0), lambda acc, e: acc + e * e) / N_TARGETS).alias(
            "record_mse"
        ),
        (array_position(errors, array_max(errors)) - 1)
        .cast("int")
        .alias("worst_target_idx"),
    )
    scored = materialise(scored, "record-errors")
    rank = row_number().over(
        Window.partitionBy(*RUN_KEYS).orderBy(desc("record_mse"), "record_id")
    )
    top_errors = scored.withColumn("error_rank", rank).filter(
        col("error_rank") <= top_n
    )
    losses = scored.groupBy(*RUN_KEYS).agg(F.sum("record_mse").alias("loss"))
    loss_share = try_divide("record_mse", "loss").alias("loss_share")
    return top_errors.join(losses, list(RUN_KEYS)).select(
        *RUN_KEYS,
        "error_rank",
        "record_id",
        "record_mse",
        loss_share,
        "worst_target_idx",
    )


def compute_constraint_effect(predictions: DataFrame, scaling: Scaling) -> DataFrame:
    """Compute the standardised MSE of the three moisture tendencies before and after applying physical constraints."""
    target_idx = col("target_idx")
    water = col("water")
    predicted = col("predicted")

    def to_physical_units(array_scaling: Scaling, array_name: str) -> Column:
        return array_scaling.restore_value(col(array_name)[target_idx], target_idx)

    def squared_error(prediction: Column) -> Column:
        return F.pow((prediction - col("truth")) / col("std"), 2)

    exploded = (
        predictions.withColumn("target_idx", explode(literal_array(WATER, "int")))
        .withColumn("std", literal_array(scaling.targets.std)[target_idx])
        .filter("std != 0")
        .withColumns(
            {
                "water": to_physical_units(scaling.inputs, "x"),
                "predicted": to_physical_units(scaling.targets, "pred"),
                "truth": to_physical_units(scaling.targets, "targets"),
            }
        )
        .withColumn("replaced", is_replaced(target_idx, water, predicted))
    )
    return exploded.groupBy(*RUN_KEYS, target_group(target_idx).alias("grp")).agg(
        count("*").alias("n_values"),
        count_if("replaced").alias("n_replaced"),
        avg(squared_error(predicted)).alias("mse_before"),
        avg(
            squared_error(
                when(col("replaced"), depletion_tendency(water)).otherwise(predicted)
            )
        ).alias("mse_after"),
    )
