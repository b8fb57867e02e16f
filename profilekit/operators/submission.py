"""Join predictions to test rows and the submission template, always on ``sample_id`` and never by position."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, posexplode_outer, when

from profilekit.functions.columns import target_name
from profilekit.functions.constraints import (
    depletion_tendency,
    is_overridden,
    is_replaced,
)
from profilekit.functions.scaling import Scaling
from profilekit.functions.vectors import is_finite, pack
from profilekit.layout import WATER, WATER_NAMES
from profilekit.operators.cells import fill_missing_keys
from profilekit.operators.distribution import (
    cluster_by,
    first_per_key,
    salted_left_join,
    hint_sort_merge_join,
)
from profilekit.operators.evaluation import current_outputs, is_valid_prediction
from profilekit.operators.numbering import with_row_number
from profilekit.operators.scoring import (
    Predictor,
    pack_inputs,
    predict_targets,
    with_physical_targets,
)


def _deduplicate_by_sample_id(test: DataFrame) -> DataFrame:
    return first_per_key(
        test.filter("sample_id IS NOT NULL"), ["sample_id"], ["row_id"]
    )


def _select_water_inputs(test: DataFrame) -> DataFrame:
    return test.select("row_id", "sample_id", pack(WATER_NAMES).alias("water"))


def _get_latest_predictions(outputs: DataFrame) -> DataFrame:
    return current_outputs(outputs, ["sample_id"]).select("sample_id", "pred")


def _join_to_template(template: DataFrame, predictions: DataFrame) -> DataFrame:
    return salted_left_join(
        template.select("row_id", "sample_id"),
        predictions,
        "sample_id",
        salt_by="row_id",
    )


def join_latest_outputs(test: DataFrame, outputs: DataFrame) -> DataFrame:
    """Join each test row's ``water`` inputs to the latest ``pred`` for its id, dropping unmatched rows."""
    return salted_left_join(
        _select_water_inputs(test),
        _get_latest_predictions(outputs),
        "sample_id",
        salt_by="row_id",
    ).filter("pred IS NOT NULL")


def predict_for_template(
    template: DataFrame,
    test: DataFrame,
    scaling: Scaling,
    predictor: Predictor,
    step_seconds: float,
) -> DataFrame:
    """Left-join the template to the constrained prediction for each id's first test row, with a ``matched`` flag."""
    repartitioned = cluster_by(
        _deduplicate_by_sample_id(pack_inputs(test)), "sample_id"
    )
    predictions = predict_targets(repartitioned, scaling, predictor, step_seconds).drop(
        "row_id"
    )
    matched = col("targets").isNotNull().alias("matched")
    return _join_to_template(template, predictions).select(
        "row_id", "sample_id", matched, "targets"
    )


def fill_template(
    template: DataFrame, test: DataFrame, outputs: DataFrame, scaling: Scaling
) -> DataFrame:
    """Fill each template row with the constrained logged prediction for its id. ``status`` explains unfilled rows."""
    joined = _deduplicate_by_sample_id(_select_water_inputs(test)).join(
        hint_sort_merge_join(_get_latest_predictions(outputs)), "sample_id", "left"
    )
    status = when(col("pred").isNull(), "no_output").otherwise("filled").alias("status")
    filled = _join_to_template(
        template,
        with_physical_targets(joined, scaling).select("sample_id", status, "targets"),
    )
    return filled.fillna("no_test_row", ["status"]).select(
        "row_id", "sample_id", "status", "targets"
    )


def summarise_constraint_hits(predictions: DataFrame, scaling: Scaling) -> DataFrame:
    """Count the predictions replaced by constraints for each moisture target, with the mean absolute change."""
    target_idx = col("target_idx")
    amount = col("amount")
    predicted = col("predicted")
    replaced = is_replaced(target_idx, amount, predicted)
    abs_change = F.abs(depletion_tendency(amount) - predicted)
    summary = (
        predictions.select("pred", posexplode_outer("water").alias("offset", "amount"))
        .withColumn("target_idx", col("offset") + WATER.start)
        .withColumn(
            "predicted",
            scaling.targets.restore_value(col("pred")[target_idx], target_idx),
        )
        .groupBy("target_idx")
        .agg(
            count("*").alias("n_rows"),
            count_if(replaced).alias("n_hits"),
            avg(when(replaced & is_finite(abs_change), abs_change)).alias(
                "mean_change"
            ),
        )
    )
    return fill_missing_keys(summary, "target_idx", WATER, ["n_rows", "n_hits"]).select(
        "target_idx",
        target_name(target_idx).alias("col_name"),
        when(is_overridden(target_idx), "override")
        .otherwise("clamp")
        .alias("rule_name"),
        "n_rows",
        "n_hits",
        "mean_change",
    )


def count_id_mismatches(template: DataFrame, test: DataFrame) -> dict[str, int]:
    """Count template rows, plus the unmatched rows and duplicate ids that prevent a one-to-one join to test rows."""
    ids = template.selectExpr("sample_id", "true AS in_template").union(
        test.selectExpr("sample_id", "false")
    )
    counts_by_id = ids.groupBy("sample_id").agg(
        count_if("in_template").alias("n_template"),
        count_if(~col("in_template")).alias("n_test"),
    )
    totals = counts_by_id.selectExpr(
        "sum(n_template) AS template_rows",
        "sum(n_template) FILTER (WHERE sample_id IS NULL OR n_test = 0) AS template_rows_without_test_row",
        "sum(n_test) FILTER (WHERE sample_id IS NULL OR n_template = 0) AS test_rows_without_template_row",
        "count_if(sample_id IS NOT NULL AND n_template > 1) AS ids_repeated_in_template",
        "count_if(sample_id IS NOT NULL AND n_test > 1) AS ids_repeated_in_test",
    )
    return totals.fillna(0).first().asDict()


def reconcile_sample_ids(
    template: DataFrame, test: DataFrame, outputs: DataFrame
) -> DataFrame:
    """Report row counts, positions and a reconciliation ``status`` for each id in any of the three tables."""

    def number_rows(df: DataFrame, position_col: str) -> DataFrame:
        return with_row_number(
            df.select("row_id", "sample_id"), "row_id", position_col
        ).drop("row_id")

    occurrences = (
        number_rows(template, "template_pos")
        .unionByName(number_rows(test, "test_pos"), allowMissingColumns=True)
        .unionByName(
            outputs.select("sample_id", is_valid_prediction().alias("usable")),
            allowMissingColumns=True,
        )
    )
    n_template = col("n_template")
    n_test = col("n_test")
    status = (
        when(n_template == 0, "not_in_template")
        .when(n_test == 0, "not_in_test")
        .when((n_template > 1) | (n_test > 1), "repeated")
        .when(~col("has_output"), "no_output")
        .when(col("template_pos") != col("test_pos"), "out_of_place")
        .otherwise("ok")
    )
    return (
        occurrences.filter("sample_id IS NOT NULL")
        .groupBy("sample_id")
        .agg(
            count("template_pos").alias("n_template"),
            count("test_pos").alias("n_test"),
            F.min("template_pos").alias("template_pos"),
            F.min("test_pos").alias("test_pos"),
            (count_if("usable") > 0).alias("has_output"),
        )
        .withColumn("status", status)
    )
