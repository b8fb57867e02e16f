"""Jobs that fill the submission template and write the submission file."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from profilekit.functions.scaling import Scaling
from profilekit.layout import STEP_SECONDS
from profilekit.operators.numbering import with_row_number
from profilekit.operators.records import VALID_SHARDS
from profilekit.operators.scoring import Predictor, rank_models
from profilekit.operators.statistics import get_column_weights
from profilekit.operators.submission import (
    reconcile_sample_ids,
    fill_template,
    count_id_mismatches,
    predict_for_template,
)
from profilekit.plans.inputs import (
    ModelChoice,
    read_models,
    read_well_formed_records,
    load_saved_model,
    load_saved_predictor,
    load_saved_scaling,
)
from profilekit.plans.settings import (
    DEFAULT_TRIAL,
    validate_trial_name,
    predictions_path,
    submission_path,
    trial_folder,
)
from profilekit.sources.files import new_work_path, write_report
from profilekit.sources.outputs import create_local_dataframe, write_table
from profilekit.sources.submission_file import write_submission
from profilekit.sources.tables import read_sample_ids, read_table

ID_TABLES = ("submission_template", "test_rows", "test_outputs")
SUBMITTED_SCHEMA = """
    row_id bigint, row_no bigint, sample_id string, model_id bigint, trial string, val_mse double,
    matched boolean, targets array<double>
"""


@dataclass(frozen=True)
class Constraints:
    """Settings for the non-negative water constraint: the time step and the units of the derived bounds.

    Predictions are in weighted units. Bounds are unweighted by default, so the units match where the weight is 1.
    """

    step_seconds: float = STEP_SECONDS
    weigh_constraints: bool = False


def check_submission_alignment(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Check that the template, test table and logged predictions have the same IDs in the same positions.

    The number of null sample IDs in each table is reported in ``out_dir/reports``.
    """
    template, test = (read_sample_ids(spark, data_dir, name) for name in ID_TABLES[:2])
    outputs = read_table(spark, data_dir, "test_outputs")
    null_id_counts = {
        name: df.filter(isnull("sample_id")).count()
        for name, df in zip(ID_TABLES, (template, test, outputs), strict=True)
    }
    out_dir = out_dir or new_work_path(spark, "check-submission-alignment")
    write_report(
        spark, f"{out_dir}/reports/rows_without_sample_id.json", null_id_counts
    )
    return reconcile_sample_ids(template, test, outputs)


def write_predictions(
    template: DataFrame,
    test: DataFrame,
    scaling: Scaling,
    predictor: Predictor,
    out_dir: str,
    trial: str,
    constraints: Constraints = Constraints(),
    one_header: bool = False,
) -> DataFrame:
    """Score the template rows and write the predictions table, the trial's submission and an ID report."""
    id_report = count_id_mismatches(template, test)
    write_report(
        template.sparkSession, f"{out_dir}/reports/sample_ids_{trial}.json", id_report
    )
    scaling = replace(
        scaling,
        weights=get_column_weights(template) if constraints.weigh_constraints else None,
    )
    predictions_df = predict_for_template(
        template, test, scaling, predictor, constraints.step_seconds
    )
    written_df = write_table(predictions_df, predictions_path(out_dir, trial))
    write_submission(
        written_df,
        submission_path(out_dir, trial),
        id_report["template_rows"],
        one_header,
    )
    return written_df


def predict_submission(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    trial: str = DEFAULT_TRIAL,
    model: ModelChoice = ModelChoice(),
    constraints: Constraints = Constraints(),
    refreshed_in: str | None = None,
    one_header: bool = False,
) -> DataFrame:
    """Score the test table, invert the scaling, apply the physical constraints and write the submission.

    Uses the latest model in ``saved_models`` by default. The CSV is written to ``out_dir/submission_<trial>``
    in template order, overwriting any previous submission.
    """
    validate_trial_name(trial)
    template, test = (
        read_table(spark, data_dir, name)
        for name in ("submission_template", "test_rows")
    )
    scaling = load_saved_scaling(spark, data_dir, refreshed_in)
    predictor = load_saved_predictor(spark, data_dir, model)
    out_dir = out_dir or new_work_path(spark, "predict-submission")
    return write_predictions(
        template, test, scaling, predictor, out_dir, trial, constraints, one_header
    )


def submit_best_checkpoint(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    model: ModelChoice = ModelChoice(),
    constraints: Constraints = Constraints(),
    refreshed_in: str | None = None,
) -> DataFrame:
    """Write a submission from the checkpoint with the lowest validation error, or the given ``model_id``.

    The part files in ``out_dir/submission_<checkpoint trial>`` form one CSV when concatenated in name order.
    The selected checkpoint is recorded in ``out_dir/reports``. Checkpoints cannot be ranked without validation
    records, so in that case nothing is written unless ``model_id`` is set.
    """
    models_df = read_models(spark, data_dir, model.model_dir)
    if model.model_id is not None:
        models_df = models_df.filter(
            col("model_id") == load_saved_model(spark, data_dir, model).model_id
        )
    ranked_models = rank_models(
        models_df,
        read_well_formed_records(spark, data_dir, VALID_SHARDS),
        model.activation,
    )
    if model.model_id is None and not any(
        entry["n_records"] for entry in ranked_models
    ):
        return create_local_dataframe(spark, [], SUBMITTED_SCHEMA)

    best_model = ranked_models[0]
    out_dir = out_dir or new_work_path(spark, "submit-best-checkpoint")
    trial = trial_folder(best_model["trial"])
    model = replace(model, model_id=best_model["model_id"])
    settings = {
        "model": model,
        "constraints": constraints,
        "refreshed_in": refreshed_in,
    }
    df = predict_submission(
        spark, data_dir, out_dir=out_dir, trial=trial, one_header=True, **settings
    )
    write_report(
        spark, f"{out_dir}/reports/checkpoint_of_submission_{trial}.json", best_model
    )
    col_types = {"model_id": "bigint", "trial": "string", "val_mse": "double"}
    model_cols = (
        lit(best_model[name]).cast(data_type).alias(name)
        for name, data_type in col_types.items()
    )
    return with_row_number(df, "row_id", "row_no").select(
        "row_id", "row_no", "sample_id", *model_cols, "matched", "targets"
    )


def fill_submission_template(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    trial: str = DEFAULT_TRIAL,
    strict: bool = False,
    refreshed_in: str | None = None,
    one_header: bool = False,
) -> DataFrame:
    """Unscale and constrain an external network's logged predictions, and write them as the submission.

    Rows that cannot be filled get empty cells. In ``strict`` mode, an unfilled row or a duplicate ID raises
    ``ValueError`` instead, leaving any previous submission unchanged.
    """
    validate_trial_name(trial)
    out_dir = out_dir or new_work_path(spark, "fill-submission-template")
    template, test, outputs = (read_table(spark, data_dir, name) for name in ID_TABLES)
    filled_df = fill_template(
        template, test, outputs, load_saved_scaling(spark, data_dir, refreshed_in)
    )
    if strict:
        id_report = count_id_mismatches(template, test)
        n_duplicates = (
            id_report["ids_repeated_in_template"] + id_report["ids_repeated_in_test"]
        )
        n_unfilled = filled_df.filter("status != 'filled'").count()
        if n_unfilled or n_duplicates:
            raise ValueError(
                f"no submission written: {n_unfilled} unfilled row(s), {n_duplicates} repeated id(s)"
            )
    written_df = write_table(filled_df, predictions_path(out_dir, trial))
    write_submission(
        written_df, submission_path(out_dir, trial), template.count(), one_header
    )
    return written_df
