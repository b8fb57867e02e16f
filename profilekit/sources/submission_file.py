"""Writer for the submission CSV: ``sample_id`` and the 368 named targets, in template order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnan, transform, when

from profilekit.functions.vectors import unpack
from profilekit.layout import TARGET_NAMES
from profilekit.sources.files import claim_output_path, publish

# Write IDs verbatim, including whitespace, with standard CSV quoting where needed.
CSV_FORMAT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_submission(
    df: DataFrame, path: str, expected_row_count: int, single_header: bool = False
) -> None:
    """Write ``sample_id`` and ``targets`` in ``row_id`` order, fully overwriting any previous submission.

    ``path`` becomes a directory of part files ordered by name. Each has a header, so it can be read on its own;
    with ``single_header`` only the first does, so the files concatenate into one CSV. Null and NaN are written
    as empty fields. The output is then read back and its row count validated against ``expected_row_count``.
    """
    nan_as_null = transform("targets", lambda value: when(~isnan(value), value))
    sorted_df = df.orderBy("row_id").select("sample_id", nan_as_null.alias("cells"))
    wide_df = sorted_df.selectExpr("sample_id", *unpack("cells", TARGET_NAMES))
    claim_output_path(df.sparkSession, path)
    options = CSV_FORMAT | {"header": not single_header}
    wide_df.write.options(**options).csv(path, mode="overwrite")
    if single_header:
        publish(
            df.sparkSession,
            f"{path}/header.csv",
            f"{','.join(wide_df.columns)}\n".encode(),
        )
    written_df = (
        df.sparkSession.read.schema(wide_df.schema)
        .options(multiLine=True, **options)
        .csv(path)
    )
    row_count = written_df.count() - single_header
    if row_count != expected_row_count:
        raise RuntimeError(
            f"{path} has {row_count} rows, but the template has {expected_row_count}"
        )
