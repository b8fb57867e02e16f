"""Data profiling jobs for the columns of the wide tables, in raw, unweighted units."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from profilekit.layout import N_COLUMNS, N_INPUTS
from profilekit.operators import column_audits
from profilekit.operators.chunks import Chunking
from profilekit.sources.tables import read_table


def audit_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, NaN and infinity counts and the value range for each column of the train and test tables."""

    def audit_table(source: str, n_columns: int) -> DataFrame:
        counts = column_audits.missing_values(
            read_table(spark, data_dir, f"{source}_rows"), range(n_columns)
        )
        return counts.select(lit(source).alias("source"), "*")

    return audit_table("train", N_COLUMNS).union(audit_table("test", N_INPUTS))


def holdout_chunk_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each chunk's column statistics with the remaining rows to check that the holdout is representative."""
    train = read_table(spark, data_dir, "train_rows")
    return column_audits.compare_chunks_to_rest(train, Chunking.of(train))


def compare_test_to_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each test input relative to the train table, whose statistics are used to scale it."""
    train, test = (
        read_table(spark, data_dir, name) for name in ("train_rows", "test_rows")
    )
    return column_audits.compute_input_drift(train, test)


def check_depletion_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check where the true labels show water fully depleted in one step, as the prediction override assumes."""
    return column_audits.evaluate_depletion_fit(
        read_table(spark, data_dir, "train_rows")
    )


def approx_column_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's median and tail quantiles to find columns poorly described by their mean and std."""
    return column_audits.estimate_column_quantiles(
        read_table(spark, data_dir, "train_rows"), range(N_COLUMNS)
    )


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to find near-constant columns that need a standard deviation floor."""
    return column_audits.estimate_distinct_counts(
        read_table(spark, data_dir, "train_rows"), range(N_COLUMNS)
    )
