"""Convert the wide train table to standardised blocks, and blocks to sharded records.

A block is one column group of one chunk. The block table has one array column per group and is
partitioned by chunk, so groups and chunks can be read independently and groups can be combined without a join.
"""

from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    format_string,
    posexplode,
    raise_error,
    when,
)

from profilekit.functions.scaling import Scaling
from profilekit.functions.vectors import pack
from profilekit.layout import (
    COLUMN_GROUPS,
    COLUMN_NAMES,
    GROUPS,
    INPUT_NAMES,
    N_INPUTS,
    TARGET_NAMES,
)
from profilekit.operators.chunks import N_CHUNKS, Chunking, assign_chunk_shards
from profilekit.operators.numbering import with_row_number
from profilekit.operators.records import record_id

BLOCK_COLUMNS = tuple(f"grp_{grp:02d}" for grp in range(len(GROUPS)))
BLOCK_SCHEMA = f"row_id bigint, chunk int, {', '.join(f'{name} array<float>' for name in BLOCK_COLUMNS)}"
BLOCK_BOUNDS = dict(
    zip(BLOCK_COLUMNS, pairwise(accumulate(map(len, GROUPS), initial=0)), strict=True)
)
FIRST_TARGET_GROUP = COLUMN_GROUPS[N_INPUTS]
TABLE_RECORD_SCHEMA = "record_id bigint, row_id bigint, shard int, idx bigint, x array<float>, targets array<float>"


def standardise_rows(train: DataFrame, scaling: Scaling) -> DataFrame:
    """Standardise wide train rows (batch or streaming) into cleaned float arrays ``x`` and ``targets``."""
    return train.select(
        "row_id",
        "sample_id",
        scaling.inputs.to_record(pack(INPUT_NAMES)).alias("x"),
        scaling.targets.to_record(pack(TARGET_NAMES)).alias("targets"),
    )


def to_blocks(
    train: DataFrame, chunking: Chunking, scaling: Scaling, n_chunks: int = N_CHUNKS
) -> DataFrame:
    """Build the block table from the first ``n_chunks`` chunks of the train table."""
    records = train.filter(chunking.in_first(n_chunks)).select(
        "row_id",
        chunking.chunk().alias("chunk"),
        scaling.to_record(pack(COLUMN_NAMES)).alias("record"),
    )
    groups = [
        f"slice(record, {start + 1}, {stop - start}) AS {name}"
        for name, (start, stop) in BLOCK_BOUNDS.items()
    ]
    return records.selectExpr("row_id", "chunk", *groups)


def unpivot_groups(blocks: DataFrame) -> DataFrame:
    """Unpivot the block table to one row per train row and column group."""
    exploded = blocks.select(
        "row_id", "chunk", posexplode(pack(BLOCK_COLUMNS)).alias("grp", "vals")
    )
    return exploded.select("row_id", "grp", "chunk", "vals")


def _concat_groups(blocks: DataFrame) -> DataFrame:
    has_all_groups = expr(
        " AND ".join(
            f"array_size({name}) = {stop - start}"
            for name, (start, stop) in BLOCK_BOUNDS.items()
        )
    )
    error = raise_error(
        format_string(f"row %d lacks one of its {len(GROUPS)} groups", "row_id")
    )
    return blocks.select(
        "row_id",
        "chunk",
        when(has_all_groups, concat(*BLOCK_COLUMNS[:FIRST_TARGET_GROUP]))
        .otherwise(error)
        .alias("x"),
        concat(*BLOCK_COLUMNS[FIRST_TARGET_GROUP:]).alias("targets"),
    )


def table_records(blocks: DataFrame) -> DataFrame:
    """Build records, assigning each chunk's rows round-robin to its ten shards. Fails if a row is missing a group.

    A single shuffle on contiguous row ranges serves both the row numbering and the subsequent write:
    each task holds complete ranges, and each range is written to ten shards.
    """
    numbered = with_row_number(
        _concat_groups(blocks), "row_id", "place", within=["chunk"]
    )
    sharded = numbered.withColumns(assign_chunk_shards(col("chunk"), col("place")))
    return sharded.select(
        record_id().alias("record_id"), "row_id", "shard", "idx", "x", "targets"
    )
