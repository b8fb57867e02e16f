"""Split the train table into ten equal-sized chunks, and each chunk into ten shards."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, floor, lit

from profilekit.operators.numbering import with_row_number
from profilekit.sources.outputs import collect_at_most

N_CHUNKS = 10
SHARDS_PER_CHUNK = 10


def chunk_length(n_rows: int) -> int:
    """Return the number of rows per chunk. Up to nine rows remain after the last chunk."""
    return max(1, n_rows // N_CHUNKS)


def assign_round_robin(
    position: Column, first_shard: Column, n_shards: int
) -> dict[str, Column]:
    """Return ``shard`` and ``idx`` for the row at ``position``, assigned round-robin across ``n_shards`` shards."""
    return {
        "shard": (first_shard + position % n_shards).cast("int"),
        "idx": floor(position / n_shards),
    }


def assign_chunk_shards(chunk: Column, position: Column) -> dict[str, Column]:
    """Return ``shard`` and ``idx`` for the row at ``position`` within its chunk."""
    return assign_round_robin(position, chunk * SHARDS_PER_CHUNK, SHARDS_PER_CHUNK)


@dataclass(frozen=True)
class Chunking:
    """The chunk boundaries of a table, as ``row_id`` values.

    Boundaries are computed from the id column alone. Wide rows are then assigned to chunks by comparison
    with ten constants, which avoids a shuffle and lets chunk filters be pushed down to the scan.
    """

    n_rows: int
    borders: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Compute the boundaries as the ``row_id`` of the first row after each chunk."""
        ids = df.select("row_id")
        n_rows = ids.count()
        offsets = [chunk_length(n_rows) * chunk for chunk in range(1, N_CHUNKS + 1)]
        boundary_rows = with_row_number(ids, "row_id", "row_no").filter(
            col("row_no").isin(offsets)
        )
        return cls(
            n_rows,
            tuple(
                sorted(row.row_id for row in collect_at_most(boundary_rows, N_CHUNKS))
            ),
        )

    @property
    def n_left_over(self) -> int:
        """The number of rows remaining after the last chunk."""
        return max(0, self.n_rows - N_CHUNKS * chunk_length(self.n_rows))

    def chunk(self) -> Column:
        """Return an expression for a row's chunk index; leftover rows get index 10."""
        return expr(
            " + ".join(
                ["0", *(f"int(row_id >= {boundary})" for boundary in self.borders)]
            )
        )

    def in_first(self, n_chunks: int) -> Column:
        """Return a predicate matching rows in the first ``n_chunks`` chunks."""
        return (
            col("row_id") < self.borders[n_chunks - 1]
            if n_chunks <= len(self.borders)
            else lit(True)
        )
