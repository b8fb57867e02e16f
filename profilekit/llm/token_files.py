"""Store token ids as fixed-length sequences in Arrow IPC files that a trainer can memory-map.

Each row is one sequence: ``input_ids`` and ``attention_mask`` are fixed-size lists, and ``documents`` lists the
documents that start in it. Documents are packed contiguously and may span sequences, but not files. Only the last
sequence in a file is padded, with id 0 and a false mask. All record batches in a file except the last have the
same row count, so any sequence can be located directly from its index and read zero-copy.

A Parquet ``manifest`` table next to the files lists them in order. Each task attempt writes to unique file names
and the manifest only lists files from successful attempts, so writes tolerate executor loss. Interrupted jobs are
also safe, because each manifest version is committed atomically.
"""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, xxhash64
from tokenizers import Tokenizer

from profilekit.llm.frames import (
    repartition_keyed_texts,
    materialise_step,
    text_or_empty,
)
from profilekit.llm.tallies import KeyExtractor, partial_counts, split_by_frequency
from profilekit.llm.text import (
    iter_text_chunks,
    list_sizes,
    build_list_array,
    sizes_to_offsets,
    segment_sums,
)
from profilekit.llm.tokenizing import (
    encode_each,
    load_tokenizer,
    get_pre_token_splitter,
)
from profilekit.operators.distribution import cluster_by, get_shuffle_partitions
from profilekit.operators.numbering import compute_bucket_offsets
from profilekit.sources.files import qualified_uri
from profilekit.sources.outputs import scratch_tables
from profilekit.sources.versioned import VersionedTable

MANIFEST_SCHEMA = (
    "name string, start bigint, n_tokens bigint, n_sequences bigint, n_documents bigint"
)
TOKENS_PER_BATCH = 1 << 20
FILE_SCHEMA = "part int, number int, name string, n_documents bigint, n_sequences bigint, n_tokens bigint"
DOCUMENT_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64())]
)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to an Arrow filesystem and path. Hadoop's ``s3a`` maps to ``s3``; other schemes are the same."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class TokenFile:
    """Random-access reader for the sequences in a token file. Local files are memory-mapped."""

    def __init__(self, uri: str):
        fs, path = _resolve_filesystem(uri)
        source = (
            pa.memory_map(path)
            if isinstance(fs, LocalFileSystem)
            else fs.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(source)
        self._batch_rows = int(self._reader.schema.metadata[b"sequences_per_batch"])

    def __len__(self) -> int:
        last_batch_index = self._reader.num_record_batches - 1
        return last_batch_index * self._batch_rows + len(
            self._reader.get_batch(last_batch_index)
        )

    def __getitem__(self, number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the file's buffers."""
        batch_index, row_index = divmod(number, self._batch_rows)
        if not 0 <= batch_index < self._reader.num_record_batches:
            raise IndexError(f"there is no sequence {number}")
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield chunks of complete documents in order, as ``doc_id`` values, lengths and concatenated token ids."""
        pending_docs = pa.array([], DOCUMENT_TYPE)
        id_buffers = []
        for batch in map(
            self._reader.get_batch, range(self._reader.num_record_batches)
        ):
            pending_docs = pa.concat_arrays(
                [pending_docs, batch["documents"].flatten()]
            )
            id_buffers.append(
                batch["input_ids"]
                .flatten()
                .filter(batch["attention_mask"].flatten())
                .to_numpy()
            )
            sizes = pending_docs.field("n_tokens").to_numpy()
            n_complete = int(
                np.searchsorted(
                    np.cumsum(sizes), sum(map(len, id_buffers)), side="right"
                )
            )
            if n_complete:
                ids, remaining_ids = np.split(
                    np.concatenate(id_buffers), [sizes[:n_complete].sum()]
                )
                yield pending_docs.field("doc_id")[:n_complete], sizes[:n_complete], ids
                pending_docs = pending_docs[n_complete:]
                id_buffers = [remaining_ids]


class _SequenceWriter:
    """Packs documents into the fixed-length sequences of one file, buffering less than one batch between calls."""

    def __init__(self, sink: pa.NativeFile, length: int, id_type: pa.DataType):
        self.n_documents = self.n_sequences = self.n_tokens = 0
        self._length = length
        self._batch_rows = max(TOKENS_PER_BATCH // length, 1)
        columns = {
            "input_ids": pa.list_(id_type, length),
            "attention_mask": pa.list_(pa.bool_(), length),
            "documents": pa.list_(DOCUMENT_TYPE),
        }
        self._schema = pa.schema(
            columns, {"sequences_per_batch": str(self._batch_rows)}
        )
        self._writer = pa.ipc.new_file(sink, self._schema)
        self._ids = np.empty(0, id_type.to_pandas_dtype())
        self._begun = pa.array([], DOCUMENT_TYPE)

    def add(self, doc_ids: pa.Array, sizes: np.ndarray, ids: np.ndarray) -> None:
        doc_fields = [
            doc_ids,
            pa.array(self.n_tokens + sizes_to_offsets(sizes)[:-1]),
            pa.array(sizes),
        ]
        self._begun = pa.concat_arrays(
            [self._begun, pa.StructArray.from_arrays(doc_fields, type=DOCUMENT_TYPE)]
        )
        self._ids = np.append(self._ids, ids.astype(self._ids.dtype))
        self.n_documents, self.n_tokens = self.n_documents + len(
            sizes
        ), self.n_tokens + len(ids)
        while len(self._ids) >= self._batch_rows * self._length:
            self._write(self._batch_rows)

    def close(self) -> None:
        if len(self._ids):
            self._write(-(-len(self._ids) // self._length))
        self._writer.close()

    def _write(self, n_rows: int) -> None:
        ids, self._ids = np.split(self._ids, [n_rows * self._length])
        padding = (0, n_rows * self._length - len(ids))
        sequence_indices, offsets = np.divmod(
            self._begun.field("offset").to_numpy(), self._length
        )
        n_docs = int(np.searchsorted(sequence_indices, self.n_sequences + n_rows))
        (doc_ids, _, sizes), self._begun = (
            self._begun[:n_docs].flatten(),
            self._begun[n_docs:],
        )
        batch_docs = pa.StructArray.from_arrays(
            [doc_ids, pa.array(offsets[:n_docs]), sizes], type=DOCUMENT_TYPE
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(np.pad(ids, padding), self._length),
            pa.FixedSizeListArray.from_arrays(
                np.pad(np.ones(len(ids), bool), padding), self._length
            ),
            build_list_array(
                batch_docs,
                np.bincount(
                    sequence_indices[:n_docs] - self.n_sequences, minlength=n_rows
                ),
            ),
        ]
        self._writer.write_batch(pa.record_batch(columns, schema=self._schema))
        self.n_sequences += n_rows


def _encode_to_id_lists(tokenizer: Tokenizer, strings: pa.Array) -> pa.Array:
    return pa.array(
        (encoding.ids for encoding in encode_each(tokenizer, strings)),
        pa.list_(pa.int32()),
    )


@scratch_tables()
def _build_encoding_cache(
    docs: DataFrame, pre_tokens: KeyExtractor, tokenizer: Broadcast
) -> pa.Table:
    """Return ``key`` and ``ids`` for as many frequent pre-tokens as fit in a broadcast.

    The cache only speeds up encoding and never affects the resulting ids.
    """

    @arrow_udf("array<int>")
    def encode_udf(strings: pa.Array) -> pa.Array:
        return _encode_to_id_lists(tokenizer.value, strings)

    repeated_keys = partial_counts(
        repartition_keyed_texts(docs), pre_tokens, "string"
    ).where(col("occurrences") > 1)
    counts = materialise_step(
        repeated_keys.groupBy("key").agg(F.sum("occurrences").alias("occurrences")),
        "pre-token-counts",
    )
    frequent_keys, _ = split_by_frequency(counts, ["occurrences"])
    repartitioned = frequent_keys.repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    return (
        repartitioned.select("key", encode_udf("key").alias("ids"))
        .toArrow()
        .combine_chunks()
    )


def _encode(
    pre_token_lists: pa.Array, cache: pa.Table, tokenizer: Tokenizer, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each document's pre-tokens and append ``end_id``. Return the document lengths and concatenated ids."""
    keys = pre_token_lists.flatten()
    cache_indices = pc.index_in(keys, cache["key"])
    cache_misses = keys.filter(cache_indices.is_null()).dictionary_encode()
    lookup_indices = pc.replace_with_mask(
        cache_indices,
        cache_indices.is_null(),
        pc.add(cache_misses.indices, pa.scalar(len(cache), pa.int32())),
    )
    cached_ids = cache["ids"].cast(pa.list_(pa.int32())).chunks
    id_lists = pa.concat_arrays(
        [*cached_ids, _encode_to_id_lists(tokenizer, cache_misses.dictionary)]
    ).take(lookup_indices)
    sizes = segment_sums(list_sizes(id_lists), list_sizes(pre_token_lists))
    return sizes + 1, np.insert(id_lists.flatten().to_numpy(), np.cumsum(sizes), end_id)


def _write_file(
    uri: str,
    encoded_chunks: Iterable[tuple],
    length: int,
    id_type: pa.DataType,
    max_tokens: int,
) -> dict:
    """Write chunks to a new file until it reaches ``max_tokens``. Return its document, sequence and token counts."""
    fs, path = _resolve_filesystem(uri)
    fs.create_dir(posixpath.dirname(path))
    with fs.open_output_stream(path) as sink:
        writer = _SequenceWriter(sink, length, id_type)
        for chunk in encoded_chunks:
            writer.add(*chunk)
            if writer.n_tokens >= max_tokens:
                break
        writer.close()
    return {
        "n_documents": writer.n_documents,
        "n_sequences": writer.n_sequences,
        "n_tokens": writer.n_tokens,
    }


def _manifest_table(spark: SparkSession, folder: str) -> VersionedTable:
    return VersionedTable(spark, posixpath.join(folder, "manifest"), MANIFEST_SCHEMA)


@scratch_tables()
def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
    tokens_per_file: int = 1 << 28,
    supersede: bool = False,
) -> DataFrame:
    """Encode all documents, append ``end_id`` to each, and write them to ``folder`` in ascending ``doc_id`` order.

    Returns the manifest, with one row per file: ``name``, ``start`` (the number of tokens in all preceding files),
    ``n_tokens``, ``n_sequences`` and ``n_documents``. Token ids are stored as uint16 if the vocabulary fits,
    otherwise as uint32. Raises ``FileExistsError`` if the folder already has a manifest, unless ``supersede`` is
    set, in which case the previous files are left in place but no longer listed.

    Null or empty texts are encoded as just ``end_id``, and long texts are not truncated. Null ``doc_id`` values
    sort first. Rows with the same ``doc_id`` are all written, ordered by a hash of their text. Other columns are
    ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_file)
    if sequence_length < 1 or not 0 <= end_id < 1 << 31:
        raise ValueError(
            "sequence_length must be positive, and end_id from 0 to 2^31 - 1"
        )
    manifest = _manifest_table(spark, folder)
    if manifest.version and not supersede:
        raise FileExistsError(f"{folder} holds finished token files already")
    id_type = (
        pa.uint16()
        if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16
        else pa.uint32()
    )
    split_pre_tokens = get_pre_token_splitter(tokenizer)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)
    broadcast_cache = spark.sparkContext.broadcast(
        _build_encoding_cache(docs, split_pre_tokens, broadcast_tokenizer)
    )
    uri = qualified_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        encoded_chunks = (
            (
                chunk["doc_id"],
                *_encode(
                    split_pre_tokens(chunk["text"]),
                    broadcast_cache.value,
                    broadcast_tokenizer.value,
                    end_id,
                ),
            )
            for chunk in iter_text_chunks(batches)
        )
        for file_index, first_chunk in zip(count(), encoded_chunks):
            file_name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex[:12]}.arrow"
            file_stats = _write_file(
                f"{uri}/{file_name}",
                chain([first_chunk], encoded_chunks),
                sequence_length,
                id_type,
                tokens_per_file,
            )
            file_info = {
                "part": np.int32(partition_id),
                "number": np.int32(file_index),
                "name": file_name,
            }
            yield pa.RecordBatch.from_pylist([file_info | file_stats])

    sort_keys = ["doc_id", xxhash64("text")]
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    sorted_texts = texts.repartitionByRange(
        get_shuffle_partitions(docs), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    files = materialise_step(
        sorted_texts.mapInArrow(write_partition, FILE_SCHEMA), "token-files"
    )
    file_offsets = compute_bucket_offsets(
        files.select("part", "number", col("n_tokens").alias("size")),
        [],
        ["part", "number"],
    )
    manifest.replace(files.join(file_offsets, ["part", "number"]))
    return manifest.read()


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest that lists the token files in ``folder``."""
    manifest = _manifest_table(spark, folder)
    if not manifest.version:
        raise FileNotFoundError(f"{folder} holds no finished token files")
    return manifest.read()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each stored document's ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian 32-bit integers)."""
    uri = qualified_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = file["start"]
            for doc_ids, sizes, ids in TokenFile(f"{uri}/{file['name']}").documents():
                offsets = sizes_to_offsets(sizes)
                buffers = [
                    None,
                    pa.py_buffer((4 * offsets).astype(np.int32)),
                    pa.py_buffer(ids.astype("<u4")),
                ]
                packed_ids = pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
                columns = {
                    "doc_id": doc_ids,
                    "start": start + offsets[:-1],
                    "n_tokens": sizes,
                    "ids": packed_ids,
                }
                yield pa.record_batch(columns)
                start += len(ids)

    files = cluster_by(read_manifest(spark, folder).select("name", "start"), "start")
    return files.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
