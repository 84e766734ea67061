"""Store a corpus as a single stream of token ids in compressed binary files that support random access.

A folder contains numbered ``.pfor`` files and a Parquet ``manifest`` with each file's offset in the stream. Files
not listed in the manifest are ignored. All integers are little-endian. The file layout is:

    blocks         the concatenated token ids of whole documents, encoded as described in ``pfor``
    block index    the byte offset of each block, then the end offset of the last block (8 bytes each)
    documents      per document: doc_id (8 bytes), doc_id validity flag (1 byte), token count (4 bytes)
    footer         the token, block and document counts (8 bytes each), then ``MAGIC``
"""

import math
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import pfor
from fleetgauge.llm.batches import (
    Batches,
    to_binary_array,
    lengths_to_offsets,
    slice_batches,
)
from fleetgauge.llm.frames import with_exclusive_prefix_sum
from fleetgauge.llm.tokens import SharedTokenizer, prepare_tokenizer_input
from fleetgauge.sources.storage import join_path, qualify_path, require_empty
from fleetgauge.workspace import stage

MAGIC = b"PFORIDS1"
TOKENS_PER_FILE = 4 << 20

_OFFSET_DTYPE = np.dtype("<i8")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_FOOTER_DTYPE = np.dtype(
    [("num_tokens", "<i8"), ("num_blocks", "<i8"), ("num_docs", "<i8"), ("magic", "S8")]
)
_MANIFEST_SCHEMA = (
    "file string, start bigint, num_tokens bigint, num_docs bigint, num_bytes bigint"
)
_TASKS_PER_BLOCK = 1024
_BYTES_PER_READ_TASK = 128 << 20
_TOKENS_PER_CHUNK = 2048 * pfor.BLOCK_VALUES


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_file: str | None = None,
    percentile: float = pfor.PERCENTILE,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each text, append ``end_id``, and write the token ids to a new folder in ascending doc_id order.

    A null or empty text produces only ``end_id``. Files roll over at a document boundary after about
    ``tokens_per_file`` tokens, so a very long text produces a larger file. Null ids sort first, ties are broken by
    text hash, and duplicate rows are preserved. Empty input produces an empty manifest.

    Each file is written to a temporary path and renamed on completion, and task retries write identical bytes. The
    folder must be accessible to Arrow from every executor: a shared mount, S3, GCS or HDFS.
    """
    spark = docs.sparkSession
    require_empty(spark, folder)
    # Sort before tokenizing, because sampling the range partition bounds evaluates the input a second time.
    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = (
        prepare_tokenizer_input(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    tokenizer = SharedTokenizer(spark, tokenizer_file)
    write_partition = partial(
        _write_files, folder=qualify_path(spark, folder), percentile=percentile
    )
    file_stats = texts.mapInArrow(
        lambda batches: write_partition(
            _group_documents_by_file(tokenizer.encode(batches, end_id), tokens_per_file)
        ),
        "task bigint, file string, num_tokens bigint, num_docs bigint, num_bytes bigint",
    )
    file_stats = stage(file_stats).withColumns(
        {"stream": F.lit(0), "block": F.floor(F.col("task") / _TASKS_PER_BLOCK)}
    )
    manifest = with_exclusive_prefix_sum(
        file_stats, "start", F.col("num_tokens"), "stream", "block", ["task", "file"]
    )
    manifest.select(
        "file", "start", "num_tokens", "num_docs", "num_bytes"
    ).write.parquet(join_path(folder, "manifest"))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's doc_id, start (stream offset), n_tokens and ids (little-endian 32-bit integers)."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
        join_path(folder, "manifest")
    )
    num_bytes = manifest.agg(F.sum("num_bytes")).first()[0] or 0
    num_tasks = max(
        math.ceil(num_bytes / _BYTES_PER_READ_TASK),
        spark.sparkContext.defaultParallelism,
    )
    read_partition = partial(_read_files, folder=qualify_path(spark, folder))
    return manifest.repartition(num_tasks).mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenFileReader:
    """Random-access reader for an open ``.pfor`` file, suitable for a training data loader."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_start = source.size() - _FOOTER_DTYPE.itemsize
        if (
            footer_start < 0
            or (footer := self._read(footer_start, _FOOTER_DTYPE, 1)[0])["magic"]
            != MAGIC
        ):
            raise ValueError("This is not a complete token file")
        self.num_tokens, num_blocks, self._num_docs, _ = footer.item()
        self._documents_start = footer_start - self._num_docs * _DOCUMENT_DTYPE.itemsize
        self._index_start = (
            self._documents_start - (num_blocks + 1) * _OFFSET_DTYPE.itemsize
        )

    def documents(self) -> pa.RecordBatch:
        """Return each document's doc_id, start (token offset within the file) and n_tokens."""
        records = self._read(self._documents_start, _DOCUMENT_DTYPE, self._num_docs)
        doc_ids = pa.array(records["doc_id"].copy(), mask=~records["has_id"])
        token_counts = records["n_tokens"].astype(np.int64)
        return pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": lengths_to_offsets(token_counts)[:-1],
                "n_tokens": token_counts,
            }
        )

    def ids(self, start: int, count: int) -> np.ndarray:
        """Return ``count`` token ids from offset ``start``, reading only the blocks that contain them."""
        if not 0 <= start <= start + count <= self.num_tokens:
            raise IndexError(f"The file holds {self.num_tokens} ids")
        first_block, offset_in_block = divmod(start, pfor.BLOCK_VALUES)
        num_blocks = math.ceil((offset_in_block + count) / pfor.BLOCK_VALUES)
        block_offsets = self._read(
            self._index_start + first_block * _OFFSET_DTYPE.itemsize,
            _OFFSET_DTYPE,
            num_blocks + 1,
        )
        data = self._read(
            block_offsets[0], np.dtype(np.uint8), block_offsets[-1] - block_offsets[0]
        )
        return pfor.decode(data, block_offsets[:-1] - block_offsets[0])[
            offset_in_block : offset_in_block + count
        ]

    def _read(self, offset: int, dtype: np.dtype, count: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(count * dtype.itemsize, offset), dtype
        )


TokenizedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def _group_documents_by_file(
    tokenized_batches: Iterator[TokenizedBatch], tokens_per_file: int
) -> Iterator[list[TokenizedBatch]]:
    """Group documents into output files by their starting token offset, independent of batch boundaries."""
    file_batches = []
    current_file_index = 0
    batch_offset = 0
    for doc_ids, token_ids, token_counts in tokenized_batches:
        offsets = lengths_to_offsets(token_counts)
        file_indices, start_rows = np.unique(
            (batch_offset + offsets[:-1]) // tokens_per_file, return_index=True
        )
        for file_index, (start, stop) in zip(
            file_indices, pairwise([*start_rows, len(token_counts)])
        ):
            if file_index != current_file_index:
                yield file_batches
                file_batches, current_file_index = [], file_index
            file_batches.append(
                (
                    doc_ids[start:stop],
                    token_ids[offsets[start] : offsets[stop]],
                    token_counts[start:stop],
                )
            )
        batch_offset += len(token_ids)
    if file_batches:
        yield file_batches


def _write_files(
    loads: Iterator[list[TokenizedBatch]], folder: str, percentile: float
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    for file_index, file_batches in enumerate(loads):
        doc_ids, token_ids, token_counts = zip(*file_batches)
        doc_ids, token_ids, token_counts = (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate(token_counts),
        )
        file_name = f"tokens-{partition_id:07d}-{file_index:05d}.pfor"
        temp_path = join_path(path, f"_{uuid.uuid4().hex}")
        with file_system.open_output_stream(temp_path, compression=None) as sink:
            num_bytes = sum(
                sink.write(section.tobytes())
                for section in _encode_file_sections(
                    doc_ids, token_ids, token_counts, percentile
                )
            )
        file_system.move(temp_path, join_path(path, file_name))
        entry = {
            "task": partition_id,
            "file": file_name,
            "num_tokens": len(token_ids),
            "num_docs": len(token_counts),
            "num_bytes": num_bytes,
        }
        yield pa.RecordBatch.from_pylist([entry])


def _encode_file_sections(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    token_counts: np.ndarray,
    percentile: float,
) -> Iterator[np.ndarray]:
    block_sizes = []
    for start in range(0, len(token_ids), _TOKENS_PER_CHUNK):
        data, sizes = pfor.encode(
            token_ids[start : start + _TOKENS_PER_CHUNK], percentile
        )
        block_sizes.append(sizes)
        yield data
    yield (
        block_offsets := lengths_to_offsets(np.concatenate(block_sizes)).astype(
            _OFFSET_DTYPE
        )
    )
    has_id = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    yield np.rec.fromarrays(
        [doc_ids.fill_null(0).to_numpy(), has_id, token_counts], _DOCUMENT_DTYPE
    )
    yield np.array(
        [(len(token_ids), len(block_offsets) - 1, len(token_counts), MAGIC)],
        _FOOTER_DTYPE,
    )


def _read_files(batches: Batches, folder: str) -> Batches:
    file_system, path = _resolve_filesystem(folder)
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with file_system.open_input_file(join_path(path, entry["file"])) as source:
            reader = TokenFileReader(source)
            for docs in slice_batches(
                [reader.documents()], "n_tokens", _TOKENS_PER_CHUNK
            ):
                starts, offsets = docs["start"].to_numpy(), lengths_to_offsets(
                    docs["n_tokens"].to_numpy()
                )
                token_ids = to_binary_array(reader.ids(starts[0], offsets[-1]), offsets)
                yield docs.set_column(
                    1, "start", pa.array(entry["start"] + starts)
                ).append_column("ids", token_ids)


def _resolve_filesystem(hadoop_path: str) -> tuple[FileSystem, str]:
    """Convert a fully qualified Hadoop path to an Arrow file system and path."""
    if hadoop_path.startswith("file:"):
        return LocalFileSystem(), hadoop_path.removeprefix("file:")
    return FileSystem.from_uri(re.sub(r"^s3a:", "s3:", hadoop_path))
