"""Write a corpus as packed token id matrices that can be memory-mapped for training.

The output directory contains two NumPy files per shard and a Parquet table, ``manifest``, that lists the shards:

``<stem>.ids.npy``
    One row of token ids per sequence, as uint16, or uint32 if the vocabulary requires it.
``<stem>.segments.npz``
    ``position_ids``: a matrix of the same shape. Positions restart at 0 in each segment and are 0 for padding.
    ``row_bounds``: row ``r`` contains segments ``row_bounds[r]`` (inclusive) to ``row_bounds[r + 1]`` (exclusive).
    Per segment: ``cumulative_lengths``, its end offset within the row; ``doc_ids`` and ``doc_id_missing``; and
    ``doc_starts``, its token offset within the document.

Only shards listed in the manifest are valid. Failed tasks may leave orphaned files.
"""

import io
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from stayline.llm.arrays import lengths_to_offsets
from stayline.llm.best_fit import best_fit_decreasing
from stayline.llm.packing import split_into_pieces
from stayline.llm.tables import map_text_batches
from stayline.llm.tokenizer import Tokenizer
from stayline.sources.files import HadoopFileSystem

_MANIFEST_SCHEMA = (
    "shard string, stem string, n_sequences bigint, n_segments bigint, n_tokens bigint"
)
_SEQUENCES_SCHEMA = (
    "shard string, row bigint, n_tokens int, cu_seqlens array<int>, doc_ids array<bigint>, doc_starts array<bigint>, "
    "input_ids binary, position_ids binary"
)
_ROWS_PER_BATCH = 1024

EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_shards(
    docs: DataFrame,
    shard_dir: str,
    tokenizer: Tokenizer,
    eos_id: int,
    sequence_length: int = 1024,
    shard_tokens: int = 1 << 24,
) -> DataFrame:
    """Tokenize, pack and write all documents to a new directory, ``shard_dir``, and return its manifest.

    Each task buffers about ``shard_tokens`` tokens at a time, packs them using best-fit decreasing and writes
    the shard directly, avoiding a shuffle. The directory must be accessible to pyarrow on the executors.

    ``eos_id`` is appended to each document and is also used for padding. Only documents longer than a sequence
    are split, and nothing is truncated. Null or empty text yields just the EOS token. Duplicate rows and rows
    with a null ``doc_id`` are kept, and pieces of equal length are packed in input order.
    """
    if sequence_length < 1:
        raise ValueError("a sequence needs room for at least one token")
    shard_dir = HadoopFileSystem(docs.sparkSession, shard_dir).qualified(shard_dir)
    dtype = np.dtype(
        "<u2" if max(tokenizer.size, eos_id + 1, sequence_length) <= 1 << 16 else "<u4"
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            (
                pa.concat_arrays([batch["doc_id"]]),
                token_ids.astype(dtype),
                np.diff(offsets),
            )
            for batch, token_ids, offsets in tokenizer.encode(batches, eos_id)
        )
        for shard_index, (doc_ids, token_ids, lengths) in enumerate(
            _coalesce_batches(encoded_batches, shard_tokens)
        ):
            shard = f"{TaskContext.get().partitionId():07d}-{shard_index:04d}"
            stem = f"{shard}-{uuid.uuid4().hex[:12]}"  # Avoid file name collisions between task attempts.
            matrix, segments = _pack_shard(
                doc_ids, token_ids, lengths, sequence_length, eos_id
            )
            fs, path = _resolve_filesystem(shard_dir)
            with fs.open_output_stream(f"{path}/{stem}.ids.npy") as stream:
                np.save(stream, matrix)
            np.savez_compressed(archive := io.BytesIO(), **segments)
            with fs.open_output_stream(f"{path}/{stem}.segments.npz") as stream:
                stream.write(archive.getbuffer())
            counts = {
                "n_sequences": len(matrix),
                "n_segments": len(segments["doc_ids"]),
                "n_tokens": len(token_ids),
            }
            yield pa.RecordBatch.from_pylist([{"shard": shard, "stem": stem, **counts}])

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    map_text_batches(texts, write_partition, _MANIFEST_SCHEMA).write.parquet(
        f"{shard_dir}/manifest"
    )
    return read_manifest(docs.sparkSession, shard_dir)


def read_manifest(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Return one row per shard with its name, file ``stem``, and sequence, segment and token counts."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{shard_dir}/manifest")


def read_sequences(spark: SparkSession, shard_dir: str) -> DataFrame:
    """Read the packed sequences as a DataFrame keyed by ``shard`` and ``row``.

    ``cu_seqlens`` holds the cumulative segment lengths from 0 to ``n_tokens``. ``doc_ids`` and ``doc_starts``
    have one entry per segment. ``input_ids`` and ``position_ids`` are the matrix rows as little-endian bytes.
    """
    shard_dir = HadoopFileSystem(spark, shard_dir).qualified(shard_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_shard(
                    shard_dir, entry["shard"], entry["stem"]
                ).to_batches(_ROWS_PER_BATCH)

    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        read_manifest(spark, shard_dir)
        .repartition(n_partitions)
        .mapInArrow(read_partition, _SEQUENCES_SCHEMA)
    )


def _coalesce_batches(
    batches: Iterable[EncodedBatch], min_tokens: int
) -> Iterator[EncodedBatch]:
    """Concatenate consecutive batches until they reach ``min_tokens`` tokens. The last batch may be smaller."""

    def flush() -> EncodedBatch:
        doc_ids, token_ids, lengths = zip(*pending)
        pending.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate(lengths),
        )

    pending: list[EncodedBatch] = []
    for batch in batches:
        pending.append(batch)
        if sum(len(token_ids) for _, token_ids, _ in pending) >= min_tokens:
            yield flush()
    if pending:
        yield flush()


def _pack_shard(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    lengths: np.ndarray,
    sequence_length: int,
    pad_id: int,
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    pieces = split_into_pieces(lengths, sequence_length)
    sizes = pieces.length.tolist()
    offsets = lengths_to_offsets(pieces.length).tolist()
    bins = best_fit_decreasing(sizes, sequence_length)
    matrix = np.full((len(bins), sequence_length), pad_id, token_ids.dtype)
    position_ids = np.zeros_like(matrix)
    position_range = np.arange(sequence_length, dtype=token_ids.dtype)
    ends = []
    for row, piece_ids in enumerate(bins):
        end = 0
        for piece_id in piece_ids:
            start, end = end, end + sizes[piece_id]
            matrix[row, start:end] = token_ids[
                offsets[piece_id] : offsets[piece_id + 1]
            ]
            position_ids[row, start:end] = position_range[: sizes[piece_id]]
            ends.append(end)
    order = np.concatenate(bins)
    segment_doc_ids = doc_ids.take(pieces.owner[order])
    return matrix, {
        "position_ids": position_ids,
        "row_bounds": lengths_to_offsets(np.array(list(map(len, bins)))),
        "cumulative_lengths": np.array(ends, np.int32),
        "doc_ids": segment_doc_ids.fill_null(0).to_numpy(),
        "doc_id_missing": segment_doc_ids.is_null().to_numpy(zero_copy_only=False),
        "doc_starts": pieces.start[order],
    }


def _read_shard(shard_dir: str, shard: str, stem: str) -> pa.Table:
    def rows_to_binary(matrix: np.ndarray) -> pa.Array:
        rows = pa.Array.from_buffers(
            pa.binary(matrix[0].nbytes), len(matrix), [None, pa.py_buffer(matrix)]
        )
        return rows.cast(pa.binary())

    fs, path = _resolve_filesystem(shard_dir)
    with fs.open_input_file(f"{path}/{stem}.ids.npy") as stream:
        matrix = np.load(stream)
    with fs.open_input_file(f"{path}/{stem}.segments.npz") as stream:
        segments = dict(np.load(stream))
    offsets = segments["row_bounds"]
    ends = segments["cumulative_lengths"]
    return pa.table(
        {
            "shard": pa.repeat(shard, len(matrix)),
            "row": np.arange(len(matrix)),
            "n_tokens": ends[offsets[1:] - 1],
            "cu_seqlens": pa.ListArray.from_arrays(
                offsets + np.arange(len(offsets)), np.insert(ends, offsets[:-1], 0)
            ),
            "doc_ids": pa.ListArray.from_arrays(
                offsets, pa.array(segments["doc_ids"], mask=segments["doc_id_missing"])
            ),
            "doc_starts": pa.ListArray.from_arrays(offsets, segments["doc_starts"]),
            "input_ids": rows_to_binary(matrix),
            "position_ids": rows_to_binary(segments["position_ids"]),
        }
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the pyarrow filesystem and path. pyarrow requires an escaped URI and ``s3://`` instead of ``s3a://``."""
    return FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))
