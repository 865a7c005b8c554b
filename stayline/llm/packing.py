"""Sequence packing: assign documents to as few training sequences as possible."""

import zlib
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.llm.arrays import lengths_to_offsets, concat_ranges
from stayline.llm.bin_completion import pack_by_bin_completion
from stayline.llm.tables import map_text_batches, save
from stayline.llm.tokenizer import Tokenizer
from stayline.operators.ordering import with_position

_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


class Pieces(NamedTuple):
    """For each piece, in order: its document index, its index and token offset in that document, and its length."""

    owner: np.ndarray
    number: np.ndarray
    start: np.ndarray
    length: np.ndarray


def split_into_pieces(lengths: np.ndarray, max_length: int) -> Pieces:
    """Split non-empty documents into pieces of ``max_length`` tokens. The first piece holds the remainder."""
    n_pieces = -(-lengths // max_length)
    doc_idx = np.repeat(np.arange(len(lengths)), n_pieces)
    piece_idx = concat_ranges(0 * n_pieces, n_pieces)
    stop = lengths[doc_idx] - (n_pieces[doc_idx] - 1 - piece_idx) * max_length
    start = np.maximum(stop - max_length, 0)
    return Pieces(doc_idx, piece_idx, start, stop - start)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    sequence_length: int = 1024,
    pool_pieces: int = 16_384,
    steps_per_piece: int = 4,
) -> DataFrame:
    """Pack documents, each terminated by ``end_id``, into sequences of at most ``sequence_length`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, the CRC-32 of its token ids as
    little-endian 32-bit integers, ``sequence_id``, ``offset``, and ``optimal``, which indicates whether its
    pool's sequence count is proven minimal. Only documents longer than a sequence are split.

    Pieces are sorted by length and assigned round-robin to pools of at most ``pool_pieces``. Each pool thus
    has the length distribution of the corpus, so packing pools independently wastes very little. Each is packed
    by bin completion, with a search budget of ``steps_per_piece`` steps per piece. Token ids are never shuffled.

    A null or empty text is encoded as just ``end_id``. Duplicate rows are packed separately and a null ``doc_id``
    is kept. Ties are broken by id and contents, so the plan does not depend on how the input is partitioned.
    """
    if min(sequence_length, pool_pieces) < 1:
        raise ValueError("a sequence and a pool each need room for at least one piece")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, bounds in tokenizer.encode(batches, end_id):
            pieces = split_into_pieces(np.diff(bounds), sequence_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(pieces.owner),
                    "piece": pieces.number.astype(np.int32),
                    "start": pieces.start,
                    "length": pieces.length,
                    "ids_crc32": [
                        zlib.crc32(token_ids[start:stop])
                        for start, stop in pairwise(lengths_to_offsets(pieces.length))
                    ],
                }
            )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("rank")
        lengths = pool["length"].to_numpy()
        ranks = pool["rank"].to_numpy()
        partial_idx = np.flatnonzero(lengths < sequence_length)
        bins, is_optimal = pack_by_bin_completion(
            lengths[partial_idx].tolist(),
            sequence_length,
            steps_per_piece * len(partial_idx),
        )
        sequence_ids = ranks.copy()
        offsets = np.zeros_like(ranks)
        for bin_rows in map(partial_idx.take, bins):
            sequence_ids[bin_rows] = ranks[bin_rows[0]]
            offsets[bin_rows] = lengths_to_offsets(lengths[bin_rows])[:-1]
        assignments = {
            "sequence_id": sequence_ids,
            "offset": offsets,
            "optimal": pa.repeat(is_optimal, len(pool)),
        }
        return pa.table(
            {
                **{
                    name: pool[name]
                    for name in pool.column_names
                    if name not in ("rank", "pool")
                },
                **assignments,
            }
        )

    pieces = save(
        map_text_batches(
            docs.selectExpr("bigint(doc_id) AS doc_id", "text"),
            tokenize_and_split,
            _PIECES_SCHEMA,
        ),
        "pieces",
    )
    n_pools = pieces.count() // pool_pieces + 1
    return (
        with_position(pieces, "rank", ["-length", "doc_id", "start", "ids_crc32"])
        .withColumn("pool", F.col("rank") % n_pools)
        .groupBy("pool")
        .applyInArrow(
            pack_pool,
            f"{_PIECES_SCHEMA}, sequence_id bigint, offset bigint, optimal boolean",
        )
    )
