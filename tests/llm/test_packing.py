import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from stayline.llm.best_fit import best_fit_decreasing
from stayline.llm.bin_completion import pack_by_bin_completion
from stayline.llm.packing import split_into_pieces, pack_documents
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows


def compute_min_bins(lengths, capacity):
    """Return the minimum bin count by dynamic programming over subsets, tracking (bins used, last bin's load)."""
    best_states = [(0, capacity)]
    for subset in range(1, 1 << len(lengths)):
        transitions = (
            (best_states[subset ^ 1 << item], length)
            for item, length in enumerate(lengths)
            if subset >> item & 1
        )
        best_states.append(
            min(
                (n, load + size) if load + size <= capacity else (n + 1, size)
                for (n, load), size in transitions
            )
        )
    return best_states[-1][0]


def compute_bin_loads(bins, lengths):
    assert sorted(item for bin_items in bins for item in bin_items) == list(
        range(len(lengths))
    )
    return sorted(sum(lengths[item] for item in bin_items) for bin_items in bins)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_segment_tree_best_fit_matches_linear_scan(capacity):
    lengths = random.Random(capacity).choices(range(1, capacity + 1), k=400)
    expected_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in expected_loads if load + length <= capacity]
        if candidate_loads:
            expected_loads.remove(max(candidate_loads))
        expected_loads.append(max(candidate_loads, default=0) + length)
    assert compute_bin_loads(best_fit_decreasing(lengths, capacity), lengths) == sorted(
        expected_loads
    )


def test_bin_completion_matches_exhaustive_search():
    rng, n_improved = random.Random(0), 0
    for _ in range(500):
        capacity = rng.randint(8, 60)
        max_length = capacity * rng.randint(5, 10) // 10
        lengths = rng.choices(
            range(capacity // 6, max_length + 1), k=rng.randint(0, 11)
        )
        bins, is_optimal = pack_by_bin_completion(lengths, capacity, max_steps=100_000)
        assert is_optimal and len(bins) == compute_min_bins(lengths, capacity)
        assert max(compute_bin_loads(bins, lengths), default=0) <= capacity
        n_improved += len(bins) < len(best_fit_decreasing(lengths, capacity))
    assert n_improved > 0


def test_bin_completion_falls_back_to_best_fit_at_step_limit():
    lengths = [5, 4, 4, 3, 2, 2]
    assert pack_by_bin_completion(lengths, 10, max_steps=1) == (
        best_fit_decreasing(lengths, 10),
        False,
    )
    assert compute_bin_loads(
        pack_by_bin_completion(lengths, 10, max_steps=10)[0], lengths
    ) == [10, 10]


def test_splits_only_oversized_documents_with_remainder_first():
    pieces = split_into_pieces(np.array([1, 4, 5, 8]), 4)
    assert list(zip(*pieces)) == [
        (0, 0, 0, 1),
        (1, 0, 0, 4),
        (2, 0, 0, 1),
        (2, 1, 1, 4),
        (3, 0, 0, 4),
        (3, 1, 4, 4),
    ]


def test_plan_packs_every_token_once_without_gaps(
    spark, tokenizer, plain_ids, many_partitions
):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (doc_id, generate_text(doc_id, 5 + doc_id * 37 % 130))
            for doc_id in range(900)
        ),
    ]
    expected = []
    for doc_id, text, *_ in rows:
        token_ids = np.array([*plain_ids(text), 2], "<u4")
        for piece, stop in enumerate(
            range((len(token_ids) - 1) % 256 + 1, len(token_ids) + 1, 256)
        ):
            start = max(stop - 256, 0)
            expected.append(
                (doc_id, piece, start, stop - start, zlib.crc32(token_ids[start:stop]))
            )

    docs_df = documents(spark, rows)
    plan = pack_documents(
        docs_df, tokenizer, 2, sequence_length=256, pool_pieces=600
    ).collect()
    assert_same_rows([row[:5] for row in plan], expected)
    sequences = defaultdict(list)
    for row in sorted(plan, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for sequence_rows in sequences.values():
        *offsets, end = accumulate((row.length for row in sequence_rows), initial=0)
        assert [row.offset for row in sequence_rows] == offsets and end <= 256
    n_pools = len(plan) // 600 + 1
    assert (
        n_pools > 2
        and len(sequences)
        <= len(best_fit_decreasing([row.length for row in plan], 256)) + n_pools
    )
    assert_same_rows(
        pack_documents(
            docs_df.repartition(2), tokenizer, 2, sequence_length=256, pool_pieces=600
        ),
        plan,
    )


def test_empty_input(spark, tokenizer):
    assert pack_documents(documents(spark, []), tokenizer, 2).collect() == []
