from itertools import pairwise

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from stayline.llm import tokenizer as tokenizer_module
from stayline.llm.token_shards import read_sequences, write_token_shards
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows


def test_documents_round_trip_through_shards(
    spark, tokenizer, plain_ids, tmp_path, monkeypatch
):
    monkeypatch.setattr(tokenizer_module, "_SLICE_BYTES", 10_000)
    rows = [*EDGE_CASE_ROWS, *((i, generate_text(i, i % 90)) for i in range(600))]
    expected = []
    for doc_id, text, *_ in rows:
        ids = [*plain_ids(text), 2]
        expected += [
            (doc_id, max(stop - 128, 0), ids[max(stop - 128, 0) : stop])
            for stop in range(len(ids), 0, -128)
        ]

    shard_dir = tmp_path / "token shards"
    manifest = write_token_shards(
        documents(spark, rows), str(shard_dir), tokenizer, 2, 128, shard_tokens=10_000
    ).collect()
    assert len(manifest) > 3
    assert sum(shard.n_tokens for shard in manifest) > 0.98 * 128 * sum(
        shard.n_sequences for shard in manifest
    )
    matrices = {
        shard.shard: np.load(shard_dir / f"{shard.stem}.ids.npy", mmap_mode="r")
        for shard in manifest
    }
    (shard_dir / "0000000-0000-lost.ids.npy").write_text(
        "made up: what a lost task left behind"
    )

    segments = []
    for row in read_sequences(spark, str(shard_dir)).collect():
        ids, positions = (
            np.frombuffer(buffer, "<u2").tolist()
            for buffer in (row.input_ids, row.position_ids)
        )
        assert ids == matrices[row.shard][row.row].tolist() and ids[row.n_tokens :] == [
            2
        ] * (128 - row.n_tokens)
        for doc_id, doc_start, (start, stop) in zip(
            row.doc_ids, row.doc_starts, pairwise(row.cu_seqlens), strict=True
        ):
            assert positions[start:stop] == list(range(stop - start))
            segments.append((doc_id, doc_start, ids[start:stop]))
    assert_same_rows(segments, expected)


def test_large_token_ids_use_wider_dtype_and_completed_output_is_not_overwritten(
    spark, tokenizer, tmp_path
):
    docs_df = documents(spark, [(1, None)])
    [shard] = write_token_shards(docs_df, str(tmp_path), tokenizer, 70_000, 2).collect()
    assert np.load(tmp_path / f"{shard.stem}.ids.npy").tolist() == [[70_000, 70_000]]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(docs_df, str(tmp_path), tokenizer, 2)


def test_empty_input(spark, tokenizer, tmp_path):
    assert (
        write_token_shards(documents(spark, []), str(tmp_path), tokenizer, 2).collect()
        == []
    )
    assert read_sequences(spark, str(tmp_path)).collect() == []
