"""Test the corpus queries with production settings on the smallest sample dataset."""

import re
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stayline.llm import queries, queries_sql
from tests.support import assert_same_rows, column


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def docs(folder):
    return pq.read_table(f"{folder}/documents.parquet")


def assert_matches_duckdb(result_df, sql, **tables):
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        expected = connection.sql(sql)
        assert_same_rows(result_df.select(expected.columns), expected.fetchall())


def held_out(docs, num_buckets):
    return [
        doc_id
        for doc_id in docs["doc_id"].to_pylist()
        if zlib.crc32(str(doc_id).encode()) % num_buckets == 2
    ]


def test_quality_verdicts_match_labels(spark, folder, docs):
    quality_df = queries.quality_verdicts(spark, folder)
    assert_matches_duckdb(quality_df, queries_sql.BASE_STATISTICS_SQL, documents=docs)
    rows = (
        quality_df.filter("NOT base_failed")
        .join(queries.read_table(spark, folder, "labels"), "doc_id")
        .collect()
    )
    assert sum(row.kept == row.quality for row in rows) > 0.97 * len(rows) > 0


def test_deduplicated_lines(spark, folder, docs):
    assert_matches_duckdb(
        queries.deduplicated_lines(spark, folder),
        queries_sql.DEDUPLICATED_LINES_SQL,
        documents=docs,
    )


def test_word_count_scores(spark, folder, docs):
    scores_df = queries.document_likelihoods(spark, folder)
    held_out_ids = pa.table({"doc_id": held_out(docs, 7)})
    assert_matches_duckdb(
        scores_df,
        queries_sql.WORD_COUNT_SCORES_SQL,
        documents=docs,
        held_out=held_out_ids,
    )


def test_predicts_language_of_held_out_documents(spark, folder, docs):
    held_out_df = queries.predicted_languages(spark, folder).filter("held_out")
    predicted = dict(held_out_df.select("doc_id", "lang_pred").collect())
    assert sorted(predicted) == sorted(held_out(docs, 4))
    assert sum(
        predicted.get(row["doc_id"]) == row["lang"] for row in docs.to_pylist()
    ) > 0.95 * len(predicted)


def test_both_packing_queries_preserve_token_count_with_low_padding(
    spark, folder, docs, plain_ids
):
    total = sum(len(plain_ids(text)) + 1 for text in docs["text"].to_pylist())
    planned = column(
        queries.packing_plan(spark, folder).groupBy("sequence_id").sum("length"),
        "sum(length)",
    )
    written = column(queries.packed_sequences(spark, folder), "n_tokens")
    assert (
        sum(planned) == sum(written) == total
        and len(planned) <= len(written) < 1.05 * total / 1024
    )


def test_documents_containing_benchmark_items_are_contaminated(spark, folder, docs):
    def normalize(text):
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    items = list(
        map(normalize, pq.read_table(f"{folder}/benchmark.parquet")["text"].to_pylist())
    )
    texts = zip(docs["doc_id"].to_pylist(), map(normalize, docs["text"].to_pylist()))
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert_same_rows(
        queries.benchmark_contamination(spark, folder).select("doc_id", "contaminated"),
        expected,
    )


def test_exact_duplicates_share_class_id(spark, folder):
    rows = (
        queries.near_duplicate_classes(spark, folder)
        .join(queries.read_table(spark, folder), "doc_id")
        .collect()
    )
    assert (
        len({(row.text, row.class_id) for row in rows})
        == len({row.text for row in rows})
        < len(rows)
    )


def test_every_conversation_turn_is_rendered(spark, folder):
    rendered = "".join(column(queries.rendered_conversations(spark, folder), "text"))
    turns = pq.read_table(f"{folder}/conversations.parquet").to_pylist()
    assert all(
        f"{turn['role']}\n{turn['text']}<|im_end|>" in rendered for turn in turns
    )
