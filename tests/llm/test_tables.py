import pytest

from stayline.llm import tables
from stayline.llm.sieve import CAPACITY, build_bloom_filter, apply_bloom_filter
from stayline.llm.tables import KEY, join_to_documents, with_document_key, save
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, column


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(200_000)
    hash_expr = "xxhash64(id)"
    bloom_filter = build_bloom_filter(df.filter("id % 2 = 0"), hash_expr)
    matched_ids = column(apply_bloom_filter(df, bloom_filter, hash_expr), "id")
    assert set(range(0, 200_000, 2)) <= set(matched_ids) and len(matched_ids) < 100_100
    assert apply_bloom_filter(
        df, bloom_filter, hash_expr, passing=False
    ).count() == 200_000 - len(matched_ids)


@pytest.mark.parametrize("capacity", [0, CAPACITY])
def test_join_to_documents_matches_plain_join_for_large_tables(
    spark, large_tables, monkeypatch, capacity
):
    monkeypatch.setattr(tables, "CAPACITY", capacity)
    docs_df = save(
        documents(spark, EDGE_CASE_ROWS).selectExpr("*", "0 AS slot", "0 AS marks"),
        "documents",
    )
    subset_df = (
        docs_df.filter("nvl(doc_id, 0) % 2 = 0")
        .selectExpr(KEY, "length(text) AS verdict")
        .distinct()
    )
    verdicts_df = save(subset_df, "verdicts")
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert_same_rows(
            join_to_documents(with_document_key(docs_df), verdicts_df, how),
            with_document_key(docs_df).join(verdicts_df, "key", how),
        )
