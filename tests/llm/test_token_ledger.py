import pytest

from stayline.llm.token_ledger import TokenLedger, count_tokens
from stayline.sources.store import Store
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, create_df, physical_plan


@pytest.fixture
def ledger(spark, tmp_path):
    return TokenLedger(spark, str(tmp_path))


def counts(spark, *rows):
    schema = "doc_id bigint, source string, lang string, tokenizer_version string, n_tokens int"
    return create_df(spark, rows, schema).selectExpr(
        "*", "TRUE AS deleted", "7 AS n_documents"
    )


def ids(spark, *doc_ids):
    return create_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id int")


def test_counts_all_tokens_in_every_row(spark, tokenizer, plain_ids):
    expected = [
        (row[0], row[3], row[2], len(plain_ids(row[1])), tokenizer.version)
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        count_tokens(documents(spark, EDGE_CASE_ROWS), tokenizer), expected
    )


def test_upserts_and_deletes_update_totals(spark, ledger, large_tables):
    first_rows = [
        (1, "web", "en", "a", 10),
        (2, "web", "en", "a", 20),
        (3, "news", None, "a", 30),
    ]
    ledger.commit(
        "first",
        counts(
            spark, *first_rows, (1, "web", "en", "b", 11), (3, "news", None, "b", 31)
        ),
    )
    second_df = counts(
        spark,
        (1, "web", "de", "a", 15),
        (2, "web", "en", "a", 18),
        (4, "web", "en", "a", 1),
    )
    ledger.commit("second", second_df, ids(spark, 3, 3, 4, 99))
    assert_same_rows(
        ledger.totals(),
        [
            ("web", "de", "a", 1, 15),
            ("web", "en", "a", 2, 19),
            ("web", "en", "b", 1, 11),
        ],
    )
    deltas = [
        ("web", "de", "a", 1, 15),
        ("web", "en", "a", 0, -11),
        ("news", None, "a", -1, -30),
    ]
    assert_same_rows(ledger.changes("second"), [*deltas, ("news", None, "b", -1, -31)])
    ledger.commit("third", deletes=ids(spark, 1, 3))
    assert_same_rows(ledger.totals(), [("web", "en", "a", 2, 19)])


def test_commit_is_idempotent_after_crash_and_redelivery(
    spark, ledger, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise InterruptedError

    batch_df = counts(
        spark,
        (None, None, None, None, 5),
        (1, None, None, None, None),
        (1, None, None, None, None),
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "write", simulate_crash)
        ledger.commit("only", batch_df)
    restarted = TokenLedger(spark, str(tmp_path))
    assert_same_rows(restarted.totals(), [(None, None, None, 3, 5)])
    assert not restarted.commit("only", batch_df)
    assert restarted.commit("removal", deletes=ids(spark, 1, None))
    assert_same_rows(restarted.totals(), [(None, None, None, 1, 5)])
    assert restarted.batches() == ["only", "removal"]


def test_compaction_preserves_active_entries_and_batch_history(spark, tmp_path):
    ledger = TokenLedger(spark, str(tmp_path), batches_per_fold=2)
    ledger.commit(
        "first", counts(spark, (1, "web", "en", "a", 10), (2, "web", "en", "a", 20))
    )
    ledger.commit("second", counts(spark, (1, "web", "en", "a", 12)))
    ledger.commit("third", counts(spark, (None, "web", "en", "a", 5)), ids(spark, 2))
    active_entries = [(1, "web", "en", "a", 1, 12), (None, "web", "en", "a", 1, 5)]
    assert_same_rows(Store(spark, str(tmp_path)).read("token_journal"), active_entries)

    assert not ledger.commit("first", counts(spark, (2, "web", "en", "a", 20)))
    assert_same_rows(ledger.changes("second"), [("web", "en", "a", 0, 2)])
    ledger.commit("fourth", deletes=ids(spark, 1))
    assert_same_rows(ledger.documents(), active_entries[1:])
    assert_same_rows(ledger.totals(), [("web", "en", "a", 1, 5)])


def test_commit_pushes_down_doc_id_range_filter(spark, ledger, monkeypatch):
    def spy_append(store, name, entries_df, batch, append=Store.append):
        plans.append(physical_plan(entries_df))
        return append(store, name, entries_df, batch)

    plans = []
    monkeypatch.setattr(Store, "append", spy_append)
    for batch_id, doc_ids in {"old": [1], "new": [7, 9], "nameless": [None]}.items():
        ledger.commit(
            batch_id,
            counts(spark, *((doc_id, "web", "en", "a", 10) for doc_id in doc_ids)),
        )
    assert "GreaterThanOrEqual(doc_id,7), LessThanOrEqual(doc_id,9)" in plans[1]
    assert_same_rows(ledger.totals(), [("web", "en", "a", 4, 40)])


def test_empty_input(spark, ledger, tokenizer):
    assert ledger.totals().collect() == []
    assert ledger.commit("empty", count_tokens(documents(spark, []), tokenizer))
    assert ledger.totals().collect() == []
