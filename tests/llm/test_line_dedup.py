import random

from stayline.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows


def compute_expected_line_dedup(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for window_indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:]
        ):
            window = tuple(lines[index].strip() for index in window_indices)
            if window in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(window)
        yield doc_id, "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )


def test_matches_sequential_dedup_in_document_order(spark, large_tables):
    rng = random.Random(0)
    lines = ["", " ", "a", " a\r", "A", "b", "c", "d", "é", "f f"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in range(150)
    ]
    rows += [
        (doc_id, f"own {doc_id}\nhome\nabout\ncontact") for doc_id in range(200, 1500)
    ]
    rows.append(
        (1500, "\n".join(f"line {i % 7000 if i % 9 else -i}" for i in range(20_000)))
    )
    actual_df = remove_repeated_lines(documents(spark, reversed(rows)))
    assert_same_rows(
        actual_df.select("doc_id", "text"), compute_expected_line_dedup(rows)
    )


def test_overlapping_windows_merge_into_spans(spark):
    docs_df = documents(
        spark,
        [
            (1, "a\nb\nc\nd"),
            (2, "x\na\n\nb\nc\nd\ny\nb\nc\nd"),
            (3, "a\nb\nc\n"),
            (4, "a\nb"),
        ],
    )
    actual = remove_repeated_lines(
        docs_df.selectExpr("*", "0 AS removed_lines")
    ).collect()
    assert {row.doc_id: (row.text, row.removed_lines) for row in actual} == {
        1: ("a\nb\nc\nd", []),
        2: ("x\ny", [(1, 6), (7, 10)]),
        3: ("", [(0, 3)]),
        4: ("a\nb", []),
    }
    assert_same_rows(drop_repeated_lines(docs_df).select("doc_id"), [(1,), (2,), (4,)])


def test_preserves_edge_case_rows_and_all_columns(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert_same_rows(drop_repeated_lines(docs_df), docs_df)


def test_null_ids_sort_first_and_tied_ids_keep_one_occurrence(spark):
    rows = [(1, "a\nb\nc"), (None, "a\nb\nc"), (2, "x\ny\nz\n1"), (2, "x\ny\nz\n2")]
    actual_df = drop_repeated_lines(documents(spark, rows))
    assert_same_rows(
        actual_df.selectExpr("doc_id", "length(text)"), [(None, 5), (2, 7), (2, 1)]
    )


def test_duplicate_rows_get_same_result_within_and_across_partitions(spark):
    actual_df = remove_repeated_lines(
        documents(spark, [(2, "a\nb\nc\nd"), (1, "a\nb\nc")] * 300)
    )
    assert_same_rows(
        actual_df.select("doc_id", "text"), [(2, "d"), (1, "a\nb\nc")] * 300
    )


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
