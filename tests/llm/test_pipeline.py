import pytest

import corpus_pipeline
from stayline.llm.tables import save
from tests.llm.support import DOCUMENT_SCHEMA, EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, column, write_parquet

BENCHMARK_QUESTION = generate_text("a made-up benchmark item", 25)


@pytest.fixture
def folder(tmp_path):
    write_parquet(
        tmp_path / "benchmark.parquet",
        [(0, BENCHMARK_QUESTION)],
        "item_id bigint, text string",
    )
    return tmp_path


def test_pipeline_applies_every_stage(spark, folder, plain_ids):
    footer = "\n".join(generate_text(("footer", line), 20) for line in range(3))
    clean_texts = {doc_id: generate_text(doc_id, 150) for doc_id in range(150)} | {
        150: f"{generate_text(150, 100)}\n{footer}"
    }
    dirty_texts = {
        200: "too short",
        201: generate_text(201, 150).replace(" ", "### "),
        202: f"{generate_text(202, 100)}\n{footer}",
        203: clean_texts[150],
        204: clean_texts[0],
        205: generate_text(1, 155),
        206: f"{generate_text(206, 70)} {BENCHMARK_QUESTION} {generate_text(207, 70)}",
    }
    rows = [
        (doc_id, text, "en", "web", len(text))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    write_parquet(
        folder / "documents.parquet", rows, f"{DOCUMENT_SCHEMA}, n_chars bigint"
    )
    expected = [
        (doc_id, len(plain_ids(text)) + 1)
        for doc_id, text in (clean_texts | {202: generate_text(202, 100)}).items()
    ]
    assert_same_rows(
        corpus_pipeline.run(spark, str(folder)).select("doc_id", "length"), expected
    )


@pytest.mark.parametrize(
    ("stage", "gone"),
    [
        (corpus_pipeline.filter_quality, [0, 1, 2, 3, 4, 9, 11]),
        (corpus_pipeline.deduplicate_lines, []),
        (corpus_pipeline.deduplicate_documents, [6]),
        (corpus_pipeline.decontaminate, []),
    ],
)
def test_filter_stages_preserve_schema_on_edge_case_rows(spark, folder, stage, gone):
    def create_docs_df(rows):
        return documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")

    filtered_df = save(
        stage(spark, create_docs_df(EDGE_CASE_ROWS), str(folder)), "kept"
    )
    assert filtered_df.dtypes == create_docs_df([]).dtypes
    assert_same_rows(
        filtered_df,
        create_docs_df(
            row for index, row in enumerate(EDGE_CASE_ROWS) if index not in gone
        ),
    )


def test_line_dedup_recomputes_n_chars(spark, folder):
    docs_df = documents(spark, [(1, "a\nb\nc"), (2, "a\nb\nc\né")]).selectExpr(
        "*", "length(text) AS n_chars"
    )
    assert sorted(
        column(
            corpus_pipeline.deduplicate_lines(spark, docs_df, str(folder)), "n_chars"
        )
    ) == [1, 5]


def test_empty_input(spark, folder):
    write_parquet(folder / "documents.parquet", [], DOCUMENT_SCHEMA)
    assert corpus_pipeline.run(spark, str(folder)).collect() == []
