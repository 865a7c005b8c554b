import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from stayline.llm import language_id
from stayline.llm.language_id import fit_language_models, identify_languages
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

# Synthetic languages with heavily overlapping alphabets.
ALPHABETS = {"aa": ("bdklmn", "aeo"), "bb": ("klmnpr", "aeé"), "cc": ("bdmnst", "eou")}


def compute_expected_code_length(training_texts, text, order, min_count):
    def iter_byte_contexts(text):
        data = b"\xff" * order + text.encode()
        for index in range(order, len(data)):
            yield data[index], [
                data[index - depth : index] for depth in range(order, -1, -1)
            ]

    counts_by_context = defaultdict(Counter)
    for byte, contexts in (
        pair
        for training_text in training_texts
        for pair in iter_byte_contexts(training_text)
    ):
        for context in contexts:
            counts_by_context[context][byte] += 1

    def compute_bit_cost(byte, contexts):
        escape_bits, excluded = 0.0, set()
        for context in contexts:
            frequent_counts = {
                symbol: count
                for symbol, count in counts_by_context[context].items()
                if count >= min_count
            }
            if frequent_counts:
                escape_count = (
                    len(frequent_counts)
                    + counts_by_context[context].total()
                    - sum(frequent_counts.values())
                )
                total = escape_count + sum(
                    count
                    for symbol, count in frequent_counts.items()
                    if symbol not in excluded
                )
                if byte in frequent_counts:
                    return escape_bits - math.log2(frequent_counts[byte] / total)
                escape_bits, excluded = escape_bits - math.log2(
                    escape_count / total
                ), excluded | set(frequent_counts)
        return escape_bits + math.log2(256 - len(excluded))

    return sum(compute_bit_cost(*pair) for pair in iter_byte_contexts(text))


@pytest.mark.parametrize("max_nodes", [10**6, 1200])
def test_code_lengths_match_reference_ppm_coder(spark, max_nodes, monkeypatch):
    training_texts = [
        generate_text(seed, 60, *ALPHABETS["bb"]) for seed in (0, 0, 1, 2, 3)
    ] + ["k", ""]
    models = fit_language_models(
        documents(spark, [(0, text, "bb") for text in training_texts]), 3, max_nodes
    )
    assert sum(len(level.ngrams) for level in models.trees["bb"]) <= max_nodes

    monkeypatch.setattr(language_id, "SLICE_BYTES", 50)
    texts = [
        training_texts[2],
        "",
        "k",
        "ké",
        "",
        generate_text(7, 50, *ALPHABETS["cc"]),
        "Unseen ✓ ka",
    ]
    min_count = len("".join(training_texts).encode()) / (max_nodes // 4)
    expected = [
        compute_expected_code_length(training_texts, text, 3, min_count)
        for text in texts
    ]
    assert models.code_lengths(pa.array(texts))[:, 0] == pytest.approx(expected)


def test_identifies_language_of_held_out_texts(spark, large_tables):
    def generate_labelled_rows(doc_ids, n_words):
        languages = {doc_id: sorted(ALPHABETS)[doc_id % 3] for doc_id in doc_ids}
        return [
            (doc_id, generate_text(doc_id, n_words, *ALPHABETS[lang]), lang)
            for doc_id, lang in languages.items()
        ]

    invalid_rows = [
        (None, None, "dd"),
        (None, "", "ee"),
        (None, generate_text(0, 50), None),
    ]
    models = fit_language_models(
        documents(spark, generate_labelled_rows(range(30), 200) + invalid_rows)
    )
    assert list(models.trees) == ["aa", "bb", "cc"]

    held_out_rows = generate_labelled_rows(range(100, 250), 12)
    predictions = identify_languages(
        documents(spark, [*held_out_rows, *EDGE_CASE_ROWS, (1, "12 + 3 = 15 😀")]),
        models,
    ).collect()
    assert len(predictions) == len(held_out_rows) + len(EDGE_CASE_ROWS) + 1
    assert {(row.doc_id, row.lang_pred) for row in predictions} >= {
        (doc_id, lang) for doc_id, _, lang in held_out_rows
    }
    expected_undetermined = [
        (doc_id, "und", 0.0, None) for doc_id in (1, 9001, 9002, 9003, None)
    ]
    assert_same_rows(
        [row for row in predictions if not 1 / 3 <= row.score <= 1],
        expected_undetermined,
    )


def test_breaks_ties_by_language_code(spark):
    docs_df = documents(spark, [(1, "same", "zz"), (2, "same", "yy")])
    predictions_df = identify_languages(docs_df, fit_language_models(docs_df))
    assert_same_rows(predictions_df.select("lang_pred", "score"), [("yy", 0.5)] * 2)


def test_empty_input(spark):
    models = fit_language_models(documents(spark, []))
    assert identify_languages(documents(spark, []), models).collect() == []
    assert_same_rows(
        identify_languages(documents(spark, [(1, "word")]), models),
        [(1, "und", 0.0, None)],
    )
