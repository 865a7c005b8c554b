import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stayline.llm import lattice
from stayline.llm.lattice import END, LatticeBuilder, read_vocabulary
from stayline.llm.lm_scoring import fit_language_model, score_documents
from stayline.llm.queries import PIECES_FILE
from stayline.llm.tokenizer import vocabulary_path
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows

PIECES = [
    END,
    *(bytes([byte]) for byte in range(256)),
    b" k",
    b" ka",
    b"ka",
    b"aka",
    b"kakak",
    b"la",
    "é".encode(),
]
WEIGHTS = np.random.default_rng(0).dirichlet(np.ones(len(PIECES)))
VOCABULARY = dict(zip(PIECES, WEIGHTS))


def enumerate_segmentations(data):
    if not data:
        yield []
    for length in range(1, len(data) + 1):
        if data[:length] in VOCABULARY:
            yield from (
                [data[:length], *rest]
                for rest in enumerate_segmentations(data[length:])
            )


def tokenize(text):
    return [*(text or "").encode().lower().split(), END]


@pytest.mark.parametrize("long_word", [0, 100])
def test_lattice_sums_match_exhaustive_segmentation(monkeypatch, long_word):
    monkeypatch.setattr(lattice, "_LONG_WORD", long_word)
    monkeypatch.setattr(lattice, "_BYTES_AT_ONCE", 20)
    word_counts = {
        "kakakaka": 3,
        "k": 1,
        "laké": 2,
        "語": 1,
        "akakakla": 5,
        "\x00ka": 1,
    }
    likelihoods, expected_counts = [], Counter()
    for word, count in word_counts.items():
        segmentation_probs = [
            (segmentation, math.prod(map(VOCABULARY.get, segmentation)))
            for segmentation in enumerate_segmentations(f" {word}".encode())
        ]
        likelihoods.append(sum(prob for _, prob in segmentation_probs))
        for segmentation, prob in segmentation_probs:
            for piece in segmentation:
                expected_counts[piece] += count * prob / likelihoods[-1]
    builder = LatticeBuilder(PIECES)
    words = pa.array(list(word_counts))
    assert builder.log_likelihoods(words, np.log(WEIGHTS)) == pytest.approx(
        np.log(likelihoods)
    )
    actual_counts = builder.expected_uses(
        words, np.array(list(word_counts.values())), np.log(WEIGHTS)
    )
    assert actual_counts == pytest.approx([expected_counts[piece] for piece in PIECES])


def test_very_long_word_does_not_underflow():
    expected = math.log(VOCABULARY[b" "]) + 500_000 * math.log(VOCABULARY[b"x"])
    assert LatticeBuilder(PIECES).log_likelihoods(
        pa.array(["x" * 500_000]), np.log(WEIGHTS)
    ) == pytest.approx([expected])


def test_scores_are_exact_regardless_of_common_word_limit(spark, many_partitions):
    training_rows = [
        *EDGE_CASE_ROWS[:8],
        *((doc_id, generate_text(doc_id, 100).title()) for doc_id in range(20)),
    ]
    model = fit_language_model(documents(spark, training_rows), VOCABULARY, passes=0)
    counts = Counter(token for _, text, *_ in training_rows for token in tokenize(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))

    rows = [*EDGE_CASE_ROWS, (1, "NAÏVE KA " + "unseen " * 5000)]
    expected = []
    for doc_id, text, *_ in rows:
        tokens = tokenize(text)
        baseline_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        word_log_likelihoods = LatticeBuilder(PIECES).log_likelihoods(
            pa.array(tokens[:-1], pa.string()), np.log(WEIGHTS)
        )
        score = float(
            word_log_likelihoods.sum() + math.log(VOCABULARY[END])
        ) / math.log(10)
        expected.append(
            (
                doc_id,
                len(tokens),
                sum(token in counts for token in tokens),
                baseline_score,
                score,
            )
        )
    for common_word_limit in (1, 300, 10**6):
        assert_same_rows(
            score_documents(documents(spark, rows), model, common_word_limit), expected
        )


def test_training_favours_in_domain_held_out_text(spark):
    vocabulary = read_vocabulary(vocabulary_path(PIECES_FILE))
    assert (
        sum(vocabulary.values()) == pytest.approx(1)
        and vocabulary[b" the"] > vocabulary[b" theory"]
    )
    training_df = documents(
        spark, [(doc_id, generate_text(doc_id, 2000)) for doc_id in range(20)]
    )
    held_out_df = documents(
        spark,
        [
            (1, generate_text("held out", 200)),
            (2, "the theory of another kind of writing"),
        ],
    )
    models = (fit_language_model(training_df, vocabulary, passes) for passes in (0, 2))
    scores_before, scores_after = (
        dict(score_documents(held_out_df, model).select("doc_id", "score").collect())
        for model in models
    )
    assert scores_after[1] > scores_before[1] and scores_after[2] < scores_before[2]


def test_empty_input(spark):
    model = fit_language_model(documents(spark, []), VOCABULARY)
    assert score_documents(documents(spark, []), model).collect() == []
    assert_same_rows(
        score_documents(documents(spark, [(1,)]), model),
        [(1, 1, 0, 0.0, math.log10(VOCABULARY[END]))],
    )
