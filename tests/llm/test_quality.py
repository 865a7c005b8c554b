import re
from collections import Counter

import numpy as np
import pytest

from stayline.llm.mcd import chi_square_quantile, minimum_covariance_determinant
from stayline.llm.quality import QualityRules, assess_quality
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import assert_same_rows


def compute_expected_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_small_corpus_falls_back_to_base_rules(spark):
    repeated_text = generate_text("half", 15)
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a a a a"),
        (2, "a b\na b\n\n\n a b\n \n \na b c a b c"),
        (3, generate_text(3, 49)),
        (4, generate_text(4, 50)),
        (5, f"{repeated_text} {generate_text(5, 30)} {repeated_text}"),
        (6, f"{repeated_text} {generate_text(6, 29)} {repeated_text}"),
    ]
    expected = [compute_expected_quality_metrics(*row[:2]) for row in rows]
    assert [row[-1] for row in expected[-4:]] == [True, False, False, True]
    assert_same_rows(
        assess_quality(documents(spark, rows)),
        [(*row, not row[-1], None, None) for row in expected],
    )


def test_quality_is_assessed_per_language_and_source_cohort(spark, large_tables):
    def generate_tabular_text(seed):
        return generate_text(seed, 90).replace(" ", " | ")

    rows = [
        *((i, generate_text(i, 120), "en", "web") for i in range(150)),
        *((200 + i, generate_tabular_text(i), "en", "tables") for i in range(40)),
        *((300 + i, generate_text(-i, 120).upper(), None, None) for i in range(40)),
        *(
            (400 + i, generate_text(("loud", i), 120).upper(), "en", "web")
            for i in range(50)
        ),
        *((1000 + i, generate_tabular_text("flood"), "en", "web") for i in range(400)),
        (2000, generate_text("long", 20_000), "en", "web"),
        (2001, generate_text("rare source", 120), "en", "diary"),
        (2002, generate_tabular_text("rare source"), "en", "diary"),
        (2003, generate_text("rare language", 120), "eo", "web"),
    ]
    results = assess_quality(
        documents(spark, rows), QualityRules(min_cohort=30, block_rows=100)
    ).collect()
    assert {row.doc_id for row in results if not row.kept} == {
        *range(400, 450),
        *range(1000, 1400),
        2002,
    }
    cohorts = {row.doc_id: row.judged_by for row in results}
    assert [cohorts[doc_id] for doc_id in (300, 2001, 2003)] == [
        "language and source",
        "language",
        "corpus",
    ]


def test_empty_input(spark):
    assert assess_quality(documents(spark, [])).collect() == []


def test_mcd_is_robust_to_clustered_outliers():
    rng = np.random.default_rng(1)
    covariance = np.array([[400.0, 300.0], [300.0, 400.0]])
    inliers = rng.multivariate_normal([5, -5], covariance, 20_000)
    assert minimum_covariance_determinant(inliers, 0.55).scatter == pytest.approx(
        covariance, rel=0.15
    )
    fit = minimum_covariance_determinant(
        np.vstack([inliers, rng.normal([400, -400], 10, (9_000, 2))]), 0.55
    )
    assert fit.centre == pytest.approx([5, -5], abs=1)
    assert fit.scatter[0, 1] / fit.scatter[0, 0] == pytest.approx(0.75, abs=0.05)


def test_chi_square_quantiles_match_reference_values():
    actual = [
        chi_square_quantile(*args) for args in ((0.95, 1), (0.975, 6), (0.999, 10))
    ]
    assert actual == pytest.approx([3.841, 14.449, 29.588], abs=1e-3)
