"""Tests for benchmark decontamination. All benchmark items are synthetic."""

import random
import re
from collections import Counter

import pytest

from stayline.llm.decontamination import (
    build_contamination_report,
    drop_contaminated,
    find_benchmark_passages,
)
from stayline.llm.simhash import hamming_join
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, create_df

ITEM_SCHEMA = "item_id bigint, text string"


def get_shingles(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [tuple(words[start : start + 5]) for start in range(len(words) - 4)]


def compute_expected_matches(docs, items):
    item_counts = Counter(
        shingle for text in dict(items).values() for shingle in set(get_shingles(text))
    )

    def sum_weights(shingles):
        return sum(
            1 / max(item_counts[shingle].bit_length(), 1) for shingle in shingles
        )

    for doc_id, text in docs:
        doc_shingles = get_shingles(text)
        for item_id, item_text in items:
            item_shingles = get_shingles(item_text)
            window_size = min(len(item_shingles), len(doc_shingles))
            windows = (
                set(doc_shingles[start : start + window_size])
                for start in range(len(doc_shingles) - window_size + 1)
            )
            scores = [
                round(
                    sum_weights(window & set(item_shingles))
                    / sum_weights(window | set(item_shingles)),
                    12,
                )
                for window in windows
            ]
            if max(scores) >= 0.8:
                yield doc_id, item_id, scores.index(max(scores)), window_size + 4, max(
                    scores
                )


def test_passages_match_brute_force_sliding_window_search(spark, large_tables):
    rng = random.Random(0)
    boilerplate = generate_text("stock", 14)
    items = [
        (item_id, generate_text(("item", item_id), 10 + 9 * item_id))
        for item_id in range(10)
    ]
    items += [
        (item_id, f"{boilerplate} {generate_text(('item', item_id), 25)}")
        for item_id in range(10, 16)
    ]
    docs = [(900, boilerplate), (901, " ".join(items[9][1].split()[:-6]))]
    for doc_id in range(100):
        words = rng.choice(items)[1].split()
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(words))
            words[index : index + rng.randrange(2)] = ["changed"] * rng.randrange(2)
        docs.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id, doc_id % 3 * 20),
                        *words,
                        generate_text(-doc_id, doc_id % 4 * 9),
                    ]
                ),
            )
        )

    expected = list(compute_expected_matches(docs, items))
    assert 40 < len(expected) < 95 and sum(row[-1] < 1 for row in expected) > 15
    actual_df = find_benchmark_passages(
        documents(spark, docs), documents(spark, items, ITEM_SCHEMA)
    )
    assert_same_rows(actual_df.drop("hamming"), expected)


def test_report_covers_every_input_row(spark):
    question = generate_text("question", 20)
    short_question = generate_text("other", 5)
    items = [
        (2, question),
        (2, question),
        (1, question),
        (None, short_question),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    reformatted_question = question.upper().replace(" ", "!!\n")
    contaminated_rows = [
        (1, f"{generate_text(1, 50_000)} {reformatted_question}"),
        *[(None, f"({short_question})")] * 2,
        (9006, question),
    ]
    report_df = build_contamination_report(
        documents(spark, EDGE_CASE_ROWS + contaminated_rows),
        documents(spark, items, ITEM_SCHEMA),
    )
    expected_clean = [
        (row[0], False, 0, None, None, None, None) for row in EDGE_CASE_ROWS
    ]
    expected_contaminated = [
        (1, True, 2, 1, 50_000, 20, 1.0),
        *[(None, True, 1, None, 0, 5, 1.0)] * 2,
        (9006, True, 2, 1, 0, 20, 1.0),
    ]
    assert_same_rows(report_df, expected_clean + expected_contaminated)


def test_handles_empty_benchmark_and_empty_corpus(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    assert_same_rows(
        drop_contaminated(docs_df, documents(spark, [], ITEM_SCHEMA)), docs_df
    )
    assert (
        build_contamination_report(
            documents(spark, []),
            documents(spark, [(1, generate_text(1, 9))], ITEM_SCHEMA),
        ).collect()
        == []
    )


@pytest.mark.parametrize("radius", [5, 20])
def test_hamming_join_finds_every_pair_within_the_radius_once(spark, radius):
    rng = random.Random(radius)
    items = [(item_id, item_id % 2, rng.getrandbits(64)) for item_id in range(20)]
    probes = [
        (
            probe_id,
            probe_id // 20 % 2,
            items[probe_id % 20][2]
            ^ sum(1 << bit for bit in rng.sample(range(64), n_flips)),
        )
        for probe_id, n_flips in enumerate(
            [0, radius - 1, radius, radius, radius, radius, radius + 1] * 200
        )
    ]
    distances = (
        (probe[0], item[0], (probe[2] ^ item[2]).bit_count())
        for probe in probes
        for item in items
    )
    expected = [
        row
        for row in distances
        if row[2] <= radius and probes[row[0]][1] == items[row[1]][1]
    ]

    def create_fingerprint_df(id_column, rows):
        return create_df(
            spark,
            [(*row[:2], row[2] - 2**63) for row in rows],
            f"{id_column} int, kind int, fingerprint bigint",
        )

    joined_df = hamming_join(
        create_fingerprint_df("probe", probes),
        create_fingerprint_df("item", items),
        "kind",
        radius,
    )
    assert_same_rows(joined_df.select("probe", "item", "hamming"), expected)
