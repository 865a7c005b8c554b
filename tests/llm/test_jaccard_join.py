import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from stayline.llm import jaccard_join as join_module
from stayline.llm import shingles
from stayline.llm.chosen_paths import SimilarityConfig, find_leaves
from stayline.llm.components import connected_components
from stayline.llm.jaccard_join import drop_near_duplicates, jaccard_join
from stayline.llm.shingles import (
    compute_set_digests,
    count_intersections,
    build_shingle_sets,
    sketches,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, split_words
from tests.support import assert_same_rows, column, create_df


def shingles_of(text):
    words = split_words((text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def compute_expected_join(rows):
    shingle_sets = [shingles_of(row[1]) for row in rows]
    clusters = [{index} for index in range(len(rows))]
    neighbor_counts = Counter()
    duplicate_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            neighbor_counts.update((a, b))
            duplicate_counts.update(
                (a, b) if shingle_sets[a] == shingle_sets[b] else ()
            )
            merged = clusters[a] | clusters[b]
            for index in merged:
                clusters[index] = merged
    for index, row in enumerate(rows):
        doc_ids = [rows[member][0] for member in clusters[index]]
        yield row[0], None if None in doc_ids else min(doc_ids), neighbor_counts[
            index
        ], duplicate_counts[index]


def test_clusters_and_neighbor_counts_match_brute_force(spark, large_tables):
    passage = generate_text("passage", 60)
    original = generate_text("original", 150)
    chain_words = generate_text("chain", 400).split()
    texts = [
        *(f"{passage} {generate_text(i, 40)}" for i in range(150)),
        *(
            apply_random_edits(f"{passage} {generate_text(i, 40)}", i, 1 + i % 3)
            for i in range(40)
        ),
        *(apply_random_edits(original, i, i % 4) for i in range(100)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert_same_rows(
        jaccard_join(documents(spark, rows), SimilarityConfig(bucket_size=32)),
        compute_expected_join(rows),
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the total row count across all tiles for each brute-force search."""

    def search_tiles_spy(members_df, *args, search_tiles=join_module._search_tiles):
        row_counts.append(sum(column(members_df, "faces")))
        return search_tiles(members_df, *args)

    row_counts = []
    monkeypatch.setattr(join_module, "_search_tiles", search_tiles_spy)
    return row_counts


def test_counts_large_near_duplicate_cluster_without_pairwise_comparison(
    spark, compared
):
    template = generate_text("template", 120)
    actual_df = jaccard_join(
        documents(
            spark,
            [
                (doc_id, apply_random_edits(template, doc_id, 1))
                for doc_id in range(10_000)
            ],
        )
    )
    assert_same_rows(actual_df, [(doc_id, 0, 9999, 0) for doc_id in range(10_000)])
    assert sum(compared) <= 2 * 10_000


def test_drops_variants_of_one_document_without_pairwise_comparison(spark, compared):
    original = generate_text("template", 120)
    rows = [
        *((doc_id, apply_random_edits(original, doc_id, 2)) for doc_id in range(5000)),
        (5000, original),
    ]
    assert column(drop_near_duplicates(documents(spark, rows)), "doc_id") == [0]
    assert sum(compared) <= 2 * 5000


def test_retained_doc_ids_match_brute_force_cluster_ids(spark, large_tables):
    originals = [generate_text(("original", i), 110) for i in range(2)]
    texts = [apply_random_edits(originals[i % 2], i, i // 2 % 5) for i in range(300)]
    texts += [apply_random_edits(text, -i, 1) for i, text in enumerate(texts[:80])]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    cluster_ids = sorted({row[1] for row in compute_expected_join(rows)})
    assert 20 < len(cluster_ids) < 150
    assert (
        sorted(
            column(
                drop_near_duplicates(
                    documents(spark, rows), SimilarityConfig(bucket_size=32)
                ),
                "doc_id",
            )
        )
        == cluster_ids
    )


def test_exact_duplicates_are_compared_once(spark, compared):
    rows = [*[(None, generate_text(1, 100))] * 2000, (2, generate_text(1, 101))]
    assert_same_rows(
        jaccard_join(documents(spark, rows)),
        [*[(None, None, 2000, 1999)] * 2000, (2, None, 2000, 0)],
    )
    assert compared == [2, 2]


def test_handles_edge_case_rows_and_pair_at_exact_threshold(spark):
    long_text = EDGE_CASE_ROWS[-2][1]
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a b c d e f g h"),
        (2, "a b c d e f g h i"),
        (3, "A  b c d e f\ng h"),
        (4, " ONE"),
        (5, apply_random_edits(long_text, 0, 100)),
        (6, long_text[: len(long_text) // 2]),
        (7, generate_text("twice", 61)),
        (8, generate_text("no id", 82)),
    ]
    expected = list(compute_expected_join(rows))
    assert {
        (2, 1, 2, 0),
        (9007, 5, 1, 0),
        (7, 7, 2, 0),
        (8, None, 1, 0),
        (9002, 9002, 0, 0),
    } <= set(expected)
    assert_same_rows(jaccard_join(documents(spark, rows)), expected)


def test_keeps_one_row_per_cluster(spark):
    retained_rows = [
        (1, generate_text(1, 100)),
        (3, generate_text(3, 100)),
        (3, generate_text(4, 100)),
        (5, None),
        (5, None),
        (6, ""),
    ]
    docs_df = documents(
        spark,
        [
            (2, generate_text(1, 101)),
            (2, generate_text(1, 101)),
            (3, generate_text(3, 100)),
            *retained_rows,
        ],
    )
    assert_same_rows(drop_near_duplicates(docs_df), documents(spark, retained_rows))


def test_empty_input(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_texts_sharing_only_a_passage_are_split_into_small_buckets(spark):
    shingle_sets = build_shingle_sets(
        pa.array(
            [
                f"{generate_text('passage', 50)} {generate_text(i, 50)}"
                for i in range(3000)
            ]
        ),
        5,
    )
    sketches_df = create_df(
        spark,
        zip(
            compute_set_digests(shingle_sets).tolist(),
            map(bytes, sketches(shingle_sets)),
        ),
        "node bigint, sketch binary",
    )
    leaf_sizes = column(
        find_leaves(sketches_df, SimilarityConfig(recall=0.9, bucket_size=64))
        .groupBy("leaf")
        .count(),
        "count",
    )
    assert 2 < max(leaf_sizes) < 3 * 64


def test_intersection_counts_match_python_sets(monkeypatch):
    monkeypatch.setattr(shingles, "_MATRIX_CELLS", 3000)
    texts = [
        apply_random_edits(
            generate_text(i % 50, 30) + " " + generate_text(i % 3, 30), i, 2
        )
        for i in range(150)
    ]
    texts += [
        "",
        "short",
        "eight ch\x00",
        "eight ch",
        "sixteen_letters_ sixteen_letters_x",
    ]
    shingle_sets = build_shingle_sets(pa.array(texts), 5)
    reference_sets = list(map(shingles_of, texts))
    overlaps = count_intersections(shingle_sets)
    assert shingle_sets.sizes.tolist() == list(map(len, reference_sets))
    assert all(
        overlaps[a, b] == overlaps[b, a] == len(reference_sets[a] & reference_sets[b])
        for a, b in combinations(range(len(texts)), 2)
    )


def test_sketch_collisions_match_binomial_mean_and_std():
    paired_texts = [
        text
        for i in range(1500)
        for text in (generate_text(i, 84), generate_text(i, 104))
    ]
    signatures = sketches(build_shingle_sets(pa.array(paired_texts), 5))
    collision_counts = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert (collision_counts.mean(), collision_counts.std()) == pytest.approx(
        (128 * 0.8, np.sqrt(128 * 0.8 * 0.2)), abs=0.4
    )


def test_run_count_depends_on_recall_and_similarity_threshold():
    assert (
        SimilarityConfig(similarity=1).runs
        == 1
        < SimilarityConfig(recall=0.9).runs
        < SimilarityConfig().runs
        < SimilarityConfig(similarity=0.5).runs
        < 200
    )


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(40), 40)
    edges = [
        *pairwise(path_nodes),
        *((999, node) for node in range(100, 400)),
        (7, 7),
        (500, 500),
    ]
    expected = [
        *((node, 0) for node in range(1, 40)),
        *((node, 100) for node in [*range(101, 400), 999]),
    ]
    assert_same_rows(
        connected_components(create_df(spark, edges, "a int, b int")), expected
    )
