from collections import Counter, defaultdict

import numpy as np
import pytest

from stayline.operators.neighbours import find_nearest_neighbours
from stayline.operators.oversampling import generate_smote_rows
from stayline.queries.preparation import minority_oversampling
from stayline.schemas import MODEL_FEATURES
from stayline.sources.tables import read_table
from tests.support import create_df


@pytest.mark.parametrize(("box_size", "share"), [(4, 0.9), (64, 0.9), (450, 1.0)])
def test_neighbours_approximate_brute_force_and_are_exact_with_one_bucket(
    spark, box_size, share
):
    rng = np.random.default_rng(0)
    gaussian_points = rng.normal(size=(200, 4)) * [100, 10, 1, 1]
    grid_points = rng.integers(0, 3, (100, 4))
    duplicate_points = np.ones((150, 4))
    points = np.vstack([gaussian_points, grid_points, duplicate_points])
    df = create_df(spark, enumerate(points.tolist()), "id bigint, point array<double>")
    neighbours_by_id = defaultdict(list)
    for row in sorted(find_nearest_neighbours(df, 5, box_size).collect()):
        neighbours_by_id[row.id].append(row.neighbour)
    exact_matches = 0
    for point_id, point in enumerate(points):
        distances = np.linalg.norm(points - point, axis=1)
        distances[point_id] = np.inf
        assert len(set(neighbours_by_id[point_id])) == 5
        exact_matches += distances[neighbours_by_id[point_id]] == pytest.approx(
            np.sort(distances)[:5]
        )
    assert exact_matches >= share * len(points)


@pytest.mark.parametrize("count", [1500, 6000])
def test_neighbour_search_has_high_recall_in_high_dimensions(spark, count):
    rng = np.random.default_rng(count)
    points = rng.normal(size=(count, 27)) / np.sqrt(np.arange(1, 28))
    points[: count // 3] = points[0]
    df = create_df(spark, enumerate(points.tolist()), "id bigint, point array<double>")
    neighbours_pdf = find_nearest_neighbours(df, 5, box_size=256).toArrow().to_pandas()
    kth_distances = np.array(
        [np.partition(np.linalg.norm(points - point, axis=1), 5)[5] for point in points]
    )
    is_true_neighbour = (
        neighbours_pdf.distance <= kth_distances[neighbours_pdf.id] + 1e-9
    )
    assert (
        len(neighbours_pdf) == 5 * count
        and is_true_neighbour[neighbours_pdf.id < count // 3].all()
    )
    assert is_true_neighbour[neighbours_pdf.id >= count // 3].mean() > 0.9


def test_smote_interpolates_between_minority_class_neighbours(spark, tables):
    uploads_pdf = (
        read_table(spark, tables, "unseen_uploads")
        .toArrow()
        .to_pandas()
        .set_index("row_id")
    )
    uploads_pdf = uploads_pdf[uploads_pdf.is_churn.isin([0, 1])]
    features_pdf = uploads_pdf[list(MODEL_FEATURES)].replace([np.inf, -np.inf], np.nan)
    churners_pdf = features_pdf.fillna(features_pdf.mean())[uploads_pdf.is_churn == 1]

    synthetic_rows = minority_oversampling(spark, tables).collect()
    assert len(synthetic_rows) == len(uploads_pdf) - 2 * len(churners_pdf)
    samples_per_base = Counter(row.base_row_id for row in synthetic_rows)
    assert (
        set(samples_per_base) == set(churners_pdf.index)
        and max(samples_per_base.values()) - min(samples_per_base.values()) <= 1
    )
    for row in synthetic_rows:
        base = churners_pdf.loc[row.base_row_id]
        neighbour = churners_pdf.loc[row.neighbour_row_id]
        kth_distance = np.sort(np.linalg.norm(churners_pdf - base, axis=1))[5]
        assert (
            row.base_row_id != row.neighbour_row_id
            and np.linalg.norm(neighbour - base) <= kth_distance + 1e-9
        )
        assert row.is_churn == 1 and 0 <= row.weight < 1
        assert row.features == pytest.approx(
            list(base + row.weight * (neighbour - base))
        )


@pytest.mark.parametrize(
    ("labels", "made"),
    [([0, 0, 0, 1], []), ([0, 0, 1, 1], []), ([0, 0, 1, 1, 1, 1, 1], [0, 0, 0])],
)
def test_smote_handles_small_classes(spark, labels, made):
    df = create_df(
        spark,
        ((key, [float(key)], label) for key, label in enumerate(labels)),
        "k int, x array<double>, y int",
    )
    assert [row.y for row in generate_smote_rows(df, "k", "x", "y").collect()] == made
