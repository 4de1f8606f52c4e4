"""Validate nearest neighbours and district clustering on dense data against brute-force pairwise distances."""

import numpy as np
import pytest

from ardoise.plans.geography import cluster_dining_districts, nearest_establishments
from ardoise.schemas import ETAB
from tests.compare import assert_same_rows, collect_sorted_tuples
from tests.made_up import make_dataframe

METRES_PER_DEGREE = 111_194.9


@pytest.fixture(scope="module")
def spots():
    """Generate coordinates covering sparse and dense areas, duplicates, a pole, the antimeridian and barely touching clusters."""
    rng = np.random.default_rng(7)

    def sample_around(latitude, longitude, metres, count):
        return [latitude, longitude] + rng.uniform(
            -metres, metres, (count, 2)
        ) / METRES_PER_DEGREE

    polar_points = np.column_stack(
        [90 - rng.random(40) / 200, rng.uniform(-180, 180, 40)]
    )
    points = np.vstack(
        [
            *(sample_around(47, 1, metres, 250) for metres in (5000, 600, 20, 0.005)),
            sample_around(47.001, 1, 0, 400),
            sample_around(-20, 180, 700, 60),
            *(
                sample_around(10 + offset_m / METRES_PER_DEGREE, 5, 10, 150)
                for offset_m in (0, 217, 437.2)
            ),
            polar_points,
        ]
    )
    points[:, 1] = (points[:, 1] + 180) % 360 - 180
    return rng.permutation(points)


@pytest.fixture(scope="module")
def etab(spark, spots):
    rows = (
        {"id_etab": n, "latitude": lat, "longitude": lon}
        for n, (lat, lon) in enumerate(spots)
    )
    return make_dataframe(spark, ETAB, rows)


@pytest.fixture(scope="module")
def distances(spots):
    lat, lon = np.radians(spots.T)
    lon_term = (
        np.outer(np.cos(lat), np.cos(lat)) * np.sin((lon[:, None] - lon) / 2) ** 2
    )
    metres = (
        2
        * 6_371_000
        * np.arcsin(np.sqrt(np.sin((lat[:, None] - lat) / 2) ** 2 + lon_term))
    )
    np.fill_diagonal(metres, np.inf)
    return metres


def test_nearest_neighbours_match_brute_force(etab, distances):
    nearest = np.argsort(distances.round(3), kind="stable")[:, :5]
    expected = [
        {
            "id_etab": id_etab,
            "rank": rank,
            "neighbour_id": int(neighbour_id),
            "distance_m": float(distances[id_etab, neighbour_id]),
        }
        for id_etab, neighbour_ids in enumerate(nearest)
        for rank, neighbour_id in enumerate(neighbour_ids, 1)
        if distances[id_etab, neighbour_id] <= 500
    ]
    assert_same_rows(nearest_establishments(etab), expected)


def test_districts_match_brute_force_dbscan(etab, distances):
    is_neighbour = distances <= 200
    noise_label = len(distances)
    is_core = is_neighbour.sum(axis=1) >= 3
    labels, previous_labels = (
        np.where(is_core, np.arange(noise_label), noise_label),
        None,
    )
    while not np.array_equal(labels, previous_labels):
        previous_labels, labels = labels, np.minimum(
            labels, np.where(is_neighbour & is_core, labels, noise_label).min(axis=1)
        )

    expected = [
        (
            (id_etab, "core" if is_core[id_etab] else "border", label)
            if label < noise_label
            else (id_etab, "alone", None)
        )
        for id_etab, label in enumerate(labels.tolist())
    ]
    assert collect_sorted_tuples(cluster_dining_districts(etab)) == expected
