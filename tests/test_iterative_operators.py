"""Test clipping, resampling, region labelling and nearest neighbours against brute force."""

import random
import statistics

import numpy as np
import pytest

from deedlens.functions.geo import quantize_degrees
from deedlens.operators.clipping import clip_outliers
from deedlens.operators.nearest import nearest_points
from deedlens.operators.regions import label_regions
from deedlens.operators.resampling import bootstrap_means
from tests.compare import assert_rows


def clip(values, max_passes):
    inliers, passes = values, 0
    while passes < max_passes and len(set(inliers)) > 1:
        mean, threshold = statistics.mean(inliers), 3 * statistics.stdev(inliers)
        remaining = [value for value in inliers if abs(value - mean) <= threshold]
        if len(remaining) == len(inliers):
            break
        inliers, passes = remaining, passes + 1
    stddev = statistics.stdev(inliers) if len(inliers) > 1 else None
    return (
        passes,
        len(inliers),
        len(values) - len(inliers),
        statistics.mean(inliers),
        stddev,
    )


@pytest.mark.parametrize("max_passes", [2, 20])
def test_clipping_matches_brute_force(table, any_limits, max_passes):
    groups = {
        None: [float(value) for value in range(40)] + [1e3, 1e5, 1e30, -1e8],
        1: [0.1] * 400 + [5.0 + step for step in range(25)],
        2: [0.1] * 30,
        3: [7.0],
        4: [0.0] * 17 + [-6.0, 6.0],
        5: [float(value) for value in range(50)],
    }
    df = table(
        "k int, x double", [(key, value) for key in groups for value in groups[key]]
    )
    expected = [(key, *clip(values, max_passes)) for key, values in groups.items()]
    assert_rows(clip_outliers(df, ["k"], "x", max_passes=max_passes), expected)


def test_resamples_are_full_size_and_independent_of_partitioning(table, any_limits):
    values = np.random.default_rng(0).lognormal(size=900).round(2)
    df = table(
        "g int, x double",
        [(1, x) for x in values.tolist()] + [(0, 4.0)] * 7 + [(2, 1.0)],
    )
    means = bootstrap_means(df, "g", [0, 1], "x", 300).collect()
    assert_rows(bootstrap_means(df.repartition(7), "g", [0, 1], "x", 300), means)

    assert [row.mean for row in means if row.g != 1] == [4.0] * 301
    sample_mean, *resampled_means = [row.mean for row in sorted(means) if row.g == 1]
    assert sample_mean == pytest.approx(values.mean())
    assert np.std(resampled_means) == pytest.approx(values.std() / 30, rel=0.15)
    assert np.mean(resampled_means) == pytest.approx(
        sample_mean, abs=values.std() / 100
    )


def flood_fill(cells):
    unvisited, labelled = set(cells), []
    while unvisited:
        region = [unvisited.pop()]
        for y, x in region:
            neighbours = {
                (y + dy, x + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)
            } & unvisited
            unvisited -= neighbours
            region.extend(neighbours)
        labelled += [(*cell, *min(region), len(region)) for cell in region]
    return labelled


def test_region_labels_match_flood_fill(table, any_limits):
    rng = random.Random(0)
    random_cells = {
        (rng.randrange(-20, 20), rng.randrange(-20, 20)) for _ in range(650)
    }
    long_chain = {(100 + abs(x % 14 - 7), x) for x in range(-700, 700)}
    cells = (
        random_cells
        | long_chain
        | {(-9000, -18000), (9000, 18000), (8999, 17999), (9000, -18000)}
    )
    assert_rows(
        label_regions(table("y int, x int", cells), "y", "x").select(
            "y", "x", "region_y", "region_x", "region_size"
        ),
        flood_fill(cells),
    )


def test_nearest_points_match_brute_force(table, any_limits):
    rng = random.Random(0)
    coords = [(1, int(rng.gauss(0, 15)), int(rng.gauss(0, 15))) for _ in range(700)]
    coords += [(1, 3, 3)] * 200 + [(1, 900_000, -1_800_000), (2, 5, 5), (2, -5, 5)]
    coords += [(3, rng.randrange(-9, 9) * 10**5, 0) for _ in range(17)]
    points = [(*coord, rng.randrange(300)) for coord in coords]
    query_coords = [
        (rng.randint(1, 4), int(rng.gauss(0, 40)), int(rng.gauss(0, 40)))
        for _ in range(80)
    ]
    query_coords += [(1, 3, 3), (1, -900_000, 1_800_000), (1, 900_000, -1_800_000)]
    queries = list(enumerate(query_coords))

    expected = []
    for query_id, (group, y, x) in queries:
        group_points = [point[1:] for point in points if point[0] == group]
        neighbours = sorted(
            ((y - py) ** 2 + (x - px) ** 2, tag) for py, px, tag in group_points
        )
        expected += [
            (query_id, tag, rank)
            for rank, (_, tag) in enumerate(neighbours[:5], start=1)
        ]
    result_df = nearest_points(
        table(
            "q int, g int, y bigint, x bigint",
            [(query_id, *query) for query_id, query in queries],
        ),
        table("g int, y bigint, x bigint, tag int", points),
        query_id="q",
        keys=["g"],
        payload=["tag"],
        k=5,
    )
    assert_rows(result_df, expected)


def test_quantize_degrees_rounds_half_away_from_zero(table):
    cases = [
        (0.03125, 313),
        (-0.03125, -313),
        (0.00004, 0),
        (-0.00006, -1),
        (180.0, 1_800_000),
    ]
    degrees_df = table("d double", [(case[0],) for case in cases])
    assert_rows(degrees_df.selectExpr("d", quantize_degrees("d")), cases)
