"""Test skew-resistant operators against plain Python, using data where one key holds a third of the rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import inf
from random import Random
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from flatlake.frames import create_small_df
from flatlake.operators import skew
from flatlake.operators.components import connected_components
from flatlake.operators.neighbours import find_nearest_neighbours
from flatlake.operators.ordering import (
    sort_in_ranges,
    with_preceding_max,
    with_position,
    with_preceding_aggregate,
)
from flatlake.operators.quantiles import exact_quantiles, rolling_median
from tests.support.compare import count_row_occurrences, count_column_values


def generate_skewed_rows() -> list[tuple]:
    rng = Random(1)
    keys = ["hot"] * 10 + [None, "", *(f"key {i}" for i in range(18))]
    values = [
        0.0,
        -2.5,
        1e-300,
        1e300,
        7.0,
        7.0,
        7.0,
        *(rng.gauss(100, 0.05) for _ in range(40)),
    ]
    return [
        (i, rng.choice(keys), rng.randrange(30), rng.choice(values)) for i in range(300)
    ]


ROWS = [*generate_skewed_rows(), (300, "alone", 5, 1.0)]


def group_rows_by_key() -> dict[str | None, list[tuple]]:
    groups = defaultdict(list)
    for row in ROWS:
        groups[row[1]].append(row)
    return groups


@pytest.fixture
def rows(spark):
    return create_small_df(
        spark, ROWS, "id bigint, key string, step int, amount double"
    )


@pytest.fixture(params=["small", "large"])
def either_path(request):
    if request.param == "large":
        request.getfixturevalue("large_data_paths")


def test_only_hot_keys_are_salted(spark):
    key = F.when(F.col("id") < 100_000, 0).otherwise(F.col("id"))
    df = spark.range(300_000).withColumn("key", key)
    hot_keys = skew.HotKeys(df, ["key"], rows_per_piece=5_000)
    bucket_sizes = hot_keys.split(df, "id").groupBy("key", "_piece").count()
    assert len(hot_keys) == 1
    assert bucket_sizes.agg(F.max("count")).first()[0] < 6_000
    assert bucket_sizes.agg(F.sum("count")).first()[0] == 300_000


def test_hot_keys_beyond_broadcast_limit_are_salted(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
    df = spark.range(6_000).withColumn(
        "key", F.when(F.col("id") < 5_000, F.col("id") % 5).otherwise(F.col("id"))
    )
    hot_keys = skew.HotKeys(df, ["key"], rows_per_piece=100)
    assert len(hot_keys) == 5
    assert (
        hot_keys.split(df, "id")
        .groupBy("key", "_piece")
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 150
    )
    joined_df = hot_keys.join(df, df.groupBy("key").count(), "id", "inner")
    assert count_column_values(joined_df, "count") == {1_000: 5_000, 1: 1_000}


@pytest.mark.parametrize("join", [skew.salted_join, skew.lookup_join])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_joins_are_null_safe_and_lose_no_rows(spark, rows, either_path, join, how):
    labels = {"hot": [1, 2], None: [3], "key 4": [4], "unused": [5]}
    lookup_df = create_small_df(
        spark,
        [(key, label) for key in labels for label in labels[key]],
        "key string, label int",
    )
    unmatched = [None] if how == "left" else []
    expected = Counter(
        (*row, label) for row in ROWS for label in labels.get(row[1], unmatched)
    )
    assert count_row_occurrences(join(rows, lookup_df, ["key"], "id", how)) == expected


def test_quantiles_are_exact(rows):
    probabilities = {
        "least": 0.0,
        "lower": 0.25,
        "middle": 0.5,
        "upper": 0.9,
        "greatest": 1.0,
    }
    quantiles = exact_quantiles(rows, ["key"], F.col("amount"), probabilities)
    expected = {
        key: pytest.approx(
            (
                len(group),
                *np.quantile([row[3] for row in group], list(probabilities.values())),
            ),
            rel=1e-12,
        )
        for key, group in group_rows_by_key().items()
    }
    assert {row[0]: row[1:] for row in quantiles.collect()} == expected


def test_quantiles_sort_infinity_last(spark):
    df = create_small_df(
        spark,
        [(1, value) for value in (inf, 1.0, -inf, 2.0, 3.0)],
        "key int, amount double",
    )
    quantiles = exact_quantiles(
        df, ["key"], F.col("amount"), {"middle": 0.5, "greatest": 1.0}
    )
    assert tuple(quantiles.first()) == (1, 5, 2.0, inf)


@pytest.mark.parametrize(
    ("small_group_rows", "max_hot_keys"), [(1_000, 10), (50, 10), (5, 2)]
)
def test_rolling_medians_are_exact_across_skew_thresholds(
    rows, monkeypatch, small_group_rows, max_hot_keys
):
    monkeypatch.setattr(skew, "SMALL_GROUP_ROWS", small_group_rows)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    expected = Counter()
    for key, group in group_rows_by_key().items():
        for step, n_step_rows in Counter(row[2] for row in group).items():
            window_values = [row[3] for row in group if step - 6 < row[2] <= step]
            expected[
                key, step, n_step_rows, len(window_values), median(window_values)
            ] += 1
    assert (
        count_row_occurrences(
            rolling_median(rows, ["key"], F.col("step"), F.col("amount"), span=6)
        )
        == expected
    )


def test_row_numbers_and_running_aggregates_continue_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", 11)
    df = create_small_df(
        session, ROWS, "id bigint, key string, step int, amount double"
    )
    numbered_df = with_position(df, "place", ["key"], ["id"])
    result = with_preceding_aggregate(
        numbered_df, "high", F.max, F.col("amount"), ["key"], ["id"]
    )
    expected = [
        (
            row[0],
            index + 1,
            max((preceding_row[3] for preceding_row in group[:index]), default=None),
        )
        for group in group_rows_by_key().values()
        for index, row in enumerate(group)
    ]
    assert count_row_occurrences(result, "id", "place", "high") == Counter(expected)


def test_preceding_max_excludes_current_step(rows, either_path):
    result = with_preceding_max(
        rows, "high", F.col("amount"), ["key"], "step", spread_by="id"
    )
    expected = [
        (*row, max((other[3] for other in group if other[2] < row[2]), default=None))
        for group in group_rows_by_key().values()
        for row in group
    ]
    assert count_row_occurrences(result) == Counter(expected)


def test_range_sort_distributes_duplicates_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(8_000, numPartitions=16).select(
        F.least("id", F.lit(10)).alias("value")
    )
    sizes = count_column_values(
        sort_in_ranges(df, ["value"]).withColumn("partition", F.spark_partition_id()),
        "partition",
    )
    assert max(sizes.values()) <= 3_000


def test_connected_components_handle_long_chains_and_stars(spark, either_path):
    nodes = Random(2).sample(range(1_000), 70)
    chain = nodes[:40]
    star = nodes[40:68]
    pair = nodes[68:]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((star[0], node) for node in star),
        pair,
        pair[::-1],
    ]
    expected = [
        (node, min(group))
        for group in (chain, star, pair)
        for node in group
        if node != min(group)
    ]
    assert count_row_occurrences(
        connected_components(create_small_df(spark, edges, "a int, b int"))
    ) == Counter(expected)


@pytest.mark.parametrize("size", [1, 4, 450])
def test_nearest_neighbours_are_exact(spark, either_path, size):
    rng = np.random.default_rng(3)
    duplicates = np.ones((150, 3))
    sparse = rng.normal(0, 5, (200, 3))
    dense = rng.normal(2, 1e-4, (97, 3))
    points = rng.permutation(
        np.vstack([duplicates, sparse, dense, rng.normal(0, 1e7, (3, 3))])
    )[:size]
    rows = [(point_id, *point) for point_id, point in enumerate(points.tolist())]
    result = find_nearest_neighbours(
        create_small_df(spark, rows, "id int, x double, y double, z double"),
        "id",
        list("xyz"),
        5,
    )

    distances = np.linalg.norm(points[:, None] - points[None], axis=2) + np.diag(
        np.full(size, inf)
    )
    sorted_distances = np.sort(distances)
    neighbours = result.collect()
    assert (
        len({(row.id, row.neighbour_id) for row in neighbours})
        == len(neighbours)
        == size * min(5, size - 1)
    )
    for point_id, rank, neighbour_id, distance in neighbours:
        assert (
            distance
            == pytest.approx(distances[point_id, neighbour_id])
            == sorted_distances[point_id, rank - 1]
        )
