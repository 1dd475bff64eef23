"""Compare distributed operators with brute-force results, using low thresholds to force the large-data code paths."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor

from orderlens.operators.baskets import Baskets
from orderlens.operators.clustering import find_centres, nearest_centre
from orderlens.operators.components import connected_components
from orderlens.operators.joins import filter_by_keys
from orderlens.operators.percentiles import Percentile, exact_percentiles
from orderlens.operators.running import with_running_totals
from orderlens.operators.spatial import find_nearest_sites, find_proximity_links
from orderlens.operators.summaries import (
    fill_missing_days,
    get_latest_per_key,
    aggregate_cube,
)
from orderlens.plans.steps import orders_with_positions
from orderlens.storage.scratch import stage
from tests.comparing import assert_same_rows
from tests.marketplace import create_df
from tests.plans import find_plan_nodes


def find_connected_components(nodes, edges):
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


def haversine_distance_km(point_a, point_b):
    (lat_a, lng_a), (lat_b, lng_b) = (
        map(math.radians, point) for point in (point_a, point_b)
    )
    sin_half_dlat = math.sin((lat_b - lat_a) / 2)
    sin_half_dlng = math.sin((lng_b - lng_a) / 2)
    haversine = sin_half_dlat**2 + math.cos(lat_a) * math.cos(lat_b) * sin_half_dlng**2
    return 2 * 6371 * math.asin(math.sqrt(min(haversine, 1)))


def generate_random_points(rng, count):
    """Generate dense clusters (including at the date line and a pole), duplicates and a few scattered points."""
    clusters = [
        (-23.5, -46.6, 0.3),
        (-23.5, -46.6, 0.02),
        (-16.0, 180.0, 0.1),
        (89.9, 0.0, 0.1),
        (0.0, 0.0, 0.0),
    ]
    points = [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count // 10)
    ]
    while len(points) < count:
        lat, lng, spread = rng.choice(clusters)
        lng += rng.uniform(-1, 1) * (180 if lat > 89 else spread)
        points.append((lat + rng.uniform(-1, 1) * spread, (lng + 180) % 360 - 180))
    return points


@pytest.mark.parametrize("max_values", [10, 10_000], ids=["narrowed", "direct"])
def test_percentiles_are_exact(spark, max_values):
    rng = random.Random(3)
    groups = {
        "spread": [rng.gauss(-23, 0.01) for _ in range(1000)] + [-3e7, 1e308, -1e308],
        "around zero": [0.0, -0.0, *(rng.gauss(0, 1e-9) for _ in range(300))],
        "copies": [5.0] * 700 + [rng.random() * 10 for _ in range(300)],
        "two halves": [1.0] * 200 + [9.0] * 200,
        "infinite": [math.inf, -math.inf, *map(float, range(100))],
        "small": [1.0, 2.0, 4.0, 8.0],
        "all null": [None] * 50,
        None: [*map(float, range(101)), *[None] * 30],
    }
    df = create_df(
        spark,
        "key string, value double",
        [(key, value) for key in groups for value in groups[key]],
    )
    percentiles = {"median": Percentile("value", 0.5), "p90": Percentile("value", 0.9)}
    result_df = exact_percentiles(
        df,
        ["key"],
        percentiles,
        [F.count("*").alias("rows")],
        max_values=max_values,
        bins=64,
    )

    def quantile(values, fraction):
        non_null_values = [value for value in values if value is not None]
        return (
            float(np.quantile(non_null_values, fraction)) if non_null_values else None
        )

    assert_same_rows(
        result_df.collect(),
        [
            (key, quantile(v, 0.5), quantile(v, 0.9), len(v))
            for key, v in groups.items()
        ],
    )


@pytest.mark.parametrize("keys", [[], ["key"]], ids=["global", "grouped"])
def test_running_totals_carry_across_blocks(spark, keys):
    rng = random.Random(4)
    rows = [
        (rng.choice(["hot", "hot", "a", "b", None]), number, rng.randrange(-5, 9))
        for number in range(300)
    ]
    result_df = with_running_totals(
        create_df(spark, "key string, number long, value long", rows),
        [desc("number")],
        {"total": col("value")},
        keys,
        blocks=9,
    )
    assert_same_rows(
        result_df.collect(),
        [
            (
                *row,
                sum(
                    other[2]
                    for other in rows[row[1] :]
                    if not keys or other[0] == row[0]
                ),
            )
            for row in rows
        ],
    )


def test_connected_components_of_chains_stars_and_isolated_nodes(spark):
    rng = random.Random(5)
    chain = rng.sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((150, leaf) for leaf in range(100, 140)),
        (7, 7),
        (201, 200),
        (200, 201),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    result_df = connected_components(
        spark.range(400), "id", create_df(spark, "one long, other long", edges)
    )
    assert dict(result_df.collect()) == find_connected_components(range(400), edges)


@pytest.mark.parametrize("small_basket", [0, 16])
def test_repeated_pairs_with_large_baskets(spark, small_basket):
    rng = random.Random(6)
    baskets = [
        rng.sample(range(60), rng.choice([1, 2, 2, 3, 5])) + [0] for _ in range(90)
    ]
    baskets += [
        range(150),
        range(120, 190),
        range(120, 190),
        range(189, 240),
        range(30, 55),
        range(300, 330),
        range(329, 360),
    ]
    baskets += [[300, 301], [200, 239, 239]]
    rows = [(f"b{i}", item) for i, basket in enumerate(baskets) for item in basket] + [
        ("b0", None),
        (None, 1),
    ]
    pair_counts = Counter(
        pair
        for basket in baskets
        for pair in itertools.combinations(sorted(set(basket)), 2)
    )
    repeated_pairs = {pair: count for pair, count in pair_counts.items() if count > 1}

    actual = Baskets(
        create_df(spark, "cart string, product long", rows),
        "cart",
        "product",
        small_basket,
    )
    assert actual.count() == len(baskets)
    assert_same_rows(
        actual.repeated_pairs().collect(),
        [(*pair, count) for pair, count in repeated_pairs.items()],
    )
    assert find_connected_components(
        range(360), actual.repeated_links().collect()
    ) == find_connected_components(range(360), repeated_pairs)


def test_large_identical_baskets_avoid_quadratic_edge_count(spark):
    df = spark.range(40_000).select(
        (col("id") % 2).alias("cart"), floor(col("id") / 2).alias("product")
    )
    assert Baskets(df, "cart", "product").repeated_links().count() < 25_000


def test_proximity_links_preserve_connected_components_with_fewer_edges(spark):
    points = generate_random_points(random.Random(7), 400)
    close_pairs = [
        (i, j)
        for i, j in itertools.combinations(range(400), 2)
        if haversine_distance_km(points[i], points[j]) <= 5
    ]
    points_df = create_df(
        spark,
        "id long, lat double, lng double",
        [(i, *point) for i, point in enumerate(points)],
    )
    edges = find_proximity_links(points_df, "id", 5).collect()
    assert find_connected_components(range(400), edges) == find_connected_components(
        range(400), close_pairs
    )
    assert len(edges) < len(close_pairs) / 3


@pytest.mark.parametrize("site_count", [0, 1, 300])
def test_finds_nearest_site_at_any_distance(spark, site_count):
    rng = random.Random(8)
    points = generate_random_points(rng, 200)
    sites = generate_random_points(rng, site_count)

    def create_points_df(coordinates):
        return create_df(
            spark,
            "id long, lat double, lng double",
            [(i, *point) for i, point in enumerate(coordinates)],
        )

    def compute_expected(point):
        distances = [
            (haversine_distance_km(point, site), site_id)
            for site_id, site in enumerate(sites)
        ]
        distance, nearest_site_id = min(distances, default=(None, None))
        return nearest_site_id, distance, sum(km <= 20 for km, _ in distances)

    result_df = find_nearest_sites(
        create_points_df(points), "id", create_points_df(sites), "id", 20
    ).drop("lat", "lng")
    assert_same_rows(
        result_df.collect(),
        [(i, *compute_expected(point)) for i, point in enumerate(points)],
    )


@pytest.mark.parametrize(
    ("points", "clusters"),
    [
        ([(1.0, 1.0)] * 5, 1),
        ([(0.0, 0.0), (0.0, 1e-7), (1e-7, 0.0), (80.0, 80.0)] * 3, 4),
        ([(0.0, i / 1000) for i in range(50)] + [(80.0, 80.0)], 5),
    ],
    ids=["one point", "fewer points than clusters", "an outlier"],
)
def test_clusters_are_non_empty_and_centroids_match_weighted_means(
    spark, points, clusters
):
    df = create_df(
        spark,
        "id long, x double, y double, w long",
        [(n, *point, 1 + n % 3) for n, point in enumerate(points)],
    )
    centroids = find_centres(df, "id", ["x", "y"], 5, weight="w")
    members = defaultdict(list)
    for row in df.withColumn(
        "cluster", nearest_centre(["x", "y"], centroids)
    ).collect():
        members[row.cluster] += [(row.x, row.y)] * row.w
    assert (
        sorted(members)
        == list(range(1, clusters + 1))
        == list(range(1, len(centroids) + 1))
    )
    assert all(
        math.dist(np.mean(members[i], axis=0), centroid) <= 1e-3
        for i, centroid in enumerate(centroids, 1)
    )


def test_filter_by_keys_is_null_safe_and_does_not_duplicate_rows(spark):
    df = create_df(
        spark, "key string, value bigint", [("a", 1), ("a", 1), ("b", 2), (None, 3)]
    )
    keys_df = create_df(spark, "key string", [("a",), ("a",), (None,), ("c",)])
    assert_same_rows(
        filter_by_keys(df, keys_df, "key").collect(), [("a", 1), ("a", 1), (None, 3)]
    )


@pytest.fixture
def without_broadcasts(spark):
    """Return a session with auto-broadcast disabled and partition and skew thresholds scaled down to the test data."""
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "shuffle.partitions": "16",
        "files.maxPartitionBytes": "16k",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.advisoryPartitionSizeInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def get_max_task_row_share(staged_df):
    """Return the largest fraction of rows in any single task's output file."""
    counts = [
        row["count"]
        for row in staged_df.groupBy("_metadata.file_name").count().collect()
    ]
    return max(counts) / sum(counts)


def test_skewed_product_key_is_distributed_across_tasks(without_broadcasts):
    df = without_broadcasts.range(0, 40_000, numPartitions=16).selectExpr(
        "id DIV 2 AS basket", "if(id % 2 = 0, -1, id % 5001) AS item"
    )
    assert get_max_task_row_share(Baskets(df, "basket", "item")._graded) < 0.2


def test_skewed_zip_key_is_distributed_across_tasks(
    without_broadcasts, large_dir, tmp_path
):
    for name in ("raw_orders", "raw_geolocation"):
        without_broadcasts.read.parquet(f"{large_dir}/{name}.parquet").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    hot_zip = (
        without_broadcasts.read.parquet(f"{tmp_path}/raw_geolocation.parquet")
        .dropna()
        .first()[1]
    )
    skewed_zip_col = expr(
        f"if(hash(customer_id) % 2 = 0, {hot_zip}, customer_zip_code_prefix)"
    )
    customers_df = without_broadcasts.read.parquet(f"{large_dir}/raw_customers.parquet")
    customers_df.withColumn("customer_zip_code_prefix", skewed_zip_col).write.parquet(
        f"{tmp_path}/raw_customers.parquet"
    )
    assert (
        get_max_task_row_share(
            stage(orders_with_positions(without_broadcasts, str(tmp_path)))
        )
        < 0.2
    )


def test_latest_per_key_preserves_nulls_in_latest_record(spark):
    df = create_df(
        spark,
        "key string, day long, id long, value string",
        [("a", 2, 1, "x"), ("a", 2, 3, None), ("a", 1, 9, "y")],
    )
    assert_same_rows(
        get_latest_per_key(df, "key", ["day", "id"]).collect(), [("a", 2, 3, None)]
    )


def test_cube_distinguishes_totals_from_null_groups(spark):
    df = create_df(spark, "state string, n long", [("SP", 1), (None, 2)])
    result_df = aggregate_cube(df, {"state": "all_states"}, [F.sum("n").alias("n")])
    assert_same_rows(
        result_df.collect(), [(False, "SP", 1), (False, None, 2), (True, None, 3)]
    )


def test_fill_missing_days_uses_same_date_range_for_all_keys(spark):
    daily_df = create_df(
        spark,
        "key string, day date, n long",
        [("a", date(2018, 2, 27), 1), (None, date(2018, 3, 1), 2)],
    )
    days = [date(2018, 2, 27), date(2018, 2, 28), date(2018, 3, 1)]
    expected = [*zip(["a"] * 3, days, (1, 0, 0)), *zip([None] * 3, days, (0, 0, 2))]
    assert_same_rows(
        fill_missing_days(daily_df, "key", "day", ["n"]).collect(), expected
    )


def test_sketch_bounds_give_exact_percentiles_for_large_groups_in_two_scans(
    spark, monkeypatch
):
    monkeypatch.delattr("orderlens.operators.percentiles._brackets")
    rng = np.random.default_rng(0)
    groups = {
        "spread": rng.normal(size=60_000),
        "tied": rng.integers(0, 3, 30_001),
        "small": np.arange(9),
    }
    groups |= {
        "halves": np.arange(20_000) % 2,
        "mostly null": np.where(np.arange(9_000) < 4, np.arange(9_000), np.nan),
    }
    group_keys = np.repeat(list(groups), list(map(len, groups.values())))
    values = pa.array(np.hstack(list(groups.values())), from_pandas=True)
    df = spark.createDataFrame(pa.table({"g": group_keys, "v": values}))
    percentiles = {
        f"p{percent}": Percentile("v", percent / 100) for percent in (0, 50, 90, 100)
    }
    expected = [
        (key, *np.nanpercentile(values, [0, 50, 90, 100]).tolist())
        for key, values in groups.items()
    ]
    assert_same_rows(
        exact_percentiles(
            df.repartition(5), ["g"], percentiles, max_values=2_000
        ).collect(),
        expected,
    )


def test_only_large_groups_are_sketched(spark, monkeypatch):
    sketched_group_counts = []

    def stage_spy(df):
        df.collect()
        partial_aggs = (
            node
            for node in find_plan_nodes(df, "ObjectHashAggregate")
            if "partial_" in node.simpleString(99)
        )
        sketched_group_counts.extend(
            node.metrics().apply("numOutputRows").value() for node in partial_aggs
        )
        return stage(df)

    monkeypatch.setattr("orderlens.operators.percentiles.stage", stage_spy)
    df = spark.range(0, 1_500, 1, 1).selectExpr(
        "greatest(id - 1000, 0) AS g", "id AS value"
    )
    medians_df = exact_percentiles(
        df, ["g"], {"median": Percentile("value", 0.5)}, max_values=100
    )
    assert dict(medians_df.collect()) == {0: 500} | {
        g: g + 1_000 for g in range(1, 500)
    }
    assert sketched_group_counts == [1]
