"""Radius search matches a brute-force pairwise comparison of addresses. All addresses are synthetic."""

import math
import random
from decimal import Decimal

import pytest

from firmweave.plans import nearby
from firmweave.plans.nearby_sql import NEIGHBOURS
from tests.support import assert_same_rows, run_duckdb_query, write_tables

METRES_PER_DEGREE = math.radians(6_371_000)


def write_address_tables(data_dir, addresses: list[tuple]) -> str:
    """Write (uen, latitude, longitude) locations with IDs from 0, and a company per non-null UEN except "orphan"."""
    locations = [
        {"location_id": location_id, "uen": uen}
        | {
            name: Decimal(f"{value:.8f}")
            for name, value in zip(("latitude", "longitude"), point)
            if value is not None
        }
        for location_id, (uen, *point) in enumerate(addresses)
    ]
    companies = [
        {"uen": uen} for uen in {address[0] for address in addresses} - {"orphan", None}
    ]
    return write_tables(data_dir, companies=companies, company_locations=locations)


@pytest.mark.parametrize("tile_points", [8, nearby.MAX_POINTS_PER_TILE])
def test_handles_dense_clusters_multi_site_companies_poles_and_antimeridian(
    spark, tmp_path, tile_points
):
    rng = random.Random(0)
    points = [
        (1.3 + rng.randrange(30) / 2000, 103.8 + rng.randrange(30) / 2000)
        for _ in range(400)
    ]
    points += [(1.305, 103.805)] * 300
    points += [
        (sign * rng.uniform(89.993, 90), rng.uniform(-180, 180))
        for sign in (1, -1)
        for _ in range(60)
    ]
    points += [
        (rng.uniform(-0.005, 0.005), sign * rng.uniform(179.995, 180))
        for sign in (1, -1)
        for _ in range(40)
    ]
    points += [
        (90, 0),
        (90, 77),
        (0, 180),
        (0, -180),
        (0, 0),
        (90.001, 0),
        (0, 180.001),
        (None, 0),
        (0, None),
    ]
    rng.shuffle(points)
    uens = ["chain"] * 100 + ["orphan", None, *map(str, range(400))]
    tables = write_address_tables(
        tmp_path, [(rng.choice(uens), *point) for point in points]
    )
    assert_same_rows(
        nearby.nearby_companies(spark, tables, tile_points=tile_points),
        run_duckdb_query(tables, NEIGHBOURS),
    )


def test_radius_is_inclusive_after_rounding_and_ties_break_by_lowest_id(
    spark, tmp_path
):
    boundary_deg, outside_deg = 0.00449661, 0.00449662
    assert (
        500
        < boundary_deg * METRES_PER_DEGREE
        < 500.0005
        < outside_deg * METRES_PER_DEGREE
    )
    addresses = [
        ("a", 0, 0),
        ("a", 0, 0),
        ("b", 0, -boundary_deg),
        ("b", boundary_deg, 0),
        ("c", -outside_deg, 0),
    ]
    tables = write_address_tables(tmp_path, addresses)
    assert sorted(
        row[:6] for row in nearby.nearby_companies(spark, tables).collect()
    ) == [
        (0, "a", 2, 1, 2, "b"),
        (1, "a", 2, 1, 2, "b"),
        (2, "b", 2, 1, 0, "a"),
        (3, "b", 2, 1, 0, "a"),
        (4, "c", 0, 0, None, None),
    ]

    rows = [("here", 0.0, 0.0), ("antipode", 0.0, 180.0), ("nowhere", None, 0.0)]
    points_df = spark.createDataFrame(
        rows, "name string, latitude double, longitude double"
    )
    for radius_m, counts in (
        (0, {"here": 2}),
        (30_000_000, {"here": 5, "antipode": 5}),
    ):
        assert (
            dict(
                nearby.find_nearby_companies(points_df, tables, radius_m)
                .groupBy("name")
                .count()
                .collect()
            )
            == counts
        )


def test_colocated_companies_produce_only_two_pairs(spark, tmp_path, monkeypatch):
    pair_counts = []
    original_within_radius = nearby.within_radius

    def count_pairs(*args):
        pair_counts.append((pairs_df := original_within_radius(*args)).count())
        return pairs_df

    monkeypatch.setattr(nearby, "within_radius", count_pairs)
    result_df = nearby.nearby_companies(
        spark,
        write_address_tables(tmp_path, [(str(n), 1.3, 103.8) for n in range(5000)]),
    )
    assert {row[2:] for row in result_df.collect()} == {
        (4999, 4999, 0, "0", 0),
        (4999, 4999, 1, "1", 0),
    } and pair_counts == [2]


def test_blocks_prune_most_pairs_in_dense_areas_without_changing_results(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    pair_counts = []
    original_found_answers = nearby._found_answers

    def random_point(north_m: float, width_m: float) -> tuple[float, float]:
        north = north_m + rng.uniform(0, width_m)
        east = rng.uniform(0, width_m)
        return 1.3 + north / METRES_PER_DEGREE, 103.8 + east / METRES_PER_DEGREE

    def count_pairs(*args):
        pair_counts.append((pairs_df := original_found_answers(*args)).count())
        return pairs_df

    # Three clusters: a dense district, a building with offices geocoded centimetres apart, and a single-company site.
    addresses = [(f"shop {n % 1150}", *random_point(0, 700)) for n in range(1200)]
    addresses += [(f"office {n}", *random_point(300, 0.3)) for n in range(1200)]
    addresses += [("chain", *random_point(-200, 50)) for _ in range(600)]
    tables = write_address_tables(tmp_path, rng.sample(addresses, len(addresses)))
    monkeypatch.setattr(nearby, "_found_answers", count_pairs)
    expected = run_duckdb_query(tables, NEIGHBOURS)
    assert_same_rows(nearby.nearby_companies(spark, tables, tile_points=512), expected)
    assert pair_counts[0] < sum(expected["nearby_locations"].to_pylist()) / 3


def test_address_tables_are_not_broadcast_regardless_of_size_estimate(
    spark, small_tables, monkeypatch
):
    def get_executed_plan(df) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    plans, df_class = [], type(spark.range(0))
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_executed_plan(df)) or checkpoint(df),
    )
    plans.append(get_executed_plan(nearby.nearby_companies(spark, small_tables)))
    assert len(plans) > 4 and not any("Broadcast" in plan for plan in plans)
