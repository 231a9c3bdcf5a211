"""Tests that approximate queries stay within their error bounds relative to exact results."""

import json
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boltgrid.analytics import maps
from boltgrid.analytics.contours import density_zones, smoothed_density
from boltgrid.analytics.sampling import sample_per_cell
from boltgrid.operators.id_filter import build_bloom_filter, probe_bloom_filter
from boltgrid.operators.joins import estimate_size_bytes
from boltgrid.queries import estimates, feed_sql
from boltgrid.queries.common_sql import NAMED_STRIKES
from boltgrid.sources.dataset import read_input
from tests import awkward_tables
from tests.comparison import assert_same_rows, run_sql
from tests.geometry import holds, ring_distance
from tests.rows import make_input_df, strike
from tests.synthetic import generate_strikes


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def fetch_sql_rows(sql, data_dir):
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    sql = f"""SELECT state_name, list(radiance::DOUBLE ORDER BY radiance)
        FROM {NAMED_STRIKES} WHERE radiance IS NOT NULL GROUP BY state_name"""
    radiances_by_state = dict(fetch_sql_rows(sql, data_dir))
    actual = estimates.approx_radiance_quantiles(spark, data_dir).collect()
    assert len(actual) == 6 * len(radiances_by_state)
    for state_name, pct, value_count, radiance in actual:
        assert value_count == len(radiances_by_state[state_name])
        assert (
            bisect_left(radiances_by_state[state_name], radiance)
            <= (pct / 100 + 0.001) * value_count + 1
        )
        assert (
            bisect_right(radiances_by_state[state_name], radiance)
            >= (pct / 100 - 0.001) * value_count - 1
        )


def test_approx_distinct_cell_counts_are_within_tolerance(spark, data_dir):
    sql = f"""SELECT state_name, unnest([strike_year::TEXT, 'all']) AS period, longitude, latitude
        FROM {NAMED_STRIKES}"""
    count_exprs = (
        "count(*), count(DISTINCT (floor(100 * longitude), floor(100 * latitude)))"
    )
    expected = sorted(
        fetch_sql_rows(
            f"SELECT state_name, period, {count_exprs} FROM ({sql}) GROUP BY ALL",
            data_dir,
        )
    )
    actual = sorted(estimates.approx_struck_cells(spark, data_dir).collect())
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert all(
        abs(row[3] - exact_row[3]) <= 0.04 * exact_row[3] + 1
        for row, exact_row in zip(actual, expected)
    )


def test_approx_distinct_cell_counts_ignore_duplicates_and_row_order(spark):
    strikes_df = generate_strikes(spark, 30_000)
    states_df = make_input_df(spark, "states", [])
    variants = (
        strikes_df.coalesce(1),
        strikes_df.orderBy("latitude").coalesce(1),
        strikes_df.union(strikes_df),
    )
    expected_df, *actual_dfs = (
        maps.estimate_struck_cells(maps.struck_cell_sketches(df, states_df)).drop(
            "total_strikes"
        )
        for df in variants
    )
    for actual_df in actual_dfs:
        assert_same_rows(actual_df, expected_df)


def test_approx_busiest_cells_match_exact_heavy_hitters(spark, data_dir):
    sql = """SELECT floor(4 * longitude)::INT AS cell_x, floor(4 * latitude)::INT AS cell_y,
        count(*) AS estimated_strikes, (SELECT count(*) FROM strikes) AS all_strikes
        FROM strikes GROUP BY 1, 2 HAVING 500 * count(*) >= (SELECT count(*) FROM strikes)"""
    assert_same_rows(
        estimates.approx_busiest_cells(spark, data_dir), run_sql(sql, data_dir)
    )


def test_approx_known_ids_has_no_false_negatives(spark, data_dir):
    sql = f"""SELECT event_id, count(*), event_id IN (SELECT event_id FROM strikes)
        FROM ({feed_sql.FEED_VALID_ROWS}) GROUP BY event_id"""
    expected = sorted(fetch_sql_rows(sql, data_dir))
    actual = sorted(estimates.approx_known_ids(spark, data_dir).collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    confusion_matrix = Counter(
        (exact_row[2], row.maybe_stored) for row, exact_row in zip(actual, expected)
    )
    assert confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 0.02 * confusion_matrix[False, False] + 1


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, store):
    bloom_filter_df = store.publish(
        "filter", build_bloom_filter(spark.range(0, 400_000, 2).toDF("event_id"))
    )
    probed_df = probe_bloom_filter(
        spark.range(400_000).toDF("event_id"), bloom_filter_df
    )
    hit_rates = dict(
        probed_df.groupBy(F.col("event_id") % 2)
        .agg(F.avg(F.col("maybe_stored").cast("int")))
        .collect()
    )
    assert hit_rates[0] == 1 and hit_rates[1] < 0.012
    assert estimate_size_bytes(bloom_filter_df) < 200_000 * 8 / 4


def test_approx_state_assignment_is_exact_away_from_borders(spark, awkward_dir):
    geometries = {row["state_id"]: row["geom"] for row in awkward_tables.states()}
    actual = (
        estimates.approx_state_assignment(spark, awkward_dir)
        .select("x", "y", "state_id")
        .collect()
    )
    assert len(actual) == len(awkward_tables.strikes())
    for x, y, state_id in set(actual):
        if x is None or y is None or not math.isfinite(x + y):
            assert state_id is None
            continue
        containing_ids = [key for key, geom in geometries.items() if holds(geom, x, y)]
        nearby_ids = [
            key for key, geom in geometries.items() if ring_distance(geom, x, y) <= 0.05
        ]
        assert state_id in (
            [None, *containing_ids, *nearby_ids]
            if nearby_ids
            else [min(containing_ids, default=None)]
        )


def test_sample_is_order_independent_subset_of_expected_size(spark, data_dir):
    strikes_df = read_input(spark, data_dir, "strikes")
    sample_df = estimates.map_point_sample(spark, data_dir)
    sql = "SELECT floor(longitude), floor(latitude), count(*) FROM strikes GROUP BY ALL"
    cell_counts = {(x, y): n for x, y, n in fetch_sql_rows(sql, data_dir)}
    sample_counts = Counter(
        sample_df.select("cell_x", "cell_y", "cell_strikes", "weight").collect()
    )
    assert sample_counts == {
        (*cell, n, n / min(n, 20)): min(n, 20) for cell, n in cell_counts.items()
    }
    columns = ["event_id", "latitude", "longitude", "strike_time", "radiance"]
    assert sample_df.select(*columns).exceptAll(strikes_df.select(*columns)).isEmpty()
    assert_same_rows(
        sample_per_cell(strikes_df.repartition(5, "radiance"), 20), sample_df
    )


@pytest.mark.parametrize("lots", [1, 1024])
def test_samples_duplicate_and_unique_rows_uniformly(spark, monkeypatch, lots):
    """Each of the 600 cells contains 30 identical rows and 70 unique rows."""
    monkeypatch.setattr("boltgrid.analytics.sampling._LOTS_PER_CELL", lots)
    rows = [
        strike(max(n, 29), cell % 30, cell // 30)
        for cell in range(600)
        for n in range(100)
    ]
    id_counts = Counter(
        row.event_id
        for row in sample_per_cell(make_input_df(spark, "strikes", rows), 20).collect()
    )
    assert id_counts.pop(29) / (600 * 20) == pytest.approx(0.3, abs=0.015)
    assert len(id_counts) == 70 and all(
        80 < count < 160 for count in id_counts.values()
    )


def test_contours_enclose_exactly_the_cells_meeting_density_threshold(spark):
    """The input is a ring of strikes with an empty centre, plus one distant, isolated cluster."""
    rng = random.Random(4)
    ring_points = [
        (80 + 3 * math.cos(angle), 20 + 3 * math.sin(angle))
        for angle in (rng.uniform(0, math.tau) for _ in range(3000))
    ]
    strikes_df = make_input_df(
        spark,
        "strikes",
        [strike(0, x, y) for x, y in [*ring_points, *[(-10.1, -5.1)] * 600]],
    )
    grid = smoothed_density(strikes_df, 0.25, 0.5).collect()
    assert sum(cell.density for cell in grid) * 0.25**2 == pytest.approx(3600)

    zones = (
        density_zones(strikes_df, multiples=(1, 6)).orderBy("level", "peak_x").collect()
    )
    assert [(zone.level, zone.holes, zone.peak_x > 0) for zone in zones] == [
        (1, 0, False),
        (1, 1, True),
        (2, 0, False),
    ]
    for level in (1, 2):
        level_zones = [zone for zone in zones if zone.level == level]
        polygons = [json.loads(zone.geojson)["coordinates"][0] for zone in level_zones]
        geom = [
            [[{"x": x, "y": y} for x, y in ring] for ring in rings]
            for rings in polygons
        ]
        dense_mask = [cell.density >= level_zones[0].min_density for cell in grid]
        assert [
            holds(geom, (cell.cell_x + 0.5) / 4, (cell.cell_y + 0.5) / 4)
            for cell in grid
        ] == dense_mask
        assert sum(zone.area_sq_deg for zone in level_zones) == pytest.approx(
            sum(dense_mask) / 16, rel=0.15
        )
        assert all(ring[0] == ring[-1] for rings in polygons for ring in rings)
