"""Test point-in-polygon matching and nearest-neighbour search against hand-computed and brute-force results."""

import json
import math
import random
from itertools import pairwise

import pytest

from boltgrid.operators.assignment import Mode, assign_states
from boltgrid.operators.boundaries import validate_features, shapes_from_vertices
from boltgrid.operators.nearest import nearest_strikes, with_nearest_border
from boltgrid.operators.polygon_index import PolygonIndex
from boltgrid.sources.geojson_files import read_features
from tests.awkward_tables import make_star_ring
from tests.geometry import holds, ring_distance
from tests.rows import box, make_input_df, state, strike


def make_concave_state(state_id, min_x):
    """Build a state row with two polygons: a concave shell with a hole, and a separate island."""
    shell = [(0, 0), (5.5, 0), (5.5, 2), (2.5, 1.5), (1, 4), (0, 2), (0, 0)]
    polygons = [[shell, box(1, 0.5, 2, 1)], [[(3.5, 3), (4.5, 3), (4, 4), (3.5, 3)]]]
    return state(
        state_id,
        *(
            [[(min_x + x, 7.5 + y) for x, y in ring] for ring in rings]
            for rings in polygons
        ),
    )


POINT_LOCATION_CASES = {
    "ray along an edge of the hole": (69.5, 8.0, "inside", 1),
    "ray through vertices": (69.5, 9.5, "inside", 1),
    "island": (73.0, 10.75, "inside", 1),
    "middle of the hole": (70.5, 8.25, "none", None),
    "shore of the hole": (70.5, 8.02, "near", 1),
    "bay": (72.0, 10.0, "none", None),
    "vertex": (69.0, 7.5, "near", 1),
    "shared border": (74.5, 8.5, "near", 1),
    "nearer to the higher id": (74.51, 7.48, "near", 2),
    "exactly at the tolerance": (68.9375, 8.5, "near", 1),
    "just beyond the tolerance": (68.9374, 8.5, "none", None),
}


@pytest.fixture(scope="module")
def bays(spark):
    return PolygonIndex(
        make_input_df(
            spark, "states", [make_concave_state(2, 74.5), make_concave_state(1, 69)]
        ),
        tolerance=0.0625,
    )


@pytest.fixture(scope="module")
def matched(spark, bays):
    strikes_df = make_input_df(
        spark,
        "strikes",
        [strike(n, x, y) for n, (x, y, *_) in enumerate(POINT_LOCATION_CASES.values())],
    )
    return dict(
        zip(
            POINT_LOCATION_CASES,
            assign_states(strikes_df, bays)
            .orderBy("event_id")
            .select("match_pass", "state_id")
            .collect(),
        )
    )


@pytest.mark.parametrize("place", POINT_LOCATION_CASES)
def test_two_pass_assignment(matched, place):
    assert matched[place] == POINT_LOCATION_CASES[place][2:]


@pytest.mark.parametrize(
    ("mode", "expected"), [(Mode.FILL, [7, 7, None]), (Mode.OVERWRITE, [1, 7, None])]
)
def test_assignment_mode_controls_overwriting_of_existing_state_id(
    spark, bays, mode, expected
):
    rows = [
        strike(1, 69.5, 8, state_id=7),
        strike(2, 60, 8, state_id=7),
        strike(3, 68.99, 8),
    ]
    assigned_df = assign_states(make_input_df(spark, "strikes", rows), bays, mode)
    assert [
        row.state_id for row in assigned_df.orderBy("event_id").collect()
    ] == expected


@pytest.mark.parametrize("cell_size", [None, 0.125, 0.5, 64.0])
def test_polygon_index_matches_brute_force_for_any_cell_size(spark, cell_size):
    """Vertices and points share a grid, so many points lie exactly on edges, rays and cell boundaries."""

    def snap_to_grid(ring):
        return [(round(x * 8) / 8, round(y * 8) / 8) for x, y in ring]

    states = [
        state(
            1,
            [snap_to_grid(make_star_ring(0, 0, 14, 1)), box(-0.25, -0.25, 0.125, 0.25)],
        ),
        state(
            2,
            [snap_to_grid(make_star_ring(1, 0.5, 9, 2))[::-1]],
            [box(-2, -2, -1.5, 2)],
        ),
        state(3, [make_star_ring(-0.5, -1, 200, 3)]),
    ]
    points = [(x / 16, y / 16) for x in range(-36, 40) for y in range(-40, 36, 2)]
    index = PolygonIndex(
        make_input_df(spark, "states", states), tolerance=0.07, cell_size=cell_size
    )
    indexed_df = index.attach(
        make_input_df(spark, "strikes", [strike(0, x, y) for x, y in points])
    )
    results = indexed_df.select(
        "geom.x", "geom.y", index.holders(), index.reachers()
    ).collect()
    assert len(results) == len(points)
    for x, y, containing_ids, within_tolerance_ids in results:
        expected_inside = {s["state_id"] for s in states if holds(s["geom"], x, y)}
        expected_near = {
            s["state_id"] for s in states if ring_distance(s["geom"], x, y) <= 0.07
        }
        assert (set(containing_ids), set(within_tolerance_ids)) == (
            expected_inside,
            expected_inside | expected_near,
        ), (x, y)


def test_nearest_border_is_found_at_any_distance_and_is_null_without_geometry(spark):
    rng = random.Random(5)
    states = [
        state(n, [make_star_ring(70 + 4 * n, 10 + 3 * (n % 3), 60, n)])
        for n in range(6)
    ]
    strikes_df = make_input_df(
        spark,
        "strikes",
        [strike(n, rng.gauss(80, 30), rng.gauss(15, 20)) for n in range(300)],
    )
    results = (
        with_nearest_border(strikes_df, make_input_df(spark, "states", states))
        .select("geom", "nearest")
        .collect()
    )
    assert len(results) == 300
    for point, nearest in results:
        assert tuple(nearest) == pytest.approx(
            min((ring_distance(s["geom"], *point), s["state_id"]) for s in states)
        )
    no_geometry_df = with_nearest_border(
        strikes_df, make_input_df(spark, "states", [state(1)])
    )
    assert no_geometry_df.filter("nearest is null").count() == 300


def test_nearest_strikes_returns_all_candidates_when_fewer_than_requested(spark):
    sites_df = make_input_df(
        spark, "watch_sites", [{"site_id": 1, "x": -170.0, "y": -80.0}]
    )
    strikes_df = make_input_df(
        spark,
        "strikes",
        [strike(1, 170, 80), strike(2, 0, 0), strike(2, 0, 0), strike(3, geom=None)],
    )
    results = nearest_strikes(sites_df, strikes_df, 5).orderBy("closeness").collect()
    assert [(row.closeness, row.event_id) for row in results] == [
        (1, 2),
        (2, 2),
        (3, 1),
    ]
    assert all(a.distance_deg <= b.distance_deg for a, b in pairwise(results))
    assert results[-1].distance_deg == pytest.approx(math.hypot(340, 160))


def test_shapes_are_assembled_from_vertex_rows_in_any_order(spark):
    geometry = make_concave_state(1, 69)["geom"]
    rows = [
        (1, polygon_no, ring_no, vertex_no, point["x"], point["y"])
        for polygon_no, rings in enumerate(geometry)
        for ring_no, ring in enumerate(rings)
        for vertex_no, point in enumerate(ring)
    ]
    vertices_df = spark.createDataFrame(
        rows[::-1], ["state_id", "polygon_no", "ring_no", "vertex_no", "x", "y"]
    )
    assert shapes_from_vertices(vertices_df).first().asDict(recursive=True) == {
        "state_id": 1,
        "geom": geometry,
    }


def test_reads_feature_collection_with_custom_property_mapping(spark, tmp_path):
    geometries = [
        {"type": "Polygon", "coordinates": [box(0.1, 0, 1, 1)]},
        {"type": "Point", "coordinates": [1, 2]},
        None,
    ]
    features = [
        {"properties": {"NAME": f"N{n}", "state_code": n}, "geometry": g}
        for n, g in enumerate(geometries)
    ]
    path = tmp_path / "states.geojson"
    path.write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=2)
    )
    validated_df = validate_features(
        read_features(spark, str(path), {"state_name": "NAME"})
    ).orderBy("feature_no")
    assert validated_df.selectExpr(
        "state_name", "state_code", "region", "status", "geom[0][0][0].x"
    ).collect() == [
        ("N0", "0", None, "loaded", 0.1),
        ("N1", "1", None, "bad_geometry", None),
        ("N2", "2", None, "loaded", None),
    ]
