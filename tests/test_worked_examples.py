"""Report tests on small tables with hand-computed expected results. Invalid rows are synthetic test data."""

import json
import math
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from boltgrid.queries import audits, reports, spatial, storms, streams
from tests.rows import (
    parse_timestamp,
    backfill_row,
    box,
    feed_row,
    state,
    strike,
    write_tables,
)

OCEAN = "Ocean/Unknown"

# States 1 and 2 are adjacent and share a name. State 1 has a hole (a lake), 3 overlaps 2, and 4 has no geometry.
STATES = [
    state(1, [box(78, 20, 80, 22), box(78.5, 20.5, 79, 21)], name="Twin"),
    state(2, [box(80, 20, 82, 22)], name="Twin", region=None),
    state(3, [box(81, 20, 83, 22)], name="Quorvath"),
    state(4, name="Lumbreth"),
]


@pytest.fixture
def answer(spark, tmp_path_factory):
    """Return a function that runs a query on STATES and the given tables and returns sorted rows, nulls first."""

    def run_query(query, **tables):
        result = query(
            spark,
            write_tables(tmp_path_factory.mktemp("case"), states=STATES, **tables),
        ).toArrow()
        rows = zip(*(column.to_pylist() for column in result.columns))
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query


def make_strikes_at(*times, **overrides):
    return [strike(time=time, **overrides) for time in times]


def test_date_range_ends_at_start_of_end_date(answer):
    in_range = [
        strike(time="2023-01-01", radiance=10),
        strike(time="2023-12-31", radiance=150),
        strike(radiance=None),
    ]
    rows = in_range + make_strikes_at(
        "2022-12-31T23:59:59.999999", "2023-12-31T00:00:00.000001", radiance=149.9999
    )
    rows += [
        *make_strikes_at("2022-06-30", "2022-06-30T00:01", radiance=4, state_id=1),
        strike(time="2022-03-01"),
    ]
    assert answer(reports.range_stats, strikes=rows) == [(3, 80.0, 150)]
    assert answer(reports.assigned_stats, strikes=rows) == [(1, 4.0)]
    assert answer(reports.high_intensity_stats, strikes=rows) == [(2, 150.0)]
    assert answer(reports.range_stats) == [(0, None, None)]


def test_state_ranking_groups_by_name_and_ties_share_rank(answer):
    rows = [
        strike(n, state_id=state_id, radiance=10 * n)
        for n, state_id in enumerate([1, 2, None, 99, 3], start=1)
    ]
    assert answer(reports.state_ranking, strikes=rows) == [
        (OCEAN, 2, 35.0, 1),
        ("Quorvath", 1, 50.0, 3),
        ("Twin", 2, 15.0, 1),
    ]
    points = [(row[0], *row[-2:]) for row in answer(reports.map_points, strikes=rows)]
    assert points == [(3, OCEAN, None), (4, OCEAN, None), (5, "Quorvath", "North")]


def test_rollup_level_distinguishes_null_region_from_subtotal(answer):
    rows = [
        strike(state_id=1, radiance=150),
        strike(state_id=2, radiance=50),
        strike(time="2023-06-02", radiance=None),
    ]
    assert answer(reports.region_rollup, strikes=rows) == [
        ("all", None, None, None, 3, 2, 2, 100.0),
        ("region", 2023, None, None, 2, 1, 2, 50.0),
        ("region", 2023, "North", None, 1, 1, 1, 150.0),
        ("state", 2023, None, OCEAN, 1, 1, 1, None),
        ("state", 2023, None, "Twin", 1, 0, 1, 50.0),
        ("state", 2023, "North", "Twin", 1, 1, 1, 150.0),
        ("year", 2023, None, None, 3, 2, 2, 100.0),
    ]


def test_strike_density_excludes_polygon_holes_from_area(answer):
    rows = [
        *[strike(state_id=1)] * 3,
        strike(state_id=1, flash_type="IC"),
        strike(state_id=4),
        strike(),
    ]
    assert answer(spatial.state_strike_density, strikes=rows) == [
        (1, "Twin", 3.75, 4, 3, 0.8),
        (2, "Twin", 4.0, 0, 0, 0.0),
        (3, "Quorvath", 4.0, 0, 0, 0.0),
        (4, "Lumbreth", None, 1, 1, None),
    ]


def test_months_and_years_without_strikes_are_zero_filled(answer):
    rows = make_strikes_at(
        "2020-12-31T23:59",
        "2021-01-01",
        "2021-01-31",
        "2022-12-01",
        "2026-12-31T23:59",
        "2027-01-01",
    )
    assert answer(reports.monthly_climatology, strikes=rows) == [
        (OCEAN, 1, 2, approx(1 / 3), approx(math.sqrt(2 / 3)), 0.5, True),
        *((OCEAN, month, 0, 0.0, 0.0, 0.0, False) for month in range(2, 12)),
        (OCEAN, 12, 2, approx(1 / 3), approx(math.sqrt(4 / 15)), 0.5, True),
    ]
    slope = Decimal("-0.2286")
    assert answer(reports.year_over_year, strikes=rows) == [
        (OCEAN, 2021, 2, None, None, slope),
        (OCEAN, 2022, 1, 2, -0.5, slope),
        (OCEAN, 2023, 0, 1, -1.0, slope),
        (OCEAN, 2024, 0, 0, None, slope),
        (OCEAN, 2025, 0, 0, None, slope),
        (OCEAN, 2026, 1, 0, None, slope),
    ]


def test_local_day_starts_at_1830_utc(answer):
    rows = [
        strike(time="2023-06-01T18:29:59", flash_type="IC", radiance=None),
        *make_strikes_at(*["2023-06-01T18:30"] * 3),
    ]
    assert answer(reports.diurnal_cycle, strikes=rows) == [
        (OCEAN, 0, 3, 3, 0.75, 75.5),
        *((OCEAN, hour, 0, 0, 0.0, None) for hour in range(1, 23)),
        (OCEAN, 23, 1, 0, 0.25, None),
    ]


def test_rolling_windows_and_spells_span_years_but_year_to_date_resets(answer):
    rows = make_strikes_at(
        *["2021-12-31", "2022-01-01"] * 2,
        "2022-01-07",
        "2022-02-01",
        "2022-02-01",
        state_id=1,
    )
    by_date = {
        day.isoformat(): metrics
        for _, day, *metrics in answer(reports.rolling_daily_activity, strikes=rows)
    }
    assert len(by_date) == 6 * 365 + 1
    assert by_date["2021-12-31"] == [2, 2, 2, 0, True] and by_date["2022-01-01"] == [
        2,
        4,
        2,
        2,
        False,
    ]
    assert by_date["2022-01-07"] == [1, 3, 3, 2, False] and by_date["2022-01-31"] == [
        0,
        0,
        3,
        2,
        False,
    ]
    assert by_date["2022-02-01"] == [2, 2, 5, 1, True]
    assert answer(reports.thunder_day_spells, strikes=rows[:5]) == [
        (1, date(2021, 12, 31), date(2022, 1, 1), 2, 4, date(2021, 12, 31), 2),
        (1, date(2022, 1, 7), date(2022, 1, 7), 1, 1, date(2022, 1, 7), 1),
    ]


def test_saved_filters_use_inclusive_bounds_and_count_each_strike_once(answer):
    rows = [
        strike(time="2023-01-01", state_id=1, radiance=10),
        strike(time="2023-02-01", state_id=2, radiance=200),
    ]
    filter_specs = [
        (None, None, None),
        (
            ["Twin", "Twin", None],
            parse_timestamp("2023-01-01"),
            parse_timestamp("2023-02-01"),
        ),
        (["twin", OCEAN], None, None),
        (
            [],
            parse_timestamp("2023-01-01T00:00:00.000001"),
            parse_timestamp("2023-05-01"),
        ),
        ([], parse_timestamp("2023-05-01"), parse_timestamp("2023-01-01")),
    ]
    filters = [
        dict(zip(("filter_id", "state_names", "start_time", "end_time"), (n, *spec)))
        for n, spec in enumerate(filter_specs)
    ]
    assert answer(
        reports.dashboard_filter_totals,
        strikes=[*rows, strike(radiance=None)],
        map_filters=filters,
    ) == [
        (0, 3, 2, 105.0, 200),
        (1, 2, 1, 105.0, 200),
        (2, 1, 1, None, None),
        (3, 1, 1, 200.0, 200),
        (4, 0, 0, None, None),
    ]


def test_spatial_reports_handle_holes_shared_borders_overlaps_and_offshore_points(
    answer,
):
    points = [
        (79.5, 21.5),
        (78.75, 20.75),
        (80, 21),
        (81.5, 21),
        (83.03125, 21),
        (80, 25),
    ]
    rows = [
        *(strike(n, x, y, state_id=1) for n, (x, y) in enumerate(points)),
        *[strike(9, geom=None, state_id=4)] * 2,
    ]
    assert answer(spatial.match_coverage, strikes=rows) == [(8, 2, 2, 4, 4, 0.5)]
    assert answer(spatial.contested_strikes, strikes=rows) == [
        (1, 2, 1, 0),
        (2, 3, 1, 1),
    ]
    assert [
        (row[0], *row[-2:])
        for row in answer(spatial.nearest_state_distance, strikes=rows)
    ] == [
        (1, 1, 0.25),
        (5, 1, 3.0),
    ]
    assert answer(spatial.assignment_audit, strikes=rows) == [
        (1, "Twin", 6, 0, 2, 2, 2),
        (2, "Twin", 0, 0, 0, 0, 0),
        (3, "Quorvath", 0, 0, 0, 0, 0),
        (4, "Lumbreth", 2, 2, 0, 0, 0),
    ]
    geojson = json.dumps({"type": "Polygon", "coordinates": [box(79, 20, 82, 22)]})
    features = [
        {"feature_no": 7, "state_name": "Wider", "state_code": "S1", "geojson": geojson}
    ]
    assert answer(
        spatial.boundary_change_impact, strikes=rows, boundary_features=features
    ) == [
        (None, None, None, None, False, 5),
        (None, 7, None, "S1", True, 1),
        (1, 7, "S1", "S1", False, 1),
        (2, 7, "S2", "S1", True, 1),
    ]


def test_monthly_data_quality_accepts_boundary_coordinates_and_24_hour_delay(answer):
    rows = [
        strike(
            1,
            68,
            35.5,
            "2023-06-01",
            created_at=parse_timestamp("2023-06-02"),
            state_id=1,
        ),
        strike(
            1,
            67.999999,
            20,
            "2023-06-30T23:59",
            None,
            created_at=parse_timestamp("2023-07-02"),
            quality_flag=2,
            geom=None,
        ),
        strike(
            1, time="2023-07-01", created_at=None, flash_type=None, quality_flag=None
        ),
    ]
    assert answer(audits.monthly_data_quality, strikes=rows) == [
        (date(2023, 6, 1), 2, 1, 1, 0, 0, 1, 1, 1, 1, 1),
        (date(2023, 7, 1), 1, 1, 0, 1, 1, 1, 0, 0, 0, 0),
    ]


def test_audits_detect_id_gaps_time_gaps_and_duplicate_keys(answer):
    day1, day2, day3 = (parse_timestamp(f"2023-06-0{day}") for day in (1, 2, 3))
    rows = [
        strike(-2, time=day3),
        strike(1, time=day2, state_id=1),
        strike(1, time=day1),
        strike(200, time=day1),
    ]
    rows += [strike(event_id, time=day2, state_id=2) for event_id in range(2, 129)]
    assert answer(audits.missing_id_ranges, strikes=rows) == [
        (-1, 0, 2, day3, day1),
        (129, 199, 71, day2, day1),
    ]
    assert answer(audits.detection_gaps, strikes=rows) == [
        (1, day1, day2, 86_400 * 10**6),
        (2, day2, day3, 86_400 * 10**6),
    ]
    assert answer(audits.unique_key_audit, strikes=rows) == [
        ("daily_summary", "2023-06-02|Twin", 2),
        ("master", "1", 2),
    ]


def test_latitude_audit_uses_one_based_batches_of_10000_ids(answer):
    inputs = [(0, math.nan), (1, 6.4999), (10_000, 35.5), (10_001, 35.6), (None, 99.0)]
    rows = [
        backfill_row(n, event_id=event_id, latitude=latitude)
        for n, (event_id, latitude) in enumerate(inputs)
    ]
    assert answer(audits.latitude_audit, strike_backfill=rows) == [
        (0, 1, None, None, False),
        (1, 2, 6.4999, 35.5, False),
        (2, 1, 35.6, 35.6, True),
    ]


def test_storms_merge_diagonal_cells_across_years_but_not_distant_cells(answer):
    start = parse_timestamp("2023-12-31T23:50")
    end = parse_timestamp("2024-01-01T00:09")
    rows = [
        strike(1, 80.0625, 20, start),
        *[strike(2, 80.15625, 20.125, end)] * 2,
        strike(3, 80.375, 20, end),
    ]
    assert answer(storms.storm_clusters, strikes=rows) == [
        (start, 200, 800, 2, 3, start, end, 20, 20.125, 80.0625, 80.15625),
        (
            parse_timestamp("2024-01-01"),
            200,
            803,
            1,
            1,
            end,
            end,
            20,
            20,
            80.375,
            80.375,
        ),
    ]
    assert [row[3:] for row in answer(storms.storm_tracks, strikes=rows)] == [
        (1, start, 1, 80.0625, 20.0, None, None),
        (2, parse_timestamp("2024-01-01"), 2, 80.15625, 20.125, approx(0.15625), 1),
        (1, parse_timestamp("2024-01-01"), 1, 80.375, 20.0, None, None),
    ]


def test_lightning_jump_requires_one_hour_history_ten_strikes_and_increase_above_two_stddev(
    answer,
):
    # Consecutive differences of 8, 9, 8, 9, 8, 8 have a sample standard deviation of exactly 1.
    counts_by_longitude = {
        70: [8, 9, 8, 9, 8, 8, 11],
        72: [8, 9, 8, 9, 8, 8, 10],
        74: [1, 2, 1, 2, 1, 1, 9],
        76: [8, 9, 8, 9, 8, 30],
    }
    rows = [
        strike(1, x, 20, parse_timestamp("2023-06-01") + timedelta(minutes=10 * step))
        for x, series in counts_by_longitude.items()
        for step, count in enumerate(series)
        for _ in range(count)
    ]
    expected = (
        parse_timestamp("2023-06-01"),
        200,
        700,
        7,
        parse_timestamp("2023-06-01T01:00"),
        11,
        70.0,
        20.0,
        3,
        1.0,
    )
    assert answer(storms.lightning_jumps, strikes=rows) == [expected]


def test_flash_multiplicity_counts_distinct_strokes(answer):
    two_stroke_flash = [
        strike(1, time="2023-12-31T23:59:59.9"),
        strike(2, time="2024-01-01T00:00:00.1"),
    ]
    single_stroke_flashes = [
        strike(3),
        strike(3),
        strike(4, x=85),
        strike(5, time="2023-06-01T12:01"),
    ]
    assert answer(
        storms.flash_multiplicity, strikes=two_stroke_flash + single_stroke_flashes
    ) == [
        (2023, 1, 3, 0.0, 0.75),
        (2023, 2, 1, 200.0, 0.25),
    ]


def test_map_cells_split_at_higher_zoom_levels(answer):
    rows = [
        strike(1, 80, -0.125, radiance=None),
        strike(2, 80.5, -0.125, radiance=9, flash_type="CC"),
    ]
    assert answer(reports.map_grid_levels, strikes=rows) == [
        (0, 40, -1, 2, 1, 80.25, -0.125, 9),
        (1, 80, -1, 2, 1, 80.25, -0.125, 9),
        (2, 160, -1, 1, 1, 80.0, -0.125, None),
        (2, 161, -1, 1, 0, 80.5, -0.125, 9),
        (3, 320, -1, 1, 1, 80.0, -0.125, None),
        (3, 322, -1, 1, 0, 80.5, -0.125, 9),
        (4, 640, -1, 1, 1, 80.0, -0.125, None),
        (4, 644, -1, 1, 0, 80.5, -0.125, 9),
    ]


def test_single_strike_in_grid_corner_is_hotspot(answer):
    # With one strike among n cells, a k-cell neighbourhood containing it has a z-score of sqrt((n - k) / k).
    cells = answer(
        reports.hotspot_cells, strikes=[strike(1, 68, 6.5), strike(2, 97.5, 20)]
    )
    assert len(cells) == 13_688 and [cell for cell in cells if cell[3]] == [
        (272, 26, 1, 1, approx(math.sqrt(13_684 / 4))),
        (272, 27, 0, 1, approx(math.sqrt(13_682 / 6))),
        (273, 26, 0, 1, approx(math.sqrt(13_682 / 6))),
        (273, 27, 0, 1, approx(math.sqrt(13_679 / 9))),
    ]


def test_thunder_days_are_averaged_over_six_full_years(answer):
    # Half a degree at the equator is 55.6 km.
    rows = make_strikes_at(
        "2020-12-31",
        "2021-01-01",
        "2021-01-01T23:00",
        "2021-01-02",
        "2026-12-31",
        "2027-01-01",
        y=0,
    )
    assert answer(reports.thunder_day_map, strikes=rows) == [
        (160, 0, 0.5, 4, approx(4 / 6 / 55.6**2, rel=1e-3))
    ]


def test_radiance_percentiles_are_not_interpolated(answer):
    rows = [
        *(strike(radiance=value) for value in (None, *range(1, 12))),
        strike(radiance=7, flash_type=None),
    ]
    assert answer(reports.radiance_percentiles, strikes=rows) == [
        (2023, None, 1, 7, 7, 7, 7, 7, 7),
        (2023, "CG", 11, 1, 2, 6, 10, 11, 11),
    ]


def test_site_exposure_radius_is_inclusive(answer):
    sites = [
        {"site_id": n, "x": 80.0, "y": 20.0, "radius_deg": radius}
        for n, radius in enumerate([0.625, 0.25, None])
    ]
    rows = [
        strike(1, 80.375, 20.5, "2023-06-02", flash_type="IC"),
        *[strike(2, 80.25, 20, "2023-06-01", None)] * 2,
    ]
    assert answer(spatial.site_exposure, strikes=rows, watch_sites=sites) == [
        (0, 3, 2, 2, 75.5, 0.25, parse_timestamp("2023-06-02")),
        (1, 2, 2, 1, None, 0.25, parse_timestamp("2023-06-01")),
        (2, 0, 0, 0, None, None, None),
    ]


def test_sliding_window_includes_start_and_excludes_end(answer):
    rows = [
        strike(time="2023-06-30T23:59", state_id=1, radiance=5),
        strike(time="2023-07-01T00:30", state_id=2, radiance=None),
    ]
    windows = answer(streams.stream_state_windows, strikes=rows)
    assert [(f"{start:%H:%M}-{end:%H:%M}", *rest) for start, end, *rest in windows] == [
        ("23:00-00:00", "Twin", 1, 0, 5),
        ("23:15-00:15", "Twin", 1, 0, 5),
        ("23:30-00:30", "Twin", 1, 0, 5),
        ("23:45-00:45", "Twin", 2, 1, 5),
        ("00:00-01:00", "Twin", 1, 1, None),
        ("00:15-01:15", "Twin", 1, 1, None),
        ("00:30-01:30", "Twin", 1, 1, None),
    ]


def test_feed_row_is_late_only_when_delay_exceeds_30_days(answer):
    times = [
        "2023-05-03",
        "2023-05-02 23:59:59",
        "2023-06-02",
        "2023-06-02 00:00:01",
        "never",
    ]
    rows = [
        *(feed_row(n, strike_time=time) for n, time in enumerate(times)),
        feed_row(9, radiance="", received_at=parse_timestamp("2023-06-03")),
    ]
    assert answer(streams.stream_feed_health, strike_feed=rows) == [
        (date(2023, 6, 2), 5, 1, 0.2, 1, 1, parse_timestamp("2023-05-02T23:59:59")),
        (date(2023, 6, 3), 1, 1, 1.0, 0, 0, None),
    ]
