"""Small input tables that cover edge cases and malformed rows.

All data is synthetic, including the deliberately corrupted fields and geometries.
"""

import json
import math
import random
from datetime import timedelta

from tests.rows import (
    HEADER,
    parse_timestamp,
    backfill_row,
    box,
    csv_record,
    feed_row,
    state,
    strike,
)

_LEAST_ID, _GREATEST_ID = -(2**63), 2**63 - 1
_CONCAVE_RING = [
    (80, 20),
    (85.5, 20),
    (85.5, 22),
    (82.5, 21.5),
    (81, 24),
    (80, 22),
    (80, 22),
    (80, 20),
]


def make_star_ring(x: float, y: float, num_vertices: int, seed: int) -> list[tuple]:
    """Build a closed, star-shaped ring with vertices at random distances from the centre (x, y)."""
    rng = random.Random(seed)
    polar_coords = (
        (rng.uniform(0.5, 1.4), math.tau * i / num_vertices)
        for i in range(num_vertices)
    )
    ring = [
        (round(x + r * math.cos(angle), 6), round(y + r * math.sin(angle), 6))
        for r, angle in polar_coords
    ]
    return [*ring, ring[0]]


def states() -> list[dict]:
    """Build state rows with edge-case geometries and names.

    Covers concave rings, an island inside a hole, an enclave, shared and overlapping borders, duplicate names and
    missing geometries.
    """
    return [
        state(
            7,
            [_CONCAVE_RING, box(81, 20.5, 82, 21)],
            [box(81.25, 20.625, 81.5, 20.875)],
            name="Lumbreth",
        ),
        state(
            3,
            [box(85.5, 20, 89, 25)[::-1], box(86, 21, 86.5, 21.5)],
            name="Quorvath",
            region="East",
        ),
        state(4, [box(86, 21, 86.5, 21.5)], name="Kel'Orvin, Inner", state_code=None),
        state(2, [box(88.5, 24.5, 90, 26)], name="Lumbreth", region=None),
        state(
            11,
            [make_star_ring(76, 14, 400, 1)],
            [box(75.9, 13.9, 76.1, 14.1)],
            name="Lumbreth",
        ),
        state(
            12,
            [[(70, 28), (79, 33.3), (71.1, 35), (70, 28)]],
            name="Sélvarèn",
            state_code="S2",
        ),
        state(-5, [box(-1, -1, 1, 0.5)], name="Ocean/Unknown", region=None),
        state(20, [[(92, 12)] * 4], name="Speck"),
        state(21, name="Unmapped"),
        state(22, name="Hollow", geom=[]),
    ]


def strikes() -> list[dict]:
    """Build strikes with storm clusters, heavy duplication, border and null points, and extreme ids and timestamps."""
    rng = random.Random(7)
    rows = []

    def add_strike(x, y, time, **overrides):
        defaults = {
            "radiance": rng.choice(
                [
                    None,
                    0,
                    49.9999,
                    50,
                    149.9999,
                    150,
                    *(rng.uniform(1, 400) for _ in range(9)),
                ]
            ),
            "flash_type": rng.choice(
                ["CG"] * 6 + ["IC"] * 3 + ["CC", None, "cg", "IC "]
            ),
            "quality_flag": rng.choice([0] * 6 + [1, 2, None, 7]),
            "state_id": rng.choice([None, None, 2, 3, 3, 4, 7, 11, 21, -5, 999]),
            "created_at": rng.choice(
                [None, time, time + timedelta(hours=24), time + timedelta(days=400)]
            ),
            "event_id": len(rows) * 2 + rng.randrange(3),
        }
        rows.append(
            strike(x=round(x, 7), y=round(y, 7), time=time, **{**defaults, **overrides})
        )

    for _ in range(60):
        x, y = rng.choice(
            [
                (88, 24),
                (81.4, 20.8),
                (85.5, 21.3),
                (76.5, 14.6),
                (rng.uniform(66, 99), rng.uniform(5, 37)),
            ]
        )
        time = parse_timestamp("2020-10-01") + timedelta(days=rng.uniform(0, 2330))
        for _ in range(rng.randrange(1, 50)):
            time += timedelta(
                seconds=rng.choice([0, 0.2, 0.5, 0.500001, 40, 400, 1800, 1801])
            )
            x, y = x + rng.gauss(0, 0.04), y + rng.gauss(0, 0.04)
            add_strike(x, y, time)

    range_bounds = [
        "2023-01-01",
        "2023-12-31",
        "2022-06-30",
        "2025-12-31",
        "2023-07-31",
        "2023-09-30",
    ]
    local_midnights = ["2023-12-31T18:30", "2024-03-30T18:30"]
    for text in [
        *range_bounds,
        *local_midnights,
        "2021-01-01",
        "2026-01-01",
        "2027-01-01",
        "1970-01-01",
        "1400-03-01",
    ]:
        for offset in (-1, 0, 1):
            add_strike(
                88,
                24,
                parse_timestamp(text) + timedelta(microseconds=offset),
                state_id=3,
                radiance=150,
            )
    border_points = [
        (80, 20),
        (85.5, 21),
        (81, 20.75),
        (86, 21.25),
        (88.5, 24.75),
        (89, 24.9),
    ]
    interior_points = [
        (81.3, 20.7),
        (88.75, 24.75),
        (76, 14),
        (80.5, 20.5),
        (80.5, 22),
        (0, 0),
    ]
    for x, y in [
        *border_points,
        *interior_points,
        (-0.01, -1.01),
        (92.01, 12),
        (87.5, 23.5),
        (88.5, 24),
    ]:
        add_strike(x, y, parse_timestamp("2023-07-19T10:00"), state_id=None)
        add_strike(x, y, parse_timestamp("2023-07-19T10:00"))
    invalid_points = [(None, 24.0), (math.nan, 24.0), (88.0, -math.inf), (9e6, -3e7)]
    for point in [None, *({"x": x, "y": y} for x, y in invalid_points)]:
        add_strike(
            88,
            24,
            parse_timestamp("2023-07-19T11:00"),
            geom=point,
            flash_type="CG",
            state_id=3,
        )
        add_strike(
            88, 24, parse_timestamp("2023-07-19T11:00"), geom=point, state_id=None
        )
    for event_id in (
        _LEAST_ID,
        _LEAST_ID + 2,
        -1,
        2**22,
        2**44 - 1,
        2**44,
        _GREATEST_ID,
    ):
        add_strike(
            -999.999999,
            999.999999,
            parse_timestamp("2024-02-29T23:59:59.999999"),
            event_id=event_id,
            radiance=999999.9999,
        )
    rows += [strike(500, 88.01, 24.01, "2023-07-19T09:00", state_id=3)] * (
        len(rows) // 2
    )
    rng.shuffle(rows)
    return rows


_NON_NUMERIC_STRINGS = ["", " ", None, ".", "1e", "12d", "0x1p4", "1_0", "٢٠"]
_NUMERIC_EDGE_CASES = [
    *_NON_NUMERIC_STRINGS,
    "nan",
    "-NaN",
    "+inf",
    "-Infinity",
    "1e999",
    ".5",
    "5.",
    "-0",
]
_DIRTY_FIELDS = {
    "event_id": [
        *_NUMERIC_EDGE_CASES,
        "500",
        "+0500",
        " 500\t",
        "12.0",
        str(_LEAST_ID),
        str(_GREATEST_ID),
        str(2**63),
        "7\n",
    ],
    "latitude": [
        *_NUMERIC_EDGE_CASES,
        "6.5",
        "35.5",
        "35.5000001",
        "20.0000005",
        "2.05E1",
        "\u3000 21 ",
        "999",
        "-6.75",
    ],
    "longitude": [
        *_NUMERIC_EDGE_CASES,
        "68",
        "97.5",
        "67.9999999",
        "85.5",
        "88.123456789",
        "8,5",
    ],
    "radiance": [
        *_NUMERIC_EDGE_CASES,
        "49.99995",
        "49.999949",
        "149.99995",
        "-1e-5",
        "999999.99994",
        "999999.99995",
        "-2e6",
        "5e-5",
    ],
    "flash_type": [
        "",
        None,
        " ic ",
        "Cc ",
        "groß",
        "сс",
        'ic,"cc"',
        "CG; IC",
        "#CG",
        "C\\",
        "a\r\nb",
    ],
    "quality_flag": ["", None, " 2\t", "01", "1.0", "3", "+1"],
    "strike_time": [
        *(
            "",
            None,
            "2023",
            "19:44:41",
            "2023-6-1",
            " 2023-06-01",
            "2023-06-01 ",
            "2023-06-01Z",
            "2023-06-01\n",
        ),
        *(
            "2023-02-29",
            "2024-02-29",
            "0000-01-01",
            "0001-01-01",
            "9999-12-31T23:59:59.999999",
            "1582-10-10 01:02",
        ),
        *(
            "2023-06-01T24:00",
            "2023-06-01T23:60",
            "2023-06-01T23:59:60",
            "2023-06-01T12:00:00.",
            "2023-06-01T12:00.5",
        ),
        *(
            "2023-06-01⚡12",
            "2023-06-01🌩12:30Z",
            "2023-06-01-12-03:00",
            "2023-06-01+12:00:00.1234567",
            "2023-06-01912",
        ),
        *(
            "2024-01-01 02:00+05:30",
            "2023-12-31T23:00:00.5-23:59:59",
            "2023-06-01T12+24:00",
            "2023-06-01T12+0530",
        ),
        *("2023-06-01T12z", "2023-03-12 02:30:00", "1969-12-31T23:59:59.999"),
    ],
}
_REMARKS = [
    None,
    "",
    "  padded ",
    'say "hi", twice',
    "ends\\",
    '\\"',
    "two\nlines",
    "\r",
    "⚡再送",
    '"',
    '""',
    '"\0',
    'a,"b' * 5000,
]


def strike_feed() -> list[dict]:
    """Build feed rows with each dirty value alone and in random combinations, duplicate ids and swapped coordinates."""
    rng = random.Random(11)
    cases = [
        {field: value} for field, values in _DIRTY_FIELDS.items() for value in values
    ]
    cases += [
        {
            field: rng.choice(_DIRTY_FIELDS[field])
            for field in rng.sample(list(_DIRTY_FIELDS), 3)
        }
        for _ in range(150)
    ]
    cases += [
        {"event_id": "9000000", "radiance": str(value)} for value in range(-2, 100)
    ]
    cases += [
        {"event_id": str(rng.randrange(9000)), "longitude": str(rng.uniform(79.8, 89))}
        for _ in range(150)
    ]
    cases += [
        {"latitude": "78.25", "longitude": "20.5", "event_id": text}
        for text in ("500", "9000000", "-77", "-77", "x")
    ]
    cases += [
        {
            "event_id": "500",
            "latitude": "24.01",
            "longitude": "88.01",
            "strike_time": "2023-07-19T14:30+05:30",
        }
    ]
    rng.shuffle(cases)
    return [
        feed_row(
            row_id * 1000 - 70_001,
            file_name=rng.choice(["a.csv", "a.csv", "", "#b, c.txt"]),
            received_at=parse_timestamp("2023-06-01T12:00")
            + timedelta(days=rng.choice([-1, 0, 30, 30.001, 400])),
            remark=rng.choice(_REMARKS),
            **overrides,
        )
        for row_id, overrides in enumerate(cases)
    ][::-1]


def csv_lines() -> list[dict]:
    """Build CSV lines with ids interleaved across files, header variants, and ragged, empty and quoted records."""
    files = {
        "z first.csv": [
            HEADER,
            csv_record(70001),
            "",
            csv_record(500),
            "# note",
            HEADER,
            "70002,20",
            csv_record(70003) + ",x,y",
        ],
        "_a/b:c%20+.txt": [
            "remark,quality_flag,flash_type,radiance,timestamp,longitude,latitude,event_id",
            '"say ""hi"", twice\\",0,ic,1,2021-01-01,70,7,70001',
            ' pad ,0,"CC",2,2030-01-01,70,7,"70004"',
            '"' + 'a,""' * 5000 + '",0,"ic,""cc""",3,2021-01-01,70,7,70005',
            '"",,,,,,,',
        ],
        "repeats": [
            f"{HEADER},radiance,,note",
            csv_record(70006) + ",200",
            csv_record(70007),
            csv_record(70004) + ",1",
        ],
        "quoted.csv": [
            ",".join(f'"{name}"' for name in HEADER.split(",")),
            csv_record(70008),
            "\N{BOM}" + csv_record(70009),
        ],
        "marked.csv": ["\N{BOM}" + HEADER, csv_record(70010)],
        "marked extra.csv": [f"\N{BOM}note,{HEADER}", "x," + csv_record(70011)],
        "spaced.csv": [
            HEADER.replace("latitude", " latitude").replace("radiance", "Radiance"),
            csv_record(70012),
        ],
        "bare.csv": [HEADER],
        "blank.csv": ["", HEADER, csv_record(70013)],
        "": [""],
    }
    return [
        {
            "line_id": line_index * 20 + file_index - 25,
            "file_name": name,
            "line_text": text,
        }
        for file_index, (name, lines) in enumerate(files.items())
        for line_index, text in enumerate(lines)
    ][::-1]


def strike_backfill() -> list[dict]:
    """Build backfill rows with valid and invalid boundary values for every constraint."""
    float_edge_cases = [None, math.nan, math.inf, -math.inf, 1e300, -0.0]
    point_texts = [
        "POINT(1 2)",
        "SRID=3857;POINT(1 2)",
        "SRID=4326;POINT(1",
        "SRID=4326;POINT(1  2)",
        "SRID=4326;POINT(1 2)\n",
    ]
    values_by_field = {
        "event_id": [None, 0, 1, -9999, -10000, 10000, 10001, _LEAST_ID, _GREATEST_ID],
        "latitude": [
            *float_edge_cases,
            999.9999994,
            999.9999995,
            -999.9999995,
            20.0000005,
            -20.0000005,
            6.4999,
            35.5001,
            35.50011,
        ],
        "longitude": [*float_edge_cases, 1000.0, 1e-7],
        "strike_time": [
            None,
            parse_timestamp("0900-01-01"),
            parse_timestamp("2023-12-31T23:59:59.999999"),
        ],
        "radiance": [
            *float_edge_cases,
            -5.0,
            49.99995,
            999999.99994,
            999999.99995,
            -999999.99995,
        ],
        "flash_type": [None, "", "cg", "CG "],
        "quality_flag": [None, -1, 3, 2**31 - 1],
        "point_text": [
            None,
            "",
            *point_texts,
            "SRID=4326;POINT(nan 2)",
            "SRID=4326;POINT(-1.5e2 +.5)",
        ],
        "state_id": [3, 21, 999, _LEAST_ID],
    }
    cases = [
        {field: value} for field, values in values_by_field.items() for value in values
    ]
    cases.append(
        {
            "event_id": None,
            "latitude": math.nan,
            "flash_type": "x",
            "state_id": 0,
            "point_text": "?",
        }
    )
    return [
        backfill_row(i, **{"event_id": i * 10_000, **overrides})
        for i, overrides in enumerate(cases)
    ]


def boundary_features() -> list[dict]:
    """Build features that match, update or insert states, with valid and invalid geometries and duplicate codes."""

    def to_geojson(*rings) -> str:
        return json.dumps(
            {"coordinates": rings, "type": "Polygon", "bbox": [0, 0, 1, 1]}
        )

    square = box(87, 23, 88.5, 24.5)
    invalid_geojson = [
        *("", "null", "[]", "{}"),
        *(
            to_geojson(square)[:-20],
            to_geojson(square) + "}",
            to_geojson(square) * 2,
            f"[{to_geojson(square)}]",
        ),
        *(
            to_geojson(),
            to_geojson([]),
            to_geojson(square[:-1]),
            to_geojson([(0, 0), (1, 1), (0, 0)]),
            to_geojson(square, None),
        ),
        *(
            to_geojson([*square[:2], vertex, *square[2:]])
            for vertex in (None, [1], [1, None], ["1", "2"], [[1, 2]])
        ),
        to_geojson(square).replace('"', "'"),
        to_geojson(square).replace("Polygon", "polygon"),
        to_geojson(square).replace("Polygon", "MultiPolygon"),
        json.dumps({"type": "MultiPolygon", "coordinates": [[square], []]}),
        json.dumps({"type": "LineString", "coordinates": square}),
    ]
    features = [
        ("Quorvath", "S3", "East", to_geojson(square)),
        (
            " Quorvath ",
            "S3",
            None,
            json.dumps(
                {
                    "type": "MultiPolygon",
                    "coordinates": [[square], [_CONCAVE_RING, box(81, 20.5, 82, 21)]],
                }
            ),
        ),
        ("Lumbreth", "S2", None, to_geojson(box(88.5, 24.5, 90, 26))),
        (
            "Heights",
            "N2",
            "West",
            to_geojson([(x, y, 100) for x, y in make_star_ring(76, 14, 50, 2)]),
        ),
        ("Nameless", None, "West", to_geojson(box(75, 13, 76.5, 14.5))),
        ("Unmapped", "S21", "North", None),
        ("Hollow", "S22", "North", None),
        ("Lumbreth", "S7", "North", None),
        ("Newcomer", "N1", None, None),
        (None, "S11", "North", "broken too"),
        *(("Broken", "S3", "East", text) for text in invalid_geojson),
    ]
    columns = ("state_name", "state_code", "region", "geojson")
    return [
        {"feature_no": 3 * i - 4, **dict(zip(columns, feature))}
        for i, feature in enumerate(features)
    ][::-1]


def watch_sites() -> list[dict]:
    """Build sites inside and far from the storm clusters, including null, zero, negative and infinite radii."""
    rng = random.Random(3)
    circles = [
        (rng.uniform(80, 89), rng.uniform(20, 25), rng.uniform(0.01, 0.6))
        for _ in range(25)
    ]
    circles += [
        (88, 24, radius)
        for radius in (0.5, 0.5, 0, -1, None, math.nan, math.inf, 40, 1e300)
    ]
    circles += [(None, 24, 1), (88, math.nan, 1), (math.inf, 24, 1)]
    circles += [(61.5, -3.25, 0.1), (0, 0, 2), (9e6, -3e7, 1), (-1e15, 5, 1)]
    return [
        {"site_id": site_id, "site_name": "Mast", "x": x, "y": y, "radius_deg": radius}
        for site_id, (x, y, radius) in enumerate(circles)
    ]


def map_filters() -> list[dict]:
    """Build filters that combine each state name list with open-ended, reversed, zero-length and long time ranges."""
    name_lists = [
        None,
        [],
        [None],
        ["Quorvath", "Quorvath", None],
        ["lumbreth", "Atlantis"],
        ["Lumbreth", "Ocean/Unknown"],
    ]
    times = [
        None,
        "1400-03-01",
        "2023-01-01",
        "2023-07-19T09:00",
        "2023-07-19T10:00",
        "2023-07-19T10:59:59.999999",
        "2025-12-31",
    ]
    combinations = [
        (names, start, end) for names in name_lists for start in times for end in times
    ]
    return [
        {
            "filter_id": filter_id,
            "state_names": names,
            "start_time": start and parse_timestamp(start),
            "end_time": end and parse_timestamp(end),
        }
        for filter_id, (names, start, end) in enumerate(combinations)
    ]


def build_input_tables() -> dict[str, list[dict]]:
    """Return the rows of every input table, keyed by table name."""
    builders = (
        strikes,
        states,
        strike_feed,
        csv_lines,
        strike_backfill,
        boundary_features,
        watch_sites,
        map_filters,
    )
    return {builder.__name__: builder() for builder in builders}
