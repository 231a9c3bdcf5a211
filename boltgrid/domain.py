"""Domain constants for strike records: coverage area, codes, class thresholds and labels."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Area:
    """A named bounding box in degrees, with inclusive bounds."""

    name: str
    min_latitude: float
    max_latitude: float
    min_longitude: float
    max_longitude: float


# Coverage area of the detector network; feed rows outside it are rejected.
COVERAGE = Area("India", 6.5, 35.5, 68.0, 97.5)

# Cloud-to-ground, intra-cloud, cloud-to-cloud.
FLASH_TYPES = ("CG", "IC", "CC")
GROUND_FLASH = "CG"

# Good, suspect, poor.
QUALITY_FLAGS = (0, 1, 2)
GOOD_QUALITY = 0

# Intensity classes, and the inclusive lower radiance thresholds for Medium and High.
INTENSITY_CLASSES = ("Low", "Medium", "High")
MEDIUM_RADIANCE = 50
HIGH_RADIANCE = 150

# Placeholder state name for strikes with no assigned state.
UNKNOWN_STATE = "Ocean/Unknown"

# Maximum distance from a border, in planar degrees, at which a strike is still assigned to the state.
BORDER_TOLERANCE = 0.05

# The UTC years covered by yearly reports, and the time zone for local-time reports.
REPORT_YEARS = range(2021, 2027)
LOCAL_ZONE = "+05:30"

# Required columns for incoming CSV files, and the error column added to reject files.
CSV_COLUMNS = (
    "event_id",
    "latitude",
    "longitude",
    "timestamp",
    "radiance",
    "flash_type",
    "quality_flag",
)
ERRORS_COLUMN = "_errors"

# Table column names corresponding to CSV_COLUMNS.
FEED_FIELDS = (
    "event_id",
    "latitude",
    "longitude",
    "strike_time",
    "radiance",
    "flash_type",
    "quality_flag",
)

# Storage types for coordinates and radiance, and the smallest magnitudes that overflow them after rounding.
COORDINATE_TYPE = "decimal(9,6)"
RADIANCE_TYPE = "decimal(10,4)"
COORDINATE_OVERFLOW = 999.9999995
RADIANCE_OVERFLOW = 999_999.99995

# A point has longitude x and latitude y. A shape nests polygons, rings and points, with each shell before its holes.
POINT_TYPE = "struct<x:double,y:double>"
SHAPE_TYPE = f"array<array<array<{POINT_TYPE}>>>"
