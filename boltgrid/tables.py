"""Definitions of the base and derived tables in a strike store."""

from dataclasses import dataclass, replace

from boltgrid.domain import COORDINATE_TYPE, POINT_TYPE, RADIANCE_TYPE, SHAPE_TYPE
from boltgrid.functions.measures import CATEGORY_COUNTS
from boltgrid.sources.store import Table


@dataclass(frozen=True)
class LayoutGranularity:
    """Row limits for a sorted table. Data skipping works per file, row group and page, so one setting fits any size.

    Each task sorts at most about ``rows_per_sort`` rows, which bounds its memory use and its output files.
    """

    rows_per_file: int = 8_000_000
    rows_per_group: int = 1_000_000
    rows_per_page: int = 1_000
    rows_per_sort: int = 1_000_000

    def ranges(self, row_count: int) -> int:
        """Return the number of range partitions for ``row_count`` rows, each sorted and written by one task."""
        return row_count // min(self.rows_per_file, self.rows_per_sort) + 1

    def parquet_options(self) -> dict[str, int]:
        """Return the Parquet writer options."""
        return {
            "parquet.block.row.count.limit": self.rows_per_group,
            "parquet.page.row.count.limit": self.rows_per_page,
        }


_EVENT_COLUMNS = {
    "event_id": "bigint",
    "latitude": COORDINATE_TYPE,
    "longitude": COORDINATE_TYPE,
    "strike_time": "timestamp",
    "radiance": RADIANCE_TYPE,
    "flash_type": "string",
    "intensity_category": "string",
    "quality_flag": "smallint",
    "geom": POINT_TYPE,
}

STATES = Table(
    "states",
    {
        "state_id": "bigint",
        "state_name": "string",
        "state_code": "string",
        "region": "string",
        "geom": SHAPE_TYPE,
    },
)

# file_name and row_id record each row's lineage, and are null when the source is unknown.
STRIKES = Table(
    "strikes",
    {
        **_EVENT_COLUMNS,
        "state_id": "bigint",
        "created_at": "timestamp",
        "file_name": "string",
        "row_id": "bigint",
        "strike_year": "int",
    },
    partition_by=("strike_year",),
    sort_by=("strike_time", "state_id"),
)

MASTER = Table(
    "master",
    {
        **_EVENT_COLUMNS,
        "state_name": "string",
        "region": "string",
        "state_id": "bigint",
        "created_at": "timestamp",
        "strike_year": "int",
    },
    partition_by=("strike_year",),
    sort_by=("state_name", "strike_time"),
    options=LayoutGranularity().parquet_options(),
)

# A spatially clustered copy of the strikes table for map viewport queries.
STRIKES_BY_LOCATION = Table(
    "strikes_by_location",
    STRIKES.columns,
    STRIKES.partition_by,
    ("curve_position",),
    options=LayoutGranularity().parquet_options(),
)

# radiance_sum and radiance_count let late strikes be merged into the mean exactly. Months are yyyyMM, e.g. 202307.
DAILY_SUMMARY = Table(
    "daily_summary",
    {
        "strike_date": "date",
        "state_name": "string",
        "region": "string",
        "total_strikes": "bigint",
        "avg_radiance": "double",
        "max_radiance": RADIANCE_TYPE,
        **dict.fromkeys(CATEGORY_COUNTS, "bigint"),
        "radiance_sum": "decimal(30,4)",
        "radiance_count": "bigint",
        "strike_year": "int",
        "strike_month": "int",
    },
    partition_by=("strike_month",),
    sort_by=("strike_date", "state_name"),
)

# Bitmap of stored event IDs, with 64 consecutive IDs per word. Combine rows for the same word with bitwise OR.
STORED_IDS = Table(
    "stored_ids",
    {"word": "bigint", "bits": "bigint", "id_range": "int"},
    ("id_range",),
    ("word",),
)
ARCHIVED_IDS = replace(STORED_IDS, name="archived_ids")

BASE_TABLES = (STATES, STRIKES)
DERIVED_TABLES = (MASTER, DAILY_SUMMARY)
