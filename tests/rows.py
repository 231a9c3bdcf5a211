"""Factories for test records and small input tables."""

import csv
from collections.abc import Iterable
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boltgrid.sources.dataset import INPUT_SCHEMAS

HEADER = "event_id,latitude,longitude,timestamp,radiance,flash_type,quality_flag"


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 string into a UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def strike(
    event_id=1, x=80.0, y=20.0, time="2023-06-01T12:00", radiance=75.5, **changes
) -> dict:
    """Build a row for the strikes table, with ``changes`` overriding the defaults."""
    timestamp = parse_timestamp(time) if isinstance(time, str) else time
    return {
        "event_id": event_id,
        "latitude": Decimal(f"{y:.6f}"),
        "longitude": Decimal(f"{x:.6f}"),
        "strike_time": timestamp,
        "radiance": None if radiance is None else Decimal(f"{radiance:.4f}"),
        "flash_type": "CG",
        "quality_flag": 0,
        "geom": {"x": x, "y": y},
        "state_id": None,
        "created_at": timestamp,
        **changes,
    }


def feed_row(row_id: int, **changes) -> dict:
    """Build a valid feed row whose event ID matches ``row_id``, unless overridden by ``changes``."""
    return {
        "row_id": row_id,
        "file_name": "feed.csv",
        "received_at": parse_timestamp("2023-06-02"),
        "event_id": str(row_id),
        "latitude": "20.5",
        "longitude": "78.25",
        "strike_time": "2023-06-01 12:00:00",
        "radiance": "75.5",
        "flash_type": "CG",
        "quality_flag": "0",
        "remark": None,
        **changes,
    }


def backfill_row(row_id: int, **changes) -> dict:
    """Build a typed backfill row that satisfies every constraint, unless overridden by ``changes``."""
    return {
        "row_id": row_id,
        "event_id": row_id,
        "latitude": 20.5,
        "longitude": 78.25,
        "strike_time": parse_timestamp("2023-06-01"),
        "radiance": 75.5,
        "flash_type": "CG",
        "quality_flag": 0,
        "point_text": "SRID=4326;POINT(78.25 20.5)",
        "state_id": None,
        **changes,
    }


def csv_record(event_id, latitude="20.5", time="2023-06-01 12:00:00") -> str:
    """Build a CSV line matching the columns in ``HEADER``."""
    return f"{event_id},{latitude},78.25,{time},75.5,CG,0"


def read_csv_rows(directory: Path) -> list[dict]:
    """Read all CSV files under a directory recursively with ``csv.DictReader``."""
    return [
        row
        for file in directory.rglob("*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def box(west: float, south: float, east: float, north: float) -> list[tuple]:
    """Build a closed rectangular ring from a bounding box."""
    return [(west, south), (east, south), (east, north), (west, north), (west, south)]


def state(
    state_id: int, *polygons: list[list[tuple]], name: str | None = None, **changes
) -> dict:
    """Build a state row from polygons, each a list of rings. The geometry is null if none are given."""
    geometry = [
        [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in rings]
        for rings in polygons
    ]
    return {
        "state_id": state_id,
        "state_name": name or f"State {state_id}",
        "state_code": f"S{state_id}",
        "region": "North",
        "geom": geometry or None,
        **changes,
    }


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Requires an active SparkSession."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
    )


def make_input_df(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(
        make_arrow_table(name, rows), StructType.fromDDL(INPUT_SCHEMAS[name])
    )


def write_tables(directory: Path, **tables: Iterable[dict]) -> str:
    """Write every input table as Parquet and return the directory path. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), directory / f"{name}.parquet"
        )
    return str(directory)
