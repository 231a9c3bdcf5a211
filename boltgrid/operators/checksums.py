"""Compare table contents by checksum, scanning each table once without shuffling its rows."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class RewriteError(RuntimeError):
    """Raised when a rewritten table does not match its source rows. The job publishes nothing."""


class Checksum(NamedTuple):
    """A row count and an order-independent sum of row hashes."""

    rows: int
    total: int


def checksum(df: DataFrame, column_types: Mapping[str, str]) -> Checksum:
    """Compute a checksum over the given columns, casting each to its specified type."""
    values = [F.col(f"`{name}`").cast(dtype) for name, dtype in column_types.items()]
    row_count, hash_sum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*values).cast("decimal(20,0)"))
    ).first()
    return Checksum(row_count, int(hash_sum or 0) % 2**64)


def require_same_rows(table_name: str, expected: Checksum, actual: Checksum) -> None:
    """Raise :class:`RewriteError` if the table's actual checksum differs from the expected one."""
    if actual != expected:
        raise RewriteError(f"{table_name}: expected {expected}, found {actual}")
