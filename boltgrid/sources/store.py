"""A table store with atomic commits and snapshot isolation.

Plain Parquet does not support updates, and overwriting a directory is not atomic. Every write therefore goes to a new
directory, and a numbered JSON commit record under ``_commits`` lists each table's directories. Creating the next record
commits all of a job's tables atomically. A job that stops before committing changes nothing, and a reader keeps the
snapshot it opened. Data is never deleted here; :meth:`Store.retired_folders` lists what can be vacuumed.

A store supports one writer at a time. On a commit conflict, the later writer fails instead of overwriting the other.
"""

import json
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import UTC, datetime
from functools import reduce
from itertools import groupby
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from boltgrid.session import session_setting
from boltgrid.sources import csv_dialect
from boltgrid.sources.files import SharedPath
from boltgrid.sources.scratch import create_scratch_folder

# Each write creates one directory, named like a partition so that Spark can read many of them as one table.
_LOAD_PREFIX = "load="

_WRITE_OPTIONS = {"csv": csv_dialect.WRITE_OPTIONS}
_READ_OPTIONS = {"csv": csv_dialect.READ_OPTIONS}


@dataclass(frozen=True)
class Table:
    """A table's schema and storage layout. New files are written under the store root unless ``location`` is set."""

    name: str
    columns: Mapping[str, str]
    partition_by: Sequence[str] = ()
    sort_by: Sequence[str] = ()
    file_format: str = "parquet"
    location: str | None = None
    options: Mapping[str, int] = field(default_factory=dict)

    @classmethod
    def like(cls, name: str, df: DataFrame, **layout) -> "Table":
        """Create a table definition from a DataFrame's schema."""
        return cls(name, dict(df.dtypes), **layout)


class Snapshot:
    """The tables of a store as of one commit."""

    def __init__(self, root: SharedPath, version: int, commit_record: dict):
        self.spark = root.spark
        self.number = version
        self.progress: dict[str, int] = commit_record.get("progress", {})
        self._root = root
        self._tables: dict[str, dict] = commit_record.get("tables", {})

    def table_names(self) -> list[str]:
        """Return the sorted names of all tables."""
        return sorted(self._tables)

    def has(self, table: Table | str) -> bool:
        """Return whether a table exists."""
        return _name(table) in self._tables

    def definition(self, table: Table | str) -> Table:
        """Return an existing table's stored definition, which a rewrite may have changed since its creation."""
        if not self.has(table):
            raise LookupError(f"no table {_name(table)} in {self._root}")
        return Table(**self._tables[_name(table)]["definition"])

    def paths(self, table: Table | str) -> list[str]:
        """Return a table's data directories, for tools that read them directly."""
        return [str(self._locate(data_dir)) for data_dir in self._folders(table)]

    def read(self, table: Table | str) -> DataFrame:
        """Read all rows of a table."""
        return self._scan(self.definition(table), self._folders(table))

    def position(self, table: Table) -> str:
        """Return a token identifying a table's current contents. It changes with every write."""
        return "".join(self._folders(table)[-1:])

    def read_after(self, table: Table, position: str) -> DataFrame | None:
        """Return the rows appended since a :meth:`position`, or ``None`` if the table has since been rewritten."""
        data_dirs = ["", *self._folders(table)]
        if position not in data_dirs:
            return None
        return self._scan(
            self.definition(table), data_dirs[data_dirs.index(position) + 1 :]
        )

    def made_from(self, table: Table) -> dict[str, str] | None:
        """Return the source table positions that a table was last computed from, if recorded."""
        return self._tables.get(table.name, {}).get("made_from")

    def _folders(self, table: Table | str) -> list[str]:
        return self._tables[_name(table)]["folders"] if self.has(table) else []

    def _locate(self, data_dir: str) -> SharedPath:
        """Resolve a directory. Internal paths are relative so the store can be moved; external ones have a scheme."""
        return (
            SharedPath(self.spark, data_dir)
            if ":/" in data_dir
            else self._root / data_dir
        )

    def _scan(self, table: Table, data_dirs: Sequence[str]) -> DataFrame:
        columns = {
            _quote_identifier(name): dtype for name, dtype in table.columns.items()
        }
        if not data_dirs:
            null_exprs = (
                f"cast(null as {dtype}) as {name}" for name, dtype in columns.items()
            )
            return self.spark.range(0).limit(0).selectExpr(*null_exprs)
        schema = ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
        reader = self.spark.read.format(table.file_format).schema(schema)
        options = _READ_OPTIONS.get(table.file_format, {})
        paths = sorted(str(self._locate(data_dir)) for data_dir in data_dirs)
        scans = [
            reader.load(list(load_paths), basePath=base_path, **options).selectExpr(
                *columns
            )
            for base_path, load_paths in groupby(
                paths, key=lambda path: path.rpartition(f"/{_LOAD_PREFIX}")[0]
            )
        ]
        combined_df = reduce(lambda acc, df: acc.union(df), scans)
        return combined_df.fillna("") if table.file_format == "csv" else combined_df


class Transaction(Snapshot):
    """An uncommitted version of the store. It reads its own writes, which are invisible to others until commit.

    ``progress`` tracks the progress of each resumable job, and ``report`` holds metadata for the commit history.
    Both are committed atomically with the tables.
    """

    def __init__(self, root: SharedPath, version: int, commit_record: dict):
        super().__init__(root, version, commit_record)
        self.report: dict = {}

    def create(self, table: Table) -> None:
        """Create an empty table if it does not exist."""
        if not self.has(table):
            self._point(table, [])

    def drop(self, table: Table | str) -> None:
        """Drop a table if it exists."""
        self._tables.pop(_name(table), None)

    def replace(
        self, table: Table, df: DataFrame, also: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows, read back from storage.

        Extra columns named in ``also`` are written and returned too, but are hidden from readers of the table.
        """
        return self._add(table, [], df, also)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows without modifying existing files, creating the table if needed, and read the new rows back."""
        return self._add(self.layout(table), self._folders(table), df)

    def replace_partitions(
        self,
        table: Table,
        partition_values: Iterable[int | str],
        df: DataFrame,
        also: Sequence[str] = (),
    ) -> DataFrame:
        """Like :meth:`replace`, but overwrite only the given values of the table's first partition column."""
        stored_table = self.layout(table)
        prefix = f"{stored_table.partition_by[0]}="
        partitions = []
        for data_dir in self._folders(table):
            if prefix in data_dir:
                partitions.append(data_dir)
            else:
                partitions += [
                    f"{data_dir}/{name}"
                    for name in self._locate(data_dir).names(prefix)
                ]
        replaced_suffixes = tuple(f"/{prefix}{value}" for value in partition_values)
        retained_dirs = [
            partition
            for partition in partitions
            if not partition.endswith(replaced_suffixes)
        ]
        return self._add(stored_table, retained_dirs, df, also)

    def gather(self, table: Table, threshold_bytes: int) -> int:
        """Compact a table's directories smaller than ``threshold_bytes`` into one, and return how many were compacted.

        This invalidates earlier position tokens for the table.
        """
        stored_table = self.definition(table)
        small_dirs = [
            data_dir
            for data_dir in self._folders(table)
            if self._locate(data_dir).size() < threshold_bytes
        ]
        if len(small_dirs) < 2:
            return 0
        large_dirs = sorted(set(self._folders(table)) - set(small_dirs))
        self._add(
            stored_table,
            large_dirs,
            self._scan(stored_table, small_dirs).hint(
                "rebalance", *stored_table.partition_by
            ),
        )
        return len(small_dirs)

    def record_sources(self, table: Table, sources: Iterable[Table]) -> None:
        """Record the current positions of a table's sources as its lineage. The table's next write clears this."""
        self._tables[table.name]["made_from"] = {
            source.name: self.position(source) for source in sources
        }

    def layout(self, table: Table) -> Table:
        """Return the stored definition, or the given one for a new table. Raises on a schema mismatch."""
        stored_table = self.definition(table) if self.has(table) else table
        if stored_table.columns != table.columns:
            raise ValueError(
                f"table {table.name} is stored with other columns: {stored_table.columns}"
            )
        return replace(stored_table, location=table.location)

    def _point(self, table: Table, data_dirs: list[str]) -> None:
        self._tables[table.name] = {"definition": asdict(table), "folders": data_dirs}

    def _add(
        self,
        table: Table,
        retained_dirs: list[str],
        df: DataFrame,
        also: Sequence[str] = (),
    ) -> DataFrame:
        dtypes = dict(df.dtypes)
        extended_table = replace(
            table, columns={**table.columns, **{name: dtypes[name] for name in also}}
        )
        data_dir = self._write(extended_table, df)
        self._point(table, [*retained_dirs, data_dir])
        return self._scan(extended_table, [data_dir])

    def _write(self, table: Table, df: DataFrame) -> str:
        """Write ``df`` to a new directory without a shuffle, so a skewed partition stays spread across many tasks."""
        base_path = (
            SharedPath(self.spark, table.location).qualified()
            if table.location
            else table.name
        )
        data_dir = f"{base_path}/{_LOAD_PREFIX}v{self.number}-{uuid4().hex[:12]}"
        if table.sort_by:
            df = df.sortWithinPartitions(*table.partition_by, *table.sort_by)
        df = df.selectExpr(
            *(
                f"cast({_quote_identifier(name)} as {dtype}) as {_quote_identifier(name)}"
                for name, dtype in table.columns.items()
            )
        )
        writer = df.write.options(
            **_WRITE_OPTIONS.get(table.file_format, {}), **table.options
        )
        # Spark's default timestamp encoding has no min/max statistics, which time filters need for data skipping.
        with session_setting(
            df.sparkSession, "spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS"
        ):
            writer.save(
                str(self._locate(data_dir)),
                table.file_format,
                partitionBy=list(table.partition_by),
            )
        return data_dir


class Store:
    """A directory of tables that supports multi-table transactions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = SharedPath(spark, str(path))

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Store":
        """Create an empty store in scratch space."""
        return cls(spark, create_scratch_folder(spark, "store"))

    def current(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        version = self._latest_number()
        return Snapshot(self.root, version, self._record(version))

    def read(self, table: Table | str) -> DataFrame:
        """Read all rows of a table from the latest snapshot."""
        return self.current().read(table)

    @contextmanager
    def change(self, action: str) -> Iterator[Transaction]:
        """Open a transaction and commit it atomically if the block exits without an error."""
        latest_version = self._latest_number()
        txn = Transaction(self.root, latest_version + 1, self._record(latest_version))
        yield txn
        commit_record = {
            "action": action,
            "committed_at": datetime.now(UTC).isoformat(),
            "report": txn.report,
            "progress": txn.progress,
            "tables": txn._tables,
        }
        self._record_path(txn.number).create_text(json.dumps(commit_record, indent=1))

    def publish(self, name: str, df: DataFrame, **layout) -> DataFrame:
        """Create or replace the table ``name`` from a DataFrame, and read it back."""
        with self.change(f"publish {name}") as txn:
            return txn.replace(Table.like(name, df, **layout), df)

    def history(self) -> list[dict]:
        """Return each commit's version, action, timestamp and report, oldest first."""
        records = (
            (version, self._record(version))
            for version in range(1, self._latest_number() + 1)
        )
        return [
            {
                "version": version,
                "action": record["action"],
                "committed_at": record["committed_at"],
                **record["report"],
            }
            for version, record in records
        ]

    def register_views(self) -> None:
        """Register each table in the current snapshot as a temporary view for ``spark.sql``."""
        snapshot = self.current()
        for name in snapshot.table_names():
            snapshot.read(name).createOrReplaceTempView(name)

    def retired_folders(self) -> list[str]:
        """List directories the current snapshot does not reference. Safe to delete once no running job needs them."""
        snapshot = self.current()
        referenced = {
            part
            for name in snapshot.table_names()
            for path in snapshot.paths(name)
            for part in path.split("/")
        }
        table_dirs = (
            self.root / name for name in self.root.names() if not name.startswith("_")
        )
        return [
            str(table_dir / load)
            for table_dir in table_dirs
            for load in table_dir.names(_LOAD_PREFIX)
            if load not in referenced
        ]

    def _record_path(self, version: int) -> SharedPath:
        return self.root / "_commits" / f"{version:010d}.json"

    def _record(self, version: int) -> dict:
        return json.loads(self._record_path(version).read_text()) if version else {}

    def _latest_number(self) -> int:
        """Find the latest version. Versions are contiguous, so binary search avoids a long directory listing."""
        upper_bound = 1
        while self._record_path(upper_bound).exists():
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            lo=upper_bound // 2,
            key=lambda n: not self._record_path(n).exists(),
        )


def _name(table: Table | str) -> str:
    return table if isinstance(table, str) else table.name


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"
