"""Output directories that users and external tools read directly, so they must not contain stale data."""

from collections.abc import Collection
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession

from boltgrid.sources.files import SharedPath


class OutputFolder:
    """A per-run handle for replacing entries in an output directory.

    Nothing is deleted. Each run stages its entries under the sibling directory ``<path>.history/<run>`` and archives
    superseded entries there. Entries are swapped by renaming, so readers never see a partial write.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = SharedPath(spark, SharedPath(spark, path).qualified())
        run_dir = (
            SharedPath(spark, f"{self.path}.history")
            / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
        )
        self.drafts = run_dir / "drafts"
        self._superseded = run_dir / "superseded"

    def publish(self, name: str) -> None:
        """Replace the entry ``name`` with its staged version."""
        self.supersede(name)
        (self.drafts / name).move_to(self.path / name)

    def supersede(self, name: str) -> None:
        """Archive the entry ``name`` to the history directory, if it exists."""
        if (self.path / name).exists():
            (self.path / name).move_to(self._superseded / name)

    def keep_only(self, name: str, active_paths: Collection[str]) -> None:
        """Archive the load and partition directories of the table entry ``name`` that are not in ``active_paths``."""
        active_dirs = set(active_paths)
        parent_dirs = {path.rpartition("/")[0] for path in active_paths}

        def archive_stale_dirs(directory: str) -> None:
            for child in (
                f"{directory}/{entry}"
                for entry in (self.path / directory).names()
                if "=" in entry
            ):
                if str(self.path / child) in parent_dirs:
                    archive_stale_dirs(child)
                elif str(self.path / child) not in active_dirs:
                    self.supersede(child)

        archive_stale_dirs(name)
