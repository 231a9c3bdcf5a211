"""Write the latest rejects for each input file to ``<reject path>/file_name=<name>/rejects-<part>.csv``."""

from urllib.parse import unquote

from pyspark.sql import DataFrame

from boltgrid.sources.files import for_each_file
from boltgrid.sources.outputs import OutputFolder

_ENTRY_PREFIX = "file_name="


def replace_reject_files(
    path: str, loaded_files: DataFrame, reject_lines: DataFrame | None
) -> None:
    """Replace the rejects of ``loaded_files`` with ``reject_lines``, even if empty. Other files keep their rejects.

    Each input file has its own columns, so lines are written as text and the output is then renamed to CSV. The
    operation is idempotent, so it runs before the ingest commits.
    """
    output = OutputFolder(loaded_files.sparkSession, path)
    staging_dir = output.drafts / "written"
    if reject_lines is not None:
        sorted_lines = reject_lines.sortWithinPartitions(
            "file_name", "part", "line_id"
        ).drop("line_id")
        sorted_lines.write.partitionBy("file_name", "part").text(str(staging_dir))

    if existing_entries := {
        unquote(entry.removeprefix(_ENTRY_PREFIX)): entry
        for entry in output.path.names(_ENTRY_PREFIX)
    }:
        file_names = loaded_files.select("file_name").toLocalIterator()
        for_each_file(
            output.supersede,
            (
                existing_entries[name]
                for (name,) in file_names
                if name in existing_entries
            ),
        )

    def publish(entry: str) -> None:
        for part_dir in (staging_dir / entry).names("part="):
            (text_file,) = (staging_dir / entry / part_dir).names("part-")
            csv_file = f"rejects-{int(part_dir.removeprefix('part=')):05d}.csv"
            (staging_dir / entry / part_dir / text_file).move_to(
                output.drafts / entry / csv_file
            )
        output.publish(entry)

    for_each_file(publish, staging_dir.names(_ENTRY_PREFIX))
