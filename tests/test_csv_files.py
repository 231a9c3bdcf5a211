"""Tests for reading and ingesting CSV files on disk. Malformed lines are synthetic test data."""

import csv
import gzip
import io
import random
from threading import Barrier

import pytest

from boltgrid.operators import csv_records, quoted_lines
from boltgrid.plans.csv_ingest import LEDGER, ingest_csv, ledger_totals
from boltgrid.plans.export import export_csv, read_export
from boltgrid.queries.common import OBSERVATION_COLUMNS
from boltgrid.session import session_setting
from boltgrid.sources.csv_files import open_records, scan_text
from boltgrid.sources.outputs import OutputFolder
from boltgrid.tables import STRIKES
from tests.comparison import assert_same_rows
from tests.rows import HEADER, csv_record, read_csv_rows, make_input_df, strike


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "in box"
    folder.mkdir()
    return folder


def read_reject_parts(folder, file_name):
    parts = sorted(folder.glob(f"file_name={file_name}/*.csv"))
    return [
        list(csv.reader(io.StringIO(part.read_bytes().decode(), newline="")))
        for part in parts
    ]


def collect_records(spark, path, block_bytes):
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", str(block_bytes)):
        with open_records(scan_text(spark, str(path))) as (_, records_df):
            return sorted(records_df.collect())


def test_preserves_line_numbers_boms_and_file_names_across_splits(spark, inbox):
    many_lines = [f"line {i} é" for i in range(3000)]
    (inbox / "sub").mkdir()
    (inbox / "sub" / "a+b %41.csv").write_bytes(
        ("\N{BOM}" + "\r\n".join(many_lines) + "\r\n").encode()
    )
    (inbox / "unended").write_bytes("\N{BOM}one\n\nthree".encode())
    (inbox / "plain.txt").write_bytes(b"one\ntwo")
    (inbox / "packed.csv.gz").write_bytes(gzip.compress("\n".join(many_lines).encode()))
    (inbox / "_unfinished.csv").write_bytes(b"not yet")
    (inbox / "cut.csv.parts").mkdir()
    for name, content in {
        "part-10": "last",
        "part-0": "",
        "part-1": "one\ntwo\n",
        "part-9": "\N{BOM}three\n",
    }.items():
        (inbox / "cut.csv.parts" / name).write_text(content)
    actual = collect_records(spark, inbox, block_bytes=4096)
    expected = {
        "cut.csv": ["one", "two", "\N{BOM}three", "last"],
        "packed.csv.gz": many_lines,
        "plain.txt": ["one", "two"],
        "sub/a+b %41.csv": ["\N{BOM}" + many_lines[0], *many_lines[1:]],
        "unended": ["\N{BOM}one", "", "three"],
    }
    assert actual == [
        (name, i, text)
        for name, lines in expected.items()
        for i, text in enumerate(lines, 1)
    ]


def test_file_name_is_not_recomputed_per_line(spark, inbox, capsys):
    (inbox / "a b.csv").write_text('1,"two\nlines"\n2,plain')
    with open_records(scan_text(spark, str(inbox))) as (_, records_df):
        records_df.explain("formatted")
        assert sorted(records_df.collect()) == [
            ("a b.csv", 1, '1,"two\nlines"'),
            ("a b.csv", 3, "2,plain"),
        ]
    plan = capsys.readouterr().out
    assert "Scan text" in plan and "regexp_replace" not in plan


def test_publishes_per_file_rejects_concurrently(
    spark, store, inbox, tmp_path, monkeypatch
):
    barrier = Barrier(2, timeout=30)
    original_publish = OutputFolder.publish

    def publish_after_barrier(output, name):
        barrier.wait()
        original_publish(output, name)

    monkeypatch.setattr(OutputFolder, "publish", publish_after_barrier)
    for name in "ab":
        (inbox / name).write_text(f"{HEADER}\n{name}1")
    ingest_csv(spark, str(inbox), str(store.root), str(tmp_path / "rejects"))
    assert sorted(row["event_id"] for row in read_csv_rows(tmp_path / "rejects")) == [
        "a1",
        "b1",
    ]


def test_resolves_headers_and_writes_rejects_per_file(spark, store, inbox, tmp_path):
    reordered_header = (
        "note,quality_flag,flash_type,radiance,timestamp,longitude,latitude,event_id"
    )
    (inbox / "a.csv").write_text(f"{HEADER}\n{csv_record(1)}\n\n{csv_record(2)}\n")
    (inbox / "b.txt").write_text(
        f'{reordered_header}\nx,0,IC,5,2021-01-01,70,7,2\n" a,""b"" ",0,"i,c",5,2021-01-01,70,7,3,9\nz\n'
    )
    (inbox / "c.csv").write_text(
        f"{HEADER.replace('radiance', 'Radiance')}\n{csv_record(4)}\n"
    )
    (inbox / "d.csv").write_text(HEADER)
    original_contents = {file: file.read_bytes() for file in inbox.iterdir()}
    reject_dir = tmp_path / "rejects"

    def run_ingest():
        ledger_df = ingest_csv(spark, str(inbox), str(store.root), str(reject_dir))
        return sorted(ledger_df.drop("first_time", "last_time", "version").collect())

    assert run_ingest() == [
        ("a.csv", "loaded", 2, 2, 0, 0, ""),
        ("b.txt", "loaded", 3, 0, 1, 2, ""),
        ("c.csv", "refused", 0, 0, 0, 0, "radiance"),
        ("d.csv", "loaded", 0, 0, 0, 0, ""),
    ]
    assert [folder.name for folder in reject_dir.iterdir()] == ["file_name=b.txt"]
    assert read_reject_parts(reject_dir, "b.txt") == [
        [
            [*reordered_header.split(","), "_errors"],
            [
                ' a,"b" ',
                "0",
                "i,c",
                "5",
                "2021-01-01",
                "70",
                "7",
                "3",
                "invalid flash_type: I,C",
                "9",
            ],
            ["z", *[""] * 7, "invalid lat/lon"],
        ]
    ]
    assert [row.inserted for row in run_ingest()] == [0, 0, 0, 0]
    df = store.read(STRIKES).select(
        "event_id", "file_name", "row_id", "state_id", "geom.x", "intensity_category"
    )
    assert sorted(df.collect()) == [
        (1, "a.csv", 2, None, 78.25, "Medium"),
        (2, "a.csv", 4, None, 78.25, "Medium"),
    ]
    assert {file: file.read_bytes() for file in inbox.iterdir()} == original_contents


def test_splits_large_reject_output_into_parts_with_headers(
    spark, store, inbox, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "_LINES_PER_REJECT_PART", 10)
    (inbox / "long.csv").write_text(
        "\n".join([HEADER, *(csv_record(n, latitude="99") for n in range(25))])
    )
    ingest_csv(
        spark, str(inbox / "long.csv"), str(store.root), str(tmp_path / "rejects")
    )
    parts = read_reject_parts(tmp_path / "rejects", "long.csv")
    assert [part[0][-1] for part in parts] == ["_errors"] * 3
    assert [int(line[0]) for part in parts for line in part[1:]] == list(range(25))


def test_reject_directory_is_configurable_per_run(spark, store, inbox, tmp_path):
    (inbox / "a.csv").write_text(f"{HEADER}\nbroken\n{csv_record(1)}")
    for day in ("monday", "tuesday"):
        ingest_csv(spark, str(inbox), str(store.root), str(tmp_path / day))
        assert len(read_reject_parts(tmp_path / day, "a.csv")) == 1
    assert read_reject_parts(tmp_path / "monday", "a.csv") == read_reject_parts(
        tmp_path / "tuesday", "a.csv"
    )
    totals_df = ledger_totals(store.read(LEDGER), "version").select(
        "version", "inserted", "duplicates", "rejected"
    )
    assert sorted(totals_df.collect()) == [(1, 1, 0, 1), (2, 0, 1, 1)]


def test_quoted_newlines_do_not_split_records(spark, store, inbox, tmp_path):
    lines = [
        f"{HEADER},note",
        csv_record(1) + ',"two\nlines, ""quoted"""',
        csv_record(2) + ',5" of rain',
        csv_record(3),
    ]
    (inbox / "notes.csv").write_bytes("\r\n".join(lines).encode())
    ledger_df = ingest_csv(
        spark, str(inbox), str(store.root), str(tmp_path / "rejects")
    )
    assert ledger_df.select("total", "inserted").collect() == [(3, 3)]


def test_multiline_records_round_trip_across_blocks_and_chunks(
    spark, inbox, monkeypatch
):
    monkeypatch.setattr(quoted_lines, "_CHUNK_BITS", 2)
    rng, expected = random.Random(1), []
    for _ in range(400):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(
            "".join(
                rng.choices(['"', ",", "\n", "\r\n", "a", "\n" * 9], k=rng.randrange(5))
            )
            for _ in range(3)
        )
        expected.append(buffer.getvalue())
    (inbox / "a.csv").write_bytes("".join(expected).encode())
    assert [
        record.line_text + "\r\n"
        for record in collect_records(spark, inbox, block_bytes=1024)
    ] == expected


def test_unclosed_quote_does_not_merge_lines(spark, inbox):
    lines = [
        '1,"stray',
        "2,plain",
        '3,"quoted, well"',
        '4,"two',
        'lines"',
        '5,"stray',
        "6,last",
    ]
    (inbox / "a.csv").write_text("\n".join(lines))
    assert [
        record.line_id for record in collect_records(spark, inbox, block_bytes=20)
    ] == [1, 2, 3, 4, 6, 7]


def test_redelivered_file_overwrites_only_its_rejects_unless_empty(
    spark, store, inbox, tmp_path
):
    def write_and_ingest(**files):
        for name, content in files.items():
            (inbox / f"{name} é%41").write_text(content)
        ledger_df = ingest_csv(
            spark, str(inbox), str(store.root), str(tmp_path / "rejects")
        )
        ids_on_disk = sorted(
            row["event_id"] for row in read_csv_rows(tmp_path / "rejects")
        )
        return [
            row.status for row in ledger_df.orderBy("file_name").collect()
        ], ids_on_disk

    assert write_and_ingest(**{name: f"{HEADER}\n{name}1" for name in "abcd"}) == (
        ["loaded"] * 4,
        ["a1", "b1", "c1", "d1"],
    )
    statuses, rejected_ids = write_and_ingest(
        a=f"{HEADER}\na2", b=f"{HEADER}\n{csv_record(1)}", c=""
    )
    assert (statuses, rejected_ids) == (
        ["loaded", "loaded", "refused", "loaded"],
        ["a2", "c1", "d1"],
    )
    assert len(list(tmp_path.glob("rejects.history/*/superseded/*/*.csv"))) == 3


def test_invalid_paths_fail_before_any_write(spark, store, inbox, tmp_path):
    with pytest.raises(FileNotFoundError):
        ingest_csv(
            spark, str(tmp_path / "absent"), str(store.root), str(tmp_path / "rejects")
        )
    with pytest.raises(ValueError, match="outside the input"):
        ingest_csv(spark, str(inbox), str(store.root), str(inbox / "rejects"))
    assert list(tmp_path.rglob("*")) == [inbox]


def test_export_overwrites_previous_output_and_round_trips(spark, store, tmp_path):
    rows = [
        strike(-5, 68, 6.5, "1969-12-31T23:59:59.000001", 0),
        strike(2**63 - 1, 97.499999, 35.000001, radiance=0.0001),
    ]
    strikes_df = make_input_df(spark, "strikes", rows)
    path = str(tmp_path / "export")
    export_csv(make_input_df(spark, "strikes", [strike(9)]), path)
    export_csv(strikes_df, path)
    ingest_csv(spark, path, str(store.root), str(tmp_path / "rejects"))
    archived_rows = read_csv_rows(tmp_path / "export.history")
    assert read_export(spark, path).count() == 2 and [
        row["event_id"] for row in archived_rows
    ] == ["9"]
    assert_same_rows(
        store.read(STRIKES).select(*OBSERVATION_COLUMNS, "geom"),
        strikes_df.select(*OBSERVATION_COLUMNS, "geom"),
    )
