"""Tests for feed ingestion: outcomes, idempotency, failure recovery and replay. Invalid rows are synthetic."""

import pytest
from pyspark.sql import functions as F

from boltgrid.functions.times import timestamp_literal
from boltgrid.operators.dedup import prune_id_bitmap
from boltgrid.operators.validation import MissingColumnsError
from boltgrid.plans import ingest
from boltgrid.plans.ingest import IngestCounts, IngestOptions
from boltgrid.plans.load import bulk_load, import_tables
from boltgrid.plans.repair import replay_swapped
from boltgrid.sources.store import Store
from boltgrid.tables import STORED_IDS, STRIKES
from tests.comparison import assert_same_rows
from tests.plans import get_scan_metric
from tests.rows import (
    parse_timestamp,
    backfill_row,
    read_csv_rows,
    feed_row,
    make_input_df,
    strike,
)

FEED = [
    feed_row(1, event_id="+0100", strike_time="2026-01-01"),
    feed_row(2, event_id="7", radiance="dim"),
    feed_row(3, event_id="7", radiance="1"),
    feed_row(4, event_id="8", strike_time="1970-01-01"),
    feed_row(5, event_id=" 7", radiance="2"),
    feed_row(6, event_id="100", flash_type=" x,y ", remark='say "hi"\\'),
]


@pytest.fixture
def seeded(spark, store):
    import_tables(store, make_input_df(spark, "strikes", [strike(100), strike(100)]))
    return store


def stored(store):
    return sorted(
        (row.event_id, float(row.radiance)) for row in store.read(STRIKES).collect()
    )


def get_rejected_ids(store):
    return sorted(row.row_id for row in store.read("feed_rejects").collect())


def test_deduplication_prefers_existing_then_first_valid_row_and_is_idempotent(
    spark, seeded
):
    feed_df = make_input_df(spark, "strike_feed", FEED)
    files_before = set(seeded.read(STRIKES).inputFiles())
    counts = ingest.ingest_feed(
        seeded, feed_df, IngestOptions(loaded_at=parse_timestamp("2027-01-01"))
    )
    assert counts == IngestCounts(total=6, inserted=2, duplicates=2, rejected=2)
    assert stored(seeded) == [(7, 1.0), (8, 75.5), (100, 75.5), (100, 75.5)]

    first_run_df = seeded.read(STRIKES)
    assert files_before < set(first_run_df.inputFiles())
    assert (
        first_run_df.filter(
            F.col("created_at") == timestamp_literal(parse_timestamp("2027-01-01"))
        ).count()
        == 2
    )
    assert ingest.ingest_feed(seeded, feed_df) == IngestCounts(6, 0, 4, 2)
    assert_same_rows(seeded.read(STRIKES), first_run_df)
    assert get_rejected_ids(seeded) == [2, 6]


def test_stored_ids_stay_in_sync_across_ingest_bulk_load_and_import(spark, seeded):
    def ingest_and_count_inserts(*event_ids):
        return ingest.ingest_feed(
            seeded, make_input_df(spark, "strike_feed", map(feed_row, event_ids))
        ).inserted

    assert ingest_and_count_inserts(100, 36, 164, -28) == 3
    bulk_load(seeded, make_input_df(spark, "strike_backfill", [backfill_row(127)]))
    assert ingest_and_count_inserts(100, -28, 127, 128) == 1
    import_tables(seeded, make_input_df(spark, "strikes", [strike(5)]))
    assert ingest_and_count_inserts(100, 5) == 1
    assert [event_id for event_id, _ in stored(seeded)] == [5, 100]


def test_missing_column_fails_before_any_write(spark, store):
    with pytest.raises(MissingColumnsError):
        ingest.ingest_feed(
            store, make_input_df(spark, "strike_feed", FEED).drop("quality_flag")
        )
    assert not store.root.exists()


def test_resumes_after_batch_failure_without_data_loss_or_duplicates(
    spark, seeded, monkeypatch
):
    feed_df = make_input_df(spark, "strike_feed", FEED)
    original_quarantine = ingest.quarantine
    calls = []

    def fail_after_second_write(*args):
        original_quarantine(*args)
        calls.append(args)
        if len(calls) == 2:
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(ingest, "quarantine", fail_after_second_write)
        ingest.ingest_feed_in_batches(seeded, feed_df, batches=2)
    assert (stored(seeded)[:-2], get_rejected_ids(seeded)) == ([(7, 1.0)], [2])
    assert (
        ingest.reconcile_feed(seeded.current(), feed_df)
        .filter("outcome = 'lost'")
        .first()
        .row_id
        == 4
    )

    reopened_store = Store(spark, str(seeded.root))
    assert ingest.ingest_feed_in_batches(reopened_store, feed_df, batches=1) == [
        IngestCounts(3, 1, 1, 1)
    ]
    assert ingest.ingest_feed_in_batches(reopened_store, feed_df, batches=4) == []
    assert (stored(reopened_store)[:-2], get_rejected_ids(reopened_store)) == (
        [(7, 1.0), (8, 75.5)],
        [2, 6],
    )


def test_rejects_are_written_as_standard_csv_and_cleared_by_valid_feed(
    spark, store, tmp_path
):
    options = IngestOptions(reject_path=str(tmp_path / "rejects"))
    ingest.validate_feed(store, make_input_df(spark, "strike_feed", FEED[2:]), options)
    (row,) = read_csv_rows(tmp_path / "rejects")
    assert (row["flash_type"], row["remark"]) == (" x,y ", 'say "hi"\\')
    assert list(row.items())[-1] == ("_errors", "invalid flash_type: X,Y")

    ingest.validate_feed(store, make_input_df(spark, "strike_feed", FEED[:1]), options)
    assert not store.current().has(options.quarantine)
    assert not any(path.is_file() for path in (tmp_path / "rejects").rglob("*"))
    assert read_csv_rows(tmp_path / "rejects.history") == [row]


def test_feed_overwrites_only_its_own_rejects(spark, store, tmp_path):
    def ingest_and_get_rejects(radiance, feed_id=None):
        options = IngestOptions(feed_id=feed_id, reject_path=str(tmp_path / "rejects"))
        ingest.ingest_feed(
            store,
            make_input_df(spark, "strike_feed", [feed_row(1, radiance=radiance)]),
            options,
        )
        csv_radiances = sorted(
            row["radiance"] for row in read_csv_rows(tmp_path / "rejects")
        )
        assert csv_radiances == sorted(
            row.radiance for row in store.read("feed_rejects").collect()
        )
        return csv_radiances

    assert [ingest_and_get_rejects(radiance) for radiance in "aba"] == [
        ["a"],
        ["a", "b"],
        ["a", "b"],
    ]
    assert [ingest_and_get_rejects(radiance, "monday") for radiance in "cd1"] == [
        ["a", "b", "c"],
        ["a", "b", "d"],
        ["a", "b"],
    ]


def test_feeds_with_different_schemas_share_quarantine_and_replay_separately(
    spark, store
):
    swapped_df = make_input_df(
        spark,
        "strike_feed",
        [feed_row(1, latitude="78.25", longitude="20.5", remark="first")],
    )
    for feed_df in (
        swapped_df,
        swapped_df.drop("remark"),
        swapped_df.withColumn("sensor", F.lit("third")),
    ):
        ingest.ingest_feed(store, feed_df)
    rejects_df = store.read("feed_rejects")
    assert sorted(rejects_df.select("remark", "sensor").collect()) == [
        ("", ""),
        ("first", ""),
        ("first", "third"),
    ]
    assert sorted(row.outcome for row in replay_swapped(store).collect()) == [
        "duplicate",
        "duplicate",
        "inserted",
    ]


@pytest.mark.parametrize("stop_after", [None, 1])
def test_second_feed_with_overlapping_row_ids_is_fully_loaded(spark, store, stop_after):
    first_df = make_input_df(spark, "strike_feed", map(feed_row, (1, 2, 3)))
    second_df = make_input_df(
        spark,
        "strike_feed",
        [feed_row(row_id, event_id=f"1{row_id}") for row_id in (1, 2, 3, 4)],
    )
    ingest.ingest_feed_in_batches(store, first_df, batches=2, stop_after=stop_after)
    assert ingest.ingest_feed_in_batches(store, second_df, batches=1) == [
        IngestCounts(4, 4, 0, 0)
    ]
    ingest.ingest_feed_in_batches(store, first_df, batches=1)
    assert [event_id for event_id, _ in stored(store)] == [1, 2, 3, 11, 12, 13, 14]


def test_prunes_id_bitmap_partitions_to_batch_id_ranges(spark, store):
    ids = [-(2**63), -(2**45), -7, 7, 2**30, 2**31, 2**45, 10**18, 2**63 - 1]
    import_tables(store, make_input_df(spark, "strikes", map(strike, ids)))
    feed_df = make_input_df(spark, "strike_feed", map(feed_row, [*ids, -8, 2**63 - 2]))
    assert ingest.ingest_feed(store, feed_df) == IngestCounts(11, 2, 9, 0)
    for batch_ids in ([8], [-7, 2**63 - 1], ids):
        bitmap_df = prune_id_bitmap(
            store.read(STORED_IDS),
            make_input_df(spark, "strikes", map(strike, batch_ids)),
        )
        assert get_scan_metric(bitmap_df, "numPartitions") == len(batch_ids)


def test_replay_inserts_swapped_rows_once_and_preserves_other_rejects(spark, seeded):
    swapped = {"latitude": "78.25", "longitude": "20.5"}
    rows = [
        feed_row(1, **swapped),
        feed_row(2, event_id="100", **swapped),
        feed_row(3, flash_type="?", **swapped),
    ]
    ingest.ingest_feed(seeded, make_input_df(spark, "strike_feed", rows))
    assert sorted(replay_swapped(seeded).select("row_id", "outcome").collect()) == [
        (1, "inserted"),
        (2, "duplicate"),
    ]
    assert replay_swapped(seeded).isEmpty()
    assert [event_id for event_id, _ in stored(seeded)] == [1, 100, 100]
    assert seeded.read("feed_rejects").select("row_id", "latitude").collect() == [
        (3, "78.25")
    ]
