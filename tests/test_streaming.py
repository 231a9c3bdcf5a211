"""Tests for stream recovery, idempotent batch replay and late-arriving strikes. Invalid rows are synthetic."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from boltgrid.functions.parsing import format_timestamp
from boltgrid.plans import ingest
from boltgrid.plans.csv_ingest import LEDGER
from boltgrid.sources.dataset import INPUT_SCHEMAS
from boltgrid.sources.store import Store
from boltgrid.streaming import monitors
from boltgrid.streaming.ingest import start_feed_ingest, start_folder_ingest
from boltgrid.tables import STRIKES
from tests.rows import HEADER, csv_record, feed_row, make_input_df, strike

_IGNORE_CHECKPOINTS = shutil.ignore_patterns("_streams")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that appends rows to a source directory and returns a streaming DataFrame over it."""

    def append_rows(table, rows):
        make_input_df(spark, table, rows).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "inbox")
        )
        return spark.readStream.schema(INPUT_SCHEMAS[table]).parquet(
            str(tmp_path / "inbox")
        )

    return append_rows


def remove_checkpoint_commit(tmp_path, batch_id):
    """Delete a batch's checkpoint commit to simulate a crash right after the store commits, forcing a replay."""
    (commits_dir,) = tmp_path.glob("store/_streams/*/commits")
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        (commits_dir / name).unlink()


def test_failed_batch_is_retried_and_replay_is_idempotent(
    store, deliver, tmp_path, monkeypatch
):
    start_feed_ingest(
        deliver("strike_feed", [feed_row(1), feed_row(2, radiance="")]), store
    ).awaitTermination()
    remove_checkpoint_commit(tmp_path, 0)
    feed_df = deliver(
        "strike_feed",
        [
            feed_row(3, event_id="1", strike_time="1999-01-01"),
            feed_row(4),
            feed_row(5, radiance=""),
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ingest, "quarantine", None)
        start_feed_ingest(feed_df, store).awaitTermination()
    assert store.read(STRIKES).count() == 1

    start_feed_ingest(feed_df, store).awaitTermination()
    assert sorted(store.read(STRIKES).select("event_id", "row_id").collect()) == [
        (1, 1),
        (4, 4),
    ]
    assert sorted(row.row_id for row in store.read("feed_rejects").collect()) == [2, 5]
    counts = [
        [entry[name] for name in ("total", "inserted", "duplicates", "rejected")]
        for entry in store.history()
    ]
    assert counts == [[2, 1, 0, 1], [3, 1, 1, 1]]


def test_stream_ingests_new_rows_after_checkpoint_loss(store, deliver, tmp_path):
    start_feed_ingest(deliver("strike_feed", [feed_row(1)]), store).awaitTermination()
    restored_store = Store(
        store.spark,
        shutil.copytree(
            str(store.root), tmp_path / "restored", ignore=_IGNORE_CHECKPOINTS
        ),
    )
    start_feed_ingest(
        deliver("strike_feed", [feed_row(2)]), restored_store
    ).awaitTermination()
    assert sorted(row.event_id for row in restored_store.read(STRIKES).collect()) == [
        1,
        2,
    ]


def test_folder_ingest_records_each_file_in_ledger_exactly_once(store, tmp_path):
    landing_dir = tmp_path / "drop"
    landing_dir.mkdir()

    def run_ingest():
        start_folder_ingest(
            store, str(landing_dir), str(tmp_path / "rejects")
        ).awaitTermination()
        return sorted(
            store.read(LEDGER)
            .select("file_name", "status", "inserted", "duplicates")
            .collect()
        )

    assert run_ingest() == []
    (landing_dir / "m.csv").write_text(f"{HEADER}\n{csv_record(1)}")
    (landing_dir / "n.csv").write_text("id,when\n1,now")
    first_batch_entries = run_ingest()
    assert first_batch_entries == [
        ("m.csv", "loaded", 1, 0),
        ("n.csv", "refused", 0, 0),
    ]
    remove_checkpoint_commit(tmp_path, 0)
    (landing_dir / "a.csv").write_text(
        f"note,{HEADER}\nx,{csv_record(1)}\ny,{csv_record(2)}"
    )
    assert run_ingest() == [("a.csv", "loaded", 1, 1), *first_batch_entries]
    (landing_dir / "y z.csv").touch()
    assert run_ingest()[3:] == [("y z.csv", "refused", 0, 0)]
    (landing_dir / "z.csv").write_text(
        f'{HEADER},note\n{csv_record(3)},"two\n{csv_record(4)},lines"'
    )
    assert run_ingest()[3:] == [("y z.csv", "refused", 0, 0), ("z.csv", "loaded", 1, 0)]


def test_live_map_counts_late_strike_without_replacing_latest_event(
    store, deliver, tmp_path
):
    first_batch = [strike(1, radiance=None), strike(1, radiance=3), strike(2, x=70)]
    monitors.start_live_map(deliver("strikes", first_batch), store).awaitTermination()
    remove_checkpoint_commit(tmp_path, 0)
    monitors.start_live_map(
        deliver("strikes", [strike(9, time="2001-01-01")]), store
    ).awaitTermination()
    cells_df = store.read(monitors.LIVE_MAP).select(
        "cell_x", "total_strikes", "last_event_id", "last_radiance"
    )
    assert sorted(cells_df.collect()) == [(280, 1, 2, 75.5), (320, 3, 1, 3)]


def test_late_strike_merges_alerts_across_year_boundary(spark, store, deliver):
    sites_df = make_input_df(
        spark, "watch_sites", [{"site_id": 1, "x": 80.0, "y": 20.0, "radius_deg": 0.1}]
    )

    def ingest_and_get_alerts(*times):
        monitors.start_site_alerts(
            deliver("strikes", [strike(time=time) for time in times]), sites_df, store
        ).awaitTermination()
        time_cols = (
            F.substring(format_timestamp(F.col(name)), 12, 5)
            for name in ("alert_start", "all_clear")
        )
        return (
            store.read(monitors.SITE_ALERTS)
            .orderBy("alert_start")
            .select(*time_cols, "total_strikes")
            .collect()
        )

    assert ingest_and_get_alerts("2023-12-31T23:20", "2024-01-01T00:20") == [
        ("23:20", "23:50", 1),
        ("00:20", "00:50", 1),
    ]
    assert ingest_and_get_alerts("2023-12-31T23:50") == [("23:20", "00:50", 3)]


@pytest.mark.parametrize("table", [monitors.SITE_ALERTS, monitors.STATE_WINDOWS])
def test_late_strike_rewrites_only_its_month_partition(spark, store, deliver, table):
    sites_df = make_input_df(
        spark, "watch_sites", [{"site_id": 1, "x": 80.0, "y": 20.0, "radius_deg": 0.1}]
    )
    start_stream, lookup_df, rows_per_strike = {
        monitors.SITE_ALERTS: (monitors.start_site_alerts, sites_df, 1),
        monitors.STATE_WINDOWS: (
            monitors.start_state_windows,
            make_input_df(spark, "states", []),
            4,
        ),
    }[table]

    def ingest_and_get_files(*days):
        start_stream(
            deliver("strikes", [strike(time=f"{day}T12:00") for day in days]),
            lookup_df,
            store,
        ).awaitTermination()
        return set(store.read(table).inputFiles())

    original_files = ingest_and_get_files(
        "2021-01-15", "2021-02-15", "2021-02-20", "2021-03-15", "2024-01-15"
    )
    assert {
        path.split("/")[-2][-6:]
        for path in original_files ^ ingest_and_get_files("2021-02-15")
    } == {"202102"}
    assert dict(store.read(table).groupBy("total_strikes").count().collect()) == {
        1: 4 * rows_per_strike,
        2: rows_per_strike,
    }
