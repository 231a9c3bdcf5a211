"""Tests that table layouts enable partition pruning and data skipping."""

import math
from itertools import pairwise
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from boltgrid.functions.times import TimeRange
from boltgrid.operators.checksums import RewriteError
from boltgrid.operators.filters import (
    filter_by_period,
    filter_by_states,
    filter_by_viewport,
    filter_by_flash_types,
    filter_by_intensity,
)
from boltgrid.operators.hilbert import with_curve_position
from boltgrid.plans import layout
from boltgrid.plans.enrich import enrich_states
from boltgrid.plans.ingest import ingest_feed
from boltgrid.plans.load import import_tables
from boltgrid.plans.reports import run_report
from boltgrid.sources.dataset import read_input
from boltgrid.sources.store import Transaction
from boltgrid.tables import MASTER, STRIKES, STRIKES_BY_LOCATION, LayoutGranularity
from tests.comparison import assert_same_rows
from tests.plans import get_scan_metric
from tests.rows import parse_timestamp, feed_row, make_input_df, strike
from tests.synthetic import append_synthetic

SMALL_ROW_GROUPS = LayoutGranularity(rows_per_file=10_000, rows_per_group=200)


@pytest.fixture
def sample(spark, sample_dir):
    return read_input(spark, sample_dir, "strikes")


def count_rows_after_pruning(df, **ranges):
    """Count the rows in Parquet row groups whose min/max statistics overlap all the given ranges."""
    row_count = 0
    for file in df.inputFiles():
        for row_group in pq.read_metadata(urlparse(file).path).to_dict()["row_groups"]:
            stats = {
                column["path_in_schema"].removeprefix("geom."): column["statistics"]
                for column in row_group["columns"]
            }
            if all(
                stats[name]["has_min_max"]
                and stats[name]["min"] <= high
                and stats[name]["max"] >= low
                for name, (low, high) in ranges.items()
            ):
                row_count += row_group["num_rows"]
    return row_count


def count_scanned_partitions(df):
    return get_scan_metric(df, "numPartitions")


def test_time_clustering_prunes_row_groups_and_year_partitions(store, sample):
    layout.cluster_by_time(store, sample.repartition(4), SMALL_ROW_GROUPS)
    df = store.read(STRIKES)
    assert (
        0
        < count_rows_after_pruning(
            df,
            strike_time=(parse_timestamp("2024-07-01"), parse_timestamp("2024-07-08")),
        )
        < 0.03 * df.count()
    )
    assert (
        count_scanned_partitions(
            filter_by_period(df, TimeRange.of("2024-01-01", "2024-03-31"))
        )
        == 1
    )
    assert (
        count_scanned_partitions(
            filter_by_period(
                df, TimeRange.of("2024-01-01", "2024-03-31", "Asia/Kolkata")
            )
        )
        == 2
    )


def test_location_clustering_prunes_row_groups_outside_viewport(store, sample):
    layout.cluster_by_location(store, sample, SMALL_ROW_GROUPS)
    df = store.read(STRIKES_BY_LOCATION)
    match_count = df.filter(
        "geom.x between 87.5 and 88.5 and geom.y between 23.5 and 24.5"
    ).count()
    assert (
        match_count
        <= count_rows_after_pruning(df, x=(87.5, 88.5), y=(23.5, 24.5))
        < 2 * match_count
    )


def test_viewports_and_state_reports_stay_current_and_skip_data_at_default_granularity(
    spark, store, sample_dir
):
    def assert_viewport_is_current():
        viewport_df = filter_by_viewport(
            layout.read_by_location(store.current()), 78, 20, 79, 21
        )
        assert_same_rows(
            viewport_df, filter_by_viewport(store.read(STRIKES), 78, 20, 79, 21)
        )
        assert get_scan_metric(viewport_df, "numOutputRows") < 20_000

    import_tables(store, states=read_input(spark, sample_dir, "states"))
    append_synthetic(store, 300_000)
    layout.cluster_by_location(store)
    initial_files = set(store.read(STRIKES_BY_LOCATION).inputFiles())
    ingest_feed(store, make_input_df(spark, "strike_feed", [feed_row(-1)]))
    assert initial_files < set(store.read(STRIKES_BY_LOCATION).inputFiles())
    append_synthetic(store, 5000)
    assert_viewport_is_current()
    enrich_states(store)
    assert_viewport_is_current()

    points_df = run_report(
        store.current(),
        "map_points",
        TimeRange.of("2023-01-01", "2023-12-31"),
        ["Quorvath"],
    )
    assert count_scanned_partitions(points_df) == 1 and points_df.count() > 0
    assert (
        get_scan_metric(points_df, "numOutputRows")
        < store.read(MASTER).filter("strike_year = 2023").count() / 4
    )


def test_location_clustering_splits_skewed_data_across_tasks(spark, store):
    skewed_df = spark.range(1_200_000).crossJoin(
        make_input_df(spark, "strikes", [strike()]).hint("broadcast")
    )
    layout.cluster_by_location(store, skewed_df.drop("id"))
    row_counts = [
        pq.read_metadata(urlparse(file).path).num_rows
        for file in store.read(STRIKES_BY_LOCATION).inputFiles()
    ]
    assert sum(row_counts) == 1_200_000 and max(row_counts) < 1_000_000


def test_state_name_filter_is_pushed_down_as_state_id(spark, sample, sample_dir):
    filtered_df = filter_by_states(
        sample, read_input(spark, sample_dir, "states"), ["Quorvath"]
    )
    assert (
        "EqualTo(state_id,"
        in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_hilbert_curve_traverses_grid_through_adjacent_cells(spark):
    cells_df = make_input_df(
        spark,
        "strikes",
        [strike(0, 64.25 + x / 2, 0.25 + y / 2) for x in range(64) for y in range(64)],
    )
    path = [
        row.geom
        for row in with_curve_position(cells_df).orderBy("curve_position").collect()
    ]
    assert {math.dist(a, b) for a, b in pairwise(path)} == {0.5}


def test_appends_preserve_intensity_partitioning(spark, store):
    rows = [strike(1, radiance=10), strike(2, radiance=150), strike(3, radiance=None)]
    layout.split_by_intensity(store, make_input_df(spark, "strikes", rows))
    ingest_feed(
        store, make_input_df(spark, "strike_feed", [feed_row(4, radiance="60")])
    )
    high_df = filter_by_intensity(store.read(STRIKES), "High")
    assert (
        high_df.count(),
        count_scanned_partitions(high_df),
        store.read(STRIKES).count(),
    ) == (2, 1, 4)


def test_flash_type_partitioning_handles_null_types(spark, store):
    rows = [strike(1), strike(2, flash_type="IC"), strike(3, flash_type=None)]
    layout.split_by_flash_type(store, make_input_df(spark, "strikes", rows))
    assert (
        count_scanned_partitions(filter_by_flash_types(store.read(STRIKES), ["IC"]))
        == 1
    )
    assert store.read(STRIKES).filter("flash_type is null").first().event_id == 3


def test_rewrite_that_changes_rows_is_not_committed(spark, store, monkeypatch):
    original_replace = Transaction.replace
    monkeypatch.setattr(
        Transaction,
        "replace",
        lambda self, table, df, **_: original_replace(
            self, table, df.replace("CG", "IC")
        ),
    )
    with pytest.raises(RewriteError):
        layout.cluster_by_time(store, make_input_df(spark, "strikes", [strike()]))
    assert not store.current().has(STRIKES)
