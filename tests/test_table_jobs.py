"""Tests for jobs that load, derive, repair and roll back stored tables. Invalid rows are synthetic."""

import json
import math

import pytest
from pyspark.sql import functions as F

from boltgrid.operators.assignment import Mode, index_states
from boltgrid.operators.boundaries import validate_features
from boltgrid.operators.views import daily_summary, master_rows
from boltgrid.plans import archive, boundaries, enrich, install, migrate, refresh
from boltgrid.plans.compact import compact
from boltgrid.plans.corrections import REPLACED_STRIKES, apply_corrections
from boltgrid.plans.ingest import IngestOptions, ingest_feed
from boltgrid.plans.load import BULK_LOAD_REJECTS, bulk_load, import_tables
from boltgrid.plans.repair import (
    REMOVED_STRIKES,
    disambiguate_state_names,
    remove_duplicates,
)
from boltgrid.queries.common import DAILY_REPORT_COLUMNS
from boltgrid.tables import DAILY_SUMMARY, MASTER, STATES, STORED_IDS, STRIKES
from tests import awkward_tables
from tests.comparison import assert_same_rows
from tests.rows import (
    HEADER,
    backfill_row,
    box,
    csv_record,
    feed_row,
    make_input_df,
    state,
    strike,
)
from tests.synthetic import append_synthetic

SAME_NAME_STATES = [
    state(1, [box(78, 20, 79, 21)], name="Twin"),
    state(2, [box(79, 20, 80, 21)], name="Twin", region=None),
]
STRIKE_ROWS = [
    strike(1, 78.5, 20.5, state_id=2),
    strike(1, 78.5, 20.5, state_id=2),
    strike(2, 78.6, 20.5, state_id=1, radiance=None),
    strike(3, 79.5, 20.5, "2021-03-01"),
    strike(4, 80.04, 20.5, "2021-03-01"),
    strike(5, 90, 10, "2030-01-01"),
]


@pytest.fixture
def filled(spark, store):
    import_tables(
        store,
        make_input_df(spark, "strikes", STRIKE_ROWS).coalesce(1),
        make_input_df(spark, "states", SAME_NAME_STATES).coalesce(1),
    )
    migrate.upgrade(store)
    return store


def fail(*_):
    raise ConnectionError


def get_table_files(store, *tables):
    return {path for table in tables for path in store.read(table).inputFiles()}


def edition(spark, states):
    """Build a boundary features DataFrame from (code, name, ring) tuples."""
    geometries = (
        json.dumps({"type": "Polygon", "coordinates": [ring]}) for *_, ring in states
    )
    rows = (
        {
            "feature_no": feature_no,
            "state_code": code,
            "state_name": name,
            "geojson": geojson,
        }
        for feature_no, ((code, name, _), geojson) in enumerate(zip(states, geometries))
    )
    return make_input_df(spark, "boundary_features", rows)


def assert_derived_tables_are_current(store):
    strikes_df = store.read(STRIKES)
    states_df = store.read(STATES)
    assert_same_rows(store.read(MASTER), master_rows(strikes_df, states_df))
    assert_same_rows(
        store.read(DAILY_SUMMARY).select(*DAILY_REPORT_COLUMNS),
        daily_summary(strikes_df, states_df).select(*DAILY_REPORT_COLUMNS),
    )


def test_refresh_reports_duplicate_keys_and_commits_nothing_on_failure(
    filled, monkeypatch
):
    assert refresh.refresh(filled) == {
        "master_key_breaches": 1,
        "daily_summary_key_breaches": 1,
    }
    assert filled.read("master_key_breaches").collect() == [(1, 2)]
    published_paths = filled.current().paths(MASTER)
    monkeypatch.setattr(refresh, "repeated_keys", fail)
    with pytest.raises(ConnectionError):
        refresh.refresh(filled)
    assert filled.current().paths(MASTER) == published_paths
    assert_derived_tables_are_current(filled)


def test_enrichment_updates_only_state_id_reports_match_counts_and_can_be_undone(
    filled,
):
    other_columns_df = filled.read(STRIKES).drop("state_id")
    enrich.enrich_states(filled, Mode.TWO_PASS)
    assert (
        filled.history()[-1].items()
        >= {"stored": 3, "inside": 1, "near": 1, "none": 1}.items()
    )
    assert dict(filled.read(STRIKES).select("event_id", "state_id").collect()) == {
        1: 2,
        2: 1,
        3: 2,
        4: 2,
        5: None,
    }
    assert_derived_tables_are_current(filled)

    first_run_df = filled.read(STRIKES)
    enrich.enrich_states(filled, Mode.TWO_PASS)
    assert_same_rows(filled.read(STRIKES), first_run_df)

    enrich.undo_enrichment(filled)
    assert_same_rows(filled.read(STRIKES).drop("state_id"), other_columns_df)
    assert filled.read(MASTER).select(
        "state_name", "state_id"
    ).distinct().collect() == [("Ocean/Unknown", None)]


def test_fill_mode_rewrites_only_changed_year_partitions_and_reports_duplicate_keys(
    spark, filled
):
    enrich.enrich_states(filled, Mode.FILL)
    ingest_feed(
        filled,
        make_input_df(spark, "strike_feed", [feed_row(10, strike_time="2030-05-05")]),
    )
    unaffected_files = {
        path
        for path in get_table_files(filled, STRIKES, MASTER, DAILY_SUMMARY, STORED_IDS)
        if "=2030" not in path
    }
    enrich.enrich_states(filled, Mode.FILL)
    files_after_fill = get_table_files(
        filled, STRIKES, MASTER, DAILY_SUMMARY, STORED_IDS
    )
    assert unaffected_files < files_after_fill and filled.history()[-1][
        "rewritten_years"
    ] == [2030]
    assert filled.read("master_key_breaches").collect() == [(1, 2)]
    assert_derived_tables_are_current(filled)

    enrich.enrich_states(filled, Mode.FILL)
    assert (
        get_table_files(filled, STRIKES, MASTER, DAILY_SUMMARY, STORED_IDS)
        == files_after_fill
    )
    assert filled.history()[-1]["daily_summary_key_breaches"] == 1


def test_boundary_update_reassigns_only_strikes_whose_spatial_match_changes(
    spark, filled
):
    rings_by_code = {"S1": box(78, 20, 79.75, 21), "S2": box(79.75, 20, 80, 21)}
    features_df = edition(
        spark, [(code, f"New {code}", ring) for code, ring in rings_by_code.items()]
    )
    unaffected_files = {
        path for path in get_table_files(filled, STRIKES) if "=2021" not in path
    }
    reassigned_df = enrich.apply_boundary_update(filled, features_df).filter(
        "reassigned"
    )
    assert reassigned_df.select("event_id", "old_state_id", "state_id").collect() == [
        (3, None, 1)
    ]
    assert dict(filled.read(STRIKES).select("event_id", "state_id").collect()) == {
        1: 2,
        2: 1,
        3: 1,
        4: None,
        5: None,
    }
    assert unaffected_files < get_table_files(filled, STRIKES)
    assert_derived_tables_are_current(filled)
    assert (
        enrich.apply_boundary_update(filled, features_df).filter("reassigned").isEmpty()
    )


def test_state_reload_rejects_changes_to_referenced_state_ids(spark, filled):
    west_state = ("S1", "West", box(78, 20, 79, 21))
    east_state = ("S2", "East", box(79, 20, 80, 21))
    version = filled.current()
    for features in ([east_state, west_state], [west_state]):
        with pytest.raises(boundaries.StatesInUseError):
            boundaries.load_states(filled, edition(spark, features))
    assert filled.current().number == version.number

    id_changes_df = boundaries.try_load_states(
        filled,
        edition(spark, [west_state, east_state, ("S3", "Isle", box(1, 1, 2, 2))]),
    )
    assert sorted(
        id_changes_df.select(
            "state_id", "change", "total_strikes", "applied", "stored_name"
        ).collect()
    ) == [
        (1, "same", 1, True, "West"),
        (2, "same", 2, True, "East"),
        (3, "added", 0, True, "Isle"),
    ]
    assert_derived_tables_are_current(filled)


@pytest.mark.parametrize(
    "tail", ['],"x":[1', ',"x":1', '],"closed":true}', ',"closed":true}', " 1", "]"]
)
def test_geojson_with_trailing_content_is_invalid(spark, tail):
    features_df = edition(spark, [("S1", "West", box(78, 20, 79, 21))]).withColumn(
        "geojson", F.concat("geojson", F.lit(tail))
    )
    assert validate_features(features_df).first().status == "bad_geometry"


def test_corrections_update_year_and_state_and_record_replaced_rows_once(spark, filled):
    same_location_fields = {"latitude": "20.5", "longitude": "78.5", "radiance": "1"}
    rows = [
        feed_row(1, radiance="9"),
        feed_row(6, event_id="1", **same_location_fields),
        feed_row(3, strike_time="2019-01-01"),
        feed_row(9),
    ]
    feed_df = make_input_df(spark, "strike_feed", rows)
    unaffected_files = {
        path for path in get_table_files(filled, STRIKES) if "=2030" in path
    }
    revised_df = apply_corrections(filled, feed_df).filter("revised")
    assert sorted(
        revised_df.select(
            "event_id", "intensity_category", "geom.x", "state_id", "strike_year"
        ).collect()
    ) == [
        *[(1, "Low", 78.5, 2, 2023)] * 2,
        (3, "Medium", 78.25, 1, 2019),
    ]
    assert apply_corrections(filled, feed_df).filter("revised").isEmpty()
    replaced_df = filled.read(REPLACED_STRIKES).select(
        "event_id", "strike_year", "correction_row_id"
    )
    assert sorted(replaced_df.collect()) == [(1, 2023, 6), (1, 2023, 6), (3, 2021, 3)]
    assert filled.read(STRIKES).count() == len(
        STRIKE_ROWS
    ) and unaffected_files < get_table_files(filled, STRIKES)
    assert_derived_tables_are_current(filled)


def test_archiving_is_retryable_and_preserves_retained_partitions_and_dedup_ids(
    spark, filled, tmp_path, monkeypatch
):
    original_df = filled.read(STRIKES)
    archive_dir = str(tmp_path / "cold")
    retained_files = {
        path for path in get_table_files(filled, STRIKES) if "=2021" not in path
    }
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(archive, "replace_years", fail)
        archive.archive_years(filled, archive_dir, 2023)
    assert [
        archive.archive_years(filled, archive_dir, 2023)["archived"] for _ in range(2)
    ] == [2, 0]
    assert get_table_files(filled, STRIKES) == retained_files and all(
        archive_dir in path for path in get_table_files(filled, archive.ARCHIVE)
    )
    assert_same_rows(
        filled.read(STRIKES).union(filled.read(archive.ARCHIVE)), original_df
    )
    assert spark.read.parquet(archive_dir).count() == 2
    assert_derived_tables_are_current(filled)

    remove_duplicates(filled)
    assert (
        ingest_feed(
            filled, make_input_df(spark, "strike_feed", [feed_row(3), feed_row(6)])
        ).duplicates
        == 1
    )


def test_strict_refresh_publishes_both_tables_atomically(filled):
    published_files = get_table_files(filled, MASTER, DAILY_SUMMARY)
    remove_duplicates(filled, update=False)
    assert refresh.strict_refresh(filled) == {
        "master_key_breaches": 0,
        "daily_summary_key_breaches": 1,
        "published": False,
    }
    assert filled.read("daily_summary_key_breaches").select(
        "state_name", "copies"
    ).collect() == [("Twin", 2)]
    assert get_table_files(filled, MASTER, DAILY_SUMMARY) == published_files

    disambiguate_state_names(filled)
    assert refresh.strict_refresh(filled)["published"]
    assert_derived_tables_are_current(filled)


def test_failed_enrichment_leaves_strikes_unchanged(filled, monkeypatch):
    original_df = filled.read(STRIKES)
    monkeypatch.setattr(enrich, "audit_derived", fail)
    with pytest.raises(ConnectionError):
        enrich.enrich_states(filled, Mode.OVERWRITE)
    assert_same_rows(filled.read(STRIKES), original_df)


def test_ingest_is_idempotent_and_merges_only_affected_month_partitions(spark, filled):
    unaffected_files = {
        path
        for path in filled.read(DAILY_SUMMARY).inputFiles()
        if "strike_month=202306" not in path
    }
    feed_df = make_input_df(
        spark,
        "strike_feed",
        [feed_row(10, radiance="10"), feed_row(11, strike_time="2021-02-02")],
    )
    options = IngestOptions(
        states=index_states(filled.read(STATES)), update_derived=True
    )
    assert [ingest_feed(filled, feed_df, options).inserted for _ in range(2)] == [2, 0]
    assert_derived_tables_are_current(filled)
    assert len(unaffected_files) == 2 and unaffected_files < set(
        filled.read(DAILY_SUMMARY).inputFiles()
    )


def test_incremental_update_processes_pending_appends_and_rebuilds_when_states_change(
    spark, filled
):
    original_files = set(filled.read(MASTER).inputFiles())
    ingest_feed(filled, make_input_df(spark, "strike_feed", [feed_row(10)]))
    bulk_load(
        filled, make_input_df(spark, "strike_backfill", [backfill_row(11, state_id=1)])
    )
    refresh.update(filled)
    assert_derived_tables_are_current(filled)
    assert original_files < set(filled.read(MASTER).inputFiles())

    import_tables(
        filled, states=make_input_df(spark, "states", [state(1, name="Renamed")])
    )
    refresh.update(filled)
    assert_derived_tables_are_current(filled)


def test_compaction_merges_only_small_loads_and_later_updates_stay_incremental(
    spark, store
):
    migrate.upgrade(store)
    append_synthetic(store, 2)
    append_synthetic(store, 20_000)
    refresh.update(store)
    append_synthetic(store, 3)
    original_df = store.read(STRIKES)
    large_load_path = store.current().paths(STRIKES)[1]
    assert compact(store, small_bytes=200_000)["strikes"] == 2
    assert store.current().paths(STRIKES)[:-1] == [large_load_path]
    assert_same_rows(store.read(STRIKES), original_df)

    master_files = set(store.read(MASTER).inputFiles())
    append_synthetic(store, 1)
    refresh.update(store)
    assert master_files < set(store.read(MASTER).inputFiles())
    assert_derived_tables_are_current(store)


def test_deduplication_is_idempotent_and_records_removed_rows(filled):
    original_df = filled.read(STRIKES)
    for expected_removed in (1, 0):
        remove_duplicates(filled)
        assert filled.history()[-1]["removed"] == expected_removed
    assert_same_rows(
        filled.read(STRIKES).unionByName(filled.read(REMOVED_STRIKES)), original_df
    )
    assert filled.read(MASTER).count() == 5


def test_rollback_is_idempotent_and_can_drop_all_tables(filled):
    for _ in range(2):
        migrate.roll_back(filled)
    assert filled.current().table_names() == ["states", "strikes"]
    migrate.roll_back(filled, everything=True)
    assert filled.current().table_names() == []
    migrate.upgrade(filled)
    assert filled.read(STRIKES).dtypes == list(STRIKES.columns.items())
    assert filled.read(STRIKES).isEmpty()


def test_bulk_load_defaults_missing_columns_and_records_rejection_reasons(spark, store):
    rows = [
        backfill_row(1, quality_flag=None),
        backfill_row(2, latitude=math.nan, state_id=9),
    ]
    backfill_df = make_input_df(spark, "strike_backfill", rows)
    assert bulk_load(store, backfill_df.drop("quality_flag", "point_text")) == {
        "inserted": 1,
        "held_back": 1,
    }
    bulk_load(store, backfill_df)
    loaded_df = (
        store.read(STRIKES).orderBy("created_at").select("quality_flag", "geom.x")
    )
    assert loaded_df.collect() == [(0, None), (None, 78.25)]
    assert store.read(BULK_LOAD_REJECTS).select("row_id", "violations").collect() == [
        (2, "latitude: not_storable; state_id: unknown_state")
    ]


def test_boundary_load_preserves_vertex_order_and_upsert_is_idempotent(spark, store):
    rows = awkward_tables.boundary_features()
    features_df = make_input_df(spark, "boundary_features", rows)
    boundaries.load_states(store, features_df)
    assert store.read(STATES).dtypes == list(STATES.columns.items())
    stored_geometry = (
        store.read(STATES).filter("state_name = ' Quorvath '").first().geom
    )
    source_geometry = next(
        json.loads(row["geojson"]) for row in rows if row["state_name"] == " Quorvath "
    )
    assert [
        [[list(point) for point in ring] for ring in rings] for rings in stored_geometry
    ] == source_geometry["coordinates"]

    boundaries.upsert_states(store, features_df)
    first_upsert_df = store.read(STATES)
    assert {
        row.action for row in boundaries.upsert_states(store, features_df).collect()
    } == {"unchanged", "kept"}
    assert_same_rows(store.read(STATES), first_upsert_df)


def test_install_resumes_after_failure(spark, store, tmp_path, monkeypatch):
    geojson = json.dumps({"type": "Polygon", "coordinates": [box(78, 20, 79, 21)]})
    features_df = make_input_df(
        spark,
        "boundary_features",
        [{"feature_no": 4, "state_name": "Square", "geojson": geojson}],
    )
    (tmp_path / "new.csv").write_text(
        "\n".join([HEADER, csv_record(1), csv_record(6), "broken"])
    )
    install_args = (
        store,
        features_df,
        make_input_df(spark, "strikes", STRIKE_ROWS),
        str(tmp_path / "new.csv"),
        str(tmp_path / "rejects"),
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(install, "ingest_text", fail)
        install.install(*install_args)
    for _ in range(2):
        install.install(*install_args)
    assert store.current().number == 4
    assert dict(store.read(MASTER).groupBy("state_name").count().collect()) == {
        "Square": 3,
        "Ocean/Unknown": 4,
    }
    assert_derived_tables_are_current(store)
