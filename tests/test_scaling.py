"""Scalability tests: predicate pushdown, shuffle avoidance, and salting of skewed join keys."""

import re

import pytest
from pyspark.sql import functions as F

from boltgrid.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    join_lookup,
)
from boltgrid.queries import (
    feed,
    feed_sql,
    reports,
    reports_sql,
    spatial,
    spatial_sql,
    storms,
    storms_sql,
)
from boltgrid.sources.scratch import stage
from tests.comparison import assert_same_rows, run_sql


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_range_query_prunes_columns_and_pushes_down_time_filters(
    spark, sample_dir, capsys
):
    plan = get_query_plan(reports.range_stats(spark, sample_dir), capsys)
    assert "ReadSchema: struct<strike_time:timestamp,radiance:decimal(10,4)>" in plan
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(strike_time.*LessThanOrEqual\(strike_time",
        plan,
    )


def test_proximity_query_pushes_down_bounding_box_filters(spark, sample_dir, capsys):
    assert re.search(
        r"PushedFilters: .*\(geom\.x.*\(geom\.y",
        get_query_plan(spatial.near_point(spark, sample_dir), capsys),
    )


@pytest.mark.parametrize(
    "query",
    [
        spatial.boundary_sweep,
        spatial.bbox_candidates,
        feed.feed_valid_rows,
        feed.csv_scan,
    ],
)
def test_matching_and_validation_avoid_shuffles_nested_loops_and_python_udfs(
    spark, sample_dir, capsys, query
):
    assert not re.search(
        r"\bExchange\b|NestedLoop|Cartesian|Python|InArrow",
        get_query_plan(query(spark, sample_dir), capsys),
    )


def test_top_n_query_applies_partial_limit_before_shuffle(spark, sample_dir, capsys):
    assert "row_number(), 10, Partial" in get_query_plan(
        reports.top_strikes_per_state(spark, sample_dir), capsys
    )


def test_high_row_count_prevents_broadcast_despite_small_file_size(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, str(4 * 2**20))
    fact_df = session.range(10**12)
    assert fits_broadcast(stage(session.range(1_000)), fact_df)
    assert not fits_broadcast(stage(session.range(100_000)), fact_df)


def test_broadcast_threshold_scales_with_fact_table_size_up_to_a_cap(spark):
    def can_broadcast(lookup_count, fact_count):
        return fits_broadcast(
            spark.range(lookup_count), spark.range(fact_count), lookup_count
        )

    assert can_broadcast(10**5, 10) and can_broadcast(4 * 10**6, 10**12)
    assert not can_broadcast(4 * 10**6, 10**9) and not can_broadcast(10**7, 10**15)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join_and_distributes_skewed_keys(
    without_broadcasts, how
):
    without_broadcasts.conf.set("spark.sql.adaptive.enabled", "false")
    id_col = F.col("id")
    join_key = (
        F.when(id_col % 3 == 0, 7)
        .when(id_col % 6 == 1, 8)
        .when(id_col % 6 != 2, id_col)
        .cast("int")
    )
    fact_df = without_broadcasts.range(0, 6000, numPartitions=30).withColumn(
        "key", join_key
    )
    lookup_df = without_broadcasts.range(1, 6000, 2).select(
        id_col.alias("key"), (id_col * 2).alias("value")
    )
    joined_df = join_lookup(fact_df, lookup_df, ["key"], how)
    assert_same_rows(
        joined_df, fact_df.join(lookup_df, "key", how).select(*joined_df.columns)
    )
    assert (
        joined_df.filter("key in (7, 8)")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 3
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (spatial.boundary_sweep, spatial_sql.BOUNDARY_SWEEP),
        (spatial.site_exposure, spatial_sql.SITE_EXPOSURE),
        (reports.dashboard_filter_totals, reports_sql.DASHBOARD_FILTER_TOTALS),
        (reports.radiance_percentiles, reports_sql.RADIANCE_PERCENTILES),
        (feed.ingest_feed, feed_sql.INGEST_FEED),
        (feed.csv_scan, feed_sql.CSV_SCAN),
        (storms.flash_groups, storms_sql.FLASH_GROUPS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_results_match_reference_sql_with_broadcasts_disabled(
    without_broadcasts, awkward_dir, query, sql
):
    assert_same_rows(query(without_broadcasts, awkward_dir), run_sql(sql, awkward_dir))
