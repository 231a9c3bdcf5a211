"""Test that synthetic strikes follow the configured distributions and are independent of partitioning."""

import pytest
from pyspark.sql import functions as F

from boltgrid.functions.times import local_date
from boltgrid.operators.views import prepare_strike_rows
from boltgrid.sources.dataset import read_input
from tests.comparison import assert_same_rows, run_sql
from tests.synthetic import (
    FLASH_TYPE_SHARES,
    MONTH_WEIGHTS,
    QUALITY_FLAG_SHARES,
    append_synthetic,
    generate_strikes,
    synthesize_strikes,
)


def test_large_sample_matches_expected_distributions(spark):
    sample_size = 200_000
    date_col = local_date("strike_time")
    strikes_df = generate_strikes(spark, sample_size, seed=5)

    def assert_distribution(column, expected):
        proportions = {
            value: count / sample_size
            for value, count in strikes_df.groupBy(column).count().collect()
        }
        assert proportions == pytest.approx(expected, abs=0.005)

    assert_distribution("flash_type", FLASH_TYPE_SHARES)
    assert_distribution("quality_flag", QUALITY_FLAG_SHARES)
    assert_distribution(F.year(date_col), dict.fromkeys(range(2021, 2027), 1 / 6))
    assert_distribution(
        F.month(date_col),
        {month: weight / 26 for month, weight in enumerate(MONTH_WEIGHTS, start=1)},
    )
    min_max_cols = (
        agg_fn(name).cast("double")
        for name in ("latitude", "longitude", "radiance")
        for agg_fn in (F.min, F.max)
    )
    assert list(strikes_df.agg(*min_max_cols).first()) == pytest.approx(
        [6.5, 35.5, 68, 97.5, 10, 300], abs=0.02
    )
    max_day_by_month = (
        strikes_df.groupBy(F.month(date_col))
        .agg(F.max(F.dayofmonth(date_col)))
        .collect()
    )
    assert [day for _, day in sorted(max_day_by_month)][:4] == [31, 28, 31, 30]


def test_generated_strike_depends_only_on_id_and_seed(spark):
    full_df = generate_strikes(spark, 100, seed=1)
    assert_same_rows(
        generate_strikes(spark, 37, seed=1).union(
            generate_strikes(spark, 63, seed=1, first_id=38)
        ),
        full_df,
    )
    assert generate_strikes(spark, 100, seed=2).intersect(full_df).isEmpty()


def test_appended_strikes_continue_existing_id_sequence(store):
    append_synthetic(store, 10)
    assert append_synthetic(store, 20) == {"inserted": 20, "first_id": 11}


def test_synthesized_strikes_preserve_source_event_ids(spark, awkward_dir):
    synthetic_df = prepare_strike_rows(
        synthesize_strikes(read_input(spark, awkward_dir, "strikes"))
    ).filter("geom.x between 68 and 97.5 and strike_year between 2021 and 2026")
    assert_same_rows(
        synthetic_df.select("event_id"),
        run_sql("SELECT event_id FROM strikes", awkward_dir),
    )
