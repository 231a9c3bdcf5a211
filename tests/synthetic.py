"""Synthetic strikes for load tests. Every value is derived deterministically from the event ID and a seed."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boltgrid.domain import COORDINATE_TYPE, COVERAGE, RADIANCE_TYPE, REPORT_YEARS, Area
from boltgrid.functions.draws import uniform_from_keys
from boltgrid.functions.geometry import make_point
from boltgrid.functions.times import DAY, SECOND
from boltgrid.operators.views import prepare_strike_rows
from boltgrid.sources.store import Store
from boltgrid.tables import STRIKES

# Distributions for synthetic records: flash type and quality flag proportions, the radiance range, and
# relative activity from January to December, which peaks during the monsoon.
FLASH_TYPE_SHARES = {"CG": 0.6, "IC": 0.3, "CC": 0.1}
QUALITY_FLAG_SHARES = {0: 0.9, 1: 0.08, 2: 0.02}
RADIANCE_RANGE = (10.0, 300.0)
MONTH_WEIGHTS = (1, 1, 1, 1, 2, 4, 4, 4, 4, 2, 1, 1)

_NON_LEAP_YEAR = 2001


def append_synthetic(store: Store, num_rows: int, seed: int = 0) -> dict[str, int]:
    """Append synthetic strikes for a load test, with IDs starting after the highest stored ``event_id``."""
    with store.change("generate") as txn:
        txn.create(STRIKES)
        first_id = (txn.read(STRIKES).agg(F.max("event_id")).first()[0] or 0) + 1
        txn.append(
            STRIKES,
            prepare_strike_rows(
                generate_strikes(store.spark, num_rows, seed, first_id)
            ),
        )
        txn.report = {"inserted": num_rows, "first_id": first_id}
    return txn.report


def generate_strikes(
    spark: SparkSession, num_rows: int, seed: int = 0, first_id: int = 1
) -> DataFrame:
    """Generate exactly ``num_rows`` synthetic strikes with consecutive IDs."""
    return synthesize_strikes(
        spark.range(first_id, first_id + num_rows).toDF("event_id"), seed
    )


def synthesize_strikes(
    df: DataFrame, seed: int = 0, area: Area = COVERAGE, years: range = REPORT_YEARS
) -> DataFrame:
    """Generate one synthetic strike with a null ``state_id`` for each input row's ``event_id``.

    Given a real table, the output has the same row count, ID gaps and duplicate IDs, but contains none of the
    original observations.
    """

    def draw_uniform(salt: str) -> Column:
        return uniform_from_keys(F.col("event_id"), F.lit(seed), F.lit(salt))

    strikes_df = df.select(
        "event_id",
        uniform(draw_uniform("latitude"), area.min_latitude, area.max_latitude)
        .cast(COORDINATE_TYPE)
        .alias("latitude"),
        uniform(draw_uniform("longitude"), area.min_longitude, area.max_longitude)
        .cast(COORDINATE_TYPE)
        .alias("longitude"),
        seasonal_time(F.col("event_id"), seed, years).alias("strike_time"),
        uniform(draw_uniform("radiance"), *RADIANCE_RANGE)
        .cast(RADIANCE_TYPE)
        .alias("radiance"),
        weighted_choice(draw_uniform("flash_type"), FLASH_TYPE_SHARES).alias(
            "flash_type"
        ),
        weighted_choice(draw_uniform("quality_flag"), QUALITY_FLAG_SHARES)
        .cast("smallint")
        .alias("quality_flag"),
    )
    return strikes_df.withColumns(
        {
            "geom": make_point(F.col("longitude"), F.col("latitude")),
            "state_id": F.lit(None).cast("bigint"),
        }
    )


def seasonal_time(key: Column, seed: int = 0, years: range = REPORT_YEARS) -> Column:
    """Sample a whole-second UTC timestamp with uniform years and activity-weighted months, excluding 29 February."""
    year_draw, month_draw, day_draw, second_draw = (
        uniform_from_keys(key, F.lit(seed), F.lit(salt))
        for salt in ("year", "month", "day", "second")
    )
    month = weighted_choice(month_draw, dict(enumerate(MONTH_WEIGHTS, start=1)))
    days_in_month = F.dayofmonth(
        F.last_day(F.make_date(F.lit(_NON_LEAP_YEAR), month, F.lit(1)))
    )
    year = uniform_integer(year_draw, years[0], years[-1])
    date = F.make_date(year, month, uniform_integer(day_draw, 1, days_in_month))
    seconds_per_day = DAY // SECOND
    second_of_day = uniform_integer(second_draw, 0, seconds_per_day - 1)
    return F.timestamp_seconds(
        F.unix_date(date).cast("bigint") * seconds_per_day + second_of_day
    )


def uniform(draw: Column, low: float, high: float) -> Column:
    """Scale a Uniform(0, 1) draw to a value between ``low`` and ``high``."""
    return low + draw * (high - low)


def uniform_integer(draw: Column, low: Column | int, high: Column | int) -> Column:
    """Map a Uniform(0, 1) draw to an integer from ``low`` to ``high``, inclusive."""
    return (F.floor(draw * (high - low + 1)) + low).cast("int")


def weighted_choice(draw: Column, weights: Mapping[str | int, float]) -> Column:
    """Map a Uniform(0, 1) draw to a key of ``weights``, with probability proportional to its weight."""
    total_weight = sum(weights.values())
    cum_weights = zip(weights, accumulate(weights.values()))
    return F.coalesce(
        *(
            F.when(draw <= cum_weight / total_weight, value)
            for value, cum_weight in cum_weights
        )
    )
