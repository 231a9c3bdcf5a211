"""Data quality checks for stored data and incoming loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boltgrid.domain import COVERAGE, GOOD_QUALITY, QUALITY_FLAGS, REPORT_YEARS, Area
from boltgrid.functions.geometry import is_valid_point
from boltgrid.functions.measures import summed_count
from boltgrid.functions.numbers import bitmap_bit_mask, ceil_div, bitmap_word_index
from boltgrid.functions.times import DAY, local_date
from boltgrid.operators.constraints import repeated_keys
from boltgrid.operators.dedup import find_existing_rows
from boltgrid.operators.joins import union_all
from boltgrid.operators.sequences import consecutive_pairs
from boltgrid.operators.views import daily_summary
from boltgrid.sources.scratch import stage

# Maps each null-count metric in the monthly profile to its source column.
_NULL_COUNTS = {
    "null_radiance": "radiance",
    "null_flash_type": "flash_type",
    "null_quality": "quality_flag",
    "null_state": "state_id",
}

# Slot sizes for time gap detection, in log2 microseconds: about a minute, 8 ms, and one microsecond.
_TIME_GAP_SLOT_BITS = (26, 13, 0)


def monthly_profile(strikes: DataFrame, area: Area = COVERAGE) -> DataFrame:
    """Profile each UTC month for duplicates, nulls, suspect flags, out-of-bounds points and rows over a day late."""
    in_latitude = F.col("latitude").between(area.min_latitude, area.max_latitude)
    in_longitude = F.col("longitude").between(area.min_longitude, area.max_longitude)
    suspect_flags = [flag for flag in QUALITY_FLAGS if flag != GOOD_QUALITY]
    checks = {
        **{name: F.col(column).isNull() for name, column in _NULL_COUNTS.items()},
        "missing_points": ~is_valid_point(F.col("geom")),
        "suspect_rows": F.col("quality_flag").isin(suspect_flags),
        "out_of_bounds": ~(in_latitude & in_longitude),
        "late_rows": F.unix_micros("created_at") - F.unix_micros("strike_time") > DAY,
    }
    # Ids are sequential, so a bitmap count shuffles up to 64 times fewer rows than a distinct count.
    word_counts = strikes.groupBy(
        F.trunc(local_date("strike_time"), "month").alias("month_start"),
        bitmap_word_index("event_id"),
    ).agg(
        F.count("*").alias("total_strikes"),
        F.bit_count(F.bit_or(bitmap_bit_mask("event_id"))).alias("distinct_ids"),
        *(F.count_if(condition).alias(name) for name, condition in checks.items()),
    )
    return word_counts.groupBy("month_start").agg(
        *map(summed_count, ("total_strikes", "distinct_ids", *checks))
    )


def id_gaps(strikes: DataFrame) -> DataFrame:
    """Return each range of missing event ids between stored ids, with the times of the events on either side.

    Gaps are found between runs of ids read from 64-bit bitmap words. Times are looked up only for the bounding ids.
    """
    id_before = F.col("id_before")
    id_after = F.col("id_after")
    adjacent_runs = consecutive_pairs(stage(_id_runs(strikes)), "first_id")
    gap_bounds = adjacent_runs.select(
        F.col("before.last_id").alias("id_before"),
        F.col("after.first_id").alias("id_after"),
    )
    gaps = stage(gap_bounds.filter(F.try_add(id_before, F.lit(1)) < id_after))

    boundary_events = find_existing_rows(
        strikes, gaps.select(F.explode(F.array(id_before, id_after)).alias("event_id"))
    )
    event_times = stage(boundary_events.groupBy("event_id").agg(F.min("strike_time")))
    for side in ("before", "after"):
        gaps = gaps.join(event_times.toDF(f"id_{side}", f"time_{side}"), f"id_{side}")
    return gaps.select(
        (id_before + 1).alias("first_missing"),
        (id_after - 1).alias("last_missing"),
        F.try_subtract(id_after - 1, id_before).alias("missing_ids"),
        "time_before",
        "time_after",
    )


def _id_runs(strikes: DataFrame) -> DataFrame:
    """Return the ``first_id`` and ``last_id`` of each run of consecutive ids within a bitmap word."""

    def ids_without_neighbour(neighbour_bits: Column, name: str) -> Column:
        boundary_bits = F.col("bits").bitwiseAND(F.bitwise_not(neighbour_bits))
        positions = F.filter(
            F.sequence(F.lit(0), F.lit(63)),
            lambda pos: F.getbit(boundary_bits, pos) == 1,
        )
        return F.transform(positions, lambda pos: F.shiftleft("word", 6) + pos).alias(
            name
        )

    bitmap_words = strikes.groupBy(bitmap_word_index("event_id")).agg(
        F.bit_or(bitmap_bit_mask("event_id")).alias("bits")
    )
    first_ids = ids_without_neighbour(F.shiftleft("bits", 1), "first_id")
    last_ids = ids_without_neighbour(F.shiftrightunsigned("bits", 1), "last_id")
    return bitmap_words.select(F.inline(F.arrays_zip(first_ids, last_ids)))


def longest_time_gaps(strikes: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` longest gaps between strikes, ranked in ``place``, with ties broken by earliest start.

    Only the first and last strike time of each slot are shuffled. This misses only gaps shorter than a slot, so
    finer slots are used only if such a gap could appear in the result.
    """
    longest_first = (F.desc("gap_micros"), F.asc("gap_start"))
    for slot_bits in _TIME_GAP_SLOT_BITS:
        longest_gaps = stage(
            _gaps_between_slots(strikes, slot_bits).orderBy(*longest_first).limit(count)
        )
        if longest_gaps.filter(F.col("gap_micros") >= 2**slot_bits).count() == count:
            break
    return longest_gaps.select(
        F.row_number().over(Window.orderBy(*longest_first)).alias("place"), "*"
    )


def _gaps_between_slots(strikes: DataFrame, slot_bits: int) -> DataFrame:
    slots = strikes.groupBy(
        F.shiftright(F.unix_micros("strike_time"), slot_bits).alias("slot")
    ).agg(F.min("strike_time").alias("earliest"), F.max("strike_time").alias("latest"))
    start = F.col("before.latest")
    end = F.col("after.earliest")
    return consecutive_pairs(
        slots, "slot", key_bits=64 - slot_bits, bucket_bits=19
    ).select(
        start.alias("gap_start"),
        end.alias("gap_end"),
        (F.unix_micros(end) - F.unix_micros(start)).alias("gap_micros"),
    )


def latitude_ranges(
    df: DataFrame,
    batch_size: int = 10_000,
    area: Area = COVERAGE,
    tolerance: float = 0.0001,
) -> DataFrame:
    """Return the latitude range per batch of consecutive event ids, flagged if it exceeds the area plus ``tolerance``."""
    latitude = F.when(~F.isnan("latitude"), F.col("latitude").cast("double"))
    low = round(area.min_latitude - tolerance, 9)
    high = round(area.max_latitude + tolerance, 9)
    return (
        df.filter(F.col("event_id").isNotNull())
        .groupBy(ceil_div(F.col("event_id"), batch_size).alias("batch_no"))
        .agg(
            F.count("*").alias("total_rows"),
            F.min(latitude).alias("min_latitude"),
            F.max(latitude).alias("max_latitude"),
            F.coalesce(
                (F.min(latitude) < low) | (F.max(latitude) > high), F.lit(False)
            ).alias("out_of_bounds"),
        )
    )


def find_duplicate_keys(strikes: DataFrame, states: DataFrame) -> DataFrame:
    """Return the keys, as strings, that would be duplicated in the state table, master table or daily summary."""
    keyed_tables = {
        "states": (states, ["state_id"]),
        "master": (strikes, ["event_id"]),
        "daily_summary": (
            daily_summary(strikes, states),
            ["strike_date", "state_name"],
        ),
    }
    return union_all(
        [
            repeated_keys(df, keys).select(
                F.lit(name).alias("table_name"),
                F.concat_ws("|", *(F.col(key).cast("string") for key in keys)).alias(
                    "key_value"
                ),
                "copies",
            )
            for name, (df, keys) in keyed_tables.items()
        ]
    )


def year_partition_stats(df: DataFrame, years: range = REPORT_YEARS) -> DataFrame:
    """Return partition statistics for each of ``years``, including empty ones, grouping all others as ``default``."""
    year = F.col("strike_year")
    partition_name = F.when(
        year.between(years[0], years[-1]), year.cast("string")
    ).otherwise("default")
    yearly_stats = df.groupBy(year).agg(
        F.count("*").alias("row_count"),
        F.min("strike_time").alias("first_time"),
        F.max("strike_time").alias("last_time"),
        F.sum("radiance").alias("sum_radiance"),
    )
    all_partitions = df.sparkSession.range(
        years[0], years[-1] + 2, numPartitions=1
    ).toDF("strike_year")
    return (
        yearly_stats.unionByName(all_partitions, allowMissingColumns=True)
        .groupBy(partition_name.alias("partition_name"))
        .agg(
            summed_count("row_count"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("sum_radiance").cast("decimal(20,4)").alias("sum_radiance"),
        )
    )
