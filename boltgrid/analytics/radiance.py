"""Radiance distribution reports: brightest strikes, and exact and approximate percentiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boltgrid.functions.numbers import ceil_div
from boltgrid.functions.times import utc_year
from boltgrid.operators.joins import join_lookup
from boltgrid.operators.views import with_state_names
from boltgrid.sources.scratch import stage


def _strikes_with_radiance(strikes: DataFrame) -> DataFrame:
    return strikes.filter(F.col("radiance").isNotNull()).withColumn(
        "strike_year", utc_year("strike_time")
    )


def brightest_strikes(strikes: DataFrame, states: DataFrame, count: int) -> DataFrame:
    """Return the ``count`` brightest strikes per state name and year, ranked in ``place``.

    Spark applies the limit in every task before the shuffle, so even a skewed state shuffles only a few rows per task.
    """
    rank_window = Window.partitionBy("state_name", "strike_year").orderBy(
        F.desc("radiance"), "strike_time", "event_id", "latitude", "longitude"
    )
    return (
        with_state_names(_strikes_with_radiance(strikes), states)
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= count)
        .select(
            "state_name",
            "strike_year",
            "place",
            "event_id",
            "strike_time",
            "latitude",
            "longitude",
            "radiance",
        )
    )


def exact_percentiles(
    strikes: DataFrame, keys: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return each group's min and max radiance, and ``p<percent>``, the value at rank ``ceil(percent * n / 100)``.

    Two histogram passes avoid sorting each group. The first counts unit-width radiance bins to locate each rank; the
    second counts the exact values in only those bins. The column's precision bounds the size of both histograms.
    """
    binned = _strikes_with_radiance(strikes).select(
        *keys, "radiance", F.floor(F.col("radiance").cast("double")).alias("band")
    )
    group_window = Window.partitionBy(*keys)
    bin_counts = (
        binned.groupBy(*keys, "band")
        .count()
        .withColumns(
            {
                "measured": F.sum("count").over(group_window),
                "upto": F.sum("count").over(group_window.orderBy("band")),
            }
        )
    )
    group_size = F.col("measured")
    target_ranks = {
        "min_radiance": F.lit(1),
        **{
            f"p{percent}": F.greatest(ceil_div(group_size * percent, 100), F.lit(1))
            for percent in percents
        },
        "max_radiance": group_size,
    }

    def contains_rank(rank: Column) -> Column:
        return rank.between(F.col("upto") - F.col("count") + 1, F.col("upto"))

    target_bins = bin_counts.filter(
        F.greatest(*map(contains_rank, target_ranks.values()))
    ).select(
        *keys, "band", group_size, (F.col("upto") - F.col("count")).alias("below_band")
    )
    value_counts = (
        join_lookup(binned, stage(target_bins), [*keys, "band"], matching_nulls=True)
        .groupBy(*keys, "measured", "below_band", "radiance")
        .count()
    )
    bin_window = Window.partitionBy(*keys, "below_band").orderBy("radiance")
    return (
        value_counts.withColumn(
            "upto", F.col("below_band") + F.sum("count").over(bin_window)
        )
        .groupBy(*keys, "measured")
        .agg(
            *(
                F.max(F.when(contains_rank(rank), F.col("radiance"))).alias(name)
                for name, rank in target_ranks.items()
            )
        )
    )


def approx_percentiles(
    strikes: DataFrame,
    states: DataFrame,
    percents: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate radiance per state name and ``pct`` in one pass, with a relative rank error of at most ``rank_error``."""
    quantiles = [percent / 100 for percent in percents]
    estimates = F.percentile_approx(
        F.col("radiance").cast("double"), quantiles, round(1 / rank_error)
    )
    return (
        with_state_names(_strikes_with_radiance(strikes), states)
        .groupBy("state_name")
        .agg(
            F.count("*").alias("measured"),
            F.lit(list(percents)).alias("pct"),
            estimates.alias("radiance"),
        )
        .select("state_name", "measured", F.inline(F.arrays_zip("pct", "radiance")))
        .select("state_name", "pct", "measured", "radiance")
    )
