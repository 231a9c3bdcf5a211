"""Summary statistics for strikes: overall, per state and per region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boltgrid.functions.geometry import shape_area
from boltgrid.functions.measures import (
    RADIANCE_MEASURES,
    avg_radiance,
    merged_tallies,
    radiance_tallies,
    tallies,
)
from boltgrid.functions.times import local_date
from boltgrid.operators.filters import assigned
from boltgrid.operators.views import with_state_names


def strike_statistics(strikes: DataFrame) -> DataFrame:
    """Return one row with the strike count and the mean and maximum radiance, even for empty input."""
    return strikes.agg(*radiance_tallies()).select(
        "total_strikes", avg_radiance(), "max_radiance"
    )


def rank_states(strikes: DataFrame, states: DataFrame | None = None) -> DataFrame:
    """Rank state names by descending strike count, with their mean and maximum radiance. Ties share a rank.

    Omit ``states`` for rows from the master table, which already include ``state_name``.
    """
    # There is one row per state after aggregation, so coalesce to a single partition to avoid further shuffles.
    totals = (
        strikes.groupBy("state_name" if states is None else "state_id")
        .agg(*radiance_tallies())
        .coalesce(1)
    )
    if states is not None:
        totals = (
            with_state_names(totals, states)
            .groupBy("state_name")
            .agg(*merged_tallies(RADIANCE_MEASURES))
        )
    count_desc = F.desc("total_strikes")
    rank = F.rank().over(Window.orderBy(count_desc)).alias("strike_rank")
    ranked = totals.select(
        "state_name", "total_strikes", avg_radiance(), "max_radiance", rank
    )
    return ranked.orderBy(count_desc, "state_name")


def rollup_by_region(strikes: DataFrame, states: DataFrame) -> DataFrame:
    """Roll up totals and active days at four levels: ``state``, ``region`` and ``year`` per year, plus ``all``."""
    daily = strikes.groupBy(
        "state_id", local_date("strike_time").alias("strike_date")
    ).agg(*tallies())
    keys = ["strike_year", "region", "state_name"]
    measures = [*merged_tallies(), F.count_distinct("strike_date").alias("strike_days")]
    level = (
        F.when(F.grouping("region") == 1, "year")
        .when(F.grouping("state_name") == 1, "region")
        .otherwise("state")
    )
    yearly = (
        with_state_names(daily, states)
        .withColumn("strike_year", F.year("strike_date"))
        .groupingSets([keys, keys[:2], keys[:1]], *keys)
        .agg(level.alias("level"), *measures)
    )
    # Unlike a rollup, a global aggregate returns a grand total row even for an empty table.
    grand_total = daily.agg(F.lit("all").alias("level"), *measures)
    return yearly.unionByName(grand_total, allowMissingColumns=True).select(
        "level", *keys, "total_strikes", "high_count", "strike_days", avg_radiance()
    )


def strike_density(strikes: DataFrame, states: DataFrame) -> DataFrame:
    """Return each state's planar area, strike count and ground strikes per square degree."""
    counts = (
        assigned(strikes)
        .groupBy("state_id")
        .agg(*tallies())
        .select("state_id", "total_strikes", "cg_count")
    )
    areas = states.select(
        "state_id", "state_name", shape_area(F.col("geom")).alias("area_sq_deg")
    )
    return (
        areas.join(counts, "state_id", "left")
        .fillna(0, ["total_strikes", "cg_count"])
        .withColumn("cg_per_sq_deg", F.try_divide("cg_count", "area_sq_deg"))
    )
