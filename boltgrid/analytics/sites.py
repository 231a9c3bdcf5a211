"""Lightning exposure and alerts for monitored sites."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boltgrid.domain import GROUND_FLASH
from boltgrid.functions.times import DAY, local_date, to_micros, time_slot
from boltgrid.operators.proximity import join_within_radius
from boltgrid.operators.sequences import with_run_number

# How long a site must go without lightning before its alert is cleared.
QUIET_PERIOD = timedelta(minutes=30)


def exposure(strikes: DataFrame, sites: DataFrame) -> DataFrame:
    """Aggregate the strikes within each site's radius into one row per site."""
    count_cols = ["total_strikes", "cg_count", "strike_days"]
    site_stats = (
        join_within_radius(strikes, sites)
        .groupBy("site_id")
        .agg(
            F.count("*").alias("total_strikes"),
            F.count_if(F.col("flash_type") == GROUND_FLASH).alias("cg_count"),
            F.count_distinct(local_date("strike_time")).alias("strike_days"),
            F.max("radiance").alias("max_radiance"),
            F.min("distance_deg").alias("min_distance_deg"),
            F.max("strike_time").alias("last_time"),
        )
    )
    return (
        sites.select("site_id")
        .join(site_stats, "site_id", "left")
        .fillna(0, count_cols)
    )


def alert_fragments(
    strikes: DataFrame, sites: DataFrame, quiet_period: timedelta = QUIET_PERIOD
) -> DataFrame:
    """Build partial alerts for :func:`merge_alerts`, one per site and time slot of length ``quiet_period``.

    Strikes in the same slot always share an alert, so fragments per site are bounded regardless of strike volume.
    """
    return (
        join_within_radius(strikes, sites)
        .groupBy(
            "site_id", time_slot("strike_time", to_micros(quiet_period)).alias("slot")
        )
        .agg(
            F.min("strike_time").alias("alert_start"),
            F.timestamp_micros(
                F.unix_micros(F.max("strike_time")) + to_micros(quiet_period)
            ).alias("all_clear"),
            F.count("*").alias("total_strikes"),
            F.min("distance_deg").alias("min_distance_deg"),
        )
        .drop("slot")
    )


def find_overlapping_alerts(alerts: DataFrame, fragments: DataFrame) -> DataFrame:
    """Return alerts that overlap or touch a fragment for the same site, using a range join binned by day."""

    def explode_by_day(df: DataFrame, struct_name: str) -> DataFrame:
        days = F.sequence(time_slot("alert_start", DAY), time_slot("all_clear", DAY))
        return df.select(
            "site_id", F.struct("*").alias(struct_name), F.explode(days).alias("day")
        )

    alert = F.col("alert")
    fragment = F.col("fragment")
    overlaps = (alert.alert_start <= fragment.all_clear) & (
        fragment.alert_start <= alert.all_clear
    )
    candidates = explode_by_day(alerts, "alert").join(
        explode_by_day(fragments, "fragment"), ["site_id", "day"]
    )
    return candidates.filter(overlaps).select("alert.*").distinct()


def merge_alerts(alerts: DataFrame) -> DataFrame:
    """Merge each site's alerts or fragments whose time intervals overlap or touch."""
    return (
        with_run_number(alerts, ["site_id"], F.col("alert_start"), F.col("all_clear"))
        .groupBy("site_id", "run")
        .agg(
            F.min("alert_start").alias("alert_start"),
            F.max("all_clear").alias("all_clear"),
            F.sum("total_strikes").alias("total_strikes"),
            F.min("min_distance_deg").alias("min_distance_deg"),
        )
        .drop("run")
    )
