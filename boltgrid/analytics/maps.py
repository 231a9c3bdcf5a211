"""Gridded strike reports. Each aggregates to cells first, so the map extent bounds the row count."""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boltgrid.domain import COVERAGE, GROUND_FLASH, REPORT_YEARS, Area
from boltgrid.functions.grid import cell_key, map_cell
from boltgrid.functions.measures import summed_count
from boltgrid.functions.numbers import explode_range, shift_right
from boltgrid.functions.times import local_date, utc_year
from boltgrid.operators.filters import filter_by_years
from boltgrid.operators.views import with_state_names

_EARTH_RADIUS_KM = 6371.0


def strikes_per_cell(strikes: DataFrame, cell_size: float) -> DataFrame:
    """Return ``total_strikes`` for each non-empty cell."""
    return strikes.groupBy(*map_cell(cell_size)).agg(
        F.count("*").alias("total_strikes")
    )


def grid_pyramid(
    strikes: DataFrame, max_cell_size: float = 2.0, levels: int = 5
) -> DataFrame:
    """Return cell totals per ``zoom``, halving the cell size at each level. Coarser levels roll up from the finest."""
    max_zoom = levels - 1
    cells = strikes.groupBy(*map_cell(max_cell_size / 2**max_zoom)).agg(
        F.count("*").alias("total_strikes"),
        F.count_if(F.col("flash_type") == GROUND_FLASH).alias("cg_count"),
        F.sum("longitude").alias("longitude"),
        F.sum("latitude").alias("latitude"),
        F.max("radiance").alias("max_radiance"),
    )
    parent_cell_cols = (
        shift_right(F.col(name), max_zoom - F.col("zoom")).alias(name)
        for name in ("cell_x", "cell_y")
    )
    return (
        cells.withColumn("zoom", explode_range(range(levels)))
        .groupBy("zoom", *parent_cell_cols)
        .agg(
            summed_count("total_strikes"),
            summed_count("cg_count"),
            (F.sum("longitude").cast("double") / F.sum("total_strikes")).alias(
                "mean_longitude"
            ),
            (F.sum("latitude").cast("double") / F.sum("total_strikes")).alias(
                "mean_latitude"
            ),
            F.max("max_radiance").alias("max_radiance"),
        )
    )


def hotspot_scores(
    strikes: DataFrame, cell_size: float = 0.25, area: Area = COVERAGE
) -> DataFrame:
    """Compute the Getis-Ord ``z_score`` over a 3x3 neighbourhood for every cell in the area, including empty cells."""
    x_range = range(
        math.floor(area.min_longitude / cell_size),
        math.ceil(area.max_longitude / cell_size),
    )
    y_range = range(
        math.floor(area.min_latitude / cell_size),
        math.ceil(area.max_latitude / cell_size),
    )
    cell_count = len(x_range) * len(y_range)
    x = F.col("cell_x")
    y = F.col("cell_y")
    total = F.col("total_strikes")
    on_grid = x.between(x_range[0], x_range[-1]) & y.between(y_range[0], y_range[-1])

    empty_grid = strikes.sparkSession.range(x_range.start, x_range.stop).select(
        F.col("id").cast("int").alias("cell_x"),
        explode_range(y_range).alias("cell_y"),
        F.lit(0).alias("total_strikes"),
    )
    offsets = (
        F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
        for dx, dy in product((-1, 0, 1), repeat=2)
    )
    dx, dy = F.col("dx"), F.col("dy")
    cells = (
        strikes_per_cell(strikes, cell_size)
        .filter(on_grid)
        .unionByName(empty_grid)
        .select("*", F.inline(F.array(*offsets)))
        .groupBy((x + dx).alias("cell_x"), (y + dy).alias("cell_y"))
        .agg(
            F.sum(F.when((dx == 0) & (dy == 0), total)).alias("total_strikes"),
            F.sum(total).alias("nearby_strikes"),
        )
        .filter(on_grid)
    )

    def neighbourhood_width(cell: Column, axis_range: range) -> Column:
        return (
            1
            + (cell > axis_range[0]).cast("bigint")
            + (cell < axis_range[-1]).cast("bigint")
        )

    k = neighbourhood_width(x, x_range) * neighbourhood_width(y, y_range)
    mean = cells.agg(F.avg(total)).scalar()
    stddev = cells.agg(F.stddev_pop(total)).scalar()
    scale = stddev * F.sqrt(F.try_divide(k * (cell_count - k), F.lit(cell_count - 1)))
    return cells.withColumn(
        "z_score", F.try_divide(F.col("nearby_strikes") - k * mean, scale)
    )


def lightning_climatology(
    strikes: DataFrame, cell_size: float = 0.5, years: range = REPORT_YEARS
) -> DataFrame:
    """Compute the two annual metrics used in lightning protection design for each non-empty cell.

    These are thunder days (UTC days with any strike) and ground strikes per square kilometre.
    """
    south, north = (F.radians((F.col("cell_y") + edge) * cell_size) for edge in (0, 1))
    area_sq_km = (
        _EARTH_RADIUS_KM**2
        * math.radians(cell_size)
        * F.abs(F.sin(north) - F.sin(south))
    )
    return (
        filter_by_years(strikes, years)
        .groupBy(*map_cell(cell_size))
        .agg(
            (F.count_distinct(local_date("strike_time")) / len(years)).alias(
                "thunder_days_per_year"
            ),
            F.count_if(F.col("flash_type") == GROUND_FLASH).alias("cg_count"),
        )
        .withColumn(
            "cg_per_sq_km_year", F.try_divide("cg_count", area_sq_km * len(years))
        )
    )


def busiest_cells(
    strikes: DataFrame, least_share: float, cell_size: float = 0.25
) -> DataFrame:
    """Return the cells that contain at least ``least_share`` of ``all_strikes``.

    Counts are exact. Per-cell counters use no more task memory than a frequency sketch would and, unlike
    sketches, are merged in parallel.
    """
    cells = strikes_per_cell(strikes, cell_size)
    return cells.withColumn(
        "all_strikes", cells.agg(F.sum("total_strikes")).scalar()
    ).filter(F.try_divide("total_strikes", "all_strikes") >= least_share)


def struck_cell_sketches(
    strikes: DataFrame, states: DataFrame, cell_size: float = 0.01
) -> DataFrame:
    """Return the strike count and a HyperLogLog ``sketch`` (at most 16 KB) of struck cells per state name and year."""
    return (
        with_state_names(strikes, states)
        .groupBy("state_name", utc_year("strike_time").alias("strike_year"))
        .agg(
            F.count("*").alias("total_strikes"),
            F.hll_sketch_agg(cell_key(*map_cell(cell_size)), 14).alias("sketch"),
        )
    )


def estimate_struck_cells(sketches: DataFrame) -> DataFrame:
    """Estimate distinct cells per state name and ``period`` (a year or ``all``) from sketches, with about 1% error."""
    merged = F.hll_union_agg("sketch")
    # An unmerged sketch's estimate depends on row order; a union with itself removes that dependency.
    estimate = F.hll_sketch_estimate(F.hll_union(merged, merged))
    return (
        sketches.withColumn(
            "period",
            F.explode(F.array(F.col("strike_year").cast("string"), F.lit("all"))),
        )
        .groupBy("state_name", "period")
        .agg(summed_count("total_strikes"), estimate.alias("struck_cells"))
    )
