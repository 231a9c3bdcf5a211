"""Stratified sampling of strikes for the scatter map, preserving sparse areas."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boltgrid.functions.draws import uniform_from_keys
from boltgrid.functions.grid import map_cell
from boltgrid.operators.joins import join_lookup
from boltgrid.sources.scratch import stage

_SAMPLE_COLUMNS = ("event_id", "latitude", "longitude", "strike_time", "radiance")
_CELL_COLUMNS = ("cell_x", "cell_y")
_LOTS_PER_CELL = 1024


def sample_per_cell(
    strikes: DataFrame, per_cell: int, cell_size: float = 1.0, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``per_cell`` rows from each cell and add their sampling ``weight``.

    The sample depends only on the row values and the seed. Rows are hashed into buckets (``lot``), and systematic
    sampling with a random start sets each bucket's quota. Only buckets with a non-zero quota are shuffled, about
    one in fifty in a dense cell.
    """
    row_hash = F.xxhash64(*_SAMPLE_COLUMNS, F.lit(seed))
    bucket = F.pmod(row_hash, F.lit(_LOTS_PER_CELL)).alias("lot")
    bucketed_strikes = strikes.select(*map_cell(cell_size), *_SAMPLE_COLUMNS, bucket)
    quotas = stage(
        _allocate_bucket_quotas(
            bucketed_strikes.groupBy(*_CELL_COLUMNS, "lot").count(), per_cell, seed
        )
    )
    distinct_rows = (
        join_lookup(bucketed_strikes, quotas, [*_CELL_COLUMNS, "lot"])
        .groupBy(*quotas.columns, *_SAMPLE_COLUMNS)
        .count()
    )

    # Give each row an exponentially distributed sort key and keep the smallest. Duplicates are indistinguishable,
    # so generate their order statistics directly: with k copies remaining, the next increment has rate k.
    copies, quota = F.col("count"), F.col("quota")
    sort_key = F.aggregate(
        F.sequence(F.lit(1), F.col("copy_no")),
        F.lit(0.0),
        lambda acc, i: acc - F.log(uniform_from_keys(row_hash, i)) / (copies - i + 1),
    )
    rank = F.row_number().over(
        Window.partitionBy(*_CELL_COLUMNS, "lot").orderBy("arrival", *_SAMPLE_COLUMNS)
    )
    sampled = (
        distinct_rows.withColumn(
            "copy_no", F.explode(F.sequence(F.lit(1), F.least(copies, quota)))
        )
        .withColumn("arrival", sort_key)
        .withColumn("turn", rank)
        .filter((F.col("turn") <= per_cell) & (F.col("turn") <= quota))
    )
    weight = F.col("cell_strikes") / F.least("cell_strikes", F.lit(per_cell))
    return sampled.select(
        *_CELL_COLUMNS, *_SAMPLE_COLUMNS, "cell_strikes", weight.alias("weight")
    )


def _allocate_bucket_quotas(
    bucket_counts: DataFrame, per_cell: int, seed: int
) -> DataFrame:
    """Return non-zero bucket quotas. They sum to each cell's sample size and are on average proportional to bucket size."""
    cell_window = Window.partitionBy(*_CELL_COLUMNS)
    cumulative_counts = bucket_counts.withColumns(
        {
            "cell_strikes": F.sum("count").over(cell_window),
            "upto": F.sum("count").over(cell_window.orderBy("lot")),
        }
    )
    cell_total = F.col("cell_strikes")
    start_offset = F.pmod(
        F.xxhash64(*_CELL_COLUMNS, cell_total, F.lit(seed)), cell_total
    )
    samples_through, samples_before = (
        F.call_function(
            "div",
            row_count * F.least(cell_total, F.lit(per_cell)) + start_offset,
            cell_total,
        )
        for row_count in (F.col("upto"), F.col("upto") - F.col("count"))
    )
    return cumulative_counts.select(
        *_CELL_COLUMNS,
        "lot",
        cell_total,
        (samples_through - samples_before).alias("quota")
    ).filter(F.col("quota") > 0)
