"""Split a table into consecutive range-based batches."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_ordered_batches(
    df: DataFrame, order_by: str, num_batches: int
) -> list[tuple[int, DataFrame]]:
    """Split all rows into up to ``num_batches`` disjoint batches of similar size, each with its inclusive upper bound.

    ``order_by`` names an integer or timestamp column; nulls go in the first batch. Batches are range filters on
    that column, so each scans only its own range if the table is stored in that order.
    """
    is_timestamp = dict(df.dtypes)[order_by] == "timestamp"
    column = F.col(order_by)
    sort_key = F.unix_micros(column) if is_timestamp else column
    fractions = [i / num_batches for i in range(1, num_batches + 1)]
    quantiles, max_key = df.agg(
        F.percentile_approx(sort_key, fractions, 100 * num_batches), F.max(sort_key)
    ).first()
    if max_key is None:
        return [] if df.isEmpty() else [(0, df)]

    def is_at_most(end: int) -> Column:
        return column <= (F.timestamp_micros(F.lit(end)) if is_timestamp else end)

    bounds = sorted({min(quantile, max_key) for quantile in quantiles[:-1]} | {max_key})
    first_batch = (bounds[0], df.filter(column.isNull() | is_at_most(bounds[0])))
    return [
        first_batch,
        *(
            (end, df.filter(~is_at_most(start) & is_at_most(end)))
            for start, end in pairwise(bounds)
        ),
    ]
