"""Replay a stored table through a streaming job to backfill the job's tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from boltgrid.operators.batching import split_ordered_batches
from boltgrid.sources.scratch import create_scratch_folder, scratch_scope


def replay(
    df: DataFrame,
    order_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay ``df`` in ``num_batches`` batches ordered by ``order_col``, running the job to completion after each.

    ``start_query`` takes the streaming DataFrame and starts the job. The job is restarted for each batch and resumes
    from its checkpoint, like a scheduled job.
    """
    spark = df.sparkSession
    with scratch_scope():
        input_dir = create_scratch_folder(spark, "inbox")
        for _, batch_df in split_ordered_batches(df, order_col, num_batches) or [
            (0, df)
        ]:
            batch_df.write.mode("append").parquet(input_dir)
            start_query(
                spark.readStream.schema(df.schema).parquet(input_dir)
            ).awaitTermination()
