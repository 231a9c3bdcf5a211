"""Helper for reading scan metrics from a query's physical plan."""

from pyspark.sql import DataFrame

from boltgrid.session import session_setting


def get_scan_metric(df: DataFrame, metric_name: str) -> int:
    """Run a query and return a metric of its first scan, such as ``numPartitions`` or ``numOutputRows``."""
    with session_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        replanned_df = df.select("*")
        replanned_df.collect()
    return (
        replanned_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply(metric_name)
        .value()
    )
