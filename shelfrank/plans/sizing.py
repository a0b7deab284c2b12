"""Shared size check for choosing between regular and skew-aware plans."""

from pyspark.sql import DataFrame


def is_small(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``.

    Data that may be sent whole to every executor cannot overload one task either. The check runs
    no job. With the threshold at -1 nothing is small, and every operator takes its large plan.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )
