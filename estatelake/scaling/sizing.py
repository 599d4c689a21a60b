"""DataFrame size estimates and the partition counts derived from them."""

from pyspark.sql import DataFrame, SparkSession

# Minimum on-disk size that justifies a separate task, and Spark's minimum file split size.
MIN_TASK_BYTES = 64 * 1024
MIN_SPLIT_BYTES = 4 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Results must not depend on it."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcast_size(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within Spark's broadcast join threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return estimated_bytes(df) <= threshold


def core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), core_count(spark))


def task_count(df: DataFrame) -> int:
    """Return the partition count for expensive processing of `df`, at least one per core.

    By default, Spark sizes partitions by bytes, so a small but expensive input runs in one task.
    """
    spark = df.sparkSession
    tasks_by_size = min(
        estimated_bytes(df) // MIN_SPLIT_BYTES, shuffle_partition_count(spark)
    )
    return max(core_count(spark), tasks_by_size)


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input too small to split on read, to parallelize expensive per-row work."""
    size_bytes = estimated_bytes(df)
    num_cores = core_count(df.sparkSession)
    num_tasks = min(num_cores, size_bytes // MIN_TASK_BYTES)
    num_splits = size_bytes // MIN_SPLIT_BYTES + 1
    return df.repartition(num_tasks) if num_tasks >= 2 * num_splits else df


def repartition_for_expansion(df: DataFrame, rows_per_task: int) -> DataFrame:
    """Like `repartition_for_parallelism`, for work that expands rows far beyond their stored size.

    Spark sizes tasks by stored bytes, so partition by row count if it gives more tasks than cores.
    """
    num_tasks = -(-df.count() // rows_per_task)
    return (
        df.repartition(num_tasks)
        if num_tasks > core_count(df.sparkSession)
        else repartition_for_parallelism(df)
    )
