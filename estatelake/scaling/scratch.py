"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from estatelake.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Thread-local property, inherited by child threads started through Spark.
SUBFOLDER_PROPERTY = "estatelake.scratch.subfolder"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_scratch_root(spark: SparkSession) -> str:
    """The storage that `spark.checkpoint.dir` names, which checkpoints go to as well.

    Only a local session may leave the setting unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root_dir = tempfile.mkdtemp(prefix="estatelake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the scratch directory."""
    subdir = spark.sparkContext.getLocalProperty(SUBFOLDER_PROPERTY) or ""
    return f"{get_scratch_root(spark)}/{subdir}{label}-{uuid.uuid4().hex}"


@contextmanager
def passing_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch tables to a temporary subdirectory that is deleted on exit.

    Intended for jobs that loop indefinitely and persist each iteration's results elsewhere.
    """
    sc = spark.sparkContext
    subdir = f"passing-{uuid.uuid4().hex}"
    previous_subdir = sc.getLocalProperty(SUBFOLDER_PROPERTY)
    with Folder(spark, get_scratch_root(spark)).temporary_subfolder(subdir):
        sc.setLocalProperty(SUBFOLDER_PROPERTY, f"{subdir}/")
        try:
            yield
        finally:
            sc.setLocalProperty(SUBFOLDER_PROPERTY, previous_subdir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the scratch directory, truncating the lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Like `checkpoint`, but write Parquet for column pruning and accurate size statistics.

    Loops must use this instead of `checkpoint`. A checkpoint retains its plan's size estimate,
    which every join multiplies until the number itself is too large to compute with.
    """
    path = scratch_path(rows.sparkSession, label)
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    Intended for steps that persist their output, so no later step needs the shuffle files.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` and unpersist on exit. Lineage is kept so lost partitions can be recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
