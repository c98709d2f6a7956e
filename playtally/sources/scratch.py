"""Scratch storage that survives executor loss.

Intermediate tables are written under the shared directory set by `spark.checkpoint.dir`, in a
per-application subdirectory that is deleted when the application exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from playtally.session import temporary_settings
from playtally.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_app_scratch_dirs: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return a directory accessible to all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    parent = get_shared_dir(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _app_scratch_dirs:
        app_dir = Folder(spark, f"{parent.rstrip('/')}/playtally-{uuid4().hex}")
        app_dir.file_system.mkdirs(app_dir.hadoop_path)
        app_dir.file_system.deleteOnExit(app_dir.hadoop_path)
        _app_scratch_dirs[cache_key] = app_dir.path
    return f"{_app_scratch_dirs[cache_key]}/{prefix}-{uuid4().hex[:12]}"


def create_scratch_namespace(spark: SparkSession) -> str:
    """Create a namespace in the session's catalog, located in scratch storage, and return its name."""
    name = f"playtally_{uuid4().hex}"
    spark.sql(f"CREATE NAMESPACE {name} LOCATION '{scratch_path(spark, 'namespace')}'")
    return name


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back.

    This avoids recomputation, truncates the lineage of iterative jobs, and gives the optimizer accurate
    size statistics. Upstream shuffle files are cleaned up immediately, since they are no longer needed.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "stash")
    with temporary_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def stash_partitioned(rows: DataFrame, flag_column: str) -> DataFrame:
    """Like `materialize`, but partition by a boolean column so that filters on it benefit from partition pruning."""
    spark = rows.sparkSession
    path = scratch_path(spark, "stash")
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        # One concurrent writer per partition value avoids a sort before the write.
        "spark.sql.maxConcurrentOutputFileWriters": "4",
    }
    with temporary_settings(spark, settings):
        rows.write.partitionBy(flag_column).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def discard(*dfs: DataFrame) -> None:
    """Delete the files of materialized DataFrames, which must not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            folder = Folder(df.sparkSession, path)
            folder.file_system.delete(folder.hadoop_path, True)


@contextmanager
def staged_copy(rows: DataFrame, parent: str) -> Iterator[str]:
    """Write the rows to a new staging directory under `parent` and yield its path.

    The directory is deleted if the block succeeds. On failure it is kept so that the next run can recover from it.
    """
    staging_dir = Folder(rows.sparkSession, f"{parent}/{uuid4().hex}")
    rows.write.mode("errorifexists").parquet(staging_dir.path)
    yield staging_dir.path
    staging_dir.file_system.delete(staging_dir.hadoop_path, True)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions within the context. Lost blocks are recomputed from lineage."""
    # Let AQE coalesce partitions; otherwise even a small cached DataFrame needs one task per shuffle partition.
    with temporary_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
