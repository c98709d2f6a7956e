"""SparkSession creation and temporary configuration overrides."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# The jobs rely on adaptive query execution (AQE) to choose join strategies and split skewed partitions.
SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long rule sheets generate methods too large for the JVM to JIT-compile. Above this limit, Spark splits the code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession configured for these jobs. Omit `master` to inherit it from spark-submit."""
    builder = SparkSession.builder.appName("playtally").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within the context and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def use_small_splits(
    spark: SparkSession, size: str = "16m"
) -> AbstractContextManager[None]:
    """Use small input splits within the context, for tasks that group or sort the wide rows they scan.

    These rows take about 20 times their on-disk size in memory, so tasks would spill at the default split size.
    """
    return temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": size})
