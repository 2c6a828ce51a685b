"""SparkSession setup for the CLI, and settings that jobs need on externally created sessions."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Popular businesses skew joins on id; split skewed partitions even if that adds a shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A single job has more stages than the default codegen cache holds, and recompiled code repeats JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM does not JIT-compile larger methods, which weights over many slots generate. Make Spark split them up.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Shuffle files are cleaned up after garbage collection, and every training iteration creates new ones.
    "spark.cleaner.periodicGC.interval": "2min",
    # Each of these features adds fixed overhead per step, and the iterative jobs run many short steps.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "starcast", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings.

    The master, memory and shared directory are configured through ``spark-submit``.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(overrides or {})})
        .getOrCreate()
    )


def enable_shuffle_cleanup(spark: SparkSession) -> None:
    """Enable shuffle file cleanup at the end of each job, unless the session already sets this option.

    Otherwise shuffle files remain until garbage collection and accumulate on disk across training iterations.
    The setting is never restored, because that would race with concurrent jobs.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
